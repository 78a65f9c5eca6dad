"""Properties of the physical plans that decide whether the jobs scale."""

import re

import pytest
from pyspark.sql import functions as F

from graincast.models import pooled
from graincast.models.forecaster import Forecaster
from graincast.operators import cleaning, features, spatial, weekly
from graincast.operators.releases import conform_releases
from graincast.queries import jobs, loading
from graincast.queries.folder import DataFolder
from graincast.sources import inputs, scratch
from graincast.sources.literals import create_literal_df
from graincast.sources.stored_tables import QUARTER_PARTITION_EXPR, KeyedTable
from tests.support.builders import week
from tests.support.tables import assert_same_rows


@pytest.fixture(scope="module")
def data(spark, awkward):
    return DataFolder(spark, awkward.folder)


@pytest.fixture(scope="module")
def history(data):
    return data.history()


@pytest.fixture
def explain(capsys):
    """A function that gives a DataFrame's operators, last one first, and its whole plan."""

    def operators_and_text(rows):
        capsys.readouterr()
        rows.explain("formatted")
        text = capsys.readouterr().out
        return re.findall(r"- \*? ?(\w+)", text.split("\n\n")[0]), text

    return operators_and_text


def test_the_feeds_are_filtered_and_pruned_in_the_scan(data, explain):
    _, text = explain(weekly.weekly_prices(data.raw, data.counties))
    assert text.count("StringContains(commodity_classification,White_Maize)") == 2
    assert "received_at" not in text and "market" not in text


def test_each_date_and_price_is_parsed_once(data, explain):
    _, text = explain(weekly.compute_paired_totals(data.raw, data.counties))
    assert (
        text.count("RLIKE(price_date")
        == text.count("RLIKE(wholesale")
        == len(cleaning.FEEDS)
    )


def test_raw_rows_are_reduced_before_they_meet_a_large_county_list(
    data, explain, many_partitions
):
    operators, _ = explain(weekly.compute_paired_totals(data.raw, data.counties))
    union = operators.index("Union")
    assert operators[union - 2 : union] == ["Exchange", "HashAggregate"]
    assert "BroadcastExchange" not in operators


def test_the_rows_of_a_hot_county_are_split_among_tasks(
    spark, explain, many_partitions, configure
):
    configure(
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    raw = spark.range(30_000, numPartitions=6).selectExpr(
        "'proxy' AS feed",
        "string(IF(id % 3 = 0, 0, id % 10)) AS county",
        "'White_Maize' AS commodity_classification",
        "'2025-01-06' AS price_date",
        "string(rand(1)) AS wholesale",
    )
    rows = cleaning.clean_rows(raw, spark.range(10).selectExpr("string(id) AS county"))
    rows.collect()
    assert "SortMergeJoin(skew=true)" in explain(rows)[1]


def test_the_panel_and_all_its_features_take_one_shuffle(
    history, explain, many_partitions
):
    operators, _ = explain(features.with_features(history.panel()))
    assert operators.count("Exchange") == 1
    assert not [name for name in operators if "Join" in name]


@pytest.mark.parametrize("n_neighbours", [1, 3])
def test_neighbour_prices_are_read_and_joined_once(spark, explain, n_neighbours):
    schema = "county string, week_start date, price double"
    prices = scratch.materialize(
        create_literal_df(spark, [("A", week(0), 1.0)], schema)
    )
    counties = inputs.read_counties(spark, ["A"])
    nearest = counties.withColumns(
        {f"nearest_{n + 1}": F.lit("B") for n in range(n_neighbours)}
    )
    _, text = explain(spatial.build_neighbour_features(prices, nearest, counties))
    assert len(re.findall(r"ReadSchema: .*price", text)) == 1
    assert re.findall(r"\) (\w+Join)\n.*\nRight keys.*offered_by", text) == [
        "SortMergeJoin"
    ]


def test_adding_releases_does_not_shuffle_the_other_weeks(
    data, history, explain, many_partitions
):
    operators, _ = explain(
        history.with_releases(conform_releases(data.releases)).totals
    )
    assert operators[0] == "Union"
    assert operators.count("BroadcastHashJoin") == 2


def test_the_forecast_plan_does_not_grow_with_the_horizon(
    history, explain, many_partitions
):
    forecaster = Forecaster.fit(history.panel())
    near, _ = explain(forecaster.forecast_until(week(50)))
    far, text = explain(forecaster.forecast_until(week(500)))
    assert near == far
    assert not re.search("Python|Broadcast|Cartesian|SinglePartition", text)


@pytest.mark.parametrize(
    "run",
    [
        jobs.forecast_job,
        jobs.refresh_job,
        jobs.starter_job,
        loading.feed_reject_report,
        loading.clean_price_feeds,
    ],
)
def test_a_job_and_its_quarantine_share_one_scan(
    spark, awkward, tmp_path, monkeypatch, run
):
    n_read = spark.sparkContext.accumulator(0)
    open_source = inputs._open

    def count_rows(batches):
        for batch in batches:
            n_read.add(len(batch))
            yield batch

    def open_counted(session, source, columns, what, **defaults):
        rows = open_source(session, source, columns, what, **defaults)
        is_feed_file = what.endswith("feed") and rows is not source
        return rows.mapInArrow(count_rows, rows.schema) if is_feed_file else rows

    monkeypatch.setattr(inputs, "_open", open_counted)
    run(spark, awkward.folder, str(tmp_path)).collect()
    report = awkward.rows("feed_reject_report")
    assert n_read.value == sum(row.n_rows for row in report)
    quarantined = spark.read.parquet(str(tmp_path / "quarantine" / "feed_rows"))
    undated = [row for row in report if row.outcome.endswith("_date")]
    assert_same_rows(quarantined.groupBy("feed", "outcome").count(), undated)
    assert (
        quarantined.drop("outcome")
        .exceptAll(DataFolder(spark, awkward.folder).raw)
        .isEmpty()
    )


@pytest.mark.parametrize("run, most", [(jobs.forecast_job, 23), (jobs.refresh_job, 31)])
def test_a_forecast_takes_few_jobs_beside_its_newton_steps(
    spark, sample, monkeypatch, run, most
):
    steps = []
    explained = pooled._CountyEffects.explained
    context = spark.sparkContext

    def counted(effects, coefficients):
        steps.append(coefficients)
        return explained(effects, coefficients)

    monkeypatch.setattr(pooled._CountyEffects, "explained", counted)
    context.setLocalProperty("spark.jobGroup.id", run.__name__)
    try:
        run(spark, sample.folder)
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    n_jobs = len(context.statusTracker().getJobIdsForGroup(run.__name__))
    assert 15 < n_jobs - 2 * len(steps) <= most


@pytest.mark.parametrize("patience", [5, 0])
def test_measures_come_with_a_write_or_else_from_its_table(
    spark, monkeypatch, patience
):
    monkeypatch.setattr(scratch, "MEASURE_WAIT_SECONDS", patience)
    for condition, expected in (
        ("id > 6", [3, 9]),
        ("id < 0", [0, None]),
        ("false", [0, None]),
    ):
        rows = spark.range(10).filter(condition).repartition(2)
        stored, measures = scratch.materialize_with_metrics(
            rows, F.count("*"), F.max("id")
        )
        assert (stored.count(), measures) == (expected[0], expected)


def test_a_lookup_scans_only_the_partitions_of_its_keys(spark, tmp_path, explain):
    weeks = spark.range(100).select(
        F.date_add(F.lit(week(0)), F.expr("int(7 * id)")), "id"
    )
    weeks = weeks.toDF("week_start", "number")
    table = KeyedTable(
        spark, tmp_path, weeks.schema, ["week_start"], QUARTER_PARTITION_EXPR
    )
    table.upsert(weeks)
    found = table.read(matching=weeks.filter("number IN (1, 2)").select("week_start"))
    assert_same_rows(found, [(week(1), 1), (week(2), 2)])
    filters = re.search("PartitionFilters: .*", explain(found)[1])[0]
    assert re.findall(r"/(\d{5})", filters) == ["20251"]


def test_looking_up_a_few_keys_does_not_shuffle_a_stored_table(
    spark, tmp_path, explain
):
    table = KeyedTable(spark, tmp_path, "id bigint, price double", ["id"])
    for size in (1000, 10):
        table.upsert(spark.range(size).withColumn("price", F.lit(1.0)))
    operators, _ = explain(table.read(matching=spark.range(5)))
    assert "Exchange" not in operators
