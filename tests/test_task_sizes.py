"""Tests that task count, not task size, scales with input and that large shuffles are avoided."""

import random
import re

import pytest
from pyspark.sql import DataFrameWriter
from graincast.operators import spatial
from graincast.operators.features import seed_state
from graincast.operators.history import PROFILES
from graincast.operators.panels import market_panel
from graincast.queries import streams
from graincast.queries.folder import DataFolder
from graincast.queries.forecasts import two_week_model_comparison
from graincast.session import ROCKSDB_STATE_STORE_CONFIG
from graincast.sources import quoted_lines, sizing
from graincast.sources.csv_files import CsvFiles
from graincast.sources.literals import create_literal_df
from graincast.sources.scratch import materialize
from tests.support.builders import RAW_SCHEMA, make_maize_rows, week
from tests.support.csv_records import generate_malformed_csv, parse_records_sequentially
from tests.support.tables import assert_same_rows

RAW_BYTES = 2600
ARROW_BATCH_SIZE_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"
SMALL_TASK_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "2k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
    "spark.sql.shuffle.partitions": "64",
}


@pytest.fixture
def stored(spark, monkeypatch):
    """Record the source DataFrame and row count of each Parquet write during the test."""
    writes = []
    original_parquet = DataFrameWriter.parquet

    def record_write(writer, path, **options):
        original_parquet(writer, path, **options)
        writes.append((writer._df, spark.read.parquet(path).count()))

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    return writes


def test_price_propagation_does_not_materialize_a_row_per_missing_week(spark, stored):
    # A has prices for even weeks and B for every third week.
    # C's neighbours are A then B, in priority order; D's only neighbour is C.
    weeks = range(-2950, -2750)
    observed = [("A", week(n), float(n)) for n in weeks if n % 2 == 0]
    observed += [("B", week(n), n + 0.5) for n in weeks if n % 3 == 0]
    neighbours = [
        ("A", None, None),
        ("B", None, None),
        ("C", "A", "B"),
        ("D", "C", None),
    ]
    result = spatial.propagate_prices(
        create_literal_df(
            spark, observed, "county string, week_start date, price double"
        ),
        create_literal_df(
            spark, neighbours, "county string, nearest_1 string, nearest_2 string"
        ),
    )
    donors = {day: (price, county) for county, day, price in reversed(observed)}
    imputed = [
        (county, day, *donors[day], hop)
        for day in donors
        for hop, county in enumerate("CD", 1)
    ]
    assert_same_rows(result, [(*row, row[0], 0) for row in observed] + imputed)
    assert max(n_rows for _, n_rows in stored) <= 5 * len(neighbours)


@pytest.fixture
def small_tasks(monkeypatch):
    """Lower the bytes-per-task thresholds so that small test tables need multiple tasks."""
    monkeypatch.setattr(sizing, "RAW_BYTES_PER_TASK", RAW_BYTES)
    monkeypatch.setattr(sizing, "WEEKLY_BYTES_PER_TASK", 1000)


def assert_state_partitions_scale_with_backlog(spark, dataset, work_dir, query, *feeds):
    assert_same_rows(
        query(spark, dataset.folder, str(work_dir)), dataset.rows(query.__name__)
    )
    backlog_bytes = sum(
        (dataset.path / f"{feed}_prices.parquet").stat().st_size for feed in feeds
    )
    state_partitions = list(work_dir.glob("checkpoints/*/state/0/[0-9]*"))
    assert (
        len(state_partitions)
        >= backlog_bytes / RAW_BYTES
        > get_shuffle_partitions(spark)
    )


def get_shuffle_partitions(spark):
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_weekly_state_partitions_scale_with_backlog_and_use_rocksdb(
    spark, awkward, tmp_path, small_tasks, configure
):
    configure(ROCKSDB_STATE_STORE_CONFIG)
    for setting in ROCKSDB_STATE_STORE_CONFIG:
        spark.conf.unset(setting)
    query = streams.stream_weekly_prices
    assert_state_partitions_scale_with_backlog(
        spark, awkward, tmp_path, query, "proxy", "target"
    )
    assert (
        "RocksDBStateStore"
        in next(tmp_path.glob("checkpoints/*/offsets/0")).read_text()
    )
    assert not any(
        spark.conf.get(setting, None) for setting in ROCKSDB_STATE_STORE_CONFIG
    )


def write_remarks(folder, remarks):
    lines = (f"{record_no},{remark}\n" for record_no, remark in enumerate(remarks, 1))
    (folder / "remarks.csv").write_text("No,Remarks\n" + "".join(lines))


def test_multiline_csv_parsing_shuffles_only_boundary_lines(
    spark, tmp_path, configure, monkeypatch
):
    configure(
        {"spark.sql.files.maxPartitionBytes": "20000", ARROW_BATCH_SIZE_SETTING: "301"}
    )
    shuffled_counts = []
    original_trace = quoted_lines._trace_blocks
    monkeypatch.setattr(
        quoted_lines,
        "_trace_blocks",
        lambda df: shuffled_counts.append(df.count()) or original_trace(df),
    )
    remarks = ['"two\nlines"', "dry", "wet"] * 1500
    write_remarks(tmp_path, remarks)
    expected = [
        (str(record_no), text.strip('"')) for record_no, text in enumerate(remarks, 1)
    ]
    assert_same_rows(CsvFiles(spark, tmp_path).rows(), expected)
    assert 0 < sum(shuffled_counts) < 100


@pytest.mark.parametrize("batch_rows", ["1", "7"])
def test_arrow_batch_boundaries_do_not_affect_csv_parsing(
    spark, tmp_path, configure, batch_rows
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "500",
            ARROW_BATCH_SIZE_SETTING: batch_rows,
        }
    )
    rng, expected = random.Random(9), []
    for file_index in range(10):
        # The malformed CSV is synthetic test data.
        text = generate_malformed_csv(rng, 600)
        (tmp_path / f"{file_index}.csv").write_bytes(text.encode())
        records = [fields for _, fields in parse_records_sequentially(text)][1:]
        expected += [
            (*fields, "", "")[:3] for fields in records if fields and len(fields) <= 3
        ]
    assert_same_rows(CsvFiles(spark, tmp_path).rows().fillna(""), expected)


@pytest.mark.parametrize("profile", PROFILES)
def test_history_partitions_scale_with_input_size(spark, awkward, small_tasks, profile):
    seeds_df = seed_state(DataFolder(spark, awkward.folder).history().panel(profile))
    assert seeds_df.rdd.getNumPartitions() > get_shuffle_partitions(spark)
    expected = [row for row in awkward.rows("seed_state") if row.profile == profile]
    assert_same_rows(
        seeds_df,
        [(row.county, row.last_week, row.l1, row.l2, row.l3) for row in expected],
    )


def test_market_panel_partitions_scale_with_input_size(spark, awkward, small_tasks):
    panel_df = market_panel(DataFolder(spark, awkward.folder).proxy)
    assert panel_df.rdd.getNumPartitions() > get_shuffle_partitions(spark)
    assert_same_rows(panel_df, awkward.rows("build_market_panel"))


def get_market_shuffle_columns(proxy_df, capsys):
    """Return the input columns of each shuffle in the market panel plan, in execution order."""
    market_panel(proxy_df).explain("formatted")
    shuffles = re.findall(
        r"\) Exchange\nInput \[\d+\]: \[(.*)\]", capsys.readouterr().out
    )
    return [re.findall(r"(\w+)#", columns) for columns in shuffles]


def test_market_quotes_are_partially_aggregated_before_shuffle(
    spark, awkward, small_tasks, capsys
):
    sum_columns, mean_columns = get_market_shuffle_columns(
        DataFolder(spark, awkward.folder).proxy, capsys
    )
    assert "sum" in sum_columns and "price" not in sum_columns
    assert mean_columns == ["county", "market", "week_start", "price"]


@pytest.mark.parametrize("too_large", [None, *SMALL_TASK_SETTINGS])
def test_market_quotes_are_repartitioned_when_aggregation_tasks_are_too_large(
    spark, awkward, small_tasks, configure, monkeypatch, capsys, too_large
):
    monkeypatch.setattr(sizing, "SUMMED_BYTES_PER_TASK", RAW_BYTES)
    configure(
        {
            name: value
            for name, value in SMALL_TASK_SETTINGS.items()
            if name != too_large
        }
    )
    proxy_df = DataFolder(spark, awkward.folder).proxy
    assert ("price" in get_market_shuffle_columns(proxy_df, capsys)[0]) == bool(
        too_large
    )
    assert_same_rows(market_panel(proxy_df), awkward.rows("build_market_panel"))


def test_market_aggregation_includes_duplicates_and_drops_null_keys(spark, small_tasks):
    quotes = [
        (*row, "m")
        for row in make_maize_rows("A", [10, "-", ..., 6]) * 2
        + make_maize_rows("A", [40])
    ]
    quotes += [
        (*row, "m") for row in make_maize_rows(None, [1]) + make_maize_rows("", [1])
    ]
    quotes += [
        (*make_maize_rows("A", [1])[0], None),
        (None, "A", "White_Maize", "1", "m"),
    ]
    quotes += [
        (str(week(0)), "B", "White_Maize", None, "m"),
        (str(week(0)), "A", None, "1", "m"),
    ]
    proxy_df = materialize(
        create_literal_df(spark, quotes, f"{RAW_SCHEMA}, market string")
    )
    expected = [
        ("A", "m", week(0), 20.0, 20.0, 20.0, 20.0),
        ("A", "m", week(1), None, 20.0, 20.0, 20.0),
        ("A", "m", week(2), None, 20.0, 46 / 3, 20.0),
        ("A", "m", week(3), 6.0, 6.0, 13.0, 46 / 3),
        ("B", "m", week(0), None, None, None, None),
    ]
    assert_same_rows(market_panel(proxy_df), expected)
    assert market_panel(materialize(proxy_df.limit(0))).isEmpty()


def test_model_comparison_feature_partitions_scale_with_panel_size(
    spark, awkward, stored, monkeypatch
):
    expected = two_week_model_comparison(spark, awkward.folder).collect()
    n_panel_rows = next(n_rows for df, n_rows in stored if "proxy_smooth" in df.columns)
    stored.clear()

    monkeypatch.setattr(sizing, "PANEL_ROWS_PER_TASK", n_panel_rows // 8)
    assert_same_rows(two_week_model_comparison(spark, awkward.folder), expected)
    partition_counts = [
        df.rdd.getNumPartitions() for df, _ in stored if "smooth_lag1" in df.columns
    ]
    assert len(partition_counts) == 3
    assert min(partition_counts) >= 8 > get_shuffle_partitions(spark)


def test_first_csv_pass_does_not_sort_lines(spark, tmp_path, stored, capsys):
    write_remarks(tmp_path, ["dry", '"a,b"'])
    CsvFiles(spark, tmp_path).require(["Remarks"])
    ((first_pass_df, _),) = stored
    first_pass_df.explain()
    assert "Sort" not in capsys.readouterr().out


def test_rejects_are_numbered_without_global_sort(
    spark, tmp_path, configure, monkeypatch
):
    configure({"spark.sql.files.maxPartitionBytes": "3000"})
    monkeypatch.setattr(type(spark.range(0)), "repartitionByRange", None)
    # The unclosed quotes are synthetic test data.
    remarks = random.Random(3).choices(
        ['"5 inch', '"two\nlines"', "dry\n", "wet"], k=1000
    )
    write_remarks(tmp_path, remarks)
    expected = [
        (record_no,) for record_no, text in enumerate(remarks, 1) if text == '"5 inch'
    ]
    assert_same_rows(CsvFiles(spark, tmp_path).rejects().select("record_no"), expected)


def test_overlap_state_partitions_scale_with_backlog(
    spark, awkward, tmp_path, small_tasks
):
    query = streams.stream_feed_overlap
    assert_state_partitions_scale_with_backlog(
        spark, awkward, tmp_path, query, "proxy", "target"
    )


def test_seed_state_partitions_scale_with_backlog(
    spark, awkward, tmp_path, small_tasks
):
    assert_state_partitions_scale_with_backlog(
        spark, awkward, tmp_path, streams.stream_seed_state, "proxy"
    )
