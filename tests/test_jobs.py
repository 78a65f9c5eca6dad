"""Batch job inputs, outputs, validation and failure recovery. All prices are synthetic."""

import csv
import gzip
import os
from dataclasses import replace

import pytest

from graincast import cli
from graincast.errors import InputError, NotEnoughDataError
from graincast.operators.panels import PANEL_SCHEMA
from graincast.operators.weekly import weekly_prices
from graincast.plans import forecast, rolling
from graincast.plans.exploration import export_panel, run_feed_profile
from graincast.plans.feeds import Feeds
from graincast.plans.ingest import run_ingest
from graincast.plans.releases import run_release_upsert, run_scoring
from graincast.settings import FeedRules, ForecastSettings
from graincast.sources.inputs import read_delivery_folder
from graincast.sources.literals import create_literal_df
from graincast.sources.stored_tables import BatchTable
from tests.support.builders import fail_once, make_maize_rows, make_raw_feed, week
from tests.support.tables import assert_same_rows

COUNTIES = ["Alder", "Birch", "Silent"]
SETTINGS = ForecastSettings(weeks=(week(10), week(11)), single_file=True)
FEED_HEADER = ["Date", "County", "Commodity_Classification"]
SUBMISSION_HEADER = ["ID", "Target_RMSE", "Target_MAE"]
TEMPLATE_IDS = [
    f"{county}_Week_{week_no}" for week_no in (12, 13, 14) for county in COUNTIES
]


def write_csv(path, header, rows):
    with path.open("w", newline="") as file:
        csv.writer(file).writerows([header, *rows])
    return path


def read_csv_files(folder):
    files = sorted(folder.glob("*.csv"))
    return [list(csv.reader(file.read_text().splitlines())) for file in files]


@pytest.fixture
def paths(tmp_path):
    """Write CSV inputs and return a function that builds job kwargs, omitting the given names."""
    quotes = make_maize_rows("Alder", [30, 31, 33, 32, 35, 36]) + make_maize_rows(
        "Birch", [40, 42, ..., 41, 45, 44]
    )
    quotes += [("", "Alder", "White_Maize", "1"), ("soon", "Alder", "White_Maize", "1")]
    quotes += [("soon", "Outland", "White_Maize", "1"), ("soon", "Alder", "Beans", "1")]
    trades = make_maize_rows("Alder", [34, 36, 38, 37], 3) + make_maize_rows(
        "Birch", [44, 46, 47], 3
    )
    releases = [
        ("2025-08", "Alder", 3510, 90, 39),
        ("2025-10", "Alder", 3600, 90, 40),
        ("2025-11", "Birch", 4500, 90, 50),
        ("2025-99", "Birch", 4500, 90, 50),
    ]
    release_header = ["Week", "County", "AvgPricePerBag", "BagSizeKg", "AvgPricePerKg"]
    template = [(row_id, 0, 0) for row_id in TEMPLATE_IDS]
    job_kwargs = {
        "proxy": write_csv(
            tmp_path / "quotes.csv", [*FEED_HEADER, "Wholesale"], quotes
        ),
        "target": write_csv(
            tmp_path / "trades.csv", [*FEED_HEADER, "WholeSale"], trades
        ),
        "releases": write_csv(tmp_path / "releases.csv", release_header, releases),
        "template": write_csv(tmp_path / "template.csv", SUBMISSION_HEADER, template),
        "counties": COUNTIES,
        "output_dir": tmp_path / "out",
    }
    return lambda *exclude: {
        name: job_kwargs[name] for name in job_kwargs if name not in exclude
    }


def test_cli_writes_csv_submission_from_csv_feeds(spark, paths, tmp_path):
    options = [
        f"--{k.replace('_', '-')}={v}" for k, v in paths("releases", "counties").items()
    ]
    options += [
        "--counties",
        *COUNTIES,
        "--weeks",
        "2025-12",
        "2025-13",
        "--single-file",
    ]
    assert cli.main(["forecast", *options]) == 0

    header, *rows = csv.reader(
        (tmp_path / "out" / "submission.csv").read_text().splitlines()
    )
    assert header == SUBMISSION_HEADER
    assert [row[0] for row in rows] == TEMPLATE_IDS
    assert all(
        rmse == mae and (float(mae) == 0) == row_id.endswith("14")
        for row_id, rmse, mae in rows
    )
    quarantine_df = spark.read.parquet(
        str(tmp_path / "out" / "quarantine" / "feed_rows")
    )
    expected = [("proxy", None, "no_date"), ("proxy", "soon", "bad_date")]
    assert_same_rows(quarantine_df.select("feed", "price_date", "outcome"), expected)

    unmapped_df = forecast.run_refresh(
        spark, **paths(), release_week=week(8), settings=SETTINGS, map_releases=False
    )
    assert_same_rows(
        unmapped_df, [(row_id, float(rmse), float(mae)) for row_id, rmse, mae in rows]
    )
    assert len(read_csv_files(tmp_path / "out")) == 1
    invalid_releases_df = spark.read.parquet(
        str(tmp_path / "out" / "quarantine" / "releases")
    )
    assert_same_rows(
        invalid_releases_df.select("week_label", "reason"), [("2025-99", "bad_week")]
    )


@pytest.mark.parametrize("job", [forecast.run_forecast, forecast.run_starter])
def test_job_fails_without_proxy_rows(spark, paths, job):
    with pytest.raises(NotEnoughDataError, match="No proxy row"):
        job(
            spark,
            **paths("releases", "counties"),
            counties=["Silent"],
            settings=SETTINGS,
        )


@pytest.mark.parametrize(
    ("change", "error", "message"),
    [
        ({"strict_dates": True}, InputError, "malformed date 'soon'"),
        ({"weeks": (week(5), week(6))}, NotEnoughDataError, "no week to forecast"),
    ],
)
def test_failed_job_publishes_no_submission(
    spark, paths, tmp_path, change, error, message
):
    with pytest.raises(error, match=message):
        forecast.run_forecast(
            spark, **paths("releases"), settings=replace(SETTINGS, **change)
        )
    assert not list((tmp_path / "out").glob("submission*"))


def test_starter_job_slices_csv_template_by_position(spark, paths, tmp_path):
    result = forecast.run_starter(spark, **paths("releases"), settings=SETTINGS)
    ((_, *rows),) = read_csv_files(tmp_path / "out")
    ids_without_forecast = {"Silent_Week_12", "Silent_Week_13"}
    assert sorted(row[0] for row in rows) == sorted(
        set(TEMPLATE_IDS) - ids_without_forecast
    )
    assert 0 < result.training_mae <= result.training_rmse < 2
    two_step_df = result.two_step_forecast.select("county", "horizon2_date")
    assert_same_rows(two_step_df, [("Alder", week(7)), ("Birch", week(7))])


def test_rolling_refresh_resumes_after_failure(spark, paths, tmp_path, monkeypatch):
    def run(**options):
        return rolling.run_rolling_refresh(spark, **paths("template"), **options)

    def read_versions():
        markers = sorted((tmp_path / "out" / "runs").glob("batch=*/_PUBLISHED"))
        return [marker.read_text() for marker in markers]

    fail_once(
        monkeypatch, BatchTable, "write", when=lambda _, rows, batch: batch == week(9)
    )
    with pytest.raises(RuntimeError):
        run(release_weeks=[week(8), week(9)])
    (first_version,) = read_versions()
    assert run(release_weeks=[week(8), week(9)]).count() == 2 * 2 * len(COUNTIES)
    retained_version, second_version = read_versions()
    assert retained_version == first_version

    run(release_weeks=[week(8)], rerun=[week(8)])
    assert read_versions()[0] != first_version and read_versions()[1] == second_version
    current_df = (
        rolling.current_forecast(spark, tmp_path / "out")
        .read()
        .filter("county = 'Alder'")
    )
    expected_latest = [(week(10), week(8)), (week(11), week(9)), (week(12), week(9))]
    assert_same_rows(current_df.select("week_start", "release_week"), expected_latest)


def test_release_upsert_is_idempotent(spark, paths):
    first_result = run_release_upsert(spark, **paths("proxy", "template")).collect()
    upserted_rows = [row for row in first_result if row.merge_action != "kept"]
    expected = [
        ("Alder", week(6), 39.0, 37.0, "updated"),
        ("Alder", week(8), 40.0, None, "inserted"),
        ("Birch", week(9), 50.0, None, "inserted"),
    ]
    assert_same_rows(upserted_rows, expected)
    assert_same_rows(
        run_release_upsert(spark, **paths("proxy", "template")), first_result
    )


def test_later_upsert_loads_new_trades_and_preserves_newer_correction(
    spark, paths, tmp_path
):
    def upsert(trade_prices, price, published_at):
        header = [
            "Week",
            "County",
            "AvgPricePerBag",
            "BagSizeKg",
            "AvgPricePerKg",
            "published_at",
        ]
        row = ("2025-02", "Alder", None, None, price, published_at)
        releases_path = write_csv(tmp_path / f"{price}.csv", header, [row])
        inputs = {
            "target": make_raw_feed(spark, make_maize_rows("Alder", trade_prices)),
            "releases": releases_path,
        }
        return run_release_upsert(spark, **paths("proxy", "template") | inputs)

    upsert([30], 38, "2025-01-15")
    expected = [
        ("Alder", week(0), 38.0, 31.0, "updated"),
        ("Alder", week(1), 32.0, None, "kept"),
    ]
    assert_same_rows(upsert([31, 32], 99, "2025-01-14"), expected)


@pytest.mark.parametrize(
    ("released", "expected"), [("White_Maize", 122), ("Dry_Beans", 40)]
)
def test_releases_apply_only_to_matching_commodity(spark, paths, released, expected):
    beans_df = make_raw_feed(spark, [("2025-01-06", "Alder", "Beans", "122")])
    settings = replace(SETTINGS, rules=FeedRules("Beans", release_commodity=released))
    submission_df = forecast.run_last_price(
        spark,
        **paths("proxy") | {"target": beans_df},
        release_week=week(8),
        settings=settings,
    )
    assert submission_df.first().target_mae == expected


def test_each_feed_is_parsed_with_its_own_date_formats(spark):
    rows = [
        ("06/01/2025", "Alder", "White_Maize", "40"),
        *make_maize_rows("Alder", [9], 1),
    ]
    rules = FeedRules(target_date_formats=("yyyy", "dd/MM/yyyy"))
    feeds = Feeds.open(
        spark, make_raw_feed(spark, rows), make_raw_feed(spark, rows), COUNTIES, rules
    )
    weekly_df = weekly_prices(feeds.raw, feeds.counties, rules).select(
        "feed", "week_start", "price"
    )
    assert_same_rows(weekly_df, [("proxy", week(1), 9.0), ("target", week(0), 40.0)])


@pytest.mark.parametrize(("first", "rest"), [(b"\r\n", b"\n"), (b"\n", b"\r\n")])
def test_mixed_line_endings_do_not_change_the_forecast(spark, paths, first, rest):
    expected = forecast.run_forecast(
        spark, **paths("releases"), settings=SETTINGS
    ).collect()
    lines = paths()["proxy"].read_bytes().splitlines()
    paths()["proxy"].write_bytes(
        first.join(lines[:3]) + rest + rest.join(lines[3:]) + rest
    )
    assert_same_rows(
        forecast.run_forecast(spark, **paths("releases"), settings=SETTINGS), expected
    )


@pytest.mark.parametrize(
    ("price", "message"), [(b"3,420", "too many fields"), (b'"40', "broken quoting")]
)
def test_forecast_fails_on_malformed_csv_record(spark, paths, price, message):
    header, first, *rest = paths()["proxy"].read_bytes().splitlines()
    malformed_record = b"2025-01-06,Alder,White_Maize," + price
    paths()["proxy"].write_bytes(b"\n".join([header, first, malformed_record, *rest]))
    with pytest.raises(InputError, match=f"Record 2 of .*quotes.csv has {message}"):
        forecast.run_forecast(spark, **paths("releases"), settings=SETTINGS)


def test_ingest_loads_csv_extension_variants_and_retracts_file_resent_empty(
    spark, tmp_path
):
    def ingest():
        deliveries = read_delivery_folder(spark, landing_dir, "proxy")
        return run_ingest(spark, deliveries=deliveries, output_dir=tmp_path / "out")

    landing_dir = tmp_path / "inbox"
    header = [*FEED_HEADER, "Wholesale"]
    landing_dir.mkdir()
    os.utime(
        write_csv(landing_dir / "a.csv", header, make_maize_rows("Alder", [30])),
        (1000, 1000),
    )
    uppercase_path = write_csv(
        landing_dir / "B.CSV", header, make_maize_rows("Alder", [40])
    )
    (landing_dir / "c.csv.gz").write_bytes(gzip.compress(uppercase_path.read_bytes()))
    assert sorted(row.price for row in ingest().records.collect()) == [30, 40, 40]

    (landing_dir / "a.csv").write_bytes(b"")
    records_df, quarantine_df = ingest()
    assert [row.price for row in records_df.collect()] == [40, 40]
    assert quarantine_df.select("file_name", "reason").collect() == [("a.csv", "empty")]


def test_last_price_fallback_uses_new_trades_on_rerun(spark, paths):
    def forecast_last_prices(trades):
        job_kwargs = paths("proxy", "target") | {"target": make_raw_feed(spark, trades)}
        submission_df = forecast.run_last_price(
            spark, **job_kwargs, release_week=week(8), settings=SETTINGS
        )
        return {
            row.id: row.target_mae
            for row in submission_df.collect()
            if row.id.endswith("12")
        }

    expected = {"Alder_Week_12": 40, "Birch_Week_12": 44, "Silent_Week_12": 0}
    assert forecast_last_prices(make_maize_rows("Birch", [44, "-"])) == expected
    assert forecast_last_prices(make_maize_rows("Birch", [44, "-", 48])) == expected | {
        "Birch_Week_12": 48
    }


@pytest.mark.parametrize(
    ("rows", "message"),
    [
        ([("Alder_Week_10", 1, 1), ("Alder_Week_10", 1, 1)], "repeated"),
        ([("Alder_Week_10", 1, None)], "no prediction"),
    ],
)
def test_scoring_rejects_invalid_submission(spark, paths, tmp_path, rows, message):
    submission_path = write_csv(tmp_path / "submission.csv", SUBMISSION_HEADER, rows)
    with pytest.raises(InputError, match=message):
        run_scoring(spark, submission=submission_path, releases=paths()["releases"])


def test_each_metric_is_scored_on_its_own_column(spark, paths, tmp_path):
    rows = [("Alder_Week_10", 43, 39)]
    submission_path = write_csv(tmp_path / "submission.csv", SUBMISSION_HEADER, rows)
    scores_df = run_scoring(
        spark,
        submission=submission_path,
        releases=paths()["releases"],
        weeks=[week(8), week(9)],
    )
    expected = [("2025-10", 1, 1.0, 3.0, 2.0), ("2025-11", 0, None, None, None)]
    assert_same_rows(scores_df, [*expected, ("all", 1, 1.0, 3.0, 2.0)])


def test_profile_job_publishes_all_tables(spark, awkward, tmp_path):
    run_feed_profile(
        spark,
        proxy=awkward.path / "proxy_prices.parquet",
        target=awkward.path / "target_prices.parquet",
        counties=awkward.path / "requested_counties.parquet",
        output_dir=tmp_path,
    )
    for table, statement in [
        ("coverage", "coverage"),
        ("coverage_matrix", "coverage_pivot"),
        ("overlap", "comparison_band"),
        ("agreement", "agreement_stats"),
    ]:
        assert_same_rows(
            spark.read.parquet(str(tmp_path / table)), awkward.rows(statement)
        )


@pytest.mark.parametrize(("single_file", "n_files"), [(False, 3), (True, 1)])
def test_exported_files_are_in_row_order(
    spark, many_partitions, tmp_path, single_file, n_files
):
    keys = [(county, week(week_no)) for county in "abCD" for week_no in range(9, 0, -1)]
    panel_df = create_literal_df(
        spark, [(*key, 1, 2, None) for key in keys], PANEL_SCHEMA
    )
    export_panel(panel_df, tmp_path / "panel", single_file)
    files = read_csv_files(tmp_path / "panel")
    assert [file[0] for file in files] == [["row_no", *panel_df.columns]] * n_files
    expected = [
        [str(row_no), *map(str, key)]
        for row_no, key in enumerate(sorted(keys), start=1)
    ]
    assert [row[:3] for file in files for row in file[1:]] == expected


def test_ingest_loads_files_exactly_once_across_failures_and_reruns(
    spark, tmp_path, monkeypatch
):
    landing_dir = tmp_path / "inbox"
    landing_dir.mkdir()

    def write_delivery(file_name, price_col, rows, mtime):
        os.utime(
            write_csv(landing_dir / file_name, [*FEED_HEADER, price_col], rows),
            (mtime, mtime),
        )

    def ingest():
        deliveries = read_delivery_folder(spark, landing_dir, "proxy")
        return run_ingest(spark, deliveries=deliveries, output_dir=tmp_path / "out")

    write_delivery(
        "a.csv",
        "Wholesale",
        [*make_maize_rows("Alder", [30]), ("too short",)],
        mtime=1000,
    )
    write_delivery("b.csv", "WholeSale", make_maize_rows("Alder", [99, 98]), mtime=1000)

    def is_ledger_entry(table, rows, batch):
        return "received_at" in rows.columns

    fail_once(monkeypatch, BatchTable, "write", when=is_ledger_entry)
    with pytest.raises(RuntimeError):
        ingest()

    write_delivery("c.csv", "Wholesale", make_maize_rows("Birch", [40, 41]), mtime=2000)
    assert sorted(row.price for row in ingest().records.collect()) == [30, 40, 41]
    write_delivery("c.csv", "Wholesale", make_maize_rows("Birch", [42]), mtime=3000)
    ingest()
    ingested = ingest()
    feeds = Feeds.open(
        spark, ingested.as_feed("proxy"), ingested.as_feed("target"), COUNTIES
    )
    expected = [
        ("proxy", "Alder", week(0), 30.0, 1, 1),
        ("proxy", "Birch", week(0), 42.0, 1, 1),
    ]
    assert_same_rows(weekly_prices(feeds.raw, feeds.counties), expected)
    assert_same_rows(
        ingested.quarantine.select("file_name", "record_no", "reason", "detail"),
        [
            ("a.csv", 2, "ragged", "too short"),
            ("b.csv", None, "missing_columns", "Wholesale"),
        ],
    )
