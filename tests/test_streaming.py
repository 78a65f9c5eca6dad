"""Tests that streams match batch results for any micro-batch boundaries and recover from crashes."""

import os
import random
from datetime import datetime
from unittest.mock import Mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from graincast.models.forecaster import Forecaster
from graincast.models.refitting import FrozenHistory
from graincast.operators.cleaning import union_feeds
from graincast.sources.inputs import (
    DELIVERY_COLUMNS,
    FEED_COLUMNS,
    RECEIVED_FEED_COLUMNS,
    RELEASE_COLUMNS,
    read_counties,
)
from graincast.sources.literals import create_literal_df
from graincast.sources.stored_tables import BatchTable, KeyedTable
from graincast.streaming import deliveries, feeds, releases
from graincast.streaming.runner import StreamRun, read_stream
from tests.support.awkward_data import FEED_SCHEMA, RELEASE_SCHEMA, REQUESTED_COUNTIES
from tests.support.brute_force import weekly_file_prices
from tests.support.builders import fail_once, make_history, make_maize_rows, week
from tests.support.tables import assert_same_rows


class LandingFolder:
    """A landing folder whose Parquet files are streamed one per micro-batch in arrival order."""

    def __init__(self, spark, folder, columns):
        self._folder = folder
        self._n_files = 0
        folder.mkdir()
        self.stream = read_stream(spark, folder, columns, files_per_batch=1)

    def deliver(self, table):
        self._n_files += 1
        staging_path = self._folder / ".landing"
        pq.write_table(table, staging_path)
        os.utime(staging_path, (self._n_files, self._n_files))
        staging_path.rename(self._folder / f"{self._n_files}.parquet")

    def deliver_rows(self, schema, *rows):
        records = [dict(zip(schema.names, row, strict=True)) for row in rows]
        self.deliver(pa.Table.from_pylist(records, schema))


@pytest.fixture
def run(tmp_path):
    return StreamRun(tmp_path / "out")


@pytest.fixture
def shuffled(spark, awkward, tmp_path):
    """Provide a helper that streams an edge-case table in two micro-batches, in random row order."""

    def create_stream(name, columns):
        table = pq.read_table(awkward.path / f"{name}.parquet")
        row_indices = random.Random(2).sample(range(len(table)), len(table))
        landing = LandingFolder(spark, tmp_path / name, columns)
        landing.deliver(table.take(row_indices[::2]))
        landing.deliver(table.take(row_indices[1::2]))
        return landing.stream

    return create_stream


@pytest.fixture
def after_a_crash(monkeypatch):
    """Provide a helper that crashes a job after its first write, restarts it and returns its output."""

    def crash_and_restart(start, table_class=KeyedTable, method="upsert"):
        fail_once(monkeypatch, table_class, method, after=True)
        with pytest.raises(StreamingQueryException, match="stopped for the test"):
            start().wait()
        return start().wait()

    return crash_and_restart


@pytest.mark.parametrize(
    ("start", "statement", "names"),
    [
        (feeds.start_weekly_prices, "stream_weekly_prices", ["proxy", "target"]),
        (feeds.start_feed_overlap, "stream_feed_overlap", ["proxy", "target"]),
        (feeds.start_seed_state, "stream_seed_state", ["proxy"]),
    ],
)
def test_feed_streams(
    spark, awkward, shuffled, run, after_a_crash, start, statement, names
):
    raw_df = union_feeds(
        **{name: shuffled(f"{name}_prices", RECEIVED_FEED_COLUMNS) for name in names}
    )
    result = after_a_crash(
        lambda: start(raw_df, read_counties(spark, REQUESTED_COUNTIES), run)
    )
    assert_same_rows(result, awkward.rows(statement))


def test_state_partitions_apply_to_job_without_changing_session_config(
    spark, awkward, tmp_path
):
    trades = read_stream(spark, awkward.path / "target_prices.parquet", FEED_COLUMNS)
    run = StreamRun(tmp_path, state_partitions=1)
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    job = feeds.start_weekly_prices(
        union_feeds(target=trades), read_counties(spark, ["A"]), run
    )
    job.wait()
    assert job.queries[0].lastProgress.stateOperators[0].numShufflePartitions == 1
    assert spark.conf.get("spark.sql.shuffle.partitions") == original_partitions


def test_release_upsert(spark, awkward, shuffled, run, after_a_crash):
    stream = shuffled("weekly_releases", RELEASE_COLUMNS)
    result = after_a_crash(lambda: releases.start_release_upsert(stream, run))
    assert_same_rows(result, awkward.rows("stream_release_upsert"))
    n_unusable = sum(row.n_unusable for row in awkward.rows("release_audit"))
    assert spark.read.parquet(run.path("unusable_releases")).count() == n_unusable


def test_redelivered_file_retracts_previous_records(
    spark, awkward, tmp_path, run, after_a_crash
):
    files = pq.read_table(awkward.path / "price_files.parquet").sort_by("file_name")
    landing = LandingFolder(spark, tmp_path / "files", DELIVERY_COLUMNS)
    for offset in (0, 1):
        landing.deliver(files.take(list(range(offset, len(files), 2))))
    counties = read_counties(spark, REQUESTED_COUNTIES)

    result = after_a_crash(
        lambda: deliveries.start_file_ingest(landing.stream, counties, run)
    )
    assert_same_rows(
        result, weekly_file_prices(awkward.sql("FROM price_files"), REQUESTED_COUNTIES)
    )
    reason_counts = (
        spark.read.parquet(run.path("quarantine", "files")).groupBy("reason").count()
    )
    assert dict(reason_counts.collect()) == {
        "empty": 2,
        "missing_columns": 3,
        "ragged": 4,
    }


def test_streams_csv_files_from_folder(spark, tmp_path, run):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    lines = [
        "County,WholeSale,Date,Commodity_Classification",
        "A,40,2025-01-08,White_Maize",
    ]
    (input_dir / "trades.csv").write_text("\n".join(lines))
    os.utime(input_dir / "trades.csv", (input_dir.stat().st_mtime - 60,) * 2)

    def ingest():
        counties = read_counties(spark, ["A"])
        return deliveries.start_folder_ingest(
            spark, input_dir, "target", counties, run
        ).wait()

    assert_same_rows(ingest(), [("target", "A", week(0), 40.0, 1, 1)])
    (input_dir / "resent").mkdir()
    (input_dir / "resent" / "trades.csv").touch()
    assert ingest().isEmpty()
    (input_dir / "MORE.CSV").write_text("\n".join(lines).replace("40", "41"))
    assert_same_rows(ingest(), [("target", "A", week(0), 41.0, 1, 1)])
    rejected_df = spark.read.parquet(run.path("quarantine", "files")).select(
        "file_name", "reason"
    )
    assert rejected_df.collect() == [("trades.csv", "empty")]


def test_week_is_published_exactly_once_on_close(spark, tmp_path, run, after_a_crash):
    def make_trade(day, price, received_at, county="Alder", commodity="White_Maize"):
        return county, None, commodity, day, price, datetime.fromisoformat(received_at)

    def start():
        return feeds.start_weekly_close(
            landing.stream, read_counties(spark, ["Alder"]), run
        )

    landing = LandingFolder(spark, tmp_path / "trades", RECEIVED_FEED_COLUMNS)
    landing.deliver_rows(
        FEED_SCHEMA,
        make_trade("2025-01-13", "70", "2024-12-01 00:00:00"),
        make_trade("2025-01-05", "40", "2025-01-06 23:59:59"),
    )
    assert start().wait().isEmpty()

    landing.deliver_rows(
        FEED_SCHEMA,
        make_trade("2024-12-30", "44", "2025-01-06 23:59:59.999999"),
        make_trade("2024-12-31", "99", "2025-01-07 00:00:00"),
    )
    first_week = ("2025-01", "Alder", 3780.0, 90, 42.0, 2)
    assert_same_rows(after_a_crash(start, BatchTable, "write"), [first_week])

    landing.deliver_rows(
        FEED_SCHEMA, make_trade(None, None, "2025-01-21 00:00:00", None, "Beans")
    )
    assert_same_rows(
        start().wait(), [first_week, ("2025-03", "Alder", 6300.0, 90, 70.0, 1)]
    )
    assert [
        row.price for row in spark.read.parquet(run.path("late_trades")).collect()
    ] == [99]

    landing.deliver_rows(
        FEED_SCHEMA, make_trade("2025-01-14", "55", "2025-01-14 12:00:00")
    )
    assert start().wait().count() == 2
    late_trades = spark.read.parquet(run.path("late_trades"))
    assert_same_rows(late_trades.select("price"), [(55.0,), (99.0,)])


def make_release_row(week_number, county, price, day):
    return (
        f"2025-{week_number:02}",
        county,
        None,
        None,
        float(price),
        datetime(2025, 4, day),
    )


def test_forecast_scores_use_latest_corrected_price(
    spark, tmp_path, run, after_a_crash
):
    predictions = [
        ("A", week(0), 10),
        ("B", week(0), 20),
        ("A", week(1), 30),
        ("A", week(3), 1),
    ]
    schema = "county string, week_start date, prediction double"
    forecast = create_literal_df(spark, predictions, schema)
    landing = LandingFolder(spark, tmp_path / "releases", RELEASE_COLUMNS)
    first_batch = [
        make_release_row(2, "A", 99, day=1),
        make_release_row(2, "B", 27, day=5),
        make_release_row(3, "A", 32, day=1),
    ]
    landing.deliver_rows(
        RELEASE_SCHEMA, *first_batch, make_release_row(4, "A", 5, day=1)
    )
    landing.deliver_rows(
        RELEASE_SCHEMA,
        make_release_row(2, "A", 11, day=2),
        make_release_row(2, "B", 99, day=4),
    )

    result = after_a_crash(
        lambda: releases.start_forecast_scores(landing.stream, forecast, run)
    )
    assert_same_rows(result, [(week(0), 2, 4.0, 5.0, 4.5), (week(1), 1, 2.0, 2.0, 2.0)])


def test_frozen_history_is_rebuilt_only_for_late_release(
    spark, tmp_path, run, monkeypatch
):
    prices = make_maize_rows("A", [30, 31, 33, 32, 35, 36, 34, 38])
    history = make_history(spark, ["A"], prices, prices)
    landing = LandingFolder(spark, tmp_path / "releases", RELEASE_COLUMNS)
    release_prices = {8: 37, 9: 41, 4: 20}
    for week_index, price in release_prices.items():
        landing.deliver_rows(
            RELEASE_SCHEMA, make_release_row(week_index + 2, "A", price, day=1)
        )
    monkeypatch.setattr(FrozenHistory, "of", Mock(wraps=FrozenHistory.of))

    result = releases.start_refresh_forecast(landing.stream, history, run).wait()
    assert [call.args[1] for call in FrozenHistory.of.call_args_list] == [
        week(8),
        week(4),
    ]
    rows = [
        ("A", week(week_index), price) for week_index, price in release_prices.items()
    ]
    full_history = history.with_releases(
        create_literal_df(spark, rows, "county string, week_start date, price double")
    )
    expected = Forecaster.fit(full_history.panel()).forecast_weeks([week(11), week(12)])
    assert_same_rows(result.select("prediction"), expected.select("prediction"), 1e-6)


def test_running_job_republishes_forecast_after_each_release(spark, tmp_path):
    prices = make_maize_rows("A", [30, 31, 33, 32, 35, 36])
    history = make_history(spark, ["A"], prices, prices)
    landing = LandingFolder(spark, tmp_path / "releases", RELEASE_COLUMNS)
    run = StreamRun(tmp_path / "out", interval="100 milliseconds")
    job = releases.start_refresh_forecast(landing.stream, history, run)
    try:
        for week_number in (10, 12):
            landing.deliver_rows(
                RELEASE_SCHEMA, make_release_row(week_number, "A", 37, day=1)
            )
            job.queries[0].processAllAvailable()
            expected = [f"A_Week_{week_number + 2}", f"A_Week_{week_number + 3}"]
            assert sorted(row.id for row in job.read().collect()) == expected
    finally:
        job.stop()
