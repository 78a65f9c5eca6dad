"""Incremental updates and failure recovery for the weekly price and panel stores."""

import pytest
from pyspark.sql import functions as F

from graincast.errors import InputError
from graincast.operators.tables import stack
from graincast.plans.incremental import PanelStore, WeeklyPriceStore
from graincast.sources.inputs import read_counties
from graincast.sources.literals import create_literal_df
from graincast.sources.stored_tables import COUNTY_PARTITION_EXPR, KeyedTable
from tests.support.builders import (
    fail_once,
    make_history,
    make_maize_rows,
    make_stacked_feeds,
    week,
)
from tests.support.tables import assert_same_rows


def test_backfill_resumes_after_failure_and_applies_each_batch_once(
    spark, tmp_path, monkeypatch
):
    def make_batch(year, rows):
        received_at = F.lit(f"{year}-06-01").cast("timestamp_ntz")
        return make_stacked_feeds(spark, rows).withColumn("received_at", received_at)

    first_batch_df = make_batch(
        2025, make_maize_rows("A", [10, "-"]) + make_maize_rows("A", [20])
    )
    raw_df = first_batch_df.union(make_batch(2026, make_maize_rows("A", [60, "-", 7])))
    store = WeeklyPriceStore(spark, tmp_path, read_counties(spark, ["A"]))

    fail_once(
        monkeypatch, KeyedTable, "upsert", when=lambda _, rows, batch: "2026" in batch
    )
    with pytest.raises(RuntimeError):
        store.backfill(raw_df)
    assert store.read().count() == 2
    store.backfill(raw_df)
    store.backfill(raw_df)
    with pytest.raises(InputError, match="received in 2026: 4 rows"):
        store.backfill(raw_df.union(make_batch(2026, make_maize_rows("A", [9], 2))))
    for _ in range(2):
        store.merge(make_batch(2026, make_maize_rows("A", [9], 2)), "late delivery")
    expected = [
        (week(0), 30.0, 3, 3, 2),
        (week(1), None, 2, 0, 2),
        (week(2), 8.0, 2, 2, 2),
    ]
    assert_same_rows(store.read().drop("feed", "county", "last_received_at"), expected)


def make_feeds_by_arrival_year(spark, years):
    """Union each year's proxy rows into a raw feed DataFrame with ``received_at`` in that year."""
    return stack(
        *(
            make_stacked_feeds(spark, rows).withColumn(
                "received_at", F.lit(f"{year}-12-31").cast("timestamp_ntz")
            )
            for year, rows in years.items()
        )
    )


def test_batch_scans_only_its_year_and_looks_up_only_stored_quarters(
    spark, tmp_path, monkeypatch
):
    lookup_weeks, scanned_row_counts = [], []
    current_rows = KeyedTable._current_rows
    merge_weeks = WeeklyPriceStore._merge_weeks

    def spy_current_rows(table, partitions, matching=None):
        lookup_weeks.extend(row.week_start for row in matching.collect())
        return current_rows(table, partitions, matching)

    def spy_merge_weeks(store, weeks, batch):
        files = weeks.select("_metadata.file_path").distinct().collect()
        scanned_row_counts.append(
            spark.read.parquet(*(row.file_path for row in files)).count()
        )
        merge_weeks(store, weeks, batch)

    monkeypatch.setattr(KeyedTable, "_current_rows", spy_current_rows)
    monkeypatch.setattr(WeeklyPriceStore, "_merge_weeks", spy_merge_weeks)
    rows_by_year = {
        2025: make_maize_rows("A", [10] * 50),
        2026: make_maize_rows("A", [20], 3) + make_maize_rows("A", [30] * 40, 52),
    }
    WeeklyPriceStore(spark, tmp_path, read_counties(spark, ["A"])).backfill(
        make_feeds_by_arrival_year(spark, rows_by_year)
    )
    assert scanned_row_counts == [50, 41]
    assert lookup_weeks == [week(3)]


def test_backfill_keeps_duplicate_early_and_late_rows_and_drops_null_keys(
    spark, tmp_path
):
    excluded_rows = (
        make_maize_rows(None, [1])
        + make_maize_rows("Other", [1])
        + [(None, "A", "White_Maize", "1")]
    )
    rows_by_year = {
        2024: excluded_rows,
        2025: excluded_rows
        + make_maize_rows("A", [10, "-"]) * 2
        + make_maize_rows("A", [70], 60),
        2026: make_maize_rows("A", [40, ..., 5])
        + make_maize_rows("A", [80, 81], 60)
        + make_maize_rows("A", ["-"], 80),
        2027: make_maize_rows("A", [60, 7]),
        2028: make_maize_rows("A", [9], 160),
    }
    counties_df = create_literal_df(spark, [("A",), ("A",), (None,)], "county string")
    store = WeeklyPriceStore(spark, tmp_path, counties_df)
    store.backfill(make_feeds_by_arrival_year(spark, {2024: []}))
    store.merge(
        make_feeds_by_arrival_year(spark, {2024: excluded_rows}), "nothing kept"
    )
    assert store.read().isEmpty()

    store.backfill(make_feeds_by_arrival_year(spark, rows_by_year))
    expected = [
        (week(0), 30.0, 4, 4, 3, 2027),
        (week(1), 7.0, 3, 1, 2, 2027),
        (week(2), 5.0, 1, 1, 1, 2026),
        (week(60), 75.0, 2, 2, 2, 2026),
        (week(61), 81.0, 1, 1, 1, 2026),
        (week(80), None, 1, 0, 1, 2026),
        (week(160), 9.0, 1, 1, 1, 2028),
    ]
    actual_df = store.read().withColumn("last_received_at", F.year("last_received_at"))
    assert_same_rows(actual_df.drop("feed", "county"), expected)


def test_panel_store_upserts_late_rows_and_new_weeks(spark, tmp_path, monkeypatch):
    names = ["A", "B"]
    store = PanelStore(spark, tmp_path, read_counties(spark, names))
    trades = make_maize_rows("A", [35], 5)
    first_quotes = make_maize_rows("A", [30, ..., ..., 36]) + make_maize_rows("B", [50])
    quote_batches = [
        first_quotes,
        make_maize_rows("A", [33], 2),
        make_maize_rows("A", [39], 4),
    ]

    def apply_batch(batch_no):
        changes_df = store.update(
            make_stacked_feeds(spark, quote_batches[batch_no - 1]), batch_no
        )
        return sorted(
            changes_df.select("county", "week_start", "change_kind").collect()
        )

    assert store.update(make_stacked_feeds(spark, target=trades), 0).isEmpty()
    assert len(apply_batch(1)) == 9
    with pytest.raises(ValueError, match="Batch 2 must be finished"):
        apply_batch(3)

    fail_once(monkeypatch, KeyedTable, "upsert")
    with pytest.raises(RuntimeError):
        apply_batch(2)
    late_row_updates = [("A", week(week_no), "updated") for week_no in (1, 2, 3, 5)]
    assert apply_batch(2) == late_row_updates
    assert apply_batch(2) == late_row_updates

    inserts = [(county, week(4), "inserted") for county in names]
    assert apply_batch(3) == sorted(
        [*inserts, ("A", week(3), "updated"), ("A", week(5), "updated")]
    )
    all_quotes = [row for batch in quote_batches for row in batch]
    assert_same_rows(
        store.read(), make_history(spark, names, all_quotes, trades).panel()
    )


def test_late_row_reads_only_its_partition_of_previous_totals(spark, tmp_path):
    names = list("ABCDEF")
    counties_df = read_counties(spark, names)
    store = PanelStore(spark, tmp_path, counties_df)
    quotes = [row for name in names for row in make_maize_rows(name, [30, ..., 36])]
    late_quotes = make_maize_rows("A", [9], 1)
    store.update(make_stacked_feeds(spark, quotes), 0)

    (affected_partition,) = (
        counties_df.filter("county = 'A'").selectExpr(COUNTY_PARTITION_EXPR).first()
    )
    files = (tmp_path / "totals" / "batch=0").glob("part=*/*.parquet")
    unaffected_files = [
        file for file in files if file.parent.name != f"part={affected_partition}"
    ]
    assert unaffected_files
    for file in unaffected_files:
        # Corrupt the file so that any attempt to read it fails.
        file.write_bytes(b"not a table")

    store.update(make_stacked_feeds(spark, late_quotes), 1)
    assert store.update(make_stacked_feeds(spark), 2).isEmpty()
    assert_same_rows(
        store.read(), make_history(spark, names, quotes + late_quotes).panel()
    )
