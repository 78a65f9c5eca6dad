"""Tests for report queries using small synthetic inputs and hand-calculated expected values."""

import math
from datetime import date, datetime

import pyarrow as pa
import pytest

from graincast.queries.catalogue import discover_queries
from tests.support.awkward_data import (
    FEED_SCHEMA,
    REAL,
    RELEASE_SCHEMA,
    TEXT,
    write_table,
)
from tests.support.builders import week
from tests.support.tables import assert_same_rows

NOON = datetime(2025, 6, 1, 12)
SCHEMAS = {
    "proxy_prices": FEED_SCHEMA,
    "target_prices": FEED_SCHEMA,
    "weekly_releases": RELEASE_SCHEMA,
    "requested_counties": pa.schema({"county": TEXT}),
    "county_centroids": pa.schema(
        {"county": TEXT, "latitude": REAL, "longitude": REAL}
    ),
    "forecast_template": pa.schema(
        {"id": TEXT, "target_rmse": REAL, "target_mae": REAL}
    ),
}


@pytest.fixture
def report(spark, tmp_path_factory):
    """Return a function that runs a named query on the given tables, leaving the others empty."""

    def run_query(query_name, counties="A", options=None, **tables):
        folder = tmp_path_factory.mktemp("worked")
        tables["requested_counties"] = [(county,) for county in counties]
        for table_name, schema in SCHEMAS.items():
            write_table(
                folder / f"{table_name}.parquet", tables.get(table_name, []), schema
            )
        return discover_queries()[query_name](spark, str(folder), **options or {})

    return run_query


def row(
    county="A",
    day=week(0),
    price=1,
    market=None,
    commodity="White_Maize",
    received_at=NOON,
):
    return county, market, commodity, day and str(day), str(price), received_at


def weekly(prices, county="A", first=0, market=None):
    """Build one feed row per week. ``...`` skips a week, and ``"-"`` is an unparseable price."""
    indexed_prices = enumerate(prices, start=first)
    return [
        row(county, week(n), price, market)
        for n, price in indexed_prices
        if price is not ...
    ]


def test_lagged_agreement(report):
    result = report(
        "lagged_agreement",
        "AB",
        proxy_prices=weekly([1, 2, 3, "-"]) + weekly([5, 5, 5], "B"),
        target_prices=weekly([..., 1, 3, 2]) + weekly([1, 2, 3], "B"),
    )
    expected_a = [
        ("A", 0, 2, None),
        ("A", 1, 3, 0.5),
        ("A", 2, 2, None),
        ("A", 3, 1, None),
    ]
    assert_same_rows(
        result, [*expected_a, ("B", 0, 3, None), ("B", 1, 2, None), ("B", 2, 1, None)]
    )


def test_seasonal_profile(report):
    quotes = [row(day="2025-01-02", price=10), *weekly([20, 30, "-"]), *weekly([20])]
    result = report(
        "seasonal_profile", proxy_prices=quotes, target_prices=weekly([-1, 1])
    )
    expected = [
        ("proxy", "A", 12, 1, 10.0, 0.5),
        ("proxy", "A", 1, 2, 25.0, 1.25),
        ("target", "A", 1, 2, 0.0, None),
    ]
    assert_same_rows(result, expected)


def test_county_inventory(report):
    names = ["É", "É", "\tÉ", " é", "E\N{COMBINING ACUTE ACCENT}", "", None]
    quotes = [*(row(name, day=None) for name in names), row("É", commodity="Beans")]
    result = report(
        "county_inventory", "É", proxy_prices=quotes, county_centroids=[("É", 0, 0)]
    )
    expected = [
        ("É", 2, "exact", True),
        ("\tÉ", 1, "padded", True),
        (" é", 1, "other_case", False),
        (names[4], 1, "none", False),
        ("", 1, "none", False),
    ]
    assert_same_rows(result, [("proxy", *values) for values in expected])


def test_feed_preview(report):
    earlier_timestamp = datetime(2025, 1, 1)
    quotes = [row(name) for name in (None, "a", "B", "B", "b")]
    quotes += [
        row("z", received_at=earlier_timestamp),
        row("A", commodity=None, received_at=earlier_timestamp),
    ]
    result = report("feed_preview", proxy_prices=quotes, target_prices=[row(None)])
    first_five = [
        ("proxy", row_no, name) for row_no, name in enumerate("zBBab", start=1)
    ]
    assert_same_rows(
        result.select("feed", "row_no", "county"), [*first_five, ("target", 1, None)]
    )


def test_county_series(report):
    quotes = [
        row("B", price=2),
        row("B", price=2),
        row(" B", "2025-01-12", 8),
        row("B", price="-"),
    ]
    quotes += [row("b"), row("B", day="soon"), row("B", week(1), "-")]
    result = report("county_series", options={"county": "B"}, proxy_prices=quotes)
    expected = [
        ("proxy", week(0), 4, 4.0, 2.0, 8.0),
        ("proxy", week(1), 1, None, None, None),
    ]
    assert_same_rows(result, expected)
    assert report(
        "county_series", options={"county": "C"}, proxy_prices=quotes
    ).isEmpty()


def test_coverage(report):
    quotes = [
        row(day="2025-01-08"),
        row(day="2025-01-08"),
        row(day="2025-02-02", price="-"),
    ]
    result = report(
        "coverage", "AB", proxy_prices=quotes, target_prices=[row(day=""), row("C")]
    )
    assert_same_rows(result, [("proxy", "A", week(0), week(3), 2)])


def test_template_check(report):
    ids = ["A_Week_48", "A_Week_1", "A_Week_02", "a_Week_7_Week_49", "A_Week_100"]
    result = report(
        "template_check", forecast_template=[(row_id, 0, 0) for row_id in ids]
    )
    expected = [
        ("A_Week_48", "A", 48, "ok"),
        ("A_Week_1", "A", 1, "ok"),
        ("A_Week_02", "A", 2, "unexpected"),
        ("a_Week_7_Week_49", "a_Week_7", 49, "unexpected"),
        ("A_Week_100", None, None, "unexpected"),
        *(
            (f"A_Week_{week_no}", "A", week_no, "missing")
            for week_no in (49, 50, 51, 52, 2)
        ),
    ]
    assert_same_rows(result, expected)


def test_release_audit(report):
    releases = [
        ("2025-02", "A", 3600, 90, 40),
        ("2025-02", " A", 3600, 90, 41),
        ("2025-02", "B", 3600, 0, math.nan),
        ("2025-02", "C", None, 90, 40),
        ("2025-53", "A", 900, 90, 40),
        (None, "A", 3600, 90, 40),
    ]
    result = report(
        "release_audit", "AB", weekly_releases=[(*values, NOON) for values in releases]
    )
    expected = [
        ("2025-02", date(2025, 1, 6), 4, 1, 2, 1, 1, 1),
        ("2025-53", None, 1, 1, 0, 0, 1, None),
        ("", None, 1, 1, 0, 0, 0, None),
    ]
    assert_same_rows(result, expected)


def test_feed_reject_report(report):
    cases = {
        "no_commodity": [row(None, commodity=None)],
        "other_commodity": [row(None, commodity="white_maize")],
        "no_county": [row(None, day=None)],
        "unrequested_county": [row("", day=None), row("a")],
        "no_date": [row(day=None, price="-"), row(day="")],
        "bad_date": [row(day="2025-02-30")] * 3,
        "no_price": [row(price="3,420")],
        "ok": [row(" A"), row(price=0)],
    }
    result = report("feed_reject_report", target_prices=sum(cases.values(), []))
    assert_same_rows(
        result, [("target", outcome, len(rows)) for outcome, rows in cases.items()]
    )


def test_baseline_scores(report):
    quotes = weekly([12, 12, 12])
    trades = weekly([10, 11, 19]) + weekly([1, 2], "B")
    result = report("baseline_scores", "AB", proxy_prices=quotes, target_prices=trades)
    mean_baselines = [f"target_mean_{window_size}" for window_size in (4, 8, 12)]
    expected = [
        ("proxy_smooth", 2, 4.0, 5.0, 4.5),
        ("target_lag1", 2, 4.5, 5.700877, 5.100439),
        *((name, 2, 4.75, 6.051859, 5.400930) for name in mean_baselines),
    ]
    assert_same_rows(result, expected, tolerance=1e-6)
    expected_without_targets = [(name, 0, None, None, None) for name, *_ in expected]
    assert_same_rows(
        report("baseline_scores", proxy_prices=quotes), expected_without_targets
    )


def test_outer_join_gain(report):
    result = report(
        "outer_join_gain",
        "ABC",
        proxy_prices=weekly([5, ..., 5], first=1),
        target_prices=weekly([1, ..., 1, "-", 1, 1]) + weekly([1], "B"),
    )
    expected = [
        ("A", 4, 1, 1, 2, week(5), week(2)),
        ("B", 1, 0, None, None, week(0), None),
        ("C", 0, 0, None, None, None, None),
    ]
    assert_same_rows(result, expected)


def test_build_market_panel(report):
    quotes = weekly(["-", 3, ..., 9], "X", market="m") + weekly(
        [15], "X ", 3, market=" m"
    )
    quotes += (
        weekly(["-"], "X", market="M") + weekly([1], "X", market=" ") + weekly([1], "X")
    )
    expected = [
        ("X", "m", week(0), None, 3.0, 3.0, 3.0),
        ("X", "m", week(1), 3.0, 3.0, 3.0, 3.0),
        ("X", "m", week(2), None, 3.0, 6.0, 3.0),
        ("X", "m", week(3), 12.0, 12.0, 7.5, 6.0),
        ("X", "M", week(0), None, None, None, None),
    ]
    assert_same_rows(report("build_market_panel", proxy_prices=quotes), expected)


def test_suspect_price_weeks(report):
    quotes = weekly([30, 30, "-", 30, 90, 10, 9, 30]) + weekly([300], first=1)
    result = report(
        "suspect_price_weeks", proxy_prices=quotes, target_prices=weekly([400])
    )
    expected = [("proxy", week(1), 165.0, 30.0), ("proxy", week(6), 9.0, 30.0)]
    assert_same_rows(
        result.select("feed", "week_start", "price", "usual_price"), expected
    )
