"""Tests that each query with a reference SQL statement returns the same rows as that statement."""

import pytest

from graincast.queries.catalogue import discover_queries
from graincast.queries.statements import list_statement_names
from tests.support.tables import assert_same_rows

QUERIES = discover_queries()


@pytest.mark.parametrize(
    "name", [name for name in list_statement_names() if name in QUERIES]
)
def test_query_matches_reference_sql(query, tables, name):
    expected = tables.rows(name)
    result = query(name)
    assert tuple(result[0].asDict()) == expected[0]._fields
    assert_same_rows(result, expected)


@pytest.mark.parametrize(
    "name", ["feed_reject_report", "build_features", "release_audit"]
)
def test_query_matches_reference_sql_on_sample_data(spark, sample, name):
    assert_same_rows(QUERIES[name](spark, sample.folder), sample.rows(name))


def test_panel_update_matches_diff_of_two_full_builds(query, tables):
    def has_changed(old, new):
        return old != new and (old is None or new is None or abs(new - old) > 1e-9)

    previous_tables = tables.with_feed_rows("received_at < DATE '2025-07-01'")
    previous_prices = {row[:2]: row[2:] for row in previous_tables.rows("build_panel")}
    expected = []
    for row in tables.rows("build_panel"):
        key, prices = row[:2], row[2:]
        if key not in previous_prices:
            expected.append((*key, "inserted", *prices, None, None, None))
        elif any(map(has_changed, previous_prices[key], prices)):
            expected.append((*key, "updated", *prices, *previous_prices[key]))
    assert_same_rows(query("panel_update"), expected)
