"""Helpers for querying a data folder with DuckDB and comparing results row by row."""

import math
from collections import namedtuple

import duckdb
from pyspark.sql import DataFrame

from graincast.queries.statements import statement


class Tables:
    """DuckDB views over the Parquet tables in a data folder.

    Each keyword argument overrides a table with SQL that refers to the source as ``original``.
    """

    def __init__(self, folder, **overrides):
        self.path = folder
        self.folder = str(folder)
        self._results = {}
        self._connection = duckdb.connect()
        for file in sorted(
            folder.glob("*.parquet"), key=lambda file: file.stem in overrides
        ):
            source = f"'{file / '*.parquet' if file.is_dir() else file}'"
            query = overrides.get(file.stem, "FROM original").replace(
                "original", source
            )
            self._connection.execute(f"CREATE VIEW {file.stem} AS {query}")

    def replacing(self, **overrides):
        return Tables(self.path, **overrides)

    def with_feed_rows(self, condition):
        """Return the folder's tables with both feeds filtered by an SQL condition."""
        query = f"FROM original WHERE {condition}"
        return self.replacing(proxy_prices=query, target_prices=query)

    def with_releases_as_trades(self, last_week="9999-01-01"):
        """Return the folder's tables with releases through ``last_week`` appended as trades."""
        return self.replacing(target_prices=f"""
                FROM original UNION ALL BY NAME
                SELECT
                    county, commodity_classification, week_start::VARCHAR AS price_date,
                    price::VARCHAR AS wholesale, published_at AS received_at
                FROM ({statement("conform_releases")}) WHERE week_start <= DATE '{last_week}'
            """)

    def sql(self, query):
        """Run an SQL query and return its rows as named tuples."""
        relation = self._connection.sql(query)
        row_type = namedtuple("Row", relation.columns)
        return [row_type(*values) for values in relation.fetchall()]

    def rows(self, name):
        """Return the rows of one of the library's SQL statements, caching the result."""
        if name not in self._results:
            self._results[name] = self.sql(statement(name))
        return self._results[name]


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that two results contain the same rows, including duplicates, in any order."""
    actual = _sorted_rows(actual)
    expected = _sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        pairs = zip(actual_row, expected_row, strict=True)
        assert all(
            _values_match(a, b, tolerance) for a, b in pairs
        ), f"found {actual_row}, wanted {expected_row}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, wanted {len(expected)}"


def _sorted_rows(rows):
    def sort_key(row):
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [
            f"{value + 0.0:020.4f}" for value in row if isinstance(value, float)
        ]

    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=sort_key,
    )


def _values_match(a, b, tolerance):
    if isinstance(a, float) and isinstance(b, float):
        both_nan = math.isnan(a) and math.isnan(b)
        return both_nan or math.isclose(a, b, rel_tol=1e-12, abs_tol=tolerance)
    return type(a) is type(b) and a == b
