"""Tests for global row numbers and exact quantiles across multiple partitions."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from graincast.operators import ordering
from graincast.sources.literals import create_literal_df

QUANTILE_LEVELS = [0, 0.1, 0.5, 0.9, 1]


def test_row_numbers_follow_sort_order_across_partitions(spark, many_partitions):
    df = spark.range(500).selectExpr("id * 37 % 500 AS value").repartition(5)
    numbered_df = ordering.with_global_row_number(df, [F.desc("value")])
    assert numbered_df.rdd.getNumPartitions() > 1
    assert numbered_df.collect() == [(499 - index, index + 1) for index in range(500)]


def test_row_numbers_have_no_gaps_when_all_rows_tie(spark, many_partitions):
    df = spark.range(50).selectExpr("id DIV 1000 AS value")
    numbered_rows = ordering.with_global_row_number(df, ["value"]).collect()
    assert [row.row_no for row in numbered_rows] == list(range(1, 51))
    assert ordering.with_global_row_number(df.limit(0), ["value"]).collect() == []


def test_strings_are_numbered_in_code_point_order(spark):
    names = ["Z", "a", "é", "\N{FULLWIDTH TILDE}", "\N{EAR OF MAIZE}"]
    df = create_literal_df(spark, [(name,) for name in reversed(names)], "name string")
    assert [
        row.name for row in ordering.with_global_row_number(df, ["name"]).collect()
    ] == names


@pytest.mark.parametrize("buckets_per_range", [ordering.BUCKETS_PER_RANGE, 8])
def test_quantiles_are_exact_for_any_distribution(
    spark, monkeypatch, buckets_per_range
):
    monkeypatch.setattr(ordering, "BUCKETS_PER_RANGE", buckets_per_range)
    rng = np.random.default_rng(3)
    groups = {
        "even count": [1, 2, 3, 10],
        "one value": [-7.5],
        "both signs": rng.normal(0, 30, 5000),
        "narrow": 40 + rng.random(6000) * 1e-9,
        "one value holds a third": [*rng.normal(40, 0.01, 4000), *[40] * 2000],
        "many magnitudes": 10.0 ** rng.uniform(-300, 300, 1000),
        "zeros": [0.0, -0.0, 0.0, 5e-324],
    }
    rows = [(name, float(value)) for name, values in groups.items() for value in values]
    rows += [("even count", None), ("only nulls", None)]
    df = create_literal_df(spark, rows, "name string, value double")
    quantiles_by_group = ordering.compute_exact_quantiles(
        df, "name", "value", QUANTILE_LEVELS
    )
    assert quantiles_by_group.keys() == groups.keys()
    for name, quantiles in quantiles_by_group.items():
        assert quantiles == pytest.approx(
            np.quantile(groups[name], QUANTILE_LEVELS), rel=1e-15, abs=1e-320
        )


def test_quantiles_reject_non_finite_values(spark):
    df = create_literal_df(
        spark, [(1, 2.0), (1, float("nan"))], "step int, value double"
    )
    with pytest.raises(ValueError, match="finite"):
        ordering.compute_exact_quantiles(df, "step", "value", [0.5])
