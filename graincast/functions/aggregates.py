"""Aggregates for counts, correlation and forecast errors. All support map-side aggregation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from graincast.functions.numeric import TOLERANCE

MIN_PAIRS = 3

# Distinct counts use HyperLogLog sketches with 2^14 buckets, giving a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14


def estimate_distinct(*keys: str) -> Column:
    """Estimate the number of distinct keys. Duplicates and row order do not affect the result."""
    sketch = F.hll_sketch_agg(F.xxhash64(*keys), DISTINCT_SKETCH_BITS)
    # Union the sketch with itself: an unmerged sketch uses an order-dependent running estimate.
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))


def varies(value: Column) -> Column:
    """Check whether the group's values differ by more than floating-point summation error."""
    return F.max(value) - F.min(value) >= TOLERANCE


def safe_corr(x: Column, y: Column, n_rows: Column | None = None) -> Column:
    """Return the Pearson correlation, or null for too few rows, any null or a constant column.

    Spark's built-in ``corr`` skips incomplete pairs and fails on a constant column in ANSI mode.
    To correlate a subset of rows, pass its count as ``n_rows``. Both ``x`` and ``y`` must be null
    in the excluded rows.
    """
    n_rows = F.count("*") if n_rows is None else n_rows
    is_defined = (
        (n_rows >= MIN_PAIRS) & (F.count(x + y) == n_rows) & varies(x) & varies(y)
    )
    return F.when(
        is_defined, F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    )


def mean_absolute_error(error: Column) -> Column:
    """Compute the mean absolute error (MAE)."""
    return F.avg(F.abs(error))


def root_mean_squared_error(error: Column) -> Column:
    """Compute the root mean squared error (RMSE)."""
    return F.sqrt(F.avg(error * error))


def error_metrics(error: Column, rmse_error: Column | None = None) -> list[Column]:
    """Return the aggregates ``n``, ``mae``, ``rmse`` and ``score`` (the mean of MAE and RMSE).

    Null errors indicate incomplete pairs and are excluded. Use ``rmse_error`` for submissions with
    a separate prediction for each metric.
    """
    mae = mean_absolute_error(error)
    rmse = root_mean_squared_error(error if rmse_error is None else rmse_error)
    return [
        F.count(error).alias("n"),
        mae.alias("mae"),
        rmse.alias("rmse"),
        (0.5 * mae + 0.5 * rmse).alias("score"),
    ]
