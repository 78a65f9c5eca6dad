"""Global row numbers and exact quantiles, without shuffling all rows into a single partition."""

from __future__ import annotations

import math
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Hashable, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graincast.sources.scratch import checkpoint

# Number of low bits in monotonically_increasing_id() that hold the row index within a partition.
_ROW_INDEX_BITS = 33

# Each pass of the quantile search splits a range of values into this many buckets.
BUCKETS_PER_RANGE = 4096
# The range is unknown on the first pass, which uses this many log-scale buckets per unit.
_BUCKETS_PER_LOG_UNIT = 128


def with_global_row_number(
    rows: DataFrame, order_by: Sequence[Column | str], name: str = "row_no"
) -> DataFrame:
    """Sort the rows and add a consecutive, 1-based global row number as column ``name``.

    Rows are numbered within each range partition, then offset by the sizes of earlier partitions.
    Sort keys must be deterministic across task retries, so materialize floating-point sums first.
    """
    sorted_df = checkpoint(
        rows.orderBy(*order_by).withColumn("_id", F.monotonically_increasing_id())
    )
    partition_id = F.shiftright("_id", _ROW_INDEX_BITS).cast("int")
    partition_sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (
            partition_sizes.get(index, 0)
            for index in range(max(partition_sizes, default=0))
        ),
        initial=1,
    )
    offsets_array = F.from_json(F.lit(str(list(offsets))), "array<bigint>")
    row_index = F.col("_id").bitwiseAND(2**_ROW_INDEX_BITS - 1)
    return sorted_df.withColumn(name, offsets_array[partition_id] + row_index).drop(
        "_id"
    )


class _Bucket(NamedTuple):
    """A group's histogram bucket from ``low`` to ``high``, with ``first_rank`` values below it."""

    group: Hashable
    low: float
    high: float
    size: int
    first_rank: int

    def value_at(self, rank: int) -> float | None:
        """Return the value at ``rank`` if the bucket's bounds determine it, otherwise None."""
        if self.low == self.high or rank == self.first_rank:
            return self.low
        return self.high if rank == self.first_rank + self.size - 1 else None


def compute_exact_quantiles(
    rows: DataFrame, group: str, value_col: str, probabilities: Sequence[float]
) -> dict[Hashable, list[float]]:
    """Compute exact, linearly interpolated quantiles of finite values for a few groups of any size.

    Spark's ``percentile`` gathers all of a group's values in one task. This function instead builds
    a histogram and repeatedly refines the buckets containing the target ranks until their values
    are known. Only bounded-size histograms are collected to the driver, and each pass narrows the
    search roughly a thousandfold. Nulls are ignored, and groups with no values are omitted.
    Every pass must see the same values, so ``rows`` should be materialized.
    """
    values = rows.select(
        F.col(group).alias("group"), F.col(value_col).cast("double").alias("value")
    )
    values = values.filter("value IS NOT NULL")
    log_step = F.floor(F.log(F.abs("value")) * _BUCKETS_PER_LOG_UNIT)
    log_bucket = F.signum("value") * F.exp(log_step / _BUCKETS_PER_LOG_UNIT)
    histograms = {
        key: _rank_buckets(key, counts, first_rank=0)
        for key, counts in _count_buckets(values, "group", log_bucket).items()
    }
    positions = {
        key: [
            probability * (sum(bucket.size for bucket in buckets) - 1)
            for probability in probabilities
        ]
        for key, buckets in histograms.items()
    }
    bucket_by_rank = {
        (key, rank): _find_bucket_for_rank(rank, histograms[key])
        for key in positions
        for position in positions[key]
        for rank in (math.floor(position), math.ceil(position))
    }
    while unresolved := {
        bucket
        for (_, rank), bucket in bucket_by_rank.items()
        if bucket.value_at(rank) is None
    }:
        sub_buckets = _split_buckets(values, list(unresolved))
        bucket_by_rank = {
            (key, rank): _find_bucket_for_rank(rank, sub_buckets.get(bucket, [bucket]))
            for (key, rank), bucket in bucket_by_rank.items()
        }

    def interpolate(key: Hashable, position: float) -> float:
        low, high = (
            bucket_by_rank[key, r].value_at(r)
            for r in (math.floor(position), math.ceil(position))
        )
        return low + (high - low) * (position % 1)

    return {
        key: [interpolate(key, position) for position in positions[key]]
        for key in positions
    }


def _split_buckets(
    values: DataFrame, buckets: list[_Bucket]
) -> dict[_Bucket, list[_Bucket]]:
    """Split each bucket into equal-width sub-buckets, or one per distinct value if it is small."""
    range_exprs = (
        F.when(
            (F.col("group") == F.lit(b.group)) & F.col("value").between(b.low, b.high),
            F.expr(
                f"struct({index} range, {b.low!r}D low, {b.high!r}D high, {b.size}L size)"
            ),
        )
        for index, b in enumerate(buckets)
    )
    # There are at most two ranges per group and quantile, and they do not overlap.
    matched_df = values.select("value", F.coalesce(*range_exprs).alias("own")).filter(
        "own IS NOT NULL"
    )
    flattened_df = matched_df.select("value", "own.*")
    equal_width_index = F.floor(
        F.expr("(value - low) / (high - low)") * BUCKETS_PER_RANGE
    )
    sub_bucket = F.when(F.col("size") <= BUCKETS_PER_RANGE, F.col("value")).otherwise(
        equal_width_index
    )
    counts = _count_buckets(flattened_df, "range", sub_bucket)
    return {
        bucket: _rank_buckets(bucket.group, counts[index], bucket.first_rank)
        for index, bucket in enumerate(buckets)
    }


def _count_buckets(
    values: DataFrame, key: str, bucket: Column
) -> dict[Hashable, list[tuple]]:
    histogram = values.groupBy(key, bucket).agg(
        F.min("value"), F.max("value"), F.count("*")
    )
    counts = defaultdict(list)
    for key_value, _, low, high, size in histogram.collect():
        counts[key_value].append((low, high, size))
    return counts


def _rank_buckets(
    group: Hashable, counts: list[tuple], first_rank: int
) -> list[_Bucket]:
    buckets = []
    for low, high, size in sorted(counts):
        if not (math.isfinite(low) and math.isfinite(high)):
            raise ValueError(f"Quantiles need finite values, but {group!r} has others.")
        buckets.append(_Bucket(group, low, high, size, first_rank))
        first_rank += size
    return buckets


def _find_bucket_for_rank(rank: int, buckets: list[_Bucket]) -> _Bucket:
    return buckets[
        bisect_right(buckets, rank, key=lambda bucket: bucket.first_rank) - 1
    ]
