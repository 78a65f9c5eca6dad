"""Partition documents into equal-sized shards of similar documents using a k-d tree.

Each leaf is a shard. A node spanning several shards is split along its widest metadata dimension
at the byte-weighted median. (For an odd number of shards, the split moves by half a shard.) All
nodes on a level are split together. Their medians are found by iteratively refining histograms over
a materialized metadata table, so the tree is built without sorting or shuffling any rows.

Each row has one sort key per dimension: its coordinate, then a hash of its group, then a hash of
its id. Ties in the metadata therefore never prevent a split, and each group is contiguous.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from graincast.llm.frames import (
    array_literal,
    hash_bits,
    add_row_index,
    unique_column_name,
    text_bytes,
    unit_hash,
)
from graincast.sources.filesystem import PathLike
from graincast.sources.scratch import materialize

# Bytes per record for the id or length stored alongside its text.
RECORD_OVERHEAD = 8
# Approximate cap on histogram bins per median search pass. Each node is allowed at least 16.
MAX_HISTOGRAM_CELLS = 2**16
# Slots are numbered in buckets (runs): approximate maximum bytes per bucket, and minimum count.
RUN_BYTES, MIN_RUNS = 2**25, 1024

_COORDINATE_BITS = 16
_GROUP_BITS = 22
_ID_BITS = 24
_TIE_BITS = _GROUP_BITS + _ID_BITS


def record_size() -> Column:
    """Return the number of bytes a document occupies in a shard."""
    return text_bytes() + RECORD_OVERHEAD


def text_dimensions() -> list[Column]:
    """Return dimensions derived only from the text: length, line length and bytes per character."""
    size = text_bytes()
    n_lines = size - text_bytes(F.replace("text", F.lit("\n"))) + 1
    return [
        F.log1p(size),
        F.log1p(size / n_lines),
        F.try_divide(size, F.length("text")),
    ]


def shard_documents(
    docs: DataFrame,
    dimensions: Sequence[Column | str],
    *,
    target_bytes: int | None = None,
    shards: int | None = None,
    size: Column | None = None,
    group: Column | str = "text",
    tolerance: float = 0.005,
    whole_share: float = 0.5,
) -> DataFrame:
    """Add each row's ``shard`` and its ``slot`` within it, both zero-based. Slots are contiguous.

    Pass either ``target_bytes`` per shard or the number of ``shards``. A row's ``size`` defaults to
    :func:`record_size`. If ``size`` and ``group`` are provided, no text column is required.

    Numeric dimensions are min-max scaled, with null, NaN and infinity mapped to the minimum. Other
    dimensions are treated as categorical.

    Rows with the same ``group`` and dimension values share a shard, unless their total size exceeds
    ``whole_share`` of a shard. Each split deviates from its ideal position by at most ``tolerance``
    of a shard, or half the largest record or unsplit group. Duplicate rows are treated as a single
    record; to spread them across shards, see :func:`shard_in_order`. The order within a shard is
    pseudo-random and deterministic.

    All rows are preserved intact, regardless of nulls or text length. Only existing ``shard`` and
    ``slot`` columns are overwritten. Too few rows leave some shards empty, and empty input returns
    no rows.
    """
    if not dimensions:
        raise ValueError("Sharding needs at least one dimension.")
    point = _point(docs, dimensions, group)
    points, tree, total_bytes = _build_kd_tree(
        docs, point, size, target_bytes, shards, tolerance, whole_share
    )
    buckets_per_shard = math.ceil(max(total_bytes / RUN_BYTES, MIN_RUNS) / tree.shards)
    return _assign_shard_slots(docs, point, points, tree, buckets_per_shard)


def shard_in_order(
    docs: DataFrame,
    *,
    target_bytes: int | None = None,
    shards: int | None = None,
    size: Column | None = None,
    tolerance: float = 0.005,
) -> DataFrame:
    """Shard like :func:`shard_documents`, using the stored row order as the only dimension.

    Shards and slots preserve that order, so a shuffled corpus stays shuffled and copies of a
    document keep their spacing. The text is not shuffled again.
    """
    index_col = unique_column_name(docs, "place")
    indexed = add_row_index(docs, index_col)
    point = F.expr(
        f"named_struct('values', array(double({index_col})), 'tie', {index_col})"
    )
    _, tree, _ = _build_kd_tree(
        indexed, point, size, target_bytes, shards, tolerance, whole_share=0
    )
    shard_offsets = array_literal([cut % 2**_TIE_BITS for cut in tree.cuts], "bigint")
    sharded = indexed.withColumn("shard", tree.descend(point, tree.depth)["first"])
    return sharded.withColumn(
        "slot", F.col(index_col) - shard_offsets[F.col("shard")]
    ).drop(index_col)


def write_shards(sharded: DataFrame, path: PathLike) -> None:
    """Write Parquet to a new ``path``, partitioned by shard, with each file sorted by slot."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        str(path)
    )


class KdTree:
    """The split points between consecutive shards, traversed like a binary search.

    The node covering shards ``first`` to ``end - 1`` splits at boundary ``(first + end) // 2``. A
    row falls to the right of boundary ``b`` if its key along ``axes[b]`` is at least ``cuts[b]``.
    """

    def __init__(
        self, shards: int, ranges: list[tuple[float | None, float | None]]
    ) -> None:
        self.shards = shards
        self.ranges = ranges
        self.depth = (shards - 1).bit_length()
        self.axes = [0] * shards
        self.cuts = [0] * shards

    def descend(self, point: Column, levels: int) -> Column:
        """Return a point's node at depth ``levels`` (``first``, ``end``) and its sort ``keys``."""
        axes = array_literal(self.axes, "int")
        cuts = array_literal(self.cuts, "bigint")

        def make_node(first: Column, end: Column, keys: Column) -> Column:
            return F.struct(first.alias("first"), end.alias("end"), keys.alias("keys"))

        def select_child(parent: Column, _: Column) -> Column:
            first = parent["first"]
            end = parent["end"]
            keys = parent["keys"]
            boundary = F.shiftright(first + end, 1)
            is_right = (boundary == first) | (keys[axes[boundary]] >= cuts[boundary])
            return F.when(is_right, make_node(boundary, end, keys)).otherwise(
                make_node(first, boundary, keys)
            )

        root = make_node(F.lit(0), F.lit(self.shards), self._keys(point))
        return F.aggregate(F.array_repeat(F.lit(0), levels), root, select_child)

    def _keys(self, point: Column) -> Column:
        keys = []
        for axis, (low, high) in enumerate(self.ranges):
            coordinate = F.lit(0).cast("long")
            if low != high:
                scaled = (point["values"][axis] / 2 - low / 2) / (high / 2 - low / 2)
                coordinate = F.coalesce(
                    F.floor(scaled * (2**_COORDINATE_BITS - 1)), coordinate
                )
            keys.append(F.shiftleft(coordinate, _TIE_BITS) + point["tie"])
        return F.array(*keys)


@dataclass(frozen=True)
class _ShardSizeTarget:
    """Target shard size, split tolerance and maximum size of an unsplit group, all in bytes."""

    shard_bytes: float
    slack: float
    whole_bytes: float


@dataclass
class _MedianSearch:
    """Search state for a node's split, ``wanted`` bytes into the key range ``low`` to ``high``."""

    low: int
    high: int
    wanted: float
    splits_group: bool = False
    cut: int | None = None

    def shift(self, bin_bits: int) -> int:
        """Return the right shift that maps a key to its bin. Bins initially hold whole groups."""
        min_shift = max((self.high - self.low).bit_length() - bin_bits, 0)
        return min_shift if self.splits_group else max(min_shift, _ID_BITS)

    def narrow(
        self, bins: list[tuple[int, int, int]], target: _ShardSizeTarget
    ) -> None:
        """Narrow to the bin (low, high, bytes) holding the split; stop if an edge is acceptable."""
        bins = sorted(bins)
        offsets = list(accumulate((size for *_, size in bins[:-1]), initial=0))
        bin_index = max(bisect_left(offsets, self.wanted) - 1, 0)
        self.low, self.high, size = bins[bin_index]
        self.wanted -= offsets[bin_index]
        error_bytes, edge = min(
            (self.wanted, self.low), (size - self.wanted, self.high + 1)
        )
        is_single_group = self.low >> _ID_BITS == self.high >> _ID_BITS
        keep_together = (
            is_single_group and not self.splits_group and size <= target.whole_bytes
        )
        if error_bytes <= target.slack or keep_together or self.low == self.high:
            self.cut = edge
        self.splits_group = is_single_group


def _point(
    docs: DataFrame, dimensions: Sequence[Column | str], group: Column | str
) -> Column:
    values = []
    for dimension in dimensions:
        column = F.col(dimension) if isinstance(dimension, str) else dimension
        if isinstance(docs.select(column).schema[0].dataType, NumericType):
            number = column.cast("double")
            # Multiplying by zero turns infinity into NaN.
            values.append(F.nanvl(number + number * 0, F.lit(None)))
        else:
            values.append(unit_hash(column))
    tiebreaker = F.shiftleft(hash_bits(_GROUP_BITS, group), _ID_BITS) + hash_bits(
        _ID_BITS, "doc_id"
    )
    return F.struct(F.array(*values).alias("values"), tiebreaker.alias("tie"))


def _build_kd_tree(
    docs: DataFrame,
    point: Column,
    size: Column | None,
    target_bytes: int | None,
    shards: int | None,
    tolerance: float,
    whole_share: float,
) -> tuple[DataFrame, KdTree, int]:
    """Return the materialized points and sizes of all rows, their k-d tree and the total size."""
    if (target_bytes is None) == (shards is None) or (target_bytes or shards or 0) < 1:
        raise ValueError(
            "Give either a positive target_bytes or a positive number of shards."
        )
    size = record_size() if size is None else F.greatest(size, F.lit(0))
    points = materialize(docs.select(point.alias("point"), size.alias("size")))
    by_axis = points.select(F.posexplode("point.values"), "size").groupBy("pos")
    axis_stats = sorted(
        by_axis.agg(F.min("col"), F.max("col"), F.sum("size")).collect()
    )
    total_bytes = axis_stats[0][-1] if axis_stats else 0

    n_shards = shards or max(math.ceil(total_bytes / target_bytes), 1)
    tree = KdTree(
        n_shards, [(low, high) for _, low, high, _ in axis_stats] or [(None, None)]
    )
    target = _ShardSizeTarget(
        total_bytes / n_shards,
        tolerance * total_bytes / n_shards,
        whole_share * total_bytes / n_shards,
    )
    for level in range(tree.depth):
        _split_level(tree, level, points, target)
    return points, tree, total_bytes


def _split_level(
    tree: KdTree, level: int, points: DataFrame, target: _ShardSizeTarget
) -> None:
    """Choose the split axis and split point for every node on one level."""
    node_points = points.select(
        "size", F.inline(F.array(tree.descend(F.col("point"), level)))
    )
    searches: dict[int, _MedianSearch] = {}
    bytes_before = 0
    for node in _collect_node_stats(node_points, len(tree.ranges)):
        if node.end - node.first > 1:
            boundary = (node.first + node.end) // 2
            extents = zip(node.lows, node.highs, strict=True)
            widths = [(high >> _TIE_BITS) - (low >> _TIE_BITS) for low, high in extents]
            axis = tree.axes[boundary] = widths.index(max(widths))
            # Target the boundary's global byte offset so that split errors do not accumulate.
            target_offset = boundary * target.shard_bytes - bytes_before
            searches[boundary] = _MedianSearch(
                node.lows[axis], node.highs[axis], target_offset
            )
        bytes_before += node.size

    while pending := {boundary: s for boundary, s in searches.items() if s.cut is None}:
        for boundary, bins in _histograms(node_points, tree, pending).items():
            searches[boundary].narrow(bins, target)
    for boundary, search in searches.items():
        tree.cuts[boundary] = search.cut


def _collect_node_stats(node_points: DataFrame, n_dimensions: int) -> list[Row]:
    keys = [F.col("keys")[axis] for axis in range(n_dimensions)]
    nodes = node_points.groupBy("first", "end").agg(
        F.sum("size").alias("size"),
        F.array(*map(F.min, keys)).alias("lows"),
        F.array(*map(F.max, keys)).alias("highs"),
    )
    return sorted(nodes.collect())


def _histograms(
    node_points: DataFrame, tree: KdTree, searches: dict[int, _MedianSearch]
) -> dict[int, list[tuple[int, int, int]]]:
    """Compute histogram bins (low, high, bytes) over each pending boundary's candidate keys."""
    bin_bits = min(max((MAX_HISTOGRAM_CELLS // len(searches)).bit_length() - 1, 4), 12)
    ranges: list[dict | None] = [None] * tree.shards
    for boundary, search in searches.items():
        bounds = {
            "low": search.low,
            "high": search.high,
            "shift": search.shift(bin_bits),
        }
        ranges[boundary] = {"axis": tree.axes[boundary], **bounds}
    boundary = F.shiftright(F.col("first") + F.col("end"), 1)
    range_lookup = array_literal(
        ranges, "struct<axis: int, low: bigint, high: bigint, shift: int>"
    )
    key_range = range_lookup[boundary]
    key = F.col("keys")[key_range["axis"]]
    candidates = node_points.filter(
        (boundary > F.col("first")) & key.between(key_range["low"], key_range["high"])
    )
    bin_id = F.call_function("shiftright", key, key_range["shift"])
    keyed = candidates.select(
        boundary.alias("border"), bin_id.alias("cell"), key.alias("key"), "size"
    )
    bin_stats = keyed.groupBy("border", "cell").agg(
        F.min("key"), F.max("key"), F.sum("size")
    )
    bins = defaultdict(list)
    for boundary_id, _, low, high, size in bin_stats.collect():
        bins[boundary_id].append((low, high, size))
    return bins


def _assign_shard_slots(
    docs: DataFrame,
    point: Column,
    points: DataFrame,
    tree: KdTree,
    buckets_per_shard: int,
) -> DataFrame:
    """Number rows within each bucket, offset by the row count of the shard's earlier buckets."""
    point_col, bucket_col, join_key, offset_col, dup_index_col = (
        unique_column_name(docs, prefix)
        for prefix in ("point", "run", "owner", "first_slot", "repeat")
    )

    def get_bucket(row_point: Column) -> Column:
        shard = tree.descend(row_point, tree.depth)["first"].cast("long")
        return shard * buckets_per_shard + F.pmod(
            F.xxhash64(row_point["tie"]), F.lit(buckets_per_shard)
        )

    def get_shard(bucket_id_col: str) -> Column:
        return F.floor(F.col(bucket_id_col) / buckets_per_shard).cast("int")

    bucket_counts = (
        points.select(get_bucket(F.col("point")).alias("run")).groupBy("run").count()
    )
    running_count = F.sum("count").over(
        Window.partitionBy(get_shard("run")).orderBy("run")
    )
    offsets = materialize(
        bucket_counts.select("run", running_count - F.col("count")).toDF(
            join_key, offset_col
        )
    )

    bucketed = docs.withColumn(point_col, point).withColumn(
        bucket_col, get_bucket(F.col(point_col))
    )
    bucketed = bucketed.withColumn(point_col, F.col(point_col)["tie"])
    bucketed = bucketed.join(offsets, F.col(bucket_col) == F.col(join_key), "left")
    # Index duplicate rows so that they hash to different positions within their bucket.
    row_window = Window.partitionBy(bucket_col).orderBy(point_col, "doc_id")
    numbered = bucketed.withColumn(
        dup_index_col, F.row_number().over(row_window) - F.rank().over(row_window)
    )
    slot_window = Window.partitionBy(bucket_col).orderBy(
        F.xxhash64(point_col, "doc_id", dup_index_col), "doc_id"
    )
    slot = F.col(offset_col) + F.row_number().over(slot_window) - 1
    sharded = numbered.withColumns({"shard": get_shard(bucket_col), "slot": slot})
    return sharded.drop(point_col, bucket_col, join_key, offset_col, dup_index_col)
