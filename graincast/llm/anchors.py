"""Hamming-distance similarity join of 64-bit fingerprints using anchor points (Afrati et al. 2014).

The anchors are the codewords of a covering code, so every word has a *home* anchor within the
covering radius. Each word is replicated to every anchor within that radius plus the threshold,
which guarantees that all its neighbours reach its home anchor and are compared with it there.

Covering all 64 bits would take thousands of replicas. Instead, the bits are split into blocks with
sum(threshold + 1) above the maximum distance, so any matching pair is within the threshold in at
least one block. Each block is covered by a Hamming code of radius 1. For a distance of 4 this
produces 39 replicas and compares one in 20,000 pairs of unrelated fingerprints. Above a few hundred
million fingerprints, two wider blocks are cheaper: 235 replicas and one in a million pairs.

Skewed anchors are split into tiles that are distributed across tasks, and tasks emit spanning stars
instead of all matching pairs. Both optimisations preserve connectivity.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import reduce
from itertools import accumulate, combinations
from operator import xor

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graincast.llm.batches import rebatch_by_cell
from graincast.llm.components import EDGE_SCHEMA, build_star_edges
from graincast.llm.frames import array_literal, broadcast_if_small
from graincast.sources.scratch import materialize

_MAX_PAIRS_PER_BATCH = 2**20
_REPLICAS_PER_TASK = 2**24
# Shuffling and sorting one fingerprint replica costs about as much as this many comparisons.
_COMPARISONS_PER_REPLICA = 100


@dataclass(frozen=True)
class BitBlock:
    """A range of ``width`` bits from ``first_bit``, with a Hamming distance ``threshold``."""

    threshold: int
    width: int
    first_bit: int = 0

    @property
    def reach(self) -> int:
        """Covering radius plus threshold. At threshold 0 every word is its own anchor."""
        return self.threshold + 1 if self.threshold else 0

    @property
    def meeting_chance(self) -> float:
        """Probability that a random word is replicated to another word's home anchor."""
        return (
            sum(math.comb(self.width, flips) for flips in range(self.reach + 1))
            / 2**self.width
        )

    @property
    def copies(self) -> float:
        """Replication factor: the expected number of anchors a random word is sent to."""
        return self.meeting_chance * 2**self.width / (max(self.checks().values()) + 1)

    def checks(self) -> dict[int, int]:
        """Map bits to parity-check matrix columns. All syndromes occur, so the radius is 1."""
        num_syndromes = 2 ** ((self.width + 1).bit_length() - 1) - 1
        return {
            self.first_bit + offset: offset % num_syndromes + 1 if self.threshold else 0
            for offset in range(self.width)
        }

    def ways_to_anchors(self) -> list[list[int]]:
        """Return, per syndrome, the XOR masks from a word to each anchor in reach, home first."""
        checks = self.checks()
        masks: list[list[int]] = [[] for _ in range(max(checks.values()) + 1)]
        for flips in range(self.reach + 1):
            for bits in combinations(checks, flips):
                masks[reduce(xor, (checks[bit] for bit in bits), 0)].append(
                    _bit_mask(bits)
                )
        return masks

    def syndrome(self, fingerprint: Column) -> Column:
        """Compute the syndrome (failed parity checks) of a fingerprint's bits in this block."""
        checks = self.checks()
        syndrome = F.lit(0)
        for row in range(max(checks.values()).bit_length()):
            parity_mask = _bit_mask(
                bit for bit, column in checks.items() if column >> row & 1
            )
            syndrome += F.shiftleft(
                F.bit_count(fingerprint.bitwiseAND(parity_mask)) % 2, row
            )
        return syndrome


def partition_bits(max_distance: int, num_blocks: int) -> list[BitBlock]:
    """Split the 64 bits into blocks with roughly equal collision probabilities.

    Fewer blocks mean more replicas and fewer comparisons.
    """
    if not 1 <= num_blocks <= max_distance + 1 <= 64:
        raise ValueError("The distance must be 0 to 63, with 1 to distance + 1 blocks.")
    blocks = [BitBlock((max_distance - i) // num_blocks, 1) for i in range(num_blocks)]
    for _ in range(64 - num_blocks):
        worst_idx = max(range(num_blocks), key=lambda i: blocks[i].meeting_chance)
        blocks[worst_idx] = replace(
            blocks[worst_idx], width=blocks[worst_idx].width + 1
        )
    starts = accumulate((block.width for block in blocks[:-1]), initial=0)
    return [
        replace(block, first_bit=start)
        for block, start in zip(blocks, starts, strict=True)
    ]


def choose_block_count(max_distance: int, num_fingerprints: int) -> int:
    """Return the lowest-cost block count among those with thresholds of about 1 or more."""

    def estimate_cost(num_blocks: int) -> float:
        return sum(
            block.copies * _COMPARISONS_PER_REPLICA
            + block.meeting_chance * num_fingerprints
            for block in partition_bits(max_distance, num_blocks)
        )

    return min(range(1, max_distance // 2 + 2), key=estimate_cost)


def link_fingerprints(
    fingerprints: DataFrame,
    max_distance: int,
    num_blocks: int | None = None,
    tile_size: int = 2048,
) -> DataFrame:
    """Return edges that connect distinct ``fingerprint`` values within ``max_distance``.

    The edges form the same connected components as the full set of matching pairs.
    ``fingerprints`` should be materialized. ``num_blocks`` (default: :func:`choose_block_count`)
    and ``tile_size`` affect cost but not connectivity.
    """
    count = fingerprints.count()
    fingerprint = F.col("fingerprint")
    blocks = partition_bits(
        max_distance, num_blocks or choose_block_count(max_distance, count)
    )
    flip_masks, block_structs = [], []
    for block in blocks:
        word = fingerprint.bitwiseAND(_bit_mask(block.checks()))
        coset = block.syndrome(fingerprint)
        block_structs.append(
            F.struct(word.alias("word"), (coset + len(flip_masks)).alias("coset"))
        )
        flip_masks += block.ways_to_anchors()
    # Each small input row fans out into many replicas, so size tasks by their output.
    num_tasks = math.ceil(
        count * sum(block.copies for block in blocks) / _REPLICAS_PER_TASK
    )
    num_tasks = max(
        num_tasks, fingerprints.sparkSession.sparkContext.defaultParallelism
    )
    repartitioned = fingerprints.repartition(num_tasks, "fingerprint")
    words = repartitioned.select("fingerprint", F.inline(F.array(*block_structs)))

    def replicate_to_anchors(df: DataFrame, payload_col: str) -> DataFrame:
        flips = F.posexplode(array_literal(flip_masks, "array<bigint>")[F.col("coset")])
        exploded = df.select(payload_col, "word", flips.alias("way", "flips"))
        return exploded.selectExpr(
            payload_col, "word ^ flips AS anchor", "way = 0 AS at_home"
        )

    # Estimate skew from frequent words only: even combined, rare words add little to an anchor.
    frequent_words = (
        words.groupBy("word", "coset").count().filter(F.col("count") > tile_size // 256)
    )
    tile_counts = (
        replicate_to_anchors(frequent_words, "count")
        .groupBy("anchor")
        .agg(
            (F.floor(F.expr("sum(IF(at_home, count, 0))") / tile_size) + 1).alias(
                "tile_rows"
            ),
            (F.floor(F.sum("count") / tile_size) + 1).alias("tile_columns"),
        )
    )
    skewed_anchors = broadcast_if_small(
        materialize(tile_counts.filter("tile_columns > 1"))
    )
    tiled = _assign_tiles(replicate_to_anchors(words, "fingerprint"), skewed_anchors)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_cell(batches):
            yield from _link_within_cells(batch, max_distance)

    return (
        tiled.repartition("cell")
        .sortWithinPartitions("cell")
        .mapInArrow(compare, EDGE_SCHEMA)
    )


def _bit_mask(bits: Iterable[int]) -> int:
    """Return a signed 64-bit mask with the given bits set."""
    return sum(-(2**63) if bit == 63 else 2**bit for bit in bits)


def _assign_tiles(replicas: DataFrame, skewed_anchors: DataFrame) -> DataFrame:
    """Copy each replica to one column of its anchor's tile grid, and home replicas to a row too."""
    num_rows = F.coalesce("tile_rows", F.lit(1))
    num_cols = F.coalesce("tile_columns", F.lit(1))
    hashed_row = F.pmod(F.xxhash64("fingerprint"), num_rows)
    hashed_column = F.pmod(F.hash("fingerprint"), num_cols)
    last_step = num_rows - 1 + F.when(F.col("at_home"), num_cols - 1).otherwise(0)
    steps = F.explode(F.sequence(F.lit(0), last_step))
    exploded = replicas.join(skewed_anchors, "anchor", "left").withColumn("step", steps)

    step = F.col("step")
    row = F.when(step < num_rows, step).otherwise(hashed_row)
    column = (hashed_column + F.greatest(step - num_rows + 1, F.lit(0))) % num_cols
    tile = row * num_cols + column
    # Cell ID collisions are harmless: the colliding cells are compared as one.
    cell = F.when(tile == 0, F.col("anchor")).otherwise(F.xxhash64("anchor", tile))
    is_home = F.col("at_home") & (row == hashed_row)
    return exploded.select(cell.alias("cell"), "fingerprint", is_home.alias("at_home"))


def _link_within_cells(
    batch: pa.RecordBatch, max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Compare each home replica with every row in its cell, in bounded chunks of pairs."""
    cells = batch["cell"].to_numpy()
    fingerprints = batch["fingerprint"].to_numpy()
    home_indices = np.flatnonzero(batch["at_home"].to_numpy(zero_copy_only=False))
    cell_starts = np.searchsorted(cells, cells[home_indices], "left")
    cell_sizes = np.searchsorted(cells, cells[home_indices], "right") - cell_starts
    boundaries = (
        np.flatnonzero(np.diff(np.cumsum(cell_sizes) // _MAX_PAIRS_PER_BATCH)) + 1
    )
    for chunk in np.split(np.arange(len(home_indices)), boundaries):
        counts = cell_sizes[chunk]
        offsets = np.repeat(cell_starts[chunk] - (np.cumsum(counts) - counts), counts)
        left = np.repeat(fingerprints[home_indices[chunk]], counts)
        right = fingerprints[offsets + np.arange(len(offsets))]
        distances = np.bitwise_count((left ^ right).view(np.uint64))
        is_match = (distances > 0) & (distances <= max_distance)
        if is_match.any():
            yield build_star_edges(left[is_match], right[is_match])
