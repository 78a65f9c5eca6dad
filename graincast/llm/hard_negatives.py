"""Hard negative mining for contrastive training.

A hard negative has a different label from the anchor but scores close to a positive. Rows that
outscore the positive are skipped, since they are likely to be mislabelled. Vectors are quantised
first, so scores are exact integers and rounding errors cannot affect ranks or score windows.

Anchors and candidates are partitioned into blocks of bounded size, and each pair of blocks forms a
tile. A tile returns only its top-k rows per anchor, found using the bounds from
:mod:`graincast.llm.anchor_tree`. The search is exact, and labels and vectors are never collected.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from graincast.errors import InputError
from graincast.llm.anchor_tree import (
    LabelledVectors,
    select_exact_dtype,
    score_near_windows,
)
from graincast.sources.scratch import materialize, materialize_with_metrics

# No score exceeds the largest squared norm, which must therefore fit in 64 bits.
_MAX_SQUARED_NORM = 0.999 * 2**63
_MIN_TILE_ROWS = 1024


@dataclass(frozen=True)
class MiningConfig:
    """Mining settings, including ``positives`` per anchor and ``negatives`` per positive.

    A negative must score from ``low_percent`` to ``high_percent`` of its positive, inclusive. A
    component ``x`` is quantised to ``floor(scale * x)``. Each block holds about ``block_values``
    components, which does not affect the result.
    """

    positives: int = 5
    negatives: int = 5
    low_percent: int = 80
    high_percent: int = 100
    scale: float = 256
    block_values: int = 2**21

    def __post_init__(self) -> None:
        if (
            min(self.positives, self.negatives, self.block_values) < 1
            or not self.scale > 0
        ):
            raise ValueError(
                "The counts, the scale and the size of a block must be positive."
            )
        if not 0 <= self.low_percent <= self.high_percent <= 100:
            raise ValueError(
                "The window must lie within 0 to 100 percent of a positive's score."
            )

    def window(self, positive_score: int) -> tuple[int, int]:
        """Return the (min, max) score for a negative, inverted if ``positive_score`` is below 0."""
        low = self.low_percent * positive_score
        high = self.high_percent * positive_score
        return -(-low // 100), high // 100


def mine_hard_negatives(
    embeddings_df: DataFrame, is_anchor: Column, mining: MiningConfig = MiningConfig()
) -> DataFrame:
    """Mine triplets for the anchors in a DataFrame of ``vec_id``, ``embedding`` and ``label``.

    Rows are ranked by descending inner product with the anchor, with ties broken by smaller id. An
    anchor's positives are the top other rows with the same label. Each positive's negatives are the
    top rows with a different label in its score window. If too few qualify, all are used. The result
    has anchor_id, positive_id, ``rank`` (from 1), negative_id, positive_score and negative_score.

    Rows with a null id, label or vector, or a null or non-finite component, are dropped. Shorter
    vectors, including empty ones, are zero-padded. Rows are deduplicated by id, keeping the smallest
    (label, vector). Other columns are used only by ``is_anchor``. Empty input returns no rows.

    Raises:
        InputError: If a vector is so large that its scores would not fit in 64 bits.
    """
    vectors_df, (n_rows, n_anchors, n_dims, max_squared_norm) = (
        materialize_with_metrics(
            _quantise(embeddings_df, is_anchor, mining.scale),
            F.count("*"),
            F.count_if("is_anchor"),
            F.max(F.size("vector")),
            F.max("squared_norm"),
        )
    )
    if (max_squared_norm or 0) > _MAX_SQUARED_NORM:
        raise InputError(
            f"At a scale of {mining.scale}, some scores would not fit in 64 bits."
        )
    vector_type = (
        "array<smallint>" if (max_squared_norm or 0) < 2**30 else "array<bigint>"
    )
    vectors_df = vectors_df.select(
        "vec_id", "label", F.col("vector").cast(vector_type), "is_anchor"
    )
    anchors = vectors_df.filter("is_anchor").drop("is_anchor")
    candidates = vectors_df.drop("is_anchor")

    rows_per_block = math.ceil(mining.block_values / (n_dims or 1))
    parallelism = embeddings_df.sparkSession.sparkContext.defaultParallelism
    n_blocks = max(math.ceil(n_anchors / rows_per_block), 1)
    n_parts = max(
        math.ceil(n_rows / rows_per_block),
        min(parallelism, n_rows // _MIN_TILE_ROWS),
        1,
    )
    id_type = vectors_df.schema["vec_id"].dataType.simpleString()

    def search_tiles(
        queries_df: DataFrame, search_fn: Callable[..., pa.Table], schema: str
    ) -> DataFrame:
        query_groups = _replicate_to_tiles(
            queries_df, "block", n_blocks, "part", n_parts
        )
        tiles = query_groups.cogroup(
            _replicate_to_tiles(candidates, "part", n_parts, "block", n_blocks)
        )
        return tiles.applyInArrow(
            lambda left, right: search_fn(left, right, mining), schema
        )

    pair_schema = f"anchor_id {id_type}, positive_id {id_type}, positive_score bigint"
    pairs_df = search_tiles(anchors, _find_tile_positives, pair_schema)
    pairs_df = _first(pairs_df, ["anchor_id"], "positive", mining.positives)
    positives_agg = F.collect_list(F.struct("positive_id", "positive_score")).alias(
        "positives"
    )
    positives_df = pairs_df.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        positives_agg
    )

    triplet_schema = f"{pair_schema}, negative_id {id_type}, negative_score bigint"
    triplets_df = search_tiles(
        materialize(anchors.join(positives_df, "vec_id")),
        _find_tile_negatives,
        triplet_schema,
    )
    return _first(
        triplets_df, ["anchor_id", "positive_id"], "negative", mining.negatives
    ).select(
        "anchor_id",
        "positive_id",
        "rank",
        "negative_id",
        "positive_score",
        "negative_score",
    )


def _quantise(embeddings_df: DataFrame, is_anchor: Column, scale: float) -> DataFrame:
    """Return one row per valid id, with its label, quantised ``vector`` and ``squared_norm``."""
    vector = F.col("embedding").cast("array<double>")
    input_df = embeddings_df.select("vec_id", "label", vector, is_anchor)
    is_finite = F.forall("vector", lambda x: F.abs(x) < math.inf)
    finite_df = input_df.toDF("vec_id", "label", "vector", "is_anchor").filter(
        is_finite
    )
    quantised = F.transform("vector", lambda x: F.floor(x * scale)).alias("vector")
    deduplicated_df = (
        finite_df.dropna(subset=["vec_id", "label"])
        .groupBy("vec_id")
        .agg(
            F.min(F.struct("label", quantised)).alias("least"),
            F.some("is_anchor").alias("is_anchor"),
        )
    )
    squared_norm = F.aggregate(
        "least.vector", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2)
    )
    return deduplicated_df.select(
        "vec_id", "least.*", "is_anchor", squared_norm.alias("squared_norm")
    )


def _replicate_to_tiles(
    df: DataFrame, block_col: str, n_blocks: int, replica_col: str, n_replicas: int
) -> GroupedData:
    """Hash rows into blocks, replicate them for each block of the other side, and group by tile."""
    bucketed_df = df.withColumn(
        block_col, F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks)).cast("int")
    )
    replicated_df = bucketed_df.withColumn(
        replica_col, F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1)))
    )
    return replicated_df.groupBy("block", "part")


def _first(df: DataFrame, keys: list[str], prefix: str, k: int) -> DataFrame:
    """Return the top ``k`` rows per key. Spark applies the limit in each task before shuffling."""
    window_spec = Window.partitionBy(*keys).orderBy(
        F.desc(f"{prefix}_score"), f"{prefix}_id"
    )
    return df.withColumn("rank", F.row_number().over(window_spec)).filter(
        F.col("rank") <= k
    )


def _find_tile_positives(
    anchors: pa.Table, candidates: pa.Table, mining: MiningConfig
) -> pa.Table:
    """Find each anchor's top same-label candidates in a tile, excluding the anchor itself."""
    candidates = candidates.sort_by("vec_id")
    anchor_points, candidate_points = _to_labelled_vectors(anchors, candidates)
    self_indices = (
        pc.index_in(anchors["vec_id"], candidates["vec_id"]).fill_null(-1).to_numpy()
    )
    matches = []
    for label in np.unique(anchor_points.labels):
        indices = np.flatnonzero(candidate_points.labels == label)
        vectors = candidate_points.vectors[indices]
        for anchor_idx in np.flatnonzero(anchor_points.labels == label):
            scores = (vectors @ anchor_points.vectors[anchor_idx]).astype(np.int64)
            is_not_self = indices != self_indices[anchor_idx]
            matches += [
                (anchor_idx, *hit)
                for hit in _select_top_k(indices, scores, is_not_self, mining.positives)
            ]
    anchor_idx, candidate_idx, score = np.array(matches, np.int64).reshape(-1, 3).T
    columns = [
        anchors["vec_id"].take(anchor_idx),
        candidates["vec_id"].take(candidate_idx),
        score,
    ]
    return pa.table(columns, ["anchor_id", "positive_id", "positive_score"])


def _find_tile_negatives(
    anchors: pa.Table, candidates: pa.Table, mining: MiningConfig
) -> pa.Table:
    """Find a tile's top different-label candidates in each anchor-positive pair's score window."""
    # Anchors with the same label tend to be close together, so they should share a tree.
    anchors = anchors.sort_by("label")
    candidates = candidates.sort_by("vec_id")
    anchor_points, candidate_points = _to_labelled_vectors(anchors, candidates)
    positives = anchors["positives"].combine_chunks()
    pairs = pa.Table.from_struct_array(positives.flatten())
    offsets = np.r_[0, np.cumsum(positives.value_lengths().to_numpy())]
    bounds = np.array(
        [mining.window(score) for score in pairs["positive_score"].to_pylist()]
    )
    windows = np.split(bounds, offsets[1:])[:-1]

    matches = []
    for anchor_idx, indices, scores in score_near_windows(
        anchor_points, windows, candidate_points
    ):
        eligible = np.flatnonzero(scores >= windows[anchor_idx].min())
        indices = indices[eligible]
        scores = scores[eligible]
        for pair_idx, (low, high) in enumerate(
            windows[anchor_idx], start=offsets[anchor_idx]
        ):
            hits = _select_top_k(
                indices, scores, (low <= scores) & (scores <= high), mining.negatives
            )
            matches += [(anchor_idx, pair_idx, *hit) for hit in hits]
    anchor_idx, pair_idx, candidate_idx, score = (
        np.array(matches, np.int64).reshape(-1, 4).T
    )
    matched_pairs = pairs.take(pair_idx).add_column(
        0, "anchor_id", anchors["vec_id"].take(anchor_idx)
    )
    triplets = matched_pairs.append_column(
        "negative_id", candidates["vec_id"].take(candidate_idx)
    )
    return triplets.append_column("negative_score", pa.array(score))


def _to_labelled_vectors(
    anchors: pa.Table, candidates: pa.Table
) -> list[LabelledVectors]:
    """Convert both sides of a tile to equal-length, zero-padded vectors with integer labels."""
    sides = (anchors, candidates)
    labels = anchors["label"].unique()
    lengths = [pc.list_value_length(side["vector"]).to_numpy() for side in sides]
    n_dims = max(side_lengths.max(initial=0) for side_lengths in lengths)
    points = []
    for side, side_lengths in zip(sides, lengths, strict=True):
        vectors = np.zeros((len(side), n_dims), np.int64)
        vectors[np.arange(n_dims) < side_lengths[:, None]] = pc.list_flatten(
            side["vector"]
        ).to_numpy()
        points.append(
            LabelledVectors(
                vectors, pc.index_in(side["label"], labels).fill_null(-1).to_numpy()
            )
        )
    dtype = select_exact_dtype(*(side.vectors for side in points))
    return [side._replace(vectors=side.vectors.astype(dtype)) for side in points]


def _select_top_k(
    indices: np.ndarray, scores: np.ndarray, mask: np.ndarray, k: int
) -> list:
    """Return [index, score] for the top ``k`` rows in ``mask``, breaking ties in index (id) order."""
    selected = np.flatnonzero(mask)
    if len(selected) > k:
        selected = selected[scores[selected] >= np.partition(scores[selected], -k)[-k]]
    selected = selected[np.argsort(-scores[selected], kind="stable")[:k]]
    return np.column_stack([indices[selected], scores[selected]]).tolist()
