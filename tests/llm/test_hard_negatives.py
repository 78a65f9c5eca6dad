"""Tests for hard negative mining against a brute-force reference implementation."""

import math
from operator import mul

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from graincast.errors import InputError
from graincast.llm import anchor_tree
from graincast.llm.anchor_tree import (
    LabelledVectors,
    select_exact_dtype,
    merge_windows,
    score_near_windows,
    spanning_tree,
)
from graincast.llm.hard_negatives import MiningConfig, mine_hard_negatives
from graincast.sources.literals import create_literal_df
from tests.llm.corpus import get_physical_plan, with_clashing_columns
from tests.support.tables import assert_same_rows


def mine_triplets(
    spark,
    rows,
    config=MiningConfig(),
    schema="vec_id bigint, embedding array<double>, label int",
):
    df = create_literal_df(spark, rows, schema).withColumn("own", F.col("label"))
    extra_cols = {"label": F.col("own"), "vector": F.lit(0), "block": F.lit(0)}
    df = with_clashing_columns(df).withColumns(extra_cols)
    return mine_hard_negatives(df, F.col("vec_id").cast("long") % 5 == 0, config)


def triplets_by_brute_force(rows):
    points = {}
    for vec_id, vector, label in rows:
        if None not in (vec_id, vector, label) and all(x is not None for x in vector):
            if all(map(math.isfinite, vector)):
                point = label, [math.floor(256 * x) for x in vector]
                points[vec_id] = min(points.get(vec_id, point), point)
    for anchor in (vec_id for vec_id in points if int(vec_id) % 5 == 0):
        label, vector = points[anchor]
        scores = {
            candidate: sum(map(mul, vector, candidate_vector))
            for candidate, (_, candidate_vector) in points.items()
        }
        ranked_ids = sorted(
            set(points) - {anchor},
            key=lambda candidate: (-scores[candidate], candidate),
        )
        for positive in [
            candidate for candidate in ranked_ids if points[candidate][0] == label
        ][:5]:
            positive_score, negatives = scores[positive], (
                candidate for candidate in ranked_ids if points[candidate][0] != label
            )
            hard_negatives = [
                candidate
                for candidate in negatives
                if 80 * positive_score
                <= 100 * scores[candidate]
                <= 100 * positive_score
            ]
            for rank, negative in enumerate(hard_negatives[:5], start=1):
                yield anchor, positive, rank, negative, positive_score, scores[negative]


def test_spanning_tree_has_minimum_weight():
    vectors = np.random.default_rng(1).integers(-3, 4, (60, 3))
    squared_distances = ((vectors[:, None] - vectors) ** 2).sum(axis=2)
    components, mst_weight = np.arange(60), 0
    for a, b in sorted(np.ndindex(60, 60), key=squared_distances.__getitem__):
        if components[a] != components[b]:
            components[components == components[a]], mst_weight = (
                components[b],
                mst_weight + squared_distances[a, b],
            )
    children = spanning_tree(vectors)
    assert sorted(sum(children, [])) == list(range(1, 60))
    assert (
        sum(
            squared_distances[node, child_nodes].sum()
            for node, child_nodes in enumerate(children)
        )
        == mst_weight
    )


def test_bounds_prune_most_clustered_candidates_without_false_negatives(monkeypatch):
    monkeypatch.setattr(anchor_tree, "TREE_ANCHORS", 120)
    rng = np.random.default_rng(2)
    centroids = rng.normal(0, 40, (8, 32))
    vectors = (
        centroids[rng.integers(8, size=2000)] + rng.normal(0, 4, (2000, 32))
    ).astype(int)
    labels = rng.integers(3, size=2000)
    exact_scores = vectors[:200] @ vectors.T
    windows = [
        np.array([MiningConfig().window(int(max_score))])
        for max_score in exact_scores.max(axis=1)
    ]
    anchors = LabelledVectors(vectors[:200], labels[:200])
    rescored_counts = []
    for anchor, indices, scores in score_near_windows(
        anchors, windows, LabelledVectors(vectors, labels)
    ):
        expected_mask = (exact_scores[anchor] >= windows[anchor][0, 0]) & (
            labels != labels[anchor]
        )
        assert set(np.flatnonzero(expected_mask)) <= set(indices)
        assert (scores == exact_scores[anchor, indices]).all()
        rescored_counts.append(len(indices))
    assert len(rescored_counts) == 200
    assert sum(rescored_counts) < 0.25 * exact_scores.size


@given(st.lists(st.tuples(st.integers(-9, 9), st.integers(-9, 9))))
def test_merged_windows_preserve_coverage_without_overlap_or_adjacency(windows):
    def expand_intervals(intervals):
        return [score for low, high in intervals for score in range(low, high + 1)]

    merged = merge_windows(np.array(windows))
    assert expand_intervals(merged) == sorted(set(expand_intervals(windows)))
    assert all(high + 1 not in expand_intervals(merged) for _, high in merged)


@pytest.mark.parametrize(
    ("largest", "kind"),
    [(362, np.float32), (600, np.float64), (2**23 - 1, np.float64), (2**24, np.int64)],
)
def test_scores_are_exact_at_dtype_precision_limits(largest, kind):
    vectors = largest - np.random.default_rng(3).integers(2, size=(3000, 64))
    exact_scores = vectors[:40] @ vectors.T
    labels = np.arange(3000)
    assert select_exact_dtype(vectors) is kind
    candidates = LabelledVectors(vectors.astype(kind), labels)
    windows = [
        np.array([[anchor_scores[-1], anchor_scores[-1]]])
        for anchor_scores in exact_scores
    ]
    anchors = LabelledVectors(candidates.vectors[:40], labels[:40])
    for anchor, indices, scores in score_near_windows(anchors, windows, candidates):
        assert set(np.flatnonzero(exact_scores[anchor] == exact_scores[anchor, -1])) - {
            anchor
        } <= set(indices)
        assert scores.tolist() == exact_scores[anchor, indices].tolist()


@pytest.mark.parametrize("block_values", [2**21, 100])
def test_triplets_match_brute_force_across_block_sizes(spark, rng, block_values):
    rows = [
        (n, [rng.gauss(0, 0.3) for _ in range(6)], rng.randrange(4))
        for n in range(-50, 250)
    ]
    rows += [(n, rows[0][1], n % 3) for n in range(250, 400)]
    triplets_df = mine_triplets(spark, rows, MiningConfig(block_values=block_values))
    assert_same_rows(triplets_df, triplets_by_brute_force(rows))
    assert "Cartesian" not in get_physical_plan(
        triplets_df
    ) and "NestedLoop" not in get_physical_plan(triplets_df)


def test_handles_ties_non_positive_scores_and_edge_case_rows(spark, rng):
    def generate_quantized_vector():
        return [rng.randint(-3, 5) / 256 for _ in range(rng.choice([0, 1, 3, 3, 3]))]

    rows = [
        (n, generate_quantized_vector(), rng.choice([0, 0, 0, 1, n // 4]))
        for n in range(120)
    ]
    invalid_vectors = [None, [1.0, None], [math.nan], [math.inf, 0.0], [-math.inf]]
    rows += [(200 + 5 * n, vector, 0) for n, vector in enumerate(invalid_vectors)]
    rows += [
        (300, generate_quantized_vector(), None),
        (None, generate_quantized_vector(), 1),
    ]
    rows += [rows[5], (10, generate_quantized_vector(), 0), (305, [1.0], 99)]
    assert_same_rows(
        mine_triplets(spark, rows, MiningConfig(block_values=9)),
        triplets_by_brute_force(rows),
    )


def test_handles_scores_beyond_float_precision_with_string_ids_and_labels(spark, rng):
    rows = [
        (str(n), [4e6 + rng.randrange(3) / 256 for _ in range(4)], rng.choice("ab"))
        for n in range(60)
    ]
    triplets_df = mine_triplets(
        spark, rows, schema="vec_id string, embedding array<double>, label string"
    )
    assert_same_rows(triplets_df, triplets_by_brute_force(rows))


def test_returns_empty_without_rows_or_anchors_and_raises_on_overflow(spark):
    assert mine_triplets(spark, []).isEmpty()
    assert mine_triplets(spark, [(1, [1.0], 0), (2, [1.0], 1)]).isEmpty()
    with pytest.raises(InputError, match="64 bits"):
        mine_triplets(spark, [(5, [1e300], 0)])
