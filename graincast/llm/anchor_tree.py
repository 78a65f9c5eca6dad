"""Score candidates against many anchors, pruning those that cannot fall within a score window.

By the Cauchy-Schwarz inequality, a candidate's scores for two anchors differ by at most the
distance between the anchors times the candidate's norm. Traversing a minimum spanning tree
minimizes those distances. Each anchor inherits score bounds from its parent and rescores only the
candidates whose bounds overlap one of its windows. Closer anchors allow more pruning.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

# Tree construction is quadratic in the number of anchors, so larger sets use multiple trees.
TREE_ANCHORS = 1024
# Widen the bounds enough to cover floating-point rounding error for any 64-bit score.
_BOUND_SAFETY_FACTOR = 1 + 1e-6
_RESCORE_BATCH_BYTES = 2**18


class LabelledVectors(NamedTuple):
    """Integer-valued ``vectors``, one per row, and their numeric ``labels``."""

    vectors: np.ndarray
    labels: np.ndarray


def select_exact_dtype(*vectors: np.ndarray) -> type:
    """Return the fastest dtype that computes inner products of these integer vectors exactly.

    Every partial sum is bounded by the largest squared norm, regardless of summation order.
    """
    max_sq_norm = max(_squared_norms(matrix).max(initial=0) for matrix in vectors)
    return (
        np.float32
        if max_sq_norm < 2**23
        else np.float64 if max_sq_norm < 2**52 else np.int64
    )


def merge_windows(windows: np.ndarray) -> list[list[int]]:
    """Merge overlapping or adjacent integer score windows in ascending order, dropping empties."""
    merged = []
    for low, high in sorted(
        window for window in windows.tolist() if window[0] <= window[1]
    ):
        if merged and low <= merged[-1][1] + 1:
            merged[-1][1] = max(merged[-1][1], high)
        else:
            merged.append([low, high])
    return merged


def spanning_tree(vectors: np.ndarray) -> list[list[int]]:
    """Build a minimum spanning tree rooted at row 0 using Prim's algorithm.

    Return the children of each row, ordered by descending subtree size.
    """
    gram = vectors.astype(float) @ vectors.T.astype(float)
    sq_dists = gram.diagonal()[:, None] + gram.diagonal() - 2 * gram
    parents = np.zeros(len(vectors), int)
    min_sq_dists = np.full(len(vectors), np.inf)
    is_unvisited = np.ones(len(vectors), bool)
    visit_order = []
    for _ in vectors:
        node = int(np.argmin(np.where(is_unvisited, min_sq_dists, np.inf)))
        visit_order.append(node)
        is_unvisited[node] = False
        is_closer = is_unvisited & (sq_dists[node] < min_sq_dists)
        parents[is_closer], min_sq_dists[is_closer] = node, sq_dists[node, is_closer]

    subtree_sizes = [1] * len(vectors)
    children = [[] for _ in vectors]
    for node in reversed(visit_order[1:]):
        subtree_sizes[parents[node]] += subtree_sizes[node]
    for node in sorted(visit_order[1:], key=subtree_sizes.__getitem__, reverse=True):
        children[parents[node]].append(node)
    return children


def score_near_windows(
    anchors: LabelledVectors, windows: Sequence[np.ndarray], candidates: LabelledVectors
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each anchor's index, with the sorted indices and exact scores of rescored candidates.

    ``windows[a]`` has one inclusive ``[low, high]`` row per score window of anchor ``a``. Every
    candidate with a different label whose score falls within one of those windows is rescored.
    """
    norms = np.sqrt(_squared_norms(candidates.vectors)) * _BOUND_SAFETY_FACTOR
    for root in range(0, len(windows), TREE_ANCHORS):
        children = spanning_tree(anchors.vectors[root : root + TREE_ANCHORS])
        # The root's parent is the origin, where all scores are 0. Visiting the largest subtree
        # last keeps the bounds of only O(log n) ancestors in memory at a time.
        stack = [(0, 0, 0.0, 0.0)]
        while stack:
            node, parent_vector, lower_bounds, upper_bounds = stack.pop()
            anchor_idx = root + node
            vector = anchors.vectors[anchor_idx]
            max_delta = np.linalg.norm((vector - parent_vector).astype(float)) * norms
            lower_bounds, upper_bounds = (
                lower_bounds - max_delta,
                upper_bounds + max_delta,
            )
            overlaps = np.zeros(len(norms), bool)
            for low, high in merge_windows(windows[anchor_idx]):
                overlaps |= (lower_bounds <= high) & (low <= upper_bounds)
            indices = np.flatnonzero(
                overlaps & (candidates.labels != anchors.labels[anchor_idx])
            )
            lower_bounds[indices] = upper_bounds[indices] = scores = _rescore(
                candidates.vectors, indices, vector
            )
            yield anchor_idx, indices, scores
            stack += [
                (child, vector, lower_bounds, upper_bounds) for child in children[node]
            ]


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors, dtype=float)


def _rescore(
    vectors: np.ndarray, indices: np.ndarray, anchor: np.ndarray
) -> np.ndarray:
    """Score the selected rows against ``anchor`` in batches that fit in the CPU cache."""
    scores = np.empty(len(indices), np.int64)
    batch_size = _RESCORE_BATCH_BYTES // (anchor.nbytes + 1) + 1
    for start in range(0, len(indices), batch_size):
        scores[start : start + batch_size] = (
            vectors.take(indices[start : start + batch_size], axis=0) @ anchor
        )
    return scores
