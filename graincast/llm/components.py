"""Distributed connected components for graphs that need not fit on one machine.

Two steps alternate until every component is a star around its minimum node. Each task replaces
bounded batches of edges with stars, then every edge is rewired to the minimum neighbours of its
endpoints (based on Liu and Tarjan 2019). Neither step adds edges, and path lengths halve per round.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graincast.llm.batches import coalesce_batches
from graincast.llm.frames import skew_aware_left_join
from graincast.sources.scratch import materialize

EDGE_SCHEMA = "high bigint, low bigint"


def build_star_edges(src: np.ndarray, dst: np.ndarray) -> pa.RecordBatch:
    """Return an edge from each non-root node to the minimum node of its connected component."""
    nodes, endpoints = np.unique(np.stack([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    non_root = roots != np.arange(len(nodes))
    return pa.record_batch({"high": nodes[non_root], "low": nodes[roots[non_root]]})


def component_roots(edges: DataFrame, edges_in_memory: int = 2**20) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the minimum node of its connected component.

    ``edges`` must match ``EDGE_SCHEMA`` and have no nulls. Self-loops and duplicates are allowed.
    Each task buffers about ``edges_in_memory`` edges at a time, which does not affect the result.
    """

    def contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in coalesce_batches(batches, edges_in_memory):
            yield build_star_edges(table["high"].to_numpy(), table["low"].to_numpy())

    while True:
        # Co-locate edges by their low endpoint; the rebalance hint splits skewed partitions.
        edges = materialize(
            edges.hint("rebalance", "low").mapInArrow(contract, EDGE_SCHEMA)
        )
        parents = materialize(
            edges.groupBy(F.col("high").alias("node")).agg(
                F.min("low").alias("root"), (F.min("low") < F.max("low")).alias("forks")
            )
        )
        if _is_star_forest(parents):
            return parents.drop("forks")
        edges = _contract_edges(edges, parents.drop("forks"))


def _is_star_forest(parents: DataFrame) -> bool:
    if not parents.filter("forks").isEmpty():
        return False
    roots = parents.select(F.col("root").alias("node")).distinct()
    return roots.join(parents, "node", "left_semi").isEmpty()


def _contract_edges(edges: DataFrame, parents: DataFrame) -> DataFrame:
    """Point each node at its grandparent and rewire all other edges to their endpoints' parents."""
    # The join key is skewed: the root of a large component is the low endpoint of most of its edges.
    joined = skew_aware_left_join(edges, parents.toDF("low", "low_parent"), "low")
    joined = joined.join(parents.toDF("high", "high_parent"), "high")
    src = F.expr("IF(low = high_parent, high, high_parent)")
    dst = F.coalesce("low_parent", "low")
    rewired = joined.select(F.greatest(src, dst), F.least(src, dst)).toDF("high", "low")
    return rewired.filter("high != low")
