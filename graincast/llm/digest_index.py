"""A distributed index of live 64-bit digests that supports insertion and deletion.

Digests are hash-partitioned into shards, each with a cuckoo filter of two to five bytes per digest.
A filter stores one fingerprint for a unique digest and two for a duplicated one, so a probe can
distinguish *absent*, *unique* and *possibly duplicated*, and a billion copies use only two slots.

Each shard also stores the keys themselves. They are used only to confirm a filter hit and to
rebuild an overflowed filter at a larger size. Every update costs one shuffle of the keys, after
which each shard processes its keys in batches.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from graincast.llm.batches import coalesce_batches
from graincast.llm.cuckoo import CuckooFilter
from graincast.sources.filesystem import Location, PathLike, join_path
from graincast.sources.literals import create_literal_df
from graincast.sources.scratch import materialize

KEYS_PER_SHARD = 2**19
MIN_SHARDS = 256

_MAX_TAGS = 2
# The batch size starts here and grows with the shard, to limit merges into its sorted key array.
_INITIAL_BATCH_SIZE = 16
# Keys seen more than _FREQUENT times in _AMONG_ROWS rows are pre-aggregated before the shuffle.
_FREQUENT, _AMONG_ROWS = 8, 2**20
_SHARD_SCHEMA = "shard int, slots binary, keys binary, copies binary"
_HITS = pa.list_(pa.struct([("key", pa.int64()), ("superseded", pa.int64())]))


class Shard:
    """An in-memory shard: a cuckoo filter, sorted ``keys`` and their live counts in ``copies``."""

    def __init__(
        self, slots: bytes = b"", keys: bytes = b"", copies: bytes = b""
    ) -> None:
        self.keys, self.copies = (
            np.frombuffer(buffer, "<i8").copy() for buffer in (keys, copies)
        )
        self.filter = CuckooFilter(slots) if slots else CuckooFilter.holding(self.keys)
        self.superseded = Counter()

    def insert(self, keys: np.ndarray, counts: np.ndarray) -> None:
        """Increase the live counts of ``keys``, which must be sorted and distinct."""
        self._change(keys, counts)

    def delete(self, keys: np.ndarray, counts: np.ndarray) -> None:
        """Decrease the live counts of sorted, distinct ``keys``, stopping at zero."""
        self._change(keys, -counts)

    def admit(self, keys: np.ndarray, counts: np.ndarray) -> None:
        """Insert and deduplicate keys, counting the removed copies in ``superseded``."""
        self.insert(keys, counts)
        hits = keys[self.filter.count(keys) >= _MAX_TAGS]
        duplicate_counts = self.copies[np.searchsorted(self.keys, hits)] - 1
        self.delete(hits, duplicate_counts)
        self.superseded.update(
            dict(zip(hits.tolist(), duplicate_counts.tolist(), strict=True))
        )

    def _change(self, keys: np.ndarray, deltas: np.ndarray) -> None:
        hits = np.flatnonzero(self.filter.count(keys))
        positions = np.searchsorted(self.keys, keys[hits])
        is_confirmed = self.keys.take(positions, mode="clip") == keys[hits]
        hits = hits[is_confirmed]
        positions = positions[is_confirmed]
        old_counts = np.zeros_like(deltas)
        old_counts[hits] = self.copies[positions]
        new_counts = np.maximum(old_counts + deltas, 0)

        other_keys = np.delete(self.keys, positions)
        other_counts = np.delete(self.copies, positions)
        insert_at = np.searchsorted(other_keys, keys[new_counts > 0])
        self.keys = np.insert(other_keys, insert_at, keys[new_counts > 0])
        self.copies = np.insert(other_counts, insert_at, new_counts[new_counts > 0])

        tag_deltas = np.minimum(new_counts, _MAX_TAGS) - np.minimum(
            old_counts, _MAX_TAGS
        )
        self.filter.delete(np.repeat(keys, np.maximum(-tag_deltas, 0)))
        if not self.filter.insert(np.repeat(keys, np.maximum(tag_deltas, 0))):
            filter_keys = np.repeat(self.keys, np.minimum(self.copies, _MAX_TAGS))
            self.filter = CuckooFilter.holding(filter_keys)


@dataclass(frozen=True)
class DigestIndex:
    """An immutable snapshot of the index. Updates return a new snapshot and leave this one usable.

    Keys are passed as a DataFrame with a bigint column ``key`` and one row per occurrence. Null
    keys are never indexed, so inserting or deleting one is a no-op.
    """

    shards: int
    filters: DataFrame

    @classmethod
    def empty(
        cls, spark: SparkSession, expected_keys: int = 0, shards: int = 0
    ) -> DigestIndex:
        """Create an empty index. The shard count cannot be changed later."""
        shards = shards or max(math.ceil(expected_keys / KEYS_PER_SHARD), MIN_SHARDS)
        return cls(shards, create_literal_df(spark, [], _SHARD_SCHEMA))

    @classmethod
    def build(cls, keys_df: DataFrame, shards: int = 0) -> DigestIndex:
        """Build an index from the keys. Set ``shards`` if the index will grow significantly."""
        return cls.empty(
            keys_df.sparkSession, 0 if shards else keys_df.count(), shards
        ).insert(keys_df)

    @classmethod
    def load(cls, spark: SparkSession, path: PathLike) -> DigestIndex:
        """Load an index written by :meth:`save`."""
        shards = int(Location(spark, join_path(path, "shards")).read_text())
        return cls(shards, spark.read.parquet(join_path(path, "filters")))

    def save(self, path: PathLike) -> None:
        """Write the index to a new directory. A partially written index cannot be loaded."""
        self.filters.write.parquet(join_path(path, "filters"))
        Location(self.filters.sparkSession, join_path(path, "shards")).write_text(
            str(self.shards)
        )

    def probe(self, keys_df: DataFrame, at_least: int = 1) -> DataFrame:
        """Return the distinct keys whose live count may reach ``at_least`` (capped at 2).

        False positives are possible, but false negatives are not.
        """

        def probe_shard(shard_table: pa.Table, key_table: pa.Table) -> pa.Table:
            unique_keys = np.unique(key_table["key"].to_numpy())
            counts = _open(shard_table).filter.count(unique_keys)
            return pa.table({"key": unique_keys[counts >= min(at_least, _MAX_TAGS)]})

        filters = self.filters.select("shard", "slots").groupBy("shard")
        return filters.cogroup(self._by_shard(keys_df)).applyInArrow(
            probe_shard, "key bigint"
        )

    def insert(self, keys_df: DataFrame) -> DigestIndex:
        """Return a new index with each key's live count incremented once per row."""
        return self._feed(keys_df, Shard.insert)[0]

    def delete(self, keys_df: DataFrame) -> DigestIndex:
        """Return a new index with live counts decremented once per row, ignoring absent keys."""
        return self._feed(keys_df, Shard.delete)[0]

    def admit(self, keys_df: DataFrame) -> tuple[DigestIndex, DataFrame]:
        """Insert and deduplicate keys, leaving each with a live count of one.

        Return the new index and a DataFrame of each duplicated ``key`` and its ``superseded`` count.
        """
        return self._feed(keys_df, Shard.admit)

    def _feed(
        self,
        keys_df: DataFrame,
        update_fn: Callable[[Shard, np.ndarray, np.ndarray], None],
    ) -> tuple[DigestIndex, DataFrame]:
        def update_shard(
            group_key: tuple[pa.Scalar, ...], shard_table: pa.Table, key_table: pa.Table
        ) -> pa.Table:
            shard, offset = _open(shard_table), 0
            while offset < len(key_table):
                batch = key_table.slice(
                    offset, max(_INITIAL_BATCH_SIZE, offset, len(shard.keys))
                )
                unique_keys, inverse = np.unique_inverse(batch["key"].to_numpy())
                update_fn(
                    shard,
                    unique_keys,
                    np.bincount(inverse, batch["n"].to_numpy()).astype(np.int64),
                )
                offset += len(batch)
            state = (
                shard.filter.to_bytes(),
                shard.keys.tobytes(),
                shard.copies.tobytes(),
            )
            hits = pa.array([list((+shard.superseded).items())], _HITS)
            columns = [
                pa.array(group_key),
                *(pa.array([buffer]) for buffer in state),
                hits,
            ]
            return pa.table(columns, ["shard", "slots", "keys", "copies", "hits"])

        schema = f"{_SHARD_SCHEMA}, hits array<struct<key: bigint, superseded: bigint>>"
        cogrouped = self.filters.groupBy("shard").cogroup(self._by_shard(keys_df))
        updated_df = materialize(cogrouped.applyInArrow(update_shard, schema))
        return DigestIndex(self.shards, updated_df.drop("hits")), updated_df.select(
            F.inline("hits")
        )

    def _by_shard(self, keys_df: DataFrame) -> GroupedData:
        counts_df = (
            keys_df.select("key")
            .dropna()
            .mapInArrow(_aggregate_hot_keys, "key bigint, n bigint")
        )
        shard_id = F.pmod(F.xxhash64("key"), F.lit(self.shards)).cast("int")
        return counts_df.withColumn("shard", shard_id).groupBy("shard")


def _open(shard_table: pa.Table) -> Shard:
    return Shard(**next(iter(shard_table.drop_columns("shard").to_pylist()), {}))


def _aggregate_hot_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in coalesce_batches(batches, _AMONG_ROWS):
        keys = batch["key"].to_numpy()
        unique_keys, _, inverse, counts = np.unique_all(keys)
        is_hot = counts > _FREQUENT
        cold_keys = keys[~is_hot[inverse]]
        yield pa.record_batch({"key": cold_keys, "n": np.ones_like(cold_keys)})
        yield pa.record_batch({"key": unique_keys[is_hot], "n": counts[is_hot]})
