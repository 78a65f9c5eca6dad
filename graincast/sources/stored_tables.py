"""Parquet tables with atomic batch writes, so an interrupted job cannot leave a partial update.

Each table expects one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from graincast.sources.filesystem import Location, PathLike, join_path
from graincast.sources.literals import create_literal_df
from graincast.sources.publishing import is_published, publish_table

# A partition with this many change sets is compacted before the next upsert to keep reads cheap.
MAX_CHANGE_SETS = 16

# Partition expressions for keyed tables: SQL over key columns, yielding low-cardinality integers.
QUARTER_PARTITION_EXPR = "year(week_start) * 10 + quarter(week_start)"
COUNTY_PARTITION_EXPR = "pmod(xxhash64(county), 16)"


def _to_struct_type(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


class BatchTable:
    """A table with one partition folder per batch. Writing a batch again replaces its rows."""

    def __init__(
        self,
        spark: SparkSession,
        path: PathLike,
        schema: StructType | str,
        partition_by: Sequence[str] = (),
    ) -> None:
        self._spark = spark
        self._path = str(path)
        self._schema = _to_struct_type(schema)
        self._partition_by = partition_by

    def has_batch(self, batch: object) -> bool:
        """Return whether the batch was fully written."""
        return is_published(self._spark, self._folder(batch))

    def count_batches(self) -> int:
        """Return the number of batches written."""
        return Location(self._spark, self._folder("*")).count_matches()

    def write(self, rows: DataFrame, batch: object) -> DataFrame:
        """Write the rows of one batch, and return a DataFrame that reads them."""
        rows = rows.select(*self._schema.names)
        return publish_table(rows, self._folder(batch), self._partition_by)

    def read(self, batch: object = "*") -> DataFrame:
        """Read one batch, or all batches by default."""
        if not Location(self._spark, self._folder(batch)).count_matches():
            return create_literal_df(self._spark, [], self._schema)
        reader = self._spark.read.schema(self._schema)
        if self._partition_by:
            reader = reader.option("basePath", self._path)
        return reader.parquet(self._folder(batch)).select(*self._schema.names)

    def _folder(self, batch: object) -> str:
        return join_path(self._path, f"batch={batch}")


class _Commit(NamedTuple):
    """A snapshot of a keyed table, listing each partition's base folder and then its change sets."""

    version: int
    partitions: dict[str, list[str]]
    batches: list[str]


class KeyedTable:
    """A partitioned merge-on-read table with one current row per key, updated by upserts.

    An upsert writes only the changed rows to a new folder, and a lookup or a compaction reads only
    the relevant partitions. A write becomes visible once a small commit file lists its folder,
    together with the completed batches. Readers therefore see either the old or the new snapshot,
    and a DataFrame from :meth:`read` stays pinned to the snapshot it was created from.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: PathLike,
        schema: StructType | str,
        key: Sequence[str],
        partition: str = "0",
    ) -> None:
        self._spark = spark
        self._path = str(path)
        self._schema = _to_struct_type(schema)
        self._key = list(key)
        self._partition = F.expr(partition).cast("string").alias("part")

    def batches(self) -> list[str]:
        """Return the names of the committed batches, oldest first."""
        return self._latest_commit().batches

    def has_batch(self, batch: object) -> bool:
        """Return whether a batch with this name was committed."""
        return str(batch) in self.batches()

    def partitions(self) -> list[int]:
        """Return the non-empty partitions. A key that maps to any other is new to the table."""
        return sorted(map(int, self._latest_commit().partitions))

    def live_folders(self) -> list[str]:
        """Return the data folders in use. Cleanup of other folders is left to the table's owner."""
        return self._data_paths(self._latest_commit().partitions)

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Read the current row for each key, optionally filtered to the keys in ``matching``.

        ``matching`` holds key columns, including those in the partition expression, and is read
        more than once. The filter is applied to each scan, so small lookups avoid a table shuffle.
        """
        partitions = self._latest_commit().partitions
        if matching is not None and len(partitions) > 1:
            matched_parts = {
                row.part
                for row in matching.select(self._partition).distinct().collect()
            }
            partitions = {
                part: folders
                for part, folders in partitions.items()
                if part in matched_parts
            }
        return self._current_rows(partitions, matching)

    def read_within(self, partitions: Sequence[int], matching: DataFrame) -> DataFrame:
        """Like :meth:`read`, but skip a scan of ``matching`` when its ``partitions`` are known."""
        committed = self._latest_commit().partitions.items()
        selected = {
            part: folders for part, folders in committed if int(part) in partitions
        }
        return self._current_rows(selected, matching)

    def replace(self, rows: DataFrame, batch: object | None = None) -> None:
        """Overwrite the table with ``rows``, which must be unique on the key."""
        self._commit(
            self._latest_commit()._replace(partitions={}, batches=[]), rows, batch
        )

    def upsert(self, rows: DataFrame, batch: object | None = None) -> DataFrame:
        """Update existing keys and insert new ones. ``rows`` must have one row per key.

        Returns a DataFrame that reads the upserted rows without recomputing them.
        """
        latest = self._latest_commit()
        partitions = latest.partitions.items()
        if to_compact := {
            part: folders
            for part, folders in partitions
            if len(folders) > MAX_CHANGE_SETS
        }:
            unchanged = {
                part: folders for part, folders in partitions if part not in to_compact
            }
            self._commit(
                latest._replace(partitions=unchanged),
                self._current_rows(to_compact),
                None,
            )
            latest = self._latest_commit()
        output_path = self._commit(latest, rows, batch)
        return (
            self._spark.read.schema(self._schema)
            .parquet(output_path)
            .select(*self._schema.names)
        )

    def _current_rows(
        self, partitions: Mapping[str, list[str]], matching: DataFrame | None = None
    ) -> DataFrame:
        if not partitions:
            return create_literal_df(self._spark, [], self._schema)

        def scan(selected: Mapping[str, list[str]]) -> DataFrame:
            reader = self._spark.read.schema(self._schema).option(
                "basePath", self._data_path()
            )
            live_parts = [
                f"{folder}/{part}"
                for part, folders in selected.items()
                for folder in folders
            ]
            df = reader.parquet(*self._data_paths(selected))
            df = df.filter(F.concat_ws("/", "folder", "part").isin(live_parts))
            return (
                df
                if matching is None
                else df.join(matching, matching.columns, "left_semi")
            )

        columns = self._schema.names
        base = scan({part: folders[:1] for part, folders in partitions.items()})
        max_folders = max(map(len, partitions.values()))
        if max_folders == 1:
            return base.select(*columns)
        changes = latest = scan(
            {part: folders[1:] for part, folders in partitions.items()}
        )
        if max_folders > 2:
            value_columns = (name for name in columns if name not in self._key)
            latest_values = (
                F.max_by(name, "folder").alias(name) for name in value_columns
            )
            latest = changes.groupBy(*self._key).agg(*latest_values)
        unchanged = base.join(changes, self._key, "left_anti")
        return unchanged.select(*columns).unionByName(latest.select(*columns))

    def _commit(self, previous: _Commit, rows: DataFrame, batch: object | None) -> str:
        """Write the rows, commit them on top of ``previous`` and return their folder's path."""
        version = previous.version + 1
        folder = f"v{version:012}-{uuid.uuid4().hex}"
        path = self._data_path(f"folder={folder}")
        rows.select(*self._schema.names, self._partition).write.partitionBy(
            "part"
        ).parquet(path)

        partitions = dict(previous.partitions)
        output_location = Location(self._spark, path)
        for name in (output_location / "part=*").matching_names():
            part = name.removeprefix("part=")
            partitions[part] = [*partitions.get(part, ()), folder]
        batches = previous.batches if batch is None else [*previous.batches, str(batch)]
        staged_commit = output_location / "_commit.json"
        staged_commit.write_text(
            json.dumps(_Commit(version, partitions, batches)._asdict())
        )
        staged_commit.move_to(self._commit_file(version))
        return path

    def _latest_commit(self) -> _Commit:
        """Find the latest commit by binary search over consecutive versions, avoiding a listing."""

        def is_uncommitted(version: int) -> bool:
            return not self._commit_file(version).exists()

        upper_bound = 1
        while not is_uncommitted(upper_bound):
            upper_bound *= 2
        version = (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_uncommitted
            )
            - 1
        )
        if version == 0:
            return _Commit(0, {}, [])
        return _Commit(**json.loads(self._commit_file(version).read_text()))

    def _commit_file(self, version: int) -> Location:
        return Location(
            self._spark, join_path(self._path, "commits", f"{version}.json")
        )

    def _data_path(self, *segments: str) -> str:
        return join_path(self._path, "data", *segments)

    def _data_paths(self, partitions: Mapping[str, list[str]]) -> list[str]:
        folders = sorted(
            {folder for folders in partitions.values() for folder in folders}
        )
        return [self._data_path(f"folder={folder}") for folder in folders]
