"""Utilities for reading input streams and running streaming queries."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from math import ceil
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from graincast.session import ROCKSDB_STATE_STORE_CONFIG
from graincast.sources import sizing
from graincast.sources.filesystem import Location, PathLike, join_path
from graincast.sources.inputs import require_path, to_ddl_schema
from graincast.sources.stored_tables import QUARTER_PARTITION_EXPR, KeyedTable

_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_query_start_lock = Lock()


def read_stream(
    spark: SparkSession,
    path: PathLike,
    column_types: Mapping[str, str],
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a Parquet directory or single file as a stream, using ``column_types`` as the schema."""
    location = require_path(spark, path, "stream")
    # Spark's file source requires a directory or a glob, so pass a single file as a glob pattern.
    pattern = (
        location.parent / f"{{{location.name}}}" if location.is_file() else location
    )
    reader = spark.readStream.schema(to_ddl_schema(column_types))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(str(pattern))


@dataclass(frozen=True)
class LiveTable:
    """A table and the streaming queries that update it."""

    read: Callable[[], DataFrame]
    queries: tuple[StreamingQuery, ...]

    def wait(self) -> DataFrame:
        """Wait for the queries to terminate and return the table. If one fails, all are stopped."""
        try:
            while not all(
                [query.awaitTermination(timeout=1) for query in self.queries]
            ):
                continue
        finally:
            self.stop()
        return self.read()

    def stop(self) -> None:
        """Stop the queries. A restarted job resumes from its checkpoints."""
        for query in self.queries:
            query.stop()


@dataclass(frozen=True)
class StreamRun:
    """Output location, trigger and state partitioning for a streaming job.

    Attributes:
        output_dir: The job's dedicated directory, on storage shared by all executors.
        interval: Processing-time trigger interval, such as ``"1 minute"``. If unset, the job
            processes all available input and terminates, which suits scheduled runs.
        state_partitions: Number of state store partitions. Spark fixes this on the first run and
            never changes it. Defaults to the session's shuffle partition count if set, otherwise
            the number of cores. The default is increased if the size of ``inputs`` requires it.
        inputs: Files or directories whose rows the job keeps state for. The default partition
            count scales with their size on the first run, to keep the state per task small.
    """

    output_dir: PathLike
    interval: str | None = None
    state_partitions: int | None = None
    inputs: Sequence[PathLike] = ()

    def path(self, *parts: str) -> str:
        """Return a path under the job's output directory."""
        return join_path(self.output_dir, *parts)

    def table(
        self,
        spark: SparkSession,
        name: str,
        schema: str,
        key_cols: Sequence[str],
        partition_expr: str = QUARTER_PARTITION_EXPR,
    ) -> KeyedTable:
        """Return the keyed table ``name`` in the job's output directory."""
        return KeyedTable(spark, self.path(name), schema, key_cols, partition_expr)

    def for_each_batch(
        self,
        name: str,
        df: DataFrame,
        process_batch: Callable[[DataFrame, int], object],
        output_mode: str = "update",
    ) -> StreamingQuery:
        """Call ``process_batch`` with each micro-batch's new or updated rows and its batch ID."""
        writer = df.writeStream.outputMode(output_mode).foreachBatch(process_batch)
        return self._start(df.sparkSession, name, writer)

    def append_to(self, name: str, df: DataFrame) -> StreamingQuery:
        """Append each finalized row exactly once to the Parquet table ``name``."""
        writer = df.writeStream.format("parquet").option("path", self.path(name))
        return self._start(df.sparkSession, name, writer)

    def _start(
        self, spark: SparkSession, name: str, writer: DataStreamWriter
    ) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = writer.trigger(**trigger)
        # A query copies the session config on start, so the original values can then be restored.
        with _query_start_lock:
            original_conf = {
                key: spark.conf.get(key, None)
                for key in (*ROCKSDB_STATE_STORE_CONFIG, _PARTITIONS_SETTING)
            }
            query_conf = {
                key: original_conf[key] or value
                for key, value in ROCKSDB_STATE_STORE_CONFIG.items()
            }
            query_conf[_PARTITIONS_SETTING] = (
                self.state_partitions or self._fitting_partitions(spark)
            )
            try:
                for key, value in query_conf.items():
                    spark.conf.set(key, value)
                return writer.start(checkpointLocation=self.path("checkpoints", name))
            finally:
                for key, value in original_conf.items():
                    if value:
                        spark.conf.set(key, value)
                    else:
                        spark.conf.unset(key)

    def _fitting_partitions(self, spark: SparkSession) -> int:
        default_partitions = (
            spark.conf.get(_PARTITIONS_SETTING, None)
            or spark.sparkContext.defaultParallelism
        )
        input_bytes = sum(Location(spark, path).total_bytes() for path in self.inputs)
        return max(
            int(default_partitions), ceil(input_bytes / sizing.RAW_BYTES_PER_TASK)
        )
