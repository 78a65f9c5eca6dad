"""Materialize intermediate results in the cluster's shared folder so they survive executor loss.

Unlike caching, writing a result out also truncates its lineage, gives the optimiser its actual size
and cannot serve stale rows to a later job in the same session.
"""

from __future__ import annotations

import atexit
import shutil
import tempfile
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from graincast.errors import OutputError
from graincast.sources.filesystem import Location, join_path

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
# Observed metrics arrive as a listener event, which a busy application may delay or drop.
MEASURE_WAIT_SECONDS = 5

_scoped_locations: ContextVar[list[Location] | None] = ContextVar(
    "made_in_scope", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. Only a local session may leave it unset."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise OutputError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
            )
        folder = tempfile.mkdtemp(prefix="graincast-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder


def scratch_folder(spark: SparkSession) -> str:
    """Create an empty shared folder that is deleted when the application exits."""
    path = join_path(get_shared_folder(spark), f"graincast-{uuid.uuid4().hex}")
    folder = Location(spark, path)
    folder.file_system.mkdirs(folder.hadoop_path)
    folder.file_system.deleteOnExit(folder.hadoop_path)
    if (scoped_folders := _scoped_locations.get()) is not None:
        scoped_folders.append(folder)
    return path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created inside the block when it exits.

    Intended for jobs that repeat the same work indefinitely. DataFrames built in the block must
    not be used after it.
    """
    scoped_folders: list[Location] = []
    token = _scoped_locations.set(scoped_folders)
    try:
        yield
    finally:
        _scoped_locations.reset(token)
        for folder in scoped_folders:
            folder.file_system.cancelDeleteOnExit(folder.hadoop_path)
            folder.file_system.delete(folder.hadoop_path, True)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once into a scratch table, and return a DataFrame that reads it."""
    spark = rows.sparkSession
    folder = scratch_folder(spark)
    rows.write.mode("append").parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


def materialize_partitioned(rows: DataFrame, column: str) -> DataFrame:
    """Like :func:`materialize`, but partition by ``column`` to enable partition pruning."""
    spark = rows.sparkSession
    folder = scratch_folder(spark)
    rows.write.mode("append").partitionBy(column).parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


def materialize_with_metrics(
    rows: DataFrame, *metrics: Column
) -> tuple[DataFrame, list]:
    """Like :func:`materialize`, but also return aggregate metrics observed during the write.

    If the observation times out, the metrics are computed from the materialized table. Tasks report
    in any order, so the last digits of a floating-point sum vary from run to run.
    """
    observation = Observation()
    aliased_metrics = [
        metric.alias(f"measure_{index}") for index, metric in enumerate(metrics)
    ]
    materialized = materialize(rows.observe(observation, *aliased_metrics))
    future = observation._jo.future()
    deadline = time.monotonic() + MEASURE_WAIT_SECONDS
    while time.monotonic() < deadline:
        if future.isCompleted():
            return materialized, list(observation.get.values())
        time.sleep(0.002)
    return materialized, list(materialized.agg(*aliased_metrics).first())


def checkpoint(rows: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but preserve the partitions and the row order within them."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()
