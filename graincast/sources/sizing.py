"""Scale the number of tasks with the input size to keep the amount of data per task constant.

Spark never exceeds the session's shuffle partition count, and coalesces partitions by compressed
size. Weekly rows compress well and then expand, so neither mechanism bounds a task's memory use.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame

from graincast.sources.filesystem import Location, list_input_files

# On-disk bytes of raw feed rows, and of weekly rows, that use about 200 MB of task memory.
RAW_BYTES_PER_TASK = 12 * 2**20
WEEKLY_BYTES_PER_TASK = 4 * 2**20
# Number of panel rows that use the same amount of memory during feature computation.
PANEL_ROWS_PER_TASK = 400_000
# On-disk bytes of raw feed rows that fit that budget when a task only computes weekly sums.
SUMMED_BYTES_PER_TASK = 32 * 2**20
# Maximum number of files sampled to estimate the input size.
_MAX_SAMPLED_FILES = 200
# Up to these sizes, Spark gives a task more input rather than use more tasks than cores.
_TASK_SIZE_SETTINGS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)


def estimate_input_bytes(rows: DataFrame) -> int:
    """Estimate the total size of the input files of ``rows`` without opening them."""
    files = sorted(list_input_files(rows))
    if not files:
        return 0
    sampled_files = files[:: ceil(len(files) / _MAX_SAMPLED_FILES)]
    sizes = [
        Location.of_uri(rows.sparkSession, uri).size_and_time()[0]
        for uri in sampled_files
    ]
    return sum(sizes) * len(files) // len(sampled_files)


def repartition_by_input_size(
    rows: DataFrame, keys: Sequence[str], from_raw: bool = False
) -> DataFrame:
    """Repartition by ``keys`` for a step that requires it, scaling task count with input size.

    Set ``from_raw`` if the input files are raw feeds rather than weekly tables. An input that
    needs no more tasks than there are cores is returned unchanged.
    """
    n_tasks = ceil(
        estimate_input_bytes(rows)
        / (RAW_BYTES_PER_TASK if from_raw else WEEKLY_BYTES_PER_TASK)
    )
    return _repartition(rows, keys, n_tasks)


def fits_default_partitioning(raw_df: DataFrame) -> bool:
    """Return whether Spark's default partitions are small enough to sum a raw feed by week."""
    spark = raw_df.sparkSession
    n_bytes = estimate_input_bytes(raw_df)
    parse_bytes = getattr(
        spark._jvm, "org.apache.spark.network.util.JavaUtils"
    ).byteStringAsBytes
    max_task_bytes = max(
        parse_bytes(spark.conf.get(name)) for name in _TASK_SIZE_SETTINGS
    )
    bytes_per_core = n_bytes / spark.sparkContext.defaultParallelism
    bytes_per_partition = n_bytes / int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (
        max(min(bytes_per_core, max_task_bytes), bytes_per_partition)
        <= SUMMED_BYTES_PER_TASK
    )


def repartition_stored_panel(panel: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Like :func:`repartition_by_input_size`, for a panel whose partitioning was lost on write.

    Gap-filled weeks take almost no space on disk, so sizing uses the row count instead of bytes.
    """
    return _repartition(panel, keys, ceil(panel.count() / PANEL_ROWS_PER_TASK))


def _repartition(rows: DataFrame, keys: Sequence[str], n_tasks: int) -> DataFrame:
    if n_tasks <= rows.sparkSession.sparkContext.defaultParallelism:
        return rows
    return rows.repartition(n_tasks, *keys)
