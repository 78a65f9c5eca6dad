"""Publish outputs through a staging folder so that readers never see a partial write.

An output is fully staged in a sibling ``_drafts`` folder and then renamed to its target path. The
previous version is archived in ``_replaced``, so nothing is deleted and earlier forecasts remain
available. Spark's readers skip both folders; retention is left to their owner.
If a job stops between the two renames, the next job to check for the output completes the commit.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from graincast.errors import OutputError
from graincast.sources.filesystem import Location, PathLike

_PUBLISHED_MARKER = "_PUBLISHED"
# Matches the version suffix appended to an output's name: a timestamp and a random ID.
_VERSION_SUFFIX_GLOB = "-????????T??????-????????"

# RFC 4180: a quote inside a quoted field is doubled, and spaces are part of the value.
_CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def is_published(spark: SparkSession, path: PathLike) -> bool:
    """Recover any pending commit and return whether a complete output folder exists at ``path``."""
    target = Location(spark, path)
    _recover_pending_commit(target)
    return (target / _PUBLISHED_MARKER).exists()


def publish_table(
    rows: DataFrame, path: PathLike, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Replace the Parquet table at ``path``, and return a DataFrame that reads it."""
    spark = rows.sparkSession
    _publish(spark, rows.write.format("parquet").partitionBy(*partition_by), path)
    return spark.read.schema(rows.schema).parquet(str(path))


def publish_csv(
    rows: DataFrame, path: PathLike, single_file: bool = False
) -> DataFrame:
    """Replace the folder of CSV files at ``path``, and return a DataFrame that reads it.

    Each file has a header. Reading the files in name order preserves the order of ``rows``.
    """
    spark = rows.sparkSession
    writer = (rows.coalesce(1) if single_file else rows).write
    _publish(spark, writer.format("csv").options(**_CSV_DIALECT), path)
    return _read_back(rows, path)


def publish_csv_file(rows: DataFrame, path: PathLike) -> DataFrame:
    """Like :func:`publish_csv`, but write one regular file at ``path`` using a single task."""
    target = Location(rows.sparkSession, path)
    _recover_pending_commit(target)
    if target.exists() and not target.is_file():
        raise OutputError(
            f"{target} is a folder, so it will not be replaced by a file."
        )
    staging = _new_staging_location(target)
    parts_folder = staging.parent / f"{staging.name}-parts"
    rows.coalesce(1).write.options(**_CSV_DIALECT, maxRecordsPerFile=0).csv(
        str(parts_folder)
    )
    (part_name,) = (parts_folder / "part-*").matching_names()
    (parts_folder / part_name).move_to(staging)
    _commit_staged_output(staging, target)
    return _read_back(rows, path)


def _read_back(written_df: DataFrame, path: PathLike) -> DataFrame:
    # Use a null marker that never occurs, so an unquoted empty field is null and a quoted one ''.
    reader = written_df.sparkSession.read.options(
        **_CSV_DIALECT, multiLine=True, nullValue="\0"
    )
    return reader.csv(str(path), written_df.schema)


def _publish(spark: SparkSession, writer: DataFrameWriter, path: PathLike) -> None:
    target = Location(spark, path)
    if not is_published(spark, path) and target.exists():
        if target.is_file() or (target / "*").count_matches():
            raise OutputError(
                f"{target} is not an earlier output, so it will not be replaced."
            )
    staging = _new_staging_location(target)
    writer.save(str(staging))
    (staging / _PUBLISHED_MARKER).write_text(staging.name)
    _commit_staged_output(staging, target)


def _new_staging_location(target: Location) -> Location:
    version_name = (
        f"{target.name}-{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    )
    return target.parent / f"_drafts/{version_name}"


def _commit_staged_output(staging: Location, target: Location) -> None:
    if target.exists():
        target.move_to(target.parent / f"_replaced/{staging.name}")
    staging.move_to(target)


def _recover_pending_commit(target: Location) -> None:
    """Complete a commit that was interrupted after the previous output was archived."""
    if target.exists():
        return
    parent = target.parent
    for version_name in (
        parent / f"_drafts/{target.name}{_VERSION_SUFFIX_GLOB}"
    ).matching_names():
        if (parent / f"_replaced/{version_name}").exists():
            (parent / f"_drafts/{version_name}").move_to(target)
            return
