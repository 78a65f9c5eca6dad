"""File discovery rules for CSV inputs, shared by all batch and streaming readers.

Directories are searched recursively for ``*.csv`` files (case-insensitive), plain or compressed.
Other files, such as notes and backups, are ignored. So are files and directories whose names start
with ``_`` or ``.``, which mark temporary files and metadata. A file selected explicitly by a path
or a pattern such as ``*.txt`` is read regardless of its name.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graincast.errors import InputError
from graincast.sources.filesystem import Location, PathLike, list_input_files
from graincast.sources.literals import create_literal_df

# Extensions of the compression formats Spark can read, and of the archive formats it cannot.
COMPRESSION_EXTENSIONS = (".gz", ".bz2", ".zst", ".lz4", ".snappy", ".deflate")
ARCHIVE_EXTENSIONS = (
    ".zip",
    ".xz",
    ".7z",
    ".rar",
    ".tar",
    ".tar.gz",
    ".tgz",
    ".gzip",
    ".zstd",
)

# File types. PACKED is a CSV file with an unsupported archive or compression extension.
CSV = "csv"
PACKED = "packed"
PARQUET = "parquet"
OTHER = "other"

_PARQUET_MAGIC = b"PAR1"
_CSV_GLOB = f"*.[cC][sS][vV]{{,{','.join(COMPRESSION_EXTENSIONS)}}}"
_CSV_NAME_PATTERN = rf"\.(?i:csv)({'|'.join(map(re.escape, COMPRESSION_EXTENSIONS))})?$"
_COMPRESSED_NAME_PATTERN = rf"(?i)\.csv({'|'.join(map(re.escape, COMPRESSION_EXTENSIONS + ARCHIVE_EXTENSIONS))})$"


def csv_file_options(spark: SparkSession, path: PathLike) -> dict[str, str]:
    """Return the options that restrict any Spark file reader to the CSV files at ``path``."""
    if _is_explicit_file_path(spark, path):
        return {}
    return {"recursiveFileLookup": "true", "pathGlobFilter": _CSV_GLOB}


def build_file_inventory(spark: SparkSession, path: PathLike) -> DataFrame:
    """List each non-hidden, non-empty ``file`` at ``path`` with its ``kind`` and ``n_bytes``.

    File contents are not read.
    """
    files_df = spark.read.load(os.fspath(path), "binaryFile", recursiveFileLookup=True)
    name = F.col("_metadata.file_name")
    kind = (
        F.when(
            name.rlike(_COMPRESSED_NAME_PATTERN) & ~name.rlike(_CSV_NAME_PATTERN),
            PACKED,
        )
        .when(
            name.rlike(_CSV_NAME_PATTERN) | F.lit(_is_explicit_file_path(spark, path)),
            CSV,
        )
        .when(name.endswith(".parquet"), PARQUET)
        .otherwise(OTHER)
    )
    inventory_df = files_df.select("_metadata.file_path", kind, "_metadata.file_size")
    return inventory_df.toDF("file", "kind", "n_bytes")


def reject_unsupported_archives(spark: SparkSession, path: PathLike) -> None:
    """Raise :class:`InputError` if a CSV file would be skipped as an unsupported archive."""
    if (
        archive := build_file_inventory(spark, path)
        .filter(F.col("kind") == PACKED)
        .first()
    ):
        raise _unsupported_archive_error(archive.file)


def is_csv_input(spark: SparkSession, path: PathLike) -> bool:
    """Return whether an input is CSV rather than a Parquet table.

    Raises:
        InputError: If the directory contains files of both formats.
    """
    name = os.fspath(path).rstrip("/")
    if re.search(_CSV_NAME_PATTERN, name) or re.search(_COMPRESSED_NAME_PATTERN, name):
        return True
    if name.endswith(".parquet"):
        return False
    if _is_explicit_file_path(spark, path):
        return not Location(spark, path).first_match_starts_with(_PARQUET_MAGIC)
    file_by_kind = dict(
        build_file_inventory(spark, path).groupBy("kind").agg(F.min("file")).collect()
    )
    if CSV in file_by_kind and PARQUET in file_by_kind:
        raise InputError(
            f"{path} mixes two formats: {file_by_kind[CSV]} and {file_by_kind[PARQUET]}."
        )
    return not file_by_kind or CSV in file_by_kind or PACKED in file_by_kind


class EmptyFileWatcher:
    """Detects zero-byte CSV files in a directory, which Spark lists but returns no rows for."""

    def __init__(self, spark: SparkSession, folder: PathLike) -> None:
        self._spark = spark
        self._folder = os.fspath(folder)
        non_empty_files = self._list().select(F.input_file_name()).toArrow()
        self._known = set(non_empty_files.column(0).to_pylist())

    def take_new(self) -> DataFrame:
        """Return empty files not reported by earlier calls, with Spark's ``_metadata`` fields.

        File status is fetched only for paths that have not been seen before.

        Raises:
            InputError: If a CSV file has arrived in an unsupported archive format.
        """
        empty_files = []
        for uri in sorted(set(list_input_files(self._list())) - self._known):
            if re.search(_CSV_NAME_PATTERN, uri):
                file = Location.of_uri(self._spark, uri)
                n_bytes, mtime_ms = file.size_and_time()
                if not n_bytes:
                    empty_files.append((str(file), file.name, mtime_ms))
            elif re.search(_COMPRESSED_NAME_PATTERN, uri):
                raise _unsupported_archive_error(uri)
            self._known.add(uri)
        files_df = create_literal_df(
            self._spark, empty_files, "file_path string, file_name string, ms bigint"
        )
        return files_df.withColumn(
            "file_modification_time", F.timestamp_millis("ms")
        ).drop("ms")

    def _list(self) -> DataFrame:
        return self._spark.read.load(
            self._folder, "binaryFile", recursiveFileLookup=True
        )


def _unsupported_archive_error(file: str) -> InputError:
    return InputError(
        f"{file} must be unpacked, or end in one of {COMPRESSION_EXTENSIONS}."
    )


def _is_explicit_file_path(spark: SparkSession, path: PathLike) -> bool:
    return (
        not os.fspath(path).endswith("*") and Location(spark, path).matches_only_files()
    )
