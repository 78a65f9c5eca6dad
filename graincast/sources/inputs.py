"""Readers for job inputs, each of which can be a Parquet table, CSV with a header or a DataFrame.

Columns are resolved by name, regardless of order or case, and extra columns are preserved. A
missing input or required column is reported before any processing starts.
"""

from __future__ import annotations

import os
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from graincast.errors import InputError
from graincast.functions.text import parse_number
from graincast.sources.csv_files import position_in_file, read_csv
from graincast.sources.csv_folders import (
    EmptyFileWatcher,
    csv_file_options,
    is_csv_input,
    reject_unsupported_archives,
)
from graincast.sources.delivered_records import FILE_BYTES, FILE_URI
from graincast.sources.filesystem import Location, PathLike
from graincast.sources.literals import create_literal_df

Source = PathLike | DataFrame

FEED_COLUMNS = {
    "county": "string",
    "commodity_classification": "string",
    "price_date": "string",
    "wholesale": "string",
}
RECEIVED_FEED_COLUMNS = {**FEED_COLUMNS, "received_at": "timestamp_ntz"}
RELEASE_COLUMNS = {
    "week_label": "string",
    "county": "string",
    "avg_price_per_bag": "double",
    "bag_size_kg": "int",
    "avg_price_per_kg": "double",
    "published_at": "timestamp_ntz",
}
SUBMISSION_COLUMNS = {"id": "string", "target_rmse": "double", "target_mae": "double"}
CENTROID_COLUMNS = {"county": "string", "latitude": "double", "longitude": "double"}
DELIVERY_COLUMNS = {
    "file_id": "bigint",
    "feed": "string",
    "file_name": "string",
    "csv_text": "string",
    "received_at": "timestamp_ntz",
}

# Maps lowercase CSV headers to column names, where the two differ by more than case.
CSV_HEADERS = {
    "date": "price_date",
    "week": "week_label",
    "avgpriceperbag": "avg_price_per_bag",
    "bagsizekg": "bag_size_kg",
    "avgpriceperkg": "avg_price_per_kg",
}

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def to_ddl_schema(columns: Mapping[str, str]) -> str:
    """Build a DDL schema string from a mapping of column names to types."""
    return ", ".join(f"{name} {dtype}" for name, dtype in columns.items())


def read_feed(spark: SparkSession, source: Source, name: str = "price") -> DataFrame:
    """Read a raw price feed. Values remain strings until they are cleaned."""
    return _read_source(spark, source, FEED_COLUMNS, f"{name} feed")


def read_releases(spark: SparkSession, source: Source) -> DataFrame:
    """Read weekly releases. A missing ``published_at`` column defaults to the file's mtime."""
    modified_at = F.col("_metadata.file_modification_time").cast("timestamp_ntz")
    return _read_source(
        spark, source, RELEASE_COLUMNS, "weekly releases", published_at=modified_at
    )


def read_submission(spark: SparkSession, source: Source) -> DataFrame:
    """Read a published forecast."""
    return _read_source(spark, source, SUBMISSION_COLUMNS, "submission")


def read_template(spark: SparkSession, source: Source) -> DataFrame:
    """Read the submission template. A missing ``row_order`` column defaults to storage order."""
    storage_order = F.struct("_metadata.file_path", "_position")
    df = _open(spark, source, SUBMISSION_COLUMNS, "template", row_order=storage_order)
    if not _has_column(df, "row_order"):
        df = df.withColumn("row_order", F.monotonically_increasing_id())
    return require_columns(
        df, {**SUBMISSION_COLUMNS, "row_order": _row_order_type(df)}, "template"
    )


def read_counties(spark: SparkSession, source: Source | Sequence[str]) -> DataFrame:
    """Read the counties to process from a list of names or a table with one row per county."""
    if not isinstance(source, Source):
        return create_literal_df(
            spark, [(name,) for name in dict.fromkeys(source)], "county string"
        )
    return _read_source(spark, source, {"county": "string"}, "county list").select(
        "county"
    )


def read_centroids(
    spark: SparkSession, source: Source | Sequence[tuple[str, float, float]]
) -> DataFrame:
    """Read one centroid per county from a table or (county, latitude, longitude) tuples."""
    if not isinstance(source, Source):
        return create_literal_df(spark, source, to_ddl_schema(CENTROID_COLUMNS))
    return _read_source(spark, source, CENTROID_COLUMNS, "centroids")


def read_deliveries(spark: SparkSession, source: Source) -> DataFrame:
    """Read a table of delivered price files, with one row per delivery."""
    return _read_source(spark, source, DELIVERY_COLUMNS, "deliveries")


def read_delivery_folder(
    spark: SparkSession, folder: PathLike, feed: str, as_stream: bool = False
) -> DataFrame:
    """List one feed's CSV files under ``folder`` as a batch or streaming DataFrame of deliveries.

    A file that arrives again in another subfolder is a new delivery with the same name. So is a
    file modified in place, except when streaming. Streams skip zero-byte files, so streaming
    callers must add them with :func:`get_empty_deliveries`.

    No file is opened, so ``csv_text`` is null. See :mod:`graincast.sources.delivered_records`.
    """
    require_path(spark, folder, "delivery folder")
    reject_unsupported_archives(spark, folder)
    reader = spark.readStream if as_stream else spark.read
    options = csv_file_options(spark, folder)
    files = reader.load(os.fspath(folder), "binaryFile", _BINARY_FILE_SCHEMA, **options)
    deliveries = _to_deliveries(files.select("_metadata.*"), feed, text=None)
    if as_stream:
        return deliveries
    return deliveries.union(get_empty_deliveries(EmptyFileWatcher(spark, folder), feed))


def get_empty_deliveries(watcher: EmptyFileWatcher, feed: str) -> DataFrame:
    """Return a delivery for each zero-byte file that ``watcher`` has not seen before."""
    return _to_deliveries(
        watcher.take_new().withColumn("file_size", F.lit(0)), feed, text=""
    )


def require_columns(
    rows: DataFrame, columns: Mapping[str, str], what: str
) -> DataFrame:
    """Rename and cast the required ``columns``, raising ``InputError`` if any is missing."""
    renames = {
        source_name: name
        for source_name in rows.columns
        if (name := CSV_HEADERS.get(source_name.lower(), source_name.lower()))
        in columns
        and name not in rows.columns
    }
    if renames:
        rows = rows.withColumnsRenamed(renames)
    types = dict(rows.dtypes)
    if missing := [name for name in columns if name not in types]:
        raise InputError(
            f"The {what} must have the columns {missing}; found {list(types)}."
        )
    casts = {
        name: _cast_column(F.col(name), types[name], dtype)
        for name, dtype in columns.items()
        if types[name] != dtype
    }
    return rows.withColumns(casts) if casts else rows


def require_path(spark: SparkSession, path: PathLike, what: str) -> Location:
    """Return an input's location, or raise an ``InputError`` naming it if it does not exist."""
    location = Location(spark, path)
    if not location.count_matches():
        raise InputError(f"The {what} cannot be found at {location}.")
    return location


def _cast_column(column: Column, from_type: str, to_type: str) -> Column:
    return (
        parse_number(column)
        if (from_type, to_type) == ("string", "double")
        else column.try_cast(to_type)
    )


def _has_column(rows: DataFrame, name: str) -> bool:
    return name in map(str.lower, rows.columns)


def _row_order_type(template: DataFrame) -> str:
    """Return the target type of ``row_order``. Strings are cast, as "10" would sort before "9"."""
    ((_, dtype),) = template.select("row_order").dtypes
    return "bigint" if dtype == "string" else dtype


def _to_deliveries(files: DataFrame, feed: str, text: str | None) -> DataFrame:
    return files.select(
        F.xxhash64("file_path", "file_modification_time").alias("file_id"),
        F.lit(feed).alias("feed"),
        "file_name",
        F.lit(text).cast("string").alias("csv_text"),
        F.col("file_modification_time").cast("timestamp_ntz").alias("received_at"),
        F.col("file_path").alias(FILE_URI),
        F.col("file_size").alias(FILE_BYTES),
    )


def _read_source(
    spark: SparkSession,
    source: Source,
    columns: Mapping[str, str],
    what: str,
    **defaults: Column,
) -> DataFrame:
    return require_columns(
        _open(spark, source, columns, what, **defaults), columns, what
    )


def _header_aliases(name: str) -> list[str]:
    return [name, *(header for header in CSV_HEADERS if CSV_HEADERS[header] == name)]


def _open(
    spark: SparkSession,
    source: Source,
    columns: Mapping[str, str],
    what: str,
    **defaults: Column,
) -> DataFrame:
    """Load a source. Each CSV file must contain all ``columns`` not covered by ``defaults``."""
    if isinstance(source, DataFrame):
        return source
    path = os.fspath(source)
    require_path(spark, path, what)
    if is_csv_input(spark, path):
        required = [_header_aliases(name) for name in columns if name not in defaults]
        return read_csv(spark, path, defaults=defaults, required=required)
    df = spark.read.parquet(path)
    missing_columns = {
        name: value for name, value in defaults.items() if not _has_column(df, name)
    }
    if not missing_columns:
        return df
    with_defaults = df.select("*", "_metadata", position_in_file()).withColumns(
        missing_columns
    )
    return with_defaults.drop("_metadata", "_position")
