"""Extract numbered records from deliveries that hold inline CSV text or reference a file.

Deliveries from a directory are just a file listing, so detecting new ones opens no files and
shuffles no content. Files are read only when their records are requested: small files whole, and
large files line by line with one task per input split. Both methods produce the same records.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from graincast.functions.csv_text import data_records, header_record, opens_quote
from graincast.operators.tables import stack
from graincast.sources.csv_files import position_in_file
from graincast.sources.filesystem import uri_to_literal_glob
from graincast.sources.quoted_lines import merge_lines_into_records
from graincast.sources.scratch import materialize

# File reference columns for deliveries whose ``csv_text`` has not been loaded.
FILE_URI, FILE_BYTES = "_csv_uri", "_csv_bytes"
# Files larger than this on disk are never loaded as a single value.
MAX_WHOLE_BYTES = 2**23

DescribeFn = Callable[[DataFrame], DataFrame]


def extract_delivery_records(
    deliveries: DataFrame, describe_fn: DescribeFn
) -> DataFrame:
    """Return each data ``record`` with its zero-based position, ``place``.

    A file with no data records yields one row in which both are null.

    ``describe_fn`` receives the deliveries with their ``header`` record and ``has_bad_bytes``. The
    columns it adds are computed once per file or split, then attached to each of its records.
    """
    if FILE_URI not in deliveries.columns:
        return _split_csv_texts(deliveries, describe_fn)
    deliveries_df = materialize(deliveries)
    is_large = F.col(FILE_BYTES) > MAX_WHOLE_BYTES
    file_refs_df = deliveries_df.filter("csv_text IS NULL").drop("csv_text")
    uris = dict(file_refs_df.groupBy(is_large).agg(F.collect_set(FILE_URI)).collect())

    def read_files(large: bool, **options: str | bool) -> DataFrame:
        paths = [uri_to_literal_glob(uri) for uri in uris[large]]
        return deliveries_df.sparkSession.read.text(
            paths, recursiveFileLookup=True, **options
        )

    inline_df = deliveries_df.filter("csv_text IS NOT NULL")
    if False in uris:
        texts_df = read_files(large=False, wholetext=True).select(
            "_metadata.file_path", "value"
        )
        inline_df = stack(
            inline_df, texts_df.toDF(FILE_URI, "csv_text").join(file_refs_df, FILE_URI)
        )
    records_df = _split_csv_texts(inline_df, describe_fn)
    if True not in uris:
        return records_df
    split_records_df = _materialize_by_split(read_files(large=True, lineSep="\n"))
    return stack(
        records_df,
        _assign_record_positions(
            split_records_df, file_refs_df.filter(is_large), describe_fn
        ),
    )


def _split_csv_texts(deliveries: DataFrame, describe_fn: DescribeFn) -> DataFrame:
    text = F.col("csv_text")
    file_cols = {"header": header_record(text), "has_bad_bytes": ~F.is_valid_utf8(text)}
    files_df = describe_fn(deliveries.withColumns(file_cols))
    records_df = files_df.select(
        "*", F.posexplode_outer(data_records(text)).alias("place", "record")
    )
    return records_df.drop("csv_text")


def _materialize_by_split(lines: DataFrame) -> DataFrame:
    """Materialize each ``record``, including headers, with a consecutive ``serial`` per ``split``.

    Only files containing a line with an unclosed quote are shuffled.
    """
    uri = F.col("_metadata.file_path")
    record = F.col("record")
    open_quote_df = lines.filter(opens_quote(F.col("value"))).select(uri).distinct()
    open_quote_uris = [row.file_path for row in open_quote_df.collect()]
    columns = "_metadata", position_in_file(), F.col("value").alias("record")
    has_text = ~record.isin("", "\r")
    records_df = (
        lines.filter(~uri.isin(open_quote_uris)).select(*columns).filter(has_text)
    )
    if open_quote_uris:
        merged_df = merge_lines_into_records(
            lines.filter(uri.isin(open_quote_uris)).select(*columns), has_text
        )
        merged_df = merged_df.select(records_df.columns).repartition(
            uri, "_position.file_block_start"
        )
        records_df = stack(records_df, merged_df.sortWithinPartitions(uri, "_position"))
    return materialize(
        records_df.select(
            uri.alias(FILE_URI),
            F.col("_position.file_block_start").alias("split"),
            F.monotonically_increasing_id().alias("serial"),
            F.regexp_replace(record, r"\r\z", "").alias("record"),
            F.is_valid_utf8(record).alias("is_utf8"),
        )
    )


def _assign_record_positions(
    records_df: DataFrame, deliveries: DataFrame, describe_fn: DescribeFn
) -> DataFrame:
    """Number the records from :func:`_materialize_by_split` using counts of preceding splits."""
    split_stats_df = records_df.groupBy(FILE_URI, "split").agg(
        F.count("*").alias("n"),
        F.min("serial").alias("first_serial"),
        F.some(~F.col("is_utf8")).alias("has_bad_bytes"),
        F.min_by("record", "serial").alias("first_record"),
    )
    file_window = Window.partitionBy(FILE_URI)
    ordered_window = file_window.orderBy("split")
    splits_df = split_stats_df.select(
        FILE_URI,
        "split",
        (F.sum("n").over(ordered_window) - F.expr("n + first_serial + 1")).alias(
            "shift"
        ),
        F.first("first_record").over(ordered_window).alias("header"),
        F.some("has_bad_bytes").over(file_window).alias("has_bad_bytes"),
        (F.sum("n").over(file_window) > 1).alias("has_records"),
    )
    with_header_df = deliveries.join(splits_df, FILE_URI, "left").fillna({"header": ""})
    metadata_df = materialize(describe_fn(with_header_df))
    position = F.expr("int(serial + shift)")
    numbered_df = records_df.join(metadata_df, [FILE_URI, "split"]).withColumn(
        "place", position
    )
    return stack(
        numbered_df.filter("place >= 0"), metadata_df.filter("has_records IS NOT TRUE")
    )
