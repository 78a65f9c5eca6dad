"""Parse delivered CSV files into records.

Each file has its own header and column order, and each record needs a record number and a field
count. Spark's CSV reader supports none of this, so the text is parsed with regular expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graincast.functions.csv_text import (
    VALUE_COUNTS,
    count_values,
    header_names,
    inferred_type,
    may_contain_merged_records,
    split_fields,
    detect_parse_error,
    unquote,
)
from graincast.functions.text import parse_number, read_timestamp
from graincast.operators.cleaning import PROXY, TARGET, observed_at
from graincast.operators.date_formats import DateFormatProfile
from graincast.operators.tables import with_membership_flag, stack
from graincast.settings import DEFAULT_RULES, FeedRules
from graincast.sources.delivered_records import (
    FILE_BYTES,
    FILE_URI,
    extract_delivery_records,
)
from graincast.sources.scratch import materialize

FILE_KEY = ["feed", "file_name"]
DELIVERY_SCHEMA = (
    "file_id bigint, feed string, file_name string, received_at timestamp_ntz"
)
RECORD_SCHEMA = (
    "file_id bigint, record_no int, feed string, county string, commodity_classification string, "
    "observed_at timestamp_ntz, price double"
)
REJECT_SCHEMA = "file_id bigint, feed string, file_name string, record_no int, reason string, detail string"

# Required header names (case-sensitive). The price header is spelled differently in each feed.
REQUIRED_HEADERS = {
    "price_date": "Date",
    "county": "County",
    "commodity_classification": "Commodity_Classification",
}
TARGET_PRICE_HEADER = "WholeSale"
PROXY_PRICE_HEADER = "Wholesale"

# Maps each column of the raw table, which combines both feeds, to its CSV header name.
RAW_HEADERS = {
    **REQUIRED_HEADERS,
    "market": "Market",
    "remarks": "Remarks",
    "proxy_wholesale": PROXY_PRICE_HEADER,
    "target_wholesale": TARGET_PRICE_HEADER,
}


def get_latest_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return the latest delivery per feed and file name, breaking ties by highest ``file_id``."""
    latest = F.max(F.struct("received_at", "file_id")).alias("latest")
    return deliveries.groupBy(*FILE_KEY).agg(latest).select(*FILE_KEY, "latest.*")


def split_records(deliveries: DataFrame) -> DataFrame:
    """Split deliveries into one row per data record.

    A file with no records yields one row with a null ``record_no``. Each row has the delivery's
    metadata, the file's ``status`` (``empty``, ``missing_columns`` or ``loaded``) and
    ``missing_columns``, and the record's values as raw feed columns. For malformed records,
    ``fault`` is ``bad_encoding``, ``broken_quoting`` or ``ragged`` (field count differs from the
    header). ``flagged`` holds the raw text if a record is malformed or may contain merged records.
    """
    price_header = F.when(F.col("feed") == TARGET, TARGET_PRICE_HEADER)
    required = {
        **{name: F.lit(header) for name, header in REQUIRED_HEADERS.items()},
        "wholesale": price_header.otherwise(PROXY_PRICE_HEADER),
    }
    header_indexes = {
        f"{name}_at": _header_index(header) for name, header in required.items()
    }
    missing = [
        F.when(F.col(f"{name}_at") < 0, header) for name, header in required.items()
    ]
    status = (
        F.when(F.col("header") == F.array(F.lit("")), "empty")
        .when(F.col("missing_columns") != "", "missing_columns")
        .otherwise("loaded")
    )

    def parse_headers(files: DataFrame) -> DataFrame:
        return (
            files.withColumn("header", split_fields(F.col("header")))
            .withColumns({**header_indexes, "n_fields": F.size("header")})
            .withColumn("missing_columns", F.concat_ws(",", *missing))
            .withColumn("status", status)
        )

    record = F.col("record")
    n_fields = F.col("n_fields")
    parse_error = detect_parse_error(record, F.col("has_bad_bytes"))
    fault = parse_error.when(F.size("fields") != n_fields, "ragged")
    is_flagged = F.isnotnull("fault") | may_contain_merged_records(record, n_fields)
    return (
        extract_delivery_records(deliveries, parse_headers)
        .withColumn("fields", split_fields(record))
        .withColumns(
            {
                "fault": fault,
                **{name: F.get("fields", f"{name}_at") for name in required},
            }
        )
        .select(
            *deliveries.drop("csv_text", FILE_URI, FILE_BYTES).columns,
            "status",
            "missing_columns",
            (F.col("place") + 1).alias("record_no"),
            "fault",
            F.when(is_flagged, record).alias("flagged"),
            *(unquote(F.col(name)).alias(name) for name in required),
        )
    )


def is_loaded() -> Column:
    """Return whether a :func:`split_records` row is a valid record with all required headers."""
    return F.expr("status = 'loaded' AND record_no IS NOT NULL AND fault IS NULL")


def materialize_records(
    deliveries: DataFrame, rules: FeedRules = DEFAULT_RULES
) -> DataFrame:
    """Materialize :func:`split_records` output, adding ``observed_at`` if ``rules`` infer dates.

    Day/month order is inferred per file, so the result does not depend on the rest of the batch.
    Dates that inference cannot resolve fall back to the formats listed after ``infer``.
    """
    records = materialize(split_records(deliveries))
    if not rules.infers_dates:
        return records
    profile = DateFormatProfile(
        records.filter(is_loaded()), F.col("price_date"), F.col("file_id")
    )
    is_proxy = F.col("feed").eqNullSafe(PROXY)
    return stack(
        profile.read(records.filter(is_proxy), "observed_at", rules.proxy_date_formats),
        profile.read(
            records.filter(~is_proxy), "observed_at", rules.target_date_formats
        ),
    )


def parse_typed_records(
    records: DataFrame, rules: FeedRules = DEFAULT_RULES
) -> DataFrame:
    """Parse the price and date of each loaded record, using its feed's date formats."""
    return records.filter(is_loaded()).select(
        "file_id",
        "record_no",
        "feed",
        "county",
        "commodity_classification",
        "observed_at" if rules.infers_dates else observed_at(rules),
        parse_number(F.col("wholesale")).alias("price"),
    )


def rejects(records: DataFrame, rules: FeedRules = DEFAULT_RULES) -> DataFrame:
    """Return one row per rejected file and per malformed record of a loaded file, with the reason.

    A valid record whose quoted lines look like records is still loaded, but is reported as
    ``suspect_quoting``. If :func:`materialize_records` inferred the dates, any non-empty date it
    could not parse is reported as ``unread_date``.
    """
    rejected_files = records.filter("status != 'loaded' AND coalesce(record_no, 1) = 1")
    flagged_records = records.filter("status = 'loaded' AND flagged IS NOT NULL")
    file_cols = ["file_id", *FILE_KEY]
    reason = "coalesce(fault, 'suspect_quoting') AS reason"
    reject_rows = stack(
        rejected_files.selectExpr(
            *file_cols, "status AS reason", "missing_columns AS detail"
        ),
        flagged_records.selectExpr(
            *file_cols, "record_no", reason, "flagged AS detail"
        ),
    )
    if not rules.infers_dates:
        return reject_rows
    unparsed_dates = records.filter(is_loaded()).filter(
        "observed_at IS NULL AND price_date != ''"
    )
    date_error_exprs = "record_no", "'unread_date' AS reason", "price_date AS detail"
    return stack(reject_rows, unparsed_dates.selectExpr(*file_cols, *date_error_exprs))


def audit_deliveries(deliveries: DataFrame) -> DataFrame:
    """Report each delivery's load status, missing columns and invalid record counts.

    Records with quoting or encoding errors cannot be split reliably, so they count as ragged.
    """
    is_bad_date = read_timestamp(F.col("price_date")).isNull()
    is_bad_price = parse_number(F.col("wholesale")).isNull()
    file_stats = (
        split_records(deliveries)
        .groupBy("file_id", "status", "missing_columns")
        .agg(
            F.count("record_no").alias("n_records"),
            F.count("fault").alias("n_ragged"),
            F.count_if(is_loaded() & is_bad_date).alias("n_bad_dates"),
            F.count_if(is_loaded() & is_bad_price).alias("n_bad_prices"),
        )
    )
    latest_ids = get_latest_deliveries(deliveries).select("file_id")
    superseded_values = {"status": "superseded", "n_bad_dates": 0, "n_bad_prices": 0}
    overrides = {
        name: F.when(F.col("is_latest"), F.col(name)).otherwise(value)
        for name, value in superseded_values.items()
    }
    flagged = with_membership_flag(
        file_stats, F.col("file_id"), latest_ids, "is_latest"
    )
    return flagged.withColumns(overrides).drop("is_latest")


def union_deliveries(deliveries: DataFrame) -> DataFrame:
    """Union all delivered data records into the ``RAW_HEADERS`` columns, matching by header name.

    A value is null if it is empty, the file lacks the column or the record has too few fields.
    Records that cannot be aligned with their header get a ``reason`` and raw text in ``detail``.
    """
    values = (
        unquote(
            F.get("fields", F.array_position("header", header).cast("int") - 1)
        ).alias(name)
        for name, header in RAW_HEADERS.items()
    )
    detail = F.when(F.isnotnull("reason"), F.col("record")).alias("detail")
    records = _align_records_with_header(deliveries).filter("record_no IS NOT NULL")
    return records.select("file_id", "record_no", *values, "reason", detail)


def infer_column_types(deliveries: DataFrame) -> DataFrame:
    """Return value counts and the inferred file-level and feed-level types per file and column."""
    columns = _align_records_with_header(deliveries).select(
        "file_id",
        "feed",
        F.expr("record_no IS NOT NULL AND reason IS NULL AS is_value"),
        "fields",
        F.posexplode("header").alias("place", "column_name"),
    )
    value = F.when(F.col("is_value"), unquote(F.get("fields", "place")))
    by_file = columns.withColumn("value", value).groupBy(
        "file_id", "place", "feed", "column_name"
    )
    by_file = materialize(by_file.agg(*count_values(F.col("value"), F.col("is_value"))))
    sums = (F.sum(name).alias(name) for name in VALUE_COUNTS)
    by_feed = by_file.groupBy("feed", "column_name").agg(*sums)
    feed_types = by_feed.select(
        "feed", "column_name", inferred_type().alias("feed_type")
    )
    return by_file.join(materialize(feed_types), ["feed", "column_name"]).select(
        "file_id",
        (F.col("place") + 1).alias("column_no"),
        "feed",
        "column_name",
        "n_values",
        "n_missing",
        "n_numeric",
        inferred_type().alias("file_type"),
        "feed_type",
    )


def _align_records_with_header(deliveries: DataFrame) -> DataFrame:
    """Pair record ``fields`` with their ``header``. Header-only files get a null ``record_no``."""

    def parse_headers(files: DataFrame) -> DataFrame:
        return files.filter("header != ''").withColumn(
            "header", header_names(F.col("header"))
        )

    input_cols = {"file_id", "feed", "csv_text", FILE_URI, FILE_BYTES}
    files = deliveries.select(
        *(name for name in deliveries.columns if name in input_cols)
    )
    records = extract_delivery_records(files, parse_headers)
    parse_error = detect_parse_error(F.col("record"), F.col("has_bad_bytes"))
    reason = parse_error.when(F.size("fields") > F.size("header"), "too_many_fields")
    with_fields = records.withColumn("fields", split_fields(F.col("record")))
    return with_fields.withColumns({"record_no": F.col("place") + 1, "reason": reason})


def _header_index(name: Column) -> Column:
    """Return the zero-based header index of ``name``, quoted or unquoted, or -1 if missing."""
    variants = (name, F.concat(F.lit('"'), name, F.lit('"')))
    return (
        F.greatest(*(F.array_position("header", text) for text in variants)).cast("int")
        - 1
    )
