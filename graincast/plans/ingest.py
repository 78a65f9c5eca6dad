"""Ingestion of delivered CSV price files, either into a typed table or as a raw union."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graincast.operators.price_files import (
    DELIVERY_SCHEMA,
    RECORD_SCHEMA,
    REJECT_SCHEMA,
    get_latest_deliveries,
    rejects,
    union_deliveries,
    materialize_records,
    parse_typed_records,
)
from graincast.operators.tables import stack
from graincast.session import run_concurrently
from graincast.settings import DEFAULT_RULES, FeedRules
from graincast.sources.csv_files import CsvFiles, DateColumns, with_inferred_types
from graincast.sources.filesystem import PathLike, join_path
from graincast.sources.inputs import Source, read_deliveries, require_path
from graincast.sources.publishing import publish_table
from graincast.sources.scratch import materialize
from graincast.sources.stored_tables import BatchTable


class IngestResult(NamedTuple):
    """The typed ``records`` of each file's latest delivery, and the full ``quarantine`` table."""

    records: DataFrame
    quarantine: DataFrame

    def as_feed(self, feed: str) -> DataFrame:
        """Return one feed's records in the input schema that the other jobs expect."""
        feed_df = self.records.filter(F.col("feed") == feed).drop("feed")
        return feed_df.withColumnsRenamed(
            {"observed_at": "price_date", "price": "wholesale"}
        )


def run_ingest(
    spark: SparkSession,
    *,
    deliveries: Source,
    output_dir: PathLike,
    rules: FeedRules = DEFAULT_RULES,
) -> IngestResult:
    """Incrementally load new deliveries, quarantining invalid files and records.

    A run is committed once its deliveries are in the ledger. Until then its records are not read,
    and the next run overwrites the same batch, so no file is loaded twice. To load a directory of
    files, pass the result of :func:`graincast.sources.inputs.read_delivery_folder`. Only the date
    formats in ``rules`` are used.
    """
    deliveries = read_deliveries(spark, deliveries)
    ledger = BatchTable(spark, join_path(output_dir, "ledger"), DELIVERY_SCHEMA)
    records_table = BatchTable(spark, join_path(output_dir, "records"), RECORD_SCHEMA)
    quarantine_table = BatchTable(
        spark, join_path(output_dir, "quarantine", "files"), REJECT_SCHEMA
    )

    processed_df = ledger.read()
    pending_df = deliveries.join(processed_df, "file_id", "left_anti")
    if not pending_df.isEmpty():
        batch_no = ledger.count_batches()
        parsed_df = materialize_records(
            _filter_to_latest_deliveries(pending_df, stack(processed_df, pending_df)),
            rules,
        )
        run_concurrently(
            spark,
            lambda: records_table.write(
                parse_typed_records(parsed_df, rules), batch_no
            ),
            lambda: quarantine_table.write(rejects(parsed_df, rules), batch_no),
        )
        ledger.write(pending_df, batch_no)
    return IngestResult(
        _filter_to_latest_deliveries(records_table.read(), ledger.read()),
        quarantine_table.read(),
    )


def run_stack_deliveries(
    spark: SparkSession, *, deliveries: Source, output_dir: PathLike
) -> DataFrame:
    """Union the raw records of all deliveries by header name.

    Records with extra fields, malformed quotes or invalid bytes go to ``quarantine/records`` instead.
    """
    records_df = materialize(union_deliveries(read_deliveries(spark, deliveries)))
    rejected_df = records_df.filter("reason IS NOT NULL").select(
        "file_id", "record_no", "reason", "detail"
    )
    publish_table(rejected_df, join_path(output_dir, "quarantine", "records"))
    return records_df.filter("reason IS NULL").drop("reason", "detail")


def run_stack_folder(
    spark: SparkSession,
    *,
    folder: PathLike,
    output_dir: PathLike,
    infer_types: bool = False,
    date_columns: DateColumns = (),
    multi_line: bool = True,
) -> DataFrame:
    """Union the CSV files under ``folder`` with a merged schema and publish the ``stacked`` table.

    Records with extra fields, malformed quotes or invalid bytes go to ``quarantine/records`` instead.
    The ``files`` table reports each file's read status and the outcome of its records.
    """
    require_path(spark, folder, "CSV folder")
    csv_files = CsvFiles(spark, folder, match_case=True, multi_line=multi_line)
    records_df = csv_files.dated_rows(date_columns)
    records_df = with_inferred_types(records_df) if infer_types else records_df
    run_concurrently(
        spark,
        lambda: publish_table(
            csv_files.rejects(), join_path(output_dir, "quarantine", "records")
        ),
        lambda: publish_table(csv_files.report(), join_path(output_dir, "files")),
    )
    return publish_table(records_df, join_path(output_dir, "stacked"))


def _filter_to_latest_deliveries(df: DataFrame, deliveries: DataFrame) -> DataFrame:
    return df.join(
        get_latest_deliveries(deliveries).select("file_id"), "file_id", "left_semi"
    )
