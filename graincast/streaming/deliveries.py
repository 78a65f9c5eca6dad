"""Incrementally update weekly prices from a stream of delivered CSV files."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graincast.operators.cleaning import filter_requested_counties, parse_rows
from graincast.operators.price_files import (
    FILE_KEY,
    REJECT_SCHEMA,
    is_loaded,
    rejects,
    materialize_records,
)
from graincast.operators.tables import stack
from graincast.operators.weekly import (
    FEED_COUNTY_WEEK_KEY,
    WEEKLY_PRICE_SCHEMA,
    aggregate_weekly_means,
)
from graincast.session import run_concurrently
from graincast.settings import DEFAULT_RULES, FeedRules
from graincast.sources.csv_folders import EmptyFileWatcher
from graincast.sources.filesystem import PathLike
from graincast.sources.inputs import get_empty_deliveries, read_delivery_folder
from graincast.sources.scratch import materialize, scratch_scope
from graincast.sources.stored_tables import BatchTable
from graincast.streaming.runner import LiveTable, StreamRun

_CONTRIBUTION_KEY = [*FEED_COUNTY_WEEK_KEY, "file_name"]
_CONTRIBUTION_TOTALS = ("n_rows", "n_priced", "price_sum")
_CONTRIBUTION_SCHEMA = (
    "feed string, county string, week_start date, file_name string, "
    "n_rows bigint, n_priced bigint, price_sum double"
)
_FILE_SCHEMA = (
    "feed string, file_name string, batch_no int, "
    "delivery struct<received_at: timestamp_ntz, file_id: bigint>, "
    "weeks array<struct<county: string, week_start: date>>"
)
_FILE_NAME_BUCKET_EXPR = "pmod(xxhash64(file_name), 16)"


def start_folder_ingest(
    spark: SparkSession,
    folder: PathLike,
    feed: str,
    counties: DataFrame,
    run: StreamRun,
    rules: FeedRules = DEFAULT_RULES,
) -> LiveTable:
    """Run :func:`start_file_ingest` on CSV files arriving under a folder, including empty files."""
    deliveries = read_delivery_folder(spark, folder, feed, as_stream=True)
    watcher = EmptyFileWatcher(spark, folder)
    return start_file_ingest(
        deliveries, counties, run, rules, lambda: get_empty_deliveries(watcher, feed)
    )


def start_file_ingest(
    deliveries: DataFrame,
    counties: DataFrame,
    run: StreamRun,
    rules: FeedRules = DEFAULT_RULES,
    get_extra_deliveries: Callable[[], DataFrame] | None = None,
) -> LiveTable:
    """Maintain weekly prices from each file's latest delivery and quarantine rejected input.

    Each file is parsed once, in the micro-batch it arrives in, and aggregated into per-week
    contributions. A redelivery overwrites those contributions, zeroing any that no longer have
    records, and the affected weeks are re-aggregated. Each micro-batch therefore looks up only
    its own file names and weeks.

    ``get_extra_deliveries`` is called once per micro-batch for deliveries that the streaming
    source cannot emit. It may return the same delivery more than once.
    """
    spark = deliveries.sparkSession
    files_table = run.table(
        spark, "files", _FILE_SCHEMA, FILE_KEY, _FILE_NAME_BUCKET_EXPR
    )
    contributions_table = run.table(
        spark, "file_shares", _CONTRIBUTION_SCHEMA, _CONTRIBUTION_KEY
    )
    weekly_table = run.table(
        spark, "file_prices", WEEKLY_PRICE_SCHEMA, FEED_COUNTY_WEEK_KEY
    )
    quarantine_table = BatchTable(spark, run.path("quarantine", "files"), REJECT_SCHEMA)
    delivery_version = F.struct("received_at", "file_id")

    def filter_new_deliveries(df: DataFrame, batch_id: int) -> DataFrame:
        previous_df = files_table.read(matching=df.select(*FILE_KEY).distinct())
        previous_df = previous_df.filter(F.col("batch_no") < batch_id).select(
            *FILE_KEY, "delivery"
        )
        joined_df = df.join(previous_df, FILE_KEY, "left")
        return joined_df.filter(
            F.isnull("delivery") | (delivery_version > F.col("delivery"))
        ).drop("delivery")

    @scratch_scope()
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if get_extra_deliveries:
            batch_df = stack(
                batch_df, filter_new_deliveries(get_extra_deliveries(), batch_id)
            )
        records_df = materialize_records(batch_df, rules)
        max_versions_df = records_df.groupBy(*FILE_KEY).agg(
            F.max(delivery_version).alias("newest")
        )
        latest_df, _ = run_concurrently(
            spark,
            lambda: materialize(
                filter_new_deliveries(
                    max_versions_df.select(*FILE_KEY, "newest.*"), batch_id
                )
            ),
            lambda: quarantine_table.write(rejects(records_df, rules), batch_id),
        )

        parsed_df = _parse_feed_records(
            records_df.filter(is_loaded()).join(latest_df, "file_id", "semi"), rules
        )
        new_df = aggregate_weekly_means(
            parsed_df, [*FILE_KEY, "county"], F.sum("price").alias("price_sum")
        )
        stale_keys_df = files_table.read(matching=latest_df.select(*FILE_KEY)).select(
            *FILE_KEY, F.inline("weeks")
        )
        changed_df = contributions_table.upsert(
            _sum_subtotals(
                stack(filter_requested_counties(new_df, counties), stale_keys_df),
                _CONTRIBUTION_KEY,
            )
        )
        totals_df = _sum_subtotals(
            contributions_table.read(matching=changed_df.select(*FEED_COUNTY_WEEK_KEY)),
            FEED_COUNTY_WEEK_KEY,
        )
        weekly_table.upsert(
            totals_df.withColumn("price", F.try_divide("price_sum", "n_priced"))
        )

        # Upsert the files table last so that a retried batch can still find each file's stale weeks.
        weeks_agg = F.collect_list(F.struct("county", "week_start")).alias("weeks")
        file_weeks_df = (
            changed_df.filter("n_rows > 0").groupBy(*FILE_KEY).agg(weeks_agg)
        )
        file_metadata_df = latest_df.withColumns(
            {"delivery": delivery_version, "batch_no": F.lit(batch_id)}
        )
        files_table.upsert(file_metadata_df.join(file_weeks_df, FILE_KEY, "left"))

    query = run.for_each_batch("file_prices", deliveries, process_batch)
    return LiveTable(lambda: weekly_table.read().filter("n_rows > 0"), (query,))


def _parse_feed_records(records_df: DataFrame, rules: FeedRules) -> DataFrame:
    """Parse records into feed rows, passing dates inferred per file as ISO strings."""
    if not rules.infers_dates:
        return parse_rows(records_df, rules)
    normalized_df = records_df.withColumn(
        "price_date", F.col("observed_at").cast("date").cast("string")
    )
    return parse_rows(
        normalized_df, replace(rules, proxy_date_formats=(), target_date_formats=())
    )


def _sum_subtotals(df: DataFrame, key_cols: list[str]) -> DataFrame:
    agg_exprs = (F.zeroifnull(F.sum(name)).alias(name) for name in _CONTRIBUTION_TOTALS)
    return df.groupBy(*key_cols).agg(*agg_exprs)
