"""Ingestion, cleaning and weekly aggregation of delivered files, raw feeds and releases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graincast.operators import cleaning, weekly
from graincast.operators.date_formats import DateFormatProfile
from graincast.operators.price_files import audit_deliveries, infer_column_types
from graincast.operators.releases import audit_releases
from graincast.operators.tables import stack
from graincast.plans.feeds import quarantine_undated
from graincast.plans.incremental import WeeklyPriceStore
from graincast.plans.ingest import run_ingest, run_stack_deliveries
from graincast.plans.releases import load_releases, run_release_upsert
from graincast.queries.folder import DataFolder
from graincast.settings import FeedRules
from graincast.sources.scratch import materialize, scratch_folder

FEED_DATE_RULES = FeedRules(
    proxy_date_formats=("yyyy-MM-dd",),
    target_date_formats=("dd/MM/yyyy", "yyyy-MM-dd", "yyyy-MM-dd HH:mm:ss"),
)


def ingest_price_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the latest version of each delivered file and return its typed records."""
    deliveries = DataFolder(spark, data_dir).deliveries
    output_path = output_dir or scratch_folder(spark)
    return run_ingest(spark, deliveries=deliveries, output_dir=output_path).records


def price_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each delivered file's load status, missing fields and invalid records."""
    return audit_deliveries(DataFolder(spark, data_dir).deliveries)


def stack_csv_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Union the raw records of all delivered files by column name, quarantining malformed ones."""
    deliveries = DataFolder(spark, data_dir).deliveries
    output_path = output_dir or scratch_folder(spark)
    return run_stack_deliveries(spark, deliveries=deliveries, output_dir=output_path)


def infer_csv_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each delivered file's column types and count missing and numeric values."""
    return infer_column_types(DataFolder(spark, data_dir).deliveries)


def feed_date_formats(
    spark: SparkSession, data_dir: str, rules: FeedRules = FEED_DATE_RULES
) -> DataFrame:
    """Summarise how date strings parse with each feed's configured formats."""
    return cleaning.summarise_date_parsing(DataFolder(spark, data_dir).raw, rules)


def infer_date_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each feed's date formats and day/month order."""
    profile = DateFormatProfile(
        DataFolder(spark, data_dir).raw, F.col("price_date"), F.col("feed")
    )
    layouts = profile.layouts.join(
        profile.orders.select("source", "day_order"), "source", "left"
    )
    return layouts.withColumnRenamed("source", "feed")


def clean_price_feeds(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Return typed white maize rows for the requested counties, quarantining undated rows.

    If ``strict`` is set, raise an error when any of these rows has a malformed date.
    """
    data = DataFolder(spark, data_dir)
    cleaned = materialize(cleaning.clean_rows(data.raw, data.counties))
    output_path = output_dir or scratch_folder(spark)
    quarantine_undated(cleaned.withColumn("n_rows", F.lit(1)), output_path, strict)
    return cleaned.filter("week_start IS NOT NULL").drop("undated")


def feed_reject_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count raw rows by feed and outcome: kept, kept without a price, or the rejection reason."""
    data = DataFolder(spark, data_dir)
    outcome_counts = materialize(cleaning.count_by_outcome(data.raw, data.counties))
    quarantine_undated(outcome_counts, output_dir or scratch_folder(spark))
    return outcome_counts.groupBy("feed", "outcome").agg(
        F.sum("n_rows").alias("n_rows")
    )


def weekly_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean price per feed, requested county and week."""
    data = DataFolder(spark, data_dir)
    return weekly.weekly_prices(data.raw, data.counties)


def weekly_prices_incremental(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill the weekly price store with one batch per arrival year and return its contents."""
    data = DataFolder(spark, data_dir)
    store = WeeklyPriceStore(spark, output_dir or scratch_folder(spark), data.counties)
    store.backfill(data.raw)
    return store.read()


def conform_releases(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the latest released price per county and week, quarantining invalid rows."""
    releases = DataFolder(spark, data_dir).releases
    return load_releases(spark, releases, output_dir or scratch_folder(spark))


def release_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each release for invalid, superseded and inconsistent rows and missing counties."""
    data = DataFolder(spark, data_dir)
    return audit_releases(data.releases, data.counties)


def stack_release_on_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the raw trades and releases, keeping all columns from both."""
    data = DataFolder(spark, data_dir)
    return stack(data.target, data.releases)


def release_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert released prices into the stored weekly target series and return the result."""
    data = DataFolder(spark, data_dir)
    return run_release_upsert(
        spark,
        target=data.target,
        counties=data.counties,
        releases=data.releases,
        output_dir=output_dir or scratch_folder(spark),
    )
