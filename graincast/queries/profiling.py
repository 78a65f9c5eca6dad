"""Data profiling reports on feed contents and agreement between feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from graincast.operators import agreement, profiling
from graincast.operators.cleaning import PROXY, TARGET
from graincast.operators.weekly import compute_paired_totals, weekly_prices
from graincast.queries.folder import DataFolder
from graincast.sources.scratch import materialize


def feed_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each feed's shape, row count after each cleaning stage and week range."""
    data = DataFolder(spark, data_dir)
    return profiling.summarise_feeds(
        {PROXY: data.proxy, TARGET: data.target}, data.counties
    )


def feed_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five white maize rows received from each feed."""
    data = DataFolder(spark, data_dir)
    return profiling.preview_feeds({PROXY: data.proxy, TARGET: data.target})


def county_series(
    spark: SparkSession, data_dir: str, county: str = "Svezokomayn"
) -> DataFrame:
    """Return one county's weekly price history from both feeds."""
    return profiling.county_series(DataFolder(spark, data_dir).raw, county)


def county_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every county spelling in each feed and whether it passes the county filter."""
    data = DataFolder(spark, data_dir)
    return profiling.audit_county_spellings(data.raw, data.counties, data.centroids)


def coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first week, last week and number of weeks with data, per feed and county."""
    data = DataFolder(spark, data_dir)
    return profiling.coverage(weekly_prices(data.raw, data.counties))


def coverage_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the weeks with data per county, pivoted by feed."""
    data = DataFolder(spark, data_dir)
    return profiling.coverage_matrix(weekly_prices(data.raw, data.counties))


def gap_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find consecutive weeks with no price in each series, which gap filling would mask."""
    data = DataFolder(spark, data_dir)
    weekly = weekly_prices(data.raw, data.counties).drop("n_rows", "n_priced")
    return profiling.find_gap_runs(materialize(weekly), data.counties)


def suspect_price_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find weeks whose mean includes an outlier relative to the county's prices at the time."""
    data = DataFolder(spark, data_dir)
    return profiling.find_outlier_weeks(data.raw, data.counties)


def seasonal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each county's typical price by calendar month with its overall price level."""
    data = DataFolder(spark, data_dir)
    return profiling.seasonal_profile(weekly_prices(data.raw, data.counties))


def comparison_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return paired weekly proxy and target prices with their difference and min/max band."""
    data = DataFolder(spark, data_dir)
    return agreement.comparison_band(compute_paired_totals(data.raw, data.counties))


def agreement_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute agreement statistics between proxy and target prices for each county."""
    data = DataFolder(spark, data_dir)
    return agreement.agreement_stats(compute_paired_totals(data.raw, data.counties))


def lagged_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each county's agreement between the target and the proxy lagged by 0 to 4 weeks."""
    data = DataFolder(spark, data_dir)
    return agreement.lagged_agreement(compute_paired_totals(data.raw, data.counties))


def approx_weekly_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate weekly quantiles of raw prices as an outlier-robust price level check."""
    return profiling.compute_approx_weekly_quantiles(DataFolder(spark, data_dir).raw)


def approx_feed_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the size of each commodity's panel without building it."""
    return profiling.compute_approx_cardinality(DataFolder(spark, data_dir).proxy)
