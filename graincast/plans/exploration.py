"""Data exploration jobs: feed profiling, nearest-neighbour counties and a sorted export."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graincast.operators.agreement import comparison_band, build_county_profiles
from graincast.operators.cleaning import (
    FEEDS,
    PROXY,
    filter_requested_counties,
    parse_rows,
    resolve_feed_rules,
    union_feeds,
)
from graincast.operators.neighbours import N_NEIGHBOURS, find_nearest_neighbours_wide
from graincast.operators.ordering import with_global_row_number
from graincast.operators.tables import union_with_tag
from graincast.operators.weekly import COUNTY_WEEK_KEY
from graincast.plans.feeds import Counties, Feeds
from graincast.session import run_concurrently
from graincast.settings import DEFAULT_RULES, FeedRules
from graincast.sources.filesystem import PathLike, join_path
from graincast.sources.inputs import Source, read_centroids, read_counties, read_feed
from graincast.sources.publishing import publish_csv, publish_table
from graincast.sources.scratch import materialize


class FeedProfile(NamedTuple):
    """Output tables of :func:`run_feed_profile`, each published under its field name."""

    summary: DataFrame
    coverage: DataFrame
    coverage_matrix: DataFrame
    overlap: DataFrame
    agreement: DataFrame


def run_feed_profile(
    spark: SparkSession,
    *,
    proxy: Source,
    target: Source,
    counties: Counties,
    output_dir: PathLike,
    rules: FeedRules = DEFAULT_RULES,
) -> FeedProfile:
    """Publish per-county coverage and agreement statistics from a single scan of the feeds.

    Disable ``rules.strip_counties`` to profile the feeds as they were delivered.
    """
    totals_df = Feeds.open(spark, proxy, target, counties, rules).stored_totals()

    def publish(table_name: str, df: DataFrame) -> DataFrame:
        return publish_table(df, join_path(output_dir, table_name))

    summary_df, overlap_df = run_concurrently(
        spark,
        lambda: publish("summary", build_county_profiles(totals_df)),
        lambda: publish("overlap", comparison_band(totals_df)),
    )
    coverage_by_feed = {
        feed: summary_df.select(
            "county", f"{feed}_first", f"{feed}_last", f"{feed}_weeks"
        ).toDF("county", "min_date", "max_date", "n_weeks")
        for feed in FEEDS
    }
    agreement_cols = ("county", "n", "corr", "mean_bias", "mae")
    coverage_df, matrix_df, agreement_df = run_concurrently(
        spark,
        lambda: publish(
            "coverage", union_with_tag("feed", coverage_by_feed).filter("n_weeks > 0")
        ),
        lambda: publish(
            "coverage_matrix",
            summary_df.select("county", "proxy_weeks", "target_weeks"),
        ),
        lambda: publish(
            "agreement", summary_df.filter("n > 0").select(*agreement_cols)
        ),
    )
    return FeedProfile(summary_df, coverage_df, matrix_df, overlap_df, agreement_df)


def materialize_proxy_centroids(
    centroids: DataFrame,
    proxy: DataFrame,
    counties: DataFrame,
    rules: FeedRules = DEFAULT_RULES,
) -> DataFrame:
    """Materialize the centroids of requested counties that have at least one dated proxy row."""
    raw_df = union_feeds(proxy=proxy)
    parsed_df = parse_rows(raw_df, resolve_feed_rules(raw_df, rules))
    dated_counts_df = parsed_df.groupBy("county").agg(F.count("week_start").alias("n"))
    proxy_counties_df = filter_requested_counties(
        dated_counts_df.filter("n > 0"), counties
    )
    return materialize(filter_requested_counties(centroids, proxy_counties_df))


def run_neighbours(
    spark: SparkSession,
    *,
    centroids: Source | Sequence[tuple[str, float, float]],
    proxy: Source,
    counties: Counties,
    k: int = N_NEIGHBOURS,
    rules: FeedRules = DEFAULT_RULES,
) -> DataFrame:
    """Find the ``k`` nearest neighbours among requested counties with proxy data.

    Returns one row per county.
    """
    proxy_centroids_df = materialize_proxy_centroids(
        read_centroids(spark, centroids),
        read_feed(spark, proxy, PROXY),
        read_counties(spark, counties),
        rules,
    )
    return find_nearest_neighbours_wide(proxy_centroids_df, k)


def export_panel(
    panel_df: DataFrame, path: PathLike, single_file: bool = False
) -> DataFrame:
    """Publish a panel as CSV with row numbers ordered by county and week, and read it back."""
    numbered_df = with_global_row_number(panel_df, COUNTY_WEEK_KEY).select(
        "row_no", *panel_df.columns
    )
    return publish_csv(numbered_df, path, single_file)
