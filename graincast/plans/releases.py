"""Jobs that load weekly releases, upsert them into the target series and score submissions."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from graincast.operators.cleaning import (
    TARGET,
    filter_requested_counties,
    resolve_feed_rules,
    union_feeds,
)
from graincast.operators.releases import conform_releases, unusable_releases
from graincast.operators.submission import score_submission, validate_submission
from graincast.operators.weekly import COUNTY_WEEK_KEY, weekly_prices
from graincast.plans.feeds import Counties
from graincast.session import run_concurrently
from graincast.settings import DEFAULT_RULES, FORECAST_WEEKS, FeedRules
from graincast.sources.filesystem import PathLike, join_path
from graincast.sources.inputs import (
    Source,
    read_counties,
    read_feed,
    read_releases,
    read_submission,
)
from graincast.sources.publishing import publish_table
from graincast.sources.scratch import materialize, scratch_scope
from graincast.sources.stored_tables import QUARTER_PARTITION_EXPR, KeyedTable

_WEEKLY_TARGET_SCHEMA = (
    "county string, week_start date, traded struct<price: double>, "
    "released struct<published_at: timestamp_ntz, price: double>"
)


def load_releases(
    spark: SparkSession,
    releases: Source,
    output_dir: PathLike,
    rules: FeedRules = DEFAULT_RULES,
) -> DataFrame:
    """Materialize the latest released prices and write invalid rows to ``quarantine/releases``."""
    raw_df = read_releases(spark, releases)
    quarantine_path = join_path(output_dir, "quarantine", "releases")
    released_prices_df, _ = run_concurrently(
        spark,
        lambda: materialize(conform_releases(raw_df, rules)),
        lambda: publish_table(unusable_releases(raw_df), quarantine_path),
    )
    return released_prices_df


def run_release_upsert(
    spark: SparkSession,
    *,
    target: Source,
    counties: Counties,
    releases: Source,
    output_dir: PathLike,
    rules: FeedRules = DEFAULT_RULES,
) -> DataFrame:
    """Upsert released prices into the stored ``weekly_target`` table and return the table.

    Each run first upserts the mean price of every week in ``target``, so ``target`` must contain all
    trades for those weeks. A release then overrides that price, which is kept as ``previous_price``,
    or inserts a new week. The latest publication takes precedence regardless of merge order.
    """
    target_df = union_feeds(target=read_feed(spark, target, TARGET))
    counties = read_counties(spark, counties)
    released_prices_df = filter_requested_counties(
        conform_releases(read_releases(spark, releases), rules), counties
    )
    path = join_path(output_dir, "weekly_target")
    table = KeyedTable(
        spark, path, _WEEKLY_TARGET_SCHEMA, COUNTY_WEEK_KEY, QUARTER_PARTITION_EXPR
    )

    @scratch_scope()
    def upsert_prices(
        prices_df: DataFrame,
        struct_col: str,
        resolve: Callable[[Column, Column], Column],
    ) -> None:
        incoming_struct = F.struct(*prices_df.drop(*COUNTY_WEEK_KEY).columns).alias(
            "offer"
        )
        incoming_df = materialize(prices_df.select(*COUNTY_WEEK_KEY, incoming_struct))
        joined_df = incoming_df.join(
            table.read(matching=incoming_df.select(*COUNTY_WEEK_KEY)),
            COUNTY_WEEK_KEY,
            "left",
        )
        resolved = resolve(F.col("offer"), F.col(struct_col))
        table.upsert(
            joined_df.filter(~resolved.eqNullSafe(F.col(struct_col))).withColumn(
                struct_col, resolved
            )
        )

    traded_prices_df = weekly_prices(
        target_df, counties, resolve_feed_rules(target_df, rules)
    )
    upsert_prices(
        traded_prices_df.select(*COUNTY_WEEK_KEY, "price"), "traded", F.coalesce
    )
    upsert_prices(
        released_prices_df.select(*COUNTY_WEEK_KEY, "published_at", "price"),
        "released",
        F.greatest,
    )
    merge_action = F.when(F.isnull("released"), "kept").when(
        F.isnull("traded"), "inserted"
    )
    return table.read().select(
        *COUNTY_WEEK_KEY,
        F.coalesce("released.price", "traded.price").alias("price"),
        F.when(F.isnotnull("released"), F.col("traded.price")).alias("previous_price"),
        merge_action.otherwise("updated").alias("merge_action"),
    )


def run_scoring(
    spark: SparkSession,
    *,
    submission: Source,
    releases: Source,
    weeks: Sequence[date] = FORECAST_WEEKS,
) -> DataFrame:
    """Score a published submission against subsequently released prices.

    Raises:
        InputError: If the submission has a duplicate id or a missing prediction.
    """
    predictions_df = read_submission(spark, submission)
    released_prices_df = conform_releases(read_releases(spark, releases))
    validate_submission(predictions_df)
    return score_submission(predictions_df, released_prices_df, weeks)
