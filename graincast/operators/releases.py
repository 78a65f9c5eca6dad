"""Process weekly releases: published target price averages, with duplicates and corrections."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graincast.functions.numeric import is_finite
from graincast.functions.text import strip
from graincast.functions.weeks import parse_week_label
from graincast.operators.cleaning import is_commodity
from graincast.operators.tables import with_membership_flag
from graincast.operators.weekly import COUNTY_WEEK_KEY
from graincast.settings import DEFAULT_RULES, FeedRules

# Maximum absolute difference between the price per kg and the bag price divided by the bag size.
BAG_PRICE_TOLERANCE = 0.01


def release_reject_reason() -> Column:
    """Return the reject reason for a raw release row, or null if the row is valid."""
    return (
        F.when(parse_week_label(F.col("week_label")).isNull(), "bad_week")
        .when(F.coalesce(strip(F.col("county")), F.lit("")) == "", "no_county")
        .when(~is_finite(F.col("avg_price_per_kg")), "no_price")
    )


def unusable_releases(releases: DataFrame) -> DataFrame:
    """Return the invalid release rows unchanged, with an added ``reason`` column."""
    return releases.withColumn("reason", release_reject_reason()).filter(
        "reason IS NOT NULL"
    )


def parse_release_versions(releases: DataFrame) -> DataFrame:
    """Parse valid release rows into ``county``, ``week_start``, ``price`` and ``published_at``."""
    price = F.col("avg_price_per_kg")
    versions = releases.filter(is_finite(price)).select(
        strip(F.col("county")).alias("county"),
        parse_week_label(F.col("week_label")).alias("week_start"),
        price.alias("price"),
        "published_at",
    )
    return versions.filter("county != '' AND week_start IS NOT NULL")


def get_latest_prices(versions: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return the latest version per county and week, breaking ties by highest price.

    This is a ``max`` aggregation, so it is independent of arrival order and supports streaming.
    """
    latest = F.max(F.struct("published_at", "price"))
    return versions.groupBy(*COUNTY_WEEK_KEY).agg(
        latest["price"].alias("price"),
        latest["published_at"].alias("published_at"),
        *extra_aggs,
    )


def conform_releases(
    releases: DataFrame, rules: FeedRules = DEFAULT_RULES
) -> DataFrame:
    """Return the latest price per county and week; empty if ``rules`` select another commodity."""
    commodity = F.lit(rules.release_commodity).alias("commodity_classification")
    prices = get_latest_prices(parse_release_versions(releases))
    conformed = prices.select(*COUNTY_WEEK_KEY, commodity, "price", "published_at")
    return conformed.filter(is_commodity(rules))


def audit_releases(releases: DataFrame, counties: DataFrame) -> DataFrame:
    """Count rows by outcome, inconsistent prices and missing counties per week label."""
    bag_price, bag_kg, kg_price = map(
        F.col, ["avg_price_per_bag", "bag_size_kg", "avg_price_per_kg"]
    )
    is_comparable = is_finite(bag_price) & is_finite(kg_price) & (bag_kg > 0)
    is_inconsistent = (
        F.abs(kg_price - F.try_divide(bag_price, bag_kg)) > BAG_PRICE_TOLERANCE
    )
    by_county = releases.groupBy(
        F.coalesce("week_label", F.lit("")).alias("week_label"),
        strip(F.col("county")).alias("county"),
    ).agg(
        F.count("*").alias("n_rows"),
        F.count(release_reject_reason()).alias("n_unusable"),
        F.count_if(is_comparable & is_inconsistent).alias("n_inconsistent"),
    )

    has_price = F.col("n_rows") > F.col("n_unusable")
    by_label = (
        with_membership_flag(by_county, F.col("county"), counties, "is_requested")
        .groupBy("week_label")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("n_rows", "n_unusable", "n_inconsistent")
            ),
            F.count_if(has_price).alias("n_current"),
            F.count_if(has_price & F.col("is_requested")).alias("n_present"),
        )
        .withColumn("week_start", parse_week_label(F.col("week_label")))
    )
    n_absent = F.when(F.isnotnull("week_start"), counties.count() - F.col("n_present"))
    return by_label.select(
        "week_label",
        "week_start",
        "n_rows",
        "n_unusable",
        "n_current",
        F.expr("n_rows - n_unusable - n_current AS n_superseded"),
        "n_inconsistent",
        n_absent.alias("n_absent_counties"),
    )
