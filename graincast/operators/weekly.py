"""Weekly aggregation of parsed feed rows.

This is the only step that processes every raw row. Sums and counts are partially aggregated before
the shuffle, so even a skewed county with a third of the rows is reduced to one row per week.

There are two layouts. *Weekly prices* have one row per feed, county and week. *Paired totals* hold
both feeds' sums and counts in one row per county and week. They are equivalent to a full outer join
of the two weekly series without the cost of a join, and can be updated incrementally.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graincast.operators.cleaning import (
    FEEDS,
    is_commodity,
    filter_requested_counties,
    parse_with_undated_rows,
    parse_rows,
)
from graincast.operators.tables import stack
from graincast.settings import DEFAULT_RULES, FeedRules

COUNTY_WEEK_KEY = ["county", "week_start"]
FEED_COUNTY_WEEK_KEY = ["feed", *COUNTY_WEEK_KEY]
WEEKLY_PRICE_SCHEMA = "feed string, county string, week_start date, price double, n_rows bigint, n_priced bigint"
PAIRED_TOTALS_SCHEMA = (
    "county string, week_start date, proxy_rows bigint, proxy_priced bigint, proxy_sum double, "
    "target_rows bigint, target_priced bigint, target_sum double"
)

_TOTAL_EXPRS = {
    "rows": "count(week_start)",
    "priced": "count(price)",
    "sum": "sum(price)",
}


def aggregate_weekly_means(
    parsed_df: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Compute mean ``price``, ``n_rows``, ``n_priced`` and any ``extra_aggs`` per key and week.

    Weeks with no valid price are kept with a null price. Rows with a null week are dropped.
    """
    weekly_df = parsed_df.groupBy(*keys, "week_start").agg(
        F.avg("price").alias("price"),
        F.count("week_start").alias("n_rows"),
        F.count("price").alias("n_priced"),
        *extra_aggs,
    )
    return weekly_df.filter("n_rows > 0")


def weekly_prices(
    raw_df: DataFrame, counties: DataFrame, rules: FeedRules = DEFAULT_RULES
) -> DataFrame:
    """Compute the weekly mean price per feed and requested county from the unioned raw feeds."""
    return filter_requested_counties(
        aggregate_weekly_means(parse_rows(raw_df, rules), ["feed", "county"]), counties
    )


def pivot_feed_totals(
    parsed_df: DataFrame, keys: Sequence[str] = COUNTY_WEEK_KEY, *extra_aggs: Column
) -> DataFrame:
    """Aggregate parsed rows into paired totals by ``keys``, including any ``extra_aggs``."""
    return _sum_by_feed(parsed_df, keys, *extra_aggs).filter(
        "proxy_rows + target_rows > 0"
    )


def _sum_by_feed(
    parsed_df: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    # The feed name is a literal in each feed's scan, so these predicates are constant-folded.
    flagged_df = parsed_df.selectExpr(
        "*", *(f"feed = '{feed}' AS is_{feed}" for feed in FEEDS)
    )
    total_aggs = (
        F.expr(f"{agg_expr} FILTER (WHERE is_{feed}) AS {feed}_{metric}")
        for feed in FEEDS
        for metric, agg_expr in _TOTAL_EXPRS.items()
    )
    return flagged_df.groupBy(*keys).agg(*total_aggs, *extra_aggs)


def compute_paired_totals(
    raw_df: DataFrame, counties: DataFrame, rules: FeedRules = DEFAULT_RULES
) -> DataFrame:
    """Compute paired totals per requested county and week from the unioned raw feeds."""
    return filter_requested_counties(
        pivot_feed_totals(parse_rows(raw_df, rules)), counties
    )


def compute_totals_with_undated(
    raw_df: DataFrame, counties: DataFrame, rules: FeedRules = DEFAULT_RULES
) -> DataFrame:
    """Like :func:`compute_paired_totals`, but also count undated rows in the same scan.

    Each distinct ``undated`` row is returned with its occurrence count in ``n_rows``.
    """
    parsed_df = parse_with_undated_rows(raw_df, rules).filter(is_commodity(rules))
    totals_df = _sum_by_feed(
        parsed_df, [*COUNTY_WEEK_KEY, "undated"], F.count("*").alias("n_rows")
    )
    return filter_requested_counties(totals_df, counties)


def sum_paired_totals(*totals_dfs: DataFrame) -> DataFrame:
    """Sum paired totals per county and week."""
    total_cols = [f"{feed}_{metric}" for feed in FEEDS for metric in _TOTAL_EXPRS]
    return (
        stack(*totals_dfs)
        .groupBy(*COUNTY_WEEK_KEY)
        .agg(*(F.sum(name).alias(name) for name in total_cols))
    )


def has_rows(feed: str) -> Column:
    """Return a predicate for paired totals that have rows from ``feed``, priced or not."""
    return F.col(f"{feed}_rows") > 0


def with_mean_prices(totals_df: DataFrame) -> DataFrame:
    """Add the weekly means ``proxy_price`` and ``target_price`` to paired totals."""
    return totals_df.selectExpr(
        "*",
        *(f"try_divide({feed}_sum, {feed}_priced) AS {feed}_price" for feed in FEEDS),
    )


def unpivot_totals(totals_df: DataFrame) -> DataFrame:
    """Unpivot paired totals into weekly prices."""
    feed_structs = [
        F.struct(
            F.lit(feed).alias("feed"),
            *COUNTY_WEEK_KEY,
            F.col(f"{feed}_price").alias("price"),
            F.col(f"{feed}_rows").alias("n_rows"),
            F.col(f"{feed}_priced").alias("n_priced"),
        )
        for feed in FEEDS
    ]
    return (
        with_mean_prices(totals_df)
        .select(F.inline(F.array(*feed_structs)))
        .filter("n_rows > 0")
    )
