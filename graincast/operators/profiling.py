"""Profile the feeds: size, county spellings, coverage, gaps, seasonality and price levels."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from graincast.functions.aggregates import estimate_distinct
from graincast.functions.text import strip
from graincast.functions.weeks import add_weeks, weeks_between
from graincast.operators.cleaning import (
    FEEDS,
    is_commodity,
    filter_requested_counties,
    parse_market_rows,
    parse_rows,
    parsed_columns,
    union_feeds,
)
from graincast.operators.series import series_window
from graincast.operators.tables import with_membership_flag, stack
from graincast.operators.weekly import aggregate_weekly_means
from graincast.settings import DEFAULT_RULES, FeedRules
from graincast.sources.literals import create_literal_df

# The quantile sketch's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000

_PREVIEW_COLUMNS = (
    "received_at",
    "county",
    "price_date",
    "wholesale",
    "commodity_classification",
)


def summarise_feeds(
    feeds: Mapping[str, DataFrame],
    counties: DataFrame,
    rules: FeedRules = DEFAULT_RULES,
) -> DataFrame:
    """Summarise each raw feed's shape, row count after each cleaning stage and week range."""
    parsed_cols = parsed_columns(rules)
    matches_commodity = is_commodity(rules)
    by_week = (
        union_feeds(**feeds)
        .groupBy(
            "feed",
            F.when(matches_commodity, parsed_cols["county"]).alias("county"),
            F.when(matches_commodity, parsed_cols["week_start"]).alias("week_start"),
        )
        .agg(
            F.count("*").alias("n_rows"), F.count_if(matches_commodity).alias("n_white")
        )
    )
    by_county = by_week.groupBy("feed", "county").agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_white").alias("n_white"),
        F.sum(F.when(F.isnotnull("week_start"), F.col("n_rows"))).alias("n_dated"),
        F.count("week_start").alias("n_weeks"),
        F.min("week_start").alias("first_week"),
        F.max("week_start").alias("last_week"),
    )
    column_counts = [(feed, len(raw.columns)) for feed, raw in feeds.items()]
    shapes = create_literal_df(
        counties.sparkSession, column_counts, "feed string, n_columns int"
    )
    requested_filter = "FILTER (WHERE is_requested)"
    return (
        stack(
            with_membership_flag(by_county, F.col("county"), counties, "is_requested"),
            shapes,
        )
        .groupBy("feed")
        .agg(
            F.max("n_columns").alias("n_columns"),
            F.sum("n_rows").alias("n_rows"),
            F.sum("n_white").alias("n_white"),
            F.expr(f"sum(n_dated) {requested_filter} AS n_kept"),
            F.expr(f"sum(n_weeks) {requested_filter} AS n_county_weeks"),
            F.expr(f"count(first_week) {requested_filter} AS n_counties"),
            F.expr(f"min(first_week) {requested_filter} AS first_week"),
            F.expr(f"max(last_week) {requested_filter} AS last_week"),
        )
        .fillna(0)
    )


def preview_feeds(
    feeds: Mapping[str, DataFrame], n_rows: int = 5, rules: FeedRules = DEFAULT_RULES
) -> DataFrame:
    """Return the first ``n_rows`` raw rows received per feed for the configured commodity."""
    order = [F.asc_nulls_last(name) for name in _PREVIEW_COLUMNS]
    previews = {
        feed: raw.filter(is_commodity(rules))
        .select(*_PREVIEW_COLUMNS)
        .orderBy(*order)
        .limit(n_rows)
        for feed, raw in feeds.items()
    }
    row_no = F.row_number().over(Window.partitionBy("feed").orderBy(*order))
    return union_feeds(**previews).select(
        "feed", row_no.alias("row_no"), *_PREVIEW_COLUMNS
    )


def county_series(
    raw: DataFrame, county: str, rules: FeedRules = DEFAULT_RULES
) -> DataFrame:
    """Return one county's mean, minimum and maximum price per feed and week."""
    # This filter is pushed down to the file scan and keeps every value that strips to the name.
    candidates = raw.filter(F.col("county").contains(county))
    weeks = _aggregate_weekly_ranges(
        parse_rows(candidates, rules).filter(F.col("county") == county)
    )
    return weeks.select(
        "feed", "week_start", "n_rows", "price", "min_price", "max_price"
    )


def find_outlier_weeks(
    raw: DataFrame,
    counties: DataFrame,
    factor: float = 3.0,
    half_window: int = 4,
    rules: FeedRules = DEFAULT_RULES,
) -> DataFrame:
    """Find weeks with a raw price more than ``factor`` times above or below the rolling median.

    A weekly mean includes every parseable price, so one misplaced decimal point distorts it and any
    values imputed from it. ``usual_price`` is the median over the week and the ``half_window``
    priced weeks on either side. Weekly min and max suffice, so raw rows are never shuffled.
    """
    centred_window = series_window(["feed", "county"]).rowsBetween(
        -half_window, half_window
    )
    median = F.col("usual_price")
    return (
        filter_requested_counties(
            _aggregate_weekly_ranges(parse_rows(raw, rules)), counties
        )
        .filter("n_priced > 0")
        .withColumn("usual_price", F.percentile("price", 0.5).over(centred_window))
        .filter(
            (F.col("max_price") > median * factor)
            | (F.col("min_price") < median / factor)
        )
        .drop("n_rows")
    )


def audit_county_spellings(
    raw: DataFrame,
    counties: DataFrame,
    centroids: DataFrame,
    rules: FeedRules = DEFAULT_RULES,
) -> DataFrame:
    """List county spellings per feed and the normalisation needed to match a requested county."""
    spellings = (
        raw.filter(is_commodity(rules) & F.isnotnull("county"))
        .groupBy("feed", "county")
        .agg(F.count("*").alias("n_rows"))
        .withColumn("stripped", strip(F.col("county")))
    )
    lookups = {
        "is_exact": (F.col("county"), counties),
        "is_padded": (F.col("stripped"), counties),
        "is_other_case": (
            F.lower("stripped"),
            counties.select(F.lower("county")).distinct(),
        ),
        "has_centroid": (F.col("stripped"), centroids.select("county")),
    }
    for flag, (lookup_key, lookup_table) in lookups.items():
        spellings = with_membership_flag(spellings, lookup_key, lookup_table, flag)
    match_kind = (
        F.when(F.col("is_exact"), "exact")
        .when(F.col("is_padded"), "padded")
        .when(F.col("is_other_case"), "other_case")
        .otherwise("none")
    )
    return spellings.select(
        "feed", "county", "n_rows", match_kind.alias("match_kind"), "has_centroid"
    )


def coverage(weekly: DataFrame) -> DataFrame:
    """Return the first week, last week and number of weeks with data per feed and county."""
    return weekly.groupBy("feed", "county").agg(
        F.min("week_start").alias("min_date"),
        F.max("week_start").alias("max_date"),
        F.count("*").alias("n_weeks"),
    )


def coverage_matrix(weekly: DataFrame, feeds: Sequence[str] = FEEDS) -> DataFrame:
    """Pivot week counts to one row per county and one column per feed, with 0 for no data."""
    return weekly.groupBy("county").agg(
        *(F.count_if(F.col("feed") == feed).alias(f"{feed}_weeks") for feed in feeds)
    )


def find_gap_runs(weekly: DataFrame, counties: DataFrame) -> DataFrame:
    """Find each county's runs of consecutive weeks without a price within its feed's date range.

    Gaps are derived from adjacent priced rows, so missing weeks are never expanded into rows.
    ``weekly`` is read twice.
    """
    # One row per feed, so this is safe to broadcast.
    feed_ranges = weekly.groupBy("feed").agg(
        F.min("week_start").alias("first_week"), F.max("week_start").alias("last_week")
    )
    # A sentinel row with a null week sorts first in each series and captures the leading gap.
    sentinels = counties.withColumn("feed", F.explode(F.lit(list(FEEDS))))
    priced = weekly.filter("price IS NOT NULL").select("feed", "county", "week_start")
    next_priced = F.lead("week_start").over(series_window(["feed", "county"]))
    gaps = (
        stack(priced, sentinels)
        .withColumn("next_priced", next_priced)
        .join(F.broadcast(feed_ranges), "feed")
        .withColumn("gap_start", F.coalesce(add_weeks("week_start", 1), "first_week"))
        .withColumn("gap_end", F.coalesce(add_weeks("next_priced", -1), "last_week"))
        .filter("gap_start <= gap_end")
    )
    is_leading = F.isnull("week_start")
    is_trailing = F.isnull("next_priced")
    gap_kind = (
        F.when(is_leading & is_trailing, "whole")
        .when(is_leading, "leading")
        .when(is_trailing, "trailing")
        .otherwise("inner")
    )
    n_weeks = weeks_between("gap_start", "gap_end") + 1
    return gaps.select(
        "feed",
        "county",
        "gap_start",
        "gap_end",
        n_weeks.alias("n_weeks"),
        gap_kind.alias("gap_kind"),
    )


def seasonal_profile(weekly: DataFrame) -> DataFrame:
    """Return each series' mean weekly price per calendar month and its ratio to the series mean."""
    months = (
        weekly.filter("price IS NOT NULL")
        .repartition("feed", "county")
        .groupBy("feed", "county", F.month("week_start").alias("month_of_year"))
        .agg(F.count("*").alias("n_weeks"), F.sum("price").alias("price_sum"))
        .withColumn("mean_price", F.expr("price_sum / n_weeks"))
    )
    window = Window.partitionBy("feed", "county")
    mean = F.sum("price_sum").over(window) / F.sum("n_weeks").over(window)
    return months.withColumn("seasonal_index", F.try_divide("mean_price", mean)).drop(
        "price_sum"
    )


def compute_approx_weekly_quantiles(
    raw: DataFrame, rules: FeedRules = DEFAULT_RULES
) -> DataFrame:
    """Return the count and approximate p10/p50/p90 of all raw prices per feed and week."""
    weeks = (
        parse_rows(raw, rules)
        .groupBy("feed", "week_start")
        .agg(
            F.expr("count(week_start, price) AS n"),
            F.percentile_approx("price", [0.1, 0.5, 0.9], QUANTILE_ACCURACY).alias("q"),
        )
    )
    return weeks.filter("n > 0").selectExpr(
        "feed", "week_start", "n", "q[0] AS p10", "q[1] AS p50", "q[2] AS p90"
    )


def compute_approx_cardinality(proxy: DataFrame) -> DataFrame:
    """Estimate the number of distinct counties, market series and weekly rows per commodity."""
    any_commodity = FeedRules(commodity="")
    rows = parse_market_rows(proxy, any_commodity).filter("week_start IS NOT NULL")
    grains = {
        "approx_counties": ["county"],
        "approx_series": ["county", "market"],
        "approx_series_weeks": ["county", "market", "week_start"],
    }
    estimates = (estimate_distinct(*keys).alias(name) for name, keys in grains.items())
    return rows.groupBy("commodity_classification").agg(
        F.count("*").alias("n_rows"), *estimates
    )


def _aggregate_weekly_ranges(parsed: DataFrame) -> DataFrame:
    min_max_aggs = F.min("price").alias("min_price"), F.max("price").alias("max_price")
    return aggregate_weekly_means(parsed, ["feed", "county"], *min_max_aggs)
