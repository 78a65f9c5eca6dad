"""Weekly panels with a gap-filled, smoothed proxy price and the target price per county and week."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graincast.operators.cleaning import PROXY, parse_market_rows
from graincast.operators.series import (
    Calendar,
    get_calendar,
    centred_mean,
    forward_backward_fill,
    reindex_to_series_calendar,
    reindex_to_shared_calendar,
    trailing_mean,
    full_series_window,
)
from graincast.operators.weekly import (
    COUNTY_WEEK_KEY,
    has_rows,
    aggregate_weekly_means,
    with_mean_prices,
)
from graincast.settings import DEFAULT_RULES, FeedRules
from graincast.sources.literals import create_literal_df
from graincast.sources.sizing import (
    repartition_by_input_size,
    fits_default_partitioning,
)

COUNTY_KEY = ["county"]
COUNTY_MARKET_KEY = ["county", "market"]
PANEL_PRICE_COLUMNS = ["proxy_price", "proxy_smooth", "target_price"]
PANEL_SCHEMA = "county string, week_start date, proxy_price double, proxy_smooth double, target_price double"


def main_panel(totals: DataFrame, counties: DataFrame, calendar: Calendar) -> DataFrame:
    """Build the main panel with a shared calendar, a centred moving average and all target weeks.

    Target weeks outside the calendar have no proxy price. They use the smoothed price of the
    nearest calendar week, so the model can also train on trades made after the proxy feed ends.
    """
    in_calendar = F.col("week_start").between(*calendar)
    prices = with_mean_prices(totals).select(
        *COUNTY_WEEK_KEY, "proxy_price", "target_price"
    )
    return (
        reindex_to_shared_calendar(prices, counties, calendar, fill=["proxy_price"])
        .withColumn("proxy_price", F.when(in_calendar, F.col("proxy_price")))
        .withColumn(
            "proxy_smooth", F.when(in_calendar, centred_mean("proxy_price", COUNTY_KEY))
        )
        .withColumn("proxy_smooth", forward_backward_fill("proxy_smooth", COUNTY_KEY))
        .select(*COUNTY_WEEK_KEY, *PANEL_PRICE_COLUMNS)
    )


def build_starter_panel(totals: DataFrame) -> DataFrame:
    """Build the baseline panel over each county's proxy date range, with a trailing average."""
    prices = (
        repartition_by_input_size(with_mean_prices(totals), COUNTY_KEY)
        .withColumns(_proxy_date_bounds())
        .filter("week_start BETWEEN proxy_first AND proxy_last")
        .select(*COUNTY_WEEK_KEY, "proxy_price", "target_price")
    )
    return (
        reindex_to_series_calendar(prices, COUNTY_KEY, fill=["proxy_price"])
        .withColumn("proxy_smooth", trailing_mean("proxy_price", COUNTY_KEY))
        .select(*COUNTY_WEEK_KEY, *PANEL_PRICE_COLUMNS)
    )


def market_panel(proxy: DataFrame, rules: FeedRules = DEFAULT_RULES) -> DataFrame:
    """Build a gap-filled weekly series per market in the raw proxy feed, with both moving averages.

    Quotes are partially aggregated before the shuffle, so a high-volume market sends only weekly
    aggregates to a single task. Partition sizes then depend on the session config. If that would
    make them too large, the raw quotes are repartitioned by market and week first.
    """
    keys = [*COUNTY_MARKET_KEY, "week_start"]
    quotes = parse_market_rows(proxy, rules).select(*keys, "price")
    if not fits_default_partitioning(quotes):
        quotes = repartition_by_input_size(quotes, keys, from_raw=True)
    weekly_means = repartition_by_input_size(
        aggregate_weekly_means(quotes, COUNTY_MARKET_KEY),
        COUNTY_MARKET_KEY,
        from_raw=True,
    )
    weekly_prices = weekly_means.selectExpr(
        *keys, "price AS observed_price", "price AS proxy_price"
    )
    return reindex_to_series_calendar(
        weekly_prices, COUNTY_MARKET_KEY, fill=["proxy_price"]
    ).withColumns(
        {
            "smooth_centred": centred_mean("proxy_price", COUNTY_MARKET_KEY),
            "smooth_trailing": trailing_mean("proxy_price", COUNTY_MARKET_KEY),
        }
    )


def build_fill_lineage(
    weekly_proxy_prices: DataFrame, counties: DataFrame
) -> DataFrame:
    """Return the main panel's proxy prices, each with its ``source_week`` and ``fill_kind``.

    ``weekly_proxy_prices`` is scanned twice.
    """
    calendar = get_calendar(weekly_proxy_prices)
    observed = weekly_proxy_prices.filter("price IS NOT NULL").selectExpr(
        *COUNTY_WEEK_KEY, "price AS proxy_price", "week_start AS source_week"
    )
    if calendar is None:
        filled = create_literal_df(counties.sparkSession, [], observed.schema)
    else:
        filled = reindex_to_shared_calendar(
            observed, counties, calendar, ["proxy_price", "source_week"]
        )
    source_week = F.col("source_week")
    week = F.col("week_start")
    fill_kind = (
        F.when(source_week == week, "observed")
        .when(source_week < week, "forward")
        .when(source_week > week, "backward")
        .otherwise("none")
    )
    return filled.withColumn("fill_kind", fill_kind)


def compute_target_history_gain(totals: DataFrame, counties: DataFrame) -> DataFrame:
    """Count the priced target weeks per county that the main panel keeps and the baseline drops.

    The main panel keeps every priced week and the baseline keeps those within the county's proxy
    date range, so neither panel has to be built.
    """
    week = F.col("week_start")
    in_proxy_range = week.between(F.col("proxy_first"), F.col("proxy_last"))
    priced_week = F.when(F.col("target_priced") > 0, week)
    has_proxy = F.count("proxy_first") > 0
    gains = (
        totals.withColumns(_proxy_date_bounds())
        .groupBy("county")
        .agg(
            F.count(priced_week).alias("script_weeks"),
            F.count(F.when(in_proxy_range, priced_week)).alias("starter_weeks"),
            F.when(has_proxy, F.count_if(priced_week < F.col("proxy_first"))).alias(
                "gained_before"
            ),
            F.when(has_proxy, F.count_if(priced_week > F.col("proxy_last"))).alias(
                "gained_after"
            ),
            F.max(priced_week).alias("script_last"),
            F.max(F.when(in_proxy_range, priced_week)).alias("starter_last"),
        )
    )
    return counties.join(gains, "county", "left").fillna(
        0, ["script_weeks", "starter_weeks"]
    )


def _proxy_date_bounds() -> dict[str, Column]:
    proxy_week = F.when(has_rows(PROXY), F.col("week_start"))
    return {
        "proxy_first": F.min(proxy_week).over(full_series_window(COUNTY_KEY)),
        "proxy_last": F.max(proxy_week).over(full_series_window(COUNTY_KEY)),
    }
