"""Proxy-target agreement metrics, computed from paired totals without gap filling or smoothing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graincast.functions.aggregates import MIN_PAIRS, safe_corr, varies
from graincast.functions.numeric import round_half_even
from graincast.operators.cleaning import FEEDS, PROXY, TARGET
from graincast.operators.panels import COUNTY_KEY
from graincast.operators.series import lead_weeks
from graincast.operators.weekly import COUNTY_WEEK_KEY, has_rows, with_mean_prices


def comparison_band(totals_df: DataFrame) -> DataFrame:
    """Return both prices, their difference and their low/high band for weeks in both feeds."""
    price_cols = ["target_price", "proxy_price"]
    diff = F.col("target_price") - F.col("proxy_price")
    return with_mean_prices(
        totals_df.filter(has_rows(PROXY) & has_rows(TARGET))
    ).select(
        *COUNTY_WEEK_KEY,
        *price_cols,
        diff.alias("diff"),
        F.abs(diff).alias("abs_diff"),
        F.when(diff.isNotNull(), F.least(*price_cols)).alias("band_low"),
        F.when(diff.isNotNull(), F.greatest(*price_cols)).alias("band_high"),
    )


def agreement_stats(totals_df: DataFrame) -> DataFrame:
    """Compute each county's overlapping week count, correlation, bias and MAE, to 3 decimals.

    A week with a null price counts towards ``n``, is excluded from the bias and MAE, and makes the
    correlation null.
    """
    return (
        comparison_band(totals_df)
        .groupBy("county")
        .agg(*_agreement_aggregates(F.lit(True)))
    )


def build_county_profiles(totals_df: DataFrame) -> DataFrame:
    """Compute each county's feed coverage and :func:`agreement_stats` in a single aggregation."""
    coverage_exprs = []
    for feed in FEEDS:
        week = F.when(has_rows(feed), F.col("week_start"))
        coverage_exprs += [
            F.count(week).alias(f"{feed}_weeks"),
            F.min(week).alias(f"{feed}_first"),
            F.max(week).alias(f"{feed}_last"),
        ]
    agreement_exprs = _agreement_aggregates(has_rows(PROXY) & has_rows(TARGET))
    return (
        with_mean_prices(totals_df)
        .groupBy("county")
        .agg(*coverage_exprs, *agreement_exprs)
    )


def _agreement_aggregates(in_both_feeds: Column) -> list[Column]:
    target = F.col("target_price")
    proxy = F.col("proxy_price")
    n = F.count_if(in_both_feeds)
    statistics = {
        "corr": safe_corr(
            F.when(in_both_feeds, target), F.when(in_both_feeds, proxy), n
        ),
        "mean_bias": F.avg(target - proxy),
        "mae": F.avg(F.abs(target - proxy)),
    }
    rounded_stats = (
        round_half_even(value).alias(name) for name, value in statistics.items()
    )
    return [n.alias("n"), *rounded_stats]


def lagged_agreement(totals_df: DataFrame, lags: Sequence[int] = range(5)) -> DataFrame:
    """Compute the correlation between the target and lagged proxy per county and lag in weeks."""
    lag_cols = {
        f"proxy_{lag}": lead_weeks("proxy_price", COUNTY_KEY, -lag) for lag in lags
    }
    lag_structs = (
        F.struct(
            F.lit(lag).alias("lag_weeks"), F.col(f"proxy_{lag}").alias("earlier_proxy")
        )
        for lag in lags
    )
    pairs_df = (
        with_mean_prices(totals_df)
        .withColumns(lag_cols)
        .filter("target_price IS NOT NULL")
        .select("county", "target_price", F.inline(F.array(*lag_structs)))
        .filter("earlier_proxy IS NOT NULL")
    )
    return pairs_df.groupBy("county", "lag_weeks").agg(
        F.count("*").alias("n"),
        safe_corr(F.col("target_price"), F.col("earlier_proxy")).alias("corr"),
    )


def fit_proxy_to_target_regressions(
    totals_df: DataFrame, counties_df: DataFrame
) -> DataFrame:
    """Fit a least-squares regression of target price on proxy price for each county.

    Counties with too few paired weeks or a constant proxy price fall back to a pooled regression
    over all counties. ``totals_df`` is scanned twice.
    """
    pairs_df = with_mean_prices(totals_df).filter(
        "proxy_priced > 0 AND target_priced > 0"
    )
    county_fits_df = pairs_df.groupBy("county").agg(
        F.count("*").alias("n"), _regression_expr("own").alias("line")
    )
    pooled_fit = pairs_df.agg(_regression_expr("pooled")).scalar()
    fits_df = counties_df.join(county_fits_df, "county", "left").withColumn(
        "line", F.coalesce("line", pooled_fit)
    )
    return fits_df.select("county", "n", "line.*").fillna({"n": 0, "fit_kind": "none"})


def _regression_expr(fit_kind: str) -> Column:
    proxy = F.col("proxy_price")
    target = F.col("target_price")
    regression = F.struct(
        F.lit(fit_kind).alias("fit_kind"),
        F.regr_intercept(target, proxy).alias("intercept"),
        F.regr_slope(target, proxy).alias("slope"),
    )
    return F.when((F.count("*") >= MIN_PAIRS) & varies(proxy), regression)
