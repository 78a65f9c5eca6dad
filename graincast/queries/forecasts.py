"""Forecast and backtest queries."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from graincast.models import alternatives
from graincast.models.boosted import boosted_forecast
from graincast.models.forecaster import Forecaster
from graincast.operators.panels import market_panel, build_starter_panel
from graincast.operators.releases import conform_releases
from graincast.operators.weekly import compute_paired_totals
from graincast.plans import backtest
from graincast.queries.folder import DataFolder
from graincast.queries.jobs import HOLDOUT, RELEASE_WEEKS, rolling_refresh_job
from graincast.settings import FORECAST_WEEKS, Penalty

# The first Monday of each of the last four quarters.
CUTOFFS = (date(2024, 10, 7), date(2025, 1, 6), date(2025, 4, 7), date(2025, 7, 7))
PENALTY_GRID = tuple(
    Penalty(alpha, l1_ratio)
    for alpha in (0.005, 0.05, 0.5)
    for l1_ratio in (0.2, 0.5, 0.8)
)


def forecast_recursive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each county recursively from the end of the data through the last forecast week."""
    forecaster = Forecaster.fit(DataFolder(spark, data_dir).main_panel())
    return forecaster.forecast_until(max(FORECAST_WEEKS)).drop("was_trained")


def forecast_two_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the two weeks after each county's latest week with the baseline model."""
    data = DataFolder(spark, data_dir)
    panel = build_starter_panel(compute_paired_totals(data.raw, data.counties))
    return Forecaster.fit(panel).forecast_two_steps()


def forecast_steady_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each county's steady-state forecast and how quickly it converges.

    Convergence limits the useful forecast horizon.
    """
    return Forecaster.fit(DataFolder(spark, data_dir).main_panel()).steady_state()


def forecast_direct_two_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each county's next two weeks from all features, with one elastic net per horizon."""
    return alternatives.direct_forecast(DataFolder(spark, data_dir).main_panel())


def boosted_tree_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each county's next two weeks from all features, with gradient-boosted trees."""
    return boosted_forecast(DataFolder(spark, data_dir).main_panel())


def forecast_with_given_weights(
    spark: SparkSession,
    data_dir: str,
    intercept: float = 1.0,
    weights: Sequence[float] = (0.25, 0.25, 0.25, 0.125),
    n_steps: int = 26,
) -> DataFrame:
    """Forecast each market series recursively with fixed linear coefficients, without fitting."""
    markets = market_panel(DataFolder(spark, data_dir).proxy)
    return alternatives.forecast_markets(markets, intercept, weights, n_steps)


def mapped_proxy_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the proxy price from its own history and map it to a target price."""
    data = DataFolder(spark, data_dir)
    totals = data.feeds.stored_totals()
    return alternatives.mapped_proxy_forecast(totals, data.counties, FORECAST_WEEKS)


def forecast_revision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare county forecasts before and after applying releases up to the first release week."""
    data = DataFolder(spark, data_dir)
    released_prices = conform_releases(data.releases)
    history = data.history()
    updated_history = history.with_releases(released_prices, up_to=RELEASE_WEEKS[0])
    return backtest.compare_forecasts(history, updated_history, FORECAST_WEEKS)


def forecast_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the forecast with 80% prediction intervals based on holdout errors per horizon."""
    history = DataFolder(spark, data_dir).history()
    return backtest.forecast_with_intervals(history, HOLDOUT, max(FORECAST_WEEKS))


def backtest_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the main and baseline forecasts for each holdout week."""
    return backtest.compare_profiles(DataFolder(spark, data_dir).history(), HOLDOUT)


def backtest_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the two-week forecast at each cutoff, training only on rows received by then."""
    return backtest.replay_cutoffs(DataFolder(spark, data_dir).feeds, CUTOFFS)


def two_week_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the last-price forecast and each model type on the first two holdout weeks."""
    return backtest.compare_two_week_models(
        DataFolder(spark, data_dir).history(), HOLDOUT.first
    )


def rolling_refresh_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each of the season's weekly forecast runs against subsequently released prices."""
    released_prices = conform_releases(DataFolder(spark, data_dir).releases)
    return backtest.score_runs(rolling_refresh_job(spark, data_dir), released_prices)


def county_forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank counties by holdout forecast error."""
    return backtest.rank_counties(DataFolder(spark, data_dir).history(), HOLDOUT)


def penalty_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a grid search over penalties and return the holdout scores, flagging the best."""
    return backtest.search_penalties(
        DataFolder(spark, data_dir).history(), HOLDOUT, PENALTY_GRID
    )
