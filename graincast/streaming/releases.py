"""Streaming jobs for weekly releases. ``releases`` is an unordered stream of raw release rows."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graincast.functions.aggregates import error_metrics
from graincast.functions.weeks import forecast_id
from graincast.models.refitting import FrozenHistory
from graincast.operators.history import PriceHistory
from graincast.operators.releases import (
    get_latest_prices,
    parse_release_versions,
    unusable_releases,
)
from graincast.operators.series import get_calendar
from graincast.operators.weekly import COUNTY_WEEK_KEY
from graincast.plans.rolling import weeks_to_forecast
from graincast.settings import DEFAULT_PENALTY, Penalty
from graincast.sources.scratch import scratch_scope
from graincast.streaming.runner import LiveTable, StreamRun

_PRICE_SCHEMA = (
    "county string, week_start date, price double, published_at timestamp_ntz"
)
_ERROR_SCHEMA = "county string, week_start date, error double"
_SCORE_SCHEMA = "week_start date, n bigint, mae double, rmse double, score double"
_FORECAST_SCHEMA = (
    "county string, week_start date, origin_week date, id string, prediction double"
)


def start_release_upsert(releases: DataFrame, run: StreamRun) -> LiveTable:
    """Upsert the latest released price and distinct version count for each county and week.

    Invalid rows are appended to the ``unusable_releases`` table.
    """
    name = "released_prices"
    schema = f"{_PRICE_SCHEMA}, n_versions bigint"
    table = run.table(releases.sparkSession, name, schema, COUNTY_WEEK_KEY)
    versions_df = parse_release_versions(releases).dropDuplicates()
    prices_df = get_latest_prices(versions_df, F.count("*").alias("n_versions"))
    queries = (
        run.for_each_batch(name, prices_df, lambda batch_df, _: table.upsert(batch_df)),
        run.append_to("unusable_releases", unusable_releases(releases)),
    )
    return LiveTable(table.read, queries)


def start_forecast_scores(
    releases: DataFrame, forecast: DataFrame, run: StreamRun
) -> LiveTable:
    """Maintain weekly error metrics for a stored ``forecast``. Corrections overwrite prior errors."""
    spark = releases.sparkSession
    errors_table = run.table(spark, "forecast_errors", _ERROR_SCHEMA, COUNTY_WEEK_KEY)
    scores_table = run.table(spark, "forecast_scores", _SCORE_SCHEMA, ["week_start"])

    def process_batch(batch_df: DataFrame, _: int) -> None:
        joined_df = batch_df.join(forecast, COUNTY_WEEK_KEY, "left")
        changed_df = errors_table.upsert(
            joined_df.withColumn("error", F.expr("price - prediction"))
        )
        # Broadcast the weeks: the date range bounds their count, and shuffling by week alone would cause skew.
        affected_weeks_df = F.broadcast(changed_df.select("week_start").distinct())
        errors_df = errors_table.read(matching=affected_weeks_df).filter(
            "error IS NOT NULL"
        )
        scores_table.upsert(
            errors_df.groupBy("week_start").agg(*error_metrics(F.col("error")))
        )

    prices_df = get_latest_prices(parse_release_versions(releases))
    query = run.for_each_batch("forecast_scores", prices_df, process_batch)
    return LiveTable(scores_table.read, (query,))


def start_refresh_forecast(
    releases: DataFrame,
    history: PriceHistory,
    run: StreamRun,
    penalty: Penalty = DEFAULT_PENALTY,
) -> LiveTable:
    """Refit on ``history`` plus all releases so far and overwrite the forecast on each micro-batch.

    The panel before the earliest released week is built once and reused. It is rebuilt only when
    a release arrives for an even earlier week.
    """
    spark = releases.sparkSession
    releases_table = run.table(spark, "release_history", _PRICE_SCHEMA, COUNTY_WEEK_KEY)
    forecast_table = run.table(spark, "forecast", _FORECAST_SCHEMA, COUNTY_WEEK_KEY)
    frozen_history: FrozenHistory | None = None

    def process_batch(batch_df: DataFrame, _: int) -> None:
        nonlocal frozen_history
        changed_df = releases_table.upsert(batch_df)
        calendar = get_calendar(changed_df if frozen_history else releases_table.read())
        earliest_week = calendar.first if calendar else date.max
        if frozen_history is None or earliest_week < frozen_history.since:
            frozen_history = FrozenHistory.of(history, earliest_week)
        with scratch_scope():
            forecaster = frozen_history.refit(
                history.with_releases(releases_table.read()), penalty
            )
            forecast_df = forecaster.forecast_weeks(
                weeks_to_forecast(forecaster.origin)
            )
            metadata_cols = {
                "origin_week": F.lit(forecaster.origin),
                "id": forecast_id(),
            }
            forecast_table.replace(forecast_df.withColumns(metadata_cols))

    query = run.for_each_batch(
        "forecast", get_latest_prices(parse_release_versions(releases)), process_batch
    )
    return LiveTable(forecast_table.read, (query,))
