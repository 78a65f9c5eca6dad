"""Rolling forecasts: refit the model after each weekly release and store every forecast."""

from __future__ import annotations

import logging
from collections.abc import Collection, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from graincast.functions.weeks import forecast_id
from graincast.models.refitting import FrozenHistory
from graincast.operators.releases import conform_releases
from graincast.operators.series import get_calendar
from graincast.operators.weekly import COUNTY_WEEK_KEY
from graincast.plans.feeds import Counties, Feeds
from graincast.session import map_concurrently, run_concurrently
from graincast.settings import (
    DEFAULT_PENALTY,
    DEFAULT_RULES,
    FeedRules,
    Penalty,
    require_monday,
)
from graincast.sources.filesystem import PathLike, join_path
from graincast.sources.inputs import Source, read_releases
from graincast.sources.scratch import materialize, scratch_scope
from graincast.sources.stored_tables import (
    QUARTER_PARTITION_EXPR,
    BatchTable,
    KeyedTable,
)

logger = logging.getLogger(__name__)

# A week's prices are released during the following week, so the horizon starts two weeks ahead.
WEEKS_AHEAD = (2, 3)

RUN_SCHEMA = (
    "release_week date, county string, week_start date, id string, prediction double"
)


def weeks_to_forecast(release_week: date) -> list[date]:
    """Return the weeks to forecast once prices for ``release_week`` have been released."""
    return [release_week + timedelta(weeks=horizon) for horizon in WEEKS_AHEAD]


def current_forecast(spark: SparkSession, output_dir: PathLike) -> KeyedTable:
    """Return the table holding the latest run's prediction for each county and week."""
    path = join_path(output_dir, "current_forecast")
    return KeyedTable(spark, path, RUN_SCHEMA, COUNTY_WEEK_KEY, QUARTER_PARTITION_EXPR)


def run_rolling_refresh(
    spark: SparkSession,
    *,
    proxy: Source,
    target: Source,
    counties: Counties,
    releases: Source,
    release_weeks: Sequence[date],
    output_dir: PathLike,
    rerun: Collection[date] = (),
    rules: FeedRules = DEFAULT_RULES,
    penalty: Penalty = DEFAULT_PENALTY,
) -> DataFrame:
    """Generate and return one forecast per release week, using the releases up to that week.

    Forecasts are stored by release week in ``<output_dir>/runs``. Completed weeks are skipped unless
    listed in ``rerun``, so an interrupted job resumes where it left off. The feeds are scanned once
    for all runs.
    """
    feeds = Feeds.open(spark, proxy, target, counties, rules)
    releases = read_releases(spark, releases)
    runs_table = BatchTable(spark, join_path(output_dir, "runs"), RUN_SCHEMA)
    weeks = sorted({require_monday(week) for week in release_weeks})

    if pending_weeks := [
        week for week in weeks if week in rerun or not runs_table.has_batch(week)
    ]:
        history, released_prices_df = run_concurrently(
            spark, feeds.history, lambda: materialize(conform_releases(releases, rules))
        )
        release_calendar = get_calendar(released_prices_df)
        frozen_history = FrozenHistory.of(
            history, release_calendar.first if release_calendar else pending_weeks[0]
        )

        def refresh_forecast(week: date) -> None:
            with scratch_scope():
                forecaster = frozen_history.refit(
                    history.with_releases(released_prices_df, up_to=week), penalty
                )
                forecast_df = forecaster.forecast_weeks(weeks_to_forecast(week))
                metadata_cols = {"release_week": F.lit(week), "id": forecast_id()}
                runs_table.write(forecast_df.withColumns(metadata_cols), week)
            logger.info("Stored the forecast of release week %s", week)

        map_concurrently(spark, refresh_forecast, pending_weeks)

    forecast_weeks = [
        week for release_week in weeks for week in weeks_to_forecast(release_week)
    ]
    latest_release_week = F.max("release_week").over(
        Window.partitionBy(*COUNTY_WEEK_KEY)
    )
    current_forecast(spark, output_dir).upsert(
        runs_table.read()
        .filter(F.col("week_start").isin(forecast_weeks))
        .withColumn("newest_run", latest_release_week)
        .filter("release_week = newest_run")
    )
    return runs_table.read().filter(F.col("release_week").isin(weeks))
