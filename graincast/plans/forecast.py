"""End-to-end forecast jobs, from raw feeds to a published submission.

Each job publishes the CSV directory ``<output_dir>/submission``, or optionally the single file
``submission.csv``. The previous submission is replaced only after the new one is fully written.
Inputs are never modified, so an interrupted job can safely be rerun.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from graincast.errors import NotEnoughDataError
from graincast.models.forecaster import Forecaster
from graincast.operators.cleaning import (
    TARGET,
    filter_requested_counties,
    resolve_feed_rules,
    union_feeds,
)
from graincast.operators.history import STARTER_PROFILE, PriceHistory
from graincast.operators.releases import conform_releases
from graincast.operators.submission import (
    append_template_tail,
    fill_template,
    forecast_last_known_prices,
)
from graincast.operators.tables import stack
from graincast.operators.weekly import unpivot_totals, weekly_prices
from graincast.plans.feeds import Counties, Feeds
from graincast.plans.releases import load_releases
from graincast.session import run_concurrently
from graincast.settings import DEFAULT_SETTINGS, ForecastSettings, require_monday
from graincast.sources.filesystem import PathLike, join_path
from graincast.sources.inputs import (
    Source,
    read_counties,
    read_feed,
    read_releases,
    read_template,
)
from graincast.sources.publishing import publish_csv, publish_csv_file, publish_table

logger = logging.getLogger(__name__)

# Maps each submission column to its header in the published CSV.
SUBMISSION_HEADER = {
    "id": "ID",
    "target_rmse": "Target_RMSE",
    "target_mae": "Target_MAE",
}
SUBMISSION_FILE = "submission.csv"


@dataclass(frozen=True)
class StarterRunResult:
    """Outputs of the baseline job. ``submission`` also records the source of each row."""

    submission: DataFrame
    two_step_forecast: DataFrame
    training_mae: float
    training_rmse: float


def submission_path(output_dir: PathLike, single_file: bool = False) -> str:
    """Return the output path of the submission."""
    return join_path(output_dir, SUBMISSION_FILE if single_file else "submission")


def publish_submission(
    submission_df: DataFrame, path: PathLike, single_file: bool
) -> DataFrame:
    """Publish a submission as a directory or one file sorted by ``row_order``, and read it back."""
    if single_file:
        submission_df = submission_df.repartition(1).sortWithinPartitions(
            "row_order", "id"
        )
    renamed_df = submission_df.select(*SUBMISSION_HEADER).toDF(
        *SUBMISSION_HEADER.values()
    )
    publish = publish_csv_file if single_file else publish_csv
    return publish(renamed_df, path).toDF(*SUBMISSION_HEADER)


def run_forecast(
    spark: SparkSession,
    *,
    proxy: Source,
    target: Source,
    counties: Counties,
    template: Source,
    output_dir: PathLike,
    settings: ForecastSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Build the main panel, fit the pooled model, forecast, and publish the filled template.

    Returns the published submission.

    Raises:
        InputError: If an input or column is missing, or a date is malformed in strict mode.
        NotEnoughDataError: If there are no proxy rows, training rows or weeks left to forecast.
    """
    feeds, template = _open_inputs(spark, proxy, target, counties, template, settings)
    build_submission = partial(_fit_and_fill, template=template, settings=settings)
    submission_df = feeds.with_checked_history(
        build_submission, output_dir, settings.strict_dates
    )
    return _publish_to_output_dir(submission_df, output_dir, settings)


def run_refresh(
    spark: SparkSession,
    *,
    proxy: Source,
    target: Source,
    counties: Counties,
    template: Source,
    releases: Source,
    release_week: date,
    output_dir: PathLike,
    settings: ForecastSettings = DEFAULT_SETTINGS,
    map_releases: bool = True,
) -> DataFrame:
    """Like :func:`run_forecast`, but add each price released up to ``release_week`` as a trade.

    Releases are added to the history on every run and never persisted in it, so reruns cannot
    duplicate them. If ``map_releases`` is false, they are unioned with the target feed unmapped.
    Their commodity is then null, so cleaning drops them all.
    """
    require_monday(release_week)
    releases = read_releases(spark, releases)
    target_source = (
        target if map_releases else stack(read_feed(spark, target, TARGET), releases)
    )
    feeds, template = _open_inputs(
        spark, proxy, target_source, counties, template, settings
    )

    history, released_prices_df = run_concurrently(
        spark,
        lambda: feeds.checked_history(output_dir, settings.strict_dates),
        lambda: load_releases(spark, releases, output_dir, settings.rules),
    )
    if map_releases:
        history = history.with_releases(released_prices_df, up_to=release_week)
    return _publish_to_output_dir(
        _fit_and_fill(history, template, settings), output_dir, settings
    )


def run_starter(
    spark: SparkSession,
    *,
    proxy: Source,
    target: Source,
    counties: Counties,
    template: Source,
    output_dir: PathLike,
    settings: ForecastSettings = DEFAULT_SETTINGS,
) -> StarterRunResult:
    """Fit the baseline model and produce its training errors, two-step forecast and submission.

    Assumes the template starts with the forecast weeks of all requested counties, and appends its
    remaining rows to the predictions. Raises the same errors as :func:`run_forecast`.
    """
    feeds, template = _open_inputs(spark, proxy, target, counties, template, settings)

    def fit_baseline(history: PriceHistory) -> Forecaster:
        return Forecaster.fit(history.panel(STARTER_PROFILE), settings.penalty)

    forecaster = feeds.with_checked_history(
        fit_baseline, output_dir, settings.strict_dates
    )
    forecast_df = _generate_forecast(forecaster, settings)

    def write_submission() -> DataFrame:
        n_predictions = len(settings.weeks) * feeds.counties.count()
        submission_df = append_template_tail(forecast_df, template, n_predictions)
        _publish_to_output_dir(submission_df, output_dir, settings)
        return submission_df.drop("row_order")

    submission_df, two_step_df, metrics = run_concurrently(
        spark,
        write_submission,
        lambda: publish_table(
            forecaster.forecast_two_steps(), join_path(output_dir, "two_step")
        ),
        lambda: forecaster.training_errors().first(),
    )
    logger.info(
        "Training MAE %.4f, RMSE %.4f over %d rows",
        metrics.mae,
        metrics.rmse,
        metrics.n,
    )
    return StarterRunResult(submission_df, two_step_df, metrics.mae, metrics.rmse)


def run_last_price(
    spark: SparkSession,
    *,
    target: Source,
    counties: Counties,
    template: Source,
    releases: Source,
    release_week: date,
    output_dir: PathLike,
    settings: ForecastSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Publish a naive fallback forecast: each county's last known price as of ``release_week``."""
    template = read_template(spark, template)
    counties = read_counties(spark, counties)
    target_df = union_feeds(target=read_feed(spark, target, TARGET))
    rules = resolve_feed_rules(target_df, settings.rules)
    released_prices_df = filter_requested_counties(
        conform_releases(read_releases(spark, releases), rules), counties
    )
    if settings.strict_dates:
        history = Feeds(target_df, counties, rules).checked_history(
            output_dir, strict=True
        )
        traded_prices_df = unpivot_totals(history.totals)
    else:
        traded_prices_df = weekly_prices(target_df, counties, rules)
    forecast_df = forecast_last_known_prices(
        traded_prices_df,
        released_prices_df,
        require_monday(release_week),
        settings.weeks,
    )
    return _publish_to_output_dir(
        fill_template(template, forecast_df), output_dir, settings
    )


def _open_inputs(
    spark: SparkSession,
    proxy: Source,
    target: Source,
    counties: Counties,
    template: Source,
    settings: ForecastSettings,
) -> tuple[Feeds, DataFrame]:
    feeds, template_df = run_concurrently(
        spark,
        lambda: Feeds.open(spark, proxy, target, counties, settings.rules),
        lambda: read_template(spark, template),
    )
    return feeds, template_df


def _fit_and_fill(
    history: PriceHistory, template: DataFrame, settings: ForecastSettings
) -> DataFrame:
    forecaster = Forecaster.fit(history.panel(), settings.penalty)
    return fill_template(template, _generate_forecast(forecaster, settings))


def _generate_forecast(forecaster: Forecaster, settings: ForecastSettings) -> DataFrame:
    if max(settings.weeks) <= forecaster.origin:
        raise NotEnoughDataError(
            f"There is no week to forecast: the data already reach {forecaster.origin}."
        )
    logger.info("Forecasting from %s to %s", forecaster.origin, max(settings.weeks))
    return forecaster.forecast_weeks(settings.weeks)


def _publish_to_output_dir(
    submission_df: DataFrame, output_dir: PathLike, settings: ForecastSettings
) -> DataFrame:
    path = submission_path(output_dir, settings.single_file)
    return publish_submission(submission_df, path, settings.single_file)
