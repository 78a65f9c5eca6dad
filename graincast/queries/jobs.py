"""End-to-end batch jobs, from raw inputs to published outputs."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from graincast.operators.series import Calendar
from graincast.operators.submission import check_template
from graincast.plans import exploration, forecast
from graincast.plans.releases import run_scoring
from graincast.plans.rolling import run_rolling_refresh
from graincast.plans.selection import run_model_selection
from graincast.queries.folder import DataFolder
from graincast.settings import FORECAST_WEEKS, FeedRules
from graincast.sources.scratch import scratch_folder

# The season's releases run from ISO week 46 to 51 of 2025, and its template from week 48 to week 2.
RELEASE_WEEKS = tuple(
    date(2025, 11, 10) + timedelta(weeks=offset) for offset in range(6)
)
TEMPLATE_WEEKS = tuple(
    FORECAST_WEEKS[0] + timedelta(weeks=offset) for offset in range(7)
)
# The last nine weeks of trades, matching the horizon from the last trade to the last forecast week.
HOLDOUT = Calendar(date(2025, 8, 4), date(2025, 9, 29))


def forecast_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the weekly forecast on the raw feeds and publish the filled template."""
    return _run_forecast_job(
        spark, DataFolder(spark, data_dir), output_dir or scratch_folder(spark)
    )


def refresh_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the forecast after the season's first weekly release."""
    data = DataFolder(spark, data_dir)
    return forecast.run_refresh(
        spark,
        **data.forecast_inputs(),
        releases=data.releases,
        release_week=RELEASE_WEEKS[0],
        output_dir=output_dir or scratch_folder(spark),
    )


def starter_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build a submission from the baseline predictions and the remaining template rows."""
    data = DataFolder(spark, data_dir)
    return forecast.run_starter(
        spark,
        **data.forecast_inputs(),
        output_dir=output_dir or scratch_folder(spark),
    ).submission


def rolling_refresh_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run one forecast after each of the season's weekly releases."""
    data = DataFolder(spark, data_dir)
    return run_rolling_refresh(
        spark,
        proxy=data.proxy,
        target=data.target,
        counties=data.counties,
        releases=data.releases,
        release_weeks=RELEASE_WEEKS,
        output_dir=output_dir or scratch_folder(spark),
    )


def model_selection_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Forecast each county with its best-scoring model and publish a single named file."""
    data = DataFolder(spark, data_dir)
    return run_model_selection(
        spark,
        **data.forecast_inputs(),
        holdout=HOLDOUT,
        output_dir=output_dir or scratch_folder(spark),
    )


def last_price_submission(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fill the template with each county's last known price, as a fallback that needs no model."""
    data = DataFolder(spark, data_dir)
    return forecast.run_last_price(
        spark,
        target=data.target,
        counties=data.counties,
        template=data.template,
        releases=data.releases,
        release_week=RELEASE_WEEKS[0],
        output_dir=output_dir or scratch_folder(spark),
    )


def score_submission(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the forecast and score it against subsequently released prices."""
    data = DataFolder(spark, data_dir)
    output_dir = output_dir or scratch_folder(spark)
    _run_forecast_job(spark, data, output_dir)
    submission_path = forecast.submission_path(output_dir)
    return run_scoring(spark, submission=submission_path, releases=data.releases)


def template_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the template covers exactly the requested counties and the season's weeks."""
    data = DataFolder(spark, data_dir)
    return check_template(data.template, data.counties, TEMPLATE_WEEKS)


def feed_profile_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile feed coverage and agreement per county, without trimming county names."""
    data = DataFolder(spark, data_dir)
    return exploration.run_feed_profile(
        spark,
        proxy=data.proxy,
        target=data.target,
        counties=data.counties,
        output_dir=output_dir or scratch_folder(spark),
        rules=FeedRules(strip_counties=False),
    ).summary


def neighbour_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each county's three nearest neighbours among the requested counties with proxy data."""
    data = DataFolder(spark, data_dir)
    return exploration.run_neighbours(
        spark, centroids=data.centroids, proxy=data.proxy, counties=data.counties
    )


def _run_forecast_job(
    spark: SparkSession, data: DataFolder, output_dir: str
) -> DataFrame:
    return forecast.run_forecast(spark, **data.forecast_inputs(), output_dir=output_dir)
