"""Select the best model for each county by holdout score and publish its forecast."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graincast.errors import NotEnoughDataError
from graincast.functions.aggregates import error_metrics
from graincast.functions.weeks import forecast_id
from graincast.models.forecaster import Forecaster
from graincast.operators.history import MAIN_PROFILE, PROFILES, PriceHistory
from graincast.operators.series import Calendar
from graincast.operators.submission import fill_template
from graincast.operators.tables import (
    with_membership_flag,
    expand_by_weeks,
    union_with_tag,
)
from graincast.operators.weekly import COUNTY_WEEK_KEY, with_mean_prices
from graincast.plans.feeds import Counties, Feeds
from graincast.plans.forecast import SUBMISSION_FILE, publish_submission
from graincast.session import map_concurrently, run_concurrently
from graincast.settings import DEFAULT_SETTINGS, ForecastSettings, Penalty
from graincast.sources.filesystem import PathLike, join_path
from graincast.sources.inputs import Source, read_template
from graincast.sources.literals import create_literal_df
from graincast.sources.scratch import materialize

LAST_PRICE = "last_price"
# Listed in tie-break order: earlier models take precedence.
CANDIDATE_MODELS = (*PROFILES, LAST_PRICE)

_FORECAST_SCHEMA = "county string, week_start date, prediction double"


def run_model_selection(
    spark: SparkSession,
    *,
    proxy: Source,
    target: Source,
    counties: Counties,
    template: Source,
    holdout: Calendar,
    output_dir: PathLike,
    file_name: str = SUBMISSION_FILE,
    settings: ForecastSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Forecast each county with its best-scoring model and publish a single CSV file.

    Each candidate is trained on the weeks before ``holdout``, scored on the holdout weeks, and then
    refitted on all data. Counties with no score fall back to the main model. Returns one row per
    county and forecast week, with the scores, the selected ``model`` and its ``prediction``, which
    is null if the model produces no forecast for that row.
    """
    feeds = Feeds.open(spark, proxy, target, counties, settings.rules)
    template = read_template(spark, template)
    history = feeds.checked_history(output_dir, settings.strict_dates)
    best_models, forecasts = run_concurrently(
        spark,
        lambda: _select_best_models(history, holdout, settings.penalty),
        lambda: _generate_candidate_forecasts(
            history, settings.weeks, settings.penalty
        ),
    )
    joined = expand_by_weeks(best_models, settings.weeks).join(
        forecasts, [*COUNTY_WEEK_KEY, "model"], "left"
    )
    selected = materialize(
        with_membership_flag(
            joined, forecast_id(), template.select("id"), "in_template"
        )
    )
    path = join_path(output_dir, file_name)
    publish_submission(fill_template(template, selected), path, single_file=True)
    score_columns = best_models.drop("county", "model").columns
    return selected.select(
        *COUNTY_WEEK_KEY,
        forecast_id().alias("id"),
        "in_template",
        *score_columns,
        "model",
        "prediction",
    )


def _select_best_models(
    history: PriceHistory, holdout: Calendar, penalty: Penalty
) -> DataFrame:
    """Return each requested county's candidate scores, with the best candidate as ``model``."""
    n_weeks = (holdout.last - holdout.first).days // 7 + 1
    weeks = [holdout.first + timedelta(weeks=offset) for offset in range(n_weeks)]
    forecasts = _generate_candidate_forecasts(
        history.before(holdout.first), weeks, penalty
    )
    joined = forecasts.join(
        _get_traded_prices(history).filter(F.col("week_start").isin(weeks)),
        COUNTY_WEEK_KEY,
    )
    error = F.col("target_price") - F.col("prediction")
    scores = joined.groupBy("county", "model").agg(*error_metrics(error))

    model, score = F.col("model"), F.col("score")
    sort_key = F.struct(score, F.array_position(F.lit(list(CANDIDATE_MODELS)), model))
    best_models = (
        scores.filter(score.isNotNull())
        .groupBy("county")
        .agg(
            *(
                F.max(F.when(model == name, score)).alias(f"{name}_score")
                for name in CANDIDATE_MODELS
            ),
            F.min_by(model, sort_key).alias("model"),
        )
    )
    return history.counties.join(best_models, "county", "left").fillna(
        {"model": MAIN_PROFILE}
    )


def _generate_candidate_forecasts(
    history: PriceHistory, weeks: Sequence[date], penalty: Penalty
) -> DataFrame:
    """Return predictions tagged by ``model``, skipping candidates with too little data to fit."""
    spark = history.totals.sparkSession

    def forecast(name: str) -> DataFrame:
        if name == LAST_PRICE:
            latest_price = F.max_by("target_price", "week_start").alias("prediction")
            return expand_by_weeks(
                _get_traded_prices(history).groupBy("county").agg(latest_price), weeks
            )
        try:
            return Forecaster.fit(history.panel(name), penalty).forecast_weeks(weeks)
        except NotEnoughDataError:
            return create_literal_df(spark, [], _FORECAST_SCHEMA)

    forecasts = dict(
        zip(
            CANDIDATE_MODELS,
            map_concurrently(spark, forecast, CANDIDATE_MODELS),
            strict=True,
        )
    )
    return union_with_tag("model", forecasts).select(
        "model", *COUNTY_WEEK_KEY, "prediction"
    )


def _get_traded_prices(history: PriceHistory) -> DataFrame:
    return with_mean_prices(history.totals).filter("target_priced > 0")
