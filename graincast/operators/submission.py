"""Populate the submission template with forecasts, then validate and score the result."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graincast.errors import InputError
from graincast.functions.aggregates import error_metrics
from graincast.functions.numeric import is_finite
from graincast.functions.weeks import ID_SEPARATOR, forecast_id, week_label
from graincast.operators.ordering import with_global_row_number
from graincast.operators.tables import expand_by_weeks, stack, union_with_tag

ALL_WEEKS = "all"

_ID_PATTERN = rf"(?s)\A(.*){ID_SEPARATOR}(\d\d?)\z"


def to_submission(forecast: DataFrame) -> DataFrame:
    """Convert a forecast to submission rows, with an id and the prediction for both metrics."""
    return forecast.select(
        forecast_id().alias("id"),
        F.col("prediction").alias("target_rmse"),
        F.col("prediction").alias("target_mae"),
    )


def fill_template(template: DataFrame, forecast: DataFrame) -> DataFrame:
    """Left-join predictions to template ids, defaulting to 0. Unmatched predictions are dropped."""
    filled = template.select("id", "row_order").join(
        to_submission(forecast), "id", "left"
    )
    return filled.fillna(0.0, ["target_rmse", "target_mae"])


def append_template_tail(
    forecast: DataFrame, template: DataFrame, n_skipped: int
) -> DataFrame:
    """Union all predictions with the template rows after the first ``n_skipped``.

    The template is sliced by position, not matched by id. ``row_source`` records each row's source.
    """
    predicted = to_submission(forecast)
    tail = with_global_row_number(template, ["row_order", "id"]).filter(
        F.col("row_no") > n_skipped
    )
    tail = tail.select(*predicted.columns, "row_order")
    return union_with_tag("row_source", {"forecast": predicted, "template": tail})


def forecast_last_known_prices(
    trade_prices: DataFrame,
    release_prices: DataFrame,
    cutoff: date,
    weeks: Sequence[date],
) -> DataFrame:
    """Build a naive forecast by carrying forward each county's latest price as of ``cutoff``.

    If a week has both, the released price takes precedence over the mean trade price.
    """
    prices = union_with_tag("is_released", {False: trade_prices, True: release_prices})
    history = prices.filter(F.isnotnull("price") & (F.col("week_start") <= cutoff))
    recency = F.date_add("week_start", F.col("is_released").cast("int"))
    latest = history.groupBy("county").agg(
        F.max_by("price", recency).alias("prediction")
    )
    return expand_by_weeks(latest, weeks)


def check_template(
    template: DataFrame, counties: DataFrame, weeks: Sequence[date]
) -> DataFrame:
    """Mark each id as ``ok``, as ``missing`` from the template or as ``unexpected`` in it."""
    expected_ids = expand_by_weeks(counties, weeks).select(
        forecast_id().alias("id"), F.lit(True).alias("expected")
    )
    template_ids = template.select("id", F.lit(True).alias("listed"))
    county, week_number = (
        F.when(
            F.col("id").rlike(_ID_PATTERN),
            F.regexp_extract("id", _ID_PATTERN, group_index),
        )
        for group_index in (1, 2)
    )
    status = F.when(F.isnull("listed"), "missing").when(
        F.isnull("expected"), "unexpected"
    )
    return expected_ids.join(template_ids, "id", "full").select(
        "id",
        county.alias("county"),
        week_number.cast("int").alias("week_number"),
        status.otherwise("ok").alias("status"),
    )


def validate_submission(submission: DataFrame) -> None:
    """Raise :class:`InputError` on a null or duplicate id, or a null or non-finite prediction."""
    is_complete = is_finite(F.col("target_rmse")) & is_finite(F.col("target_mae"))
    invalid_row = (
        submission.groupBy("id")
        .agg(F.count("id").alias("n_rows"), F.every(is_complete).alias("is_complete"))
        .filter("n_rows != 1 OR NOT is_complete")
        .first()
    )
    if invalid_row is not None:
        reason = (
            "is empty or repeated" if invalid_row.n_rows != 1 else "has no prediction"
        )
        raise InputError(f"The submission is rejected: id {invalid_row.id!r} {reason}.")


def score_submission(
    submission: DataFrame, release_prices: DataFrame, weeks: Sequence[date]
) -> DataFrame:
    """Score a submission against released prices, for each of ``weeks`` and overall."""
    scopes = F.explode(
        F.array(week_label(F.col("week_start")), F.lit(ALL_WEEKS))
    ).alias("scope")
    actual = release_prices.filter(F.col("week_start").isin(*weeks)).withColumn(
        "id", forecast_id()
    )
    errors = actual.join(submission, "id").select(
        scopes,
        F.expr("price - target_mae AS mae_error"),
        F.expr("price - target_rmse AS rmse_error"),
    )
    all_scopes = expand_by_weeks(submission.sparkSession.range(1), weeks).select(scopes)
    return (
        stack(errors, all_scopes)
        .groupBy("scope")
        .agg(*error_metrics(F.col("mae_error"), F.col("rmse_error")))
    )
