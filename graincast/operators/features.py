"""Build model features, training rows and initial forecast state from a panel."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graincast.operators.panels import COUNTY_KEY
from graincast.operators.series import (
    series_window,
    is_last_row,
    lagged_rolling_mean,
    lagged_rolling_std,
    lag_rows,
)

LAGS = (1, 2, 3, 4)
ROLLING_SIZES = (4, 8, 12)

LABEL = "target_price"
MODEL_LAGS = ("smooth_lag1", "smooth_lag2", "smooth_lag3")
MODEL_FEATURES = ("proxy_smooth", *MODEL_LAGS)
PRICE_FEATURES = (
    "proxy_smooth",
    *(f"{price}_lag{lag}" for price in ("smooth", "target") for lag in LAGS),
    *(
        f"target_{statistic}_{size}"
        for size in ROLLING_SIZES
        for statistic in ("mean", "std")
    ),
)
CALENDAR_FEATURES = ("week_of_year", "month_of_year")
ALL_FEATURES = (*PRICE_FEATURES, *CALENDAR_FEATURES)


def with_smooth_lags(panel: DataFrame, lags: Sequence[int] = LAGS) -> DataFrame:
    """Add lags of the smoothed proxy price, the only extra features the main model needs."""
    return panel.withColumns(
        {f"smooth_lag{lag}": lag_rows("proxy_smooth", COUNTY_KEY, lag) for lag in lags}
    )


def with_features(
    panel: DataFrame,
    lags: Sequence[int] = LAGS,
    window_sizes: Sequence[int] = ROLLING_SIZES,
) -> DataFrame:
    """Add lags of both prices, rolling statistics of past target prices, and calendar features.

    Lags and window frames are measured in rows, not weeks, and are partitioned by county.
    """
    feature_cols = {
        f"target_lag{lag}": lag_rows("target_price", COUNTY_KEY, lag) for lag in lags
    }
    for size in window_sizes:
        feature_cols[f"target_mean_{size}"] = lagged_rolling_mean(
            "target_price", COUNTY_KEY, size
        )
        feature_cols[f"target_std_{size}"] = lagged_rolling_std(
            "target_price", COUNTY_KEY, size
        )
    feature_cols["week_of_year"] = F.weekofyear("week_start")
    feature_cols["month_of_year"] = F.month("week_start")
    return with_smooth_lags(panel, lags).withColumns(feature_cols)


def is_trainable(label_col: str = LABEL) -> Column:
    """Check that the label and the three proxy lags required by every model are non-null."""
    return F.expr(
        " AND ".join(f"{name} IS NOT NULL" for name in (label_col, *MODEL_LAGS))
    )


def select_model_inputs(panel: DataFrame) -> DataFrame:
    """Select the keys and the main model's features and label for every panel row."""
    return with_smooth_lags(panel).select(
        "county", "week_start", *MODEL_FEATURES, LABEL
    )


def training_rows(panel: DataFrame) -> DataFrame:
    """Return the rows of :func:`select_model_inputs` used to train the main model."""
    return select_model_inputs(panel).filter(is_trainable())


def with_forecast_seed(
    series: DataFrame, value: str, keys: Sequence[str] = COUNTY_KEY
) -> DataFrame:
    """Add ``seed`` to the last row of each series, holding its last three values, newest first.

    Shorter series are padded with their oldest value. Nulls are kept. Earlier rows get a null seed.
    """
    row_number = F.row_number().over(series_window(keys))
    recent_values = [F.col(value)]
    for lag in (1, 2):
        recent_values.append(
            F.when(row_number > lag, lag_rows(value, keys, lag)).otherwise(
                recent_values[-1]
            )
        )
    return series.withColumn("seed", F.when(is_last_row(keys), F.array(*recent_values)))


def extract_forecast_seeds(
    seeded_df: DataFrame, keys: Sequence[str] = COUNTY_KEY
) -> DataFrame:
    """Extract ``last_week`` and lags ``l1`` to ``l3`` per series from :func:`with_forecast_seed`."""
    return seeded_df.filter("seed IS NOT NULL").selectExpr(
        *keys,
        "week_start AS last_week",
        "seed[0] AS l1",
        "seed[1] AS l2",
        "seed[2] AS l3",
    )


def seed_state(
    series: DataFrame, value: str = "proxy_smooth", keys: Sequence[str] = COUNTY_KEY
) -> DataFrame:
    """Return the initial forecast state for each series."""
    return extract_forecast_seeds(with_forecast_seed(series, value, keys), keys)
