"""Recursive price forecasting with a pooled model fitted on panel data."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graincast.functions.aggregates import error_metrics
from graincast.functions.weeks import add_weeks
from graincast.models.linear import PriceModel
from graincast.models.pooled import fit_pooled_models
from graincast.models.recursion import (
    STATE,
    roll_forward,
    roll_to_weeks,
    iterate_until_converged,
)
from graincast.operators.features import (
    LABEL,
    MODEL_FEATURES,
    is_trainable,
    select_model_inputs,
    extract_forecast_seeds,
    with_forecast_seed,
)
from graincast.settings import DEFAULT_PENALTY, Penalty
from graincast.sources.scratch import materialize_with_metrics

FORECAST_COLUMNS = ["county", "week_start", "step_no", "prediction", "was_trained"]


@dataclass(frozen=True)
class Forecaster:
    """A recursive forecaster that predicts the target price from the smoothed proxy.

    Each county's initial state is its last three smoothed proxy prices. The next week's proxy is
    unknown, so the latest value is used for both it and the first lag. Each predicted price is
    then fed back as the next proxy price.

    Attributes:
        model: The fitted model.
        training: The model's training rows.
        seeds: Each county's ``last_week`` and initial state.
        origin: The last week of the whole panel, from which all counties are forecast.
    """

    model: PriceModel
    training: DataFrame
    seeds: DataFrame
    origin: date

    @classmethod
    def fit(cls, panel: DataFrame, penalty: Penalty = DEFAULT_PENALTY) -> Forecaster:
        """Fit a forecaster on a panel.

        Raises:
            NotEnoughDataError: If the panel has no training rows.
        """
        return cls.fit_each(panel, [penalty])[0]

    @classmethod
    def fit_each(
        cls,
        panel: DataFrame,
        penalties: Sequence[Penalty],
        earlier_training: DataFrame | None = None,
    ) -> list[Forecaster]:
        """Fit one forecaster per penalty, on the panel and any training rows that precede it."""
        seeded = with_forecast_seed(select_model_inputs(panel), "proxy_smooth")
        sample_key = F.when(is_trainable(), F.xxhash64("county", "week_start"))
        df, (origin, sample_features) = materialize_with_metrics(
            seeded.filter(is_trainable() | F.isnotnull("seed")),
            F.max("week_start"),
            F.min_by(F.array(*MODEL_FEATURES), sample_key),
        )
        training, seeds = df.filter(is_trainable()).drop(
            "seed"
        ), extract_forecast_seeds(df)
        if earlier_training is not None:
            training = training.unionByName(earlier_training)
        models = fit_pooled_models(
            training, MODEL_FEATURES, LABEL, penalties, sample_features
        )
        return [cls(model, training, seeds, origin) for model in models]

    def forecast_until(self, last_week: date) -> DataFrame:
        """Forecast every county for each week after the origin, up to ``last_week``."""
        n_steps = (last_week - self.origin).days // 7
        return roll_forward(self._starts(), self._step, n_steps).select(
            *FORECAST_COLUMNS
        )

    def forecast_weeks(self, weeks: Sequence[date]) -> DataFrame:
        """Forecast every county for the given ``weeks`` that fall after the origin."""
        return roll_to_weeks(self._starts(), self._step, weeks).select(
            *FORECAST_COLUMNS
        )

    def forecast_two_steps(self) -> DataFrame:
        """Forecast the two weeks after each county's last observed week, as one row per county."""
        lag1, lag2, lag3 = map(F.col, STATE)
        first_step = self._starts().withColumn("pred_h1", self._step(lag1, lag2, lag3))
        return first_step.select(
            "county",
            F.col("last_week").alias("last_obs_week"),
            add_weeks("last_week", 1).alias("horizon1_date"),
            "pred_h1",
            add_weeks("last_week", 2).alias("horizon2_date"),
            self._step(F.col("pred_h1"), lag1, lag2).alias("pred_h2"),
        )

    def steady_state(self) -> DataFrame:
        """Return each county's steady-state price and the number of steps to convergence."""
        return iterate_until_converged(self._starts(), self._step).select(
            "county", "first_prediction", "settled", "long_run_price", "n_steps"
        )

    def training_errors(self) -> DataFrame:
        """Return one row of in-sample error metrics."""
        error = F.col(LABEL) - F.col("prediction")
        return self.model.predict(self.training).agg(*error_metrics(error))

    def _starts(self) -> DataFrame:
        return self.model.with_county_weight(self.seeds).withColumns(
            {
                "origin_week": F.lit(self.origin),
                "was_trained": F.isnotnull("county_weight"),
            }
        )

    def _step(self, lag1: Column, lag2: Column, lag3: Column) -> Column:
        return self.model.score([lag1, lag1, lag2, lag3])
