"""Incremental refitting for cases where only the latest target prices change."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graincast.models.forecaster import Forecaster
from graincast.operators.features import (
    LABEL,
    MODEL_LAGS,
    is_trainable,
    select_model_inputs,
)
from graincast.operators.history import PriceHistory
from graincast.operators.panels import COUNTY_KEY
from graincast.operators.series import forward_backward_fill, series_window
from graincast.operators.weekly import COUNTY_WEEK_KEY, with_mean_prices
from graincast.settings import DEFAULT_PENALTY, Penalty
from graincast.sources.scratch import materialize


@dataclass(frozen=True)
class FrozenHistory:
    """The part of the main panel that is unaffected by target prices on or after ``since``.

    Lag features only depend on earlier rows, so training rows before that week do not change. A
    refit rebuilds a few rows per county instead of years of history, and produces the same model as
    a fit on the full panel.

    Attributes:
        since: The first week that may receive new target prices.
        training: The training rows before that week.
        recent_proxy: The smoothed proxy from that week onwards, plus the lookback rows for its lags.
    """

    since: date
    training: DataFrame
    recent_proxy: DataFrame

    @classmethod
    def of(cls, history: PriceHistory, since: date) -> FrozenHistory:
        """Build the full panel once and materialize the rows shared by all refits."""
        last_dependent_week = F.lead("week_start", len(MODEL_LAGS)).over(
            series_window(COUNTY_KEY)
        )
        inputs_df = select_model_inputs(history.panel()).withColumns(
            {
                "is_settled": is_trainable() & (F.col("week_start") < since),
                "is_recent": F.coalesce(last_dependent_week >= since, F.lit(True)),
            }
        )
        inputs_df = materialize(inputs_df.filter("is_settled OR is_recent"))
        return cls(
            since,
            training=inputs_df.filter("is_settled").drop("is_settled", "is_recent"),
            recent_proxy=inputs_df.filter("is_recent").select(
                *COUNTY_WEEK_KEY, "proxy_smooth"
            ),
        )

    def refit(
        self, history: PriceHistory, penalty: Penalty = DEFAULT_PENALTY
    ) -> Forecaster:
        """Refit on ``history``: the original history plus target prices on or after ``since``."""
        recent_df = with_mean_prices(
            history.totals.filter(F.col("week_start") >= self.since)
        )
        panel_df = self.recent_proxy.join(
            recent_df.select(*COUNTY_WEEK_KEY, LABEL), COUNTY_WEEK_KEY, "full"
        )
        panel_df = panel_df.withColumn(
            "proxy_smooth", forward_backward_fill("proxy_smooth", COUNTY_KEY)
        )
        return Forecaster.fit_each(panel_df, [penalty], earlier_training=self.training)[
            0
        ]
