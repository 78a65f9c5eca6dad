"""Recursive multi-step forecasting, where each prediction is an input to the next step.

The state of a series is its three latest values, ``l1`` to ``l3``, newest first. Each step predicts
from the state and updates it to ``(prediction, l1, l2)``. The steps run as a fold within a single
expression, so the query plan size is independent of the horizon and no shuffle is needed.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graincast.functions.weeks import add_weeks, weeks_between

Step = Callable[[Column, Column, Column], Column]

STATE = ("l1", "l2", "l3")

# A converged series skips its remaining steps in blocks of this size.
_STEPS_PER_BLOCK = 50


def linear_step(intercept: float, weights: Sequence[float]) -> Step:
    """Build the step function for an unscaled model of the current price and its three lags.

    The current price is not yet known, so the latest value is used in its place.
    """

    def step(l1: Column, l2: Column, l3: Column) -> Column:
        terms = (
            weight * value
            for weight, value in zip(weights, (l1, l1, l2, l3), strict=True)
        )
        return sum(terms, F.lit(float(intercept)))

    return step


def roll_forward(
    seeds_df: DataFrame, step: Step, n_steps: Column | int, keep: int | None = None
) -> DataFrame:
    """Return one row per series and step, with ``step_no``, ``week_start`` and ``prediction``.

    Args:
        seeds_df: One row per series with its initial state and ``origin_week``.
        step: Function that predicts the next value from a state.
        n_steps: Number of steps to forecast. No rows are returned if it is not positive.
        keep: If set, return only the last ``keep`` steps and discard older ones during the fold.
    """
    n_steps = F.greatest(F.lit(n_steps), F.lit(0))
    n_output_steps = n_steps if keep is None else F.least(n_steps, F.lit(keep))

    def advance(path: Column, _: Column) -> Column:
        extended_path = F.concat(F.array(step(path[0], path[1], path[2])), path)
        return (
            extended_path
            if keep is None
            else F.slice(extended_path, 1, max(keep, len(STATE)))
        )

    reversed_path = F.aggregate(
        F.array_repeat(F.lit(0), n_steps), F.array(*STATE), advance
    )
    return (
        seeds_df.select(
            "*",
            F.posexplode(F.slice(reversed_path, 1, n_output_steps)).alias(
                "age", "prediction"
            ),
        )
        .withColumn("step_no", n_steps - F.col("age"))
        .withColumn("week_start", add_weeks("origin_week", F.col("step_no")))
        .drop("age", *STATE)
    )


def roll_to_weeks(seeds_df: DataFrame, step: Step, weeks: Sequence[date]) -> DataFrame:
    """Return the :func:`roll_forward` rows for the ``weeks`` that fall after each series' origin."""
    n_weeks = (max(weeks) - min(weeks)).days // 7 + 1
    forecast_df = roll_forward(
        seeds_df, step, weeks_between("origin_week", F.lit(max(weeks))), keep=n_weeks
    )
    return forecast_df.filter(F.col("week_start").isin(*weeks))


def iterate_until_converged(
    seeds_df: DataFrame, step: Step, tolerance: float = 1e-7, max_steps: int = 2000
) -> DataFrame:
    """Iterate each series until its last four predictions are within ``tolerance`` of each other.

    Adds ``first_prediction`` and the convergence flag ``settled``, plus ``long_run_price`` and
    ``n_steps``, which are null unless the series converges within ``max_steps``.
    """
    window_size = len(STATE) + 1

    def build_accumulator(path: Column, n_steps: Column, converged: Column) -> Column:
        return F.struct(
            path.alias("path"), n_steps.alias("n_steps"), converged.alias("settled")
        )

    def has_converged(acc: Column) -> Column:
        spread = F.array_max(acc["path"]) - F.array_min(acc["path"])
        return (acc["n_steps"] >= window_size) & (spread <= tolerance)

    def advance(acc: Column, _: Column) -> Column:
        path, n_steps = acc["path"], acc["n_steps"]
        state = [path[index] for index in range(len(STATE))]
        return (
            F.when(acc["settled"], acc)
            .when(has_converged(acc), build_accumulator(path, n_steps, F.lit(True)))
            .otherwise(
                build_accumulator(
                    F.array(step(*state), *state), n_steps + 1, F.lit(False)
                )
            )
        )

    def advance_block(acc: Column, block_start: Column) -> Column:
        steps = F.array_repeat(
            F.lit(0), F.least(max_steps - block_start, F.lit(_STEPS_PER_BLOCK))
        )
        return F.when(acc["settled"], acc).otherwise(F.aggregate(steps, acc, advance))

    def build_result(acc: Column) -> Column:
        converged = has_converged(acc)
        return F.struct(
            converged.alias("settled"),
            F.when(converged, acc["path"][0]).alias("long_run_price"),
            F.when(converged, acc["n_steps"]).alias("n_steps"),
        )

    initial_acc = build_accumulator(F.array(*STATE), F.lit(0), F.lit(False))
    block_starts = F.sequence(F.lit(0), F.lit(max_steps), F.lit(_STEPS_PER_BLOCK))
    result = F.aggregate(block_starts, initial_acc, advance_block, build_result)
    first_prediction = step(*map(F.col, STATE)).alias("first_prediction")
    return seeds_df.select("*", first_prediction, F.inline(F.array(result))).drop(
        *STATE
    )
