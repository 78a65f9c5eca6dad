"""Pooled elastic net regression over all counties, with one indicator feature per county.

A general solver stores one coefficient per county in a single vector and broadcasts it on every
iteration, which does not scale with the number of counties. However, each row has only one active
indicator. Given the shared coefficients, a county's optimal weight therefore has a closed form,
obtained by soft-thresholding its weighted mean residual (the ``pull`` column)::

    pull   = share of training rows * mean residual
    weight = sign(pull) * max(|pull| - l1, 0) / (share of training rows + l2)

Substituting this into the objective gives a convex, piecewise quadratic function of the intercept
and the few numeric weights. Newton's method reaches the exact minimum in a few iterations, each an
aggregation over a table of county means. County rows and weights are never collected to the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame

from graincast.models.linear import PriceModel
from graincast.models.scaling import (
    Moments,
    compute_moments,
    moments_from_totals,
    aggregate_moment_terms,
    compute_training_medians,
)
from graincast.models.solver import solve_elastic_net
from graincast.session import map_concurrently, run_concurrently
from graincast.settings import DEFAULT_PENALTY, Penalty
from graincast.sources.literals import create_literal_df
from graincast.sources.scratch import materialize

_MAX_PASSES = 200
_STEP_TOLERANCE = 1e-9
_OBJECTIVE_TOLERANCE = 1e-12


def fit_pooled_model(
    training_df: DataFrame,
    features: Sequence[str],
    label: str,
    penalty: Penalty = DEFAULT_PENALTY,
    expect_nulls: bool = True,
) -> PriceModel:
    """Fit the elastic net on imputed, standardised ``features`` and unscaled county indicators.

    All-null features are excluded. ``training_df`` is scanned several times, so it should be
    materialized.

    The fit only needs medians to impute nulls. If ``expect_nulls`` is false, it runs concurrently
    with the median computation and is rerun if a null is found. The model is the same either way.

    Raises:
        NotEnoughDataError: If there are no training rows.
    """
    sample_row = (
        None if expect_nulls else training_df.select(*features).dropna().first()
    )
    return fit_pooled_models(training_df, features, label, [penalty], sample_row)[0]


def fit_pooled_models(
    training_df: DataFrame,
    features: Sequence[str],
    label: str,
    penalties: Sequence[Penalty],
    typical_values: Sequence[float] | None = None,
) -> list[PriceModel]:
    """Fit one model per penalty as in :func:`fit_pooled_model`, sharing the training data scans.

    If ``typical_values`` are given for the features, the fit optimistically assumes there are no
    nulls and starts without waiting for the medians.
    """

    def fit_if_no_nulls() -> list[PriceModel]:
        if not typical_values or None in typical_values:
            return []
        # Centring on typical values keeps the sums of squares small, as centring on medians does.
        centres = dict(zip(features, typical_values, strict=True))
        moments, county_means_df = _compute_training_stats(training_df, centres, label)
        return (
            []
            if moments.n_imputed
            else _fit_per_penalty(moments, county_means_df, penalties)
        )

    medians, models = run_concurrently(
        training_df.sparkSession,
        lambda: compute_training_medians(training_df, features),
        fit_if_no_nulls,
    )
    if models:
        return [_with_medians(model, medians) for model in models]
    return _fit_per_penalty(
        *_compute_training_stats(training_df, medians, label), penalties
    )


def fit_without_counties(
    training_df: DataFrame,
    features: Sequence[str],
    label: str,
    penalty: Penalty = DEFAULT_PENALTY,
) -> PriceModel:
    """Fit as in :func:`fit_pooled_model`, but without county indicators."""
    moments = compute_moments(
        training_df, compute_training_medians(training_df, features), label
    )
    empty_weights_df = create_literal_df(
        training_df.sparkSession, [], "county string, county_weight double"
    )
    return _build_model(
        moments, _solve_quadratic(_second_moments(moments), penalty), empty_weights_df
    )


def _compute_training_stats(
    training_df: DataFrame, medians: Mapping[str, float], label: str
) -> tuple[Moments, DataFrame]:
    """Compute the global moments and per-county term means in one pass over the training data."""
    sums_df = materialize(aggregate_moment_terms(training_df, medians, label, "county"))
    means_sql = ", ".join(f"s{index} / n_rows" for index in range(len(medians) + 1))
    moments = moments_from_totals(
        sums_df.drop("county").groupBy().sum().first(), medians
    )
    return moments, sums_df.selectExpr(
        "county", "n_rows", f"array(1D, {means_sql}) AS means"
    )


def _fit_per_penalty(
    moments: Moments, county_means_df: DataFrame, penalties: Sequence[Penalty]
) -> list[PriceModel]:
    def fit(penalty: Penalty) -> PriceModel:
        county_effects = _CountyEffects(county_means_df, moments, penalty)
        coefficients = _minimise(_second_moments(moments), county_effects, penalty)
        return _build_model(moments, coefficients, county_effects.weights(coefficients))

    return map_concurrently(county_means_df.sparkSession, fit, penalties)


def _with_medians(model: PriceModel, medians: Mapping[str, float]) -> PriceModel:
    scales = (scale._replace(median=medians[scale.name]) for scale in model.scales)
    return replace(model, scales=tuple(scales))


# Below, vectors and matrices are ordered as (1, standardised features..., centred label), and
# coefficients as (intercept minus the label mean, weights...).


def _build_model(
    moments: Moments, coefficients: np.ndarray, county_weights_df: DataFrame
) -> PriceModel:
    offset, *weights = coefficients.tolist()
    return PriceModel(
        moments.label_mean + offset, moments.scales, tuple(weights), county_weights_df
    )


def _second_moments(moments: Moments) -> np.ndarray:
    matrix = np.pad(moments.covariance, (1, 0))
    matrix[0, 0] = 1
    return matrix


def _residual_factors(coefficients: np.ndarray) -> np.ndarray:
    return np.append(-coefficients, 1)


@dataclass(frozen=True)
class _CountyEffects:
    """Optimal county weights for given shared coefficients, computed from per-county term means."""

    county_means: DataFrame
    moments: Moments
    penalty: Penalty

    def weights(self, coefficients: np.ndarray) -> DataFrame:
        """Return the ``county_weight`` of every county in the training data."""
        return self._with_pull(coefficients).selectExpr(
            "county",
            "(pull - greatest(-l1, least(pull, l1))) / (share + l2) AS county_weight",
        )

    def explained(self, coefficients: np.ndarray) -> np.ndarray:
        """Return the part of the second moments explained by the non-zero county weights.

        Each such county reduces the objective by half the square of ``gain . residual factors``, so
        the result is the sum of the outer products of the ``gain`` vectors.
        """
        size = len(coefficients) + 1
        threshold_sql = f"IF(place = {size - 1}, sign(pull) * l1, 0)"
        gain_sql = f"transform(means, (mean, place) -> (share * mean - {threshold_sql}) / sqrt(share + l2))"
        outer_products_df = (
            self._with_pull(coefficients)
            .filter("abs(pull) > l1")
            .selectExpr(f"{gain_sql} AS gain")
            .selectExpr(
                "posexplode(flatten(transform(gain, a -> transform(gain, b -> a * b))))"
            )
        )
        total = np.zeros((size, size))
        for position, value in outer_products_df.groupBy("pos").sum("col").collect():
            total.flat[position] = value
        standardising_matrix = self.moments.standardising_map()
        return standardising_matrix @ total @ standardising_matrix.T

    def _with_pull(self, coefficients: np.ndarray) -> DataFrame:
        factors = _residual_factors(coefficients) @ self.moments.standardising_map()
        factors_sql = ", ".join(f"{factor!r}D" for factor in factors.tolist())
        products_sql = (
            f"zip_with(means, array({factors_sql}), (mean, factor) -> mean * factor)"
        )
        return self.county_means.selectExpr(
            "*",
            f"{self.penalty.l1}D AS l1",
            f"{self.penalty.l2}D AS l2",
            f"n_rows / {self.moments.n_rows} AS share",
            f"share * aggregate({products_sql}, 0D, (total, term) -> total + term) AS pull",
        )


def _solve_quadratic(second_moments: np.ndarray, penalty: Penalty) -> np.ndarray:
    """Return the coefficients that minimise one quadratic piece; the intercept is not penalised."""
    means = second_moments[0, 1:] / second_moments[0, 0]
    centred = second_moments[1:, 1:] - np.outer(second_moments[0, 1:], means)
    gram = centred[None, :-1, :-1]
    cross_cov = centred[None, :-1, -1]
    weights = solve_elastic_net(gram, cross_cov, penalty.l1, penalty.l2)[0]
    return np.append(means[-1] - means[:-1] @ weights, weights)


def _objective(
    second_moments: np.ndarray, coefficients: np.ndarray, penalty: Penalty
) -> float:
    factors = _residual_factors(coefficients)
    weights = coefficients[1:]
    quadratic_term = factors @ second_moments @ factors + penalty.l2 * weights @ weights
    return quadratic_term / 2 + penalty.l1 * np.abs(weights).sum()


def _minimise(
    second_moments: np.ndarray, county_effects: _CountyEffects, penalty: Penalty
) -> np.ndarray:
    """Run Newton's method with step halving, starting from the fit without county effects."""
    tolerance = _OBJECTIVE_TOLERANCE * (1 + second_moments[-1, -1])
    best = candidate = _solve_quadratic(second_moments, penalty)
    best_objective = np.inf
    for _ in range(_MAX_PASSES):
        adjusted_moments = second_moments - county_effects.explained(candidate)
        objective = _objective(adjusted_moments, candidate, penalty)
        if objective > best_objective + tolerance:
            candidate = (best + candidate) / 2
            continue
        best, best_objective = candidate, objective
        candidate = _solve_quadratic(adjusted_moments, penalty)
        if np.abs(candidate - best).max() <= _STEP_TOLERANCE * (1 + np.abs(best).max()):
            return candidate
    raise ArithmeticError(f"The pooled model did not converge in {_MAX_PASSES} passes.")
