"""Imputation and standardisation of numeric features, and one-hot encoding of counties."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from graincast.errors import InputError, NotEnoughDataError
from graincast.functions.numeric import TOLERANCE
from graincast.operators.ordering import compute_exact_quantiles, with_global_row_number
from graincast.operators.tables import aggregate_to_rows

NO_TRAINING_ROWS_MESSAGE = (
    "There is no training row: no week has a label and three earlier proxy prices."
)

# The relative rank error of an approximate median is at most 1 / MEDIAN_ACCURACY.
MEDIAN_ACCURACY = 5000


class FeatureScale(NamedTuple):
    """A feature's training statistics: the median for imputation, and the mean and scale."""

    name: str
    median: float
    mean: float
    scale: float

    def standardise(self, value: Column | None = None) -> Column:
        """Impute, centre and scale ``value``, which defaults to the feature's column."""
        imputed = F.coalesce(self.name if value is None else value, F.lit(self.median))
        return (imputed - self.mean) / self.scale


@dataclass(frozen=True)
class Moments:
    """Sufficient statistics for fitting a linear model on the numeric features.

    Attributes:
        n_rows: The number of training rows.
        n_imputed: The number of rows with a null in any feature in ``scales``.
        scales: One entry per feature, excluding all-null features.
        label_mean: The mean of the label.
        covariance: The covariance matrix of the standardised features, followed by the label.
    """

    n_rows: int
    n_imputed: int
    scales: tuple[FeatureScale, ...]
    label_mean: float
    covariance: np.ndarray

    def standardising_map(self) -> np.ndarray:
        """Return the matrix mapping (1, moment terms) to (1, standardised features, centred label)."""
        offsets = [scale.mean - scale.median for scale in self.scales] + [
            self.label_mean
        ]
        divisors = np.array([scale.scale for scale in self.scales] + [1])
        matrix = np.diag([1, *(1 / divisors)])
        matrix[1:, 0] -= offsets / divisors
        return matrix


def compute_exact_medians(df: DataFrame, features: Sequence[str]) -> dict[str, float]:
    """Compute the exact median of each feature, omitting all-null features."""
    values_df = df.select(F.posexplode(F.array(*features)))
    quantiles = compute_exact_quantiles(values_df, "pos", "col", [0.5])
    return {features[index]: quantiles[index][0] for index in sorted(quantiles)}


def compute_training_medians(
    training_df: DataFrame, features: Sequence[str]
) -> dict[str, float]:
    """Compute exact feature medians, raising :class:`NotEnoughDataError` if there are none."""
    if medians := compute_exact_medians(training_df, features):
        return medians
    raise NotEnoughDataError(NO_TRAINING_ROWS_MESSAGE)


def build_moment_terms(medians: Mapping[str, float], label: str) -> list[str]:
    """Build SQL expressions for each imputed, median-centred feature, followed by the label.

    Centring maps imputed nulls to 0 and avoids precision loss in sums of squares at high prices.
    """
    feature_exprs = (
        f"coalesce(`{name}` - {median!r}D, 0)" for name, median in medians.items()
    )
    return [*feature_exprs, f"`{label}`"]


def aggregate_moment_terms(
    training_df: DataFrame, medians: Mapping[str, float], label: str, *keys: str
) -> DataFrame:
    """Compute n_rows, n_imputed, term sums (``s0``, ``s1``, ...) and sums of products per key."""
    terms = build_moment_terms(medians, label)
    is_imputed = " OR ".join(f"`{name}` IS NULL" for name in medians)
    aliased_terms = (f"{term} AS t{index}" for index, term in enumerate(terms))
    index_pairs = zip(*np.triu_indices(len(terms)), strict=True)
    agg_exprs = (
        "count(*) AS n_rows",
        "count_if(is_imputed) AS n_imputed",
        *(f"sum(t{index}) AS s{index}" for index in range(len(terms))),
        *(f"sum(t{row} * t{column}) AS s{row}_{column}" for row, column in index_pairs),
    )
    terms_df = training_df.selectExpr(
        *keys, f"{is_imputed} AS is_imputed", *aliased_terms
    )
    return terms_df.groupBy(*keys).agg(*map(F.expr, agg_exprs))


def compute_moments(
    training_df: DataFrame, medians: Mapping[str, float], label: str
) -> Moments:
    """Compute the scales and covariances of the features in ``medians`` in a single pass.

    The scale is the population standard deviation after imputation, or 1 for a constant feature.
    """
    return moments_from_totals(
        aggregate_moment_terms(training_df, medians, label).first(), medians
    )


def moments_from_totals(
    totals: Sequence[float], medians: Mapping[str, float]
) -> Moments:
    """Derive the moments from the :func:`aggregate_moment_terms` totals over all training rows."""
    n_rows, n_imputed, *sums = totals
    n_terms = len(medians) + 1
    upper_indices = np.triu_indices(n_terms)
    if not np.isfinite(sums).all():
        raise InputError("Some prices are so large that their squares overflow.")
    means, products = np.split(np.array(sums) / n_rows, [n_terms])
    covariance = np.zeros((n_terms, n_terms))
    covariance[upper_indices] = covariance.T[upper_indices] = products
    covariance -= np.outer(means, means)

    stddevs = np.sqrt(np.maximum(covariance.diagonal()[:-1], 0))
    divisors = np.append(np.where(stddevs < TOLERANCE, 1, stddevs), 1)
    scales = tuple(
        FeatureScale(name, median, median + float(means[index]), float(divisors[index]))
        for index, (name, median) in enumerate(medians.items())
    )
    covariance /= np.outer(divisors, divisors)
    return Moments(n_rows, n_imputed, scales, float(means[-1]), covariance)


def compute_feature_statistics(
    training_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Return one row per feature with its null count and, if defined, median, mean and scale."""
    medians = compute_exact_medians(training_df, features)

    def build_stats_struct(name: str) -> Column:
        median_sql = f"{medians[name]!r}D" if name in medians else "double(NULL)"
        imputed_sql = f"coalesce(`{name}`, {median_sql})"
        return F.expr(f"""struct(
            '{name}' AS feature, count(*) AS n_rows, count(*) - count(`{name}`) AS n_missing,
            {median_sql} AS median_value, avg({imputed_sql}) AS mean_value,
            stddev_pop({imputed_sql}) AS scale_value
        )""")

    stddev = F.col("scale_value")
    return aggregate_to_rows(training_df, map(build_stats_struct, features)).withColumn(
        "scale_value", F.when(stddev < TOLERANCE, 1.0).otherwise(stddev)
    )


def compute_approx_medians(
    training_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Return one row per feature with its non-null count and approximate median, in one pass."""
    agg_exprs = (
        F.struct(
            F.lit(name).alias("feature"),
            F.count(name).alias("n"),
            F.percentile_approx(name, 0.5, MEDIAN_ACCURACY).alias("approx_median"),
        )
        for name in features
    )
    return aggregate_to_rows(training_df, agg_exprs)


def build_design_matrix(
    df: DataFrame, training_df: DataFrame, features: Sequence[str], label: str
) -> DataFrame:
    """Add model inputs to ``df``, with scaling and encoding fitted on ``training_df`` only.

    ``z0``, ``z1``, ... are the standardised features. ``county_index`` is the county's index among
    the ``n_indicators`` training counties, or null if unseen. ``features`` is a sparse MLlib vector
    of the numeric features followed by the county indicators.
    """
    scales = compute_moments(
        training_df, compute_training_medians(training_df, features), label
    ).scales
    training_counties_df = with_global_row_number(
        training_df.select("county").distinct(), ["county"]
    )
    county_index_df = training_counties_df.selectExpr(
        "county", "int(row_no - 1) AS county_index"
    )
    scaled_cols = {
        f"z{index}": scale.standardise() for index, scale in enumerate(scales)
    }
    return (
        df.withColumns(scaled_cols)
        .join(county_index_df, "county", "left")
        .withColumn("n_indicators", F.lit(training_counties_df.count()).cast("int"))
        .withColumn("features", _build_feature_vector(list(scaled_cols)))
    )


def _build_feature_vector(numeric_cols: Sequence[str]) -> Column:
    """Build the sparse vector via JSON, because MLlib's encoders put every county in the schema."""
    n_numeric = len(numeric_cols)
    indicator_index = F.col("county_index") + n_numeric
    sparse_vector = F.struct(
        F.lit(0).alias("type"),
        (F.col("n_indicators") + n_numeric).alias("size"),
        F.array_compact(F.array(*map(F.lit, range(n_numeric)), indicator_index)).alias(
            "indices"
        ),
        F.array_compact(
            F.array(*numeric_cols, F.when(indicator_index.isNotNull(), 1.0))
        ).alias("values"),
    )
    vector_json = F.to_json(F.struct(sparse_vector.alias("vector")))
    return F.from_json(vector_json, StructType().add("vector", VectorUDT()))["vector"]
