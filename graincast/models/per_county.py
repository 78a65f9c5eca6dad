"""Per-county elastic net regression."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graincast.functions.numeric import TOLERANCE
from graincast.models import solver
from graincast.settings import DEFAULT_PENALTY, Penalty

# Pickle the solver by value, so executors need NumPy and pandas but not this package.
cloudpickle.register_pickle_by_value(solver)


def fit_county_models(
    training: DataFrame,
    features: Sequence[str],
    label: str,
    penalty: Penalty = DEFAULT_PENALTY,
) -> DataFrame:
    """Fit each county, returning ``n``, ``intercept``, ``w0``, ``w1``, ... and training ``rmse``.

    Features must not be null, and are standardised within the county. Spark aggregates each county
    to its covariance matrix, and each task then solves for the weights in vectorised batches.
    """
    columns = [*features, label]
    upper = np.triu_indices(len(columns))
    covariances = (
        F.covar_pop(columns[a], columns[b]) for a, b in zip(*upper, strict=True)
    )
    moments = training.groupBy("county").agg(
        F.count("*").alias("n"),
        F.avg(label).alias("intercept"),
        F.array(*covariances).alias("covariances"),
    )
    weight_names = [f"w{index}" for index in range(len(features))]
    l1, l2 = penalty.l1, penalty.l2

    def fit_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            covariance = np.zeros((len(batch), len(columns), len(columns)))
            covariance[:, *upper] = covariance[:, *upper[::-1]] = np.stack(
                batch.pop("covariances")
            )
            stddevs = np.sqrt(covariance.diagonal(axis1=1, axis2=2))
            scales = np.where(stddevs < TOLERANCE, 1, stddevs)
            scales[:, -1] = 1
            covariance /= scales[:, :, None] * scales[:, None, :]

            gram = covariance[:, :-1, :-1]
            cross_cov = covariance[:, :-1, -1]
            weights = solver.solve_elastic_net(gram, cross_cov, l1, l2)
            residual_coefs = np.column_stack([-weights, np.ones(len(batch))])
            mse = np.einsum("pi,pij,pj->p", residual_coefs, covariance, residual_coefs)
            batch[weight_names] = weights + 0.0
            yield batch.assign(rmse=np.sqrt(np.maximum(mse, 0)))

    model_schema = ", ".join(
        f"{name} double" for name in ("intercept", *weight_names, "rmse")
    )
    return moments.mapInPandas(fit_batches, f"county string, n bigint, {model_schema}")
