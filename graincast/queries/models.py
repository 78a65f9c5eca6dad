"""Queries for feature preprocessing, model training and evaluation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from graincast.models import alternatives, per_county, scaling
from graincast.models.linear import PriceModel
from graincast.models.pooled import fit_pooled_model
from graincast.operators.agreement import fit_proxy_to_target_regressions
from graincast.operators.features import (
    ALL_FEATURES,
    LABEL,
    MODEL_FEATURES,
    PRICE_FEATURES,
    is_trainable,
    select_model_inputs,
    training_rows,
    with_features,
)
from graincast.plans.backtest import in_sample_scores
from graincast.queries.folder import DataFolder
from graincast.sources.filesystem import join_path
from graincast.sources.scratch import materialize, scratch_folder


def feature_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median, mean and scale used to impute and standardise each price feature."""
    training = materialize(
        _load_training_features(spark, data_dir).select(*PRICE_FEATURES)
    )
    return scaling.compute_feature_statistics(training, PRICE_FEATURES)


def approx_feature_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate median of each price feature in a single pass."""
    return scaling.compute_approx_medians(
        _load_training_features(spark, data_dir), PRICE_FEATURES
    )


def design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the design matrix, with standardised prices and the county index for each panel row."""
    model_inputs = materialize(
        select_model_inputs(DataFolder(spark, data_dir).main_panel())
    )
    matrix = scaling.build_design_matrix(
        model_inputs, model_inputs.filter(is_trainable()), MODEL_FEATURES, LABEL
    )
    return matrix.drop(*MODEL_FEATURES, LABEL, "features")


def fit_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the pooled elastic net and return its terms.

    The features are the smoothed proxy price, its lags and the county.
    """
    training = materialize(training_rows(DataFolder(spark, data_dir).main_panel()))
    return fit_pooled_model(training, MODEL_FEATURES, LABEL, expect_nulls=False).terms()


def predict_panel(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit, save and reload the model, then predict the target price for every panel row."""
    model_inputs = materialize(
        select_model_inputs(DataFolder(spark, data_dir).main_panel())
    )
    model_path = join_path(output_dir or scratch_folder(spark), "model")
    training = model_inputs.filter(is_trainable())
    fit_pooled_model(training, MODEL_FEATURES, LABEL, expect_nulls=False).save(
        model_path
    )
    predictions = PriceModel.load(spark, model_path).predict(model_inputs)
    return predictions.select(
        "county", "week_start", LABEL, "prediction", is_trainable().alias("is_training")
    )


def training_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute in-sample scores for the main and baseline models."""
    return in_sample_scores(DataFolder(spark, data_dir).history())


def fit_full_feature_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit an elastic net on all engineered features, save it and return its fitted values."""
    training = materialize(_load_training_features(spark, data_dir))
    model = fit_pooled_model(training, ALL_FEATURES, LABEL)
    model.save(join_path(output_dir or scratch_folder(spark), "model"))
    return model.predict(training).select("county", "week_start", LABEL, "prediction")


def fit_county_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one elastic net per county for comparison with the pooled model."""
    training = training_rows(DataFolder(spark, data_dir).main_panel())
    return per_county.fit_county_models(training, MODEL_FEATURES, LABEL)


def proxy_to_target_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of target price on proxy price for each county."""
    data = DataFolder(spark, data_dir)
    return fit_proxy_to_target_regressions(data.feeds.stored_totals(), data.counties)


def baseline_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score naive forecasts, such as the last price, as benchmarks for the models."""
    return alternatives.baseline_scores(DataFolder(spark, data_dir).main_panel())


def _load_training_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_features(DataFolder(spark, data_dir).main_panel()).filter(
        is_trainable()
    )
