"""Scoring and persistence for a fitted linear price model."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from graincast.errors import InputError
from graincast.models.scaling import FeatureScale
from graincast.operators.tables import stack
from graincast.sources.filesystem import PathLike
from graincast.sources.literals import create_literal_df
from graincast.sources.publishing import is_published, publish_table

_TERM_SCHEMA = (
    "position int, kind string, weight double, "
    "term string, median_value double, mean_value double, scale_value double"
)


@dataclass(frozen=True)
class PriceModel:
    """A linear model with an intercept and one weight per standardised feature and training county.

    The number of counties is unbounded, so their weights are kept in a DataFrame of ``county`` and
    ``county_weight``, which is joined to the rows to be scored.
    """

    intercept: float
    scales: tuple[FeatureScale, ...]
    weights: tuple[float, ...]
    county_weights: DataFrame

    def with_county_weight(self, df: DataFrame) -> DataFrame:
        """Add ``county_weight``, which is null for a county without training rows."""
        return df.join(self.county_weights, "county", "left")

    def score(self, inputs: Sequence[Column] | None = None) -> Column:
        """Build the prediction expression for the output of :meth:`with_county_weight`.

        ``inputs`` override the feature columns, in order. Null inputs are imputed with the
        feature's training median and an unseen county has weight 0, so the result is never null.
        """
        values = [None] * len(self.scales) if inputs is None else inputs
        prediction = F.coalesce("county_weight", F.lit(0.0)) + self.intercept
        for scale, weight, value in zip(self.scales, self.weights, values, strict=True):
            if weight:
                prediction += scale.standardise(value) * weight
        return prediction

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``prediction`` to a DataFrame that has ``county`` and the feature columns."""
        scored = self.with_county_weight(df).withColumn("prediction", self.score())
        return scored.drop("county_weight")

    def terms(self) -> DataFrame:
        """Return one row per term with its ``kind``, weight and any feature scaling statistics."""
        return self._positioned_terms().select(
            "kind", "term", "weight", "median_value", "mean_value", "scale_value"
        )

    def save(self, path: PathLike) -> None:
        """Publish the model as one Parquet table of its terms."""
        publish_table(self._positioned_terms(), path)

    @classmethod
    def load(cls, spark: SparkSession, path: PathLike) -> PriceModel:
        """Load a model written by :meth:`save`."""
        if not is_published(spark, path):
            raise InputError(f"There is no saved model at {path}.")
        terms = spark.read.schema(_TERM_SCHEMA).parquet(str(path))
        intercept, *numeric_terms = sorted(terms.filter("kind != 'county'").collect())
        return cls(
            intercept=intercept.weight,
            scales=tuple(
                FeatureScale(
                    row.term, row.median_value, row.mean_value, row.scale_value
                )
                for row in numeric_terms
            ),
            weights=tuple(row.weight for row in numeric_terms),
            county_weights=terms.filter("kind = 'county'").selectExpr(
                "term AS county", "weight AS county_weight"
            ),
        )

    def _positioned_terms(self) -> DataFrame:
        shared_terms = [(0, "intercept", self.intercept, "intercept", None, None, None)]
        for scale, weight in zip(self.scales, self.weights, strict=True):
            shared_terms.append((len(shared_terms), "numeric", weight, *scale))
        counties = self.county_weights.selectExpr(
            "'county' AS kind", "county AS term", "county_weight AS weight"
        )
        return stack(
            create_literal_df(counties.sparkSession, shared_terms, _TERM_SCHEMA),
            counties,
        )
