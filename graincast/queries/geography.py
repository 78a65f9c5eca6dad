"""Queries for county distances, nearest neighbours and spatial price imputation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from graincast.operators import neighbours, spatial
from graincast.operators.cleaning import parse_rows
from graincast.operators.weekly import aggregate_weekly_means
from graincast.plans.exploration import materialize_proxy_centroids
from graincast.queries.folder import DataFolder
from graincast.session import run_concurrently
from graincast.sources.scratch import materialize


def distance_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise distances between requested counties with proxy data, per territory."""
    data = DataFolder(spark, data_dir)
    proxy_centroids = materialize_proxy_centroids(
        data.centroids, data.proxy, data.counties
    )
    return neighbours.compute_territory_distances(proxy_centroids)


def nearest_counties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three nearest neighbours of each county centroid, with their distances."""
    return neighbours.find_nearest_neighbours(DataFolder(spark, data_dir).centroids)


def neighbour_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill each requested county's weekly proxy gaps from its nearest neighbour with a price."""
    data = DataFolder(spark, data_dir)
    return spatial.fill_from_neighbours(
        *_materialize_prices_and_neighbours(spark, data), data.counties
    )


def neighbour_price_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build features comparing each requested county's weekly proxy price with its neighbours'."""
    data = DataFolder(spark, data_dir)
    return spatial.build_neighbour_features(
        *_materialize_prices_and_neighbours(spark, data), data.counties
    )


def neighbour_fill_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate weekly proxy prices between neighbours until no more gaps can be filled."""
    return spatial.propagate_prices(
        *_materialize_prices_and_neighbours(spark, DataFolder(spark, data_dir))
    )


def _materialize_prices_and_neighbours(
    spark: SparkSession, data: DataFolder
) -> list[DataFrame]:
    """Materialize all counties' weekly proxy prices and nearest neighbours as scratch tables."""
    weekly = aggregate_weekly_means(parse_rows(data.proxy), ["county"])
    centroids = data.centroids
    return run_concurrently(
        spark,
        lambda: materialize(weekly.select("county", "week_start", "price")),
        lambda: materialize(neighbours.find_nearest_neighbours_wide(centroids)),
    )
