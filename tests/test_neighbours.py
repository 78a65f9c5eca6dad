"""Tests for nearest-neighbour search on skewed data that a fixed grid handles poorly."""

import random

import pytest

from graincast.operators import neighbours, spatial
from graincast.plans.exploration import run_neighbours
from graincast.sources.inputs import read_centroids
from graincast.sources.kenya import COUNTY_CENTROIDS, FORECAST_COUNTIES
from graincast.sources.literals import create_literal_df
from tests.support.brute_force import distance_km, nearest
from tests.support.builders import make_maize_rows, make_raw_feed, week
from tests.support.tables import assert_same_rows


def generate_skewed_points(n_each):
    """Generate duplicate points, a centimetre-scale cluster, a date line cluster and outliers."""
    rng = random.Random(n_each)
    coords = [(12.5, 40.25)] * n_each
    coords += [
        (12.5 + rng.gauss(0, 1e-6), 40.26 + rng.gauss(0, 1e-6)) for _ in range(n_each)
    ]
    coords += [
        (rng.gauss(0, 0.3), rng.gauss(0, 0.3) % 360 - 180) for _ in range(n_each // 2)
    ]
    coords += [
        (rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(n_each // 2)
    ]
    coords += [
        (90.0, 0.0),
        (-90.0, 17.0),
        (89.999, 100.0),
        (0.0, 180.0),
        (-0.0, 0.0),
        (0.0, 0.0),
    ]
    rng.shuffle(coords)
    return [(f"county {index}", *coord) for index, coord in enumerate(coords)]


@pytest.mark.parametrize(("k", "block_size"), [(3, 16), (1, neighbours.BLOCK_SIZE)])
def test_search_matches_brute_force(spark, many_partitions, monkeypatch, k, block_size):
    monkeypatch.setattr(neighbours, "BLOCK_SIZE", block_size)
    points = generate_skewed_points(200)
    expected = [
        (county, rank, name, km)
        for county, county_neighbours in nearest(points, k).items()
        for rank, (km, name) in enumerate(county_neighbours, start=1)
    ]
    assert_same_rows(
        neighbours.find_nearest_neighbours(read_centroids(spark, points), k), expected
    )


def test_search_bounds_candidate_pairs_per_county(spark, monkeypatch):
    original_join = neighbours._join_by_block
    join_row_counts = []

    def counting_join(*args):
        join_row_counts.append(original_join(*args).count())
        return original_join(*args)

    monkeypatch.setattr(neighbours, "_join_by_block", counting_join)
    points = generate_skewed_points(5000)
    neighbours.find_nearest_neighbours(read_centroids(spark, points))
    assert max(join_row_counts) < 50 * len(points)


@pytest.mark.parametrize(
    ("points", "expected"),
    [
        ([], []),
        ([("A", 1, 2)], [("A", None, None, None)]),
        (
            [("A", 0, 0), ("B", 0, 180)],
            [("A", "B", None, None), ("B", "A", None, None)],
        ),
    ],
)
def test_missing_neighbours_are_null_with_too_few_counties(spark, points, expected):
    assert_same_rows(
        neighbours.find_nearest_neighbours_wide(read_centroids(spark, points)), expected
    )


def test_neighbour_job_accepts_literal_centroids(spark):
    quotes = [
        row
        for county in [*FORECAST_COUNTIES, "Nakuru"]
        for row in make_maize_rows(county, ["-"])
    ]
    result = run_neighbours(
        spark,
        centroids=COUNTY_CENTROIDS,
        proxy=make_raw_feed(spark, quotes),
        counties=FORECAST_COUNTIES,
    )
    expected = [
        ("Kiambu", "Nairobi", "Kirinyaga", "Uasin-Gishu"),
        ("Kirinyaga", "Kiambu", "Nairobi", "Uasin-Gishu"),
        ("Mombasa", "Nairobi", "Kiambu", "Kirinyaga"),
        ("Nairobi", "Kiambu", "Kirinyaga", "Uasin-Gishu"),
        ("Uasin-Gishu", "Kiambu", "Kirinyaga", "Nairobi"),
    ]
    assert_same_rows(result, expected)


def test_tiled_territory_distances_include_each_pair_once(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_SIZE", 10)
    centroids = read_centroids(spark, COUNTY_CENTROIDS).selectExpr(
        "*", "'Kenya' AS territory"
    )
    distances = neighbours.compute_territory_distances(centroids)
    pairs = [(a, b) for a in COUNTY_CENTROIDS for b in COUNTY_CENTROIDS]
    assert_same_rows(
        distances, [("Kenya", a[0], b[0], distance_km(a, b)) for a, b in pairs]
    )


def test_price_propagation_respects_edge_direction(spark):
    edges = [tuple("ABE"), tuple("BAC"), tuple("CDB"), tuple("DEF"), ("E", "F", None)]
    propagated_df = spatial.propagate_prices(
        create_literal_df(
            spark, [("D", week(0), 40)], "county string, week_start date, price double"
        ),
        create_literal_df(
            spark, edges, "county string, nearest_1 string, nearest_2 string"
        ),
    )
    assert_same_rows(
        propagated_df,
        [(name, week(0), 40.0, "D", hop) for hop, name in enumerate("DCBA")],
    )


def test_each_hop_writes_only_newly_filled_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(spatial, "scratch_folder", lambda _: str(tmp_path))
    edges = [(f"chain {n}", f"chain {abs(n - 1)}") for n in range(7)]
    edges += [(f"island {n}", f"island {n ^ 1}") for n in range(1000)]
    prices = [("chain 0", week(0), 40)]
    propagated_df = spatial.propagate_prices(
        create_literal_df(
            spark, prices, "county string, week_start date, price double"
        ),
        create_literal_df(spark, edges, "county string, nearest_1 string"),
    )
    assert sorted(row.fill_round for row in propagated_df.collect()) == list(range(7))
    assert spark.read.parquet(str(tmp_path / "hop-*")).count() == 6
