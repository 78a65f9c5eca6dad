"""Check the neighbour queries against brute-force pairwise distances and graph traversal."""

from functools import cache
from itertools import count

from graincast.queries.statements import statement
from tests.support.brute_force import distance_km, group_rows, nearest
from tests.support.tables import assert_same_rows


@cache
def neighbours(tables):
    ranked = nearest(tables.sql("FROM county_centroids"))
    return {county: [name for _, name in closest] for county, closest in ranked.items()}


@cache
def proxy_prices(tables):
    rows = tables.sql(f"""
        SELECT county, week_start, avg(price) AS price FROM ({statement("parsed_feeds")})
        WHERE feed = 'proxy' AND is_white
            AND county IS NOT NULL AND week_start IS NOT NULL AND price IS NOT NULL
        GROUP BY ALL
    """)
    return {row[:2]: row.price for row in rows}


def quoted_centroids(tables):
    proxy_counties = {
        row.county for row in tables.rows("coverage") if row.feed == "proxy"
    }
    return [
        row
        for row in tables.sql("FROM county_centroids")
        if row.county in proxy_counties
    ]


def test_nearest_counties(query, tables):
    expected = [
        (county, rank, name, km)
        for county, closest in nearest(tables.sql("FROM county_centroids")).items()
        for rank, (km, name) in enumerate(closest, start=1)
    ]
    assert_same_rows(query("nearest_counties"), expected)


def test_neighbour_job(query, tables):
    ranked = nearest(quoted_centroids(tables))
    expected = [
        (county, *(name for _, name in closest)) for county, closest in ranked.items()
    ]
    assert_same_rows(query("neighbour_job"), expected)


def test_distance_matrix(query, tables):
    territories = group_rows(quoted_centroids(tables), lambda row: row.territory)
    expected = [
        (territory, a.county, b.county, distance_km(a, b))
        for territory, centroids in territories.items()
        for a in centroids
        for b in centroids
    ]
    assert_same_rows(query("distance_matrix"), expected)


def test_neighbour_gap_fill(query, tables):
    prices = proxy_prices(tables)
    expected = []
    for county, week, *_ in tables.rows("fill_proxy_gaps"):
        candidates = [county, *neighbours(tables).get(county, [])]
        donor = next((name for name in candidates if (name, week) in prices), None)
        fill_type = {county: "own", None: "none"}.get(donor, "neighbour")
        expected.append((county, week, prices.get((donor, week)), donor, fill_type))
    assert_same_rows(query("neighbour_gap_fill"), expected)


def test_neighbour_price_features(query, tables):
    prices = proxy_prices(tables)
    requested = {row.county for row in tables.sql("FROM requested_counties")}
    expected = []
    for (county, week), price in prices.items():
        if county in requested:
            keys = [(name, week) for name in neighbours(tables).get(county, [])]
            neighbour_prices = [prices[key] for key in keys if key in prices]
            mean = (
                sum(neighbour_prices) / len(neighbour_prices)
                if neighbour_prices
                else None
            )
            ratio = price / mean if mean else None
            expected.append((county, week, price, len(neighbour_prices), mean, ratio))
    assert_same_rows(query("neighbour_price_features"), expected)


def test_neighbour_fill_rounds(query, tables):
    graph = neighbours(tables)
    price_rows = [
        (*key, price) for key, price in proxy_prices(tables).items() if key[0] in graph
    ]
    expected = []
    for week, observed in group_rows(price_rows, lambda row: row[1]).items():
        filled = {county: (price, county, 0) for county, _, price in observed}
        for hop in count(1):
            newly_filled = {
                county: (*filled[name][:2], hop)
                for county in graph.keys() - filled.keys()
                for name in reversed(graph[county])
                if name in filled
            }
            if not newly_filled:
                break
            filled |= newly_filled
        expected += [(county, week, *fill) for county, fill in filled.items()]
    assert_same_rows(query("neighbour_fill_rounds"), expected)
