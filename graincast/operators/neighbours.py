"""Pairwise distances and k-nearest-neighbour search over county centroids.

The search is exact but avoids comparing all pairs:

1. When counties share a centroid, only the first few by name can be selected as neighbours, and a
   single query covers all of them.
2. Points are sorted along a Z-order curve. The distances from a point to those adjacent to it on
   the curve give an upper bound on its search radius.
3. Each query probes the few grid cells within its radius, on a grid whose cell width is close to
   that radius. Dense areas therefore use fine grids and sparse areas use coarse ones, and the
   number of queries per cell does not grow with the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from graincast.functions.geo import haversine_km, unit_vector
from graincast.operators.ordering import with_global_row_number
from graincast.sources.scratch import materialize

N_NEIGHBOURS = 3

# Maximum number of points per window partition or join key.
BLOCK_SIZE = 1024

_AXES = ("x", "y", "z")
# A Z-order key is two 60-bit words, giving a resolution of hundredths of a millimetre.
_WORD_BITS = 20
_FINEST_LEVEL = 2 * _WORD_BITS
# Added to each search radius on the unit sphere so that rounding error cannot exclude a cell.
_SEARCH_RADIUS_MARGIN = 1e-12


def find_nearest_neighbours(centroids: DataFrame, k: int = N_NEIGHBOURS) -> DataFrame:
    """Return each county's ``k`` nearest neighbours with rank and distance, ties broken by name."""
    ranked = _find_k_nearest(centroids, k).select("county", F.posexplode("nearest"))
    return ranked.selectExpr(
        "county", "pos + 1 AS neighbour_rank", "col.neighbour", "col.km"
    )


def find_nearest_neighbours_wide(
    centroids: DataFrame, k: int = N_NEIGHBOURS
) -> DataFrame:
    """Return one row per county with ``nearest_1`` to ``nearest_k``, padded with nulls."""
    neighbour_cols = (
        F.get("nearest.neighbour", rank).alias(f"nearest_{rank + 1}")
        for rank in range(k)
    )
    return _find_k_nearest(centroids, k).select("county", *neighbour_cols)


def compute_territory_distances(centroids: DataFrame) -> DataFrame:
    """Compute distances for all ordered county pairs within a territory, including self-pairs.

    The output is inherently quadratic in territory size, and no other step depends on it.
    Each distance matrix is split into tiles to distribute a large territory across many tasks.
    """
    tiles_per_side = F.ceil(F.count("*") / BLOCK_SIZE).cast("int").alias("n_tiles")
    tiled = centroids.join(
        centroids.groupBy("territory").agg(tiles_per_side), "territory"
    )
    tile_key = ["territory", "src_tile", "dst_tile"]
    # Fix the partition count so Spark does not coalesce small inputs that produce a large output.
    n_partitions = int(centroids.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def build_join_side(side: str, other: str) -> DataFrame:
        return tiled.select(
            "territory",
            F.col("county").alias(side),
            _point().alias(f"{side}_point"),
            F.pmod(F.hash("county"), "n_tiles").alias(f"{side}_tile"),
            F.explode(F.expr("sequence(0, n_tiles - 1)")).alias(f"{other}_tile"),
        ).repartition(n_partitions, *tile_key)

    pairs = build_join_side("src", "dst").join(
        build_join_side("dst", "src").hint("merge"), tile_key
    )
    km = haversine_km(F.col("src_point"), F.col("dst_point"))
    return pairs.select("territory", "src", "dst", km.alias("km"))


def _find_k_nearest(centroids: DataFrame, k: int) -> DataFrame:
    """Return one row per county with ``nearest``, an array of neighbour distances and names."""
    county_points = centroids.select("county", _point().alias("point"))
    rank_within_point = F.row_number().over(
        Window.partitionBy("point").orderBy("county")
    )
    candidates = (
        county_points.withColumn("place", rank_within_point)
        .filter(F.col("place") <= k + 1)
        .withColumns(dict(zip(_AXES, unit_vector(F.col("point")), strict=True)))
    )
    z_ordered_df = with_global_row_number(candidates, [*_z_order_key(), "county"])
    nearest_by_point = _find_nearest_candidates(
        materialize(_build_search_ranges(z_ordered_df, k + 1)), z_ordered_df, k + 1
    )

    salted = county_points.withColumn(
        "block", F.pmod(F.hash("county"), F.lit(BLOCK_SIZE))
    )
    neighbours = F.filter(
        "closest", lambda candidate: candidate["neighbour"] != F.col("county")
    )
    joined = _join_by_block(nearest_by_point, salted, "point")
    return joined.select("county", F.slice(neighbours, 1, k).alias("nearest"))


def _point() -> Column:
    return F.struct("latitude", "longitude")


def _squared_chord(other: Column) -> Column:
    """Return the squared Euclidean distance from the current row's position to ``other``."""
    return sum((other[axis] - F.col(axis)) ** 2 for axis in _AXES)


def _grid_index(coordinate: Column, level: Column | int) -> Column:
    """Return the coordinate's cell index when [-1, 1] is split into 2^level equal cells."""
    return F.floor((coordinate + 1) * F.pow(2.0, level - 1))


def _z_order_key() -> list[Column]:
    """Build a point's Z-order key by interleaving the bits of its three grid indexes."""
    indexes = [
        F.least(_grid_index(F.col(axis), _FINEST_LEVEL), F.lit(2**_FINEST_LEVEL - 1))
        for axis in _AXES
    ]

    def interleave_bits(shift: int) -> Column:
        axis_bits = (
            F.shiftright(index, shift).bitwiseAND(2**_WORD_BITS - 1)
            for index in indexes
        )
        # Parsing a binary string as octal inserts two zero bits before each original bit.
        x, y, z = (F.conv(F.bin(bits), 8, 10).cast("long") for bits in axis_bits)
        return 4 * x + 2 * y + z

    return [interleave_bits(_WORD_BITS), interleave_bits(0)]


def _build_search_ranges(z_ordered_df: DataFrame, n_nearest: int) -> DataFrame:
    """Build one query per distinct point, with radius ``reach`` covering ``n_nearest`` candidates."""
    half_window = 2 * n_nearest
    # Replicate rows near a block boundary into the adjacent block to complete its window frames.
    blocks_expr = f"sequence((row_no - {half_window}) DIV {BLOCK_SIZE}, (row_no + {half_window}) DIV {BLOCK_SIZE})"
    window = (
        Window.partitionBy("block")
        .orderBy("row_no")
        .rowsBetween(-half_window, half_window)
    )
    squared_distances = F.transform("companions", _squared_chord)
    squared_radius = F.array_max(F.slice(F.sort_array(squared_distances), 1, n_nearest))
    level = F.floor(F.log2(2 / F.col("reach"))).cast("int")
    return (
        z_ordered_df.withColumn("block", F.explode(F.expr(blocks_expr)))
        .withColumn("companions", F.collect_list(F.struct(*_AXES)).over(window))
        .filter(f"place = 1 AND block = row_no DIV {BLOCK_SIZE}")
        .withColumn("reach", F.sqrt(squared_radius) + _SEARCH_RADIUS_MARGIN)
        .select("point", *_AXES, "reach", level.alias("level"))
    )


def _find_nearest_candidates(
    queries: DataFrame, z_ordered_df: DataFrame, n_nearest: int
) -> DataFrame:
    """Return each query point's nearest candidates as the array ``closest``, sorted by distance."""
    level, radius = F.col("level"), F.col("reach")

    probes = queries
    for axis in _AXES:
        cell_bounds = (
            _grid_index(F.col(axis) + sign * radius, level) for sign in (-1, 1)
        )
        probes = probes.withColumn(f"cell_{axis}", F.explode(F.sequence(*cell_bounds)))
    probes = probes.withColumn(
        "cell", F.array(level, *(f"cell_{axis}" for axis in _AXES))
    )

    levels_in_use = [row.level for row in queries.select("level").distinct().collect()]
    levels = F.explode(F.lit(levels_in_use).cast("array<int>"))
    candidates_by_cell = z_ordered_df.withColumn("level", levels).select(
        F.array(level, *(_grid_index(F.col(axis), level) for axis in _AXES)).alias(
            "cell"
        ),
        F.expr(f"row_no DIV {BLOCK_SIZE} AS block"),
        F.struct("county", "point", *_AXES).alias("other"),
    )

    distance_window = Window.partitionBy("point").orderBy("km", "neighbour")
    # Force a sort-merge join: Spark's size estimates ignore exploded rows, so broadcasts are unsafe.
    return (
        _join_by_block(probes, candidates_by_cell.hint("merge"), "cell")
        .filter(_squared_chord(F.col("other")) <= radius**2)
        .select(
            "point",
            haversine_km(F.col("point"), F.col("other.point")).alias("km"),
            F.col("other.county").alias("neighbour"),
        )
        .withColumn("rank", F.row_number().over(distance_window))
        .filter(F.col("rank") <= n_nearest)
        .groupBy("point")
        .agg(F.sort_array(F.collect_list(F.struct("km", "neighbour"))).alias("closest"))
    )


def _join_by_block(few: DataFrame, many: DataFrame, key: str) -> DataFrame:
    """Join on ``key``, using the ``block`` column of ``many`` as a salt to split skewed keys."""
    blocks = many.select(key, "block").distinct()
    return few.join(blocks, key).join(many, [key, "block"])
