"""Impute missing prices and build features from neighbouring counties' same-week prices.

``prices`` holds one ``price`` per ``county`` and ``week_start``. ``nearest`` holds ``county``
followed by one column per neighbour, nearest first. Both are read repeatedly, so they should be
materialized.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from graincast.operators.cleaning import filter_requested_counties
from graincast.operators.series import get_calendar, reindex_to_shared_calendar
from graincast.operators.tables import stack
from graincast.operators.weekly import COUNTY_WEEK_KEY
from graincast.sources.filesystem import join_path
from graincast.sources.scratch import materialize, scratch_folder
from graincast.sources.sizing import repartition_by_input_size

# One week per bit of a bigint bitmask.
_BLOCK_WEEKS = 64
_COUNTY_BLOCK_KEY = ["county", "block"]


def fill_from_neighbours(
    prices: DataFrame, nearest: DataFrame, counties: DataFrame
) -> DataFrame:
    """Impute missing prices from the nearest neighbour that has a price for the same week.

    The result covers every week in the combined date range of ``counties``.
    """
    own_prices = filter_requested_counties(prices, counties)
    imputed = _select_nearest_donor_prices(
        _find_price_gaps(own_prices, counties, nearest), _select_observed_prices(prices)
    )
    donor = F.col("origin_county")
    fill_kind = F.when(donor == F.col("county"), "own").when(
        donor.isNotNull(), "neighbour"
    )
    return stack(_select_observed_prices(own_prices), imputed).select(
        *COUNTY_WEEK_KEY,
        "proxy_price",
        donor.alias("donor"),
        fill_kind.otherwise("none").alias("fill_kind"),
    )


def build_neighbour_features(
    prices: DataFrame, nearest: DataFrame, counties: DataFrame
) -> DataFrame:
    """Compute the mean neighbour price and the ratio to it for each priced week of ``counties``.

    Prices are shuffled as one map per county and calendar month to avoid repeating county names for
    every week. A single join fetches the maps of a county and all its neighbours.
    """
    # Avoid broadcasting either side: Spark underestimates the size of maps and exploded rows.
    price_maps = _group_prices_by_month(_select_observed_prices(prices)).hint("merge")
    months = (
        _join_neighbour_prices(
            _rank_donors_by_month(nearest, counties), ["donor"], price_maps, "month"
        )
        .filter("donor_offer IS NOT NULL")
        .repartition("county")
        .groupBy("county", "entry", "month")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("rank", "donor_offer"))).alias(
                "by_rank"
            )
        )
    )
    own_map, *neighbour_maps = (
        F.col("by_rank")[rank] for rank in range(len(nearest.columns))
    )
    weekly = months.select("*", F.explode(own_map).alias("week_start", "price"))
    neighbour_prices = [price_map[F.col("week_start")] for price_map in neighbour_maps]
    n_priced = sum(price.isNotNull().cast("int") for price in neighbour_prices)
    mean = F.try_divide(sum(map(F.zeroifnull, neighbour_prices)), n_priced)
    return weekly.select(
        *COUNTY_WEEK_KEY,
        F.col("price").alias("proxy_price"),
        n_priced.alias("n_neighbours"),
        mean.alias("neighbour_mean"),
        F.try_divide("price", mean).alias("price_ratio"),
    )


def propagate_prices(prices: DataFrame, nearest: DataFrame) -> DataFrame:
    """Propagate each week's prices through the neighbour graph until no more gaps can be filled.

    ``fill_round`` is the number of hops from a price's ``origin_county``. The iterations only
    resolve each gap's origin county, in blocks of weeks; prices are joined once at the end. Each
    iteration joins only the frontier (the weeks filled by the previous hop) to the blocks that
    still have gaps. The query plan size is independent of the number of hops.
    """
    spark = prices.sparkSession
    observed = _select_observed_prices(filter_requested_counties(prices, nearest))
    blocks = materialize(_group_prices_by_block(observed))
    frontier = blocks.selectExpr(*_COUNTY_BLOCK_KEY, "county AS origin_county", "weeks")
    pending = gaps = materialize(
        _find_missing_weeks(blocks, nearest).filter("missing != 0")
    )
    scratch_dir = scratch_folder(spark)
    still_missing = F.expr("missing & ~coalesce(closed, 0L)")
    for hop in count(1):
        new_fills = _select_donor_weeks(pending, frontier).withColumn(
            "fill_round", F.lit(hop)
        )
        path = join_path(scratch_dir, f"hop-{hop}")
        reader = spark.read.schema(new_fills.schema)
        new_fills.write.parquet(path)
        frontier = reader.parquet(path)
        fills = reader.parquet(join_path(scratch_dir, "hop-*"))
        if frontier.isEmpty():
            break
        closed = fills.groupBy(*_COUNTY_BLOCK_KEY).agg(
            F.bit_or("weeks").alias("closed")
        )
        pending = gaps.join(closed, _COUNTY_BLOCK_KEY, "left").withColumn(
            "missing", still_missing
        )

    origin_prices = blocks.selectExpr("county AS origin_county", "block", "prices")
    selected_prices = F.expr("filter(prices, price -> (price.bit & weeks) != 0)")
    # Avoid broadcasting either side: Spark underestimates the size of arrays.
    filled = fills.join(origin_prices.hint("merge"), ["origin_county", "block"])
    return stack(
        observed, filled.select("*", F.inline(selected_prices)).select(observed.columns)
    )


def _group_prices_by_month(observed: DataFrame) -> DataFrame:
    """Collect a week-to-price map, ``offer``, per county and calendar ``month``."""
    price_map = F.map_from_entries(
        F.collect_list(F.struct("week_start", "proxy_price"))
    )
    # Repartition first: partially aggregated lists take more shuffle space than their input rows.
    partitioned = observed.withColumn("month", F.month("week_start")).repartition(
        "county", "month"
    )
    return partitioned.groupBy("county", "month").agg(price_map.alias("offer"))


def _rank_donors_by_month(nearest: DataFrame, counties: DataFrame) -> DataFrame:
    """List each ``donor`` and its ``rank`` per requested county and ``month``.

    Rank 0 is the county itself. ``entry`` distinguishes multiple ``nearest`` rows for one county.
    """
    neighbour_cols = nearest.drop("county").columns
    entry = F.row_number().over(Window.partitionBy("county").orderBy(*neighbour_cols))
    with_neighbours = filter_requested_counties(nearest, counties).withColumn(
        "entry", entry
    )
    donors = F.posexplode(F.array("county", *neighbour_cols))
    return (
        stack(
            with_neighbours,
            counties.select("county").subtract(nearest.select("county")),
        )
        .select("county", "entry", donors.alias("rank", "donor"))
        .withColumn("month", F.explode(F.sequence(F.lit(1), F.lit(12))))
    )


def _group_prices_by_block(observed: DataFrame) -> DataFrame:
    """Collect ``prices`` and a bitmask of their ``weeks`` per county and block of weeks."""
    bucketed = observed.withColumn(
        "week_no", F.floor(F.unix_date("week_start") / 7)
    ).selectExpr(
        "*",
        f"floor(week_no / {_BLOCK_WEEKS}) AS block",
        f"shiftleft(1L, int(pmod(week_no, {_BLOCK_WEEKS}))) AS bit",
    )
    return (
        repartition_by_input_size(bucketed, _COUNTY_BLOCK_KEY)
        .groupBy(*_COUNTY_BLOCK_KEY)
        .agg(
            F.bit_or("bit").alias("weeks"),
            F.collect_list(F.struct("bit", "week_start", "proxy_price")).alias(
                "prices"
            ),
        )
    )


def _find_missing_weeks(blocks: DataFrame, nearest: DataFrame) -> DataFrame:
    """Return ``donors`` and a bitmask of ``missing`` weeks per county and block.

    A week only counts as missing if another county has a price for it.
    """
    # The calendar bounds the number of blocks, so this is safe to broadcast.
    known_weeks = F.broadcast(
        blocks.groupBy("block").agg(F.bit_or("weeks").alias("known"))
    )
    donors = nearest.select(
        "county", F.array(*nearest.drop("county").columns).alias("donors")
    )
    grid = donors.crossJoin(known_weeks).join(
        blocks.drop("prices"), _COUNTY_BLOCK_KEY, "left"
    )
    return grid.selectExpr(
        *_COUNTY_BLOCK_KEY, "donors", "known & ~coalesce(weeks, 0L) AS missing"
    )


def _select_donor_weeks(pending: DataFrame, frontier: DataFrame) -> DataFrame:
    """Select the ``weeks`` to fill per block and origin county, preferring the nearest donor."""
    recipients = pending.filter("missing != 0").select(
        *_COUNTY_BLOCK_KEY, "missing", F.posexplode("donors").alias("rank", "donor")
    )
    donors = frontier.withColumnRenamed("county", "donor").hint("merge")
    fill_mask = F.expr("weeks & missing")
    candidate = F.when(
        fill_mask != 0, F.struct("rank", "origin_county", fill_mask.alias("weeks"))
    )
    candidates = (
        recipients.join(donors, ["donor", "block"], "left")
        .groupBy(*_COUNTY_BLOCK_KEY)
        .agg(F.collect_set(candidate).alias("offers"))
    )
    closer_mask = (
        "aggregate(offers, 0L, (mask, p) -> mask | IF(p.rank < o.rank, p.weeks, 0))"
    )
    selected = f"transform(offers, o -> struct(o.origin_county, o.weeks & ~{closer_mask} AS weeks))"
    return candidates.selectExpr(*_COUNTY_BLOCK_KEY, f"inline({selected})").filter(
        "weeks != 0"
    )


def _select_observed_prices(prices: DataFrame) -> DataFrame:
    return prices.filter("price IS NOT NULL").selectExpr(
        *COUNTY_WEEK_KEY,
        "price AS proxy_price",
        "county AS origin_county",
        "0 AS fill_round",
    )


def _find_price_gaps(
    prices: DataFrame, counties: DataFrame, nearest: DataFrame
) -> DataFrame:
    """Return each county's unpriced weeks in the date range of ``prices``, with its neighbours."""
    calendar = get_calendar(prices)
    weeks = (
        reindex_to_shared_calendar(prices, counties, calendar) if calendar else prices
    )
    return (
        weeks.filter("price IS NULL")
        .select(*COUNTY_WEEK_KEY)
        .join(nearest, "county", "left")
    )


def _join_neighbour_prices(
    rows: DataFrame, neighbour_cols: list[str], donor_prices: DataFrame, period_col: str
) -> DataFrame:
    """For each column in ``neighbour_cols``, join that neighbour's ``offer`` as ``<column>_offer``.

    Including ``period_col`` in the join key reduces skew when many counties share a neighbour. A
    county with a null neighbour uses its own name as the key, to avoid skew from null keys.
    """
    donor_prices = donor_prices.select("county", period_col, "offer")
    for neighbour_col in neighbour_cols:
        lookup = donor_prices.toDF(
            "offered_by", "offered_for", f"{neighbour_col}_offer"
        )
        join_condition = F.expr(
            f"{neighbour_col} IS NOT NULL AND coalesce({neighbour_col}, county) = offered_by "
            f"AND {period_col} = offered_for"
        )
        rows = rows.join(lookup, join_condition, "left").drop(
            "offered_by", "offered_for"
        )
    return rows


def _select_nearest_donor_prices(gaps: DataFrame, observed: DataFrame) -> DataFrame:
    """Fill each gap from the nearest neighbour with a price, leaving nulls if there is none."""
    neighbour_cols = gaps.drop(*COUNTY_WEEK_KEY).columns
    price_struct = F.struct(
        "proxy_price", "origin_county", F.expr("fill_round + 1 AS fill_round")
    )
    donors = observed.withColumn("offer", price_struct)
    best = F.coalesce(*(f"{neighbour_col}_offer" for neighbour_col in neighbour_cols))
    joined = _join_neighbour_prices(
        gaps, neighbour_cols, donors, "week_start"
    ).withColumn("best", best)
    return joined.select(*gaps.columns, "best.*")
