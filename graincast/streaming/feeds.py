"""Streaming jobs for the raw price feeds. ``raw`` is a streaming union of the feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graincast.functions.weeks import week_label
from graincast.operators.cleaning import (
    FEEDS,
    PROXY,
    TARGET,
    filter_requested_counties,
    parse_rows,
)
from graincast.operators.features import seed_state
from graincast.operators.panels import COUNTY_KEY, build_starter_panel
from graincast.operators.tables import stack
from graincast.operators.weekly import (
    COUNTY_WEEK_KEY,
    FEED_COUNTY_WEEK_KEY,
    PAIRED_TOTALS_SCHEMA,
    WEEKLY_PRICE_SCHEMA,
    has_rows,
    pivot_feed_totals,
    compute_paired_totals,
    aggregate_weekly_means,
    weekly_prices,
    with_mean_prices,
)
from graincast.settings import DEFAULT_RULES, FeedRules
from graincast.sources.scratch import materialize, scratch_scope
from graincast.sources.stored_tables import COUNTY_PARTITION_EXPR, BatchTable
from graincast.streaming.runner import LiveTable, StreamRun

BAG_SIZE_KG = 90
# A week closes at 00:00 on Tuesday of the following week.
DAYS_UNTIL_CLOSE = 8

_OVERLAP_SCHEMA = (
    "county string, week_start date, target_price double, proxy_price double, "
    "matched_at timestamp_ntz"
)
_SEED_SCHEMA = "county string, last_week date, l1 double, l2 double, l3 double"
_SUBTOTAL_SCHEMA = (
    "county string, week_start date, batch_no int, n_priced bigint, price_sum double"
)
_CLOCK_SCHEMA = "now timestamp_ntz, open_weeks array<date>"
_CLOSED_WEEK_SCHEMA = (
    "week_label string, county string, avg_price_per_bag double, bag_size_kg int, "
    "avg_price_per_kg double, n_trades bigint"
)


def start_weekly_prices(
    raw: DataFrame,
    counties: DataFrame,
    run: StreamRun,
    rules: FeedRules = DEFAULT_RULES,
) -> LiveTable:
    """Upsert weekly prices as rows arrive. With no watermark, any late row updates its week."""
    name = "weekly_prices"
    table = run.table(raw.sparkSession, name, WEEKLY_PRICE_SCHEMA, FEED_COUNTY_WEEK_KEY)
    weekly_df = weekly_prices(raw, counties, rules)
    query = run.for_each_batch(
        name, weekly_df, lambda batch_df, _: table.upsert(batch_df)
    )
    return LiveTable(table.read, (query,))


def start_feed_overlap(
    raw: DataFrame,
    counties: DataFrame,
    run: StreamRun,
    rules: FeedRules = DEFAULT_RULES,
) -> LiveTable:
    """Maintain both prices and the first match time for each county-week present in both feeds.

    Uses a single aggregation over both feeds. A stream-stream join would keep every raw row in
    state and match every trade with every quote from the same week.
    """
    name = "feed_overlap"
    table = run.table(raw.sparkSession, name, _OVERLAP_SCHEMA, COUNTY_WEEK_KEY)
    first_arrivals = (
        F.min(F.when(F.col("feed") == feed, F.col("received_at"))) for feed in FEEDS
    )
    matched_at = F.greatest(*first_arrivals).alias("matched_at")
    totals_df = filter_requested_counties(
        pivot_feed_totals(parse_rows(raw, rules), COUNTY_WEEK_KEY, matched_at), counties
    )
    matched_df = with_mean_prices(totals_df.filter(has_rows(PROXY) & has_rows(TARGET)))
    query = run.for_each_batch(
        name, matched_df, lambda batch_df, _: table.upsert(batch_df)
    )
    return LiveTable(table.read, (query,))


def start_seed_state(
    raw: DataFrame,
    counties: DataFrame,
    run: StreamRun,
    rules: FeedRules = DEFAULT_RULES,
) -> LiveTable:
    """Maintain the seed state for each county's baseline forecast, upserting only changed rows.

    Through gap filling, a late quote for any past week can affect the state, so it is recomputed
    from the stored weekly totals of every county in the micro-batch.
    """
    spark = raw.sparkSession
    totals_table = run.table(
        spark,
        "weekly_totals",
        PAIRED_TOTALS_SCHEMA,
        COUNTY_WEEK_KEY,
        COUNTY_PARTITION_EXPR,
    )
    seed_table = run.table(
        spark, "seed_state", _SEED_SCHEMA, COUNTY_KEY, COUNTY_PARTITION_EXPR
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        affected_counties_df = totals_table.upsert(batch_df).select("county").distinct()
        seed_df = seed_state(
            build_starter_panel(totals_table.read(matching=affected_counties_df))
        )
        seed_table.upsert(
            seed_df.subtract(seed_table.read(matching=affected_counties_df))
        )

    query = run.for_each_batch(
        "seed_state", compute_paired_totals(raw, counties, rules), process_batch
    )
    return LiveTable(seed_table.read, (query,))


def start_weekly_close(
    trades: DataFrame,
    counties: DataFrame,
    run: StreamRun,
    rules: FeedRules = DEFAULT_RULES,
) -> LiveTable:
    """Publish each week's trade aggregates once, when it closes, in the weekly release format.

    The job's clock is the maximum ``received_at`` seen so far. A trade is written to
    ``late_trades`` if it was received after its week closed, or delivered after its week was
    published. A Spark watermark would silently drop the latter, so the job tracks time itself.
    """
    spark = trades.sparkSession
    subtotals_table = run.table(
        spark, "subtotals", _SUBTOTAL_SCHEMA, [*COUNTY_WEEK_KEY, "batch_no"]
    )
    clock_table = BatchTable(spark, run.path("clock"), _CLOCK_SCHEMA)
    late_trades_table = BatchTable(
        spark, run.path("late_trades"), parse_rows(trades, rules).schema
    )
    closed_weeks_table = BatchTable(
        spark, run.path("closed_weeks"), _CLOSED_WEEK_SCHEMA
    )
    closes_at = F.date_add("week_start", DAYS_UNTIL_CLOSE).cast("timestamp_ntz")

    @scratch_scope()
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df)
        previous_clock_df = clock_table.read(batch_id - 1)
        is_late = closes_at <= F.greatest(
            "received_at", previous_clock_df.select("now").scalar()
        )
        parsed_df = parse_rows(batch_df, rules)
        late_trades_table.write(
            filter_requested_counties(parsed_df.filter(is_late), counties), batch_id
        )

        agg_exprs = (
            F.sum("price").alias("price_sum"),
            F.lit(batch_id).alias("batch_no"),
        )
        weekly_df = aggregate_weekly_means(
            parsed_df.filter(~is_late), COUNTY_KEY, *agg_exprs
        ).filter("n_priced > 0")
        upserted_df = subtotals_table.upsert(
            filter_requested_counties(weekly_df, counties)
        )
        unpublished_df = stack(
            upserted_df,
            previous_clock_df.select(F.explode("open_weeks").alias("week_start")),
        )
        combined_df = stack(
            previous_clock_df,
            batch_df.select(F.col("received_at").alias("now")),
            unpublished_df,
        )
        state_df = combined_df.agg(
            F.max("now").alias("now"), F.collect_set("week_start").alias("weeks")
        )
        state_df = materialize(
            state_df.select("now", F.explode_outer("weeks").alias("week_start"))
        )

        closing_weeks_df = state_df.filter(closes_at <= F.col("now")).select(
            "week_start"
        )
        # Broadcast the weeks: the date range bounds their count, and shuffling by week alone would cause skew.
        closed_weeks_table.write(
            _to_weekly_releases(
                subtotals_table.read(matching=F.broadcast(closing_weeks_df))
            ),
            batch_id,
        )
        open_weeks = F.collect_set(
            F.when(closes_at > F.col("now"), F.col("week_start"))
        )
        clock_table.write(
            state_df.agg(F.max("now").alias("now"), open_weeks.alias("open_weeks")),
            batch_id,
        )

    query = run.for_each_batch(
        "closed_weeks", trades, process_batch, output_mode="append"
    )
    return LiveTable(closed_weeks_table.read, (query,))


def _to_weekly_releases(subtotals_df: DataFrame) -> DataFrame:
    mean_price = F.sum("price_sum") / F.sum("n_priced")
    return subtotals_df.groupBy(
        week_label(F.col("week_start")).alias("week_label"), "county"
    ).agg(
        (mean_price * BAG_SIZE_KG).alias("avg_price_per_bag"),
        F.lit(BAG_SIZE_KG).alias("bag_size_kg"),
        mean_price.alias("avg_price_per_kg"),
        F.sum("n_priced").alias("n_trades"),
    )
