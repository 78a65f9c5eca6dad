"""Filtering and parsing of raw feed rows, with tracking of rejected rows.

The *target* feed contains the trades whose price is forecast. The *proxy* feed contains open-market
quotes, which have a longer history and are used to predict the target.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graincast.functions.text import (
    contains_pattern,
    read_day,
    parse_number,
    read_timestamp,
    strip,
)
from graincast.functions.weeks import week_of
from graincast.operators.date_formats import infer_formats
from graincast.operators.tables import with_membership_flag, union_with_tag
from graincast.settings import DEFAULT_RULES, FeedRules

PROXY = "proxy"
TARGET = "target"
FEEDS = (PROXY, TARGET)


def union_feeds(**feeds: DataFrame) -> DataFrame:
    """Union the raw feeds passed as ``proxy=`` and ``target=``, tagged with a ``feed`` column."""
    return union_with_tag("feed", feeds)


def resolve_feed_rules(raw_df: DataFrame, rules: FeedRules) -> FeedRules:
    """Return the rules with ``infer`` replaced by the date formats inferred from each feed."""
    if not rules.infers_dates:
        return rules

    def infer_feed_formats(feed: str, formats: tuple[str, ...]) -> tuple[str, ...]:
        feed_df = raw_df.filter(F.col("feed") == feed)
        return infer_formats(feed_df, F.col("price_date"), f"the {feed} feed", formats)

    return replace(
        rules,
        proxy_date_formats=infer_feed_formats(PROXY, rules.proxy_date_formats),
        target_date_formats=infer_feed_formats(TARGET, rules.target_date_formats),
    )


def observed_at(rules: FeedRules = DEFAULT_RULES) -> Column:
    """Parse a raw row's timestamp using its feed's formats, returning null if parsing fails."""
    return _parse_feed_date(read_timestamp, rules).alias("observed_at")


def is_commodity(rules: FeedRules = DEFAULT_RULES) -> Column:
    """Return whether a raw row matches the configured commodity."""
    return contains_pattern(F.col("commodity_classification"), rules.commodity)


def parsed_columns(rules: FeedRules = DEFAULT_RULES) -> dict[str, Column]:
    """Parse ``county``, ``week_start`` and ``price``; the last two are null for invalid input."""
    parsed_date = _parse_feed_date(read_day, rules)
    if rules.plausible_dates:
        parsed_date = F.when(parsed_date.between(*rules.plausible_dates), parsed_date)
    return {
        "county": strip(F.col("county")) if rules.strip_counties else F.col("county"),
        "week_start": week_of(parsed_date),
        "price": parse_number(F.col("wholesale")),
    }


def parse_rows(raw_df: DataFrame, rules: FeedRules = DEFAULT_RULES) -> DataFrame:
    """Filter to the configured commodity and add the :func:`parsed_columns`.

    Rows with an unrequested county or a null week are retained. The weekly aggregations drop them
    later, so each date is parsed only once and a hot county cannot skew the county join.
    """
    return raw_df.filter(is_commodity(rules)).withColumns(parsed_columns(rules))


def parse_market_rows(raw_df: DataFrame, rules: FeedRules = DEFAULT_RULES) -> DataFrame:
    """Apply :func:`parse_rows` and keep only rows with a non-empty county and market."""
    parsed_df = parse_rows(raw_df, rules).withColumn("market", strip(F.col("market")))
    return parsed_df.filter("county != '' AND market != ''")


def filter_requested_counties(df: DataFrame, counties_df: DataFrame) -> DataFrame:
    """Return the rows whose county is in ``counties_df``.

    The county list grows with the data, so there is no broadcast hint. Spark broadcasts it while it
    is under the auto-broadcast threshold. Above that, it shuffles and splits skewed partitions.
    """
    return df.join(counties_df, "county", "left_semi").select(*df.columns)


def parse_with_undated_rows(
    raw_df: DataFrame, rules: FeedRules = DEFAULT_RULES
) -> DataFrame:
    """Add the :func:`parsed_columns` and an ``undated`` struct to all raw rows.

    The struct holds the original row if it matches the configured commodity but has a null week, and
    is null otherwise. Grouping by it preserves these few rows through an aggregation, avoiding a
    second scan.
    """
    parsed_df = raw_df.withColumns({"undated": F.struct("*"), **parsed_columns(rules)})
    is_undated = F.isnull("week_start") & is_commodity(rules)
    return parsed_df.withColumn("undated", F.when(is_undated, F.col("undated")))


def clean_rows(
    raw_df: DataFrame, counties_df: DataFrame, rules: FeedRules = DEFAULT_RULES
) -> DataFrame:
    """Parse rows for the requested commodity and counties, setting ``undated`` for invalid dates."""
    filtered_df = filter_requested_counties(
        parse_with_undated_rows(raw_df, rules).filter(is_commodity(rules)), counties_df
    )
    return filtered_df.select(
        "feed", "county", observed_at(rules), "week_start", "price", "undated"
    )


def extract_undated_rows(counts_df: DataFrame) -> DataFrame:
    """Explode each ``undated`` struct into ``n_rows`` rows, with the reject reason in ``outcome``."""
    repeats = F.explode(F.sequence(F.lit(1), "n_rows"))
    undated_df = (
        counts_df.filter("undated IS NOT NULL")
        .select("undated", repeats)
        .select("undated.*")
    )
    return undated_df.withColumn("outcome", _date_reject_reason())


def count_by_outcome(
    raw_df: DataFrame, counties_df: DataFrame, rules: FeedRules = DEFAULT_RULES
) -> DataFrame:
    """Count each feed's rows by outcome: the first matching reject reason, ``no_price`` or ``ok``.

    Rows rejected only for their date are counted separately, grouped by their ``undated`` struct.
    """
    exclusion_reason = (
        F.when(F.isnull("commodity_classification"), "no_commodity")
        .when(~is_commodity(rules), "other_commodity")
        .when(F.isnull("county"), "no_county")
    )
    parse_outcome = (
        F.when(F.isnull("week_start"), _date_reject_reason())
        .when(F.isnull("price"), "no_price")
        .otherwise("ok")
    )
    reason_cols = (
        exclusion_reason.alias("unselected"),
        parse_outcome.alias("if_requested"),
    )
    by_county = parse_with_undated_rows(raw_df, rules).groupBy(
        "feed", "county", "undated", *reason_cols
    )
    is_requested = F.col("is_requested")
    outcome = F.coalesce(
        "unselected",
        F.when(is_requested, F.col("if_requested")),
        F.lit("unrequested_county"),
    )
    return (
        with_membership_flag(
            by_county.count(), F.col("county"), counties_df, "is_requested"
        )
        .withColumns(
            {"outcome": outcome, "undated": F.when(is_requested, F.col("undated"))}
        )
        .groupBy("feed", "outcome", "undated")
        .agg(F.sum("count").alias("n_rows"))
    )


def summarise_date_parsing(raw_df: DataFrame, rules: FeedRules) -> DataFrame:
    """Return the row count, first matching format and parsed timestamp per feed and date string.

    Null date strings are treated as empty.
    """

    def find_first_matching_format(
        date_str: Column, formats: tuple[str, ...]
    ) -> Column:
        matches = (
            F.when(read_timestamp(date_str, fmt).isNotNull(), fmt) for fmt in formats
        )
        return F.coalesce(*matches, F.lit(None).cast("string"))

    by_date_str = raw_df.groupBy(
        "feed", F.coalesce("price_date", F.lit("")).alias("price_date")
    )
    summary_df = by_date_str.agg(F.count("*").alias("n_rows")).withColumns(
        {
            "date_format": _parse_feed_date(find_first_matching_format, rules),
            "observed_at": _parse_feed_date(read_timestamp, rules),
        }
    )
    return summary_df.withColumn(
        "week_start", week_of(F.col("observed_at").cast("date"))
    )


def _parse_feed_date(
    parser: Callable[[Column, tuple[str, ...]], Column], rules: FeedRules
) -> Column:
    """Apply ``parser`` to a row's date string, using the date formats of its feed."""
    date_str = F.col("price_date")
    proxy_result = parser(date_str, rules.proxy_date_formats)
    if rules.target_date_formats == rules.proxy_date_formats:
        return proxy_result
    return F.when(F.col("feed") == PROXY, proxy_result).otherwise(
        parser(date_str, rules.target_date_formats)
    )


def _date_reject_reason() -> Column:
    return F.when(F.col("price_date") != "", "bad_date").otherwise("no_date")
