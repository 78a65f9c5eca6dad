"""Infer date formats from the data, without guessing when they are ambiguous.

A single pass over the date strings detects the layouts in use. Most are unambiguous, but
``03/04/2024`` is not. Its day/month order is inferred from values in the same source that are valid
in only one order, such as ``13/04/2024``. The result does not depend on row order.

Time digits are masked before the shuffle, so a source of any size aggregates to a few rows per
calendar day, and only those are matched against the layouts. Two-digit years and time zones are
never inferred, because the strings alone cannot disambiguate them.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graincast.errors import InputError
from graincast.functions.text import INFER, read_day, read_timestamp
from graincast.sources.scratch import materialize

logger = logging.getLogger(__name__)

DAY_FIRST = "day_first"
MONTH_FIRST = "month_first"
MIXED = "mixed"

# Supported date layouts. The last three also cover their month-first variants.
DAY_LAYOUTS = (
    "yyyy-M-d",
    "yyyy/M/d",
    "yyyy.M.d",
    "yyyyMMdd",
    "d MMM yyyy",
    "d MMMM yyyy",
    "d-MMM-yyyy",
    "MMM d, yyyy",
    "MMMM d, yyyy",
    "d/M/yyyy",
    "d-M-yyyy",
    "d.M.yyyy",
)
# Supported time suffixes, each mapped to a regex that matches it with all digits masked as 0.
TIME_LAYOUTS = {
    "": "",
    " H:mm": " 00?:00",
    " H:mm:ss": " 00?:00:00",
    " H:mm:ss.SSSSSS": r" 00?:00:00\.0{1,6}",
    " h:mm a": " 00?:00 (?i:[ap]m)",
    " h:mm:ss a": " 00?:00:00 (?i:[ap]m)",
    "'T'HH:mm": "T00:00",
    "'T'HH:mm:ss": "T00:00:00",
    "'T'HH:mm:ss.SSSSSS": r"T00:00:00\.0{1,6}",
}
# A day/month order needs more than this many supporting rows per conflicting row (assumed a typo).
MIN_EVIDENCE_RATIO = 20

_TIME_PATTERN = r"(?s)[ T]\d\d?:.*"
_COUNT_COLUMNS = ("n_rows", "n_day_first", "n_month_first", "n_ambiguous")
_SOURCE, _ORDER = "_date_source", "_day_order"


def count_date_layouts(rows: DataFrame, text: Column, source: Column) -> DataFrame:
    """Count non-empty date strings by ``source`` and ``layout`` (null if no layout matches).

    Of a layout's ``n_rows``, ``n_day_first`` and ``n_month_first`` parse in only that order, and
    ``n_ambiguous`` parse to a different date in each. ``example`` is the minimum string with its
    time removed. Times are matched by pattern only and are not validated.
    """
    masked_time = F.translate(
        F.regexp_extract(text, _TIME_PATTERN, 0), "123456789", "0" * 9
    )
    parts = rows.filter(text != "").select(
        source, F.regexp_replace(text, _TIME_PATTERN, ""), masked_time
    )
    day_counts = (
        parts.toDF("source", "day", "time").groupBy("source", "day", "time").count()
    )

    def try_parse_layout(layout: str) -> Column:
        parsed = read_day(F.col("day"), layout)
        swapped = read_day(F.col("day"), month_first(layout))
        date_cols = parsed.alias("written"), swapped.alias("swapped")
        return F.when(
            F.coalesce(parsed, swapped).isNotNull(), F.struct(F.lit(layout), *date_cols)
        )

    time = F.col("time")
    time_matches = (
        F.when(time.rlike(rf"\A{pattern}\z"), name)
        for name, pattern in TIME_LAYOUTS.items()
    )
    first_match = F.inline(F.array(F.coalesce(*map(try_parse_layout, DAY_LAYOUTS))))
    parsed_df = day_counts.select(
        "*", first_match.alias("day_layout", "written", "swapped")
    )
    layout = F.concat("day_layout", F.coalesce(*time_matches))
    conditions = (
        "true",
        "layout IS NOT NULL AND swapped IS NULL",
        "layout IS NOT NULL AND written IS NULL",
        "layout IS NOT NULL AND written != swapped",
    )
    count_exprs = (
        F.expr(f"sum(if({condition}, count, 0)) AS {name}")
        for name, condition in zip(_COUNT_COLUMNS, conditions, strict=True)
    )
    by_layout = parsed_df.withColumn("layout", layout).groupBy("source", "layout")
    return by_layout.agg(*count_exprs, F.min("day").alias("example"))


def month_first(layout: str) -> str:
    """Return the month-first variant of a numeric day-first layout. Other layouts are unchanged."""
    return re.sub(r"^d([/.-])M\1", r"M\1d\1", layout)


class DateFormatProfile:
    """Single-pass profile of the date formats in ``text`` per ``source``, such as a file or feed.

    With ``pooled``, a source with no evidence of its day/month order inherits that of the other
    sources, provided they all agree.
    """

    def __init__(
        self, rows: DataFrame, text: Column, source: Column, pooled: bool = False
    ) -> None:
        self._text = text
        self._source = source
        self._pooled = pooled
        self.layouts = materialize(count_date_layouts(rows, text, source))

    @cached_property
    def orders(self) -> DataFrame:
        """Row counts and inferred ``day_order`` (null without evidence) for each ``source``."""
        ambiguous_layouts = [
            layout for layout in self._found if month_first(layout) != layout
        ]
        by_source = self.layouts.filter(
            F.col("layout").isin(ambiguous_layouts)
        ).groupBy("source")
        n_day_first = F.col("n_day_first")
        n_month_first = F.col("n_month_first")
        inferred_order = (
            F.when(n_day_first > MIN_EVIDENCE_RATIO * n_month_first, DAY_FIRST)
            .when(n_month_first > MIN_EVIDENCE_RATIO * n_day_first, MONTH_FIRST)
            .when(n_day_first + n_month_first > 0, MIXED)
        )
        orders = by_source.agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS))
        orders = materialize(orders.withColumn("day_order", inferred_order))
        distinct_orders = (
            orders.select("day_order").dropna().distinct().collect()
            if self._pooled
            else []
        )
        return (
            orders.fillna({"day_order": distinct_orders[0].day_order})
            if len(distinct_orders) == 1
            else orders
        )

    def require_proof(self, formats: Sequence[str] = (INFER,)) -> None:
        """Raise :class:`InputError` on an ambiguous day/month order if ``INFER`` has no fallback."""
        if formats[-1] != INFER:
            return
        is_unresolved = ~F.coalesce("day_order", F.lit(MIXED)).isin(
            DAY_FIRST, MONTH_FIRST
        )
        is_order_sensitive = "n_day_first + n_month_first + n_ambiguous > 0"
        if (
            row := self.orders.filter(is_unresolved)
            .filter(is_order_sensitive)
            .orderBy("source")
            .first()
        ):
            raise InputError(
                f"The dates of {row.source} do not prove whether the day or the month comes first: "
                f"{row.n_day_first} need the day, {row.n_month_first} the month, and "
                f"{row.n_ambiguous} allow either. State a format after {INFER!r}, such as d/M/yyyy."
            )

    def formats_of(
        self, source: object, formats: Sequence[str] = (INFER,)
    ) -> tuple[str, ...]:
        """Return ``formats`` with ``INFER`` replaced by the formats inferred for ``source``."""
        matches_source = F.col("source").eqNullSafe(source)
        order = self.orders.filter(matches_source).agg(F.max("day_order")).first()[0]
        inferred_formats = [
            month_first(layout) if order == MONTH_FIRST else layout
            for layout in _sort_layouts_by_frequency(
                self.layouts.filter(matches_source)
            )
            if order in (DAY_FIRST, MONTH_FIRST) or month_first(layout) == layout
        ]
        return tuple(
            pattern
            for fmt in formats
            for pattern in (inferred_formats if fmt == INFER else [fmt])
        )

    def read(
        self, rows: DataFrame, output_col: str, formats: Sequence[str] = (INFER,)
    ) -> DataFrame:
        """Add or replace ``output_col`` with the timestamp parsed by the first matching format.

        ``INFER`` matches values that parse in their source's inferred day/month order, or whose
        result does not depend on it. The orders are joined to the rows only if they differ between
        sources, and Spark picks the join strategy from its size estimates.
        """
        if INFER not in formats:
            return rows.withColumn(output_col, read_timestamp(self._text, formats))
        distinct_orders = [
            row.day_order
            for row in self.orders.select("day_order").distinct().collect()
        ]
        order = F.lit(distinct_orders[0] if distinct_orders else None)
        if len(distinct_orders) > 1:
            orders = self.orders.select("source", "day_order").toDF(_SOURCE, _ORDER)
            rows = rows.join(orders, self._source.eqNullSafe(F.col(_SOURCE)), "left")
            order = F.col(_ORDER)

        def parse_with_layout(layout: str) -> Column:
            parsed = read_timestamp(self._text, layout)
            if month_first(layout) == layout:
                return parsed
            swapped = read_timestamp(self._text, month_first(layout))
            resolved = F.when(order == DAY_FIRST, parsed).when(
                order == MONTH_FIRST, swapped
            )
            return resolved.when(parsed == swapped, parsed)

        parse_exprs = []
        for fmt in formats:
            if fmt == INFER:
                parse_exprs += map(parse_with_layout, self._found)
            else:
                parse_exprs.append(read_timestamp(self._text, fmt))
        timestamp = F.coalesce(*parse_exprs, F.lit(None).cast("timestamp_ntz"))
        return rows.withColumn(output_col, timestamp).drop(_SOURCE, _ORDER)

    @cached_property
    def _found(self) -> list[str]:
        return _sort_layouts_by_frequency(self.layouts)


def infer_formats(
    rows: DataFrame, text: Column, source_name: str, formats: Sequence[str] = (INFER,)
) -> tuple[str, ...]:
    """Return ``formats`` with any ``INFER`` replaced by the formats inferred from all rows.

    Raises:
        InputError: See :meth:`DateFormatProfile.require_proof`. The message names ``source_name``.
    """
    if INFER not in formats:
        return tuple(formats)
    profile = DateFormatProfile(rows, text, F.lit(source_name))
    profile.require_proof(formats)
    resolved_formats = profile.formats_of(source_name, formats)
    logger.info(
        "The dates of %s are read as %s.", source_name, list(resolved_formats) or "ISO"
    )
    return resolved_formats


def _sort_layouts_by_frequency(layouts: DataFrame) -> list[str]:
    """Return detected layouts, most frequent first. Collects at most one row per date/time layout."""
    layout_counts = (
        layouts.dropna(subset="layout")
        .groupBy("layout")
        .agg(F.sum("n_rows").alias("n_rows"))
    )
    return [
        row.layout
        for row in sorted(
            layout_counts.collect(), key=lambda row: (-row.n_rows, row.layout)
        )
    ]
