"""Calendars, gap filling, smoothing and lags for any number of weekly series.

A series is identified by its key columns and has at most one row per ``week_start``. The calendar
bounds its length, so window partitions stay small regardless of the raw data volume.
All windows here share the same partitioning, so chaining them requires only one shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from graincast.functions.weeks import add_weeks
from graincast.sources.sizing import repartition_by_input_size


class Calendar(NamedTuple):
    """An inclusive range of Mondays from ``first`` to ``last``."""

    first: date
    last: date


def get_calendar(series: DataFrame) -> Calendar | None:
    """Return the calendar spanning all series, or None if there are no rows."""
    first, last = series.agg(F.min("week_start"), F.max("week_start")).first()
    return None if first is None else Calendar(first, last)


def series_window(keys: Sequence[str]) -> WindowSpec:
    """Return a window partitioned by ``keys`` and ordered by ascending week."""
    return Window.partitionBy(*keys).orderBy("week_start")


def full_series_window(keys: Sequence[str]) -> WindowSpec:
    """Return a window with an unbounded frame covering the entire series."""
    return series_window(keys).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )


def forward_fill(value: Column | str, keys: Sequence[str]) -> Column:
    """Fill nulls with the previous non-null value in the series, with no lookback limit."""
    expanding_window = series_window(keys).rowsBetween(Window.unboundedPreceding, 0)
    return F.last(value, ignorenulls=True).over(expanding_window)


def backward_fill(value: Column | str, keys: Sequence[str]) -> Column:
    """Fill nulls with the next non-null value in the series.

    The window is sorted descending because an unbounded following frame takes quadratic time.
    """
    descending_window = Window.partitionBy(*keys).orderBy(F.desc("week_start"))
    expanding_window = descending_window.rowsBetween(Window.unboundedPreceding, 0)
    return F.last(value, ignorenulls=True).over(expanding_window)


def forward_backward_fill(value: Column | str, keys: Sequence[str]) -> Column:
    """Fill nulls like :func:`forward_fill` followed by :func:`backward_fill`, with a single sort.

    A forward fill leaves only leading nulls, which all take the series' first non-null value.
    """
    first_value = F.first(value, ignorenulls=True).over(full_series_window(keys))
    return F.coalesce(forward_fill(value, keys), first_value)


def centred_mean(value: Column | str, keys: Sequence[str], size: int = 3) -> Column:
    """Return the centred mean over ``size`` rows, allowing partial windows. Uses future rows."""
    return F.avg(value).over(
        series_window(keys).rowsBetween(-(size // 2), (size - 1) // 2)
    )


def trailing_mean(value: Column | str, keys: Sequence[str], size: int = 3) -> Column:
    """Return the mean over ``size`` rows ending at the current row, allowing partial windows."""
    return F.avg(value).over(series_window(keys).rowsBetween(1 - size, 0))


def lagged_rolling_mean(value: Column | str, keys: Sequence[str], size: int) -> Column:
    """Return the mean of the preceding ``size`` rows. Requires at least one non-null value."""
    return F.avg(value).over(series_window(keys).rowsBetween(-size, -1))


def lagged_rolling_std(value: Column | str, keys: Sequence[str], size: int) -> Column:
    """Return the sample standard deviation of the preceding ``size`` rows.

    Requires at least two non-null values.
    """
    return F.stddev_samp(value).over(series_window(keys).rowsBetween(-size, -1))


def lag_rows(value: Column | str, keys: Sequence[str], offset: int) -> Column:
    """Return the value ``offset`` rows earlier. With gaps, the lag can exceed ``offset`` weeks."""
    return F.lag(value, offset).over(series_window(keys))


def lead_weeks(value: Column | str, keys: Sequence[str], offset: int) -> Column:
    """Return the value exactly ``offset`` calendar weeks later, or earlier if negative."""
    day_window = Window.partitionBy(*keys).orderBy(F.unix_date("week_start"))
    return F.max(value).over(day_window.rangeBetween(7 * offset, 7 * offset))


def is_last_row(keys: Sequence[str]) -> Column:
    """Return whether the row is the latest in its series."""
    return F.lead("week_start").over(series_window(keys)).isNull()


def reindex_to_shared_calendar(
    series: DataFrame,
    key_table: DataFrame,
    calendar: Calendar,
    fill: Sequence[str] = (),
) -> DataFrame:
    """Reindex every key in ``key_table``, even those without data, to all weeks of ``calendar``.

    ``series`` must contain no other keys. Rows outside the calendar are kept, but no weeks are
    inserted there. The ``fill`` columns are forward- and backward-filled; other value columns are
    null in inserted rows.
    """
    first = F.lit(calendar.first)
    last = F.lit(calendar.last)
    # A sentinel row one week before the calendar lets leading gaps be handled like any other gap.
    sentinels = key_table.withColumns(
        {"week_start": add_weeks(first, -1), "_marker": F.lit(True)}
    )
    padded = series.unionByName(sentinels, allowMissingColumns=True)
    rows = _insert_missing_weeks(
        repartition_by_input_size(padded, key_table.columns),
        key_table.columns,
        fill,
        first,
        last,
    )
    return rows.filter("_marker IS NULL").drop("_marker")


def reindex_to_series_calendar(
    series: DataFrame, keys: Sequence[str], fill: Sequence[str] = ()
) -> DataFrame:
    """Reindex each series to one row per week over its own date range.

    The ``fill`` columns are forward- and backward-filled; other value columns are null in inserted
    rows.
    """
    last = F.max("week_start").over(full_series_window(keys))
    return _insert_missing_weeks(series, keys, fill, F.col("week_start"), last)


def _insert_missing_weeks(
    series: DataFrame,
    keys: Sequence[str],
    fill: Sequence[str],
    first: Column,
    last: Column,
) -> DataFrame:
    """Explode each row into itself and the missing weeks after it, within ``first`` to ``last``.

    Missing weeks are generated after the shuffle, so no calendar table is joined or shuffled.
    """
    day = F.unix_date("week_start")
    next_day = F.unix_date(F.lead("week_start").over(series_window(keys)))
    with_gaps = series.withColumns(
        {
            **{name: forward_backward_fill(name, keys) for name in fill},
            "_from": F.greatest(day + 7, F.unix_date(first)),
            "_to": F.least(next_day - 7, F.unix_date(last)),
        }
    )
    gap = F.expr("IF(_from <= _to, sequence(_from, _to, 7), array())")
    rows = with_gaps.withColumn("_day", F.explode(F.concat(F.array(day), gap)))

    is_original = F.col("_day") == day
    unfilled_cols = set(series.columns) - {*keys, "week_start", *fill}
    masked_cols = {name: F.when(is_original, F.col(name)) for name in unfilled_cols}
    week = F.date_from_unix_date("_day")
    return rows.withColumns({**masked_cols, "week_start": week}).select(*series.columns)
