"""Week arithmetic. A week runs from Monday to Sunday and is identified by its start date.

All functions operate on dates and day counts, so results are independent of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ID_SEPARATOR = "_Week_"

_WEEK_LABEL = r"\A(?!0000)\d{4}-\d\d\z"


def week_of(day: Column) -> Column:
    """Return the Monday on or before ``day``."""
    return F.trunc(day, "week")


def add_weeks(week: Column | str, n_weeks: Column | int) -> Column:
    """Return the date ``n_weeks`` weeks after ``week``."""
    return F.date_add(week, n_weeks * 7)


def weeks_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of weeks between two Mondays, negative if ``end`` is before ``start``."""
    return (F.datediff(end, start) / 7).cast("int")


def iso_year(week: Column) -> Column:
    """Return the ISO year of a week, which is the calendar year of its Thursday."""
    return F.year(F.date_add(week, 3))


def week_label(week: Column) -> Column:
    """Format a week as a ``yyyy-ww`` label. For example, 2024-12-30 becomes ``2025-01``."""
    return F.format_string("%04d-%02d", iso_year(week), F.weekofyear(week))


def parse_week_label(label: Column) -> Column:
    """Parse a ``yyyy-ww`` label into its Monday, or null if malformed or no such week exists."""
    year = F.substring(label, 1, 4).try_cast("int")
    week_number = F.substring(label, 6, 2).try_cast("int")
    first_week = week_of(F.make_date(year, F.lit(1), F.lit(4)))
    week = add_weeks(first_week, week_number - 1)
    return F.when(label.rlike(_WEEK_LABEL) & (iso_year(week) == year), week)


def forecast_id(
    county: Column | str = "county", week: Column | str = "week_start"
) -> Column:
    """Build the published forecast ID, ``<county>_Week_<ISO week>``, with no padding or year."""
    return F.concat(county, F.lit(ID_SEPARATOR), F.weekofyear(week).cast("string"))
