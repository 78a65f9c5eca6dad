"""Floating-point helpers whose results do not depend on summation order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Differences below this are treated as floating-point summation error, not price changes.
TOLERANCE = 1e-9


def is_finite(value: Column) -> Column:
    """Check that ``value`` is not null, NaN or infinite. Spark orders NaN above infinity."""
    return value.isNotNull() & (F.abs(value) < float("inf"))


def differs(old: Column, new: Column) -> Column:
    """Check whether two values differ by more than the tolerance, or exactly one is null."""
    return F.coalesce(F.abs(new - old) > TOLERANCE, old.isNull() != new.isNull())


def round_half_even(value: Column, digits: int = 3) -> Column:
    """Round half to even, treating values within the tolerance of a midpoint as exact ties."""
    factor = 10.0**digits
    scaled = value * factor
    nearest_half = F.rint(scaled * 2) / 2
    is_tie = F.abs(scaled - nearest_half) <= TOLERANCE * factor
    return F.rint(F.when(is_tie, nearest_half).otherwise(scaled)) / factor + 0.0
