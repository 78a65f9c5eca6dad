"""Parse the feeds' string columns. Malformed values become null instead of raising errors."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008"
    "\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)

# Sentinel in a list of date formats that stands for the formats inferred from the data.
INFER = "infer"

# Spark's casts are too lenient ("45216" as a year, "40d" as a number), so check the format first.
_ISO_DATE = r"\A(?!0000)\d{4}-\d\d-\d\d(?: (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)?\z"
_DECIMAL = r"\A *+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+ *+\z"


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace, including tabs and non-breaking spaces.

    Nearly all names start and end with a visible ASCII character. Checking those two bytes is
    much cheaper than a full trim.
    """
    last_byte = F.substring(text.cast("binary"), -1, 1)
    is_trimmed = (
        (text >= "!") & (text < "\x7f") & last_byte.between(F.lit(b"!"), F.lit(b"~"))
    )
    return F.when(is_trimmed, text).otherwise(F.btrim(text, F.lit(WHITE_SPACE)))


def contains_pattern(text: Column, pattern: str) -> Column:
    """Check whether ``text`` contains a match for the regex. Null input returns null.

    Literal patterns use a substring predicate, which can be pushed down to the file scan.
    """
    return (
        text.contains(pattern) if re.escape(pattern) == pattern else text.rlike(pattern)
    )


def read_timestamp(text: Column, formats: str | Sequence[str] = ()) -> Column:
    """Parse a ``timestamp_ntz`` using the first Spark datetime pattern that fully matches.

    If no formats are given, the text must be ``yyyy-MM-dd`` or ``yyyy-MM-dd HH:mm:ss``.
    """
    if not formats:
        return F.when(text.rlike(_ISO_DATE), text.try_cast("timestamp_ntz"))
    if not isinstance(formats, str):
        return F.coalesce(*(read_timestamp(text, pattern) for pattern in formats))
    if formats == INFER:
        raise ValueError(
            "This step cannot look at all its dates first, so state their formats."
        )
    pattern = F.lit(formats)
    matches_format = (
        text.rlike(_datetime_pattern_to_regex(formats))
        & F.try_to_timestamp(text, pattern).isNotNull()
    )
    return F.when(matches_format, F.to_timestamp_ntz(text, pattern))


def read_day(text: Column, formats: str | Sequence[str] = ()) -> Column:
    """Parse a date like :func:`read_timestamp`, using a cheaper direct cast for the ISO default."""
    if not formats:
        return F.when(text.rlike(_ISO_DATE), text.try_cast("date"))
    return read_timestamp(text, formats).cast("date")


def parse_number(text: Column) -> Column:
    """Parse a finite number with optional sign, decimal point, exponent and surrounding spaces."""
    number = F.when(text.rlike(_DECIMAL), text.try_cast("double"))
    # Modulo infinity preserves finite values and turns overflow into NaN, without parsing twice.
    return F.nanvl(number % float("inf"), F.lit(None))


def _datetime_pattern_to_regex(pattern: str) -> str:
    """Convert a datetime pattern to a regex that enforces the width of each numeric field."""

    def token_to_regex(token: re.Match) -> str:
        if token[0] == "yyyy":
            return r"(?!0000)\d{4}"
        if token[0] in ("yy", "MM", "dd", "HH", "mm", "ss"):
            return r"\d\d"
        if token[0] in ("M", "d", "H", "h"):
            return r"\d\d?"
        if token[1]:
            return ".+"
        return {"[": "(?:", "]": ")?"}.get(token[0]) or re.escape(
            token[0].strip("'") or "'"
        )

    return r"\A" + re.sub(r"([A-Za-z])\1*|'[^']*'|.", token_to_regex, pattern) + r"\z"
