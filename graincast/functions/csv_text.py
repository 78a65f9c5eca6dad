"""Parse CSV text into records and fields, and infer column types.

Fields are delimited by commas, and records by LF or CRLF. A double-quoted field may contain either
delimiter and escaped (doubled) quotes. A record spans multiple lines only if all its quotes are
properly closed, so an unmatched quote corrupts only one line. The regexes use possessive
quantifiers, so matching needs no backtracking stack.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from graincast.functions.text import parse_number

# Strings treated as missing values during type inference.
MISSING_MARKERS = ("NA", "N/A", "n/a", "NaN", "nan", "NULL", "null", "None")
VALUE_COUNTS = ("n_values", "n_missing", "n_numeric", "n_whole", "n_boolean")
# Invalid UTF-8 bytes are decoded to this character on read.
REPLACEMENT_CHAR = "\N{REPLACEMENT CHARACTER}"

_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
_MAX_SLICE_LENGTH = 2**31 - 2
_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_QUOTED = f'"{_QUOTED_CONTENT}"'
_FIELD_AND_COMMA = rf"((?:{_QUOTED})?+[^,]*+),"
_VALID_FIELD = rf'(?:{_QUOTED}|(?!")(?:[^,\r\n]++|\r(?!\n))*+)'
_VALID_RECORD = rf"{_VALID_FIELD}(?:,{_VALID_FIELD})*+"
_OPEN_QUOTE_PREFIX = rf'(?:{_VALID_FIELD},)*+"{_QUOTED_CONTENT}'
_LINE_END = r"\r?\n|\z"
_LINE = r"(?:[^\r\n]++|\r(?!\n))++"
_RECORD = rf'(?!{_LINE_END})(?:(?:[^"\r\n]++|{_VALID_RECORD})(?={_LINE_END})|{_LINE})'


def header_record(text: Column) -> Column:
    """Return the first record of a file's text, or an empty string if there is none."""
    return F.regexp_extract(_strip_bom(text), _RECORD, 0)


def data_records(text: Column) -> Column:
    """Return an array of all records after the header, skipping empty lines."""
    return F.slice(
        F.regexp_extract_all(_strip_bom(text), F.lit(_RECORD), 0), 2, _MAX_SLICE_LENGTH
    )


def split_fields(record: Column) -> Column:
    """Split a record into an array of fields, preserving their quotes."""
    quote_aware_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(_FIELD_AND_COMMA), 1
    )
    return F.when(record.contains('"'), quote_aware_fields).otherwise(
        F.split(record, ",")
    )


def count_fields(record: Column) -> Column:
    """Count the fields :func:`split_fields` returns, skipping the split for unquoted records."""
    n_commas = F.octet_length(record) - F.octet_length(F.replace(record, F.lit(",")))
    is_unquoted_utf8 = ~record.contains('"') & F.is_valid_utf8(record)
    return F.when(is_unquoted_utf8, n_commas + 1).otherwise(
        F.size(split_fields(record))
    )


def has_broken_quote(record: Column) -> Column:
    """Check whether any field starts with a quote but does not end with its closing quote."""
    return record.contains('"') & ~record.rlike(rf"\A{_VALID_RECORD}\z")


def detect_parse_error(record: Column, file_has_invalid_utf8: Column) -> Column:
    """Return a chainable ``when`` expression that yields ``bad_encoding`` or ``broken_quoting``."""
    has_encoding_error = file_has_invalid_utf8 & F.make_valid_utf8(record).contains(
        REPLACEMENT_CHAR
    )
    return F.when(has_encoding_error, "bad_encoding").when(
        has_broken_quote(record), "broken_quoting"
    )


def may_contain_merged_records(record: Column, n_fields: Column) -> Column:
    """Check whether a record spans multiple lines that each have enough commas for a full record.

    This is valid CSV, but it can also result from two stray quotes pairing up across records.
    """
    lines = F.split(record, r"(?:\r?\n)++")
    all_lines_complete = F.forall(
        lines, lambda line: F.size(F.split(line, ",")) >= n_fields
    )
    return record.contains("\n") & (n_fields > 1) & all_lines_complete


def has_text(line: Column) -> Column:
    """Check whether a line is non-blank. The first-byte comparison usually avoids the regex."""
    return (line >= "!") | line.rlike(r"[^\x00-\x20]")


def opens_quote(line: Column) -> Column:
    """Whether a line, if it starts a record, ends inside a quoted field."""
    return line.contains('"') & line.rlike(rf"\A{_OPEN_QUOTE_PREFIX}\z")


def stays_in_quote(line: Column) -> Column:
    """Whether a line, if it starts inside a quoted field, ends inside that or a later one."""
    return ~line.contains('"') | line.rlike(
        rf'\A{_QUOTED_CONTENT}(?:",{_OPEN_QUOTE_PREFIX})?\z'
    )


def closes_quote(line: Column) -> Column:
    """Whether a line, if it starts inside a quoted field, ends its record."""
    return line.contains('"') & line.rlike(
        rf'\A{_QUOTED_CONTENT}"(?:,{_VALID_FIELD})*+\r?\z'
    )


def unquote(field: Column, keep_quoted_empty: bool = False) -> Column:
    """Remove a field's enclosing quotes and unescape doubled quotes.

    An empty field becomes null, unless it is quoted and ``keep_quoted_empty`` is set.
    """
    inner = F.substring(field, 2, F.length(field) - 2)
    is_quoted = field.startswith('"') & field.endswith('"')
    value = F.when(is_quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(
        field
    )
    return F.when(field != "" if keep_quoted_empty else ~field.isin("", '""'), value)


def header_names(record: Column) -> Column:
    """Parse a header record into an array of column names."""
    return F.transform(
        split_fields(record), lambda field: F.coalesce(unquote(field), F.lit(""))
    )


def count_values(value: Column, is_value: Column) -> list[Column]:
    """Build the ``VALUE_COUNTS`` aggregates used for type inference.

    ``is_value`` marks the rows that represent a field value, including null values.
    """
    is_integer = (
        value.rlike(r"\A *+[+-]?+\d++ *+\z") & value.try_cast("bigint").isNotNull()
    )
    conditions = (
        is_value,
        is_value & (value.isNull() | value.isin(*MISSING_MARKERS)),
        parse_number(value).isNotNull(),
        is_integer,
        value.rlike(r"\A(?i:true|false)\z"),
    )
    return [
        F.count_if(condition).alias(name)
        for condition, name in zip(conditions, VALUE_COUNTS, strict=True)
    ]


def inferred_type() -> Column:
    """Infer the narrowest type from a row of ``VALUE_COUNTS``. Missing values rule out bigint."""
    n_values = F.col("n_values")
    return (
        F.when(n_values == 0, "string")
        .when(F.col("n_whole") == n_values, "bigint")
        .when(F.col("n_boolean") == n_values, "boolean")
        .when(F.col("n_numeric") + F.col("n_missing") == n_values, "double")
        .otherwise("string")
    )


def _strip_bom(text: Column) -> Column:
    return F.when(
        text.startswith(_BYTE_ORDER_MARK), F.substr(text, F.lit(2))
    ).otherwise(text)
