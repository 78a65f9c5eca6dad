"""Read CSV files with headers by column name, without silently dropping records.

Spark's CSV reader binds columns by position, truncates extra fields, and can lose the rest of a
file after an unclosed quote or a change of line ending. To avoid this, a profiling pass finds each
file's header and parse errors. Files with one record per line are then read line by line, with
parallelism based on file size. All other files go through :mod:`graincast.sources.quoted_lines`.
"""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from functools import cached_property
from itertools import chain, count

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from graincast.errors import InputError
from graincast.functions import csv_text
from graincast.functions.text import INFER, read_timestamp
from graincast.operators.date_formats import DateFormatProfile
from graincast.operators.tables import stack
from graincast.sources.csv_folders import (
    csv_file_options,
    build_file_inventory,
    reject_unsupported_archives,
)
from graincast.sources.filesystem import PathLike
from graincast.sources.literals import create_literal_df
from graincast.sources.publishing import publish_table
from graincast.sources.quoted_lines import merge_quoted_lines
from graincast.sources.scratch import materialize

logger = logging.getLogger(__name__)

REJECT_SCHEMA = "file string, record_no bigint, reason string, record string"
# Each distinct header adds a separate scan to the query plan.
MAX_HEADERS = 1000

DateColumns = Iterable[str] | Mapping[str, str | Sequence[str]]

_FILE_COLUMN = "_csv_file"
_SENTINEL_CHAR = chr(0xFFFF)
_LAYOUT_COLUMNS = ["header", "spans_lines", "has_faults", "has_bad_bytes"]


def read_csv(
    spark: SparkSession,
    path: PathLike,
    date_columns: DateColumns = (),
    infer_types: bool = False,
    defaults: Mapping[str, Column] | None = None,
    quarantine: PathLike | None = None,
    multi_line: bool = True,
    required: Iterable[str | Sequence[str]] = (),
) -> DataFrame:
    """Read one or more CSV files and union them by column name, ignoring column order and case.

    Args:
        spark: The Spark session.
        path: A file, directory or glob pattern. See :mod:`graincast.sources.csv_folders`.
        date_columns: String columns to parse as timestamps: either names of ISO columns, or a
            mapping of names to formats, which may include ``infer``.
            See :meth:`CsvFiles.dated_rows`.
        infer_types: Whether to infer types for the other columns instead of keeping strings.
        defaults: See :meth:`CsvFiles.rows`.
        quarantine: Output path for :meth:`CsvFiles.rejects`, allowing the valid records to load.
        multi_line: See :class:`CsvFiles`.
        required: See :meth:`CsvFiles.require`.

    Raises:
        InputError: If the header or a date column is missing; if a file is an unsupported archive,
            lacks a required column or has an ambiguous inferred date format; or if a record is
            malformed and ``quarantine`` is not set.
    """
    files = CsvFiles(spark, path, multi_line=multi_line)
    files.require(required)
    if quarantine is not None:
        publish_table(files.rejects(), quarantine)
    elif reject := files.rejects().orderBy("file", "record_no").first():
        raise InputError(
            f"Record {reject.record_no} of {reject.file} has {reject.reason.replace('_', ' ')}: "
            f"{reject.record[:200]!r}. The stack job sets such records aside."
        )
    if file := files.suspect_file():
        logger.warning(
            "%s has records inside a quoted field. Did two stray quotes pair up?", file
        )
    df = files.dated_rows(date_columns, defaults)
    return with_inferred_types(df) if infer_types else df


def with_inferred_types(rows: DataFrame) -> DataFrame:
    """Cast each string column to the narrowest type that fits, with missing values as nulls."""
    string_cols = {
        name: _quoted_column(name) for name, dtype in rows.dtypes if dtype == "string"
    }
    values_df = rows.select(
        F.posexplode(F.array(*string_cols.values()).cast("array<string>"))
    )
    value = F.nullif("col", F.lit(""))
    counts_df = values_df.groupBy("pos").agg(*csv_text.count_values(value, F.lit(True)))
    inferred_types = dict(counts_df.select("pos", csv_text.inferred_type()).collect())
    return rows.withColumns(
        {
            name: F.when(~column.isin("", *csv_text.MISSING_MARKERS), column).cast(
                inferred_types.get(index, "string")
            )
            for index, (name, column) in enumerate(string_cols.items())
        }
    )


def position_in_file() -> Column:
    """Return a sort key for the original row order within a file, regardless of input splits."""
    line_id = F.monotonically_increasing_id().alias("line")
    return F.struct("_metadata.file_block_start", line_id).alias("_position")


class CsvFiles:
    """Reader for the CSV files at a path. Each record is in either :meth:`rows` or :meth:`rejects`.

    Header names are matched case-insensitively. With ``match_case``, names that differ in case are
    separate columns. Spark cannot distinguish them, so later ones get a numeric suffix, as
    duplicate names do.

    If ``multi_line`` is false, fields cannot contain line breaks. This avoids a shuffle and stops
    a pair of stray quotes from merging the records between them into one field.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: PathLike,
        match_case: bool = False,
        multi_line: bool = True,
    ) -> None:
        self._spark = spark
        self._path = path = str(path)
        self._match_case = match_case
        self._multi_line = multi_line
        reject_unsupported_archives(spark, path)
        options = csv_file_options(spark, path)
        # With quoting disabled and a sentinel delimiter, the reader only drops each file's header.
        raw_options = {"quote": "", "sep": _SENTINEL_CHAR, "nullValue": _SENTINEL_CHAR}
        self._data_lines = spark.read.csv(
            path, "value string", header=True, **raw_options, **options
        )
        self._exact_lines = spark.read.text(path, lineSep="\n", **options)
        # List files for the profiling pass last, so a newly arrived file is never read unvalidated.
        self._all_lines = spark.read.text(path, **options)

    def require(self, columns: Iterable[str | Sequence[str]]) -> None:
        """Validate that every file has these columns (names or lists of aliases), ignoring case.

        Raises:
            InputError: If a file lacks a required column, which would otherwise be all null.
        """
        required = [[names] if isinstance(names, str) else names for names in columns]
        for layout in self._layouts:
            found = {name.lower() for name in layout.header}
            if missing := [
                names[0]
                for names in required
                if found.isdisjoint(map(str.lower, names))
            ]:
                raise InputError(
                    f"{layout.first_file} must have the columns {missing}; found {layout.header}."
                )

    def rows(self, defaults: Mapping[str, Column] | None = None) -> DataFrame:
        """Return the valid records as strings, with the union of all files' columns.

        Unquoted empty fields are null and quoted ones are empty strings. Missing trailing fields
        are null. A column missing from a file is also null, unless ``defaults`` derives it from
        the file's ``_metadata`` and the record's :func:`position_in_file`.
        """
        column_map: dict[tuple[str, int], str] = {}
        header_names = {
            name.lower() for layout in self._layouts for name in layout.header
        }
        dfs = []
        for layout, records_df in self._records:
            names = self._name_columns(layout.header, column_map)
            columns = {
                name: csv_text.unquote(F.get("fields", index), keep_quoted_empty=True)
                for index, name in enumerate(names)
            }
            for name, value in (defaults or {}).items():
                default_value = (
                    value.cast("string") if name.lower() in header_names else value
                )
                columns.setdefault(
                    *self._name_columns([name], column_map), default_value
                )
            if _may_have_malformed_records(layout):
                records_df = records_df.filter(_record_reject_reason(layout).isNull())
            dfs.append(
                records_df.select(
                    *(value.alias(name) for name, value in columns.items())
                )
            )
        return stack(*dfs)

    def dated_rows(
        self, date_columns: DateColumns, defaults: Mapping[str, Column] | None = None
    ) -> DataFrame:
        """Return :meth:`rows` with ``date_columns`` (case-insensitive) parsed as timestamps.

        Unparseable values become null. With the ``infer`` format, day-first or month-first order
        is inferred per file. An ambiguous file uses the other files' order if they agree, and
        otherwise the formats listed after ``infer``. See :mod:`graincast.operators.date_formats`.
        """
        formats = _formats_by_column(date_columns)
        source_cols = (
            {_FILE_COLUMN: F.col("_metadata.file_path")}
            if INFER in chain(*formats.values())
            else {}
        )
        df = self.rows({**(defaults or {}), **source_cols})
        column_names = {
            name.lower(): name for name in df.columns if name not in source_cols
        }
        if missing := [name for name in formats if name.lower() not in column_names]:
            raise InputError(
                f"The date columns {missing} are not among {[*column_names.values()]}."
            )
        for name, column_formats in formats.items():
            column = _quoted_column(name)
            resolved_name = column_names[name.lower()]
            if INFER in column_formats:
                profile = DateFormatProfile(
                    df, column, F.col(_FILE_COLUMN), pooled=True
                )
                profile.require_proof(column_formats)
                df = profile.read(df, resolved_name, column_formats)
            else:
                df = df.withColumn(
                    resolved_name, read_timestamp(column, column_formats)
                )
        return df.drop(*source_cols)

    def rejects(self) -> DataFrame:
        """Return records with extra fields, bad quoting or bad UTF-8, numbered from 1 per file."""
        dfs = [create_literal_df(self._spark, [], REJECT_SCHEMA)]
        for layout, records_df in self._records:
            reason = _record_reject_reason(layout)
            if (
                not _may_have_malformed_records(layout)
                or records_df.filter(reason.isNotNull()).isEmpty()
            ):
                continue
            flagged_df = records_df.select(
                F.col("_metadata.file_path").alias("file"),
                F.col("_position.file_block_start").alias("split"),
                "_position.line",
                reason.alias("reason"),
                F.when(reason.isNotNull(), F.col("record")).alias("record"),
            )
            dfs.append(_number_malformed_records(materialize(flagged_df)))
        return stack(*dfs)

    def suspect_file(self) -> str | None:
        """Return the path of any file with a quoted field that seems to hold records, or None."""
        for layout, records_df in self._records:
            is_suspect = csv_text.may_contain_merged_records(
                F.col("record"), F.lit(len(layout.header))
            )
            suspect_df = records_df.filter(is_suspect).select("_metadata.file_path")
            if layout.spans_lines and (row := suspect_df.first()):
                return row.file_path
        return None

    def report(self) -> DataFrame:
        """Return record counts for every ``file`` at the path, even if its ``kind`` is skipped.

        Of a file's ``n_records``, ``n_rejected`` are in :meth:`rejects`. Of the rest, ``n_short``
        are padded with nulls for missing trailing fields, and ``n_suspect`` have a quoted field
        that appears to contain other records.
        """
        count_dfs = []
        for layout, records_df in self._records:
            n_columns = F.lit(len(layout.header))
            is_valid = _record_reject_reason(layout).isNull()
            flags = {
                "n_records": F.lit(True),
                "n_rejected": ~is_valid,
                "n_short": is_valid & (F.size("fields") < n_columns),
                "n_suspect": is_valid
                & csv_text.may_contain_merged_records(F.col("record"), n_columns),
            }
            by_file = records_df.groupBy(F.col("_metadata.file_path").alias("file"))
            count_dfs.append(
                by_file.agg(*(F.count_if(flags[name]).alias(name) for name in flags))
            )
        inventory_df = build_file_inventory(self._spark, self._path)
        return inventory_df.join(stack(*count_dfs), "file", "left").fillna(0)

    @cached_property
    def _files(self) -> DataFrame:
        """The profiling pass: one row per ``file_path`` with its header and parsing flags."""
        line = F.col("value")
        lines_df = self._all_lines.filter(csv_text.has_text(line))
        positioned_df = lines_df.select("_metadata.file_path", position_in_file(), line)
        files_df = positioned_df.groupBy("file_path").agg(
            csv_text.header_names(F.make_valid_utf8(F.min_by(line, "_position"))).alias(
                "header"
            ),
            F.some(csv_text.has_broken_quote(line)).alias("has_loose_quote"),
            F.some(line.contains(_SENTINEL_CHAR)).alias("has_separator"),
            # collect_set makes Spark use hash aggregation instead of sorting all lines.
            F.array_max(F.collect_set(csv_text.count_fields(line))).alias("widest"),
            F.some(~F.is_valid_utf8(line)).alias("has_bad_bytes"),
        )
        spans_lines = (
            f"has_separator OR has_loose_quote AND {self._multi_line} AS spans_lines"
        )
        has_faults = "NOT spans_lines AND (has_loose_quote OR widest > size(header)) AS has_faults"
        flag_exprs = spans_lines, has_faults, "has_bad_bytes"
        return materialize(files_df.selectExpr("file_path", "header", *flag_exprs))

    @cached_property
    def _layouts(self) -> list[Row]:
        """Groups of files with the same ``header`` and parsing flags, ordered by first path."""
        layouts_df = self._files.groupBy(*_LAYOUT_COLUMNS).agg(
            F.min("file_path").alias("first_file"), F.count("*").alias("n_files")
        )
        layouts = layouts_df.orderBy("first_file").limit(MAX_HEADERS + 1).collect()
        if not layouts:
            raise InputError(
                f"There is no CSV header at {self._path}. Are its files named *.csv?"
            )
        if len(layouts) > MAX_HEADERS:
            raise InputError(
                f"The files at {self._path} have over {MAX_HEADERS} headers."
            )
        for layout in layouts:
            header = "".join(layout.header)
            if (
                "\0" in header
                or layout.has_bad_bytes
                and csv_text.REPLACEMENT_CHAR in header
            ):
                raise InputError(
                    f"The header of {layout.first_file} is not UTF-8 text."
                )
        return layouts

    @cached_property
    def _records(self) -> list[tuple[Row, DataFrame]]:
        """Each layout paired with its records.

        The most common layout is selected by exclusion, so its file paths are never collected.
        """
        most_common = max(self._layouts, key=lambda layout: layout.n_files)
        paths_by_layout = {}
        if len(self._layouts) > 1:
            is_most_common = F.struct(*_LAYOUT_COLUMNS) == F.struct(
                *(F.lit(most_common[name]) for name in _LAYOUT_COLUMNS)
            )
            by_layout = self._files.filter(~is_most_common).groupBy(*_LAYOUT_COLUMNS)
            paths_df = by_layout.agg(
                F.min("file_path"), F.collect_list("file_path")
            ).drop(*_LAYOUT_COLUMNS)
            paths_by_layout = dict(paths_df.collect())
        file = F.col("_metadata.file_path")
        filters = {
            first_file: file.isin(paths)
            for first_file, paths in paths_by_layout.items()
        }
        filters[most_common.first_file] = ~file.isin(*chain(*paths_by_layout.values()))
        return [
            (layout, self._read_records(layout, filters[layout.first_file]))
            for layout in self._layouts
        ]

    def _read_records(self, layout: Row, file_filter: Column) -> DataFrame:
        """Read each data ``record`` with its ``fields``, ``_position`` and ``_metadata``."""
        lines_df = (
            self._exact_lines if layout.spans_lines else self._data_lines
        ).filter(file_filter)
        records_df = lines_df.select(
            "_metadata", position_in_file(), F.col("value").alias("record")
        )
        if layout.spans_lines:
            records_df = merge_quoted_lines(records_df)
        return records_df.withColumn("fields", csv_text.split_fields(F.col("record")))

    def _name_columns(
        self, header: list[str], column_map: dict[tuple[str, int], str]
    ) -> list[str]:
        """Resolve header names to unique column names, adding new ones to ``column_map``."""
        names, occurrences = [], Counter()
        for raw_name in header:
            name = raw_name or "unnamed"
            key = name if self._match_case else name.lower()
            occurrences[key] += 1
            used_names = {existing.lower() for existing in column_map.values()}
            candidates = (
                f"{name}_{suffix}" if suffix > 1 else name for suffix in count(1)
            )
            unique_name = next(
                candidate
                for candidate in candidates
                if candidate.lower() not in used_names
            )
            names.append(column_map.setdefault((key, occurrences[key]), unique_name))
        return names


def _formats_by_column(date_columns: DateColumns) -> dict[str, Sequence[str]]:
    formats = (
        date_columns
        if isinstance(date_columns, Mapping)
        else dict.fromkeys(date_columns, ())
    )
    return {
        name: [spec] if isinstance(spec, str) else spec
        for name, spec in formats.items()
    }


def _may_have_malformed_records(layout: Row) -> bool:
    return layout.spans_lines or layout.has_faults or layout.has_bad_bytes


def _record_reject_reason(layout: Row) -> Column:
    record = F.col("record")
    parse_error = csv_text.detect_parse_error(record, F.lit(layout.has_bad_bytes))
    return parse_error.when(
        csv_text.count_fields(record) > len(layout.header), "too_many_fields"
    )


def _number_malformed_records(flagged_df: DataFrame) -> DataFrame:
    """Return the records that have a reject ``reason``, with their record number in the file.

    Valid records are only counted: a bitmask per 64 lines marks which lines start a record.
    """
    lines_df = flagged_df.selectExpr(
        "*", "line DIV 64 AS block", "shiftleft(1L, int(line % 64)) AS bit"
    )
    file_window = Window.partitionBy("file").orderBy("split")
    split_window = Window.partitionBy("file", "split").orderBy("block")
    splits_df = lines_df.groupBy("file", "split").count()
    splits_df = splits_df.withColumn(
        "before_split", F.sum("count").over(file_window) - F.col("count")
    )
    blocks_df = lines_df.groupBy("file", "split", "block").agg(
        F.bit_or("bit").alias("starts")
    )
    blocks_df = blocks_df.withColumn(
        "through_block", F.sum(F.bit_count("starts")).over(split_window)
    )
    malformed_df = lines_df.filter("reason IS NOT NULL").join(
        blocks_df, ["file", "split", "block"]
    )
    remaining_in_block = "bit_count(shiftrightunsigned(starts, int(line % 64)))"
    record_no = f"before_split + through_block - {remaining_in_block} + 1 AS record_no"
    return malformed_df.join(splits_df, ["file", "split"]).selectExpr(
        "file", record_no, "reason", "record"
    )


def _quoted_column(name: str) -> Column:
    return F.col(f"`{name.replace('`', '``')}`")
