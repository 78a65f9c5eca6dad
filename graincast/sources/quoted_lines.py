"""Reassemble CSV records with line breaks inside quoted fields, across any number of tasks.

Lines are merged only if the opening quote is properly closed. Otherwise the quote is unmatched, and
its line becomes a separate malformed record. Nearly all lines are merged by the task that reads
their split. Only boundary lines, whose parsing depends on earlier or later input, are shuffled.
Each block of those is parsed speculatively for both initial states, outside and inside quotes. One
summary row per block then resolves the actual state and whether the block's last quote is closed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from graincast.functions import csv_text
from graincast.operators.tables import stack
from graincast.sources.scratch import materialize

# A quote still open this far past its split is treated as unmatched: no task could hold the field.
MAX_OPEN_BYTES = 2**27
# Matches a window's in-memory row buffer. Windows over a whole split spill until the heap is full.
BLOCK_LINES = 4096

_BLOCK_KEY = ["file", "split", "block"]
# The two possible quote states at the start of a block.
_OUTSIDE, _INSIDE = 0, 1


def merge_quoted_lines(lines: DataFrame) -> DataFrame:
    """Merge lines (``_metadata``, ``_position``, ``record``) into data records of that schema."""
    records = merge_lines_into_records(lines, csv_text.has_text(F.col("record")))
    records = records.filter("_position != header_at").select(*lines.columns)
    return records.withColumn("record", F.rtrim("record", F.lit("\r")))


def merge_lines_into_records(lines: DataFrame, has_text: Column) -> DataFrame:
    """Merge lines into records, including headers. Outside quotes, ``has_text`` filters lines."""
    line = F.col("record")
    quote_outcome = F.when(~csv_text.stays_in_quote(line), csv_text.closes_quote(line))
    flagged = lines.withColumns(
        {"opens": csv_text.opens_quote(line), "verdict": quote_outcome}
    )
    batch_merged = materialize(
        _merge_lines_within_batches(flagged).withColumn("has_text", has_text)
    )
    splits = materialize(_summarise_splits(batch_merged))
    columns = [*lines.columns, "header_at"]
    fragments = (
        batch_merged.drop("_metadata")
        .join(splits, "split_id")
        .withColumn("_position", _position())
    )
    is_unresolved = F.col("at_edge") & F.col("opens_at_edge")
    records = fragments.filter(~is_unresolved & F.col("has_text")).select(columns)
    if splits.filter("opens_at_edge").isEmpty():
        return records
    return stack(
        records,
        materialize(
            _merge_boundary_lines(fragments.filter(is_unresolved)).select(columns)
        ),
    )


def _merge_lines_within_batches(lines: DataFrame) -> DataFrame:
    """Merge lines within each Arrow batch, flagging those that need more context as ``at_edge``.

    ``verdict`` is a line's effect on an already open quote: true if it closes the quote, false if
    it shows the quote is unmatched, and null otherwise. No quote is open at the start of a file or
    after a line with a non-null ``verdict`` and a false ``opens``, so parsing can resume from there
    without any earlier lines.

    Each row identifies its split by ``split_id``, and only the split's first row has ``_metadata``.
    """

    # Nested so that they are pickled by value and executors do not need this package installed.
    def merge_chunk(
        chunk: pa.RecordBatch, starts_outside: bool
    ) -> tuple[pa.RecordBatch, bool]:
        opens = np.asarray(chunk["opens"])
        outcomes = chunk["verdict"]
        quote_indices = np.flatnonzero(opens | np.asarray(outcomes.is_valid()))
        starts = np.ones(len(chunk), bool)
        at_edge = np.ones(len(chunk), bool)
        resolved_from = 0 if starts_outside else None
        opened_at = None
        for index, outcome in zip(
            quote_indices.tolist(),
            outcomes.take(quote_indices).to_pylist(),
            strict=True,
        ):
            if resolved_from is None:
                resolved_from = None if opens[index] else index + 1
            elif opened_at is not None and outcome:
                starts[opened_at + 1 : index + 1] = False
                opened_at = None
            elif opened_at is None or outcome is False:
                opened_at = index if opens[index] else None
        if resolved_from is not None:
            at_edge[resolved_from:opened_at] = False

        offsets = pa.array(np.append(np.flatnonzero(starts), len(chunk)), pa.int32())
        parts = pa.ListArray.from_arrays(offsets, chunk["record"])
        records = pc.binary_join(parts, pa.scalar(b"\n", chunk["record"].type))
        merged = chunk.append_column("at_edge", pa.array(at_edge)).filter(starts)
        ends_outside = resolved_from is not None and opened_at is None
        return (
            merged.set_column(chunk.schema.names.index("record"), "record", records),
            ends_outside,
        )

    def merge_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_split = None
        split_id = None
        is_outside = False
        for batch in filter(len, batches):
            metadata = batch["_metadata"]
            data = batch.drop_columns("_metadata")
            files, splits = metadata.field("file_path"), metadata.field(
                "file_block_start"
            )
            split_changes = pc.or_(
                *(pc.not_equal(key[1:], key[:-1]) for key in (files, splits))
            )
            for start, end in pairwise(
                [0, *np.flatnonzero(split_changes) + 1, len(batch)]
            ):
                file = files[start].as_py()
                split = splits[start].as_py()
                if (file, split) != current_split:
                    current_split = (file, split)
                    split_id = batch["line"][start]
                    is_outside = split == 0
                merged, is_outside = merge_chunk(data[start:end], is_outside)
                sparse_metadata = metadata.take(
                    pc.if_else(pc.equal(merged["line"], split_id), start, None)
                )
                merged = merged.append_column("_metadata", sparse_metadata)
                yield merged.append_column("split_id", pa.repeat(split_id, len(merged)))

    # Pass lines as binary: they may contain invalid UTF-8, which Arrow strings do not allow.
    input_exprs = ["binary(record) AS record", "_position.line", "opens", "verdict"]
    output_schema = lines.selectExpr(*input_exprs, "true AS at_edge").schema
    output_schema = StructType([*output_schema]).add(
        "_metadata", lines.schema["_metadata"].dataType
    )
    binary_lines = lines.selectExpr(*input_exprs, "_metadata")
    merged = binary_lines.mapInArrow(
        merge_batches, output_schema.add("split_id", "long")
    )
    return merged.withColumn("record", F.col("record").cast("string"))


def _summarise_splits(fragments: DataFrame) -> DataFrame:
    """For each split, find its file's header and whether any quote in the file spans a boundary."""
    split_stats = fragments.groupBy("split_id").agg(
        F.min(F.when(F.col("has_text"), F.col("line"))).alias("line"),
        F.some(F.col("at_edge") & F.col("opens")).alias("opens_at_edge"),
    )
    split_metadata = fragments.filter("line = split_id").selectExpr(
        "split_id",
        "_metadata",
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS split",
    )
    file_window = Window.partitionBy("file")
    return split_metadata.join(split_stats, "split_id").select(
        *split_metadata.columns,
        F.min(F.when(F.isnotnull("line"), _position()))
        .over(file_window)
        .alias("header_at"),
        F.some("opens_at_edge").over(file_window).alias("opens_at_edge"),
    )


def _position() -> Column:
    return F.struct(F.col("split").alias("file_block_start"), "line")


def _merge_boundary_lines(lines: DataFrame) -> DataFrame:
    """Merge boundary lines into records. No quoted field spans the lines omitted between them."""
    traced = materialize(_trace_blocks(lines))
    resolved = traced.join(materialize(_resolve_block_states(traced)), _BLOCK_KEY)
    starts, ends, record_offset = (
        F.col(name)[F.col("reading")] for name in ("starts", "ends", "ended")
    )
    is_standalone = (starts & ends) | record_offset.eqNullSafe(F.col("stray_no"))

    parts = F.sort_array(F.collect_list(F.struct("_position", "record")))
    merged = (
        resolved.filter(~is_standalone)
        .groupBy("file", (F.col("first_no") + record_offset).alias("no"))
        .agg(
            F.first("_metadata").alias("_metadata"),
            F.first("header_at").alias("header_at"),
            F.min("_position").alias("_position"),
            F.array_join(parts["record"], "\n").alias("record"),
        )
    )
    return stack(resolved.filter(is_standalone & F.col("has_text")), merged)


def _trace_blocks(lines: DataFrame) -> DataFrame:
    """Track quote state within each block, and count the records that ``ended`` before each line.

    A quote that is not resolved within its block is assumed to close.
    """
    block_window = Window.partitionBy(*_BLOCK_KEY).orderBy("_position")
    block_lines = lines.withColumn("block", F.expr(f"_position.line DIV {BLOCK_LINES}"))
    will_close = F.coalesce(_next_non_null("verdict", block_window), F.lit(True))
    block_lines = block_lines.withColumns(
        {"opens": F.col("opens") & will_close, "closes": F.expr("verdict IS TRUE")}
    )
    preceding_window = block_window.rowsBetween(Window.unboundedPreceding, -1)
    record_offsets = _per_quote_state(
        lambda state: F.count_if(F.col("ends")[state]).over(preceding_window)
    )
    return _track_quote_state(block_lines, block_window).withColumn(
        "ended", record_offsets
    )


def _resolve_block_states(traced: DataFrame) -> DataFrame:
    """Resolve each block's initial quote state (``reading``) and first record number.

    If the block's last quote is unmatched, ``stray_no`` counts the records that ended before it.
    """
    ends = F.col("ends")
    outcome_with_position = F.when(
        F.isnotnull("verdict"), F.struct("_position", "split", "verdict")
    )
    blocks = traced.groupBy(*_BLOCK_KEY).agg(
        F.max_by(~ends[_OUTSIDE], "_position.line").alias("opens"),
        F.max_by(ends[_INSIDE], "_position.line").alias("closes"),
        _per_quote_state(lambda state: F.count_if(ends[state])).alias("n_records"),
        F.min(outcome_with_position).alias("first_verdict"),
        F.max(F.col("split") + F.col("_metadata.file_block_length")).alias("split_end"),
    )
    file_window = Window.partitionBy("file").orderBy("split", "block")
    will_close = F.expr(
        f"(ahead.verdict AND ahead.split - split_end < {MAX_OPEN_BYTES}) IS TRUE"
    )
    resolved = blocks.withColumn(
        "ahead", _next_non_null("first_verdict", file_window)
    ).withColumns(
        {"opens": F.col("opens") & will_close, "closes": F.col("closes") | ~will_close}
    )
    initial_state = F.when(F.col("starts")[_OUTSIDE], _OUTSIDE).otherwise(_INSIDE)
    n_records = F.col("n_records")[initial_state]
    return _track_quote_state(resolved, file_window).select(
        *_BLOCK_KEY,
        initial_state.alias("reading"),
        (F.sum(n_records).over(file_window) - n_records).alias("first_no"),
        F.when(~will_close, n_records).alias("stray_no"),
    )


def _track_quote_state(df: DataFrame, window: WindowSpec) -> DataFrame:
    """Flag, per initial state, whether each line or block ``starts`` and ``ends`` outside quotes.

    ``opens`` marks a transition from outside quotes to inside, and ``closes`` marks the reverse.
    """
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # A row that can only open or only close sets the state; one that can do both toggles it.
    opens = F.col("opens")
    closes = F.col("closes")
    flips = F.col("flips")
    with_flips = df.withColumn("flips", F.count_if(opens & closes).over(running_window))
    base_state = F.when(opens != closes, opens.cast("int") - flips)
    with_base_state = with_flips.withColumn(
        "settled", F.last(base_state, ignorenulls=True).over(running_window)
    )
    ends = _per_quote_state(
        lambda state: (F.coalesce("settled", F.lit(state)) + flips) % 2 == 0
    )
    initial_starts = _per_quote_state(lambda state: F.lit(state == _OUTSIDE))
    with_ends = with_base_state.withColumn("ends", ends).drop(
        "opens", "closes", "flips", "settled"
    )
    return with_ends.withColumn(
        "starts", F.coalesce(F.lag("ends").over(window), initial_starts)
    )


def _next_non_null(name: str, window: WindowSpec) -> Column:
    return F.expr(f"lead({name}) IGNORE NULLS").over(window)


def _per_quote_state(build_expr: Callable[[int], Column]) -> Column:
    return F.array(build_expr(_OUTSIDE), build_expr(_INSIDE))
