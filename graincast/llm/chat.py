"""Format conversations as training text with a loss mask, using only native Spark expressions.

The turns of a conversation are collected and sorted, consecutive turns with the same role are
merged into one block, and the blocks are concatenated::

    <s>[SYS]Be brief.[/SYS][INST]Hi[NEXT]Anyone there?[/INST][ASST]Yes.</s>

Any other role is rendered as ``[ROLE]name[TEXT]...[/ROLE]``. Control strings inside a text are
escaped by adding a backslash after their first character, even if backslashes are already there.
Nothing else changes, no text can inject a turn, and :func:`parse_turns` restores each turn exactly.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from graincast.llm.frames import broadcast_if_small, join_on_key
from graincast.operators.ordering import with_global_row_number
from graincast.sources.scratch import materialize

# Chat template. Every control string starts with a bracket that occurs nowhere else in any of them.
BEGIN, NEXT = "<s>", "[NEXT]"
ROLE_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[ASST]", "</s>"),
}
OTHER_ROLE = "[ROLE]"
OTHER_TEXT = "[TEXT]"
OTHER_END = "[/ROLE]"
TRAINED_ROLE = "assistant"

_OPENERS = [*(opener for opener, _ in ROLE_MARKERS.values()), OTHER_TEXT]
_CLOSERS = [*(closer for _, closer in ROLE_MARKERS.values()), OTHER_END]
CONTROL_STRINGS = (BEGIN, NEXT, OTHER_ROLE, *_OPENERS, *_CLOSERS)

# Roles of the turns immediately before and after a segment; null at conversation boundaries.
_ADJACENT_ROLE_COLUMNS = ("role_before", "role_after")


def format_conversations(turns: DataFrame, segment_size: int = 512) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text``. Other columns are ignored.

    Returns conv_id, segment, n_segments, n_blocks, ``formatted`` and ``loss_spans``: the zero-based
    ``start`` and the ``length``, in code points, of each assistant text in ``formatted``.

    Each conversation produces one row, unless it has more than ``segment_size`` turns. It is then
    split into consecutive segments, numbered from 0, so that no task has to hold all of it. The
    segments form one training text: :func:`join_segments` output is independent of ``segment_size``.

    Turns are ordered by ``turn``, nulls last, with ties broken by role and text. Duplicate rows are
    kept as separate turns. A null text or role is treated as empty, texts are never truncated, and
    rows with a null ``conv_id`` form one conversation. Empty input returns no rows.
    """
    if segment_size < 1:
        raise ValueError("A segment must hold at least one turn.")
    entry = F.struct(
        F.isnull("turn").alias("unnumbered"),
        F.col("turn").alias("turn"),
        F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    )
    entries = turns.select(F.col("conv_id").alias("conv_id"), entry.alias("entry"))
    turn_counts = entries.groupBy("conv_id").count()
    long_conv_ids = materialize(
        turn_counts.filter(F.col("count") > segment_size).select("conv_id")
    )

    def render_single_segment(df: DataFrame) -> DataFrame:
        cols = (
            F.lit(0).cast("long").alias("segment"),
            F.lit(1).cast("long").alias("n_segments"),
        )
        padded = df.withColumns(
            dict.fromkeys(_ADJACENT_ROLE_COLUMNS, F.lit(None).cast("string"))
        )
        return _render(padded, "conv_id").select("conv_id", *cols, "rendered.*")

    if long_conv_ids.isEmpty():
        return render_single_segment(entries)
    long_conv_ids = broadcast_if_small(long_conv_ids)
    short_convs = join_on_key(entries, F.col("conv_id"), long_conv_ids, "left_anti")
    long_convs = join_on_key(entries, F.col("conv_id"), long_conv_ids, "left_semi")
    keys = ("conv_id", "segment", "n_segments")
    segments = _render(_split_into_segments(long_convs, segment_size), *keys)
    return render_single_segment(short_convs).union(
        segments.select(*keys, "rendered.*")
    )


def join_segments(formatted: DataFrame) -> DataFrame:
    """Concatenate segments into one row per conv_id: n_blocks, ``formatted`` and ``loss_spans``."""
    length = F.length("formatted")
    offset = (
        F.sum(length).over(Window.partitionBy("conv_id").orderBy("segment")) - length
    )
    segments = formatted.filter("n_segments > 1").withColumn(
        "offset", offset.cast("int")
    )
    shift_expr = "transform(loss_spans, span -> struct(span.start + offset AS start, span.length))"
    merged = segments.groupBy("conv_id").agg(
        F.sum("n_blocks").cast("int"),
        F.array_join(_collect_in_segment_order(F.col("formatted")), ""),
        F.flatten(_collect_in_segment_order(F.expr(shift_expr))),
    )
    return (
        formatted.filter("n_segments = 1").drop("segment", "n_segments").union(merged)
    )


def escape(text: Column) -> Column:
    """Escape control strings by inserting a backslash after their first character."""
    return F.regexp_replace(
        text, rf"([<\[])(?=\\*+{_control_suffix_pattern()})", r"$1\\"
    )


def unescape(text: Column) -> Column:
    """Restore escaped control strings. Inverse of :func:`escape`."""
    return F.regexp_replace(
        text, rf"([<\[])\\(?=\\*+{_control_suffix_pattern()})", "$1"
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a complete conversation into an array of (role, text), splitting merged turns."""

    def parse_block(block: Column) -> Column:
        header = F.substring_index(block, OTHER_TEXT, 1)
        role = unescape(F.substr(header, F.lit(len(OTHER_ROLE) + 1)))
        for name, (opener, _) in ROLE_MARKERS.items():
            role = F.when(block.startswith(opener), name).otherwise(role)
        texts = F.split(
            F.split(block, _regex_alternation(_OPENERS), 2)[1], re.escape(NEXT)
        )
        return F.transform(
            texts,
            lambda text: F.struct(role.alias("role"), unescape(text).alias("text")),
        )

    blocks = F.split(
        F.substr(formatted, F.lit(len(BEGIN) + 1)), _regex_alternation(_CLOSERS)
    )
    return F.flatten(F.transform(F.array_remove(blocks, ""), parse_block))


def extract_loss_texts(formatted: Column, loss_spans: Column) -> Column:
    """Return an array with the unescaped text of each loss span."""
    return F.transform(
        loss_spans,
        lambda span: unescape(F.substr(formatted, span["start"] + 1, span["length"])),
    )


def audit_formatted(formatted: DataFrame) -> DataFrame:
    """Parse each formatted conversation and compute checksums to reconcile it with its source.

    Returns conv_id, n_turns, turns_sha256 (of role and text, each followed by a line feed),
    loss_chars, loss_sha256 (of the loss texts, with no separator) and formatted_chars. Hashing
    needs the complete input, so this does collect a long conversation's segments into one row.
    """
    loss_texts = extract_loss_texts(F.col("formatted"), F.col("loss_spans"))
    segments = formatted.withColumn("loss", F.array_join(loss_texts, ""))
    text_cols = ("formatted", "loss")
    grouped = segments.filter("n_segments > 1").groupBy("conv_id")
    merged = grouped.agg(
        *(F.array_join(_collect_in_segment_order(F.col(c)), "") for c in text_cols)
    )
    conversations = (
        segments.filter("n_segments = 1").select("conv_id", *text_cols).union(merged)
    )

    lines = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
    )
    return conversations.withColumn("turns", parse_turns(F.col("formatted"))).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def _collect_in_segment_order(value: Column) -> Column:
    return F.sort_array(F.collect_list(F.struct("segment", value.alias("value"))))[
        "value"
    ]


def _split_into_segments(entries: DataFrame, segment_size: int) -> DataFrame:
    """Assign turns to segments, using range partitioning to spread a conversation across tasks.

    A turn at a segment boundary also propagates its role to the adjacent segment.
    """
    numbered = with_global_row_number(entries, ["conv_id", "entry"])
    conv_stats = numbered.groupBy(F.col("conv_id").alias("owner")).agg(
        F.min("row_no").alias("first_no"),
        F.ceil(F.count("*") / segment_size).alias("n_segments"),
    )
    joined = numbered.join(
        broadcast_if_small(materialize(conv_stats)), F.expr("conv_id <=> owner")
    )
    index = F.expr("row_no - first_no")
    segment = F.col("segment")
    prev_seg, turn_seg, next_seg = (
        F.floor((index + step) / segment_size) for step in (-1, 0, 1)
    )
    exploded = joined.withColumn("segment", F.explode(F.sequence(prev_seg, next_seg)))
    return exploded.filter("segment BETWEEN 0 AND n_segments - 1").withColumns(
        {
            "entry": F.when(segment == turn_seg, F.col("entry")),
            "role_before": F.when(segment > turn_seg, F.col("entry.role")),
            "role_after": F.when(segment < turn_seg, F.col("entry.role")),
        }
    )


def _render(entries: DataFrame, *keys: str) -> DataFrame:
    collected = entries.groupBy(*keys).agg(
        F.sort_array(F.collect_list("entry")).alias("entries"),
        *(F.max(name).alias(name) for name in _ADJACENT_ROLE_COLUMNS),
    )
    with_bounds = collected.withColumn(
        "borders", _find_block_boundaries(F.col("entries"))
    )
    merged = with_bounds.withColumn(
        "blocks", _merge_consecutive_turns(F.col("entries"), F.col("borders"))
    )
    with_parts = merged.withColumn(
        "pieces", F.flatten(F.transform("blocks", _render_block_parts))
    )
    prefix = F.when(F.isnull("role_before"), BEGIN).otherwise("")
    body = F.transform(
        "pieces", lambda part: F.concat(part.before, part.text, part.after)
    )
    rendered = F.struct(
        F.size(F.filter("blocks", lambda block: block.opens)).alias("n_blocks"),
        F.concat(prefix, F.array_join(body, "")).alias("formatted"),
        _loss_spans(F.col("pieces"), F.length(prefix)).alias("loss_spans"),
    )
    return with_parts.select(*keys, rendered.alias("rendered"))


def _find_block_boundaries(entries: Column) -> Column:
    """Return the start index of each same-role block of sorted turns, plus the final end index."""

    def add_boundary(acc: Column, index: Column) -> Column:
        is_same_role = F.get(entries, index)["role"] == entries[index - 1]["role"]
        return F.when(is_same_role, acc).otherwise(F.concat(acc, F.array(index)))

    return F.aggregate(
        F.sequence(F.lit(1), F.size(entries)), F.array(F.lit(0)), add_boundary
    )


def _merge_consecutive_turns(entries: Column, boundaries: Column) -> Column:
    """Merge same-role turns into blocks, flagging whether each opens and closes in this segment."""

    def build_block(stop: Column, block_index: Column) -> Column:
        start = boundaries[block_index]
        role = entries[start]["role"]
        indices = F.sequence(start, stop - 1)
        return F.struct(
            role.alias("role"),
            F.transform(indices, lambda index: entries[index]["text"]).alias("texts"),
            ((start > 0) | ~role.eqNullSafe(F.col("role_before"))).alias("opens"),
            ((stop < F.size(entries)) | ~role.eqNullSafe(F.col("role_after"))).alias(
                "closes"
            ),
        )

    return F.transform(F.slice(boundaries, 2, F.size(boundaries)), build_block)


def _render_block_parts(block: Column) -> Column:
    """Return each escaped text in a block with its leading and trailing markers."""
    opener = F.concat(F.lit(OTHER_ROLE), escape(block.role), F.lit(OTHER_TEXT))
    closer = F.lit(OTHER_END)
    for name, (open_marker, close_marker) in ROLE_MARKERS.items():
        opener = F.when(block.role == name, open_marker).otherwise(opener)
        closer = F.when(block.role == name, close_marker).otherwise(closer)
    last_index = F.size(block.texts) - 1
    return F.transform(
        block.texts,
        lambda text, index: F.struct(
            F.when(block.opens & (index == 0), opener).otherwise(NEXT).alias("before"),
            escape(text).alias("text"),
            F.when(block.closes & (index == last_index), closer)
            .otherwise("")
            .alias("after"),
            (block.role == TRAINED_ROLE).alias("trained"),
        ),
    )


def _loss_spans(parts: Column, initial_offset: Column) -> Column:
    def make_state(offset: Column, spans: Column) -> Column:
        return F.struct(offset.alias("offset"), spans.alias("spans"))

    def update_state(acc: Column, part: Column) -> Column:
        start = acc.offset + F.length(part.before)
        length = F.length(part.text)
        span = F.struct(start.alias("start"), length.alias("length"))
        spans = F.when(part.trained, F.array_append(acc.spans, span)).otherwise(
            acc.spans
        )
        return make_state(start + length + F.length(part.after), spans)

    empty_spans = F.array().cast("array<struct<start: int, length: int>>")
    return F.aggregate(
        parts, make_state(initial_offset, empty_spans), update_state
    ).spans


def _regex_alternation(strings: list[str]) -> str:
    return f"(?:{'|'.join(map(re.escape, strings))})"


def _control_suffix_pattern() -> str:
    return _regex_alternation([control[1:] for control in CONTROL_STRINGS])
