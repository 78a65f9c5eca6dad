"""Seed-and-extend substring deduplication: remove long passages found in an earlier document.

Documents are joined on their winnowed anchors (see :mod:`graincast.llm.seeds`). Contexts are
shuffled only for shared anchors, and matches are extended in both directions by comparing the
actual words. Full-length matches are merged into each document's maximal repeats.

Skewed anchors are salted into tiles of bounded size. Duplicates within a tile are resolved, and
each tile's first occurrences are reprocessed in the next round with longer seeds. Each round thus
reduces the number of copies by a factor of the tile size, and a common phrase that appears in many
different contexts soon stops being a seed. The result equals an all-pairs comparison of windows.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from graincast.llm.batches import (
    as_bytes,
    sanitize_utf8,
    iter_batch_slices,
    rebatch_by_cell,
)
from graincast.llm.frames import (
    broadcast_if_small,
    skew_aware_left_join,
    row_key,
    unique_column_name,
    text_bytes,
)
from graincast.llm.seeds import Winnower
from graincast.operators.tables import stack
from graincast.sources.scratch import materialize, materialize_with_metrics

_SPANS = "array<struct<start: int, length: int>>"
_IS_SPACE = np.array([bytes([byte]).isspace() for byte in range(256)])


@dataclass(frozen=True)
class SubstringDedupConfig:
    """``min_words`` is the minimum repeat length. Other settings affect only performance.

    Longer seeds produce fewer chance matches, but more seeds are selected. ``tile_size`` is the
    approximate number of seeds with the same anchor that are extended together.
    """

    min_words: int = 50
    seed_words: int = 16
    tile_size: int = 1024

    def __post_init__(self) -> None:
        if min(self.min_words, self.seed_words) < 1 or self.tile_size < 2:
            raise ValueError(
                "Repeats and seeds need at least one word, and a tile two seeds."
            )


def find_repeats(
    docs: DataFrame, config: SubstringDedupConfig = SubstringDedupConfig()
) -> DataFrame:
    """Return each maximal repeat as a document ``row`` key, and ``start`` and ``length`` in words.

    Words are split on ASCII whitespace, compared exactly and indexed from 0. A word is part of a
    repeat if it lies in a span of ``min_words`` words that also occurs in a document with a smaller
    doc_id. Passages that recur only within one document, or under the same id, do not count.

    Texts are searched in full regardless of length; null and empty texts have no words. Rows with
    a null id are excluded from matching. Other columns are ignored.
    """
    passages = docs.filter("doc_id IS NOT NULL").select(
        row_key().alias("row"),
        F.array(F.lit(0)).alias("starts"),
        sanitize_utf8("text").alias("text"),
    )
    winnower = Winnower(config.min_words, min(config.seed_words, config.min_words))
    resolved = []
    while True:
        seeds = _extract_seed_contexts(
            _with_shared_anchors(passages, winnower, config.tile_size), winnower
        )
        matches, (n_unresolved,) = materialize_with_metrics(
            _extend(seeds, winnower), F.count("text")
        )
        resolved.append(matches.filter("text IS NULL"))
        if not n_unresolved:
            return _merge_overlaps(stack(*resolved))
        passages = matches.filter("text IS NOT NULL").select(passages.columns)
        winnower = winnower.with_longer_seeds()


def remove_repeats(
    docs: DataFrame, config: SubstringDedupConfig = SubstringDedupConfig()
) -> DataFrame:
    """Remove the spans found by :func:`find_repeats` from ``text`` and list them in ``repeats``.

    Each word is removed with its trailing whitespace, and the remaining text is unchanged. All rows
    are kept, even if the text is null or becomes empty, and duplicate rows get the same result. An
    existing ``repeats`` column is overwritten, and empty input returns no rows.
    """
    join_key = unique_column_name(docs, "row")
    repeats_col = unique_column_name(docs, "repeats")
    spans = F.sort_array(F.collect_list(F.struct("start", "length")))
    repeats_by_row = materialize(
        find_repeats(docs, config).groupBy("row").agg(spans).toDF(join_key, repeats_col)
    )

    @F.arrow_udf("string")
    def strip_repeats(texts: pa.Array, repeats: pa.Array) -> pa.Array:
        pairs = zip(texts.cast(pa.large_binary()), repeats.to_pylist(), strict=True)
        return pa.array(
            (
                row_spans and _remove_spans(text.as_py(), row_spans)
                for text, row_spans in pairs
            ),
            pa.string(),
        )

    deduped_text = strip_repeats(
        F.when(F.isnotnull(repeats_col), sanitize_utf8("text")), repeats_col
    )
    updated_columns = {
        "text": F.coalesce(deduped_text, "text"),
        "repeats": F.coalesce(repeats_col, F.array().cast(_SPANS)),
    }
    joined = docs.join(
        _with_hash_join_hint(repeats_by_row), row_key() == F.col(join_key), "left"
    )
    return joined.withColumns(updated_columns).drop(join_key, repeats_col)


def with_word_digest(docs: DataFrame) -> DataFrame:
    """Add ``n_words`` and ``words_sha256``, the hex digest of the words joined by single spaces."""
    words_col = unique_column_name(docs, "words")
    normalized = F.trim(
        F.regexp_replace(sanitize_utf8("text"), r"[\t-\r]\s*+| \s++", " ")
    )
    n_spaces = text_bytes(words_col) - text_bytes(F.replace(words_col, F.lit(" ")))
    digest_columns = {
        "n_words": n_spaces + (F.col(words_col) != "").cast("int"),
        "words_sha256": F.sha2(words_col, 256),
    }
    return (
        docs.withColumn(words_col, normalized)
        .withColumns(digest_columns)
        .drop(words_col)
    )


def _with_shared_anchors(
    passages: DataFrame, winnower: Winnower, tile_size: int
) -> DataFrame:
    """Keep passages sharing anchors with another document, adding those anchors and tile counts."""

    def extract_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_batch_slices(batch["text"])
        ):
            anchor_counts = [
                (row_index, *np.unique_counts(seeds.anchors))
                for row_index, text in enumerate(as_bytes(rows["text"]))
                for seeds in winnower.seeds(text)
            ]
            if anchor_counts:
                row_indices, anchors, counts = zip(*anchor_counts, strict=True)
                passage_keys = rows.drop_columns("text").take(
                    np.repeat(row_indices, list(map(len, counts)))
                )
                anchor_rows = passage_keys.append_column(
                    "anchor", pa.array(np.concatenate(anchors))
                )
                yield anchor_rows.append_column(
                    "uses", pa.array(np.concatenate(counts))
                )

    keyed = passages.withColumn("passage", F.xxhash64("row.doc_id", "text"))
    texts = keyed.select("row.doc_id", "passage", "text")
    schema = _schema(texts.drop("text"), "anchor bigint, uses bigint")
    anchors = materialize(texts.mapInArrow(extract_anchors, schema))

    # Once seeds reach their maximum length, count distinct documents so each round makes progress.
    frequency = F.sum("uses") if winnower.reach else F.count_distinct("doc_id")
    anchor_stats = anchors.groupBy("anchor").agg(
        F.count("*").alias("n_rows"),
        F.ceil(frequency / tile_size).alias("tiles"),
        (F.min("doc_id") < F.max("doc_id")).alias("is_shared"),
    )
    joined = skew_aware_left_join(
        anchors, materialize(anchor_stats.filter("is_shared")), "anchor", sizes="n_rows"
    )
    shared_anchors = joined.filter("is_shared").groupBy("passage")
    shared_anchors = materialize(
        shared_anchors.agg(F.collect_set(F.array("anchor", "tiles")).alias("shared"))
    )
    candidates = keyed.join(
        broadcast_if_small(shared_anchors.select("passage")), "passage", "left_semi"
    )
    return candidates.join(_with_hash_join_hint(shared_anchors), "passage").drop(
        "passage"
    )


def _extract_seed_contexts(passages: DataFrame, winnower: Winnower) -> DataFrame:
    """Return each shared seed's ``context`` and all its offsets (``starts``) in the document."""

    def extract_from_passage(
        text: bytes, offsets: list[int], tile_counts: dict[int, int]
    ) -> Iterator[tuple]:
        starts_by_seed = defaultdict(list)
        for chunk_offset, words, *columns in winnower.seeds(text):
            for anchor, position, start, stop in np.column_stack(columns).tolist():
                if anchor in tile_counts:
                    seed = (
                        anchor,
                        tile_counts[anchor],
                        position - start,
                        b" ".join(words[start:stop]),
                    )
                    starts_by_seed[seed] += [
                        offset + chunk_offset + start for offset in offsets
                    ]
        return ((*seed, starts) for seed, starts in starts_by_seed.items())

    def extract_from_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_batch_slices(batch["text"])
        ):
            offsets, shared_anchors = (
                rows["starts"].to_pylist(),
                rows["shared"].to_pylist(),
            )
            seeds = [
                (row_index, *seed)
                for row_index, text in enumerate(as_bytes(rows["text"]))
                for seed in extract_from_passage(
                    text, offsets[row_index], dict(shared_anchors[row_index])
                )
            ]
            if seeds:
                row_indices, *numeric_columns, contexts, starts = map(
                    pa.array, zip(*seeds, strict=True)
                )
                columns = [
                    rows["row"].take(row_indices),
                    *numeric_columns,
                    contexts.cast(pa.string()),
                    starts,
                ]
                yield pa.record_batch(columns, schema.names)

    extra_ddl = (
        "anchor bigint, tiles bigint, lead bigint, context string, starts array<bigint>"
    )
    schema = _schema(passages.select("row"), extra_ddl)
    return passages.mapInArrow(extract_from_batches, schema)


def _extend(seeds: DataFrame, winnower: Winnower) -> DataFrame:
    """Extend seeds into spans (``starts``, ``length``): repeats, or unresolved with a ``text``."""

    def build_spans(
        window_mask: np.ndarray, rows: pa.RecordBatch, contexts: pa.Array
    ) -> pa.RecordBatch:
        transitions = np.diff(window_mask.astype(np.int8), prepend=0, append=0)
        (seed_indices, run_starts), (_, run_ends) = np.nonzero(
            transitions > 0
        ), np.nonzero(transitions < 0)
        offsets = rows["lead"].to_numpy()[seed_indices] - winnower.reach + run_starts
        lengths = run_ends - run_starts + winnower.window_words - 1
        columns = (
            column.take(seed_indices)
            for column in (rows["row"], rows["starts"], contexts)
        )
        return pa.record_batch([*columns, offsets, lengths], schema.names)

    def compare_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in filter(len, rebatch_by_cell(batches)):
            cells, seed_offsets, tile_counts = (
                rows[name].to_numpy() for name in ("cell", "lead", "tiles")
            )
            doc_ranks = pc.rank(
                rows["row"].field("doc_id"), tiebreaker="dense"
            ).to_numpy()
            is_duplicate, is_first = winnower.extend(
                cells, doc_ranks, seed_offsets, rows["context"]
            )
            yield build_spans(
                is_duplicate, rows, pa.nulls(len(rows), rows["context"].type)
            )
            yield build_spans(
                is_first & (tile_counts > 1)[:, None], rows, rows["context"]
            )

    # Hash collisions between cells are harmless because the actual words are still compared.
    salted_key = F.xxhash64(
        "anchor", F.pmod(F.xxhash64("row.doc_id", "context"), "tiles")
    )
    partitioned = (
        seeds.withColumn("cell", salted_key).drop("anchor").repartition("cell")
    )
    schema = _schema(
        seeds.select("row", "starts", "context"), "skip bigint, length bigint"
    )
    return (
        partitioned.sortWithinPartitions("cell")
        .mapInArrow(compare_contexts, schema)
        .selectExpr(
            "row",
            "transform(starts, start -> int(start + skip)) AS starts",
            "int(length) AS length",
            "array_join(slice(split(context, ' '), skip + 1, length), ' ') AS text",
        )
    )


def _merge_overlaps(matches: DataFrame) -> DataFrame:
    spans = matches.select("row", F.explode("starts").alias("start"), "length")
    stop = F.col("start") + F.col("length")
    window = Window.partitionBy("row").orderBy("start")
    prev_max_stop = F.max(stop).over(window.rowsBetween(Window.unboundedPreceding, -1))
    flagged = spans.withColumn("is_apart", F.col("start") > prev_max_stop)
    numbered = flagged.withColumn("repeat_no", F.count_if("is_apart").over(window))
    merged = numbered.groupBy("row", "repeat_no").agg(
        F.min("start").alias("start"), (F.max(stop) - F.min("start")).alias("length")
    )
    return merged.drop("repeat_no")


def _remove_spans(text: bytes, repeats: list[dict[str, int]]) -> bytes:
    is_space = np.r_[True, _IS_SPACE[np.frombuffer(text, np.uint8)]]
    word_starts = np.r_[np.flatnonzero(is_space[:-1] > is_space[1:]), len(text)]
    segments, cursor = [], 0
    for repeat in repeats:
        segments.append(text[cursor : word_starts[repeat["start"]]])
        cursor = word_starts[repeat["start"] + repeat["length"]]
    return b"".join([*segments, text[cursor:]])


def _with_hash_join_hint(df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join to avoid sorting the texts.

    ``df`` grows with the corpus, so it should never be broadcast.
    """
    return df.hint("shuffle_hash")


def _schema(base_df: DataFrame, extra_ddl: str) -> StructType:
    return StructType([*base_df.schema, *StructType.fromDDL(extra_ddl)])
