"""Detect benchmark contamination: documents that contain an exact or approximate match of an item.

An item that allows ``k`` edits is split into ``k + 1`` pieces. By the pigeonhole principle, every
match contains at least one piece unchanged. All exact piece matches in a text are found, and Myers'
bit-parallel edit distance verifies the surrounding text (:mod:`graincast.llm.pieces`).

Items and texts are compared after case folding and collapsing whitespace. A benchmark that fits in
one block is broadcast, so the corpus is read once and never shuffled. A larger one stays on the
executors: the corpus is partitioned once into tiles, and the blocks are streamed through each tile.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, StructType

from graincast.llm.batches import coalesce_batches, sanitize_utf8, iter_batch_slices
from graincast.llm.frames import row_key, unique_column_name, text_bytes
from graincast.llm.pieces import PieceMatcher
from graincast.operators.tables import stack
from graincast.sources.scratch import materialize

# Estimated bytes per row, excluding the text.
_ROW_OVERHEAD = 16


@dataclass(frozen=True)
class DecontaminationConfig:
    """Match tolerance and per-task memory settings.

    ``error_rate``: the allowed edit distance (character insertions, deletions or substitutions) as
    a fraction of the item's length. The resulting number of edits is rounded down.
    ``block_bytes``, ``tile_bytes``: the size of a benchmark block and of a corpus tile (partition).
    Neither affects the result.
    """

    error_rate: float = 0.1
    block_bytes: int = 2**23
    tile_bytes: int = 2**27

    def __post_init__(self) -> None:
        if (
            not 0 <= self.error_rate <= 0.5
            or min(self.block_bytes, self.tile_bytes) < 1
        ):
            raise ValueError(
                "The error rate must be 0 to 0.5, and both sizes positive."
            )


def mark_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    config: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Add ``leaks``: the ``item_id`` and minimum edit ``distance`` of each item found in the text.

    ``benchmark`` has ``item_id`` and ``text``. There is no minimum item length, so exclude bare
    answers such as "yes". Only null and blank items are skipped. Identical items with different IDs
    are all reported, sorted by ID, and duplicate benchmark rows are reported once.

    All rows of ``docs`` are preserved, including duplicates and null IDs, and only an existing
    ``leaks`` column is overwritten. Texts are never truncated, and null or empty texts have no
    matches. Either DataFrame may be empty.
    """
    items = benchmark.select("item_id", sanitize_utf8("text").alias("text"))
    id_type = items.schema[0].dataType
    leaks_type = ArrayType(
        StructType().add("item_id", id_type).add("distance", "integer")
    )
    if _total_bytes(items) <= config.block_bytes:
        return docs.withColumn(
            "leaks",
            _deduplicate_and_sort(_search_by_broadcast(items, leaks_type, config)),
        )

    matches = _search_in_tiles(docs, items, leaks_type, config).select(
        "row", F.explode("leaks")
    )
    key_col = unique_column_name(docs, "row")
    leaks_col = unique_column_name(docs, "leaks")
    leaks = materialize(
        matches.groupBy("row").agg(F.collect_set("col")).toDF(key_col, leaks_col)
    )
    joined = docs.join(leaks, row_key() == F.col(key_col), "left")
    return joined.withColumn(
        "leaks", _deduplicate_and_sort(F.coalesce(leaks_col, F.array()))
    ).drop(key_col, leaks_col)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Return the rows of ``docs``, unchanged, in which :func:`mark_leaks` finds no match."""
    packed = docs.select("doc_id", "text", F.struct("*").alias("whole"))
    return (
        mark_leaks(packed, benchmark, config)
        .where(F.size("leaks") == 0)
        .select("whole.*")
    )


def normalise(text: str) -> str:
    """Case-fold and collapse whitespace to prepare an item or document for matching."""
    return " ".join(text.casefold().split())


def _search_by_broadcast(
    items: DataFrame, leaks_type: ArrayType, config: DecontaminationConfig
) -> Column:
    broadcast_items = items.sparkSession.sparkContext.broadcast(items.toArrow())

    @F.arrow_udf(leaks_type)
    def find_leaks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = _build_matcher(broadcast_items.value, config)
        return (_leaks(matcher, texts, leaks_type) for texts in batches)

    return find_leaks(sanitize_utf8("text"))


def _search_in_tiles(
    docs: DataFrame,
    items: DataFrame,
    leaks_type: ArrayType,
    config: DecontaminationConfig,
) -> DataFrame:
    """Return a ``row`` key and ``leaks`` for each (document, benchmark block) pair with matches."""

    def search_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_batches = []

        def iter_items() -> Iterator[pa.RecordBatch]:
            for batch in batches:
                doc_batches.extend(
                    filter(len, [batch.filter(pc.invert(batch["is_item"]))])
                )
                item_batch = batch.filter(batch["is_item"]).select(["item_id", "text"])
                yield from (
                    item_batch[chunk] for chunk in iter_batch_slices(item_batch["text"])
                )

        for block in coalesce_batches(
            iter_items(), config.block_bytes, lambda batch: batch.nbytes
        ):
            matcher = _build_matcher(block, config)
            for doc_batch in doc_batches:
                leaks = _leaks(matcher, doc_batch["text"], leaks_type)
                result = pa.record_batch({"row": doc_batch["row"], "leaks": leaks})
                yield result.filter(pc.greater(leaks.value_lengths(), 0))

    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    num_tiles = max(math.ceil(_total_bytes(docs) / config.tile_bytes), parallelism)
    tile_id = F.pmod(F.xxhash64(row_key()), F.lit(num_tiles)).cast("int")
    tiled_docs = docs.select(tile_id, F.lit(False), row_key(), sanitize_utf8("text"))
    item_replicas = items.selectExpr(
        f"explode(sequence(0, {num_tiles - 1})) AS tile", "true AS is_item", "*"
    )
    combined = stack(tiled_docs.toDF("tile", "is_item", "row", "text"), item_replicas)
    partitioned = combined.repartitionById(num_tiles, "tile").sortWithinPartitions(
        "is_item"
    )
    return partitioned.mapInArrow(
        search_tile, StructType([combined.schema["row"]]).add("leaks", leaks_type)
    )


def _build_matcher(block: pa.Table, config: DecontaminationConfig) -> PieceMatcher:
    ids, texts = (column.to_pylist() for column in block.columns)
    items = zip(ids, map(normalise, texts), strict=True)
    return PieceMatcher(
        [(item_id, text) for item_id, text in items if text], config.error_rate
    )


def _leaks(matcher: PieceMatcher, texts: pa.Array, leaks_type: ArrayType) -> pa.Array:
    chunks = (
        list(map(normalise, texts[chunk].to_pylist()))
        for chunk in iter_batch_slices(texts)
    )
    return pa.array(
        [leaks for chunk in chunks for leaks in matcher.leaks(chunk)],
        to_arrow_type(leaks_type),
    )


def _total_bytes(df: DataFrame) -> int:
    return df.agg(F.sum(text_bytes() + _ROW_OVERHEAD)).first()[0] or 0


def _deduplicate_and_sort(leaks: Column) -> Column:
    return F.sort_array(F.array_distinct(leaks))
