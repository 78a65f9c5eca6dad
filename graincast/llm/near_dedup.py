"""Near-duplicate detection with SimHash (Charikar 2002).

Similar texts get fingerprints with a small Hamming distance. Each text is read once, after which
only ids and 64-bit fingerprints are shuffled. Fingerprints are deduplicated before they are
replicated, so a large group of duplicates costs the same as a single document.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graincast.llm.anchors import link_fingerprints
from graincast.llm.batches import as_bytes, map_texts, iter_word_chunks
from graincast.llm.components import component_roots
from graincast.llm.frames import deduplicate_by_group, skew_aware_left_join, row_key
from graincast.sources.scratch import materialize

_HASH_BATCH_SIZE = 2**15


@dataclass(frozen=True)
class SimHash:
    """Fingerprint settings and the maximum Hamming distance at which two fingerprints match.

    Text is split on ASCII whitespace, with A to Z lowercased. Each window of ``shingle_words``
    words is joined by spaces and hashed with XXH64; a shorter text forms a single shingle. A
    fingerprint bit is set if it is set in more than half of the hashes, counting duplicates.

    ``blocks`` trades replication for comparisons in the search (see :mod:`graincast.llm.anchors`).
    """

    shingle_words: int = 4
    max_distance: int = 4
    seed: int = 42
    blocks: int | None = None

    def fingerprint(self, text: Column | str = "text") -> Column:
        """Return the signed 64-bit fingerprint, or 0 if the text is null or has no words."""
        return map_texts(text, self._fingerprints, "bigint")

    def _fingerprints(self, texts: pa.Array) -> pa.Array:
        majority_bits = np.zeros((len(texts), 64), bool)
        for row, text in enumerate(as_bytes(texts)):
            shingles = map(b" ".join, chain.from_iterable(self._shingles(text.lower())))
            hashes = map(xxhash.xxh64_intdigest, shingles, repeat(self.seed))
            bit_counts, n_hashes = np.zeros(64, np.int64), 0
            while len(batch := np.fromiter(islice(hashes, _HASH_BATCH_SIZE), "<u8")):
                bits = np.unpackbits(batch.view(np.uint8)).reshape(-1, 64)
                bit_counts += bits.sum(axis=0, dtype=np.uint16)
                n_hashes += len(batch)
            majority_bits[row] = 2 * bit_counts > n_hashes
        return pa.array(np.packbits(majority_bits).view("<i8"))

    def _shingles(self, text: bytes) -> Iterator[Iterable[Sequence[bytes]]]:
        """Yield a text's shingles in chunks, each covering a bounded number of words."""
        width, chunk_start, words = self.shingle_words, 0, []
        for chunk_start, _, words in iter_word_chunks(text, overlap=width - 1):
            yield zip(
                *(islice(words, offset, None) for offset in range(width)), strict=False
            )
        if 0 < chunk_start + len(words) < width:
            yield [words]


def mark_near_duplicates(docs: DataFrame, simhash: SimHash = SimHash()) -> DataFrame:
    """Return doc_id, ``fingerprint`` (16 hex digits), component_id and component_size per row.

    ``component_id`` is the smallest doc_id in the row's connected component, including its own.
    Texts that are null or have no words get fingerprint 0 and are matched like any other. Texts are
    never truncated, and tied fingerprint bits are 0. Duplicate rows are preserved. Rows with a null
    id still connect other rows, and a component with only null ids has a null ``component_id``.
    Other columns are ignored. Empty input produces an empty result.
    """
    members = _find_connected_components(docs, simhash)
    components = members.groupBy("group").agg(
        F.min("row.doc_id").alias("component_id"), F.count("*").alias("component_size")
    )
    hex_fingerprint = F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias(
        "fingerprint"
    )
    labelled = skew_aware_left_join(members, materialize(components), "group")
    return labelled.select(
        "row.doc_id", hex_fingerprint, "component_id", "component_size"
    )


def drop_near_duplicates(docs: DataFrame, simhash: SimHash = SimHash()) -> DataFrame:
    """Keep the row with the smallest id, unchanged, per :func:`mark_near_duplicates` component."""
    return deduplicate_by_group(
        docs, _find_connected_components(docs, simhash), smallest_id=True
    )


def _find_connected_components(docs: DataFrame, simhash: SimHash) -> DataFrame:
    """Return each document's ``row`` key, ``fingerprint`` and ``group``.

    ``group`` is the smallest fingerprint in the document's connected component.
    """
    fingerprints = materialize(
        docs.select(row_key(), simhash.fingerprint()).toDF("row", "fingerprint")
    )
    distinct = materialize(fingerprints.select("fingerprint").distinct())
    roots = component_roots(
        link_fingerprints(distinct, simhash.max_distance, simhash.blocks)
    )
    with_roots = skew_aware_left_join(
        fingerprints, roots.withColumnRenamed("node", "fingerprint"), "fingerprint"
    )
    return materialize(
        with_roots.select(
            "row", "fingerprint", F.coalesce("root", "fingerprint").alias("group")
        )
    )
