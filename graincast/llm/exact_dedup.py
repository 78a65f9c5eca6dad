"""Exact deduplication using a cuckoo-filter index of the live documents' digests.

Texts are compared after ASCII lowercasing, with null treated as empty. Digests are inserted in
batches, filters are resized on overflow, and superseded duplicates are deleted from the index.
The filters prove that most digests are unique, so only filter hits need verification: their texts
are bucketed by digest and compared in full, after partial aggregation within each task.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graincast.llm.batches import as_bytes, map_texts
from graincast.llm.digest_index import DigestIndex
from graincast.llm.frames import (
    broadcast_if_small,
    join_on_key,
    deduplicate_by_group,
    skew_aware_left_join,
    row_key,
)
from graincast.sources.scratch import materialize, materialize_with_metrics


def index_keys(docs_df: DataFrame) -> DataFrame:
    """Return each document's ``key`` for building, updating or probing a ``DigestIndex``."""
    return docs_df.select(_key(_sha256()).alias("key"))


def mark_exact_duplicates(
    docs_df: DataFrame, index: DigestIndex | None = None
) -> DataFrame:
    """Return doc_id, keep_id, group_size, kept and text_sha256 (of the normalised text) per row.

    The largest doc_id in each duplicate group is kept. If given, ``index`` must contain every row
    of ``docs_df`` and may contain others. Otherwise a new index is built from the rows.

    Texts are compared in full regardless of length. Repeated input rows each produce an output row
    and count towards ``group_size``, and ``kept`` is true for every row with the retained id. A null
    id is kept only if its group has no other id. Other columns are ignored, and empty input returns
    no rows.
    """
    digests_df, groups_df = _find_duplicate_groups(docs_df, index)
    doc_id = F.col("row.doc_id")
    keep_id = F.coalesce("keep_id", doc_id)
    return skew_aware_left_join(
        digests_df, groups_df, "digest", sizes="group_size"
    ).select(
        doc_id,
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        doc_id.eqNullSafe(keep_id).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(
    docs_df: DataFrame, index: DigestIndex | None = None
) -> DataFrame:
    """Return one unmodified row per distinct text, as selected by :func:`mark_exact_duplicates`."""
    digests_df, groups_df = _find_duplicate_groups(docs_df, index)
    duplicates_df = skew_aware_left_join(
        digests_df, groups_df, "digest", sizes="group_size"
    ).filter("group_size > 1")
    members_df = materialize(
        duplicates_df.select("row", F.col("digest").alias("group"))
    )
    return deduplicate_by_group(docs_df, members_df, smallest_id=False)


def _find_duplicate_groups(
    docs_df: DataFrame, index: DigestIndex | None
) -> tuple[DataFrame, DataFrame]:
    """Return each document's ``row`` key and ``digest``, and the verified duplicate groups."""
    digests_df = docs_df.select(row_key().alias("row"), _sha256().alias("digest"))
    digests_df, (n_rows,) = materialize_with_metrics(digests_df, F.count("*"))
    keys_df = digests_df.select("row.doc_id", _key(F.col("digest")).alias("key"))
    if index is None:
        _, hit_keys_df = DigestIndex.empty(docs_df.sparkSession, n_rows).admit(keys_df)
        probed_df = skew_aware_left_join(
            keys_df,
            hit_keys_df.withColumn("is_hit", F.lit(True)),
            "key",
            sizes="superseded",
        )
    else:
        hit_keys_df = materialize(index.probe(keys_df, at_least=2))
        probed_df = skew_aware_left_join(
            keys_df, hit_keys_df.withColumn("is_hit", F.lit(True)), "key"
        )

    hit_ids_df = broadcast_if_small(
        materialize(probed_df.filter("is_hit").select("doc_id"))
    )
    candidates_df = join_on_key(docs_df, F.col("doc_id"), hit_ids_df, "left_semi")
    normalised_df = candidates_df.select(
        "doc_id", map_texts("text", pc.ascii_lower, "string").alias("content")
    )
    digest = F.unhex(F.sha2("content", 256)).alias("digest")
    groups_df = normalised_df.groupBy(digest, "content").agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    return digests_df, materialize(groups_df.filter("group_size > 1").drop("content"))


def _sha256() -> Column:
    """Hash the ASCII-lowercased text in Arrow, as using Spark's ``translate`` is 3x slower."""

    def hash_texts(texts: pa.Array) -> pa.Array:
        contents = as_bytes(pc.ascii_lower(texts))
        return pa.array(
            [hashlib.sha256(content).digest() for content in contents], pa.binary()
        )

    return map_texts("text", hash_texts, "binary")


def _key(digest: Column) -> Column:
    """Return the first eight bytes of a digest as a signed 64-bit integer."""
    return F.conv(F.hex(F.substring(digest, 1, 8)), 16, -10).cast("long")
