"""Column expressions and DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import json
import string
from collections.abc import Callable, Iterable, Sequence
from itertools import accumulate

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from graincast.sources.literals import create_literal_df
from graincast.sources.scratch import materialize

# Tables of ids or digests are broadcast up to this many rows. Larger ones use a shuffle join.
MAX_BROADCAST_ROWS = 500_000
# Tables containing names or other text must also fit within this size, measured as JSON.
MAX_BROADCAST_BYTES = 2**26
# A key is hot if it has more than 1 / MAX_HOT_KEYS of the rows, which bounds the hot key count.
MAX_HOT_KEYS = 10_000


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def text_bytes(text: Column | str = "text") -> Column:
    """Return the length of a text in UTF-8 bytes, or 0 for null."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long")


def hash_bits(bits: int, *cols: Column | str) -> Column:
    """Return a deterministic hash of the columns, from 0 to ``2**bits - 1``."""
    return F.shiftrightunsigned(F.xxhash64(*cols), 64 - bits)


def unit_hash(*cols: Column | str) -> Column:
    """Hash the columns to a uniform value in [0, 1) that is stable across task retries."""
    return hash_bits(53, *cols) / float(2**53)


def array_literal(values: Sequence, element_type: str) -> Column:
    """Build an array literal from JSON, so it is a single plan node regardless of length."""
    return F.from_json(F.lit(json.dumps(values)), f"array<{element_type}>")


def constant_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame of parameters, embedded in the query plan as a literal."""
    names = StructType.fromDDL(schema).names
    records = [dict(zip(names, row, strict=True)) for row in rows]
    return spark.range(0, 1, 1, 1).select(
        F.inline(array_literal(records, f"struct<{schema}>"))
    )


def unique_column_name(rows: DataFrame, base_name: str) -> str:
    """Return a temporary column name that is not already in ``rows``, ignoring case."""
    existing_names = {name.lower() for name in rows.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Count a narrow, materialized DataFrame and add a broadcast hint if it is small enough."""
    return F.broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def join_on_key(
    rows: DataFrame, key: Column, keys_df: DataFrame, how: str
) -> DataFrame:
    """Semi or anti join ``rows`` to a single-column DataFrame using null-safe equality."""
    key_col = unique_column_name(rows, "key")
    return rows.join(keys_df.toDF(key_col), key.eqNullSafe(F.col(key_col)), how)


def skew_aware_left_join(
    rows: DataFrame, lookup_df: DataFrame, key: str, sizes: str | None = None
) -> DataFrame:
    """Left join materialized ``rows`` to a materialized lookup with one narrow row per ``key``.

    Lookup entries for hot keys are broadcast, so only rows with other keys are shuffled. This
    keeps a large duplicate group from landing in one task, regardless of the session config.

    If ``lookup_df`` has row counts for all frequent keys, pass that column's name as ``sizes``.
    """
    hot_threshold = max(rows.count() / MAX_HOT_KEYS, 1)
    if sizes:
        hot_lookup_df = F.broadcast(lookup_df.filter(F.col(sizes) > hot_threshold))
    else:
        hot_keys_df = (
            rows.groupBy(key).count().filter(F.col("count") > hot_threshold).select(key)
        )
        hot_lookup_df = F.broadcast(
            materialize(hot_keys_df.join(lookup_df, key, "left"))
        )
    cold_df = rows.join(hot_lookup_df, key, "left_anti")
    return rows.join(hot_lookup_df, key).unionByName(
        cold_df.join(lookup_df, key, "left")
    )


def skew_aware_inner_join(
    rows: DataFrame, key: Column, lookup_df: DataFrame, spread: Column
) -> DataFrame:
    """Inner join ``rows`` to a materialized lookup on its first column, using null-safe equality.

    The lookup is broadcast if it is small enough. Otherwise hot keys are salted by the hash
    ``spread``, with a bucket count proportional to their row count, and their lookup entries are
    replicated to every bucket.
    """
    lookup_key = F.col(lookup_df.columns[0]).try_cast(
        rows.select(key).schema[0].dataType
    )
    n_entries, size_bytes = lookup_df.agg(
        F.count("*"), F.sum(text_bytes(F.to_json(F.struct("*"))))
    ).first()
    if n_entries <= MAX_BROADCAST_ROWS and (size_bytes or 0) <= MAX_BROADCAST_BYTES:
        return rows.join(F.broadcast(lookup_df), key.eqNullSafe(lookup_key))

    get_bucket_count = _salt_buckets_per_key(rows.select(key.alias("key")))
    salt_col = unique_column_name(rows, "part")
    salted_df = lookup_df.withColumn(
        salt_col, F.explode(F.sequence(F.lit(0), get_bucket_count(lookup_key) - 1))
    )
    salt_matches = F.pmod(spread, get_bucket_count(key)) == F.col(salt_col)
    return rows.join(salted_df, key.eqNullSafe(lookup_key) & salt_matches).drop(
        salt_col
    )


def _salt_buckets_per_key(keys_df: DataFrame) -> Callable[[Column], Column]:
    """Return a function mapping a key to the number of salt buckets it needs to avoid skew."""
    rows_per_bucket = max(keys_df.count() / MAX_HOT_KEYS, 1)
    counts_df = keys_df.groupBy(F.xxhash64("key").alias("code")).count()
    buckets_df = counts_df.select(
        F.ceil(F.col("count") / rows_per_bucket).alias("parts"), "code"
    )
    hot_keys = sorted(buckets_df.filter("parts > 1").collect(), reverse=True)
    key_hashes = [row.code for row in hot_keys]
    bucket_counts = array_literal([row.parts for row in hot_keys], "bigint")
    buckets_by_hash = F.map_from_arrays(
        array_literal(key_hashes, "bigint"), bucket_counts
    )
    # Map lookups are linear scans, so rule out other keys with a set membership test first.
    return lambda key: F.when(
        F.xxhash64(key).isin(key_hashes), buckets_by_hash[F.xxhash64(key)]
    ).otherwise(1)


def add_row_index(rows: DataFrame, name: str) -> DataFrame:
    """Add a zero-based row index as ``name``, ordered by file name and position within the file.

    Any input other than a complete Parquet table is first materialized in partition order. The
    index does not depend on file splits, so it is stable across scans and task retries. Only
    per-file row counts are collected to the driver.
    """
    try:
        metadata = rows.metadataColumn("_metadata")
        path = metadata["file_path"]
        index = metadata["row_index"]
        by_file = rows.select(path.alias("file"), index.alias("index")).groupBy("file")
    except AnalysisException:
        return add_row_index(materialize(rows), name)
    is_complete = "max(index) = count(*) - 1 AND 2 * sum(index) = max(index) * count(*) AS is_whole"
    file_stats = (
        by_file.agg(F.count("*").alias("n_rows"), F.expr(is_complete))
        .toArrow()
        .sort_by("file")
    )
    if not all(file_stats["is_whole"].to_pylist()):
        return add_row_index(materialize(rows), name)

    file_col = unique_column_name(rows, "file")
    index_col = unique_column_name(rows, "index")
    offsets = accumulate(file_stats["n_rows"].to_pylist(), initial=0)
    file_offsets = zip(file_stats["file"].to_pylist(), offsets, strict=False)
    file_offsets = create_literal_df(
        rows.sparkSession, file_offsets, "file string, first bigint"
    )
    file_offsets = broadcast_if_small(
        file_offsets.select(F.xxhash64("file"), "first").toDF(file_col, name)
    )
    indexed_df = rows.withColumns({file_col: F.xxhash64(path), index_col: index})
    joined_df = indexed_df.join(
        file_offsets, indexed_df[file_col] == file_offsets[file_col]
    )
    return joined_df.withColumn(name, F.col(name) + F.col(index_col)).drop(
        file_col, index_col
    )


def row_key() -> Column:
    """Return a composite key that distinguishes documents with a null or duplicate ``doc_id``."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash"))


def deduplicate_by_group(
    docs_df: DataFrame, members_df: DataFrame, smallest_id: bool
) -> DataFrame:
    """Keep one row per group: the smallest non-null id if ``smallest_id``, otherwise the largest.

    ``members_df`` is a materialized DataFrame mapping each document's :func:`row_key` (``row``) to
    its ``group``. Documents missing from it are kept. Only the keys of rows to drop are joined to
    ``docs_df``, so no text is shuffled as long as those keys can be broadcast.
    """
    has_id = F.col("row.doc_id").isNotNull()
    sort_key = F.struct(~has_id if smallest_id else has_id, "row")
    survivor = F.min(sort_key) if smallest_id else F.max(sort_key)
    groups_df = members_df.groupBy("group").agg(
        survivor["row"].alias("keeper"), F.count("*").alias("size")
    )
    duplicates_df = skew_aware_left_join(
        members_df, materialize(groups_df.filter("size > 1")), "group"
    ).filter("size > 1")
    flagged_df = duplicates_df.groupBy(
        "row", F.col("row").eqNullSafe(F.col("keeper")).alias("kept")
    ).count()
    affected_df = materialize(flagged_df.filter("NOT kept OR count > 1"))

    unaffected_df = join_on_key(
        docs_df, row_key(), broadcast_if_small(affected_df.select("row")), "left_anti"
    )
    repeated_keys_df = affected_df.filter("kept").select("row")
    if repeated_keys_df.isEmpty():
        return unaffected_df
    repeated_docs_df = join_on_key(
        docs_df, row_key(), broadcast_if_small(repeated_keys_df), "left_semi"
    )
    return unaffected_df.union(repeated_docs_df.dropDuplicates(["doc_id", "text"]))
