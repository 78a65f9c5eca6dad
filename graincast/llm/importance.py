"""Importance resampling (Xie et al. 2023) to select documents that resemble a target dataset.

The corpus and the target are each modelled as a bag of hashed word n-grams. A document's weight is
the log-likelihood ratio of its n-grams under the target versus the corpus. Adding Gumbel noise and
taking the top scores samples without replacement, in proportion to the likelihood ratio.

Logarithms are stored as integer thousandths, so sums are exact in any order. The corpus is scanned
twice and never shuffled, and only the per-bucket counts are collected to the driver.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import repeat
from operator import mod
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graincast.llm.batches import (
    as_bytes,
    map_texts,
    sanitize_utf8,
    iter_batch_slices,
    iter_word_chunks,
)
from graincast.llm.frames import broadcast_if_small, row_key, unique_column_name
from graincast.operators.ordering import compute_exact_quantiles, with_global_row_number
from graincast.operators.tables import stack
from graincast.sources.scratch import materialize, materialize_with_metrics

# Fixed-point scale for weights and scores, which are natural logarithms.
LOG_SCALE = 1000

# Lowercases ASCII letters, keeps digits and non-ASCII bytes, and maps everything else to a space.
WORD_TABLE = b"".join(
    bytes([byte]).lower() if bytes([byte]).isalnum() or byte > 127 else b" "
    for byte in range(256)
)


@dataclass(frozen=True)
class HashedNgrams:
    """Space-joined n-grams of 1 to ``max_words`` words, hashed into ``buckets`` with CRC-32."""

    max_words: int = 3
    buckets: int = 10_000

    def __post_init__(self) -> None:
        if self.max_words < 1 or not 1 <= self.buckets <= 2**22:
            raise ValueError(
                "Features need at least one word, and 1 to 2 ** 22 buckets."
            )

    def checksums(self, text: bytes) -> Iterator[tuple[int, list[int]]]:
        """Yield the CRC-32 of every n-gram in a text, as ``(n, hashes)`` chunks of bounded size.

        N-gram strings are never built: each n-gram's checksum seeds that of the (n + 1)-gram.
        """
        for _, overlap, words in iter_word_chunks(
            text.translate(WORD_TABLE), self.max_words - 1
        ):
            prefixed_words = [b" " + word for word in words]
            hashes = list(map(crc32, words))
            yield 1, hashes[overlap:]
            for prefix_len in range(1, self.max_words):
                hashes = list(map(crc32, prefixed_words[prefix_len:], hashes))
                yield prefix_len + 1, hashes[max(overlap - prefix_len, 0) :]

    def count(self, df: DataFrame) -> Counter[int]:
        """Count the n-grams of the ``text`` column per bucket, including repeats."""

        def count_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            counts = Counter()
            for texts in (
                batch[0][row_slice]
                for batch in batches
                for row_slice in iter_batch_slices(batch[0])
            ):
                for text in as_bytes(texts):
                    for _, hashes in self.checksums(text):
                        counts.update(map(mod, hashes, repeat(self.buckets)))
            if counts:
                yield pa.record_batch(
                    {"bucket": list(counts), "n": list(counts.values())}
                )

        partial_counts_df = df.select(sanitize_utf8("text")).mapInArrow(
            count_partition, "bucket bigint, n bigint"
        )
        return Counter(dict(partial_counts_df.groupBy("bucket").sum("n").collect()))


@dataclass(frozen=True)
class ImportanceModel:
    """Importance weights, where ``gains[b]`` is bucket ``b``'s target-to-corpus log frequency ratio."""

    features: HashedNgrams
    gains: np.ndarray

    def weigh(self, text: Column | str = "text") -> Column:
        """Compute n_words, n_features and ``weight`` for a full text, all 0 if null or wordless."""
        return_type = "struct<n_words: bigint, n_features: bigint, weight: bigint>"
        return map_texts(text, self._weigh, return_type)

    def _weigh(self, texts: pa.Array) -> pa.Array:
        n_words, n_features, weights = totals = np.zeros((3, len(texts)), np.int64)
        for row, text in enumerate(as_bytes(texts)):
            for ngram_size, hashes in self.features.checksums(text):
                n_words[row] += len(hashes) * (ngram_size == 1)
                n_features[row] += len(hashes)
                weights[row] += self.gains[
                    np.array(hashes, np.int64) % len(self.gains)
                ].sum()
        return pa.StructArray.from_arrays(
            list(totals), ["n_words", "n_features", "weight"]
        )


@dataclass(frozen=True)
class ResamplingConfig:
    """Settings to sample ``percent`` of the documents with at least ``min_words``, rounded down."""

    percent: float = 5
    min_words: int = 20
    seed: int = 42

    def __post_init__(self) -> None:
        if not 0 <= self.percent <= 100:
            raise ValueError("The share to draw must be 0 to 100 percent.")

    def noise(self) -> Column:
        """Derive Gumbel noise from the seed and ``doc_id``, so it is stable across task retries."""
        digest = F.sha2(F.concat(F.lit(f"{self.seed}:"), sanitize_utf8("doc_id")), 256)
        uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / 2**32
        return F.floor(-LOG_SCALE * F.log(-F.log(uniform)))


def fit_importance_model(
    docs_df: DataFrame, target_df: DataFrame, features: HashedNgrams = HashedNgrams()
) -> ImportanceModel:
    """Fit a model on all ``text`` in both inputs. Add-one smoothing allows either to be empty."""
    corpus_counts = features.count(docs_df)
    target_counts = features.count(target_df)
    corpus_total, target_total = (
        float(counts.total() + features.buckets)
        for counts in (corpus_counts, target_counts)
    )
    ratios = (
        (target_counts[bucket] + 1)
        * corpus_total
        / ((corpus_counts[bucket] + 1) * target_total)
        for bucket in range(features.buckets)
    )
    log_ratios = [math.floor(LOG_SCALE * math.log(ratio)) for ratio in ratios]
    return ImportanceModel(features, np.array(log_ratios))


def rank_by_importance(
    docs_df: DataFrame,
    model: ImportanceModel,
    config: ResamplingConfig = ResamplingConfig(),
) -> DataFrame:
    """Return each row's ``row`` key, n_words, n_features, weight, score and, if sampled, ``rank``.

    Ranks start at 1 in descending score order, with ties broken by smaller doc_id. A null id sorts
    last and gets the same noise as an empty id. Duplicate rows are counted separately and get
    consecutive ranks. Other columns are ignored, and empty input returns no rows.
    """
    weighted_df = docs_df.select(row_key(), model.weigh(), config.noise()).toDF(
        "row", "totals", "noise"
    )
    is_eligible = F.col("n_words") >= config.min_words
    scored_df, (n_eligible,) = materialize_with_metrics(
        weighted_df.selectExpr("row", "totals.*", "totals.weight + noise AS score"),
        F.count_if(is_eligible),
    )
    sample_size = Fraction(str(config.percent)) * n_eligible // 100
    if not sample_size:
        return scored_df.withColumn("rank", F.lit(None).cast("long"))

    # Find the cutoff score with histograms, so only rows at or above it need to be sorted.
    eligible_df = scored_df.filter(is_eligible).withColumn("pool", F.lit(0))
    ((cutoff,),) = compute_exact_quantiles(
        eligible_df, "pool", "score", [1 - sample_size / n_eligible]
    ).values()
    is_candidate = is_eligible & (F.col("score") >= math.floor(cutoff))
    sort_order = [F.desc("score"), F.asc_nulls_last("row.doc_id"), "row.text_hash"]
    numbered_df = with_global_row_number(
        scored_df.filter(is_candidate), sort_order, "rank"
    )
    ranked_df = numbered_df.withColumn(
        "rank", F.when(F.col("rank") <= sample_size, F.col("rank"))
    )
    return stack(ranked_df, scored_df.filter(~is_candidate))


def resample(
    docs_df: DataFrame,
    model: ImportanceModel,
    config: ResamplingConfig = ResamplingConfig(),
) -> DataFrame:
    """Return the rows sampled by :func:`rank_by_importance`, ordered by an added ``rank`` column.

    Sampling is without replacement. Rows with the same id and text are ranked by a hash of their
    other columns. An existing ``rank`` column is overwritten and all others are preserved. Empty
    input returns no rows.
    """
    ranked_df = rank_by_importance(docs_df, model, config).filter("rank IS NOT NULL")
    rank_ranges_df = ranked_df.groupBy("row").agg(
        F.min("rank").alias("first"), F.max("rank").alias("last")
    )
    rank_ranges_df, (sample_size,) = materialize_with_metrics(
        rank_ranges_df, F.max("last")
    )
    keyed_df = docs_df.select(row_key().alias("row"), F.struct("*").alias("whole"))
    candidates_df = materialize(
        keyed_df.join(broadcast_if_small(rank_ranges_df), "row").select(
            "first", "whole"
        )
    )

    rank_col = unique_column_name(docs_df, "rank")
    numbered_df = with_global_row_number(
        candidates_df, ["first", F.xxhash64(F.to_json("whole"))], rank_col
    )
    sampled_df = numbered_df.filter(F.col(rank_col) <= (sample_size or 0)).select(
        "whole.*", rank_col
    )
    return sampled_df.withColumn("rank", F.col(rank_col)).drop(rank_col)
