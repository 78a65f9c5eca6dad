"""Tests for Poisson resampling: the inverse CDF, source shares and output order."""

import math
from collections import Counter
from itertools import count

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from graincast.errors import InputError
from graincast.llm.mixing import mix_sources, poisson_quantile, repetition_rates
from graincast.sources.literals import create_literal_df
from tests.llm import corpus
from tests.support.tables import assert_same_rows


def reference_poisson_quantile(mean, probability):
    cdf = 0
    for k in count():
        cdf += math.exp(k * math.log(mean) - mean - math.lgamma(k + 1))
        if cdf > probability:
            return k


@pytest.fixture
def sources(spark):
    source_expr = (
        "CASE WHEN id < 9000 THEN 'web' WHEN id < 9900 THEN 'books' END AS source"
    )
    return spark.range(10_000).selectExpr("id AS doc_id", "'abcd' AS text", source_expr)


def test_poisson_quantile_is_exact_for_small_and_large_means(spark, rng):
    probabilities = [1e-9, 1 - 1e-7, *(rng.random() for _ in range(20))]
    cases = [
        (mean, p)
        for mean in (1e-4, 0.4, 1, 7.5, 499, 500, 12_345.6)
        for p in probabilities
    ]
    cases_df = create_literal_df(
        spark, [*cases, (0, 0.99)], "mean double, level double"
    )
    actual = cases_df.select(poisson_quantile(F.col("mean"), F.col("level"))).collect()
    assert [row[0] for row in actual] == [
        *(reference_poisson_quantile(*case) for case in cases),
        0,
    ]


def test_repetition_rates_use_explicit_weights_or_temperature(sources):
    rates_df = repetition_rates(
        sources, {"web": 3, None: 1, "absent": 9}, epochs=2, size=F.lit(1)
    )
    expected = [
        ("web", 9000, 0.75, 15 / 9),
        (None, 100, 0.25, 50.0),
        ("books", 900, 0.0, 0.0),
    ]
    assert_same_rows(rates_df, expected)
    shares = dict(repetition_rates(sources).select("source", "share").collect())
    assert shares["books"] == pytest.approx(3 * shares[None])


def test_mixture_matches_shares_and_order_is_independent_of_partitioning(
    sources, configure
):
    rates_df = repetition_rates(sources, {"web": 1, "books": 1, None: 1}, epochs=2.7)
    mixed_df = mix_sources(sources, rates_df)
    rows = mixed_df.collect()
    assert list(Counter(row.source for row in rows).values()) == pytest.approx(
        [9000] * 3, rel=0.04
    )

    copy_counts = Counter(row.doc_id for row in rows)
    web_copy_counts = [copy_counts[doc_id] for doc_id in range(9000)]
    assert (np.mean(web_copy_counts), np.var(web_copy_counts)) == pytest.approx(
        (1, 1), abs=0.05
    )
    expected = [
        (doc_id, copy_no, n)
        for doc_id, n in copy_counts.items()
        for copy_no in range(n)
    ]
    assert sorted((row.doc_id, row.copy_no, row.copies) for row in rows) == sorted(
        expected
    )
    assert abs(np.corrcoef([row.doc_id for row in rows], range(len(rows)))[0, 1]) < 0.03
    assert corpus.has_native_plan(mixed_df)

    configure(
        {
            "spark.sql.shuffle.partitions": "7",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    assert mix_sources(sources.repartition(4), rates_df).collect() == rows


def test_copies_and_shuffle_order_match_reference(spark):
    def hash_to_uniform(*values):
        hash_value = 42
        for value in (np.int32(0), *values):
            hash_value = xxhash.xxh64_intdigest(value.tobytes(), hash_value)
        return (hash_value >> 11) / 2**53

    rates = {"thin": 0.4, "thick": 3.0, "tiny": 150.0}
    rows = [(n, "text", "en", "thin" if n % 3 else "thick") for n in range(200)]
    rows += [(-1, "text", "en", "tiny"), rows[3]]
    expected = sorted(
        (hash_to_uniform(np.int64(doc_id), np.int64(copy_no)), doc_id, copy_no)
        for doc_id, *_, source in rows
        for copy_no in range(
            reference_poisson_quantile(rates[source], hash_to_uniform(np.int64(doc_id)))
        )
    )
    rates_df = create_literal_df(spark, rates.items(), "source string, rate double")
    mixed_df = mix_sources(corpus.documents(spark, rows), rates_df)
    assert mixed_df.select("shuffle_key", "doc_id", "copy_no").collect() == expected


def test_preserves_edge_case_rows_and_input_columns(spark, rng):
    rows = corpus.edge_case_rows(rng)
    docs = corpus.with_clashing_columns(corpus.documents(spark, rows))
    docs = docs.withColumn("copies", F.lit(""))
    mixed_df = mix_sources(docs, repetition_rates(docs, epochs=9))
    assert {(row.doc_id, row.text) for row in mixed_df.collect()} == set(rows)
    assert mixed_df.columns == [*docs.columns, "copy_no", "shuffle_key"]
    assert corpus.preserves_clashing_columns(mixed_df)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_zero_byte_corpus_returns_empty_mixture(spark, rows):
    docs = corpus.documents(spark, rows)
    assert mix_sources(docs, repetition_rates(docs)).collect() == []


def test_rejects_weights_matching_no_source(sources):
    with pytest.raises(InputError, match="wbe"):
        repetition_rates(sources, {"wbe": 1})


def test_rejects_negative_weight(sources):
    with pytest.raises(ValueError, match="not negative"):
        repetition_rates(sources, {"web": -1})
