"""Tests for importance resampling against a brute-force reference. All text is synthetic."""

import math
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import pytest
from hypothesis import given
from hypothesis import strategies as st

from graincast.llm import batches
from graincast.llm.importance import (
    ResamplingConfig,
    HashedNgrams,
    fit_importance_model,
    rank_by_importance,
    resample,
)
from tests.llm.corpus import (
    documents,
    preserves_clashing_columns,
    edge_case_rows,
    generate_text,
    with_clashing_columns,
)
from tests.support.tables import assert_same_rows

TARGET_SYLLABLES = "zy qua wex".split()


def tokenize(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)


def hash_ngrams(text):
    tokens = tokenize(text)
    ngrams = (tokens[i : i + n] for n in (1, 2, 3) for i in range(len(tokens) - n + 1))
    return [crc32(" ".join(ngram).encode()) for ngram in ngrams]


def ranks_by_brute_force(rows, target_texts, percent=5):
    """Return the expected doc_id, n_features, weight, score and rank for each row."""
    buckets_by_doc = [
        [checksum % 10_000 for checksum in hash_ngrams(text)] for _, text in rows
    ]
    source_counts = Counter(
        bucket for doc_buckets in buckets_by_doc for bucket in doc_buckets
    )
    target_counts = Counter(
        checksum % 10_000 for text in target_texts for checksum in hash_ngrams(text)
    )
    source_total = source_counts.total() + 10_000
    target_total = target_counts.total() + 10_000
    ratios = {
        b: (target_counts[b] + 1)
        * source_total
        / ((source_counts[b] + 1) * target_total)
        for b in source_counts
    }
    log_ratios = {
        bucket: math.floor(1000 * math.log(ratio)) for bucket, ratio in ratios.items()
    }
    results, eligible = [], []
    for (doc_id, text), doc_buckets in zip(rows, buckets_by_doc, strict=True):
        id_hash = int(
            sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8],
            16,
        )
        gumbel_noise = math.floor(-1000 * math.log(-math.log((id_hash + 0.5) / 2**32)))
        weight = sum(log_ratios[bucket] for bucket in doc_buckets)
        results.append([doc_id, len(doc_buckets), weight, weight + gumbel_noise, None])
        if len(tokenize(text)) >= 20:
            eligible.append(results[-1])
    eligible.sort(key=lambda result: (-result[3], result[0] is None, result[0]))
    for rank, result in enumerate(eligible[: percent * len(eligible) // 100], start=1):
        result[4] = rank
    return results


def ranked(spark, rows, target_texts, config=ResamplingConfig()):
    docs_df = with_clashing_columns(documents(spark, rows)).repartition(3)
    model = fit_importance_model(
        docs_df, documents(spark, list(enumerate(target_texts)))
    )
    ranked_df = rank_by_importance(docs_df, model, config)
    return ranked_df.select("row.doc_id", "n_features", "weight", "score", "rank")


@given(st.text("aZ09_@[`{/: \n\x00\x7f\x85É\N{CAT}"), st.integers(1, 12))
def test_chained_checksums_match_crc32_of_joined_ngrams(text, run_bytes):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(batches, "RUN_BYTES", run_bytes)
        actual = [
            checksum
            for _, checksums in HashedNgrams().checksums(text.encode())
            for checksum in checksums
        ]
    assert sorted(actual) == sorted(hash_ngrams(text))


@pytest.mark.parametrize("percent", [0, 5, 100])
def test_weights_scores_and_ranks_match_brute_force(spark, rng, percent):
    rows = [
        (doc_id, generate_text(rng, rng.randint(15, 40)).title())
        for doc_id in range(-20, 300)
    ]
    rows += [*edge_case_rows(rng), rows[0], rows[1], rows[2]]
    target_texts = [generate_text(rng, 50) for _ in range(20)] + [None, ""]
    expected = ranks_by_brute_force(rows, target_texts, percent)
    assert_same_rows(
        ranked(spark, rows, target_texts, ResamplingConfig(percent)), expected
    )


def test_breaks_score_ties_by_lowest_doc_id(spark, rng):
    text = generate_text(rng, 20)
    rows = [(doc_id, text) for doc_id in range(3000)]
    expected = ranks_by_brute_force(rows, [], percent=50)
    assert len({score for *_, score, rank in expected if rank}) < 1400
    assert_same_rows(ranked(spark, rows, [], ResamplingConfig(50)), expected)


def test_resample_selects_rows_similar_to_target_and_preserves_columns(spark, rng):
    rows = [(doc_id, generate_text(rng, 30), "other") for doc_id in range(360)]
    rows += [
        (doc_id, generate_text(rng, 30, TARGET_SYLLABLES), "like")
        for doc_id in range(360, 380)
    ] * 2
    docs_df = with_clashing_columns(documents(spark, rows))
    target_df = documents(spark, [(1, generate_text(rng, 3000, TARGET_SYLLABLES))])
    sampled_df = resample(
        docs_df,
        fit_importance_model(docs_df, target_df),
        ResamplingConfig(percent=5.25),
    )
    assert_same_rows(
        sampled_df.select("lang", "rank"), [("like", rank) for rank in range(1, 22)]
    )
    assert preserves_clashing_columns(
        sampled_df.withColumn("rank", sampled_df["weight"])
    )


@pytest.mark.parametrize("percent", [0, 45, 100])
def test_rows_with_same_id_and_text_are_sampled_without_replacement(
    spark, rng, percent
):
    texts = {doc_id: generate_text(rng, 25) for doc_id in (1, 2, 3, 4, None)}
    rows = [
        (doc_id, texts[doc_id], "en", source) for doc_id in texts for source in "abcd"
    ]
    docs_df = documents(spark, rows).repartition(3)
    sampled_rows = resample(
        docs_df,
        fit_importance_model(docs_df, docs_df.limit(0)),
        ResamplingConfig(percent),
    ).collect()
    expected = ranks_by_brute_force([row[:2] for row in rows], [], percent)
    expected_ranking = sorted((rank, doc_id) for doc_id, *_, rank in expected if rank)
    assert [(row.rank, row.doc_id) for row in sampled_rows] == expected_ranking
    assert len({row[:4] for row in sampled_rows} & set(rows)) == len(sampled_rows)


def test_empty_corpus_returns_no_rows_and_invalid_config_raises(spark):
    assert ranked(spark, [], ["a target"]).isEmpty()
    for factory in (lambda: ResamplingConfig(101), lambda: HashedNgrams(max_words=0)):
        with pytest.raises(ValueError):
            factory()
