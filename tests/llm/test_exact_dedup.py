"""Tests for exact deduplication, the digest index and its underlying cuckoo filter."""

import hashlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from graincast.llm import exact_dedup, frames
from graincast.llm.cuckoo import CuckooFilter
from graincast.llm.digest_index import DigestIndex, Shard
from graincast.llm.exact_dedup import (
    drop_exact_duplicates,
    index_keys,
    mark_exact_duplicates,
)
from graincast.sources.literals import create_literal_df
from tests.llm import corpus
from tests.support.tables import assert_same_rows


def random_keys(count, seed):
    return np.random.default_rng(seed).integers(-(2**63), 2**63, count)


def mark_duplicates_by_brute_force(rows):
    ids_by_content = defaultdict(list)
    for doc_id, text in rows:
        ids_by_content[(text or "").encode().lower()].append(doc_id)
    for content, ids in ids_by_content.items():
        canonical_id = max(
            (doc_id for doc_id in ids if doc_id is not None), default=None
        )
        for doc_id in ids:
            yield doc_id, canonical_id, len(
                ids
            ), doc_id == canonical_id, hashlib.sha256(content).hexdigest()


def test_cuckoo_filter_has_no_false_negatives_and_few_false_positives():
    keys = random_keys(20_000, 1)
    cuckoo = CuckooFilter(CuckooFilter.holding(np.r_[keys, keys[:5000]]).to_bytes())
    assert (cuckoo.count(keys[:5000]) >= 2).all()
    cuckoo.delete(keys[:10_000])
    assert cuckoo.count(np.r_[keys[:5000], keys[10_000:]]).all()
    assert (
        np.count_nonzero(cuckoo.count(np.r_[keys[5000:10_000], random_keys(20_000, 2)]))
        < 15
    )


def test_cuckoo_filter_reaches_90_percent_load_before_reporting_overflow():
    cuckoo = CuckooFilter(bytes(2 * 4096))
    keys = random_keys(4100, 3)
    assert cuckoo.insert(keys[:3700]) and cuckoo.count(keys[:3700]).all()
    assert not cuckoo.insert(keys[3700:])


def test_index_tracks_inserts_and_deletes_across_resizes(spark, tmp_path):
    def create_keys_df(keys):
        return create_literal_df(spark, [(key,) for key in keys], "key bigint")

    def probe_keys(index, min_count):
        return {
            row.key for row in index.probe(create_keys_df(keys), min_count).collect()
        }

    def get_size_bytes(index):
        return index.filters.agg(F.sum(F.length("slots"))).first()[0]

    keys = random_keys(600, 4).tolist()
    initial_index = DigestIndex.build(create_keys_df(keys[:2]), shards=4)
    resized_index = initial_index.insert(create_keys_df(keys[1:500] + [keys[2]] * 1000))
    assert get_size_bytes(resized_index) > 20 * get_size_bytes(initial_index)
    assert (probe_keys(resized_index, 1), probe_keys(resized_index, 2)) == (
        set(keys[:500]),
        {keys[1], keys[2]},
    )

    resized_index.delete(create_keys_df([keys[1], keys[2], *keys[300:] * 2])).save(
        tmp_path / "index"
    )
    reloaded_index = DigestIndex.load(spark, tmp_path / "index")
    assert (probe_keys(reloaded_index, 1), probe_keys(reloaded_index, 2)) == (
        set(keys[:300]),
        {keys[2]},
    )
    assert probe_keys(initial_index, 1) == set(keys[:2])


def test_shard_admit_upserts_resizes_and_uses_filter_to_detect_duplicates(monkeypatch):
    keys = np.sort(random_keys(3000, 5))
    shard = Shard()
    filter_sizes = set()
    for stop in range(100, 3001, 100):
        shard.admit(keys[:stop], np.ones(stop, int))
        filter_sizes.add(len(shard.filter.to_bytes()))
    assert len(filter_sizes) >= 4
    assert np.count_nonzero(np.frombuffer(shard.filter.to_bytes(), "<u2")) == 3000
    assert +shard.superseded == {
        key: 29 - i // 100 for i, key in enumerate(keys[:2900])
    }

    monkeypatch.setattr(
        CuckooFilter, "count", lambda _, lookup_keys: np.zeros(len(lookup_keys), int)
    )
    stubbed_shard = Shard()
    stubbed_shard.admit(keys, np.full(3000, 2))
    assert not stubbed_shard.superseded


def test_index_admit_supersedes_earlier_occurrences_and_ignores_null_keys(spark):
    def create_keys_df(*keys):
        return create_literal_df(spark, [(key,) for key in keys], "key bigint")

    a, b, c = random_keys(3, 6).tolist()
    first_index, superseded_df = DigestIndex.empty(spark, shards=2).admit(
        create_keys_df(a, *[b] * 500, None, None)
    )
    assert superseded_df.collect() == [(b, 499)]
    second_index, superseded_df = first_index.delete(create_keys_df(b, None)).admit(
        create_keys_df(a, b, c)
    )
    assert superseded_df.collect() == [(a, 1)]
    assert_same_rows(
        second_index.probe(create_keys_df(a, b, c, None)), [(a,), (b,), (c,)]
    )
    assert second_index.probe(create_keys_df(a, b, c), at_least=2).isEmpty()


@pytest.mark.parametrize("at_scale", [False, True])
def test_deduplication_matches_brute_force(spark, rng, monkeypatch, request, at_scale):
    if at_scale:
        # Force hash collisions with 3-bit keys so that only the text can distinguish documents.
        monkeypatch.setattr(
            exact_dedup, "_key", lambda digest: frames.hash_bits(3, digest) * 2**20
        )
        monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", 0)
        request.getfixturevalue("many_partitions")
    long_text = corpus.generate_text(rng, 50_000)
    texts = [
        "Straße",
        "STRAßE",
        "STRASSE",
        "É",
        "é",
        "é ",
        long_text,
        long_text.upper(),
        long_text + ".",
    ]
    rows = [*corpus.edge_case_rows(rng), *enumerate([*texts, *["same"] * 50])]
    rows += [(None, "SAME"), (3, "same")]
    docs_df = corpus.with_clashing_columns(corpus.documents(spark, rows))

    expected = list(mark_duplicates_by_brute_force(rows))
    assert_same_rows(mark_exact_duplicates(docs_df), expected)
    deduplicated_df = drop_exact_duplicates(docs_df)
    assert_same_rows(
        deduplicated_df.select("doc_id"),
        {row[4]: (row[1],) for row in expected}.values(),
    )
    assert deduplicated_df.columns == docs_df.columns


def test_marks_duplicates_with_incrementally_updated_index(spark):
    old_rows = [(1, "a"), (2, "A"), (3, "b")]
    new_rows = [(4, "B"), (5, "c")]
    index = DigestIndex.build(index_keys(corpus.documents(spark, old_rows)), shards=2)
    index = index.delete(index_keys(corpus.documents(spark, old_rows[:1])))
    index = index.insert(index_keys(corpus.documents(spark, new_rows)))
    current_rows = old_rows[1:] + new_rows
    assert_same_rows(
        mark_exact_duplicates(corpus.documents(spark, current_rows), index),
        mark_duplicates_by_brute_force(current_rows),
    )


def test_empty_input_returns_no_rows(spark):
    docs_df = corpus.documents(spark, [])
    assert (
        mark_exact_duplicates(docs_df).collect()
        == drop_exact_duplicates(docs_df).collect()
        == []
    )
