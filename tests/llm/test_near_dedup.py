"""Test SimHash near-duplicate grouping against brute-force pairwise comparison."""

import re
from itertools import combinations, pairwise

import numpy as np
import pytest
import xxhash

from graincast.llm.anchors import choose_block_count, partition_bits, link_fingerprints
from graincast.llm.components import EDGE_SCHEMA, component_roots
from graincast.llm.near_dedup import drop_near_duplicates, mark_near_duplicates
from graincast.sources.literals import create_literal_df
from tests.llm import corpus
from tests.support.tables import assert_same_rows


def fingerprint(text):
    words = re.findall(
        r"[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles], "u8"
    )
    return sum(
        2**bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes >> bit & 1) > len(hashes)
    )


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def find_pairs_within_hamming_distance(values, distance):
    return [
        (a, b)
        for a, b in combinations(values, 2)
        if ((a ^ b) % 2**64).bit_count() <= distance
    ]


def flip_random_bits(rng, value, num_bits):
    flipped = value % 2**64 ^ sum(2**bit for bit in rng.sample(range(64), num_bits))
    return (flipped + 2**63) % 2**64 - 2**63


@pytest.mark.parametrize(
    ("distance", "blocks"), [(0, 1), (3, 2), (4, 3), (4, 2), (7, 8)]
)
def test_blocks_partition_all_bits_and_every_value_has_an_anchor(distance, blocks):
    bit_blocks = partition_bits(distance, blocks)
    assert [bit for block in bit_blocks for bit in block.checks()] == list(range(64))
    assert sum(block.threshold + 1 for block in bit_blocks) == distance + 1
    assert all(
        masks[0].bit_count() <= 1
        for block in bit_blocks
        for masks in block.ways_to_anchors()
    )


def test_large_corpus_uses_wider_blocks():
    assert [choose_block_count(4, size) for size in (0, 10**8, 10**10)] == [3, 3, 2]
    assert [
        round(sum(block.copies for block in partition_bits(4, n))) for n in (3, 2)
    ] == [39, 235]


@pytest.mark.parametrize(
    ("distance", "blocks", "tile_size"),
    [(4, None, 2048), (4, None, 16), (4, 2, 64), (1, None, 64)],
)
def test_fingerprint_components_match_brute_force(
    spark, rng, configure, distance, blocks, tile_size
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "333"})
    centres = [rng.getrandbits(64) - 2**63 for _ in range(400)]
    values = {
        *centres,
        *(
            flip_random_bits(rng, centre, distance + n % 2)
            for n, centre in enumerate(centres)
        ),
    }
    values |= {
        0,
        -1,
        *(flip_random_bits(rng, centres[0], rng.randint(1, 5)) for _ in range(300)),
    }
    fingerprints_df = create_literal_df(
        spark, [(value,) for value in values], "fingerprint bigint"
    )
    edges = link_fingerprints(fingerprints_df, distance, blocks, tile_size).collect()
    assert find_connected_components(values, edges) == find_connected_components(
        values, find_pairs_within_hamming_distance(values, distance)
    )


def test_component_roots_handles_long_path_with_small_edge_limit(spark, rng, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "5"})
    nodes = rng.sample(range(-500, 500), 260)
    edges = [
        *pairwise(nodes[:200]),
        *((nodes[200], node) for node in nodes[200:250] * 2),
    ]
    roots_df = component_roots(
        create_literal_df(spark, edges, EDGE_SCHEMA), edges_in_memory=5
    )
    expected = find_connected_components(nodes, edges).items()
    assert_same_rows(
        roots_df, [(node, root) for node, root in expected if node != root]
    )


def test_groups_match_brute_force_and_dedup_keeps_one_document_per_group(spark, rng):
    rows, words = corpus.edge_case_rows(rng), corpus.generate_text(rng, 1500).split()
    for i in range(40):
        words[rng.randrange(len(words))] = "edited"
        rows.append((100 - i, " ".join(words)))
    texts = [
        "A b",
        "a\vB",
        "a\N{NO-BREAK SPACE}b",
        "é \N{CAT} é",
        "a b c d",
        "a b c d e",
    ]
    rows += enumerate([*texts, "a " * 9])

    fingerprints = [fingerprint(text) for _, text in rows]
    roots = find_connected_components(
        fingerprints, find_pairs_within_hamming_distance(set(fingerprints), 4)
    )
    expected = []
    for (doc_id, _), simhash in zip(rows, fingerprints, strict=True):
        ids = [
            row[0]
            for row, other in zip(rows, fingerprints, strict=True)
            if roots[other] == roots[simhash]
        ]
        min_id = min(
            (member_id for member_id in ids if member_id is not None), default=None
        )
        expected.append((doc_id, f"{simhash:016x}", min_id, len(ids)))

    docs = corpus.with_clashing_columns(corpus.documents(spark, rows))
    assert_same_rows(mark_near_duplicates(docs), expected)
    assert any((value ^ root).bit_count() > 4 for value, root in roots.items())
    deduped_df = drop_near_duplicates(docs)
    assert_same_rows(deduped_df.select("doc_id"), {(row[2],) for row in expected})
    assert deduped_df.columns == docs.columns and corpus.preserves_clashing_columns(
        deduped_df
    )


def test_empty_input_returns_no_rows(spark):
    docs = corpus.documents(spark, [])
    assert (
        mark_near_duplicates(docs).collect()
        == drop_near_duplicates(docs).collect()
        == []
    )
