"""Test substring deduplication against a brute-force window index. All texts are synthetic."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from graincast.llm import substring_dedup
from graincast.llm.seeds import Winnower
from graincast.llm.substring_dedup import (
    SubstringDedupConfig,
    find_repeats,
    remove_repeats,
    with_word_digest,
)
from tests.llm.corpus import (
    documents,
    preserves_clashing_columns,
    edge_case_rows,
    generate_text,
    with_clashing_columns,
)
from tests.support.tables import assert_same_rows


def tokenize(text):
    return (text or "").encode().split()


def deduplicate_by_brute_force(rows, window_size):
    def get_windows(doc_id, words):
        starts = range(len(words) - window_size + 1 if doc_id is not None else 0)
        return [
            (start, b" ".join(words[start : start + window_size])) for start in starts
        ]

    min_doc_id_by_window = {}
    for doc_id, text in rows:
        for _, window in get_windows(doc_id, tokenize(text)):
            min_doc_id_by_window[window] = min(
                min_doc_id_by_window.get(window, doc_id), doc_id
            )
    for doc_id, text in rows:
        words = tokenize(text)
        for start, window in get_windows(doc_id, words):
            if min_doc_id_by_window[window] < doc_id:
                words[start : start + window_size] = [b""] * window_size
        yield doc_id, b" ".join(filter(None, words))


def assert_equals_brute_force(spark, rows, config):
    deduped_rows = remove_repeats(
        documents(spark, rows).repartition(3), config
    ).collect()
    actual = [(row.doc_id, b" ".join(tokenize(row.text))) for row in deduped_rows]
    assert_same_rows(actual, deduplicate_by_brute_force(rows, config.min_words))


def edited(rng, text, num_edits):
    words = text.split()
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 2)] = generate_text(
            rng, rng.randint(0, 2)
        ).split()
    return " ".join(words)


def test_identical_windows_have_same_seed_regardless_of_position(rng):
    def get_seed_contexts(text):
        (seeds,) = Winnower(50, 16).seeds(text.encode())
        spans = zip(seeds.anchors, seeds.starts, seeds.stops, strict=True)
        return [
            (anchor, b" ".join(seeds.words[a:b]).decode()) for anchor, a, b in spans
        ]

    for _ in range(50):
        window = generate_text(rng, 50)
        ((anchor, _),) = get_seed_contexts(window)
        contexts = get_seed_contexts(
            f"{generate_text(rng, 400)} {window} {generate_text(rng, 400)}"
        )
        assert [
            seed_anchor for seed_anchor, context in contexts if window in context
        ] == [anchor]
        assert len(contexts) < 85


def test_removes_repeated_edits_shared_only_by_later_copies(spark, rng):
    texts = [generate_text(rng, 400) for _ in range(4)]
    for _ in range(60):
        texts.append(edited(rng, rng.choice(texts), rng.randint(0, 4)))
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts, strict=True))
    assert_equals_brute_force(spark, rows, SubstringDedupConfig())


@pytest.mark.parametrize(
    "search",
    [
        SubstringDedupConfig(9, 2, 16),
        SubstringDedupConfig(7, 7),
        SubstringDedupConfig(1),
    ],
)
def test_removes_all_repeats_with_skewed_anchors_and_periodic_texts(spark, rng, search):
    texts = [
        " ".join(rng.choices("ab", [4, 1], k=rng.randint(0, 40))) for _ in range(150)
    ]
    rows = [
        (rng.randrange(100), text)
        for text in [*texts, "a " * 300, "a b " * 99, "a " * 80]
    ]
    assert_equals_brute_force(spark, rows, search)


def test_tile_size_is_bounded_for_duplicates_and_common_phrases(
    spark, rng, monkeypatch
):
    tile_sizes = []
    original_extend = substring_dedup._extend

    def extend_spy(seeds_df, winnower):
        tile_sizes_df = seeds_df.groupBy("anchor").agg(F.count("*") / F.max("tiles"))
        tile_sizes.extend(size for _, size in tile_sizes_df.collect())
        return original_extend(seeds_df, winnower)

    monkeypatch.setattr(substring_dedup, "_extend", extend_spy)
    duplicate = generate_text(rng, 70)
    phrase = generate_text(rng, 45)
    texts = [duplicate] * 400 + [
        f"{generate_text(rng, 20)} {phrase} {generate_text(rng, 20)}"
        for _ in range(400)
    ]
    assert_equals_brute_force(
        spark, list(enumerate(texts)), SubstringDedupConfig(tile_size=32)
    )
    assert 16 < max(tile_sizes) <= 32


def test_repeats_are_maximal_and_remaining_text_is_unchanged(spark, rng):
    long_text = generate_text(rng, 130)
    short_text = generate_text(rng, 49)
    word = "x" * 500
    respaced = long_text.replace(" ", "\t\r\n")
    rows = [
        (1, f"{long_text} one {short_text} {word}1"),
        (2, f" Één\n\n{respaced}\ftwo  {short_text} {word}2"),
        (3, long_text.upper()),
        (4, long_text.replace(" ", "\N{NO-BREAK SPACE}")),
        (5, f"{short_text} {word}2 end"),
    ]
    repeats_df = find_repeats(documents(spark, rows)).select(
        "row.doc_id", "start", "length"
    )
    assert_same_rows(repeats_df, [(2, 1, 130), (5, 0, 50)])
    expected = dict(rows) | {2: f" Één\n\ntwo  {short_text} {word}2", 5: "end"}
    deduped_df = remove_repeats(documents(spark, rows))
    assert dict(deduped_df.select("doc_id", "text").collect()) == expected


def test_handles_edge_case_rows_and_long_near_duplicate(spark, rng):
    rows = edge_case_rows(rng)
    longest = max((text or "" for _, text in rows), key=len)
    passage = generate_text(rng, 60)
    rows += [
        (20_000, edited(rng, longest, 5)),
        (None, longest[:900]),
        (1, f"{passage} {passage}"),
    ]
    assert_equals_brute_force(
        spark, [*rows, (2, passage), (2, passage), (2, "other")], SubstringDedupConfig()
    )


def test_handles_clashing_columns_null_texts_and_empty_input(spark, rng):
    text = generate_text(rng, 60)
    docs = with_clashing_columns(documents(spark, [(1, text), (2, text), (3, None)]))
    deduped_df = remove_repeats(
        docs.withColumns({"passage": F.lit(1), "starts": F.lit(2)})
    )
    assert preserves_clashing_columns(deduped_df)
    assert dict(deduped_df.select("doc_id", "text").collect()) == {
        1: text,
        2: "",
        3: None,
    }
    assert remove_repeats(documents(spark, [])).isEmpty()


def test_word_digest_normalizes_whitespace_at_any_length(spark, rng):
    rows = [*edge_case_rows(rng), (1, "a" + " " * 400_000 + "b\n")]
    digests_df = with_word_digest(documents(spark, rows)).select(
        "n_words", "words_sha256"
    )
    tokenized = [tokenize(text) for _, text in rows]
    assert_same_rows(
        digests_df,
        [(len(words), sha256(b" ".join(words)).hexdigest()) for words in tokenized],
    )
