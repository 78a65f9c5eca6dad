"""Tests for weakly supervised toxicity detection. The abusive texts and slurs are synthetic."""

import math
import random
import re
from fnmatch import fnmatchcase
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from graincast.llm.label_model import fit_label_model
from graincast.llm.terms import find_discriminative_terms
from graincast.llm.toxicity import fit_toxicity_classifier
from graincast.llm.voters import LEXICONS, PATTERNS, Voters
from graincast.sources.literals import create_literal_df
from tests.llm import corpus
from tests.support.tables import assert_same_rows

LEXICON_WORDS = ["idiot", "jerk", "dumb", "vile", "crap", "shut up"]
SYNTHETIC_TOXIC_WORDS = [f"zgrux{suffix}" for suffix in "a e i o u an en on".split()]


def generate_examples(rng, count, toxic_terms):
    """Generate ``(doc_id, text)`` rows in which every fifth text contains three toxic terms."""
    texts = [corpus.generate_text(rng, rng.randint(20, 120)) for _ in range(count)]
    for i in range(0, count, 5):
        texts[i] += f" {', '.join(rng.choices(toxic_terms, k=3))}."
    return list(enumerate(texts))


def compute_accuracy(spark, classifier, rows):
    scored_rows = (
        corpus.documents(spark, rows).select("doc_id", classifier.score()).collect()
    )
    return np.mean(
        [(score >= 0.5) == (doc_id % 5 == 0) for doc_id, score in scored_rows]
    )


@pytest.fixture(scope="module")
def seeded(spark):
    rng = random.Random(3)
    rows = [
        *generate_examples(rng, 500, SYNTHETIC_TOXIC_WORDS),
        *corpus.edge_case_rows(rng),
    ]
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(150)]
    labels += [labels[0], (None, 1), (151, None), (10_000, 0), (99_999, 1)]
    return fit_toxicity_classifier(
        corpus.with_clashing_columns(corpus.documents(spark, rows)),
        corpus.with_clashing_columns(
            create_literal_df(spark, labels, "doc_id bigint, toxic int")
        ),
        sample_per_class=100,
    )


def test_learns_out_of_lexicon_stem_from_seed_labels(spark, seeded, rng):
    assert "zgrux*" in seeded.voters.terms
    assert (
        compute_accuracy(
            spark, seeded, generate_examples(rng, 200, ["Zgruxling", "zgruxy"])
        )
        >= 0.98
    )


def test_generalizes_beyond_voter_terms_without_labels(spark, rng):
    docs = corpus.documents(
        spark, generate_examples(rng, 1000, [*LEXICON_WORDS, "zgruxa"])
    )
    classifier = fit_toxicity_classifier(docs)
    assert (
        compute_accuracy(spark, classifier, generate_examples(rng, 200, LEXICON_WORDS))
        >= 0.96
    )
    assert "zgruxa" in set(classifier.features.terms) - set(classifier.voters.terms)


def test_learns_toxicity_matched_only_by_patterns(spark, rng):
    def generate_masked_and_all_caps_terms(count):
        words = [
            word
            for word in corpus.generate_text(rng, 9 * count).split()
            if word.isalpha()
        ]
        all_caps = [
            f"{a} {b}!!".upper() for a, b in pairwise(words) if min(len(a), len(b)) > 2
        ]
        return [f"{word[0]}**{word[-3:]}" for word in words[:count]] + all_caps[:count]

    def add_distractors(rows):
        return [(n, f"{' '.join('abdefijklmnoprstuv')} {text}") for n, text in rows]

    docs = corpus.documents(
        spark,
        add_distractors(
            generate_examples(rng, 500, generate_masked_and_all_caps_terms(500))
        ),
    )
    labels_df = docs.selectExpr("doc_id", "int(doc_id % 5 = 0) AS toxic")
    classifier = fit_toxicity_classifier(docs, labels_df)
    assert (
        compute_accuracy(
            spark,
            classifier,
            add_distractors(
                generate_examples(rng, 500, generate_masked_and_all_caps_terms(500))
            ),
        )
        >= 0.99
    )


def test_patterns_unseen_in_training_count_like_lexicon_terms(spark, seeded):
    docs = corpus.documents(
        spark, [(1, "Nobody likes you. Drop dead. I will find you.")]
    )
    assert seeded.drop_toxic(docs).isEmpty()


def test_discriminative_terms_are_not_truncated(spark):
    toxic_terms = [f"{i:04}" for i in range(2500)]
    rows = [(" ".join(toxic_terms), 1.0), ("fine " * 10, 0.0)] * 12
    rows += [(" ".join(f"w{i:04}" for i in range(2500)), 0.0)] * 40
    terms = find_discriminative_terms(
        create_literal_df(spark, rows, "text string, chance double")
    )
    assert set(toxic_terms) <= set(terms)


def test_scores_match_reference_implementation(spark, seeded, rng):
    terms = seeded.features.terms
    num_voter_terms = len(seeded.voters.terms)

    def reference_score(text):
        words = re.findall("[a-z0-9]+", text.lower())
        term_ids = (
            [n for n, term in enumerate(terms) if fnmatchcase(word, term)]
            for word in words
        )
        term_counts = np.bincount(
            [ids[0] for ids in term_ids if ids], minlength=len(terms)
        )
        pattern_counts = np.array(
            [len(re.findall(pattern, text)) for pattern in PATTERNS.values()]
        )
        pooled_count = (
            term_counts[:num_voter_terms].sum()
            + pattern_counts @ seeded.features.is_trusted
        )
        rates = np.sqrt(
            np.r_[term_counts, pattern_counts, pooled_count] * 100 / (len(words) + 100)
        )
        margin = (
            seeded.bias
            + seeded.weights @ np.r_[rates, pattern_counts > 0, pooled_count > 1]
        )
        return 1 / (1 + math.exp(-margin))

    rows = generate_examples(
        rng, 100, [*LEXICON_WORDS, *SYNTHETIC_TOXIC_WORDS, "f**k", "GO AWAY!!"]
    )
    scored_df = corpus.documents(spark, rows).select("doc_id", seeded.score())
    assert_same_rows(
        scored_df, [(doc_id, reference_score(text)) for doc_id, text in rows]
    )


def test_keeps_edge_case_rows_and_detects_toxicity_at_end_of_long_text(
    spark, seeded, rng
):
    clean_rows = corpus.edge_case_rows(rng)
    toxic_row = (
        1,
        " ".join([corpus.generate_text(rng, 30_000), *SYNTHETIC_TOXIC_WORDS * 150]),
    )
    docs = corpus.with_clashing_columns(
        corpus.documents(spark, [*clean_rows, toxic_row])
    )
    filtered_df = seeded.drop_toxic(docs)
    assert_same_rows(filtered_df.select("doc_id", "text"), clean_rows)
    assert (
        filtered_df.columns == docs.columns
        and "Exchange" not in corpus.get_physical_plan(filtered_df)
    )


def test_classifier_fit_on_empty_corpus_drops_nothing(spark):
    docs = corpus.documents(spark, [(1, "ba ko"), (2, None)])
    classifier = fit_toxicity_classifier(docs.limit(0))
    assert classifier.drop_toxic(docs).count() == 2
    assert classifier.drop_toxic(docs.limit(0)).collect() == []


def test_voters_match_whole_words_stems_and_patterns():
    voters = Voters(LEXICONS, PATTERNS)
    texts = [
        "",
        "A skilled, stable scrapbook.",
        "\N{LEFT DOUBLE QUOTATION MARK}IDIOTS! Shut up.",
    ]
    votes = voters.unpack(voters.vote(pa.array(texts)))
    fired = [list(np.array(voters.names)[row]) for row in votes]
    assert fired == [[], [], ["name_calling", "dismissal", "dense"]]


def test_label_model_recovers_accuracies_and_correlated_voter_without_labels():
    np_rng = np.random.default_rng(0)
    y_true = np_rng.random(100_000) < 0.2
    rates = [(0.02, 0.8), (0.05, 0.7), (0.01, 0.6), (0.03, 0.9), (0.1, 0.4), (0.3, 0.3)]
    votes = [
        np_rng.random(len(y_true)) < np.where(y_true, tpr, fpr) for fpr, tpr in rates
    ]
    correlated_votes = votes[4] ^ (np_rng.random(len(y_true)) < 0.05)
    votes = np.column_stack([*votes, correlated_votes])
    patterns, counts = np.unique(votes, axis=0, return_counts=True)

    model = fit_label_model(patterns, counts, np.full(len(counts), np.nan))
    assert model.prior == pytest.approx(0.2, abs=0.01)
    assert model.accuracies == pytest.approx(
        [y_true[fired].mean() for fired in votes.T], abs=0.03
    )
    assert model.parents[6] == 4 or model.parents[4] == 6
    assert model.correlations[4, 6] > 0.7 and abs(model.correlations[0, 1]) < 0.05
    assert np.mean((model.posterior(votes) > 0.5) == y_true) > 0.97
