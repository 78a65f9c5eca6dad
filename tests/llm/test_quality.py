"""Tests for the quality classifier and its boosted trees, using deliberately corrupted texts."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from graincast.llm.boosting import BoostingConfig, fit_forest
from graincast.llm.quality import document_statistics, fit_quality_classifier
from graincast.llm.training import labelled_sample
from graincast.sources.literals import create_literal_df
from tests.llm import corpus

CORRUPTIONS = [
    lambda words: "!! ".join(words).upper(),
    lambda words: " | ".join(words),
    lambda words: " ".join(words[:3] * len(words)),
    lambda words: "\n".join(words),
]


def generate_examples(rng, count):
    """Generate ``(doc_id, text)`` rows in which every third text is corrupted."""
    texts = [corpus.generate_text(rng, rng.randint(20, 200)) for _ in range(count)]
    texts[::3] = [rng.choice(CORRUPTIONS)(text.split()) for text in texts[::3]]
    return list(enumerate(texts))


def make_labels_df(spark, rows):
    return create_literal_df(spark, rows, "doc_id bigint, quality int")


def test_document_statistics_match_hand_computed_values():
    stats = document_statistics(
        pa.array(["skipped", "", "Go go go!\n\né 1.\né 1.", " "])[1:]
    )
    expected = {
        "characters": 20,
        "upper_case_share": 1 / 20,
        "non_ascii_share": 2 / 20,
        "words": 7,
        "longest_word": 3,
        "plain_word_share": 4 / 7,
        "distinct_word_share": 5 / 7,
        "top_word_share": 2 / 7,
        "repeated_pair_share": 1 / 7,
        "lines": 3,
        "repeated_line_share": 1 / 3,
        "repeated_character_share": 4 / 17,
    }
    assert {name: stats[name][1] for name in expected} == pytest.approx(expected)
    assert not any(values[0] for values in stats.values())


def test_histogram_split_matches_exhaustive_search():
    np_rng = np.random.default_rng(4)
    for _ in range(20):
        rows, labels = np_rng.integers(8, size=(400, 4)), np_rng.integers(2, size=400)
        weights = np_rng.uniform(0.5, 1.5, 400)
        forest = fit_forest(
            rows.astype(float), labels, weights, BoostingConfig(trees=1, depth=1)
        )
        prior = 1 / (1 + np.exp(-forest.base_margin))
        norm_weights = weights / weights.mean()
        gradients, hessians = norm_weights * (prior - labels), norm_weights * prior * (
            1 - prior
        )
        gains = {
            (feature, value + 0.5): sum(
                gradients[mask].sum() ** 2 / (hessians[mask].sum() + 1)
                for mask in (rows[:, feature] <= value, rows[:, feature] > value)
            )
            for feature, value in np.ndindex(4, 7)
        }
        assert (forest.features[0, 0], forest.thresholds[0, 0]) == max(
            gains, key=gains.get
        )


def test_forest_learns_interaction_and_matches_recursive_traversal():
    rows = np.random.default_rng(0).random((3000, 3))
    labels = ((rows[:, 0] > 0.3) ^ (rows[:, 1] > 0.6)).astype(int)
    forest = fit_forest(
        rows[:2000], labels[:2000], np.ones(2000), BoostingConfig(trees=30, depth=3)
    )
    assert np.mean((forest.probabilities(rows[2000:]) > 0.5) == labels[2000:]) > 0.97

    def traverse_tree(row, tree, node=0):
        if node >= 7:
            return forest.leaves[tree, node - 7]
        goes_right = row[forest.features[tree, node]] > forest.thresholds[tree, node]
        return traverse_tree(row, tree, 2 * node + (2 if goes_right else 1))

    margins = np.array(
        [sum(traverse_tree(row, tree) for tree in range(30)) for row in rows[:50]]
    )
    expected = 1 / (1 + np.exp(-forest.base_margin - margins))
    assert forest.probabilities(rows[:50]) == pytest.approx(expected)


def test_held_out_accuracy_with_edge_cases_in_train_and_test_sets(spark, rng):
    edge_cases = corpus.edge_case_rows(rng)
    labels = [(doc_id, int(doc_id % 3 > 0)) for doc_id in range(300)]
    labels += [labels[0], (None, 1), (300, None), (10_000, 0), (10_007, 1), (99_999, 1)]
    train_df = corpus.with_clashing_columns(
        corpus.documents(spark, generate_examples(rng, 301) + edge_cases)
    )
    classifier = fit_quality_classifier(train_df, make_labels_df(spark, labels))

    test_df = corpus.with_clashing_columns(
        corpus.documents(spark, generate_examples(rng, 150) + edge_cases)
    )
    scored_rows = test_df.select("doc_id", classifier.score()).collect()
    scores = dict(scored_rows)
    assert (
        sum((scores[doc_id] >= 0.7) == (doc_id % 3 > 0) for doc_id in range(150)) >= 147
    )
    assert len(scored_rows) == 150 + len(edge_cases) and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert scores[10_000] == scores[10_001] and scores[10_005] == scores[10_006]


@pytest.mark.parametrize(("labels", "side"), [([], 0), ([(1, 1)], 1), ([(1, 0)], -1)])
def test_handles_empty_or_single_class_labels(spark, labels, side):
    docs = corpus.documents(spark, [(1, "ba ko")])
    score_col = fit_quality_classifier(docs, make_labels_df(spark, labels)).score()
    assert np.sign(docs.select(score_col).first()[0] - 0.5) == side
    assert docs.limit(0).select(score_col).collect() == []


def test_labelled_sample_is_capped_per_class_and_reweighted(spark):
    docs = spark.range(5000).selectExpr(
        "id AS doc_id", "'x' AS text", "int(id < 20) AS label"
    )
    sample_df = labelled_sample(docs, docs, F.col("text"), per_class=100)
    majority, minority = sorted(
        sample_df.groupBy("label").agg(F.count("*"), F.sum("weight")).collect()
    )
    assert 70 <= majority[1] <= 100 and majority[2] == pytest.approx(4980)
    assert minority == (1, 20, 20)
