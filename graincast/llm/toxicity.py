"""A toxicity classifier trained by weak supervision (Ratner et al. 2016).

1. Lexicon and regex labelling functions (voters) are applied to every document. Optional seed
   labels are used to mine additional lexicons from the corpus.
2. Spark counts the vote combinations over the whole corpus. From these counts a generative label
   model estimates the voters' accuracies and correlations.
3. A logistic regression is trained on that model's posterior labels. Its features are terms and
   regex matches rather than votes, so it also learns co-occurring terms that no voter covers.

Fitting applies the voters to the corpus once, and scoring is one more pass without a shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graincast.errors import InputError
from graincast.llm.batches import group_into_lists, map_texts, sanitize_utf8
from graincast.llm.label_model import LabelModel, fit_label_model
from graincast.llm.terms import (
    find_terms,
    find_discriminative_terms,
    deduplicate_by_minhash,
)
from graincast.llm.training import labelled_sample, logistic
from graincast.llm.voters import LEXICONS, PATTERNS, Voters
from graincast.sources.literals import create_literal_df
from graincast.sources.scratch import materialize

# The label model uses one row per distinct (votes, label) pair. Exceeding this limit is an error.
MAX_VOTE_SETS = 2**22
# Mined terms are split round-robin across this many voters so their agreement can be measured.
_MINED_VOTERS = 6
# A term's feature is the square root of its count per this many words. The same number is added
# to the text length for smoothing.
_RATE_WORDS = 100
_LASSO, _RIDGE, _DESCENT_STEPS = 0.05, 0.01, 1500

# The training sample is drawn evenly from these strata, so rare document types are represented.
_NO_VOTES, _OVERRULED, _LIKELY_TOXIC, _KNOWN_CLEAN, _KNOWN_TOXIC = range(5)


@dataclass(frozen=True)
class TextFeatures:
    """Sparse text features: one per term, two per pattern, and two that pool the voters' matches.

    ``terms`` starts with the voters' lexicon terms. Patterns flagged in ``is_trusted`` are pooled
    with them, so a pattern unseen in training still contributes as much as an average lexicon term.
    """

    terms: list[str]
    voters: Voters
    is_trusted: np.ndarray

    def __len__(self) -> int:
        return len(self.terms) + 2 * (len(self.is_trusted) + 1)

    def entries(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return non-zero entries in COO format (text, feature, value), sorted by text index."""
        hits = find_terms(texts, self.terms)
        matches = self.voters.pattern_matches(texts)
        scales = _RATE_WORDS / (hits.words_per_text + _RATE_WORDS)
        term_rows, term_ids, term_counts = hits.uses()
        lexicon_counts = hits.count(np.arange(len(self.terms)) < len(self.voters.terms))
        pooled_counts = lexicon_counts + matches[:, self.is_trusted].sum(axis=1)
        rates = np.sqrt(np.column_stack([matches, pooled_counts]) * scales[:, None])
        dense = np.column_stack([rates, matches > 0, pooled_counts > 1])
        dense_rows, dense_cols = np.nonzero(dense)

        rows = np.r_[term_rows, dense_rows]
        features = np.r_[term_ids, len(self.terms) + dense_cols]
        values = np.r_[
            np.sqrt(term_counts * scales[term_rows]), dense[dense_rows, dense_cols]
        ]
        order = np.argsort(rows, kind="stable")
        return rows[order], features[order], values[order]

    def as_lists(self, texts: pa.Array) -> pa.Array:
        """Return a list of (feature, value) entries for each text."""
        rows, features, values = self.entries(texts)
        entries = pa.StructArray.from_arrays([features, values], ["feature", "value"])
        return group_into_lists(rows, entries, len(texts))


@dataclass(frozen=True)
class ToxicityClassifier:
    """A linear classifier, with the voters and label model used to train it."""

    voters: Voters
    label_model: LabelModel
    features: TextFeatures
    weights: np.ndarray
    bias: float

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that a text is toxic. Null and empty texts get the lowest score.

        The score depends only on the text, which is never truncated, so identical texts score
        equally. Other columns are unaffected.
        """
        return map_texts(text, self._probabilities, "double")

    def drop_toxic(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the rows of ``docs`` that score below the threshold, unchanged."""
        return docs.filter(self.score() < threshold)

    def _probabilities(self, texts: pa.Array) -> pa.Array:
        rows, features, values = self.features.entries(texts)
        margins = np.bincount(rows, values * self.weights[features], len(texts))
        return pa.array(logistic(self.bias + margins))


def fit_toxicity_classifier(
    docs: DataFrame,
    labels: DataFrame | None = None,
    *,
    lexicons: Mapping[str, Sequence[str]] = LEXICONS,
    patterns: Mapping[str, str] = PATTERNS,
    sample_per_class: int = 4000,
) -> ToxicityClassifier:
    """Fit on ``docs`` and optional seed ``labels`` with ``doc_id`` and ``toxic`` (0 or 1).

    Votes are counted over all documents. Lexicon mining and classifier training each use at most
    ``sample_per_class`` documents per class, and each keep every discriminative term they find.

    Null text is treated as empty. Null ids and labels are ignored, and a duplicate id is sampled
    once. Either DataFrame may be empty. Without any toxic signal, every text scores below 0.5.

    Raises:
        InputError: If the corpus has more than ``MAX_VOTE_SETS`` distinct vote combinations.
    """
    if labels is None:
        labels = docs.select("doc_id", F.lit(0).alias("toxic")).filter("false")
    seeds = labels.select(
        "doc_id", F.col("toxic").cast("boolean").cast("int").alias("label")
    )
    mined_lexicons = _mine_lexicons(docs, seeds, sample_per_class)
    voters = Voters({**lexicons, **mined_lexicons}, patterns)

    vote_mask = map_texts("text", lambda texts: pa.array(voters.vote(texts)), "bigint")
    doc_votes = docs.select("doc_id", vote_mask.alias("votes")).join(
        seeds, "doc_id", "left"
    )
    label_model, strata = _aggregate_weak_labels(materialize(doc_votes), voters)

    def predict_posterior(texts: pa.Array) -> pa.Array:
        return pa.array(label_model.posterior(voters.unpack(voters.vote(texts))))

    sample = labelled_sample(docs, strata, sanitize_utf8("text"), sample_per_class)
    stratum = F.col("label")
    seed_label = F.when(stratum == _KNOWN_TOXIC, 1.0).when(stratum == _KNOWN_CLEAN, 0.0)
    soft_label = F.coalesce(seed_label, map_texts("text", predict_posterior, "double"))
    sample = materialize(
        sample.withColumnRenamed("value", "text").withColumn("chance", soft_label)
    )
    terms = list(
        dict.fromkeys(
            voters.terms + find_discriminative_terms(deduplicate_by_minhash(sample))
        )
    )
    features = TextFeatures(
        terms, voters, label_model.accuracies[voters.pattern_voters] >= 0.5
    )
    return ToxicityClassifier(
        voters, label_model, features, *_fit_logistic(sample, features)
    )


def _mine_lexicons(
    docs: DataFrame, seeds: DataFrame, per_class: int
) -> dict[str, list[str]]:
    """Build lexicons from discriminative terms that rank in the top two for multiple toxic seeds.

    This excludes harmless words that only co-occur with stronger terms.
    """
    sample = labelled_sample(docs, seeds, sanitize_utf8("text"), per_class)
    examples = sample.select("value", F.col("label").cast("double")).toDF(
        "text", "chance"
    )
    examples = materialize(deduplicate_by_minhash(examples))
    terms = find_discriminative_terms(examples)

    def find_term_ids(texts: pa.Array) -> pa.Array:
        text_indices, term_ids, _ = find_terms(texts, terms).uses()
        return group_into_lists(text_indices, pa.array(term_ids), len(texts))

    top_terms = F.explode(
        F.slice(map_texts("text", find_term_ids, "array<bigint>"), 1, 2)
    )
    counts = (
        examples.filter("chance = 1")
        .select(top_terms.alias("place"))
        .groupBy("place")
        .count()
    )
    selected_terms = [
        terms[row.place] for row in sorted(counts.filter("count > 1").collect())
    ]
    n_voters = min(len(selected_terms), _MINED_VOTERS)
    return {
        f"mined_{index}": selected_terms[index::n_voters] for index in range(n_voters)
    }


def _aggregate_weak_labels(
    doc_votes: DataFrame, voters: Voters
) -> tuple[LabelModel, DataFrame]:
    """Return the fitted label model and a DataFrame of ``doc_id`` and stratum (as ``label``)."""
    counts = (
        doc_votes.groupBy("votes", "label").count().limit(MAX_VOTE_SETS + 1).toArrow()
    )
    if len(counts) > MAX_VOTE_SETS:
        raise InputError(
            f"The voters combine in over {MAX_VOTE_SETS} ways. Merge some of them."
        )
    counts = counts.sort_by([("votes", "ascending"), ("label", "ascending")])
    votes = counts["votes"].to_numpy()
    seed_labels = counts["label"].cast(pa.float64()).to_numpy()
    model = fit_label_model(
        voters.unpack(votes), counts["count"].to_numpy(), seed_labels
    )

    bitmasks = np.unique(votes)
    rows = zip(
        bitmasks.tolist(),
        model.posterior(voters.unpack(bitmasks)).tolist(),
        strict=True,
    )
    # There are at most 2 ** MAX_VOTERS vote combinations.
    posteriors = F.broadcast(
        create_literal_df(doc_votes.sparkSession, rows, "votes bigint, chance double")
    )
    stratum = (
        F.when(F.col("label") == 1, _KNOWN_TOXIC)
        .when(F.col("votes") == 0, _NO_VOTES)
        .when(F.col("label") == 0, _KNOWN_CLEAN)
        .when(F.col("chance") >= 0.5, _LIKELY_TOXIC)
        .otherwise(_OVERRULED)
    )
    return model, doc_votes.join(posteriors, "votes").select(
        "doc_id", stratum.alias("label")
    )


def _fit_logistic(
    sample: DataFrame, features: TextFeatures
) -> tuple[np.ndarray, float]:
    """Fit non-negative weights and a bias to soft labels by accelerated projected gradient."""
    entries = map_texts(
        "text", features.as_lists, "array<struct<feature: bigint, value: double>>"
    )
    table = sample.select(
        "label", "rank", "weight", "chance", entries.alias("entries")
    ).toArrow()
    table = table.sort_by([("label", "ascending"), ("rank", "ascending")])
    entry_lists = table["entries"].combine_chunks()
    flat_entries = pc.list_flatten(entry_lists)

    # Append one row for an empty, non-toxic text and one feature for the bias.
    n_rows, bias_index = len(table) + 1, len(features)
    targets = np.r_[table["chance"].to_numpy(), 0]
    row_weights = table["weight"].to_numpy()
    row_weights = np.r_[row_weights * len(row_weights) / max(row_weights.sum(), 1), 1]
    rows = np.r_[pc.list_parent_indices(entry_lists).to_numpy(), np.arange(n_rows)]
    cols = np.r_[flat_entries.field("feature").to_numpy(), np.full(n_rows, bias_index)]
    values = np.r_[flat_entries.field("value").to_numpy(), np.ones(n_rows)]

    is_coef = np.arange(bias_index + 1) != bias_index
    curvatures = (
        np.bincount(cols, values * (row_weights * np.bincount(rows, values))[rows]) / 4
    )
    weights = lookahead = np.zeros(bias_index + 1)
    for step in range(_DESCENT_STEPS):
        errors = row_weights * (
            logistic(np.bincount(rows, values * lookahead[cols])) - targets
        )
        grad = np.bincount(cols, values * errors[rows]) + is_coef * (
            _LASSO + _RIDGE * lookahead
        )
        updated = np.maximum(
            lookahead - grad / (curvatures + _RIDGE), np.where(is_coef, 0, -np.inf)
        )
        weights, lookahead = updated, updated + step / (step + 3) * (updated - weights)
    return weights[:bias_index], float(weights[bias_index])
