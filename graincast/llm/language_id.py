"""Two-stage language identification: predict the language family, then the language within it.

Both stages use one-vs-one linear support vector machines (SVMs) over hashed byte n-grams of the
full text. A within-family SVM is trained on only two languages, so its weights focus on the few
features that distinguish closely related languages. Each SVM is trained in its own task on a
bounded sample, and inference is a single pass with no shuffle.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graincast.llm.batches import (
    lists_to_matrix,
    map_texts,
    matrix_to_lists,
    normalise_words,
    utf8_bytes,
)
from graincast.llm.training import labelled_sample, logistic
from graincast.sources.literals import create_literal_df
from graincast.sources.scratch import materialize

UNDETERMINED = "und"

# ISO 639-1 codes by language family. An unlisted language is treated as its own family.
FAMILIES = {
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "finnic": ("et", "fi"),
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "indo-aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "malayic": ("id", "ms"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "semitic": ("am", "ar", "he", "mt"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "turkic": ("az", "kk", "ky", "tr", "uz"),
}

LONGEST_NGRAM = 3
FEATURE_BITS = 12
FEATURES = 2**FEATURE_BITS

_NGRAM_OVERLAP = LONGEST_NGRAM - 1
_CHUNK_BYTES = 2**18
# Knuth's multiplicative hashing constant: 2**32 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint32(2654435761)


def ngram_features(texts: pa.Array) -> np.ndarray:
    """Return a unit-norm vector per text: the square roots of its hashed n-gram frequencies."""
    padded = pc.binary_join_element_wise(
        " ", normalise_words(texts), " " * _NGRAM_OVERLAP, ""
    )
    content, offsets = utf8_bytes(padded)
    counts = np.zeros((len(texts), FEATURES), np.float32)
    for chunk_start in range(0, len(content) - _NGRAM_OVERLAP, _CHUNK_BYTES):
        hashes = _hash_ngrams(
            content[chunk_start : chunk_start + _CHUNK_BYTES + _NGRAM_OVERLAP]
        )
        for row, (start, stop) in enumerate(pairwise((offsets - chunk_start).tolist())):
            row_hashes = hashes[:, max(start, 0) : max(stop - _NGRAM_OVERLAP, 0)]
            if row_hashes.size:
                counts[row] += np.bincount(row_hashes.ravel(), minlength=FEATURES)
    return np.sqrt(counts / counts.sum(axis=1, keepdims=True))


def fit_linear_svm(features: np.ndarray, signs: np.ndarray, cost: float) -> np.ndarray:
    """Return the weights (bias last) that minimise ``||w||^2 / 2 + cost * sum of hinge losses``.

    Uses dual coordinate descent (Hsieh et al. 2008).
    """
    rows = np.hstack([features, np.ones((len(features), 1), features.dtype)])
    rows *= signs[:, None]
    squared_norms = np.einsum("ij,ij->i", rows, rows)
    duals = np.zeros(len(rows))
    weights = np.zeros(rows.shape[1], rows.dtype)
    rng = np.random.default_rng(0)
    for _ in range(200):
        gradients = rows @ weights - 1
        violation = np.abs(duals - np.clip(duals - gradients, 0, cost))
        if violation.max() < 0.01:
            break
        for index in rng.permutation(np.flatnonzero(violation)):
            step = (rows[index] @ weights - 1) / squared_norms[index]
            new_dual = min(max(duals[index] - step, 0.0), cost)
            weights += float(new_dual - duals[index]) * rows[index]
            duals[index] = new_dual
    return weights


@dataclass(frozen=True)
class OneVsOneClassifier:
    """One SVM per class pair, in ``combinations`` order. A pair's first class is positive."""

    classes: Sequence[str]
    machines: np.ndarray

    def winners(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the predicted class of each row and its lowest pairwise probability.

        The class with the most votes is chosen, with ties broken by that probability.
        """
        probs = logistic(
            3 * (features @ self.machines[:, :-1].T + self.machines[:, -1])
        )
        votes = np.zeros((len(self.classes), len(features)))
        min_probs = np.ones_like(votes)
        for pair_id, pair in enumerate(combinations(range(len(self.classes)), 2)):
            for class_id, prob in zip(
                pair, (probs[:, pair_id], 1 - probs[:, pair_id]), strict=True
            ):
                votes[class_id] += prob > 0.5
                min_probs[class_id] = np.minimum(min_probs[class_id], prob)
        best = np.argmax(votes + min_probs / 2, axis=0)
        return (
            np.array(self.classes, object)[best],
            min_probs[best, np.arange(len(features))],
        )


@dataclass(frozen=True)
class LanguageIdentifier:
    """Hierarchical model with a family classifier and one language classifier per family."""

    between: OneVsOneClassifier
    within: Mapping[str, OneVsOneClassifier]

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred``, ``family`` and ``score`` (0 to 1) columns, based only on ``text``.

        Texts that are null or contain no letters get ``und`` with score 0, as do all texts if the
        model had no training data. Texts are never truncated, and exact ties go to the name that
        sorts first. All rows are preserved, and only columns with these three names are replaced.
        """
        schema = "struct<lang_pred: string, family: string, score: double>"
        result = map_texts("text", self.predict, schema)
        return docs.withColumns(
            {name: result[name] for name in ("lang_pred", "family", "score")}
        )

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return the predicted language, family and score for each text in a batch."""
        languages = np.full(len(texts), UNDETERMINED, object)
        families = languages.copy()
        scores = np.zeros(len(texts))
        if self.within:
            features = ngram_features(texts)
            has_letter = _has_letter(texts)
            families[has_letter], scores[has_letter] = self.between.winners(
                features[has_letter]
            )
            for family, classifier in self.within.items():
                in_family = has_letter & (families == family)
                languages[in_family], confidence = classifier.winners(
                    features[in_family]
                )
                scores[in_family] *= confidence
        columns = [
            pa.array(languages, pa.string()),
            pa.array(families, pa.string()),
            scores,
        ]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "family", "score"])


def fit_language_identifier(
    docs: DataFrame,
    families: Mapping[str, Sequence[str]] = FAMILIES,
    sample_per_class: int = 1000,
    cost: float = 10.0,
) -> LanguageIdentifier:
    """Train a language identifier on the ``text`` and ``lang`` columns of ``docs``.

    Each SVM uses at most ``sample_per_class`` documents per class, sampled by a hash of ``doc_id``.
    A family's quota is split evenly across its languages. Rows with a null id, a null language or
    no letters are ignored, and duplicate ids count once. The input may be empty.

    Raises:
        InputError: If there are more than ``training.MAX_CLASSES`` languages.
    """
    labels = docs.select("doc_id", F.col("lang").cast("string").alias("label"))
    sample = labelled_sample(docs, labels, _training_features(), sample_per_class)
    sample = materialize(sample).filter("value IS NOT NULL")

    family_by_lang = {
        lang: name for name, members in families.items() for lang in members
    }
    langs_by_family = defaultdict(list)
    for (lang,) in sorted(sample.select("label").distinct().collect()):
        langs_by_family[family_by_lang.get(lang, lang)].append(lang)
    family_names = sorted(langs_by_family)

    class_pairs = list(
        combinations([langs_by_family[name] for name in family_names], 2)
    )
    for name in family_names:
        class_pairs += combinations([[lang] for lang in langs_by_family[name]], 2)
    svm_weights = iter(_fit_pairwise_svms(sample, class_pairs, sample_per_class, cost))

    def build_classifier(classes: list[str]) -> OneVsOneClassifier:
        weights = [next(svm_weights) for _ in range(math.comb(len(classes), 2))]
        return OneVsOneClassifier(
            classes, np.array(weights, np.float32).reshape(-1, FEATURES + 1)
        )

    family_classifier = build_classifier(family_names)
    return LanguageIdentifier(
        family_classifier,
        {name: build_classifier(langs_by_family[name]) for name in family_names},
    )


def _hash_ngrams(content: np.ndarray) -> np.ndarray:
    """Return feature indices, with one row per n-gram length and one column per start offset.

    No n-grams start in the last ``_NGRAM_OVERLAP`` bytes.
    """
    n_positions = len(content) - _NGRAM_OVERLAP
    hashes = np.empty((LONGEST_NGRAM, n_positions), np.uint16)
    ngrams = np.zeros(n_positions, np.uint32)
    for offset in range(LONGEST_NGRAM):
        ngrams = ngrams << 8 | content[offset : offset + n_positions]
        hashes[offset] = ngrams * _HASH_MULTIPLIER >> 32 - FEATURE_BITS
    return hashes


def _has_letter(texts: pa.Array) -> np.ndarray:
    return pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)


def _training_features() -> Column:
    def extract_features(texts: pa.Array) -> pa.Array:
        return pc.if_else(
            _has_letter(texts), matrix_to_lists(ngram_features(texts)), None
        )

    return map_texts("text", extract_features, "array<float>")


def _fit_pairwise_svms(
    sample: DataFrame,
    class_pairs: list[tuple[list[str], list[str]]],
    sample_per_class: int,
    cost: float,
) -> np.ndarray:
    """Train one SVM per pair of language lists in parallel and return the weight matrix."""
    quotas = create_literal_df(
        sample.sparkSession,
        [
            (pair_id, lang, sign, math.ceil(sample_per_class / len(languages)))
            for pair_id, pair in enumerate(class_pairs)
            for languages, sign in zip(pair, (1, -1), strict=True)
            for lang in languages
        ],
        "duel int, label string, sign int, quota int",
    )

    def fit_pair(examples: pa.Table) -> pa.Table:
        examples = examples.sort_by([("label", "ascending"), ("rank", "ascending")])
        features = lists_to_matrix(examples["value"], FEATURES)
        weights = fit_linear_svm(features, examples["sign"].to_numpy(), cost)
        return pa.table(
            {"duel": examples["duel"][:1], "weights": matrix_to_lists(weights[None])}
        )

    examples = sample.join(F.broadcast(quotas), "label").filter("rank < quota")
    fitted = (
        examples.groupBy("duel")
        .applyInArrow(fit_pair, "duel int, weights array<float>")
        .toArrow()
    )
    svm_weights = np.zeros((len(class_pairs), FEATURES + 1), np.float32)
    svm_weights[fitted["duel"].to_numpy()] = lists_to_matrix(
        fitted["weights"], FEATURES + 1
    )
    return svm_weights
