"""Document quality scoring based on language-independent statistics of the full text.

Executors extract a small feature vector from each document in a bounded labelled sample, which is
used to train gradient-boosted trees. Scoring is a single pass over the corpus with no shuffle.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graincast.llm.batches import (
    count_pairs,
    encode_tokens,
    lists_to_matrix,
    map_texts,
    matrix_to_lists,
    utf8_bytes,
)
from graincast.llm.boosting import BoostingConfig, FlatForest, fit_forest
from graincast.llm.training import labelled_sample

# UTF-8 leading bytes for each character class.
_CHARACTER_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "white_space": string.whitespace.encode(),
    "punctuation": b".,;:'\"()-",
    "exclamation": b"!?",
    "symbol": b"#$%&*+/<=>@[\\]^_`{|}~",
    "non_ascii": bytes(range(0xC0, 0x100)),
}
_SHORT_WORD_CHARS, _SHORT_LINE_CHARS = 3, 30


def document_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute named statistics for a batch of texts. Ratios with a zero denominator are 0."""
    return {
        **_character_statistics(texts),
        **_word_statistics(texts),
        **_line_statistics(texts),
    }


@dataclass(frozen=True)
class QualityClassifier:
    """Gradient-boosted tree classifier that uses :func:`document_statistics` as features."""

    forest: FlatForest

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that a text is high quality. Null is scored as an empty string.

        The score depends only on the full, untruncated text, so identical texts get the same score
        regardless of other columns.
        """
        return map_texts(
            text,
            lambda texts: pa.array(
                self.forest.probabilities(_build_feature_matrix(texts))
            ),
            "double",
        )


def fit_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    sample_per_class: int = 20_000,
    boosting: BoostingConfig = BoostingConfig(),
) -> QualityClassifier:
    """Train a classifier on ``labels``, which has ``doc_id`` and ``quality`` (1 = good, 0 = bad).

    At most ``sample_per_class`` documents per label are used, reweighted to the original class
    distribution. Null ids and labels are ignored, and duplicate ids count once. With only one
    class, every text scores as that class. With no training examples, every text scores 0.5.
    """
    binary_labels = labels.select(
        "doc_id", F.col("quality").cast("boolean").cast("int").alias("label")
    )
    features = map_texts(
        "text",
        lambda texts: matrix_to_lists(_build_feature_matrix(texts)),
        "array<double>",
    )
    sample = labelled_sample(docs, binary_labels, features, sample_per_class).toArrow()
    sample = sample.sort_by([("label", "ascending"), ("rank", "ascending")])
    feature_matrix = lists_to_matrix(
        sample["value"], len(document_statistics(pa.array([""])))
    )
    return QualityClassifier(
        fit_forest(
            feature_matrix,
            sample["label"].to_numpy(),
            sample["weight"].to_numpy(),
            boosting,
        )
    )


def _build_feature_matrix(texts: pa.Array) -> np.ndarray:
    return np.column_stack(list(document_statistics(texts).values()))


def _share(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def _max_per_text(text_idx: np.ndarray, values: np.ndarray, n_texts: int) -> np.ndarray:
    max_values = np.zeros(n_texts, values.dtype)
    np.maximum.at(max_values, text_idx, values)
    return max_values


def _character_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    content, offsets = utf8_bytes(texts)
    bin_idx = np.repeat(np.arange(len(texts)) * 256, np.diff(offsets)) + content
    byte_counts = np.bincount(bin_idx, minlength=len(texts) * 256).reshape(-1, 256)
    n_chars = pc.utf8_length(texts).to_numpy()
    shares = {
        f"{name}_share": _share(
            byte_counts[:, list(leading_bytes)].sum(axis=1), n_chars
        )
        for name, leading_bytes in _CHARACTER_CLASSES.items()
    }
    return {"characters": n_chars, **shares}


def _word_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    n = len(texts)
    text_idx, word_ids, vocabulary = encode_tokens(pc.ascii_split_whitespace(texts))
    n_words = np.bincount(text_idx, minlength=n)
    lengths = pc.utf8_length(vocabulary).to_numpy()[word_ids]
    is_alpha = pc.utf8_is_alpha(vocabulary).to_numpy(zero_copy_only=False)[word_ids]
    distinct_text_idx, _, word_freqs = count_pairs(text_idx, word_ids)

    same_text = text_idx[1:] == text_idx[:-1]
    bigram_text_idx = text_idx[1:][same_text]
    left_ids = word_ids[:-1][same_text]
    right_ids = word_ids[1:][same_text]
    bigram_ids = left_ids.astype(np.int64) * len(vocabulary) + right_ids
    distinct_bigram_text_idx, _, bigram_freqs = count_pairs(bigram_text_idx, bigram_ids)
    return {
        "words": n_words,
        "mean_word_length": _share(np.bincount(text_idx, lengths, n), n_words),
        "longest_word": _max_per_text(text_idx, lengths, n),
        "short_word_share": _share(
            np.bincount(text_idx, lengths <= _SHORT_WORD_CHARS, n), n_words
        ),
        "plain_word_share": _share(np.bincount(text_idx, is_alpha, n), n_words),
        "distinct_word_share": _share(
            np.bincount(distinct_text_idx, minlength=n), n_words
        ),
        "top_word_share": _share(
            _max_per_text(distinct_text_idx, word_freqs, n), n_words
        ),
        "stutter_share": _share(
            np.bincount(bigram_text_idx, left_ids == right_ids, n), n_words
        ),
        "repeated_pair_share": _share(
            np.bincount(distinct_bigram_text_idx, bigram_freqs - 1, n), n_words
        ),
    }


def _line_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    n = len(texts)
    text_idx, line_ids, vocabulary = encode_tokens(pc.split_pattern(texts, "\n"))
    n_lines = np.bincount(text_idx, minlength=n)
    lengths = pc.utf8_length(vocabulary).to_numpy()
    is_short = lengths < _SHORT_LINE_CHARS
    is_sentence = pc.match_substring_regex(vocabulary, r"[.!?]\s*$").to_numpy(
        zero_copy_only=False
    )
    n_chars = np.bincount(text_idx, lengths[line_ids], n)
    distinct_text_idx, distinct_line_ids, line_freqs = count_pairs(text_idx, line_ids)
    n_repeated_chars = np.bincount(
        distinct_text_idx, (line_freqs - 1) * lengths[distinct_line_ids], n
    )
    return {
        "lines": n_lines,
        "mean_line_length": _share(n_chars, n_lines),
        "longest_line_share": _share(
            _max_per_text(text_idx, lengths[line_ids], n), n_chars
        ),
        "short_line_share": _share(
            np.bincount(text_idx, is_short[line_ids], n), n_lines
        ),
        "sentence_line_share": _share(
            np.bincount(text_idx, is_sentence[line_ids], n), n_lines
        ),
        "repeated_line_share": _share(
            np.bincount(distinct_text_idx, line_freqs - 1, n), n_lines
        ),
        "repeated_character_share": _share(n_repeated_chars, n_chars),
    }
