"""Lexicon matching and discriminative term mining.

A term is a lowercase word, or a stem such as ``idio*`` that matches all words with that prefix.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graincast.llm.batches import (
    Tokens,
    count_pairs,
    encode_tokens,
    normalise_words,
    iter_batch_slices,
)
from graincast.sources.scratch import materialize

# Candidate stem lengths for term mining.
STEM_LENGTHS = range(2, 11)
# A discriminative term must be this many times as frequent inside the class as outside it.
MIN_ODDS_RATIO = 20
# Shorter stems risk false positives, so each dropped letter must improve the score by this factor.
_GAIN_PER_LETTER = 1.03


class TermHits(NamedTuple):
    """The tokens in a batch of texts that match a term list.

    Token ``i`` belongs to text ``owners[i]``. ``terms[:, i]`` holds the term index of each of its
    forms (the word and its stems), or the length of the term list for an unmatched form.
    """

    owners: np.ndarray
    terms: np.ndarray
    words_per_text: np.ndarray

    def count(self, term_mask: np.ndarray) -> np.ndarray:
        """Count the tokens in each text that match a term selected by ``term_mask``."""
        is_hit = np.r_[term_mask, False][self.terms].any(axis=0)
        return np.bincount(self.owners[is_hit], minlength=len(self.words_per_text))

    def uses(self) -> tuple[np.ndarray, ...]:
        """Return sorted text indices, term indices and counts, using each token's first match."""
        return count_pairs(self.owners, self.terms.min(axis=0))


def find_terms(texts: pa.Array, terms: Sequence[str]) -> TermHits:
    """Find the tokens in a batch of texts that match any of ``terms``, which must be distinct."""
    text_indices, token_ids, vocabulary = _tokenize(texts)
    term_ids = _lookup_term_indices(vocabulary, terms)
    is_hit = (term_ids < len(terms)).any(axis=0)[token_ids]
    return TermHits(
        text_indices[is_hit],
        term_ids[:, token_ids[is_hit]],
        np.bincount(text_indices, minlength=len(texts)),
    )


def deduplicate_by_minhash(examples: DataFrame) -> DataFrame:
    """Keep one row per MinHash of the word trigrams in ``text`` and rounded ``chance``.

    This removes exact duplicates and most near-duplicates, which would inflate term counts.
    """
    tokenized = examples.withColumn("words", F.split("text", r"\s+"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - 2, F.lit(1)))
    minhash = F.array_min(
        F.transform(starts, lambda start: F.xxhash64(F.slice("words", start, 3)))
    )
    grouped = tokenized.groupBy(minhash, F.round("chance"))
    return grouped.agg(F.min(F.struct("text", "chance")).alias("first")).select(
        "first.*"
    )


def find_discriminative_terms(examples: DataFrame) -> list[str]:
    """Return discriminative terms, strongest first, from ``text`` and its soft label ``chance``.

    To limit false discoveries, a term's likelihood ratio must exceed the number of terms tested.
    All qualifying terms are returned. ``n`` occurrences in one text count as ``1 + log(n)``.
    """
    counts = examples.select("text", "chance").mapInArrow(
        _count_term_occurrences, "term string, inside double, uses double, texts double"
    )
    sums = (F.sum(name).alias(name) for name in ("inside", "uses", "texts"))
    totals = materialize(counts.groupBy("term").agg(*sums))
    total_pos_tf, total_tf, n_terms = totals.agg(
        F.sum("inside"), F.sum("uses"), F.count("*")
    ).first()
    if not n_terms or not 0 < total_pos_tf < total_tf:
        return []

    base_rate = total_pos_tf / total_tf
    pos_tf = F.col("inside")
    neg_tf = F.col("uses") - F.col("inside")

    def partial_llr(observed: Column, prior: float) -> Column:
        return F.coalesce(
            observed * F.log(observed / (F.col("uses") * prior)), F.lit(0)
        )

    llr = partial_llr(pos_tf, base_rate) + partial_llr(neg_tf, 1 - base_rate)
    excess_tf = pos_tf - neg_tf * (MIN_ODDS_RATIO * base_rate / (1 - base_rate))
    score = F.round(excess_tf * F.pow(F.lit(_GAIN_PER_LETTER), F.length("term")), 6)
    significant = totals.filter(
        (score > 0) & (F.col("texts") > 1.5) & (llr > math.log(n_terms))
    )
    return [term for _, term in sorted(significant.select(-score, "term").collect())]


def _tokenize(texts: pa.Array) -> Tokens:
    return encode_tokens(pc.ascii_split_whitespace(normalise_words(texts)))


def _lookup_term_indices(words: pa.Array, terms: Sequence[str]) -> np.ndarray:
    """Return the term index of each word and its stems, pruning words once no stem can match."""
    stems = [term[:-1] if term.endswith("*") else "" for term in terms]
    lengths = sorted({len(stem) for stem in stems} - {0})
    term_ids = np.full((1 + len(lengths), len(words)), len(terms), np.int32)
    term_ids[0] = pc.index_in(words, pa.array(terms, pa.string())).fill_null(len(terms))
    active = np.arange(len(words))
    for form, length in enumerate(lengths, start=1):
        prefixes = pc.utf8_slice_codeunits(words.take(active), 0, length)
        lookup = pa.array(
            [stem if len(stem) == length else None for stem in stems], pa.string()
        )
        term_ids[form, active] = pc.index_in(prefixes, lookup).fill_null(len(terms))
        stem_prefixes = pa.array(
            [stem[:length] for stem in stems if len(stem) > length], pa.string()
        )
        active = active[
            pc.is_in(prefixes, stem_prefixes).to_numpy(zero_copy_only=False)
        ]
    return term_ids


def _expand_word_forms(words: pa.Array) -> list[pa.Array]:
    """Return the words, then one array of stems per length, with null where a word is too short."""
    forms, lengths = [words], pc.utf8_length(words)
    for length in STEM_LENGTHS:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(words, 0, length), "*", ""
        )
        forms.append(pc.if_else(pc.greater_equal(lengths, length), stems, None))
    return forms


def _count_term_occurrences(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for batch_slice in iter_batch_slices(batch["text"]):
            text_indices, token_ids, vocabulary = _tokenize(batch["text"][batch_slice])
            probs = batch["chance"][batch_slice].to_numpy()
            for form in _expand_word_forms(vocabulary) if len(token_ids) else ():
                terms = form.dictionary_encode(null_encoding="encode")
                rows, term_ids, counts = count_pairs(
                    text_indices, terms.indices.to_numpy()[token_ids]
                )
                tf = 1 + np.log(counts)
                sums = [
                    np.bincount(term_ids, v)
                    for v in (tf * probs[rows], tf, probs[rows])
                ]
                names = ["term", "inside", "uses", "texts"]
                yield pa.record_batch([terms.dictionary, *sums], names).drop_null()
