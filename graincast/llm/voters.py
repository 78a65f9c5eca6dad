"""Cheap, noisy labelling functions (voters) for toxicity. The label model learns their accuracy."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from graincast.llm.terms import find_terms

# Common abusive English terms by category. Other languages' terms are mined from labelled examples.
LEXICONS = {
    "name_calling": (
        "bastard",
        "clown",
        "creep",
        "cretin",
        "dimwit",
        "fool",
        "freak",
        "idiot*",
        "imbecile",
        "jerk",
        "loser*",
        "moron*",
        "scum",
        "scumbag",
    ),
    "contempt": (
        "brainless",
        "despicable",
        "disgusting",
        "dumb",
        "filthy",
        "garbage",
        "pathetic",
        "repulsive",
        "stupid",
        "trash",
        "ugly",
        "useless",
        "vile",
        "worthless",
    ),
    "profanity": (
        "arse",
        "asshole",
        "bitch*",
        "bullshit",
        "crap",
        "damn",
        "fuck*",
        "piss*",
        "shit*",
    ),
    "violence": (
        "exterminate",
        "kill",
        "lynch",
        "murder",
        "slaughter",
        "stab",
        "strangle",
        "torture",
    ),
}

# RE2 patterns for abusive phrases.
PATTERNS = {
    "personal_attack": r"(?i)\byou(?:'re| are) (?:such an?|nothing but|an? (?:complete|total))\b",
    "threat": r"(?i)\b(?:i|we)(?:'ll| will) (?:destroy|find|hurt|kill) you\b",
    "dismissal": r"(?i)\b(?:get lost|go to hell|nobody (?:likes|wants) you|shut up)\b",
    "death_wish": r"(?i)\b(?:drop dead|go die|hope you die|kill yourself)\b",
    "masked_word": r"(?i)\b[a-z][*#@$]{1,3}[a-z]{1,4}\b",
    "shouting": r"[A-Z]{3,}\W+[A-Z]{3,}!!",
}

# The "dense" voter fires when more than this fraction of a text's words match a lexicon.
DENSE_SHARE = 0.005
# A text's votes are packed into a non-negative, signed 64-bit bitmask.
MAX_VOTERS = 63


class Voters:
    """One voter per lexicon and per pattern, plus two for lexicon match count and density."""

    def __init__(
        self, lexicons: Mapping[str, Sequence[str]], patterns: Mapping[str, str]
    ) -> None:
        self.names = [*lexicons, *patterns, "repeated", "dense"]
        if len(self.names) > MAX_VOTERS:
            raise ValueError(
                f"At most {MAX_VOTERS} voters fit. Merge some lexicons or patterns."
            )
        self.terms = sorted({term for terms in lexicons.values() for term in terms})
        self._members = [
            np.isin(self.terms, list(terms)) for terms in lexicons.values()
        ]
        self._patterns = list(patterns.values())
        self.pattern_voters = slice(len(lexicons), len(lexicons) + len(patterns))

    def pattern_matches(self, texts: pa.Array) -> np.ndarray:
        """Return match counts with one row per text and one column per pattern."""
        counts = np.zeros((len(texts), len(self._patterns)), np.int64)
        for column, pattern in enumerate(self._patterns):
            matched = pc.indices_nonzero(pc.match_substring_regex(texts, pattern))
            counts[matched, column] = pc.count_substring_regex(
                texts.take(matched), pattern
            )
        return counts

    def vote(self, texts: pa.Array) -> np.ndarray:
        """Return a vote bitmask for each text. Bit ``j`` is set if voter ``names[j]`` fires."""
        hits = find_terms(texts, self.terms)
        lexicon_counts = hits.count(np.ones(len(self.terms), bool))
        votes = [
            *(hits.count(term_mask) > 0 for term_mask in self._members),
            *(self.pattern_matches(texts) > 0).T,
            lexicon_counts > 1,
            lexicon_counts > DENSE_SHARE * hits.words_per_text,
        ]
        return np.column_stack(votes) @ (1 << np.arange(len(votes)))

    def unpack(self, bitmasks: np.ndarray) -> np.ndarray:
        """Unpack vote bitmasks into a boolean matrix with one column per voter."""
        return (bitmasks[:, None] >> np.arange(len(self.names)) & 1).astype(bool)
