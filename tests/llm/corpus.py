"""Helpers for building small test corpora. All text is synthetic."""

import re

from pyspark.sql import functions as F

from graincast.sources.literals import create_literal_df

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"

# The operators' output and intermediate column names, plus one name that requires quoting.
CLASHING_NAMES = (
    "Score",
    "label",
    "value",
    "rank",
    "weight",
    "count",
    "size",
    "row",
    "group",
    "key",
    "digest",
    "fingerprint",
    "content",
    "whole",
    "votes",
    "chance",
    "point",
    "rate",
    "entry",
    "host",
    "salt",
    "_key",
    "_row",
    "_run",
    "_rate",
    "_point",
    "_source",
    "_leaks",
    "_repeat",
    "dotted.name",
)

_SYLLABLES = "ba ko ri tu men sal vor din ela pru est ung ja lo fi nat".split()


def generate_text(rng, num_words, syllables=_SYLLABLES):
    """Generate sentences of random synthetic words."""
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    return " ".join(word + ("." if i % 9 == 8 else "") for i, word in enumerate(words))


def documents(spark, rows):
    """Create a DataFrame from (doc_id, text[, lang[, source]]) tuples."""
    return create_literal_df(
        spark, [(*row, None, None)[:4] for row in rows], DOCUMENT_SCHEMA
    )


def edge_case_rows(rng, first_id=10_000):
    """Return rows with null, empty, blank, very long and duplicate texts, a duplicate row and a null ID."""
    duplicate_text = generate_text(rng, 30)
    texts = [
        None,
        "",
        " \t\n",
        "42 ...",
        generate_text(rng, 200_000),
        duplicate_text,
        duplicate_text,
        "É \N{CAT} é",
    ]
    rows = list(enumerate(texts, start=first_id))
    return [*rows, rows[-1], (None, generate_text(rng, 25))]


def with_clashing_columns(df):
    return df.withColumns({name: F.lit("mine") for name in CLASHING_NAMES})


def preserves_clashing_columns(df):
    """Return whether the columns added by :func:`with_clashing_columns` are unchanged."""
    values = df.select(*(f"`{name}`" for name in CLASHING_NAMES)).distinct().collect()
    return values == [("mine",) * len(CLASHING_NAMES)]


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def has_native_plan(df):
    """Return whether the physical plan has no Python UDFs, Cartesian products or nested loop joins."""
    return not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", get_physical_plan(df)
    )
