"""URL allow and block rules, matched by hash lookup using only native Spark expressions.

A rule has a host and a path. It matches that host and all its subdomains when the URL's path
starts with the rule's. Each URL is expanded into candidate (host suffix, path prefix) pairs. These
are joined to the rules on a four-byte SHA-256 prefix, and the few remaining candidates are then
verified against the full digest, so the cost per URL does not grow with the number of rules.

The longest matching rule takes precedence. Ties go to the longer host, and then to ``block``.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from graincast.errors import InputError
from graincast.llm.frames import (
    array_literal,
    ascii_lower,
    constant_table,
    skew_aware_inner_join,
    join_on_key,
)
from graincast.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"
PREFIX_BYTES = 4

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


def build_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Build a small rule table from (action, host, path) tuples. Read long lists from files."""
    return constant_table(spark, rules, "action string, host string, path string")


def url_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``."""
    return ascii_lower(F.coalesce(F.regexp_extract(url, _HOST_AND_PATH, 1), F.lit("")))


def url_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, _HOST_AND_PATH, 2), F.lit(""))


def evaluate_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Return page_id, url, host, path, the best matching ``rule`` and ``verdict`` for each page.

    ``rules`` has ``action``, ``host`` and ``path``. If no rule matches, ``rule`` is null and the
    verdict is ``default``. A URL that is null or has no ``://`` has an empty host and path, and
    matches no rule. URLs of any length are supported, duplicate rows and null ids are preserved,
    and other columns are ignored.

    A rule without a host or an action is ignored, a null path matches every path, and an action
    other than allow or block raises an error. Either DataFrame may be empty.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"The default verdict must be {ALLOW} or {BLOCK}.")
    compiled = _compile_rules(rules)
    parsed = pages.select(
        "page_id", "url", url_host("url").alias("host"), url_path("url").alias("path")
    )
    # Salt with the id's hash to spread very common URLs across tasks and avoid skew.
    parsed = parsed.withColumn("salt", F.xxhash64("page_id"))
    join_keys = ["host", "path", "salt"]

    probes = parsed.select(
        *join_keys, F.explode(_expression_digests(compiled)).alias("digest")
    )
    candidates = skew_aware_inner_join(
        probes,
        _hash_prefix("digest"),
        _group_rules_by_prefix(compiled),
        F.xxhash64(*join_keys),
    )
    matching_rules = F.filter("rules", lambda rule: rule.digest == F.col("digest"))
    matches = candidates.select(
        *join_keys, F.explode(matching_rules["ranked"]).alias("ranked")
    )
    best_matches = matches.groupBy(*join_keys).agg(F.max("ranked").alias("winner"))

    verdict = F.coalesce("winner.action", F.lit(default)).alias("verdict")
    joined = parsed.join(best_matches, join_keys, "left")
    return joined.select("page_id", "url", "host", "path", "winner.rule", verdict)


def drop_blocked(pages: DataFrame, rules: DataFrame, default: str = ALLOW) -> DataFrame:
    """Return the rows of ``pages`` that :func:`evaluate_url_rules` allows, unchanged."""
    key = F.struct("page_id", "url")
    blocked = evaluate_url_rules(pages, rules, default).filter(
        F.col("verdict") == BLOCK
    )
    return join_on_key(
        pages, key, materialize(blocked.select(key.alias("page"))), "left_anti"
    )


def _compile_rules(rules: DataFrame) -> DataFrame:
    """Validate, deduplicate and materialize rules with a digest and a precedence sort key."""
    normalised = rules.filter("action IS NOT NULL AND host != ''").select(
        "action",
        ascii_lower("host").alias("host"),
        F.coalesce("path", F.lit("")).alias("path"),
    )
    if invalid_rule := normalised.filter(~F.col("action").isin(ALLOW, BLOCK)).first():
        raise InputError(
            f"A URL rule must allow or block, not {invalid_rule.action!r}."
        )
    rule = F.concat("host", "path")
    # "block" sorts after "allow", so it takes precedence for the same host and path.
    deduplicated = normalised.groupBy("host", "path").agg(
        F.max("action").alias("action")
    )
    precedence = F.struct(
        F.length(rule).alias("length"),
        F.length("host").alias("host_length"),
        "action",
        rule.alias("rule"),
    )
    digest = _digest(F.col("host"), F.col("path"))
    return materialize(
        deduplicated.select(
            _hash_prefix(digest).alias("prefix"),
            digest.alias("digest"),
            precedence.alias("ranked"),
            _count_labels("host").alias("labels"),
            F.length("path").alias("path_length"),
        )
    )


def _group_rules_by_prefix(compiled: DataFrame) -> DataFrame:
    """Collect the ``rules`` for each hash prefix: usually one, or several on a collision."""
    rules = F.collect_list(F.struct("digest", "ranked")).alias("rules")
    return materialize(compiled.groupBy("prefix").agg(rules))


def _expression_digests(compiled: DataFrame) -> Column:
    """Hash a URL's (host suffix, path prefix) pair for each applicable rule shape.

    A shape is a host label count and a path length, so the longest rule bounds how many there are.
    """
    rule_shapes = [
        row.asDict()
        for row in compiled.select("labels", "path_length").distinct().collect()
    ]
    applicable_shapes = F.filter(
        array_literal(rule_shapes, "struct<labels: int, path_length: int>"),
        lambda shape: (shape.labels <= _count_labels("host"))
        & (shape.path_length <= F.length("path")),
    )
    return F.transform(
        applicable_shapes,
        lambda shape: _digest(
            F.call_function(
                "substring_index", F.col("host"), F.lit("."), -shape.labels
            ),
            F.left("path", shape.path_length),
        ),
    )


def _count_labels(host: str) -> Column:
    return F.length(host) - F.length(F.replace(host, F.lit("."))) + 1


def _digest(host: Column, path: Column) -> Column:
    # "?" is a safe delimiter because it never appears in a URL's host or path.
    return F.unhex(F.sha2(F.concat(host, F.lit("?"), path), 256))


def _hash_prefix(digest: Column | str) -> Column:
    return F.conv(F.hex(F.substring(digest, 1, PREFIX_BYTES)), 16, 10).cast("long")
