"""Test URL rules against hand-written cases and brute-force matching. All URLs are synthetic."""

import re

import pytest

from graincast.errors import InputError
from graincast.llm import frames, url_filter
from graincast.llm.queries import URL_RULES
from graincast.llm.url_filter import drop_blocked, evaluate_url_rules, build_rule_table
from graincast.sources.literals import create_literal_df
from tests.llm import corpus
from tests.support.tables import assert_same_rows


def make_pages_df(spark, rows):
    return corpus.with_clashing_columns(
        create_literal_df(spark, rows, "page_id bigint, url string")
    )


def classify_url_by_brute_force(url, rules):
    parts = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (parts[1].encode().lower().decode(), parts[2]) if parts else ("", "")
    matching_rules = [
        (len(domain + path_prefix), len(domain), action, domain + path_prefix)
        for action, domain, path_prefix in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(path_prefix)
    ]
    *_, verdict, rule = max(matching_rules, default=("allow", None))
    return host, path, rule, verdict


def test_url_parsing_and_verdicts_match_expected(spark):
    long_host = "a." * 20_000 + "com"
    long_path = "/de/" + "x" * 100_000
    cases = {
        "x://WWW.Example.ORG/en/17?q=/": (
            "www.example.org",
            "/en/17",
            "example.org/en/1",
            "block",
        ),
        "https://example.org/EN/1": ("example.org", "/EN/1", "org/", "allow"),
        "https://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "https://example.org#/es/": ("example.org", "", None, "allow"),
        "https://example.com:80/de/": ("example.com:80", "/de/", None, "allow"),
        "x://É.com/de/http://org/": ("É.com", "/de/http://org/", "com/de/", "block"),
        f"x://{long_host}{long_path}": (long_host, long_path, "com/de/", "block"),
        "example.com/de/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    verdicts_df = evaluate_url_rules(
        make_pages_df(spark, enumerate(cases)), build_rule_table(spark, URL_RULES)
    )
    assert_same_rows(
        verdicts_df.drop("page_id"),
        [(url, *expected) for url, expected in cases.items()],
    )
    assert corpus.has_native_plan(verdicts_df)


def test_handles_prefix_collisions_without_broadcast_join(
    spark, rng, monkeypatch, many_partitions
):
    monkeypatch.setattr(url_filter, "PREFIX_BYTES", 1)
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", 10)

    def generate_host_and_path(min_labels):
        host = ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(min_labels, 4)))
        return host, "/" + "".join(rng.choices("xy/", k=rng.randint(0, 4)))

    rules = [
        (rng.choice(["allow", "block"]), *generate_host_and_path(2)) for _ in range(150)
    ]
    rows = [
        (i % 250 or None, "http://" + "".join(generate_host_and_path(1)))
        for i in range(400)
    ] * 2
    pages_df = make_pages_df(spark, rows)
    verdicts_df = evaluate_url_rules(pages_df, build_rule_table(spark, rules))
    expected = [(*row, *classify_url_by_brute_force(row[1], rules)) for row in rows]
    assert_same_rows(verdicts_df, expected)
    assert "Broadcast" not in corpus.get_physical_plan(verdicts_df)

    allowed_df = drop_blocked(pages_df, build_rule_table(spark, rules))
    assert_same_rows(
        allowed_df.select("page_id", "url"),
        [r[:2] for r in expected if r[-1] == "allow"],
    )
    assert allowed_df.columns == pages_df.columns


def test_handles_edge_case_rules_and_empty_inputs(spark):
    pages_df = make_pages_df(spark, [(1, "x://a.b"), (2, "x://c/"), (3, None)])
    rules = [
        ("allow", "B", None),
        (None, "c", "/"),
        ("allow", None, "/"),
        ("allow", "", ""),
    ]

    def collect_verdicts(pages_df, rules):
        verdicts_df = evaluate_url_rules(
            pages_df, build_rule_table(spark, rules), default="block"
        )
        return [row.verdict for row in sorted(verdicts_df.collect())]

    assert collect_verdicts(pages_df, rules) == ["allow", "block", "block"]
    assert collect_verdicts(pages_df, []) == ["block"] * 3
    assert collect_verdicts(pages_df.limit(0), rules) == []
    with pytest.raises(InputError, match="deny"):
        collect_verdicts(pages_df, [("deny", "a", "/")])
