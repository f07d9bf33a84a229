"""Test URL filtering rules."""

import random

import pytest

from runsheet.llm.queries import URL_RULES
from runsheet.llm.urls import RULE_SCHEMA, find_best_match, build_trie, filter_urls
from tests.support import create_df, collect_tuples

PAGE_SCHEMA = "page_id bigint, url string, host string, _spare0 string"
VERDICT_CASES = [
    (
        "https://WWW.Example.com/en/a?q=/x#y",
        "www.example.com",
        "/en/a",
        "www.example.com/en/",
        "allow",
    ),
    ("https://m.example.com/en/", "m.example.com", "/en/", "example.com/en/", "block"),
    ("https://example.com/en", "example.com", "/en", "com/", "allow"),
    ("https://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
    ("https://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
    ("https://example.com?next=/en/", "example.com", "", None, "allow"),
    ("ftp://É.net/fr/a://b.com/", "É.net", "/fr/a://b.com/", "net/fr/", "block"),
    ("http://a.net//es/", "a.net", "//es/", None, "allow"),
    (
        "http://a.net/es/" + "x/" * 50_000,
        "a.net",
        "/es/" + "x/" * 50_000,
        "net/es/",
        "block",
    ),
    ("example.com/en/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


@pytest.mark.parametrize("trie_chars", [10_000, 20])
def test_longest_match_wins_regardless_of_rule_partitioning(spark, trie_chars):
    pages_df = create_df(
        spark,
        PAGE_SCHEMA,
        [(n, url, "old", "mine") for n, (url, *_) in enumerate(VERDICT_CASES)],
    )
    rules_df = create_df(spark, RULE_SCHEMA, list(URL_RULES.items()))
    result_df = filter_urls(pages_df, rules_df, trie_chars=trie_chars)
    assert collect_tuples(
        result_df, "page_id", "url", "host", "path", "rule", "verdict", "_spare0"
    ) == [(n, *expected, "mine") for n, expected in enumerate(VERDICT_CASES)]


def test_block_wins_ties_and_invalid_rules_are_ignored(spark):
    rules = [
        ("a.org/", "allow"),
        ("A.org/", "block"),
        (None, "block"),
        ("a.org/x", None),
    ]
    pages_df = create_df(spark, PAGE_SCHEMA, [(None, "http://a.org/x")] * 2)
    result_df = filter_urls(pages_df, create_df(spark, RULE_SCHEMA, rules))
    assert (
        collect_tuples(result_df, "page_id", "rule", "verdict")
        == [(None, "a.org/", "block")] * 2
    )


def test_empty_tables(spark):
    pages_df = create_df(spark, PAGE_SCHEMA, [(1, "http://a.com/")])
    rules_df = create_df(spark, RULE_SCHEMA, [])
    assert collect_tuples(
        filter_urls(pages_df, rules_df, default="block"), "rule", "verdict"
    ) == [(None, "block")]
    assert filter_urls(
        pages_df.limit(0), create_df(spark, RULE_SCHEMA, [("com/", "allow")])
    ).isEmpty()


def test_trie_lookup_matches_brute_force():
    rng = random.Random(3)

    def random_host_and_path(max_length: int) -> tuple[str, str]:
        host = ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(1, max_length)))
        return host, "/" + "".join(rng.choices("xy/", k=rng.randint(0, max_length)))

    rules = [
        (*random_host_and_path(3), rng.choice(["allow", "block"])) for _ in range(60)
    ]
    trie = build_trie(rules)
    for host, path in (random_host_and_path(5) for _ in range(3000)):
        matches = [
            (len(domain + prefix), len(domain), verdict, domain + prefix)
            for domain, prefix, verdict in rules
            if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
        ]
        assert find_best_match(trie, host, path) == max(matches, default=None)
