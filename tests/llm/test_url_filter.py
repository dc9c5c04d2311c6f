"""Test URL rule matching against a brute-force scan of all rules."""

from __future__ import annotations

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from cardvigil.llm.queries import URL_RULES
from cardvigil.llm.url_filter import ALLOW, BLOCK, Rule, RuleTrie, classify_urls
from tests import support
from tests.llm.corpus import collect_results, with_conflicting_columns

hosts = st.text("ab.", max_size=5)
paths = st.text("ab/", max_size=5)
rules = st.builds(
    Rule, st.sampled_from([ALLOW, BLOCK]), st.text("ab.", max_size=3), paths
)


@given(st.lists(rules, max_size=40), st.lists(st.tuples(hosts, paths), min_size=10))
def test_trie_returns_longest_matching_rule(rules, urls):
    trie = RuleTrie(rules)
    for host, path in urls:
        host_rules = [rule for rule in rules if f".{host}".endswith(f".{rule.host}")]
        matches = [rule for rule in host_rules if path.startswith(rule.path)]
        assert trie.longest_match(host, path) == max(
            matches, key=Rule.precedence, default=None
        )


def test_block_rule_takes_precedence_on_tie():
    tied_rules = [Rule(ALLOW, "Example.org", "/"), Rule(BLOCK, "example.org", "/")]
    for ordered_rules in (tied_rules, tied_rules[::-1]):
        assert (
            RuleTrie(ordered_rules).longest_match("example.org", "/a").verdict == BLOCK
        )


def test_classify_urls_handles_edge_cases(spark):
    long_path = "/en/" + "x/" * 100_000
    cases = [
        (
            "https://W.Example.NET/en/1?a=/b#c",
            "w.example.net",
            "/en/1",
            "example.net/en/",
            ALLOW,
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", BLOCK),
        ("http://notexample.net/en/", "notexample.net", "/en/", "net/", BLOCK),
        ("http://example.net?x=/en/", "example.net", "", None, ALLOW),
        ("http://example.net:80/", "example.net:80", "/", None, ALLOW),
        (
            "://É.example.com/de/://x\n",
            "É.example.com",
            "/de/://x\n",
            "example.com/de/",
            BLOCK,
        ),
        (
            f"http://example.net{long_path}",
            "example.net",
            long_path,
            "example.net/en/",
            ALLOW,
        ),
        *[(url, "", "", None, ALLOW) for url in (None, None, "", "example.net/")],
    ]
    urls_df = with_conflicting_columns(
        support.frame(spark, [case[:1] for case in cases], "url string")
    )
    classified_df = classify_urls(
        urls_df.withColumns({"host": lit(1), "verdict": lit(2)}), URL_RULES
    )
    support.assert_same_rows(
        collect_results(classified_df, "url", "host", "path", "rule", "verdict"), cases
    )


def test_empty_inputs_and_invalid_rules(spark):
    urls_df = support.frame(spark, [("http://example.org/",)], "url string")
    assert classify_urls(urls_df.limit(0), URL_RULES).collect() == []
    assert classify_urls(urls_df, [], default=BLOCK).first().verdict == BLOCK
    with pytest.raises(ValueError, match="More than 3 rules"):
        classify_urls(urls_df, URL_RULES, max_rules=3)
    with pytest.raises(ValueError, match="verdict"):
        classify_urls(urls_df, [Rule("maybe", "org")])
