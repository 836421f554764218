"""Tests for the URL rule trie on synthetic URLs against a linear scan of the rules."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ridetally.llm import queries
from ridetally.llm.url_filter import ALLOW, BLOCK, Rule, RuleTrie, apply_url_rules
from tests.llm.corpus import assert_matches_sql, table
from tests.physical_plans import get_scanned_columns, explain_plan


def test_query_matches_reference_sql_and_prunes_html_column(spark, sample_dir):
    verdicts_df = queries.url_verdicts(spark, sample_dir)
    assert get_scanned_columns(verdicts_df) == [
        {"page_id", "url"}
    ] and "Exchange" not in explain_plan(verdicts_df)
    assert_matches_sql(verdicts_df, "url_verdicts", sample_dir)


def test_handles_edge_case_urls(spark):
    expected = [
        (None, "", "", None, BLOCK),
        ("example.org/es/", "", "", None, BLOCK),
        (
            "HTTP://Ü.Example.ORG/en/15?to=http://x.com/fr/",
            "Ü.example.org",
            "/en/15",
            "example.org/en/1",
            BLOCK,
        ),
        ("http://example.org/EN/1", "example.org", "/EN/1", "org/", ALLOW),
        ("http://example.org/es#/es/", "example.org", "/es", "org/", ALLOW),
        ("http://anexample.org/es/", "anexample.org", "/es/", "org/", ALLOW),
        ("http://example.org?/es/", "example.org", "", None, BLOCK),
        (
            "://com/fr/\n" + "/x" * 100_000,
            "com",
            "/fr/\n" + "/x" * 100_000,
            "com/fr/",
            ALLOW,
        ),
    ] * 2
    urls_df = table(spark, "url string", [row[:1] for row in expected]).withColumn(
        "host", F.lit(1)
    )
    assert [
        tuple(row)
        for row in apply_url_rules(urls_df, queries.URL_RULES, default=BLOCK).collect()
    ] == expected


HOSTS = st.lists(st.sampled_from(["a", "b", "ab"]), min_size=1, max_size=3).map(
    ".".join
)
PATHS = st.just("") | st.text("a/", max_size=4).map("/{}".format)
RULES = st.builds(Rule, st.sampled_from([ALLOW, BLOCK]), HOSTS, PATHS)


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.lists(RULES, max_size=30), HOSTS, PATHS)
def test_trie_lookup_matches_linear_scan(rules, host, path):
    matching_rules = [
        rule
        for rule in rules
        if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
    ]
    assert RuleTrie(rules).longest_match(host, path) == max(
        matching_rules, key=lambda rule: rule.precedence, default=None
    )


def test_ties_prefer_longer_host_then_block_rule():
    rules = [
        Rule(BLOCK, "org", "/ab"),
        Rule(ALLOW, "X.org", "/"),
        Rule(BLOCK, "net"),
        Rule(ALLOW, "net"),
    ]
    assert RuleTrie(rules).longest_match("x.org", "/abc") == Rule(ALLOW, "x.org", "/")
    assert RuleTrie(rules).longest_match("x.net", "") == Rule(BLOCK, "net")


@pytest.mark.parametrize(
    "rule",
    [Rule("deny", "org"), Rule(BLOCK, "org", "es"), Rule(BLOCK, "org", "/" * 100)],
)
def test_rejects_invalid_or_oversized_rule_sets(rule):
    with pytest.raises(ValueError):
        RuleTrie([rule], max_characters=50)
