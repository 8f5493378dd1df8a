"""Tests for curated and mined URL filtering rules. All URLs are synthetic."""

import re
from collections import Counter
from itertools import combinations
from random import Random

import pytest

from lakewarden.llm import association_rules, queries
from lakewarden.llm.queries import CURATED_RULES
from lakewarden.llm.url_filter import apply_curated_rules, classify_urls, mine_rules
from tests.llm.corpora import (
    assert_colliding_columns_preserved,
    assert_matches_expected_sql,
    table,
    with_colliding_columns,
    words,
)
from tests.support import collect_tuples


def pages(spark, rows):
    return table(spark, "page_id long, url string", list(rows))


def examples(spark, rows):
    return table(spark, "url string, blocked boolean", rows)


def make_labelled_urls():
    """Generate URLs with 2% label noise, blocking "casino" hosts and "pills" paths on "cheap" hosts."""
    rng, rows = Random(1), []
    for index in range(1500):
        site = rng.choice(["casino", "cheap", "cheap", "news", "shop"])
        topic = rng.choice(["pills", "books", "cars"])
        tld = rng.choice(["test", "invalid"])
        blocked = site == "casino" or (site, topic) == ("cheap", "pills")
        rows.append(
            (f"http://{site}.{tld}/{topic}/{index}", blocked != (rng.random() < 0.02))
        )
    return rows


def reference_rules(rows):
    url_counts, block_counts = Counter(), Counter()
    for url, blocked in rows:
        _, site, tld, *topics = re.findall("[a-z]+", url)
        tokens = sorted(
            {f"host:{site}", f"host:{tld}", *(f"path:{topic}" for topic in topics)}
        )
        sizes = range(1, len(tokens) + 1)
        for itemset in (
            itemset for size in sizes for itemset in combinations(tokens, size)
        ):
            url_counts[itemset] += 1
            block_counts[itemset] += blocked
    strong_rules = {
        r
        for r in url_counts
        if block_counts[r] >= 20 and block_counts[r] / url_counts[r] >= 0.95
    }
    minimal_rules = []
    for rule in sorted(strong_rules, key=len):
        if not any(set(other) <= set(rule) for other in minimal_rules):
            minimal_rules.append(rule)
    return sorted(
        (list(r), block_counts[r] / len(rows), block_counts[r] / url_counts[r])
        for r in minimal_rules
    )


def test_longest_curated_rule_takes_precedence(spark):
    expected = {
        "https://WWW.Example.com/en/a?b#c": (
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
        ),
        "x://m.example.com/en/": ("m.example.com", "/en/", "example.com/en/"),
        "x://notexample.com/en/": ("notexample.com", "/en/", "com/"),
        "x://example.com/EN/": ("example.com", "/EN/", "com/"),
        "x://example.com?/en/": ("example.com", "", None),
        "x://net/fr/x://com/": ("net", "/fr/x://com/", "net/fr/"),
        "x://É\n.planet/es/": ("É\n.planet", "/es/", None),
        "x://a.net:80/es/": ("a.net:80", "/es/", None),
        "example.com/en/": ("", "", None),
        None: ("", "", None),
    }
    result_df = apply_curated_rules(pages(spark, enumerate(expected)), CURATED_RULES)
    assert {
        url: tuple(rest)
        for url, *rest in collect_tuples(result_df, *result_df.columns[1:-1])
    } == expected


@pytest.mark.usefixtures("either_join")
def test_mined_rules_match_reference_and_apply_when_no_curated_rule_matches(spark):
    rows = make_labelled_urls()
    rules_df = mine_rules(examples(spark, [*rows, ("http://casino.test/", None)]))
    assert collect_tuples(
        rules_df, "tokens", "support", "confidence"
    ) == reference_rules(rows)

    long_path = "/".join(words(Random(2), 5000))
    expected = {
        "http://big-CASINO.example/": ("block", "host:casino"),
        f"http://cheap.example/{long_path}/pills": ("block", "host:cheap path:pills"),
        "http://cheap.example/casino?pills": ("allow", None),
        "http://casino.example.com/": ("allow", "host:casino"),
        "http://news.example.net/es/": ("block", None),
        "": ("allow", None),
        None: ("allow", None),
    }
    page_rows = [(page_id, url) for url in expected for page_id in (None, 1, 1)]
    classified_df = classify_urls(
        with_colliding_columns(pages(spark, page_rows), "verdict"),
        CURATED_RULES,
        rules_df,
    )
    actual = Counter(collect_tuples(classified_df, "url", "verdict", "mined_rule"))
    assert actual == {(url, *outcome): 3 for url, outcome in expected.items()}
    assert_colliding_columns_preserved(classified_df)


def test_duplicate_long_urls_do_not_cause_combinatorial_explosion(spark):
    url = f"http://spam.test/{'/'.join(words(Random(3), 60))}"
    rules_df = mine_rules(examples(spark, [(url, True)] * 50 + [(None, False)] * 50))
    assert [len(tokens) for (tokens,) in collect_tuples(rules_df, "tokens")] == [1] * 62
    assert mine_rules(examples(spark, [(url, True), (url, False)] * 50)).isEmpty()


@pytest.mark.parametrize("short_basket", [10, 20])
def test_mining_finds_all_rules_with_long_urls(spark, monkeypatch, short_basket):
    monkeypatch.setattr(association_rules, "SHORT_BASKET", short_basket)
    rng = Random(4)
    rows = []
    padding = "/a/b/c/d/e/f/g/h/i"
    for url, blocked in make_labelled_urls()[:600]:
        # The padding makes a URL long and predicts the blocked label better than "cheap" or "pills".
        is_padded = rng.random() < (0.6 if blocked else 0.1)
        rows.append((url + padding * is_padded, blocked))
    # "games" would meet the confidence threshold if only short URLs were counted.
    rows += [("http://games.test/", True)] * 30 + [
        (f"http://games.test{padding}", False)
    ] * 5
    expected = reference_rules(rows)
    assert ["host:cheap", "path:pills"] in [tokens for tokens, _, _ in expected]
    assert (
        collect_tuples(
            mine_rules(examples(spark, rows)), "tokens", "support", "confidence"
        )
        == expected
    )


def test_query_applies_curated_rules(spark, sample_dir):
    result_df = queries.url_verdicts(spark, sample_dir)
    assert_matches_expected_sql(result_df, queries.url_verdicts, sample_dir)
    curated_verdicts = {(rule.host + rule.path, rule.verdict) for rule in CURATED_RULES}
    assert set(collect_tuples(result_df, "rule", "verdict")) <= {
        *curated_verdicts,
        (None, "allow"),
        (None, "block"),
    }
