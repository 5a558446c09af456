"""Tests for URL filtering with allow/block lists and mined rules. All URLs are synthetic."""

from collections import Counter
from itertools import combinations
from random import Random

from tallyhouse.llm.queries import URL_LIST
from tallyhouse.llm.url_filter import classify_urls, learn_url_rules
from tallyhouse.llm.url_rules import MiningConfig, mine_rules
from tests.builders import make_dataframe
from tests.comparison import collect_sorted
from tests.llm.corpus import with_clashing_columns


def pages(spark, rows):
    return with_clashing_columns(
        make_dataframe(spark, "page_id long, url string", rows)
    )


def make_labelled_urls_df(spark, rows):
    return make_dataframe(spark, "url string, blocked boolean", rows)


def test_longest_matching_list_rule_takes_precedence(spark):
    cases = {
        "https://A.Example.COM/en/X?q=/es/#/fr/": (
            "a.example.com",
            "/en/X",
            "example.com/en/",
            "block",
        ),
        "http://m.www.example.com/en/": (
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://example.com?a/en/": ("example.com", "", None, "allow"),
        "://net/fr/a\nb": ("net", "/fr/a\nb", "net/fr/", "block"),
        "x?y=ftp://É.net/es/http://z": ("É.net", "/es/http://z", "net/es/", "block"),
        "http://a.net:80/es/": ("a.net:80", "/es/", None, "allow"),
        "example.net/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    empty_rules_df = learn_url_rules(make_labelled_urls_df(spark, []))
    classified_df = classify_urls(
        pages(spark, enumerate(cases)), URL_LIST, empty_rules_df
    )
    assert [
        row[1:]
        for row in collect_sorted(
            classified_df, "page_id", "host", "path", "rule", "verdict"
        )
    ] == list(cases.values())
    assert classify_urls(pages(spark, []), [], empty_rules_df).collect() == []


def test_mined_rule_blocks_unseen_urls_when_no_list_rule_matches(spark):
    examples = [
        (f"http://{prefix}-{suffix}.org/{i}", (prefix, suffix) == ("free", "bets"))
        for prefix in ("free", "my")
        for suffix in ("bets", "books")
        for i in range(12)
    ]
    rules_df = learn_url_rules(
        make_labelled_urls_df(
            spark, [*examples, (None, True), ("http://free-bets.org", None)]
        )
    )
    assert collect_sorted(rules_df, "pattern", "support", "confidence") == [
        (["host:bets", "host:free"], 12, 1.0)
    ]

    long_url = "http://bets.FREE.io/" + "x" * 100_000
    rows = [
        *[(1, long_url)] * 2,
        (1, "http://free.io/bets"),
        (None, "ftp://free-bets"),
        (2, "x://free.bets.com/"),
    ]
    assert collect_sorted(
        classify_urls(pages(spark, rows), URL_LIST, rules_df),
        "page_id",
        "verdict",
        "mined_confidence",
    ) == [
        (None, "block", 1.0),
        (1, "allow", None),
        (1, "block", 1.0),
        (1, "block", 1.0),
        (2, "allow", 1.0),
    ]


def test_mined_rules_match_brute_force(spark, as_if_large):
    rng, examples = Random(5), []
    for _ in range(400):
        tokens = sorted(rng.sample("abcdefghijklmnop", rng.randrange(14)))
        is_blocked = (
            {"a", "h", "p"} <= set(tokens)
            or {"c", "d"} <= set(tokens)
            or rng.random() < 0.05
        )
        examples += [(tokens, is_blocked)] * rng.choice([1, 1, 3])
    examples += [(["a", "z"], True)] * 9

    total_counts, support = Counter(), Counter()
    for tokens, is_blocked in examples:
        patterns = [
            pattern for size in (1, 2, 3) for pattern in combinations(tokens, size)
        ]
        total_counts.update(patterns)
        support.update(patterns if is_blocked else [])
    strong_rules = [
        set(pattern)
        for pattern in support
        if support[pattern] >= 8 and support[pattern] / total_counts[pattern] >= 0.85
    ]
    minimal_rules = sorted(
        tuple(sorted(rule))
        for rule in strong_rules
        if not any(other < rule for other in strong_rules)
    )

    config = MiningConfig(min_count=8, min_confidence=0.85)
    rules_df = mine_rules(
        make_dataframe(spark, "tokens array<string>, blocked boolean", examples), config
    )
    assert collect_sorted(rules_df, "pattern", "support") == [
        (list(pattern), support[pattern]) for pattern in minimal_rules
    ]
    assert {len(pattern) for pattern in minimal_rules} == {1, 2, 3}


def test_repeated_long_url_does_not_cause_combinatorial_explosion(spark):
    url = "http://a.org/" + "/".join(f"step{i}" for i in range(2_000))
    examples = [(f"{url}?{i}{'=spam' * (i % 2)}", i % 2 == 1) for i in range(40)]
    assert collect_sorted(
        learn_url_rules(make_labelled_urls_df(spark, examples)), "pattern"
    ) == [(["query:spam"],)]


def test_tokens_that_always_cooccur_in_training_also_block_separately(spark):
    host_labels = {
        "best-casino": True,
        "free-gratis-bets-odds": True,
        "free-gratis": False,
        "bets-odds": False,
    }
    rules_df = learn_url_rules(
        make_labelled_urls_df(
            spark,
            [
                (f"http://{host}.org", is_blocked)
                for host, is_blocked in host_labels.items()
            ]
            * 12,
        )
    )
    cases = {
        "http://best.io": ("block", ["host:best"]),
        "http://casino.net": ("block", ["host:casino"]),
        "http://gratis-odds.io": ("block", ["host:gratis", "host:odds"]),
        "http://free-odds.io": ("block", ["host:free", "host:odds"]),
        "http://free-gratis.io": ("allow", None),
    }
    classified_df = classify_urls(pages(spark, enumerate(cases)), [], rules_df)
    assert [
        row[1:]
        for row in collect_sorted(classified_df, "page_id", "verdict", "mined_pattern")
    ] == list(cases.values())
