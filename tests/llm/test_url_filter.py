"""Tests for listed URL rules against hand-computed cases, and for mined rules against brute-force counts."""

import re
from collections import Counter
from itertools import combinations
from random import Random

import pytest

from tabsift.llm.queries import LISTED_RULES
from tabsift.llm.url_filter import ListedRule, filter_urls, label_urls, mine_url_rules
from tabsift.sources.tables import create_local_dataframe
from tabsift.workspace import checkpoint
from tests.llm.corpus import assert_other_columns_preserved, with_conflicting_columns
from tests.support import assert_same_rows, capture_plans


def create_urls_df(spark, urls):
    return create_local_dataframe(spark, zip(urls), "url string")


def create_labelled_urls_df(spark, rows):
    return create_local_dataframe(spark, rows, "url string, verdict string")


def generate_url(rng):
    """Return a synthetic URL and its tokens. Only URLs with both ``free`` and ``win`` should be blocked."""
    first = rng.choice(["free", "news", "shop"])
    second = rng.choice(["win", "daily", "books"])
    section = rng.choice(["en", "fr"])
    page_id = rng.randrange(10**9)
    tokens = [
        f"host:{first}",
        f"host:{second}",
        "host:example",
        f"path:{section}",
        f"path:{page_id}",
    ]
    return f"https://{first}-{second}.example/{section}/{page_id}", sorted(tokens)


@pytest.fixture(scope="module")
def no_rules(spark):
    return checkpoint(mine_url_rules(create_labelled_urls_df(spark, [])))


def test_listed_rules(spark, no_rules):
    cases = [
        (
            "https://WWW.Example.ORG/es/1?x#y",
            "www.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        (
            "http://example.org/en/19",
            "example.org",
            "/en/19",
            "example.org/en/1",
            "block",
        ),
        ("http://example.org/en/2", "example.org", "/en/2", "org/", "allow"),
        ("http://badexample.org/es/", "badexample.org", "/es/", "org/", "allow"),
        ("http://example.org?/es/", "example.org", "", None, "allow"),
        ("x://É.com/de/a://b.org/", "É.com", "/de/a://b.org/", "com/de/", "block"),
        ("http://a.com/DE/", "a.com", "/DE/", None, "allow"),
        ("http://a.com:80/de/\n", "a.com:80", "/de/\n", None, "allow"),
        (
            "://com/fr/" + "x/" * 50_000,
            "com",
            "/fr/" + "x/" * 50_000,
            "com/fr/",
            "allow",
        ),
        ("example.org/es/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    result_df = filter_urls(
        create_urls_df(spark, [case[0] for case in cases]), LISTED_RULES, no_rules
    )
    assert_same_rows(result_df.select("url", "host", "path", "rule", "verdict"), cases)


def test_first_rule_wins_when_lengths_tie(spark, no_rules):
    listed_rules = [ListedRule("block", "b", "/cd"), ListedRule("allow", "a.b", "/")]
    assert (
        filter_urls(create_urls_df(spark, ["x://a.b/cd"]), listed_rules, no_rules)
        .first()
        .rule
        == "b/cd"
    )


def test_mined_rules_match_brute_force(spark, either_size):
    rng = Random(16)
    examples = [generate_url(rng) for _ in range(400)]
    verdicts = [
        "block" if ("free-win" in url) != (rng.random() < 0.03) else "allow"
        for url, _ in examples
    ]
    counts = Counter(
        (subset, verdict)
        for (_, tokens), verdict in zip(examples, verdicts)
        for size in (1, 2, 3)
        for subset in combinations(tokens, size)
    )
    confidences = {
        key: n / (counts[key[0], "allow"] + counts[key[0], "block"])
        for key, n in counts.items()
        if n >= 8
    }
    expected = [
        (list(subset), verdict, confidence, counts[subset, verdict] / 400)
        for (subset, verdict), confidence in confidences.items()
        if confidence >= 0.9
        and all(
            confidences.get((parent, verdict), 0) < confidence
            for parent in combinations(subset, len(subset) - 1)
        )
    ]
    rows = [(url, verdict) for (url, _), verdict in zip(examples, verdicts)]
    with capture_plans() as plans:
        rules_df = mine_url_rules(
            create_labelled_urls_df(spark, [*rows, *rows[:9], ("x://y", None)]),
            min_support=0.02,
        )
        assert_same_rows(
            rules_df.select("rule_tokens", "verdict", "confidence", "support"), expected
        )
        results = filter_urls(
            create_urls_df(spark, [generate_url(rng)[0] for _ in range(100)]),
            [],
            rules_df,
        ).collect()
    assert {("free-win" in row.url, row.verdict) for row in results} == {
        (True, "block"),
        (False, "allow"),
    }
    assert not re.search("Python|Pandas|InArrow|Cartesian|NestedLoop", "".join(plans))


def test_mining_scales_to_many_shared_tokens_and_listed_rules_take_precedence(spark):
    path = "/".join(first + second for first in "abcdef" for second in "ghijklmn")
    urls = [
        f"x://{host}.net/{path}/{i}" for host in ("casino", "news") for i in range(20)
    ]
    rules_df = mine_url_rules(
        label_urls(create_urls_df(spark, [*urls, None]), [], ["casino"])
    )
    result_df = filter_urls(
        create_urls_df(spark, ["x://casino.io/", "x://casino.org/", "x://other.net/"]),
        LISTED_RULES,
        rules_df,
    )
    expected = [("casino.io", "block"), ("casino.org", "allow"), ("other.net", "allow")]
    assert_same_rows(result_df.select("host", "verdict"), expected)


@pytest.mark.parametrize("max_vocabulary", [10_000, 0])
def test_mines_rules_with_tokens_twenty_positions_apart(
    spark, monkeypatch, max_vocabulary
):
    monkeypatch.setattr(
        "tabsift.operators.mining.baskets.MAX_VOCABULARY", max_vocabulary
    )
    path = "/".join("abcdefghijklmnopqrst")
    # Synthetic URLs. The rule reaches min_urls only if both long and both short blocked URLs are counted.
    rows = [
        (f"x://free/{url_path}?win=now#{i}", "block")
        for url_path in (path, "")
        for i in range(2)
    ]
    allowed_urls = [
        f"x://news/{path}?win=now",
        f"x://free/{path}?win",
        f"x://free/{path}?now",
    ]
    rows += [(f"{url}#{i}", "allow") for url in allowed_urls for i in range(2)]
    rules_df = mine_url_rules(create_labelled_urls_df(spark, rows), min_urls=4)
    expected = [(["host:free", "query:now", "query:win"], "block", 1.0, 0.4)]
    assert_same_rows(
        rules_df.select("rule_tokens", "verdict", "confidence", "support"), expected
    )


def test_handles_empty_input_and_conflicting_columns(spark, no_rules):
    assert (
        filter_urls(create_urls_df(spark, []), LISTED_RULES, no_rules).collect() == []
    )
    result_df = filter_urls(
        with_conflicting_columns(create_urls_df(spark, ["x://y"])),
        LISTED_RULES,
        no_rules,
    )
    assert_other_columns_preserved(result_df, ["host", "path", "rule", "verdict"])
