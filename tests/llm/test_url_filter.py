"""Tests for URL rule mining and classification. All URLs are synthetic."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from itertools import product

import pytest

from botsieve.functions.expressions import create_local_df
from botsieve.llm.queries import SITE_RULES, url_verdicts
from botsieve.llm.url_filter import classify_urls, mine_rules
from tests.llm.corpus import read_sample_rows
from tests.support import collect_by_key, get_physical_plan, collect_tuples

LABELLED_URLS_DDL = "url string, blocked boolean"


def generate_labelled_urls(seed: int, count: int) -> list[tuple[str, bool]]:
    """Generate URLs, labelled as blocked if the host has "casino" or the path has both "cheap" and "pills"."""
    rng, rows = random.Random(seed), []
    for i in range(count):
        host = rng.choice(["news", "shop", "blog", "wiki", "casino"])
        first = rng.choice(["cheap", "good", "new"])
        second = rng.choice(["pills", "books", "bikes"])
        is_blocked = host == "casino" or (first, second) == ("cheap", "pills")
        rows.append(
            (f"https://{host}.example.io/{first}/{second}/{seed}x{i}", is_blocked)
        )
    return rows


@pytest.fixture(scope="module")
def rules(spark):
    return mine_rules(
        create_local_df(
            spark,
            [*generate_labelled_urls(0, 600), (None, True), ("http://a.io/", None)],
            LABELLED_URLS_DDL,
        )
    )


def test_mines_minimal_high_confidence_rules_that_classify_unseen_urls(spark, rules):
    expected = [(["host:casino"], 1), (["path:cheap", "path:pills"], 1)]
    assert sorted(collect_tuples(rules, "rule_tokens", "confidence")) == expected
    verdicts = collect_tuples(
        classify_urls(
            create_local_df(spark, generate_labelled_urls(1, 300), LABELLED_URLS_DDL),
            [],
            rules,
        ),
        "blocked",
        "verdict",
    )
    assert set(verdicts) == {(True, "block"), (False, "allow")}


def reference_mine_rules(rows: list[tuple[str, bool]]) -> list[tuple]:
    """Mine rules from all itemsets, of any size, found in at least five blocked URLs. Row sets are bitmasks."""
    token_masks = defaultdict(int)
    for row_index, (url, _) in enumerate(rows):
        host, path = url.removeprefix("https://").split("/", 1)
        for token in [
            *(f"host:{word}" for word in host.split(".")),
            *(f"path:{word}" for word in path.split("/")),
        ]:
            token_masks[token] |= 1 << row_index
    blocked_mask = sum(
        is_blocked << row_index for row_index, (_, is_blocked) in enumerate(rows)
    )
    frequent_tokens = [
        token
        for token in token_masks
        if (token_masks[token] & blocked_mask).bit_count() >= 5
    ]
    rules = []
    itemsets = {(): ((1 << len(rows)) - 1, 0)}
    while itemsets:
        prev_itemsets, itemsets = itemsets, {}
        for prefix, token in product(prev_itemsets, frequent_tokens):
            match_mask = prev_itemsets[prefix][0] & token_masks[token]
            if (token,) > prefix[-1:] and (
                support := (match_mask & blocked_mask).bit_count()
            ) >= 5:
                rule, confidence = (*prefix, token), support / match_mask.bit_count()
                max_subset_confidence = max(
                    prev_itemsets[rule[:i] + rule[i + 1 :]][1] for i in range(len(rule))
                )
                itemsets[rule] = match_mask, max(confidence, max_subset_confidence)
                if confidence >= 0.8 and confidence > max_subset_confidence:
                    rules.append((list(rule), support, confidence))
    return sorted(rules)


@pytest.mark.parametrize("basket_tokens", [2, 10])
def test_mines_rule_for_four_token_pattern(spark, basket_tokens):
    parts = product(
        ["cdn", "www"], ["files", "news"], ["io", "org"], ["get", "read"], range(6)
    )
    urls = [
        "https://{}.{}.{}/{}/".format(*words) + f"n{i}" for i, words in enumerate(parts)
    ]
    labelled_df = create_local_df(
        spark, [(url, "cdn.files.io/get" in url) for url in urls], LABELLED_URLS_DDL
    )
    rules_df = mine_rules(labelled_df, basket_tokens=basket_tokens)

    assert collect_tuples(rules_df.drop("token")) == [
        (["host:cdn", "host:files", "host:io", "path:get"], 6, 1)
    ]
    assert set(
        collect_tuples(classify_urls(labelled_df, [], rules_df), "blocked", "verdict")
    ) == {(True, "block"), (False, "allow")}


def test_rules_match_reference_with_noisy_labels(spark):
    rng = random.Random(2)
    rows = [
        (url, blocked != (rng.random() < 0.15))
        for url, blocked in generate_labelled_urls(2, 400)
    ]
    assert sorted(
        collect_tuples(
            mine_rules(create_local_df(spark, rows * 2, LABELLED_URLS_DDL)).drop(
                "token"
            )
        )
    ) == reference_mine_rules(rows)


def test_rules_match_reference_for_long_urls(spark):
    rng, rows = random.Random(3), []
    for i in range(300):
        words = rng.sample([f"w{word_id}" for word_id in range(24)], rng.randint(2, 18))
        is_blocked = {"w1", "w2"} <= set(words) or rng.random() < 0.4
        rows.append((f"https://site.io/{'/'.join(words)}/{i}", is_blocked))
    assert sorted(
        collect_tuples(
            mine_rules(create_local_df(spark, rows, LABELLED_URLS_DDL)).drop("token")
        )
    ) == reference_mine_rules(rows)


@pytest.mark.parametrize("others", [[], [("http://other.io/", False)]])
def test_long_frequent_pattern_avoids_combinatorial_explosion(spark, others):
    path = "/".join(f"part{i}" for i in range(300))
    rows = [
        (f"http://{host}.io/{path}/{i}", host == "bad")
        for host in ("bad", "fine")
        for i in range(20)
    ]
    assert collect_tuples(
        mine_rules(create_local_df(spark, rows + others, LABELLED_URLS_DDL)),
        "rule_tokens",
    ) == [(["host:bad"],)]


def test_longest_matching_site_rule_applies_and_overrides_mined_rules(spark, rules):
    expected = {
        "http://A.Example.NET/en/X?q=/de/#f": (
            "a.example.net",
            "/en/X",
            "example.net/en/",
            "allow",
        ),
        "http://casino.example.net/en/": (
            "casino.example.net",
            "/en/",
            "example.net/en/",
            "allow",
        ),
        "http://casino.example.org/en/": ("casino.example.org", "/en/", None, "block"),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "x://example.com/de/\n1": (
            "example.com",
            "/de/\n1",
            "example.com/de/",
            "block",
        ),
        "://org/fr/": ("org", "/fr/", "org/fr/", "allow"),
        "http://internet/": ("internet", "/", None, "allow"),
        "http://a.net?to=http://b.net/": ("a.net", "", None, "allow"),
        "http://Ä.net:80/": ("Ä.net:80", "/", None, "allow"),
        "casino.net/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    classified_df = classify_urls(
        create_local_df(spark, zip(expected), "url string"), SITE_RULES, rules
    )
    assert {
        row[0]: row[1:]
        for row in collect_tuples(
            classified_df, "url", "host", "path", "rule", "verdict"
        )
    } == expected


def test_report_classifies_every_sample_page_without_python_udfs(spark, data_dir):
    report_df = url_verdicts(spark, str(data_dir / "sf0.01"))
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(report_df))
    rows_by_page_id = collect_by_key(report_df, "page_id")
    for page in read_sample_rows(data_dir / "sf0.01", "pages"):
        row = rows_by_page_id.pop(page["page_id"])
        assert f"://{row['host']}{row['path']}" in page["url"] and row["verdict"] in (
            "allow",
            "block",
        )
    assert not rows_by_page_id
