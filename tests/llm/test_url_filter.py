import random
import re
from collections import Counter
from itertools import combinations

import pytest

from paywarden.llm import lookups
from paywarden.llm.queries import SITE_RULES, url_verdicts
from paywarden.llm.url_filter import (
    apply_site_rules,
    classify_urls,
    mine_rules,
    generate_weak_labels,
)
from tests.comparing import assert_same_rows
from tests.llm.building import uses_python_udf, table, with_clashing_columns

PAGE_SCHEMA = "page_id bigint, url string"
LABELLED_URL_SCHEMA = "host string, path string, verdict string"


def tokens(host, path):
    parts = {"host": host, "path": path}
    return {
        f"{prefix}:{word}"
        for prefix, part in parts.items()
        for word in re.findall("[a-z0-9]+", part)
    }


@pytest.fixture(scope="module")
def labelled():
    """Return synthetic URLs with slight label noise. "casino" is blocked alone, "free" and "win" only together."""
    rng = random.Random(1)
    words = ["free", "win", "casino", "news", "shop", "wiki", "maps"]
    rows = []
    for _ in range(900):
        host = f"{rng.choice(words)}.{rng.choice(['test', 'invalid'])}"
        path = f"/{rng.choice(words[1:2] + words[3:])}/"
        is_spam = host.startswith("casino") or (
            host.startswith("free") and path == "/win/"
        )
        rows.append(
            (
                host,
                path + str(rng.randrange(10**6)),
                "block" if is_spam != (rng.random() < 0.02) else "allow",
            )
        )
    return rows


def brute_force_rules(labelled_urls, min_support_count, min_confidence):
    total_counts, block_counts = Counter(), Counter()
    for host, path, verdict in labelled_urls:
        itemsets = [
            itemset
            for size in (1, 2, 3)
            for itemset in combinations(sorted(tokens(host, path)), size)
        ]
        total_counts.update(itemsets)
        block_counts.update(itemsets if verdict == "block" else [])
    confidences = {
        itemset: n / total_counts[itemset]
        for itemset, n in block_counts.items()
        if n >= min_support_count
    }
    return [
        (itemset, block_counts[itemset], confidence)
        for itemset, confidence in confidences.items()
        if confidence >= min_confidence
        and all(
            confidences.get(subset, 0) < confidence
            for subset in combinations(itemset, len(itemset) - 1)
        )
    ]


def test_mined_rules_and_their_verdicts_match_brute_force(
    spark, labelled, as_if_large, monkeypatch
):
    monkeypatch.setattr(lookups, "MAX_BROADCAST_ROWS", 0)
    ignored = [("casino.test", "/", None), ("casino.test", "/", "unsure")]
    rules_df = mine_rules(
        table(spark, labelled + ignored, LABELLED_URL_SCHEMA),
        min_support=0.01,
        min_confidence=0.9,
    )
    expected = brute_force_rules(labelled, 9, 0.9)
    assert sorted(
        (tuple(rule.tokens), rule.urls, rule.confidence) for rule in rules_df.collect()
    ) == sorted(expected)

    urls = [row[:2] for row in labelled[:150]] + [
        ("free.example", "/a/b/win"),
        ("unknown.example", "/"),
    ]
    pages_df = table(
        spark,
        [(i, f"http://{host}{path}?x") for i, (host, path) in enumerate(urls)],
        PAGE_SCHEMA,
    )
    classified_rows = sorted(classify_urls(pages_df, [], rules_df).collect())
    assert [row.verdict for row in classified_rows[-2:]] == ["block", "allow"]
    for row, url in zip(classified_rows, urls, strict=True):
        matches = [
            (conf, n, "block", " ".join(items))
            for items, n, conf in expected
            if set(items) <= tokens(*url)
        ]
        assert (row.verdict, row.mined_rule) == max(
            matches, default=(0, 0, "allow", None)
        )[2:]


def test_site_rules_parse_urls_and_prefer_longest_match(spark):
    cases = {
        None: ("", "", None, None),
        "": ("", "", None, None),
        "example.org/es/": ("", "", None, None),
        "http://WWW.Example.ORG/es/A?b#c": (
            "www.example.org",
            "/es/A",
            "example.org/es/",
            "block",
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://example.org/en/12#/es/": (
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://example.org?/es/": ("example.org", "", None, None),
        "http://example.org:80/es/": ("example.org:80", "/es/", None, None),
        "://com/de/x\ny://org/": ("com", "/de/x\ny://org/", "com/de/", "block"),
        "x://É.com/fr/": ("É.com", "/fr/", "com/fr/", "allow"),
    }
    classified_df = apply_site_rules(
        table(spark, enumerate(cases), PAGE_SCHEMA), SITE_RULES
    )
    assert_same_rows(
        classified_df,
        [(page_id, *expected) for page_id, expected in enumerate(cases.values())],
    )


def test_classifies_edge_case_rows_and_matches_all_tokens_of_long_urls(spark):
    long_host = "-".join(f"w{i}" for i in range(20_000))
    rows = [(page_id, "http://casino.test/") for page_id in [1, 1, None, 2, 3, 4]] + [
        (5, None),
        (6, ""),
    ]
    rows += [(7, f"http://{long_host}.casino.invalid/")] + [
        (8, f"http://{long_host[:400]}.test/")
    ] * 6
    pages_df = with_clashing_columns(table(spark, rows, PAGE_SCHEMA))
    classified_df = classify_urls(
        pages_df, SITE_RULES, mine_rules(generate_weak_labels(pages_df, SITE_RULES))
    )
    expected = [
        (page_id, "block" if "casino" in (url or "") else "allow")
        for page_id, url in rows
    ]
    assert_same_rows(classified_df.select("page_id", "verdict"), expected)


def test_allowlisted_paths_do_not_exempt_the_whole_site(spark):
    sections = {
        "casino.com/fr": "allow",
        "casino.com/it": "block",
        "news.com/it": "allow",
    }
    rows = [
        (f"http://{section}/{i}", verdict)
        for section, verdict in sections.items()
        for i in range(6)
    ]
    rows.append(("http://casino.com/pt/9", "block"))
    pages_df = table(spark, enumerate(url for url, _ in rows), PAGE_SCHEMA)
    classified_df = classify_urls(
        pages_df, SITE_RULES, mine_rules(generate_weak_labels(pages_df, SITE_RULES))
    )
    assert_same_rows(
        classified_df.select("page_id", "verdict"),
        list(enumerate(verdict for _, verdict in rows)),
    )


def test_empty_input_returns_no_rules_or_verdicts(spark):
    pages_df = table(spark, [], PAGE_SCHEMA)
    assert (
        classify_urls(
            pages_df, SITE_RULES, mine_rules(generate_weak_labels(pages_df, SITE_RULES))
        ).collect()
        == []
    )


def test_query_blocks_unwanted_sites_without_python_udfs(spark, data_root):
    result_df = url_verdicts(spark, f"{data_root}/sf0.1")
    assert not uses_python_udf(result_df)
    unmatched_rows = [row for row in result_df.collect() if row.rule is None]
    should_block = [
        bool(re.search("casino|pills|bets|adult|ads-|spam", row.host))
        for row in unmatched_rows
    ]
    assert (
        any(should_block)
        and [row.verdict == "block" for row in unmatched_rows] == should_block
    )
