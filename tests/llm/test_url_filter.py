"""Tests for host rules against SQL and mined rules against brute-force itemset counts. All URLs are synthetic."""

import random
from collections import Counter
from itertools import combinations
from string import ascii_lowercase

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from helpsift.llm import queries
from helpsift.llm.url_filter import HostRule, MiningSettings, classify_urls, mine_rules
from tests.compare import assert_matches_sql
from tests.llm.support import count_tuples, with_conflicting_columns
from tests.support import frame, write_parquet

LABELLED_SCHEMA = "url string, unwanted boolean"
PAGES_SCHEMA = "page_id bigint, url string"
EDGE_CASE_URLS = [
    None,
    "",
    "example.net/en/",
    "http://NET/",
    "http://example.net",
    "http://planet/x",
    "HTTP://Ä.Example.NET/en/x?y#z",
    "http://badexample.net/en/",
    "http://example.net/EN/",
    "http://example.net:80/en/",
    "x://a.example.com/de/\n?next=http://org/fr/",
    "http://a.org?/fr/",
    "http://a.org/fr/" + "long/" * 20_000,
]


def assert_host_rules_match_sql(spark, folder):
    verdicts_df = queries.url_verdicts(spark, folder)
    assert set(count_tuples(verdicts_df, "verdict")) <= {("allow",), ("block",)}
    host_verdict = when(col("rule").isNotNull(), col("verdict")).alias("verdict")
    host_verdicts_df = verdicts_df.select(
        "page_id", "host", "path", "rule", host_verdict
    )
    assert_matches_sql(host_verdicts_df, queries.HOST_RULE_VERDICTS_SQL, folder)


def test_host_rules_match_sql_on_sample(spark, sample):
    assert_host_rules_match_sql(spark, sample.folder)


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [*enumerate(EDGE_CASE_URLS), (3, EDGE_CASE_URLS[3]), (None, EDGE_CASE_URLS[3])],
    ],
    ids=len,
)
def test_host_rules_match_sql_on_edge_cases(spark, tmp_path, rows):
    write_parquet(
        with_conflicting_columns(frame(spark, PAGES_SCHEMA, rows)).drop("host", "path"),
        tmp_path / "pages.parquet",
    )
    labels = [(page_id, None, page_id and page_id % 2) for page_id, _ in rows]
    write_parquet(
        frame(spark, "doc_id bigint, quality int, toxic int", labels),
        tmp_path / "labels.parquet",
    )
    assert_host_rules_match_sql(spark, str(tmp_path))


def test_mined_rules_are_minimal_itemsets_meeting_support_and_confidence(
    spark, as_if_large
):
    rng = random.Random(2)
    rows = []
    support = Counter()
    coverage = Counter()
    for i in range(600):
        tokens = sorted(rng.sample("abcdefghijklmnopqrst", rng.choice([3, 6, 12])))
        is_unwanted = ({"a", "b"} <= set(tokens) or {"c", "m", "t"} <= set(tokens)) != (
            rng.random() < 0.03
        )
        rows.append((f"http:///{'-'.join(tokens)}/{i}", is_unwanted))
        itemsets = [
            items
            for size in (1, 2, 3)
            for items in combinations([f"path:{token}" for token in tokens], size)
        ]
        coverage.update(itemsets)
        support.update(itemsets * is_unwanted)
    strong_itemsets = {
        items
        for items, count in support.items()
        if count >= 20 and count / coverage[items] >= 0.8
    }
    minimal_itemsets = {
        items
        for items in strong_itemsets
        if not any(set(other) < set(items) for other in strong_itemsets)
    }

    labelled_df = with_conflicting_columns(
        frame(
            spark,
            LABELLED_SCHEMA,
            [*rows, *rows[:50], (None, True), ("http://a/b", None)],
        )
    )
    rules = mine_rules(labelled_df, MiningSettings(min_urls=20))
    actual = {
        tuple(rule["items"]): (rule.support, rule.confidence)
        for rule in rules.collect()
    }
    assert actual == {
        items: (support[items], support[items] / coverage[items])
        for items in minimal_itemsets
    }
    assert {("path:a", "path:b"), ("path:c", "path:m", "path:t")} <= minimal_itemsets

    urls = ["http://new.test/B/z/A", "http://a.test/b", "http://safe.test/a/b", None]
    pages = with_conflicting_columns(frame(spark, PAGES_SCHEMA, enumerate(urls)))
    classified_df = classify_urls(pages, [HostRule("allow", "safe.test")], rules)
    assert count_tuples(
        classified_df, "page_id", "rule", "verdict", "mined_rule"
    ) == Counter(
        [
            (0, None, "block", "path:a path:b"),
            (1, None, "allow", None),
            (2, "safe.test/", "allow", "path:a path:b"),
            (3, None, "allow", None),
        ]
    )


def test_mining_scales_to_many_co_occurring_tokens(spark):
    path = "/".join(first + second for first in "ab" for second in ascii_lowercase[:20])
    rules = mine_rules(
        frame(spark, LABELLED_SCHEMA, [(f"http:///{path}/{i}", True) for i in range(6)])
    )
    assert count_tuples(
        rules.select(F.size("items").alias("size"), "support"), "size", "support"
    ) == {(1, 6): 40}
