"""Tests for operators under data skew (one key has a third of all rows) and for their physical plans."""

import random
import re

import numpy as np
import pytest
from pyspark.sql.functions import (
    array,
    col,
    concat,
    desc,
    lit,
    spark_partition_id,
    when,
)

from helpsift.functions.text import letter_runs
from helpsift.operators import dictionary, ordered, ranking, sizing, tfidf
from helpsift.operators.canonical import with_catalog
from helpsift.operators.joins import lookup_join
from helpsift.operators.sentiment import with_sentiment
from helpsift.operators.summaries import compute_exact_summary
from helpsift.operators.text_features import remove_stop_words
from helpsift.plans import analysis, evaluation, features
from helpsift.session import session_settings
from tests.compare import assert_same_rows
from tests.support import frame, physical_plan, table

NUM_TASKS = 12


@pytest.fixture
def many_tasks(spark, as_if_large):
    """Disable partition coalescing so small shuffles run across many tasks, as large ones would."""
    settings = {
        "spark.sql.shuffle.partitions": str(NUM_TASKS),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture
def skewed(spark):
    """Return 30,000 rows where key 0 and the null key each account for a third."""
    key = when(col("id") % 3 == 0, 0).when(col("id") % 3 == 1, col("id") % 1_000)
    return spark.range(30_000).withColumn("key", key)


def largest_task_share(df):
    partition_sizes = table(
        df.select("*", spark_partition_id().alias("task"))
    ).task.value_counts()
    return partition_sizes.max() / partition_sizes.sum()


@pytest.mark.parametrize(
    ("how", "nulls_match"), [("left", False), ("left", True), ("inner", True)]
)
def test_salted_join_distributes_hot_keys_and_matches_plain_join(
    spark, many_tasks, skewed, how, nulls_match
):
    lookup = frame(
        spark,
        "key int, label string",
        [(None, "none"), *((key, f"k{key}") for key in range(900))],
    )
    joined = lookup_join(skewed, lookup, "key", how, nulls_match=nulls_match)
    join_condition = (
        skewed["key"].eqNullSafe(lookup["key"])
        if nulls_match
        else skewed["key"] == lookup["key"]
    )
    assert_same_rows(
        joined.collect(),
        skewed.join(lookup, join_condition, how).drop(lookup["key"]).collect(),
    )
    assert largest_task_share(joined) < 0.2


def test_salted_join_distributes_duplicate_rows(spark, many_tasks):
    skewed_id = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    df = spark.range(0, 30_000, 1, 60).select(
        skewed_id.alias("id"), skewed_id.alias("key")
    )
    joined = lookup_join(df, spark.range(30_000).toDF("key"), "key", "inner")
    assert joined.count() == 30_000 and largest_task_share(joined) < 0.2


def test_salted_join_preserves_predicate_pushdown(awkward, as_if_large):
    plan_text = physical_plan(
        with_catalog(awkward.reviews(), awkward.catalog()).filter("star_rating = 5")
    )
    assert "_salt" in plan_text and re.search(
        r"PushedFilters: .*EqualTo\(rating,5.0\)", plan_text
    )


@pytest.mark.parametrize("crowded", [[], ["unseen"]])
def test_tfidf_joins_avoid_skew_from_empty_texts_and_unseen_terms(
    spark, many_tasks, monkeypatch, crowded
):
    def spy_lookup_join(df, weights, on, how="left", **kwargs):
        task_shares.append(largest_task_share(lookup_join(df, weights, on, **kwargs)))
        return lookup_join(df, weights, on, how, **kwargs)

    task_shares = []
    default_tokens = array(concat(lit("w"), col("id") % 500))
    tokens = when(col("id") % 3 == 0, lit(crowded).cast("array<string>")).otherwise(
        default_tokens
    )
    reviews = spark.range(9_000).select(
        col("id").alias("review_id"), lit(1).alias("is_helpful"), tokens.alias("t")
    )
    monkeypatch.setattr(tfidf, "lookup_join", spy_lookup_join)
    assert tfidf.diagnose_tfidf(reviews, "t").first().review_count == 9_000
    tfidf.apply_term_weights(
        reviews, "t", tfidf.fit_term_weights(reviews.filter("review_id % 3 > 0"), "t")
    )
    assert len(task_shares) == 2 and max(task_shares) < 0.2


def test_top_fraction_metrics_rank_only_reviews_tied_at_cutoff(spark, monkeypatch):
    def spy_with_position(df, *args):
        ranked_counts.append(df.count())
        return ordered.with_position(df, *args)

    ranked_counts = []
    columns = ["review_id", "model_name", "probability", "is_helpful"]
    scored = (
        spark.range(1_000)
        .selectExpr("id", "'m'", "id % 25 / 25", "int(id < 100)")
        .toDF(*columns)
    )
    monkeypatch.setattr(ranking, "with_position", spy_with_position)
    metrics = ranking.compute_top_fraction_metrics(scored).first()
    assert (
        metrics.top_count,
        metrics.cutoff_score,
        metrics.helpful_in_top,
        ranked_counts,
    ) == (50, 23 / 25, 8, [40])


def test_lookup_is_broadcast_only_within_threshold(spark, skewed):
    lookup = spark.range(1_000).toDF("key")
    assert "SortMergeJoin" not in physical_plan(lookup_join(skewed, lookup, "key"))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1kb"}):
        assert not sizing.can_broadcast(lookup)
        assert "SortMergeJoin" in physical_plan(lookup_join(skewed, lookup, "key"))


def test_running_totals_span_partitions_and_split_skewed_groups(many_tasks, skewed):
    totals = ordered.with_running_totals(
        skewed.withColumn("amount", col("id") % 7), [desc("id")], ["amount"], ["key"]
    )
    rows = table(totals).sort_values("id", ascending=False)
    amounts = rows.groupby("key", dropna=False).amount
    assert (rows.running_amount == amounts.cumsum()).all()
    assert (rows.total_amount == amounts.transform("sum")).all()
    assert largest_task_share(totals) < 0.2


def test_exact_summary_matches_numpy(spark, many_tasks):
    rng = random.Random(5)
    rows = [
        (rng.choice("aab"), 1e6 + round(rng.gauss(0, 1), 2), rng.randint(1, 4))
        for _ in range(2_000)
    ]
    df = frame(
        spark,
        "kind string, x double, copies int",
        [*rows, ("a", None, 9), ("single", 2.0, 1)],
    )
    summary = table(compute_exact_summary(df, ["x"], ["kind"], weight="copies"), "kind")
    for kind in "ab":
        values = np.sort(
            [
                x
                for row_kind, x, copies in rows
                if row_kind == kind
                for _ in range(copies)
            ]
        )
        actual = summary.loc[kind]
        quantiles = np.percentile(values, [25, 50, 75, 90])
        assert list(actual[["q25", "median", "q75", "q90"]]) == pytest.approx(
            quantiles, rel=1e-12
        )
        assert actual.lower_median == values[(len(values) - 1) // 2]
        assert (actual.mean_value, actual.std_value) == pytest.approx(
            (values.mean(), values.std(ddof=1))
        )
    assert summary.loc["single"].q90 == 2 and np.isnan(summary.loc["single"].std_value)


def test_large_dictionary_join_matches_inline_lookup(awkward, as_if_large, monkeypatch):
    def build_text_features():
        scored = with_sentiment(
            awkward.reviews().select("review_id", "review_text"), awkward.lexicon()
        )
        return remove_stop_words(
            scored, letter_runs(col("review_text")), awkward.read("stop_words"), "kept"
        )

    inline = build_text_features()
    assert "Exchange" not in physical_plan(inline)
    monkeypatch.setattr(dictionary, "MAX_INLINE_WORDS", 2)
    joined = build_text_features()
    assert "Exchange" in physical_plan(joined)
    assert_same_rows(joined.collect(), inline.collect())


@pytest.mark.parametrize(
    ("plan", "columns"),
    [
        (features.temporal_features, {"review_id", "timestamp_ms"}),
        (analysis.target_ratio_leakage, {"user_id", "parent_asin", "helpful_vote"}),
        (analysis.sentiment_by_class, {"text", "helpful_vote"}),
        (
            evaluation.confusion_matrix,
            {"review_id", "model_name", "probability", "helpful_vote"},
        ),
    ],
)
def test_scans_prune_unused_columns(spark, awkward, plan, columns):
    schemas = re.findall(
        r"ReadSchema: struct<(.*)>", physical_plan(plan(spark, awkward.folder))
    )
    assert set(re.findall(r"(\w+):", ",".join(schemas))) == columns


def test_salting_preserves_column_pruning(spark, awkward, as_if_large):
    plan_text = physical_plan(features.naive_ratio_features(spark, awkward.folder))
    assert "_salt" in plan_text and not re.search(
        r"ReadSchema: .*\b(text|images):", plan_text
    )
