"""Tests for sampling, splits, folds, class weights and heuristic labels."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import desc

from helpsift.errors import InputError
from helpsift.jobs import splitting
from helpsift.operators import splits, weights
from helpsift.plans import labels as plans
from helpsift.plans import sql
from helpsift.session import session_settings
from tests.compare import assert_matches_sql
from tests.support import frame, read_json, table


def assert_fraction_close(mask, fraction):
    assert (
        abs(mask.sum() - fraction * len(mask))
        <= 4 * math.sqrt(fraction * (1 - fraction) * len(mask)) + 1
    )


def subset_indexes(reviews):
    helpful = reviews.is_helpful == 1
    lower_half = reviews.index <= np.median(reviews.index)
    masks = (
        helpful,
        ~helpful,
        lower_half,
        ~lower_half,
        reviews.product_id == reviews.product_id.mode()[0],
    )
    return [reviews.index, *(reviews.index[mask] for mask in masks)]


def test_sampling_is_uniform_across_subsets(spark, sample):
    sampled = table(plans.review_sample(spark, sample.folder), "review_id")
    for subset in subset_indexes(table(sample.reviews(), "review_id")):
        assert_fraction_close(subset.isin(sampled.index), 0.1)
    assert splits.sample_of_size(sample.reviews(), 10**9).count() == 5_000


@pytest.mark.parametrize(
    "assign",
    [
        lambda df, seed: splits.sample_of_size(df, 100, seed),
        lambda df, seed: splits.with_split(df, seed=seed),
        lambda df, seed: splits.with_folds(df, seed=seed),
    ],
)
def test_assignments_depend_on_seed_but_not_on_partitioning(spark, awkward, assign):
    reviews = awkward.reviews().select("review_id", "is_helpful")
    baseline = set(assign(reviews, 42).collect())
    with session_settings(spark, {"spark.sql.shuffle.partitions": "7"}):
        assert (
            set(assign(reviews.orderBy(desc("review_id")).repartition(5), 42).collect())
            == baseline
        )
    assert set(assign(reviews, 43).collect()) != baseline


def test_split_job_writes_train_and_test_sets_with_report(
    spark, awkward, tmp_path, caplog
):
    rows = table(
        splitting.split_reviews(spark, awkward.path("reviews"), str(tmp_path)),
        "review_id",
    )
    assert len(rows) == 360 and (tmp_path / "test" / "year=2023" / "month=1").is_dir()
    for subset in subset_indexes(rows):
        assert_fraction_close(rows.split[subset] == "test", 0.2)

    report = read_json(tmp_path / "report.json")
    train = rows[rows.split == "train"]
    assert {
        entry["side"]: entry["review_count"] for entry in report["classes"]
    } == rows.split.value_counts().to_dict()
    assert report["train_lengths"][0]["median"] == train.review_length.median()
    null_counts = (
        pd.DataFrame(report["null_checks"])
        .set_index(["check_name", "side"])
        .violations["null_star_rating"]
    )
    assert (
        null_counts["input"]
        == null_counts["train"] + null_counts["test"]
        == rows.star_rating.isna().sum()
    )
    assert "null_star_rating" in caplog.text


def test_split_is_uniform_across_subsets(spark, sample):
    assignments = table(plans.train_test_split(spark, sample.folder), "review_id").split
    for subset in subset_indexes(table(sample.reviews(), "review_id")):
        assert_fraction_close(assignments[subset] == "test", 0.2)


def test_stratified_folds_are_balanced_and_shuffled(spark, sample):
    rows = table(plans.stratified_folds(spark, sample.folder), "review_id")
    fold_sizes = pd.crosstab(rows.is_helpful, rows.fold)
    assert len(rows) == 5_000 and list(fold_sizes.columns) == [0, 1, 2]
    assert (fold_sizes.max(axis=1) - fold_sizes.min(axis=1)).max() <= 1
    assert_fraction_close(rows.fold.diff() == 0, 1 / 3)


def test_unstratified_folds_do_not_require_label(spark):
    folds = table(
        splits.with_folds(spark.range(103), folds=5, stratified=False, key="id")
    ).fold
    assert sorted(folds.value_counts()) == [20, 20, 21, 21, 21]


def test_weights_balance_training_classes_and_leave_validation_unweighted(
    spark, sample
):
    rows = table(plans.stratified_validation_split(spark, sample.folder), "review_id")
    for _, class_rows in rows.groupby("is_helpful"):
        assert_fraction_close(class_rows.split == "validation", 0.1)
    assert set(rows.weight[(rows.split == "validation") | (rows.is_helpful == 0)]) == {
        1
    }
    weight_sums = rows[rows.split == "train"].groupby("is_helpful").weight.sum()
    assert weight_sums[1] == pytest.approx(weight_sums[0])


def test_class_weighting_strategies():
    counts = weights.ClassCounts(helpful=2, not_helpful=50)
    assert [
        counts.helpful_weight(mode) for mode in ("balanced", "auto", "none", "2.5", 4)
    ] == [25, 10, 1, 2.5, 4]
    for invalid_mode in ("heavy", 0):
        with pytest.raises(InputError):
            counts.helpful_weight(invalid_mode)


@pytest.mark.parametrize(
    ("labels", "problem"),
    [([1, 1, None], "both classes"), ([0, 1, 2], "neither 0 nor 1")],
)
def test_rejects_invalid_labels(spark, labels, problem):
    with pytest.raises(InputError, match=problem):
        weights.count_classes(frame(spark, "is_helpful int", zip(labels)))


def test_heuristic_labels_use_median_score_as_threshold(spark, awkward):
    labelled = plans.heuristic_labels(spark, awkward.folder)
    expected_sql = f"""
        SELECT DISTINCT id, (0.3 * coalesce(stars, 0) / 5 + 0.2 * ln(1 + length(coalesce(review_body, '')))
            + 0.2 * (sentiment_compound + 1) / 2 + 0.15 * ln(1 + token_count)) / 0.85 AS helpful_score
        FROM {sql.with_sentiment("shop_reviews", "review_body")}
    """
    assert_matches_sql(
        labelled.select("id", "helpful_score"), expected_sql, awkward.folder
    )
    rows = table(labelled)
    assert set(rows.score_threshold) == {
        rows.helpful_score.quantile(0.5, interpolation="lower")
    }
    assert (rows.is_helpful == (rows.helpful_score >= rows.score_threshold)).all()
