"""Tests for model fitting, persistence, scoring and tuning, using small synthetic data and NumPy as a reference."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, Tokenizer, VectorAssembler
from pyspark.sql.functions import col, lit

from helpsift.errors import CheckFailed, InputError
from helpsift.jobs import scoring
from helpsift.models.encoding import FeatureEncoder
from helpsift.models.learners import Boosting, Logistic
from helpsift.models.model import HelpfulnessModel
from helpsift.models.recipes import (
    TEXT_RECIPE,
    LookupTables,
    FeatureSpec,
    prepare_features,
)
from helpsift.models.training import training_set
from tests.support import read_csv, read_json, roc_auc, table

FULL_RECIPE = replace(TEXT_RECIPE, activity=("user", "product"), buckets=512)
NUMERIC_RECIPE = FeatureSpec(("star_rating", "review_length"))
SMALL_BOOSTING_CONFIG = Boosting(
    num_leaves=4, learning_rate=0.5, rounds=3, min_leaf_rows=5, validation_share=0.2
)


@pytest.fixture(scope="module")
def lookups(awkward):
    return LookupTables(
        awkward.catalog(), awkward.lexicon(), awkward.read("stop_words")
    )


@pytest.fixture(scope="module")
def model(awkward, lookups):
    return HelpfulnessModel.fit(
        awkward.reviews(), FULL_RECIPE, lookups, Logistic(reg_param=0.05, iterations=10)
    )


@pytest.fixture(scope="module")
def scores(awkward, model):
    return table(
        model.score(awkward.reviews("test_reviews"), awkward.catalog()), "review_id"
    )


@pytest.fixture(scope="module")
def saved(spark, model, tmp_path_factory):
    path = tmp_path_factory.mktemp("model")
    model.save(spark, str(path))
    return str(path)


def test_edge_case_scores_are_valid_and_meet_min_auc(scores):
    assert len(scores) == 150 and scores.probability_helpful.between(0, 1).all()
    assert (scores.predicted_helpful == (scores.probability_helpful > 0.5)).all()
    assert roc_auc(scores.is_helpful, scores.probability_helpful) > 0.85


def test_boosted_trees_train_on_all_numeric_features_and_hash_buckets(awkward, lookups):
    tree_model = HelpfulnessModel.fit(
        awkward.reviews(), FULL_RECIPE, lookups, SMALL_BOOSTING_CONFIG
    )
    assert (
        tree_model.record["feature_count"]
        == tree_model.classifier.numFeatures
        == 15 + 512
    )
    assert (
        tree_model.classifier.featureImportances[
            15 + HashingTF(numFeatures=512).indexOf("transfer")
        ]
        > 0
    )


def test_scores_are_independent_of_votes_and_scoring_batch(awkward, model, scores):
    subset = (
        awkward.reviews("test_reviews")
        .filter("review_id < 1020")
        .drop("helpful_votes", "is_helpful")
    )
    actual = table(
        model.score(subset, awkward.catalog()), "review_id"
    ).probability_helpful
    pd.testing.assert_series_equal(actual, scores.probability_helpful[actual.index])


def test_saved_model_reproduces_scores(spark, awkward, saved, scores, tmp_path):
    test_path, catalog_path = awkward.paths("test_reviews", "products")
    scoring.predict(
        spark,
        saved,
        test_path,
        str(tmp_path),
        catalog_path,
        debug_rows=7,
        full_predictions=True,
    )
    header, *rows = read_csv(tmp_path / "submission.csv")
    assert header == ["review_id", "probability_helpful"]
    assert {int(key): float(score) for key, score in rows} == pytest.approx(
        scores.probability_helpful.to_dict()
    )
    assert len(read_csv(tmp_path / "debug.csv")) == 8
    assert spark.read.parquet(str(tmp_path / "predictions")).count() == 150
    expected_stats = scores.probability_helpful.agg(
        ["count", "min", "max", "mean", "std"]
    )
    assert list(read_json(tmp_path / "stats.json").values()) == pytest.approx(
        list(expected_stats)
    )


def test_missing_features_raise_and_write_error_record_unless_forced(
    spark, awkward, saved, tmp_path
):
    args = (spark, saved, awkward.path("test_reviews"), str(tmp_path))
    with pytest.raises(CheckFailed, match="524 features where 527"):
        scoring.predict(*args)
    assert (
        read_json(tmp_path / "error.json")["error"] == "CheckFailed"
        and not (tmp_path / "submission.csv").exists()
    )
    assert scoring.predict(*args, force=True).count() == 150
    with pytest.raises(InputError, match="no model"):
        HelpfulnessModel.load(spark, str(tmp_path))


def test_external_spark_pipeline_uses_id_column_from_metadata(spark, awkward, tmp_path):
    stages = [
        Tokenizer(inputCol="review_text", outputCol="words"),
        HashingTF(inputCol="words", outputCol="counts", numFeatures=32),
        VectorAssembler(inputCols=["counts", "star_rating"], outputCol="inputs"),
        LogisticRegression(featuresCol="inputs", labelCol="is_helpful", maxIter=3),
    ]
    Pipeline(stages=stages).fit(awkward.reviews().dropna()).save(
        str(tmp_path / "model")
    )
    (tmp_path / "model" / "record.json").write_text('{"id_column": "asin"}')
    scored = table(
        scoring.predict(
            spark, str(tmp_path / "model"), awkward.path("test_reviews"), str(tmp_path)
        )
    )
    assert len(scored) == 150 and "P0v" in set(scored.review_id)


def test_held_out_rows_do_not_leak_into_training(awkward, lookups):
    prepared = prepare_features(awkward.reviews(), FULL_RECIPE, lookups)
    is_test = col("review_id") > 200
    with training_set(prepared, FULL_RECIPE, Logistic(), is_test=is_test) as data:
        assert sum(data.classes) == 200
        actual = dict(data.side("train").select("review_id", "features").collect())
    train = prepared.filter(~is_test)
    expected = (
        FeatureEncoder.fit(train, FULL_RECIPE)
        .encode(train, lit(True))
        .select("review_id", "features")
        .collect()
    )
    assert all(
        np.allclose(vector.toArray(), actual[review_id].toArray())
        for review_id, vector in expected
    )
