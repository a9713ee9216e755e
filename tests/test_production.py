"""Tests for early stopping, production runs, external exports, raw-text pipelines and ensembles on synthetic data."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from helpsift.errors import InputError
from helpsift.jobs import ensembles, scoring, text
from helpsift.models import stopping
from helpsift.models.learners import Boosting, Logistic
from helpsift.models.model import HelpfulnessModel
from helpsift.models.recipes import (
    METADATA_RECIPE,
    LookupTables,
    FeatureSpec,
    prepare_features,
)
from helpsift.models.training import measure, training_set, with_predictions
from tests.compare import assert_same_rows
from tests.support import frame, read_json, roc_auc, write_parquet, table

NUMERIC_RECIPE = FeatureSpec(("star_rating", "review_length"))
SMALL_BOOSTING_CONFIG = Boosting(
    num_leaves=4, learning_rate=0.5, rounds=3, min_leaf_rows=5
)
EARLY_STOPPING_CONFIG = replace(
    SMALL_BOOSTING_CONFIG,
    rounds=12,
    validation_share=0.3,
    early_stopping=True,
    patience=2,
)


def collect_scores(df):
    return table(
        df.withColumn("review_id", col("review_id").cast("bigint")), "review_id"
    ).probability_helpful


@pytest.mark.parametrize(
    ("areas", "best"),
    [
        ([0.5, 0.4, 0.6, 0.7, 0.7, 0.6], 4),
        ([0.5, 0.4, 0.4, 0.9], 1),
        ([0.5], 1),
        ([0.1, 0.2, 0.3], 3),
    ],
)
def test_find_best_round_stops_when_patience_is_exhausted(areas, best):
    assert stopping.find_best_round(areas, patience=2) == best


def test_early_stopped_model_matches_model_trained_to_best_round(awkward, monkeypatch):
    def fake_areas_by_round(model, df):
        tree_counts.append(model.getNumTrees)
        return [0.5, 0.4, 0.6, 0.5, 0.7, 0.6, 0.6, 0.9][: model.getNumTrees]

    with training_set(
        prepare_features(awkward.reviews(), NUMERIC_RECIPE, LookupTables()),
        NUMERIC_RECIPE,
        EARLY_STOPPING_CONFIG,
    ) as data:
        validation = data.side("validation")
        tree_counts = []
        classifiers = {
            rounds: data.fit(replace(SMALL_BOOSTING_CONFIG, rounds=rounds))
            for rounds in (2, 5)
        }
        exact_auc_pr = [
            measure(with_predictions(validation, clf))["auc_pr"]
            for clf in classifiers.values()
        ]
        assert stopping.areas_by_round(classifiers[5], validation)[
            1::3
        ] == pytest.approx(exact_auc_pr, abs=1e-3)

        monkeypatch.setattr(stopping, "areas_by_round", fake_areas_by_round)
        model = HelpfulnessModel.fit_encoded(
            data, LookupTables(), EARLY_STOPPING_CONFIG
        )
        assert (
            tree_counts,
            model.record["rounds_used"],
            model.record["rounds_run"],
        ) == ([4, 8], 5, 7)
        actual, expected = (
            collect_scores(with_predictions(validation, clf))
            for clf in (model.classifier, classifiers[5])
        )
    pd.testing.assert_series_equal(actual, expected)


def test_blend_is_weighted_average_of_saved_model_scores(spark, awkward, tmp_path):
    catalog = awkward.catalog()
    model_dirs = [str(tmp_path / name) for name in ("linear", "boosted")]
    ratings = catalog.select("product_id", "product_avg_rating_meta")
    reviews = awkward.reviews("test_reviews").join(ratings, "product_id", "left")
    base_scores = []
    for model_dir, learner in zip(
        model_dirs, [Logistic(iterations=5), SMALL_BOOSTING_CONFIG], strict=True
    ):
        model = HelpfulnessModel.fit(
            awkward.reviews(), METADATA_RECIPE, LookupTables(catalog), learner
        )
        model.save(spark, model_dir)
        base_scores.append(
            collect_scores(
                model.score(reviews.fillna({"product_avg_rating_meta": 3.5}), catalog)
            )
        )

    args = (
        spark,
        awkward.path("test_reviews"),
        *model_dirs,
        str(tmp_path),
        awkward.path("products"),
    )
    with pytest.raises(InputError, match="add up to 1"):
        ensembles.blend_saved_models(*args, linear_weight=0.302)
    blended = table(ensembles.blend_saved_models(*args), "review_id")
    assert list(blended.probability_ensemble) == pytest.approx(
        list(0.3 * base_scores[0] + 0.7 * base_scores[1])
    )
    expected_auc = roc_auc(blended.is_helpful, blended.probability_ensemble)
    assert read_json(tmp_path / "metrics.json")["auc_roc"] == pytest.approx(
        expected_auc
    )


def test_stacked_ensemble_trains_on_out_of_fold_scores_and_reloads(
    spark, awkward, tmp_path
):
    train, test = awkward.paths("reviews", "test_reviews")
    result = ensembles.train_stack(
        spark, train, test, str(tmp_path), linear=Logistic(reg_param=0.1), rounds=2
    )
    rows = table(result.filter("side = 'train'"), "review_id")
    fold_size_ranges = rows.groupby("is_helpful").fold.apply(
        lambda fold: np.ptp(fold.value_counts())
    )
    assert len(rows) == 360 and fold_size_ranges.max() <= 1
    # At the optimum of an unweighted, unregularised regression, the residuals are orthogonal to its inputs.
    design_matrix = np.c_[rows[["prob_logreg", "prob_boosted"]], np.ones(360)]
    assert design_matrix.T @ (
        rows.is_helpful - rows.probability_helpful
    ) == pytest.approx([0, 0, 0], abs=0.01)

    in_fold = col("review_id").isin(rows.index[rows.fold == 0].tolist())
    fold_model = HelpfulnessModel.fit(
        awkward.reviews().filter(~in_fold),
        ensembles.STACK_FEATURE_SPEC,
        LookupTables(),
        Logistic(0.1),
    )
    expected = collect_scores(fold_model.score(awkward.reviews().filter(in_fold)))
    assert list(rows.prob_logreg[expected.index]) == pytest.approx(
        list(expected), abs=1e-4
    )

    predictions = scoring.predict(
        spark, str(tmp_path / "model"), test, str(tmp_path / "scores")
    )
    pd.testing.assert_series_equal(
        collect_scores(predictions), collect_scores(result.filter("side = 'test'"))
    )
    assert [
        entry["top_count"] for entry in read_json(tmp_path / "metrics.json")["test"]
    ] == [8, 8, 8]


def test_feature_impact_includes_reviews_without_the_feature(spark, tmp_path):
    def write_reviews(name, texts):
        rows = [
            (review_id, review_text, 3.0) for review_id, review_text in enumerate(texts)
        ]
        return write_parquet(
            frame(spark, "review_id bigint, text string, rating double", rows),
            tmp_path / name,
        )

    weights = frame(
        spark, "feature string, weight double", [("term:a", 2.0), ("term:b", -1.0)]
    )
    model_path = write_parquet(weights, tmp_path / "model")
    scoring.explain_scores(
        spark,
        write_reviews("new", ["A a", None]),
        write_reviews("old", ["a b", "b"]),
        model_path,
        str(tmp_path),
    )
    impact = dict(spark.read.parquet(str(tmp_path / "feature_impact")).collect())
    assert impact == {
        "term:a": (3 + 1) / 2,
        "term:b": 1,
        "rating": 0,
        "review_length": 0,
    }


def test_drift_from_saved_profile_matches_drift_from_training_data(
    spark, awkward, tmp_path
):
    test_path = awkward.path("test_reviews")
    first_dir = str(tmp_path / "first")
    second_dir = str(tmp_path / "second")
    from_training = text.detect_text_drift(
        spark, test_path, first_dir, train=awkward.path("reviews")
    )
    from_profile = text.detect_text_drift(
        spark, test_path, second_dir, profile=f"{first_dir}/profile"
    )
    assert_same_rows(from_profile.collect(), from_training.collect())
    with pytest.raises(InputError, match="either"):
        text.detect_text_drift(spark, test_path, second_dir)
