"""Model quality tests that run the training plans at full settings and evaluate on held-out sample reviews."""

from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pytest
from helpsift.plans import all_plans
from tests.support import roc_auc, table

pytestmark = pytest.mark.slow


@pytest.fixture(scope="module")
def fits(request, spark, sample):
    """Yield futures for the selected plans, run concurrently because one small fit leaves most cores idle."""
    selected_params = (
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    )
    plan_names = {params["plan"] for params in selected_params if "plan" in params}
    pool = ThreadPoolExecutor(max_workers=4)
    plans = all_plans()
    yield {
        name: pool.submit(plans[name], spark, sample.folder)
        for name in sorted(plan_names)
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def rows(fits, plan):
    return table(fits[plan].result())


@pytest.fixture(scope="module")
def helpful_share(sample):
    return table(sample.reviews()).is_helpful.mean()


@pytest.mark.parametrize("plan", ["logreg_baseline_train", "logreg_metadata_train"])
def test_unregularised_logreg_fits_training_set_with_balanced_classes(rows):
    assert rows.side.value_counts().to_dict() == {"train": 5_000, "test": 1_250}
    assert rows.probability_helpful.between(0, 1).all()
    train = rows[rows.side == "train"]
    test = rows[rows.side == "test"]
    assert roc_auc(train.is_helpful, train.probability_helpful) >= 0.65
    assert roc_auc(test.is_helpful, test.probability_helpful) > 0.5
    assert train.groupby(
        "is_helpful"
    ).probability_helpful.mean().sum() == pytest.approx(1, abs=0.05)


@pytest.mark.parametrize("name", ["logreg_baseline_train", "logreg_metadata_train"])
def test_unregularised_logreg_generalises_from_large_sample(
    spark, samples_folder, name
):
    test = table(
        all_plans()[name](spark, str(samples_folder / "sf0.1")).filter("side = 'test'")
    )
    assert roc_auc(test.is_helpful, test.probability_helpful) >= 0.55


@pytest.mark.parametrize(
    "plan",
    [
        "boosted_trees_train",
        "boosted_trees_early_stopping",
        "feature_table_training",
        "raw_text_model_delivery",
    ],
)
def test_predictions_cover_test_set_and_meet_min_auc(sample, rows):
    labels = table(sample.reviews("test_reviews"), "review_id").is_helpful
    ids = rows.review_id.astype("int64")
    assert (
        sorted(ids) == list(labels.index)
        and rows.probability_helpful.between(0, 1).all()
    )
    assert roc_auc(labels[ids], rows.probability_helpful) >= 0.6


@pytest.mark.parametrize(
    ("plan", "size", "lead"),
    [("logreg_grid_search", 8, 0), ("boosted_trees_grid_search", 9, 0.08)],
)
def test_best_grid_search_candidate_beats_constant_baseline(
    rows, helpful_share, size, lead
):
    assert len(rows) == size and set(rows.fold_auc_pr.map(len)) == {3}
    assert list(rows.mean_auc_pr) == pytest.approx(list(rows.fold_auc_pr.map(np.mean)))
    (best_candidate,) = rows.dropna(subset="test_auc_pr").itertuples()
    assert best_candidate.mean_auc_pr == rows.mean_auc_pr.max() > helpful_share + lead


@pytest.mark.parametrize("plan", ["stacked_ensemble_train"])
def test_all_stacked_models_meet_min_auc_on_train_and_test(rows):
    for _, split_rows in rows.groupby("side"):
        assert all(
            roc_auc(split_rows.is_helpful, split_rows[name]) >= 0.6
            for name in split_rows.filter(like="prob")
        )


@pytest.mark.parametrize("plan", ["unlabelled_export_training"])
def test_model_learns_heuristic_label(sample, rows):
    validation = rows[rows.split == "validation"]
    assert sorted(rows.id) == sorted(set(table(sample.read("shop_reviews")).id))
    assert roc_auc(validation.is_helpful, validation.probability_helpful) >= 0.9


@pytest.mark.parametrize("plan", ["self_training_rounds"])
def test_self_training_refits_and_beats_constant_baseline(rows, helpful_share):
    assert (
        len(rows) > 1
        and rows.validation_auc_pr[rows.is_best].item() >= helpful_share + 0.05
    )


@pytest.mark.parametrize("plan", ["logreg_feature_importance"])
def test_star_rating_has_negative_coefficient(rows):
    coefs = rows.sort_values("ranking").set_index("feature").coefficient
    assert (
        len(coefs) == 11
        and coefs.abs().is_monotonic_decreasing
        and coefs["star_rating"] < 0
    )


@pytest.mark.parametrize("plan", ["tree_feature_importance"])
def test_tree_importances_sum_to_one_and_include_rating_length_and_text(rows):
    importances = rows.sort_values("ranking").set_index("feature").importance
    assert (
        len(importances) == 12
        and importances.is_monotonic_decreasing
        and importances.sum() == pytest.approx(1)
    )
    assert importances[["star_rating", "review_length_log", "text"]].min() > 0


@pytest.mark.parametrize("plan", ["feature_set_comparison"])
def test_every_feature_set_is_evaluated_on_full_test_set(rows):
    assert list(rows.feature_count) == [3, 7, 15, 23] and set(rows.test_rows) == {1_250}
    assert rows.auc_roc.min() >= 0.6
