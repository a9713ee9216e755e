"""Test metrics against hand-computed values and Spark ML's evaluator, and check evaluation job outputs."""

import random

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator

from helpsift.errors import InputError
from helpsift.jobs import evaluation as jobs
from helpsift.operators import ranking
from helpsift.plans import evaluation as plans
from tests.compare import connect
from tests.support import frame, read_json, records, roc_auc, table

SCHEMA = "model_name string, is_helpful int, probability double"


def noisy_scores(model, transform):
    rng = random.Random(model)
    return [
        (model, int(rng.random() < p), transform(p))
        for p in (rng.random() for _ in range(3_000))
    ]


def test_metrics_match_hand_computed_values(spark):
    scored_df = frame(
        spark, SCHEMA, [("m", 1, 0.9), ("m", 0, 0.8), ("m", 1, 0.7), ("m", 0, 0.1)]
    )
    (actual,) = records(ranking.evaluate(scored_df))
    expected = {
        "auc_roc": 0.75,
        "auc_pr": 19 / 24,
        "average_precision": 5 / 6,
        "brier_score": 0.1875,
        "f1_score": 0.8,
    }
    assert {name: actual[name] for name in expected} == pytest.approx(expected)


def test_auc_matches_spark_ml_with_tied_scores(spark):
    scored_df = frame(spark, SCHEMA, noisy_scores("m", lambda p: round(p, 2)))
    (actual,) = records(ranking.evaluate(scored_df))
    for name, metric in {"auc_roc": "areaUnderROC", "auc_pr": "areaUnderPR"}.items():
        evaluator = BinaryClassificationEvaluator(
            rawPredictionCol="probability", labelCol="is_helpful", numBins=0
        )
        assert actual[name] == pytest.approx(
            evaluator.setMetricName(metric).evaluate(scored_df)
        )


def test_approximate_auc_is_within_tolerance_for_clustered_scores(spark):
    transforms = {
        "spread": lambda p: p,
        "crowded": lambda p: 0.5 + p / 1e9,
        "saturated": lambda p: p**40,
    }
    scored_df = frame(
        spark,
        SCHEMA,
        [
            row
            for model, transform in transforms.items()
            for row in noisy_scores(model, transform)
        ],
    )
    estimates, exact = (
        table(df, "model_name")
        for df in (
            ranking.compute_approximate_auc(scored_df),
            ranking.evaluate(scored_df),
        )
    )
    assert list(estimates.index) == sorted(transforms)
    assert (estimates - exact[estimates.columns]).abs().max(axis=None) <= 0.005
    _, labels, scores = zip(
        *noisy_scores("crowded", transforms["crowded"]), strict=True
    )
    assert exact.auc_roc["crowded"] == pytest.approx(roc_auc(labels, scores))


@pytest.mark.parametrize("data", ["sample", "awkward"])
def test_approximate_auc_is_within_tolerance_for_stored_scores(request, spark, data):
    data_dir = request.getfixturevalue(data).folder
    estimates = table(plans.approx_ranking_areas(spark, data_dir), "model_name")
    exact = (
        connect(data_dir)
        .execute(plans.RANKING_METRICS_SQL)
        .df()
        .set_index("model_name")
        .sort_index()
    )
    assert estimates.to_numpy() == pytest.approx(
        exact[estimates.columns].to_numpy(), abs=0.005, nan_ok=True
    )


def test_ensemble_weights_must_sum_to_one_and_are_recorded(spark, awkward, tmp_path):
    arguments = (
        spark,
        *awkward.paths("model_scores", "test_reviews"),
        str(tmp_path / "ensemble.json"),
    )
    with pytest.raises(InputError, match="add up to 1"):
        jobs.evaluate_ensemble(*arguments, linear_weight=0.3, boosted_weight=0.702)
    (metrics,) = records(
        jobs.evaluate_ensemble(*arguments, linear_weight=0.5, boosted_weight=0.5)
    )
    assert read_json(tmp_path / "ensemble.json") == {
        "weights": {"logreg": 0.5, "boosted": 0.5},
        "metrics": metrics,
    }


def test_pr_curve_metrics_match_evaluation_report(spark, awkward, tmp_path):
    inputs = awkward.paths("model_scores", "test_reviews")
    points = table(jobs.trace_pr_curves(spark, *inputs, str(tmp_path)))
    metrics = table(
        jobs.evaluate_scores(spark, *inputs, str(tmp_path / "report.json")),
        "model_name",
    )
    saved_metrics = {
        entry["model_name"]: entry
        for entry in read_json(tmp_path / "metrics.json")["models"]
    }
    assert saved_metrics["boosted"]["auc_pr"] == pytest.approx(
        metrics.auc_pr["boosted"]
    )
    assert (
        saved_metrics["boosted"]["helpful_count"]
        == points[points.model_name == "boosted"].true_positives.max()
    )
    assert saved_metrics["all helpful"]["auc_pr"] is None
    assert len(read_json(tmp_path / "report.json")["confusion"]) == 4 * len(metrics)


def test_best_baseline_auc_pr_equals_positive_rate(spark, awkward, tmp_path):
    jobs.measure_baselines(
        spark,
        *awkward.paths("reviews", "test_reviews"),
        str(tmp_path / "baselines.json"),
    )
    positive_rate = table(awkward.reviews("test_reviews")).is_helpful.mean()
    assert read_json(tmp_path / "baselines.json")["best_auc_pr"] == pytest.approx(
        positive_rate
    )
