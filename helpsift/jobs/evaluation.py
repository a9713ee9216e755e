"""Jobs that evaluate model scores against the labels of held-out reviews."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from helpsift.functions.names import get_existing_columns
from helpsift.models.learners import Logistic
from helpsift.models.model import HelpfulnessModel
from helpsift.models.recipes import LookupTables, FeatureSpec
from helpsift.operators import classification, ranking
from helpsift.operators.canonical import LABEL
from helpsift.operators.feature_sets import (
    FeatureSet,
    HistoryTables,
    feature_names,
    with_features,
)
from helpsift.operators.scores import (
    PROBABILITY,
    blend_scores,
    get_labelled_scores,
    with_review_columns,
)
from helpsift.operators.summaries import union_with_side
from helpsift.session import map_concurrently, run_concurrently
from helpsift.sources.files import join_path
from helpsift.sources.readers import read_catalog, read_reviews, read_scores
from helpsift.sources.records import (
    records_to_dataframe,
    as_records,
    collect_report,
    write_record,
)
from helpsift.sources.scratch import temporary_table
from helpsift.sources.sinks import write_table


def measure_baselines(
    spark: SparkSession, train: str, test: str, output: str
) -> DataFrame:
    """Evaluate the constant-score baselines that any trained model should outperform.

    Args:
        output: The JSON file to write.
    """
    baselines_df = classification.evaluate_constant_baselines(
        read_reviews(spark, train), read_reviews(spark, test)
    )
    results = as_records(baselines_df)
    best_auc_pr = max(
        (result["auc_pr"] for result in results if result["auc_pr"] is not None),
        default=None,
    )
    write_record(spark, output, {"baselines": results, "best_auc_pr": best_auc_pr})
    return records_to_dataframe(spark, results, baselines_df.schema)


def trace_pr_curves(
    spark: SparkSession, scores: str, labels: str, output: str
) -> DataFrame:
    """Write each model's full precision-recall curve to ``points``, and its class counts and AUCs to JSON."""
    curve_df = ranking.build_threshold_curve(
        get_labelled_scores(read_scores(spark, scores), read_reviews(spark, labels))
    )
    pr_points_df, model_metrics = run_concurrently(
        spark,
        lambda: write_table(
            ranking.compute_pr_points(curve_df), join_path(output, "points")
        ),
        lambda: as_records(ranking.compute_curve_metrics(curve_df)),
    )
    write_record(spark, join_path(output, "metrics.json"), {"models": model_metrics})
    return pr_points_df


def evaluate_scores(
    spark: SparkSession,
    scores: str,
    labels: str,
    output: str,
    threshold: float = classification.THRESHOLD,
) -> DataFrame:
    """Report each model's AUCs, confusion matrix, per-class metrics, threshold sweep and top-fraction precision.

    Args:
        output: The JSON file to write.
        threshold: The minimum probability at which a review is classified as helpful.
    """
    with temporary_table(
        get_labelled_scores(read_scores(spark, scores), read_reviews(spark, labels))
    ) as scored_df:
        metrics_df = ranking.evaluate(scored_df, threshold=threshold)
        report = collect_report(
            metrics=metrics_df,
            confusion=classification.build_confusion_matrix(scored_df, threshold),
            classes=classification.build_classification_report(scored_df, threshold),
            thresholds=classification.sweep_thresholds(scored_df),
            top_share=ranking.compute_top_fraction_metrics(scored_df),
        )
    write_record(spark, output, {"threshold": threshold, **report})
    return records_to_dataframe(spark, report["metrics"], metrics_df.schema)


def evaluate_ensemble(
    spark: SparkSession,
    scores: str,
    labels: str,
    output: str,
    linear_weight: float = 0.3,
    boosted_weight: float = 0.7,
    linear_model: str = "logreg",
    boosted_model: str = "boosted",
) -> DataFrame:
    """Evaluate the weighted average of two models' scores on the reviews scored by both.

    Args:
        output: The JSON file to write.
        linear_weight: The linear model's ensemble weight. The two weights must sum to 1.
        boosted_weight: The boosted model's ensemble weight.
        linear_model: The linear model's name in the scores table.
        boosted_model: The boosted model's name in the scores table.
    """
    weights = {linear_model: linear_weight, boosted_model: boosted_weight}
    blended_df = with_review_columns(
        blend_scores(read_scores(spark, scores), weights), read_reviews(spark, labels)
    )
    metrics_df = ranking.evaluate(blended_df, groups=())
    results = as_records(metrics_df)
    write_record(spark, output, {"weights": weights, "metrics": results[0]})
    return records_to_dataframe(spark, results, metrics_df.schema)


def compare_feature_sets(
    spark: SparkSession,
    train: str,
    test: str,
    catalog: str | None = None,
    output: str | None = None,
    feature_sets: Sequence[FeatureSet] = ("baseline", "v1", "v2", "v3"),
    learner: Logistic = Logistic(reg_param=0.01),
) -> DataFrame:
    """Compare metadata feature sets by training and evaluating the same classifier on each.

    Uses a linear classifier to avoid target leakage: trees could recover a row's label from its leave-one-out ratios.

    Args:
        output: An optional JSON file to write the comparison to.
        feature_sets: The feature sets to compare.
    """
    feature_cols = list(
        dict.fromkeys(
            name for feature_set in feature_sets for name in feature_names(feature_set)
        )
    )
    train_df = read_reviews(spark, train)
    test_df = read_reviews(spark, test)
    catalog_df = read_catalog(spark, catalog)
    history = HistoryTables.of(train_df, feature_cols)
    combined_df = union_with_side(
        train=with_features(train_df, feature_cols, catalog_df, history=history),
        test=with_features(
            test_df,
            feature_cols,
            catalog_df,
            history=HistoryTables.of_unseen(test_df, feature_cols, history.tables),
        ),
    )
    columns = get_existing_columns(
        combined_df, ["side", "review_id", LABEL, *feature_cols]
    )

    with temporary_table(combined_df.select(*columns), "feature-sets") as features_df:

        def fit_and_score(feature_set: FeatureSet) -> DataFrame:
            feature_spec = FeatureSpec(tuple(feature_names(feature_set)))
            model = HelpfulnessModel.fit_prepared(
                features_df.filter("side = 'train'"),
                feature_spec,
                LookupTables(),
                learner,
            )
            metadata_cols = {
                "feature_set": lit(feature_set),
                "feature_count": lit(model.record["feature_count"]),
            }
            return model.score_prepared(
                features_df.filter("side = 'test'")
            ).withColumns(metadata_cols)

        scored_df = reduce(
            DataFrame.unionByName, map_concurrently(spark, fit_and_score, feature_sets)
        )
        group_cols = ["feature_set", "feature_count"]
        auc_df = ranking.compute_curve_metrics(
            ranking.build_threshold_curve(
                scored_df.withColumnRenamed(PROBABILITY, "probability"), group_cols
            ),
            group_cols,
        )
        comparison_df = auc_df.select(
            *group_cols, col("review_count").alias("test_rows"), "auc_pr", "auc_roc"
        )
        results = as_records(comparison_df.orderBy("feature_count"))
    write_record(spark, output, {"settings": asdict(learner), "feature_sets": results})
    return records_to_dataframe(spark, results, comparison_df.schema)
