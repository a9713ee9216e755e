"""Plans that evaluate stored model scores against the test labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from helpsift.jobs.evaluation import evaluate_ensemble, evaluate_scores, trace_pr_curves
from helpsift.operators import classification, ranking
from helpsift.operators.canonical import LABEL
from helpsift.operators.scores import (
    get_labelled_scores,
    get_valid_scores,
    with_review_columns,
)
from helpsift.plans import sql
from helpsift.plans.tables import Tables

COMPARED_MODELS = ("logreg", "boosted", "coarse")

_CONFUSION_COUNTS_SQL = """
    count(*) FILTER (called AND is_helpful = 1) AS tp, count(*) FILTER (called AND is_helpful = 0) AS fp,
    count(*) FILTER (NOT called AND is_helpful = 1) AS fn, count(*) FILTER (NOT called AND is_helpful = 0) AS tn"""

_METRICS_SQL = f"""{sql.safe_divide("tp", "tp + fp")} AS "precision", {sql.safe_divide("tp", "tp + fn")} AS recall,
    {sql.safe_divide("2 * tp", "2 * tp + fp + fn")} AS f1_score"""


def _build_evaluation_ctes(scores_sql: str = sql.LABELLED_SCORES) -> str:
    """Build CTEs for each model's threshold ``curve``, AUCs (``areas``) and per-class metrics (``classes``).

    Per-class metrics use a threshold of 0.5.
    """
    return f"""
    WITH scored AS (SELECT *, probability >= 0.5 AS called FROM {scores_sql}),
    curve AS (
        SELECT *, (sum(helpful) OVER best)::BIGINT AS tp, (sum(others) OVER best)::BIGINT AS fp, tp / (tp + fp) AS ppv,
            tp / nullif(sum(helpful) OVER model, 0) AS tpr, fp / nullif(sum(others) OVER model, 0) AS fpr
        FROM (SELECT model_name, probability AS threshold, sum(is_helpful) AS helpful, sum(1 - is_helpful) AS others
              FROM scored GROUP BY ALL)
        WINDOW model AS (PARTITION BY model_name), best AS (PARTITION BY model_name ORDER BY threshold DESC)
    ), areas AS (
        SELECT model_name, sum((fpr - fpr0) * (tpr + tpr0) / 2) AS auc_roc,
            sum((tpr - tpr0) * (ppv + ppv0) / 2) AS auc_pr, sum((tpr - tpr0) * ppv) AS average_precision
        FROM (
            SELECT *, lag(tpr, 1, 0) OVER best AS tpr0, lag(fpr, 1, 0) OVER best AS fpr0,
                lag(ppv, 1, ppv) OVER best AS ppv0
            FROM curve WINDOW best AS (PARTITION BY model_name ORDER BY threshold DESC)
        )
        GROUP BY model_name
    ), confusion AS (SELECT model_name, {_CONFUSION_COUNTS_SQL} FROM scored GROUP BY model_name),
    classes AS (
        SELECT *, {_METRICS_SQL}, tp + fn AS support, (tp + tn) / (tp + fp + fn + tn) AS accuracy FROM (
            SELECT model_name, 1 AS actual, tp, fp, fn, tn FROM confusion
            UNION ALL SELECT model_name, 0, tn, fn, fp, tp FROM confusion
        )
    )"""


def _load_labelled_scores(tables: Tables) -> DataFrame:
    return get_labelled_scores(
        tables.read("model_scores"), tables.reviews("test_reviews")
    )


def ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact ROC AUC, PR AUC, average precision and Brier score."""
    return ranking.compute_curve_metrics(
        ranking.build_threshold_curve(_load_labelled_scores(Tables(spark, data_dir)))
    ).drop("not_helpful_count")


RANKING_METRICS_SQL = f"""{_build_evaluation_ctes()}
SELECT model_name, review_count, helpful_count, auc_roc, if(auc_roc IS NULL, NULL, auc_pr) AS auc_pr,
    if(auc_roc IS NULL, NULL, average_precision) AS average_precision, brier_score
FROM areas JOIN (
    SELECT model_name, count(*) AS review_count, sum(is_helpful)::BIGINT AS helpful_count,
        avg((probability - is_helpful) ** 2) AS brier_score
    FROM scored GROUP BY model_name
) USING (model_name)
"""


def model_evaluation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a full JSON evaluation report and return each model's confusion counts and metrics at threshold 0.5."""
    tables = Tables(spark, data_dir)
    metrics = evaluate_scores(
        spark,
        *tables.paths("model_scores", "test_reviews"),
        tables.output("evaluation.json"),
    )
    count_columns = classification.ConfusionMatrix._fields
    return metrics.select(
        "model_name",
        *count_columns,
        "precision",
        "recall",
        "f1_score",
        "accuracy",
        "auc_roc",
    )


MODEL_EVALUATION_REPORT_SQL = f"""{_build_evaluation_ctes()}
SELECT classes.* EXCLUDE (actual, support), auc_roc FROM classes JOIN areas USING (model_name) WHERE actual = 1
"""


def approx_ranking_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each model's ROC AUC and PR AUC to within 0.005, without sorting its scores."""
    return ranking.compute_approximate_auc(
        _load_labelled_scores(Tables(spark, data_dir))
    )


def pr_curve_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's precision and recall at every distinct score threshold."""
    tables = Tables(spark, data_dir)
    return trace_pr_curves(
        spark, *tables.paths("model_scores", "test_reviews"), tables.output("pr_curves")
    )


PR_CURVE_JOB_SQL = f"""{_build_evaluation_ctes()}
SELECT model_name, threshold, tp AS true_positives, fp AS false_positives,
    ppv AS "precision", coalesce(tpr, 0) AS recall
FROM curve
"""


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's false and true positive rates at every distinct score threshold."""
    return ranking.compute_roc_points(
        ranking.build_threshold_curve(_load_labelled_scores(Tables(spark, data_dir)))
    )


ROC_CURVE_SQL = f"""{_build_evaluation_ctes()}
SELECT model_name, threshold, fpr AS false_positive_rate, tpr AS true_positive_rate FROM curve
"""


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the three models on PR AUC (average precision), ROC AUC, accuracy and F1."""
    return ranking.compare_models(
        ranking.evaluate(_load_labelled_scores(Tables(spark, data_dir))),
        COMPARED_MODELS,
    )


MODEL_COMPARISON_SQL = f"""{_build_evaluation_ctes()}, figures AS (
    UNPIVOT (SELECT model_name, average_precision AS auc_pr, auc_roc, accuracy, f1_score
             FROM areas JOIN classes USING (model_name) WHERE actual = 1)
    ON COLUMNS(* EXCLUDE (model_name)) INTO NAME metric VALUE figure
)
SELECT metric, {", ".join(f"coalesce(max(figure) FILTER (model_name = '{model}'), 0) AS {model}" for model in COMPARED_MODELS)}
FROM unnest(['auc_pr', 'auc_roc', 'accuracy', 'f1_score']) AS metrics(metric) LEFT JOIN figures USING (metric)
GROUP BY metric
"""


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each model's confusion matrix at threshold 0.5, with percentages per true class."""
    return classification.build_confusion_matrix(
        _load_labelled_scores(Tables(spark, data_dir))
    )


CONFUSION_MATRIX_SQL = f"""{_build_evaluation_ctes()}
SELECT model_name, actual, predicted, review_count, {sql.safe_divide("100 * review_count", "support")} AS row_percentage
FROM (SELECT *, actual AS predicted, tp AS review_count FROM classes UNION ALL SELECT *, 1 - actual, fn FROM classes)
"""


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each model's per-class precision, recall and F1, with macro and weighted averages and accuracy."""
    return classification.build_classification_report(
        _load_labelled_scores(Tables(spark, data_dir))
    )


CLASSIFICATION_REPORT_SQL = f"""{_build_evaluation_ctes()}
SELECT model_name, if(actual = 1, 'Helpful', 'Not Helpful') AS report_line,
    "precision", recall, f1_score, support, accuracy
FROM classes
UNION ALL
SELECT model_name, 'macro avg', avg("precision"), avg(recall), avg(f1_score), sum(support)::BIGINT, max(accuracy)
FROM classes GROUP BY model_name
UNION ALL
SELECT model_name, 'weighted avg', weighted_avg("precision", support), weighted_avg(recall, support),
    weighted_avg(f1_score, support), sum(support)::BIGINT, max(accuracy)
FROM classes GROUP BY model_name
"""


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's precision, recall and F1 over two threshold sweeps, flagging each metric's maximum."""
    return classification.sweep_thresholds(
        _load_labelled_scores(Tables(spark, data_dir))
    )


THRESHOLD_SWEEP_SQL = f"""
WITH tried AS (
    SELECT *, 'standard' AS sweep, unnest(range(10, 90, 5))::INT AS threshold_pct FROM {sql.LABELLED_SCORES}
    UNION ALL SELECT *, 'fine', unnest(range(10, 90, 2))::INT FROM {sql.LABELLED_SCORES}
), counts AS (
    SELECT model_name, sweep, threshold_pct, {_CONFUSION_COUNTS_SQL}
    FROM (SELECT *, probability >= threshold_pct / 100 AS called FROM tried) GROUP BY ALL
)
SELECT *, row_number() OVER (one ORDER BY f1_score DESC, threshold_pct) = 1 AS best_f1,
    row_number() OVER (one ORDER BY "precision" DESC, threshold_pct) = 1 AS best_precision,
    row_number() OVER (one ORDER BY recall DESC, threshold_pct) = 1 AS best_recall
FROM (SELECT model_name, sweep, threshold_pct, {_METRICS_SQL} FROM counts) WINDOW one AS (PARTITION BY model_name, sweep)
"""


def top_share_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall for each model's top 5% of reviews by score, which a shop would show first."""
    return ranking.compute_top_fraction_metrics(
        _load_labelled_scores(Tables(spark, data_dir))
    )


TOP_SHARE_PRECISION_SQL = f"""
SELECT model_name, count(*) AS review_count, count(*) FILTER (taken) AS top_count,
    min(probability) FILTER (taken) AS cutoff_score, count(*) FILTER (taken AND is_helpful = 1) AS helpful_in_top,
    helpful_in_top / top_count AS precision_at_top, {sql.safe_divide("helpful_in_top", "sum(is_helpful)")} AS recall_at_top
FROM (
    SELECT *, (count(*) OVER model + 19) // 20 AS quota,
        row_number() OVER (model ORDER BY probability DESC, review_id) <= quota AS taken
    FROM {sql.LABELLED_SCORES} WINDOW model AS (PARTITION BY model_name)
) GROUP BY model_name
"""


def error_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each model's errors by rating, verified purchase, user history and product history."""
    tables = Tables(spark, data_dir)
    review_columns = [
        LABEL,
        "user_id",
        "product_id",
        "star_rating",
        "verified_purchase",
    ]
    scored = with_review_columns(
        get_valid_scores(tables.read("model_scores")),
        tables.reviews("test_reviews"),
        review_columns,
    )
    return classification.compute_slice_metrics(scored, tables.reviews())


ERROR_SLICES_SQL = f"""
WITH segments AS (
    SELECT model_name, is_helpful, probability >= 0.5 AS called,
        CASE WHEN rating < 4 THEN 'low' WHEN rating >= 4 THEN 'high' ELSE 'unknown' END AS rating,
        CASE verified_purchase WHEN true THEN 'yes' WHEN false THEN 'no' ELSE 'unknown' END AS verified,
        if(user_id IN (SELECT user_id FROM reviews), 'known', 'new') AS "user",
        if((SELECT count(*) FROM reviews WHERE parent_asin = s.parent_asin) < 10, 'few', 'many') AS product
    FROM {sql.LABELLED_SCORES} s
)
SELECT model_name, dimension, segment, {_CONFUSION_COUNTS_SQL}, {_METRICS_SQL}
FROM (UNPIVOT segments ON rating, verified, "user", product INTO NAME dimension VALUE segment)
GROUP BY model_name, dimension, segment
"""


def ensemble_vote_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate a weighted soft-voting ensemble of the linear and boosted models."""
    tables = Tables(spark, data_dir)
    metrics = evaluate_ensemble(
        spark,
        *tables.paths("model_scores", "test_reviews"),
        tables.output("ensemble.json"),
    )
    weighted_columns = ("weighted_precision", "weighted_recall", "weighted_f1")
    return metrics.select(
        "review_count", "auc_roc", "auc_pr", "accuracy", *weighted_columns
    )


_BLENDED_SCORES_SQL = f"""(
    SELECT 'blend' AS model_name, a.is_helpful, 0.3 * a.probability + 0.7 * b.probability AS probability
    FROM {sql.LABELLED_SCORES} a JOIN {sql.LABELLED_SCORES} b USING (review_id) WHERE a.model_name = 'logreg' AND b.model_name = 'boosted'
)"""

ENSEMBLE_VOTE_METRICS_SQL = f"""{_build_evaluation_ctes(_BLENDED_SCORES_SQL)}
SELECT coalesce(sum(support), 0)::BIGINT AS review_count, max(auc_roc) AS auc_roc,
    max(auc_pr) FILTER (auc_roc IS NOT NULL) AS auc_pr, max(accuracy) AS accuracy,
    weighted_avg("precision", support) AS weighted_precision, weighted_avg(recall, support) AS weighted_recall,
    weighted_avg(f1_score, support) AS weighted_f1
FROM areas JOIN classes USING (model_name)
"""
