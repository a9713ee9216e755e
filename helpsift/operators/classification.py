"""Classification metrics at a decision threshold. Inputs have ``model_name``, ``probability`` and ``is_helpful``."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, explode, rint, struct, when

from helpsift.functions.numbers import to_indicator, percentage, safe_divide, total
from helpsift.operators.canonical import LABEL
from helpsift.operators.joins import lookup_join
from helpsift.operators.scores import MODEL
from helpsift.operators.sizing import sample_for_skew_detection
from helpsift.operators.summaries import stack_rows, stack_aggregates

THRESHOLD = 0.5
# Thresholds are integer percentages to avoid accumulating floating-point error.
THRESHOLD_GRIDS = {"standard": range(10, 90, 5), "fine": range(10, 90, 2)}
LOW_PRODUCT_REVIEW_THRESHOLD = 10


class ConfusionMatrix(NamedTuple):
    """Confusion counts and derived metrics as column expressions. Division by zero yields 0 unless noted."""

    tp: Column
    fp: Column
    fn: Column
    tn: Column

    @classmethod
    def of(
        cls,
        predicted: Column,
        positives: Column | None = None,
        negatives: Column | None = None,
    ) -> ConfusionMatrix:
        """Aggregate individual reviews, or pre-aggregated rows with ``positives`` and ``negatives`` counts."""
        if positives is None:
            positives, negatives = col(LABEL), 1 - col(LABEL)
        return cls(
            *(
                total(when(cond, count))
                for cond in (predicted, ~predicted)
                for count in (positives, negatives)
            )
        )

    @classmethod
    def from_columns(cls) -> ConfusionMatrix:
        """Build a matrix from existing tp, fp, fn and tn columns."""
        return cls(*map(col, cls._fields))

    def columns(self) -> list[Column]:
        """Return the counts aliased as tp, fp, fn and tn."""
        return [count.alias(name) for name, count in self._asdict().items()]

    def flipped(self) -> ConfusionMatrix:
        """Return the matrix with the positive and negative classes swapped."""
        return ConfusionMatrix(tp=self.tn, fp=self.fn, fn=self.fp, tn=self.tp)

    def support(self) -> Column:
        """Return the number of actual positives."""
        return self.tp + self.fn

    def accuracy(self) -> Column:
        """Return the fraction of correct predictions, or null for empty input."""
        return safe_divide(self.tp + self.tn, sum(self), default=None)

    def scores(self) -> dict[str, Column]:
        """Return precision, recall and F1 for the positive class."""
        return {
            "precision": safe_divide(self.tp, self.tp + self.fp),
            "recall": safe_divide(self.tp, self.support()),
            "f1_score": safe_divide(2 * self.tp, 2 * self.tp + self.fp + self.fn),
        }

    def macro_scores(self) -> dict[str, Column]:
        """Return the unweighted averages of both classes' ``scores``."""
        neg_scores = self.flipped().scores()
        return {
            name: (score + neg_scores[name]) / 2
            for name, score in self.scores().items()
        }

    def weighted_scores(self) -> dict[str, Column]:
        """Return the support-weighted averages of both classes' ``scores``; null for empty input."""
        neg_scores = self.flipped().scores()
        neg_support = self.flipped().support()
        return {
            name: safe_divide(
                score * self.support() + neg_scores[name] * neg_support,
                sum(self),
                default=None,
            )
            for name, score in self.scores().items()
        }


def compute_confusion_counts(
    scored: DataFrame, group_by: Sequence[str] = (MODEL,), threshold: float = THRESHOLD
) -> DataFrame:
    """Count tp, fp, fn and tn per group. A probability equal to the threshold is predicted helpful."""
    return scored.groupBy(*group_by).agg(
        *ConfusionMatrix.of(col("probability") >= threshold).columns()
    )


def build_confusion_matrix(
    scored: DataFrame, threshold: float = THRESHOLD
) -> DataFrame:
    """Return all four cells of each model's confusion matrix, with percentages per actual class."""
    counts = ConfusionMatrix.from_columns()
    cells = (
        {
            "actual": actual,
            "predicted": predicted,
            "review_count": count,
            "row_percentage": percentage(count, class_counts.support()),
        }
        for actual, class_counts in ((0, counts.flipped()), (1, counts))
        for predicted, count in (
            (actual, class_counts.tp),
            (1 - actual, class_counts.fn),
        )
    )
    return compute_confusion_counts(scored, threshold=threshold).select(
        MODEL, stack_rows(cells)
    )


def build_classification_report(
    scored: DataFrame, threshold: float = THRESHOLD
) -> DataFrame:
    """Return per-class and averaged precision, recall and F1 for each model, along with its accuracy."""
    counts = ConfusionMatrix.from_columns()
    lines = {
        "Not Helpful": (counts.flipped().scores(), counts.flipped().support()),
        "Helpful": (counts.scores(), counts.support()),
        "macro avg": (counts.macro_scores(), sum(counts)),
        "weighted avg": (counts.weighted_scores(), sum(counts)),
    }
    rows = stack_rows(
        {"report_line": name, **scores, "support": support}
        for name, (scores, support) in lines.items()
    )
    return compute_confusion_counts(scored, threshold=threshold).select(
        MODEL, rows, counts.accuracy().alias("accuracy")
    )


def sweep_thresholds(
    scored: DataFrame, grids: Mapping[str, Sequence[int]] = THRESHOLD_GRIDS
) -> DataFrame:
    """Compute precision, recall and F1 per threshold, and flag the best threshold for each (the lowest on ties).

    Reviews are pre-aggregated by probability, rounded down to a whole percentage, so the sweep itself
    processes only about 100 rows per model.
    """
    score = col("probability")
    rounded_pct = rint(score * 100)
    bucket = (rounded_pct - to_indicator(score < rounded_pct / 100)).alias("reached")
    histogram = scored.groupBy(MODEL, bucket).agg(
        F.sum(LABEL).alias("helpful"), F.sum(1 - col(LABEL)).alias("others")
    )

    grid_rows = stack_rows(
        {"sweep": name, "thresholds": list(thresholds)}
        for name, thresholds in grids.items()
    )
    exploded = histogram.select("*", grid_rows).withColumn(
        "threshold_pct", explode("thresholds")
    )
    counts = ConfusionMatrix.of(
        col("reached") >= col("threshold_pct"), col("helpful"), col("others")
    )
    metrics = exploded.groupBy(MODEL, "sweep", "threshold_pct").agg(
        *(v.alias(k) for k, v in counts.scores().items())
    )

    def is_best(metric: str) -> Column:
        sort_key = struct(col(metric), (-col("threshold_pct")).alias("lowness"))
        return sort_key == F.max(sort_key).over(Window.partitionBy(MODEL, "sweep"))

    return metrics.withColumns(
        {
            "best_f1": is_best("f1_score"),
            "best_precision": is_best("precision"),
            "best_recall": is_best("recall"),
        }
    )


def compute_slice_metrics(
    scored: DataFrame, training: DataFrame, threshold: float = THRESHOLD
) -> DataFrame:
    """Compute confusion counts and scores by rating, verified purchase, and user and product training history.

    ``scored`` must also contain ``user_id``, ``product_id``, ``star_rating`` and ``verified_purchase``.
    """
    enriched = scored
    for key in ("user_id", "product_id"):
        training_counts = training.groupBy(key).agg(
            F.count("*").alias(f"{key}_reviews")
        )
        enriched = lookup_join(
            enriched, training_counts, key, probe=sample_for_skew_detection(scored)
        )
    rating = col("star_rating")
    verified = col("verified_purchase")
    dimensions = {
        "rating": when(rating < 4, "low")
        .when(rating >= 4, "high")
        .otherwise("unknown"),
        "verified": when(verified, "yes").when(~verified, "no").otherwise("unknown"),
        "user": when(col("user_id_reviews").isNull(), "new").otherwise("known"),
        "product": when(
            col("product_id_reviews") >= LOW_PRODUCT_REVIEW_THRESHOLD, "many"
        ).otherwise("few"),
    }
    segments = stack_rows(
        {"dimension": name, "segment": segment} for name, segment in dimensions.items()
    )
    sliced = enriched.select(MODEL, "probability", LABEL, segments)
    counts = compute_confusion_counts(
        sliced, [MODEL, "dimension", "segment"], threshold
    )
    return counts.withColumns(ConfusionMatrix.from_columns().scores())


def evaluate_constant_baselines(training: DataFrame, test: DataFrame) -> DataFrame:
    """Evaluate three constant-score baselines on the test set."""
    labels = training.select(col(LABEL).alias("train")).unionByName(
        test.select(col(LABEL).alias("test")), allowMissingColumns=True
    )
    majority = when(avg("train") < 0.5, 0.0).otherwise(1.0)
    # Constant scores provide no ranking, so average precision equals the positive rate.
    shared_metrics = {
        "auc_pr": avg("test"),
        "train_rows": F.count("train"),
        "test_rows": F.count("test"),
    }
    strategies = {
        "most_frequent": (
            majority,
            when(majority == 1, avg("test")).otherwise(avg(1 - col("test"))),
        ),
        "random_stratified": (avg("train"), None),
        "uniform_random": (0.5, None),
    }
    rows = (
        {"strategy": name, "score": score, "accuracy": accuracy, **shared_metrics}
        for name, (score, accuracy) in strategies.items()
    )
    return stack_aggregates(labels, rows)
