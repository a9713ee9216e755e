"""Ranking metrics for scored reviews. Inputs must have ``probability`` and ``is_helpful`` columns.

Exact curve metrics are based on ``build_threshold_curve``, which counts reviews per distinct score to keep
ties together, then accumulates the counts in descending score order using distributed running totals.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    floor,
    greatest,
    lit,
    try_divide,
    when,
)

from helpsift.functions.numbers import safe_divide, total
from helpsift.operators.canonical import LABEL
from helpsift.operators.classification import THRESHOLD, ConfusionMatrix
from helpsift.operators.joins import lookup_join
from helpsift.operators.ordered import with_running_totals, with_position
from helpsift.operators.scores import MODEL
from helpsift.operators.summaries import get_summary_value, stack_aggregates
from helpsift.sources.scratch import materialize

BINS = 16_384

_CURVE_NAMES = {
    "running_helpful": "true_positives",
    "running_others": "false_positives",
}


def build_threshold_curve(
    scored_df: DataFrame, groups: Sequence[str] = (MODEL,)
) -> DataFrame:
    """Build a curve with one point per group and distinct score (``threshold``).

    ``helpful`` and ``others`` count the reviews at the threshold, ``true_positives`` and ``false_positives``
    count those at or above it, and ``total_helpful`` and ``total_others`` are the group totals.
    """
    counts_df = scored_df.groupBy(*groups, col("probability").alias("threshold")).agg(
        *_class_counts()
    )
    return with_running_totals(
        counts_df, [desc("threshold")], ["helpful", "others"], groups
    ).withColumnsRenamed(_CURVE_NAMES)


def compute_pr_points(
    curve_df: DataFrame, groups: Sequence[str] = (MODEL,)
) -> DataFrame:
    """Compute precision and recall at each point of a threshold curve."""
    recall = safe_divide("true_positives", "total_helpful").alias("recall")
    return curve_df.select(
        *groups,
        "threshold",
        *_CURVE_NAMES.values(),
        _precision().alias("precision"),
        recall,
    )


def compute_roc_points(
    curve_df: DataFrame, groups: Sequence[str] = (MODEL,)
) -> DataFrame:
    """Compute false and true positive rates at each point of a threshold curve; null for an empty class."""
    return curve_df.select(
        *groups,
        "threshold",
        safe_divide("false_positives", "total_others", default=None).alias(
            "false_positive_rate"
        ),
        safe_divide("true_positives", "total_helpful", default=None).alias(
            "true_positive_rate"
        ),
    )


def compute_curve_metrics(
    curve_df: DataFrame,
    groups: Sequence[str] = (MODEL,),
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Compute class counts, AUC metrics, Brier score and any ``extra_aggs`` per group of a threshold curve.

    ``auc_pr`` uses the trapezoidal rule, as in Spark ML; ``average_precision`` uses a step function,
    as in scikit-learn. Both, along with ``auc_roc``, are null if either class is missing.
    """
    score = col("threshold")
    positives = col("helpful")
    negatives = col("others")
    squared_errors = positives * (1 - score) * (1 - score) + negatives * score * score
    return curve_df.groupBy(*groups).agg(
        total(positives + negatives).alias("review_count"),
        total(positives).alias("helpful_count"),
        total(negatives).alias("not_helpful_count"),
        _auc_roc().alias("auc_roc"),
        _auc_pr().alias("auc_pr"),
        _mean_over_positives(_precision()).alias("average_precision"),
        safe_divide(
            F.sum(squared_errors), F.sum(positives + negatives), default=None
        ).alias("brier_score"),
        *extra_aggs,
    )


def evaluate(
    scored_df: DataFrame, groups: Sequence[str] = (MODEL,), threshold: float = THRESHOLD
) -> DataFrame:
    """Compute the curve metrics and the classification metrics at ``threshold`` in a single pass."""
    confusion_aggs = ConfusionMatrix.of(
        col("threshold") >= threshold, col("helpful"), col("others")
    )
    metrics_df = compute_curve_metrics(
        build_threshold_curve(scored_df, groups), groups, confusion_aggs.columns()
    )
    confusion = ConfusionMatrix.from_columns()
    weighted_scores = {
        f"weighted_{name.removesuffix('_score')}": value
        for name, value in confusion.weighted_scores().items()
    }
    return metrics_df.withColumns(
        {"accuracy": confusion.accuracy(), **confusion.scores(), **weighted_scores}
    )


def compare_models(metrics: DataFrame, models: Sequence[str]) -> DataFrame:
    """Pivot four metrics from ``evaluate`` to one row per metric and one column per model; undefined values are 0."""
    # If every review is helpful, any ranking has perfect precision.
    all_positive_precision = when(col("helpful_count") == col("review_count"), 1.0)
    summary_df = metrics.withColumn(
        "auc_pr", coalesce("average_precision", all_positive_precision)
    )
    rows = (
        {
            "metric": metric,
            **{
                model: coalesce(get_summary_value(metric, model_name=model), lit(0.0))
                for model in models
            },
        }
        for metric in ("auc_pr", "auc_roc", "accuracy", "f1_score")
    )
    return stack_aggregates(summary_df, rows)


def compute_binned_auc(scored_df: DataFrame, num_bins: int = BINS) -> DataFrame:
    """Estimate each model's ROC AUC and PR AUC from a score histogram, avoiding a full sort.

    Binning loses only the order within each bin, which gives the error bound in ``largest_error``.
    """
    histogram_df = scored_df.groupBy(
        MODEL, floor(col("probability") * num_bins).alias("bin")
    ).agg(
        *_class_counts(),
        (F.min("probability") < F.max("probability")).alias("hides_order"),
    )
    cumulative_window = Window.partitionBy(MODEL).orderBy(desc("bin"))
    unbounded_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    curve_df = histogram_df.withColumns(
        {
            "true_positives": F.sum("helpful").over(cumulative_window),
            "false_positives": F.sum("others").over(cumulative_window),
            "total_others": F.sum("others").over(unbounded_window),
        }
    )
    return curve_df.groupBy(MODEL).agg(
        F.sum(col("helpful") + col("others")).alias("review_count"),
        _auc_roc().alias("auc_roc"),
        _auc_pr().alias("auc_pr"),
        coalesce(_binning_error_bound(), lit(0.0)).alias("largest_error"),
    )


def compute_approximate_auc(
    scored_df: DataFrame, tolerance: float = 0.005, num_bins: int = BINS
) -> DataFrame:
    """Compute binned AUC estimates, falling back to exact values for models whose error bound exceeds ``tolerance``."""
    estimates_df = materialize(compute_binned_auc(scored_df, num_bins), "areas")
    within_tolerance = col("largest_error") <= tolerance
    accepted_df = estimates_df.filter(within_tolerance).drop("largest_error")
    rejected_df = estimates_df.filter(~within_tolerance)
    if rejected_df.isEmpty():
        return accepted_df
    exact_df = evaluate(
        lookup_join(scored_df, rejected_df.select(MODEL), MODEL, "inner")
    )
    return accepted_df.unionByName(exact_df.select(*accepted_df.columns))


def compute_top_fraction_metrics(
    scored_df: DataFrame, share: float = 0.05
) -> DataFrame:
    """Compute precision@k and recall@k per model for k = ceil(share * n), breaking ties by lowest ``review_id``.

    A score histogram locates the bin containing the cutoff, so only the reviews in that bin are ranked.
    """
    binned_df = scored_df.withColumn("bin", floor(col("probability") * BINS))
    bin_aggs = (
        count("*").alias("rows"),
        total(LABEL).alias("helpful"),
        F.min("probability").alias("lowest"),
    )
    cumulative_window = Window.partitionBy(MODEL).orderBy(desc("bin"))
    top_k = ceil(
        F.sum("rows").over(Window.partitionBy(MODEL)) * lit(Decimal(str(share)))
    )
    remaining_slots = top_k - F.sum("rows").over(cumulative_window) + col("rows")
    histogram_df = materialize(
        binned_df.groupBy(MODEL, "bin")
        .agg(*bin_aggs)
        .withColumn("room", remaining_slots),
        "score-bins",
    )

    is_cutoff_bin = col("room").between(1, col("rows") - 1)
    cutoff_bins_df = materialize(
        histogram_df.filter(is_cutoff_bin).select(MODEL, "bin", "rows", "room"),
        "border-bins",
    )
    cutoff_reviews_df = lookup_join(
        binned_df,
        cutoff_bins_df,
        [MODEL, "bin"],
        "inner",
        probe=histogram_df,
        probe_weight="rows",
    )
    ranked_df = with_position(
        cutoff_reviews_df, [desc("probability"), "review_id"], [MODEL]
    ).select(MODEL, lit(1), LABEL, "probability", col("position") <= col("room"))
    in_top = (col("room") > 0).alias("in_top")
    other_bins_df = histogram_df.filter(~is_cutoff_bin).select(
        MODEL, "rows", "helpful", "lowest", in_top
    )
    top_count, true_positives = (
        total(when(col("in_top"), col(name))) for name in ("rows", "helpful")
    )
    return (
        other_bins_df.union(ranked_df)
        .groupBy(MODEL)
        .agg(
            total("rows").alias("review_count"),
            top_count.alias("top_count"),
            F.min(when(col("in_top"), col("lowest"))).alias("cutoff_score"),
            true_positives.alias("helpful_in_top"),
            safe_divide(true_positives, top_count).alias("precision_at_top"),
            safe_divide(true_positives, F.sum("helpful")).alias("recall_at_top"),
        )
    )


def _class_counts() -> list[Column]:
    return [
        count_if(col(LABEL) == 1).alias("helpful"),
        count_if(col(LABEL) == 0).alias("others"),
    ]


def _precision(less_helpful: Column | int = 0, less_others: Column | int = 0) -> Column:
    """Return the precision at a curve point after subtracting the given class counts; null if no reviews remain."""
    true_positives = col("true_positives") - less_helpful
    false_positives = col("false_positives") - less_others
    return try_divide(true_positives, true_positives + false_positives)


def _trapezoid_precision() -> Column:
    """Average the precision at the current and previous curve points. The first point uses its own precision."""
    return (
        coalesce(_precision(col("helpful"), col("others")), _precision()) + _precision()
    ) / 2


def _mean_over_positives(value: Column) -> Column:
    """Average ``value`` over curve points, weighted by helpful review count; null if either class is missing."""
    return when(
        F.sum("others") > 0, try_divide(F.sum(col("helpful") * value), F.sum("helpful"))
    )


def _auc_pr() -> Column:
    return _mean_over_positives(_trapezoid_precision())


def _auc_roc() -> Column:
    negatives_below = col("total_others") - col("false_positives") + col("others") / 2
    return _mean_over_positives(try_divide(negatives_below, "total_others"))


def _binning_error_bound() -> Column:
    """Return an aggregate that bounds the error of both AUC metrics for any ordering within the bins."""
    # Precision within a bin is highest when all its positives rank first and lowest when they rank last.
    max_precision = coalesce(_precision(less_others=col("others")), lit(1.0))
    min_precision = coalesce(_precision(less_helpful=col("helpful")), lit(1.0))
    pr_error = greatest(
        max_precision - _trapezoid_precision(), _trapezoid_precision() - min_precision
    )
    roc_error = try_divide(col("others") / 2, "total_others")
    return greatest(
        *(
            _mean_over_positives(when(col("hides_order"), error))
            for error in (pr_error, roc_error)
        )
    )
