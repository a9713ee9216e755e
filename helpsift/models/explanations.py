"""Explain linear model scores as per-feature contributions relative to the average training review."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    coalesce,
    col,
    concat,
    explode,
    inline,
    lit,
    struct,
    substr,
    transform,
    when,
    zip_with,
)

from helpsift.functions.arrays import array_sum, term_counts
from helpsift.functions.numbers import safe_divide, total
from helpsift.functions.text import spaced_tokens
from helpsift.models.linear import INTERCEPT, NUMERIC_INPUTS, TERM_PREFIX
from helpsift.operators.columns import require_columns
from helpsift.operators.dictionary import WordLookup
from helpsift.operators.summaries import stack_aggregates

BASE = "base"
ABSENT_TERMS = "absent_terms"


def weights_with_means(weights: DataFrame, train_df: DataFrame) -> DataFrame:
    """Return each ``feature`` of a stored linear model with its ``weight`` and its ``mean`` over all training reviews.

    Rating, length and the intercept (whose value is always 1) are included even if the model has no weight for them.
    """
    require_columns(weights, ["feature", "weight"], "a stored linear model")
    weights = weights.select("feature", col("weight").cast("double"))
    mean_exprs = {INTERCEPT: lit(1.0)} | {
        name: avg(_numeric_feature(name)) for name in NUMERIC_INPUTS
    }
    numeric_means = stack_aggregates(
        train_df, ({"feature": name, "mean": mean} for name, mean in mean_exprs.items())
    )
    term_freqs = (
        train_df.select(explode(spaced_tokens(col("review_text"))).alias("term"))
        .groupBy("term")
        .count()
    )
    term_means = term_freqs.select(
        _term_feature(col("term")),
        safe_divide("count", lit(train_df.count())).alias("mean"),
    )
    weighted_terms = weights.filter(_is_term()).join(term_means, "feature", "left")
    return (
        numeric_means.join(weights, "feature", "left")
        .unionByName(weighted_terms)
        .fillna(0.0)
    )


def contributions(reviews: DataFrame, feature_stats: DataFrame) -> DataFrame:
    """Decompose each review's margin into rows of ``review_id``, ``feature``, ``feature_value`` and ``contribution``.

    A feature contributes weight * (value - mean), using the stored output of ``weights_with_means``. Terms missing
    from a review are aggregated as 'absent_terms', and 'base' is the margin of the average review.
    """
    require_columns(
        reviews,
        ["review_id", "review_text", *NUMERIC_INPUTS.values()],
        "explaining scores",
    )
    expected = col("weight") * col("mean")
    base_margin, all_terms_baseline = feature_stats.agg(
        total(expected), total(when(_is_term(), expected))
    ).first()
    numeric_stats = feature_stats.filter(col("feature").isin(*NUMERIC_INPUTS)).collect()
    term = substr("feature", lit(len(TERM_PREFIX) + 1))
    term_lookup = WordLookup(
        feature_stats.filter(_is_term()).select(term, array("weight", "mean"))
    )

    def build_entry(feature: Column, value: Column, contribution: Column) -> Column:
        fields = {
            "feature": feature,
            "feature_value": value.cast("double"),
            "contribution": contribution,
        }
        return struct(*(column.alias(name) for name, column in fields.items()))

    def build_term_entry(term_count: Column, stats: Column) -> Column:
        count = term_count["term_count"]
        return when(
            stats.isNotNull(),
            build_entry(
                _term_feature(term_count["term"]), count, stats[0] * (count - stats[1])
            ),
        )

    with_counts = reviews.withColumn(
        "counts", term_counts(spaced_tokens(col("review_text")))
    )
    with_stats = term_lookup.look_up(
        with_counts.withColumn("terms", col("counts.term")), "terms", "known"
    )
    present_terms_baseline = array_sum(
        transform("known", lambda stats: stats[0] * stats[1])
    )
    common_entries = array(
        *(
            build_entry(
                lit(r.feature),
                _numeric_feature(r.feature),
                r.weight * (_numeric_feature(r.feature) - r.mean),
            )
            for r in numeric_stats
        ),
        build_entry(
            lit(ABSENT_TERMS), lit(None), present_terms_baseline - all_terms_baseline
        ),
        build_entry(lit(BASE), lit(None), lit(base_margin)),
    )
    entries = concat(
        common_entries, array_compact(zip_with("counts", "known", build_term_entry))
    )
    return with_stats.select("review_id", inline(entries))


def mean_absolute_contributions(
    explanations: DataFrame, feature_stats: DataFrame
) -> DataFrame:
    """Return each feature's ``mean_abs_contribution`` over all explained reviews, including those without it."""
    num_reviews = explanations.filter(col("feature") == BASE).count()
    totals = explanations.groupBy("feature").agg(
        F.count("*").alias("holders"), F.sum(F.abs("contribution")).alias("moved")
    )
    joined = (
        feature_stats.filter(col("feature") != INTERCEPT)
        .join(totals, "feature", "left")
        .fillna(0)
    )
    abs_sum = col("moved") + (num_reviews - col("holders")) * F.abs(
        col("weight") * col("mean")
    )
    return joined.select(
        "feature",
        safe_divide(abs_sum, lit(num_reviews), default=None).alias(
            "mean_abs_contribution"
        ),
    )


def _numeric_feature(feature: str) -> Column:
    return coalesce(NUMERIC_INPUTS[feature], lit(0))


def _term_feature(term: Column) -> Column:
    return concat(lit(TERM_PREFIX), term).alias("feature")


def _is_term() -> Column:
    return col("feature").startswith(TERM_PREFIX)
