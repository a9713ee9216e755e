"""User and product history features that avoid leaking a review's own label.

Statistics are aggregated to one row per user or product and joined back. A window function would do
the same in one step, but would put all reviews of a popular product into a single partition.
"""

from __future__ import annotations

from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    sqrt,
    stddev,
    try_divide,
    when,
)

from helpsift.functions.numbers import to_indicator, safe_divide, total
from helpsift.operators.canonical import LABEL
from helpsift.operators.joins import lookup_join
from helpsift.operators.row_features import NEUTRAL_RATING, Features
from helpsift.operators.summaries import stack_rows, stack_aggregates

Entity = Literal["user", "product"]

ENTITY_KEYS: dict[Entity, str] = {"user": "user_id", "product": "product_id"}


def build_history_table(
    reviews: DataFrame, entity: Entity, with_length: bool = False
) -> DataFrame:
    """Aggregate reviews to one row per user or product, prefixing each statistic with the entity name.

    Includes review and rating counts, the rating mean and standard deviation, and, for labelled
    reviews, ``labelled_count`` and ``helpful_sum``. The mean length is optional because it is the
    only statistic that requires reading the review text.
    """
    statistics = {
        "review_count": count("*"),
        "rated_count": count("star_rating"),
        "avg_rating": avg("star_rating"),
        "rating_stddev": coalesce(stddev("star_rating"), lit(0.0)),
    }
    if with_length:
        statistics["avg_review_length"] = avg("review_length")
    if LABEL in reviews.columns:
        statistics |= {"labelled_count": count(LABEL), "helpful_sum": total(LABEL)}
    aggregates = (value.alias(f"{entity}_{name}") for name, value in statistics.items())
    return reviews.groupBy(ENTITY_KEYS[entity]).agg(*aggregates)


def with_training_label_counts(
    history: DataFrame, training_history: DataFrame, entity: Entity
) -> DataFrame:
    """Join each user's or product's training label counts to the history of unseen reviews."""
    key = ENTITY_KEYS[entity]
    count_cols = [f"{entity}_labelled_count", f"{entity}_helpful_sum"]
    lookup = training_history.select(col(key).alias("_known"), *count_cols)
    return (
        history.drop(*count_cols)
        .join(lookup, col(key).eqNullSafe(col("_known")), "left")
        .drop("_known")
    )


def history_features(entity: Entity) -> Features:
    """Return non-null features from a joined history table, with neutral defaults for entities without history."""
    rating_stddev = coalesce(f"{entity}_rating_stddev", lit(0.0))
    return {
        f"{entity}_review_count": coalesce(f"{entity}_review_count", lit(0)),
        f"{entity}_avg_rating": coalesce(f"{entity}_avg_rating", lit(NEUTRAL_RATING)),
        f"{entity}_rating_stddev": rating_stddev,
        f"{entity}_consistency": 1 / (1 + rating_stddev),
    }


def helpful_ratio(entity: Entity, leave_one_out: bool) -> Column:
    """Return the helpful ratio from a joined history table, or 0 if there are no labels to average.

    Set ``leave_one_out`` for rows included in that history, otherwise the ratio leaks their label.
    """
    helpful = col(f"{entity}_helpful_sum")
    labelled = col(f"{entity}_labelled_count")
    if leave_one_out:
        helpful = helpful - to_indicator(col(LABEL) == 1)
        labelled = labelled - to_indicator(col(LABEL).isNotNull())
    return safe_divide(helpful, labelled)


def with_cumulative_activity(
    df: DataFrame,
    history: DataFrame,
    entity: Entity,
    in_history: Column,
    probe: DataFrame | None = None,
) -> DataFrame:
    """Add the review count and mean rating over the stored history plus the current row.

    ``in_history`` is true for rows that the history already includes. This keeps the features consistent
    between training and scoring, and makes each new review's features independent of the rest of its batch.
    Hot keys are detected from ``probe``, or by default from the history's review counts.
    """
    names = [
        f"{entity}_{name}" for name in ("review_count", "rated_count", "avg_rating")
    ]
    n_reviews, n_rated, mean = (coalesce(name, lit(0)) for name in names)
    new_rating = when(~in_history, col("star_rating"))
    rating_sum = mean * n_rated + coalesce(new_rating, lit(0))
    rating_count = n_rated + to_indicator(new_rating.isNotNull())
    skew_options = (
        {"probe": history, "probe_weight": names[0]}
        if probe is None
        else {"probe": probe}
    )
    key = ENTITY_KEYS[entity]
    joined = lookup_join(
        df, history.select(key, *names), key, nulls_match=True, **skew_options
    )
    activity = {
        names[0]: n_reviews + to_indicator(~in_history),
        names[2]: safe_divide(rating_sum, rating_count, NEUTRAL_RATING),
    }
    return joined.withColumns(activity).drop(names[1])


def count_labels_by_entity(reviews: DataFrame) -> DataFrame:
    """Count labelled and helpful reviews per user and per product in a single pass, in long format."""
    entities = stack_rows(
        {"entity": name, "entity_id": col(key).cast("string")}
        for name, key in ENTITY_KEYS.items()
    )
    grouped = (
        reviews.dropna(subset=[LABEL])
        .select(entities, LABEL)
        .groupBy("entity", "entity_id")
    )
    return grouped.agg(
        count("*").alias("review_count"), total(LABEL).alias("helpful_sum")
    )


def measure_ratio_leakage(reviews: DataFrame) -> DataFrame:
    """Measure how strongly the naive and leave-one-out helpful ratios correlate with a row's own label.

    A ratio has one value per key and class, so all metrics can be derived from each key's two class
    counts without joining back to the reviews.
    """
    n_reviews = col("review_count")
    n_helpful = col("helpful_sum")
    methods = {
        "naive": (safe_divide(n_helpful, n_reviews), safe_divide(n_helpful, n_reviews)),
        "leave_one_out": (
            safe_divide(n_helpful - 1, n_reviews - 1),
            safe_divide(n_helpful, n_reviews - 1),
        ),
    }
    metrics = (
        {
            "entity": entity,
            "method": method,
            **_leakage_aggregates(col("entity") == entity, *ratios),
        }
        for entity in ENTITY_KEYS
        for method, ratios in methods.items()
    )
    return stack_aggregates(count_labels_by_entity(reviews), metrics)


def _leakage_aggregates(
    condition: Column, pos_ratio: Column, neg_ratio: Column
) -> Features:
    """Build leakage aggregates over matching ``count_labels_by_entity`` rows, given each key's per-class ratios."""
    positives = when(condition, col("helpful_sum"))
    negatives = col("review_count") - positives
    row_count = F.sum(positives + negatives)
    pos_mean = try_divide(F.sum(positives * pos_ratio), F.sum(positives))
    neg_mean = try_divide(F.sum(negatives * neg_ratio), F.sum(negatives))
    prevalence = try_divide(F.sum(positives), row_count)
    mean = prevalence * pos_mean + (1 - prevalence) * neg_mean
    mean_square = try_divide(
        F.sum(positives * pos_ratio * pos_ratio + negatives * neg_ratio * neg_ratio),
        row_count,
    )

    observed = when(positives > 0, pos_ratio), when(negatives > 0, neg_ratio)
    variance = when(
        F.min(least(*observed)) < F.max(greatest(*observed)), mean_square - mean * mean
    )
    correlation = (pos_mean - neg_mean) * sqrt(
        try_divide(prevalence * (1 - prevalence), variance)
    )
    return {
        "mean_if_helpful": pos_mean,
        "mean_if_not_helpful": neg_mean,
        "correlation": correlation,
    }
