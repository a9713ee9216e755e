"""Operations on model scores: probability extraction, labelling, ensembling and top-k selection."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    desc,
    get,
    least,
    lit,
    row_number,
    when,
)

from helpsift.errors import InputError
from helpsift.functions.numbers import sigmoid
from helpsift.operators.canonical import LABEL

MODEL = "model_name"
PROBABILITY = "probability_helpful"
PREDICTION = "predicted_helpful"

ENSEMBLE_WEIGHT_TOLERANCE = 0.001


def get_valid_scores(scores_df: DataFrame) -> DataFrame:
    """Keep scores in [0, 1] and drop the duplicates left by retried scoring runs."""
    return (
        scores_df.filter(col("probability").between(0, 1))
        .select("review_id", MODEL, "probability")
        .distinct()
    )


def with_review_columns(
    scores_df: DataFrame, reviews_df: DataFrame, columns: Sequence[str] = (LABEL,)
) -> DataFrame:
    """Join review columns onto the scores. The inner join drops scores for withdrawn reviews."""
    return scores_df.join(reviews_df.select("review_id", *columns), "review_id")


def get_labelled_scores(scores_df: DataFrame, reviews_df: DataFrame) -> DataFrame:
    """Return valid scores joined to their labels, excluding unlabelled reviews."""
    return with_review_columns(
        get_valid_scores(scores_df), reviews_df.dropna(subset=[LABEL])
    )


def validate_ensemble_weights(weights: Mapping[str, float]) -> None:
    """Raise ``InputError`` unless the ensemble weights sum to 1 within tolerance."""
    if not abs(sum(weights.values()) - 1) <= ENSEMBLE_WEIGHT_TOLERANCE:
        raise InputError(f"the models' weights must add up to 1: {dict(weights)}")


def blend_scores(scores_df: DataFrame, weights: Mapping[str, float]) -> DataFrame:
    """Compute the weighted average probability for reviews scored by every model in ``weights``."""
    validate_ensemble_weights(weights)
    weighted_scores = [
        weight * F.max(when(col(MODEL) == name, col("probability")))
        for name, weight in weights.items()
    ]
    valid_df = scores_df.filter(
        col(MODEL).isin(list(weights)) & col("probability").between(0, 1)
    )
    return (
        valid_df.groupBy("review_id")
        .agg(sum(weighted_scores).alias("probability"))
        .dropna()
    )


def get_top_reviews_per_product(scored_df: DataFrame, top_k: int = 3) -> DataFrame:
    """Return each product's ``top_k`` reviews by probability, along with its count of scored reviews.

    Spark applies the rank filter in each task before the shuffle, so even a hot product shuffles only
    ``top_k`` rows per task. Counting in the same window would prevent this optimization.
    """
    rank_window = Window.partitionBy("product_id").orderBy(
        desc("probability"), "review_id"
    )
    top_df = scored_df.withColumn("ranking", row_number().over(rank_window)).filter(
        col("ranking") <= top_k
    )
    counts_df = scored_df.groupBy("product_id").agg(count("*").alias("scored_reviews"))
    return top_df.join(counts_df, "product_id").select(
        "product_id", "ranking", "review_id", "probability", "scored_reviews"
    )


def with_decoded_probability(
    predictions_df: DataFrame,
    probability_col: str = "probability",
    margins: str = "raw_prediction",
) -> DataFrame:
    """Add the positive-class (helpful) probability from classifier output and record its source in ``taken_from``.

    Each input column is optional and may be an ML vector or an array, with one entry per class or a
    single entry for the positive class. Falls back to margins when probabilities are unavailable.
    """
    probabilities = _as_array(predictions_df, probability_col)
    raw_margins = _as_array(predictions_df, margins)
    has_probabilities = array_size(probabilities) > 0
    has_margins = array_size(raw_margins) > 0
    positive_probability = get(
        probabilities, least(array_size(probabilities) - 1, lit(1))
    )
    margin = when(array_size(raw_margins) == 1, get(raw_margins, 0)).otherwise(
        get(raw_margins, 1) - get(raw_margins, 0)
    )
    return predictions_df.withColumns(
        {
            PROBABILITY: when(has_probabilities, positive_probability).when(
                has_margins, sigmoid(margin)
            ),
            "taken_from": when(has_probabilities, "probability")
            .when(has_margins, "margin")
            .otherwise("none"),
        }
    )


def _as_array(df: DataFrame, name: str) -> Column:
    if name not in df.columns:
        return lit(None).cast("array<double>")
    return (
        vector_to_array(col(name))
        if isinstance(df.schema[name].dataType, VectorUDT)
        else col(name)
    )
