"""Vocabulary drift between new reviews and the training set.

The mean TF-IDF vector equals the IDF times the mean term counts, so no per-review vectors are built:
all metrics are derived from counts by month and term.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    count,
    explode,
    lit,
    sqrt,
    when,
)

from helpsift.functions.dates import utc_month_label
from helpsift.functions.numbers import safe_divide, total
from helpsift.operators.tfidf import MIN_DOC_FREQ, fit_term_weights

ALL_MONTHS = "all"


def fit_vocabulary_profile(
    train_df: DataFrame, tokens: str, min_doc_freq: int = MIN_DOC_FREQ
) -> DataFrame:
    """Return each vocabulary term's ``doc_freq``, ``idf`` and ``mean_tfidf`` (its value in the training centroid)."""
    weights = fit_term_weights(train_df, tokens, min_doc_freq, with_total_count=True)
    mean_tfidf = col("total_count") * col("idf") / train_df.agg(count("*")).scalar()
    return weights.select("term", "doc_freq", "idf", mean_tfidf.alias("mean_tfidf"))


def compute_text_drift(
    reviews: DataFrame, tokens: str, profile: DataFrame
) -> DataFrame:
    """Compute drift against a stored vocabulary profile, per ``review_month`` and overall ('all').

    Reports review and token counts, the out-of-vocabulary rate and cosine similarity to the training centroid.
    """
    tokens_df = reviews.select(
        coalesce(utc_month_label(col("ts")), lit("unknown")).alias("month"), tokens
    )
    # Append a null sentinel term to each review so that one aggregation counts both reviews and tokens.
    terms_df = tokens_df.select(
        "month", explode(array_append(tokens, lit(None).cast("string"))).alias("term")
    )
    monthly_df = terms_df.groupBy("month", "term").count()
    expanded_df = monthly_df.withColumn(
        "review_month", explode(array("month", lit(ALL_MONTHS)))
    )
    counts_df = (
        expanded_df.groupBy("review_month", "term")
        .agg(F.sum("count").alias("count"))
        .join(profile, "term", "left")
    )

    def sum_counts(condition: Column) -> Column:
        return total(when(condition, col("count")))

    is_token = col("term").isNotNull()
    tfidf = col("count") * col("idf")
    baseline = col("mean_tfidf")
    baseline_norm = lit(profile.agg(sqrt(total(baseline * baseline))).first()[0])
    cosine = safe_divide(
        F.sum(tfidf * baseline),
        sqrt(F.sum(tfidf * tfidf)) * baseline_norm,
        default=None,
    )
    return counts_df.groupBy("review_month").agg(
        sum_counts(~is_token).alias("review_count"),
        sum_counts(is_token).alias("token_count"),
        safe_divide(
            sum_counts(is_token & col("idf").isNull()),
            sum_counts(is_token),
            default=None,
        ).alias("unknown_share"),
        cosine.alias("centroid_similarity"),
    )
