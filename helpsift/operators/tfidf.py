"""Vocabulary-based and hashed TF-IDF.

Term frequencies are computed within each row and document frequencies use map-side aggregation, so
even the most frequent term shuffles only one row per task, and no step groups term occurrences by review.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import IDF, HashingTF, IDFModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    log,
    posexplode,
    size,
    sqrt,
    stddev,
)

from helpsift.functions.arrays import term_counts
from helpsift.functions.numbers import total
from helpsift.functions.vectors import stored_indices, stored_values
from helpsift.operators.canonical import LABEL
from helpsift.operators.joins import lookup_join
from helpsift.operators.sizing import sample_for_skew_detection
from helpsift.sources.records import records_to_dataframe
from helpsift.sources.scratch import materialize

BUCKETS = 20_000
MIN_DOC_FREQ = 5

TFIDF = "tfidf"
_COUNTS = "bucket_counts"


def fit_term_weights(
    documents: DataFrame,
    tokens: str,
    min_doc_freq: int = MIN_DOC_FREQ,
    with_total_count: bool = False,
) -> DataFrame:
    """Compute ``doc_freq``, smoothed ``idf`` and optionally ``total_count`` per ``term`` meeting ``min_doc_freq``."""
    term_arrays = {
        "doc_freq": array_distinct(tokens),
        **({"total_count": col(tokens)} if with_total_count else {}),
    }
    frequencies_df = (
        documents.select(
            posexplode(array(*term_arrays.values())).alias("count_no", "terms")
        )
        .select("count_no", explode("terms").alias("term"))
        .groupBy("term")
        .agg(
            *(
                count_if(col("count_no") == index).alias(name)
                for index, name in enumerate(term_arrays)
            )
        )
        .filter(col("doc_freq") >= min_doc_freq)
    )
    document_count = documents.agg(count("*")).scalar()
    return frequencies_df.withColumn(
        "idf", log((document_count + 1) / (col("doc_freq") + 1))
    )


def apply_term_weights(
    documents: DataFrame, tokens: str, weights: DataFrame, key: str = "review_id"
) -> DataFrame:
    """Return one row per document and in-vocabulary term, with ``term_count``, ``doc_freq`` and ``tfidf``."""
    terms_df = documents.select(key, inline(term_counts(col(tokens))))
    # Detect skew on these documents: a term can be a hot key here even if it was not in the training corpus.
    sample_df = sample_for_skew_detection(documents).select(
        explode(array_distinct(tokens)).alias("term")
    )
    matched_df = lookup_join(terms_df, weights, "term", "inner", probe=sample_df)
    return matched_df.select(
        key,
        "term",
        "term_count",
        "doc_freq",
        (col("term_count") * col("idf")).alias("tfidf"),
    )


def diagnose_tfidf(
    reviews: DataFrame, tokens: str, min_doc_freq: int = MIN_DOC_FREQ
) -> DataFrame:
    """Summarise token counts, TF-IDF L2 norms and non-zero counts per class, along with the vocabulary size."""
    documents = materialize(reviews.select("review_id", LABEL, tokens), "tokens")
    weights = materialize(
        fit_term_weights(documents, tokens, min_doc_freq), "term-weights"
    )
    terms_df = documents.select("review_id", LABEL, inline(term_counts(col(tokens))))
    weighted_df = lookup_join(
        terms_df, weights, "term", probe=weights, probe_weight="doc_freq"
    )
    # Empty documents bypass the join to avoid skew on a null join key.
    empty_docs_df = documents.filter(coalesce(array_size(tokens), lit(0)) == 0).select(
        "review_id", LABEL
    )
    tfidf = col("term_count") * col("idf")
    vector_stats_df = (
        weighted_df.unionByName(empty_docs_df, allowMissingColumns=True)
        .groupBy("review_id", LABEL)
        .agg(
            total("term_count").alias("tokens"),
            sqrt(total(tfidf * tfidf)).alias("norm"),
            count_if(tfidf != 0).alias("nonzero"),
        )
    )
    class_stats_df = vector_stats_df.groupBy(LABEL).agg(
        count("*").alias("review_count"),
        avg("tokens").alias("avg_tokens"),
        stddev("tokens").alias("std_tokens"),
        avg("norm").alias("avg_norm"),
        stddev("norm").alias("std_norm"),
        avg("nonzero").alias("avg_nonzero"),
    )
    return class_stats_df.withColumn(
        "vocabulary_size", weights.agg(count("*")).scalar()
    )


def fit_hashed_tfidf(
    documents: DataFrame,
    tokens: str,
    buckets: int = BUCKETS,
    min_doc_freq: int = MIN_DOC_FREQ,
) -> PipelineModel:
    """Fit a Spark ML pipeline mapping tokens to ``bucket_counts`` and ``tfidf``. It stores one weight per bucket."""
    hashing_tf = _build_hashing_tf(tokens, buckets)
    return PipelineModel(
        [hashing_tf, _fit_idf(hashing_tf.transform(documents), buckets, min_doc_freq)]
    )


def compute_hashed_tfidf_components(
    documents: DataFrame,
    tokens: str,
    buckets: int = BUCKETS,
    min_doc_freq: int = MIN_DOC_FREQ,
) -> DataFrame:
    """Return each document's ``token_count`` and non-empty ``buckets`` with their ``bucket_counts`` and ``weights``."""
    hashed_df = _build_hashing_tf(tokens, buckets).transform(documents)
    counts_df = materialize(
        hashed_df.select("review_id", size(tokens).alias("token_count"), _COUNTS),
        "bucket-counts",
    )
    weighted_df = _fit_idf(counts_df, buckets, min_doc_freq).transform(counts_df)
    return weighted_df.select(
        "review_id",
        "token_count",
        stored_indices(col(_COUNTS)).alias("buckets"),
        stored_values(col(_COUNTS)).cast("array<int>").alias("bucket_counts"),
        stored_values(col(TFIDF)).alias("weights"),
    )


def _build_hashing_tf(tokens: str, buckets: int) -> HashingTF:
    return HashingTF(inputCol=tokens, outputCol=_COUNTS, numFeatures=buckets)


def _fit_idf(counts_df: DataFrame, buckets: int, min_doc_freq: int) -> IDFModel:
    if counts_df.isEmpty():
        # IDF cannot fit an empty DataFrame; a single empty document gives the equivalent all-zero weights.
        empty_doc_df = records_to_dataframe(
            counts_df.sparkSession, [{"tokens": []}], "tokens array<string>"
        )
        counts_df = _build_hashing_tf("tokens", buckets).transform(empty_doc_df)
    return IDF(inputCol=_COUNTS, outputCol=TFIDF, minDocFreq=min_doc_freq).fit(
        counts_df
    )
