"""Plans that prepare experiments: samples, splits, folds, class weights, weak labels and pseudo-labels."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from helpsift.jobs.labelling import label_by_clustering, label_by_heuristic
from helpsift.jobs.splitting import split_reviews
from helpsift.operators.canonical import LABEL
from helpsift.operators.scores import MODEL, get_valid_scores, with_review_columns
from helpsift.operators.splits import sample_of_size, with_folds
from helpsift.operators.stand_in_labels import PseudoLabelling, with_pseudo_labels
from helpsift.operators.weights import WEIGHT, with_weighted_validation_split
from helpsift.plans import sql
from helpsift.plans.tables import Tables


def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of about 10% of the reviews."""
    reviews = Tables(spark, data_dir).read("reviews")
    sample = sample_of_size(reviews, math.ceil(reviews.count() / 10))
    return sample.select(
        "review_id", "user_id", "parent_asin", "rating", "helpful_vote"
    )


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an 80/20 train/test split and return each review's assignment."""
    tables = Tables(spark, data_dir)
    return split_reviews(spark, tables.path("reviews"), tables.output("split")).select(
        "review_id", LABEL, "split"
    )


def stratified_validation_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out 10% of each class for validation and compute class weights for the remaining training rows."""
    return with_weighted_validation_split(Tables(spark, data_dir).reviews()).select(
        "review_id", LABEL, "split", WEIGHT
    )


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each review to one of three stratified cross-validation folds."""
    return with_folds(Tables(spark, data_dir).reviews().select("review_id", LABEL))


def _restore_source_id(labels: DataFrame) -> DataFrame:
    return labels.withColumn(
        "review_id", col("review_id").cast("bigint")
    ).withColumnRenamed("review_id", "id")


def heuristic_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate weak labels for external reviews by thresholding a rating, length and sentiment score at its median."""
    tables = Tables(spark, data_dir)
    reviews_path, lexicon_path = tables.paths("shop_reviews", "sentiment_lexicon")
    return _restore_source_id(
        label_by_heuristic(spark, reviews_path, tables.output("labels"), lexicon_path)
    )


def cluster_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate weak labels for external reviews by fitting two clusters on rating, length and price."""
    tables = Tables(spark, data_dir)
    return _restore_source_id(
        label_by_clustering(spark, tables.path("shop_reviews"), tables.output("labels"))
    )


def pseudo_label_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extend the weighted training set with low-weight pseudo-labelled test reviews.

    Only the boosted model's highest-confidence predictions are selected.
    """
    tables = Tables(spark, data_dir)
    scores = get_valid_scores(
        tables.read("model_scores").filter(col(MODEL) == "boosted")
    )
    candidates = with_review_columns(scores, tables.reviews("test_reviews"), columns=())
    return with_pseudo_labels(
        tables.reviews().select("review_id", LABEL), candidates, PseudoLabelling()
    )


PSEUDO_LABEL_SELECTION_SQL = f"""
WITH balance AS (SELECT count_if(helpful_vote <= 0) / count_if(helpful_vote > 0) AS ratio FROM reviews)
SELECT 'train' AS origin, review_id, (helpful_vote > 0)::INT AS is_helpful,
    if(helpful_vote > 0, (SELECT least(greatest(ratio, 0.1), 10) FROM balance), 1) AS weight,
    NULL::DOUBLE AS probability
FROM reviews
UNION ALL
SELECT 'pseudo', review_id, (probability > 0.5)::INT, 0.3, probability FROM {sql.LABELLED_SCORES}
WHERE model_name = 'boosted' AND (probability >= 0.9 OR probability <= 0.1)
WINDOW class AS (PARTITION BY probability > 0.5)
QUALIFY row_number() OVER (class ORDER BY if(probability > 0.5, -probability, probability), review_id)
    <= (count(*) OVER class) // 10
"""
