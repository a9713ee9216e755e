"""Plans for exploratory analysis of reviews and the features associated with helpfulness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from helpsift.jobs.profiling import analyse_features, explore_reviews
from helpsift.operators import feature_analysis, profiling
from helpsift.operators.canonical import (
    CATALOG_NUMERIC_FIELDS,
    LABEL,
    count_reviews_by_product,
)
from helpsift.operators.feature_sets import with_features
from helpsift.operators.history import measure_ratio_leakage
from helpsift.operators.sentiment import with_sentiment
from helpsift.plans import sql
from helpsift.plans.tables import Tables


def review_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reviews by helpful votes, class, star rating and category."""
    tables = Tables(spark, data_dir)
    return profiling.distributions(tables.reviews(), tables.catalog())


REVIEW_DISTRIBUTIONS_SQL = f"""
WITH r AS {sql.joined()}
SELECT *, count(*) AS review_count, 100 * count(*) / (SELECT count(*) FROM r) AS percentage FROM (
    SELECT 'helpful_vote' AS dimension, helpful_vote::DOUBLE AS number_value, NULL::VARCHAR AS text_value FROM r
    UNION ALL SELECT 'is_helpful', is_helpful, NULL FROM r
    UNION ALL SELECT 'rating', rating, NULL FROM r
    UNION ALL SELECT 'category', NULL, coalesce(main_category, 'Unknown') FROM r
) GROUP BY dimension, number_value, text_value
"""


def review_eda_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise review length (with exact quartiles) and rating, overall and per class."""
    return explore_reviews(spark, Tables(spark, data_dir).path("reviews"))


REVIEW_EDA_REPORT_SQL = f"""
SELECT CASE is_helpful WHEN 1 THEN 'helpful' WHEN 0 THEN 'not_helpful' ELSE 'all' END AS review_group,
    count(*) AS review_count, count(*) / (SELECT count(*) FROM reviews) AS share,
    avg(review_length) AS length_mean, stddev_samp(review_length) AS length_std, min(review_length) AS length_min,
    quantile_cont(review_length, 0.25) AS length_q25, quantile_cont(review_length, 0.5) AS length_median,
    quantile_cont(review_length, 0.75) AS length_q75, max(review_length) AS length_max,
    avg(rating) AS rating_mean, stddev_samp(rating) AS rating_std
FROM {sql.joined()} GROUP BY ROLLUP (is_helpful) HAVING count(*) > 0
"""


def label_threshold_imbalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the class imbalance and recommended class weight for each vote threshold."""
    return profiling.threshold_imbalance(Tables(spark, data_dir).reviews())


LABEL_THRESHOLD_IMBALANCE_SQL = f"""
SELECT *, {sql.safe_divide("positives", "positives + negatives")} AS positive_ratio,
    {sql.safe_divide("negatives", "positives")} AS imbalance_ratio,
    {sql.safe_divide("negatives", "positives", "1")} AS recommended_weight,
    least(greatest(recommended_weight, 0.1), 10) AS clamped_weight
FROM (
    SELECT vote_threshold, (SELECT count(*) FROM reviews WHERE helpful_vote > vote_threshold) AS positives,
        (SELECT count(*) FROM reviews WHERE helpful_vote <= vote_threshold) AS negatives
    FROM unnest([0, 1, 2, 5]) AS thresholds(vote_threshold)
)
"""


def feature_label_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank eleven numeric features by their correlation with helpfulness."""
    tables = Tables(spark, data_dir)
    features = feature_analysis.ANALYSED_FEATURES
    features_df = with_features(
        tables.texts(), features, tables.catalog(), tables.lexicon()
    )
    return feature_analysis.compute_label_correlations(features_df, features)


FEATURE_LABEL_CORRELATION_SQL = f"""
WITH features AS (
    SELECT is_helpful, rating AS star_rating, abs(rating - 3) AS rating_deviation, review_length,
        ln(1 + review_length) AS review_length_log, sentiment_compound, sentiment_pos, sentiment_neg, sentiment_neu,
        price, average_rating AS product_avg_rating_meta, rating_number AS product_total_ratings
    FROM {sql.with_sentiment(sql.joined())}
), pairs AS (
    UNPIVOT (SELECT count(COLUMNS(* EXCLUDE (is_helpful))) FROM features)
    ON COLUMNS(*) INTO NAME feature VALUE pair_count
), correlations AS (
    UNPIVOT (SELECT nullif(corr(COLUMNS(* EXCLUDE (is_helpful)), is_helpful), 'nan') FROM features)
    ON COLUMNS(*) INTO NAME feature VALUE correlation
)
SELECT *, (row_number() OVER (ORDER BY correlation DESC NULLS LAST, feature))::INT AS ranking
FROM pairs LEFT JOIN correlations USING (feature)
"""


def feature_distribution_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics and approximate quartiles of each numeric feature per class."""
    tables = Tables(spark, data_dir)
    features = [*feature_analysis.REVIEW_NUMERIC_COLUMNS, *CATALOG_NUMERIC_FIELDS]
    return feature_analysis.compute_class_distributions(
        with_features(tables.texts(), features, tables.catalog()), features
    )


def helpful_share_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the helpful rate by star rating, length, catalogue rating and price range."""
    tables = Tables(spark, data_dir)
    reviews = with_features(tables.reviews(), ["is_long_review"])
    counts_df = count_reviews_by_product(
        reviews, tables.catalog(), LABEL, "star_rating", "is_long_review"
    )
    return feature_analysis.compute_helpful_rates(
        counts_df, feature_analysis.metadata_segments(), weight="review_count"
    )


_HELPFUL_RATES_SQL = """
SELECT dimension, segment, count(*) AS review_count, count(*) FILTER (helpful_vote > 0) AS helpful_count,
    helpful_count / review_count AS helpful_ratio
FROM (UNPIVOT segments ON COLUMNS(* EXCLUDE (helpful_vote)) INTO NAME dimension VALUE segment)
GROUP BY dimension, segment
"""

HELPFUL_SHARE_BY_SEGMENT_SQL = f"""
WITH segments AS (
    SELECT helpful_vote, coalesce(printf('%.1f', rating), 'none') AS star_rating,
        if(review_length > 100, 'long', 'short') AS length,
        CASE WHEN average_rating < 2 THEN '1-2' WHEN average_rating < 3 THEN '2-3' WHEN average_rating < 4 THEN '3-4'
            WHEN average_rating < 4.5 THEN '4-4.5' ELSE '4.5-5' END AS product_rating,
        CASE WHEN price >= 100 THEN '100+' WHEN price >= 50 THEN '50-100' WHEN price >= 20 THEN '20-50'
            WHEN price >= 10 THEN '10-20' WHEN price > 0 THEN '0-10' END AS price
    FROM {sql.joined()}
) {_HELPFUL_RATES_SQL}
"""


def helpful_share_by_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the helpful rate by sentiment strength and by dominant sentiment."""
    tables = Tables(spark, data_dir)
    scored_df = with_sentiment(tables.texts(), tables.lexicon())
    return feature_analysis.compute_helpful_rates(
        scored_df, feature_analysis.sentiment_segments()
    )


HELPFUL_SHARE_BY_SENTIMENT_SQL = f"""
WITH segments AS (
    SELECT helpful_vote,
        CASE WHEN sentiment_compound < -0.5 THEN 'Very Negative' WHEN sentiment_compound < 0 THEN 'Negative'
            WHEN sentiment_compound = 0 THEN 'Neutral' WHEN sentiment_compound < 0.5 THEN 'Positive'
            ELSE 'Very Positive' END AS compound,
        CASE WHEN sentiment_pos > greatest(sentiment_neg, sentiment_neu) THEN 'Positive'
            WHEN sentiment_neg > greatest(sentiment_pos, sentiment_neu) THEN 'Negative' ELSE 'Neutral' END AS dominant
    FROM {sql.with_sentiment()}
) {_HELPFUL_RATES_SQL}
"""


def sentiment_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean sentiment scores per class."""
    tables = Tables(spark, data_dir)
    return feature_analysis.compute_sentiment_means(
        with_sentiment(tables.texts(), tables.lexicon())
    )


SENTIMENT_BY_CLASS_SQL = f"""
SELECT (helpful_vote > 0)::INT AS is_helpful, count(*) AS review_count, avg(sentiment_compound) AS avg_compound,
    avg(sentiment_pos) AS avg_pos, avg(sentiment_neg) AS avg_neg, avg(sentiment_neu) AS avg_neu
FROM {sql.with_sentiment()} GROUP BY ALL
"""


def target_ratio_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare target leakage in the naive and leave-one-out helpful ratios."""
    return measure_ratio_leakage(Tables(spark, data_dir).reviews())


TARGET_RATIO_LEAKAGE_SQL = " UNION ALL ".join(
    f"""
    SELECT '{entity}' AS entity, '{method}' AS method, avg(ratio) FILTER (y = 1) AS mean_if_helpful,
        avg(ratio) FILTER (y = 0) AS mean_if_not_helpful, nullif(corr(ratio, y), 'nan') AS correlation
    FROM (
        SELECT y, sum(y) OVER (PARTITION BY {key}) AS s, count(*) OVER (PARTITION BY {key}) AS n, {ratio} AS ratio
        FROM (SELECT *, (helpful_vote > 0)::INT AS y FROM reviews)
    )
    """
    for entity, key in (("user", "user_id"), ("product", "parent_asin"))
    for method, ratio in (
        ("naive", "s / n"),
        ("leave_one_out", sql.safe_divide("s - y", "n - 1")),
    )
)


def feature_analysis_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full feature analysis, write it as a single JSON report and return it in long format."""
    tables = Tables(spark, data_dir)
    lookup_paths = tables.paths("products", "sentiment_lexicon")
    return analyse_features(
        spark,
        tables.path("reviews"),
        tables.output("feature_analysis.json"),
        *lookup_paths,
    )
