"""Plans that derive features from a review's metadata, its author, its product and its category."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from helpsift.functions.vectors import stored_values, vector_length
from helpsift.jobs import features as jobs
from helpsift.models.assembly import FEATURES
from helpsift.models.feature_table import TABLE_NUMBERS
from helpsift.operators import categories, row_features
from helpsift.operators.canonical import LABEL
from helpsift.operators.feature_sets import HistoryTables, with_features
from helpsift.operators.summaries import union_with_side
from helpsift.plans import sql
from helpsift.plans.tables import Tables

_ACTIVITY_FEATURE_SUFFIXES = (
    "review_count",
    "avg_rating",
    "avg_review_length",
    "rating_stddev",
)
_ENTITY_WINDOWS_SQL = (
    "WINDOW u AS (PARTITION BY user_id), p AS (PARTITION BY parent_asin)"
)


def _build_features(tables: Tables, feature_names: Sequence[str]) -> DataFrame:
    return with_features(tables.reviews(), feature_names, tables.catalog()).select(
        "review_id", *feature_names
    )


def temporal_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive calendar features from each review's timestamp."""
    return _build_features(
        Tables(spark, data_dir), list(row_features.TEMPORAL_FORMULAS)
    )


TEMPORAL_FEATURES_SQL = """
SELECT review_id, dayofweek(t)::INT + 1 AS day_of_week, hour(t)::INT AS hour_of_day, quarter(t)::INT AS quarter,
    (t::DATE - DATE '1970-01-01')::INT AS days_since_epoch, if(dayofweek(t) IN (0, 6), 1, 0) AS is_weekend,
    if(hour(t) BETWEEN 9 AND 17, 1, 0) AS is_peak_hour, if(month(t) >= 11, 1, 0) AS is_holiday_season
FROM (SELECT review_id, epoch_ms(timestamp_ms) AS t FROM reviews)
"""


def user_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the author's review count, average rating and length, and rating consistency for each review."""
    return _build_features(
        Tables(spark, data_dir),
        [
            "user_id",
            *(f"user_{suffix}" for suffix in _ACTIVITY_FEATURE_SUFFIXES),
            "user_consistency",
        ],
    )


USER_HISTORY_FEATURES_SQL = f"""
SELECT review_id, user_id, count(*) OVER u AS user_review_count, coalesce(avg(rating) OVER u, 3) AS user_avg_rating,
    avg(review_length) OVER u AS user_avg_review_length, coalesce(stddev_samp(rating) OVER u, 0) AS user_rating_stddev,
    1 / (1 + user_rating_stddev) AS user_consistency
FROM {sql.joined()} {_ENTITY_WINDOWS_SQL}
"""


def product_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each review's product statistics and the gap between the catalogue and average review ratings."""
    feature_names = [
        "product_id",
        *(f"product_{suffix}" for suffix in _ACTIVITY_FEATURE_SUFFIXES),
        "meta_review_rating_gap",
    ]
    return _build_features(Tables(spark, data_dir), feature_names)


PRODUCT_HISTORY_FEATURES_SQL = f"""
SELECT review_id, parent_asin AS product_id, count(*) OVER p AS product_review_count,
    coalesce(avg(rating) OVER p, 3) AS product_avg_rating, avg(review_length) OVER p AS product_avg_review_length,
    coalesce(stddev_samp(rating) OVER p, 0) AS product_rating_stddev,
    coalesce(abs(average_rating - product_avg_rating), 0) AS meta_review_rating_gap
FROM {sql.joined()} {_ENTITY_WINDOWS_SQL}
"""


def naive_ratio_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute user and product helpful ratios for each review, including the review's own label.

    Use these for reporting only. As model inputs they leak the label, as ``target_ratio_leakage`` shows.
    """
    reviews = Tables(spark, data_dir).reviews()
    feature_names = ["user_helpful_ratio", "product_helpful_ratio"]
    naive_history = replace(
        HistoryTables.of(reviews, feature_names), leave_own_out=False
    )
    return with_features(reviews, feature_names, history=naive_history).select(
        "review_id", *feature_names
    )


NAIVE_RATIO_FEATURES_SQL = f"""
SELECT review_id, avg(is_helpful) OVER u AS user_helpful_ratio, avg(is_helpful) OVER p AS product_helpful_ratio
FROM {sql.joined()} {_ENTITY_WINDOWS_SQL}
"""


def metadata_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each review's product has complete metadata and whether its price exceeds the category median."""
    feature_names = [
        "has_price",
        "has_product_rating",
        "has_metadata",
        *categories.MEDIAN_FEATURES,
    ]
    return _build_features(Tables(spark, data_dir), feature_names)


METADATA_FLAGS_SQL = f"""
WITH r AS {sql.joined()},
medians AS (SELECT main_category, {sql.lower_median("price")} AS category_median_price FROM r GROUP BY main_category)
SELECT review_id, if(price > 0, 1, 0) AS has_price,
    if(average_rating IS NOT NULL AND rating_number > 0, 1, 0) AS has_product_rating,
    has_price * has_product_rating AS has_metadata,
    category_median_price, if(price > category_median_price, 1, 0) AS is_expensive
FROM r JOIN medians m ON r.main_category IS NOT DISTINCT FROM m.main_category
"""


def category_rank_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each review's category review count and its price and rating percentiles within that category."""
    return _build_features(Tables(spark, data_dir), categories.RANK_FEATURES)


CATEGORY_RANK_FEATURES_SQL = f"""
SELECT review_id, count(*) OVER c AS category_review_count, (category_review_count > 1000)::INT AS is_popular_category,
    if(price IS NULL, 0.5, percent_rank() OVER (c ORDER BY price NULLS FIRST)) AS category_price_percentile,
    percent_rank() OVER (c ORDER BY rating NULLS FIRST) AS category_rating_percentile
FROM {sql.joined()} WINDOW c AS (PARTITION BY main_category)
"""


def interaction_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build interaction features from rating, length, price, sentiment and history."""
    tables = Tables(spark, data_dir)
    feature_names = list(row_features.INTERACTION_FORMULAS)
    return with_features(
        tables.texts(), feature_names, tables.catalog(), tables.lexicon()
    ).select("review_id", *feature_names)


def _leave_one_out_ratio_sql(window: str) -> str:
    return sql.safe_divide(
        f"sum(is_helpful) OVER {window} - is_helpful", f"count(*) OVER {window} - 1"
    )


INTERACTION_FEATURES_SQL = f"""
SELECT review_id, rating * review_length AS rating_x_length,
    (count(*) OVER u) * (count(*) OVER p) AS user_product_activity,
    if(price IS NULL, 0, price * rating) AS price_x_rating,
    abs(rating - 3) * sentiment_compound AS deviation_x_sentiment,
    0.04 * (count(*) OVER u) + 0.3 / (1 + coalesce(stddev_samp(rating) OVER u, 0)) + 0.3 * {_leave_one_out_ratio_sql("u")}
        AS user_experience_score
FROM {sql.with_sentiment(sql.joined())} {_ENTITY_WINDOWS_SQL}
"""


def _run_metadata_job(
    tables: Tables, table: str, stats_paths: Sequence[str], **options: str
) -> DataFrame:
    reviews_path, catalog_path = tables.paths(table, "products")
    output_path = tables.output("features")
    return jobs.build_metadata_features(
        tables.spark,
        reviews_path,
        output_path,
        *stats_paths,
        catalog=catalog_path,
        **options,
    )


def _statistics_paths(tables: Tables) -> list[str]:
    return [tables.output("user_stats"), tables.output("product_stats")]


def metadata_features_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 15 default metadata features for the training reviews, without leaking a row's own label."""
    tables = Tables(spark, data_dir)
    return _run_metadata_job(tables, "reviews", _statistics_paths(tables))


def _default_features_sql(
    table: str, user_ratio_sql: str, product_ratio_sql: str
) -> str:
    return f"""
    SELECT review_id, rating AS star_rating, review_length, ln(1 + review_length) AS review_length_log,
        abs(rating - 3) AS rating_deviation, (review_length > 100)::INT AS is_long_review,
        count(*) OVER u AS user_review_count, count(*) OVER p AS product_review_count,
        coalesce(avg(rating) OVER u, 3) AS user_avg_rating, {user_ratio_sql} AS user_helpful_ratio,
        coalesce(avg(rating) OVER p, 3) AS product_avg_rating, {product_ratio_sql} AS product_helpful_ratio,
        price, if(price > 0, ln(1 + price), 0) AS price_log,
        average_rating AS product_avg_rating_meta, rating_number AS product_total_ratings
    FROM {sql.joined(table)} own {_ENTITY_WINDOWS_SQL}
    """


METADATA_FEATURES_TRAIN_SQL = _default_features_sql(
    "reviews", _leave_one_out_ratio_sql("u"), _leave_one_out_ratio_sql("p")
)


def metadata_features_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 15 default features for the test reviews, with helpful ratios from stored training statistics."""
    tables = Tables(spark, data_dir)
    stats_paths = _statistics_paths(tables)
    jobs.store_statistics(spark, tables.path("reviews"), *stats_paths)
    return _run_metadata_job(tables, "test_reviews", stats_paths, mode="test")


def _training_ratio_sql(key: str) -> str:
    return f"coalesce((SELECT avg((helpful_vote > 0)::INT) FROM reviews WHERE {key} = own.{key}), 0)"


METADATA_FEATURES_TEST_SQL = _default_features_sql(
    "test_reviews", *map(_training_ratio_sql, ["user_id", "parent_asin"])
)


def full_feature_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all 37 metadata features for the training reviews (training mode) and test reviews (test mode)."""
    tables = Tables(spark, data_dir)
    stats_paths = _statistics_paths(tables)
    return union_with_side(
        train=_run_metadata_job(tables, "reviews", stats_paths, feature_set="full"),
        test=_run_metadata_job(
            tables, "test_reviews", stats_paths, feature_set="full", mode="test"
        ),
    )


def _all_features_sql(split: str, table: str, base_features_sql: str) -> str:
    return f"""(
    WITH basis AS ({base_features_sql}), more AS (
        WITH reviews AS (FROM main.{table})
        FROM ({METADATA_FLAGS_SQL}) JOIN ({CATEGORY_RANK_FEATURES_SQL}) USING (review_id)
        JOIN ({USER_HISTORY_FEATURES_SQL}) USING (review_id) JOIN ({PRODUCT_HISTORY_FEATURES_SQL}) USING (review_id)
        JOIN ({TEMPORAL_FEATURES_SQL}) USING (review_id)
    )
    SELECT '{split}' AS side, b.*, has_metadata, has_price, has_product_rating, is_expensive, user_consistency,
        meta_review_rating_gap, category_review_count, is_popular_category, user_avg_review_length,
        product_avg_review_length, product_rating_stddev, day_of_week, is_weekend, is_peak_hour, is_holiday_season,
        quarter, star_rating * review_length AS rating_x_length,
        b.user_review_count * b.product_review_count AS user_product_activity,
        if(price IS NULL, 0, price * star_rating) AS price_x_rating,
        0.04 * b.user_review_count + 0.3 * user_consistency + 0.3 * user_helpful_ratio AS user_experience_score,
        category_price_percentile, category_rating_percentile
    FROM basis b JOIN more USING (review_id)
    )"""


FULL_FEATURE_SET_SQL = f"""
{_all_features_sql("train", "reviews", METADATA_FEATURES_TRAIN_SQL)}
UNION ALL {_all_features_sql("test", "test_reviews", METADATA_FEATURES_TEST_SQL)}
"""


def feature_table_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table and return its IDs, labels, scalar features and feature vector lengths."""
    tables = Tables(spark, data_dir)
    feature_table = jobs.build_feature_table(
        spark,
        tables.path("reviews"),
        tables.output("features"),
        tables.path("products"),
    )
    return feature_table.select(
        "review_id",
        LABEL,
        *TABLE_NUMBERS,
        vector_length(col(FEATURES)).alias("feature_count"),
    )


FEATURE_TABLE_BUILD_SQL = f"""
SELECT review_id, is_helpful, rating AS star_rating, length(text)::INT AS review_length,
    coalesce(ln(1 + length(text)), 0) AS review_length_log, rating - 3 AS rating_deviation,
    count(*) OVER u AS user_review_count, avg(rating) OVER u AS user_avg_rating,
    count(*) OVER p AS product_review_count, avg(rating) OVER p AS product_avg_rating,
    price, if(price > 0, ln(1 + price), NULL) AS price_log, 20017 AS feature_count
FROM {sql.joined()} {_ENTITY_WINDOWS_SQL}
"""


def insight_feature_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add six features suggested by exploratory analysis to both splits, fitting price tiers on the training set."""
    tables = Tables(spark, data_dir)
    input_paths = tables.paths("reviews", "test_reviews")
    lookup_paths = tables.paths("products", "sentiment_lexicon")
    features = jobs.add_insight_features(
        spark,
        *input_paths,
        tables.output("train"),
        tables.output("test"),
        *lookup_paths,
    )
    insight_columns = (*row_features.INSIGHT_FLAGS, *row_features.INSIGHT_MEASURES)
    return features.select(
        "side", "review_id", *insight_columns, "cut_low", "cut_high", "price_tier"
    )


def numeric_vector_assembly(spark: SparkSession, data_dir: str) -> DataFrame:
    """The usable numeric columns of another shop's export as one model input per complete row."""
    tables = Tables(spark, data_dir)
    output_path = tables.output("vectors")
    assembled = jobs.assemble_vectors(spark, tables.path("shop_reviews"), output_path)
    feature_names = lit(jobs.assembled_columns(spark, output_path)).alias(
        "feature_names"
    )
    return assembled.select(
        "id", stored_values(col(FEATURES)).alias(FEATURES), feature_names
    )


NUMERIC_VECTOR_ASSEMBLY_SQL = """
SELECT id, [stars, item_price, photo_count]::DOUBLE[] AS features,
    ['stars', 'item_price', 'photo_count'] AS feature_names
FROM shop_reviews WHERE stars IS NOT NULL AND item_price IS NOT NULL AND photo_count IS NOT NULL
"""
