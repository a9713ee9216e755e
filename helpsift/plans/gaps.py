"""Plans that profile missing values, measure their impact and recommend imputation strategies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from helpsift.jobs import profiling
from helpsift.operators import imputation, nulls
from helpsift.operators.canonical import (
    CATALOG_NUMERIC_FIELDS,
    LABEL,
    count_reviews_by_product,
    with_numeric_price,
)
from helpsift.operators.columns import fill_nulls
from helpsift.operators.summaries import union_with_side
from helpsift.plans import sql
from helpsift.plans.tables import Tables

TRIAL_FILL_VALUES = {
    "price": 50.0,
    "product_avg_rating_meta": 3.0,
    "product_total_ratings": 0,
}

_TRAIN_TEST_UNION_SQL = f"""(
    SELECT 'train' AS side, * FROM {sql.joined()} UNION ALL SELECT 'test', * FROM {sql.joined("test_reviews")}
)"""


def null_profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls per column and overall for the reviews joined to the catalogue."""
    tables = Tables(spark, data_dir)
    reviews_path, catalog_path = tables.paths("reviews", "products")
    return profiling.profile_nulls(
        spark, reviews_path, tables.output("nulls.csv"), catalog_path
    ).drop("data_type")


NULL_PROFILE_REPORT_SQL = f"""
WITH profiled AS (
    SELECT * EXCLUDE (is_helpful, review_length) RENAME (store AS brand, main_category AS category,
        average_rating AS product_avg_rating_meta, rating_number AS product_total_ratings)
    FROM {sql.joined()}
), known AS (UNPIVOT (SELECT count(COLUMNS(*)) FROM profiled) ON COLUMNS(*) INTO NAME name VALUE n)
SELECT coalesce(name, '*') AS column_name, sum((SELECT count(*) FROM reviews) - n)::BIGINT AS null_count,
    sum(n)::BIGINT AS non_null_count,
    {sql.safe_divide("100 * null_count", "null_count + non_null_count")} AS null_percentage,
    CASE WHEN null_count = 0 THEN 'none' WHEN null_percentage > 50 THEN 'high' ELSE 'some' END AS null_level
FROM known GROUP BY ROLLUP (name)
"""


def null_pair_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the co-occurrence of null prices and null catalogue ratings across reviews."""
    tables = Tables(spark, data_dir)
    review_counts = count_reviews_by_product(
        tables.reviews(), tables.catalog()
    ).withColumnRenamed("product_avg_rating_meta", "rating")
    return nulls.null_pairs(review_counts, "price", "rating", weight="review_count")


NULL_PAIR_PATTERNS_SQL = f"""
SELECT null_pattern, count(review_id) AS review_count,
    {sql.safe_divide("100 * count(review_id)", "(SELECT count(*) FROM reviews)")} AS percentage
FROM (VALUES ('both', true, true), ('only_price', true, false), ('only_rating', false, true), ('neither', false, false))
    AS patterns(null_pattern, no_price, no_rating)
LEFT JOIN {sql.joined()} ON no_price = (price IS NULL) AND no_rating = (average_rating IS NULL)
GROUP BY null_pattern
"""


def price_null_rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten categories with the highest price null rate, weighted by review count."""
    tables = Tables(spark, data_dir)
    review_counts = count_reviews_by_product(tables.reviews(), tables.catalog())
    return nulls.worst_null_rates(
        review_counts, "price", by="category", weight="review_count"
    )


PRICE_NULL_RATE_BY_CATEGORY_SQL = f"""
SELECT (row_number() OVER (ORDER BY null_rate DESC, category NULLS FIRST))::INT AS ranking, * FROM (
    SELECT main_category AS category, count(*) AS review_count, count(*) - count(price) AS null_count,
        100 * null_count / review_count AS null_rate
    FROM {sql.joined()} GROUP BY main_category
) QUALIFY ranking <= 10
"""


def imputation_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend an imputation strategy for each catalogue column based on its type, null rate and distribution."""
    return imputation.advise_imputation(
        with_numeric_price(Tables(spark, data_dir).read("products"))
    )


IMPUTATION_ADVICE_SQL = f"""
WITH known AS (UNPIVOT (SELECT count(COLUMNS(*)) FROM {sql.CATALOG}) ON COLUMNS(*) INTO NAME column_name VALUE n),
numbers AS (
    SELECT column_name, avg(v) AS mean, stddev_samp(v) AS spread, {sql.lower_median("v")} AS middle
    FROM (UNPIVOT (SELECT price, average_rating, rating_number::DOUBLE AS rating_number FROM {sql.CATALOG})
          ON COLUMNS(*) INTO NAME column_name VALUE v)
    GROUP BY column_name
), majorities AS (
    SELECT column_name, v AS majority
    FROM (UNPIVOT products ON title, subtitle, main_category, store INTO NAME column_name VALUE v)
    GROUP BY ALL HAVING 2 * count(*) > (SELECT count(*) FROM products)
), facts AS (
    SELECT *, (SELECT count(*) FROM products) AS size,
        column_name IN ('price', 'average_rating', 'rating_number') AS is_number
    FROM known LEFT JOIN numbers USING (column_name) LEFT JOIN majorities USING (column_name)
)
SELECT column_name, {sql.safe_divide("100 * (size - n)", "size")} AS null_percentage,
    CASE WHEN n = size THEN 'none' WHEN is_number AND null_percentage < 5 THEN 'drop'
        WHEN spread / nullif(mean, 0) > 1 THEN 'median' WHEN is_number THEN 'mean'
        WHEN majority IS NOT NULL THEN 'mode' ELSE 'constant' END AS strategy,
    CASE strategy WHEN 'median' THEN middle WHEN 'mean' THEN mean END AS numeric_value,
    CASE WHEN strategy = 'mode' THEN majority
        WHEN strategy = 'constant' AND column_name IN ('title', 'subtitle', 'main_category', 'store') THEN 'Unknown'
    END AS text_value
FROM facts
"""


def imputation_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how constant imputation of product fields affects distributions and row, null and class counts."""
    tables = Tables(spark, data_dir)
    before = count_reviews_by_product(tables.reviews(), tables.catalog(), LABEL)
    after = fill_nulls(before, TRIAL_FILL_VALUES)
    return imputation.compare_imputation(
        before, after, CATALOG_NUMERIC_FIELDS, weight="review_count"
    )


IMPUTATION_IMPACT_SQL = " UNION ALL ".join(
    f"""
    SELECT '{column}' AS column_name, '{stage}' AS stage, count(*) AS row_count,
        count(*) FILTER (is_helpful = 1) AS helpful_count, count(*) - count(v) AS null_count,
        avg(v) AS mean_value, stddev_samp(v) AS std_value, {sql.lower_median("v")} AS median_value
    FROM (SELECT is_helpful, coalesce({source_column}, {fill_literal})::DOUBLE AS v FROM {sql.joined()})
    """
    for (column, fill_value), source_column in zip(
        TRIAL_FILL_VALUES.items(), ("price", "average_rating", "rating_number")
    )
    for stage, fill_literal in (("before", "NULL"), ("after", fill_value))
)


def data_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the training and test sets for nulls in key columns and duplicate review keys."""
    return profiling.check_quality(
        spark, *Tables(spark, data_dir).paths("reviews", "test_reviews", "products")
    )


DATA_QUALITY_GATE_SQL = " UNION ALL ".join(f"""
    SELECT '{split}' AS side, check_name, row_count, violations, violations = 0 AS passed FROM (
        UNPIVOT (
            SELECT count(*) AS row_count, count(*) - count(DISTINCT asin) AS repeated_asin,
                count(*) - count(DISTINCT (user_id, asin, timestamp_ms)) AS repeated_review,
                count(*) - count(COLUMNS(['asin', 'text', 'rating', 'helpful_vote', 'user_id', 'parent_asin', 'price',
                    'average_rating', 'rating_number', 'main_category'])) AS "null_\\0"
            FROM {sql.joined(table)}
        ) ON COLUMNS(* EXCLUDE (row_count)) INTO NAME check_name VALUE violations
    )
    """ for split, table in (("train", "reviews"), ("test", "test_reviews")))


def invalid_row_drop_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the row loss and class bias that would result from dropping reviews with a missing feature."""
    tables = Tables(spark, data_dir)
    all_reviews = union_with_side(
        train=tables.reviews(), test=tables.reviews("test_reviews")
    )
    review_counts = count_reviews_by_product(
        all_reviews, tables.catalog(), "side", LABEL, "star_rating"
    )
    return nulls.drop_cost(
        review_counts,
        ["star_rating", *CATALOG_NUMERIC_FIELDS],
        ["side"],
        weight="review_count",
    )


INVALID_ROW_DROP_COST_SQL = f"""
SELECT side, count(*) AS total_rows, count(*) FILTER (kept) AS kept_rows, count(*) FILTER (NOT kept) AS dropped_rows,
    100 * kept_rows / total_rows AS coverage_percentage,
    avg(is_helpful) FILTER (kept) AS helpful_share_kept, avg(is_helpful) FILTER (NOT kept) AS helpful_share_dropped
FROM (SELECT *, rating + price + average_rating + rating_number IS NOT NULL AS kept FROM {_TRAIN_TEST_UNION_SQL}) GROUP BY side
"""


def missing_rate_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change in each column's null rate from the training set to the test set."""
    return profiling.detect_drift(
        spark, *Tables(spark, data_dir).paths("reviews", "test_reviews", "products")
    )


def _null_rates_sql(table: str) -> str:
    return f"""(
        SELECT column_name, nulls, {sql.safe_divide("nulls", f"(SELECT count(*) FROM {table})")} AS rate FROM (
            UNPIVOT (SELECT count(*) - count(COLUMNS(* EXCLUDE (is_helpful, review_length, product_title, store)))
                     FROM {sql.joined(table)}) ON COLUMNS(*) INTO NAME column_name VALUE nulls
        )
    )"""


MISSING_RATE_DRIFT_SQL = f"""
SELECT column_name, a.nulls AS train_nulls, b.nulls AS test_nulls, a.rate AS train_null_rate, b.rate AS test_null_rate,
    b.rate - a.rate AS rate_change
FROM {_null_rates_sql("reviews")} a JOIN {_null_rates_sql("test_reviews")} b USING (column_name)
"""
