"""Plans that ingest raw data and external exports into the canonical tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from helpsift.jobs import etl
from helpsift.jobs.profiling import profile_json_fields
from helpsift.operators.canonical import CATALOG_FIELDS, CATALOG_NUMERIC_FIELDS, LABEL
from helpsift.operators.columns import COLUMN_SPECS, resolve_canonical_columns
from helpsift.operators.parsing import PARSED_REVIEW_COLUMNS
from helpsift.plans import sql
from helpsift.plans.tables import Tables


def etl_reviews_imputed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the canonical review table from raw review and catalogue JSON lines, imputing product fields."""
    tables = Tables(spark, data_dir)
    reviews = etl.load_reviews(
        spark,
        tables.path("review_lines"),
        tables.output("load"),
        tables.path("product_lines"),
    )
    return reviews.select(
        "line_no", *PARSED_REVIEW_COLUMNS, "category", *CATALOG_NUMERIC_FIELDS
    )


_PARSED_PRODUCTS_SQL = f"""(
    SELECT line_no, j, j IS NOT NULL AS is_parsed,
        if(json_exists(j, 'parent_asin'), j ->> 'parent_asin', '') AS product_id,
        if(json_exists(j, 'title'), j ->> 'title', '') AS product_title,
        if(json_exists(j, 'store'), j ->> 'store', '') AS brand,
        if(json_exists(j, 'main_category'), j ->> 'main_category', '') AS category,
        try_cast(regexp_replace(j ->> 'price', '[^0-9.]', '', 'g') AS DOUBLE) AS price,
        try_cast(j ->> 'average_rating' AS DOUBLE) AS average_rating,
        try_cast(j ->> 'rating_number' AS INT) AS rating_number
    FROM {sql.json_objects("product_lines")}
)"""

_IMPUTED_CATALOG_SQL = f"""(
    SELECT product_id, category,
        coalesce(product_title, 'Unknown') AS product_title, coalesce(brand, 'Unknown') AS brand,
        coalesce(price, median_price, (SELECT {sql.lower_median("price")} FROM listed), 0) AS price,
        coalesce(average_rating, mean_rating, (SELECT avg(average_rating) FROM listed), 3) AS product_avg_rating_meta,
        coalesce(rating_number, 0) AS product_total_ratings
    FROM listed JOIN (
        SELECT category, {sql.lower_median("price")} AS median_price, avg(average_rating) AS mean_rating
        FROM listed GROUP BY category
    ) USING (category)
)"""

ETL_REVIEWS_IMPUTED_SQL = f"""
WITH listed AS (
    SELECT * REPLACE (coalesce(category, 'Unknown') AS category) FROM {_PARSED_PRODUCTS_SQL}
    WHERE (j ->> 'parent_asin') IS NOT NULL QUALIFY line_no = max(line_no) OVER (PARTITION BY product_id)
)
SELECT r.* EXCLUDE (line, j), coalesce(category, 'Unknown') AS category, coalesce(price, 0) AS price,
    coalesce(product_avg_rating_meta, 3) AS product_avg_rating_meta,
    coalesce(product_total_ratings, 0) AS product_total_ratings
FROM {sql.PARSED_REVIEWS} r LEFT JOIN {_IMPUTED_CATALOG_SQL} USING (product_id)
WHERE trim(line, ' ') <> ''
"""


def etl_reviews_plain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load typed reviews with their catalogue fields, length and label, without imputing nulls."""
    tables = Tables(spark, data_dir)
    reviews = etl.load_reviews_plain(
        spark, tables.path("reviews"), tables.output("load"), tables.path("products")
    )
    review_columns = (
        "review_id",
        "user_id",
        "product_id",
        "star_rating",
        "helpful_votes",
        "ts",
        "year",
        "month",
    )
    return reviews.select(*review_columns, *CATALOG_FIELDS, "review_length", LABEL)


ETL_REVIEWS_PLAIN_SQL = f"""
SELECT review_id, user_id, parent_asin AS product_id, rating AS star_rating, helpful_vote AS helpful_votes,
    epoch_ms(floor(timestamp_ms / 1000)::BIGINT * 1000) AS ts, year(ts)::INT AS year, month(ts)::INT AS month,
    product_title, store AS brand, main_category AS category, price, average_rating AS product_avg_rating_meta,
    rating_number AS product_total_ratings, review_length, is_helpful
FROM {sql.joined()}
"""


def product_json_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse seven typed fields from each raw catalogue line; a malformed line produces a blank row."""
    return etl.parse_catalog(spark, Tables(spark, data_dir).path("product_lines"))


PRODUCT_JSON_PARSE_SQL = f"SELECT * EXCLUDE (j) FROM {_PARSED_PRODUCTS_SQL}"


def catalog_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing catalogue values from category statistics, falling back to global statistics."""
    tables = Tables(spark, data_dir)
    imputed_catalog = etl.fill_catalog_gaps(
        spark, tables.path("products"), tables.output("catalog")
    )
    return imputed_catalog.select(
        "product_id", "category", "product_title", "brand", *CATALOG_NUMERIC_FIELDS
    )


CATALOG_IMPUTATION_SQL = f"""
WITH listed AS (
    SELECT parent_asin AS product_id, coalesce(main_category, 'Unknown') AS category, title AS product_title,
        store AS brand, price, average_rating, rating_number
    FROM {sql.CATALOG}
)
SELECT * FROM {_IMPUTED_CATALOG_SQL}
"""


def canonical_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map an external shop's export to the canonical column names and types."""
    return resolve_canonical_columns(
        Tables(spark, data_dir).read("shop_reviews")
    ).select(*COLUMN_SPECS)


CANONICAL_COLUMNS_SQL = """
SELECT id::VARCHAR AS review_id, review_body AS review_text, customer_id::VARCHAR AS user_id, item_id AS product_id,
    stars::DOUBLE AS star_rating, item_price AS price
FROM shop_reviews
"""


def json_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the frequency and value types of top-level JSON fields in the raw reviews and catalogue."""
    return profile_json_fields(
        spark, Tables(spark, data_dir).paths("review_lines", "product_lines")
    )


_VALUE_TYPES = """array_to_string(list_sort(list(DISTINCT
    CASE type WHEN 'NULL' THEN 'NoneType' WHEN 'BOOLEAN' THEN 'bool' WHEN 'OBJECT' THEN 'dict'
        WHEN 'DOUBLE' THEN 'float' WHEN 'ARRAY' THEN 'list' WHEN 'VARCHAR' THEN 'str' ELSE 'int' END)), ',')"""

JSON_FIELD_PROFILE_SQL = f"""
WITH objects AS (
    SELECT source, j, count(*) OVER (PARTITION BY source) AS records FROM (
        SELECT 'review_lines' AS source, j FROM {sql.json_objects("review_lines")}
        UNION ALL SELECT 'product_lines', j FROM {sql.json_objects("product_lines")}
    ) WHERE j IS NOT NULL
)
SELECT source, key AS field_name, count(*) AS seen, records, {_VALUE_TYPES} AS value_types
FROM objects, json_each(j) GROUP BY source, key, records
"""


def json_nested_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the frequency and value types of every dotted JSON field path in the raw catalogue."""
    return profile_json_fields(
        spark, Tables(spark, data_dir).paths("product_lines"), nested=True
    ).drop("source")


JSON_NESTED_FIELD_PROFILE_SQL = f"""
WITH RECURSIVE nodes(field_path, is_field, type, content) AS (
    SELECT NULL::VARCHAR, false, 'OBJECT', j FROM {sql.json_objects("product_lines")} WHERE j IS NOT NULL
    UNION ALL
    SELECT if(n.type = 'OBJECT', concat_ws('.', field_path, e.key), field_path), n.type = 'OBJECT', e.type, e.value
    FROM nodes n, json_each(n.content) e WHERE n.type IN ('OBJECT', 'ARRAY')
)
SELECT field_path, count(*) AS seen, {_VALUE_TYPES} AS value_types FROM nodes WHERE is_field GROUP BY field_path
"""
