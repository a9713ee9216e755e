"""Parsing of raw JSON lines into typed rows. Malformed lines yield empty rows instead of failing the job."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode_outer, max_by, struct, trim, when

from helpsift.functions.json_text import parse_json_object
from helpsift.functions.numbers import parse_number, parse_price, parse_whole_number
from helpsift.operators.canonical import CATALOG_FIELDS, to_canonical_reviews

LINES_SCHEMA = "line_no bigint, line string"

# Read numeric fields as strings first, because source data may quote them or contain non-numeric text.
REVIEW_SCHEMA = "asin string, parent_asin string, user_id string, text string, rating string, helpful_vote string, timestamp string"
# The variant type distinguishes a missing key from a JSON null and preserves a price's original digits.
PRODUCT_SCHEMA = (
    "parent_asin variant, title variant, store variant, main_category variant, price variant, "
    "average_rating string, rating_number string"
)

PARSED_REVIEW_COLUMNS = (
    "asin",
    "user_id",
    "product_id",
    "review_text",
    "star_rating",
    "helpful_votes",
    "ts",
    "year",
    "month",
    "review_length",
    "is_helpful",
)


def parse_review_lines(lines_df: DataFrame) -> DataFrame:
    """Add ``is_parsed`` and the ``PARSED_REVIEW_COLUMNS`` to a batch or streaming DataFrame of lines.

    Missing or unparseable fields are null, as are all fields of a line that is not a JSON object.
    """
    record = col("_record")
    parsed_df = _with_parsed_record(lines_df, REVIEW_SCHEMA).select(
        *lines_df.columns,
        record.isNotNull().alias("is_parsed"),
        *(
            record[name].alias(name)
            for name in ("asin", "parent_asin", "user_id", "text")
        ),
        parse_number(record["rating"]).alias("rating"),
        parse_whole_number(record["helpful_vote"]).alias("helpful_vote"),
        parse_whole_number(record["timestamp"]).alias("timestamp_ms"),
    )
    return to_canonical_reviews(parsed_df).select(
        *lines_df.columns, "is_parsed", *PARSED_REVIEW_COLUMNS
    )


def reviews_from_lines(lines_df: DataFrame) -> DataFrame:
    """Return one canonical review per non-blank line, keyed by ``line_no``."""
    return parse_review_lines(lines_df.filter(trim("line") != "")).select(
        "line_no", *PARSED_REVIEW_COLUMNS
    )


def parse_product_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each catalogue line into seven typed fields. Missing strings become ''; JSON nulls stay null."""
    record = col("_record")
    return _with_parsed_record(lines_df, PRODUCT_SCHEMA).select(
        "line_no",
        record.isNotNull().alias("is_parsed"),
        _variant_to_string(record["parent_asin"]).alias("product_id"),
        *_product_fields(record),
    )


def catalog_from_lines(lines_df: DataFrame) -> DataFrame:
    """Build the canonical catalogue from crawled lines, keeping each product's latest record by ``line_no``."""
    record = col("_record")
    products_df = _with_parsed_record(lines_df, PRODUCT_SCHEMA).select(
        record["parent_asin"].try_cast("string").alias("product_id"),
        "line_no",
        struct(*_product_fields(record)).alias("fields"),
    )
    latest_df = (
        products_df.dropna(subset=["product_id"])
        .groupBy("product_id")
        .agg(max_by("fields", "line_no").alias("last"))
    )
    return latest_df.select("product_id", "last.*").toDF("product_id", *CATALOG_FIELDS)


def _product_fields(record: Column) -> list[Column]:
    return [
        _variant_to_string(record["title"]).alias("product_title"),
        _variant_to_string(record["store"]).alias("brand"),
        _variant_to_string(record["main_category"]).alias("category"),
        parse_price(record["price"].try_cast("string")).alias("price"),
        parse_number(record["average_rating"]).alias("average_rating"),
        parse_whole_number(record["rating_number"], "int").alias("rating_number"),
    ]


def _variant_to_string(variant: Column) -> Column:
    return when(variant.isNull(), "").otherwise(variant.try_cast("string"))


def _with_parsed_record(lines_df: DataFrame, schema: str) -> DataFrame:
    # The generator blocks predicate pushdown, so each line is parsed once regardless of downstream operations.
    return lines_df.withColumn(
        "_record", explode_outer(array(parse_json_object(col("line"), schema)))
    )
