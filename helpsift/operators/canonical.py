"""The canonical review and catalogue schemas used by all other operators.

Reviews: ``review_id``, ``user_id``, ``product_id``, ``review_text``, ``star_rating``,
``helpful_votes``, ``ts``, ``year``, ``month``, ``review_length`` (in words) and ``is_helpful``.
Catalogue: one row per ``product_id``, with the ``CATALOG_FIELDS``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, month, year
from pyspark.sql.types import StringType

from helpsift.functions.dates import timestamp_from_millis, utc_date
from helpsift.functions.names import get_existing_columns
from helpsift.functions.numbers import parse_price
from helpsift.functions.text import length_in_words
from helpsift.operators.joins import lookup_join

LABEL = "is_helpful"

EXPORT_SCHEMA = (
    "review_id bigint, asin string, parent_asin string, user_id string, rating double, title string, text string, "
    "images array<struct<small_image_url string, large_image_url string, attachment_type string>>, "
    "timestamp_ms bigint, helpful_vote bigint, verified_purchase boolean"
)

# Map column names in the shop's export to their canonical names.
REVIEW_COLUMN_MAPPING = {
    "parent_asin": "product_id",
    "text": "review_text",
    "rating": "star_rating",
    "helpful_vote": "helpful_votes",
}
CATALOG_COLUMN_MAPPING = {
    "parent_asin": "product_id",
    "title": "product_title",
    "store": "brand",
    "main_category": "category",
    "average_rating": "product_avg_rating_meta",
    "rating_number": "product_total_ratings",
}
CATALOG_NUMERIC_FIELDS = ("price", "product_avg_rating_meta", "product_total_ratings")
MODELLED_FIELDS = ("category", *CATALOG_NUMERIC_FIELDS)
CATALOG_FIELDS = ("product_title", "brand", *MODELLED_FIELDS)


def helpful_label(votes: Column, threshold: int = 0) -> Column:
    """Return 1 if ``votes`` exceeds the threshold, else 0; null if ``votes`` is null."""
    return (votes > threshold).cast("int")


def to_canonical_reviews(reviews: DataFrame) -> DataFrame:
    """Rename export columns and derive missing canonical columns. Existing canonical columns are left unchanged."""
    reviews = _rename_columns(reviews, REVIEW_COLUMN_MAPPING)
    if "ts" not in reviews.columns and "timestamp_ms" in reviews.columns:
        reviews = reviews.withColumn("ts", timestamp_from_millis(col("timestamp_ms")))
    derivations = {
        "review_id": ("line_no", lambda line_no: line_no),
        "year": ("ts", lambda ts: year(utc_date(ts))),
        "month": ("ts", lambda ts: month(utc_date(ts))),
        "review_length": ("review_text", length_in_words),
        LABEL: ("helpful_votes", helpful_label),
    }
    existing_cols = set(reviews.columns)
    return reviews.withColumns(
        {
            name: derive(col(source))
            for name, (source, derive) in derivations.items()
            if name not in existing_cols and source in existing_cols
        }
    )


def with_export_names(reviews: DataFrame) -> DataFrame:
    """Add copies of the renamed canonical review columns under their export names."""
    missing = {
        exported: name
        for exported, name in REVIEW_COLUMN_MAPPING.items()
        if exported not in reviews.columns
    }
    return reviews.withColumns(
        {
            exported: col(name)
            for exported, name in missing.items()
            if name in reviews.columns
        }
    )


def with_numeric_price(products: DataFrame) -> DataFrame:
    """Parse the crawled ``price`` column into a number if it is a string."""
    if "price" in products.columns and isinstance(
        products.schema["price"].dataType, StringType
    ):
        return products.withColumn("price", parse_price(col("price")))
    return products


def to_canonical_catalog(products: DataFrame) -> DataFrame:
    """Rename export columns and parse the price. Other columns are preserved."""
    return _rename_columns(with_numeric_price(products), CATALOG_COLUMN_MAPPING)


def to_export_catalog(
    catalog: DataFrame | None, reviews: DataFrame
) -> DataFrame | None:
    """Select a canonical catalogue's join key and modelled fields, under export names if the reviews use those."""
    if catalog is None:
        return None
    selected = catalog.select(
        *get_existing_columns(catalog, ["product_id", *MODELLED_FIELDS])
    )
    if "product_id" in reviews.columns:
        return selected
    return selected.withColumnsRenamed(
        {canonical: exported for exported, canonical in CATALOG_COLUMN_MAPPING.items()}
    )


def with_catalog(
    reviews: DataFrame,
    catalog: DataFrame | None,
    fields: Sequence[str] = CATALOG_FIELDS,
    probe: DataFrame | None = None,
) -> DataFrame:
    """Left join the catalogue fields missing from the reviews; unmatched products get nulls."""
    missing_fields = get_missing_catalog_fields(reviews, catalog, fields)
    if not missing_fields:
        return reviews
    return lookup_join(
        reviews,
        catalog.select("product_id", *missing_fields),
        "product_id",
        probe=probe,
    )


def get_missing_catalog_fields(
    reviews: DataFrame, catalog: DataFrame | None, fields: Sequence[str]
) -> list[str]:
    """Return the ``fields`` that are in the catalogue but not in the reviews."""
    catalog_only_cols = (
        set(catalog.columns) - set(reviews.columns) if catalog is not None else set()
    )
    return [name for name in fields if name in catalog_only_cols]


def count_reviews_by_product(
    reviews: DataFrame,
    catalog: DataFrame,
    *group_cols: Column | str,
    key: str = "product_id",
) -> DataFrame:
    """Count reviews per product and ``group_cols`` as ``review_count``, then join the product's catalogue fields.

    Reports on catalogue fields weight these rows by their count. Pre-aggregating means the join shuffles a few
    rows per product instead of every review, and avoids skew from best-selling products.
    """
    return (
        reviews.groupBy(key, *group_cols)
        .agg(count("*").alias("review_count"))
        .join(catalog, key, "left")
    )


def _rename_columns(df: DataFrame, column_mapping: Mapping[str, str]) -> DataFrame:
    existing_cols = set(df.columns)
    return df.withColumnsRenamed(
        {old: new for old, new in column_mapping.items() if new not in existing_cols}
    )
