"""Category-level review features: median price, review count and percentile ranks.

Categories are few and heavily skewed (one may hold half of all reviews), so nothing here sorts or
groups raw reviews by category alone. All statistics are derived from a ``population``: review counts
per category, price and star rating.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from helpsift.functions.numbers import to_indicator, safe_divide
from helpsift.operators.canonical import (
    get_missing_catalog_fields,
    count_reviews_by_product,
)
from helpsift.operators.joins import lookup_join
from helpsift.operators.ordered import compute_cumulative_distribution, lower_median
from helpsift.operators.sizing import can_broadcast
from helpsift.operators.summaries import stack_rows
from helpsift.sources.scratch import materialize

POPULAR_CATEGORY_MIN_REVIEWS = 1_000
DEFAULT_PRICE_RANK = 0.5

CATEGORY_INPUTS = ("category", "price", "star_rating")
MEDIAN_FEATURES = ("category_median_price", "is_expensive")
RANK_FEATURES = (
    "category_review_count",
    "is_popular_category",
    "category_price_percentile",
    "category_rating_percentile",
)


def category_population(
    reviews: DataFrame, catalog: DataFrame | None = None
) -> DataFrame:
    """Return rows of ``category``, ``price`` and ``star_rating``, weighted by ``review_count``."""
    catalog_fields = get_missing_catalog_fields(reviews, catalog, CATEGORY_INPUTS)
    if not catalog_fields:
        return reviews.select(*CATEGORY_INPUTS, lit(1).alias("review_count"))
    review_fields = [name for name in CATEGORY_INPUTS if name not in catalog_fields]
    return count_reviews_by_product(
        reviews, catalog.select("product_id", *catalog_fields), *review_fields
    )


def category_distributions(population: DataFrame) -> DataFrame:
    """Compute the cumulative distribution of each ``measure`` (price and star rating) per category."""
    measures = stack_rows(
        {"measure": name, "value": col(name).cast("double")}
        for name in ("price", "star_rating")
    )
    unpivoted = population.select("category", "review_count", measures)
    return compute_cumulative_distribution(
        unpivoted, "value", ["measure", "category"], "review_count"
    )


def with_category_median(reviews: DataFrame, distributions: DataFrame) -> DataFrame:
    """Add the exact lower median price over the category's reviews, and flag rows priced above it."""
    prices = distributions.filter(col("measure") == "price").groupBy("category")
    medians = prices.agg(
        lower_median().alias("category_median_price"),
        F.sum("row_count").alias("row_count"),
    )
    joined = _with_statistics(reviews.drop(*MEDIAN_FEATURES), medians, ["category"])
    return joined.withColumn(
        "is_expensive", to_indicator(col("price") > col("category_median_price"))
    )


def with_category_ranks(reviews: DataFrame, distributions: DataFrame) -> DataFrame:
    """Add the category size and within-category price and rating percentiles, equivalent to ``percent_rank``."""
    category_size = col("total_count")
    rank = safe_divide(col("cumulative_count") - col("row_count"), category_size - 1)
    features = {
        "price": {
            "category_price_percentile": when(
                col("value").isNull(), DEFAULT_PRICE_RANK
            ).otherwise(rank)
        },
        "star_rating": {
            "category_rating_percentile": rank,
            "category_review_count": category_size,
            "is_popular_category": to_indicator(
                category_size > POPULAR_CATEGORY_MIN_REVIEWS
            ),
        },
    }
    df = reviews.drop(*RANK_FEATURES)
    for measure, columns in features.items():
        distribution = distributions.filter(col("measure") == measure).withColumns(
            columns
        )
        ranks = distribution.select(
            "category", col("value").alias(measure), "row_count", *columns
        )
        df = _with_statistics(df, ranks, ["category", measure])
    return df


def _with_statistics(
    reviews: DataFrame, statistics: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Join statistics to reviews, using ``row_count`` (matching reviews per key) to detect hot keys."""
    if not can_broadcast(statistics):
        # Statistics are usually far smaller than their source; materialize them to get an accurate size.
        statistics = materialize(statistics, "category-statistics")
    lookup = statistics.drop("row_count")
    return lookup_join(
        reviews,
        lookup,
        join_keys,
        nulls_match=True,
        probe=statistics,
        probe_weight="row_count",
    )
