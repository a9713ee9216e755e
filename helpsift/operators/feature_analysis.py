"""Analysis of how features relate to helpfulness: correlations, per-class distributions and segments."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    covar_pop,
    format_string,
    greatest,
    lit,
    percentile_approx,
    stddev,
    stddev_pop,
    try_divide,
    when,
)

from helpsift.functions.numbers import safe_divide, total
from helpsift.operators.canonical import CATALOG_NUMERIC_FIELDS, LABEL
from helpsift.operators.ordered import with_ranking
from helpsift.operators.sentiment import SENTIMENT_SCORES
from helpsift.operators.summaries import unpivot_numeric_columns, row_weight, stack_rows
from helpsift.sources.records import records_to_dataframe

REVIEW_NUMERIC_COLUMNS = (
    "star_rating",
    "rating_deviation",
    "review_length",
    "review_length_log",
)
ANALYSED_FEATURES = (
    *REVIEW_NUMERIC_COLUMNS,
    *SENTIMENT_SCORES,
    *CATALOG_NUMERIC_FIELDS,
)

# Exclusive upper bounds mapped to bucket labels.
RATING_BANDS = {2: "1-2", 3: "2-3", 4: "3-4", 4.5: "4-4.5"}
PRICE_BANDS = {10: "0-10", 20: "10-20", 50: "20-50", 100: "50-100"}

# Accuracy for percentile_approx: the rank error is at most the number of values divided by this.
QUARTILE_ACCURACY = 2_000


def compute_label_correlations(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Rank features by Pearson correlation with the label, excluding nulls pairwise."""
    pairs = df.select(
        LABEL,
        stack_rows(
            {"feature": name, "value": col(name).cast("double")} for name in features
        ),
    )
    is_complete = col("value").isNotNull() & col(LABEL).isNotNull()
    value = when(is_complete, col("value"))
    label = when(is_complete, col(LABEL))
    # corr() raises in ANSI mode when either column is constant.
    stddev_product = when(
        F.min(value) < F.max(value), stddev_pop(value) * stddev_pop(label)
    )
    correlations = pairs.groupBy("feature").agg(
        count(value).alias("pair_count"),
        try_divide(covar_pop(value, label), stddev_product).alias("correlation"),
    )
    all_features = records_to_dataframe(
        df.sparkSession, ({"feature": name} for name in features), "feature string"
    )
    joined = all_features.join(correlations, "feature", "left").fillna(
        {"pair_count": 0}
    )
    return with_ranking(
        joined, [col("correlation").isNull(), -col("correlation"), col("feature")]
    )


def compute_class_distributions(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute summary statistics and approximate quartiles per feature and class, plus the class 0/1 mean ratio."""
    quartiles = percentile_approx("value", [0.25, 0.5, 0.75], QUARTILE_ACCURACY)
    unpivoted = unpivot_numeric_columns(df.dropna(subset=[LABEL]), features, [LABEL])
    summary = unpivoted.groupBy(col("column_name").alias("feature"), LABEL).agg(
        count("*").alias("value_count"),
        avg("value").alias("mean_value"),
        stddev("value").alias("std_value"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        *(
            quartiles[index].alias(name)
            for index, name in enumerate(("q25", "median", "q75"))
        ),
    )
    unhelpful_mean, helpful_mean = (
        F.max(when(col(LABEL) == label, col("mean_value"))).over(
            Window.partitionBy("feature")
        )
        for label in (0, 1)
    )
    return summary.withColumn(
        "mean_ratio", when(helpful_mean > 0, try_divide(unhelpful_mean, helpful_mean))
    )


def compute_helpful_rates(
    df: DataFrame, dimensions: Mapping[str, Column], weight: str | None = None
) -> DataFrame:
    """Compute the helpful rate per dimension and segment. Rows with a null segment are excluded from that dimension."""
    segments = stack_rows(
        {"dimension": name, "segment": segment} for name, segment in dimensions.items()
    )
    segmented = df.select(row_weight(weight).alias("rows"), LABEL, segments).dropna(
        subset=["segment"]
    )
    counts = segmented.groupBy("dimension", "segment").agg(
        total("rows").alias("review_count"),
        total(col("rows") * col(LABEL)).alias("helpful_count"),
    )
    return counts.withColumn(
        "helpful_ratio", safe_divide("helpful_count", "review_count")
    )


def metadata_segments() -> dict[str, Column]:
    """Return segment expressions for star rating, length, catalog rating and price range (positive prices only)."""
    rating = col("star_rating")
    price = col("price")
    return {
        "star_rating": when(rating.isNull(), "none").otherwise(
            format_string("%.1f", rating.cast("double"))
        ),
        "length": when(col("is_long_review") == 1, "long").otherwise("short"),
        "product_rating": _bucketize(
            col("product_avg_rating_meta"), RATING_BANDS, "4.5-5"
        ),
        "price": when(price > 0, _bucketize(price, PRICE_BANDS, "100+")),
    }


def sentiment_segments() -> dict[str, Column]:
    """Return segment expressions for sentiment strength and dominant token polarity; ties are neutral."""
    compound, positive, negative, neutral = map(col, SENTIMENT_SCORES)
    bucket = _bucketize(
        compound,
        {-0.5: "Very Negative", 0: "Negative", 0.5: "Positive"},
        "Very Positive",
    )
    return {
        "compound": when(compound == 0, "Neutral").otherwise(bucket),
        "dominant": when(positive > greatest(negative, neutral), "Positive")
        .when(negative > greatest(positive, neutral), "Negative")
        .otherwise("Neutral"),
    }


def compute_sentiment_means(df: DataFrame) -> DataFrame:
    """Compute the mean of each sentiment score per class."""
    means = [
        avg(name).alias(name.replace("sentiment", "avg")) for name in SENTIMENT_SCORES
    ]
    return df.groupBy(LABEL).agg(count("*").alias("review_count"), *means)


def _bucketize(value: Column, buckets: Mapping[float, str], default: str) -> Column:
    """Return the label of the first bucket whose upper bound exceeds the value, or ``default``."""
    return coalesce(
        *(when(value < bound, name) for bound, name in buckets.items()), lit(default)
    )
