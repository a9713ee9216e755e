"""Row-level feature definitions.

Each feature is a formula whose parameter names match its input columns. ``with_features`` uses
these names to determine which lookups a feature needs and whether a table can supply it.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    dayofweek,
    lit,
    log1p,
    month,
    percentile_approx,
    quarter,
    try_multiply,
    when,
)

from helpsift.functions.dates import utc_date, utc_day_number, utc_hour
from helpsift.functions.numbers import to_indicator, positive_log1p
from helpsift.functions.text import clean_ascii

Features = dict[str, Column]
Formula = Callable[..., Column]

NEUTRAL_RATING = 3.0
LONG_REVIEW_WORDS = 100
VERY_LONG_REVIEW_WORDS = 200
PRICE_TIER_QUANTILES = (0.33, 0.67)

BASIC_FORMULAS: dict[str, Formula] = {
    "clean_text": lambda review_text: clean_ascii(review_text),
    "review_length_log": lambda review_length: log1p(review_length),
    "is_long_review": lambda review_length: to_indicator(
        review_length > LONG_REVIEW_WORDS
    ),
    "rating_deviation": lambda star_rating: F.abs(star_rating - NEUTRAL_RATING),
}

# Temporal features use UTC. Days of the week run from 1 (Sunday) to 7 (Saturday).
TEMPORAL_FORMULAS: dict[str, Formula] = {
    "day_of_week": lambda ts: dayofweek(utc_date(ts)),
    "hour_of_day": lambda ts: utc_hour(ts),
    "quarter": lambda ts: quarter(utc_date(ts)),
    "days_since_epoch": lambda ts: utc_day_number(ts),
    "is_weekend": lambda ts: to_indicator(dayofweek(utc_date(ts)).isin(1, 7)),
    "is_peak_hour": lambda ts: to_indicator(utc_hour(ts).between(9, 17)),
    "is_holiday_season": lambda ts: to_indicator(month(utc_date(ts)) >= 11),
}

CATALOG_FORMULAS: dict[str, Formula] = {
    "price_log": lambda price: positive_log1p(price),
    "has_price": lambda price: to_indicator(price > 0),
    "has_product_rating": lambda product_avg_rating_meta, product_total_ratings: to_indicator(
        product_avg_rating_meta.isNotNull() & (product_total_ratings > 0)
    ),
    "has_metadata": lambda price, product_avg_rating_meta, product_total_ratings: to_indicator(
        (price > 0) & product_avg_rating_meta.isNotNull() & (product_total_ratings > 0)
    ),
    "meta_review_rating_gap": lambda product_avg_rating_meta, product_avg_rating: coalesce(
        F.abs(product_avg_rating_meta - product_avg_rating), lit(0.0)
    ),
}

INTERACTION_FORMULAS: dict[str, Formula] = {
    "rating_x_length": lambda star_rating, review_length: star_rating * review_length,
    "user_product_activity": lambda user_review_count, product_review_count: try_multiply(
        user_review_count, product_review_count
    ),
    "price_x_rating": lambda price, star_rating: when(price.isNull(), 0.0).otherwise(
        price * star_rating
    ),
    "deviation_x_sentiment": lambda rating_deviation, sentiment_compound: rating_deviation
    * sentiment_compound,
    "user_experience_score": lambda user_review_count, user_consistency, user_helpful_ratio: (
        0.04 * user_review_count + 0.3 * user_consistency + 0.3 * user_helpful_ratio
    ),
}

# Review formulas use only the review's own columns; joined formulas also need columns from lookups.
REVIEW_FORMULAS = BASIC_FORMULAS | TEMPORAL_FORMULAS
JOINED_FORMULAS = CATALOG_FORMULAS | INTERACTION_FORMULAS

INSIGHT_FLAGS = ("is_very_long_review", "is_critical_review", "is_too_positive")
INSIGHT_MEASURES = ("sentiment_balance", "length_sentiment_interaction")


def get_input_columns(formula: Formula) -> tuple[str, ...]:
    """Return a formula's input column names in parameter order."""
    return tuple(inspect.signature(formula).parameters)


def fit_price_thresholds(train_df: DataFrame) -> tuple[float | None, float | None]:
    """Return the thresholds that split non-null training prices into three tiers, or (None, None) if there are none."""
    thresholds = train_df.agg(
        percentile_approx("price", list(PRICE_TIER_QUANTILES), 1_000)
    ).first()[0]
    return tuple(thresholds) if thresholds else (None, None)


def insight_features(
    low_threshold: float | None, high_threshold: float | None
) -> Features:
    """Build length, rating, sentiment and price features linked to helpfulness. Requires sentiment and price columns."""
    length = col("review_length")
    positive = col("sentiment_pos")
    negative = col("sentiment_neg")
    low = lit(low_threshold).cast("double")
    high = lit(high_threshold).cast("double")
    return {
        "is_very_long_review": to_indicator(length > VERY_LONG_REVIEW_WORDS),
        "is_critical_review": to_indicator(col("star_rating") <= 2),
        "is_too_positive": to_indicator(positive > 0.4),
        "sentiment_balance": F.abs(positive - negative),
        "length_sentiment_interaction": length * negative,
        "cut_low": low,
        "cut_high": high,
        "price_tier": when(col("price") < low, 0)
        .when(col("price") < high, 1)
        .otherwise(2),
    }
