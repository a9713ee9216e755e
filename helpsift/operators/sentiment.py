"""Lexicon- and keyword-based sentiment scoring. All operations are row-level, so text is never shuffled."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_intersect,
    array_join,
    col,
    length,
    lit,
    size,
    sqrt,
    when,
)

from helpsift.functions.arrays import array_sum, count_where
from helpsift.functions.numbers import to_indicator, safe_divide
from helpsift.functions.text import letter_runs, plain_words
from helpsift.operators.columns import require_columns
from helpsift.operators.dictionary import WordLookup

SENTIMENT_SCORES = (
    "sentiment_compound",
    "sentiment_pos",
    "sentiment_neg",
    "sentiment_neu",
)
SENTIMENT_FEATURES = (
    "sentiment_category",
    "sentiment_strength",
    "is_polarized",
    "sentiment_rating_alignment",
    "sentiment_rating_gap",
)
KEYWORD_FEATURES = (
    "word_count",
    "char_count",
    "avg_word_len",
    "is_long_review",
    "sent_pos",
    "sent_neg",
    "sent_score",
)

# Positive and negative keywords for scoring without a lexicon.
POSITIVE_KEYWORDS = (
    "good great excellent amazing awesome love loved like liked fantastic perfect best "
    "wonderful happy satisfied recommend enjoy enjoyed nice positive superb brilliant thumbs up"
).split()
NEGATIVE_KEYWORDS = (
    "bad terrible awful hate hated dislike disliked worst poor boring disappointed disappointing "
    "broken waste refund return negative bug issue problem not no never"
).split()

# Normalization constant and neutral threshold from VADER (Hutto and Gilbert, ICWSM 2014).
NORMALIZATION_ALPHA = 15
NEUTRAL_THRESHOLD = 0.05
POLARIZED_THRESHOLD = 0.5

# Sum valences as fixed-point integers so that opposite values cancel to exactly zero.
VALENCE_SCALE = 1_000_000


def compound_score(valence_sum: Column) -> Column:
    """Normalize a sum of valences to the range (-1, 1)."""
    return valence_sum / sqrt(valence_sum * valence_sum + NORMALIZATION_ALPHA)


def with_sentiment(
    df: DataFrame, lexicon_df: DataFrame, text_col: str = "review_text"
) -> DataFrame:
    """Add the ``SENTIMENT_SCORES``: the compound score and the fractions of positive, negative and neutral tokens.

    ``lexicon_df`` must have ``word`` and ``valence`` columns. Text with no tokens is scored as fully neutral.
    """
    require_columns(df, [text_col], "sentiment scoring")
    scaled_lexicon_df = lexicon_df.select(
        "word", F.round(col("valence") * VALENCE_SCALE).cast("bigint")
    )
    valences_df = WordLookup(scaled_lexicon_df).look_up(
        df.withColumn("_tokens", letter_runs(col(text_col))), "_tokens", "_valences"
    )
    token_count = col("_token_count")
    matched_valences = col("_hits")
    matches_df = valences_df.withColumns(
        {"_token_count": size("_valences"), "_hits": array_compact("_valences")}
    )
    valence_stats = {
        "_sum": array_sum(matched_valences, "bigint") / VALENCE_SCALE,
        "_positive": count_where(matched_valences, lambda valence: valence > 0),
        "_negative": count_where(matched_valences, lambda valence: valence < 0),
    }
    scores = {
        "sentiment_compound": compound_score(col("_sum")),
        "sentiment_pos": safe_divide("_positive", token_count),
        "sentiment_neg": safe_divide("_negative", token_count),
        "sentiment_neu": safe_divide(
            token_count - col("_positive") - col("_negative"), token_count, default=1.0
        ),
    }
    scored_df = matches_df.withColumns(valence_stats).withColumns(scores)
    return scored_df.drop(
        "_tokens", "_valences", "_token_count", "_hits", *valence_stats
    )


def sentiment_category(compound: Column) -> Column:
    """Classify a compound score as 'positive', 'negative' or 'neutral'. Null scores are neutral."""
    return (
        when(compound >= NEUTRAL_THRESHOLD, "positive")
        .when(compound <= -NEUTRAL_THRESHOLD, "negative")
        .otherwise("neutral")
    )


def with_sentiment_features(
    scored_df: DataFrame, rating_col: str | None = "star_rating"
) -> DataFrame:
    """Add features derived from the compound score, including agreement with the rating if ``rating_col`` is set."""
    compound = col("sentiment_compound")
    features = {
        "sentiment_category": sentiment_category(compound),
        "sentiment_strength": F.abs(compound),
        "is_polarized": to_indicator(F.abs(compound) >= POLARIZED_THRESHOLD),
    }
    if rating_col:
        rating = col(rating_col)
        is_aligned = ((compound > NEUTRAL_THRESHOLD) & (rating >= 4)) | (
            (compound < -NEUTRAL_THRESHOLD) & (rating <= 2)
        )
        implied_rating = 2 * compound + 3
        features |= {
            "sentiment_rating_alignment": to_indicator(is_aligned),
            "sentiment_rating_gap": F.abs(implied_rating - rating),
        }
    return scored_df.withColumns(features)


def with_keyword_sentiment(df: DataFrame, text_col: str = "review_text") -> DataFrame:
    """Add ``cleaned_text``, ``words`` and the ``KEYWORD_FEATURES``, based on text length and distinct keyword counts."""
    words = col("words")
    word_count = size("words")
    positive_count = size(array_intersect(words, lit(POSITIVE_KEYWORDS)))
    negative_count = size(array_intersect(words, lit(NEGATIVE_KEYWORDS)))
    cleaned_text = when(col(text_col).isNotNull(), array_join(words, " "))
    return df.withColumn("words", plain_words(col(text_col))).withColumns(
        {
            "cleaned_text": cleaned_text,
            "char_count": length(cleaned_text),
            "word_count": word_count,
            "avg_word_len": safe_divide(length(cleaned_text), word_count),
            "is_long_review": to_indicator(word_count >= 100),
            "sent_pos": positive_count,
            "sent_neg": negative_count,
            "sent_score": safe_divide(positive_count - negative_count, word_count),
        }
    )
