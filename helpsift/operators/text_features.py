"""Writing-style features and content word extraction for reviews."""

from __future__ import annotations

import logging

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, regexp_count, size

from helpsift.functions.numbers import to_indicator, safe_divide
from helpsift.functions.text import (
    clean_multilingual,
    content_words,
    count_char,
    null_to_empty,
)
from helpsift.operators.columns import find_text_column
from helpsift.operators.dictionary import WordLookup
from helpsift.sources.records import records_to_dataframe

log = logging.getLogger("helpsift")

STYLE_FEATURES = (
    "has_text",
    "text_length",
    "word_count",
    "sentence_count",
    "avg_word_length",
    "exclamation_count",
    "question_count",
    "uppercase_ratio",
)


def with_style_features(df: DataFrame, text: str | None = None) -> DataFrame:
    """Add ``cleaned_text`` and the ``STYLE_FEATURES``, all non-null. Features are zero if there is no text column."""
    text_col = find_text_column(df, text)
    if text_col is None:
        log.warning(
            "none of %s is a text column; all text features are zero", df.columns
        )
    original = null_to_empty(col(text_col)) if text_col else lit("")
    cleaned = col("cleaned_text")
    has_text = to_indicator(cleaned != "")
    word_count = has_text * (count_char(cleaned, " ") + 1)
    return (
        df.withColumns(
            {"_original": original, "cleaned_text": clean_multilingual(original)}
        )
        .withColumns(
            {
                "has_text": has_text,
                "text_length": length(cleaned),
                "word_count": word_count,
                "sentence_count": regexp_count(cleaned, lit("[.!?]+")),
                "avg_word_length": safe_divide(length(cleaned), word_count),
                "exclamation_count": has_text * count_char(col("_original"), "!"),
                "question_count": has_text * count_char(col("_original"), "?"),
                "uppercase_ratio": safe_divide(
                    regexp_count("_original", lit(r"\p{Lu}")), length("_original")
                ),
            }
        )
        .drop("_original")
    )


def load_english_stop_words(spark: SparkSession) -> DataFrame:
    """Load Spark ML's default English stop words as a DataFrame."""
    words = StopWordsRemover.loadDefaultStopWords("english")
    return records_to_dataframe(
        spark, ({"word": word} for word in sorted(set(words))), "word string"
    )


def remove_stop_words(
    df: DataFrame, tokens: Column, stop_words: DataFrame | None, output_col: str
) -> DataFrame:
    """Add ``output_col``: the tokens not in the ``word`` column of ``stop_words``, preserving order and duplicates."""
    if stop_words is None:
        return df.withColumn(output_col, tokens)
    return WordLookup(stop_words.select("word", lit(True))).remove_listed(
        df.withColumn(output_col, tokens), output_col
    )


def with_content_words(
    df: DataFrame, stop_words: DataFrame, text: str = "review_text"
) -> DataFrame:
    """Add ``clean_tokens`` (a review's words with markup and stop words removed) and their ``token_count``."""
    tokens_df = remove_stop_words(
        df, content_words(col(text)), stop_words, "clean_tokens"
    )
    return tokens_df.withColumn("token_count", size("clean_tokens"))
