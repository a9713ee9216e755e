"""Jobs that derive features from the review text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from helpsift.errors import InputError
from helpsift.functions.text import plain_words
from helpsift.operators import tfidf
from helpsift.operators.columns import (
    TEXT_COLUMNS,
    find_source_column,
    find_text_column,
    require_columns,
)
from helpsift.operators.feature_sets import with_features
from helpsift.operators.sentiment import (
    SENTIMENT_SCORES,
    with_sentiment,
    with_sentiment_features,
)
from helpsift.operators.sentiment_rules import (
    ENGLISH_CONTEXT_WORDS,
    with_rule_based_sentiment,
)
from helpsift.operators.sizing import spread
from helpsift.operators.summaries import describe
from helpsift.operators.text_drift import compute_text_drift, fit_vocabulary_profile
from helpsift.operators.text_features import with_style_features
from helpsift.sources.files import join_path
from helpsift.sources.readers import read_reviews
from helpsift.sources.records import collect_report, write_record
from helpsift.sources.sinks import REPORT_FILE, WriteMode, write_by_month, write_table

BASIC_FEATURES = (
    *SENTIMENT_SCORES,
    "review_length",
    "review_length_log",
    "is_long_review",
    "rating_deviation",
)


def add_text_features(
    spark: SparkSession,
    reviews: str,
    output: str,
    mode: WriteMode = "overwrite",
    text_column: str | None = None,
) -> DataFrame:
    """Add cleaned text and word, sentence, punctuation and uppercase counts, and write the result."""
    return write_table(
        with_style_features(spread(spark.read.parquet(reviews)), text_column),
        output,
        mode,
    )


def add_sentiment_features(
    spark: SparkSession,
    reviews: str,
    output: str,
    lexicon: str,
    mode: WriteMode = "overwrite",
    text_column: str | None = None,
    rules: bool = False,
    modifiers: str | None = None,
    emoticons: str | None = None,
) -> DataFrame:
    """Add sentiment scores, sentiment class and agreement with the star rating, and write the result.

    Args:
        rules: Apply negation, intensifier, contrast, uppercase, punctuation and emoticon rules instead of a plain sum.
        modifiers: Parquet table of word, kind and strength that replaces the rules' built-in English modifiers.
        emoticons: Parquet table of emoticon and valence that replaces the rules' built-in emoticons.
    """
    reviews_df = spread(spark.read.parquet(reviews))
    input_column = text_column or find_text_column(reviews_df)
    if input_column is None:
        raise InputError(
            f"sentiment scoring needs one of the columns {TEXT_COLUMNS}; the input has {reviews_df.columns}"
        )
    context_words = (
        ENGLISH_CONTEXT_WORDS.with_modifiers(spark.read.parquet(modifiers))
        if modifiers
        else ENGLISH_CONTEXT_WORDS
    )
    context_words = (
        context_words.with_emoticons(spark.read.parquet(emoticons))
        if emoticons
        else context_words
    )
    lexicon_df = spark.read.parquet(lexicon)
    scored_df = (
        with_rule_based_sentiment(reviews_df, lexicon_df, input_column, context_words)
        if rules
        else with_sentiment(reviews_df, lexicon_df, input_column)
    )
    return write_table(
        with_sentiment_features(
            scored_df, find_source_column(reviews_df, "star_rating")
        ),
        output,
        mode,
    )


def add_first_features(
    spark: SparkSession, reviews: str, output: str, lexicon: str
) -> DataFrame:
    """Write reviews with cleaned text and sentiment, length and rating features, partitioned by month.

    Also writes a report of summary statistics for the features.
    """
    reviews_df = read_reviews(spark, reviews, text_heavy=True)
    require_columns(
        reviews_df,
        ["review_text", "star_rating", "year", "month"],
        "the first feature table",
    )
    features_df = with_features(
        reviews_df, ["clean_text", *BASIC_FEATURES], lexicon=spark.read.parquet(lexicon)
    )
    written_df = write_by_month(features_df, output)
    write_record(
        spark,
        join_path(output, REPORT_FILE),
        collect_report(features=describe(written_df, BASIC_FEATURES)),
    )
    return written_df


def learn_term_weights(
    spark: SparkSession,
    reviews: str,
    output: str,
    min_doc_freq: int = tfidf.MIN_DOC_FREQ,
) -> DataFrame:
    """Write each term's document frequency and IDF so that new reviews can be weighted without refitting."""
    return write_table(
        tfidf.fit_term_weights(
            _read_tokenized_reviews(spark, reviews), "words", min_doc_freq
        ),
        output,
    )


def weigh_terms(
    spark: SparkSession, reviews: str, weights: str, output: str | None = None
) -> DataFrame:
    """Compute TF-IDF for every in-vocabulary term in each review.

    Args:
        weights: Term weights written by learn-term-weights.
    """
    tfidf_df = tfidf.apply_term_weights(
        _read_tokenized_reviews(spark, reviews), "words", spark.read.parquet(weights)
    )
    return write_table(tfidf_df, output) if output else tfidf_df


def detect_text_drift(
    spark: SparkSession,
    reviews: str,
    output: str,
    train: str | None = None,
    profile: str | None = None,
) -> DataFrame:
    """Compute monthly vocabulary drift against the training set and write it to the ``report`` table.

    Args:
        train: Training reviews. Their term weights and mean vector are written to ``profile`` for later checks.
        profile: Profile saved by an earlier run, used instead of the training reviews.
    """
    if bool(train) == bool(profile):
        raise InputError("give either the training reviews or a stored profile")
    if train:
        profile_df = write_table(
            fit_vocabulary_profile(_read_tokenized_reviews(spark, train), "words"),
            join_path(output, "profile"),
        )
    else:
        profile_df = spark.read.parquet(profile)
    return write_table(
        compute_text_drift(
            _read_tokenized_reviews(spark, reviews), "words", profile_df
        ),
        join_path(output, "report"),
    )


def _read_tokenized_reviews(spark: SparkSession, path: str) -> DataFrame:
    return read_reviews(spark, path, text_heavy=True).withColumn(
        "words", plain_words(col("review_text"))
    )
