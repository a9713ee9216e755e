"""An end-to-end pipeline for raw text that uses only built-in Spark ML stages.

``PipelineModel.load(path).transform(reviews)`` scores rows with ``text`` and ``rating`` in any Spark
application, even without this library installed.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import (
    RegexTokenizer,
    SQLTransformer,
    StopWordsRemover,
    VectorAssembler,
)
from pyspark.sql import DataFrame

from helpsift.functions.names import get_existing_columns
from helpsift.functions.text import EMAIL_PATTERN, URL_PATTERN, HTML_TAG_PATTERN
from helpsift.models.assembly import FEATURES, with_vector_size_metadata
from helpsift.models.learners import Boosting, Learner
from helpsift.models.recipes import TOKENS
from helpsift.models.training import fit_trees
from helpsift.operators.canonical import LABEL
from helpsift.operators.columns import require_columns
from helpsift.operators.tfidf import TFIDF, fit_hashed_tfidf
from helpsift.operators.weights import WEIGHT, class_weight, count_classes
from helpsift.sources.records import as_records
from helpsift.sources.scratch import temporary_table

_NUMERIC_FEATURES = ("filled_rating", "word_count")


def fit_text_pipeline(
    reviews: DataFrame,
    stop_words: DataFrame,
    learner: Learner,
    num_buckets: int,
    min_doc_freq: int,
) -> PipelineModel:
    """Fit a pipeline: null filling, cleaning, tokenization, stop word removal, TF-IDF, class-weighted classifier."""
    require_columns(reviews, ["text", "rating", LABEL], "training on raw text")
    text_stages = _build_text_stages(stop_words)
    keep_cols = get_existing_columns(reviews, ["review_id", LABEL])
    tokenised = PipelineModel(text_stages).transform(
        reviews.select("text", "rating", *keep_cols).dropna(subset=[LABEL])
    )
    with temporary_table(
        tokenised.select(*keep_cols, *_NUMERIC_FEATURES, TOKENS), "tokenised"
    ) as df:
        weight = class_weight(count_classes(df).helpful_weight("balanced"))
        assembler = VectorAssembler(
            inputCols=[*_NUMERIC_FEATURES, TFIDF], outputCol=FEATURES
        )
        encoding_stages = [
            *fit_hashed_tfidf(df, TOKENS, num_buckets, min_doc_freq).stages,
            assembler,
        ]
        encoded = (
            PipelineModel(encoding_stages)
            .transform(df)
            .select(*keep_cols, weight.alias(WEIGHT), FEATURES)
        )
        with temporary_table(
            with_vector_size_metadata(
                encoded, FEATURES, len(_NUMERIC_FEATURES) + num_buckets
            ),
            "encoded",
        ) as train_df:
            is_boosted = isinstance(learner, Boosting)
            classifier = (
                fit_trees(train_df, [learner])[0]
                if is_boosted
                else learner.estimator().fit(train_df)
            )
    return PipelineModel([*text_stages, *encoding_stages, classifier])


def _build_text_stages(stop_words: DataFrame) -> list[Transformer]:
    cleaned_expr = "lower(coalesce(text, ''))"
    for regex in (HTML_TAG_PATTERN, URL_PATTERN, EMAIL_PATTERN):
        cleaned_expr = f"regexp_replace({cleaned_expr}, r'{regex.pattern}', ' ')"
    statement = rf"""
        SELECT *, coalesce(double(rating), 0) AS filled_rating, {cleaned_expr} AS cleaned_text,
            size(split(coalesce(text, ''), r'\s+')) AS word_count
        FROM __THIS__"""
    word_list = [row["word"] for row in as_records(stop_words.select("word").dropna())]
    return [
        SQLTransformer(statement=statement),
        RegexTokenizer(
            inputCol="cleaned_text",
            outputCol="words",
            pattern=r"[\p{L}\p{N}]+",
            gaps=False,
        ),
        StopWordsRemover(
            inputCol="words",
            outputCol=TOKENS,
            stopWords=word_list,
            caseSensitive=True,
            locale="en_US",
        ),
    ]
