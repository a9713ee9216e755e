"""Export a fitted baseline model as a readable table of weights, and score reviews with that table."""

from __future__ import annotations

from dataclasses import replace

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.feature import ElementwiseProduct
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode_outer,
    lit,
    substr,
)

from helpsift.errors import InputError
from helpsift.functions.arrays import array_sum
from helpsift.functions.numbers import to_indicator, sigmoid
from helpsift.functions.text import spaced_tokens
from helpsift.functions.vectors import stored_values
from helpsift.models.model import HelpfulnessModel
from helpsift.models.recipes import BASELINE_RECIPE, TOKENS, prepare_features
from helpsift.operators.columns import require_columns
from helpsift.operators.dictionary import WordLookup
from helpsift.operators.scores import PREDICTION, PROBABILITY
from helpsift.sources.records import records_to_dataframe
from helpsift.sources.scratch import materialize

TERM_PREFIX = "term:"
INTERCEPT = "intercept"
# Maps each numeric feature to its canonical input column.
NUMERIC_INPUTS = {"rating": "star_rating", "review_length": "review_length"}


class LinearModel:
    """A model stored as ``feature`` and ``weight`` rows: 'intercept', 'rating', 'review_length' and 'term:<token>'.

    Features missing from the table have a weight of 0.
    """

    def __init__(self, weights: DataFrame):
        require_columns(weights, ["feature", "weight"], "a stored linear model")
        feature = col("feature")
        weight = col("weight").cast("double")
        self._numbers = dict(
            weights.filter(feature.isin(INTERCEPT, *NUMERIC_INPUTS))
            .select(feature, weight)
            .collect()
        )
        term = substr(feature, lit(len(TERM_PREFIX) + 1))
        self._terms = WordLookup(
            weights.filter(feature.startswith(TERM_PREFIX)).select(term, weight)
        )

    def score(self, reviews: DataFrame) -> DataFrame:
        """Add non-null ``probability_helpful`` and ``predicted_helpful`` columns to canonical reviews."""
        require_columns(
            reviews, ["review_text", *NUMERIC_INPUTS.values()], "the linear model"
        )
        margin = lit(self._numbers.get(INTERCEPT, 0.0))
        for feature, column in NUMERIC_INPUTS.items():
            margin += self._numbers.get(feature, 0.0) * coalesce(column, lit(0))
        tokenized = reviews.withColumn("_tokens", spaced_tokens(col("review_text")))
        weighted = self._terms.look_up(tokenized, "_tokens", "_weights")
        return (
            weighted.withColumn("_margin", margin + array_sum(col("_weights")))
            .withColumns(
                {
                    PROBABILITY: sigmoid(col("_margin")),
                    PREDICTION: to_indicator(col("_margin") > 0),
                }
            )
            .drop("_tokens", "_weights", "_margin")
        )


def extract_feature_weights(model: HelpfulnessModel, reviews: DataFrame) -> DataFrame:
    """Convert a baseline model to a ``LinearModel`` table, with a row for each nonzero-weight term in ``reviews``.

    A term's weight is its hash bucket's coefficient times that bucket's IDF. The table reproduces the model's scores
    on these reviews exactly; out-of-vocabulary terms get a weight of 0 instead of their hash bucket's weight.
    """
    spec = model.encoder.recipe
    classifier = model.classifier
    is_baseline = spec == replace(
        BASELINE_RECIPE, buckets=spec.buckets, min_doc_freq=spec.min_doc_freq
    )
    if not (is_baseline and isinstance(classifier, LogisticRegressionModel)):
        raise InputError(
            "only logistic regression on words, rating and length can be written as a table of weights"
        )
    hasher, idf, _ = model.encoder.stages
    coefficients = classifier.coefficients.toArray()
    num_numeric = len(NUMERIC_INPUTS)
    scaler = ElementwiseProduct(
        scalingVec=coefficients[num_numeric:],
        inputCol=idf.getOutputCol(),
        outputCol="effect",
    )

    tokens = (
        prepare_features(reviews, spec, model.words)
        .select(explode_outer(TOKENS).alias("word"))
        .dropna()
    )
    # Materialize the vocabulary, or Spark pushes the weight filter down and evaluates it for every token occurrence.
    vocabulary = materialize(tokens.distinct(), "words")
    effects = PipelineModel([hasher, idf, scaler]).transform(
        vocabulary.withColumn(TOKENS, array("word"))
    )
    weight = stored_values(col("effect"))[0]
    terms = effects.select(
        concat(lit(TERM_PREFIX), "word").alias("feature"), weight.alias("weight")
    )

    numeric_weights = zip(
        [*NUMERIC_INPUTS, INTERCEPT],
        [*coefficients[:num_numeric], classifier.intercept],
        strict=True,
    )
    records = ({"feature": name, "weight": value} for name, value in numeric_weights)
    return records_to_dataframe(
        reviews.sparkSession, records, terms.schema
    ).unionByName(terms.filter(col("weight") != 0))
