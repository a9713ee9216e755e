"""Feature specifications and stateless feature preparation. Nothing here is fitted."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Literal

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from helpsift.functions.names import get_existing_columns
from helpsift.functions.text import content_words, punctuated_words, spaced_tokens
from helpsift.models.assembly import FEATURES, get_vector_size
from helpsift.operators.canonical import CATALOG_NUMERIC_FIELDS, LABEL
from helpsift.operators.feature_sets import with_features
from helpsift.operators.history import ENTITY_KEYS, Entity
from helpsift.operators.sentiment import SENTIMENT_SCORES
from helpsift.operators.text_features import remove_stop_words
from helpsift.operators.tfidf import BUCKETS, MIN_DOC_FREQ

TOKENS = "tokens"
GIVEN_VECTOR = "given_vector"

Tokenizer = Literal["spaced", "punctuated", "content"]
TOKENIZERS = {
    "spaced": spaced_tokens,
    "punctuated": punctuated_words,
    "content": content_words,
}

REVIEW_FEATURES = (
    "star_rating",
    "review_length_log",
    *SENTIMENT_SCORES,
    "rating_deviation",
    "is_long_review",
)
METADATA_FEATURES = (*REVIEW_FEATURES, *CATALOG_NUMERIC_FIELDS)

# Spark's trees store training rows densely, at four bytes per dimension, so tree models use fewer hash buckets.
TREE_BUCKETS = 1_024


@dataclass(frozen=True)
class FeatureSpec:
    """The inputs of a model: numeric features and at most one high-dimensional vector.

    Attributes:
        numbers: Numeric review and product features; computed if missing from the input.
        activity: Entities whose review count and mean rating are learned from the training rows.
        tokenizer: The tokenizer used for TF-IDF; None for a model without TF-IDF features.
        buckets: The number of hash buckets of the TF-IDF vector.
        min_doc_freq: Minimum document frequency; buckets found in fewer training reviews get weight 0.
        given_length: The size of a precomputed ``features`` vector that is used instead of the text.
    """

    numbers: tuple[str, ...] = ()
    activity: tuple[Entity, ...] = ()
    tokenizer: Tokenizer | None = None
    buckets: int = BUCKETS
    min_doc_freq: int = MIN_DOC_FREQ
    given_length: int = 0

    @property
    def columns(self) -> list[str]:
        """The numeric feature names, in the order they appear at the start of the feature vector."""
        activity_cols = (
            f"{entity}_{name}"
            for entity in self.activity
            for name in ("review_count", "avg_rating")
        )
        return [*self.numbers, *activity_cols]

    @property
    def wide_length(self) -> int:
        """The size of the TF-IDF or precomputed vector; 0 if there is none."""
        return self.buckets if self.tokenizer else self.given_length

    @property
    def feature_count(self) -> int:
        """The total number of features per review."""
        return len(self.columns) + self.wide_length

    def suited_to(self, table: DataFrame) -> FeatureSpec:
        """Return a spec for the table's precomputed ``features`` vector if it has one, otherwise this spec."""
        if FEATURES not in table.columns or not isinstance(
            table.schema[FEATURES].dataType, VectorUDT
        ):
            return self
        return FeatureSpec(given_length=get_vector_size(table))

    def available_in(self, prepared: DataFrame) -> FeatureSpec:
        """Restrict the spec to the features available in a prepared DataFrame."""
        existing_cols = set(prepared.columns)
        return replace(
            self,
            numbers=tuple(name for name in self.numbers if name in existing_cols),
            activity=tuple(
                entity
                for entity in self.activity
                if {ENTITY_KEYS[entity], "star_rating"} <= existing_cols
            ),
            tokenizer=self.tokenizer if TOKENS in existing_cols else None,
            given_length=(
                get_vector_size(prepared, GIVEN_VECTOR)
                if GIVEN_VECTOR in existing_cols
                else 0
            ),
        )


BASELINE_RECIPE = FeatureSpec(("star_rating", "review_length"), tokenizer="spaced")
TEXT_RECIPE = FeatureSpec(METADATA_FEATURES, tokenizer="punctuated")
ACTIVITY_RECIPE = FeatureSpec((*REVIEW_FEATURES, "price"), activity=("user", "product"))
METADATA_RECIPE = FeatureSpec(METADATA_FEATURES)


@dataclass(frozen=True)
class LookupTables:
    """Optional lookup tables for computing features. Features that depend on a missing table are skipped."""

    catalog: DataFrame | None = None
    lexicon: DataFrame | None = None
    stop_words: DataFrame | None = None


def prepare_features(
    reviews: DataFrame,
    spec: FeatureSpec,
    lookups: LookupTables,
    keep: Sequence[str] = ("review_id",),
) -> DataFrame:
    """Return the ``keep`` columns, the label and the spec's inputs that can be derived from the canonical reviews."""
    # Join the catalogue before tokenizing: raw text is cheaper to shuffle than its tokens.
    df = with_features(reviews, spec.numbers, lookups.catalog, lookups.lexicon)
    input_cols = [*spec.numbers]
    if spec.tokenizer and "review_text" in reviews.columns:
        tokens = TOKENIZERS[spec.tokenizer](col("review_text"))
        df = remove_stop_words(df, tokens, lookups.stop_words, TOKENS)
        input_cols.append(TOKENS)
    elif spec.given_length:
        df = df.withColumnRenamed(FEATURES, GIVEN_VECTOR)
        input_cols.append(GIVEN_VECTOR)
    if spec.activity:
        input_cols += [
            "star_rating",
            *(ENTITY_KEYS[entity] for entity in spec.activity),
        ]
    return df.select(*get_existing_columns(df, [*keep, LABEL, *input_cols]))
