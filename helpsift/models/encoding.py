"""Encode prepared reviews as feature vectors, using state fitted on the training data."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import IDFModel, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from helpsift.errors import InputError
from helpsift.models.assembly import FEATURES, with_vector_size_metadata
from helpsift.models.recipes import GIVEN_VECTOR, TOKENS, FeatureSpec
from helpsift.operators.canonical import LABEL
from helpsift.operators.columns import fill_nulls, with_missing_columns
from helpsift.operators.history import (
    ENTITY_KEYS,
    Entity,
    build_history_table,
    with_cumulative_activity,
)
from helpsift.operators.sizing import sample_for_skew_detection
from helpsift.operators.tfidf import TFIDF, fit_hashed_tfidf
from helpsift.sources.scratch import materialize


@dataclass(frozen=True)
class FeatureEncoder:
    """A feature spec and its fitted state: user and product history, and Spark ML stages that output ``features``."""

    recipe: FeatureSpec
    history: Mapping[Entity, DataFrame]
    stages: Sequence[Transformer]

    @classmethod
    def fit(cls, train_df: DataFrame, spec: FeatureSpec) -> FeatureEncoder:
        """Build history tables and fit term weights on prepared, labelled rows."""
        if not spec.feature_count:
            raise InputError("the training table offers none of the model's features")
        history = {
            entity: materialize(
                build_history_table(train_df.drop(LABEL), entity), f"{entity}-history"
            )
            for entity in spec.activity
        }
        stages = []
        vector_cols = [GIVEN_VECTOR] if spec.given_length else []
        if spec.tokenizer:
            stages = fit_hashed_tfidf(
                train_df, TOKENS, spec.buckets, spec.min_doc_freq
            ).stages
            vector_cols = [TFIDF]
        return cls(
            spec,
            history,
            [
                *stages,
                VectorAssembler(
                    inputCols=[*spec.columns, *vector_cols], outputCol=FEATURES
                ),
            ],
        )

    def doc_frequencies(self) -> list[int]:
        """Return each hash bucket's training document frequency, or an empty list if the spec has no TF-IDF features."""
        return next(
            (
                list(stage.docFreq)
                for stage in self.stages
                if isinstance(stage, IDFModel)
            ),
            [],
        )

    def encode(
        self, prepared: DataFrame, is_training_row: Column | None = None
    ) -> DataFrame:
        """Add the ``features`` column. Missing numbers default to 0 and missing text to empty, so no rows are dropped."""
        df = prepared
        in_history = lit(False) if is_training_row is None else is_training_row
        for entity, history_df in self.history.items():
            if {ENTITY_KEYS[entity], "star_rating"} <= set(prepared.columns):
                key_sample = (
                    sample_for_skew_detection(prepared.select(ENTITY_KEYS[entity]))
                    if is_training_row is None
                    else None
                )
                df = with_cumulative_activity(
                    df, history_df, entity, in_history, key_sample
                )
        df = with_missing_columns(df, self.recipe.columns, "double")
        df = fill_nulls(df, dict.fromkeys(self.recipe.columns, 0))
        if self.recipe.tokenizer:
            df = with_missing_columns(df, [TOKENS], "array<string>", [])
        elif self.recipe.given_length:
            df = with_vector_size_metadata(df, GIVEN_VECTOR, self.recipe.given_length)
        assembled = PipelineModel(list(self.stages)).transform(df)
        return with_vector_size_metadata(assembled, FEATURES, self.recipe.feature_count)
