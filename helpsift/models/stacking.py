"""Stacking ensemble: a logistic regression meta-learner combines a linear and a boosted model.

It is trained on out-of-fold scores, because in-sample scores would favour the base model that overfits more.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from helpsift.functions.names import get_existing_columns
from helpsift.models.assembly import FEATURES, assemble_numeric_features
from helpsift.models.learners import Learner
from helpsift.models.model import HelpfulnessModel
from helpsift.models.recipes import LookupTables, FeatureSpec
from helpsift.models.training import training_set, with_predictions
from helpsift.operators.canonical import LABEL
from helpsift.operators.scores import PREDICTION, PROBABILITY
from helpsift.operators.splits import with_folds
from helpsift.session import map_concurrently
from helpsift.sources.files import join_path
from helpsift.sources.records import Record, read_record, write_record
from helpsift.sources.scratch import materialize, temporary_table

STACK_FILE = "stack.json"


@dataclass(frozen=True)
class StackedModel:
    """Base models with a shared encoder, keyed by score column name, and the meta-learner that combines them."""

    bases: Mapping[str, HelpfulnessModel]
    combiner: LogisticRegressionModel

    @classmethod
    def fit(
        cls,
        prepared: DataFrame,
        spec: FeatureSpec,
        lookups: LookupTables,
        learners: Mapping[str, Learner],
        num_folds: int = 3,
    ) -> tuple[StackedModel, DataFrame]:
        """Return the ensemble, with base models fitted on all folds, and the meta-learner's out-of-fold inputs."""
        spark = prepared.sparkSession
        first_learner = next(iter(learners.values()))

        def fit_fold(test_fold: int) -> tuple[dict[str, HelpfulnessModel], DataFrame]:
            with training_set(
                folds_df, spec, first_learner, is_test=col("fold") == test_fold
            ) as dataset:
                coalesced = dataset.sharing_cores(num_folds + 1)
                base_models = {
                    name: HelpfulnessModel.fit_encoded(coalesced, lookups, learner)
                    for name, learner in learners.items()
                }
                test_df = dataset.side("test").select(
                    "review_id", LABEL, lit(test_fold).alias("fold"), FEATURES
                )
                return base_models, materialize(
                    _with_base_scores(test_df, base_models), "out-of-fold"
                )

        with temporary_table(
            with_folds(prepared.dropna(subset=[LABEL]), num_folds), "folds"
        ) as folds_df:
            # The extra fold index matches no rows, so the last fit trains on all folds.
            *fold_results, (base_models, _) = map_concurrently(
                spark, fit_fold, range(num_folds + 1)
            )
        oof_scores = reduce(
            DataFrame.unionByName, (scores for _, scores in fold_results)
        )
        combiner = LogisticRegression(labelCol=LABEL).fit(
            assemble_numeric_features(oof_scores, list(base_models))
        )
        return cls(base_models, combiner), oof_scores

    @property
    def record(self) -> Record:
        """The training metadata of the first base model; all base models share the same training data."""
        return self._first.record

    def combine(self, base_scores: DataFrame) -> DataFrame:
        """Add the ensemble's probability and predicted class to a DataFrame of base model scores."""
        return with_predictions(
            assemble_numeric_features(base_scores, list(self.bases)), self.combiner
        ).drop(FEATURES)

    def score(
        self,
        reviews: DataFrame,
        catalog: DataFrame | None = None,
        keep: Sequence[str] = ("review_id",),
        force: bool = False,
    ) -> DataFrame:
        """Score canonical reviews with all three models. Reviews are encoded once, and the scores need no join."""
        encoded = self._first.encode(reviews, catalog, keep, force)
        inputs = encoded.select(
            *get_existing_columns(encoded, [*keep, LABEL, FEATURES])
        )
        return self.combine(_with_base_scores(inputs, self.bases))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save each model to its own subdirectory. The manifest is written last as a completion marker."""
        map_concurrently(
            spark,
            lambda name: self.bases[name].save(spark, join_path(path, name)),
            self.bases,
        )
        self.combiner.write().overwrite().save(join_path(path, "combiner"))
        write_record(spark, join_path(path, STACK_FILE), {"bases": list(self.bases)})

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> StackedModel:
        """Load an ensemble from a directory written by ``save``."""
        names = read_record(spark, join_path(path, STACK_FILE))["bases"]
        base_models = {
            name: HelpfulnessModel.load(spark, join_path(path, name)) for name in names
        }
        return cls(
            base_models, LogisticRegressionModel.load(join_path(path, "combiner"))
        )

    @property
    def _first(self) -> HelpfulnessModel:
        return next(iter(self.bases.values()))


def _with_base_scores(
    encoded: DataFrame, base_models: Mapping[str, HelpfulnessModel]
) -> DataFrame:
    for name, model in base_models.items():
        encoded = (
            with_predictions(encoded, model.classifier)
            .drop(PREDICTION)
            .withColumnRenamed(PROBABILITY, name)
        )
    return encoded.drop(FEATURES)
