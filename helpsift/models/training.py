"""Training and evaluation of a class-weighted classifier."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.ml import Model, Transformer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from helpsift.functions.numbers import to_indicator
from helpsift.models.assembly import FEATURES
from helpsift.models.boosting import boosting
from helpsift.models.encoding import FeatureEncoder
from helpsift.models.learners import Boosting, Learner
from helpsift.models.recipes import FeatureSpec
from helpsift.models.stopping import fit_with_early_stopping, train_to_completion
from helpsift.operators.canonical import LABEL
from helpsift.operators.columns import require_columns
from helpsift.operators.ranking import evaluate
from helpsift.operators.scores import PREDICTION, PROBABILITY, with_decoded_probability
from helpsift.operators.sizing import SMALL_BYTES, get_source_bytes
from helpsift.operators.splits import is_held_out
from helpsift.operators.weights import (
    WEIGHT,
    ClassCounts,
    Weighting,
    class_weight,
    count_classes,
)
from helpsift.session import map_concurrently
from helpsift.sources.records import Record, collect_record
from helpsift.sources.scratch import temporary_table

# Up to this row count, job startup dominates a single fit, so it uses Spark ML's estimator and its random sampling.
FEW_ROWS = 10_000


@dataclass(frozen=True)
class TrainingSet:
    """Encoded and weighted rows. Their ``split`` is 'train', 'validation' or 'test'; models fit on 'train' only."""

    rows: DataFrame
    encoder: FeatureEncoder
    classes: ClassCounts
    helpful_weight: float
    core_share: float = 1.0

    def side(self, split: str) -> DataFrame:
        """Return the rows of the given split."""
        return self.rows.filter(col("split") == split)

    def extended(self, extra_df: DataFrame) -> TrainingSet:
        """Return a copy with extra encoded, labelled and weighted rows appended to the 'train' split."""
        extra_train_df = extra_df.select(
            LABEL, WEIGHT, FEATURES, lit("train").alias("split")
        )
        return replace(
            self, rows=self.rows.unionByName(extra_train_df, allowMissingColumns=True)
        )

    def sharing_cores(self, num_fits: int) -> TrainingSet:
        """Coalesce for one of ``num_fits`` concurrent fits: one task per core in total, or more for large inputs."""
        num_cores = self.rows.sparkSession.sparkContext.defaultParallelism
        num_partitions = math.ceil(
            max(num_cores / num_fits, get_source_bytes(self.rows) / SMALL_BYTES)
        )
        return replace(
            self, rows=self.rows.coalesce(num_partitions), core_share=1 / num_fits
        )

    def fit(self, learner: Learner, eval_split: str = "validation") -> Model:
        """Fit a classifier on the 'train' split. ``eval_split`` is only used for early stopping of boosted trees."""
        if isinstance(learner, Boosting):
            return self.boost([learner], eval_split)[0]
        return learner.estimator().fit(self.side("train"))

    def boost(
        self, learners: Sequence[Boosting], eval_split: str = "validation"
    ) -> list[Model]:
        """Like ``fit``, but for several boosting configurations that share passes over the data."""
        return fit_trees(
            self.side("train"), learners, self.side(eval_split), self.core_share
        )

    def description(self) -> Record:
        """Summarise the features and training data for a training report."""
        spec = self.encoder.recipe
        return {
            "feature_columns": spec.columns,
            "feature_count": spec.feature_count,
            "train_rows": sum(self.classes),
            "class_counts": self.classes._asdict(),
            "helpful_weight": self.helpful_weight,
        }


@contextmanager
def training_set(
    prepared: DataFrame,
    recipe: FeatureSpec,
    learner: Learner,
    weighting: Weighting = "balanced",
    is_test: Column | None = None,
) -> Iterator[TrainingSet]:
    """Split, encode and weight the labelled rows of ``prepared``, and materialize them for the ``with`` block.

    Training makes many passes over the data; once materialized, a lost executor's partitions only need re-reading.
    """
    require_columns(prepared, ["review_id", LABEL], "training")
    is_validation = is_held_out("validation", learner.validation_share, learner.seed)
    split = when(lit(False) if is_test is None else is_test, "test").when(
        is_validation, "validation"
    )
    labelled = prepared.dropna(subset=[LABEL]).withColumn(
        "split", split.otherwise("train")
    )

    is_training = col("split") == "train"
    class_counts = count_classes(labelled, is_training)
    helpful_weight = class_counts.helpful_weight(weighting)
    encoder = FeatureEncoder.fit(
        labelled.filter(is_training), recipe.available_in(prepared)
    )
    weight = class_weight(helpful_weight, is_training).alias(WEIGHT)
    encoded = encoder.encode(labelled, is_training).select(
        "review_id", LABEL, "split", weight, FEATURES
    )
    with temporary_table(encoded, "training-set") as df:
        yield TrainingSet(df, encoder, class_counts, helpful_weight)


def fit_trees(
    train_df: DataFrame,
    learners: Sequence[Boosting],
    validation_df: DataFrame | None = None,
    core_share: float = 1.0,
) -> list[Model]:
    """Fit one boosted model per learner in shared passes. ``validation_df`` is only used for early stopping."""
    if len(learners) == 1 and train_df.count() <= FEW_ROWS:
        (learner,) = learners
        return [
            (
                fit_with_early_stopping(train_df, validation_df, learner)
                if learner.early_stopping
                else learner.estimator().fit(train_df)
            )
        ]
    uses_early_stopping = any(learner.early_stopping for learner in learners)
    with boosting(
        train_df, learners, validation_df if uses_early_stopping else None, core_share
    ) as booster:
        tree_counts = train_to_completion(booster, validation_df)
    return map_concurrently(
        train_df.sparkSession,
        lambda fit: booster.model(fit, tree_counts[fit.number]),
        booster.fits,
    )


def with_predictions(encoded: DataFrame, classifier: Transformer) -> DataFrame:
    """Add ``probability_helpful`` and ``predicted_helpful``, which is 1 if the probability exceeds 0.5."""
    decoded = with_decoded_probability(
        classifier.transform(encoded), margins="rawPrediction"
    )
    return decoded.select(
        *encoded.columns,
        PROBABILITY,
        to_indicator(col(PROBABILITY) > 0.5).alias(PREDICTION),
    )


def measure(scored: DataFrame) -> Record | None:
    """Compute exact AUCs, confusion matrix counts and derived metrics; return None if there is no label column."""
    if LABEL not in scored.columns:
        return None
    return collect_record(
        evaluate(scored.select(LABEL, col(PROBABILITY).alias("probability")), groups=())
    )
