"""Hyperparameters for the two classifier types, and their corresponding Spark ML estimators."""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import ClassVar

from pyspark.ml.classification import GBTClassifier, LogisticRegression

from helpsift.errors import InputError
from helpsift.models.assembly import FEATURES
from helpsift.operators.canonical import LABEL
from helpsift.operators.splits import SEED
from helpsift.operators.weights import WEIGHT

_COLUMNS = {"featuresCol": FEATURES, "labelCol": LABEL, "weightCol": WEIGHT}


@dataclass(frozen=True)
class Logistic:
    """Hyperparameters for logistic regression with an intercept.

    Attributes:
        reg_param: Regularization strength; 0 disables it.
        l1_share: Elastic net mixing ratio: the fraction of the penalty that is L1; the rest is L2.
        iterations: Maximum number of training iterations.
    """

    reg_param: float = 0.0
    l1_share: float = 0.0
    iterations: int = 100

    validation_share: ClassVar[float] = 0.0
    early_stopping: ClassVar[bool] = False
    seed: ClassVar[int] = SEED

    def estimator(self) -> LogisticRegression:
        """Build a Spark ML estimator with these hyperparameters."""
        return LogisticRegression(
            **_COLUMNS,
            regParam=self.reg_param,
            elasticNetParam=self.l1_share,
            maxIter=self.iterations,
        )


@dataclass(frozen=True)
class Boosting:
    """Hyperparameters for gradient-boosted trees.

    Attributes:
        num_leaves: Leaves per tree. Trees grow level-wise, so this is rounded to a power of two.
        learning_rate: Shrinkage applied to each tree's contribution.
        rounds: Maximum number of trees.
        min_leaf_rows: Minimum number of training rows per leaf.
        min_gain: Minimum gain required to split a node.
        row_share: Fraction of rows sampled for each tree.
        feature_share: Fraction of features sampled for each split.
        validation_share: Fraction of each class held out for validation.
        early_stopping: Keep only the trees up to the round with the best validation PR AUC.
        patience: Consecutive rounds without improvement allowed before stopping early.
        seed: Random seed for the validation split and for sampling.
    """

    num_leaves: int = 31
    learning_rate: float = 0.1
    rounds: int = 100
    min_leaf_rows: int = 20
    min_gain: float = 0.0
    row_share: float = 0.8
    feature_share: float = 0.8
    validation_share: float = 0.0
    early_stopping: bool = False
    patience: int = 50
    seed: int = SEED

    def __post_init__(self) -> None:
        if self.num_leaves < 2:
            raise InputError(f"a tree needs at least two leaves, not {self.num_leaves}")
        if self.early_stopping and not self.validation_share:
            raise InputError("early stopping needs a validation share above 0")
        if self.patience < 1:
            raise InputError(
                f"the patience must be at least one round, not {self.patience}"
            )
        if not all(
            0 < fraction <= 1
            for fraction in (self.learning_rate, self.row_share, self.feature_share)
        ):
            raise InputError(
                "the learning rate and the shares of rows and features must be above 0 and at most 1"
            )
        if self.rounds < 1 or self.min_leaf_rows < 1 or self.min_gain < 0:
            raise InputError(
                "boosting needs at least one round, one row per leaf and a least gain of 0 or more"
            )

    @property
    def depth(self) -> int:
        """Maximum tree depth, as the number of splits from root to leaf."""
        return round(math.log2(self.num_leaves))

    def estimator(self) -> GBTClassifier:
        """Build a Spark ML estimator with these hyperparameters. Models from ``models.boosting`` carry the same params."""
        return GBTClassifier(
            **_COLUMNS,
            maxDepth=self.depth,
            stepSize=self.learning_rate,
            maxIter=self.rounds,
            minInstancesPerNode=self.min_leaf_rows,
            minInfoGain=self.min_gain,
            subsamplingRate=self.row_share,
            featureSubsetStrategy=str(float(self.feature_share)),
            seed=self.seed,
        )


Learner = Logistic | Boosting

# The L1 penalty zeroes out the many noise-only hash buckets, so the model also generalizes on small datasets.
ELASTIC_NET = Logistic(reg_param=0.02, l1_share=0.5, iterations=30)
PRODUCTION_TREES = Boosting(
    num_leaves=50,
    learning_rate=0.05,
    rounds=500,
    min_leaf_rows=50,
    validation_share=0.1,
    early_stopping=True,
)
