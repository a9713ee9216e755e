"""Early stopping with patience for boosted trees.

Boosting only appends trees, so every shorter model is a prefix of a longer one. The validation metric is computed
as each tree is added and the stopping rule is applied to that curve, so no tree is grown past the stopping point.
Spark ML's estimator, which is used for single fits on small datasets, cannot resume training,
so ``fit_with_early_stopping`` fits a fixed number of rounds and, if needed, refits with twice as many.
"""

from __future__ import annotations

import json
import operator
import re
from collections.abc import Sequence
from dataclasses import replace

from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, from_json, get, lit, posexplode, zip_with

from helpsift.functions.arrays import running
from helpsift.functions.numbers import sigmoid
from helpsift.models.boosting import Booster, FitState
from helpsift.models.histograms import SCORE_BINS
from helpsift.models.learners import Boosting
from helpsift.operators.canonical import LABEL
from helpsift.operators.ranking import compute_binned_auc
from helpsift.operators.scores import MODEL


def train_to_completion(booster: Booster, validation_df: DataFrame | None) -> list[int]:
    """Run all fits to completion and return the number of trees to keep for each.

    With early stopping, a fit ends after ``patience`` rounds without improvement and keeps the trees up to its
    best validation PR AUC.
    """
    tree_counts, active_fits = {}, booster.fits

    def is_done(fit: FitState) -> bool:
        learner = fit.learner
        tree_counts[fit] = learner.rounds
        if learner.early_stopping:
            tree_counts[fit] = find_best_round(
                areas_by_round(fit, validation_df), learner.patience
            )
        return rounds_run(tree_counts[fit], learner) <= fit.getNumTrees

    while active_fits:
        booster.grow(active_fits, 1)
        active_fits = [fit for fit in active_fits if not is_done(fit)]
    return [tree_counts[fit] for fit in booster.fits]


def fit_with_early_stopping(
    train_df: DataFrame, validation_df: DataFrame, learner: Boosting
) -> GBTClassificationModel:
    """Fit until ``patience`` or the round limit is exhausted, then truncate at the best validation PR AUC."""
    num_rounds = min(2 * learner.patience, learner.rounds)
    while True:
        model = replace(learner, rounds=num_rounds).estimator().fit(train_df)
        best_round = find_best_round(
            areas_by_round(model, validation_df), learner.patience
        )
        if rounds_run(best_round, learner) <= num_rounds:
            return _truncate_model(train_df.sparkSession, model, best_round)
        num_rounds = min(2 * num_rounds, learner.rounds)


def find_best_round(aucs: Sequence[float], patience: int) -> int:
    """Return the 1-based round with the highest AUC, stopping after ``patience`` rounds without improvement."""
    best_round = 1
    for round_number, auc in enumerate(aucs, start=1):
        if round_number - best_round > patience:
            break
        if auc > aucs[best_round - 1]:
            best_round = round_number
    return best_round


def rounds_run(rounds_used: int, learner: Boosting) -> int:
    """Return the round at which training stops for a fit that keeps ``rounds_used`` trees."""
    return min(rounds_used + learner.patience, learner.rounds)


def areas_by_round(
    model: GBTClassificationModel | FitState, rows: DataFrame
) -> list[float]:
    """Return the PR AUC after each boosting round; 0 if a class is missing from ``rows``.

    A fitted model is evaluated on ``rows``. An in-progress fit received them up front and already tracks its AUCs.
    """
    if isinstance(model, FitState):
        return model.areas
    trees = re.split(r"^ *Tree \d+ ", model.toDebugString, flags=re.MULTILINE)[1:]
    # Spark's leaf indices follow the order of the leaves in the debug string.
    leaf_values = [
        [weight * float(value) for value in re.findall(r"Predict: (\S+)", tree)]
        for tree, weight in zip(trees, model.treeWeights, strict=True)
    ]
    leaf_values_col = from_json(lit(json.dumps(leaf_values)), "array<array<double>>")
    leaves = model.transform(rows, {model.leafCol: "leaves"}).select(
        LABEL, vector_to_array("leaves").alias("leaves")
    )
    tree_outputs = zip_with(
        leaf_values_col, "leaves", lambda values, leaf: get(values, leaf.cast("int"))
    )
    margins = leaves.select(
        LABEL,
        posexplode(running(tree_outputs, operator.add, "double")).alias(
            MODEL, "margin"
        ),
    )
    scored = margins.withColumn("probability", sigmoid(2 * col("margin")))
    # Round so that floating-point summation order cannot turn a tie into an improvement.
    aucs = dict(
        compute_binned_auc(scored, SCORE_BINS)
        .select(MODEL, F.round("auc_pr", 12))
        .collect()
    )
    return [aucs.get(round_index) or 0.0 for round_index in range(len(trees))]


def _truncate_model(
    spark: SparkSession, model: GBTClassificationModel, count: int
) -> GBTClassificationModel:
    """Return a model with the first ``count`` trees. Only the JVM class exposes the required constructor."""
    sc = spark.sparkContext
    java_model = model._java_obj
    ml = sc._jvm.org.apache.spark.ml
    truncated = ml.classification.GBTClassificationModel(
        model.uid,
        java_model.trees()[:count],
        java_model.treeWeights()[:count],
        model.numFeatures,
        model.numClasses,
    )
    return GBTClassificationModel._from_java(
        truncated.copy(java_model.extractParamMap())
    )
