"""Ensemble jobs that combine a linear and a boosted model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from helpsift.functions.names import get_existing_columns
from helpsift.functions.numbers import to_indicator
from helpsift.jobs.experiments import read_lookups
from helpsift.models.learners import Boosting, Logistic
from helpsift.models.loading import load_model
from helpsift.models.recipes import METADATA_FEATURES, FeatureSpec, prepare_features
from helpsift.models.stacking import StackedModel
from helpsift.models.training import measure
from helpsift.operators import ranking
from helpsift.operators.canonical import CATALOG_NUMERIC_FIELDS, LABEL, with_catalog
from helpsift.operators.columns import fill_nulls
from helpsift.operators.scores import (
    MODEL,
    PREDICTION,
    PROBABILITY,
    validate_ensemble_weights,
)
from helpsift.operators.summaries import union_with_side
from helpsift.session import map_concurrently
from helpsift.sources.files import join_path
from helpsift.sources.readers import read_catalog, read_reviews_without_leakage
from helpsift.sources.records import Record, as_records, recording_failure, write_record
from helpsift.sources.scratch import temporary_table
from helpsift.sources.sinks import write_table

LINEAR = "prob_logreg"
BOOSTED = "prob_boosted"
BLEND = "probability_ensemble"
# Catalogue rating imputed for unrated products when blending.
PRODUCT_RATING_DEFAULTS = {"product_avg_rating_meta": 3.5}
STACK_FEATURE_SPEC = FeatureSpec(METADATA_FEATURES, activity=("user", "product"))


def blend_saved_models(
    spark: SparkSession,
    test: str,
    linear_model: str,
    boosted_model: str,
    output: str,
    catalog: str | None = None,
    linear_weight: float = 0.3,
    boosted_weight: float = 0.7,
) -> DataFrame:
    """Score reviews with two saved models, and store their weighted vote as ``predictions`` with ``metrics.json``.

    Args:
        linear_model: The folder of the first model.
        boosted_model: The folder of the second model.
        linear_weight: The first model's part in the vote. The two weights must add up to 1.
        boosted_weight: The second model's part in the vote.
    """
    weights = {LINEAR: linear_weight, BOOSTED: boosted_weight}
    paths = {LINEAR: linear_model, BOOSTED: boosted_model}
    validate_ensemble_weights(weights)
    enriched_df = with_catalog(
        read_reviews_without_leakage(spark, test),
        read_catalog(spark, catalog),
        CATALOG_NUMERIC_FIELDS,
    )
    reviews_df = fill_nulls(enriched_df, PRODUCT_RATING_DEFAULTS)
    models = map_concurrently(
        spark, lambda path: load_model(spark, path), paths.values()
    )
    # Pass the input columns through each model as a struct to avoid joining the two sets of scores.
    for name, model in zip(paths, models, strict=True):
        scored_df = model.score(
            reviews_df.withColumn("review", struct("*")), keep=["review"]
        )
        reviews_df = scored_df.select("review.*", col(PROBABILITY).alias(name))

    weighted_avg = linear_weight * col(LINEAR) + boosted_weight * col(BOOSTED)
    columns = get_existing_columns(reviews_df, ["review_id", LABEL, *weights])
    blended_df = reviews_df.select(
        *columns,
        weighted_avg.alias(BLEND),
        to_indicator(weighted_avg >= 0.5).alias(PREDICTION),
    )
    predictions_df = write_table(blended_df, join_path(output, "predictions"))
    metrics = measure(predictions_df.withColumnRenamed(BLEND, PROBABILITY))
    write_record(
        spark,
        join_path(output, "metrics.json"),
        {"weights": weights, **(metrics or {})},
    )
    return predictions_df


def train_stack(
    spark: SparkSession,
    train: str,
    test: str,
    output: str,
    catalog: str | None = None,
    lexicon: str | None = None,
    folds: int = 3,
    linear: Logistic = Logistic(),
    rounds: int = Boosting.rounds,
) -> DataFrame:
    """Train a stacked ensemble of a linear and a boosted model, fitting the meta-learner on out-of-fold scores.

    Writes ``model`` (usable with the predict command), ``out_of_fold``, ``predictions`` and ``metrics.json``.

    Args:
        rounds: The number of boosting rounds (trees).
    """
    learners = {LINEAR: linear, BOOSTED: Boosting(rounds=rounds)}
    with recording_failure(spark, output, train=train, test=test):
        train_df = read_reviews_without_leakage(spark, train)
        test_df = read_reviews_without_leakage(spark, test)
        feature_spec = STACK_FEATURE_SPEC.suited_to(train_df)
        lookups = read_lookups(spark, STACK_FEATURE_SPEC, catalog, lexicon)
        with temporary_table(
            prepare_features(train_df, feature_spec, lookups), "prepared"
        ) as features_df:
            model, out_of_fold_df = StackedModel.fit(
                features_df, feature_spec, lookups, learners, folds
            )
        model.save(spark, join_path(output, "model"))
        train_scores_df = write_table(
            model.combine(out_of_fold_df), join_path(output, "out_of_fold")
        )
        test_scores_df = write_table(
            model.score(test_df, lookups.catalog), join_path(output, "predictions")
        )
        coefficients = dict(
            zip(
                model.bases, model.combiner.coefficients.toArray().tolist(), strict=True
            )
        )
        report = {
            "coefficients": coefficients,
            "intercept": model.combiner.intercept,
            "test": _compare_models(test_scores_df),
        }
        write_record(spark, join_path(output, "metrics.json"), report)
    return union_with_side(train=train_scores_df, test=test_scores_df).drop(PREDICTION)


def _compare_models(scored_df: DataFrame) -> list[Record] | None:
    """Return AUCs and top-fraction precision and recall for the base and stacked models, or None without labels."""
    if LABEL not in scored_df.columns:
        return None
    labelled_df = scored_df.dropna(subset=[LABEL])
    unpivoted_df = labelled_df.unpivot(
        ["review_id", LABEL], [LINEAR, BOOSTED, PROBABILITY], MODEL, "probability"
    )
    auc_df = ranking.compute_curve_metrics(
        ranking.build_threshold_curve(unpivoted_df)
    ).select(MODEL, "auc_pr", "auc_roc")
    return as_records(
        auc_df.join(ranking.compute_top_fraction_metrics(unpivoted_df), MODEL).orderBy(
            MODEL
        )
    )
