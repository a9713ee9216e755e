"""Plans that fit, tune and explain models."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from helpsift.jobs import ensembles, evaluation, production, scoring, training
from helpsift.jobs.features import build_feature_table
from helpsift.models.importance import ranked_coefficients, ranked_split_gains
from helpsift.models.learners import Boosting, Logistic
from helpsift.models.model import HelpfulnessModel
from helpsift.models.recipes import (
    TEXT_RECIPE,
    TREE_BUCKETS,
    LookupTables,
    prepare_features,
)
from helpsift.operators.canonical import LABEL
from helpsift.operators.scores import PROBABILITY
from helpsift.plans.tables import Tables
from helpsift.session import run_concurrently
from helpsift.sources.files import join_path
from helpsift.sources.records import records_to_dataframe, read_record
from helpsift.sources.scratch import temporary_table


def _build_job_paths(tables: Tables, *lookup_names: str) -> dict[str, str]:
    """Build a training job's path arguments: train and test sets, output directory and the named lookup tables."""
    table_by_lookup = {
        "catalog": "products",
        "lexicon": "sentiment_lexicon",
        "stop_words": "stop_words",
    }
    paths = {
        "train": tables.path("reviews"),
        "test": tables.path("test_reviews"),
        "output": tables.output("training"),
    }
    return paths | {name: tables.path(table_by_lookup[name]) for name in lookup_names}


def _load_lookups(tables: Tables) -> LookupTables:
    return LookupTables(tables.catalog(), tables.lexicon(), tables.read("stop_words"))


def dummy_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate constant-score baselines on the test set."""
    tables = Tables(spark, data_dir)
    train_path, test_path = tables.paths("reviews", "test_reviews")
    return evaluation.measure_baselines(
        spark, train_path, test_path, tables.output("baselines.json")
    )


DUMMY_BASELINES_SQL = """
WITH train AS (SELECT (helpful_vote > 0)::INT AS y FROM reviews),
test AS (SELECT (helpful_vote > 0)::INT AS y FROM test_reviews),
strategies AS (
    SELECT 'most_frequent' AS strategy, if(avg(y) < 0.5, 0, 1)::DOUBLE AS score FROM train
    UNION ALL SELECT 'random_stratified', avg(y) FROM train
    UNION ALL SELECT 'uniform_random', 0.5
)
SELECT *, if(strategy = 'most_frequent', (SELECT avg((y = score)::INT) FROM test), NULL) AS accuracy,
    (SELECT avg(y) FROM test) AS auc_pr,
    (SELECT count(*) FROM train) AS train_rows, (SELECT count(*) FROM test) AS test_rows
FROM strategies
"""


def logreg_baseline_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train logistic regression on TF-IDF, rating and length, then score the training and test sets."""
    return training.train_baseline(
        spark, **_build_job_paths(Tables(spark, data_dir), "stop_words")
    )


def logreg_metadata_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train logistic regression on TF-IDF and eleven metadata features, then score the training and test sets."""
    return training.train_logistic(
        spark,
        **_build_job_paths(Tables(spark, data_dir), "catalog", "lexicon", "stop_words"),
    )


def logreg_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cross-validated PR AUC for eight logistic regression configs and test PR AUC for the refitted best one."""
    trials = training.tune_logistic(
        spark,
        **_build_job_paths(Tables(spark, data_dir), "catalog", "lexicon", "stop_words"),
    )
    param_cols = (col("buckets").alias("num_features"), "min_doc_freq", "reg_param")
    is_best = (col("ranking") == 1).alias("is_best")
    return trials.select(
        *param_cols, "fold_auc_pr", "mean_auc_pr", is_best, "test_auc_pr"
    )


def boosted_trees_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train boosted trees on TF-IDF and eleven metadata features, then score the test set."""
    return training.train_trees(
        spark,
        **_build_job_paths(Tables(spark, data_dir), "catalog", "lexicon", "stop_words"),
    )


def boosted_trees_early_stopping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the production model and return test predictions with the number of trees kept by early stopping."""
    paths = _build_job_paths(Tables(spark, data_dir), "catalog", "lexicon")
    predictions = training.train_production_model(spark, **paths)
    metrics = read_record(spark, join_path(paths["output"], "metrics.json"))
    return predictions.withColumn("rounds_used", lit(metrics["rounds_used"]))


def feature_table_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the production model on stored feature tables that include TF-IDF, then score the test set."""
    tables = Tables(spark, data_dir)
    train_path = tables.output("train")
    test_path = tables.output("test")
    catalog_path = tables.path("products")
    build_feature_table(
        spark, tables.path("reviews"), train_path, catalog_path, buckets=TREE_BUCKETS
    )
    build_feature_table(
        spark,
        tables.path("test_reviews"),
        test_path,
        catalog_path,
        weights_from=train_path,
    )
    return training.train_production_model(
        spark, train_path, test_path, tables.output("training")
    )


def boosted_trees_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cross-validated PR AUC for nine boosting configs and test PR AUC for the refitted best one."""
    return training.tune_trees(
        spark, **_build_job_paths(Tables(spark, data_dir), "catalog", "lexicon")
    )


def self_training_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run self-training with pseudo-labelled test reviews, ignoring their votes, and report each round."""
    paths = _build_job_paths(Tables(spark, data_dir), "catalog", "lexicon")
    return training.train_with_pseudo_labels(
        spark, unlabelled=paths.pop("test"), **paths
    )


def tuned_production_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train with tuning, early stopping and pseudo-labelling, then score all reviews with the best model."""
    return production.run_production_training(
        spark, **_build_job_paths(Tables(spark, data_dir), "catalog", "lexicon")
    )


def unlabelled_export_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model on another shop's reviews using proxy labels, and return the labels and predictions."""
    tables = Tables(spark, data_dir)
    export_path = tables.path("shop_reviews")
    output_dir = tables.output("training")
    scores_path = tables.output("scores")
    training_result = production.train_on_export(
        spark, export_path, output_dir, tables.path("sentiment_lexicon")
    )
    scores = scoring.predict(
        spark,
        join_path(output_dir, "model"),
        export_path,
        scores_path,
        single_file=False,
    )
    labels = spark.read.parquet(join_path(output_dir, "labels"))
    splits = training_result.select(col("review_id").cast("string"), "split")
    joined = labels.join(splits, "review_id").join(scores.distinct(), "review_id")
    return joined.select(
        col("review_id").cast("bigint").alias("id"),
        "helpful_score",
        LABEL,
        "split",
        PROBABILITY,
    )


def raw_text_model_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a pipeline on raw text, then return a validated binary prediction for each test review."""
    tables = Tables(spark, data_dir)
    model_path = tables.output("model")
    production.train_text_pipeline(
        spark, tables.path("reviews"), model_path, tables.path("stop_words")
    )
    return scoring.classify(
        spark, tables.path("test_reviews"), model_path, tables.output("submission.csv")
    )


def saved_model_ensemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a linear and a boosted model, then score the test set with each and with their weighted blend."""
    tables = Tables(spark, data_dir)
    tree_recipe = replace(TEXT_RECIPE, buckets=TREE_BUCKETS)
    linear_path = tables.output("logreg")
    boosted_path = tables.output("boosted")
    lookups = _load_lookups(tables)
    # Prepare features once: the recipes differ only in hash bucket count, which is not used until encoding.
    with temporary_table(
        prepare_features(tables.texts(), TEXT_RECIPE, lookups), "prepared"
    ) as prepared:
        run_concurrently(
            spark,
            lambda: HelpfulnessModel.fit_prepared(
                prepared, TEXT_RECIPE, lookups, Logistic()
            ).save(spark, linear_path),
            lambda: HelpfulnessModel.fit_prepared(
                prepared, tree_recipe, lookups, Boosting()
            ).save(spark, boosted_path),
        )
    test_path, catalog_path = tables.paths("test_reviews", "products")
    return ensembles.blend_saved_models(
        spark,
        test_path,
        linear_path,
        boosted_path,
        tables.output("ensemble"),
        catalog_path,
    )


def stacked_ensemble_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-fold and test scores for the linear and boosted base models and their regression meta-model."""
    scored = ensembles.train_stack(
        spark, **_build_job_paths(Tables(spark, data_dir), "catalog", "lexicon")
    )
    return scored.select(
        "side",
        "review_id",
        LABEL,
        "fold",
        ensembles.LINEAR,
        ensembles.BOOSTED,
        PROBABILITY,
    )


def logreg_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the linear model's eleven metadata features by coefficient magnitude."""
    tables = Tables(spark, data_dir)
    model = HelpfulnessModel.fit(
        tables.texts(), TEXT_RECIPE, _load_lookups(tables), Logistic()
    )
    return records_to_dataframe(
        spark,
        ranked_coefficients(model),
        "feature string, coefficient double, ranking int",
    )


def tree_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each metadata feature and the combined text features by their share of the boosted model's split gain."""
    tables = Tables(spark, data_dir)
    recipe = replace(TEXT_RECIPE, buckets=TREE_BUCKETS)
    model = HelpfulnessModel.fit(
        tables.texts(), recipe, _load_lookups(tables), Boosting()
    )
    return records_to_dataframe(
        spark,
        ranked_split_gains(model),
        "feature string, importance double, ranking int",
    )


def feature_set_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare test set performance of the nested metadata feature sets using the same classifier."""
    return evaluation.compare_feature_sets(
        spark, *Tables(spark, data_dir).paths("reviews", "test_reviews", "products")
    )
