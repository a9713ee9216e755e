"""Batch inference jobs that score reviews with a saved model and write a submission file. No models are fitted here."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, count_if

from helpsift.errors import CheckFailed
from helpsift.models import explanations
from helpsift.models.linear import LinearModel, extract_feature_weights
from helpsift.models.loading import load_model
from helpsift.models.model import HelpfulnessModel
from helpsift.operators.canonical import LABEL
from helpsift.operators.columns import ColumnNames
from helpsift.operators.scores import PREDICTION, PROBABILITY
from helpsift.operators.submissions import SUBMISSION_COLUMNS, validate_delivery
from helpsift.session import run_concurrently
from helpsift.sources.files import join_path
from helpsift.sources.readers import (
    read_catalog,
    read_reviews,
    read_reviews_without_leakage,
)
from helpsift.sources.records import collect_record, recording_failure, write_record
from helpsift.sources.scratch import materialize, temporary_table
from helpsift.sources.sinks import write_csv, write_table


def predict(
    spark: SparkSession,
    model: str,
    test: str,
    output: str,
    catalog: str | None = None,
    force: bool = False,
    debug_rows: int = 100,
    full_predictions: bool = False,
    single_file: bool = True,
    id_column: str | None = None,
    features_column: str | None = None,
) -> DataFrame:
    """Score reviews with a saved model, and deliver ``submission.csv`` once it has passed the delivery rules.

    The output folder also gets ``debug.csv`` and ``stats.json``, or ``error.json`` if the run fails.

    Args:
        model: A model folder that a training job saved.
        debug_rows: How many rows, those with the lowest ids, to copy to ``debug.csv``.
        full_predictions: Also store probability and predicted class as the Parquet table ``predictions``.
        id_column: The column that identifies a review. By default, the one that the model's record names.
        features_column: The column with the feature vector. By default, the one that the model's record names.
    """
    with recording_failure(spark, output, model=model, test=test):
        _, scored_df = _score_with_saved_model(
            spark,
            model,
            test,
            catalog,
            force,
            ColumnNames(id_column, None, features_column),
        )
        review_id = col("review_id").cast("string")
        with temporary_table(
            scored_df.select(review_id, PROBABILITY, PREDICTION), "scored"
        ) as predictions_df:
            submission_df = predictions_df.select(*SUBMISSION_COLUMNS)
            debug_df = predictions_df.orderBy("review_id")
            statistics = validate_delivery(submission_df)
            written_df, _ = run_concurrently(
                spark,
                lambda: write_csv(
                    submission_df, join_path(output, "submission.csv"), single_file
                ),
                lambda: write_csv(
                    debug_df.limit(debug_rows), join_path(output, "debug.csv")
                ),
            )
            if full_predictions:
                write_table(predictions_df, join_path(output, "predictions"))
        write_record(spark, join_path(output, "stats.json"), statistics)
        return written_df


def export_weights(
    spark: SparkSession, model: str, reviews: str, output: str
) -> DataFrame:
    """Export a baseline model as a table of per-word weights for inspection, joins and scoring.

    Args:
        model: Model directory saved by train-baseline.
        reviews: Reviews that supply the vocabulary, usually the training set.
    """
    reviews_df = read_reviews(spark, reviews, text_heavy=True)
    return write_table(
        extract_feature_weights(HelpfulnessModel.load(spark, model), reviews_df), output
    )


def score_with_weights(
    spark: SparkSession, reviews: str, model: str, output: str, single_file: bool = True
) -> DataFrame:
    """Write each review's helpfulness probability, computed from a linear model's weights table.

    Args:
        model: Path of the feature weights table.
        output: Path of the output CSV file.
    """
    scored_df = LinearModel(spark.read.parquet(model)).score(
        read_reviews(spark, reviews, text_heavy=True)
    )
    return write_csv(scored_df.select(*SUBMISSION_COLUMNS), output, single_file)


def classify_with_weights(
    spark: SparkSession, test: str, model: str, output: str, single_file: bool = True
) -> DataFrame:
    """Write a binary prediction for each review using a linear model's weights table, and validate the output.

    Args:
        model: Path of the feature weights table.
        output: Path of the output CSV file.
    """
    reviews_df = read_reviews(spark, test, text_heavy=True)
    return _write_predictions(
        reviews_df,
        LinearModel(spark.read.parquet(model)).score(reviews_df),
        output,
        single_file,
    )


def classify(
    spark: SparkSession,
    test: str,
    model: str,
    output: str,
    catalog: str | None = None,
    single_file: bool = True,
) -> DataFrame:
    """Write a binary prediction for each review using a saved model, and validate the output.

    The returned DataFrame also includes the probabilities.

    Args:
        model: Model directory saved by a training job.
        output: Path of the output CSV file.
    """
    reviews_df, scored_df = _score_with_saved_model(spark, model, test, catalog)
    predictions_df = materialize(
        scored_df.select("review_id", PROBABILITY, PREDICTION), "scored"
    )
    _write_predictions(reviews_df, predictions_df, output, single_file)
    return predictions_df


def explain_scores(
    spark: SparkSession, reviews: str, train: str, model: str, output: str
) -> DataFrame:
    """Attribute a linear model's scores to rating, length and each word, relative to the average review.

    Writes the tables ``contributions`` (per review and feature) and ``feature_impact`` to the output directory.

    Args:
        train: Reviews used to compute the feature means.
        model: Path of the feature weights table.
    """
    train_df = read_reviews(spark, train, text_heavy=True)
    with temporary_table(
        explanations.weights_with_means(spark.read.parquet(model), train_df), "features"
    ) as features_df:
        contributions_df = explanations.contributions(
            read_reviews(spark, reviews, text_heavy=True), features_df
        )
        written_df = write_table(contributions_df, join_path(output, "contributions"))
        write_table(
            explanations.mean_absolute_contributions(written_df, features_df),
            join_path(output, "feature_impact"),
        )
    return written_df


def _score_with_saved_model(
    spark: SparkSession,
    model: str,
    test: str,
    catalog: str | None,
    force: bool = False,
    columns: ColumnNames = ColumnNames(),
) -> tuple[DataFrame, DataFrame]:
    """Return the input reviews and their scores. Unspecified column names default to the model metadata."""
    loaded_model = load_model(spark, model)
    saved_columns = {
        key: loaded_model.record.get(key) for key in ("id_column", "features_column")
    }
    reviews_df = read_reviews_without_leakage(
        spark, test, ColumnNames(**saved_columns | columns.given())
    ).drop(LABEL)
    return reviews_df, loaded_model.score(
        reviews_df, read_catalog(spark, catalog), force=force
    )


def _write_predictions(
    reviews: DataFrame, scored_df: DataFrame, output: str, single_file: bool
) -> DataFrame:
    """Write predictions, log the class distribution, and fail on a row count mismatch or null values."""
    spark = reviews.sparkSession
    predictions_df = scored_df.select("review_id", PREDICTION)
    written_df, expected_count = run_concurrently(
        spark, lambda: write_csv(predictions_df, output, single_file), reviews.count
    )
    prediction = col(PREDICTION)
    report = collect_record(
        written_df.agg(
            count("*").alias("predictions"),
            count_if(col("review_id").isNull()).alias("null_ids"),
            count_if(prediction.isNull()).alias("null_predictions"),
            count_if(prediction == 1).alias("helpful_count"),
            count_if(prediction == 0).alias("not_helpful_count"),
            avg(prediction).alias("helpful_share"),
            avg(1 - prediction).alias("not_helpful_share"),
        )
    )
    write_record(spark, None, {"test_rows": expected_count, **report})
    if (
        report["predictions"] != expected_count
        or report["null_ids"]
        or report["null_predictions"]
    ):
        raise CheckFailed(
            f"{output} does not hold one prediction for each of {expected_count} reviews: {report}"
        )
    return written_df
