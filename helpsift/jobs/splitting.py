"""Jobs that split and sample reviews for experiments. Results are deterministic for a given input and seed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from helpsift.operators.canonical import LABEL
from helpsift.operators.columns import require_columns
from helpsift.operators.profiling import class_balance, value_counts
from helpsift.operators.quality import null_checks, report_failures, with_overall_checks
from helpsift.operators.splits import SEED, is_held_out, sample_of_size, with_folds
from helpsift.operators.summaries import union_with_side, compute_exact_summary
from helpsift.session import map_concurrently
from helpsift.sources.files import join_path
from helpsift.sources.readers import read_reviews
from helpsift.sources.records import collect_report, write_record
from helpsift.sources.sinks import MONTH_COLUMNS, write_by_month, write_table


def split_reviews(
    spark: SparkSession,
    reviews: str,
    output: str,
    test_share: float = 0.2,
    seed: int = SEED,
) -> DataFrame:
    """Split reviews into ``train`` and ``test`` tables, and report data quality and class balance.

    Nulls in key columns only log a warning. Returns the union of both written tables with a ``split`` column.

    Args:
        test_share: Probability of assigning a review to the test set.
    """
    reviews_df = read_reviews(spark, reviews)
    is_test = is_held_out("test", test_share, seed)
    require_columns(
        reviews_df,
        ["review_id", LABEL, "review_length", "star_rating", *MONTH_COLUMNS],
        "the split",
    )
    splits = {"train": reviews_df.filter(~is_test), "test": reviews_df.filter(is_test)}
    train_df, test_df = map_concurrently(
        spark,
        lambda split: write_by_month(splits[split], join_path(output, split)),
        splits,
    )

    combined_df = union_with_side(train=train_df, test=test_df)
    report = collect_report(
        null_checks=with_overall_checks(
            union_with_side(train=null_checks(train_df), test=null_checks(test_df)),
            "input",
        ),
        classes=class_balance(combined_df, ["side"]),
        train_lengths=compute_exact_summary(train_df, ["review_length"]),
        train_ratings=value_counts(train_df, "star_rating"),
    )
    report_failures(report["null_checks"])
    write_record(
        spark,
        join_path(output, "report.json"),
        {"test_share": test_share, "seed": seed, **report},
    )
    return combined_df.withColumn("split", col("side")).drop("side")


def sample_reviews(
    spark: SparkSession, reviews: str, output: str, size: int, seed: int = SEED
) -> DataFrame:
    """Write a random sample of the reviews for quick experiments.

    Args:
        size: Approximate number of reviews to sample.
    """
    return write_table(sample_of_size(read_reviews(spark, reviews), size, seed), output)


def assign_folds(
    spark: SparkSession,
    reviews: str,
    output: str,
    folds: int = 3,
    seed: int = SEED,
    stratified: bool = True,
) -> DataFrame:
    """Write each review's cross-validation fold assignment.

    Args:
        stratified: Distribute each class evenly across the folds.
    """
    folds_df = with_folds(read_reviews(spark, reviews), folds, seed, stratified)
    return write_table(folds_df.select("review_id", "fold"), output)
