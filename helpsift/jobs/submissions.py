"""Jobs that validate, deduplicate and summarise a submission file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from helpsift.errors import InputError
from helpsift.operators import submissions
from helpsift.operators.columns import find_first_column
from helpsift.operators.quality import report_failures
from helpsift.operators.scores import PREDICTION, PROBABILITY
from helpsift.session import run_concurrently
from helpsift.sources.files import join_path
from helpsift.sources.readers import read_submission
from helpsift.sources.records import (
    Record,
    records_to_dataframe,
    collect_record,
    as_records,
    write_record,
)
from helpsift.sources.scratch import materialize
from helpsift.sources.sinks import write_csv


def check_submission(
    spark: SparkSession, submission: str, stop_on_failure: bool = True
) -> DataFrame:
    """Check a submission's layout and count the violations of each validation rule.

    Args:
        stop_on_failure: Fail the job after logging all failed checks.
    """
    submission_df = read_submission(spark, submission)
    checks_df = submissions.rule_checks(submissions.typed_submission(submission_df))
    rule_results = as_records(checks_df)
    report_failures([_check_layout(submission_df), *rule_results], stop_on_failure)
    return records_to_dataframe(spark, rule_results, checks_df.schema)


def clean_submission(
    spark: SparkSession,
    submission: str,
    output: str,
    strategy: submissions.Strategy = "first",
    single_file: bool = False,
) -> DataFrame:
    """Deduplicate a submission by ID, preserving input order. Remaining violations log a warning.

    Writes a JSON report next to the output. Returns each ID's occurrence count and the score
    that each strategy would keep.

    Args:
        output: Output directory of ordered CSV part files, or the path of a single file.
        strategy: Whether to keep the first, last or average score for each ID.
    """
    merged_df = submissions.merge_repeats(
        submissions.typed_submission(read_submission(spark, submission))
    )
    merged_df = materialize(merged_df, "merged")
    cleaned_df = submissions.choose_scores(merged_df, strategy)
    written_df, rule_results, duplicate_stats = run_concurrently(
        spark,
        lambda: write_csv(
            cleaned_df.orderBy("line_no").drop("line_no"), output, single_file
        ),
        lambda: as_records(submissions.rule_checks(cleaned_df)),
        lambda: collect_record(submissions.repeat_summary(merged_df)),
    )
    check_results = [_check_layout(written_df), *rule_results]
    report = {
        "duplicates": duplicate_stats,
        "strategy": strategy,
        "checks": check_results,
        "passed": report_failures(check_results),
        "final_count": duplicate_stats["unique_ids"],
    }
    write_record(
        spark, f"{output.rstrip('/').removesuffix('.csv')}_report.json", report
    )
    return merged_df


def summarise_submission(
    spark: SparkSession, submission: str, output: str
) -> DataFrame:
    """Write ``statistics.json``: a submission's size, its repeated ids and the exact distribution of its scores."""
    submission_df = read_submission(spark, submission)
    score_column = find_first_column(submission_df, [PROBABILITY, PREDICTION])
    if score_column is None:
        raise InputError(
            f"a submission needs the column {PROBABILITY} or {PREDICTION}; this has {submission_df.columns}"
        )
    statistics_df = submissions.score_statistics(
        submissions.typed_submission(submission_df, score_column)
    )
    record = collect_record(statistics_df)
    write_record(
        spark,
        join_path(output, "statistics.json"),
        {"score_column": score_column, **record},
    )
    return records_to_dataframe(spark, [record], statistics_df.schema)


def _check_layout(df: DataFrame) -> Record:
    problems = submissions.layout_problems(df)
    return {"check_name": "layout", "problems": problems, "passed": not problems}
