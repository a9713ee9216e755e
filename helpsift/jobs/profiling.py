"""Data profiling jobs: schema discovery, null counts, quality checks and exploratory feature analysis."""

from __future__ import annotations

import logging
import posixpath
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from helpsift.functions.names import get_existing_columns
from helpsift.operators import feature_analysis as analysis
from helpsift.operators import nulls, profiling
from helpsift.operators.canonical import CATALOG_FIELDS, LABEL, to_export_catalog
from helpsift.operators.columns import find_first_column, require_columns
from helpsift.operators.feature_sets import with_features
from helpsift.operators.json_profile import (
    profile_nested_fields,
    profile_top_level_fields,
)
from helpsift.operators.quality import quality_checks, report_failures
from helpsift.operators.summaries import union_with_side
from helpsift.sources.readers import read_catalog, read_optional, read_raw, read_reviews
from helpsift.sources.records import (
    Record,
    records_to_dataframe,
    as_records,
    collect_report,
    write_record,
)
from helpsift.sources.scratch import temporary_table
from helpsift.sources.sinks import write_csv

log = logging.getLogger("helpsift")


def profile_json_fields(
    spark: SparkSession, files: Sequence[str], nested: bool = False
) -> DataFrame:
    """Profile the frequency and value types of each field in JSON Lines files.

    Args:
        files: Input files, plain or compressed. Each is reported as a separate source, named after the file.
        nested: Report dotted key paths at every depth instead of only top-level keys.
    """
    file_stems = [
        posixpath.basename(path.rstrip("/")).partition(".")[0] for path in files
    ]
    sources = file_stems if len(set(file_stems)) == len(file_stems) else files
    source_dfs = (
        read_raw(spark, path, numbered=False).select(
            lit(source).alias("source"), "line"
        )
        for source, path in zip(sources, files, strict=True)
    )
    lines_df = reduce(DataFrame.unionByName, source_dfs)
    return (
        profile_nested_fields(lines_df, ["source"])
        if nested
        else profile_top_level_fields(lines_df)
    )


def profile_nulls(
    spark: SparkSession, table: str, output: str, catalog: str | None = None
) -> DataFrame:
    """Count nulls in each column of a table, including the columns a catalog join would add.

    Args:
        output: Path of the output CSV file, which has one row per column.
    """
    df = spark.read.parquet(table)
    catalog_df = read_catalog(spark, catalog)
    if catalog_df is not None:
        join_key = find_first_column(df, ["parent_asin"]) or "product_id"
        catalog_df = catalog_df.select(
            col("product_id").alias(join_key),
            *get_existing_columns(catalog_df, CATALOG_FIELDS),
        )
    profile_df = nulls.null_profile(nulls.joined_null_counts(df, catalog_df))
    records = sorted(
        as_records(profile_df),
        key=lambda record: (-record["null_count"], record["column_name"]),
    )
    column_records = (record for record in records if record["data_type"])
    write_csv(records_to_dataframe(spark, column_records, profile_df.schema), output)
    return records_to_dataframe(spark, records, profile_df.schema)


def check_quality(
    spark: SparkSession,
    train: str,
    test: str,
    catalog: str | None = None,
    stop_on_failure: bool = False,
) -> DataFrame:
    """Check the training and test sets for nulls in key columns and duplicate review keys.

    Checks on missing columns are skipped. Failed checks log a warning.

    Args:
        stop_on_failure: Fail the job after logging all failed checks.
    """
    catalog_df = read_catalog(spark, catalog)
    splits = {
        split: spark.read.parquet(path)
        for split, path in {"train": train, "test": test}.items()
    }
    checks_df = union_with_side(
        **{
            split: quality_checks(df, to_export_catalog(catalog_df, df))
            for split, df in splits.items()
        }
    )
    check_results = as_records(checks_df)
    report_failures(check_results, stop_on_failure)
    return records_to_dataframe(spark, check_results, checks_df.schema)


def detect_drift(
    spark: SparkSession, train: str, test: str, catalog: str | None = None
) -> DataFrame:
    """Compare null rates between two review datasets and warn about missing columns or type mismatches."""
    split_dfs = [spark.read.parquet(path) for path in (train, test)]
    catalog_df = read_catalog(spark, catalog)
    for difference in nulls.schema_drift(*split_dfs):
        log.warning("schema drift: %s", difference)
    return nulls.null_rate_drift(
        *(
            nulls.joined_null_counts(df, to_export_catalog(catalog_df, df))
            for df in split_dfs
        )
    )


def explore_reviews(
    spark: SparkSession, reviews: str, output: str | None = None
) -> DataFrame:
    """Summarise length and rating, overall and per class, and count the reviews per star rating.

    Args:
        output: Optional path of the JSON report. The report is always logged.
    """
    reviews_df = read_reviews(spark, reviews)
    summary_df = profiling.length_and_rating_summary(reviews_df)
    report = collect_report(
        groups=summary_df, ratings=profiling.value_counts(reviews_df, "star_rating")
    )
    write_record(spark, output, report)
    return records_to_dataframe(spark, report["groups"], summary_df.schema)


def analyse_features(
    spark: SparkSession,
    reviews: str,
    output: str,
    catalog: str | None = None,
    lexicon: str | None = None,
) -> DataFrame:
    """Report totals, label correlations, per-class distributions and helpful rates by segment.

    The review text is scanned once for all sections. Returns the report's metrics in long format.

    Args:
        output: Path of the JSON report.
    """
    features = analysis.ANALYSED_FEATURES
    required_columns = [*analysis.ANALYSED_FEATURES, "is_long_review"]
    reviews_df = read_reviews(spark, reviews, text_heavy=True)
    reviews_df = with_features(
        reviews_df,
        required_columns,
        read_catalog(spark, catalog),
        read_optional(spark, lexicon),
    )
    require_columns(
        reviews_df,
        [LABEL, *required_columns],
        "the feature analysis, given no catalogue or lexicon to derive them,",
    )
    with temporary_table(
        reviews_df.select(LABEL, *required_columns), "analysed"
    ) as features_df:
        report = collect_report(
            totals=profiling.class_balance(features_df),
            correlations=analysis.compute_label_correlations(features_df, features),
            distributions=analysis.compute_class_distributions(features_df, features),
            segments=analysis.compute_helpful_rates(
                features_df,
                analysis.metadata_segments() | analysis.sentiment_segments(),
            ),
        )
    write_record(spark, output, report)
    metrics = (
        metric
        for section, records in report.items()
        for record in records
        for metric in _to_metric_records(section, record)
    )
    return records_to_dataframe(
        spark, metrics, "section string, subject string, metric string, value double"
    )


def _to_metric_records(section: str, record: Record) -> list[Record]:
    dimensions = {
        name: value
        for name, value in record.items()
        if name == LABEL or isinstance(value, str)
    }
    subject = (
        ", ".join(f"{name}={value}" for name, value in dimensions.items())
        or "all reviews"
    )
    return [
        {
            "section": section,
            "subject": subject,
            "metric": name,
            "value": None if value is None else float(value),
        }
        for name, value in record.items()
        if name not in dimensions
    ]
