"""Readers for raw input files, exported tables and submission files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    split_part,
)

from helpsift.errors import InputError
from helpsift.operators.canonical import (
    LABEL,
    to_canonical_catalog,
    to_canonical_reviews,
)
from helpsift.operators.columns import (
    ColumnNames,
    drop_leaky_columns,
    require_columns,
    normalize_export,
)
from helpsift.operators.joins import lookup_join
from helpsift.operators.ordered import with_running_totals
from helpsift.operators.parsing import catalog_from_lines, reviews_from_lines
from helpsift.operators.scores import MODEL, PROBABILITY
from helpsift.operators.sizing import spread
from helpsift.sources import files
from helpsift.sources.scratch import materialize

LINES_PER_STORED_FILE = 200_000


def is_parquet(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a Parquet file or a directory of Parquet files."""
    if path.rstrip("/").endswith(".parquet"):
        return True
    first_file = files.find_first_data_file(spark, path)
    if first_file is None:
        raise InputError(f"there is no data at {path}")
    return first_file.endswith(".parquet")


def read_raw(spark: SparkSession, path: str, numbered: bool = True) -> DataFrame:
    """Read a Parquet table as is, or JSON Lines files (plain or compressed) as ``line_no`` and ``line``.

    A Parquet table with only those two columns holds archived raw lines and is handled the same way.
    Line numbering materializes the input, so pass ``numbered=False`` when it is not needed.
    """
    if is_parquet(spark, path):
        table = spark.read.parquet(path)
        return spread(table) if is_raw_lines(table) else table
    lines = spark.read.schema("line string").text(path)
    return spread(with_line_numbers(lines) if numbered else lines)


def is_raw_lines(df: DataFrame) -> bool:
    """Return whether the DataFrame has exactly the columns ``line_no`` and ``line``."""
    return set(df.columns) == {"line_no", "line"}


def reviews_of(raw_df: DataFrame) -> DataFrame:
    """Convert raw lines, an export or an upstream job's output to canonical reviews."""
    return to_canonical_reviews(
        reviews_from_lines(raw_df) if is_raw_lines(raw_df) else raw_df
    )


def read_reviews(spark: SparkSession, path: str, text_heavy: bool = False) -> DataFrame:
    """Read canonical reviews. Set ``text_heavy`` before tokenizing so that even a small input uses all cores."""
    raw_df = read_raw(spark, path)
    return reviews_of(
        spread(raw_df) if text_heavy and not is_raw_lines(raw_df) else raw_df
    )


def read_reviews_without_leakage(
    spark: SparkSession, path: str, columns: ColumnNames = ColumnNames()
) -> DataFrame:
    """Read model input from any review export, with a unique row key and without columns that leak the label."""
    raw_df = read_raw(spark, path)
    renamed_df = (
        columns.applied_to(reviews_from_lines(raw_df))
        if is_raw_lines(raw_df)
        else spread(columns.applied_to(raw_df))
    )
    reviews = drop_leaky_columns(normalize_export(to_canonical_reviews(renamed_df)))
    # Do not silently fall back to another label when the requested label column is missing.
    return (
        reviews
        if columns.label_column in (None, LABEL, *renamed_df.columns)
        else reviews.drop(LABEL)
    )


def read_catalog(spark: SparkSession, path: str | None) -> DataFrame | None:
    """Read the canonical catalog from raw lines, an export or an upstream job. Return None if ``path`` is None."""
    if path is None:
        return None
    raw_df = read_raw(spark, path)
    return (
        materialize(catalog_from_lines(raw_df), "catalog")
        if is_raw_lines(raw_df)
        else to_canonical_catalog(raw_df)
    )


def read_optional(spark: SparkSession, path: str | None) -> DataFrame | None:
    """Read an optional Parquet table, such as a lexicon or stop word list. Return None if ``path`` is None."""
    return None if path is None else spark.read.parquet(path)


def read_scores(spark: SparkSession, path: str) -> DataFrame:
    """Read scores with the columns ``review_id``, ``model_name`` and ``probability``.

    Also accepts predictions from training jobs, such as ``runs/*/predictions``. In that case each model is
    named after its job's output directory.
    """
    scores = spark.read.parquet(*(files.glob_paths(spark, path) or [path]))
    if MODEL not in scores.columns:
        scores = scores.withColumn(
            MODEL, split_part(col("_metadata.file_path"), lit("/"), lit(-3))
        )
    scores = (
        scores
        if "probability" in scores.columns
        else scores.withColumnRenamed(PROBABILITY, "probability")
    )
    require_columns(scores, ["review_id", "probability"], "an evaluation")
    return scores


def read_submission(spark: SparkSession, path: str) -> DataFrame:
    """Read a submission with its original columns plus ``line_no``, the row number excluding the header.

    Accepts CSV with a header (all columns are read as strings) or a Parquet archive of numbered rows.
    """
    if is_parquet(spark, path):
        df = spark.read.parquet(path)
        return df if "line_no" in df.columns else with_line_numbers(df)
    return with_line_numbers(spark.read.csv(path, header=True, escape='"'))


def with_line_numbers(scan_df: DataFrame) -> DataFrame:
    """Add a 1-based ``line_no`` to a file scan, ordered by file name and then by position in the file."""
    return assign_line_numbers(with_file_location(scan_df)).drop("_file")


def with_file_location(scan_df: DataFrame) -> DataFrame:
    """Add each row's source ``_file`` and input split ``_offset`` to a batch or streaming file scan."""
    return scan_df.withColumns(
        {
            "_file": col("_metadata.file_path"),
            "_offset": col("_metadata.file_block_start"),
        }
    )


def assign_line_numbers(df: DataFrame, per_file: bool = False) -> DataFrame:
    """Add ``line_no`` to the output of ``with_file_location``, numbering globally or per file.

    Rows are materialized as they are read because a second scan could use different split boundaries. This also
    lets many tasks process an unsplittable compressed file. Only the per-split row counts are sorted.
    """
    split_keys = ["_file", "_offset"]
    lines = materialize(
        df.withColumn("_serial", monotonically_increasing_id()),
        "lines",
        LINES_PER_STORED_FILE,
    )
    split_counts = lines.groupBy(*split_keys).agg(
        count("*").alias("rows"), F.min("_serial").alias("first_serial")
    )
    splits = with_running_totals(
        split_counts, split_keys, ["rows"], ["_file"] if per_file else []
    )
    line_offset = col("running_rows") - col("rows") - col("first_serial") + 1
    joined_df = lookup_join(
        lines,
        splits.select(*split_keys, line_offset.alias("_shift")),
        split_keys,
        probe=splits,
        probe_weight="rows",
    )
    return joined_df.withColumn("line_no", col("_serial") + col("_shift")).drop(
        "_offset", "_serial", "_shift"
    )
