"""Writers for Parquet tables and CSV exports."""

from __future__ import annotations

import csv
import io
import re
from typing import Literal, get_args

from pyspark.sql import DataFrame

from helpsift.errors import InputError
from helpsift.operators.sizing import is_small
from helpsift.sources import files

WriteMode = Literal["overwrite", "append", "error", "ignore"]

MONTH_COLUMNS = ("year", "month")
# Report stored inside a table's directory. Spark readers ignore file names with a leading underscore.
REPORT_FILE = "_report.json"

# RFC 4180 quoting. Preserve leading and trailing whitespace, which Spark's writer trims by default.
CSV_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_table(df: DataFrame, path: str, mode: WriteMode = "overwrite") -> DataFrame:
    """Write a DataFrame as Parquet and return the stored table."""
    if mode not in get_args(WriteMode):
        raise InputError(
            f"write mode must be one of {get_args(WriteMode)}, not {mode!r}"
        )
    df.write.mode(mode).parquet(path)
    reader = df.sparkSession.read
    return (reader if mode == "ignore" else reader.schema(df.schema)).parquet(path)


def write_by_month(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the path with Parquet partitioned by year and month, and return the stored table.

    Rebalancing produces a few well-sized files per month while splitting skewed months across tasks.
    """
    spark = df.sparkSession
    if is_small(df):
        partitioned_df = df.repartition(
            spark.sparkContext.defaultParallelism, *MONTH_COLUMNS
        )
    else:
        partitioned_df = df.hint("rebalance", *MONTH_COLUMNS)
    writer = partitioned_df.write.mode("overwrite").option(
        "partitionOverwriteMode", "static"
    )
    writer.partitionBy(*MONTH_COLUMNS).parquet(path)
    return spark.read.schema(df.schema).parquet(path).to(df.schema.toNullable())


def write_csv(df: DataFrame, path: str, single_file: bool = True) -> DataFrame:
    """Write CSV with a header, preserving row order, and return the output read back as a DataFrame.

    Part files are written in parallel. With ``single_file`` they are then concatenated on the file system, since
    ``coalesce(1)`` would run the whole computation in one task. Otherwise ``path`` is a directory of part files.
    """
    if single_file:
        _write_csv_file(df, path)
    else:
        df.write.mode("overwrite").options(**CSV_DIALECT).csv(path, header=True)
    return (
        df.sparkSession.read.schema(df.schema)
        .options(**CSV_DIALECT)
        .csv(path, header=True)
    )


def _write_csv_file(df: DataFrame, path: str) -> None:
    spark = df.sparkSession
    header = io.StringIO()
    csv.writer(header, lineterminator="\n").writerow(df.columns)
    with files.staging_folder(spark, path) as staging_dir:
        parts_dir = files.join_path(staging_dir, "parts")
        df.write.options(**CSV_DIALECT, lineSep="\n", compression="none").csv(parts_dir)
        part_files = sorted(
            files.glob_paths(spark, files.join_path(parts_dir, "part-*")),
            key=_part_sort_key,
        )
        header_file = files.join_path(parts_dir, "header")
        merged_file = files.join_path(parts_dir, "joined")
        files.write_text(spark, header_file, header.getvalue())
        files.concatenate(spark, [header_file, *part_files], merged_file)
        files.commit_file(spark, merged_file, path)


def _part_sort_key(path: str) -> tuple[int, int]:
    partition_id, file_index = re.search(
        r"/part-(\d+)-[^/]*c(\d+)\.csv$", path
    ).groups()
    return int(partition_id), int(file_index)
