"""Small helpers for building inputs and reading outputs."""

from __future__ import annotations

import csv
import io
import json
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from pathlib import Path
from typing import Any

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from helpsift.plans.tables import Tables
from helpsift.sources.records import records_to_dataframe


def frame(spark: SparkSession, schema: str, rows: Iterable[Sequence[Any]]) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema."""
    column_names = StructType.fromDDL(schema).names
    return records_to_dataframe(
        spark, (dict(zip(column_names, row, strict=True)) for row in rows), schema
    )


def write_parquet(df: DataFrame, path: Path) -> str:
    """Write a DataFrame as Parquet and return the path."""
    df.write.mode("overwrite").parquet(str(path))
    return str(path)


def records(df: DataFrame) -> list[dict[str, Any]]:
    """Collect all rows as dicts."""
    return df.toArrow().to_pylist()


def table(df: DataFrame, *key_columns: str) -> pd.DataFrame:
    """Convert to a pandas DataFrame, indexed and sorted by the key columns if any are given."""
    pdf = df.toArrow().to_pandas()
    return (
        pdf.set_index(list(key_columns), verify_integrity=True).sort_index()
        if key_columns
        else pdf
    )


def evaluate_expression(
    spark: SparkSession,
    expression: Column,
    values: Sequence[Any],
    data_type: str = "string",
) -> list[Any]:
    """Evaluate an expression on the ``value`` column and return the results in input order."""
    input_df = frame(spark, f"position int, value {data_type}", enumerate(values))
    return [
        row["result"]
        for row in records(
            input_df.orderBy("position").select(expression.alias("result"))
        )
    ]


def read_json(path: Path) -> dict[str, Any]:
    """Read a JSON file into a dict."""
    return json.loads(path.read_text())


def read_csv(path: Path) -> list[list[str]]:
    """Read rows from a CSV file, or from a directory's part files in name order, keeping a single header."""
    if path.is_dir():
        parts = [read_csv(part) for part in sorted(path.glob("part-*.csv"))]
        return [parts[0][0], *(row for part in parts for row in part[1:])]
    with path.open(newline="") as csv_file:
        return list(csv.reader(csv_file))


def physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan printed by ``explain``."""
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def roc_auc(labels: Iterable[int], scores: Iterable[float]) -> float:
    """Compute ROC AUC by comparing the scores of every positive-negative pair."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return float(
        (np.sign(scores[labels == 1, None] - scores[labels == 0]).mean() + 1) / 2
    )


def write_jsonl(tables: Tables, table_name: str, output_dir: Path) -> str:
    """Write a table of raw lines as a JSON Lines file and return its path."""
    path = output_dir / f"{table_name}.jsonl"
    path.write_text(
        "".join(f"{line}\n" for line in table(tables.read(table_name), "line_no").line),
        encoding="utf-8",
    )
    return str(path)
