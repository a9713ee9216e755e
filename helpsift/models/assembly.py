"""Assemble columns into a single feature vector for Spark ML models."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from typing import Literal, get_args

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, lit

from helpsift.errors import CheckFailed, InputError
from helpsift.functions.names import any_null, named, get_existing_columns
from helpsift.functions.vectors import vector_length
from helpsift.operators.columns import with_missing_columns

log = logging.getLogger("helpsift")

FEATURES = "features"

NullPolicy = Literal["skip", "keep", "zero", "fail"]


def assemble_numeric_features(
    df: DataFrame, columns: Sequence[str], on_null: NullPolicy = "zero"
) -> DataFrame:
    """Assemble the columns into a dense ``features`` vector. Missing columns default to 0.

    ``on_null`` controls null handling: skip the row, keep it with NaN, fill with zero, or fail the job.
    """
    if on_null not in get_args(NullPolicy):
        raise InputError(
            f"the null policy must be one of {get_args(NullPolicy)}, not {on_null!r}"
        )
    df = with_missing_columns(df, columns, "double", 0.0)
    if on_null == "fail" and (null_row_count := count_rows_with_nulls(df, columns)):
        raise CheckFailed(
            f"{null_row_count} rows have a null in one of {list(columns)}"
        )
    if on_null == "skip":
        df = df.filter(~any_null(columns))
    fill_value = lit(float("nan") if on_null == "keep" else 0.0)
    values = array(
        *(coalesce(named(name).cast("double"), fill_value) for name in columns)
    )
    return with_vector_size_metadata(
        df.withColumn(FEATURES, array_to_vector(values)), FEATURES, len(columns)
    )


def count_rows_with_nulls(df: DataFrame, columns: Sequence[str]) -> int:
    """Count the rows with a null in any of the given columns, ignoring columns missing from the DataFrame."""
    return df.filter(any_null(get_existing_columns(df, columns))).count()


def with_vector_size_metadata(df: DataFrame, vector_col: str, size: int) -> DataFrame:
    """Replace a vector column's metadata with just its size.

    Spark ML stores a named attribute for every dimension and serializes that metadata with every task.
    """
    return df.withMetadata(vector_col, {"ml_attr": {"num_attrs": size}})


def get_vector_size(df: DataFrame, vector_col: str = FEATURES) -> int:
    """Return a vector column's size from its metadata, falling back to its first non-null value, then to 0."""
    metadata_size = df.schema[vector_col].metadata.get("ml_attr", {}).get("num_attrs")
    if metadata_size:
        return metadata_size
    first_row = (
        df.select(vector_length(col(vector_col)).alias("length")).dropna().first()
    )
    return first_row[0] if first_row else 0


def check_feature_count(actual: int, expected: int, force: bool = False) -> None:
    """Raise ``CheckFailed`` on a feature count mismatch; with ``force``, log a warning instead."""
    if actual == expected:
        return
    message = f"the input has {actual} features where {expected} are expected"
    if not force:
        raise CheckFailed(f"{message}; force the run to go on regardless")
    log.warning("%s; going on as forced", message)
