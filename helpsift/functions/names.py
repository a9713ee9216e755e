"""Helpers for referencing columns whose names are only known at runtime."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit


def named(column_name: str) -> Column:
    """Reference a top-level column by its exact name, escaping dots and backticks."""
    return col("`" + column_name.replace("`", "``") + "`")


def get_existing_columns(df: DataFrame, names: Iterable[str | None]) -> list[str]:
    """Return the names that exist as columns in ``df``, deduplicated and in input order."""
    columns = set(df.columns)
    return [name for name in dict.fromkeys(names) if name in columns]


def any_null(names: Iterable[str]) -> Column:
    """Return a condition that is true when any of the columns is null."""
    return reduce(operator.or_, (named(name).isNull() for name in names), lit(False))
