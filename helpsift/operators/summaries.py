"""Reporting helpers that compute multiple statistics in a single pass over the data."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import partial, reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    inline,
    lit,
    stddev,
    struct,
    when,
)

from helpsift.functions.names import named
from helpsift.operators import ordered

Rows = Iterable[Mapping[str, Any]]

# Aggregates over a cumulative distribution. Quantiles are interpolated; the lower median is an observed value.
EXACT_STATISTICS = {
    "value_count": partial(F.sum, "row_count"),
    "mean_value": ordered.mean,
    "std_value": ordered.sample_stddev,
    "min_value": partial(F.min, "value"),
    "q25": partial(ordered.quantile, 0.25),
    "median": partial(ordered.quantile, 0.5),
    "q75": partial(ordered.quantile, 0.75),
    "q90": partial(ordered.quantile, 0.9),
    "max_value": partial(F.max, "value"),
    "lower_median": ordered.lower_median,
}


def stack_rows(rows: Rows) -> Column:
    """Return a generator expression that emits one row per mapping of column names to expressions or literals."""
    return inline(_to_struct_array(rows))


def stack_aggregates(
    df: DataFrame, rows: Rows, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute rows of aggregates, specified as in ``stack_rows``, in a single pass.

    Without ``group_cols``, the rows are returned even for an empty input.
    """
    return (
        df.groupBy(*group_cols)
        .agg(_to_struct_array(rows).alias("_rows"))
        .select(*group_cols, inline("_rows"))
    )


def union_with_side(**named_dfs: DataFrame) -> DataFrame:
    """Union the DataFrames, tagging each with its keyword name in a leading ``side`` column."""
    tagged_dfs = (
        df.select(lit(name).alias("side"), "*") for name, df in named_dfs.items()
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged_dfs
    )


def unpivot_numeric_columns(
    df: DataFrame, columns: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric columns into ``column_name`` and ``value``, dropping null and NaN values."""
    unpivot_expr = stack_rows(
        {"column_name": name, "value": named(name).cast("double")} for name in columns
    )
    return df.select(*id_cols, unpivot_expr).dropna(subset=["value"])


def describe(
    df: DataFrame, columns: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute the count, mean, sample standard deviation, minimum and maximum of each column."""

    def build_aggregates(name: str) -> dict:
        value = named(name).cast("double")
        return {
            "column_name": name,
            "value_count": count(value),
            "mean_value": avg(value),
            "std_value": stddev(value),
            "min_value": F.min(value),
            "max_value": F.max(value),
        }

    return stack_aggregates(df, map(build_aggregates, columns), group_cols)


def compute_exact_summary(
    df: DataFrame,
    columns: Sequence[str],
    group_cols: Sequence[str] = (),
    weight: str | None = None,
    statistics: Iterable[str] = tuple(EXACT_STATISTICS),
) -> DataFrame:
    """Compute the selected ``EXACT_STATISTICS`` per group and column. Combinations with no values are omitted."""
    keys = [*group_cols, "column_name"]
    unpivoted_df = unpivot_numeric_columns(
        df, columns, [*group_cols, weight] if weight else group_cols
    )
    cumulative_df = ordered.compute_cumulative_distribution(
        unpivoted_df, "value", keys, weight
    )
    return cumulative_df.groupBy(*keys).agg(
        *(EXACT_STATISTICS[name]().alias(name) for name in statistics)
    )


def get_summary_value(column: str, **filters: Any) -> Column:
    """Return an aggregate that extracts ``column`` from the single long-format summary row matching ``filters``."""
    return F.max(
        when(
            struct(*filters) == struct(*(lit(v).alias(k) for k, v in filters.items())),
            col(column),
        )
    )


def row_weight(weight: str | None) -> Column:
    """Return each row's frequency weight: the named column, or 1 if none is given."""
    return col(weight) if weight else lit(1)


def _to_struct_array(rows: Rows) -> Column:
    return array(
        *(
            struct(*(lit(value).alias(name) for name, value in row.items()))
            for row in rows
        )
    )
