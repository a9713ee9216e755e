"""Exact running totals, ranks and quantiles without sorting an entire group in one task.

A window over ``partitionBy(group)`` processes each group in a single task, and Spark's exact
``percentile`` holds all of a group's distinct values in memory. Neither scales to skewed data, such
as a category or model with a third of the rows. This module range-partitions the rows evenly instead,
sums each partition independently, and exchanges only the subtotals between partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    floor,
    lit,
    posexplode,
    sort_array,
    spark_partition_id,
    sqrt,
    struct,
    try_divide,
    when,
)

from helpsift.sources.scratch import materialize

_RANGE_ID_COLUMN = "_range"
_GLOBAL_GROUP_COLUMN = "_everything"


def with_running_totals(
    df: DataFrame,
    order_by: Sequence[Column | str],
    sum_cols: Sequence[str],
    groups: Sequence[str] = (),
) -> DataFrame:
    """Add the inclusive cumulative sum ``running_<c>`` and the group sum ``total_<c>`` for each c in ``sum_cols``.

    ``order_by`` must be unique within a group: aggregate ties first, or append a key as a tiebreaker.
    """
    if not groups:
        df = df.withColumn(_GLOBAL_GROUP_COLUMN, lit(0))
        groups = [_GLOBAL_GROUP_COLUMN]
    # Range boundaries are sampled, so materialize the result to give both reads the same partitioning.
    partitioned_df = materialize(
        df.repartitionByRange(*groups, *order_by).withColumn(
            _RANGE_ID_COLUMN, spark_partition_id()
        ),
        "ranges",
    )
    num_partitions = len(partitioned_df.inputFiles())

    keys = [_RANGE_ID_COLUMN, *groups]
    partition_window = Window.partitionBy(*keys).orderBy(*order_by)
    windows = {
        "running": partition_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        ),
        "total": partition_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        ),
    }
    local_totals = {
        f"{prefix}_{name}": F.sum(name).over(window)
        for name in sum_cols
        for prefix, window in windows.items()
    }
    if num_partitions <= 1:
        return partitioned_df.withColumns(local_totals).drop(
            _RANGE_ID_COLUMN, _GLOBAL_GROUP_COLUMN
        )

    # Assign one task per range; hash partitioning would overload some tasks and leave others empty.
    local_totals_df = partitioned_df.repartitionById(
        num_partitions, _RANGE_ID_COLUMN
    ).withColumns(local_totals)
    offsets_df = _compute_partition_offsets(partitioned_df, sum_cols, groups)
    joined_df = local_totals_df.join(
        broadcast(offsets_df),
        [col(key).eqNullSafe(col(f"_carry_{key}")) for key in keys],
        "left",
    )
    adjusted_totals = {}
    for name in sum_cols:
        adjusted_totals[f"running_{name}"] = coalesce(
            f"_carry_before_{name}", lit(0)
        ) + col(f"running_{name}")
        adjusted_totals[f"total_{name}"] = coalesce(
            f"_carry_total_{name}", f"total_{name}"
        )
    return joined_df.withColumns(adjusted_totals).drop(
        _RANGE_ID_COLUMN, _GLOBAL_GROUP_COLUMN, *offsets_df.columns
    )


def _compute_partition_offsets(
    partitioned_df: DataFrame, sum_cols: Sequence[str], groups: Sequence[str]
) -> DataFrame:
    """Compute prefix-sum offsets and totals for groups that span multiple range partitions.

    Only a partition's first and last groups can cross a boundary, so there are at most two rows per partition.
    """
    subtotals_df = partitioned_df.groupBy(_RANGE_ID_COLUMN, *groups).agg(
        *(F.sum(name).alias(name) for name in sum_cols)
    )
    group_window = Window.partitionBy(*groups).orderBy(_RANGE_ID_COLUMN)
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    unbounded_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return subtotals_df.select(
        *(col(key).alias(f"_carry_{key}") for key in (_RANGE_ID_COLUMN, *groups)),
        *(
            F.sum(name).over(preceding_window).alias(f"_carry_before_{name}")
            for name in sum_cols
        ),
        *(
            F.sum(name).over(unbounded_window).alias(f"_carry_total_{name}")
            for name in sum_cols
        ),
        F.count("*").over(unbounded_window).alias("_carry_ranges"),
    ).filter(col("_carry_ranges") > 1)


def with_position(
    df: DataFrame, order_by: Sequence[Column | str], groups: Sequence[str] = ()
) -> DataFrame:
    """Add ``position``, the 1-based row number within each group, and ``group_size``."""
    numbered_df = with_running_totals(
        df.withColumn("_one", lit(1)), order_by, ["_one"], groups
    )
    return numbered_df.withColumnsRenamed(
        {"running__one": "position", "total__one": "group_size"}
    ).drop("_one")


def compute_cumulative_distribution(
    df: DataFrame,
    value_col: str,
    groups: Sequence[str] = (),
    weight_col: str | None = None,
) -> DataFrame:
    """Compute the cumulative distribution of a column, with nulls sorted first.

    Returns one row per group and distinct ``value``, with ``row_count``, ``cumulative_count``, and the group's
    ``total_count``, ``total_nulls`` and ``total_sum``. ``weight_col`` holds the number of rows that each
    input row represents. Group the result again to apply the aggregates below, which ignore nulls.
    """
    count = col("count")
    numeric_value = col("value").cast("double")
    grouped = df.groupBy(*groups, col(value_col).alias("value"))
    counts_df = grouped.agg(
        (F.sum(weight_col) if weight_col else F.count("*")).alias("count")
    ).withColumns(
        {
            "nulls": when(numeric_value.isNull(), count).otherwise(0),
            "sum": coalesce(numeric_value * count, lit(0.0)),
        }
    )
    totals_df = with_running_totals(
        counts_df, ["value"], ["count", "nulls", "sum"], groups
    )
    renamed_df = totals_df.withColumnsRenamed(
        {"count": "row_count", "running_count": "cumulative_count"}
    )
    return renamed_df.drop("nulls", "running_nulls", "sum", "running_sum")


def lower_median() -> Column:
    """Aggregate a cumulative distribution to its lower median, the value at rank ceil(n/2)."""
    return _value_at_rank(ceil(_non_null_count() / 2))


def quantile(share: float) -> Column:
    """Aggregate a cumulative distribution to a quantile, interpolated at the 0-based position share * (n-1)."""
    position = share * (_non_null_count() - 1)
    lower = _value_at_rank(floor(position) + 1)
    upper = _value_at_rank(ceil(position) + 1)
    return lower + (upper - lower) * F.max(position - floor(position))


def mean() -> Column:
    """Aggregate a cumulative distribution to its mean."""
    return F.max(try_divide("total_sum", _non_null_count()))


def sample_stddev() -> Column:
    """Aggregate a cumulative distribution to its sample standard deviation; null for fewer than two values."""
    deviation = col("value") - try_divide("total_sum", _non_null_count())
    return sqrt(
        try_divide(
            F.sum(col("row_count") * deviation * deviation),
            F.max(_non_null_count()) - 1,
        )
    )


def _non_null_count() -> Column:
    return col("total_count") - col("total_nulls")


def _value_at_rank(rank: Column) -> Column:
    return F.min(
        when(col("cumulative_count") - col("total_nulls") >= rank, col("value"))
    )


def with_ranking(small_df: DataFrame, order_by: Sequence[Column]) -> DataFrame:
    """Add a 1-based ``ranking`` by ascending sort keys. For bounded inputs only, such as a top ten or feature list."""
    sort_keys = [key.alias(f"key_{index}") for index, key in enumerate(order_by)]
    entries = sort_array(
        collect_list(struct(*sort_keys, struct(*small_df.columns).alias("row")))
    )
    numbered_df = small_df.agg(entries.alias("entries")).select(
        posexplode("entries").alias("index", "entry")
    )
    return numbered_df.select("entry.row.*", (col("index") + 1).alias("ranking"))
