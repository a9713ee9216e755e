"""Size checks for choosing between broadcast and shuffle. They read file sizes without triggering a Spark job."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

MEBIBYTE = 1 << 20

# Inputs up to this size fit easily in a single task.
SMALL_BYTES = 64 * MEBIBYTE
# Below this size, shuffle overhead outweighs the gain in parallelism.
TINY_BYTES = MEBIBYTE // 4
# Target sample size for estimating hot key frequencies.
KEY_SAMPLE_BYTES = 256 * MEBIBYTE
# Spark reports Long.MaxValue for a source of unknown size.
UNKNOWN_BYTES = (1 << 63) - 1


def get_source_bytes(df: DataFrame) -> int:
    """Return the total stored size, in bytes, of a DataFrame's distinct source tables."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    sources = (leaves.apply(index) for index in range(leaves.size()))
    return sum(
        {
            source.semanticHash(): int(str(source.stats().sizeInBytes()))
            for source in sources
        }.values()
    )


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's broadcast threshold in bytes; negative if broadcasting is disabled."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** " kmgtp".index(unit or " ")


def can_broadcast(lookup_df: DataFrame) -> bool:
    """Return whether a DataFrame's sources fit within the broadcast threshold.

    Assumes that the DataFrame only filters, projects or aggregates its sources.
    """
    return get_source_bytes(lookup_df) <= get_broadcast_threshold(
        lookup_df.sparkSession
    )


def is_small(df: DataFrame) -> bool:
    """Return whether a DataFrame's combined sources fit in a single task."""
    return get_source_bytes(df) <= SMALL_BYTES


def spread(df: DataFrame) -> DataFrame:
    """Repartition a small input to run expensive per-row work on all cores. Tiny and large inputs are unchanged."""
    if TINY_BYTES < get_source_bytes(df) <= SMALL_BYTES:
        return df.repartition(df.sparkSession.sparkContext.defaultParallelism)
    return df


def sample_for_skew_detection(df: DataFrame) -> DataFrame:
    """Return a sample large enough to detect hot keys. It affects only partitioning, never results."""
    size_bytes = get_source_bytes(df)
    return (
        df.sample(KEY_SAMPLE_BYTES / size_bytes, seed=0)
        if KEY_SAMPLE_BYTES < size_bytes < UNKNOWN_BYTES
        else df
    )
