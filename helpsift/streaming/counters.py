"""Per-key counts in Parquet, with exactly-once upserts from streaming micro-batches.

Plain Parquet has no MERGE, so the table is never updated in place. Each batch is written to a directory that
the table does not currently reference, and is committed by writing a marker to ``_batches``. Commit markers
list the table's parts and are immutable, so the file system does not need to support atomic renames.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from helpsift.operators.sizing import is_small
from helpsift.errors import InputError
from helpsift.sources.files import join_path, exists, glob_paths
from helpsift.sources.records import Record, read_record, write_record
from helpsift.sources.sinks import write_table

# Compaction interval for large tables. Between compactions, each batch is stored as a separate delta.
BATCHES_PER_REWRITE = 16

_MARKERS = "_batches"


def upsert_counts(
    counts: DataFrame, keys: Sequence[str], path: str, batch_id: int
) -> None:
    """Upsert a batch's counts (one row per key), incrementing existing keys and inserting new ones.

    Batch IDs start at 0. Already committed batches are skipped, and a missing previous batch raises ``InputError``.
    """
    spark = counts.sparkSession
    if exists(spark, _marker_path(path, batch_id)):
        return
    last_commit = (
        read_record(spark, _marker_path(path, batch_id - 1))
        if batch_id
        else {"generation": 0, "parts": []}
    )
    if last_commit is None:
        raise InputError(
            f"{path} has lost the marker of batch {batch_id - 1}; going on would discard its counts"
        )
    generation = last_commit["generation"]
    parts = last_commit["parts"]
    if parts:
        existing_counts = _read_parts(spark, path, last_commit)
        if len(parts) >= BATCHES_PER_REWRITE or is_small(existing_counts):
            counts = _sum_by_key(existing_counts.unionByName(counts), keys)
            generation = generation + 1
            parts = []

    # Generations alternate between two directories to keep the previous one readable while bounding storage.
    part = join_path("ab"[generation % 2], str(len(parts)))
    write_table(counts, join_path(path, part))
    new_commit = {
        "batch_id": batch_id,
        "generation": generation,
        "parts": [*parts, part],
        "keys": list(keys),
    }
    write_record(
        spark,
        _marker_path(path, batch_id),
        new_commit | {"schema": counts.schema.toDDL()},
    )


def read_counts(spark: SparkSession, path: str) -> DataFrame | None:
    """Read one row of counts per key as of the latest committed batch, or return None if there are no commits."""
    marker_dirs_desc = reversed(glob_paths(spark, join_path(path, _MARKERS, "*")))
    markers = next(
        filter(
            None,
            (
                glob_paths(spark, join_path(marker_dir, "*.json"))
                for marker_dir in marker_dirs_desc
            ),
        ),
        None,
    )
    if markers is None:
        return None
    last_commit = read_record(spark, markers[-1])
    counts = _read_parts(spark, path, last_commit)
    return (
        counts
        if len(last_commit["parts"]) == 1
        else _sum_by_key(counts, last_commit["keys"])
    )


def _marker_path(path: str, batch_id: int) -> str:
    """Return a batch's marker path. Storing 1,000 per directory avoids a full listing to find the latest."""
    return join_path(path, _MARKERS, f"{batch_id // 1000:09d}", f"{batch_id:012d}.json")


def _read_parts(spark: SparkSession, path: str, current: Record) -> DataFrame:
    return spark.read.schema(current["schema"]).parquet(
        *(join_path(path, part) for part in current["parts"])
    )


def _sum_by_key(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    return counts.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in counts.columns if name not in keys)
    )
