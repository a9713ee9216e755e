"""Skew-aware many-to-one lookup join used by all enrichment steps."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import lru_cache
from typing import Literal

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import AtomicType

from helpsift.functions.names import named, get_existing_columns
from helpsift.operators.sizing import (
    can_broadcast,
    sample_for_skew_detection,
    get_source_bytes,
)
from helpsift.sources.records import records_to_dataframe

# Row identifier columns, hashed to assign a salt to each row of a hot key.
ROW_KEYS = ("review_id", "line_no")

# A key is hot if it exceeds this fraction of the average rows per task. Salt buckets target half that size.
HOT_KEY_TASK_FRACTION = 0.5


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: Literal["left", "inner"] = "left",
    *,
    nulls_match: bool = False,
    probe: DataFrame | None = None,
    probe_weight: str | None = None,
) -> DataFrame:
    """Enrich ``rows`` with the non-key columns of ``lookup_df``, which must have at most one row per join key.

    The lookup table is broadcast if it fits the session's broadcast threshold. Otherwise a shuffle join
    is used, with hot keys salted across several tasks and their lookup rows replicated for each salt.

    ``probe`` replaces ``rows`` for skew detection when ``rows`` is expensive to compute.
    ``probe_weight`` names a column holding the number of rows that each probe row represents.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    aliases = {key: f"_lookup_{key}" for key in join_keys}
    lookup_df = lookup_df.withColumnsRenamed(aliases)
    key_pairs = [(col(key), col(alias)) for key, alias in aliases.items()]
    conditions = [
        left.eqNullSafe(right) if nulls_match else left == right
        for left, right in key_pairs
    ]
    if can_broadcast(lookup_df):
        return rows.join(broadcast(lookup_df), conditions, how).drop(*aliases.values())

    # Cast keys to a common type, since equal values of different types can hash differently.
    key_types = {key: rows.schema[key].dataType for key in join_keys}
    probe = sample_for_skew_detection(rows) if probe is None else probe
    salt_counts = compute_salt_counts(
        probe, [col(key).try_cast(key_types[key]) for key in join_keys], probe_weight
    )
    if salt_counts:
        hot_key_records = (
            {"_key_hash": key_hash, "_pieces": count}
            for key_hash, count in salt_counts.items()
        )
        hot_keys_df = records_to_dataframe(
            rows.sparkSession, hot_key_records, "_key_hash bigint, _pieces int"
        )
        lookup_keys = [col(aliases[key]).try_cast(key_types[key]) for key in join_keys]
        num_salts = coalesce("_pieces", lit(1))
        row_salt = pmod(_row_hash(rows), num_salts).cast("int")
        all_salts = explode(sequence(lit(0), num_salts - 1))
        rows = _add_salt(rows, join_keys, hot_keys_df, row_salt.alias("_salt"))
        lookup_df = _add_salt(
            lookup_df, lookup_keys, hot_keys_df, all_salts.alias("_lookup_salt")
        )
        conditions.append(col("_salt") == col("_lookup_salt"))
    return rows.join(lookup_df, conditions, how).drop(
        *aliases.values(), "_salt", "_lookup_salt"
    )


def compute_salt_counts(
    rows: DataFrame, keys: Sequence[Column], weight_col: str | None = None
) -> dict[int, int]:
    """Return a mapping from each hot key's hash to its number of salt buckets.

    Key frequencies sum to one, so the number of hot keys is at most twice the shuffle partition count.
    Key counts are cached for later joins on the same table and key; they only affect partitioning.
    """
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    max_hot_keys = math.ceil(num_partitions / HOT_KEY_TASK_FRACTION)
    hashed_df = rows.withColumn("key_hash", xxhash64(*keys))
    counts_df = hashed_df.rollup("key_hash").agg(
        (F.sum(weight_col) if weight_col else F.count("*")).alias("count")
    )
    top_counts = dict(
        _collect_cached(
            _QueryCacheKey(
                counts_df.orderBy(desc("count"), "key_hash").limit(max_hot_keys + 1)
            )
        )
    )
    threshold = max(top_counts.pop(None, 0) / max_hot_keys, 1)
    return {
        key_hash: math.ceil(2 * count / threshold)
        for key_hash, count in top_counts.items()
        if count > threshold
    }


class _QueryCacheKey:
    """Cache key that compares DataFrames by logical plan and source size."""

    def __init__(self, df: DataFrame):
        self.frame = df
        self._identity = df.semanticHash(), get_source_bytes(df)

    def __hash__(self) -> int:
        return hash(self._identity)

    def __eq__(self, other: object) -> bool:
        return (
            isinstance(other, _QueryCacheKey)
            and self._identity == other._identity
            and self.frame.sameSemantics(other.frame)
        )


@lru_cache(maxsize=32)
def _collect_cached(query: _QueryCacheKey) -> list[Row]:
    return query.frame.collect()


def _add_salt(
    df: DataFrame, keys: Sequence[Column | str], hot_keys_df: DataFrame, salt: Column
) -> DataFrame:
    joined_df = df.join(
        broadcast(hot_keys_df), xxhash64(*keys) == col("_key_hash"), "left"
    )
    return joined_df.select("*", salt).drop(*hot_keys_df.columns)


def _row_hash(rows: DataFrame) -> Column:
    """Return a row hash that is stable across task retries, so each row keeps its salt."""
    if keys := get_existing_columns(rows, ROW_KEYS):
        return xxhash64(*keys)
    # Only the input partition ID can spread exact duplicates, but using it blocks predicate pushdown.
    atomic_cols = [
        field.name for field in rows.schema if isinstance(field.dataType, AtomicType)
    ]
    return xxhash64(
        *map(named, get_existing_columns(rows, ["id"]) or atomic_cols),
        spark_partition_id(),
    )
