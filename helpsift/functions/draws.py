"""Deterministic, hash-based random values.

``rand()`` depends on partitioning and row order, so a task retry or a table rewrite could move rows
between the train and test sets. These values are derived from the row key instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64


def seeded_uniform(key: Column, seed: int, salt: str) -> Column:
    """Hash the key and seed to a uniform value in [0, 1). Different salts give independent values."""
    key_hash = xxhash64(lit(f"{salt}:{seed}"), key.cast("string"))
    return shiftrightunsigned(key_hash, 11) / float(1 << 53)
