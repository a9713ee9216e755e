"""Synthetic corpora and reference implementations shared across tests."""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Hashable, Iterable, Sequence
from pathlib import Path
from typing import Any

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import frame

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "doc row spans count block rules fingerprint component terms listed tokens host path found start end _salt a.b"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "?!",
    "one",
    "Two words",
    "\ufeffÄÖ 東京 😀\u00a0x\x00y\x0bz",
    "x" * 30_000,
]


def prose(seed: int, length: int, vocabulary: int = 5000) -> list[str]:
    """Generate random words, some with accented characters."""
    rng = random.Random(seed)
    return [f"{rng.choice('wé')}{rng.randrange(vocabulary)}" for _ in range(length)]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a column for each of ``CONFLICTING_COLUMN_NAMES``, using the column name as its value."""
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES))


def documents(spark: SparkSession, rows: Iterable[Sequence[Any]]) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` rows and add the conflicting columns."""
    return with_conflicting_columns(frame(spark, "doc_id bigint, text string", rows))


def edge_case_rows(
    text: str, first_id: int = 9000
) -> list[tuple[int | None, str | None]]:
    """Return rows for ``EDGE_CASE_TEXTS``, plus ``text`` as a duplicated row and as a row with a null ID."""
    return [
        *enumerate(EDGE_CASE_TEXTS, first_id + 1),
        (first_id, text),
        (first_id, text),
        (None, text),
    ]


def read_table_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a Parquet table as tuples, without Spark."""
    rows = pq.read_table(
        Path(data_dir, f"{table_name}.parquet"), columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def count_tuples(df: DataFrame, *columns: str) -> Counter:
    """Count the occurrences of each combination of values in the given columns."""
    return Counter(map(tuple, df.select(*columns).collect()))


def ascii_lower(text: str | None) -> str:
    """Lowercase ASCII letters only."""
    return (text or "").encode().lower().decode()


def words(text: str | None) -> list[str]:
    """Tokenize text into runs of lowercased ASCII letters, digits and non-ASCII characters."""
    return WORD.findall(ascii_lower(text))


def windows(items: Sequence[str], length: int) -> list[tuple[str, ...]]:
    """Return all sliding windows (n-grams) of the given length."""
    return [
        tuple(items[start : start + length]) for start in range(len(items) - length + 1)
    ]


def smallest_reachable(
    nodes: Iterable[Hashable], edges: Iterable[tuple[Hashable, Hashable]]
) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components.update(dict.fromkeys(components[dst], components[src]))
    return {node: min(component) for node, component in components.items()}
