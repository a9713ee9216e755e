"""Shared helpers for corpus operators: table reads, document keys and materialization of intermediate results."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, struct, xxhash64

from helpsift.session import session_settings
from helpsift.sources.files import join_path
from helpsift.sources.scratch import materialize, temporary_table

_MAX_DOC_ID = (1 << 63) - 1
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(join_path(data_dir, f"{name}.parquet"))


def sanitize_text(column: str = "text") -> Column:
    """Cast a column to string, replacing nulls with an empty string and invalid UTF-8 sequences with U+FFFD."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def document_key() -> Column:
    """Build a non-null key that sorts documents by ``doc_id``, with null IDs last.

    Rows with the same ID and text share a key. Rows with different text get different keys, even if their
    IDs match or are both null.
    """
    doc_id = col("doc_id").cast("long")
    return struct(
        coalesce(doc_id, lit(_MAX_DOC_ID)).alias("id"),
        xxhash64(doc_id, sanitize_text()).alias("content"),
    )


def to_keyed_rows(docs: DataFrame) -> DataFrame:
    """Return the document key as ``doc``, with all input columns nested in a ``row`` struct to avoid name collisions."""
    return docs.select(document_key().alias("doc"), struct("*").alias("row"))


def join_by_document(
    rows: DataFrame, annotations: DataFrame, how: str = "left"
) -> DataFrame:
    """Join wide document rows to a narrow annotations table with at most one row per ``doc``.

    Annotations scale with the corpus, so they are never broadcast. A shuffle hash join avoids sorting the wide rows.
    """
    return rows.join(annotations.hint("shuffle_hash"), "doc", how)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Materialize a DataFrame in the shared scratch directory, with immediate cleanup of its shuffle files."""
    with session_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(df, name)


@contextmanager
def stored_briefly(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """Materialize a large intermediate result like ``stored``, and delete it when the context exits."""
    with ExitStack() as stack:
        with session_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
            table = stack.enter_context(temporary_table(df, name))
        yield table
