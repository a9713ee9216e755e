"""SQL expressions for accessing Spark ML vectors without converting sparse vectors to dense."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_size,
    arrays_zip,
    coalesce,
    lit,
    sequence,
    size,
    unwrap_udt,
)


def vector_length(vector: Column) -> Column:
    """Return the number of dimensions of a sparse or dense vector."""
    vector_struct = unwrap_udt(vector)
    return coalesce(vector_struct["size"], array_size(vector_struct["values"]))


def stored_indices(sparse_vector: Column) -> Column:
    """Return the indices of a sparse vector's active entries in ascending order."""
    return unwrap_udt(sparse_vector)["indices"]


def stored_values(vector: Column) -> Column:
    """Return all values of a dense vector, or the values at ``stored_indices`` of a sparse vector."""
    return unwrap_udt(vector)["values"]


def stored_entries(vector: Column) -> Column:
    """Return the active entries of a sparse or dense vector as ``array<struct<index, value>>``."""
    values = stored_values(vector)
    indices = coalesce(stored_indices(vector), sequence(lit(0), size(values) - 1))
    return arrays_zip(indices.alias("index"), values.alias("value"))
