"""Per-row array operations that avoid an explode and the shuffle needed to regroup."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    coalesce,
    concat_ws,
    get,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark otherwise re-evaluates an expression referenced inside a lambda for every array element.
    """
    return transform(F.array(value), lambda bound_value: body(bound_value))[0]


def array_indices(array: Column) -> Column:
    """Return the zero-based indices of an array."""
    return transform(array, lambda _, index: index)


def array_sum(array: Column, data_type: str = "double") -> Column:
    """Sum the non-null elements from left to right."""
    return aggregate(
        array_compact(array), lit(0).cast(data_type), lambda acc, value: acc + value
    )


def running(
    numbers: Column, combine: Callable[[Column, Column], Column], data_type: str = "int"
) -> Column:
    """Compute a prefix scan, such as a cumulative sum or maximum, in O(n log n) by doubling the offset each pass."""

    def scan_step(acc: Column, offset: Column) -> Column:
        return transform(
            acc,
            lambda value, i: when(
                i >= offset, combine(get(acc, i - offset), value)
            ).otherwise(value),
        )

    def scan(array: Column) -> Column:
        offsets = F.filter(
            lit([1 << power for power in range(31)]),
            lambda offset: offset < size(array),
        )
        return aggregate(offsets, array.cast(f"array<{data_type}>"), scan_step)

    return let(numbers, scan)


def count_where(array: Column, predicate: Callable[[Column], Column]) -> Column:
    """Count the elements that satisfy the predicate."""
    return size(F.filter(array, predicate))


def filter_by_non_null(array: Column, values: Column) -> Column:
    """Keep the elements whose corresponding entry in ``values``, an array of the same length, is not null."""
    return array_compact(
        zip_with(array, values, lambda element, value: when(value.isNotNull(), element))
    )


def term_counts(tokens: Column) -> Column:
    """Return each distinct token and its frequency as ``array<struct<term, term_count>>``."""

    def run_length_encode(sorted_tokens: Column) -> Column:
        def build_term_counts(run_starts: Column) -> Column:
            return transform(
                run_starts,
                lambda start, run_index: struct(
                    get(sorted_tokens, start).alias("term"),
                    (
                        coalesce(get(run_starts, run_index + 1), size(sorted_tokens))
                        - start
                    ).alias("term_count"),
                ),
            )

        def is_run_start(index: Column) -> Column:
            return ~get(sorted_tokens, index).eqNullSafe(get(sorted_tokens, index - 1))

        return let(
            F.filter(array_indices(sorted_tokens), is_run_start), build_term_counts
        )

    return let(sort_array(tokens), run_length_encode)


def bigrams(tokens: Column) -> Column:
    """Return each pair of adjacent tokens, joined by a space."""

    def build_bigrams(bound_tokens: Column) -> Column:
        next_tokens = F.slice(bound_tokens, 2, size(bound_tokens))
        return transform(
            next_tokens,
            lambda token, index: concat_ws(" ", get(bound_tokens, index), token),
        )

    return let(tokens, build_bigrams)
