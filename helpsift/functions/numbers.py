"""Null-safe arithmetic and lenient number parsing that behave the same with ANSI mode on or off."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    exp,
    floor,
    lit,
    log1p,
    regexp_extract,
    regexp_replace,
    try_divide,
    when,
)

# Matches a plain decimal number. Spark's cast alone would also accept 'NaN', 'Infinity' and '5d'.
NUMBER_PATTERN = r"^\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)\s*$"


def to_indicator(condition: Column) -> Column:
    """Return 1 when the condition is true, and 0 when it is false or null."""
    return when(condition, 1).otherwise(0)


def safe_divide(
    numerator: Column | str, denominator: Column | str, default: float | None = 0.0
) -> Column:
    """Divide two columns, returning ``default`` on null input or division by zero."""
    quotient = try_divide(numerator, denominator)
    return quotient if default is None else coalesce(quotient, lit(default))


def percentage(part: Column, whole: Column, default: float | None = 0.0) -> Column:
    """Return ``part`` as a percentage of ``whole``, or ``default`` on null input or division by zero."""
    return safe_divide(100.0 * part, whole, default)


def total(values: Column | str) -> Column:
    """Return the aggregate sum, or 0 instead of null for empty or all-null input."""
    return coalesce(F.sum(values), lit(0))


def sigmoid(margin: Column) -> Column:
    """Apply the logistic function. Extreme margins saturate at 0 and 1."""
    return 1.0 / (1.0 + exp(-margin))


def positive_log1p(value: Column, default: float | None = 0.0) -> Column:
    """Return ln(1 + value) for positive values, and ``default`` otherwise."""
    return when(value > 0, log1p(value)).otherwise(lit(default))


def parse_price(text: Column) -> Column:
    """Parse a price from its digits and dots: '$1,299.00' gives 1299; a range, dash or empty string gives null."""
    return _finite_or_null(regexp_replace(text, "[^0-9.]", "").try_cast("double"))


def parse_number(text: Column) -> Column:
    """Parse a decimal number as a double, returning null for invalid input."""
    return _finite_or_null(regexp_extract(text, NUMBER_PATTERN, 1).try_cast("double"))


def parse_whole_number(text: Column, data_type: str = "bigint") -> Column:
    """Parse and floor a decimal number, returning null if it is invalid or overflows ``data_type``."""
    return floor(
        regexp_extract(text, NUMBER_PATTERN, 1).try_cast("decimal(38,18)")
    ).try_cast(data_type)


def _finite_or_null(value: Column) -> Column:
    return when(F.abs(value) < float("inf"), value)
