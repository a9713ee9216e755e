"""UTC date and time fields, computed from epoch seconds so they are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    pmod,
    substring_index,
    timestamp_seconds,
    unix_seconds,
    when,
)

# First millisecond of the year 1 and last millisecond of the year 9999.
EARLIEST_MILLIS = -62_135_596_800_000
LATEST_MILLIS = 253_402_300_799_999


def timestamp_from_millis(millis: Column) -> Column:
    """Convert epoch milliseconds to a timestamp floored to seconds, or null outside the years 1 to 9999."""
    return when(
        millis.between(EARLIEST_MILLIS, LATEST_MILLIS),
        timestamp_seconds(floor(millis / 1000)),
    )


def utc_day_number(timestamp: Column) -> Column:
    """Return the number of days from 1970-01-01 to the timestamp's UTC date."""
    return floor(unix_seconds(timestamp) / 86_400).cast("int")


def utc_date(timestamp: Column) -> Column:
    """Return the timestamp's UTC date."""
    return date_from_unix_date(utc_day_number(timestamp))


def utc_hour(timestamp: Column) -> Column:
    """Return the timestamp's UTC hour, from 0 to 23."""
    return pmod(floor(unix_seconds(timestamp) / 3_600), lit(24)).cast("int")


def utc_month_label(timestamp: Column) -> Column:
    """Format the timestamp's UTC month as 'YYYY-MM'."""
    return substring_index(utc_date(timestamp).cast("string"), "-", 2)
