"""Strict parsing of individual JSON lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    concat,
    from_json,
    get,
    lit,
    map_entries,
    map_keys,
    regexp_replace,
    size,
    when,
)

from helpsift.functions.arrays import let

STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_STRING_BODY = r'(?:[^"\\]++|\\.)*+'
_KEY_OR_STRING = rf'("{_STRING_BODY}"\s*:)|("){_STRING_BODY}(")'


def parse_json_object(line: Column, fields: str = "") -> Column:
    """Parse the top-level ``fields`` (a DDL string) into a struct, or null if the line is not exactly one object.

    ``from_json`` ignores trailing content and returns partial results for truncated lines. To reject both,
    the line is wrapped in an array with a trailing sentinel and is valid only if the sentinel is parsed too.
    """
    schema = f"array<struct<{fields + ', ' if fields else ''}_end_of_line string>>"
    parsed = from_json(
        concat(lit("["), line, lit(',{"_end_of_line":""}]')), schema, STRICT_JSON
    )

    def extract_valid_object(pair: Column) -> Column:
        return when(
            (size(pair) == 2) & get(pair, 1)["_end_of_line"].isNotNull(), get(pair, 0)
        )

    return let(parsed, extract_valid_object)


def strip_string_values(json: Column) -> Column:
    """Shrink valid JSON by emptying its string values, preserving keys, types and nesting."""
    return regexp_replace(json, _KEY_OR_STRING, "$1$2$3")


def parse_object_members(json: Column) -> Column:
    """Parse a JSON object into ``array<struct<key, value>>`` with string values, keeping the last entry per key."""

    def deduplicate_keys(members: Column) -> Column:
        keys = map_keys(members)
        entries = map_entries(members)

        def is_last(entry: Column, index: Column) -> Column:
            return ~array_contains(F.slice(keys, index + 2, size(keys)), entry["key"])

        return when(size(array_distinct(keys)) == size(keys), entries).otherwise(
            F.filter(entries, is_last)
        )

    return let(from_json(json, "map<string,string>", STRICT_JSON), deduplicate_keys)


def parse_array_elements(json: Column) -> Column:
    """Parse a JSON array into an array of strings."""
    return from_json(json, "array<string>", STRICT_JSON)


def infer_json_type(value: Column) -> Column:
    """Infer the Python type name of an object member or array element from ``strip_string_values`` output."""
    return (
        when(value.isNull(), "NoneType")
        .when(value == "", "str")
        .when(value.startswith("{"), "dict")
        .when(value.startswith("["), "list")
        .when(value.isin("true", "false"), "bool")
        .when(value.rlike(r"^-?\d+$"), "int")
        .otherwise("float")
    )
