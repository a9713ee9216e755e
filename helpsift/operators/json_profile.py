"""Field profiling for JSON Lines data with an unknown schema."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    col,
    collect_set,
    concat_ws,
    inline,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from helpsift.functions.json_text import (
    parse_array_elements,
    parse_object_members,
    strip_string_values,
    infer_json_type,
    parse_json_object,
)
from helpsift.operators.joins import lookup_join
from helpsift.sources.scratch import materialize


def profile_top_level_fields(lines_df: DataFrame) -> DataFrame:
    """Return the occurrence count, total record count and value types per ``source`` and top-level key.

    ``lines_df`` must have ``source`` and ``line`` columns. Lines that are not JSON objects are skipped.
    """
    # Append a null-key sentinel to every object so the same pass also counts the records.
    members = array_append(
        parse_object_members(col("value")), _null_key_entry(lit(None).cast("string"))
    )
    fields_df = _parse_object_outlines(lines_df, ["source"]).select(
        "source", inline(members)
    )
    type_counts_df = fields_df.groupBy(
        "source", col("key").alias("field_name"), _value_type()
    ).count()
    profile_df = materialize(
        _summarise_field_types(type_counts_df, ["source", "field_name"]), "fields"
    )
    record_counts_df = profile_df.filter(col("field_name").isNull()).select(
        "source", col("seen").alias("records")
    )
    named_fields_df = lookup_join(
        profile_df.dropna(subset=["field_name"]), record_counts_df, "source"
    )
    return named_fields_df.select(
        "source", "field_name", "seen", "records", "value_types"
    )


def profile_nested_fields(lines_df: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Return the occurrence count and value types for each dotted field path, at any depth.

    Objects inside an array are counted under the array's path. Each pass flattens one nesting level.
    Identical JSON structures are aggregated at each level, so only the first pass processes the full input.
    """
    value = col("value")
    is_array = value.startswith("[")
    members = when(
        is_array, transform(parse_array_elements(value), _null_key_entry)
    ).otherwise(parse_object_members(value))
    nested_df = _parse_object_outlines(lines_df, groups).withColumns(
        {"field_path": lit(None).cast("string"), "count": lit(1)}
    )
    level_dfs = []
    while not level_dfs or not nested_df.isEmpty():
        exploded_df = nested_df.select(*groups, "field_path", "count", inline(members))
        path = concat_ws(".", "field_path", "key").alias("field_path")
        grouped = exploded_df.groupBy(
            *groups, path, col("key").isNotNull().alias("is_field"), "value"
        )
        level_dfs.append(
            materialize(grouped.agg(F.sum("count").alias("count")), "level")
        )
        nested_df = level_dfs[-1].filter(value.contains(":"))

    fields_df = reduce(DataFrame.unionByName, level_dfs).filter("is_field")
    return _summarise_field_types(
        fields_df.select(*groups, "field_path", _value_type(), "count"),
        [*groups, "field_path"],
    )


def _parse_object_outlines(lines_df: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Return each line as ``value`` with string values stripped. Non-objects become null and yield no members."""
    line = col("line")
    return lines_df.select(
        *groups,
        when(parse_json_object(line).isNotNull(), strip_string_values(line)).alias(
            "value"
        ),
    )


def _null_key_entry(value: Column) -> Column:
    return struct(lit(None).cast("string").alias("key"), value.alias("value"))


def _value_type() -> Column:
    return infer_json_type(col("value")).alias("value_type")


def _summarise_field_types(type_counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    type_names = array_join(sort_array(collect_set("value_type")), ",")
    return type_counts_df.groupBy(*keys).agg(
        F.sum("count").alias("seen"), type_names.alias("value_types")
    )
