"""Exact Jaccard similarity join over a materialized table of sets (unique long ``id``, distinct ``shingles``)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    flatten,
    greatest,
    least,
    row_number,
    size,
    struct,
    when,
)

from helpsift.llm.components import connected_components
from helpsift.llm.corpus import stored
from helpsift.operators.joins import lookup_join


def verified(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """Return the distinct ``pairs`` whose sets ``id`` and ``other`` have Jaccard similarity >= ``threshold``."""
    pairs = stored(pairs.distinct(), "pairs")
    other_sets = sets.select(
        col("id").alias("other"), col("shingles").alias("other_shingles")
    )
    joined = lookup_join(
        lookup_join(pairs, sets.select("id", "shingles"), "id"),
        other_sets,
        "other",
        probe=pairs,
    )
    overlaps = joined.select(
        *pairs.columns,
        size(array_intersect("shingles", "other_shingles")).alias("shared"),
        (size("shingles") + size("other_shingles")).alias("sizes"),
    )
    return overlaps.filter(_jaccard(col("shared"), col("sizes")) >= threshold).select(
        *pairs.columns
    )


def find_similar_set_edges(sets: DataFrame, threshold: float) -> DataFrame:
    """Return edges (``id``, ``other``) that connect any two similar sets, without an all-pairs comparison.

    Uses prefix filtering: with shingles sorted rarest first, the prefixes of two similar sets must overlap.
    Each set that shares a prefix shingle is compared with that shingle's hubs (the most typical set of each
    size), which connects a cluster of near-duplicates in linear time. Only sets left outside the main component
    are compared with the others, subject to length and positional filtering. No connectivity is lost.
    """
    prefixes = _build_prefixes(sets, threshold)
    groups = _group_prefixes(prefixes)

    def join_groups(entries: DataFrame, group_info: DataFrame) -> DataFrame:
        return lookup_join(
            entries, group_info, "shingle", "inner", probe=groups, probe_weight="count"
        )

    candidate_hubs = F.filter(
        "hubs", lambda hub: _may_match(col("shape"), hub["shape"], threshold)
    )
    hub_pairs = join_groups(prefixes, groups).select(
        "id", explode(candidate_hubs["id"]).alias("other")
    )
    hub_components = connected_components(
        verified(hub_pairs.filter(col("id") != col("other")), sets, threshold)
    )

    def with_component(df: DataFrame, node_col: str, output_col: str) -> DataFrame:
        joined = df.join(hub_components, col(node_col) == col("node"), "left")
        return joined.select(
            *df.columns, coalesce("component", node_col).alias(output_col)
        )

    labelled = join_groups(
        with_component(prefixes, "id", "label"),
        with_component(groups, "main_hub", "main_label"),
    )
    outside_main = col("label") != col("main_label")
    probe_shapes = when(
        outside_main,
        F.filter("shapes", lambda shape: _may_match(col("shape"), shape, threshold)),
    )
    entries = stored(
        labelled.select("shingle", "id", "shape", "label", probe_shapes.alias("open")),
        "prefix-entries",
    )

    probes = entries.select("shingle", "id", "label", explode("open").alias("shape"))
    targets = entries.select(
        "shingle", "shape", col("id").alias("other"), col("label").alias("other_label")
    )
    candidates = probes.join(targets, ["shingle", "shape"]).filter(
        col("label") != col("other_label")
    )
    pairs = candidates.select(
        least("id", "other").alias("id"), greatest("id", "other").alias("other")
    )
    return hub_components.toDF("id", "other").union(verified(pairs, sets, threshold))


def _build_prefixes(sets: DataFrame, threshold: float) -> DataFrame:
    """Return each set's prefix: the shingles that could be the rarest one it shares with a similar set.

    ``shape`` holds the set size and the number of remaining shingles, including this one. ``typicality`` is
    the sum of the frequencies of all shingles in the set.
    """
    elements = sets.select(
        "id", size("shingles").alias("size"), explode("shingles").alias("shingle")
    )
    frequencies = stored(elements.groupBy("shingle").count(), "shingle-counts")
    with_counts = lookup_join(
        elements, frequencies, "shingle", probe=frequencies, probe_weight="count"
    )
    set_window = Window.partitionBy("id")
    remaining = (
        col("size") + 1 - row_number().over(set_window.orderBy("count", "shingle"))
    )
    frequency_sum = F.sum("count").over(set_window)
    shape = struct("size", remaining.alias("rest"))
    ranked = with_counts.select(
        "id", "shingle", shape.alias("shape"), frequency_sum.alias("typicality")
    )
    return stored(
        ranked.filter(col("shape.rest") / col("shape.size") >= threshold), "prefixes"
    )


def _group_prefixes(prefixes: DataFrame) -> DataFrame:
    """Aggregate by shared shingle: ``count``, ``shapes``, ``hubs`` per size and the most common size's ``main_hub``."""
    by_size = prefixes.groupBy("shingle", "shape.size").agg(
        F.max(struct("typicality", "id", "shape")).alias("hub"),
        collect_set("shape").alias("shapes"),
        count("*").alias("count"),
    )
    groups = by_size.groupBy("shingle").agg(
        F.sum("count").alias("count"),
        flatten(collect_list("shapes")).alias("shapes"),
        collect_list("hub").alias("hubs"),
        F.max(struct("count", "hub.id"))["id"].alias("main_hub"),
    )
    return stored(groups.filter(col("count") > 1), "prefix-groups")


def _may_match(left: Column, right: Column, threshold: float) -> Column:
    """Check whether two sets can reach the threshold, assuming the current shingle is the rarest one they share."""
    return (
        _jaccard(least(left["rest"], right["rest"]), left["size"] + right["size"])
        >= threshold
    )


def _jaccard(intersection_size: Column, size_sum: Column) -> Column:
    return intersection_size / (size_sum - intersection_size)
