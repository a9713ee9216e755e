"""Distributed connected components for graphs of any size with 64-bit integer node IDs."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, pmod, xxhash64

from helpsift.llm.corpus import stored
from helpsift.operators.joins import lookup_join

EDGES_SCHEMA = "node long, parent long"
EDGES_PER_TASK = 1_000_000


def connected_components(
    links: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each ``node`` to its ``component``, the smallest reachable node ID. Component roots are omitted.

    ``links`` is a two-column undirected edge list. Each iteration hashes the edges into bounded-size partitions,
    contracts each partition into stars, then points every node at its grandparent (pointer jumping). Components of any
    size stay distributed across partitions, and the number of iterations is logarithmic in the component diameter.
    """
    links = stored(
        links.toDF("node", "parent").mapInArrow(_contract_batches, EDGES_SCHEMA),
        "links",
    )
    while True:
        num_partitions = max(math.ceil(links.count() / edges_per_task), 1)
        partitioned_df = links.withColumn(
            "part", pmod(xxhash64("node"), num_partitions)
        ).repartition(num_partitions, "part")
        stars_df = stored(
            partitioned_df.groupBy("part").applyInArrow(_contract_edges, EDGES_SCHEMA),
            "stars",
        )
        if num_partitions == 1 or _has_converged(stars_df):
            return stars_df.toDF("node", "component")
        grandparents_df = (
            stars_df.groupBy("node").agg(F.min("parent")).toDF("parent", "grandparent")
        )
        compressed_df = lookup_join(stars_df, grandparents_df, "parent").withColumn(
            "parent", coalesce("grandparent", "parent")
        )
        links = stored(compressed_df.select("node", "parent").distinct(), "links")


def build_star_edges(src: np.ndarray, dst: np.ndarray) -> pa.Table:
    """Build a minimal edge set with the same connectivity, linking each node to the smallest in its component."""
    nodes, node_indices = np.unique(np.concatenate([src, dst]), return_inverse=True)
    src_idx, dst_idx = np.split(node_indices, 2)
    parent = np.arange(len(nodes))
    while len(src_idx):
        np.minimum.at(
            parent, np.maximum(src_idx, dst_idx), np.minimum(src_idx, dst_idx)
        )
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        is_unmerged = parent[src_idx] != parent[dst_idx]
        src_idx = parent[src_idx[is_unmerged]]
        dst_idx = parent[dst_idx[is_unmerged]]
    is_child = parent != np.arange(len(nodes))
    return pa.table({"node": nodes[is_child], "parent": nodes[parent[is_child]]})


def _contract_edges(links: pa.Table) -> pa.Table:
    return build_star_edges(links["node"].to_numpy(), links["parent"].to_numpy())


def _contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract each batch to at most one parent edge per node so that high-degree nodes do not skew partitions."""
    for batch in batches:
        yield from _contract_edges(pa.table(batch)).to_batches()


def _has_converged(stars_df: DataFrame) -> bool:
    """Return whether every node has at most one parent and every parent is a root."""
    roles_df = stars_df.select("node", lit(1).alias("is_child")).union(
        stars_df.select("parent", lit(0))
    )
    node_stats_df = roles_df.groupBy("node").agg(
        F.max("is_child").alias("is_child"), count("*").alias("links")
    )
    return node_stats_df.filter((col("is_child") == 1) & (col("links") > 1)).isEmpty()
