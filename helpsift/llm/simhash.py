"""Near-duplicate detection with SimHash, using a meet-in-the-middle Hamming distance search.

Two fingerprints differ in at most d bits if and only if some variant lies within floor(d/2) bits of one
and ceil(d/2) bits of the other. Every distinct fingerprint therefore emits all its variants within half the
radius, the variants are shuffled, and fingerprints whose variants collide are verified and connected.

A variant's shard id is its 64 bits XOR-folded to a smaller width. Many variants of a fingerprint share a shard,
so they are shuffled as one row and expanded afterwards: at radius 3, about 50 rows represent 2,081 variants.
Every bit contributes to the shard id, which limits skew by spreading near-duplicates over many shards.
"""

from __future__ import annotations

import math
import operator
from collections import defaultdict
from functools import reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lit, shiftrightunsigned

from helpsift.errors import InputError
from helpsift.llm.batches import make_batched_text_udf
from helpsift.llm.components import EDGES_SCHEMA, connected_components, build_star_edges
from helpsift.llm.corpus import (
    document_key,
    join_by_document,
    to_keyed_rows,
    stored,
    sanitize_text,
)
from helpsift.operators.joins import lookup_join
from helpsift.operators.sizing import spread

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
BITS = 64
VARIANTS_PER_SHARD = 1 << 20
# Beyond this radius a fingerprint has over half a million variants.
LARGEST_DISTANCE = 6


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's SimHash as a long: a bit is set if it is set in the XXH64 of over half of the shingles.

    Words are split on ASCII whitespace, with A-Z lowercased; repeated shingles count each time. A text
    shorter than a shingle is treated as one shingle. A null text or one without words has fingerprint 0.
    """

    def hash_text(data: bytes) -> int:
        words = data.lower().split()
        shingles = map(
            b" ".join,
            zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
        )
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, BITS)
            .sum(axis=0, dtype=np.uint32)
        )
        return np.packbits(bit_counts > len(hashes) // 2).view(np.int64).item()

    def hash_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                hash_text(data or b"")
                for data in texts.cast(pa.large_binary()).to_pylist()
            ],
            pa.int64(),
        )

    return make_batched_text_udf(hash_batch, "long")(text)


def find_fingerprint_edges(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return verified edges that connect, directly or transitively, any two fingerprints within ``max_distance``.

    ``fingerprints`` must be a materialized table with distinct values in its ``fingerprint`` column.
    """
    if not 0 <= max_distance <= LARGEST_DISTANCE:
        raise InputError(
            f"the bit distance must lie between 0 and {LARGEST_DISTANCE}, not {max_distance}"
        )
    inner_radius = max_distance // 2
    outer_radius = math.ceil(max_distance / 2)
    bit_flips = [
        bits
        for count in range(outer_radius + 1)
        for bits in combinations(range(BITS), count)
    ]
    shard_bits = max(
        (fingerprints.count() * len(bit_flips) // VARIANTS_PER_SHARD).bit_length(), 8
    )
    masks = _masks_by_shard_change(bit_flips, shard_bits)

    def find_collisions(shard: pa.Table) -> pa.Table:
        values = shard["fingerprint"].to_numpy()
        deltas = shard["change"].to_numpy()
        mask_groups = [
            (values[deltas == delta], masks[delta])
            for delta in np.unique(deltas).tolist()
        ]
        return _find_shard_edges(mask_groups, inner_radius, max_distance)

    chunks = (
        shiftrightunsigned("fingerprint", shift) for shift in range(0, BITS, shard_bits)
    )
    base_shard = reduce(lambda acc, chunk: acc.bitwiseXOR(chunk), chunks).bitwiseAND(
        (1 << shard_bits) - 1
    )
    exploded = fingerprints.select(
        "fingerprint", explode(lit(list(masks))).alias("change")
    )
    num_partitions = int(
        fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    shards = exploded.withColumn(
        "shard", base_shard.bitwiseXOR(col("change"))
    ).repartition(num_partitions, "shard")
    return (
        shards.groupBy("shard").applyInArrow(find_collisions, EDGES_SCHEMA).distinct()
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id`` and ``component_size`` for each input row.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits; ``component_id`` is
    the smallest id in the connected component. Null and empty texts all have fingerprint 0 and so form one group,
    as do duplicate rows. Rows with a null id are grouped normally; ``component_id`` is null only if every id in
    the group is null. Other columns are ignored, and empty input returns an empty result.
    """
    fingerprints, clusters = _cluster_fingerprints(docs, shingle_words, max_distance)
    groups = clusters.groupBy("component").agg(
        F.min("first_id").alias("component_id"), F.sum("copies").alias("component_size")
    )
    group_lookup = lookup_join(
        clusters.select("fingerprint", "component"), groups, "component"
    ).drop("component")
    joined = lookup_join(
        fingerprints, group_lookup, "fingerprint", probe=clusters, probe_weight="copies"
    )
    return joined.select("doc_id", "fingerprint", "component_id", "component_size")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate to one row per ``find_near_duplicate_groups`` group, keeping the smallest id and all columns."""
    _, clusters = _cluster_fingerprints(docs, shingle_words, max_distance)
    canonical_keys = (
        clusters.groupBy("component").agg(F.min("first").alias("doc")).select("doc")
    )
    # Use an identical join key type on both sides so that deduplicating after the join needs no second shuffle.
    rows = to_keyed_rows(docs).withColumn(
        "doc", col("doc").cast(canonical_keys.schema["doc"].dataType)
    )
    return (
        join_by_document(rows, canonical_keys, "inner")
        .dropDuplicates(["doc"])
        .select("row.*")
    )


def _cluster_fingerprints(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return the per-row fingerprints, and each distinct fingerprint's first document, row count and component."""
    texts = spread(
        docs.select(col("doc_id").cast("long"), sanitize_text().alias("text"))
    )
    fingerprint_col = fingerprint(col("text"), shingle_words).alias("fingerprint")
    hashed = stored(
        texts.select("doc_id", document_key().alias("doc"), fingerprint_col),
        "fingerprints",
    )
    aggs = F.min("doc").alias("first"), F.min("doc_id").alias("first_id")
    distinct = stored(
        hashed.groupBy("fingerprint").agg(*aggs, F.count("*").alias("copies")),
        "distinct-fingerprints",
    )
    components = connected_components(
        find_fingerprint_edges(distinct, max_distance)
    ).toDF("fingerprint", "component")
    clusters = distinct.join(components, "fingerprint", "left")
    return hashed, stored(
        clusters.withColumn("component", coalesce("component", "fingerprint")),
        "classes",
    )


def _masks_by_shard_change(
    bit_flips: list[tuple[int, ...]], shard_bits: int
) -> dict[int, np.ndarray]:
    """Convert the bit flips to masks, grouped by the XOR delta they apply to the shard id."""
    masks = defaultdict(list)
    for bits in bit_flips:
        masks[reduce(operator.xor, (1 << bit % shard_bits for bit in bits), 0)].append(
            sum(1 << bit for bit in bits)
        )
    return {
        delta: np.array(group, np.uint64).view(np.int64)
        for delta, group in masks.items()
    }


def _find_shard_edges(
    groups: list[tuple[np.ndarray, np.ndarray]], inner_radius: int, max_distance: int
) -> pa.Table:
    """Connect all fingerprints that share a variant to one anchor fingerprint.

    The anchor is within ``inner_radius`` bits of the variant, and therefore within ``max_distance`` of each of them.
    """
    inner_groups = [
        (values, masks[_bit_count(masks) <= inner_radius]) for values, masks in groups
    ]
    anchors, anchor_variants = _generate_variants(inner_groups)
    sources, variants = _generate_variants(groups)
    anchor_idx = (
        pc.index_in(variants, value_set=pa.array(anchor_variants))
        .fill_null(-1)
        .to_numpy()
    )
    src = sources[anchor_idx >= 0]
    dst = anchors[anchor_idx[anchor_idx >= 0]]
    is_edge = (src != dst) & (_bit_count(src ^ dst) <= max_distance)
    return build_star_edges(src[is_edge], dst[is_edge])


def _generate_variants(
    groups: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    sources = np.concatenate(
        [np.repeat(values, len(masks)) for values, masks in groups]
    )
    return sources, np.concatenate(
        [(values[:, None] ^ masks).ravel() for values, masks in groups]
    )


def _bit_count(values: np.ndarray) -> np.ndarray:
    return np.bitwise_count(values.view(np.uint64))
