"""Tests for SimHash fingerprints and near-duplicate groups, checked against an all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import pytest
import xxhash

from helpsift.llm import queries
from helpsift.llm.simhash import (
    drop_near_duplicates,
    find_fingerprint_edges,
    find_near_duplicate_groups,
)
from tests.llm.support import (
    documents,
    edge_case_rows,
    prose,
    smallest_reachable,
    read_table_rows,
    count_tuples,
    windows,
)
from tests.support import frame, physical_plan


def reference_fingerprint(text):
    tokens = (text or "").encode().lower().split()
    shingles = windows(tokens, min(3, len(tokens))) if tokens else []
    bit_columns = zip(
        *(
            f"{xxhash.xxh64_intdigest(b' '.join(shingle), 42):064b}"
            for shingle in shingles
        )
    )
    return int(
        "0"
        + "".join("01"[2 * column.count("1") > len(column)] for column in bit_columns),
        2,
    )


def reference_clusters(rows):
    fingerprints = {doc_id: reference_fingerprint(text) for doc_id, text in rows}
    edges = [
        (left, right)
        for left, right in combinations(fingerprints, 2)
        if (fingerprints[left] ^ fingerprints[right]).bit_count() <= 3
    ]
    return fingerprints, smallest_reachable(fingerprints, edges)


def test_sample_groups_match_all_pairs_reference(spark, sample):
    fingerprints, components = reference_clusters(
        read_table_rows(sample.folder, "documents", "doc_id", "text")
    )
    actual = count_tuples(
        queries.simhash_groups(spark, sample.folder),
        "doc_id",
        "fingerprint",
        "component_id",
    )
    assert actual == Counter(
        (doc_id, f"{value:016x}", components[doc_id])
        for doc_id, value in fingerprints.items()
    )
    assert len(set(components.values())) < len(fingerprints)


@pytest.mark.parametrize("distance", [0, 1, 2, 3, 4])
def test_fingerprint_edges_yield_same_components_as_all_pairs_reference(
    spark, distance
):
    rng = random.Random(distance)
    values = {0, (1 << 64) - 1}
    for _ in range(120):
        value = rng.getrandbits(64)
        for _ in range(6):
            values.add(
                value := value
                ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
            )
    to_unsigned = {value - (value >> 63 << 64): value for value in values}
    pairs = combinations(to_unsigned, 2)
    reference_edges = [
        (left, right)
        for left, right in pairs
        if (to_unsigned[left] ^ to_unsigned[right]).bit_count() <= distance
    ]
    edges = find_fingerprint_edges(
        frame(spark, "fingerprint long", zip(to_unsigned)), distance
    ).collect()
    assert smallest_reachable(to_unsigned, edges) == smallest_reachable(
        to_unsigned, reference_edges
    )


def test_groups_edge_case_rows_and_keeps_one_row_per_group(spark, as_if_large):
    text = " ".join(prose(1, 300))
    unique_text = " ".join(prose(2, 50))
    rows = [
        *edge_case_rows(text),
        *((doc_id, text.upper().replace("É", "é")) for doc_id in range(5, 300)),
    ]
    fingerprints, components = reference_clusters(
        row for row in rows if row[0] is not None
    )
    docs = documents(spark, [*rows, (None, unique_text)])

    results = find_near_duplicate_groups(docs).collect()
    assert Counter((row.doc_id, row.component_id) for row in results) == Counter(
        [*((doc_id, components.get(doc_id, 5)) for doc_id, _ in rows), (None, None)]
    )
    assert {
        row.doc_id: row.fingerprint % (1 << 64) for row in results if row.doc_id
    } == fingerprints
    deduped_df = drop_near_duplicates(docs)
    assert (
        deduped_df.dtypes == docs.dtypes
        and physical_plan(deduped_df).count("hashpartitioning(doc") == 2
    )
    assert count_tuples(deduped_df, "doc_id", "doc") == Counter(
        (doc_id, "doc") for doc_id in {*components.values(), None}
    )


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark, [])).count() == 0
