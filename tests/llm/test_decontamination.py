"""Tests for benchmark decontamination, checked against a brute-force n-gram search."""

import hashlib
from collections import Counter, defaultdict

import pytest

from helpsift.llm import queries
from helpsift.llm.decontamination import (
    drop_contaminated,
    find_overlaps,
    remove_overlaps,
)
from tests.llm.support import (
    documents,
    edge_case_rows,
    prose,
    read_table_rows,
    count_tuples,
    windows,
    words,
)
from tests.support import frame, physical_plan

ITEMS_SCHEMA = "item_id bigint, text string"


def reference_overlaps(rows, items):
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        for ngram in windows(words(text), min(len(words(text)), 10) or 1):
            item_ids_by_ngram[ngram].add(item_id)
    for doc_id, text in set(rows):
        tokens = words(text)
        hit_positions = set()
        matched_ids = set()
        for length in set(map(len, item_ids_by_ngram)):
            for start, ngram in enumerate(windows(tokens, length)):
                if ngram in item_ids_by_ngram:
                    hit_positions.update(range(start, start + length))
                    matched_ids |= item_ids_by_ngram[ngram]
        yield doc_id, len(tokens), len(hit_positions), tuple(
            sorted(map(str, matched_ids - {None}))
        )


def test_sample_overlaps_match_reference(spark, sample):
    rows = read_table_rows(sample.folder, "documents", "doc_id", "text")
    expected = Counter(
        (
            doc_id,
            n_words,
            n_hit,
            len(ids),
            hashlib.sha256(",".join(ids).encode()).hexdigest(),
            n_hit > 0,
        )
        for doc_id, n_words, n_hit, ids in reference_overlaps(
            rows, read_table_rows(sample.folder, "benchmark", "item_id", "text")
        )
    )
    overlaps_df = queries.benchmark_overlaps(spark, sample.folder)
    assert (
        count_tuples(
            overlaps_df,
            "doc_id",
            "n_words",
            "n_hit",
            "n_items",
            "items_sha256",
            "contaminated",
        )
        == expected
    )
    assert any(row[-1] for row in expected)


@pytest.mark.parametrize("block_bytes", [150, 1 << 20])
def test_edge_cases_match_reference_across_block_sizes(spark, block_bytes):
    long_item, short_item = prose(1, 25), prose(2, 12)
    items = [
        (2, " ".join(long_item)),
        (10, " ".join(long_item[5:16])),
        (2, " ".join(short_item)),
        (3, "TWO, words"),
        (None, "one"),
    ]
    items += [(4, None), (5, "..."), (6, "la " * 12), (6, "la " * 12)]
    texts = [
        " ".join(long_item[:9]),
        " ".join(long_item[9:14]),
        "Ü " + "\n- ".join(long_item + short_item) + " end",
        "la " * 50_000,
    ]
    rows = [
        *enumerate(texts),
        *edge_case_rows(" ".join(prose(3, 20) + long_item[3:15])),
    ]
    docs = documents(spark, rows).coalesce(1)
    benchmark = frame(spark, ITEMS_SCHEMA, items)
    expected = list(reference_overlaps(rows, items))

    overlaps = find_overlaps(docs, benchmark, block_bytes=block_bytes).collect()
    assert Counter(
        (row.doc_id, row.n_words, row.n_hit, tuple(row.item_ids)) for row in overlaps
    ) == Counter(expected)
    assert [row.spans for row in overlaps if row.doc_id == 2] == [
        [(2, len(texts[2]) - 3)]
    ]
    clean_df = drop_contaminated(docs, benchmark, block_bytes=block_bytes)
    assert count_tuples(clean_df, "doc_id", "found") == Counter(
        (doc_id, "found") for doc_id, _, n_hit, _ in expected if not n_hit
    )


def test_removes_overlapping_spans(spark):
    rows = [(1, "Où? The answer, is 42. Fin", 26), (2, None, None)]
    docs = frame(spark, "doc_id bigint, text string, n_chars bigint", rows)
    cleaned_df = remove_overlaps(
        docs, frame(spark, ITEMS_SCHEMA, [(1, "the answer is 42")])
    )
    assert sorted(cleaned_df.collect()) == [
        (1, "Où? Fin", 7, [(4, 23)]),
        (2, None, None, []),
    ]


def test_handles_empty_tables_and_filters_without_shuffle(spark):
    docs = documents(spark, edge_case_rows("some text"))
    empty_benchmark = frame(spark, ITEMS_SCHEMA, [])
    clean_df = drop_contaminated(docs, empty_benchmark)
    assert clean_df.count() == docs.count() and "Exchange" not in physical_plan(
        clean_df
    )
    assert (
        find_overlaps(
            documents(spark, []), frame(spark, ITEMS_SCHEMA, [(1, "text")])
        ).count()
        == 0
    )
