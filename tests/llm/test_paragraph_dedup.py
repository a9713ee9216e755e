"""Tests for paragraph and passage deduplication, checked against a brute-force comparison."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from helpsift.llm import queries
from helpsift.llm.paragraph_dedup import DedupSettings, remove_repeated_text, tune_bands
from helpsift.llm.set_join import find_similar_set_edges
from tests.llm.support import (
    WORD,
    documents,
    ascii_lower,
    edge_case_rows,
    prose,
    smallest_reachable,
    read_table_rows,
    count_tuples,
    windows,
    words,
)
from tests.support import frame


def similar_pairs(shingle_sets):
    pairs = combinations(shingle_sets.items(), 2)
    return [
        (left_id, right_id)
        for (left_id, left), (right_id, right) in pairs
        if len(left & right) / len(left | right) >= 0.8
    ]


def duplicate_paragraph_positions(rows):
    """Return each document's word positions in paragraphs that cluster with a paragraph from an earlier document."""
    occurrences = defaultdict(list)
    nodes_by_shingle = defaultdict(dict)
    for doc_id, text in rows:
        offset = 0
        for tokens in map(words, text.split("\n")):
            if shingles := frozenset(windows(tokens, 5)):
                occurrences[shingles].append(
                    (doc_id, range(offset, offset + len(tokens)))
                )
            offset += len(tokens)
    nodes = {
        (locations[0][0], i): shingles
        for i, (shingles, locations) in enumerate(occurrences.items())
    }
    for node, shingles in nodes.items():
        for shingle in shingles:
            nodes_by_shingle[shingle][node] = shingles
    candidate_groups = {tuple(group): group for group in nodes_by_shingle.values()}
    edges = [
        pair for group in candidate_groups.values() for pair in similar_pairs(group)
    ]
    duplicate_positions = defaultdict(set)
    for node, (canonical_id, _) in smallest_reachable(nodes, edges).items():
        for doc_id, positions in occurrences[nodes[node]]:
            if doc_id != canonical_id:
                duplicate_positions[doc_id].update(positions)
    return duplicate_positions


def apply_random_edits(tokens, rng, n_edits):
    tokens = list(tokens)
    for _ in range(n_edits):
        pos = rng.randrange(len(tokens))
        tokens[pos : pos + 1] = [f"new{rng.randrange(4)}"] * rng.randrange(3)
    return tokens


def test_tuned_bands_meet_target_recall():
    bands, rows = tune_bands(DedupSettings())
    assert (bands, rows) == (14, 4) and 1 - (1 - 0.8**rows) ** bands >= 0.999


@pytest.mark.parametrize("crowd_size", [3, 1000])
def test_near_duplicate_paragraph_removal_matches_all_pairs_reference(
    spark, as_if_large, crowd_size
):
    rng = random.Random(7)
    paragraphs = [
        apply_random_edits(
            prose(seed % 30 if seed % 2 else 0, 90), rng, rng.randrange(4)
        )
        for seed in range(200)
    ]
    shingle_sets = {
        doc_id: set(windows(tokens, 5)) for doc_id, tokens in enumerate(paragraphs)
    }
    canonical_ids = set(
        smallest_reachable(shingle_sets, similar_pairs(shingle_sets)).values()
    )
    rows = [
        (doc_id, f"Head {doc_id}\n{' '.join(tokens)}.\nTail")
        for doc_id, tokens in enumerate(paragraphs)
    ]

    paragraphs_only = DedupSettings(passage_words=1000, crowd_size=crowd_size)
    deduped_df = remove_repeated_text(documents(spark, rows), paragraphs_only)
    expected = Counter(
        (doc_id, text if doc_id in canonical_ids else f"Head {doc_id}\nTail")
        for doc_id, text in rows
    )
    assert (
        count_tuples(deduped_df, "doc_id", "text") == expected
        and 20 < len(canonical_ids) < 150
    )


def test_set_join_preserves_components_for_variants_without_an_original(spark):
    rng = random.Random(3)
    shingle_sets = {
        set_id: set(rng.sample(range(40), rng.randint(30, 37))) | {100 + set_id % 70}
        for set_id in range(150)
    }
    rows = [(set_id, list(shingles)) for set_id, shingles in shingle_sets.items()]
    edges_df = find_similar_set_edges(
        frame(spark, "id long, shingles array<long>", rows), 0.8
    )
    expected = smallest_reachable(shingle_sets, similar_pairs(shingle_sets))
    assert (
        smallest_reachable(shingle_sets, edges_df.collect()) == expected
        and 1 < len(set(expected.values())) < 100
    )


def test_sample_dedup_removes_repeated_passages_and_preserves_unique_text(
    spark, sample
):
    rows = sorted(read_table_rows(sample.folder, "documents", "doc_id", "text"))
    results = {
        row.doc_id: row
        for row in queries.repeated_text_removal(spark, sample.folder).collect()
    }
    first_doc_ids = defaultdict(dict)
    outcomes = Counter()
    duplicate_positions = duplicate_paragraph_positions(rows)
    for doc_id, text in rows:
        result, tokens, starts = (
            results[doc_id],
            words(text),
            [match.start() for match in WORD.finditer(ascii_lower(text))],
        )
        repeat_positions = {
            length: [
                pos
                for pos, ngram in enumerate(windows(tokens, length))
                if first_doc_ids[length].setdefault(hash(ngram), doc_id) != doc_id
            ]
            for length in (12, 50)
        }
        removed = {
            pos for span in result.removed_spans for pos in range(span.start, span.end)
        }
        assert all(
            starts[pos + 10] in removed and starts[pos + 39] in removed
            for pos in repeat_positions[50]
        )
        boundaries = [*starts, len(text)]
        expected_removed = {
            pos
            for i in duplicate_positions[doc_id]
            for pos in range(boundaries[i], boundaries[i + 1])
        }
        if (
            first_doc_ids["whole"].setdefault(
                tuple(tokens) if len(tokens) >= 5 else text, doc_id
            )
            != doc_id
        ):
            expected_removed = set(range(len(text)))
        assert (
            removed >= expected_removed
            if repeat_positions[12]
            else removed == expected_removed
        )
        assert result.text == "".join(
            char for pos, char in enumerate(text) if pos not in removed
        )
        assert result.n_removed_chars == len(removed)
        outcomes[bool(removed)] += 1
    assert outcomes[False] > outcomes[True] > 50


def test_removes_embedded_passages_and_handles_edge_case_rows(spark):
    passage = " ".join(prose(1, 50))
    repeated_line = " ".join(prose(2, 60))
    passage_rows = [
        (doc_id, " ".join([*prose(doc_id, 80), passage, *prose(doc_id * 7, 80)]))
        for doc_id in range(10, 14)
    ]
    rows = [
        *passage_rows,
        (20, f"{repeated_line}\n{repeated_line}"),
        (21, "la " * 20_000),
        *edge_case_rows(" ".join(prose(3, 45))),
    ]
    docs = documents(spark, rows)
    deduped_df = remove_repeated_text(docs)
    assert deduped_df.dtypes[:-1] == docs.dtypes

    results = deduped_df.collect()
    changed = {row.doc_id: row for row in results if row.removed_spans}
    assert set(changed) == {11, 12, 13, None} and changed[None].text == ""
    unchanged = Counter(
        (row.doc_id, row.text) for row in results if not row.removed_spans
    )
    assert unchanged == Counter(row for row in rows if row[0] not in changed)
    for doc_id, text in passage_rows[1:]:
        (span,) = changed[doc_id].removed_spans
        assert text[span.start : span.end].strip() == passage


def test_removes_entire_duplicate_passage_at_any_offset(spark, as_if_large):
    rows, expected = [], Counter()
    for doc_id in range(90):
        passage = ", ".join(prose(doc_id % 3, 50 + 9 * (doc_id % 3))) + ". "
        prefix = "".join(f"😀{doc_id}x{i} " for i in range(doc_id % 4 * 20))
        suffix = " ".join(f"t{doc_id}x{i}" for i in range(doc_id % 5 * 20))
        text = prefix + (passage.replace("w", "W") if doc_id % 2 else passage) + suffix
        for _ in range(2 if doc_id in (0, 40) else 1):
            rows.append((doc_id, text))
            expected[doc_id, text if doc_id < 3 else prefix + suffix] += 1
    assert (
        count_tuples(remove_repeated_text(documents(spark, rows)), "doc_id", "text")
        == expected
    )


def test_removes_exact_and_near_duplicates_of_short_paragraphs(spark):
    rows, expected = [], Counter()
    for length in (5, 8, 20, 39):
        paragraph = " ".join(prose(length, length))
        for doc_id, line in enumerate(
            [paragraph, paragraph, f"{paragraph} more"], 10 * length
        ):
            text = f"Head {doc_id}\n{line}.\nTail"
            is_retained = doc_id == 10 * length or (
                line != paragraph and (length - 4) / (length - 3) < 0.8
            )
            rows.append((doc_id, text))
            expected[doc_id, text if is_retained else f"Head {doc_id}\nTail"] += 1
    assert (
        count_tuples(remove_repeated_text(documents(spark, rows)), "doc_id", "text")
        == expected
    )


def test_empties_duplicate_documents_regardless_of_length(spark):
    short_lines = "\n".join(f"- {word}" for word in prose(1, 45))
    texts = [
        "?!",
        "...",
        "C++",
        "C#",
        "東京 😀",
        f"# {' '.join(prose(2, 29))}\nTail",
        short_lines,
    ]
    originals = list(enumerate(texts))
    duplicates = list(enumerate(texts, 100))
    blanks = [(50, ""), (51, ""), (52, None)]
    deduped_df = remove_repeated_text(
        documents(spark, [*duplicates, *blanks, *originals])
    )
    assert count_tuples(deduped_df, "doc_id", "text") == Counter(
        [*originals, *blanks, *((doc_id, "") for doc_id, _ in duplicates)]
    )


def test_handles_empty_input(spark):
    assert remove_repeated_text(documents(spark, [])).count() == 0
