"""Test tokenization, spans, connected components and index structures against reference implementations."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from helpsift.llm.batches import slice_by_size
from helpsift.llm.components import connected_components
from helpsift.llm.double_array import DoubleArrayTrie
from helpsift.llm.fm_index import PADDING, FMIndex, suffix_array
from helpsift.llm.spans import SPANS_TYPE, merged, replace_spans
from helpsift.llm.words import RollingHasher, TokenizedTexts
from tests.llm.support import WORD, ascii_lower, smallest_reachable, windows, words
from tests.support import frame

hypothesis_settings = settings(deadline=None, database=None)
symbol_lists = st.lists(st.integers(1, 5), max_size=200)


@hypothesis_settings
@given(st.lists(st.none() | st.text("aB1 \n._é😀", max_size=20), max_size=6))
def test_tokens_and_offsets_match_reference(texts):
    tokenized = TokenizedTexts(pa.array(["skipped", *texts], pa.string())[1:])
    assert [
        tokenized.vocabulary[token_id].as_py().decode() for token_id in tokenized.ids
    ] == sum(map(words, texts), [])
    token_indices = np.arange(len(tokenized.ids))
    starts, _ = tokenized.spans(token_indices, token_indices + 1)
    assert starts.tolist() == [
        match.start() for text in texts for match in WORD.finditer(ascii_lower(text))
    ]


def test_rolling_hashes_are_equal_iff_ngrams_are_equal():
    texts = [" ".join(random.Random(seed).choices("abc", k=200)) for seed in range(2)]
    ngram_hashes = {
        pair
        for text in texts
        for pair in zip(
            windows(text.split(), 4),
            RollingHasher(TokenizedTexts(pa.array([text]))).windows(4),
        )
    }
    assert (
        len(ngram_hashes)
        == len({ngram for ngram, _ in ngram_hashes})
        == len({hash_value for _, hash_value in ngram_hashes})
    )


def test_slice_by_size_covers_all_rows_without_splitting_any():
    assert list(slice_by_size(pa.array([4, None, 4, 50, 1, 1]), 8)) == [
        slice(0, 3),
        slice(3, 4),
        slice(4, 6),
    ]


@hypothesis_settings
@given(symbol_lists)
def test_suffix_array_is_sorted(text):
    text = [*text, 0]
    assert suffix_array(np.array(text)).tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )


@hypothesis_settings
@given(
    symbol_lists,
    st.lists(st.lists(st.integers(1, 5), min_size=1, max_size=4), min_size=1),
    st.integers(1, 20),
)
def test_fm_index_finds_all_occurrences(text, phrases, sample_step):
    text = [*text, 1, 2, 3, 4, 5]
    padded_phrases = np.array(
        [[PADDING] * (4 - len(phrase)) + phrase for phrase in phrases]
    )
    matches = zip(
        *FMIndex(np.array(text), sample_step).find(padded_phrases), strict=True
    )
    assert sorted(matches) == [
        (phrase_index, offset)
        for phrase_index, phrase in enumerate(phrases)
        for offset in range(len(text))
        if text[offset : offset + len(phrase)] == phrase
    ]


@hypothesis_settings
@given(st.data())
def test_trie_finds_all_keys_within_limits(data):
    byte_strings = st.lists(
        st.sampled_from([0, 1, 97, 255]), min_size=1, max_size=12
    ).map(bytes)
    keys = data.draw(st.lists(byte_strings.map(lambda key: key[:3]), unique=True))
    text = data.draw(byte_strings)
    limits = np.minimum(np.arange(len(text)) // 5 * 5 + 5, len(text))
    matches = DoubleArrayTrie({key: value for value, key in enumerate(keys)}).matches(
        np.array(list(text)), limits
    )
    assert sorted(
        pair for starts, values in matches for pair in zip(starts, values, strict=True)
    ) == [
        (offset, value)
        for offset in range(len(text))
        for value, key in enumerate(keys)
        if text.startswith(key, offset, limits[offset])
    ]


def test_spans_are_merged_and_replaced_by_code_point(spark):
    cases = [
        ("😀b\ufeffdéfgh", [(5, 6), (1, 2), (6, 7)], [(1, 2), (5, 7)], "😀_\ufeffdé_h"),
        ("abcdefgh", [(0, 6), (1, 2), (3, 4), (7, 8)], [(0, 6), (7, 8)], "_g_"),
        ("abc", [], [], "abc"),
        (
            "ab" * 20_000,
            [(offset, offset + 1) for offset in range(0, 40_000, 2)],
            None,
            "_b" * 20_000,
        ),
    ]
    df = frame(spark, f"text string, spans {SPANS_TYPE}", [case[:2] for case in cases])
    results = df.select(
        merged(col("spans")), replace_spans(col("text"), col("spans"), "_")
    ).collect()
    assert results == [
        (spans if merged_spans is None else merged_spans, text)
        for _, spans, merged_spans, text in cases
    ]


@pytest.mark.parametrize("links_per_task", [40, 10_000])
def test_connected_components_on_path_and_star_graphs(
    spark, as_if_large, links_per_task
):
    path_nodes = random.Random(1).sample(range(-100, 100), 200)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((999, leaf) for leaf in range(200, 300)),
        (400, 401),
        (401, 400),
        (500, 500),
    ]
    expected = smallest_reachable({node for edge in edges for node in edge}, edges)
    actual = connected_components(
        frame(spark, "a long, b long", edges).repartition(8), links_per_task
    )
    assert sorted(actual.collect()) == sorted(
        pair for pair in expected.items() if pair[0] != pair[1]
    )
