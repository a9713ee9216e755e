"""Detect benchmark text in training documents to prevent test set leakage.

Each task splits its documents into shards, builds a word-level FM-index per shard, and queries it for
every benchmark window (word n-gram). The documents are never shuffled. A benchmark too large to send to
every task at once is processed in blocks.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    concat_ws,
    flatten,
    octet_length,
    pmod,
    size,
    sort_array,
    transform,
    xxhash64,
)

from helpsift.functions.arrays import array_sum
from helpsift.llm.batches import ranges, make_batched_text_udf
from helpsift.llm.corpus import document_key, stored, sanitize_text
from helpsift.llm.fm_index import PADDING, FMIndex
from helpsift.llm.spans import SPANS_TYPE, remove_spans, merged
from helpsift.llm.words import TokenizedTexts
from helpsift.operators.sizing import spread

WINDOW_WORDS = 10
SHARD_BYTES = 2 << 20
BLOCK_BYTES = 4 << 20

_OVERLAP_TYPE = f"struct<n_words:long,word_spans:{SPANS_TYPE},spans:{SPANS_TYPE},item_ids:array<string>>"
# Document separator in a shard's index. Words are encoded as larger symbols.
_DOCUMENT_END = 1


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the key ``doc``, ``doc_id``, ``n_words``, ``n_hit``, ``item_ids`` and ``spans`` for each document.

    A window is ``window_words`` consecutive words of a ``benchmark`` item (``item_id``, ``text``), or the whole
    item if it is shorter. ``n_hit`` counts the words covered by a matching window, ``spans`` holds the merged
    ranges of those words, and ``item_ids`` lists the matching items as sorted strings.

    Null or empty text has no words in either input. Rows with the same ID and text count as one document, and
    items with the same ID count as one item. Items with a null ID still match but are omitted from ``item_ids``.
    Other columns are ignored. An empty benchmark produces no matches, and an empty ``docs`` produces no rows.
    """
    texts = spread(docs.select("doc_id", "text"))
    overlap_dfs = []
    for overlap_col, is_last in _build_search_columns(
        benchmark, window_words, block_bytes
    ):
        overlap_df = texts.select(
            document_key().alias("doc"),
            col("doc_id").cast("long"),
            overlap_col.alias("found"),
        )
        overlap_dfs.append(overlap_df if is_last else stored(overlap_df, "overlaps"))

    def collect_flattened(field: str) -> Column:
        return flatten(collect_list(f"found.{field}"))

    span_lengths = transform(
        merged(collect_flattened("word_spans")),
        lambda span: span["end"] - span["start"],
    )
    per_document = reduce(DataFrame.union, overlap_dfs).groupBy("doc", "doc_id")
    return per_document.agg(
        F.max("found.n_words").alias("n_words"),
        array_sum(span_lengths, "long").alias("n_hit"),
        sort_array(array_distinct(collect_flattened("item_ids"))).alias("item_ids"),
        merged(collect_flattened("spans")).alias("spans"),
    )


def remove_overlaps(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Remove the ``find_overlaps`` spans from each text and record them in ``removed_spans``, keeping all rows."""
    return remove_spans(docs, find_overlaps(docs, benchmark, window_words))


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Drop rows with any benchmark overlap, as defined by ``find_overlaps``. All columns are preserved."""
    for overlap_col, is_last in _build_search_columns(
        benchmark, window_words, block_bytes
    ):
        clean_docs = docs.filter(size(overlap_col["spans"]) == 0)
        docs = clean_docs if is_last else stored(clean_docs, "clean-documents")
    return docs


def _build_search_columns(
    benchmark: DataFrame, window_words: int, block_bytes: int
) -> Iterator[tuple[Column, bool]]:
    """For each benchmark block, yield an expression that finds its overlaps with ``text`` and a last-block flag."""
    items = benchmark.select(
        col("item_id").cast("string"), sanitize_text().alias("text")
    ).distinct()
    total_bytes = items.agg(
        F.sum(octet_length(concat_ws(" ", "item_id", "text")))
    ).first()[0]
    num_blocks = math.ceil((total_bytes or 1) / block_bytes)
    for block in range(num_blocks):
        index = _WindowIndex(
            items.filter(
                pmod(xxhash64("item_id", "text"), num_blocks) == block
            ).toArrow(),
            window_words,
        )
        yield make_batched_text_udf(index.search, _OVERLAP_TYPE, SHARD_BYTES)(
            sanitize_text()
        ), block == num_blocks - 1


class _WindowIndex:
    """The distinct windows of a benchmark block, stored as rows of word IDs and mapped to their source items."""

    def __init__(self, items: pa.Table, window_words: int):
        words = TokenizedTexts(items["text"].combine_chunks())
        lengths = np.diff(words.offsets)
        window_counts = np.where(
            lengths > 0, np.maximum(lengths - window_words + 1, 1), 0
        )
        item_indices = np.repeat(np.arange(len(items)), window_counts)
        positions = ranges(words.offsets[1:] - window_counts, window_counts)[
            :, None
        ] + np.arange(1 - window_words, 1)
        windows = np.where(
            positions >= words.offsets[item_indices, None],
            words.ids[np.maximum(positions, 0)],
            PADDING,
        )
        self._rows, window_ids = np.unique(windows, axis=0, return_inverse=True)
        self._lengths = (self._rows != PADDING).sum(axis=1)
        self._vocabulary = words.vocabulary
        self._item_ids = items["item_id"].to_pylist()
        window_order = np.argsort(window_ids)
        self._items = item_indices[window_order]
        self._item_offsets = np.searchsorted(
            window_ids[window_order], np.arange(len(self._rows) + 1)
        )

    def search(self, shard: pa.Array) -> pa.Array:
        """Return the word count, matched spans and matching item IDs for each text in a shard."""
        words = TokenizedTexts(shard)
        window_ids, match_starts = self._occurrences(words)
        starts, ends = _merge_runs(
            match_starts,
            match_starts + self._lengths[window_ids],
            words.text_of[match_starts],
        )
        text_starts = words.offsets[words.text_of[starts]]
        span_offsets = np.searchsorted(starts, words.offsets)
        fields = {
            "n_words": np.diff(words.offsets),
            "word_spans": _build_span_arrays(
                span_offsets, starts - text_starts, ends - text_starts
            ),
            "spans": _build_span_arrays(span_offsets, *words.spans(starts, ends)),
            "item_ids": self._items_per_text(
                words.text_of[match_starts], window_ids, len(shard)
            ),
        }
        return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))

    def _occurrences(self, words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Return the window ID and starting word index of every match."""
        word_positions = np.arange(len(words.ids)) + words.text_of
        symbols = np.full(len(words.ids) + len(words.offsets), _DOCUMENT_END)
        symbols[word_positions] = words.ids + _DOCUMENT_END + 1
        word_to_symbol = (
            pc.index_in(self._vocabulary, value_set=words.vocabulary)
            .fill_null(-1)
            .to_numpy()
            + _DOCUMENT_END
            + 1
        )
        patterns = np.where(self._rows == PADDING, PADDING, word_to_symbol[self._rows])
        candidate_ids = np.flatnonzero((patterns != _DOCUMENT_END).all(axis=1))
        pattern_indices, match_positions = FMIndex(symbols).find(
            patterns[candidate_ids]
        )
        return candidate_ids[pattern_indices], np.searchsorted(
            word_positions, match_positions
        )

    def _items_per_text(
        self, text_indices: np.ndarray, window_ids: np.ndarray, text_count: int
    ) -> pa.Array:
        items_by_text = defaultdict(set)
        for text_index, window_id in set(
            zip(text_indices.tolist(), window_ids.tolist(), strict=True)
        ):
            item_indices = self._items[
                self._item_offsets[window_id] : self._item_offsets[window_id + 1]
            ]
            items_by_text[text_index].update(
                self._item_ids[item_index] for item_index in item_indices
            )
        return pa.array(
            [sorted(items_by_text[i] - {None}) for i in range(text_count)],
            pa.list_(pa.string()),
        )


def _merge_runs(
    starts: np.ndarray, ends: np.ndarray, text_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort word intervals and merge those that overlap or are adjacent within the same text."""
    order = np.argsort(starts)
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    text_indices = text_indices[order]
    is_run_start = np.ones(len(starts), bool)
    is_run_start[1:] = (starts[1:] > max_ends[:-1]) | (
        text_indices[1:] != text_indices[:-1]
    )
    return starts[is_run_start], max_ends[np.roll(is_run_start, -1)]


def _build_span_arrays(
    offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    spans = pa.StructArray.from_arrays(
        [starts.astype(np.int32), ends.astype(np.int32)], names=["start", "end"]
    )
    return pa.ListArray.from_arrays(offsets, spans)
