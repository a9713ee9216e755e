"""Document scoring with a fully distributed stupid-backoff n-gram model (Brants et al., 2007).

A word's score is count(context + word) / count(context) for the longest context in which it was seen,
multiplied by a discount for each backoff step. An out-of-vocabulary word is scored with a count of 1
and one additional discount.

The model is a count table, partitioned by n-gram hash, that is joined to the documents' exploded
n-grams. Two optimizations reduce the cost of that join:

- Documents are hash-partitioned into blocks, and n-grams are deduplicated within each block. Even the
  most frequent n-gram has only one row per block, which avoids key skew.
- A block's n-grams for each partition are shuffled as a single array. After the shuffle they are
  exploded, aggregated into the partition's count table and joined to it in Arrow.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, lit, octet_length, pmod, try_divide

from helpsift.errors import InputError
from helpsift.llm.batches import to_byte_buffer, from_byte_buffer
from helpsift.llm.corpus import stored, sanitize_text
from helpsift.llm.words import RollingHasher, TokenizedTexts

ORDER = 3
DISCOUNT = 0.4
BLOCK_BYTES = 4 << 20

# Per-row overhead added to the text size when sizing blocks.
_ROW_BYTES = 32
# Use one task per block, capped at the larger of this threshold and spark.sql.shuffle.partitions.
_TASK_COUNT_THRESHOLD = 20_000
# Number of low-order hash bytes used as an n-gram's key within a partition. The high bits select the partition.
_KEY_BYTES = 6


def score_documents(
    docs_df: DataFrame,
    train_df: DataFrame | None = None,
    order: int = ORDER,
    discount: float = DISCOUNT,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Score documents with a stupid-backoff n-gram model, returning one row per input row.

    Output columns: ``doc_id``, ``n_words``, ``n_backed_off``, ``n_unknown``, ``log_score``, ``perplexity``.

    N-gram counts come from ``train_df``. If it is omitted, leave-one-out counts from ``docs_df`` are used, since a
    document would never back off if its own n-grams were counted. Duplicate rows count as separate documents.

    ``log_score`` is the sum of the natural logs of the word scores. N-grams do not cross document boundaries, so
    a document's first words use a shorter context. Null or empty text yields zero words, a score of 0 and a
    null perplexity. IDs may be null, other columns are ignored, and empty input produces an empty result.
    """
    if order < 1 or not 0 < discount <= 1:
        raise InputError(
            "the order must be at least 1, and the discount above 0 and at most 1"
        )
    blocks = _DocumentBlocks(docs_df, block_bytes)
    train_blocks = (
        blocks if train_df is None else _DocumentBlocks(train_df, block_bytes)
    )
    leave_one_out = train_df is None
    num_partitions = max(blocks.count, train_blocks.count)
    # Each pass shuffles about one n-gram per word, regardless of order. The 0-gram gives the total word count.
    passes = [*([length] for length in range(order, 2, -1)), [0, 1, 2][: order + 1]]
    count_dfs = [
        _join_ngram_counts(blocks, train_blocks, lengths, num_partitions).withColumn(
            "pass", lit(pass_index)
        )
        for pass_index, lengths in enumerate(passes)
    ]

    def score_block(block: pa.Table, joined_counts: pa.Table) -> pa.Table:
        words = TokenizedTexts(block["text"].combine_chunks())
        counts = {}
        hasher = RollingHasher(words)
        for pass_index, lengths in enumerate(passes):
            ngrams = _BlockNgrams(words, hasher, lengths, num_partitions)
            counts |= ngrams.model_counts(
                joined_counts.filter(joined_counts["pass"].to_numpy() == pass_index),
                leave_one_out,
            )
        return pa.table(
            {
                "doc_id": block["doc_id"],
                **_compute_document_scores(words, counts, discount),
            }
        )

    counts_by_block = (
        reduce(DataFrame.union, count_dfs)
        .repartitionById(blocks.tasks, "block")
        .groupBy("block")
    )
    schema = (
        "doc_id long, n_words long, n_backed_off long, n_unknown long, log_score double"
    )
    scores_df = blocks.grouped.cogroup(counts_by_block).applyInArrow(
        score_block, schema
    )
    return scores_df.withColumn(
        "perplexity", exp(try_divide(-col("log_score"), "n_words"))
    )


class _DocumentBlocks:
    """Documents deterministically partitioned by content hash into blocks of roughly equal size."""

    def __init__(self, docs_df: DataFrame, block_bytes: int):
        texts_df = docs_df.select(
            col("doc_id").cast("long"), sanitize_text().alias("text")
        )
        total_bytes = (
            texts_df.agg(F.sum(octet_length("text") + _ROW_BYTES)).first()[0] or 0
        )
        spark = docs_df.sparkSession
        self.count = max(
            math.ceil(total_bytes / block_bytes), spark.sparkContext.defaultParallelism
        )
        self.tasks = min(
            self.count,
            max(
                int(spark.conf.get("spark.sql.shuffle.partitions")),
                _TASK_COUNT_THRESHOLD,
            ),
        )
        blocks_df = texts_df.withColumn(
            "block", pmod(F.hash("doc_id", "text"), self.count)
        )
        self.grouped: GroupedData = blocks_df.repartitionById(
            self.tasks, "block"
        ).groupBy("block")

    def ngrams(self, lengths: Sequence[int], num_partitions: int) -> DataFrame:
        """Return the sorted distinct ``grams`` and their ``counts`` per ``block`` and hash-range partition ``part``."""

        def pack_ngrams(block: pa.Table) -> pa.Table:
            words = TokenizedTexts(block["text"].combine_chunks())
            by_partition = _BlockNgrams(
                words, RollingHasher(words), lengths, num_partitions
            ).by_part()
            return by_partition.append_column(
                "block", pa.repeat(block["block"][0], len(by_partition))
            )

        return self.grouped.applyInArrow(
            pack_ngrams, "part int, grams binary, counts binary, block int"
        )


def _join_ngram_counts(
    blocks: _DocumentBlocks,
    train_blocks: _DocumentBlocks,
    lengths: Sequence[int],
    num_partitions: int,
) -> DataFrame:
    """Return the training corpus counts (``totals``) of the n-grams in each block and partition."""
    ngrams_df = blocks.ngrams(lengths, num_partitions).withColumn(
        "is_counted", lit(train_blocks is blocks)
    )
    if train_blocks is not blocks:
        train_ngrams_df = (
            train_blocks.ngrams(lengths, num_partitions)
            .drop("block")
            .withColumn("is_counted", lit(True))
        )
        ngrams_df = ngrams_df.unionByName(train_ngrams_df, allowMissingColumns=True)
    by_partition = ngrams_df.repartitionById(
        max(blocks.tasks, train_blocks.tasks), "part"
    ).groupBy("part")
    return stored(
        by_partition.applyInArrow(
            _count_and_join, "part int, block int, totals array<long>"
        ),
        "ngram-counts",
    )


def _count_and_join(part: pa.Table) -> pa.Table:
    """Explode one partition's n-grams, aggregate their counts and join the totals back to each block's n-grams."""
    (keys, key_offsets), (counts, _) = (
        to_byte_buffer(part[name].combine_chunks()) for name in ("grams", "counts")
    )
    offsets = key_offsets // _KEY_BYTES
    exploded = pa.table(
        {
            "gram": np.pad(keys.reshape(-1, _KEY_BYTES), ((0, 0), (0, 8 - _KEY_BYTES)))
            .view("<u8")
            .ravel(),
            "count": counts.view("<i4")
            * np.repeat(part["is_counted"].to_numpy(), np.diff(offsets)),
        }
    )
    count_table = exploded.group_by("gram", use_threads=False).aggregate(
        [("count", "sum")]
    )
    totals = count_table["count_sum"].take(
        pc.index_in(exploded["gram"], value_set=count_table["gram"])
    )
    block_totals = pa.ListArray.from_arrays(offsets, totals.combine_chunks())
    return (
        part.select(["part", "block"]).append_column("totals", block_totals).drop_null()
    )


class _BlockNgrams:
    """A block's n-gram occurrences for the given lengths, sorted by hash and then by position."""

    def __init__(
        self,
        words: TokenizedTexts,
        hasher: RollingHasher,
        lengths: Sequence[int],
        num_partitions: int,
    ):
        self._words, self._lengths = words, lengths
        hashes = np.zeros((len(lengths), len(words.ids)), np.uint64)
        for row, length in zip(hashes, lengths, strict=True):
            if length:
                row[length - 1 :] = hasher.windows(length)
        valid_positions = np.flatnonzero(
            _cumulative_word_counts(words) >= np.array(lengths)[:, None]
        )
        self._places, sorted_hashes = _sort_by_hash(valid_positions, hashes.ravel())
        self._is_new = np.ones(len(sorted_hashes), bool)
        self._is_new[1:] = sorted_hashes[1:] != sorted_hashes[:-1]
        self._grams, self._occurrences = sorted_hashes.compress(
            self._is_new
        ), _run_lengths(self._is_new)
        partition_ids = ((self._grams >> 32) * num_partitions >> 32).astype(np.int32)
        partition_starts = np.flatnonzero(np.diff(partition_ids, prepend=-1))
        self._parts = partition_ids[partition_starts]
        self._part_offsets = np.append(partition_starts, len(partition_ids))

    def by_part(self) -> pa.Table:
        """Return one row per partition with its distinct n-grams and their counts."""
        keys = (
            self._grams.astype("<u8")
            .view(np.uint8)
            .reshape(-1, 8)[:, :_KEY_BYTES]
            .ravel()
        )
        grams = from_byte_buffer(keys, self._part_offsets * _KEY_BYTES)
        counts = from_byte_buffer(
            self._occurrences.astype("<i4"), self._part_offsets * 4
        )
        return pa.table(
            {
                "part": self._parts,
                "grams": grams.cast(pa.binary()),
                "counts": counts.cast(pa.binary()),
            }
        )

    def model_counts(
        self, joined_counts: pa.Table, leave_one_out: bool
    ) -> dict[int, np.ndarray]:
        """Return, per length, the model count of the n-gram ending at each word, or 0 if there is none."""
        totals = (
            joined_counts.sort_by("part")["totals"]
            .combine_chunks()
            .flatten()
            .to_numpy()
        )
        counts_per_occurrence = np.repeat(totals, self._occurrences)
        if leave_one_out:
            doc_indices = np.tile(
                self._words.text_of.astype(np.int32), len(self._lengths)
            )[self._places]
            within_doc_counts = _run_lengths(
                self._is_new | (doc_indices != np.roll(doc_indices, 1))
            )
            counts_per_occurrence -= np.repeat(within_doc_counts, within_doc_counts)
        counts_per_word = np.zeros((len(self._lengths), len(self._words.ids)), np.int64)
        counts_per_word.ravel()[self._places] = counts_per_occurrence
        return dict(zip(self._lengths, counts_per_word, strict=True))


def _sort_by_hash(
    positions: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Stable-sort positions by hash and return them with their hashes.

    Sorting hashes with the position packed into the low bits is several times faster than ``argsort``,
    and leaves the final ``argsort`` with nearly sorted input.
    """
    position_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    positions = (
        np.sort(hashes[positions] & ~position_mask | positions.view(np.uint64))
        & position_mask
    ).view(np.int64)
    nearly_sorted = hashes[positions]
    order = np.argsort(nearly_sorted, kind="stable")
    return positions[order], nearly_sorted[order]


def _run_lengths(is_run_start: np.ndarray) -> np.ndarray:
    return np.diff(np.flatnonzero(is_run_start), append=len(is_run_start))


def _cumulative_word_counts(words: TokenizedTexts) -> np.ndarray:
    return np.arange(1, len(words.ids) + 1) - words.offsets[words.text_of]


def _compute_document_scores(
    words: TokenizedTexts, counts: dict[int, np.ndarray], discount: float
) -> dict[str, np.ndarray]:
    """Score each word with backoff and sum per document. ``counts[n]`` counts the n-gram ending at each word."""
    max_order = np.minimum(_cumulative_word_counts(words), len(counts) - 1)
    matched_order = np.zeros_like(max_order)
    ratio = 1 / np.maximum(counts[0], 1)
    for length in range(1, len(counts)):
        seen = np.flatnonzero(counts[length])
        context_counts = counts[length - 1][seen - 1] if length > 1 else counts[0][seen]
        matched_order[seen], ratio[seen] = length, counts[length][seen] / np.maximum(
            context_counts, 1
        )

    def sum_by_document(values: np.ndarray) -> np.ndarray:
        return np.bincount(words.text_of, values, len(words.offsets) - 1)

    return {
        "n_words": np.diff(words.offsets),
        "n_backed_off": sum_by_document(matched_order < max_order).astype(np.int64),
        "n_unknown": sum_by_document(matched_order == 0).astype(np.int64),
        "log_score": sum_by_document(
            np.log(ratio) + (max_order - matched_order) * math.log(discount)
        ).astype(np.float64),
    }
