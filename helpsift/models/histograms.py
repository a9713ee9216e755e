"""Executor-side tree training: store rows as bin indices and aggregate them into per-node histograms.

Sparse features store only their nonzero entries, so the cost scales with the number of terms in a review
rather than the vector size. Nodes are numbered from 1; node n has the children 2n and 2n + 1.
"""

from __future__ import annotations

import mmap
import os
import pickle
import sys
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_BINS = 32
SCORE_BINS = 65_536
BLOCK_ROWS = 60_000
BLOCK_VALUES = 1_500_000
DENSE_SHARE = 0.2
MAX_STRIP_LENGTH = 16
# Chunks of bin indices aggregated per batch, sized so that intermediate arrays fit in the CPU cache.
STEP_STRIPS = 12_000

# The splits at each tree level, as (node, feature, the feature's last bin that goes to the left child).
LevelSplits = Sequence[Sequence[tuple[int, int, int]]]
# (path, a block's fields pickled without their array buffers, each buffer's byte range in the file).
BlockFile = tuple[str, bytes, Sequence[tuple[int, int]]]


class Bins(NamedTuple):
    """Concatenated bins of all features: each bin's feature and upper edge, and each feature's first and zero bin."""

    feature: np.ndarray
    upper: np.ndarray
    first: np.ndarray
    zero: np.ndarray


class Block(NamedTuple):
    """A block of binned rows with their margins for each fit.

    Node assignment is column-oriented: ``dense`` holds full columns, and for sparse features the rows in bin b are
    ``members[starts[b]:starts[b + 1]]``. Aggregation is row-oriented: ``strips`` holds fixed-length chunks of bin
    indices, and ``owners`` maps each chunk to its row. Chunks of rows with the modal ``usual_weight`` come first.

    A block backed by a ``file`` pickles only its margins and file metadata; the rest is memory-mapped on load.
    """

    is_held_out: bool
    key: np.ndarray
    sign: np.ndarray
    weight: np.ndarray
    dense: dict[int, np.ndarray]
    members: np.ndarray
    starts: np.ndarray
    strips: np.ndarray
    owners: np.ndarray
    usual_weight: float
    margins: dict[int, np.ndarray]
    file: BlockFile | None = None

    def __reduce__(self) -> tuple:
        return (
            (_mmap_block, (self.file, self.margins))
            if self.file
            else (type(self), tuple(self))
        )


class HistogramRequest(NamedTuple):
    """The nodes below ``levels`` that need histograms. A row is sampled if its rehashed key is at most ``limit``."""

    levels: LevelSplits
    nodes: Sequence[int]
    factor: int
    offset: int
    limit: int


def serialize_blocks(
    batches: Iterable[pa.RecordBatch], bins: Bins, shared_dir: str | None
) -> Iterator[pa.RecordBatch]:
    """Yield a partition as pickled blocks of bounded size, file-backed if given a directory mounted on all machines."""
    for table in _iter_bounded_tables(batches):
        is_held_out = table["is_held_out"].to_numpy()
        for flag in np.unique(is_held_out):
            block = _bin_rows(
                table.filter(is_held_out == flag).combine_chunks().to_batches()[0], bins
            )
            yield pa.record_batch(
                {
                    "block": [
                        cloudpickle.dumps(
                            _write_block_file(block, shared_dir)
                            if shared_dir
                            else block
                        )
                    ]
                }
            )


def update_margins(
    block: Block, bins: Bins, trees: Mapping[int, tuple[LevelSplits, np.ndarray]]
) -> Block:
    """Return the block with each fit's new tree applied, given as its splits and margin update per bottom-level node."""
    margins = dict(block.margins)
    for fit_id, (levels, leaf_values) in trees.items():
        margins[fit_id] = margins.get(fit_id, 0) + _take(
            leaf_values, _assign_nodes(block, bins, levels)
        )
    return block._replace(margins=margins)


def compute_histograms(
    blocks: Iterable[Block],
    bins: Bins,
    requests: Mapping[int, HistogramRequest],
    eval_ids: Sequence[int],
) -> dict[tuple[str, int], np.ndarray]:
    """Compute the requested training histograms ('sums'), plus validation 'scores' for the fits in ``eval_ids``.

    Training histograms exclude the zero bins, whose entries are not stored, and end with a totals bin for all rows.
    """
    sums = {
        fit_id: np.zeros((3, len(request.nodes), len(bins.upper) + 2))
        for fit_id, request in requests.items()
    }
    scores = {}
    for block in blocks:
        if block.is_held_out:
            for fit_id in eval_ids:
                scores[fit_id] = scores.get(fit_id, 0) + _compute_score_histogram(
                    block, fit_id
                )
        else:
            for fit_id, request in requests.items():
                _add_node_sums(sums[fit_id], block, bins, fit_id, request)
    downcast = {
        ("scores", fit_id): counts.astype(np.min_scalar_type(counts.max()))
        for fit_id, counts in scores.items()
    }
    return {
        ("sums", fit_id): histogram[:, :, :-1] for fit_id, histogram in sums.items()
    } | downcast


def add_summaries(left: dict, right: dict) -> dict:
    """Merge the histograms of two partitions."""
    return (
        left
        | right
        | {
            key: np.add(left[key], right[key], dtype=float)
            for key in left.keys() & right.keys()
        }
    )


def _iter_bounded_tables(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, num_rows, num_values = [], 0, 0
    for batch in batches:
        buffer.append(batch)
        num_rows = num_rows + len(batch)
        num_values = num_values + len(batch["values"].flatten())
        if num_rows >= BLOCK_ROWS or num_values >= BLOCK_VALUES:
            yield pa.Table.from_batches(buffer)
            buffer, num_rows, num_values = [], 0, 0
    if num_rows:
        yield pa.Table.from_batches(buffer)


def _bin_rows(rows: pa.RecordBatch, bins: Bins) -> Block:
    def to_sort_keys(features: np.ndarray, values: np.ndarray) -> np.ndarray:
        # Complex numbers sort by their real part first, so one binary search covers all features.
        return np.column_stack([features, values]).view(complex).ravel()

    lengths = rows["values"].value_lengths().to_numpy()
    row_ids = np.repeat(
        np.arange(len(rows), dtype=np.min_scalar_type(len(rows))), lengths
    )
    feature_ids = np.arange(len(row_ids)) - np.repeat(
        lengths.cumsum() - lengths, lengths
    )
    is_sparse = rows["indices"].is_valid().to_numpy(zero_copy_only=False)
    feature_ids[np.repeat(is_sparse, lengths)] = rows["indices"].flatten().to_numpy()
    # A NaN in the validation data goes right at every split, as it does at inference time.
    values = np.fmin(rows["values"].flatten().to_numpy(), np.inf)
    bin_ids = np.searchsorted(
        to_sort_keys(bins.feature, bins.upper), to_sort_keys(feature_ids, values)
    )

    nonzero = bin_ids != bins.zero[feature_ids]
    rows_by_bin = row_ids[nonzero][
        np.argsort(
            bin_ids[nonzero].astype(np.min_scalar_type(len(bins.upper))), kind="stable"
        )
    ]
    bin_sizes = np.bincount(bin_ids[nonzero], minlength=len(bins.upper))
    is_dense = np.add.reduceat(bin_sizes, bins.first[:-1]) > DENSE_SHARE * len(rows)
    offsets = np.r_[0, bin_sizes.cumsum()]
    weight = rows["weight"].to_numpy().astype(np.float32)
    return Block(
        rows["is_held_out"][0].as_py(),
        rows["key"].to_numpy().astype(np.uint32),
        rows["sign"].to_numpy().astype(np.int8),
        weight,
        {
            feature: _column(rows_by_bin, offsets, bins, feature, len(rows))
            for feature in np.flatnonzero(is_dense).tolist()
        },
        rows_by_bin[np.repeat(~is_dense[bins.feature], bin_sizes)],
        np.r_[0, (bin_sizes * ~is_dense[bins.feature]).cumsum()],
        *_build_bin_chunks(row_ids[nonzero], bin_ids[nonzero], weight, len(bins.upper)),
        {},
    )


def _build_bin_chunks(
    row_ids: np.ndarray, bin_ids: np.ndarray, weight: np.ndarray, num_bins: int
) -> tuple[np.ndarray, np.ndarray, float]:
    """Split row-ordered bin indices into chunks. Each row ends with the totals bin, padded with ``num_bins + 1``."""
    row_sizes = np.bincount(row_ids, minlength=len(weight))
    chunk_size = min(
        range(1, MAX_STRIP_LENGTH + 1),
        key=lambda size: (row_sizes // size + 1).sum() * (size + 2),
    )
    chunk_counts = row_sizes // chunk_size + 1
    offsets = (chunk_counts.cumsum() - chunk_counts) * chunk_size
    chunks = np.full(
        chunk_counts.sum() * chunk_size, num_bins + 1, np.min_scalar_type(num_bins + 1)
    )
    chunks[
        np.arange(len(row_ids))
        + np.repeat(offsets - (row_sizes.cumsum() - row_sizes), row_sizes)
    ] = bin_ids
    chunks[offsets + row_sizes] = num_bins

    chunk_rows = np.repeat(np.arange(len(weight), dtype=row_ids.dtype), chunk_counts)
    unique_weights, frequencies = np.unique(weight, return_counts=True)
    modal_weight = unique_weights[frequencies.argmax()]
    order = np.argsort(weight[chunk_rows] != modal_weight, kind="stable")
    return chunks.reshape(-1, chunk_size)[order], chunk_rows[order], float(modal_weight)


def _write_block_file(block: Block, shared_dir: str) -> Block:
    path = os.path.join(shared_dir, uuid.uuid4().hex)
    buffers = []
    spans = []
    metadata = pickle.dumps(block[:-2], protocol=5, buffer_callback=buffers.append)
    with open(path, "xb") as file:
        for buffer in buffers:
            # Pad to a 64-byte boundary, as NumPy is slow on unaligned arrays.
            file.write(bytes(-file.tell() % 64))
            start = file.tell()
            spans.append((start, start + file.write(buffer)))
    return block._replace(file=(path, metadata, spans))


def _mmap_block(file: BlockFile, margins: dict[int, np.ndarray]) -> Block:
    path, metadata, spans = file
    with open(path, "rb") as handle:
        view = memoryview(mmap.mmap(handle.fileno(), 0, access=mmap.ACCESS_COPY))
    return Block(
        *pickle.loads(metadata, buffers=[view[start:end] for start, end in spans]),
        margins,
        file,
    )


def _column(
    rows_by_bin: np.ndarray, offsets: np.ndarray, bins: Bins, feature: int, rows: int
) -> np.ndarray:
    start, end = bins.first[feature : feature + 2]
    column = np.full(rows, bins.zero[feature] - start, np.uint8)
    column[rows_by_bin[offsets[start] : offsets[end]]] = np.repeat(
        np.arange(end - start), np.diff(offsets[start : end + 1])
    )
    return column


def _assign_nodes(block: Block, bins: Bins, levels: LevelSplits) -> np.ndarray:
    """Return each row's node after applying ``levels``. Rows that reach a leaf early go left at every later level."""
    node_ids = np.ones(len(block.key), np.min_scalar_type((2 << len(levels)) - 1))
    for splits in levels:
        goes_right = np.zeros(len(node_ids), bool)
        for parent, feature, last_left_bin in splits:
            if feature in block.dense:
                goes_right |= (node_ids == parent) & (
                    block.dense[feature] > last_left_bin
                )
                continue
            split_bin = bins.first[feature] + last_left_bin + 1
            zero_goes_right = bins.zero[feature] >= split_bin
            if zero_goes_right:
                goes_right |= node_ids == parent
            start, end = (
                (bins.first[feature], split_bin)
                if zero_goes_right
                else (split_bin, bins.first[feature + 1])
            )
            non_default_rows = block.members[block.starts[start] : block.starts[end]]
            goes_right[non_default_rows[node_ids.take(non_default_rows) == parent]] = (
                not zero_goes_right
            )
        node_ids += node_ids
        node_ids += goes_right.view(np.uint8)
    return node_ids


def _add_node_sums(
    sums: np.ndarray, block: Block, bins: Bins, fit_id: int, request: HistogramRequest
) -> None:
    """Accumulate count, weight and weighted residual by node and bin, reading only the requested rows' chunks."""
    # A row's slot is the 1-based position of its node in the request, or 0 if the row is excluded.
    row_slots = (
        block.key * np.uint32(request.factor) + np.uint32(request.offset)
        <= request.limit
    ).view(np.uint8)
    if request.levels:
        node_slots = np.zeros(
            2 << len(request.levels), np.min_scalar_type(len(request.nodes))
        )
        node_slots[request.nodes] = np.arange(1, len(request.nodes) + 1)
        row_slots = row_slots * _take(
            node_slots, _assign_nodes(block, bins, request.levels)
        )
    chunk_ids = np.flatnonzero(_take(row_slots > 0, block.owners))

    counts, (_, weight_sums, residual_sums) = np.zeros(sums[0].size), sums.reshape(
        3, -1
    )
    for start in range(0, len(chunk_ids), STEP_STRIPS):
        batch = chunk_ids[start : start + STEP_STRIPS]
        row_ids = _take(block.owners, batch).astype(np.intp)
        weight = _take(block.weight, row_ids)
        sign = _take(block.sign, row_ids)
        # The first tree fits the labels, encoded as -1 and 1; later trees fit the negative gradient of the log loss.
        residual = (
            2 * (sign - np.tanh(_take(block.margins[fit_id], row_ids)))
            if fit_id in block.margins
            else sign
        )
        ones = np.ones(len(row_ids))
        weighted_residual = (weight * residual).astype(float)
        num_modal = np.count_nonzero(weight == block.usual_weight)
        weight_delta = weight[num_modal:].astype(float) - block.usual_weight
        node_offsets = (_take(row_slots, row_ids) - 1).astype(np.intp) * sums.shape[2]
        for bin_ids in block.strips.take(batch, axis=0).T:
            flat_indices = node_offsets + bin_ids
            np.add.at(counts, flat_indices, ones)
            np.add.at(weight_sums, flat_indices[num_modal:], weight_delta)
            np.add.at(residual_sums, flat_indices, weighted_residual)
    sums[0] += counts.reshape(sums[0].shape)
    weight_sums += counts * block.usual_weight


def _take(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    # All indices are valid; "wrap" is only used to skip the bounds check.
    return values.take(indices, mode="wrap")


def _compute_score_histogram(block: Block, fit_id: int) -> np.ndarray:
    """Count the unhelpful and helpful rows in each predicted probability bin."""
    score_bin = (
        (1 + np.tanh(block.margins[fit_id], dtype=float)) * (SCORE_BINS / 2)
    ).astype(np.intp)
    return np.bincount(
        score_bin + (block.sign > 0) * (SCORE_BINS + 1), minlength=2 * (SCORE_BINS + 1)
    ).reshape(2, -1)
