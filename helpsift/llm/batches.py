"""Helpers for converting between Arrow batches and NumPy arrays within a task, in size-bounded slices."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Intermediate arrays use roughly 50 times the memory of the input text.
SLICE_BYTES = 1 << 20


def slice_by_size(sizes: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield contiguous row slices that exceed ``target_bytes`` by at most the size of their last row."""
    lengths = sizes.fill_null(0).to_numpy().astype(np.int64)
    slice_ids = (np.cumsum(lengths) - lengths) // target_bytes
    for start, stop in pairwise(
        [0, *(np.flatnonzero(np.diff(slice_ids)) + 1), len(lengths)]
    ):
        yield slice(int(start), int(stop))


def make_batched_text_udf(
    batch_fn: Callable[[pa.Array], pa.Array],
    return_type: str,
    target_bytes: int = SLICE_BYTES,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``batch_fn`` to whole texts in slices of about ``target_bytes``."""

    def apply_in_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                batch_fn(texts[row_slice])
                for row_slice in slice_by_size(pc.binary_length(texts), target_bytes)
            ]
        )

    return arrow_udf(apply_in_slices, return_type)


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts, and their start offsets followed by the final end offset."""
    binary = texts.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data_buffer = binary.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a data buffer and its offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)
