"""Encode text as SentencePiece token ids using unigram Viterbi search, and decode ids back to text."""

from __future__ import annotations

import os
from collections.abc import Sequence
from itertools import pairwise
from typing import Literal, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, size
from sentencepiece import SentencePieceProcessor

from helpsift.errors import InputError
from helpsift.llm.batches import (
    to_byte_buffer,
    from_byte_buffer,
    lengths_to_offsets,
    ranges,
    slice_by_size,
    make_batched_text_udf,
)
from helpsift.llm.corpus import sanitize_text
from helpsift.llm.double_array import DoubleArrayTrie

DEFAULT_MODEL = "piece_bpe_32k.model"
SPACE_MARKER = "▁"
# A character encoded with byte fallback scores this much below the rarest piece.
FALLBACK_PENALTY = 10.0

_SPACE = ord(" ")


class Piece(NamedTuple):
    """A vocabulary entry. Byte pieces have the form ``<0x0A>``; special pieces are never produced by encoding."""

    text: str
    log_score: float = 0.0
    kind: Literal["text", "byte", "special"] = "text"


class PieceCodec:
    """Column functions to encode and decode token ids. Ids index ``pieces``, which must include all 256 byte pieces.

    Text is not normalised, so the round trip is lossless. This includes a literal U+2581, which is encoded
    with byte fallback to distinguish it from the whitespace marker.
    """

    def __init__(self, pieces: Sequence[Piece], leading_space: bool = True):
        surfaces = [_piece_to_bytes(piece) for piece in pieces]
        text_ids, byte_ids = (
            {
                surfaces[piece_id]: piece_id
                for piece_id, piece in enumerate(pieces)
                if piece.kind == kind
            }
            for kind in ("text", "byte")
        )
        self._leading_space = leading_space
        self._surfaces = pa.array(surfaces, pa.large_binary())
        self._lengths = np.array([len(surface) for surface in surfaces])
        self._trie = DoubleArrayTrie(text_ids)
        self._byte_ids = np.array(
            [byte_ids[bytes([byte])] for byte in range(256)], np.int32
        )
        self._is_piece = np.array([bytes([byte]) in text_ids for byte in range(256)])
        self._scores = np.array([piece.log_score for piece in pieces], np.float64)
        fallback_score = (
            self._scores[list(text_ids.values())].min(initial=0) - FALLBACK_PENALTY
        )
        self._scores[self._byte_ids] = np.where(
            np.arange(256) & 0xC0 == 0x80, 0, fallback_score
        )
        self._words_are_independent = not any(
            b" " in surface.lstrip(b" ") for surface in text_ids
        )

    def encode(self, text: Column) -> Column:
        """Return the token ids of the segmentation with the highest total log score. Null and '' give an empty array."""
        return make_batched_text_udf(self._encode, "array<int>")(text)

    def decode(self, ids: Column) -> Column:
        """Decode token ids to text. Null, special and out-of-range ids are skipped; invalid UTF-8 becomes U+FFFD."""

        def decode_batch(id_lists: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [
                    self._decode(id_lists[rows])
                    for rows in slice_by_size(pc.list_value_length(id_lists))
                ]
            )

        return arrow_udf(decode_batch, "string")(ids)

    def encode_verified(self, text: Column) -> Column:
        """Return ``struct<ids, is_exact>``: the output of ``encode`` and whether it decodes to the original text."""

        def encode_and_verify(texts: pa.Array) -> pa.Array:
            ids = self._encode(texts)
            is_exact = pc.equal(self._decode(ids), texts.fill_null(""))
            return pa.StructArray.from_arrays(
                [ids, is_exact], names=["ids", "is_exact"]
            )

        return make_batched_text_udf(
            encode_and_verify, "struct<ids:array<int>,is_exact:boolean>"
        )(text)

    def _encode(self, texts: pa.Array) -> pa.Array:
        data, text_starts = to_byte_buffer(texts)
        if self._leading_space:
            lengths = np.diff(text_starts)
            data = np.insert(data, text_starts[:-1][lengths > 0], _SPACE)
            text_starts = lengths_to_offsets(lengths + (lengths > 0))

        # If no piece spans a word and the following space, run Viterbi only once per distinct word.
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = (
            (data[1:] == _SPACE) & (data[:-1] != _SPACE) & self._words_are_independent
        )
        is_boundary[text_starts] = True
        boundaries = np.flatnonzero(is_boundary)
        words = from_byte_buffer(data, boundaries).dictionary_encode()
        ids, id_offsets = self._viterbi(*to_byte_buffer(words.dictionary))

        word_indices = words.indices.to_numpy()
        counts = np.diff(id_offsets)[word_indices]
        token_offsets = lengths_to_offsets(counts)[
            np.searchsorted(boundaries, text_starts)
        ]
        return pa.ListArray.from_arrays(
            token_offsets, ids[ranges(id_offsets[word_indices], counts)]
        )

    def _viterbi(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated best-path piece ids and per-word offsets. The search is vectorized across words."""
        lengths = np.diff(offsets)
        word_starts = np.repeat(offsets[:-1], lengths)
        fallback_starts = np.flatnonzero(~self._is_piece[data])
        lattice = [
            *self._trie.matches(data, np.repeat(offsets[1:], lengths)),
            (fallback_starts, self._byte_ids[data[fallback_starts]]),
        ]
        starts, ids = map(np.concatenate, zip(*lattice, strict=True))
        depths = starts - word_starts[starts]
        order = np.argsort(
            depths.astype(np.min_scalar_type(depths.max(initial=0))), kind="stable"
        )
        starts, ids = starts[order], ids[order]
        ends = starts + self._lengths[ids]
        scores = self._scores[ids]

        best_scores = np.full(len(data) + 1, -np.inf)
        last_piece = np.zeros(len(data) + 1, np.int32)
        for depth, (low, high) in enumerate(
            pairwise(lengths_to_offsets(np.bincount(depths)))
        ):
            path_scores = scores[low:high] + (
                best_scores[starts[low:high]] if depth else 0
            )
            is_better = path_scores > best_scores[ends[low:high]]
            improved_ends = ends[low:high][is_better]
            best_scores[improved_ends], last_piece[improved_ends] = (
                path_scores[is_better],
                ids[low:high][is_better],
            )

        is_piece_end = np.zeros(len(data) + 1, bool)
        positions = offsets[1:]
        while len(positions):
            is_piece_end[positions] = True
            positions = positions - self._lengths[last_piece[positions]]
            positions = positions[positions > word_starts[positions]]
        piece_ends = np.flatnonzero(is_piece_end)
        return last_piece[piece_ends], np.searchsorted(
            piece_ends, offsets, side="right"
        )

    def _decode(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        data, offsets = to_byte_buffer(
            self._surfaces.take(
                pa.array(ids, mask=(ids < 0) | (ids >= len(self._surfaces)))
            )
        )
        bounds = offsets[
            lengths_to_offsets(pc.list_value_length(id_lists).fill_null(0).to_numpy())
        ]
        raw_bytes = data.tobytes()
        prefix = " " * self._leading_space
        texts = [
            raw_bytes[start:end].decode(errors="replace").removeprefix(prefix)
            for start, end in pairwise(bounds)
        ]
        return pa.array(texts, pa.string())


def load_codec(model_path: str | None = None) -> PieceCodec:
    """Load a codec from a SentencePiece model file, defaulting to ``DEFAULT_MODEL`` in ``$TOKENIZER_DIR``.

    The file is read only on the driver.
    """
    if model_path is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise InputError("name a SentencePiece model file, or set TOKENIZER_DIR")
        model_path = os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    model = SentencePieceProcessor(model_file=model_path)
    pieces = read_pieces(model)
    if sum(piece.kind == "byte" for piece in pieces) != 256:
        raise InputError(
            f"{model_path} has no byte fallback, so it cannot spell every text"
        )
    return PieceCodec(
        pieces, leading_space=model.normalize("a").startswith(SPACE_MARKER)
    )


def read_pieces(model: SentencePieceProcessor) -> list[Piece]:
    """Return the model's pieces with their log scores.

    Unigram models store log probabilities, which are used as is. BPE models store negated integer
    merge ranks, which are converted to log probabilities using Zipf's law.
    """

    def get_kind(piece_id: int) -> str:
        is_special = (
            model.is_control(piece_id)
            or model.is_unknown(piece_id)
            or model.is_unused(piece_id)
        )
        return (
            "special" if is_special else "byte" if model.is_byte(piece_id) else "text"
        )

    piece_ids = range(model.get_piece_size())
    kinds = np.array([get_kind(piece_id) for piece_id in piece_ids])
    scores = np.array(model.get_score(list(piece_ids)))
    raw_scores = scores[kinds == "text"]
    if np.array_equal(raw_scores, np.round(raw_scores)):
        zipf_weights = 1 / (np.argsort(np.argsort(-raw_scores, kind="stable")) + 1)
        scores[kinds == "text"] = np.log(zipf_weights / zipf_weights.sum())
    return list(
        map(Piece, model.id_to_piece(list(piece_ids)), scores.tolist(), kinds.tolist())
    )


def encode_documents(docs: DataFrame, codec: PieceCodec) -> DataFrame:
    """Return ``doc_id``, ``token_ids`` and ``n_tokens`` for every row, including duplicates and rows with null ids.

    Null and empty texts have no tokens. Other columns are ignored, and no shuffle is needed.
    """
    encoded = docs.select("doc_id", codec.encode(sanitize_text()).alias("token_ids"))
    return encoded.withColumn("n_tokens", size("token_ids").cast("long"))


def _piece_to_bytes(piece: Piece) -> bytes:
    """Return the bytes that a piece decodes to."""
    if piece.kind == "byte":
        return bytes([int(piece.text[1:-1], 16)])
    return (
        piece.text.replace(SPACE_MARKER, " ").encode() if piece.kind == "text" else b""
    )
