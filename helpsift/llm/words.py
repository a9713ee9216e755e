"""Tokenize batches of texts into integer arrays for the operators that work on word sequences."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash

from helpsift.llm.batches import to_byte_buffer, from_byte_buffer, lengths_to_offsets

# Maps word bytes to their case-folded form and separator bytes to 0.
_CASE_FOLD_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 0 for byte in range(256)
).lower()
# Must be odd to be invertible modulo 2**64.
_HASH_BASE = 0x9E3779B97F4A7C15


class TokenizedTexts:
    """The words of a batch of texts, in order. A word is a run of ASCII letters, digits and non-ASCII characters.

    Attributes:
        vocabulary: The distinct words as bytes, with A-Z lowercased.
        ids: The vocabulary index of each word.
        offsets: The index of each text's first word, followed by the total word count.
        text_of: The index of the text that each word belongs to.
    """

    def __init__(self, texts: pa.Array):
        self._data, self._text_starts = to_byte_buffer(texts)
        case_folded = np.frombuffer(
            self._data.tobytes().translate(_CASE_FOLD_TABLE), np.uint8
        )
        is_word_byte = case_folded != 0
        continues_word = np.zeros(len(case_folded) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[self._text_starts] = False
        self._starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        lengths = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1 - self._starts

        encoded = from_byte_buffer(
            case_folded[is_word_byte], lengths_to_offsets(lengths)
        ).dictionary_encode()
        self.vocabulary = encoded.dictionary
        self.ids = encoded.indices.to_numpy()
        self.offsets = np.searchsorted(self._starts, self._text_starts)
        self.text_of = np.repeat(np.arange(len(texts)), np.diff(self.offsets))

    def line_offsets(self) -> np.ndarray:
        """Return word offsets like ``offsets``, but for each line that contains words."""
        return np.union1d(
            self.offsets,
            np.searchsorted(self._starts, np.flatnonzero(self._data == ord("\n"))),
        )

    def spans(
        self, starts: np.ndarray, stops: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert word ranges to code point spans in their texts. A span extends to the next word or end of text."""
        text_idx = self.text_of[starts]
        utf8_continuations = np.flatnonzero(self._data & 0xC0 == 0x80)
        ends = np.minimum(
            np.append(self._starts, len(self._data))[stops],
            self._text_starts[text_idx + 1],
        )
        text_start, start, end = (
            i - np.searchsorted(utf8_continuations, i)
            for i in (self._text_starts[text_idx], self._starts[starts], ends)
        )
        return start - text_start, end - text_start


class RollingHasher:
    """Computes the 64-bit hash of any word range in constant time. Hashes are stable across batches."""

    def __init__(self, words: TokenizedTexts):
        hashes = np.fromiter(
            map(
                xxhash.xxh3_64_intdigest,
                words.vocabulary.to_numpy(zero_copy_only=False),
            ),
            np.uint64,
        )
        num_words = len(words.ids)
        self._sums = np.zeros(num_words + 1, np.uint64)
        np.cumsum(
            hashes[words.ids] * np.full(num_words, _HASH_BASE, np.uint64).cumprod(),
            out=self._sums[1:],
        )
        self._unshift = np.full(
            num_words + 1, pow(_HASH_BASE, -1, 1 << 64), np.uint64
        ).cumprod()

    def between(
        self, starts: np.ndarray | slice, stops: np.ndarray | slice
    ) -> np.ndarray:
        """Hash each word range ``[start, stop)``."""
        return mix64((self._sums[stops] - self._sums[starts]) * self._unshift[starts])

    def windows(self, length: int) -> np.ndarray:
        """Hash every sliding window of ``length`` words, including windows that cross text boundaries."""
        return self.between(
            slice(0, max(len(self._sums) - length, 0)), slice(length, None)
        )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixing function in which every input bit can affect every output bit."""
    values = (values ^ (values >> 32)) * np.uint64(_HASH_BASE)
    return values ^ (values >> 29)
