"""Word tokenisation and n-gram hashing for batches of texts, as flat offset and hash arrays."""

from __future__ import annotations

import string
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash

from feedmill.llm.batches import binary_array


def byte_class(members: bytes, negate: bool = False) -> bytes:
    """Build a ``bytes.translate`` table that maps ``members`` to 1 and all other bytes to 0."""
    return bytes((value in members) != negate for value in range(256))


NOT_SPACE = byte_class(string.whitespace.encode(), negate=True)
# ASCII letters and digits, plus all non-ASCII characters.
ALPHANUMERIC = byte_class(
    (string.ascii_letters + string.digits).encode() + bytes(range(128, 256))
)

_LOW_BYTES = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
_MAX_SHORT_WORD_LENGTH = 24
# The increment and the two multipliers of the SplitMix64 generator.
_GAMMA, _FIRST_MIX, _SECOND_MIX = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a 64-bit bijection in which every bit affects all others."""
    values = (values ^ (values >> 30)) * _FIRST_MIX
    values = (values ^ (values >> 27)) * _SECOND_MIX
    return values ^ (values >> 31)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def sorted_unique(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    sorted_values = np.sort(values)
    return sorted_values[run_starts(sorted_values)]


class TokenizedTexts:
    """A batch of texts split into words (runs of ``word_bytes``), indexed across the whole batch.

    Text ``i`` has the words from ``bounds[i]`` up to ``bounds[i + 1]``. ``lower`` lowercases A to Z.
    """

    def __init__(
        self, texts: pa.Array, word_bytes: bytes = NOT_SPACE, lower: bool = False
    ):
        self.texts = texts.to_pylist()
        # The padding allows an 8-byte read from any offset within a word.
        joined = b"\n".join([b"", *self.texts, b"\n" * 8])
        self.data = joined.lower() if lower else joined
        self.text_starts = np.cumsum([1, *(len(text) + 1 for text in self.texts)])
        is_word_byte = self.marks(word_bytes)
        self._edges = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        self.starts, self.ends = self._edges[::2], self._edges[1::2]
        self.lengths = self.ends - self.starts
        self.bounds = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.bounds)

    def marks(self, table: bytes) -> np.ndarray:
        """Return a mask of the bytes of ``data`` that are in a ``byte_class``."""
        return np.frombuffer(self.data.translate(table), bool)

    def count_bytes(self, table: bytes) -> np.ndarray:
        """Count each text's bytes in a ``byte_class``, which must not include the line feed."""
        return np.diff(
            np.searchsorted(np.flatnonzero(self.marks(table)), self.text_starts)
        )

    def sum_per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word values for each text."""
        return np.diff(
            np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[self.bounds]
        )

    def spelled(self, indices: np.ndarray) -> pa.Array:
        """Return the bytes of the words at the given indices."""
        return self._words_and_gaps.take(2 * indices)

    @cached_property
    def _words_and_gaps(self) -> pa.Array:
        return binary_array(self.data, np.append(self._edges, len(self.data)))

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.texts)), self.counts)

    @cached_property
    def remaining(self) -> np.ndarray:
        """The number of words from each word (inclusive) to the end of its text."""
        return np.repeat(self.bounds[1:], self.counts) - np.arange(len(self.starts))

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        blocks = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        first_block = blocks[self.starts] & _LOW_BYTES[np.minimum(self.lengths, 8)]
        hashes = mix64(first_block + self.lengths.view(np.uint64) * _GAMMA)
        pending = np.flatnonzero(self.lengths > 8)
        for offset in range(8, _MAX_SHORT_WORD_LENGTH, 8):
            bytes_left = self.lengths[pending] - offset
            block = (
                blocks[self.starts[pending] + offset]
                & _LOW_BYTES[np.minimum(bytes_left, 8)]
            )
            hashes[pending] = mix64(hashes[pending] ^ block)
            pending = pending[bytes_left > 8]
        for index in pending.tolist():
            word = self.data[self.starts[index] : self.ends[index]]
            hashes[index] = xxhash.xxh3_64_intdigest(word)
        return hashes

    def ngrams(self, size: int, symbols: np.ndarray | None = None) -> np.ndarray:
        """Hash the ``size``-word n-gram starting at each word, truncated at the end of its text.

        If given, ``symbols`` holds a 64-bit value per word to use instead of the word's hash.
        """
        symbols = self.hashes if symbols is None else symbols
        hashes = symbols.copy()
        for offset in range(1, size):
            extended = hashes[:-offset] * _GAMMA + symbols[offset:]
            np.copyto(
                hashes[:-offset], extended, where=self.remaining[:-offset] > offset
            )
        return mix64(hashes)
