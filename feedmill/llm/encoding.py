"""Tokenization with a word-level cache, so repeated words need only a lookup."""

from __future__ import annotations

import os
import re
import string
from collections.abc import Callable
from functools import cache, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

# Large chunks contain more repeated words and amortize the cache scan, which runs once per chunk.
ENCODING_CHUNK_BYTES = 2**22

_CACHED_BYTES = 40 * 2**20
_SEGMENTS_PER_CALL = 2048

_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PUNCTUATION = '.,;:!?"()*#$%&'
_PLAIN_WORD = re.compile(f"([{_LETTERS}]+)([{re.escape(_PUNCTUATION)}]{{0,4}})")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file, which must be readable from every executor."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class SegmentCache:
    """Cache for an expensive function that maps each text segment to a list of integers.

    Entries are stored in bounded-size Arrow arrays. On overflow the newest half is evicted,
    because the segments seen first tend to be the most frequent.
    """

    def __init__(
        self, compute: Callable[[list[bytes]], list[list[int]]], value_type: pa.DataType
    ):
        self._compute = compute
        self._segments = pa.array([], pa.binary())
        self._values = pa.array([], pa.list_(value_type))

    def concatenated(
        self, segments: pa.Array, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened segment values and the offsets of the segments at ``bounds``."""
        encoded = segments.dictionary_encode()
        values = self._values_of(encoded.dictionary).take(encoded.indices)
        # Otherwise the allocator retains the memory used by previous copies of the cache.
        pa.default_memory_pool().release_unused()
        return values.values.to_numpy(), values.offsets.to_numpy()[bounds].astype(
            np.int64
        )

    def _values_of(self, unique_segments: pa.Array) -> pa.Array:
        # Hashing the batch and scanning the cache is cheaper than the reverse.
        matches = (
            pc.index_in(self._segments, value_set=unique_segments)
            .fill_null(-1)
            .to_numpy()
        )
        cache_indices = np.full(len(unique_segments), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        misses = unique_segments.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._segments) + np.arange(len(misses))
        batches = (
            misses.slice(start, _SEGMENTS_PER_CALL).to_pylist()
            for start in range(0, len(misses), _SEGMENTS_PER_CALL)
        )
        computed = [
            pa.array(self._compute(batch), self._values.type) for batch in batches
        ]
        segments = pa.concat_arrays([self._segments, misses])
        values = pa.concat_arrays([self._values, *computed])
        result = values.take(cache_indices)
        while segments.nbytes + values.nbytes > _CACHED_BYTES:
            segments = segments[: len(segments) // 2]
            values = values[: len(values) // 2]
        self._segments, self._values = segments, values
        return result


class Encoder:
    """A ``tokenizers`` wrapper that encodes without adding special tokens, truncating or padding.

    If the tokenizer discards whitespace between words, texts are encoded word by word and the
    token ids are cached. Otherwise each text is passed to the tokenizer whole.
    """

    def __init__(self, path: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.vocabulary_size = self._tokenizer.get_vocab_size()
        self._words = None
        if self._drops_spaces():
            self._words = SegmentCache(self._word_encoder(), pa.uint32())

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids, with ``end_id`` after each text, and the text offsets."""
        if self._words:
            words = pc.ascii_split_whitespace(texts.view(pa.string()))
            segments = words.values.view(pa.binary())
            ids, offsets = self._words.concatenated(segments, words.offsets.to_numpy())
        else:
            encoded = [
                np.array(self._encode([text])[0], np.uint32)
                for text in texts.to_pylist()
            ]
            ids = np.concatenate(encoded)
            offsets = np.cumsum([0, *map(len, encoded)])
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _encode(self, texts: list[bytes]) -> list[list[int]]:
        decoded = [text.decode(errors="replace") for text in texts]
        encodings = self._tokenizer.encode_batch_fast(decoded, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]

    def _word_encoder(self) -> Callable[[list[bytes]], list[list[int]]]:
        """Build an ``_encode`` equivalent that passes Latin-letter words directly to the model.

        Normalization and pre-tokenization dominate the library's run time, so the fast path
        replaces them with a per-letter translation table. Falls back to ``_encode`` unless both
        give the same ids on probe words covering every letter.
        """
        tokenizer = self._tokenizer
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        if not (tokenizer.normalizer and tokenizer.pre_tokenizer) or any(
            set(token.content) <= set(_LETTERS + _PUNCTUATION) for token in added_tokens
        ):
            return self._encode

        def normalize(letter: str) -> str:
            normalized = tokenizer.normalizer.normalize_str(letter)
            return "".join(
                part for part, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
            )

        char_map = {ord(ch): normalize(ch) for ch in _LETTERS}
        tokenize = tokenizer.model.tokenize
        encode_suffix = cache(lambda suffix: self._encode([suffix.encode()])[0])

        def encode_plain(stem: str, suffix: str) -> list[int]:
            return [
                token.id for token in tokenize(stem.translate(char_map))
            ] + encode_suffix(suffix)

        def encode_words(words: list[bytes]) -> list[list[int]]:
            matches = [
                _PLAIN_WORD.fullmatch(word.decode(errors="replace")) for word in words
            ]
            fallback = iter(
                self._encode([word for word, match in zip(words, matches) if not match])
            )
            return [
                encode_plain(*match.groups()) if match else next(fallback)
                for match in matches
            ]

        suffixes = ["", *_PUNCTUATION, *(f".{mark}{mark}" for mark in _PUNCTUATION)]
        probes = [
            (stem + suffix).encode()
            for stem in (_LETTERS, "The", "s")
            for suffix in suffixes
        ]
        return (
            encode_words
            if encode_words(probes) == self._encode(probes)
            else self._encode
        )

    def _drops_spaces(self) -> bool:
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        if any(set(token.content) & set(string.whitespace) for token in added_tokens):
            return False
        words = [
            word.encode()
            for word in ("It's", "of", "the", "12", "3", "é.", "!", "\u0301a")
        ]
        expected_ids = [token_id for ids in self._encode(words) for token_id in ids]
        separators = [sep.encode() for sep in (*string.whitespace, string.whitespace)]
        joined_encodings = self._encode(
            [sep.join([b"", *words, b""]) for sep in separators]
        )
        return all(ids == expected_ids for ids in joined_encodings)


@lru_cache(maxsize=1)
def load_encoder(path: str) -> Encoder:
    """Load the encoder for a tokenizer file. Each worker caches it across tasks."""
    return Encoder(path)
