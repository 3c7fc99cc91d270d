"""Exact token counts for every prefix of a text, computed by dynamic programming.

A token sequence is the byte-pair encoding of its text if and only if every adjacent pair is the
encoding of its own text. So of the tokens that a prefix ends with, only one can follow the last
token of the shorter prefix before it, and the count is that prefix's count plus one. Truncating the
encoding of the full text is not equivalent: a prefix can need more tokens than a longer one.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_max, get, least, lit, size, transform, when
from sentencepiece import SentencePieceProcessor

from feedmill.llm.batches import binary_array, map_texts
from feedmill.llm.encoding import ENCODING_CHUNK_BYTES, SegmentCache

# SentencePiece's symbol for a space.
_SPACE_MARKER = "▁"
# A Unicode noncharacter that stops the following text from merging with the dummy prefix space.
_OUT_OF_VOCAB_CHAR = "\ufdd0"
_STEP_CACHE_SIZE = 2**17
_PROBE_TEXT = (
    "  The ﬁrst  interrelationships, in １２3\tÅ\n\U0001f9ff\U0001f9ff aaaaaaa "
)


def count_tokens(
    documents: DataFrame, model_path: str, limit: int, keep_prefixes: bool = False
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens``, ``over_limit`` and ``fitting_chars`` per row.

    ``fitting_chars`` is the length of the longest prefix with at most ``limit`` tokens. With
    ``keep_prefixes``, ``prefix_tokens`` holds the count of every prefix, starting with the empty
    one, so that ``tokens_in_prefix`` and ``max_prefix_chars`` can evaluate other budgets later.
    A null or empty text has no tokens. No shuffle is required.

    The model must be a SentencePiece BPE with byte fallback that leaves its input unnormalised.
    """
    if limit < 0:
        raise ValueError("the token limit cannot be negative")
    schema = "n_bytes long, n_tokens long, over_limit boolean, fitting_chars long"
    if keep_prefixes:
        schema += ", prefix_tokens array<int>"

    def count_batch(texts: pa.Array) -> Sequence:
        tables = _load_counter(model_path).tables(texts)
        totals = np.array([table[-1] for table in tables], np.int64)
        fitting_chars = [
            len(table) - 1 - int(np.argmax(table[::-1] <= limit)) for table in tables
        ]
        columns = [pc.binary_length(texts), totals, totals > limit, fitting_chars]
        return [*columns, tables] if keep_prefixes else columns

    return map_texts(documents, count_batch, schema, chunk_bytes=ENCODING_CHUNK_BYTES)


def tokens_in_prefix(prefix_tokens: Column, num_chars: Column | int) -> Column:
    """Return the token count of the first ``num_chars`` characters, or the full text if shorter."""
    return get(
        prefix_tokens, least(lit(num_chars), size(prefix_tokens) - 1).cast("int")
    )


def max_prefix_chars(prefix_tokens: Column, budget: Column | int) -> Column:
    """Return the length of the longest prefix that has at most ``budget`` tokens."""
    return array_max(
        transform(prefix_tokens, lambda count, i: when(count <= budget, i))
    )


class PrefixCounter:
    """Computes prefix token count tables for one SentencePiece model."""

    def __init__(self, model_path: str):
        self._model = model = SentencePieceProcessor(model_file=model_path)
        self._lead = b" " if model.normalize("a").startswith(_SPACE_MARKER) else b""
        self._ids = {
            model.id_to_piece(token_id).replace(_SPACE_MARKER, " "): token_id
            for token_id in range(len(model))
            if not (
                model.is_control(token_id)
                or model.is_unknown(token_id)
                or model.is_byte(token_id)
            )
        }
        self._beginnings = {
            token[:end] for token in self._ids for end in range(len(token) + 1)
        }
        self._can_cut = self._byte_pairs_in_no_token()
        self._advance = lru_cache(_STEP_CACHE_SIZE)(self._tokens_ending_with)
        self._follows = lru_cache(_STEP_CACHE_SIZE)(self._encodes_as_pair)
        self._segments = SegmentCache(
            lambda batch: list(map(self._increments, batch)), pa.int16()
        )
        expected = [
            len(model.encode(_PROBE_TEXT[:end])) for end in range(len(_PROBE_TEXT) + 1)
        ]
        if self.tables(pa.array([_PROBE_TEXT.encode()]))[0].tolist() != expected:
            raise ValueError(
                f"{model_path} is not an unnormalised BPE model with byte fallback"
            )

    def tables(self, texts: pa.Array) -> list[np.ndarray]:
        """Return one table per text; entry ``i`` is the token count of its first ``i`` characters."""
        normalized = pc.replace_substring(
            texts, _SPACE_MARKER.encode(), b" "
        ).to_pylist()
        data = np.frombuffer(
            b"".join(self._lead + text for text in normalized), np.uint8
        )
        text_starts = np.cumsum(
            [0, *(len(self._lead) + len(text) for text in normalized)]
        )
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self._can_cut[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_boundary[text_starts] = True
        boundaries = np.flatnonzero(is_boundary)
        increments, offsets = self._segments.concatenated(
            binary_array(data, boundaries), np.searchsorted(boundaries, text_starts)
        )
        tables = []
        for start, end in zip(offsets, offsets[1:]):
            table = np.empty(end - start + 1, np.int32)
            np.cumsum(increments[start:end], dtype=np.int32, out=table[1:])
            table = table[len(self._lead) :]
            table[0] = 0
            tables.append(table)
        return tables

    def _increments(self, segment: bytes) -> list[int]:
        """Return the change in token count at each character of a segment."""
        advance = self._advance
        is_valid_pair = self._follows
        tail = ""
        last_tokens = [""]
        counts = [0]
        increments = []
        for character in segment.decode(errors="replace"):
            tail, candidate_tokens, cost = advance(tail, character)
            for token in candidate_tokens:
                if is_valid_pair(last_tokens[-len(token)], token):
                    count = counts[-len(token)] + 1
                    break
            else:
                token, count = character, counts[-1] + cost
            increments.append(count - counts[-1])
            last_tokens.append(token)
            counts.append(count)
        return increments

    def _tokens_ending_with(
        self, tail: str, character: str
    ) -> tuple[str, tuple[str, ...], int]:
        """Return the longest suffix of the text that is a token prefix, the multi-character tokens
        that end at ``character``, and the token count of ``character`` on its own."""
        tail += character
        while tail not in self._beginnings:
            tail = tail[1:]
        suffixes = (tail[start:] for start in range(len(tail) - 1))
        cost = 1 if character in self._ids else len(character.encode())
        return tail, tuple(suffix for suffix in suffixes if suffix in self._ids), cost

    def _encodes_as_pair(self, left: str, right: str) -> bool:
        return (
            self._model.encode(_OUT_OF_VOCAB_CHAR + left + right)[-1]
            == self._ids[right]
        )

    def _byte_pairs_in_no_token(self) -> np.ndarray:
        """Return a mask of byte pairs no token spans, where texts split into cacheable segments."""
        can_split = np.ones((256, 256), bool)
        can_split[:, 0x80:0xC0] = False
        tokens = [token.encode() for token in self._ids]
        for pair in {pair for token in tokens for pair in zip(token, token[1:])}:
            can_split[pair] = False
        return can_split.ravel()


@lru_cache(maxsize=1)
def _load_counter(model_path: str) -> PrefixCounter:
    return PrefixCounter(model_path)
