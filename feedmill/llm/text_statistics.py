"""Text statistics for quality filtering: words, symbols, duplicate lines and repeated n-grams."""

from __future__ import annotations

import string
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from feedmill.llm.batches import map_texts
from feedmill.llm.words import TokenizedTexts, byte_class, mix64

REPEAT_WINDOW = 8

_SYMBOLS = byte_class(b"#*$%&|<>")
_CAPITALS = byte_class(string.ascii_uppercase.encode())
_PUNCTUATION = byte_class(b".,;:!?")
_CONTINUATION_BYTES = byte_class(bytes(range(0x80, 0xC0)))
_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "n_lines long, n_capitals long, n_punctuation long"
)


def compute_text_statistics(
    documents: DataFrame, keep_columns: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return ``keep_columns`` plus these counts over each full text, all 0 for a null text.

    - ``n_words`` and ``word_chars``: words split on ASCII whitespace, and their code points;
    - ``n_symbols``, ``n_capitals``, ``n_punctuation``: ``#*$%&|<>``, A to Z, and ``.,;:!?``;
    - ``n_lines`` and ``n_dup_lines``: non-blank lines, and those that duplicate an earlier line;
    - ``n_repeat_words``: words in any 8-gram that occurs more than once in the text. N-grams are
      compared by a 64-bit hash.
    """
    return map_texts(documents, _compute_batch_statistics, _SCHEMA, keep_columns)


def _compute_batch_statistics(texts: pa.Array) -> Sequence:
    words = TokenizedTexts(texts)
    lines_per_text = [
        [line for line in text.split(b"\n") if line.strip()] for text in words.texts
    ]
    return (
        words.counts,
        words.sum_per_text(words.lengths) - words.count_bytes(_CONTINUATION_BYTES),
        words.count_bytes(_SYMBOLS),
        [len(lines) - len(set(lines)) for lines in lines_per_text],
        words.sum_per_text(_in_repeated_window(words)),
        [len(lines) for lines in lines_per_text],
        words.count_bytes(_CAPITALS),
        words.count_bytes(_PUNCTUATION),
    )


def _in_repeated_window(words: TokenizedTexts) -> np.ndarray:
    starts = np.flatnonzero(words.remaining >= REPEAT_WINDOW)
    keys = (words.ngrams(REPEAT_WINDOW) ^ mix64(words.owners.view(np.uint64)))[starts]
    order = np.argsort(keys)
    duplicates = np.flatnonzero(np.diff(keys[order]) == 0)
    repeated_starts = starts[order[np.concatenate([duplicates, duplicates + 1])]]
    is_covered = np.zeros(len(words.starts), bool)
    for offset in range(REPEAT_WINDOW):
        is_covered[repeated_starts + offset] = True
    return is_covered
