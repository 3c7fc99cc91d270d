"""Tests for best-fit sequence packing, using a linear search and round-trip checks."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from feedmill.llm import plans
from feedmill.llm.encoding import tokenizer_path
from feedmill.llm.packing import (
    assemble_sequences,
    pack_best_fit,
    tokenize_and_split,
    pack_pieces,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    token_ids_to_bytes,
    checksum,
    create_documents_df,
    library_ids,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import as_if_large, create_df, sort_rows, rows_of

TOKENIZER = tokenizer_path("word_bpe_49k.json")
PIECE_SCHEMA = "doc_id long, start long, length long"


def expected_chunks(rows, window):
    for doc_id, text in rows:
        token_ids = library_ids(text, 2)
        for start in range(0, len(token_ids), window):
            yield doc_id, start, token_ids[start : start + window], len(token_ids)


def sequence_lengths(packed_df, window):
    """Return each sequence's length, asserting that its chunks are contiguous and fit the window."""
    lengths = defaultdict(int)
    for sequence_id, offset, length in rows_of(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == lengths[sequence_id]
        lengths[sequence_id] += length
    assert max(lengths.values()) <= window
    return lengths


@pytest.mark.parametrize("window", [1, 2, 7, 64, 100])
def test_assigns_each_chunk_to_best_fit_sequence(window):
    rng = random.Random(window)
    lengths = sorted((rng.randint(1, window) for _ in range(300)), reverse=True)
    used_tokens = Counter()
    for length, sequence_id, offset in zip(lengths, *pack_best_fit(lengths, window)):
        assert offset == max(
            (n for n in used_tokens.values() if n + length <= window), default=0
        )
        assert offset == used_tokens[sequence_id]
        used_tokens[sequence_id] += length


@pytest.mark.parametrize("length", [None, 0, 9])
def test_rejects_invalid_chunk_length(length):
    with pytest.raises(ValueError, match="does not suit"):
        pack_best_fit([length], 8)


def test_edge_case_rows_round_trip_through_packing(spark, either_size):
    window, pad_id = 200, 77_777
    chunks_df = tokenize_and_split(
        create_documents_df(spark, EDGE_CASE_ROWS), TOKENIZER, 2, window
    )
    packed_df = pack_pieces(chunks_df, window, pieces_per_block=100)
    lengths = sequence_lengths(packed_df, window)
    sequences = dict(
        rows_of(assemble_sequences(packed_df, window, pad_id), "sequence_id", "ids")
    )
    unpacked = (
        (
            row.doc_id,
            row.start,
            sequences[row.sequence_id][4 * row.offset :][: 4 * row.length],
            row.doc_tokens,
        )
        for row in packed_df.collect()
    )
    expected = (
        (doc_id, start, token_ids_to_bytes(ids), n)
        for doc_id, start, ids, n in expected_chunks(EDGE_CASE_ROWS, window)
    )
    assert sort_rows(unpacked) == sort_rows(expected)
    for sequence_id, length in lengths.items():
        padding = 0 if length.bit_count() == 1 else window - length
        assert (
            np.frombuffer(sequences[sequence_id], "<u4")[length:].tolist()
            == [pad_id] * padding
        )


def test_power_of_two_length_sequence_is_not_padded(spark):
    chunks_df = create_df(
        spark,
        [(1, 0, 4, token_ids_to_bytes([5, 6, 7, 8]))],
        f"{PIECE_SCHEMA}, ids binary",
    )
    sequences_df = assemble_sequences(pack_pieces(chunks_df, 16), 16, pad_id=0)
    assert rows_of(sequences_df, "doc_ids", "ids") == [
        ([1], token_ids_to_bytes([5, 6, 7, 8]))
    ]


def test_tie_breaking_is_independent_of_partitioning(spark):
    chunks_df = create_df(spark, [(i, 0, 1 + i % 5) for i in range(300)], PIECE_SCHEMA)
    first_df, second_df = (
        pack_pieces(chunks_df.repartition(n), 8, pieces_per_block=90) for n in (1, 5)
    )
    assert (
        rows_of(first_df)
        == rows_of(second_df)
        == rows_of(pack_pieces(first_df, 8, pieces_per_block=90))
    )


def test_packing_preserves_extra_columns(spark, either_size):
    rows = [
        (i % 7 or None, 0, 1 + i % 5, token_ids_to_bytes([i])) for i in range(100)
    ] * 2
    chunks_df = with_conflicting_columns(
        create_df(spark, rows, f"{PIECE_SCHEMA}, ids binary")
    )
    chunks_df = chunks_df.selectExpr(
        "*", "ids AS piece", "length AS row", "doc_id AS block"
    )
    packed_df = pack_pieces(chunks_df, 8, pieces_per_block=60)
    position_columns = ("sequence_id", "offset")
    assert rows_of(packed_df.drop(*position_columns)) == rows_of(
        chunks_df.drop(*position_columns)
    )
    assert sum(sequence_lengths(packed_df, 8).values()) == sum(row[2] for row in rows)


def test_duplicate_rows_do_not_skew_block_sizes(spark):
    with as_if_large(spark):
        packed_df = pack_pieces(
            create_df(spark, [(None, 0, 3)] * 1000, PIECE_SCHEMA), 8, 100
        )
    block_sizes = Counter(
        sequence_id >> 32 for (sequence_id,) in rows_of(packed_df, "sequence_id")
    )
    assert block_sizes.total() == 1000 and max(block_sizes.values()) < 150


def test_packs_sample_corpus_with_minimal_padding(spark, sample_dir):
    packed_df = plans.packed_pieces(spark, sample_dir)
    chunks = expected_chunks(
        read_table_rows(sample_dir, "documents", "doc_id", "text"), 4096
    )
    expected = sort_rows(
        (doc_id, start, len(ids), checksum(ids), n) for doc_id, start, ids, n in chunks
    )
    assert rows_of(packed_df.drop("sequence_id", "offset")) == expected
    lengths = sequence_lengths(packed_df, 4096)
    assert len(lengths) <= math.ceil(sum(lengths.values()) / 4096) + 1
