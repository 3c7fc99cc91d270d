"""Tests for token files and the cached encoder, checked against full-text tokenization."""

from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException, PythonException

from feedmill.llm import encoding, plans
from feedmill.llm.encoding import Encoder, load_encoder, tokenizer_path
from feedmill.llm.token_files import read_token_files, write_token_files
from feedmill.session import settings as session_settings
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    token_ids_to_bytes,
    checksum,
    create_documents_df,
    library_ids,
    prose,
    read_table_rows,
)
from tests.support import sort_rows, rows_of

TOKENIZER = tokenizer_path("word_bpe_49k.json")
FRAGMENTS = [*" \n\x1c\x85\u00a0.,!'1aJΣÉßµ×\u030c", "'s", "ll", "The", "<|endoftext|>"]


def encode(encoder, texts):
    ids, offsets = encoder.encode(pa.array([text.encode() for text in texts]), end_id=1)
    return [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("token files")
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_token_files(
            create_documents_df(spark, EDGE_CASE_ROWS), str(path), TOKENIZER, end_id=1
        )
    return path


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=25).map("".join)
)
def test_cached_encoder_matches_full_text_tokenization(text):
    assert encode(load_encoder(TOKENIZER), [text]) == [library_ids(text, 1)]


def test_full_cache_does_not_change_token_ids():
    encoder = Encoder(TOKENIZER)
    with patch.object(encoding, "_CACHED_BYTES", 3000):
        for seed in range(6):
            texts = [prose(seed, 200), prose(seed + 1, 50)]
            assert encode(encoder, texts) == [library_ids(text, 1) for text in texts]


def test_whitespace_preserving_tokenizer_encodes_full_texts():
    texts = ["", "It's  here\n\nnow ", prose(1, 40)]
    tokenizer_name = "byte_bpe_50k.json"
    assert encode(Encoder(tokenizer_path(tokenizer_name)), texts) == [
        library_ids(t, 1, tokenizer_name) for t in texts
    ]


def test_edge_case_rows_round_trip_in_doc_id_order_with_contiguous_offsets(
    spark, folder
):
    stored_rows = read_token_files(spark, str(folder)).orderBy("start").collect()
    expected = sort_rows(
        (doc_id, token_ids_to_bytes(library_ids(text, 1)))
        for doc_id, text in EDGE_CASE_ROWS
    )
    assert sort_rows((row.doc_id, bytes(row.ids)) for row in stored_rows) == expected
    assert [row.doc_id for row in stored_rows] == [doc_id for doc_id, _ in expected]
    assert [row.start for row in stored_rows] == [
        0,
        *np.cumsum([row.n_tokens for row in stored_rows[:-1]]),
    ]


def test_token_files_can_be_memory_mapped_without_spark(spark, folder):
    parts = pq.read_table(folder / "manifest").sort_by("part").to_pylist()
    assert len(parts) > 1
    ids_by_offset = {}
    for part in parts:
        ids = np.memmap(folder / f"{part['name']}.ids", "<u2", "r")
        offsets = np.memmap(folder / f"{part['name']}.offsets", "<u8", "r").tolist()
        assert (part["id_bytes"], part["tokens"]) == (2, len(ids))
        assert part["documents"] == len(offsets) - 1
        ids_by_offset |= {
            part["base"] + start: token_ids_to_bytes(ids[start:end])
            for start, end in zip(offsets, offsets[1:])
        }
    assert ids_by_offset == dict(
        read_token_files(spark, str(folder)).select("start", "ids").collect()
    )


def test_committed_output_rejects_overwrite_and_ignores_orphan_files(spark, folder):
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(
            create_documents_df(spark, [(1, "other")]), str(folder), TOKENIZER, end_id=1
        )
    (folder / "part-000000-abandoned.ids").write_bytes(b"\x07")
    assert read_token_files(spark, str(folder)).count() == len(EDGE_CASE_ROWS)


def test_large_ids_use_four_bytes_and_truncated_file_raises(spark, tmp_path):
    write_token_files(
        create_documents_df(spark, [(1, "some text")]), str(tmp_path), TOKENIZER, 70_000
    )
    tokens_df = read_token_files(spark, str(tmp_path))
    assert rows_of(tokens_df, "ids") == [
        (token_ids_to_bytes(library_ids("some text", 70_000)),)
    ]
    (id_file,) = tmp_path.glob("*.ids")
    id_file.write_bytes(id_file.read_bytes()[:-4])
    with pytest.raises(PythonException, match="shorter than its offsets"):
        tokens_df.collect()


def test_sample_corpus_token_ids_match_reference_tokenizer(spark, sample_dir):
    expected, start = [], 0
    for doc_id, text in sorted(
        read_table_rows(sample_dir, "documents", "doc_id", "text")
    ):
        ids = library_ids(text, 1)
        expected.append((doc_id, start, len(ids), checksum(ids)))
        start += len(ids)
    assert rows_of(plans.stored_token_ids(spark, sample_dir)) == expected
