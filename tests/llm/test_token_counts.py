"""Tests for prefix token counts, checked against tokenizing each prefix independently."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col
from sentencepiece import SentencePieceProcessor

from feedmill.llm import plans
from feedmill.llm.encoding import tokenizer_path
from feedmill.llm.token_counts import (
    PrefixCounter,
    max_prefix_chars,
    count_tokens,
    tokens_in_prefix,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    create_documents_df,
    prose,
    read_table_rows,
)
from tests.support import sort_rows, get_executed_plan, rows_of

MODEL_PATH = tokenizer_path("piece_bpe_32k.model")
MODEL = SentencePieceProcessor(model_file=MODEL_PATH)
FRAGMENTS = [*" ▁a=.\r\né語", "    ", "in", "ter", "nation", "al", "the", "--"]


@pytest.fixture(scope="module")
def counter():
    return PrefixCounter(MODEL_PATH)


def prefix_token_counts(text):
    return [len(MODEL.encode(text[:end])) for end in range(len(text) + 1)]


def expected_token_counts(rows, limit):
    counts = (
        (doc_id, text or "", len(MODEL.encode(text or ""))) for doc_id, text in rows
    )
    return sort_rows(
        (doc_id, len(text.encode()), n, n > limit) for doc_id, text, n in counts
    )


def test_prefix_counts_are_exact_for_edge_case_texts(counter):
    texts = [text[:700] for text in EDGE_CASE_TEXTS if text is not None] + [
        " " * 70 + "a",
        "=" * 90,
    ]
    prefix_tables = counter.tables(pa.array([text.encode() for text in texts]))
    assert [table.tolist() for table in prefix_tables] == [
        prefix_token_counts(text) for text in texts
    ]


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=25).map("".join)
)
def test_prefix_counts_are_exact_for_arbitrary_text(counter, text):
    assert counter.tables(pa.array([text.encode()]))[0].tolist() == prefix_token_counts(
        text
    )


def test_counts_tokens_in_edge_case_rows_without_shuffle(spark):
    counts_df = count_tokens(
        create_documents_df(spark, EDGE_CASE_ROWS), MODEL_PATH, limit=100
    )
    assert rows_of(counts_df.drop("fitting_chars")) == expected_token_counts(
        EDGE_CASE_ROWS, 100
    )
    assert "hashpartitioning" not in get_executed_plan(counts_df)


def test_token_budget_lookups_use_stored_prefix_counts(spark):
    text = f"An internationalisation {prose(8, 12)}"
    counts = prefix_token_counts(text)
    assert counts != sorted(counts)
    counts_df = count_tokens(
        create_documents_df(spark, [(1, text)]), MODEL_PATH, limit=2, keep_prefixes=True
    )
    prefix_tokens = col("prefix_tokens")
    budgets = [0, 1, 2, 9, 1000]
    result = counts_df.select(
        "fitting_chars",
        array(*(max_prefix_chars(prefix_tokens, budget) for budget in budgets)),
        array(
            *(tokens_in_prefix(prefix_tokens, n_chars) for n_chars in (0, 11, 10_000))
        ),
    ).first()
    max_lengths = [
        max(length for length, n in enumerate(counts) if n <= budget)
        for budget in budgets
    ]
    assert list(result) == [max_lengths[2], max_lengths, [0, counts[11], counts[-1]]]


def test_text_at_exact_token_limit_is_not_over_limit(spark):
    text = prose(9, 20)
    counts_df = count_tokens(
        create_documents_df(spark, [(1, text)]), MODEL_PATH, len(MODEL.encode(text))
    )
    assert rows_of(counts_df, "over_limit", "fitting_chars") == [(False, len(text))]


def test_sample_corpus_counts_match_sentencepiece(spark, sample_dir):
    expected = expected_token_counts(
        read_table_rows(sample_dir, "documents", "doc_id", "text"), 4096
    )
    assert (
        rows_of(plans.token_counts(spark, sample_dir).drop("fitting_chars")) == expected
    )
