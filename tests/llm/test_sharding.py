"""Tests for sharding by vector bin packing: load balance, group co-location and slot assignment."""

import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col

from feedmill.llm import plans
from feedmill.llm.sharding import assign_shards, place_by_dot_product
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    extract_lowercase_words,
    read_table_rows,
)
from tests.support import sort_rows, rows_of


def max_shard_deviations(sharded_df, n_shards):
    """Return the maximum relative deviation from the shard mean for bytes, tokens and rows.

    Also assert that each shard's slots are consecutive and start at zero.
    """
    loads = np.zeros((n_shards, 3))
    for shard, slot, size, tokens in rows_of(
        sharded_df, "shard", "slot", "size", "tokens"
    ):
        assert slot == loads[shard, 2]
        loads[shard] += size, tokens, 1
    return np.abs(loads / loads.mean(axis=0) - 1).max(axis=0)


def shards_per_text(sharded_df, rows):
    text_by_id = dict(rows)
    shards_by_text = defaultdict(set)
    for doc_id, shard in rows_of(sharded_df, "doc_id", "shard"):
        shards_by_text[text_by_id[doc_id]].add(shard)
    return {text: len(shard_ids) for text, shard_ids in shards_by_text.items()}


def generate_mixed_rows(n_rows):
    """Generate texts of either short or long words, so byte size does not determine token count."""
    rng = random.Random(1)
    words = ["a ", "a" * 19 + " "]
    return [
        (i, f"{i} " + rng.choice(words) * rng.randint(1, 60)) for i in range(n_rows)
    ]


def test_dot_product_placement_matches_vectors_to_remaining_capacity():
    vectors = np.array([[1.0, 0.0], [4.0, 1.0], [0.0, 3.0]])
    bins, remaining_capacity = place_by_dot_product(
        vectors, np.array([[2.0, 5.0], [5.0, 1.0]])
    )
    assert bins.tolist() == [0, 1, 0]
    assert remaining_capacity.tolist() == [[1.0, 2.0], [1.0, 0.0]]


def test_assigns_slot_to_every_edge_case_row(spark, either_size):
    sharded_df = assign_shards(create_documents_df(spark, EDGE_CASE_ROWS), shards=4)
    max_shard_deviations(sharded_df, 4)
    tokenized_rows = (
        (doc_id, (text or "").encode(), extract_lowercase_words(text))
        for doc_id, text in EDGE_CASE_ROWS
    )
    assert rows_of(sharded_df.drop("shard", "slot")) == sort_rows(
        (doc_id, len(data) + 1, len(words), zlib.crc32(data))
        for doc_id, data, words in tokenized_rows
    )


def test_independent_blocks_balance_bytes_tokens_and_rows(spark):
    rows = generate_mixed_rows(4000)
    rows += [(10_000 + i, rows[i % 40][1]) for i in range(400)]
    sharded_df = assign_shards(
        create_documents_df(spark, rows), shards=8, groups_per_block=500
    )
    assert (max_shard_deviations(sharded_df, 8) < [0.005, 0.02, 0.02]).all()
    assert set(shards_per_text(sharded_df, rows).values()) == {1}
    reversed_sharded_df = assign_shards(
        create_documents_df(spark, rows[::-1]), shards=8, groups_per_block=500
    )
    assert rows_of(reversed_sharded_df) == rows_of(sharded_df)


def test_splits_only_groups_larger_than_a_shard(spark):
    rows = generate_mixed_rows(2000) + [(10_000 + i, "copy " * 70) for i in range(1000)]
    sharded_df = assign_shards(create_documents_df(spark, rows), shards=8)
    assert max_shard_deviations(sharded_df, 8)[0] < 0.01
    assert [text for text, n in shards_per_text(sharded_df, rows).items() if n > 1] == [
        "copy " * 70
    ]


def test_bytes_stay_balanced_under_row_count_skew(spark):
    rows = generate_mixed_rows(2000) + [(10_000 + i, "") for i in range(1000)]
    sharded_df = assign_shards(create_documents_df(spark, rows), shards=8)
    assert max_shard_deviations(sharded_df, 8)[0] < 0.01
    assert set(shards_per_text(sharded_df, rows).values()) == {1}


def test_uses_provided_token_counts(spark):
    documents_df = create_documents_df(spark, [(1, "a"), (2, "b"), (None, "c")])
    sharded_df = assign_shards(documents_df, shards=5, tokens=col("doc_id") * 10)
    assert rows_of(sharded_df, "doc_id", "tokens") == [(None, 0), (1, 10), (2, 20)]
    with pytest.raises(ValueError, match="at least one shard"):
        assign_shards(documents_df, shards=0)


def test_sample_corpus_shards_are_balanced(spark, sample_dir):
    sharded_df = plans.balanced_shards(spark, sample_dir)
    assert (max_shard_deviations(sharded_df, 16) < [0.01, 0.05, 0.1]).all()
    rows = read_table_rows(sample_dir, "documents", "doc_id", "text")
    assert set(shards_per_text(sharded_df, rows).values()) == {1}
    assert rows_of(sharded_df, "law", "grown_shard") == [("bytes", None)] * len(rows)
