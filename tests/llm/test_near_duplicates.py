"""Tests for the Jaccard similarity join, checked against brute-force pairwise comparison."""

import random
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from feedmill.llm import metric_join, plans
from feedmill.llm.near_duplicates import (
    drop_near_duplicates,
    near_duplicate_components,
    similar_pairs,
)
from feedmill.llm.shingles import Similarity
from feedmill.llm.voronoi import Region
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    component_ids,
    create_documents_df,
    replace_random_words,
    brute_force_similar_pairs,
    prose,
    shingle_set,
    read_table_rows,
)
from tests.support import as_if_large, sort_rows, rows_of

COLUMNS = ("doc_id", "n_shingles", "component_id")


def generate_near_duplicates(seed, count):
    """Generate shuffled texts derived from one another by replacing, deleting or appending words."""
    rng = random.Random(seed)
    texts = [
        prose(seed * 100 + i, num_words)
        for i, num_words in enumerate([6, 14, 40, 90, 150])
    ]
    while len(texts) < count:
        parent = rng.choice(texts[-30:])
        words = parent.split()
        edit_seed = rng.randrange(10**9)
        shorter = " ".join(words[1:] or words)
        longer = f"{parent} {prose(edit_seed, 2)}"
        texts.append(
            rng.choice([replace_random_words(parent, 1, edit_seed), shorter, longer])
        )
    return rng.sample(texts, count)


def hash_shingle_sets(texts, similarity):
    return similarity.sets(pa.array([text.encode() for text in texts]))


def expected_components(rows, similarity):
    min_ids = component_ids(rows, similarity.words, similarity.percent)
    shingle_counts = (len(shingle_set(text, similarity.words)) for _, text in rows)
    return sort_rows(zip((doc_id for doc_id, _ in rows), shingle_counts, min_ids))


@pytest.mark.parametrize(
    "words, percent", [(1, 50), (1, 90), (2, 70), (3, 90), (5, 80), (3, 100)]
)
def test_region_join_finds_all_host_pairs_and_similar_sets_share_signature(
    words, percent
):
    similarity = Similarity(words, percent)
    texts = generate_near_duplicates(percent, 400)
    raw_sets = [shingle_set(text, words) for text in texts]
    hashed_sets = hash_shingle_sets(texts, similarity)
    pairs = brute_force_similar_pairs(raw_sets, percent)
    is_host = np.arange(len(texts)) % 3 > 0
    actual = set(
        map(
            tuple,
            Region(hashed_sets, similarity, spanning=False).join(is_host).tolist(),
        )
    )
    assert actual == {(a, b) for a, b in pairs if is_host[a] or is_host[b]} != set()

    roots = dict(
        Region(hashed_sets, similarity, spanning=True)
        .join(is_host | True)[:, ::-1]
        .tolist()
    )
    expected = component_ids(list(enumerate(texts)), words, percent)
    assert [roots.get(i, i) for i in range(400)] == expected

    signatures = [set(similarity.signatures(shingles)) for shingles in hashed_sets]
    assert all(
        signatures[a] & signatures[b] for a, b in pairs if raw_sets[a] != raw_sets[b]
    )


def test_sets_share_signature_when_shingles_fall_in_one_bucket():
    first, second = (
        Similarity().signatures(np.arange(n, dtype=np.uint64)) for n in (20, 21)
    )
    assert set(first) & set(second)


def test_pivots_prune_most_comparisons_in_similarity_chain():
    texts = [
        " ".join(f"w{i}" for i in range(start, start + 100))
        for start in range(0, 2400, 4)
    ]
    similarity = Similarity(1, 90)
    with patch.object(
        Region, "measure", autospec=True, side_effect=Region.measure
    ) as measure_spy:
        edges = Region(hash_shingle_sets(texts, similarity), similarity, False).join(
            np.ones(600, bool)
        )
    assert edges.tolist() == [[i, i + 1] for i in range(599)]
    assert (
        sum(len(call.args[2]) for call in measure_spy.call_args_list)
        < 0.25 * 600 * 599 / 2
    )


def test_handles_edge_cases_and_pairs_at_threshold(spark, either_size):
    words = [f"w{i}" for i in range(22)]
    rows = [
        *EDGE_CASE_ROWS,
        *((300 - n, " ".join(words[:n])) for n in (22, 20, 17, 12, 11, 9)),
    ]
    rows += [
        (None, replace_random_words(EDGE_CASE_ROWS[14][1], 300, 1)),
        (-5, replace_random_words(EDGE_CASE_ROWS[14][1], 900, 2)),
    ]
    components_df = near_duplicate_components(
        create_documents_df(spark, rows), Similarity(3, 90)
    )
    assert rows_of(components_df, *COLUMNS) == expected_components(
        rows, Similarity(3, 90)
    )


@pytest.mark.parametrize("task_bytes", [10**7, 8000])
def test_finds_all_pairs_regardless_of_task_size(spark, task_bytes):
    boilerplate = prose(77, 60)
    texts = generate_near_duplicates(4, 350) + [
        f"{boilerplate} {prose(i, 3 + i % 25)}" for i in range(120)
    ]
    rows = list(enumerate(texts))
    similarity = Similarity(2, 80)
    with as_if_large(spark):
        components_df = near_duplicate_components(
            create_documents_df(spark, rows), similarity, task_bytes
        )
        assert rows_of(components_df, *COLUMNS) == expected_components(rows, similarity)
    sets = [shingle_set(text, 2) for text in texts]
    assert rows_of(components_df, "doc_id", "set_id") == list(
        enumerate(map(sets.index, sets))
    )
    representative_ids = set(map(sets.index, sets))
    expected = sorted(
        pair
        for pair in brute_force_similar_pairs(sets, 80)
        if representative_ids.issuperset(pair)
    )
    assert (
        rows_of(similar_pairs(create_documents_df(spark, rows), similarity, task_bytes))
        == expected
    )


def test_large_duplicate_clusters_avoid_skew_and_pair_explosion(spark):
    original, task_bytes = prose(5, 150), 50_000
    texts = [replace_random_words(original, 2, seed) for seed in range(1200)] + [
        original
    ] * 1200
    join = metric_join.join_small_regions
    with patch.object(metric_join, "join_small_regions", wraps=join) as join_spy:
        components_df = near_duplicate_components(
            create_documents_df(spark, list(enumerate(texts))),
            Similarity(3, 90),
            task_bytes,
        )
    assert rows_of(components_df, "component_id") == [(0,)] * len(texts)
    region_sizes_df = (
        join_spy.call_args.args[0]
        .groupBy("region")
        .agg(F.sum(metric_join.estimate_member_bytes()))
    )
    region_bytes = [size for _, size in region_sizes_df.collect()]
    assert max(region_bytes, default=0) < 3 * task_bytes and sum(
        region_bytes
    ) < 1200 * len(original)


def test_deduplication_keeps_one_complete_row_per_component(spark):
    text, other_text = prose(1, 200), prose(2, 200)
    expected_rows = [
        (3, text),
        (3, other_text),
        (None, prose(3, 50)),
        (8, None),
        (9, ""),
    ]
    duplicates = [text, text.replace("a", "A"), replace_random_words(text, 2, 0)]
    rows = [*expected_rows, *enumerate(duplicates, 3), (None, other_text)]
    assert rows_of(drop_near_duplicates(create_documents_df(spark, rows))) == rows_of(
        create_documents_df(spark, expected_rows)
    )


def test_sample_corpus_components_match_brute_force(spark, sample_dir):
    rows = read_table_rows(sample_dir, "documents", "doc_id", "text")
    components_df = plans.duplicate_components(spark, sample_dir)
    assert rows_of(components_df) == expected_components(rows, Similarity(3, 90))
