"""Tests for benchmark decontamination, checked against a brute-force n-gram search."""

import random
from unittest.mock import patch

import pytest

from feedmill.llm import decontamination, plans, plans_sql
from feedmill.llm.decontamination import find_benchmark_passages, is_contaminated
from feedmill.llm.window_filter import may_contain_window
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SCHEMAS,
    create_documents_df,
    extract_lowercase_words,
    prose,
    write_corpus,
)
from tests.support import (
    assert_matches_sql,
    create_df,
    sort_rows,
    get_executed_plan,
    rows_of,
)

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
EDGE_CASE_ITEMS = [
    (1, None),
    (2, " ?! "),
    (10, "two, WORDS"),
    (9, "words"),
    (9, "again and " * 9),
    (None, prose(3, 60)),
    *[(11, prose(2, 20))] * 2,
    (12, prose(2, 14)),
]


def brute_force_contamination(rows, items, window):
    item_words = [
        (item_id, extract_lowercase_words(text, WORD_PATTERN))
        for item_id, text in items
    ]
    ngrams = [
        (item_id, words[start : start + window])
        for item_id, words in item_words
        for start in range(max(len(words) - window + 1, 1))
        if words
    ]
    for doc_id, text in rows:
        words, hit_positions, item_ids = (
            extract_lowercase_words(text, WORD_PATTERN),
            set(),
            set(),
        )
        for item_id, ngram in ngrams:
            for start in range(len(words)):
                if words[start : start + len(ngram)] == ngram:
                    hit_positions |= set(range(start, start + len(ngram)))
                    item_ids.add(item_id)
        yield doc_id, len(words), sorted(hit_positions), sorted(
            map(str, item_ids - {None})
        )


def search(spark, rows, items, **options):
    benchmark_df = create_df(spark, items, SCHEMAS["benchmark"])
    return find_benchmark_passages(
        create_documents_df(spark, rows), benchmark_df, **options
    )


@pytest.mark.parametrize(
    "window, block_bytes", [(1, 10**6), (2, 10**6), (5, 10**6), (6, 200)]
)
def test_small_vocabulary_matches_brute_force(spark, window, block_bytes):
    rng = random.Random(window)

    def generate_rows(count, max_words):
        sizes = (rng.randint(0, max_words) for _ in range(count))
        return list(
            enumerate(
                " ".join(rng.choices("abcdé", [9, 6, 3, 1, 1], k=n)) for n in sizes
            )
        )

    rows = [*generate_rows(150, 40), (0, None), (None, "a b a")] * 2
    items = generate_rows(25, 16)
    result_df = search(spark, rows, items, window=window, block_bytes=block_bytes)
    expected = sort_rows(brute_force_contamination(rows, items, window))
    assert rows_of(result_df, "doc_id", "n_words", "hit_words", "item_ids") == expected


def test_later_benchmark_blocks_join_only_candidate_documents(spark):
    items = [(i, prose(500 + i, 30)) for i in range(12)]
    contaminated_rows = [(200 + i, f"{prose(i, 9)} {text}") for i, text in items]
    rows = [*((i, prose(i, 40)) for i in range(200)), *contaminated_rows]
    with patch.object(
        decontamination, "_hits", wraps=decontamination._hits
    ) as hits_spy:
        result_df = search(spark, rows, items, block_bytes=600)
    first_count, *later_counts = (
        call.args[0].count() for call in hits_spy.call_args_list
    )
    assert (
        first_count == len(rows)
        and len(later_counts) > 1
        and set(later_counts) == {len(contaminated_rows)}
    )
    expected = sort_rows(brute_force_contamination(rows, items, 13))
    assert rows_of(result_df, "doc_id", "n_words", "hit_words", "item_ids") == expected


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, [(1, "nothing of the kind")], []])
def test_edge_case_results_are_independent_of_block_size(spark, rows):
    small_blocks_df = search(spark, rows, EDGE_CASE_ITEMS, block_bytes=300)
    assert rows_of(small_blocks_df) == rows_of(search(spark, rows, EDGE_CASE_ITEMS))


@pytest.mark.parametrize("max_bytes", [0, 64, 10**6])
def test_prefilter_has_no_false_negatives_at_any_size(spark, max_bytes):
    benchmark_df = create_df(spark, EDGE_CASE_ITEMS, SCHEMAS["benchmark"])
    result_df = search(spark, EDGE_CASE_ROWS, EDGE_CASE_ITEMS)
    flagged_df = result_df.withColumn(
        "passes", may_contain_window(benchmark_df, 13, max_bytes)
    )
    assert {
        passes
        for hit_words, passes in rows_of(flagged_df, "hit_words", "passes")
        if hit_words
    } == {True}
    assert {
        passes
        for n_words, passes in rows_of(flagged_df, "n_words", "passes")
        if not n_words
    } == {False}


def test_match_requires_full_ngram_within_one_document(spark):
    words = [f"w{i}" for i in range(13)]
    doc_words = [
        words[:6],
        words[6:],
        words[:12],
        words[1:],
        [*words[:6], "x", *words[6:]],
        words,
    ]
    docs_df = create_df(
        spark, list(enumerate(map(" ".join, doc_words))), "doc_id long, text string"
    )
    benchmark_df = create_df(
        spark, [(7, "-".join(words).upper())], SCHEMAS["benchmark"]
    )
    result_df = find_benchmark_passages(docs_df.coalesce(1), benchmark_df).filter(
        is_contaminated()
    )
    assert (
        "Exchange" not in get_executed_plan(result_df)
        and get_executed_plan(result_df).count("ArrowEvalPython") == 1
    )
    assert rows_of(result_df, "doc_id", "item_ids") == [(5, ["7"])]


def test_contamination_threshold_is_five_percent(spark):
    rows = [(1, "needle " + "hay " * 19), (2, "needle " + "hay " * 20), (3, "")]
    result_df = search(spark, rows, [(1, "needle")])
    assert rows_of(result_df, "doc_id", is_contaminated()) == [
        (1, True),
        (2, False),
        (3, False),
    ]


@pytest.mark.parametrize("items", [EDGE_CASE_ITEMS, EDGE_CASE_ITEMS[:2], []])
def test_edge_cases_match_reference_sql(spark, tmp_path, items):
    data_dir = write_corpus(tmp_path, documents=EDGE_CASE_ROWS, benchmark=items)
    overlap_df = plans.benchmark_overlap(spark, data_dir)
    assert_matches_sql(overlap_df, data_dir, plans_sql.BENCHMARK_OVERLAP)


def test_sample_corpus_matches_reference_sql(spark, sample_dir):
    overlap_df = plans.benchmark_overlap(spark, sample_dir)
    assert_matches_sql(overlap_df, sample_dir, plans_sql.BENCHMARK_OVERLAP)
    assert overlap_df.filter("contaminated").count() > 0
