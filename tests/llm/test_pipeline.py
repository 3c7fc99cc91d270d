"""Tests for each corpus pipeline stage, and for every plan on empty tables."""

import pytest

import corpus_pipeline
from feedmill.llm import plans
from feedmill.session import settings
from feedmill.workspace import materialize_table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    token_ids_to_bytes,
    create_documents_df,
    replace_random_words,
    junk,
    library_ids,
    prose,
    write_corpus,
)
from tests.support import rows_of

# Fictitious test data.
EMAIL_ADDRESS = "jo.doe@mail.example.com"
QUESTION = prose(900, 30)
COLUMNS = {
    plans.token_counts: "doc_id bigint, n_bytes bigint, n_tokens bigint, over_limit boolean",
    plans.quality_scores: "doc_id bigint, held_out boolean, score double, predicted int",
    plans.balanced_shards: (
        "doc_id bigint, size bigint, text_crc32 bigint, law string, shard int, slot bigint, "
        "grown_shard int"
    ),
    plans.stored_token_ids: "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint",
    plans.pseudonymized_documents: "doc_id bigint, text string",
    plans.url_verdicts: "page_id bigint, host string, path string, rule string, verdict string",
    plans.quality_verdicts: (
        "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
        "n_repeat_words bigint, base_failed boolean, kept boolean"
    ),
    plans.duplicate_components: "doc_id bigint, n_shingles bigint, component_id bigint",
    plans.benchmark_overlap: (
        "doc_id bigint, n_words bigint, n_hit bigint, n_items bigint, items_sha256 string, "
        "contaminated boolean"
    ),
    **dict.fromkeys(
        [plans.packed_pieces, corpus_pipeline.run],
        "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, "
        "sequence_id bigint, offset bigint",
    ),
}


@pytest.fixture(autouse=True)
def pseudonym_key(spark):
    with settings(spark, {plans.PSEUDONYM_KEY_SETTING: "made-up key"}):
        yield


@pytest.fixture(scope="module")
def planted_dir(spark, tmp_path_factory):
    rows = [
        (doc_id, (prose if doc_id % 5 else junk)(doc_id, 120)) for doc_id in range(150)
    ]
    injected_docs = {
        200: rows[1][1],
        201: replace_random_words(rows[2][1], 1, seed=0),
        202: f"{prose(202, 100)} {QUESTION}",
        203: f"{prose(203, 900)} {QUESTION}",
        204: f"{prose(204, 100)} {EMAIL_ADDRESS}",
    }
    return write_corpus(
        tmp_path_factory.mktemp("planted"),
        documents=[
            (doc_id, text, "en", None, len(text))
            for doc_id, text in [*rows, *injected_docs.items()]
        ],
        labels=[(doc_id, int(doc_id % 5 > 0)) for doc_id in range(100)],
        benchmark=[(1, QUESTION)],
    )


def test_each_stage_processes_previous_stage_output(spark, planted_dir):
    docs_df = spark.read.parquet(f"{planted_dir}/documents.parquet")
    input_dtypes = docs_df.dtypes
    stage_texts = [dict(rows_of(docs_df, "doc_id", "text"))]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize_table(stage(spark, docs_df, planted_dir))
        assert docs_df.dtypes == input_dtypes
        stage_texts.append(dict(rows_of(docs_df, "doc_id", "text")))
    changed_ids = [
        {doc_id for doc_id in old if new.get(doc_id) != old[doc_id]}
        for old, new in zip(stage_texts, stage_texts[1:])
    ]
    assert changed_ids == [set(range(0, 150, 5)), {200, 201}, {202}, {204}]
    assert EMAIL_ADDRESS not in stage_texts[-1][204]

    packed_rows = rows_of(corpus_pipeline.run(spark, planted_dir), "doc_id", "ids")
    assert packed_rows == [
        (doc_id, token_ids_to_bytes(library_ids(text, 2)))
        for doc_id, text in stage_texts[-1].items()
    ]


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_stage_preserves_all_columns_of_edge_case_rows(spark, planted_dir, name, stage):
    edge_case_df = create_documents_df(spark, EDGE_CASE_ROWS)
    result_df = stage(spark, edge_case_df, planted_dir)
    assert result_df.dtypes == edge_case_df.dtypes, name
    clean_df = edge_case_df.filter("doc_id IN (14, 100, 101)")
    assert (
        set(rows_of(clean_df)) <= set(rows_of(result_df)) <= set(rows_of(edge_case_df))
    )


def test_final_stage_packs_edge_case_rows(spark, planted_dir):
    packed_df = plans.pack_documents(
        spark, create_documents_df(spark, EDGE_CASE_ROWS), planted_dir
    )
    assert packed_df.filter("start = 0").count() == len(EDGE_CASE_ROWS)


@pytest.mark.parametrize("plan", COLUMNS)
def test_empty_input_returns_no_rows_with_expected_schema(spark, tmp_path, plan):
    result_df = plan(spark, write_corpus(tmp_path))
    assert ", ".join(map(" ".join, result_df.dtypes)).startswith(COLUMNS[plan])
    assert rows_of(result_df) == []
