"""Tests for the quality classifier and learned rules, evaluated on held-out documents."""

from unittest.mock import patch

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from feedmill.llm import plans, plans_sql, quality_classifier
from feedmill.llm.decision_lists import (
    Condition,
    Rule,
    first_matching_rule,
    learn_rules,
)
from feedmill.llm.quality_classifier import (
    dual_coordinate_descent,
    fit_quality_model,
    log_count_ratios,
    score_quality,
)
from feedmill.llm.quality_rules import apply_quality_rules, learn_quality_rules
from feedmill.llm.training import is_held_out, sample_labelled_documents
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    junk,
    prose,
    read_table_rows,
    write_corpus,
)
from tests.support import assert_matches_sql, create_df, get_executed_plan, rows_of

LABEL_SCHEMA = "doc_id long, label int"
BASE_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)


def create_labelled_documents(spark, doc_ids):
    """Return document and label DataFrames, with junk text for IDs divisible by five."""
    rows = [(i, (prose if i % 5 else junk)(i, 40 + i % 90)) for i in doc_ids]
    return create_documents_df(spark, rows), create_df(
        spark, [(i, int(i % 5 > 0)) for i in doc_ids], LABEL_SCHEMA
    )


def held_out_recalls(predictions_df, data_dir):
    """Return recall on the held-out set for the low-quality (0) and high-quality (1) classes."""
    true_labels = dict(read_table_rows(data_dir, "labels", "doc_id", "quality"))
    held_out_rows = rows_of(predictions_df.filter(is_held_out()))
    label_pred_pairs = [
        (true_labels[doc_id], pred)
        for doc_id, pred in held_out_rows
        if doc_id in true_labels
    ]
    return [
        np.mean(
            [pred == class_id for label, pred in label_pred_pairs if label == class_id]
        )
        for class_id in (0, 1)
    ]


def test_sampling_skips_invalid_or_conflicting_labels_and_respects_limit(spark):
    documents_df = create_documents_df(
        spark, [(1, "b"), (1, "a"), (2, None), *enumerate("cde", 3), (None, "f")]
    )
    label_rows = [(1, 1), (1, 1), (2, 0), (3, 0), (3, 1), (4, None), (5, 7), (None, 1)]
    labels_df = create_df(spark, label_rows, LABEL_SCHEMA)
    assert rows_of(
        sample_labelled_documents(documents_df, labels_df, 10), "text", "label"
    ) == [(None, 0), ("a", 1)]
    assert sample_labelled_documents(documents_df, labels_df, 1).count() == 1


def test_log_count_ratios_favour_class_with_higher_feature_frequency():
    rows = [np.array(features) for features in ([0, 2], [0, 2], [0, 2], [1, 2])]
    ratios = log_count_ratios(rows, np.array([1, 1, 1, -1]))
    assert ratios[:4] == pytest.approx([np.log(2), -np.log(2), 0, 0])


def test_coordinate_descent_matches_grid_search_loss():
    rows = [
        np.array(features, int) for features in ([0], [0], [0, 1], [0, 1], [1], [1], [])
    ]
    labels = np.array([1, 1, 1, -1, -1, -1, 1])
    ratios = np.array([3.0, -4.0])
    design_matrix = np.array(
        [[1, 0, 1]] * 2 + [[0.6, -0.8, 1]] * 2 + [[0, -1, 1]] * 2 + [[0, 0, 1]]
    )

    def svm_loss(weights):
        return (weights**2).sum(-1) / 2 + np.maximum(
            1 - labels * (weights @ design_matrix.T), 0
        ).sum(-1)

    grid = np.stack(np.meshgrid(*[np.linspace(-2, 2, 81)] * 3), axis=-1)
    fitted_weights = np.append(*dual_coordinate_descent(rows, labels, ratios, cost=1.0))
    assert svm_loss(fitted_weights) <= svm_loss(grid).min() * 1.01


def test_classifier_separates_unseen_junk_from_prose(spark):
    model = fit_quality_model(*create_labelled_documents(spark, range(200)))
    test_df, labels_df = create_labelled_documents(spark, range(1000, 1200))
    scored_df = score_quality(test_df, model)
    assert rows_of(scored_df, "doc_id", (col("score") >= 0.3).cast("int")) == rows_of(
        labels_df
    )
    assert (
        get_executed_plan(scored_df.filter("score > 0.5")).count("ArrowEvalPython") == 1
    )

    edge_scores = rows_of(
        score_quality(create_documents_df(spark, EDGE_CASE_ROWS), model),
        "text",
        "score",
    )
    assert len(edge_scores) == len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for _, score in edge_scores
    )
    assert (
        len(set(edge_scores)) == len(dict(edge_scores))
        and dict(edge_scores)[None] == dict(edge_scores)[""]
    )


@pytest.mark.parametrize(
    "marks, low, high", [([], 0.5, 0.5), ([(4, 1)], 0.9, 1), ([(4, 0)], 0, 0.1)]
)
def test_scores_are_constant_when_a_class_is_missing(spark, marks, low, high):
    documents_df = create_documents_df(spark, EDGE_CASE_ROWS)
    labels_df = create_df(spark, marks, LABEL_SCHEMA)
    ((score,),) = set(
        rows_of(
            score_quality(documents_df, fit_quality_model(documents_df, labels_df)),
            "score",
        )
    )
    assert low <= score <= high
    assert learn_quality_rules(documents_df, labels_df) == []


def test_training_respects_max_features(spark):
    with patch.object(
        quality_classifier, "log_count_ratios", wraps=log_count_ratios
    ) as ratios_spy:
        fit_quality_model(
            *create_labelled_documents(spark, range(100)), max_features=5000
        )
    assert 4000 < sum(map(len, ratios_spy.call_args.args[0])) <= 5000


def test_classifier_has_high_recall_on_held_out_sample(spark, large_sample_dir):
    scores_df = plans.quality_scores(spark, large_sample_dir)
    assert (
        min(held_out_recalls(scores_df.select("doc_id", "predicted"), large_sample_dir))
        > 0.98
    )


@pytest.mark.parametrize("plan", [plans.quality_scores, plans.quality_verdicts])
def test_no_leakage_from_held_out_labels_or_other_columns(
    spark, sample_dir, tmp_path, plan
):
    flipped_label = when(is_held_out(), 1 - col("quality")).otherwise(col("quality"))
    label_rows = rows_of(
        spark.read.parquet(f"{sample_dir}/labels.parquet"), "doc_id", flipped_label
    )
    document_rows = read_table_rows(sample_dir, "documents", "doc_id", "text")
    modified_dir = write_corpus(
        tmp_path, documents=document_rows[::-1], labels=label_rows
    )
    assert rows_of(plan(spark, modified_dir)) == rows_of(plan(spark, sample_dir))


@pytest.mark.parametrize("noise", [0.0, 0.05])
def test_sequential_covering_recovers_short_rule_list(noise):
    rng = np.random.default_rng(3)

    def generate_dataset():
        x, y, z, irrelevant = rng.random((4, 4000))
        features = {"x": x, "y": y, "z": z, "idle": irrelevant, "flat": 0 * x}
        return features, (x > 0.6) & (y <= 0.3) | (z > 0.9)

    features, labels = generate_dataset()
    rules = learn_rules(features, labels ^ (rng.random(4000) < noise))
    features, labels = generate_dataset()
    assert (
        np.any([rule.holds(features) for rule in rules], axis=0) == labels
    ).mean() > 0.99
    assert len(rules) <= 4 and max(len(rule.conditions) for rule in rules[:2]) <= 4


def test_first_matching_rule_returns_rule_description(spark):
    range_rule = Rule((Condition("x", True, 1), Condition("x", False, 2)))
    rules = [range_rule, Rule((Condition("x", True, 0),))]
    matches_df = spark.range(4).select(
        "id", first_matching_rule(rules, {"x": col("id")})
    )
    assert rows_of(matches_df) == [
        (0, None),
        (1, "x > 0"),
        (2, "x > 1 and x <= 2"),
        (3, "x > 0"),
    ]


def test_learned_rules_reject_unseen_junk(spark):
    rules = learn_quality_rules(*create_labelled_documents(spark, range(300)))
    test_df, labels_df = create_labelled_documents(spark, range(1000, 1200))
    verdicts_df = apply_quality_rules(test_df, rules)
    assert rows_of(verdicts_df, "doc_id", col("kept").cast("int")) == rows_of(labels_df)
    edge_verdicts = rows_of(
        apply_quality_rules(create_documents_df(spark, EDGE_CASE_ROWS), rules),
        "base_failed",
        "kept",
    )
    assert (
        len(edge_verdicts) == len(EDGE_CASE_ROWS) and (True, True) not in edge_verdicts
    )


def test_rules_have_high_recall_on_held_out_sample(spark, large_sample_dir):
    verdicts_df = plans.quality_verdicts(spark, large_sample_dir).filter(
        "n_words >= 20"
    )
    assert (
        min(held_out_recalls(verdicts_df.select("doc_id", "kept"), large_sample_dir))
        > 0.95
    )


def test_text_statistics_match_reference_sql(spark, sample_dir, tmp_path):
    repeated_text = prose(1, 15)
    boundary_texts = [prose(3, 19), prose(3, 20), "a " * 8, "a " * 9, "a b " * 5]
    boundary_texts += [
        f"{repeated_text} {prose(2, n_words)} {repeated_text}" for n_words in (69, 70)
    ]
    rows = [*EDGE_CASE_ROWS, *enumerate(boundary_texts, 200)]
    for data_dir in sample_dir, write_corpus(tmp_path, documents=rows):
        stats_df = plans.quality_verdicts(spark, data_dir).select(BASE_COLUMNS)
        assert_matches_sql(stats_df, data_dir, plans_sql.BASE_TEXT_STATISTICS)
