"""Document filtering with two fixed base rules and a decision list learned from labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, lit

from feedmill.llm.decision_lists import Rule, first_matching_rule, learn_rules
from feedmill.llm.text_statistics import compute_text_statistics
from feedmill.llm.training import sample_labelled_documents

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
MAX_TRAINING_ROWS = 50_000


def learn_quality_rules(
    documents: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS
) -> list[Rule]:
    """Learn rejection rules for documents that have label 0 but pass the base rules.

    Trains on the statistics of at most ``max_rows`` documents; see ``sample_labelled_documents``.
    Returns no rules unless both classes have examples.
    """
    stats = compute_text_statistics(
        sample_labelled_documents(documents, labels, max_rows), ["draw", "label"]
    )
    features = _build_feature_columns()
    columns = [column.cast("double").alias(name) for name, column in features.items()]
    examples = stats.filter(~_fails_base_rules()).select("draw", "label", *columns)
    table = examples.toArrow().sort_by("draw")
    feature_values = {name: table[name].to_numpy() for name in features}
    return learn_rules(feature_values, table["label"].to_numpy() == 0)


def apply_quality_rules(documents: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return ``compute_text_statistics`` output with ``base_failed``, ``kept`` and ``rejected_by``.

    ``base_failed`` flags texts that are too short (including nulls) or too repetitive.
    ``rejected_by`` is the first matching learned rule. A document is kept if neither applies.
    """
    base_failed = _fails_base_rules()
    rejected_by = first_matching_rule(rules, _build_feature_columns())
    passes_rules = ~base_failed & rejected_by.isNull()
    output_columns = {
        "base_failed": base_failed,
        "kept": passes_rules,
        "rejected_by": rejected_by,
    }
    return compute_text_statistics(documents).withColumns(output_columns)


def _fails_base_rules() -> Column:
    n_words = col("n_words")
    return (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * n_words
    )


def _build_feature_columns() -> dict[str, Column]:
    def ratio(numerator: str, denominator: str) -> Column:
        return col(numerator) / greatest(denominator, lit(1))

    return {
        "symbols_per_word": ratio("n_symbols", "n_words"),
        "punctuation_per_word": ratio("n_punctuation", "n_words"),
        "capital_share": ratio("n_capitals", "word_chars"),
        "repeated_word_share": ratio("n_repeat_words", "n_words"),
        "repeated_line_share": ratio("n_dup_lines", "n_lines"),
        "mean_word_length": ratio("word_chars", "n_words"),
        "words_per_line": ratio("n_words", "n_lines"),
        "n_words": col("n_words"),
    }
