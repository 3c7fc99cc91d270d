"""Quality classifier: a support vector machine with naive Bayes features (NBSVM).

Each text is represented by its set of word unigrams, word bigrams and word-shape n-grams. Word
shapes generalize to words and languages absent from the labelled data. Each binary feature is
scaled by its log-count ratio between good and bad texts (Wang and Manning, 2012), and a linear
model with hinge loss is fitted by dual coordinate descent (Hsieh et al., 2008).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size

from feedmill.llm.batches import apply_text_udf, map_texts
from feedmill.llm.training import sample_labelled_documents
from feedmill.llm.words import TokenizedTexts, mix64, sorted_unique
from feedmill.workspace import materialize_table

FEATURE_BITS = 18
MAX_TRAINING_ROWS = 10_000
MAX_TRAINING_FEATURES = 12_000_000

# A text exactly on its class margin scores 0.98 or 0.02.
_SCORE_SLOPE = 4.0
_MAX_EPOCHS = 200
_TOLERANCE = 0.05
_LONG_WORD_THRESHOLD = 6


def _shape_of_byte(value: int) -> int:
    character = chr(value)
    if value > 127 or character.islower():
        return ord("a")
    return (
        ord("A") if character.isupper() else ord("0") if character.isdigit() else value
    )


_BYTE_SHAPES = np.array([_shape_of_byte(value) for value in range(256)], np.uint64)


@dataclass(frozen=True)
class QualityModel:
    """Log-count ratios and weights for the ``2 ** FEATURE_BITS`` hashed features."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Map each text's margin to [0, 1] with a sigmoid. The decision boundary is at 0.5."""
        text_indices, features = _extract_features(texts)
        values = self.ratios[features]
        dot_products = np.bincount(
            text_indices, values * self.weights[features], len(texts)
        )
        norms = np.sqrt(np.bincount(text_indices, values * values, len(texts)))
        margins = dot_products / np.where(norms > 0, norms, 1) + self.bias
        return (1 + np.tanh(_SCORE_SLOPE * margins / 2)) / 2


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    cost: float = 10.0,
    max_rows: int = MAX_TRAINING_ROWS,
    max_features: int = MAX_TRAINING_FEATURES,
) -> QualityModel:
    """Fit a model on the full texts of a bounded sample (see ``sample_labelled_documents``).

    The sample is capped at ``max_rows`` documents and ``max_features`` active features in total.
    ``cost`` trades off training error against weight magnitude. With no labels, every text scores
    0.5; with labels from only one class, every text is assigned to that class.
    """

    def extract_feature_lists(texts: pa.Array) -> Sequence:
        text_indices, features = _extract_features(texts)
        offsets = np.searchsorted(text_indices, np.arange(len(texts) + 1))
        return [
            pa.ListArray.from_arrays(
                offsets.astype(np.int32), features.astype(np.int32)
            )
        ]

    sample = sample_labelled_documents(documents, labels, max_rows)
    examples = materialize_table(
        map_texts(
            sample, extract_feature_lists, "features array<int>", keep=["draw", "label"]
        )
    )
    running_total = F.sum(size("features")).over(Window.orderBy("draw")).alias("so_far")
    within_budget = examples.select("draw", running_total).filter(
        col("so_far") <= max_features
    )
    table = examples.filter(
        col("draw") <= within_budget.agg(F.max("draw")).scalar()
    ).toArrow()
    order = np.argsort(table["draw"].to_numpy())
    rows = [table["features"][index].values.to_numpy() for index in order.tolist()]
    signs = 2 * table["label"].to_numpy()[order] - 1
    ratios = log_count_ratios(rows, signs)
    return QualityModel(ratios, *dual_coordinate_descent(rows, signs, ratios, cost))


def score_quality(
    documents: DataFrame, model: QualityModel, name: str = "score"
) -> DataFrame:
    """Add a quality score in [0, 1] as column ``name``, replacing the column if it exists.

    A text with no words is scored on the bias alone. The model has a fixed size of 4 MB and is
    broadcast, so no shuffle is required.
    """
    spark = documents.sparkSession
    model_bc = spark.sparkContext.broadcast(model)
    udf_result = apply_text_udf(
        spark, lambda texts: [model_bc.value.scores(texts)], "score double"
    )
    return documents.withColumn(name, udf_result["score"])


def log_count_ratios(rows: Sequence[np.ndarray], signs: np.ndarray) -> np.ndarray:
    """Return the log ratio of each feature's smoothed frequency in positive vs. negative rows."""
    counts = np.zeros((2, 2**FEATURE_BITS))
    for features, sign in zip(rows, signs):
        counts[int(sign > 0), features] += 1
    totals = counts.sum(axis=1, keepdims=True)
    if not totals.all():
        return np.zeros(2**FEATURE_BITS)
    # Add the same smoothing term to both classes so that unseen features are neutral.
    negative, positive = counts / totals + 1 / totals.min()
    return np.log(positive / negative)


def dual_coordinate_descent(
    rows: Sequence[np.ndarray], signs: np.ndarray, ratios: np.ndarray, cost: float
) -> tuple[np.ndarray, float]:
    """Return the weights and bias that minimize regularized hinge loss on L2-normalized rows."""
    weights = np.zeros(len(ratios))
    bias = 0.0
    duals = np.zeros(len(rows))
    norms = [np.linalg.norm(ratios[features]) for features in rows]
    rng = np.random.default_rng(0)
    active_set = range(len(rows))
    for _ in range(_MAX_EPOCHS):
        max_violation, near_margin = 0.0, []
        for row in rng.permutation(active_set).tolist():
            features, sign, dual = rows[row].astype(np.intp), signs[row], duals[row]
            values = ratios[features] / (norms[row] or 1)
            gradient = sign * (values @ weights[features] + bias) - 1
            if dual > 0 or gradient < _TOLERANCE:
                near_margin.append(row)
            # The bias is a constant feature, which adds 1 to each row's squared norm.
            duals[row] = min(max(dual - gradient / (2 if norms[row] else 1), 0), cost)
            if step := (duals[row] - dual) * sign:
                max_violation = max(max_violation, abs(gradient))
                weights[features] += step * values
                bias += step
        if max_violation < _TOLERANCE and len(active_set) == len(rows):
            break
        active_set = range(len(rows)) if max_violation < _TOLERANCE else near_margin
    return weights, float(bias)


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (text index, feature index) pairs as two parallel arrays."""
    words = TokenizedTexts(texts)
    shapes = _word_shapes(words)
    ngrams = [
        words.hashes,
        words.ngrams(2),
        shapes,
        *(words.ngrams(n, shapes) for n in (2, 3)),
    ]
    text_index_bits = words.owners << FEATURE_BITS
    pairs = [
        text_index_bits | (hashes >> (64 - FEATURE_BITS)).view(np.int64)
        for hashes in ngrams
    ]
    unique_pairs = sorted_unique(np.concatenate(pairs))
    return unique_pairs >> FEATURE_BITS, unique_pairs & (2**FEATURE_BITS - 1)


def _word_shapes(words: TokenizedTexts) -> np.ndarray:
    """Hash each word's first and last byte class, capped length and consecutive-repeat flag."""
    data = np.frombuffer(words.data, np.uint8)
    is_repeat = np.zeros(len(words.starts), bool)
    is_repeat[1:] = (words.hashes[1:] == words.hashes[:-1]) & (words.remaining[:-1] > 1)
    first = _BYTE_SHAPES[data[words.starts]]
    last = _BYTE_SHAPES[data[words.ends - 1]]
    length = np.minimum(words.lengths, _LONG_WORD_THRESHOLD).view(np.uint64)
    return mix64(first << 16 | last << 8 | length << 1 | is_repeat)
