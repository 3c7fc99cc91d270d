"""Learn a decision list of interpretable rules by sequential covering.

Each rule is grown on two thirds of the remaining examples, adding one threshold at a time by
information gain, and pruned on the other third (Cohen, 1995). Covered examples are then
removed, and learning stops when a new rule's error rate would reach 50%.
"""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, when

_MIN_SUPPORT = 2
_ATTEMPTS_PER_RULE = 3


@dataclass(frozen=True)
class Condition:
    """A threshold test: ``feature > threshold`` or ``feature <= threshold``."""

    feature: str
    above: bool
    threshold: float

    def holds(self, features: Mapping[str, np.ndarray | Column]) -> np.ndarray | Column:
        """Return a boolean mask for NumPy arrays, or a boolean expression for Spark columns."""
        values = features[self.feature]
        return values > self.threshold if self.above else values <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions."""

    conditions: tuple[Condition, ...]

    def holds(self, features: Mapping[str, np.ndarray | Column]) -> np.ndarray | Column:
        """Return a boolean mask for NumPy arrays, or a boolean expression for Spark columns."""
        return reduce(
            operator.and_, (condition.holds(features) for condition in self.conditions)
        )

    def __str__(self) -> str:
        return " and ".join(map(str, self.conditions))


def first_matching_rule(
    rules: Sequence[Rule], features: Mapping[str, Column]
) -> Column:
    """Build a ``CASE WHEN`` expression that returns the first matching rule as text, or null."""
    case_expr = when(lit(False), lit(None).cast("string"))
    for rule in rules:
        case_expr = case_expr.when(rule.holds(features), str(rule))
    return case_expr


def learn_rules(features: Mapping[str, np.ndarray], labels: np.ndarray) -> list[Rule]:
    """Learn rules that cover the positive examples. The examples must already be shuffled."""
    rules, failures = [], 0
    while labels.any() and failures < _ATTEMPTS_PER_RULE:
        rank_in_class = np.where(labels, np.cumsum(labels), np.cumsum(~labels))
        prune_mask = (rank_in_class + failures) % 3 == 0
        conditions = _grow_rule(_subset(features, ~prune_mask), labels[~prune_mask])
        rule = _prune_rule(
            conditions, _subset(features, prune_mask), labels[prune_mask]
        )
        covered = rule.holds(features) if conditions else np.zeros(len(labels), bool)
        true_pos = (covered & labels).sum()
        false_pos = (covered & ~labels).sum()
        if (
            true_pos < _MIN_SUPPORT
            or true_pos <= false_pos
            or _has_high_error_rate(labels[covered & prune_mask])
        ):
            failures += 1
            continue
        rules.append(rule)
        features = _subset(features, ~covered)
        labels = labels[~covered]
        failures = 0
    return rules


def _subset(
    features: Mapping[str, np.ndarray], mask: np.ndarray
) -> dict[str, np.ndarray]:
    return {name: values[mask] for name, values in features.items()}


def _has_high_error_rate(covered_labels: np.ndarray) -> bool:
    return len(covered_labels) > 0 and covered_labels.mean() <= 0.5


def _grow_rule(
    features: Mapping[str, np.ndarray], labels: np.ndarray
) -> tuple[Condition, ...]:
    """Greedily add the highest-gain condition until only positive examples are covered."""
    conditions = []
    while labels.any() and not labels.all():
        candidates = [
            _find_best_split(name, values, labels) for name, values in features.items()
        ]
        (gain, _), condition = max(candidates, key=operator.itemgetter(0))
        if gain <= 0:
            break
        conditions.append(condition)
        covered = condition.holds(features)
        features, labels = _subset(features, covered), labels[covered]
    return tuple(conditions)


def _find_best_split(
    feature: str, values: np.ndarray, labels: np.ndarray
) -> tuple[tuple[float, float], Condition | None]:
    """Find a feature's best threshold, scored by information gain and then by normalized margin."""
    order = np.argsort(values, kind="stable")
    values = values[order]
    cum_positives = np.cumsum(labels[order])
    splits = np.flatnonzero(values[1:] > values[:-1])
    if not len(splits):
        return (0.0, 0.0), None
    true_pos = np.array(
        [cum_positives[splits], cum_positives[-1] - cum_positives[splits]]
    )
    coverage = np.array([splits + 1, len(values) - splits - 1])
    gains = true_pos * np.log2(np.maximum(true_pos, 1) / coverage / labels.mean())
    above, best_idx = np.unravel_index(gains.argmax(), gains.shape)
    low = values[splits[best_idx]]
    high = values[splits[best_idx] + 1]
    score = gains[above, best_idx], (high - low) / values.std()
    threshold = min((low + high) / 2, np.nextafter(high, low))
    return score, Condition(feature, bool(above), float(threshold))


def _prune_rule(
    conditions: tuple[Condition, ...],
    features: Mapping[str, np.ndarray],
    labels: np.ndarray,
) -> Rule:
    """Return the shortest prefix of ``conditions`` with the best score on the held-out examples."""

    def score_rule(rule: Rule) -> int:
        covered = rule.holds(features)
        return (covered & labels).sum() - (covered & ~labels).sum()

    prefixes = [Rule(conditions[:length]) for length in range(1, len(conditions) + 1)]
    return max(prefixes, key=score_rule, default=Rule(()))
