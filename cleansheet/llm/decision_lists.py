"""Learn an ordered list of threshold rules by sequential covering, and compile it to a Spark expression.

Each rule is grown on two thirds of the examples and pruned on the remaining third, as in incremental
reduced error pruning (Fürnkranz and Widmer, 1994).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when, xxhash64

Features = Mapping[str, np.ndarray]

# Minimum support for a rule, as a count and as a fraction of the examples, to avoid fitting label noise.
_MIN_SUPPORT = 3
_MIN_SUPPORT_SHARE = 0.001


@dataclass(frozen=True)
class Threshold:
    """The condition ``feature > value``, or ``feature <= value`` if ``above`` is false."""

    feature: str
    above: bool
    value: float

    def holds(self, values: np.ndarray | Column) -> np.ndarray | Column:
        """Evaluate the condition on the feature's values."""
        return values > self.value if self.above else values <= self.value

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.value:.4g}"


@dataclass(frozen=True)
class DecisionList:
    """Ordered rules, each a conjunction of thresholds. Rows that match no rule get the default class."""

    rules: tuple[tuple[Threshold, ...], ...] = ()

    def first_match(self) -> Column:
        """Build a ``CASE`` expression that returns the text of the first matching rule, or null if none matches."""
        case_expr = when(lit(False), lit(None).cast("string"))
        for rule in self.rules:
            predicate = reduce(
                and_, (condition.holds(col(condition.feature)) for condition in rule)
            )
            case_expr = case_expr.when(predicate, " AND ".join(map(str, rule)))
        return case_expr


def learn_decision_list(
    examples: DataFrame,
    features: Sequence[str],
    target: str,
    max_examples: int = 50_000,
    max_conditions: int = 4,
) -> DecisionList:
    """Learn rules that identify the examples whose ``target`` is true.

    Rules are added, and the examples they cover removed, until the next rule is no better than chance. Candidate rules
    are grown from each feature, and the one with the most net positives per condition is selected, which favours short
    rules. Ties go to the earlier feature and the shorter rule, so the result doesn't depend on partitioning.

    Args:
        examples: Labelled rows. Rows with a null feature or target are dropped. Empty input produces no rules.
        features: The numeric feature columns.
        target: The boolean label column.
        max_examples: The maximum training sample size. Rows are sampled by a hash of all columns.
        max_conditions: The maximum number of conditions per rule.
    """
    columns = [*features, target]
    sample = (
        sample_rows(examples.dropna(subset=columns), max_examples)
        .select(*columns)
        .toArrow()
    )
    values = {name: sample[name].to_numpy().astype(float) for name in features}
    labels = sample[target].to_numpy().astype(bool)
    min_support = max(_MIN_SUPPORT, _MIN_SUPPORT_SHARE * len(labels))
    prune_mask = np.arange(len(labels)) % 3 == 2

    rules, uncovered = [], np.ones(len(labels), bool)
    while True:
        grow_mask = uncovered & ~prune_mask
        grown = (
            _grow_rule(split, values, labels, grow_mask, max_conditions)
            for split in _rank_splits(values, labels, grow_mask)
        )
        pruned = [
            _prune_rule(rule, values, labels, uncovered & prune_mask) for rule in grown
        ]
        if not pruned:
            break
        rule = max(
            pruned,
            key=lambda r: _count_net_positives(
                labels[uncovered & _coverage_mask(r, values)]
            )
            / len(r),
        )
        covered = uncovered & _coverage_mask(rule, values)
        if (
            _count_net_positives(labels[covered]) < min_support
            or _count_net_positives(labels[covered & prune_mask]) < 0
        ):
            break
        rules.append(rule)
        uncovered &= ~covered
    return DecisionList(tuple(rules))


def sample_rows(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` rows in a deterministic pseudo-random order. Rows are filtered before any shuffle."""
    sample_key = xxhash64(*df.columns) / 2.0**64 + 0.5
    return (
        df.filter(sample_key * df.count() <= max_rows)
        .orderBy(sample_key)
        .limit(max_rows)
    )


def _grow_rule(
    first_condition: Threshold,
    values: Features,
    labels: np.ndarray,
    grow_mask: np.ndarray,
    max_conditions: int,
) -> tuple[Threshold, ...]:
    """Add the condition with the highest information gain until the rule covers only positives or cannot grow."""
    rule = (first_condition,)
    while len(rule) < max_conditions and (
        splits := _rank_splits(values, labels, grow_mask & _coverage_mask(rule, values))
    ):
        rule += (splits[0],)
    return rule


def _rank_splits(
    values: Features, labels: np.ndarray, covered: np.ndarray
) -> list[Threshold]:
    """Return each feature's best splits on the covered examples, sorted by descending gain."""
    candidates = [
        split
        for name in values
        for split in _find_best_splits(name, values[name][covered], labels[covered])
    ]
    return [
        condition
        for gain, condition in sorted(candidates, key=lambda candidate: -candidate[0])
        if gain > 0
    ]


def _find_best_splits(
    feature: str, values: np.ndarray, labels: np.ndarray
) -> list[tuple[float, Threshold]]:
    """Return the best ``(gain, threshold)`` in each direction, splitting midway between adjacent distinct values."""
    unique_values, inverse = np.unique(values, return_inverse=True)
    if len(unique_values) < 2 or not labels.any():
        return []
    rows_below = np.bincount(inverse).cumsum()[:-1]
    positives_below = np.bincount(inverse, labels).cumsum()[:-1]
    counts = {
        True: (len(labels) - rows_below, labels.sum() - positives_below),
        False: (rows_below, positives_below),
    }
    splits = []
    for above, (n_rows, n_positives) in counts.items():
        gains = n_positives * np.log2(
            np.maximum(n_positives, 1) / n_rows / labels.mean()
        )
        best = gains.argmax()
        splits.append(
            (
                gains[best],
                Threshold(feature, above, float(unique_values[best : best + 2].mean())),
            )
        )
    return splits


def _prune_rule(
    rule: tuple[Threshold, ...],
    values: Features,
    labels: np.ndarray,
    prune_mask: np.ndarray,
) -> tuple[Threshold, ...]:
    """Drop trailing conditions that do not improve the rule on the held-out pruning set."""
    prefixes = [rule[:length] for length in range(1, len(rule) + 1)]
    return max(
        prefixes,
        key=lambda prefix: _count_net_positives(
            labels[prune_mask & _coverage_mask(prefix, values)]
        ),
    )


def _coverage_mask(rule: Sequence[Threshold], values: Features) -> np.ndarray:
    return reduce(
        and_, (condition.holds(values[condition.feature]) for condition in rule)
    )


def _count_net_positives(labels: np.ndarray) -> int:
    return 2 * int(labels.sum()) - len(labels)
