"""Decision lists of threshold rules, learned by sequential covering with reduced-error pruning.

See Fürnkranz and Widmer, "Incremental Reduced Error Pruning" (1994), and Cohen, "Fast Effective Rule
Induction" (1995).
"""

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import lit, when

_COMPARISONS = {"<": operator.lt, ">": operator.gt}
_HOLDOUT_DIVISOR = 3


@dataclass(frozen=True)
class Condition:
    """A predicate that tests whether a feature is below (``<``) or above (``>``) a threshold."""

    feature: str
    comparison: str
    threshold: float

    def holds(self, features):
        """Evaluate the condition on a pandas DataFrame or a mapping of feature names to Spark columns."""
        return _COMPARISONS[self.comparison](features[self.feature], self.threshold)

    def __str__(self) -> str:
        return f"{self.feature} {self.comparison} {self.threshold:.4g}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions."""

    conditions: tuple[Condition, ...]

    def holds(self, features):
        """Evaluate whether all conditions hold. Accepts the same inputs as `Condition.holds`."""
        return reduce(
            operator.and_, (condition.holds(features) for condition in self.conditions)
        )

    def __str__(self) -> str:
        return " and ".join(map(str, self.conditions))


def first_matching_rule(rules: Sequence[Rule], features: dict[str, Column]) -> Column:
    """Build a ``CASE`` expression that returns the first matching rule as a string, or null if none match."""
    null_case = when(lit(False), lit(None).cast("string"))
    return reduce(
        lambda acc, rule: acc.when(rule.holds(features), str(rule)), rules, null_case
    )


def learn_rules(
    features: pd.DataFrame,
    is_positive: np.ndarray,
    min_precision: float = 0.8,
    min_support: int = 2,
    max_conditions: int = 4,
) -> list[Rule]:
    """Learn an ordered list of rules that identify the positive rows. Input rows must be in random order.

    Each rule is grown on two thirds of the rows not covered by earlier rules, and pruned on the rest.
    Learning stops at the first rule that covers fewer than ``min_support`` positives, or whose precision is
    below ``min_precision`` on either all remaining rows or the holdout set.
    """
    rules = []
    while is_positive.sum() >= min_support:
        rank_in_class = np.where(
            is_positive, np.cumsum(is_positive), np.cumsum(~is_positive)
        )
        held_out = rank_in_class % _HOLDOUT_DIVISOR == 0
        conditions = _grow_rule(
            features[~held_out], is_positive[~held_out], max_conditions
        )
        if not conditions:
            break
        rule = _prune_rule(
            conditions, features[held_out], is_positive[held_out], min_precision
        )
        covered = rule.holds(features).to_numpy()
        score = min(
            _score_rule(is_positive[mask], min_precision)
            for mask in (covered, covered & held_out)
        )
        if score < 0 or is_positive[covered].sum() < min_support:
            break
        rules.append(rule)
        features, is_positive = features[~covered], is_positive[~covered]
    return rules


def _score_rule(is_positive: np.ndarray, min_precision: float) -> float:
    """Return the number of covered positives minus the number needed to reach ``min_precision``."""
    return is_positive.sum() - min_precision * len(is_positive)


def _grow_rule(
    features: pd.DataFrame, is_positive: np.ndarray, max_conditions: int
) -> list[Condition]:
    conditions = []
    while len(conditions) < max_conditions and not is_positive.all():
        splits = [
            split
            for name in features
            for split in _best_splits(features[name], is_positive)
        ]
        if not splits:
            break
        conditions.append(max(splits, key=operator.itemgetter(0, 1))[2])
        covered = conditions[-1].holds(features).to_numpy()
        features, is_positive = features[covered], is_positive[covered]
    return conditions


def _best_splits(
    feature: pd.Series, is_positive: np.ndarray
) -> list[tuple[float, float, Condition]]:
    """Return ``(gain, margin, condition)`` for the best threshold in each direction, by FOIL information gain.

    Thresholds are midpoints between adjacent values. The margin is their relative gap and is used to break ties.
    """
    values, value_indices = np.unique(feature.to_numpy(), return_inverse=True)
    rows_below = np.cumsum(np.bincount(value_indices))[:-1]
    positives_below = np.cumsum(np.bincount(value_indices, is_positive))[:-1]
    counts_by_comparison = {
        "<": (positives_below, rows_below),
        ">": (is_positive.sum() - positives_below, len(is_positive) - rows_below),
    }
    splits = []
    for comparison, (positive_counts, row_counts) in counts_by_comparison.items():
        gains = positive_counts * np.log2(
            np.maximum(positive_counts, 1) / row_counts / is_positive.mean()
        )
        if gains.max(initial=0) > 0:
            low, high = values[gains.argmax() :][:2]
            condition = Condition(feature.name, comparison, float((low + high) / 2))
            splits.append(
                (gains.max(), (high - low) / (abs(high) + abs(low)), condition)
            )
    return splits


def _prune_rule(
    conditions: list[Condition],
    features: pd.DataFrame,
    is_positive: np.ndarray,
    min_precision: float,
) -> Rule:
    """Drop trailing conditions, keeping the shortest prefix with the best holdout score."""
    prefixes = [
        Rule(tuple(conditions[:length])) for length in range(1, len(conditions) + 1)
    ]
    return max(
        prefixes,
        key=lambda rule: _score_rule(
            is_positive[rule.holds(features).to_numpy()], min_precision
        ),
    )
