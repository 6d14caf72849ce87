"""Train a classifier from the votes of noisy labeling functions, without ground-truth labels.

The label model is the one-coin variant of Dawid and Skene, "Maximum Likelihood Estimation of Observer
Error-Rates Using the EM Algorithm" (1979). Spark counts each combination of votes and features over all
examples. These counts are sufficient statistics, and their cardinality does not grow with the data.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    concat,
    concat_ws,
    exp,
    lit,
    map_from_arrays,
    transform,
    when,
    zeroifnull,
)

MAX_COMBINATIONS = 200_000

# Prior accuracy of each labeler, and the strength of that prior as a pseudo-count of votes.
_PRIOR_RELIABILITY, _PRIOR_VOTES = 0.8, 10
# Labelers are assumed to be better than random but never perfect.
_RELIABILITY_RANGE = (0.55, 0.99)
_RIDGE_PENALTY = 0.01
_MAX_STEPS, _TOLERANCE = 500, 1e-8


@dataclass(frozen=True)
class WeakClassifier:
    """A logistic regression model over named features, with per-group labeler reliabilities."""

    weights: dict[str, float]
    reliabilities: dict[str, list[float]]

    def probability(self, group: Column, votes: Column, traits: Column) -> Column:
        """Return the positive-class probability. Features not seen in training have zero weight."""
        feature_names = lit(list(self.weights)).cast("array<string>")
        weights = map_from_arrays(
            feature_names, lit(list(self.weights.values())).cast("array<double>")
        )
        logit = aggregate(
            _features(group, votes, traits),
            lit(0.0),
            lambda acc, name: acc + zeroifnull(weights[name]),
        )
        return 1 / (1 + exp(-logit))


def fit_weak_classifier(examples: DataFrame) -> WeakClassifier:
    """Fit one model per group from ``(group, votes, traits)`` rows.

    ``votes`` holds 1, -1 or 0 (abstain) for each labeler, and ``traits`` lists additional features from a
    fixed vocabulary. Expectation-maximisation turns the votes into soft labels used to fit the classifier.
    """
    features = _features(col("group"), col("votes"), col("traits")).alias("features")
    combinations = (
        examples.groupBy("group", "votes", "traits")
        .count()
        .select("group", "votes", features, "count")
    )
    rows = (
        combinations.orderBy("group", "features").limit(MAX_COMBINATIONS + 1).collect()
    )
    if len(rows) > MAX_COMBINATIONS:
        raise ValueError(
            f"Votes and traits form more than {MAX_COMBINATIONS} combinations"
        )

    weights, reliabilities = {}, {}
    for group in dict.fromkeys(row.group for row in rows):
        group_rows = [row for row in rows if row.group == group]
        counts = np.array([row["count"] for row in group_rows], float)
        reliability, soft_labels = estimate_reliabilities(
            np.array([row.votes for row in group_rows]), counts
        )
        feature_names = sorted({name for row in group_rows for name in row.features})
        design = np.array(
            [np.isin(feature_names, row.features) for row in group_rows], float
        )
        weights.update(
            zip(
                feature_names,
                _fit_logistic(design, soft_labels, counts).tolist(),
                strict=True,
            )
        )
        reliabilities[group] = reliability.tolist()
    return WeakClassifier(weights, reliabilities)


def estimate_reliabilities(
    votes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate each labeler's accuracy (excluding abstentions) and each row's positive-class probability."""
    reliability = np.full(votes.shape[1], _PRIOR_RELIABILITY)
    for _ in range(_MAX_STEPS):
        soft_labels = _sigmoid(votes @ np.log(reliability / (1 - reliability)))
        expected_correct = (counts * soft_labels) @ (votes > 0) + (
            counts * (1 - soft_labels)
        ) @ (votes < 0)
        estimate = (expected_correct + _PRIOR_RELIABILITY * _PRIOR_VOTES) / (
            counts @ (votes != 0) + _PRIOR_VOTES
        )
        previous = reliability
        reliability = estimate.clip(*_RELIABILITY_RANGE)
        if np.abs(reliability - previous).max() < _TOLERANCE:
            break
    return reliability, soft_labels


def _features(group: Column, votes: Column, traits: Column) -> Column:
    vote_features = transform(
        votes, lambda vote, labeler: when(vote != 0, concat_ws("=", labeler, vote))
    )
    feature_names = F.filter(
        concat(array(lit("bias")), vote_features, traits), lambda name: name.isNotNull()
    )
    return transform(feature_names, lambda name: concat_ws(":", group, name))


def _fit_logistic(
    design: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Fit ridge logistic regression on soft labels, using a fixed Hessian bound to keep updates stable."""
    inv_hessian = np.linalg.inv(
        design.T * counts @ design / 4 + _RIDGE_PENALTY * np.eye(design.shape[1])
    )
    weights = np.zeros(design.shape[1])
    for _ in range(_MAX_STEPS):
        step = inv_hessian @ (
            design.T @ (counts * (labels - _sigmoid(design @ weights)))
            - _RIDGE_PENALTY * weights
        )
        weights += step
        if np.abs(step).max() < _TOLERANCE:
            break
    return weights


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
