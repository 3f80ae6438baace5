"""A small decision tree classifier that is fitted in memory and is cheap to serialize to executors."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class DecisionTree:
    """A leaf that predicts `verdict`, or a split that routes rows with `feature` <= `threshold` to `low`."""

    verdict: bool
    feature: int = 0
    threshold: float = 0.0
    low: DecisionTree | None = None
    high: DecisionTree | None = None

    @classmethod
    def fit(
        cls, features: np.ndarray, labels: np.ndarray, max_depth: int, min_leaf: int
    ) -> DecisionTree:
        """Split greedily by Gini impurity, pruning subtrees that gain fewer than `min_leaf` correct predictions.

        Ties between splits go to the first feature. A leaf with equal class counts predicts False.
        """
        majority_label = bool(2 * labels.sum() > len(labels))
        if not max_depth or labels.all() or not labels.any():
            return cls(majority_label)
        splits = [
            (*split, i)
            for i, column in enumerate(features.T)
            if (split := _find_best_split(column, labels, min_leaf))
        ]
        if not splits:
            return cls(majority_label)
        _, threshold, feature_idx = min(splits, key=lambda split: split[0])
        is_low = features[:, feature_idx] <= threshold
        low, high = (
            cls.fit(features[mask], labels[mask], max_depth - 1, min_leaf)
            for mask in (is_low, ~is_low)
        )
        tree = cls(majority_label, feature_idx, threshold, low, high)
        gain = (tree.predict(features) == labels).sum() - (
            labels == majority_label
        ).sum()
        return tree if gain >= min_leaf else cls(majority_label)

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Predict a boolean label for each row."""
        if self.low is None or self.high is None:
            return np.full(len(features), self.verdict)
        return np.where(
            features[:, self.feature] <= self.threshold,
            self.low.predict(features),
            self.high.predict(features),
        )


def _find_best_split(
    values: np.ndarray, labels: np.ndarray, min_leaf: int
) -> tuple[float, float] | None:
    """Return the impurity and threshold of a feature's best split, or None if it has no valid split."""
    order = np.argsort(values, kind="stable")
    values = values[order]
    low_positives = np.cumsum(labels[order])[:-1]
    n_low = np.arange(1, len(values))
    n_high = len(values) - n_low
    high_positives = labels.sum() - low_positives
    impurity = low_positives * (1 - low_positives / n_low) + high_positives * (
        1 - high_positives / n_high
    )
    valid_splits = np.flatnonzero(
        (values[:-1] < values[1:]) & (np.minimum(n_low, n_high) >= min_leaf)
    )
    if not len(valid_splits):
        return None
    best_idx = valid_splits[impurity[valid_splits].argmin()]
    return float(impurity[best_idx]), float(values[best_idx] + values[best_idx + 1]) / 2
