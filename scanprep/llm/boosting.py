"""Gradient-boosted trees with logistic loss, trained on aggregated example counts and evaluated as SQL."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from scanprep.llm.fitting import sigmoid

LEARNING_RATE = 0.4
L2_PENALTY = 1.0
MIN_GAIN = 0.05


class Tree(NamedTuple):
    """A tree node: a leaf predicting ``value``, or a split on ``feature <= value`` with ``yes`` and ``no`` subtrees."""

    value: float
    feature: int | None = None
    yes: Tree | None = None
    no: Tree | None = None

    def predict(self, features: np.ndarray) -> np.ndarray:
        if self.feature is None:
            return np.full(len(features), self.value)
        return np.where(
            features[:, self.feature] <= self.value,
            self.yes.predict(features),
            self.no.predict(features),
        )

    def sql(self, features: str) -> str:
        """Render the tree as a SQL expression over the integer array ``features``."""
        if self.feature is None:
            return f"{self.value!r}D"
        return f"if({features}[{self.feature}] <= {self.value}, {self.yes.sql(features)}, {self.no.sql(features)})"


def fit_trees(
    features: np.ndarray,
    n_positive: np.ndarray,
    n_total: np.ndarray,
    n_trees: int,
    max_depth: int,
) -> list[Tree]:
    """Fit trees whose outputs sum to the positive-class log odds. Each row represents ``n_total`` identical examples."""
    trees, logits = [], np.zeros(len(features))
    for _ in range(n_trees):
        probs = sigmoid(logits)
        trees.append(
            _grow_tree(
                features,
                n_positive - n_total * probs,
                n_total * probs * (1 - probs),
                max_depth,
            )
        )
        logits += trees[-1].predict(features)
    return trees


def _grow_tree(
    features: np.ndarray, residuals: np.ndarray, hessians: np.ndarray, max_depth: int
) -> Tree:
    """Fit a tree for one Newton step, greedily choosing the split that most reduces the second-order loss."""
    residual_sum = residuals.sum()
    hessian_sum = hessians.sum()
    best_gain = residual_sum**2 / (hessian_sum + L2_PENALTY) + MIN_GAIN
    best_split = None
    for feature, column in enumerate(features.T if max_depth else ()):
        thresholds, bin_indices = np.unique(column, return_inverse=True)
        left_residual, left_hessian = (
            np.bincount(bin_indices, weights).cumsum()
            for weights in (residuals, hessians)
        )
        gains = left_residual**2 / (left_hessian + L2_PENALTY)
        gains += (residual_sum - left_residual) ** 2 / (
            hessian_sum - left_hessian + L2_PENALTY
        )
        if gains.max() > best_gain:
            best_gain = gains.max()
            best_split = (int(thresholds[gains.argmax()]), feature)
    if best_split is None:
        return Tree(float(LEARNING_RATE * residual_sum / (hessian_sum + L2_PENALTY)))
    left_mask = features[:, best_split[1]] <= best_split[0]
    return Tree(
        *best_split,
        *(
            _grow_tree(features[mask], residuals[mask], hessians[mask], max_depth - 1)
            for mask in (left_mask, ~left_mask)
        ),
    )
