"""Naive Bayes support vectors: a linear hinge-loss model over n-gram indicators scaled by their class log-count ratios."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np


@dataclass
class Model:
    """``weights`` by feature number, and the slope and offset that turn a margin into a chance of class 1."""

    weights: np.ndarray
    bias: float
    slope: float = 1.0
    offset: float = 0.0

    def margin(self, features: np.ndarray) -> float:
        """The margin of a text with these distinct features, scaled to length 1."""
        return float(self.weights[features].sum() / np.sqrt(max(1, len(features)))) + self.bias

    def chance(self, margins: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * margins + self.offset, -30, 30)))


def log_count_ratios(rows: Sequence[np.ndarray], labels: np.ndarray, size: int, smoothing: float = 1.0) -> np.ndarray:
    """For each feature, how much likelier it is in class 1 than in class 0, as a logarithm."""
    counts = []
    for label in (1, 0):
        own = [r for r, y in zip(rows, labels, strict=True) if y == label]
        found = np.full(size, smoothing)
        for features in own:
            found[features] += 1
        counts.append(np.log((found / (len(own) + 2 * smoothing))))
    return counts[0] - counts[1]


def dual_coordinate_descent(rows: Sequence[np.ndarray], scales: np.ndarray, labels: np.ndarray, cost: float, epochs: int, seed: int) -> tuple[np.ndarray, float]:
    """Fit hinge loss with squared weights, one training row's dual variable at a time.

    Both classes bear the same total cost. Returns weights over plain
    indicators (the scales are multiplied in) and the bias.
    """
    signs = np.where(labels == 1, 1.0, -1.0)
    limits = np.where(labels == 1, cost * len(labels) / (2 * max(1, (labels == 1).sum())), cost * len(labels) / (2 * max(1, (labels == 0).sum())))
    # Computed anew for each row, since all together take much more memory than the feature numbers.
    values = lambda i: scales[rows[i]] / np.sqrt(max(1, len(rows[i])))
    lengths = np.array([values(i) @ values(i) for i in range(len(rows))]) + 1
    weights, bias, duals = np.zeros(len(scales)), 0.0, np.zeros(len(rows))
    random = np.random.default_rng(seed)
    for _ in range(epochs):
        largest = 0.0
        for i in random.permutation(len(rows)):
            own = values(i)
            gradient = signs[i] * (weights[rows[i]] @ own + bias) - 1
            dual = min(max(duals[i] - gradient / lengths[i], 0.0), limits[i])
            step = (dual - duals[i]) * signs[i]
            if step:
                weights[rows[i]] += step * own
                bias += step
                duals[i] = dual
                largest = max(largest, abs(step))
        if largest < 1e-3 * cost:
            break
    return weights * scales, bias


def _calibrate(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve that fits the labels best, by Newton steps."""
    # Targets a little inside 0 and 1 keep the curve finite when the margins part the classes fully.
    ones = (labels == 1).sum()
    targets = np.where(labels == 1, (ones + 1) / (ones + 2), 1 / (len(labels) - ones + 2))
    design = np.stack([margins, np.ones_like(margins)], axis=1)
    curve = np.array([1.0, 0.0])
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(design @ curve, -30, 30)))
        slopes = design.T @ (design * (chance * (1 - chance) + 1e-9)[:, None]) + 1e-6 * np.eye(2)
        step = np.linalg.solve(slopes, design.T @ (targets - chance) - 1e-6 * curve)
        curve += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    return float(curve[0]), float(curve[1])


def fit(rows: Sequence[np.ndarray], labels: np.ndarray, size: int, cost: float = 1.0, epochs: int = 20, seed: int = 0) -> Model:
    """Fit on rows of distinct feature numbers below ``size``.

    A fifth of the rows is first held back to learn how margins turn into
    chances; then all rows are used. With one class only, every chance is that
    class's share, smoothed; without rows it is a half.
    """
    labels = np.asarray(labels)
    if len(np.unique(labels)) < 2:
        share = (labels.sum() + 1) / (len(labels) + 2)
        return Model(np.zeros(size), 0.0, 1.0, float(np.log(share / (1 - share))))
    back = np.random.default_rng(seed).permutation(len(rows)) % 5 == 0
    halves = [[r for r, b in zip(rows, back, strict=True) if b == side] for side in (False, True)]
    scales = log_count_ratios(halves[0], labels[~back], size)
    trial = Model(*dual_coordinate_descent(halves[0], scales, labels[~back], cost, epochs, seed))
    slope, offset = _calibrate(np.array([trial.margin(r) for r in halves[1]]), labels[back])
    scales = log_count_ratios(rows, labels, size)
    return Model(*dual_coordinate_descent(rows, scales, labels, cost, epochs, seed), slope, offset)
