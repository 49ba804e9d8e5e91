"""The sigmoid function and Platt scaling for calibrating scores into probabilities."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

_MAX_ITERATIONS = 2_000


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def fit_platt_scaling(
    histogram: Sequence[tuple[float, int, int]],
) -> tuple[float, float]:
    """Fit the slope and intercept of the log-odds of label 1 from (value, label, count) rows.

    Targets are Laplace-smoothed away from 0 and 1, which keeps the slope finite when the classes
    are perfectly separable. An empty histogram gives a probability of 0.5.
    """
    values, labels, counts = np.array(sorted(histogram), float).reshape(-1, 3).T
    is_positive = labels == 1
    n_positive = counts[is_positive].sum()
    n_negative = counts[~is_positive].sum()
    targets = np.where(
        is_positive, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    design = np.column_stack([values, np.ones(len(values))])
    rhs = design.T @ (counts * (targets - 0.5))
    weights = np.zeros(2)
    for _ in range(_MAX_ITERATIONS):
        # Each step minimizes the Jaakkola-Jordan quadratic bound, so it cannot overshoot.
        logits = np.maximum(np.abs(design @ weights), 1e-6)
        curvature = counts * np.tanh(logits / 2) / (2 * logits)
        weights = np.linalg.lstsq((design.T * curvature) @ design, rhs, rcond=None)[0]
    return float(weights[0]), float(weights[1])
