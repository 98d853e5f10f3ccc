"""L1-regularised logistic regression on sparse features, for training samples of bounded size."""

import itertools
from collections.abc import Sequence

import numpy as np


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


def fit_lasso_logistic(
    features: Sequence[tuple[np.ndarray, np.ndarray | float]],
    targets: np.ndarray,
    sample_weights: np.ndarray,
    l1_penalties: np.ndarray,
    non_negative: bool = False,
    ridge: float = 0.0,
    tolerance: float = 1e-3,
) -> tuple[float, np.ndarray]:
    """Return the intercept and weights that minimise total log loss plus a per-feature L1 penalty.

    Each feature is a sparse column of ``(row_indices, values)``. A row represents ``sample_weights`` examples, and its
    target is their mean label. Coordinate descent takes one Newton step per weight per iteration (Friedman, Hastie and
    Tibshirani, 2010), until the relative improvement in the objective over ten iterations is below ``tolerance``. A
    pseudocount of 0.5 per class keeps the intercept finite. ``ridge`` adds an L2 penalty, which spreads weight across
    correlated features.
    """
    intercept = float(
        np.log(
            (sample_weights @ targets + 0.5) / (sample_weights @ (1 - targets) + 0.5)
        )
    )
    weights, margins = np.zeros(len(features)), np.full(len(targets), intercept)

    def compute_gradient_and_hessian(
        row_indices: np.ndarray | slice, values: np.ndarray | float
    ) -> tuple[float, float]:
        probabilities = sigmoid(margins[row_indices])
        weighted_values = sample_weights[row_indices] * values
        hessian = np.sum(weighted_values * values * probabilities * (1 - probabilities))
        return (
            np.sum(weighted_values * (probabilities - targets[row_indices])),
            hessian + 1e-9,
        )

    best_objective = np.inf
    for iteration in itertools.count():
        gradient, hessian = compute_gradient_and_hessian(slice(None), 1.0)
        step = -np.clip((gradient + sigmoid(intercept) - 0.5) / (hessian + 0.25), -1, 1)
        intercept += step
        margins += step
        # Zero weights rarely change, so update only the active set and make a full pass every tenth iteration.
        is_full_pass = iteration % 10 == 0
        for j in range(len(features)) if is_full_pass else np.flatnonzero(weights):
            row_indices, values = features[j]
            gradient, hessian = compute_gradient_and_hessian(row_indices, values)
            unpenalised = weights[j] * hessian - gradient
            soft_thresholded = max(unpenalised - l1_penalties[j], 0.0) + (
                0.0 if non_negative else min(unpenalised + l1_penalties[j], 0.0)
            )
            step = min(
                0.5, max(-0.5, soft_thresholded / (hessian + ridge) - weights[j])
            )
            weights[j] += step
            margins[row_indices] += step * values
        if is_full_pass:
            loss = np.sum(
                sample_weights * (np.logaddexp(0, margins) - targets * margins)
            )
            objective = (
                loss + l1_penalties @ np.abs(weights) + ridge * (weights @ weights) / 2
            )
            if not objective < (1 - tolerance) * best_objective:
                return float(intercept), weights
            best_objective = objective
