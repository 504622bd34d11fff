"""Regularised logistic regression on a sample that fits in memory."""

import numpy as np

_MAX_NEWTON_STEPS = 40
_MAX_COORDINATE_STEPS = 2000
_TOLERANCE = 1e-9


def sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margin)


def logit(probability: float) -> float:
    return float(np.log(probability / (1 - probability)))


def fit_logistic(
    features: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
    l1: float = 0.0,
    l2: float = 0.0,
) -> tuple[float, np.ndarray]:
    """Return the intercept and coefficients that minimise weighted log loss plus L1 and L2 penalties.

    Each Newton step solves a lasso subproblem by coordinate descent (Friedman, Hastie and
    Tibshirani, 2010), which leaves unneeded coefficients at exactly 0. The intercept is not
    penalised.
    """
    design = np.column_stack([np.ones(len(features)), features])
    penalty_mask = np.arange(design.shape[1]) > 0

    def objective(coefs: np.ndarray) -> float:
        margin = design @ coefs
        loss = weights @ (np.logaddexp(0, margin) - labels * margin)
        return loss + penalty_mask @ (l1 * np.abs(coefs) + 0.5 * l2 * coefs**2)

    coefs = np.zeros(design.shape[1])
    for _ in range(_MAX_NEWTON_STEPS):
        probs = sigmoid(design @ coefs)
        gradient = design.T @ (weights * (probs - labels)) + l2 * penalty_mask * coefs
        hessian = (design.T * (weights * probs * (1 - probs))) @ design
        hessian += np.diag(l2 * penalty_mask + _TOLERANCE)
        step = _solve_lasso(coefs, gradient, hessian, l1 * penalty_mask) - coefs
        prev_objective = objective(coefs)
        while objective(coefs + step) > prev_objective:
            step /= 2
        coefs = coefs + step
        if prev_objective - objective(coefs) < _TOLERANCE:
            break
    return float(coefs[0]), coefs[1:]


def _solve_lasso(
    initial_coefs: np.ndarray, gradient: np.ndarray, hessian: np.ndarray, l1: np.ndarray
) -> np.ndarray:
    """Minimise a quadratic plus ``l1`` penalties by greedy coordinate descent."""
    coefs = initial_coefs.copy()
    current_gradient = gradient.copy()
    diagonal = np.diag(hessian)
    for _ in range(_MAX_COORDINATE_STEPS):
        unpenalised = coefs - current_gradient / diagonal
        deltas = (
            np.sign(unpenalised) * np.maximum(np.abs(unpenalised) - l1 / diagonal, 0)
            - coefs
        )
        best = np.argmax(diagonal * deltas**2)
        if diagonal[best] * deltas[best] ** 2 < _TOLERANCE**1.5:
            break
        coefs[best] += deltas[best]
        current_gradient += deltas[best] * hessian[best]
    return coefs
