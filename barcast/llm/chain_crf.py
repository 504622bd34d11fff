"""A NumPy linear-chain conditional random field (CRF) with binary tags.

Sequences are concatenated into one array, and ``has_prev`` marks the tokens that continue the
previous token's sequence. A tag sequence scores ``emissions`` for each token tagged 1, plus
``coupling`` for each adjacent pair tagged 1. With two tags, this is as expressive as a full
transition matrix.
"""

from collections import deque
from collections.abc import Callable
from math import isqrt
from typing import NamedTuple

import numpy as np

_MAX_EVIDENCE = 100.0
_MAX_COUPLING = 30.0
_TOKENS_PER_CHUNK = 1 << 17
_LBFGS_HISTORY_SIZE = 12


class Posterior(NamedTuple):
    """Per-token marginals of tag 1, the expected number of 1-to-1 transitions, and log Z."""

    marginals: np.ndarray
    n_pairs: float
    log_partition: float


class CrfWeights(NamedTuple):
    bias: float
    coupling: float
    features: np.ndarray

    def posterior(
        self, tokens: np.ndarray, features: np.ndarray, has_prev: np.ndarray
    ) -> Posterior:
        """Compute the posterior from sparse features: token ``tokens[i]`` has ``features[i]``."""
        emissions = self.bias + np.bincount(
            tokens, self.features[features], len(has_prev)
        )
        return forward_backward(emissions, self.coupling, has_prev)


def forward_backward(
    emissions: np.ndarray, coupling: float, has_prev: np.ndarray
) -> Posterior:
    """Run exact inference on chunks of whole sequences to keep temporary arrays small."""
    starts = np.flatnonzero(~has_prev)
    split_points = starts[np.diff(starts // _TOKENS_PER_CHUNK, prepend=0) > 0]
    chunks = zip(np.split(emissions, split_points), np.split(has_prev, split_points))
    marginals, *sums = zip(
        *(_compute_posterior(scores, coupling, mask) for scores, mask in chunks)
    )
    return Posterior(np.concatenate(marginals), *map(sum, sums))


def fit_weights(
    tokens: np.ndarray,
    features: np.ndarray,
    has_prev: np.ndarray,
    tags: np.ndarray,
    l2: float,
    max_steps: int,
) -> CrfWeights:
    """Fit MAP weights for ``tags`` under a Gaussian prior with precision ``l2``."""
    n_features = features.max(initial=-1) + 1

    def sufficient_stats(marginals: np.ndarray, n_pairs: float) -> np.ndarray:
        return np.r_[
            marginals.sum(),
            n_pairs,
            np.bincount(features, marginals[tokens], n_features),
        ]

    observed = sufficient_stats(
        tags.astype(float), np.sum(tags & np.roll(tags, 1) & has_prev)
    )
    prior_mean = np.r_[
        np.log((tags.sum() + 0.5) / (len(tags) + 1)), np.zeros(1 + n_features)
    ]
    # Precondition by scaling each weight by its estimated uncertainty, to even out the curvature.
    scale = (observed + 1) ** -0.25

    def loss_and_grad(params: np.ndarray) -> tuple[float, np.ndarray]:
        delta = params * scale
        weights = prior_mean + delta
        posterior = CrfWeights(*weights[:2], weights[2:]).posterior(
            tokens, features, has_prev
        )
        loss = posterior.log_partition - weights @ observed + 0.5 * l2 * delta @ delta
        expected = sufficient_stats(posterior.marginals, posterior.n_pairs)
        return loss, (expected - observed + l2 * delta) * scale

    fitted = prior_mean + scale * _minimise_lbfgs(
        loss_and_grad, np.zeros(len(prior_mean)), max_steps
    )
    return CrfWeights(float(fitted[0]), float(fitted[1]), fitted[2:])


def _compute_posterior(
    emissions: np.ndarray, coupling: float, has_prev: np.ndarray
) -> Posterior:
    """Compute one chunk's posterior. Messages are odds of tag 1, so long sequences can't underflow.

    Saturating scores are clipped to prevent overflow, and the excess is added back to log Z.
    """
    clipped = np.clip(emissions, -_MAX_EVIDENCE, _MAX_EVIDENCE)
    clipped_coupling = min(coupling, _MAX_COUPLING)
    odds = np.exp(clipped)
    transitions = np.where(has_prev, np.exp(max(clipped_coupling, -_MAX_COUPLING)), 1.0)
    forward = odds * _forward_messages(odds, transitions)
    posterior_odds = (
        forward * _forward_messages(odds[::-1], np.roll(transitions, -1)[::-1])[::-1]
    )
    marginals = posterior_odds / (1 + posterior_odds)
    prev_odds = transitions * np.roll(forward, 1)
    n_pairs = np.sum(marginals * prev_odds / (1 + prev_odds), where=has_prev)
    excess = (
        np.maximum(emissions - clipped, 0).sum()
        + (coupling - clipped_coupling) * has_prev.sum()
    )
    return Posterior(marginals, float(n_pairs), float(np.log1p(forward).sum() + excess))


def _forward_messages(odds: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return the factor by which all preceding tokens scale each token's odds.

    The recurrence is sequential, so it is vectorized across blocks of tokens in two passes. The
    first computes each block's transfer matrix, and the second starts from its true incoming odds.
    """
    n_tokens = len(odds)
    block_size = max(1, isqrt(n_tokens // 8))
    n_blocks = -(-n_tokens // block_size)
    block_odds, block_transitions = (
        np.pad(values, (0, n_blocks * block_size - n_tokens), constant_values=1)
        .reshape(n_blocks, block_size)
        .T.copy()
        for values in (odds, transitions)
    )
    alpha0, alpha1 = np.repeat(np.eye(2)[:, :, None], n_blocks, axis=2)
    for step in range(block_size):
        alpha0, alpha1 = alpha0 + alpha1, block_odds[step] * (
            alpha0 + block_transitions[step] * alpha1
        )
        norm = 1 / (alpha0[0] + alpha0[1])
        alpha0, alpha1 = alpha0 * norm, alpha1 * norm
    incoming_odds = [0.0]
    for m00, m01, m10, m11 in zip(*alpha0.tolist(), *alpha1.tolist()):
        incoming_odds.append(
            (m10 + m11 * incoming_odds[-1]) / (m00 + m01 * incoming_odds[-1])
        )
    forward = np.array(incoming_odds[:-1])
    messages = np.empty_like(block_odds)
    for step in range(block_size):
        messages[step] = (1 + block_transitions[step] * forward) / (1 + forward)
        forward = block_odds[step] * messages[step]
    return messages.T.ravel()[:n_tokens]


def _minimise_lbfgs(
    loss_and_grad: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    max_steps: int,
) -> np.ndarray:
    """Minimise a convex loss using L-BFGS with a backtracking line search."""
    loss, gradient = loss_and_grad(params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(max_steps):
        step = -_lbfgs_direction(gradient, history)
        while (trial := loss_and_grad(params + step))[
            0
        ] > loss + 1e-4 * step @ gradient:
            step /= 2
        if step @ (trial[1] - gradient) > 0:
            history.append((step, trial[1] - gradient))
        improvement = loss - trial[0]
        params, (loss, gradient) = params + step, trial
        if improvement <= 1e-4 * abs(loss):
            break
    return params


def _lbfgs_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        direction += step * (alpha - grad_diff @ direction / (step @ grad_diff))
    return direction
