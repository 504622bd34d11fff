"""Exchange clustering of a bigram table (Kneser and Ney, 1993; Martin, Liermann and Ney, 1998)."""

import numpy as np

BOUNDARY = 0
MIN_GAIN = 1e-6


def count_class_bigrams(
    bigrams: np.ndarray, classes: np.ndarray, n_classes: int
) -> np.ndarray:
    """Aggregate ``bigrams`` into a class-by-class count matrix."""
    one_hot = np.eye(n_classes)[classes]
    return one_hot.T @ bigrams @ one_hot


def exchange_clustering(
    bigrams: np.ndarray, n_classes: int, max_sweeps: int
) -> np.ndarray:
    """Assign a class to each unit of the square count matrix ``bigrams``.

    Each sweep visits units by descending frequency and moves each to the class that maximises the
    class bigram model's likelihood. Stops when no unit moves or after ``max_sweeps``. Class
    ``BOUNDARY`` is reserved for unit ``BOUNDARY``.
    """
    by_frequency = 1 + np.argsort(-bigrams[1:].sum(axis=1), kind="stable")
    classes = np.full(len(bigrams), BOUNDARY)
    classes[by_frequency] = 1 + np.arange(len(by_frequency)) % (n_classes - 1)
    active_units = by_frequency[bigrams.any(axis=1)[by_frequency]]
    class_bigrams = count_class_bigrams(bigrams, classes, n_classes)
    for _ in range(max_sweeps):
        if not sum(
            _reassign_unit(unit, bigrams, classes, class_bigrams)
            for unit in active_units
        ):
            break
    return classes


def log_likelihood_gain(class_bigrams: np.ndarray, delta: np.ndarray) -> float:
    """Return the change in log likelihood from adding ``delta`` to ``class_bigrams``."""
    marginals = sum(
        _xlogx_delta(class_bigrams.sum(axis), delta.sum(axis)).sum() for axis in (0, 1)
    )
    return _xlogx_delta(class_bigrams, delta).sum() - marginals


def compute_move_gains(
    class_bigrams: np.ndarray,
    current: np.ndarray,
    right: np.ndarray,
    left: np.ndarray,
    self_loops: np.ndarray,
) -> np.ndarray:
    """Return the log-likelihood gain of moving each unit from its ``current`` class to each class.

    Moves are evaluated independently. Each row of ``right`` and ``left`` counts a unit's successors
    and predecessors by class. Its bigrams with itself are in the column ``self_loops`` instead.
    """
    current_idx = np.arange(len(current)), current
    gains = np.zeros(right.shape)
    for table, neighbours in (class_bigrams, right), (class_bigrams.T, left):
        for neighbour_class, counts in enumerate(neighbours.T):
            units = np.flatnonzero((counts > 0) & (current != neighbour_class))
            distinct, inverse = np.unique(counts[units], return_inverse=True)
            gains[units] += _xlogx_delta(table[:, neighbour_class], distinct[:, None])[
                inverse
            ]
    diagonal = np.diag(class_bigrams)
    gains += _diagonal_correction(diagonal, right, left, self_loops)
    # Exclude the unit's own bigrams from the counts of its current class.
    remaining_diag = (
        diagonal[current] - right[current_idx] - left[current_idx] - self_loops[:, 0]
    )
    baseline = _diagonal_correction(
        remaining_diag, right[current_idx], left[current_idx], self_loops[:, 0]
    )
    for table, neighbours, opposite in (class_bigrams, right, left), (
        class_bigrams.T,
        left,
        right,
    ):
        sizes = table.sum(axis=1)
        total = neighbours.sum(axis=1) + self_loops[:, 0]
        gains += _xlogx_delta(
            table.T[current] - opposite, neighbours[current_idx][:, None]
        )
        gains -= _xlogx_delta(sizes, total[:, None])
        remaining = table[current] - neighbours
        remaining[current_idx] = remaining_diag
        baseline += _xlogx_delta(remaining, neighbours).sum(axis=1) - _xlogx_delta(
            sizes[current] - total, total
        )
    gains[current_idx] = baseline
    return gains - baseline[:, None]


def _diagonal_correction(
    diag: np.ndarray, right: np.ndarray, left: np.ndarray, self_loops: np.ndarray
) -> np.ndarray:
    """Return the correction for diagonal cells, which receive both row and column updates."""
    return (
        _xlogx_delta(diag, right + left + self_loops)
        - _xlogx_delta(diag, right)
        - _xlogx_delta(diag, left)
    )


def _reassign_unit(
    unit: int, bigrams: np.ndarray, classes: np.ndarray, class_bigrams: np.ndarray
) -> bool:
    """Move ``unit`` to its best class and return whether its class changed.

    Updates ``classes`` and ``class_bigrams`` in place.
    """
    old_class = classes[unit]
    self_loops = bigrams[unit, unit]
    right = np.bincount(classes, bigrams[unit], len(class_bigrams))
    left = np.bincount(classes, bigrams[:, unit], len(class_bigrams))
    right[old_class] -= self_loops
    left[old_class] -= self_loops

    def update_counts(target: int, sign: int) -> None:
        class_bigrams[target] += sign * right
        class_bigrams[:, target] += sign * left
        class_bigrams[target, target] += sign * self_loops

    update_counts(old_class, -1)
    diagonal = np.diag(class_bigrams)
    gains = (
        _xlogx_delta(class_bigrams, right).sum(axis=1)
        + _xlogx_delta(class_bigrams.T, left).sum(axis=1)
        + _xlogx_delta(diagonal, right + left + self_loops)
        - _xlogx_delta(diagonal, right)
        - _xlogx_delta(diagonal, left)
        - _xlogx_delta(class_bigrams.sum(axis=1), right.sum() + self_loops)
        - _xlogx_delta(class_bigrams.sum(axis=0), left.sum() + self_loops)
    )
    best_class = 1 + gains[1:].argmax()
    classes[unit] = (
        best_class if gains[best_class] > gains[old_class] + MIN_GAIN else old_class
    )
    update_counts(classes[unit], 1)
    return classes[unit] != old_class


def _xlogx_delta(counts: np.ndarray, delta: np.ndarray) -> np.ndarray:
    """Return the change in n log n from adding ``delta`` to ``counts``."""
    updated = counts + delta
    return updated * np.log(np.maximum(updated, 1)) - counts * np.log(
        np.maximum(counts, 1)
    )
