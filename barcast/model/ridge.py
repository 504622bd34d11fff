"""Ridge regression in one pass: tasks add up the normal equations, whose size is fixed."""

from collections.abc import Callable
from dataclasses import replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barcast.model import network
from barcast.model.matrices import sample_matrix, tree_sum_batches
from barcast.model.registry import Forecaster
from barcast.schema import HISTORY_COLUMNS, SAMPLE_COLUMNS

DEFAULT_L2_PENALTY = 0.001


class LinearFit(NamedTuple):
    weights: np.ndarray
    intercept: float


def fit_ridge(
    samples: DataFrame,
    penalty: float = DEFAULT_L2_PENALTY,
    features: Callable[[np.ndarray], np.ndarray] = np.asarray,
) -> LinearFit | None:
    """Minimise the mean squared error plus ``penalty`` times the sum of the squared weights.

    ``features`` maps rows of inputs to the regressors. The intercept isn't penalised. The result
    is None without samples.
    """

    def products(batch: pa.RecordBatch) -> np.ndarray:
        matrix = sample_matrix(batch).astype(np.float64)
        columns = np.column_stack(
            [np.ones(len(matrix)), features(matrix[:, :-1]), matrix[:, -1]]
        )
        return (columns.T @ columns).ravel()

    total = tree_sum_batches(samples.select(*SAMPLE_COLUMNS), products)
    if total is None:
        return None
    moments = total.reshape(round(len(total) ** 0.5), -1) / total[0]
    means = moments[0, 1:]
    covariance = moments[1:, 1:] - np.outer(means, means)
    ridge = covariance[:-1, :-1] + penalty * np.eye(len(means) - 1)
    weights = np.linalg.solve(ridge, covariance[:-1, -1])
    return LinearFit(weights, float(means[-1] - means[:-1] @ weights))


def linear_prediction(fit: LinearFit) -> Column:
    """The prediction of a fit on the plain inputs, computed without leaving the JVM."""
    weights = ", ".join(f"{weight!r}D" for weight in fit.weights.tolist())
    inputs = f"concat({', '.join(HISTORY_COLUMNS)}, array(open))"
    terms = f"zip_with({inputs}, array({weights}), (value, weight) -> value * weight)"
    return F.expr(
        f"aggregate({terms}, {fit.intercept!r}D, (total, term) -> total + term)"
    )


def refit_output_layer(
    model: Forecaster, samples: DataFrame, penalty: float = DEFAULT_L2_PENALTY
) -> Forecaster | None:
    """A copy of the model whose output layer is the ridge fit on what the other layers give."""
    weights = model.weights.astype(np.float64)

    def joined(inputs: np.ndarray) -> np.ndarray:
        return network.compute_hidden_features(
            weights, network.truncate_history(inputs, model.history_length)
        )

    fit = fit_ridge(samples, penalty, joined)
    if fit is None:
        return None
    refitted = weights.copy()
    layers = network.get_tensor_views(refitted)
    layers["output_kernel"][:], layers["output_bias"][:] = fit
    return replace(model, weights=refitted)
