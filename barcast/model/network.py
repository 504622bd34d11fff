"""The forecaster's arithmetic on one block of samples, as tasks run it.

Two LSTM layers (Hochreiter and Schmidhuber, 1997) read a bar's history. Their last output is
joined with a rectified layer on the bar's open, and a linear layer gives the standardised close.

Weights are one flat vector, the tensors of ``SHAPES`` in order. A row of inputs holds the six
histories one after another, then the open. Everything is computed in the precision of the weights.

On a small batch, NumPy takes longer to start an operation than to do it. So a stack of models, each
with a batch of its own, can go through the same operations together.
"""

from functools import lru_cache
from math import prod
from threading import get_ident

import numpy as np

from barcast.schema import MEASURES

# The layers' tensors: 32 and 16 recurrent units, 16 units on the open, and one output.
SHAPES = {
    "past_1_kernel": (6, 128),
    "past_1_recurrent": (32, 128),
    "past_1_bias": (128,),
    "past_2_kernel": (32, 64),
    "past_2_recurrent": (16, 64),
    "past_2_bias": (64,),
    "current_kernel": (16,),
    "current_bias": (16,),
    "output_kernel": (32,),
    "output_bias": (1,),
}
_ENDS = np.cumsum([prod(shape) for shape in SHAPES.values()]).tolist()
_SLICES = {
    name: slice(start, end) for name, start, end in zip(SHAPES, [0, *_ENDS], _ENDS)
}
N_WEIGHTS = _ENDS[-1]

_BLOCK_ROWS = 128
_CACHE_LINE_BYTES = 64


def get_tensor_views(weights: np.ndarray) -> dict[str, np.ndarray]:
    """Named, shaped views into a weight vector, or into a stack of them."""
    stack = weights.shape[:-1]
    return {
        name: weights[..., _SLICES[name]].reshape(stack + SHAPES[name])
        for name in SHAPES
    }


def init_weights(seed: int) -> np.ndarray:
    """Glorot-uniform kernels, orthogonal recurrent kernels, and biases of 0, or 1 to forget."""
    random = np.random.default_rng(seed)
    weights = np.zeros(N_WEIGHTS, np.float32)
    for name, tensor in get_tensor_views(weights).items():
        if name.endswith("kernel"):
            fans = sum(tensor.shape) + (tensor.ndim == 1)
            tensor[:] = random.uniform(-1, 1, tensor.shape) * np.sqrt(6 / fans)
        elif name.endswith("recurrent"):
            basis, triangle = np.linalg.qr(random.standard_normal(tensor.shape[::-1]))
            tensor[:] = (basis * np.sign(np.diag(triangle))).T
        elif name.startswith("past"):
            tensor.reshape(4, -1)[1] = 1
    return weights


def truncate_history(inputs: np.ndarray, length: int) -> np.ndarray:
    """Shorten every history to its newest ``length`` values."""
    stored = (inputs.shape[-1] - 1) // len(MEASURES)
    if stored < length:
        raise ValueError(
            f"the model reads {length} steps, but the histories hold {stored}"
        )
    if stored == length:
        return inputs
    places = np.arange(len(MEASURES) * stored).reshape(len(MEASURES), stored)
    return inputs[..., [*places[:, -length:].ravel(), -1]]


def compute_hidden_features(weights: np.ndarray, inputs: np.ndarray) -> np.ndarray:
    """The 32 values that the output layer sees, one row per sample.

    Blocks are padded to one size, so that every sample meets the same instructions and equal
    inputs give equal bits wherever they lie.
    """
    joined = np.empty((len(inputs), *SHAPES["output_kernel"]), weights.dtype)
    block = np.zeros((_BLOCK_ROWS, inputs.shape[1]), weights.dtype)
    for start in range(0, len(inputs), _BLOCK_ROWS):
        rows = inputs[start : start + _BLOCK_ROWS]
        block[: len(rows)] = rows
        (values,), _, _ = _forward(weights[None], block[None], False)
        joined[start : start + len(rows)] = values.T[: len(rows)]
    return joined


def predict(weights: np.ndarray, inputs: np.ndarray) -> np.ndarray:
    named = get_tensor_views(weights)
    weighted = compute_hidden_features(weights, inputs) * named["output_kernel"]
    return weighted.sum(axis=1) + named["output_bias"]


def sum_squared_error(
    weights: np.ndarray, inputs: np.ndarray, labels: np.ndarray
) -> float:
    """The sum of squared errors."""
    return float(np.square(predict(weights, inputs) - labels, dtype=np.float64).sum())


def loss_and_gradient(
    weights: np.ndarray, inputs: np.ndarray, labels: np.ndarray
) -> tuple[float, np.ndarray]:
    """The sum of squared errors and its gradient, by backpropagation through all steps."""
    (total,), (gradient,) = stacked_loss_and_gradients(
        weights[None], inputs[None], labels[None]
    )
    return float(total), gradient


def stacked_loss_and_gradients(
    weights: np.ndarray, inputs: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The ``error_gradient`` of each model in a stack; all arrays have the models as first axis."""
    totals = np.zeros(len(weights))
    gradients = np.zeros(weights.shape, weights.dtype)
    named = get_tensor_views(weights)
    slopes = get_tensor_views(gradients)
    output_kernel = named["output_kernel"][:, None]
    for start in range(0, inputs.shape[1], _BLOCK_ROWS):
        block = inputs[:, start : start + _BLOCK_ROWS].astype(weights.dtype, copy=False)
        joined, first, second = _forward(weights, block, True)
        errors = output_kernel @ joined + named["output_bias"][:, None]
        errors -= labels[:, None, start : start + _BLOCK_ROWS]
        totals += np.square(errors[:, 0], dtype=np.float64).sum(axis=1)

        slopes["output_kernel"] += (2 * joined @ errors.mT)[..., 0]
        slopes["output_bias"] += 2 * errors.sum(axis=2)
        by_past, by_current = np.split(2 * output_kernel.mT * errors, 2, axis=1)
        by_current *= joined[:, by_past.shape[1] :] > 0
        slopes["current_kernel"] += (by_current @ block[..., -1:])[..., 0]
        slopes["current_bias"] += by_current.sum(axis=2)

        second.unwind(named["past_2_recurrent"], by_past)
        second.add_slopes(_get_layer_matrix(gradients, "past_2"))
        first.unwind(named["past_1_recurrent"], 0, (named["past_2_kernel"], second))
        first.add_slopes(_get_layer_matrix(gradients, "past_1"))
    return totals, gradients


def _get_layer_matrix(weights: np.ndarray, name: str) -> np.ndarray:
    """A recurrent layer's kernel, recurrent kernel and bias, viewed as one matrix per model."""
    span = slice(_SLICES[f"{name}_kernel"].start, _SLICES[f"{name}_bias"].stop)
    return weights[:, span].reshape(len(weights), -1, *SHAPES[f"{name}_bias"])


def _aligned_zeros(shape: tuple[int, ...], dtype: np.dtype) -> np.ndarray:
    """Zeros that start on a cache line, so that no vector load has to fetch two lines."""
    size = prod(shape) * dtype.itemsize
    memory = np.zeros(size + _CACHE_LINE_BYTES, np.uint8)
    start = -memory.ctypes.data % _CACHE_LINE_BYTES
    return memory[start : start + size].view(dtype).reshape(shape)


def _view_by_model(values: np.ndarray) -> np.ndarray:
    """Values by row, model and sample, viewed as one matrix per model."""
    return values.reshape(-1, *values.shape[-2:]).swapaxes(0, 1)


class _LstmWorkspace:
    """An LSTM layer's work arrays for blocks of one shape; the last axes are model and sample.

    A step is so small that making its arrays and views would cost a good part of its time. So
    they are made once, and each block overwrites the values of the one before it.
    """

    def __init__(
        self, shape: tuple[int, ...], units: int, dtype: np.dtype, remember: bool
    ):
        """Without ``remember``, all steps share one slot, and the layer can't be unwound."""
        n_steps, width, n_models, n = shape
        n_fed = width + units + 1
        feed = _aligned_zeros((n_steps + 1, n_fed, n_models, n), dtype)
        feed[:, -1] = 1
        self._inputs = feed[:-1, :width]
        self.outputs = feed[1:, width:-1]
        self._spare = _aligned_zeros((8, units, n_models, n), dtype)

        # A single model is picked out of its stack, as a plain product starts faster.
        self._models = slice(None) if n_models > 1 else 0
        self._product = np.matmul if n_models > 1 else np.ndarray.dot

        # Small products are fastest when the right factor lies row by row in whole cache lines.
        padded = n_fed + -n_fed % (_CACHE_LINE_BYTES // dtype.itemsize)
        self._fed_rows = _aligned_zeros((n_models, n, padded), dtype)
        self._slopes = _aligned_zeros((2, n_models, 4 * units, padded), dtype)

        # A slot holds the admit, forget and emit gates, and then what each of them multiplies: the
        # candidate, the cell before the step, and the squashed cell after it.
        slots = _aligned_zeros(
            (n_steps + 1 if remember else 1, 6, units, n_models, n), dtype
        )
        self._first_cell = slots[0, 4]
        self._onward = []
        self._backward = []
        self._linear = []
        for step, (fed, output) in enumerate(zip(feed, self.outputs)):
            slot = slots[step % len(slots)]
            cell = slots[(step + 1) % len(slots), 4]
            sums = slot[:4]
            gates = slot[:3]
            squashed = slot[5]
            self._linear.append(
                (_view_by_model(fed)[self._models], _view_by_model(sums)[self._models])
            )
            self._onward.append(
                (sums, gates, slot[:2], slot[3:5], cell, slot[2], squashed, output)
            )
            self._backward.append((gates, slot[3:], *sums, squashed, output))

    def run(self, matrices: np.ndarray, steps: np.ndarray) -> None:
        """Fill ``outputs`` with the layer's output at each step."""
        self._inputs[:], self._first_cell[:] = steps, 0
        products = self._spare[:2]
        admitted, kept = products
        add = np.add
        matmul = self._product
        multiply = np.multiply
        tanh = np.tanh

        # sigmoid(x) = tanh(x / 2) / 2 + 1 / 2, so one tanh serves all sums and never overflows.
        half = np.array(0.5, matrices.dtype)
        n_models, n_fed, _ = matrices.shape
        by_gate = matrices.mT.reshape(n_models, 4, -1, n_fed).take([0, 1, 3, 2], axis=1)
        by_gate[:, :3] *= half
        halved = by_gate.reshape(n_models, -1, n_fed)[self._models]
        for (fed, weighed), views in zip(self._linear, self._onward):
            sums, gates, cell_gates, cell_terms, cell, emit, squashed, output = views
            matmul(halved, fed, weighed)
            tanh(sums, sums)
            add(multiply(gates, half, gates), half, gates)
            multiply(cell_gates, cell_terms, products)
            multiply(emit, tanh(add(kept, admitted, cell), squashed), output)

    def unwind(
        self,
        recurrent: np.ndarray,
        by_last: np.ndarray | int,
        above: "tuple[np.ndarray, _Recurrence] | None" = None,
    ) -> None:
        """Overwrite each step's gates with the gradient by their sums, in the weights' order.

        ``by_last`` is the gradient by the last output. ``above`` is a layer that reads all outputs
        and is unwound already, after its kernel. A step is finished while it is in the cache.
        """
        factors = self._spare[:3]
        (
            of_admit,
            of_forget,
            of_emit,
            of_candidate,
            by_cell,
            by_output,
            carried,
            given,
        ) = self._spare
        from_next, from_reader = (
            _view_by_model(values)[self._models] for values in (by_output, given)
        )
        _view_by_model(by_output)[:], carried[:] = by_last, 0
        one = np.array(1, recurrent.dtype)
        recurrent = recurrent[self._models]
        add = np.add
        matmul = self._product
        multiply = np.multiply
        subtract = np.subtract
        kernel, reader = (above[0][self._models], above[1]) if above else (None, None)
        for step, views in reversed([*enumerate(self._backward)]):
            gates, gated, admit, forget, emit, candidate, squashed, output = views
            if reader:
                matmul(kernel, reader._linear[step][1], from_reader)
                add(by_output, given, by_output)
            multiply(subtract(one, gates, factors), gates, factors)
            multiply(factors, gated, factors)
            subtract(one, np.square(candidate, of_candidate), of_candidate)
            multiply(of_candidate, admit, of_candidate)
            subtract(emit, multiply(output, squashed, by_cell), by_cell)
            add(multiply(by_cell, by_output, by_cell), carried, by_cell)
            multiply(by_cell, forget, carried)

            # The weights have the candidate before the emit gate, so these two change places.
            multiply(of_admit, by_cell, admit)
            multiply(of_forget, by_cell, forget)
            multiply(of_candidate, by_cell, emit)
            multiply(of_emit, by_output, candidate)
            if step:
                matmul(recurrent, self._linear[step][1], from_next)

    def add_slopes(self, slopes: np.ndarray) -> None:
        """Add an unwound layer's gradient. Summing step by step keeps the terms in the cache."""
        total, term = self._slopes[:, self._models]
        total[:] = 0
        fed_rows = self._fed_rows[self._models]
        n_fed = slopes.shape[1]
        fed_columns = fed_rows[..., :n_fed].mT
        for fed, by_sums in self._linear:
            fed_columns[...] = fed
            total += self._product(by_sums, fed_rows, term)
        slopes += total[..., :n_fed].mT


@lru_cache(maxsize=4)
def _get_lstm_workspace(thread: int, *layout) -> _LstmWorkspace:
    """Work arrays of the given layout that no other thread uses."""
    return _LstmWorkspace(*layout)


def _lstm_forward(
    matrices: np.ndarray, steps: np.ndarray, remember: bool
) -> _LstmWorkspace:
    layer = _get_lstm_workspace(
        get_ident(), steps.shape, matrices.shape[2] // 4, matrices.dtype, remember
    )
    layer.run(matrices, steps)
    return layer


def _forward(
    weights: np.ndarray, block: np.ndarray, remember: bool
) -> tuple[np.ndarray, _LstmWorkspace, _LstmWorkspace]:
    steps = (
        block[..., :-1]
        .reshape(*block.shape[:2], len(MEASURES), -1)
        .transpose(3, 2, 0, 1)
    )
    first = _lstm_forward(_get_layer_matrix(weights, "past_1"), steps, remember)
    second = _lstm_forward(
        _get_layer_matrix(weights, "past_2"), first.outputs, remember
    )
    kernel, bias = (
        weights[:, _SLICES[name], None] for name in ("current_kernel", "current_bias")
    )
    current = np.maximum(kernel * block[:, None, :, -1] + bias, 0)
    return (
        np.concatenate([_view_by_model(second.outputs[-1]), current], axis=1),
        first,
        second,
    )
