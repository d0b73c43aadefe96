"""NumPy implementation of a single-timestep LSTM.

With a single timestep there is no state, and a unit reduces to
``sigmoid(w_out) * tanh(sigmoid(w_in) * tanh(w_cell))``. A layer is stored as an array of shape
``(3 gates, units, inputs + 1)``; the last element of each weight vector is the bias.
"""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa

from modelyard.functions.numeric import ROUNDING_TOLERANCE

GATES = ("w_in", "w_cell", "w_out")
# Limits the memory used by the activations of a wide layer.
ROWS_PER_BATCH = 1024

# A cell weight this small keeps a unit almost linear in its standardized input.
LINEAR_UNIT_WEIGHT = 0.02
# Probability that a random unit's gate is connected to a given input. The first input is always connected.
CONNECTION_DENSITY = 0.3


def as_matrix(columns: Sequence[pa.Array | pa.ChunkedArray]) -> np.ndarray:
    """Stack Arrow columns into a NumPy matrix. Nulls become NaN."""
    return np.column_stack(
        [column.to_numpy(zero_copy_only=False) for column in columns]
    )


def layer_from_units(units: Sequence[Mapping[str, list[float]]]) -> np.ndarray:
    return np.array([[unit[gate] for unit in units] for gate in GATES], float)


def layer_to_units(layer: np.ndarray) -> list[dict[str, list[float]]]:
    return [dict(zip(GATES, unit)) for unit in layer.transpose(1, 0, 2).tolist()]


def activate(layer: np.ndarray, inputs: np.ndarray) -> np.ndarray:
    """Compute a layer's activations, one row per input row."""
    gate_in, cell, gate_out = (_affine_transform(weights, inputs) for weights in layer)
    return _sigmoid(gate_out) * np.tanh(_sigmoid(gate_in) * np.tanh(cell))


def predict(
    layers: Sequence[np.ndarray], head: np.ndarray, inputs: np.ndarray
) -> np.ndarray:
    """Run a batched forward pass and return one forecast per input row."""
    forecasts = np.empty(len(inputs))
    for start in range(0, len(inputs), ROWS_PER_BATCH):
        activations = inputs[start : start + ROWS_PER_BATCH]
        for layer in layers:
            activations = activate(layer, activations)
        forecasts[start : start + ROWS_PER_BATCH] = _affine_transform(
            head[np.newaxis], activations
        )[:, 0]
    return forecasts


def init_layer(
    mean: np.ndarray, scale: np.ndarray, num_random_units: int, seed: int
) -> np.ndarray:
    """Initialize one near-linear unit per input, then random units. Standardization is folded into the weights."""
    num_inputs = len(mean)
    rng = np.random.default_rng(seed)
    layer = np.zeros((len(GATES), num_inputs + num_random_units, num_inputs + 1))
    layer[GATES.index("w_cell"), :num_inputs, :num_inputs] = (
        LINEAR_UNIT_WEIGHT * np.eye(num_inputs)
    )
    layer[:, num_inputs:] = rng.normal(
        size=(len(GATES), num_random_units, num_inputs + 1)
    )
    layer[:, num_inputs:, 1:-1] *= (
        rng.random((len(GATES), num_random_units, num_inputs - 1)) < CONNECTION_DENSITY
    )
    layer[..., :-1] /= np.where(
        scale > np.abs(mean) * ROUNDING_TOLERANCE, scale, np.inf
    )
    layer[..., -1] -= layer[..., :-1] @ mean
    return layer


def _affine_transform(weights: np.ndarray, inputs: np.ndarray) -> np.ndarray:
    # Unlike a BLAS product, einsum gives bit-identical results for a row regardless of its position in the batch.
    return np.einsum("ri,ui->ru", inputs, weights[:, :-1]) + weights[:, -1]


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
