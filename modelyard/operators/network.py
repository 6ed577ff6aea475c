"""A multilayer perceptron: sigmoid hidden layers, softmax output and cross-entropy loss."""

from __future__ import annotations

from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa

from modelyard.errors import MalformedModelError, check_model
from modelyard.operators.matrices import to_lists, to_matrix

UNIT_COLUMNS = ("layer_no", "unit_no", "bias", "weights")

# Limits the model sent to each executor, and each training task's result, to 160 MB.
MAX_PARAMETERS = 20_000_000

# Output errors below this are zeroed to avoid slow denormal arithmetic during backpropagation.
_NEGLIGIBLE_ERROR = 1e-20

Layers = list[tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True, eq=False)
class Network:
    """An MLP defined by layer ``sizes`` (input to output) and a flat vector of weights and biases.

    If ``threshold`` is set, inputs are binarized: 1 if strictly above it, otherwise 0. The network
    applies the threshold itself to keep training and scoring consistent. Sums use the precision
    of ``parameters``.
    """

    sizes: tuple[int, ...]
    parameters: np.ndarray
    threshold: float | None = None

    @classmethod
    def from_units(
        cls, units: pa.Table, num_inputs: int, threshold: float | None
    ) -> Network:
        """Build a network from a table of ``UNIT_COLUMNS``, validating the layer shapes."""
        check_model(units.num_rows > 0, "the network has no units")
        check_model(
            not any(units[name].null_count for name in UNIT_COLUMNS),
            "a unit holds a null",
        )
        units = units.sort_by([("layer_no", "ascending"), ("unit_no", "ascending")])
        sizes, param_arrays, start = [num_inputs], [], 0
        for width in np.unique_counts(units["layer_no"].to_numpy()).counts.tolist():
            layer = units.slice(start, width)
            check_model(
                layer["unit_no"].to_pylist() == list(range(width)), "a unit is missing"
            )
            try:
                weights = to_matrix(layer["weights"], sizes[-1])
            except ValueError as error:
                raise MalformedModelError(
                    f"weights do not fit their inputs: {error}"
                ) from error
            param_arrays += [weights.ravel(), layer["bias"].to_numpy()]
            sizes.append(width)
            start += width
        parameters = np.concatenate(param_arrays)
        check_model(np.isfinite(parameters).all(), "a weight or bias is not finite")
        return cls(tuple(sizes), parameters, threshold)

    def to_units(self) -> pa.Table:
        """Return a table of ``UNIT_COLUMNS``, with layers numbered from 1 and units from 0."""
        return pa.concat_tables(
            pa.table(
                {
                    "layer_no": np.full(len(biases), layer_no, dtype=np.int32),
                    "unit_no": np.arange(len(biases), dtype=np.int32),
                    "bias": biases.astype(np.float64),
                    "weights": to_lists(weights.astype(np.float64)),
                }
            )
            for layer_no, (weights, biases) in enumerate(self.layers(), 1)
        )

    @property
    def inputs(self) -> int:
        """The number of input features."""
        return self.sizes[0]

    def with_parameters(self, parameters: np.ndarray) -> Network:
        """Return a network with the same architecture and the given parameters."""
        return replace(self, parameters=parameters)

    def layers(self) -> Layers:
        """Return views of each layer's weights (one row per unit) and biases."""
        views, rest = [], self.parameters
        for fan_in, fan_out in pairwise(self.sizes):
            weights, biases, rest = np.split(
                rest, [fan_out * fan_in, fan_out * (fan_in + 1)]
            )
            views.append((weights.reshape(fan_out, fan_in), biases))
        return views

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the softmax class probabilities for each row."""
        return np.exp(
            _forward(self.layers(), apply_threshold(features, self.threshold))[1]
        )

    def loss_sums(
        self, features: np.ndarray, labels: np.ndarray
    ) -> tuple[float, int, np.ndarray]:
        """Return the loss, correct prediction count and loss gradient, summed over all rows."""
        gradient = self.with_parameters(np.empty_like(self.parameters))
        inputs = apply_threshold(features, self.threshold)
        loss, num_correct = _backpropagate(
            self.layers(), inputs, labels, gradient.layers()
        )
        return loss, num_correct, gradient.parameters

    def sparse_loss_sums(
        self, features: np.ndarray, labels: np.ndarray, batch_size: int
    ) -> tuple[float, int, np.ndarray]:
        """Compute ``loss_sums`` in batches, skipping each batch's all-zero input columns."""
        (weights, biases), *later_layers = self.layers()
        weights_t = np.ascontiguousarray(weights.T)
        weight_grads_t = np.zeros_like(weights_t)
        bias_offset = weights.size
        gradient = np.zeros_like(self.parameters)
        batch_gradient = np.empty_like(self.parameters)
        (_, bias_grads), *later_grads = self.with_parameters(batch_gradient).layers()
        loss, num_correct = 0.0, 0
        for start in range(0, len(labels), batch_size):
            batch = slice(start, start + batch_size)
            inputs = apply_threshold(features[batch], self.threshold)
            active_cols = np.flatnonzero(inputs.any(axis=0))
            active_grads = batch_gradient[:bias_offset].reshape(weights_t.shape)[
                : len(active_cols)
            ]
            layers = [(weights_t[active_cols].T, biases), *later_layers]
            grads = [(active_grads.T, bias_grads), *later_grads]
            sums = _backpropagate(
                layers, inputs.take(active_cols, axis=1), labels[batch], grads
            )
            loss = loss + sums[0]
            num_correct = num_correct + sums[1]
            weight_grads_t[active_cols] += active_grads
            gradient[bias_offset:] += batch_gradient[bias_offset:]
        gradient[:bias_offset] = weight_grads_t.T.ravel()
        return loss, num_correct, gradient


def apply_threshold(features: np.ndarray, threshold: float | None) -> np.ndarray:
    """Binarize features at ``threshold``, or return them unchanged if it is None."""
    return features if threshold is None else features > threshold


def _forward(layers: Layers, inputs: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Run a forward pass, returning each layer's input and the output log probabilities."""
    *hidden_layers, (output_weights, output_biases) = layers
    activations = [inputs.astype(output_weights.dtype)]
    for weights, biases in hidden_layers:
        pre_activation = activations[-1] @ weights.T
        pre_activation += biases
        activations.append(_sigmoid_in_place(pre_activation))
    logits = (activations[-1] @ output_weights.T + output_biases).astype(np.float64)
    logits -= logits.max(axis=1, keepdims=True)
    return activations, logits - np.log(np.exp(logits).sum(axis=1, keepdims=True))


def _backpropagate(
    layers: Layers, inputs: np.ndarray, labels: np.ndarray, grads: Layers
) -> tuple[float, int]:
    """Write gradients into ``grads`` and return the total loss and correct prediction count."""
    activations, log_probabilities = _forward(layers, inputs)
    target_indices = (np.arange(len(labels)), labels)
    error = np.exp(log_probabilities)
    error[target_indices] -= 1
    error[np.abs(error) < _NEGLIGIBLE_ERROR] = 0
    error = error.astype(activations[0].dtype)

    for layer_index in reversed(range(len(layers))):
        layer_input = activations[layer_index]
        np.matmul(error.T, layer_input, out=grads[layer_index][0])
        np.sum(error, axis=0, out=grads[layer_index][1])
        if layer_index > 0:
            error = error @ layers[layer_index][0]
            error *= layer_input
            error *= 1 - layer_input
    num_correct = np.count_nonzero(log_probabilities.argmax(axis=1) == labels)
    return -float(log_probabilities[target_indices].sum()), int(num_correct)


def _sigmoid_in_place(x: np.ndarray) -> np.ndarray:
    """Apply the sigmoid in place, computed as ``(1 + tanh(x / 2)) / 2`` to avoid overflow."""
    x *= 0.5
    np.tanh(x, out=x)
    x += 1
    x *= 0.5
    return x
