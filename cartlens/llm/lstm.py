"""A bidirectional LSTM that outputs one logit per time step, and an Adam optimizer to train it.

Input sequences are concatenated. They are packed in order of decreasing length, so no padding is needed, and
both directions are stacked on the first axis so that each array operation processes them together.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np

from cartlens.llm.ragged import lengths_to_offsets, concat_ranges

Parameters = dict[str, np.ndarray]


def init_parameters(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Parameters:
    """Initialize the weights. Gate order is input, forget, output, candidate; the forget gate bias starts at 1."""
    bias = np.zeros((2, 1, 4 * hidden_size))
    bias[:, :, hidden_size : 2 * hidden_size] = 1
    parameters = {
        "input": rng.normal(0, input_size**-0.5, (2, input_size, 4 * hidden_size)),
        "recurrent": rng.normal(
            0, 0.5 * hidden_size**-0.5, (2, hidden_size, 4 * hidden_size)
        ),
        "bias": bias,
        "output": rng.normal(0, hidden_size**-0.5, (2, hidden_size, 1)),
    }
    return {name: values.astype(np.float32) for name, values in parameters.items()}


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def _batch_transpose(matrices: np.ndarray) -> np.ndarray:
    return matrices.transpose(0, 2, 1)


class ForwardPass:
    """One forward pass over sequences of the given ``lengths``. ``logits`` has one value per row of ``inputs``."""

    def __init__(
        self, parameters: Parameters, inputs: np.ndarray, lengths: np.ndarray
    ) -> None:
        order = np.argsort(-lengths, kind="stable")
        offsets = lengths_to_offsets(lengths)
        batch_sizes = np.searchsorted(
            -lengths[order], -np.arange(lengths.max(initial=0))
        )
        seq_ids = order[concat_ranges(0, batch_sizes)]
        timesteps = np.repeat(np.arange(len(batch_sizes)), batch_sizes)
        self._rows = np.stack(
            [offsets[seq_ids] + timesteps, offsets[seq_ids + 1] - 1 - timesteps]
        )
        self._steps = [
            slice(*bounds)
            for bounds in pairwise(lengths_to_offsets(batch_sizes).tolist())
        ]
        # Index of each row's previous time step. First steps point to a trailing row of zeros, the initial state.
        self._earlier = np.where(
            timesteps > 0, np.arange(len(timesteps)) - batch_sizes[timesteps - 1], -1
        )
        self._parameters, self._inputs = parameters, inputs[self._rows]

        self._size = size = parameters["recurrent"].shape[1]
        self._gates = self._inputs @ parameters["input"] + parameters["bias"]
        self._cells, self._hidden = np.zeros(
            (2, 2, len(timesteps) + 1, size), inputs.dtype
        )
        for step in self._steps:
            gates = self._gates[:, step]
            prev = self._earlier[step]
            gates += self._hidden[:, prev] @ parameters["recurrent"]
            gates[:, :, :-size], gates[:, :, -size:] = sigmoid(
                gates[:, :, :-size]
            ), np.tanh(gates[:, :, -size:])
            in_gate, forget_gate, out_gate, candidate = self._split(gates)
            self._cells[:, step] = (
                forget_gate * self._cells[:, prev] + in_gate * candidate
            )
            self._hidden[:, step] = out_gate * np.tanh(self._cells[:, step])
        direction_logits = self._hidden[:, :-1] @ parameters["output"]
        self.logits = np.bincount(
            self._rows.ravel(), direction_logits.ravel(), len(inputs)
        )

    def _split(self, gates: np.ndarray) -> list[np.ndarray]:
        return [
            gates[:, :, start : start + self._size]
            for start in range(0, 4 * self._size, self._size)
        ]

    def gradients(self, d_logits: np.ndarray) -> tuple[Parameters, np.ndarray]:
        """Backpropagate through time and return the loss gradients with respect to the parameters and inputs."""
        d_direction_logits = d_logits.astype(self._inputs.dtype)[self._rows, None]
        d_cells, d_hidden = np.zeros((2, *self._hidden.shape), self._inputs.dtype)
        d_hidden[:, :-1] = d_direction_logits * _batch_transpose(
            self._parameters["output"]
        )
        d_gates = self._gates * (1 - self._gates)
        d_gates[:, :, -self._size :] = 1 - self._gates[:, :, -self._size :] ** 2
        for step in reversed(self._steps):
            in_gate, forget_gate, out_gate, candidate = self._split(
                self._gates[:, step]
            )
            prev = self._earlier[step]
            tanh_cell = np.tanh(self._cells[:, step])
            d_cell = d_cells[:, step] + d_hidden[:, step] * out_gate * (
                1 - tanh_cell**2
            )
            grads = [
                d_cell * candidate,
                d_cell * self._cells[:, prev],
                d_hidden[:, step] * tanh_cell,
                d_cell * in_gate,
            ]
            d_gates[:, step] *= np.concatenate(grads, axis=2)
            d_cells[:, prev] = d_cell * forget_gate
            d_hidden[:, prev] += d_gates[:, step] @ _batch_transpose(
                self._parameters["recurrent"]
            )

        d_inputs = np.zeros(self._inputs.shape[1:], self._inputs.dtype)
        for rows, values in zip(
            self._rows, d_gates @ _batch_transpose(self._parameters["input"])
        ):
            d_inputs[rows] += values
        d_parameters = {
            "input": _batch_transpose(self._inputs) @ d_gates,
            "recurrent": _batch_transpose(self._hidden[:, self._earlier]) @ d_gates,
            "bias": d_gates.sum(axis=1, keepdims=True),
            "output": _batch_transpose(self._hidden[:, :-1]) @ d_direction_logits,
        }
        return d_parameters, d_inputs


class Adam:
    """Adam optimizer (Kingma and Ba, 2015). Updates ``parameters`` in place."""

    def __init__(self, parameters: Parameters) -> None:
        self._parameters, self._steps = parameters, 0
        self._moments = {
            name: np.zeros((2, *values.shape), values.dtype)
            for name, values in parameters.items()
        }

    def step(self, gradients: Parameters, learning_rate: float) -> None:
        self._steps += 1
        learning_rate *= (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for name, gradient in gradients.items():
            first_moment, second_moment = self._moments[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            self._parameters[name] -= (
                learning_rate * first_moment / (np.sqrt(second_moment) + 1e-6)
            )
