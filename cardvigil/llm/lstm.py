"""A small bidirectional LSTM for binary sequence labelling.

Sequences are concatenated into one matrix. Time step ``t`` processes the ``t``-th item of every
sequence that is long enough, so no padding or truncation is needed.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from cardvigil.llm.arrays import lengths_to_offsets
from cardvigil.llm.optimiser import Adam, sigmoid


def _steps(lengths: np.ndarray, reverse: bool) -> Iterator[np.ndarray]:
    """Return the row indices for each time step, longest sequence first."""
    order = np.argsort(-lengths, kind="stable")
    offsets = lengths_to_offsets(lengths)
    starts = offsets[1:][order] - 1 if reverse else offsets[order]
    num_active = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)))
    return (
        starts[:count] + (-step if reverse else step)
        for step, count in enumerate(num_active)
    )


def _append_bias_column(values: np.ndarray) -> np.ndarray:
    return np.hstack([values, np.ones((len(values), 1), values.dtype)])


class _LstmPass:
    """A single-direction LSTM pass over a batch, with activations cached for backpropagation."""

    def __init__(
        self, inputs: np.ndarray, weights: np.ndarray, steps: list[np.ndarray]
    ) -> None:
        hidden_size = weights.shape[1] // 4
        self._inputs = inputs
        self._weights = weights
        self._steps = steps
        self._size = hidden_size
        self._gates = inputs @ weights[hidden_size:]
        self.hidden, self._cell, self._hidden_before, self._cell_before = np.zeros(
            (4, len(inputs), hidden_size), inputs.dtype
        )
        hidden = cell = np.zeros(
            (len(steps[0]) if steps else 0, hidden_size), inputs.dtype
        )
        for rows in steps:
            hidden = hidden[: len(rows)]
            cell = cell[: len(rows)]
            self._hidden_before[rows], self._cell_before[rows] = hidden, cell
            self._gates[rows] = gates = sigmoid(
                self._gates[rows] + hidden @ weights[:hidden_size]
            )
            forget_gate, input_gate, output_gate, candidate = self._split(gates)
            cell = forget_gate * cell + input_gate * (2 * candidate - 1)
            hidden = output_gate * np.tanh(cell)
            self.hidden[rows], self._cell[rows] = hidden, cell

    def _split(self, gates: np.ndarray) -> np.ndarray:
        return gates.reshape(len(gates), 4, self._size).swapaxes(0, 1)

    def gradients(self, d_output: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Backpropagate the hidden state gradients and return the weight and input gradients."""
        (forget_gate, input_gate, output_gate, candidate), tanh_cell = self._split(
            self._gates
        ), np.tanh(self._cell)
        dh_dc = output_gate * (1 - tanh_cell**2)
        d_gates = np.hstack(
            [self._cell_before, 2 * candidate - 1, tanh_cell, 2 * input_gate]
        )
        d_gates *= self._gates * (1 - self._gates)
        d_hidden_next, d_cell_next = np.zeros(
            (2, len(self._steps[0]), self._size), d_output.dtype
        )
        for rows in reversed(self._steps):
            d_hidden = d_output[rows] + d_hidden_next[: len(rows)]
            d_cell = d_hidden * dh_dc[rows] + d_cell_next[: len(rows)]
            d_gates[rows] = d_gates_t = d_gates[rows] * np.hstack(
                [d_cell, d_cell, d_hidden, d_cell]
            )
            d_hidden_next[: len(rows)] = d_gates_t @ self._weights[: self._size].T
            d_cell_next[: len(rows)] = d_cell * forget_gate[rows]
        gate_inputs = np.hstack([self._hidden_before, self._inputs])
        return gate_inputs.T @ d_gates, d_gates @ self._weights[self._size :].T


@dataclass(frozen=True)
class SequenceLabeller:
    """A dense layer, a bidirectional LSTM, and a logistic layer over their concatenated outputs."""

    dense: np.ndarray
    forward: np.ndarray
    backward: np.ndarray
    output: np.ndarray

    @classmethod
    def untrained(
        cls, width: int, rng: np.random.Generator, dense: int = 48, hidden: int = 16
    ) -> SequenceLabeller:
        lstm_shape = hidden + dense + 1, 4 * hidden
        shapes = (width + 1, dense), lstm_shape, lstm_shape, (2 * hidden + dense + 1,)
        return cls(*[0.1 * rng.standard_normal(shape, np.float32) for shape in shapes])

    @property
    def parameters(self) -> list[np.ndarray]:
        return [self.dense, self.forward, self.backward, self.output]

    def _run(
        self, features: np.ndarray, lengths: np.ndarray
    ) -> tuple[list[_LstmPass], np.ndarray]:
        embedded = _append_bias_column(
            np.maximum(features @ self.dense[:-1] + self.dense[-1], 0)
        )
        passes = [
            _LstmPass(
                embedded, weights, list(_steps(lengths, weights is self.backward))
            )
            for weights in (self.forward, self.backward)
        ]
        return passes, np.hstack([passes[0].hidden, passes[1].hidden, embedded])

    def probabilities(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return sigmoid(self._run(features, lengths)[1] @ self.output)

    def gradients(
        self, features: np.ndarray, lengths: np.ndarray, labels: np.ndarray
    ) -> list[np.ndarray]:
        """Return the gradients of the mean log loss, in the order of ``parameters``."""
        passes, states = self._run(features, lengths)
        d_logits = (sigmoid(states @ self.output) - labels) / len(labels)
        size = passes[0].hidden.shape[1]
        *d_hidden, d_embedded = np.split(
            np.outer(d_logits, self.output), [size, 2 * size], axis=1
        )
        d_weights, d_inputs = zip(
            *[lstm.gradients(grad) for lstm, grad in zip(passes, d_hidden)]
        )
        d_embedded = ((d_embedded + sum(d_inputs)) * (states[:, 2 * size :] > 0))[
            :, :-1
        ]
        return [
            _append_bias_column(features).T @ d_embedded,
            *d_weights,
            d_logits @ states,
        ]


def fit(
    sequences: Sequence[tuple[np.ndarray, np.ndarray]],
    steps: int = 500,
    batch_size: int = 24,
    learning_rate: float = 0.02,
    seed: int = 0,
) -> SequenceLabeller:
    """Train on non-empty sequences, each a feature matrix paired with its boolean labels."""
    rng = np.random.default_rng(seed)
    model = SequenceLabeller.untrained(sequences[0][0].shape[1], rng)
    optimiser = Adam(model.parameters, learning_rate)
    for step in range(steps):
        features, labels = zip(
            *[sequences[i] for i in rng.integers(len(sequences), size=batch_size)]
        )
        lengths = np.array(list(map(len, labels)))
        optimiser.rate = learning_rate * (1 - step / steps)
        optimiser.step(
            model.gradients(np.concatenate(features), lengths, np.concatenate(labels))
        )
    return model
