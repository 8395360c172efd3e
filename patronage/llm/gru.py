"""A GRU language model with a class-factored softmax, implemented in NumPy.

The gates follow Cho et al. (2014). A symbol's probability is P(class) * P(symbol | class)
(Goodman, 2001), so a prediction costs about twice the square root of the vocabulary size.
Sequences are processed in batches, with the batch dimension as the last array axis.
"""

import math
from itertools import pairwise
from typing import NamedTuple

import numpy as np

# Target value for padded positions in a batch.
PADDING = -1

_SCORING_BATCH_SIZE = 512
_MAX_GRADIENT_NORM = 1.0


class NetworkShape(NamedTuple):
    """Network dimensions. Symbol ``s`` belongs to class ``s // class_size``."""

    classes: int = 32
    class_size: int = 32
    embedding: int = 12
    hidden: int = 16

    @property
    def symbols(self) -> int:
        """The vocabulary size."""
        return self.classes * self.class_size


class Weights(NamedTuple):
    """Views into a flat parameter vector. Gates are stacked in the order reset, update, candidate."""

    embedding: np.ndarray
    input_gates: np.ndarray
    state_gates: np.ndarray
    gate_bias: np.ndarray
    class_output: np.ndarray
    class_bias: np.ndarray
    symbol_output: np.ndarray
    symbol_bias: np.ndarray


class _StepCache(NamedTuple):
    """Activations from one forward step, cached for backpropagation."""

    previous: np.ndarray
    gates: np.ndarray
    recalled: np.ndarray
    candidate: np.ndarray


class Network:
    """A GRU and its weights. The ``end`` symbol terminates a sequence and, as input, starts the next."""

    def __init__(self, shape: NetworkShape, end: int, vector: np.ndarray) -> None:
        self.shape = shape
        self.end = end
        self.vector = vector

    @classmethod
    def untrained(
        cls, shape: NetworkShape, end: int, frequencies: np.ndarray, seed: int = 0
    ) -> "Network":
        """Initialize a network to predict in proportion to ``frequencies``, ignoring its hidden state."""
        n_params = sum(math.prod(dimensions) for dimensions in _weight_shapes(shape))
        network = cls(shape, end, np.zeros(n_params, np.float32))
        weights = network.weights()
        rng = np.random.default_rng(seed)
        weights.embedding[:] = rng.normal(0, 0.3, weights.embedding.shape)
        for matrix in (weights.input_gates, weights.state_gates):
            matrix[:] = rng.normal(0, matrix.shape[1] ** -0.5, matrix.shape)
        # Initialize the update gate biases for memory timescales of about 2 to 20 symbols.
        weights.gate_bias[shape.hidden : 2 * shape.hidden, 0] = np.linspace(
            0, 3, shape.hidden
        )
        frequencies_by_class = frequencies.reshape(shape.classes, shape.class_size, 1)
        weights.class_bias[:] = np.log(
            frequencies_by_class.sum(axis=1) / frequencies.sum()
        )
        weights.symbol_bias[:] = np.log(
            frequencies_by_class / frequencies_by_class.sum(axis=1, keepdims=True)
        )
        return network

    def weights(self, vector: np.ndarray | None = None) -> Weights:
        """Return matrix views into the network's parameters, or into a ``vector`` of the same size."""
        shapes = _weight_shapes(self.shape)
        split_points = np.cumsum([math.prod(dimensions) for dimensions in shapes])[:-1]
        parts = np.split(self.vector if vector is None else vector, split_points)
        return Weights(
            *(part.reshape(dimensions) for part, dimensions in zip(parts, shapes))
        )

    def log_likelihoods(
        self, symbols: np.ndarray, offsets: np.ndarray, window_size: int
    ) -> np.ndarray:
        """Return the natural log-likelihood of each sequence. Each must terminate with ``end``.

        The hidden state carries over between windows, so ``window_size`` only limits memory use.
        """
        weights = self.weights()
        lengths = np.diff(offsets)
        inputs = np.roll(symbols, 1)
        log_probs = np.zeros(len(lengths))
        longest_first = np.argsort(-lengths, kind="stable")
        for batch_start in range(0, len(lengths), _SCORING_BATCH_SIZE):
            sequence_idx = longest_first[
                batch_start : batch_start + _SCORING_BATCH_SIZE
            ]
            state = self.blank_state(len(sequence_idx))
            for start in range(0, lengths[sequence_idx[0]], window_size):
                sequence_idx = sequence_idx[lengths[sequence_idx] > start]
                steps = np.arange(start, start + window_size)[:, None]
                positions = offsets[sequence_idx] + np.minimum(
                    steps, lengths[sequence_idx] - 1
                )
                targets = np.where(
                    steps < lengths[sequence_idx], symbols[positions], PADDING
                )
                _, states, _ = self._advance(
                    weights, inputs[positions], state[:, : len(sequence_idx)]
                )
                log_probs[sequence_idx] += _Prediction(
                    weights, states, targets
                ).by_lane()
                state = states[-1]
        return log_probs

    def gradient(
        self, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the gradient of the mean loss over one window, and the final hidden state.

        Backpropagation is truncated: the initial ``state`` is treated as a constant.
        """
        weights = self.weights()
        flat_grad = np.zeros_like(self.vector)
        grads = self.weights(flat_grad)
        hidden_size = self.shape.hidden
        embedded, states, caches = self._advance(weights, inputs, state)
        state_grads = _Prediction(weights, states, targets).backward(grads)
        gate_grads = np.empty(
            (len(inputs), 3 * hidden_size, inputs.shape[1]), flat_grad.dtype
        )
        state_mask = (inputs != self.end).astype(flat_grad.dtype)
        next_step_grad = np.zeros_like(state)
        for t in reversed(range(len(inputs))):
            prev_state, gates, recurrent_candidate, candidate = caches[t]
            gate_grad = gate_grads[t]
            state_grad = next_step_grad + state_grads[t]
            direct_grad = state_grad * gates[hidden_size:]
            np.multiply(
                state_grad - direct_grad,
                1 - candidate * candidate,
                out=gate_grad[2 * hidden_size :],
            )
            np.multiply(
                gate_grad[2 * hidden_size :],
                recurrent_candidate,
                out=gate_grad[:hidden_size],
            )
            np.multiply(
                state_grad,
                prev_state - candidate,
                out=gate_grad[hidden_size : 2 * hidden_size],
            )
            gate_grad[: 2 * hidden_size] *= gates * (1 - gates)
            recurrent_grad = gate_grad.copy()
            recurrent_grad[2 * hidden_size :] *= gates[:hidden_size]
            grads.state_gates[:] += recurrent_grad @ prev_state.T
            next_step_grad = (
                direct_grad + weights.state_gates.T @ recurrent_grad
            ) * state_mask[t]
        grads.gate_bias[:, 0] = gate_grads.sum(axis=0).sum(axis=1)
        grads.input_gates[:] = (gate_grads @ embedded.transpose(0, 2, 1)).sum(axis=0)
        input_grads = (weights.input_gates.T @ gate_grads).transpose(1, 0, 2)
        input_ids = inputs.ravel().astype(np.intp)
        for dimension, values in enumerate(input_grads):
            grads.embedding[:, dimension] = np.bincount(
                input_ids, values.ravel(), self.shape.symbols
            )
        return flat_grad / max(1, int(np.count_nonzero(targets != PADDING))), states[-1]

    def blank_state(self, batch_size: int) -> np.ndarray:
        """Return the all-zero initial hidden state."""
        return np.zeros((self.shape.hidden, batch_size), self.vector.dtype)

    def _advance(
        self, weights: Weights, inputs: np.ndarray, state: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, list[_StepCache]]:
        hidden_size = self.shape.hidden
        embedded = weights.embedding.take(inputs, axis=0).transpose(0, 2, 1)
        state_mask = (inputs != self.end).astype(state.dtype)
        states = np.empty((len(inputs), *state.shape), state.dtype)
        caches = []
        bias = np.repeat(weights.gate_bias, inputs.shape[1], axis=1)
        for t, step_input in enumerate(embedded):
            prev_state = state * state_mask[t]
            recurrent = weights.state_gates @ prev_state
            preactivations = weights.input_gates @ step_input
            preactivations += bias
            gates = preactivations[: 2 * hidden_size]
            candidate = preactivations[2 * hidden_size :]
            gates += recurrent[: 2 * hidden_size]
            _sigmoid_in_place(gates, 1)
            candidate += gates[:hidden_size] * recurrent[2 * hidden_size :]
            _sigmoid_in_place(candidate, 2)
            candidate -= 1
            state = np.add(
                candidate, gates[hidden_size:] * (prev_state - candidate), out=states[t]
            )
            caches.append(
                _StepCache(prev_state, gates, recurrent[2 * hidden_size :], candidate)
            )
        return embedded, states, caches


class Trainer:
    """Trains a copy of a network with Adam and truncated backpropagation through time."""

    # Short inputs use a smaller batch size so that they still produce about this many updates.
    _UPDATES, _MIN_LANES, _MAX_LANES = 24, 4, 512

    def __init__(
        self, network: Network, window_size: int, learning_rate: float
    ) -> None:
        self.network = Network(network.shape, network.end, network.vector.copy())
        self.symbols_seen = 0
        self._window = window_size
        self._learning_rate = learning_rate
        self._updates = 0
        self._mean = np.zeros_like(network.vector)
        self._square = np.zeros_like(network.vector)

    def learn(self, symbols: np.ndarray) -> None:
        """Train for one pass over concatenated sequences, each terminated by the end symbol."""
        batch_size = len(symbols) // (self._window * self._UPDATES)
        batch_size = min(max(batch_size, self._MIN_LANES), self._MAX_LANES)
        pad_length = -len(symbols) % batch_size
        targets = (
            np.pad(symbols, (0, pad_length), constant_values=PADDING)
            .reshape(batch_size, -1)
            .T
        )
        inputs = np.pad(np.roll(symbols, 1), (0, pad_length)).reshape(batch_size, -1).T
        state = self.network.blank_state(batch_size)
        for start in range(0, len(inputs), self._window):
            window = slice(start, start + self._window)
            window_inputs = inputs[window].copy()
            window_targets = targets[window].copy()
            gradient, state = self.network.gradient(
                window_inputs, window_targets, state
            )
            self._update(gradient)
        self.symbols_seen += len(symbols)

    def _update(self, gradient: np.ndarray) -> None:
        gradient /= max(1.0, float(np.linalg.norm(gradient)) / _MAX_GRADIENT_NORM)
        self._updates += 1
        self._mean += 0.2 * (gradient - self._mean)
        self._square += 0.01 * (gradient * gradient - self._square)
        denominator = np.sqrt(self._square / (1 - 0.99**self._updates)) + 1e-4
        self.network.vector -= (
            self._learning_rate / (1 - 0.8**self._updates) * self._mean / denominator
        )


class _Prediction:
    """Class and within-class softmax outputs at non-padding positions, sorted by target class."""

    def __init__(
        self, weights: Weights, states: np.ndarray, targets: np.ndarray
    ) -> None:
        n_classes, class_size, hidden_size = weights.symbol_output.shape
        flat_targets = targets.ravel().astype(np.int16)
        order = np.argsort(flat_targets // class_size, kind="stable")
        self._places = order[np.count_nonzero(flat_targets == PADDING) :]
        self._weights = weights
        self._window_shape = targets.shape
        self._states = (
            states.transpose(0, 2, 1)
            .reshape(-1, hidden_size)
            .take(self._places, axis=0)
        )
        target_class, target_member = np.divmod(
            flat_targets[self._places].astype(np.intp), class_size
        )
        class_bounds = pairwise(
            np.searchsorted(target_class, np.arange(n_classes + 1)).tolist()
        )
        self._blocks = [
            (class_idx, slice(*bounds))
            for class_idx, bounds in enumerate(class_bounds)
            if bounds[0] < bounds[1]
        ]
        n_targets = len(self._places)
        self._true_class = target_class * n_targets + np.arange(n_targets)
        self._true_member = target_member * n_targets + np.arange(n_targets)
        self._classes = weights.class_output @ self._states.T
        self._classes += weights.class_bias
        self._members = np.empty((class_size, n_targets), states.dtype)
        for class_idx, block in self._blocks:
            logits = weights.symbol_output[class_idx] @ self._states[block].T
            np.add(logits, weights.symbol_bias[class_idx], out=self._members[:, block])
        self._logs = _softmax_in_place(self._classes, self._true_class)
        self._logs += _softmax_in_place(self._members, self._true_member)

    def by_lane(self) -> np.ndarray:
        """Return the sum of target log-probabilities for each sequence in the batch."""
        batch_size = self._window_shape[1]
        return np.bincount(self._places % batch_size, self._logs, batch_size)

    def backward(self, grads: Weights) -> np.ndarray:
        """Write the summed loss's output-layer gradients to ``grads``; return hidden-state gradients."""
        self._classes.ravel()[self._true_class] -= 1
        self._members.ravel()[self._true_member] -= 1
        grads.class_output[:] = self._classes @ self._states
        grads.class_bias[:, 0] = self._classes.sum(axis=1)
        sorted_state_grads = self._classes.T @ self._weights.class_output
        for class_idx, block in self._blocks:
            logit_grads = self._members[:, block]
            grads.symbol_output[class_idx] = logit_grads @ self._states[block]
            grads.symbol_bias[class_idx, :, 0] = logit_grads.sum(axis=1)
            sorted_state_grads[block] += (
                logit_grads.T @ self._weights.symbol_output[class_idx]
            )
        state_grads = np.zeros(
            (math.prod(self._window_shape), sorted_state_grads.shape[1]),
            sorted_state_grads.dtype,
        )
        state_grads[self._places] = sorted_state_grads
        return np.ascontiguousarray(
            state_grads.reshape(*self._window_shape, -1).transpose(0, 2, 1)
        )


def _weight_shapes(shape: NetworkShape) -> list[tuple[int, ...]]:
    gate_size = 3 * shape.hidden
    return [
        (shape.symbols, shape.embedding),
        (gate_size, shape.embedding),
        (gate_size, shape.hidden),
        (gate_size, 1),
        (shape.classes, shape.hidden),
        (shape.classes, 1),
        (shape.classes, shape.class_size, shape.hidden),
        (shape.classes, shape.class_size, 1),
    ]


def _sigmoid_in_place(values: np.ndarray, scale: int) -> None:
    """Compute ``scale / (1 + exp(-scale * x))`` in place. Scale 2 gives a faster ``tanh(x) + 1``."""
    values *= -scale
    with np.errstate(over="ignore"):
        np.exp(values, out=values)
    values += 1
    np.divide(scale, values, out=values)


def _softmax_in_place(logits: np.ndarray, target_idx: np.ndarray) -> np.ndarray:
    """Apply softmax to each column in place; return log-probabilities at the given flat indices."""
    logits -= logits.max(axis=0)
    target_logits = logits.take(target_idx)
    sum_exp = np.exp(logits, out=logits).sum(axis=0)
    logits *= 1 / sum_exp
    return target_logits - np.log(sum_exp)
