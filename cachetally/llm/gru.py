"""A gated recurrent unit with a class-factored softmax, trained by truncated backpropagation.

The network predicts one of `classes ** 2` units in two steps (Goodman 2001): its class, and its
place within that class. Unit `END` closes a document, and the state after it is cleared. Many
lanes of text run side by side, so arrays have the shape (step, feature, lane).
"""

from collections.abc import Iterator
from itertools import pairwise
from math import prod

import numpy as np

END = 0

_TARGETS_PER_WINDOW = 4096
_MAX_SCORED_STEPS = 256
_MAX_BATCH_SIZE = 256
_MIN_UPDATES = 64


class Network:
    """All weights are views of the flat array `values`, so that they can be averaged as one."""

    def __init__(self, hidden: int, classes: int, values: np.ndarray | None = None):
        self.hidden, self.classes = hidden, classes
        shapes = [
            (classes**2, hidden),
            (3 * hidden, hidden),
            (3 * hidden, 1),
            (3 * hidden, hidden),
            # One layer for the places in each class, and a last one for the classes. Each has a
            # column more than the state for its bias.
            (classes + 1, classes, hidden + 1),
        ]
        ends = np.cumsum([prod(shape) for shape in shapes])
        self.values = np.array(
            np.zeros(ends[-1]) if values is None else values, np.float32
        )
        parts = map(np.reshape, np.split(self.values, ends[:-1]), shapes)
        self.embedding, self.inward, self.bias, self.recurrent, self.outward = parts

    def __reduce__(self):
        return Network, (self.hidden, self.classes, self.values)

    @classmethod
    def untrained(cls, hidden: int, classes: int, unit_counts: np.ndarray) -> "Network":
        """A random network that predicts the units by their frequencies."""
        network = cls(hidden, classes)
        random = np.random.default_rng(0)
        for weights in (network.embedding, network.inward, network.recurrent):
            weights[:] = random.normal(0, hidden**-0.5, weights.shape)
        # Update gates that start out at different levels give both short and long memories.
        network.bias[hidden : 2 * hidden, 0] = np.linspace(-1, 3, hidden)
        counts = unit_counts.reshape(classes, classes)
        counts = np.vstack([counts, counts.sum(axis=1)])
        network.outward[:, :, -1] = np.log(counts / counts.sum(axis=1, keepdims=True))
        return network

    def log_likelihoods(self, units: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """The natural log of the probability of each document `units[offsets[i]:offsets[i + 1]]`.

        Each document is a lane, whose state is carried from window to window to its very end.
        """
        order = np.argsort(-np.diff(offsets), kind="stable")
        starts = offsets[order]
        lengths = np.diff(offsets)[order]
        inputs = np.roll(units, 1)
        inputs[starts] = END
        totals = np.zeros(len(order))
        state = np.zeros((self.hidden, len(order)), np.float32)
        done = 0
        while lanes := np.count_nonzero(lengths > done):
            steps = np.clip(_TARGETS_PER_WINDOW // lanes, 1, _MAX_SCORED_STEPS)
            positions = np.arange(done, min(done + steps, lengths[0]))[:, None]
            at = starts[:lanes] + np.minimum(positions, lengths[:lanes] - 1)
            window = _ForwardPass(self, inputs[at], units[at], state[:, :lanes])
            is_inside = positions < lengths[:lanes]
            totals[order[:lanes]] += (window.log_probabilities() * is_inside).sum(
                0, float
            )
            state, done = window.states[-1], done + steps
        return totals

    def gradient(
        self,
        inputs: np.ndarray,
        targets: np.ndarray,
        state: np.ndarray,
        counted: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """The gradient of a window's loss, summed where `counted`, and the state at its end."""
        window = _ForwardPass(self, inputs, targets, state)
        return window.gradient(counted).values, window.states[-1]


class Trainer:
    """Adam (Kingma and Ba 2015) on a private copy of a network."""

    def __init__(self, network: Network, rate: float, window: int):
        self.network = Network(network.hidden, network.classes, network.values)
        self._rate = rate
        self._window = window
        self._updates = 0
        self._mean, self._square = np.zeros((2, len(network.values)), np.float32)

    def learn(self, units: np.ndarray) -> None:
        """Learn from every unit once. The state crosses windows, but the gradient doesn't."""
        lanes = int(
            np.clip(len(units) // (self._window * _MIN_UPDATES), 1, _MAX_BATCH_SIZE)
        )
        padded = np.pad(units, (1, -len(units) % lanes), constant_values=END)
        counted = np.arange(len(padded) - 1) < len(units)
        columns = [
            values.reshape(lanes, -1).T.copy()
            for values in (padded[:-1], padded[1:], counted)
        ]
        state = np.zeros((self.network.hidden, lanes), np.float32)
        for start in range(0, len(columns[0]), self._window):
            inputs, targets, counted = (
                values[start : start + self._window] for values in columns
            )
            gradient, state = self.network.gradient(inputs, targets, state, counted)
            self._update(gradient / (lanes * self._window))

    def _update(self, gradient: np.ndarray) -> None:
        # The offset keeps the averages of unused weights from decaying into slow subnormal numbers.
        gradient = gradient / max(1.0, np.linalg.norm(gradient)) + 1e-15
        self._updates += 1
        self._mean += 0.1 * (gradient - self._mean)
        self._square += 0.01 * (gradient**2 - self._square)
        rate = self._rate * (1 - 0.99**self._updates) ** 0.5 / (1 - 0.9**self._updates)
        self.network.values -= rate * self._mean / (np.sqrt(self._square) + 1e-4)


class _ForwardPass:
    """The forward pass over some steps, with all that the backward pass needs."""

    def __init__(
        self,
        network: Network,
        inputs: np.ndarray,
        targets: np.ndarray,
        state: np.ndarray,
    ):
        self._network, self._inputs = network, inputs
        self._recur(state)
        self._predict(targets.ravel())

    def _recur(self, state: np.ndarray) -> None:
        network = self._network
        size = self._network.hidden
        self._embedded = network.embedding.take(self._inputs, axis=0)
        # These become the reset gates, the update gates and the candidates, in this order.
        self._gates = network.inward @ self._embedded.transpose(0, 2, 1)
        self._gates += network.bias
        self._goes_on = (self._inputs != END).astype(np.float32)
        self._recalled = np.empty_like(self._gates)
        self._before, self.states = np.empty(
            (2, *self._gates[:, :size].shape), np.float32
        )
        steps = self._gates, self._goes_on, self._recalled, self._before, self.states
        for gates, goes_on, recalled, before, after in zip(*steps, strict=True):
            np.dot(network.recurrent, np.multiply(state, goes_on, before), recalled)
            both = gates[: 2 * size]
            candidate = gates[2 * size :]
            both += recalled[: 2 * size]
            np.tanh(both, both)
            both += 1
            both *= 0.5
            candidate += gates[:size] * recalled[2 * size :]
            np.tanh(candidate, candidate)
            state = np.subtract(before, candidate, after)
            state *= both[size:]
            state += candidate

    def _predict(self, targets: np.ndarray) -> None:
        """Sort the predictions by class, so that each class takes one product of matrices."""
        network = self._network
        self._order = np.argsort(targets // network.classes, kind="stable")
        classes, places = np.divmod(targets[self._order], network.classes)
        self._edges = np.searchsorted(classes, np.arange(network.classes + 1)).tolist()
        features = np.ones((*self._inputs.shape, network.hidden + 1), np.float32)
        features[:, :, :-1] = self.states.transpose(0, 2, 1)
        self._features = features.reshape(len(targets), -1).take(self._order, axis=0)

        logits = np.empty((2, network.classes, len(targets)), np.float32)
        for layer, level, rows in self._layers():
            np.matmul(
                network.outward[layer], self._features[rows].T, logits[level, :, rows]
            )
        logits -= logits.max(axis=1, keepdims=True)
        right_rows = np.array([classes, network.classes + places], np.int64)
        self._right = right_rows * len(targets) + np.arange(len(targets))
        self._right_logits = logits.take(self._right)
        self._odds = np.exp(logits, logits)
        self._odds_totals = self._odds.sum(axis=1)

    def _layers(self) -> Iterator[tuple[int, int, slice]]:
        """Each output layer in use, the level at which it chooses, and the rows that it serves."""
        yield self._network.classes, 0, slice(None)
        for layer, (start, stop) in enumerate(pairwise(self._edges)):
            if start < stop:
                yield layer, 1, slice(start, stop)

    def log_probabilities(self) -> np.ndarray:
        values = np.empty(len(self._order), np.float32)
        values[self._order] = (self._right_logits - np.log(self._odds_totals)).sum(
            axis=0
        )
        return values.reshape(self._inputs.shape)

    def gradient(self, counted: np.ndarray) -> Network:
        network = self._network
        size = self._network.hidden
        gradient = Network(size, network.classes)
        of_gates, of_recalled = self._unroll(self._blame_states(counted, gradient))
        gradient.recurrent[:] = (of_recalled @ self._before.transpose(0, 2, 1)).sum(
            axis=0
        )
        gradient.inward[:] = (of_gates @ self._embedded).sum(axis=0)
        gradient.bias[:, 0] = of_gates.sum(axis=0).sum(axis=1)
        of_embedded = network.inward.T @ of_gates
        inputs = self._inputs.ravel().astype(np.intp)
        for feature in range(size):
            blame = of_embedded[:, feature].ravel()
            gradient.embedding[:, feature] = np.bincount(
                inputs, blame, network.classes**2
            )
        return gradient

    def _blame_states(self, counted: np.ndarray, gradient: Network) -> np.ndarray:
        """Fill in the gradient of the output layers, and return that of the states."""
        weights = counted.ravel()[self._order].astype(np.float32)
        errors = self._odds * (weights / self._odds_totals)[:, None]
        errors.reshape(-1)[self._right] -= weights
        of_features = np.zeros_like(self._features)
        for layer, level, rows in self._layers():
            gradient.outward[layer] = errors[level, :, rows] @ self._features[rows]
            of_features[rows] += errors[level, :, rows].T @ self._network.outward[layer]
        places = np.empty_like(self._order)
        places[self._order] = np.arange(len(places))
        of_features = of_features.take(places, axis=0).reshape(*self._inputs.shape, -1)
        return of_features[:, :, :-1].transpose(0, 2, 1).copy()

    def _unroll(self, of_states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Go back through the steps; return the gradients of the inward and recurrent sums."""
        size, carried = self._network.hidden, 0
        of_gates, of_recalled = np.empty((2, *self._gates.shape), np.float32)
        for step in reversed(range(len(of_states))):
            gates, blame = self._gates[step], of_gates[step]
            reset, update, candidate = gates.reshape(3, size, -1)
            of_state = of_states[step] + carried
            kept = of_state * update
            np.multiply(of_state - kept, 1 - candidate**2, blame[2 * size :])
            np.multiply(
                blame[2 * size :], self._recalled[step, 2 * size :], blame[:size]
            )
            np.multiply(
                of_state, self._before[step] - candidate, blame[size : 2 * size]
            )
            blame[: 2 * size] *= 2 * gates[: 2 * size] * (1 - gates[: 2 * size])
            of_recalled[step, : 2 * size] = blame[: 2 * size]
            np.multiply(blame[2 * size :], reset, of_recalled[step, 2 * size :])
            carried = (
                kept + self._network.recurrent.T @ of_recalled[step]
            ) * self._goes_on[step]
        return of_gates, of_recalled
