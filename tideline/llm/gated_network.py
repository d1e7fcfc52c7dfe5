"""A small bidirectional gated recurrent network with attention pooling, in numpy.

Inputs are words, given as lists of features: the word itself and runs of its characters. A
word's input is the mean of its features' trained vectors, so it is worked out once however
often the word occurs. Two recurrent layers read a window of words in either direction, and a
weighted mean over all places, weighted by a softmax over learned scores, gives one number.
"""

from __future__ import annotations

import numpy as np

#: An update gate this far open keeps the state as it is: so places beyond a window's end do nothing.
_HOLD = 40.0
_FAR = -1e9


def _sigmoid(x: np.ndarray) -> np.ndarray:
    """In place: gates are made for one use."""
    np.negative(x, out=x)
    np.exp(x, out=x)
    x += 1
    return np.reciprocal(x, out=x)


class Features:
    """Feature numbers of many words, one after another: ``flat``, with each word's ``counts``."""

    def __init__(self, flat: np.ndarray, counts: np.ndarray):
        self.flat, self.counts = flat, counts

    def take(self, words: np.ndarray) -> Features:
        """The features of some words."""
        counts = self.counts[words]
        first = (np.cumsum(self.counts) - self.counts)[words] - (np.cumsum(counts) - counts)
        return Features(self.flat[np.repeat(first, counts) + np.arange(counts.sum())], counts)

    def mean(self, table: np.ndarray) -> np.ndarray:
        """Each word's mean feature vector; zero for a word without features."""
        out = np.zeros((len(self.counts), table.shape[1]), table.dtype)
        some = np.flatnonzero(self.counts)
        if len(some):
            starts = np.concatenate([[0], np.cumsum(self.counts[some])[:-1]])
            out[some] = np.add.reduceat(table[self.flat], starts) / self.counts[some, None]
        return out


def _sum_rows(rows: np.ndarray, target: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct targets, and the rows of each added up."""
    order = np.argsort(target, kind="stable")
    found, starts = np.unique(target[order], return_index=True)
    return found, np.add.reduceat(rows[order], starts) if len(found) else rows[:0]


class Network:
    """Parameters by name; ``features`` is the number of word features."""

    def __init__(self, features: int, width: int = 8, hidden: int = 8, seed: int = 3, dtype: type = np.float32):
        rng = np.random.default_rng(seed)

        def random(*shape: int) -> np.ndarray:
            return (rng.standard_normal(shape) / np.sqrt(shape[0])).astype(dtype)

        self.hidden = hidden
        # Features begin at zero, so what is never trained says nothing.
        self.p = {"features": np.zeros((features, width), dtype), "attention": np.zeros(2 * hidden, dtype), "output": random(2 * hidden),
                  "bias": np.zeros(1, dtype)}
        for side in ("ahead", "back"):
            self.p |= {f"{side}.in": random(width, 3 * hidden), f"{side}.state": random(hidden, 3 * hidden), f"{side}.bias": np.zeros(3 * hidden, dtype)}

    def inputs(self, means: np.ndarray) -> list[np.ndarray]:
        """What each word adds to the gates of either direction, with a last row for "no word"."""
        out = []
        for side in ("ahead", "back"):
            none = np.zeros((1, 3 * self.hidden), means.dtype)
            none[0, :self.hidden] = _HOLD
            out.append(np.concatenate([means @ self.p[f"{side}.in"] + self.p[f"{side}.bias"], none]))
        return out

    def forward(self, inputs: list[np.ndarray], words: np.ndarray, keep: list | None = None) -> np.ndarray:
        """One number for each window; ``words`` is place x window, -1 where there is no word.

        With ``keep`` what ``backward`` needs is stored there.
        """
        h, (places, windows) = self.hidden, words.shape
        states = np.zeros((places, windows, 2 * h), inputs[0].dtype)
        for side, name in enumerate(("ahead", "back")):
            state, weights = np.zeros((windows, h), states.dtype), self.p[f"{name}.state"]
            for t in range(places) if side == 0 else range(places - 1, -1, -1):
                gates, past = inputs[side][words[t]], state @ weights
                update, reset = np.split(_sigmoid(gates[:, :2 * h] + past[:, :2 * h]), 2, axis=1)
                new = np.tanh(gates[:, 2 * h:] + reset * past[:, 2 * h:])
                if keep is not None:
                    keep.append((side, t, state, past[:, 2 * h:], update, reset, new))
                state = new + update * (state - new)
                states[t, :, side * h:(side + 1) * h] = state
        weight = states @ self.p["attention"]
        weight[words < 0] = _FAR
        weight = np.exp(weight - weight.max(axis=0))
        weight /= weight.sum(axis=0)
        pooled = np.einsum("tb,tbh->bh", weight, states)
        if keep is not None:
            keep.append((states, weight, pooled))
        return pooled @ self.p["output"] + self.p["bias"][0]

    def backward(self, features: Features, means: np.ndarray, words: np.ndarray, keep: list, slope: np.ndarray) -> dict[str, tuple]:
        """(rows, gradient) of each parameter, where ``slope`` is the loss's for each window's number.

        Only rows of the features that occur have a gradient; of other parameters all have.
        """
        h, n = self.hidden, len(means)
        states, weight, pooled = keep.pop()
        grads = {"output": slope @ pooled, "bias": slope.sum(keepdims=True)}
        to_pooled = slope[:, None] * self.p["output"]
        to_weight = np.einsum("tbh,bh->tb", states, to_pooled)
        to_score = weight * (to_weight - (weight * to_weight).sum(axis=0))
        grads["attention"] = np.einsum("tb,tbh->h", to_score, states)
        to_states = weight[:, :, None] * to_pooled + to_score[:, :, None] * self.p["attention"]
        to_means = np.zeros_like(means)
        flat = np.where(words < 0, n, words).ravel()
        for side, name in reversed(list(enumerate(("ahead", "back")))):
            weights, to_state = self.p[f"{name}.state"], np.zeros((words.shape[1], h), means.dtype)
            to_weights, to_gates = np.zeros_like(weights), np.zeros((*words.shape, 3 * h), means.dtype)
            while keep and keep[-1][0] == side:
                _, t, before, past, update, reset, new = keep.pop()
                to_state = to_state + to_states[t, :, side * h:(side + 1) * h]
                to_new = to_state * (1 - update) * (1 - new * new)
                to_update = to_state * (before - new) * update * (1 - update)
                to_reset = to_new * past * reset * (1 - reset)
                to_gates[t] = np.concatenate([to_update, to_reset, to_new], axis=1)
                to_past = np.concatenate([to_update, to_reset, to_new * reset], axis=1)
                to_weights += before.T @ to_past
                to_state = to_state * update + to_past @ weights.T
            to_inputs = np.zeros((n + 1, 3 * h), means.dtype)
            used, sums = _sum_rows(to_gates.reshape(-1, 3 * h), flat)
            to_inputs[used] = sums
            to_inputs = to_inputs[:n]
            grads |= {f"{name}.state": to_weights, f"{name}.in": means.T @ to_inputs, f"{name}.bias": to_inputs.sum(axis=0)}
            to_means += to_inputs @ self.p[f"{name}.in"].T
        share = to_means / np.maximum(features.counts, 1)[:, None]
        return {k: (slice(None), v) for k, v in grads.items()} | {"features": _sum_rows(np.repeat(share, features.counts, axis=0), features.flat)}


class Adam:
    """Adaptive gradient steps for a network's parameters; rows without a gradient stay as they are."""

    def __init__(self, network: Network, rate: float):
        self.network, self.rate, self.steps = network, rate, 0
        self.mean = {k: np.zeros_like(v) for k, v in network.p.items()}
        self.square = {k: np.zeros_like(v) for k, v in network.p.items()}

    def step(self, grads: dict[str, tuple]) -> None:
        self.steps += 1
        size = self.rate * np.sqrt(1 - 0.999 ** self.steps) / (1 - 0.9 ** self.steps)
        for name, (rows, grad) in grads.items():
            mean = self.mean[name][rows] * 0.9 + 0.1 * grad
            square = self.square[name][rows] * 0.999 + 0.001 * grad * grad
            self.mean[name][rows], self.square[name][rows] = mean, square
            self.network.p[name][rows] -= (size * mean / (np.sqrt(square) + 1e-8)).astype(mean.dtype)
