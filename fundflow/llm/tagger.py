"""A character-level bidirectional LSTM with a CRF on top, in numpy.

Windows of equal length are processed side by side, so every step is a matrix
product over all of them.  Characters enter as numbers of an alphabet.
"""

from __future__ import annotations

import numpy as np


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return (top + np.log(np.exp(x - top).sum(axis=axis, keepdims=True))).squeeze(axis)


class Tagger:
    """Assigns one of ``tags`` tags to every character of a window."""

    def __init__(self, alphabet: int, tags: int, hidden: int = 16, seed: int = 7):
        random = np.random.default_rng(seed)
        self.hidden, self.tags = hidden, tags

        def draw(*shape: int) -> np.ndarray:
            return (random.standard_normal(shape) / np.sqrt(hidden)).astype(np.float32)

        self.weights = {"out": draw(2 * hidden, tags), "bias": np.zeros(tags, np.float32), "moves": np.zeros((tags, tags), np.float32)}
        for way in ("ahead", "back"):
            self.weights[f"{way}.in"] = draw(alphabet, 4 * hidden)
            self.weights[f"{way}.state"] = draw(hidden, 4 * hidden)

    def _run(self, way: str, codes: np.ndarray, trace: list | None = None) -> np.ndarray:
        """Hidden states of one direction, by position; ``trace`` collects what training needs."""
        count, length = codes.shape
        size = self.hidden
        state, cell = np.zeros((count, size), np.float32), np.zeros((count, size), np.float32)
        out = np.empty((length, count, size), np.float32)
        for t in range(length) if way == "ahead" else range(length - 1, -1, -1):
            gates = self.weights[f"{way}.in"][codes[:, t]] + state @ self.weights[f"{way}.state"]
            keep = _sigmoid(gates[:, : 3 * size])
            new = np.tanh(gates[:, 3 * size :])
            before, old = state, cell
            cell = keep[:, :size] * old + keep[:, size : 2 * size] * new
            squashed = np.tanh(cell)
            state = keep[:, 2 * size :] * squashed
            out[t] = state
            if trace is not None:
                trace.append((t, before, old, keep, new, squashed))
        return out

    def emissions(self, codes: np.ndarray) -> np.ndarray:
        both = np.concatenate([self._run("ahead", codes), self._run("back", codes)], axis=2)
        return both @ self.weights["out"] + self.weights["bias"]

    def decode(self, codes: np.ndarray) -> np.ndarray:
        """The most probable tags of each window (Viterbi)."""
        scores = self.emissions(codes)
        best, choices = scores[0], []
        for step in scores[1:]:
            options = best[:, :, None] + self.weights["moves"]
            choices.append(options.argmax(axis=1))
            best = options.max(axis=1) + step
        tags = np.empty(codes.shape, np.int8)
        last = best.argmax(axis=1)
        tags[:, -1] = last
        for t in range(len(choices) - 1, -1, -1):
            last = choices[t][np.arange(len(last)), last]
            tags[:, t] = last
        return tags

    def gradient(self, codes: np.ndarray, tags: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean negative log likelihood of the given tags."""
        count, length = codes.shape
        traces: dict[str, list] = {"ahead": [], "back": []}
        states = np.concatenate([self._run(way, codes, traces[way]) for way in ("ahead", "back")], axis=2)
        scores = states @ self.weights["out"] + self.weights["bias"]
        moves = self.weights["moves"]
        alpha, beta = np.empty_like(scores), np.zeros_like(scores)
        alpha[0] = scores[0]
        for t in range(1, length):
            alpha[t] = _log_sum(alpha[t - 1][:, :, None] + moves, 1) + scores[t]
        for t in range(length - 2, -1, -1):
            beta[t] = _log_sum(moves + (scores[t + 1] + beta[t + 1])[:, None, :], 2)
        total = _log_sum(alpha[-1], 1)
        error = np.exp(alpha + beta - total[:, None])
        pairs = np.exp(alpha[:-1, :, :, None] + moves + (scores[1:] + beta[1:])[:, :, None, :] - total[:, None, None]).sum(axis=(0, 1))
        windows = np.arange(count)
        for t in range(length):
            error[t, windows, tags[:, t]] -= 1
        np.subtract.at(pairs, (tags[:, :-1].ravel(), tags[:, 1:].ravel()), 1)
        error /= count
        found = {"moves": pairs / count, "bias": error.sum(axis=(0, 1)), "out": np.einsum("tbh,tbk->hk", states, error)}
        back = error @ self.weights["out"].T
        size = self.hidden
        letters = np.arange(len(self.weights["ahead.in"]))[:, None]
        for way, part in (("ahead", back[:, :, :size]), ("back", back[:, :, size:])):
            inner, outer = np.zeros_like(self.weights[f"{way}.in"]), np.zeros_like(self.weights[f"{way}.state"])
            d_state, d_cell = np.zeros((count, size), np.float32), np.zeros((count, size), np.float32)
            for t, before, old, keep, new, squashed in reversed(traces[way]):
                d_state = d_state + part[t]
                d_cell = d_cell + d_state * keep[:, 2 * size :] * (1 - squashed**2)
                d_keep = np.hstack([d_cell * old, d_cell * new, d_state * squashed]) * keep * (1 - keep)
                d_gates = np.hstack([d_keep, d_cell * keep[:, size : 2 * size] * (1 - new**2)])
                inner += (codes[:, t] == letters).astype(np.float32) @ d_gates
                outer += before.T @ d_gates
                d_state = d_gates @ self.weights[f"{way}.state"].T
                d_cell = d_cell * keep[:, :size]
            found[f"{way}.in"], found[f"{way}.state"] = inner, outer
        return found

    def train(self, codes: np.ndarray, tags: np.ndarray, epochs: int, batch: int = 64, rate: float = 0.01) -> None:
        """Fits the weights to labelled windows with Adam."""
        random = np.random.default_rng(len(codes))
        mean = {name: np.zeros_like(w) for name, w in self.weights.items()}
        spread = {name: np.zeros_like(w) for name, w in self.weights.items()}
        step = 0
        for _ in range(epochs):
            order = random.permutation(len(codes))
            for start in range(0, len(order), batch):
                part = order[start : start + batch]
                step += 1
                for name, g in self.gradient(codes[part], tags[part]).items():
                    g = np.clip(g, -5, 5)
                    mean[name] = 0.9 * mean[name] + 0.1 * g
                    spread[name] = 0.99 * spread[name] + 0.01 * g * g
                    change = rate * (mean[name] / (1 - 0.9**step)) / (np.sqrt(spread[name] / (1 - 0.99**step)) + 1e-6)
                    self.weights[name] = (self.weights[name] - change).astype(np.float32)
