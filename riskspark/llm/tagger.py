"""A character tagger in numpy: bidirectional LSTM with CRF transitions.

Small enough to train in seconds on labelled spans and to be sent to every task.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

HIDDEN = 16
SYMBOLS = 131  # ASCII, other letters, other characters, padding
PADDING = SYMBOLS - 1


def symbols(text: str, size: int) -> np.ndarray:
    """Character codes of a window, padded to ``size``."""
    codes = [ord(c) if c < "\x80" else 128 if c.isalpha() else 129 for c in text[:size]]
    return np.array(codes + [PADDING] * (size - len(codes)))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def _sum_exp(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis)) + top.squeeze(axis)


@dataclass
class Tagger:
    """Parameters by name: per direction ``x`` (a row per symbol) and ``h`` for the gates;
    ``out`` and ``bias`` for the tags' scores; ``next`` for transitions between tags."""

    parameters: dict[str, np.ndarray]

    @classmethod
    def new(cls, tags: int, seed: int = 0) -> Tagger:
        draw = np.random.default_rng(seed)
        parts = {}
        for way in ("left", "right"):
            parts[f"{way}_x"] = draw.normal(0, 0.3, (SYMBOLS, 4 * HIDDEN))
            parts[f"{way}_x"][:, HIDDEN:2 * HIDDEN] += 1  # remember at first
            parts[f"{way}_h"] = draw.normal(0, 0.2, (HIDDEN, 4 * HIDDEN))
        parts |= {"out": draw.normal(0, 0.3, (2 * HIDDEN, tags)), "bias": np.zeros(tags),
                  "next": np.zeros((tags, tags))}
        return cls(parts)

    def _run(self, way: str, codes: np.ndarray) -> tuple[np.ndarray, list]:
        rows, length = codes.shape
        state = cell = np.zeros((rows, HIDDEN))
        outputs, steps = np.empty((length, rows, HIDDEN)), []
        for t in range(length):
            gates = self.parameters[f"{way}_x"][codes[:, t]] + state @ self.parameters[f"{way}_h"]
            opened = _sigmoid(gates[:, :3 * HIDDEN])
            new, keep, show = np.split(opened, 3, 1)
            value = np.tanh(gates[:, 3 * HIDDEN:])
            before, cell = cell, keep * cell + new * value
            bent = np.tanh(cell)
            steps.append((state, before, opened, value, bent))
            state = outputs[t] = show * bent
        return outputs, steps

    def emissions(self, codes: np.ndarray) -> np.ndarray:
        """Scores by position, window and tag."""
        left, _ = self._run("left", codes)
        right, _ = self._run("right", codes[:, ::-1])
        both = np.concatenate([left, right[::-1]], 2)
        return both @ self.parameters["out"] + self.parameters["bias"]

    def decode(self, scores: np.ndarray) -> np.ndarray:
        """The best tag sequence of each window (Viterbi)."""
        best, came = scores[0], []
        for row in scores[1:]:
            ways = best[:, :, None] + self.parameters["next"]
            came.append(ways.argmax(1))
            best = ways.max(1) + row
        tags = [best.argmax(1)]
        for step in reversed(came):
            tags.append(np.take_along_axis(step, tags[-1][:, None], 1)[:, 0])
        return np.stack(tags[::-1], 1)

    def _back(self, way: str, codes: np.ndarray, steps: list, wanted: np.ndarray) -> dict:
        inward = np.zeros_like(self.parameters[f"{way}_h"])
        all_gates = np.empty((len(steps), len(codes), 4 * HIDDEN))
        state = cell = np.zeros_like(wanted[0])
        for t in reversed(range(len(steps))):
            state_in, cell_in, opened, value, bent = steps[t]
            new, keep, show = np.split(opened, 3, 1)
            state = state + wanted[t]
            cell = cell + state * show * (1 - bent ** 2)
            gates = all_gates[t] = np.concatenate([
                np.concatenate([cell * value, cell * cell_in, state * bent], 1) * opened * (1 - opened),
                cell * new * (1 - value ** 2)], 1)
            inward += state_in.T @ gates
            state, cell = gates @ self.parameters[f"{way}_h"].T, cell * keep
        chosen = (codes.T.ravel() == np.arange(SYMBOLS)[:, None]).astype(float)
        return {f"{way}_x": chosen @ all_gates.reshape(-1, 4 * HIDDEN), f"{way}_h": inward}

    def loss(self, codes: np.ndarray, tags: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean negative log-likelihood of the tags, and its slopes."""
        left, left_steps = self._run("left", codes)
        right, right_steps = self._run("right", codes[:, ::-1])
        both = np.concatenate([left, right[::-1]], 2)
        scores = both @ self.parameters["out"] + self.parameters["bias"]
        follow, (length, rows, _) = self.parameters["next"], scores.shape
        ahead, behind = np.empty_like(scores), np.zeros_like(scores)
        ahead[0] = scores[0]
        for t in range(1, length):
            ahead[t] = _sum_exp(ahead[t - 1][:, :, None] + follow, 1) + scores[t]
        for t in range(length - 2, -1, -1):
            behind[t] = _sum_exp(follow + (scores[t + 1] + behind[t + 1])[:, None, :], 2)
        total = _sum_exp(ahead[-1], 1)
        at, own = np.arange(rows), tags.T
        slope = np.exp(ahead + behind - total[None, :, None])
        pairs = np.exp(ahead[:-1, :, :, None] + follow + (scores + behind)[1:, :, None, :]
                       - total[None, :, None, None]).sum((0, 1))
        np.add.at(pairs, (own[:-1].ravel(), own[1:].ravel()), -1)
        path = follow[own[:-1], own[1:]].sum(0)
        for t in range(length):
            path = path + scores[t, at, own[t]]
            slope[t, at, own[t]] -= 1
        inner = slope @ self.parameters["out"].T
        slopes = {"out": np.tensordot(both, slope, ((0, 1), (0, 1))), "bias": slope.sum((0, 1)),
                  "next": pairs, **self._back("left", codes, left_steps, inner[:, :, :HIDDEN]),
                  **self._back("right", codes[:, ::-1], right_steps, inner[::-1, :, HIDDEN:])}
        return float((total - path).mean()), {k: v / rows for k, v in slopes.items()}


def train_tagger(codes: np.ndarray, tags: np.ndarray, kinds: int, steps: int = 250,
                 batch: int = 48, rate: float = 0.02, seed: int = 0) -> Tagger:
    """Fit a tagger to tagged windows with Adam."""
    tagger, draw = Tagger.new(kinds, seed), np.random.default_rng(seed)
    mean = {k: np.zeros_like(v) for k, v in tagger.parameters.items()}
    square = {k: np.zeros_like(v) for k, v in tagger.parameters.items()}
    for step in range(1, steps + 1):
        rows = draw.integers(0, len(codes), min(batch, len(codes)))
        _, slopes = tagger.loss(codes[rows], tags[rows])
        for name, slope in slopes.items():
            slope = np.clip(slope, -1, 1)
            mean[name] = 0.9 * mean[name] + 0.1 * slope
            square[name] = 0.99 * square[name] + 0.01 * slope ** 2
            tagger.parameters[name] -= (rate * (1 - step / steps / 1.1) * mean[name] / (1 - 0.9 ** step)
                                        / (np.sqrt(square[name] / (1 - 0.99 ** step)) + 1e-8))
    return tagger
