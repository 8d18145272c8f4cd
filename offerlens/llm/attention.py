"""A small causal self-attention model over subword ids, trained and run in numpy.

The model predicts the class of the next subword from the subwords before it in a short window;
a subword's share of its class comes from counts. Classes group subwords that stand between
similar neighbours.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

WINDOW = 12
# Tokens scored by one window; the others only give context, and were scored by the one before.
STEP = 9
WIDTH = 8
CLASSES = 24
# Windows in one step of training, and windows scored at once.
BATCH, SCORED = 256, 512
LEARNING_RATE = 0.01
TINY = 1e-300
# A place sees itself and those before it.
CAUSAL = np.tril(np.ones((WINDOW, WINDOW), np.float32))


def window_places(lengths: np.ndarray, step: int = STEP) -> np.ndarray:
    """(first target that counts, start of its text, end of its text) of windows, as columns.

    Text i has the next ``lengths[i]`` ids. Each window counts ``step`` targets, its last ones;
    together they cover every id once, in order.
    """
    ends = np.cumsum(lengths)
    n = -(-lengths // step)
    owner = np.repeat(np.arange(len(lengths)), n)
    number = np.arange(len(owner)) - np.repeat(np.cumsum(n) - n, n)
    begin = (ends - lengths)[owner]
    return np.stack([begin + number * step, begin, ends[owner]], 1)


def windows(ids: np.ndarray, places: np.ndarray, start: int, step: int = STEP) -> tuple[np.ndarray, np.ndarray]:
    """Windows (n, WINDOW + 1) at some places, and which of their ids belong to the text.

    A window only sees its own text; ``start`` stands in all places before and after it.
    """
    first, begin, end = places.T[..., None]
    at = first + np.arange(step - WINDOW - 1, step)
    inside = (at >= begin) & (at < end)
    return np.where(inside, ids[np.where(inside, at, begin)], start), inside


def softmax(values: np.ndarray, allowed: np.ndarray | None = None) -> np.ndarray:
    """Shares along the last axis, 0 where not allowed; finite for values of any size (beyond +-40 they count as 40).

    They take the place of ``values``.
    """
    shares = np.exp(np.clip(values, -40, 40, out=values), out=values)
    if allowed is not None:
        shares *= allowed
    # A product with ones adds up short rows much faster than a sum.
    shares /= shares @ np.ones((shares.shape[-1], 1), shares.dtype)
    return shares


def _flat(values: np.ndarray) -> np.ndarray:
    return values.reshape(-1, values.shape[-1])


@dataclass
class Model:
    """Weights, the class of each subword, its log10 share of the class, and each class's share of word starts."""

    weights: dict[str, np.ndarray]
    classes: np.ndarray
    shares: np.ndarray
    starts: np.ndarray

    def __post_init__(self) -> None:
        # Classes without subwords get no probability.
        self.filled = (np.bincount(self.classes, minlength=CLASSES) > 0).astype(np.float32)

    def _forward(self, inputs: np.ndarray) -> tuple[np.ndarray, ...]:
        w = self.weights
        x = w["token"][inputs] + w["place"]
        # One product for all windows is much faster than one for each.
        q, k, v = ((_flat(x) @ w[name]).reshape(x.shape) for name in ("query", "key", "value"))
        attention = softmax(q @ k.transpose(0, 2, 1), CAUSAL)
        hidden = np.maximum(x + attention @ v, 0)
        return x, q, k, v, attention, hidden

    def log10(self, ids: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each subword, given those before it in its text: the log10 probability of the subword, and
        that of any subword that starts a word or ends the text."""
        places = window_places(lengths)
        out = np.empty((2, len(ids)))
        done = 0
        for at in range(0, len(places), SCORED):
            part, inside = windows(ids, places[at : at + SCORED], len(self.classes) - 1)
            counted = inside[:, -STEP:].reshape(-1)
            hidden = _flat(self._forward(part[:, :-1])[-1][:, -STEP:])[counted]
            target = part[:, -STEP:].reshape(-1)[counted]
            chances = softmax(hidden @ self.weights["out"] + self.weights["bias"], self.filled)
            own = np.maximum(chances[np.arange(len(target)), self.classes[target]], TINY)
            out[0, done : done + len(target)] = np.log10(own) + self.shares[target]
            out[1, done : done + len(target)] = np.log10(np.maximum(chances @ self.starts, TINY))
            done += len(target)
        return out[0], out[1]

    def _step(self, part: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        """(subwords in one batch of windows, gradients of its mean loss); "token" has a row for each subword found.

        Places outside a text are not learnt.
        """
        w, inputs, target, real = self.weights, part[:, :-1], part[:, 1:].reshape(-1), inside[:, 1:].reshape(-1)
        x, q, k, v, attention, hidden = self._forward(inputs)
        d = softmax(_flat(hidden) @ w["out"] + w["bias"], self.filled)
        d[np.arange(len(target)), self.classes[target]] -= 1
        d *= (real / np.float32(max(real.sum(), 1)))[:, None].astype(np.float32)
        g = {"out": _flat(hidden).T @ d, "bias": np.ones(len(d), np.float32) @ d}
        dh = (d @ w["out"].T).reshape(hidden.shape) * (hidden > 0)
        dv = attention.transpose(0, 2, 1) @ dh
        da = dh @ v.transpose(0, 2, 1)
        ds = attention * (da - (da * attention) @ np.ones((WINDOW, 1), np.float32))
        dq, dk = ds @ k, ds.transpose(0, 2, 1) @ q
        flat = _flat(x).T
        g |= {"query": flat @ _flat(dq), "key": flat @ _flat(dk), "value": flat @ _flat(dv)}
        dx = _flat(dh) + _flat(dq) @ w["query"].T + _flat(dk) @ w["key"].T + _flat(dv) @ w["value"].T
        g["place"] = dx.reshape(x.shape).sum(0)
        used, at = np.unique(inputs, return_inverse=True)
        g["token"] = np.stack([np.bincount(at.reshape(-1), column) for column in dx.T], 1).astype(np.float32)
        return used, g


def first_classes(counts: np.ndarray) -> np.ndarray:
    """Classes by frequency, each with about the same share of all occurrences."""
    order = np.argsort(-counts, kind="stable")
    classes = np.empty(len(counts), np.int64)
    classes[order] = np.minimum(np.cumsum(counts[order]) * CLASSES // max(counts.sum(), 1), CLASSES - 1)
    return classes


def neighbour_counts(ids: np.ndarray, lengths: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """For each subword, how often each class stands before it and after it in a text (2 * CLASSES cells)."""
    joined = np.ones(len(ids) + 1, bool)
    joined[np.cumsum(lengths)] = joined[0] = False
    right = np.flatnonzero(joined[:-1])
    before = ids[right].astype(np.int64) * 2 * CLASSES + classes[ids[right - 1]]
    after = (ids[right - 1].astype(np.int64) * 2 + 1) * CLASSES + classes[ids[right]]
    size = len(classes) * 2 * CLASSES
    return np.bincount(before, minlength=size) + np.bincount(after, minlength=size)


def regrouped(classes: np.ndarray, near: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Classes of subwords with similar neighbours (a few k-means rounds from the given ones)."""
    near = near.reshape(len(classes), 2 * CLASSES)
    near = np.sqrt(near / np.maximum(near.sum(1, keepdims=True), 1))
    weight = np.sqrt(counts)[:, None]
    centres = np.zeros((CLASSES, 2 * CLASSES))
    for _ in range(3):
        centres[:] = 0
        np.add.at(centres, classes, near * weight)
        centres /= np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-9)
        classes = np.argmax(near @ centres.T, 1)
    return classes


def new_model(classes: np.ndarray, counts: np.ndarray, starting: np.ndarray, seed: int = 7) -> Model:
    """An untrained model; subwords have their share of the counts of their class.

    ``starting`` marks the subwords that start a word, and the one that ends texts.
    """
    rng = np.random.default_rng(seed)
    counts = counts + 0.1
    total = np.bincount(classes, counts, minlength=CLASSES)
    shares = np.log10(counts / total[classes])
    starts = np.bincount(classes, counts * starting, minlength=CLASSES) / np.maximum(total, 0.1)
    normal = lambda *shape: (rng.standard_normal(shape) * 0.3).astype(np.float32)
    weights = {"token": normal(len(classes), WIDTH), "place": normal(WINDOW, WIDTH), "query": normal(WIDTH, WIDTH), "key": normal(WIDTH, WIDTH), "value": normal(WIDTH, WIDTH), "out": normal(WIDTH, CLASSES), "bias": np.zeros(CLASSES, np.float32)}
    return Model(weights, classes, shares, starts)


def train(model: Model, texts: Iterable[tuple[np.ndarray, np.ndarray]], seed: int = 7) -> Model:
    """The model after one pass over blocks of texts (subword ids, lengths of the texts)."""
    weights = {name: w.copy() for name, w in model.weights.items()}
    model = Model(weights, model.classes, model.shares, model.starts)
    squares, rng = {name: np.zeros_like(w) for name, w in weights.items()}, np.random.default_rng(seed)
    for ids, lengths in texts:
        # All places of a window are learnt, so these windows need no overlap.
        places = rng.permutation(window_places(lengths, WINDOW))
        for at in range(0, len(places), BATCH):
            used, gradients = model._step(*windows(ids, places[at : at + BATCH], len(model.classes) - 1, WINDOW))
            for name, g in gradients.items():
                rows = used if name == "token" else slice(None)
                squares[name][rows] = square = 0.99 * squares[name][rows] + 0.01 * g**2
                weights[name][rows] -= LEARNING_RATE * g / (np.sqrt(square) + 1e-6)
    return model
