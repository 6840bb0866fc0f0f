"""A small causal self-attention language model over subword ids, in numpy.

An id is written as three digits by its rank in the corpus. The model predicts the first
digit from the context, the second also from the first, and the third from both, so a
token costs three short softmaxes instead of one over the vocabulary. Biases hold the
corpus frequencies: before any training the model equals the unigram distribution.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

WIDTH, HIDDEN, CONTEXT, OWN = 16, 24, 32, 2048

# Windows scored together: few enough for their arrays to stay in the processor's cache.
AT_ONCE = 192


@dataclass
class Vocabulary:
    """Digits of every id, and the log frequencies that become biases."""

    digits: np.ndarray
    first: np.ndarray
    second: np.ndarray
    third: np.ndarray
    row: np.ndarray

    @classmethod
    def of(cls, counts: np.ndarray) -> Vocabulary:
        base = int(np.ceil(len(counts) ** (1 / 3) - 1e-9))
        order = np.argsort(-counts, kind="stable")
        rank = np.empty(len(counts), np.int64)
        rank[order] = np.arange(len(counts))
        share = np.zeros(base**3)
        share[: len(counts)] = counts[order] + 0.1
        table = share.reshape(base, base, base)

        def logs(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
            return np.log(np.maximum(part, 1e-30) / np.maximum(whole, 1e-30)).astype(np.float32)

        two = table.sum(axis=2)
        one = two.sum(axis=1)
        digits = np.stack([rank // base**2, rank // base % base, rank % base], axis=1)
        # The commonest ids have an embedding of their own, others share by rank.
        row = np.where(rank < OWN, rank, OWN + rank % (OWN // 2))
        return cls(digits, logs(one, one.sum()), logs(two, one[:, None]), logs(table, two[..., None]).reshape(base * base, base), row)


SHAPES = {
    "embed": (OWN + OWN // 2, WIDTH), "place": (CONTEXT, WIDTH), "query": (WIDTH, WIDTH), "key": (WIDTH, WIDTH), "value": (WIDTH, WIDTH),
    "inner": (2 * WIDTH, HIDDEN),
}


def start(base: int, seed: int = 3) -> dict[str, np.ndarray]:
    """First parameters; outputs begin at zero, so that only the biases speak."""
    draw = np.random.default_rng(seed)
    model = {name: (draw.normal(size=shape) * (0.3 if name in ("embed", "place") else shape[0] ** -0.5)).astype(np.float32) for name, shape in SHAPES.items()}
    for level in "123":
        model["out" + level] = np.zeros((HIDDEN, base), np.float32)
    model["after1"] = (draw.normal(size=(base, HIDDEN)) * 0.1).astype(np.float32)
    model["after2"] = (draw.normal(size=(base * base, HIDDEN)) * 0.1).astype(np.float32)
    return model


def _softmax(x: np.ndarray) -> np.ndarray:
    """Softmax over the last axis, in place; inputs beyond 60 count as 60."""
    np.minimum(x, 60, out=x)
    np.exp(x, out=x)
    x /= (x @ np.ones(x.shape[-1], x.dtype))[..., None]
    return x


_FUTURE = np.triu(np.full((CONTEXT, CONTEXT), -1e9, np.float32), 1)


def _attend(model: dict, rows: np.ndarray) -> tuple:
    """Inputs, their queries, keys and values, attention weights, and what each place sees."""
    size = rows.shape
    x = model["embed"].take(rows, axis=0)
    x += model["place"][: size[1]]
    # One product over all places is much faster than one for each window.
    joint = x.reshape(-1, WIDTH) @ np.concatenate([model["query"], model["key"], model["value"]], axis=1)
    q, k, v = (joint[:, a : a + WIDTH].reshape(*size, WIDTH) for a in range(0, 3 * WIDTH, WIDTH))
    weight = (q * x.dtype.type(WIDTH**-0.5)) @ k.transpose(0, 2, 1)
    weight += _FUTURE[: size[1], : size[1]]
    weight = _softmax(weight)
    return x, q, k, v, weight, np.concatenate([x, weight @ v], axis=2)


def digit_biases(model: dict, words: Vocabulary) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What earlier digits add to the logits of each digit, for every value that they can take."""
    return words.first, words.second + model["after1"] @ model["out2"], words.third + model["after2"] @ model["out3"]


def log_probabilities(
    model: dict, words: Vocabulary, biases: tuple, inputs: np.ndarray, targets: np.ndarray, wanted: np.ndarray
) -> np.ndarray:
    """Natural log probability of the wanted targets given all inputs up to them (batch, time)."""
    seen = _attend(model, words.row[inputs])[-1].reshape(-1, 2 * WIDTH).take(np.flatnonzero(wanted), axis=0)
    hidden = np.maximum(seen @ model["inner"], 0)
    one, two, three = np.ascontiguousarray(words.digits.take(targets[wanted], axis=0).T)
    total = np.zeros(len(one))
    for out, bias, digit in (
        ("out1", biases[0], one), ("out2", biases[1].take(one, axis=0), two),
        ("out3", biases[2].take(one * len(words.first) + two, axis=0), three),
    ):
        logits = hidden @ model[out]
        logits += bias
        total += logits[np.arange(len(digit)), digit]
        # Logits are log shares plus a small sum, so their exponentials stay in range.
        np.exp(logits, out=logits)
        total -= np.log(logits @ np.ones(logits.shape[1], logits.dtype))
    return total


def _row_sums(at: np.ndarray, values: np.ndarray, rows: int) -> np.ndarray:
    """Sum of the values that share a row number, for each of `rows` rows."""
    order = np.argsort(at, kind="stable")
    at = at[order]
    first = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]]))
    out = np.zeros((rows, values.shape[1]), values.dtype)
    out[at[first]] = np.add.reduceat(values.take(order, axis=0), first, axis=0)
    return out


def gradients(model: dict, words: Vocabulary, inputs: np.ndarray, targets: np.ndarray) -> dict[str, np.ndarray]:
    """Gradient of the mean log loss over all targets."""
    rows = words.row[inputs]
    x, q, k, v, weight, both = _attend(model, rows)
    size = inputs.size
    flat = np.maximum(both.reshape(size, -1) @ model["inner"], 0)
    one, two, three = words.digits[targets.reshape(-1)].T
    pair = one * len(words.first) + two
    grad = {name: np.zeros_like(value) for name, value in model.items()}
    back = np.zeros_like(flat)
    for state, out, bias, digit, after, at in (
        (flat, "out1", words.first, one, None, None), (flat + model["after1"][one], "out2", words.second[one], two, "after1", one),
        (flat + model["after2"][pair], "out3", words.third[pair], three, "after2", pair),
    ):
        error = _softmax(state @ model[out] + bias)
        error[np.arange(size), digit] -= 1
        error /= size
        grad[out] = state.T @ error
        step = error @ model[out].T
        back += step
        if after:
            grad[after] = _row_sums(at, step, len(grad[after]))
    back *= flat > 0
    grad["inner"] = both.reshape(size, -1).T @ back
    back = (back @ model["inner"].T).reshape(both.shape)
    dx, mixed = back[..., :WIDTH].copy(), back[..., WIDTH:]
    dv, dw = weight.transpose(0, 2, 1) @ mixed, mixed @ v.transpose(0, 2, 1)
    ds = weight * (dw - (dw * weight).sum(axis=2, keepdims=True)) * WIDTH**-0.5
    for name, part in (("query", ds @ k), ("key", ds.transpose(0, 2, 1) @ q), ("value", dv)):
        grad[name] = x.reshape(size, -1).T @ part.reshape(size, -1)
        dx += part @ model[name].T
    grad["embed"] = _row_sums(rows.reshape(-1), dx.reshape(size, -1), len(grad["embed"]))
    grad["place"][: inputs.shape[1]] = dx.sum(axis=0)
    return grad


class Trainer:
    """Adam steps on batches of equally long windows."""

    def __init__(self, model: dict, rate: float = 1.2e-2):
        self.model = {name: value.copy() for name, value in model.items()}
        self.mean = {name: np.zeros_like(value) for name, value in model.items()}
        self.square = {name: np.zeros_like(value) for name, value in model.items()}
        self.steps, self.rate = 0, rate

    def step(self, words: Vocabulary, inputs: np.ndarray, targets: np.ndarray) -> None:
        self.steps += 1
        for name, grad in gradients(self.model, words, inputs, targets).items():
            self.mean[name] = 0.9 * self.mean[name] + 0.1 * grad
            self.square[name] = 0.99 * self.square[name] + 0.01 * grad**2
            mean, square = self.mean[name] / (1 - 0.9**self.steps), self.square[name] / (1 - 0.99**self.steps)
            self.model[name] -= (self.rate * mean / (np.sqrt(square) + 1e-8)).astype(np.float32)


def text_scores(model: dict, words: Vocabulary, texts: list[np.ndarray], end: int, fresh: int = 24) -> np.ndarray:
    """Log10 probability of each text and its end, given that it begins.

    Windows of `CONTEXT` ids advance by `fresh`. Each token is scored once, by the first
    window that holds it; all but the first tokens see the overlap before them.
    """
    sizes = np.fromiter((len(t) + 1 for t in texts), np.int64, len(texts))
    pad = np.full(CONTEXT, end)
    stream = np.concatenate([part for text in texts for part in ([end], text)] + [[end], pad]).astype(np.int64)
    begins = np.cumsum(sizes) - sizes
    windows = 1 + np.maximum(0, -(-(sizes - CONTEXT) // fresh))
    text = np.repeat(np.arange(len(texts)), windows)
    number = np.arange(len(text)) - np.repeat(np.cumsum(windows) - windows, windows)
    out = np.zeros(len(texts))
    biases = digit_biases(model, words)
    for a in range(0, len(text), AT_ONCE):
        part, step = text[a : a + AT_ONCE], number[a : a + AT_ONCE]
        inside = step[:, None] * fresh + np.arange(CONTEXT)
        at = begins[part][:, None] + inside
        wanted = (inside < sizes[part][:, None]) & ((step[:, None] == 0) | (np.arange(CONTEXT) >= CONTEXT - fresh))
        at = np.minimum(at, len(stream) - 2)
        targets = np.where(inside + 1 == sizes[part][:, None], end, stream[at + 1])
        scores = log_probabilities(model, words, biases, stream[at], targets, wanted)
        np.add.at(out, np.repeat(part, wanted.sum(axis=1)), scores)
    return out / np.log(10)
