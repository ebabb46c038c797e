"""A gated recurrent language model with a class-factored softmax, trained and run in numpy.

The state after each word gives first a distribution over classes of words,
then one over the words of the true class, so a word costs two small softmaxes
instead of one over the vocabulary.  Texts are dealt into lanes and run window
by window; a lane's state is carried from window to window and starts anew
with each text, so long texts are scored whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

CLASSES = 32
CLASS_SIZE = 32
VOCABULARY = CLASSES * CLASS_SIZE
STATE = 24
PIECE = 2048
"""Longer texts are learned from in pieces of so many words, so that no lane outlasts the others; they are scored whole."""
OTHER, END, FIRST_WORD = 0, CLASS_SIZE, CLASS_SIZE + 1
"""Numbers of all words outside the vocabulary, which have a class to themselves, of the end, and of the first word."""


def _sigmoid(x: np.ndarray) -> np.ndarray:
    x = np.tanh(0.5 * x)
    x += 1
    x *= 0.5
    return x


def _less_top(x: np.ndarray) -> np.ndarray:
    """``x`` less its largest entry, or less that of each row where the entries lie too far apart for one number."""
    top = x.max(initial=0)
    return x - (top if top - x.min(initial=0) < 80 else x.max(-1, keepdims=True))


def _log_shares(x: np.ndarray, picked: np.ndarray) -> np.ndarray:
    """The picked entry of each row's log-softmax."""
    x = _less_top(x)
    return x[np.arange(len(x)), picked] - np.log(np.exp(x) @ np.ones(x.shape[1], x.dtype))


def _slopes(x: np.ndarray, picked: np.ndarray, scale: np.float32) -> np.ndarray:
    """Gradient of the scaled negative log-softmax of the picked entries."""
    x = np.exp(_less_top(x))
    x *= (scale / (x @ np.ones(x.shape[1], x.dtype)))[:, None]
    x[np.arange(len(x)), picked] -= scale
    return x


def new_weights(counts: np.ndarray, seed: int = 7) -> dict[str, np.ndarray]:
    """Starting weights that predict each word by its count (in order of word numbers), whatever came before."""
    draw = np.random.default_rng(seed)
    shares = np.full(VOCABULARY, 0.01)
    shares[: len(counts)] += counts
    shares = shares.reshape(CLASSES, CLASS_SIZE)
    w = {"input": draw.normal(0, 0.1, (3, VOCABULARY, STATE)), "state": draw.normal(0, STATE ** -0.5, (3, STATE, STATE)),
         "bias": np.repeat([1.0, 0.0, 0.0], STATE).reshape(3, 1, STATE), "class": draw.normal(0, 0.01, (STATE, CLASSES)),
         "class_bias": np.log(shares.sum(1) / shares.sum()), "word": draw.normal(0, 0.01, (CLASSES, STATE, CLASS_SIZE)),
         "word_bias": np.log(shares / shares.sum(1, keepdims=True))}
    return {k: v.astype(np.float32) for k, v in w.items()}


def _run(w: dict, inputs: np.ndarray, fresh: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, list]:
    """States after each step of a window (steps, lanes), and what the backward pass needs.

    The three gates (keep, reset, new) lie apart in memory, one block each.
    """
    states, kept, table = np.empty((*inputs.shape, STATE), np.float32), [], w["input"] + w["bias"]
    for t in range(len(inputs)):
        state = state.copy()
        state[fresh[t]] = 0
        gates, hidden = table.take(inputs[t], 1), state @ w["state"]
        z, r = _sigmoid(gates[:2] + hidden[:2])
        n = np.tanh(gates[2] + r * hidden[2])
        kept.append((state, z, r, n, hidden[2]))
        state = n + z * (state - n)
        states[t] = state
    return states, kept


def _by_class(targets: np.ndarray) -> tuple[np.ndarray, list[tuple[int, slice]]]:
    """The order that sorts words by class, and where in it each class of over one word lies."""
    classes = (targets // CLASS_SIZE).astype(np.int16)
    ends = np.cumsum(np.bincount(classes, minlength=CLASSES))
    return np.argsort(classes, kind="stable"), [(c, slice(ends[c - 1], ends[c])) for c in range(1, CLASSES) if ends[c] > ends[c - 1]]


def _log_probabilities(w: dict, states: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Natural log-probability of each target word given the state before it."""
    order, parts = _by_class(targets)
    h, y = states.take(order, 0), targets[order]
    found = _log_shares(h @ w["class"] + w["class_bias"], y // CLASS_SIZE)
    for c, rows in parts:
        found[rows] += _log_shares(h[rows] @ w["word"][c] + w["word_bias"][c], y[rows] % CLASS_SIZE)
    out = np.empty_like(found)
    out[order] = found
    return out


def _lanes(texts: list[np.ndarray], count: int) -> tuple[np.ndarray, np.ndarray]:
    """Texts (word numbers that end in END) dealt into lanes: word numbers and text numbers, -1 where empty."""
    order = sorted(range(len(texts)), key=lambda i: -len(texts[i]))
    lanes, lengths = [[] for _ in range(min(count, len(texts)))], np.zeros(min(count, len(texts)), np.int64)
    for i in order:
        shortest = int(lengths.argmin())
        lanes[shortest].append(i)
        lengths[shortest] += len(texts[i])
    words, owners = np.zeros((2, int(lengths.max(initial=0)), len(lanes)), np.int32)
    owners -= 1
    for k, lane in enumerate(lanes):
        words[: lengths[k], k] = np.concatenate([texts[i] for i in lane])
        owners[: lengths[k], k] = np.repeat(lane, [len(texts[i]) for i in lane])
    return words, owners


def _windows(texts: list[np.ndarray], lanes: int, steps: int) -> Iterator[tuple]:
    """Windows of (inputs, starts of texts, targets, text numbers); a text's first input is END."""
    words, owners = _lanes(texts, lanes)
    inputs = np.vstack([np.zeros((1, words.shape[1]), np.int32), words[:-1]])
    fresh = np.vstack([np.ones((1, words.shape[1]), bool), owners[1:] != owners[:-1]])
    inputs[fresh] = END
    for t in range(0, len(words), steps):
        yield inputs[t: t + steps], fresh[t: t + steps], words[t: t + steps], owners[t: t + steps]


def log_likelihoods(w: dict, texts: list[np.ndarray], lanes: int = 256, steps: int = 64) -> np.ndarray:
    """Natural log-likelihood of each whole text; texts are word numbers that end in END."""
    total = np.zeros(len(texts))
    state = None
    for inputs, fresh, targets, owners in _windows(texts, lanes, steps):
        used = np.flatnonzero((owners >= 0).any(0))  # lanes that have run out drop out
        state = np.zeros((inputs.shape[1], STATE), np.float32) if state is None else state
        states, _ = _run(w, inputs[:, used], fresh[:, used], state[used])
        state[used] = states[-1]
        live = owners[:, used] >= 0
        total += np.bincount(owners[:, used][live], _log_probabilities(w, states[live], targets[:, used][live]), len(texts))
    return total


def train(w: dict, texts: list[np.ndarray], lanes: int = 256, steps: int = 24, rate: float = 0.01) -> dict:
    """One pass over the texts with truncated backpropagation and Adam; returns new weights."""
    texts = [t[i: i + PIECE] for t in texts for i in range(0, len(t), PIECE)]
    w = {k: v.copy() for k, v in w.items()}
    first, second = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))
    state, turn = None, 0
    for inputs, fresh, targets, owners in _windows(texts, lanes, steps):
        state = np.zeros((inputs.shape[1], STATE), np.float32) if state is None else state
        states, kept = _run(w, inputs, fresh, state)
        state, turn = states[-1].copy(), turn + 1
        slopes = gradients(w, inputs, fresh, targets, owners, states, kept)
        for k, g in slopes.items():
            first[k] += 0.1 * (g - first[k])
            second[k] += 0.01 * (g * g - second[k])
            w[k] -= rate * (first[k] / (1 - 0.9 ** turn)) / (np.sqrt(second[k] / (1 - 0.99 ** turn)) + 1e-6)
    return w


def gradients(w: dict, inputs: np.ndarray, fresh: np.ndarray, targets: np.ndarray, owners: np.ndarray,
              states: np.ndarray, kept: list) -> dict[str, np.ndarray]:
    """Gradients of the mean negative log-likelihood over one window."""
    g = {k: np.zeros_like(v) for k, v in w.items()}
    live = np.flatnonzero(owners.ravel() >= 0)
    order, parts = _by_class(targets.ravel()[live])
    live = live[order]
    h, y, scale = states.reshape(-1, STATE).take(live, 0), targets.ravel()[live], np.float32(1 / max(len(live), 1))
    slope = _slopes(h @ w["class"] + w["class_bias"], y // CLASS_SIZE, scale)
    g["class"], g["class_bias"], back = h.T @ slope, np.ones(len(slope), slope.dtype) @ slope, slope @ w["class"].T
    for c, rows in parts:
        slope = _slopes(h[rows] @ w["word"][c] + w["word_bias"][c], y[rows] % CLASS_SIZE, scale)
        g["word"][c], g["word_bias"][c] = h[rows].T @ slope, np.ones(len(slope), slope.dtype) @ slope
        back[rows] += slope @ w["word"][c].T
    outer = np.zeros((states.shape[0] * states.shape[1], STATE), np.float32)
    outer[live] = back
    outer, carried = outer.reshape(states.shape), np.zeros_like(states[0])
    into, back_through = np.empty((3, *inputs.shape, STATE), np.float32), w["state"].transpose(0, 2, 1)
    for t in range(len(inputs) - 1, -1, -1):
        state, z, r, n, hidden = kept[t]
        carried += outer[t]
        keep = carried * z
        new = carried - keep
        dz, dr, dn = into[:, t]
        np.multiply(new * z, state - n, out=dz)
        np.multiply(new, 1 - n * n, out=dn)
        through = dn * r
        np.multiply(through - through * r, hidden, out=dr)
        for gate, part in enumerate((dz, dr, through)):
            g["state"][gate] += state.T @ part
            keep += part @ back_through[gate]
        carried = keep
        carried[fresh[t]] = 0
    flat = into.reshape(3, -1, STATE)
    g["bias"] = flat.sum(1, keepdims=True)
    order = np.argsort(inputs.ravel().astype(np.int16), kind="stable")
    words = inputs.ravel()[order]
    starts = np.flatnonzero(np.diff(words, prepend=-1))
    for gate in range(3):
        g["input"][gate, words[starts]] = np.add.reduceat(flat[gate].take(order, 0), starts)
    return g
