"""Toxicity: a bidirectional gated recurrent network with attention pooling.

Every word enters the network as four numbers: how much more often the word
itself, and its first four to six bytes, stand in toxic training texts than in
others. Words therefore count by their characters too, so inflected or compound
forms of known insults are seen. The network reads windows of ``WINDOW`` words
that overlap by half and cover the whole text; a text shorter than a window is
repeated to fill it. A text's score is that of its most toxic window.

Training uses labelled texts only. While training, a text's own words are taken
out of the counts, so the network sees each text as it would see a new one.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from partpulse.llm.texts import LOWER_WORDS, SpanHasher, grouped, joined, runs

WINDOW = 32
HIDDEN = 8
TABLE_BITS = 18
#: Bytes of a word that enter each table of counts (0: the whole word).
PARTS = (0, 4, 5, 6)
#: Texts of both kinds that a count must outweigh.
PRIOR = 5.0
#: Windows in one training step.
BATCH = 128
_BLOCK = 2048


@dataclass
class Network:
    """``odds``: one table of log-odds per part of a word; ``weights``: the network's arrays by name."""

    odds: np.ndarray
    weights: dict[str, np.ndarray]


def _words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """For every word the slot of each of its parts, and where each text's words start."""
    data, offsets = joined([t.translate(LOWER_WORDS) for t in texts])
    starts, ends = runs((data > 0x20).astype(np.int8))
    hashed = SpanHasher(data)
    slots = np.empty((len(starts), len(PARTS)), np.int32)
    for k, size in enumerate(PARTS):
        slots[:, k] = hashed(starts, np.minimum(starts + size, ends) if size else ends) >> np.uint64(64 - TABLE_BITS)
    return slots, np.searchsorted(starts, offsets)


def _windows(first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word numbers of every window and the text it belongs to; texts without words have none."""
    sizes = np.diff(first)
    step = WINDOW // 2
    counts = np.where(sizes > 0, np.maximum(-(-(sizes - WINDOW) // step), 0) + 1, 0)
    text = np.repeat(np.arange(len(sizes)), counts)
    number = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
    start = np.minimum(number * step, np.maximum(sizes[text] - WINDOW, 0))
    inside = start[:, None] + np.arange(WINDOW)
    return first[text][:, None] + inside % np.maximum(sizes[text], 1)[:, None], text


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _read(x: np.ndarray, w: dict[str, np.ndarray], side: str, keep: list | None = None) -> np.ndarray:
    """States of one direction after each word; x: words, windows, inputs."""
    entered, recurrent = x @ w["in" + side] + w["bias" + side], w["state" + side]
    state = np.zeros((x.shape[1], HIDDEN), np.float32)
    states = np.empty((len(x), x.shape[1], HIDDEN), np.float32)
    for t in range(len(x)) if side == "_right" else reversed(range(len(x))):
        gates = _sigmoid(entered[t, :, :2 * HIDDEN] + state @ recurrent[:, :2 * HIDDEN])
        reset, update = gates[:, :HIDDEN], gates[:, HIDDEN:]
        proposed = np.tanh(entered[t, :, 2 * HIDDEN:] + (reset * state) @ recurrent[:, 2 * HIDDEN:])
        if keep is not None:
            keep.append((t, state, reset, update, proposed))
        state = state + update * (proposed - state)
        states[t] = state
    return states


def _pool(states: np.ndarray, w: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Attention over the words of each window: shares, pooled states and the window's logit."""
    shares = states @ w["attention"]
    shares = np.exp(shares - shares.max(0))
    shares /= shares.sum(0)
    pooled = np.einsum("tn,tnh->nh", shares, states)
    return shares, pooled, pooled @ w["out"] + w["out_bias"]


def _logits(x: np.ndarray, w: dict[str, np.ndarray]) -> np.ndarray:
    return _pool(np.concatenate([_read(x, w, "_right"), _read(x, w, "_left")], 2), w)[2]


def _gradients(x: np.ndarray, labels: np.ndarray, w: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    steps: dict[str, list] = {"_right": [], "_left": []}
    states = np.concatenate([_read(x, w, side, steps[side]) for side in steps], 2)
    shares, pooled, logit = _pool(states, w)
    error = ((_sigmoid(logit) - labels) / len(labels)).astype(np.float32)
    found = {"out": pooled.T @ error, "out_bias": error.sum(keepdims=True)}
    to_pooled = error[:, None] * w["out"]
    through = np.einsum("nh,tnh->tn", to_pooled, states)
    to_shares = shares * (through - (shares * through).sum(0))
    found["attention"] = np.einsum("tn,tnh->h", to_shares, states)
    to_states = shares[:, :, None] * to_pooled + to_shares[:, :, None] * w["attention"]
    for k, side in enumerate(steps):
        recurrent = w["state" + side]
        found |= {name + side: np.zeros_like(w[name + side]) for name in ("in", "state", "bias")}
        carried = np.zeros_like(steps[side][0][1])
        for t, state, reset, update, proposed in reversed(steps[side]):
            carried = carried + to_states[t, :, k * HIDDEN:(k + 1) * HIDDEN]
            to_proposed = carried * update * (1 - proposed ** 2)
            to_update = carried * (proposed - state) * update * (1 - update)
            to_gated = to_proposed @ recurrent[:, 2 * HIDDEN:].T
            to_reset = to_gated * state * reset * (1 - reset)
            to_gates = np.concatenate([to_reset, to_update], 1)
            found["state" + side][:, :2 * HIDDEN] += state.T @ to_gates
            found["state" + side][:, 2 * HIDDEN:] += (reset * state).T @ to_proposed
            every = np.concatenate([to_gates, to_proposed], 1)
            found["in" + side] += x[t].T @ every
            found["bias" + side] += every.sum(0)
            carried = carried * (1 - update) + to_gated * reset + to_gates @ recurrent[:, :2 * HIDDEN].T
    return found


def _log_odds(toxic: np.ndarray, clean: np.ndarray, share: float) -> np.ndarray:
    prior = np.log(share / (1 - share))
    return (np.log((toxic + PRIOR * share) / (clean + PRIOR * (1 - share))) - prior).astype(np.float32)


def fit(texts: list[bytes], labels: np.ndarray, passes: int = 25, updates: int = 500, rate: float = 0.02, seed: int = 5) -> Network:
    """Learn from whole labelled texts: the most suspicious window of each, and others of clean texts.

    Training sees every window up to ``passes`` times and ends after ``updates``
    steps at the latest, so few texts are not learned by heart."""
    parts = [_words(texts[a:b]) for a, b in grouped([len(t) for t in texts])]
    slots = np.concatenate([np.zeros((0, len(PARTS)), np.int32), *(p[0] for p in parts)])
    first = np.append(0, np.cumsum([n for p in parts for n in np.diff(p[1])])).astype(np.int64)
    text = np.repeat(np.arange(len(texts)), np.diff(first))
    labels = np.asarray(labels, np.float32)
    share = float(np.clip(labels.mean() if len(labels) else 0.5, 0.01, 0.99))
    inputs = np.empty(slots.shape, np.float32)
    odds = np.empty((len(PARTS), 1 << TABLE_BITS), np.float32)
    for k in range(len(PARTS)):
        once = np.unique(text * (1 << TABLE_BITS) + slots[:, k])
        slot, toxic = once % (1 << TABLE_BITS), labels[once >> TABLE_BITS]
        with_toxic = np.bincount(slot, toxic, 1 << TABLE_BITS)
        with_clean = np.bincount(slot, 1 - toxic, 1 << TABLE_BITS)
        odds[k] = _log_odds(with_toxic, with_clean, share)
        inputs[:, k] = _log_odds(with_toxic[slots[:, k]] - labels[text], with_clean[slots[:, k]] - 1 + labels[text], share)
    random = np.random.default_rng(seed)
    normal = lambda *shape: (random.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
    weights = {"attention": normal(2 * HIDDEN), "out": normal(2 * HIDDEN), "out_bias": np.zeros(1, np.float32)}
    for side in ("_right", "_left"):
        weights |= {"in" + side: normal(len(PARTS), 3 * HIDDEN), "state" + side: normal(HIDDEN, 3 * HIDDEN), "bias" + side: np.zeros(3 * HIDDEN, np.float32)}
    words, of = _windows(first)
    if not len(of) or labels.min() == labels.max():
        weights["out"][:] = 0
        weights["out_bias"][:] = np.log(share / (1 - share))
        return Network(odds, weights)
    suspicion = np.maximum(inputs, 0).sum(1)[words].sum(1)
    order = np.lexsort((-suspicion, of))
    worst = order[np.unique(of[order], return_index=True)[1]]
    clean = np.flatnonzero(labels[of] == 0)
    chosen = np.concatenate([worst, random.choice(clean, min(len(clean), len(texts) // 2), replace=False)])
    weight_of = {name: (np.zeros_like(w), np.zeros_like(w)) for name, w in weights.items()}
    parts: list[np.ndarray] = []
    for done in range(1, min(updates, passes * -(-len(chosen) // BATCH)) + 1):
        if not parts:
            random.shuffle(chosen)
            parts = np.array_split(chosen, -(-len(chosen) // BATCH))
        part = parts.pop()
        slope = _gradients(inputs[words[part].T], labels[of[part]], weights)
        for name, (mean, square) in weight_of.items():
            mean += 0.1 * (slope[name] - mean)
            square += 0.01 * (slope[name] ** 2 - square)
            weights[name] -= rate * (mean / (1 - 0.9 ** done)) / (np.sqrt(square / (1 - 0.99 ** done)) + 1e-6)
    return Network(odds, weights)


def score_texts(texts: list[bytes], network: Network) -> np.ndarray:
    """0 to 1 for each text; texts without words get the score of one unknown word."""
    slots, first = _words(texts)
    inputs = np.stack([table[slots[:, k]] for k, table in enumerate(network.odds)], 1)
    words, of = _windows(first)
    best = np.full(len(texts), -np.inf)
    for start in range(0, len(of), _BLOCK):
        part = slice(start, start + _BLOCK)
        np.maximum.at(best, of[part], _logits(inputs[words[part].T], network.weights))
    unknown = _logits(np.zeros((WINDOW, 1, len(PARTS)), np.float32), network.weights)[0]
    return _sigmoid(np.where(np.isneginf(best), unknown, best).astype(np.float64))
