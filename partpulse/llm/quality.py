"""Quality classifier: logistic regression on hashed word n-grams.

Tokens are words and runs of symbols. Each gives a feature for itself, for its
shape (letters' case, digits, symbols) and for the pair with its predecessor;
a token repeated right away gives one feature whatever it is, so repetition of
unseen words counts too. Features are hashed into a table of fixed size, and a
document's value in each is its share of the tokens. Weights are learned with
follow-the-regularised-leader updates; a score is a sparse dot product.
"""

from __future__ import annotations

import numpy as np

from partpulse.llm.texts import WORD_BYTES, SpanHasher, grouped, joined, mix, runs

BITS = 20
_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
#: 0: white space, 1: symbols, 2: words.
_KINDS = np.where(WORD_BYTES, 2, np.where(_SPACE, 0, 1)).astype(np.int8)
_UPPER = np.isin(np.arange(256), range(0x41, 0x5B))
_DIGIT = np.isin(np.arange(256), range(0x30, 0x3A))


def features(texts: list[bytes], bits: int = BITS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows, feature numbers and values, sorted by row; a text without tokens has feature 0 only."""
    data, offsets = joined(texts)
    starts, ends = runs(_KINDS[data])
    row = np.searchsorted(offsets, starts, "right") - 1
    word = SpanHasher(data)(starts, ends)
    upper = np.concatenate([[0], np.cumsum(_UPPER[data])])
    digits = np.concatenate([[0], np.cumsum(_DIGIT[data])])
    n_upper, n_digits, size = upper[ends] - upper[starts], digits[ends] - digits[starts], ends - starts
    shape = (_KINDS[data[starts]] * 64 + (n_upper > 0) * 32 + (n_upper > 1) * 16 + (n_digits > 0) * 8
             + np.minimum(size // 8, 7)).astype(np.uint64)
    second = np.flatnonzero(row[1:] == row[:-1]) + 1  # tokens with a predecessor in their text
    pair = np.where(word[second] == word[second - 1], np.uint64(1), word[second - 1] * np.uint64(31) + word[second])
    pair_shape = shape[second - 1] * np.uint64(256) + shape[second]
    found = np.concatenate([word, mix(shape + np.uint64(1 << 20)), mix(pair), mix(pair_shape + np.uint64(1 << 30))])
    rows = np.concatenate([row, row, row[second], row[second]])
    keys, counts = np.unique((rows.astype(np.uint64) << np.uint64(bits)) | (found >> np.uint64(64 - bits)), return_counts=True)
    rows = (keys >> np.uint64(bits)).astype(np.int64)
    tokens = np.maximum(np.bincount(row, minlength=len(texts)), 1)
    values = counts / tokens[rows]
    bias = np.arange(len(texts))
    order = np.argsort(np.concatenate([rows, bias]), kind="stable")
    return (np.concatenate([rows, bias])[order],
            np.concatenate([(keys & np.uint64((1 << bits) - 1)).astype(np.int64), np.zeros(len(texts), np.int64)])[order],
            np.concatenate([values, np.ones(len(texts))])[order])


def logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit(texts: list[bytes], labels: np.ndarray, bits: int = BITS, passes: int = 4, alpha: float = 0.5,
        beta: float = 1.0, l1: float = 1e-4, l2: float = 1e-4) -> np.ndarray:
    """Weights of all features after follow-the-regularised-leader updates, document by document."""
    parts = [features(texts[a:b], bits) for a, b in grouped([len(t) for t in texts])]
    numbers, values = (np.concatenate([p[k] for p in parts]) if parts else np.zeros(0, np.int64) for k in (1, 2))
    at = np.append(0, np.cumsum([n for p in parts for n in np.unique(p[0], return_counts=True)[1]])).astype(np.int64)
    z, squares = np.zeros(1 << bits), np.zeros(1 << bits)

    def weights(z: np.ndarray, squares: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z) <= l1, 0, -(z - np.sign(z) * l1) / ((beta + np.sqrt(squares)) / alpha + l2))

    for turn in range(passes):
        for i in np.random.default_rng(turn).permutation(len(texts)):
            here, value = numbers[at[i]:at[i + 1]], values[at[i]:at[i + 1]]
            weight = weights(z[here], squares[here])
            step = (logistic(weight @ value) - labels[i]) * value
            rate = (np.sqrt(squares[here] + step * step) - np.sqrt(squares[here])) / alpha
            z[here] += step - rate * weight
            squares[here] += step * step
    return weights(z, squares).astype(np.float32)


def score_texts(texts: list[bytes], weights: np.ndarray) -> np.ndarray:
    rows, numbers, values = features(texts, int(np.log2(len(weights))))
    return logistic(np.bincount(rows, weights[numbers] * values, len(texts)))
