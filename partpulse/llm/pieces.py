"""SentencePiece encoding and decoding with a public vocabulary, in numpy batches.

Reads a byte-pair SentencePiece model with byte fallback and no text
normalisation, and gives the token ids that the model defines.

Texts are cut into words (pieces never reach across one), and words not met
before are encoded together by length. Words of equal length advance together,
character by character: hashes of all substrings that end there are looked up
among the sorted hashes of the pieces, and a vectorised maximum stores for each
word the piece that ends its best path. In a byte-pair vocabulary a path is
possible only if no two neighbours on it would have merged differently; exactly
one path remains, so the longest allowed piece is the maximum.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from partpulse.llm.texts import add_columns, mix
from partpulse.shipping import ship_package

SPACE = "▁"
_WORDS = re.compile(" *[^ \n]+| +|\n")
_NEVER = np.int64(1 << 40)
_FACTORS = np.multiply.accumulate(np.full(64, 0x9E3779B97F4A7C15, np.uint64))
#: Encoded words that a task remembers before it starts anew.
REMEMBERED = 400_000
#: Longer words, such as sentences without spaces, are cut where no piece can reach across, and are not remembered.
LONG_WORD = 40
#: Fills up words that advance together with longer ones; no character.
_FILL = 0x110000


@dataclass
class Vocabulary:
    """``hashes``: sorted hashes of the pieces' characters, ``ids`` beside them. By id: ``rank`` (the order in which
    pieces are merged, -1 for single characters) and the two pieces ``left`` and ``right`` that it is merged from.
    ``pairs``: sorted pairs of ids that merge, ``merged`` the ranks of the results. ``spelled``: each id's UTF-8 bytes.
    ``neighbours``: sorted pairs of characters that stand side by side in any piece."""

    hashes: np.ndarray
    ids: np.ndarray
    longest: int
    rank: np.ndarray
    left: np.ndarray
    right: np.ndarray
    pairs: np.ndarray
    merged: np.ndarray
    bytes_from: int
    spelled: list[bytes]
    neighbours: np.ndarray


def load(path: str) -> Vocabulary:
    """Read a model file with the sentencepiece library and prepare its pieces for look-up."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    size = model.get_piece_size()
    special = [model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i) for i in range(size)]
    text = [model.id_to_piece(i).replace(SPACE, " ") for i in range(size)]
    pieces = {text[i]: i for i in range(size) if not special[i]}
    bytes_from = model.piece_to_id("<0x00>")
    if bytes_from == model.unk_id() or any("\n" in p or re.search("[^ ] ", p) for p in pieces):
        raise ValueError("the model needs byte fallback, and pieces within one word")
    score = {i: model.get_score(i) for i in pieces.values()}
    order = sorted((i for p, i in pieces.items() if len(p) > 1), key=lambda i: (-score[i], i))
    rank = np.full(size, -1, np.int64)
    rank[order] = np.arange(len(order))
    left, right, reached = np.full(size, -1), np.full(size, -1), []
    for piece, number in pieces.items():
        parts, last = list(piece), None
        while len(parts) > 1:
            found = [(rank[pieces[a + b]], k) for k, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in pieces]
            if not found:
                break
            k = min(found)[1]
            last = parts[k:k + 2]
            parts[k:k + 2] = ["".join(last)]
        if len(parts) == 1:
            reached.append(piece)
            if last:
                left[number], right[number] = (pieces.get(x, -1) for x in last)
    pairs = {(pieces[p[:k]] << 32) | pieces[p[k:]]: rank[i] for p, i in pieces.items() for k in range(1, len(p)) if p[:k] in pieces and p[k:] in pieces}
    keys = np.array(sorted(pairs), np.int64)
    hashes = np.array([int(_hash(np.array([[ord(c) for c in p]], np.uint64))[0, 0]) for p in reached], np.uint64)
    by_hash = np.argsort(hashes)
    spelled = [bytes([i - bytes_from]) if model.is_byte(i) else b"" if special[i] else text[i].encode() for i in range(size)]
    return Vocabulary(hashes[by_hash], np.array([pieces[p] for p in reached])[by_hash], max(map(len, reached)), rank, left, right,
                      keys, np.array([pairs[k] for k in keys.tolist()], np.int64), bytes_from, spelled,
                      np.unique(np.concatenate([_neighbours(p) for p in pieces])))


def _neighbours(text: str) -> np.ndarray:
    """A number for each two characters side by side."""
    characters = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.int64)
    return (characters[:-1] << 21) | characters[1:]


def _hash(characters: np.ndarray) -> np.ndarray:
    """For rows of characters, the hash of all that ends at the last one: column k is the substring from k on."""
    value = np.zeros(len(characters), np.uint64)
    found = np.empty(characters.shape, np.uint64)
    for k in reversed(range(characters.shape[1])):
        value = value + (characters[:, k] + np.uint64(1)) * _FACTORS[characters.shape[1] - 1 - k]
        found[:, k] = mix(value)
    return found


class Encoder:
    """Token ids of texts; remembers the words it has encoded."""

    def __init__(self, vocabulary: Vocabulary):
        self._v = vocabulary
        self._known: dict[str, bytes] = {}
        self._first = np.zeros(1 << 20, bool)
        self._first[vocabulary.hashes >> np.uint64(44)] = True
        self._pair_keys = np.full(1 << 20, -1, np.int64)
        self._pair_fits = np.zeros(1 << 20, bool)

    def __call__(self, texts: list[str]) -> list[np.ndarray]:
        words = [_WORDS.findall(f" {text.replace(SPACE, ' ')}") if text else [] for text in texts]
        long = self.learn(set().union(*words))
        ids = [np.frombuffer(b"".join(map(self._known.__getitem__, x)), np.int32) for x in words]
        for word in long:
            del self._known[word]
        return ids

    def learn(self, words: set[str]) -> set[str]:
        """Encode all words not met before, those of one length together. Returns what is too long to be remembered."""
        if len(self._known) > REMEMBERED:
            self._known.clear()
        by_length: dict[int, list[str]] = {}
        for word in words.difference(self._known):
            by_length.setdefault(len(word), []).append(word)
        cut = {word: self._cut(word) for length in [n for n in by_length if n > LONG_WORD] for word in by_length.pop(length)}
        whole = {word for word, parts in cut.items() if len(parts) == 1}
        parts = whole | set().union(*cut.values()).difference(self._known, words)
        for part in parts:  # the long ones advance together with those up to twice as long
            by_length.setdefault(len(part) if len(part) <= LONG_WORD else 1 << (len(part) - 1).bit_length(), []).append(part)
        for length, same in by_length.items():
            block = max(1, (1 << 20) // length)
            for start in range(0, len(same), block):
                part = same[start:start + block]
                characters = np.frombuffer("".join(word.ljust(length) for word in part).encode("utf-32-le"), np.uint32).reshape(-1, length)
                if length > LONG_WORD:
                    characters = np.where(np.arange(length) < np.array([[len(word)] for word in part]), characters, np.uint32(_FILL))
                self._known.update(zip(part, self._paths(characters), strict=True))
        for word in cut.keys() - whole:
            self._known[word] = b"".join(map(self._known.__getitem__, cut[word]))
        return {x for x in (*cut, *parts) if len(x) > LONG_WORD}

    def _cut(self, word: str) -> list[str]:
        """The parts of a word between characters that no piece holds side by side; each is encoded as if alone."""
        pairs = _neighbours(word)
        at = np.minimum(np.searchsorted(self._v.neighbours, pairs), len(self._v.neighbours) - 1)
        edges = [0, *(np.flatnonzero(self._v.neighbours[at] != pairs) + 1).tolist(), len(word)]
        return [word[a:b] for a, b in zip(edges, edges[1:])]

    def _pieces(self, hashes: np.ndarray) -> np.ndarray:
        """The piece of each hash, or -1."""
        found = np.full(len(hashes), -1)
        maybe = np.flatnonzero(self._first[hashes >> np.uint64(44)])
        at = np.minimum(np.searchsorted(self._v.hashes, hashes[maybe]), len(self._v.hashes) - 1)
        found[maybe] = np.where(self._v.hashes[at] == hashes[maybe], self._v.ids[at], -1)
        return found

    def _paths(self, characters: np.ndarray) -> list[bytes]:
        n, length = characters.shape
        wide = characters.astype(np.uint64)
        rows = np.arange(n)
        piece = np.full((n, length + 1), -1)  # the piece that ends the path here; -1: none, or an unknown character
        back = np.zeros((n, length + 1), np.int64)
        for end in range(1, length + 1):
            start = max(0, end - self._v.longest)
            hashes = _hash(wide[:, start:end])
            left = rows
            for k in range(end - start):  # the longest first; what has found its piece leaves
                found = self._pieces(hashes[left, k])
                fits = np.flatnonzero(found >= 0)
                at = left[fits]
                before = piece[at, start + k]
                reachable = (start + k == 0) | (back[at, start + k] > 0)
                ok = reachable.copy()
                joined = np.flatnonzero(reachable & (before >= 0))
                ok[joined] = self._stay_apart(before[joined], found[fits[joined]])
                at, chosen = at[ok], found[fits[ok]]
                piece[at, end], back[at, end] = chosen, end - start - k
                left = left[back[left, end] == 0]
                if not len(left):
                    break
            back[left, end] = np.where(self._pieces(hashes[left, -1]) < 0, 1, 0)
        ends = np.full(n, length)
        ids = np.full((n, length), -1)
        while ends.any():
            at = np.flatnonzero(ends)
            ids[at, ends[at] - 1] = np.where(piece[at, ends[at]] >= 0, piece[at, ends[at]], -2 - characters[at, ends[at] - 1].astype(np.int64))
            ends[at] -= back[at, ends[at]]
        ids[ids == -2 - _FILL] = -1
        used = ids != -1
        flat, sizes = ids[used], used.sum(1)
        if (flat >= 0).all():
            packed, edges = flat.astype(np.int32).tobytes(), np.append(0, np.cumsum(sizes)) * 4
            return [packed[a:b] for a, b in zip(edges[:-1].tolist(), edges[1:].tolist())]
        return [np.array([y for x in row[row != -1].tolist() for y in ([x] if x >= 0 else [self._v.bytes_from + b for b in chr(-2 - x).encode()])], np.int32).tobytes() for row in ids]

    def _stay_apart(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Whether two neighbouring pieces remain as they are when their joined text is encoded."""
        keys = (first << 32) | second
        slots = mix(keys.astype(np.uint64)) >> np.uint64(44)
        new = np.flatnonzero(self._pair_keys[slots] != keys)
        fits = self._pair_fits[slots]
        if len(new):
            different, inverse = np.unique(keys[new], return_inverse=True)
            result = self._compare(different >> 32, different & 0xFFFFFFFF)
            fits[new] = result[inverse]
            self._pair_keys[slots[new]], self._pair_fits[slots[new]] = -1, False
            at = mix(different.astype(np.uint64)) >> np.uint64(44)
            self._pair_keys[at], self._pair_fits[at] = different, result
        return fits

    def _compare(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Undo both pieces' merges, the latest first, and look for a merge across the border that would have come earlier."""
        v = self._v
        fits, at = np.ones(len(first), bool), np.arange(len(first))
        before_first, before_second = np.full(len(first), _NEVER), np.full(len(first), _NEVER)
        while len(at):
            keys = (first << 32) | second
            slot = np.minimum(np.searchsorted(v.pairs, keys), len(v.pairs) - 1)
            merge = np.where(v.pairs[slot] == keys, v.merged[slot], _NEVER)
            crossed = (merge < before_first) & (merge <= before_second) & (merge < _NEVER)
            fits[at[crossed]] = False
            rank_first, rank_second = v.rank[first], v.rank[second]
            undo_first = rank_first > rank_second
            before_first = np.where(undo_first, rank_first, before_first)
            before_second = np.where(undo_first, before_second, rank_second)
            first, second = np.where(undo_first, v.right[first], first), np.where(undo_first, second, v.left[second])
            go_on = ~crossed & (np.maximum(rank_first, rank_second) >= 0)
            at, first, second, before_first, before_second = (x[go_on] for x in (at, first, second, before_first, before_second))
        return fits


def decode(ids: np.ndarray, spelled: list[bytes]) -> str:
    """The text of token ids, without the space that encoding puts in front."""
    return b"".join(map(spelled.__getitem__, ids.tolist())).decode("utf-8", "replace")[1:]


def encode_documents(docs: DataFrame, model: str, text: str = "text") -> DataFrame:
    """``docs`` with ``tokens`` (ids), ``n_tokens``, and ``round_trip``: whether decoding gives the text back.

    ``model`` is a file that the session's driver reads. Null and empty texts
    have no tokens. The character that the model uses for spaces is read as one,
    so a text that holds it does not come back exactly.
    """
    sent = docs.sparkSession.sparkContext.broadcast(load(model))
    fields = T.StructType([T.StructField("tokens", T.ArrayType(T.IntegerType())), T.StructField("n_tokens", T.LongType()), T.StructField("round_trip", T.BooleanType())])

    def make():
        encoder, spelled = Encoder(sent.value), sent.value.spelled

        def encode(texts: list[bytes]) -> list:
            plain = [t.decode("utf-8", "replace") for t in texts]
            ids = encoder(plain)
            offsets = np.append(0, np.cumsum([len(x) for x in ids])).astype(np.int32)
            return [pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids))), np.diff(offsets), [decode(x, spelled) == t for x, t in zip(ids, plain)]]

        return encode

    return add_columns(docs, text, fields, make, most=10 << 20)


def decode_documents(encoded: DataFrame, model: str, tokens: str = "tokens", text: str = "text") -> DataFrame:
    """``encoded`` with ``text``, decoded from the token ids of each row; a column of that name is replaced.

    A row without ids has an empty text, and one whose ids are null a null text. Nulls among the ids are
    skipped. An id that the model lacks stops the job.
    """
    ship_package(encoded.sparkSession)
    sent = encoded.sparkSession.sparkContext.broadcast(load(model).spelled)

    @F.pandas_udf("string")
    def decoded(ids: pd.Series) -> pd.Series:
        return ids.map(lambda row: decode(row, sent.value), na_action="ignore")

    return encoded.withColumn(text, decoded(F.array_compact(tokens)))
