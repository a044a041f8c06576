"""How two tokenizers cut the same text, and which of their tokens stand for each other.

Tokenizer A is a byte-level BPE, B a SentencePiece model that puts a space before
the text. Where tokens of both end at the same byte, the text is cut; between two
cuts lies a group of tokens that only together cover the same bytes. The last
tokens of a group are linked. How often two ids are linked in the whole
collection tells which token of one vocabulary stands for which of the other.

Both token lists are sorted by where their tokens end, so they are merged like two
sorted lists: all texts of a batch at once, one pair of pointers for every stretch
of text, in numpy. A step moves each pair's pointer that lies behind, or links the
two and moves both; pairs that are done leave.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from partpulse.llm.texts import add_columns
from partpulse.sources.tables import written

SPACE = "▁"
#: How a byte-level BPE of this kind splits text before it merges.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Between white space and what precedes it, both tokenizers always cut; a space after other white space is no such place.
_WORDS = re.compile(" +[^ ]*")
_SAFE_WORDS = re.compile(r" (?:[^ ]|(?<=\s) )*")
_SPACE_AFTER_SPACE = re.compile(r"[^\S ] ")
#: Bytes of text for each pair of pointers.
STRETCH = 256
#: Text that is aligned at once.
GROUP_BYTES = 4 << 20
#: Encoded words that a task remembers before it starts anew.
REMEMBERED = 300_000
#: The most frequent pairs of ids, whose counts are sent to every task; all others are joined.
SENT_PAIRS = 500_000


@dataclass
class ByteTokenizer:
    """Ids of a byte-level BPE; ``sizes``: bytes of each id's token."""

    ranks: dict[bytes, int]
    sizes: np.ndarray

    @cached_property
    def _encoding(self):
        import tiktoken

        return tiktoken.Encoding("byte-level", pat_str=_SPLIT, mergeable_ranks=self.ranks, special_tokens={})

    def __getstate__(self) -> dict:
        return {"ranks": self.ranks, "sizes": self.sizes}

    def __call__(self, text: str) -> np.ndarray:
        return np.array(self._encoding.encode_ordinary(text), np.int32)


def load_bytes(path: str) -> ByteTokenizer:
    """Read the JSON file of a byte-level BPE whose ids follow the order of its merges."""
    with open(path, encoding="utf-8") as file:
        stored = json.load(file)
    # Such files spell each byte as one printable character: itself, or one from U+0100 on.
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte = {chr(b): b for b in plain} | {chr(0x100 + k): b for k, b in enumerate(b for b in range(256) if b not in plain)}
    special = {x["content"] for x in stored["added_tokens"]}
    vocabulary = {token: number for token, number in stored["model"]["vocab"].items() if token not in special}
    merged = [vocabulary["".join(m.split(" ") if isinstance(m, str) else m)] for m in stored["model"]["merges"]]
    if merged != sorted(merged) or stored["pre_tokenizer"].get("type") != "ByteLevel" or stored["pre_tokenizer"].get("add_prefix_space") or stored["normalizer"]:
        raise ValueError("not a byte-level BPE with ids in the order of its merges")
    ranks = {bytes(byte[c] for c in token): number for token, number in vocabulary.items()}
    sizes = np.zeros(max(ranks.values()) + 1, np.int64)
    sizes[list(ranks.values())] = [len(x) for x in ranks]
    return ByteTokenizer(ranks, sizes)


@dataclass
class PieceTokenizer:
    """Ids of a SentencePiece model; ``spelled``: each id's bytes, ``sizes`` their number."""

    model: bytes
    spelled: list[bytes]
    sizes: np.ndarray

    @cached_property
    def _processor(self):
        from sentencepiece import SentencePieceProcessor

        return SentencePieceProcessor(model_proto=self.model)

    def __getstate__(self) -> dict:
        return {"model": self.model, "spelled": self.spelled, "sizes": self.sizes}

    def __call__(self, text: str) -> np.ndarray:
        """The ids of words that start with a space. Another word goes before them, as the model adds a space of its own, but none to an empty text."""
        return np.array(self._processor.encode(f"a{text}", num_threads=1)[len(self._processor.encode("a")):], np.int32)


def load_pieces(path: str) -> PieceTokenizer:
    """Read a SentencePiece model none of whose pieces reaches from a word into the next."""
    from sentencepiece import SentencePieceProcessor

    with open(path, "rb") as file:
        stored = file.read()
    model = SentencePieceProcessor(model_proto=stored)
    spelled = []
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            spelled.append(bytes([int(piece[1:-1], 16)]))
        else:
            spelled.append(b"" if model.is_control(i) or model.is_unknown(i) else piece.replace(SPACE, " ").encode())
    if any(re.search(b"[^ ] ", x) for x in spelled):
        raise ValueError("the model has pieces that hold the end of one word and the start of the next")
    return PieceTokenizer(stored, spelled, np.array([len(x) for x in spelled]))


@dataclass
class Alignment:
    """Tokens of some texts, one after another. ``a_cuts`` and ``b_cuts``: how many tokens end at or before each cut.
    ``a_texts``, ``b_texts`` and ``cut_texts``: how many tokens and cuts the texts before each one have, with the end of all."""

    a: np.ndarray
    b: np.ndarray
    a_cuts: np.ndarray
    b_cuts: np.ndarray
    a_texts: np.ndarray
    b_texts: np.ndarray
    cut_texts: np.ndarray


def merge_ends(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places in both ascending arrays where they hold the same value, by pointers that advance together."""
    total = int(a_ends[-1]) if len(a_ends) else 0
    bounds = np.append(np.arange(0, total, STRETCH), total)
    i, j = (np.searchsorted(ends, bounds, "right") for ends in (a_ends, b_ends))
    i, i_end, j, j_end = i[:-1], i[1:], j[:-1], j[1:]
    links = []
    while len(i):
        open_ = np.flatnonzero((i < i_end) & (j < j_end))
        i, i_end, j, j_end = i[open_], i_end[open_], j[open_], j_end[open_]
        a_end, b_end = a_ends[i], b_ends[j]
        same = np.flatnonzero(a_end == b_end)
        links.append((i[same], j[same]))
        i, j = i + (a_end <= b_end), j + (b_end <= a_end)
    if not links:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    linked_a, linked_b = (np.concatenate(x) for x in zip(*links))
    return np.sort(linked_a), np.sort(linked_b)


class Aligner:
    """Tokens and cuts of texts; remembers the words it has encoded."""

    def __init__(self, a: ByteTokenizer, b: PieceTokenizer):
        self._a, self._b = a, b
        self._known: tuple[dict[str, bytes], dict[str, bytes]] = ({}, {})

    def __call__(self, texts: list[bytes]) -> Alignment:
        words = []
        for text in texts:
            spaced = f" {text.decode('utf-8', 'replace')}" if text else ""
            words.append((_SAFE_WORDS if _SPACE_AFTER_SPACE.search(spaced) else _WORDS).findall(spaced))
        self._learn(set().union(*words))
        known_a, known_b = self._known
        # A word that does not come back from its tokens makes its text one without tokens.
        words = [x if all(map(known_a.__contains__, x)) else [] for x in words]
        a, b = ([b"".join(map(known.__getitem__, x)) for x in words] for known in self._known)
        a_texts, b_texts = (np.append(0, np.cumsum([len(x) // 4 for x in ids])) for ids in (a, b))
        a, b = (np.frombuffer(b"".join(ids), np.int32) for ids in (a, b))
        a_ends = np.cumsum(self._a.sizes[a])
        linked_a, linked_b = merge_ends(a_ends, np.cumsum(self._b.sizes[b]))
        return Alignment(a, b, linked_a + 1, linked_b + 1, a_texts, b_texts, np.searchsorted(linked_a, a_texts))

    def _learn(self, words: set[str]) -> None:
        if len(self._known[0]) > REMEMBERED:
            for known in self._known:
                known.clear()
        new = [w for w in words.difference(self._known[0]) if SPACE not in w]
        # Words that end in white space could change how the next one is cut, so these are encoded alone.
        joined = [w for w in new if not w[-1].isspace()]
        self._encode(joined)
        for word in set(new).difference(joined):
            self._encode([word])

    def _encode(self, words: list[str]) -> None:
        text = "".join(words)
        if not text:
            return
        ids = self._a(text), self._b(text)
        if b"".join(map(self._b.spelled.__getitem__, ids[1].tolist())) != text.encode():
            if len(words) > 1:
                for half in (words[:len(words) // 2], words[len(words) // 2:]):
                    self._encode(half)
            return
        ends = np.cumsum([len(w.encode()) for w in words])
        for known, found, sizes in zip(self._known, ids, (self._a.sizes, self._b.sizes)):
            edges = np.append(0, np.searchsorted(np.cumsum(sizes[found]), ends, "right") * 4).tolist()
            packed = found.tobytes()
            known.update(zip(words, (packed[x:y] for x, y in zip(edges, edges[1:]))))


def _lists(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(values.astype(np.int32)))


def _sent(docs: DataFrame, byte_tokenizer: str, piece_model: str):
    return docs.sparkSession.sparkContext.broadcast((load_bytes(byte_tokenizer), load_pieces(piece_model)))


def _counts(aligned: Alignment) -> list[np.ndarray]:
    groups = np.diff(aligned.cut_texts)
    return [np.diff(aligned.a_texts), np.diff(aligned.b_texts), groups, groups]


def align_documents(docs: DataFrame, byte_tokenizer: str, piece_model: str, text: str = "text") -> DataFrame:
    """``docs`` with ``a_tokens`` and ``b_tokens`` (ids), and ``a_groups`` and ``b_groups``: how many tokens of each are in every group.

    The two files are read by the session's driver. Null and empty texts have no
    tokens, nor have texts that B cannot give back, as those with the character
    it uses for spaces. Strings of special tokens are plain text.
    """
    sent = _sent(docs, byte_tokenizer, piece_model)
    names = ("a_tokens", "b_tokens", "a_groups", "b_groups")

    def make():
        aligner = Aligner(*sent.value)

        def align(texts: list[bytes]) -> list[pa.Array]:
            x = aligner(texts)
            return [_lists(x.a, x.a_texts), _lists(x.b, x.b_texts), *(_lists(np.diff(cuts, prepend=0), x.cut_texts) for cuts in (x.a_cuts, x.b_cuts))]

        return align

    return add_columns(docs, text, T.StructType([T.StructField(n, T.ArrayType(T.IntegerType())) for n in names]), make, GROUP_BYTES)


def _paired(aligned: Alignment) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Ids of A and B that are linked in each text and how often, and how many such pairs the texts before have."""
    text = np.repeat(np.arange(len(aligned.cut_texts) - 1), np.diff(aligned.cut_texts))
    a, b = aligned.a[aligned.a_cuts - 1].astype(np.int64), aligned.b[aligned.b_cuts - 1].astype(np.int64)
    keys = (text << 40) | (a << 20) | b
    keys.sort()
    first = np.flatnonzero(np.diff(keys, prepend=-1))
    kept = keys[first]
    return (kept >> 20) & 0xFFFFF, kept & 0xFFFFF, np.diff(np.append(first, len(keys))), np.searchsorted(kept >> 40, np.arange(len(aligned.cut_texts)))


def _flat(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of a batch with ``a``, ``b`` and ``n``: the row of each pair, the pair as one number and its links."""
    a, b, n = (batch.column(c).flatten().to_numpy().astype(np.int64) for c in "abn")
    return np.repeat(np.arange(batch.num_rows), batch.column("a").value_lengths().to_numpy().astype(np.int64)), (a << 20) | b, n


def count_pairs(linked: DataFrame) -> DataFrame:
    """``pair`` and its ``links`` in all rows of ``linked`` (with the lists ``a``, ``b`` and ``n``)."""
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, pair, n = _flat(batch)
            different, back = np.unique(pair, return_inverse=True)
            yield pa.RecordBatch.from_arrays([pa.array(different), pa.array(np.bincount(back, n, len(different)).astype(np.int64))], names=["pair", "links"])

    return linked.select("a", "b", "n").mapInArrow(add_up, "pair long, links long").groupBy("pair").agg(F.sum("links").alias("links"))


def link_documents(docs: DataFrame, byte_tokenizer: str, piece_model: str, id_column: str = "doc_id", text: str = "text",
                   describe: tuple[T.StructField, Callable[[Alignment], list]] | None = None) -> DataFrame:
    """How both tokenizers cut every text, and how well its links agree with those of the whole collection.

    For every row ``id_column``, ``n_a`` and ``n_b`` (tokens), ``n_groups``, ``n_links``, ``count_sum`` (how often each
    link's two ids are linked in all rows, summed) and ``n_best`` (links whose A id is, or ties for, the one that their B
    id is linked with most often). ``describe`` adds one column of its own, computed from the alignment of a batch.
    Rows are treated as in ``align_documents``; repeated ones count as often as they are stored.
    """
    sent = _sent(docs, byte_tokenizer, piece_model)
    extra = [describe[0]] if describe else []
    counts = [T.StructField(n, T.LongType()) for n in ("n_a", "n_b", "n_groups", "n_links")]
    lists = [T.StructField(n, T.ArrayType(T.IntegerType())) for n in "abn"]

    def make():
        aligner = Aligner(*sent.value)

        def link(texts: list[bytes]) -> list:
            aligned = aligner(texts)
            *values, offsets = _paired(aligned)
            return [*_counts(aligned), *([describe[1](aligned)] if describe else []), *(_lists(v, offsets) for v in values)]

        return link

    rows = docs.select(F.col(id_column).alias("id"), F.col(text).alias("body"))
    linked = written(add_columns(rows, "body", T.StructType([*counts, *extra, *lists]), make, GROUP_BYTES)
                     .drop("body").withColumn("row", F.monotonically_increasing_id()), "linked-texts")
    pairs = written(count_pairs(linked), "linked-pairs")
    b_id = F.col("pair").bitwiseAND(F.lit((1 << 20) - 1))
    best = np.zeros(1 << 20, np.int64)  # by id of B, of which there are fewer than a million
    for r in pairs.groupBy(b_id.cast("int").alias("b")).agg(F.max("links").alias("links")).collect():
        best[r.b] = r.links
    top = pairs.orderBy(F.desc("links"), "pair").limit(SENT_PAIRS).toArrow().sort_by("pair")
    known = docs.sparkSession.sparkContext.broadcast((top["pair"].to_numpy(), top["links"].to_numpy(), best))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent_pairs, links, most = known.value
        for batch in batches:
            row, pair, n = _flat(batch)
            at = np.minimum(np.searchsorted(sent_pairs, pair), max(0, len(sent_pairs) - 1))
            found = sent_pairs[at] == pair if len(pair) else np.zeros(0, bool)
            count = np.where(found, links[at], 0) if len(pair) else n
            is_best = found & (count == most[pair & ((1 << 20) - 1)])
            total = lambda weights: np.bincount(row, weights, batch.num_rows)
            sums = np.zeros(batch.num_rows, np.int64)
            np.add.at(sums, row, count * n)
            rest = np.flatnonzero(~found)
            offsets = np.searchsorted(row[rest], np.arange(batch.num_rows + 1)).astype(np.int32)
            left = pa.StructArray.from_arrays([pa.array(pair[rest]), pa.array(n[rest])], ["pair", "n"])
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(sums), pa.array(total(n * is_best).astype(np.int64)), pa.ListArray.from_arrays(offsets, left)],
                                             names=["row", "count_sum", "n_best", "rest"])

    scored = written(linked.select("row", "a", "b", "n").mapInArrow(score, "row long, count_sum long, n_best long, rest array<struct<pair: long, n: long>>"), "link-scores")
    rare = scored.select("row", F.inline("rest")).join(pairs, "pair")
    most = docs.sparkSession.createDataFrame(pa.table({"b": np.flatnonzero(best), "most": best[best > 0]}))
    rare = rare.join(F.broadcast(most), b_id == F.col("b")).select(
        "row", (F.col("links") * F.col("n")).alias("count_sum"), F.when(F.col("links") == F.col("most"), F.col("n")).otherwise(0).alias("n_best"))
    sums = scored.select("row", "count_sum", "n_best").unionByName(rare).groupBy("row").agg(F.sum("count_sum").alias("count_sum"), F.sum("n_best").alias("n_best"))
    return linked.join(sums, "row").select(F.col("id").alias(id_column), *(f.name for f in [*counts, *extra]), "n_best", "count_sum")
