"""SimHash near-duplicates: fingerprints of word shingles, joined by walking a binary trie against itself.

Two fingerprints that differ in at most ``distance`` bits agree on one of
``distance + 1`` blocks of bits. Every fingerprint is therefore placed, once per
block, in the trie that starts with that block's bits, and each trie is split by
those bits over the cluster. Within a task all tries are walked level by level:
pairs of nodes carry the number of bits in which they differ, and a pair is
dropped once that exceeds the distance. Links are merged into groups before they
leave the task, so a dense group never becomes a list of all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from partpulse.llm.components import components
from partpulse.llm.texts import LOWER, add_columns
from partpulse.sources.tables import written

SEED = 42
#: Node pairs that a task looks at together.
_PAIRS = 1 << 20
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)


def fingerprints(texts: list[bytes], shingle: int) -> np.ndarray:
    """64-bit SimHash of each text's lower-case word shingles, as signed numbers; 0 without words."""
    hashes: list[int] = []
    sizes = []
    for text in texts:
        words = text.translate(LOWER).split()
        plain = b" ".join(words)
        ends = np.cumsum([len(w) + 1 for w in words]).tolist() if words else []
        starts = [0, *ends[:-1]]
        before = len(hashes)
        if len(words) <= shingle:
            hashes += [xxhash.xxh64_intdigest(plain, SEED)] if words else []
        else:
            hashes += [xxhash.xxh64_intdigest(plain[a:b - 1], SEED) for a, b in zip(starts, ends[shingle - 1:])]
        sizes.append(len(hashes) - before)
    row = np.repeat(np.arange(len(texts)) * 256, sizes)
    parts = np.array(hashes, ">u8").view(np.uint8).reshape(-1, 8)
    found = np.zeros((len(texts), 8), np.uint8)
    for k in range(8):
        ones = np.bincount(row + parts[:, k], minlength=len(texts) * 256).reshape(-1, 256) @ _BITS
        found[:, k] = np.packbits(2 * ones > np.array(sizes)[:, None], axis=1)[:, 0]
    return found.view(">i8")[:, 0].astype(np.int64)


def add_fingerprint(docs: DataFrame, text: str = "text", shingle: int = 3) -> DataFrame:
    """``docs`` with the bigint column ``fingerprint``; a null text has fingerprint 0, as one without words."""
    return add_columns(docs, text, T.StructType([T.StructField("fingerprint", T.LongType())]),
                       lambda: lambda texts: [fingerprints(texts, shingle)])


def _roots(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``parent`` (each node's root, the smallest of its group) after linking a and b."""
    while True:
        a, b = parent[a], parent[b]
        open_ = a != b
        if not open_.any():
            return parent
        a, b = a[open_], b[open_]
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while (parent[parent] != parent).any():
            parent = parent[parent]


def join_tries(values: np.ndarray, starts: np.ndarray, depth: int, distance: int) -> np.ndarray:
    """For each of the sorted ``values``, the first value of its group of links.

    ``starts`` are the first positions of the tries, whose values agree above their lowest ``depth`` bits.
    """
    parent = np.arange(len(values))
    ends = np.append(starts[1:], len(values))
    large = ends - starts > 1
    start = np.stack([starts, ends, starts, ends, np.zeros(len(starts), np.int64)])[:, large]
    ones: dict[int, np.ndarray] = {}
    stack = [(depth, start[:, k:k + _PAIRS]) for k in range(0, start.shape[1], _PAIRS)]
    close_to_previous = np.zeros(len(values), bool)
    found: list[np.ndarray] = []
    while stack:
        level, (a, a_end, b, b_end, differing) = stack.pop()
        single = (a_end - a == 1) & (b_end - b == 1)
        sure = differing + level <= distance  # whatever follows, all of both nodes are close
        near = np.where(single, np.bitwise_count(values[a] ^ values[b]) <= distance, sure)
        found.append(np.stack([a[near], b[near]]))
        for first, end in ((a[near], a_end[near]), (b[near], b_end[near])):
            while len(first):
                first, end = first[first + 1 < end] + 1, end[first + 1 < end]
                close_to_previous[first] = True
        if sum(x.shape[1] for x in found) > max(_PAIRS, len(values)):  # merged rarely, as this takes a pass over all values
            parent, found = _roots(parent, *np.concatenate(found, 1)), []
        go_on = ~single & ~near
        if not go_on.any():
            continue
        a, a_end, b, b_end, differing = (v[go_on] for v in (a, a_end, b, b_end, differing))
        bit = level - 1
        if bit not in ones:
            ones[bit] = np.append(0, np.cumsum((values >> np.uint64(bit)) & np.uint64(1))).astype(np.int64)
        a_mid, b_mid = a_end - (ones[bit][a_end] - ones[bit][a]), b_end - (ones[bit][b_end] - ones[bit][b])
        itself = a == b
        pairs = np.concatenate([
            np.stack([a, a_mid, b, b_mid, differing]), np.stack([a_mid, a_end, b_mid, b_end, differing]),
            np.stack([a, a_mid, b_mid, b_end, differing + 1]),
            np.stack([a_mid, a_end, b, b_mid, differing + 1])[:, ~itself]], 1)
        filled = (pairs[1] > pairs[0]) & (pairs[3] > pairs[2]) & (pairs[4] <= distance)
        filled &= (pairs[0] != pairs[2]) | (pairs[1] - pairs[0] > 1)
        pairs = pairs[:, filled]
        stack += [(bit, pairs[:, k:k + _PAIRS]) for k in range(0, pairs.shape[1], _PAIRS)]
    inner = np.flatnonzero(close_to_previous)
    return _roots(parent, *np.concatenate([np.stack([inner - 1, inner]), *found], 1))


def links(marks: DataFrame, distance: int) -> DataFrame:
    """Pairs (a, b) of distinct ``fingerprint`` values that connect all that differ in at most ``distance`` bits."""
    blocks = distance + 1
    edges = np.linspace(0, 64, blocks + 1).astype(int).tolist()
    turn = lambda k: F.col("fingerprint") if not edges[k] else F.shiftleft("fingerprint", edges[k]).bitwiseOR(F.shiftrightunsigned("fingerprint", 64 - edges[k]))
    turned = marks.select(F.explode(F.array(*(F.struct(F.lit(k).alias("block"), turn(k).alias("turned")) for k in range(blocks)))).alias("x")).select("x.*")
    width = min(b - a for a, b in zip(edges, edges[1:]))

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [(b.column(0).to_numpy(), b.column(1).to_numpy()) for b in batches]
        if not parts:
            return
        block, values = (np.concatenate(x) for x in zip(*parts))
        values = values.astype(np.uint64)
        for k in range(blocks):
            here = np.sort(values[block == k])
            if len(here) < 2:
                continue
            top = here >> np.uint64(64 - width)
            starts = np.flatnonzero(np.append(True, top[1:] != top[:-1]))
            root = join_tries(here, starts, 64 - width, distance)
            linked = np.flatnonzero(root != np.arange(len(here)))
            back = lambda v: ((v >> np.uint64(edges[k])) | (v << np.uint64(64 - edges[k])) if edges[k] else v).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(back(here[linked])), pa.array(back(here[root[linked]]))], names=["a", "b"])

    return (turned.repartition("block", F.shiftrightunsigned("turned", 64 - width))
            .mapInArrow(join, "a bigint, b bigint"))


def group_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text: str = "text", shingle: int = 3,
                          distance: int = 3) -> DataFrame:
    """For every row ``id_column``, ``fingerprint`` and ``component_id``, the smallest id in reach over links.

    Documents are linked when their fingerprints differ in at most ``distance``
    bits; texts without words have fingerprint 0 and are linked like others.
    Rows without an id belong to a group but never name it.
    """
    marks = written(add_fingerprint(docs.select(id_column, text), text, shingle).select(F.col(id_column).alias("id"), "fingerprint"), "fingerprints")
    distinct = written(marks.groupBy("fingerprint").agg(F.min("id").alias("smallest")), "distinct-fingerprints")
    roots = components(links(distinct, distance))
    rooted = distinct.join(roots, F.col("node") == F.col("fingerprint"), "left").select("fingerprint", "smallest", F.coalesce("root", "fingerprint").alias("root"))
    named = rooted.join(rooted.groupBy("root").agg(F.min("smallest").alias("component_id")), "root").select("fingerprint", "component_id")
    return marks.join(named, "fingerprint").select(F.col("id").alias(id_column), "fingerprint", "component_id")
