"""Texts as byte arrays: word boundaries and hashes for a whole Arrow batch at once,
and the step that adds computed columns to a table of documents."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from partpulse.shipping import ship_package

#: Texts are worked on in groups of about this many bytes, which bounds the arrays of a task.
CHUNK_BYTES = 1 << 20
#: What a task finds in about so many bytes of text is sent on together.
PORTION_BYTES = 12 << 20

_MASK = (1 << 64) - 1
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(11).integers(1, _MASK, 256, dtype=np.uint64, endpoint=True)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]

#: Bytes of words: digits, letters and everything beyond ASCII.
WORD_BYTES = np.zeros(256, bool)
WORD_BYTES[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
#: A-Z in lower case; other bytes stay.
LOWER = bytes(b + 32 if 0x41 <= b <= 0x5A else b for b in range(256))
#: As LOWER, with every byte that is in no word as a space.
LOWER_WORDS = bytes(LOWER[b] if WORD_BYTES[b] else 0x20 for b in range(256))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit hashes over all bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class SpanHasher:
    """64-bit hashes of any spans of one byte array, equal for equal bytes anywhere."""

    def __init__(self, data: np.ndarray):
        n = len(data) + 1
        if len(_powers[0]) < n:
            for k, base in enumerate((_BASE, _BASE_INVERSE)):
                steps = np.full(n, base, np.uint64)
                steps[0] = 1
                _powers[k] = np.multiply.accumulate(steps)
        self._sums = np.zeros(n, np.uint64)
        np.cumsum(_BYTE_VALUES[data] * _powers[0][:n - 1], out=self._sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * _powers[1][starts])


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """What SpanHasher gives for ascending spans that do not overlap, in memory for CHUNK_BYTES at a time."""
    if len(data) <= CHUNK_BYTES:
        return SpanHasher(data)(starts, ends)
    found = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        first = int(starts[at])
        stop = int(np.searchsorted(ends, first + CHUNK_BYTES, "right"))
        if stop > at:
            found[at:stop] = SpanHasher(data[first:first + CHUNK_BYTES])(starts[at:stop] - first, ends[at:stop] - first)
        else:
            stop, total = at + 1, 0
            for start in range(first, int(ends[at]), CHUNK_BYTES):
                part = SpanHasher(data[start:min(start + CHUNK_BYTES, int(ends[at]))])
                total += int(part._sums[-1]) * pow(_BASE, start - first, 1 << 64)
            found[at] = mix(np.array([total & _MASK], np.uint64))[0]
        at = stop
    return found


def joined(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All texts in one array, a line feed after each, and where each starts (with the end of all)."""
    starts = np.zeros(len(texts) + 1, np.int64)
    np.cumsum([len(t) + 1 for t in texts], out=starts[1:])
    return np.frombuffer(b"\n".join([*texts, b""]), np.uint8), starts


def runs(kinds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of maximal runs of one non-zero kind."""
    edges = np.flatnonzero(np.diff(kinds, prepend=0, append=0))
    starts = edges[:-1]
    inside = kinds[starts] != 0 if len(starts) else np.zeros(0, bool)
    return starts[inside], edges[1:][inside]


def grouped(sizes: list[int], most: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive rows of about ``most`` bytes; a larger row is a range of its own."""
    start = total = 0
    for i, size in enumerate(sizes):
        if i > start and total + size > most:
            yield start, i
            start, total = i, 0
        total += size
    if len(sizes) > start:
        yield start, len(sizes)


def portions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about PORTION_BYTES, by their column ``size``, which bounds a task's memory."""
    for batch in batches:
        for start, end in grouped(batch.column("size").to_pylist(), PORTION_BYTES):
            yield batch.slice(start, end - start)


def add_columns(docs: DataFrame, text: str, fields: T.StructType,
                make: Callable[[], Callable[[list[bytes]], list]], most: int = CHUNK_BYTES) -> DataFrame:
    """``docs`` with columns computed from the UTF-8 bytes of each text (null: empty).

    ``make`` runs once per task and returns the function from the texts of a
    group of rows (of about ``most`` bytes) to one list or array per field. Existing columns named as a
    new one are replaced; all others pass through unchanged.
    """
    ship_package(docs.sparkSession)
    source = docs.select("*", docs[text].alias("_text_in")) if text in fields.names else docs
    read = "_text_in" if text in fields.names else text
    source = source.drop(*fields.names)
    kept = [f for f in source.schema.fields if f.name != "_text_in"]
    schema = T.StructType([*kept, *fields.fields])
    kinds = [_arrow_type(f.dataType) for f in fields]
    names, positions = schema.names, [source.columns.index(f.name) for f in kept]
    at = [c.lower() for c in source.columns].index(read.lower())

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = make()
        for batch in batches:
            values = batch.column(at).cast(pa.binary())
            sizes = np.diff(np.frombuffer(values.buffers()[1], np.int32)[values.offset:values.offset + len(values) + 1]).tolist() if len(values) else []
            for start, end in grouped(sizes, most):
                texts = [x or b"" for x in values[start:end].to_pylist()]
                found = [x if isinstance(x, pa.Array) else pa.array(x, kind) for x, kind in zip(function(texts), kinds, strict=True)]
                part = batch.slice(start, end - start)
                yield pa.RecordBatch.from_arrays([*(part.column(i) for i in positions), *found], names=names)

    return source.mapInArrow(compute, schema)


def _arrow_type(kind: T.DataType) -> pa.DataType:
    if isinstance(kind, T.ArrayType):
        return pa.list_(_arrow_type(kind.elementType))
    if isinstance(kind, T.StructType):
        return pa.struct([(f.name, _arrow_type(f.dataType)) for f in kind])
    return {"string": pa.string(), "long": pa.int64(), "integer": pa.int32(), "double": pa.float64(),
            "boolean": pa.bool_(), "binary": pa.binary()}[kind.typeName()]
