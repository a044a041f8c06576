"""Removal of passages that repeat an earlier text, byte by byte, over a table of any size.

A byte goes if it lies in a string of ``length`` bytes that also starts earlier:
in a document with a smaller id, or before in the same one. Suffixes are not
sorted one by one, which would move many times the text. Instead

1. each text is sampled: of all grams in any ``length`` bytes, the one with the
   smallest hash is an anchor, so equal strings have equal anchors;
2. anchors met more than once are found by their hash;
3. only around those are the strings themselves compared: the text that an
   anchor stands for (its block) goes to the anchor's bucket, where all strings
   in it are ordered by position and every one but the first is marked;
4. what is marked is cut out of the text.

Copies of a whole text are settled by its digest, and equal blocks that meet in
one task are settled there, so a passage that many documents share is sent once
per task. The blocks at the edges of such a passage differ from text to text. An
anchor with many different blocks is crowded: its strings are sent one by one, as
hashes, each to the bucket of its own hash, so they spread over all buckets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partpulse.llm.texts import CHUNK_BYTES, SpanHasher, grouped, joined, mix, portions
from partpulse.shipping import ship_package
from partpulse.sources.tables import written

#: Text whose anchors meet in one bucket.
BUCKET_BYTES = 8 << 20
#: An anchor with more different blocks than this is crowded. A bucket of text has up to 300,000 blocks.
CROWDED = 8_192
#: Strings of crowded anchors that a task holds before it sends them on.
HELD_STRINGS = 1 << 20
_LAST = (1 << 63) - 1


def _sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """The smallest or largest of every ``width`` neighbours."""
    size = 1
    while size * 2 <= width:
        values = pick(values[:-size], values[size:])
        size *= 2
    return pick(values[:size - width], values[width - size:]) if size < width else values


def anchors(texts: list[bytes], length: int) -> tuple:
    """Grams and positions of all anchors, in one array of the ``texts``; with the array, the texts' starts, for
    each string of ``length`` bytes its anchor's gram (0 where a string would reach into the next text), and the
    array's hasher."""
    data, offsets = joined(texts)
    gram = length // 2 + 2
    width = length - gram + 1
    hasher = SpanHasher(data)
    if len(data) < length:
        nothing = np.zeros(0, np.uint64)
        return nothing, nothing.astype(np.int64), data, offsets, nothing, hasher
    start = np.arange(len(data) - gram + 1)
    hashes = hasher(start, start + gram) | np.uint64(1)
    smallest = _sliding(hashes, width, np.minimum)
    ends = np.repeat(offsets[1:] - 1, np.diff(offsets))[:len(smallest)]
    smallest = np.where(start[:len(smallest)] + length <= ends, smallest, np.uint64(0))
    padded = np.concatenate([np.zeros(width - 1, np.uint64), smallest, np.zeros(width - 1, np.uint64)])
    chosen = np.flatnonzero(_sliding(padded, width, np.maximum) == hashes)
    return hashes[chosen], chosen, data, offsets, smallest, hasher


def _blocks(smallest: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The gram of each block, and where its first string starts and the next block's would."""
    edges = np.flatnonzero(np.diff(smallest, prepend=np.uint64(0), append=np.uint64(0)))
    first, last = edges[:-1], edges[1:]
    inside = smallest[first] != 0 if len(first) else np.zeros(0, bool)
    return smallest[first[inside]], first[inside], last[inside]


def _positions(first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """``count`` positions from each ``first`` on."""
    return np.repeat(first - (np.cumsum(count) - count), count) + np.arange(count.sum())


def _first_of_each(strings: np.ndarray, place: np.ndarray, key: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Whether a string is the earliest of its equals."""
    order = np.lexsort((start, key, place))
    found = np.zeros(len(strings), bool)
    found[order[np.unique(strings[order], return_index=True)[1]]] = True
    return found


def _runs(place: np.ndarray, key: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, ...]:
    """Strings that start next to each other in one text as one run: place, key, first start and number."""
    order = np.lexsort((start, key, place))
    place, key, start = place[order], key[order], start[order]
    new = np.flatnonzero(np.append(True, (np.diff(start) != 1) | (np.diff(key) != 0) | (np.diff(place) != 0))) if len(start) else order
    return place[new], key[new], start[new], np.diff(np.append(new, len(start)))


def _bucket(grams: np.ndarray, buckets: int) -> np.ndarray:
    return (mix(grams + np.uint64(7)) % np.uint64(buckets)).astype(np.int64)


def _sent(bucket: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """One row per bucket, each column's values for it packed into a binary."""
    order = np.argsort(bucket, kind="stable")
    first = np.flatnonzero(np.append(True, np.diff(bucket[order]) != 0)) if len(order) else order
    names = ["bucket", *columns]
    packed = [pa.array([part.tobytes() for part in np.split(values[order], first[1:])] if len(order) else [], pa.binary()) for values in columns.values()]
    return pa.RecordBatch.from_arrays([pa.array(bucket[order][first], pa.int64()), *packed], names=names)


def _received(table: pa.Table, name: str, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(table[name].to_pylist()), kind)


def repeated_grams(texts: DataFrame, length: int, buckets: int, most: int) -> DataFrame:
    """For each text ``key`` with anchors that occur more than once anywhere, their ``grams``. Each crowded gram is
    also in ``crowded`` of one of its texts."""
    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            once = np.sort(np.unique(batch.column("key").to_numpy(), return_index=True)[1])  # copies of a text count once
            batch = batch.take(pa.array(once))
            values, keys = batch.column("body").cast(pa.binary()), batch.column("key").to_numpy()
            found, owner, blocks, contents = [], [], [], []
            for start, end in grouped(batch.column("size").to_pylist()):
                gram, at, _, offsets, smallest, hasher = anchors(values[start:end].to_pylist(), length)
                found.append(gram)
                owner.append(keys[start:end][np.searchsorted(offsets, at, "right") - 1])
                gram, first, last = _blocks(smallest)
                blocks.append(gram)
                contents.append(hasher(first, last + length - 1))
            gram, owner = np.concatenate(found), np.concatenate(owner)
            different, at, back, count = np.unique(gram, return_index=True, return_inverse=True, return_counts=True)
            again = count[back] > 1  # known to repeat: these need no answer, but one of them tells the others
            block = np.concatenate(blocks)[np.unique(np.concatenate(contents), return_index=True)[1]]
            sent = np.minimum(np.bincount(np.searchsorted(different, block), minlength=len(different)), 0xFFFF).astype(np.uint16)
            yield _sent(_bucket(different, buckets), gram=different, key=owner[at], blocks=sent)
            yield _sent(np.full(again.sum(), -1 - int(keys[0] & 0xFFFFFFFF)), gram=gram[again], key=owner[again], blocks=np.zeros(again.sum(), np.uint16))

    def compare(table: pa.Table) -> pa.Table:
        gram, key = _received(table, "gram", np.uint64), _received(table, "key", np.int64)
        crowded = np.zeros(0, np.int64)
        if table["bucket"][0].as_py() >= 0:
            _, at, back = np.unique(gram, return_index=True, return_inverse=True)
            crowded = at[np.bincount(back, _received(table, "blocks", np.uint16)) > most]
            crowded_gram, crowded_key = gram[crowded], key[crowded]
            once = np.unique(mix(gram) + key.astype(np.uint64), return_index=True)[1]
            gram, key = gram[once], key[once]
            _, back, count = np.unique(gram, return_inverse=True, return_counts=True)
            gram, key = np.append(gram[count[back] > 1], crowded_gram), np.append(key[count[back] > 1], crowded_key)
        return pa.table({"key": key, "gram": gram.astype(np.int64), "crowded": np.arange(len(gram)) >= len(gram) - len(crowded)})

    return (texts.select("key", "body", "size").mapInArrow(collect, "bucket long, gram binary, key binary, blocks binary")
            .groupBy("bucket").applyInArrow(compare, "key long, gram long, crowded boolean")
            .groupBy("key").agg(F.collect_set("gram").alias("grams"), F.collect_list(F.when(F.col("crowded"), F.col("gram"))).alias("crowded")))


def repeated_strings(texts: DataFrame, length: int, buckets: int, crowded: np.ndarray) -> DataFrame:
    """Byte ranges (``start``, ``end``) covered by strings that also start earlier, of the texts with ``place`` and
    ``key``. ``texts`` has the ``grams`` to look at and is ordered by both; ``crowded`` has the crowded ones, sorted."""
    known = texts.sparkSession.sparkContext.broadcast(crowded)

    def settled(place: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
        rows = _sent(np.full(len(place), -1 - int(place[0] & 0xFFFF) if len(place) else -1), place=place, **columns)
        return pa.RecordBatch.from_arrays([*rows.columns, pa.nulls(rows.num_rows, pa.binary())], names=[*rows.schema.names, "body"])

    def one_by_one(held: list[tuple]) -> Iterator[pa.RecordBatch]:
        strings, place, key, start = (np.concatenate(x) for x in zip(*held))
        earliest = _first_of_each(strings, place, key, start)
        later = ~earliest
        yield settled(**dict(zip(("place", "key", "start", "count"), _runs(place[later], key[later], start[later]))))
        strings = strings[earliest]
        rows = _sent(buckets + _bucket(strings, buckets), place=place[earliest], key=key[earliest], start=start[earliest], body=strings)
        yield pa.RecordBatch.from_arrays([*rows.columns[:4], pa.nulls(rows.num_rows, pa.binary()), rows.columns[4]], names=["bucket", "place", "key", "start", "count", "body"])

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            values, grams = batch.column("body").cast(pa.binary()), batch.column("grams")
            places, keys = batch.column("place").to_numpy(), batch.column("key").to_numpy()
            found: list[tuple] = []
            held: list[tuple] = []
            for start, end in grouped(batch.column("size").to_pylist()):
                _, _, data, offsets, smallest, hasher = anchors(values[start:end].to_pylist(), length)
                if not len(smallest):
                    continue
                wanted = np.unique(grams[start:end].flatten().to_numpy().astype(np.uint64))
                gram, first, last = _blocks(smallest)
                keep = np.isin(gram, wanted)
                single = keep & np.isin(gram, known.value)
                if single.any():
                    at = _positions(first[single], (last - first)[single])
                    text = np.searchsorted(offsets, at, "right") - 1
                    held.append((hasher(at, at + length), places[start:end][text], keys[start:end][text], at - offsets[text]))
                    if sum(len(x[0]) for x in held) > HELD_STRINGS:
                        yield from one_by_one(held)
                        held = []
                keep &= ~single
                first, last, gram = first[keep], last[keep], gram[keep]
                text = np.searchsorted(offsets, first, "right") - 1
                content = hasher(first, last + length - 1)
                body = data.tobytes()
                found.append((gram, places[start:end][text], keys[start:end][text], first - offsets[text], last - first, content,
                              [body[a:b] for a, b in zip(first.tolist(), (last + length - 1).tolist())]))
            if held:
                yield from one_by_one(held)
            if not found:
                continue
            gram, place, key, start, count, content = (np.concatenate([x[k] for x in found]) for k in range(6))
            body = [y for x in found for y in x[6]]
            order = np.lexsort((start, key, place))
            earliest = order[np.sort(np.unique(content[order], return_index=True)[1])]
            later = np.ones(len(gram), bool)
            later[earliest] = False
            bucket = _bucket(gram, buckets)
            by_bucket = earliest[np.argsort(bucket[earliest], kind="stable")]
            sent = _sent(bucket[by_bucket], place=place[by_bucket], key=key[by_bucket], start=start[by_bucket], count=count[by_bucket])
            ends = np.cumsum([len(x) // 8 for x in sent.column("place").to_pylist()]).tolist()
            texts_sent = [b"".join(map(body.__getitem__, by_bucket[a:b].tolist())) for a, b in zip([0, *ends[:-1]], ends)]
            yield pa.RecordBatch.from_arrays([*sent.columns, pa.array(texts_sent, pa.binary())], names=[*sent.schema.names, "body"])
            yield settled(place=place[later], key=key[later], start=start[later], count=count[later])

    def compare(table: pa.Table) -> pa.Table:
        bucket = table["bucket"][0].as_py()
        place, key, start = (_received(table, name, np.int64) for name in ("place", "key", "start"))
        if bucket >= buckets:
            later = ~_first_of_each(_received(table, "body", np.uint64), place, key, start)
            place, key, start, count = _runs(place[later], key[later], start[later])
        else:
            count = _received(table, "count", np.int64)
        if 0 <= bucket < buckets:
            body = b"".join(table["body"].to_pylist())
            ends = np.cumsum(count + length - 1)
            begins = ends - (count + length - 1)
            order = np.lexsort((start, key, place))
            place, key, start, count, begins = (x[order] for x in (place, key, start, count, begins))
            strings = []
            for a, b in grouped((count + length - 1).tolist(), CHUNK_BYTES):
                data = np.frombuffer(b"".join(body[x:x + n] for x, n in zip(begins[a:b].tolist(), (count[a:b] + length - 1).tolist())), np.uint8)
                shift = np.cumsum(count[a:b] + length - 1) - (count[a:b] + length - 1)
                at = _positions(shift, count[a:b])
                strings.append(SpanHasher(data)(at, at + length))
            strings = np.concatenate(strings)
            repeated = np.ones(len(strings), np.int8)
            repeated[np.unique(strings, return_index=True)[1]] = 0
            run = np.repeat(np.arange(len(count)), count)
            marked = np.flatnonzero(repeated)
            new = np.flatnonzero(np.append(True, (np.diff(marked) != 1) | (np.diff(run[marked]) != 0))) if len(marked) else marked
            first, last = marked[new], marked[np.append(new[1:] - 1, len(marked) - 1)] if len(marked) else marked
            inside = start[run[first]] - (np.cumsum(count) - count)[run[first]]
            place, key, start, count = place[run[first]], key[run[first]], inside + first, last - first + 1
        return pa.table({"place": place, "key": key, "start": start, "end": start + count + length - 1})

    return (texts.select("place", "key", "body", "size", "grams").mapInArrow(blocks, "bucket long, place binary, key binary, start binary, count binary, body binary")
            .groupBy("bucket").applyInArrow(compare, "place long, key long, start long, end long"))


def cut(text: bytes, ranges: list[tuple[int, int]]) -> tuple[bytes, int]:
    """The text without the ranges, and the number of separate runs removed."""
    kept, end, spans = [], 0, 0
    for a, b in sorted(ranges):
        if a > end or not spans:
            kept.append(text[end:a])
            spans += 1
        end = max(end, b)
    return b"".join([*kept, text[end:]]), spans


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", text: str = "text", length: int = 100,
                   with_text: bool = False) -> DataFrame:
    """For every row ``id_column``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept_sha256``, with ``kept_text`` on request.

    A null text is empty. Rows without an id come after all others; rows
    repeated with their id count as one. What remains is decoded with
    replacement where a cut splits a character. Ids are integers.
    """
    ship_package(docs.sparkSession)
    body = F.coalesce(F.col(text), F.lit("")).alias("body")
    place = F.coalesce(F.col(id_column), F.lit(_LAST)).cast("long").alias("place")
    source = docs.select(F.col(id_column).alias("id"), place, body).withColumn("digest", F.unhex(F.sha2("body", 256)))
    rows = written(source.select("id", "place", "digest", F.octet_length("body").cast("long").alias("n_bytes")), "text-digests")
    buckets = -(-(rows.agg(F.sum("n_bytes")).first()[0] or 0) // BUCKET_BYTES) or 1
    sized = lambda texts: texts.withColumns({"size": F.octet_length("body"), "key": F.xxhash64("digest")})
    first = written(rows.groupBy("digest").agg(F.min("place").alias("place")).withColumn("key", F.xxhash64("digest")), "distinct-texts")
    grams = written(repeated_grams(sized(source), length, buckets, CROWDED).join(first.select("key", "digest"), "key").drop("key"), "repeated-grams")
    crowded = np.sort(np.array([r.gram & (1 << 64) - 1 for r in grams.select(F.explode("crowded").alias("gram")).collect()], np.uint64))
    distinct = sized(source.groupBy("digest").agg(F.min("place").alias("place"), F.first("body").alias("body")))
    ranges = written(repeated_strings(distinct.join(grams.drop("crowded"), "digest"), length, buckets, crowded), "repeated-strings")
    merged = ranges.join(first, ["place", "key"]).groupBy("digest").agg(F.collect_list(F.struct("start", "end")).alias("ranges"))
    return _cut_all(rows, first, distinct.join(merged, "digest"), id_column, length, with_text)


def _cut_all(rows: DataFrame, first: DataFrame, changed: DataFrame, id_column: str, length: int, with_text: bool) -> DataFrame:
    fields = [("digest", "binary"), ("n_removed", "long"), ("n_spans", "long"), ("kept_sha256", "string")]
    fields += [("kept_text", "string")] * with_text

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for digest, value, parts in zip(batch.column("digest").to_pylist(), batch.column("body").cast(pa.binary()), batch.column("ranges").to_pylist()):
                value = value.as_py()
                kept, spans = cut(value, [(x["start"], x["end"]) for x in parts])
                found.append((digest, len(value) - len(kept), spans, hashlib.sha256(kept).hexdigest(), kept.decode("utf-8", "replace"))[:len(fields)])
            yield pa.RecordBatch.from_pylist([dict(zip((n for n, _ in fields), x)) for x in found], pa.schema([(n, {"binary": pa.binary(), "long": pa.int64(), "string": pa.string()}[k]) for n, k in fields]))

    changed = changed.select("digest", "body", "ranges").mapInArrow(apply, ", ".join(f"{n} {k}" for n, k in fields))
    joined_rows = rows.join(first.select("digest", F.col("place").alias("first_of_text")), "digest").join(changed, "digest", "left")
    copy = (F.col("place") != F.col("first_of_text")) & (F.col("n_bytes") >= length)
    columns = [F.col("id").alias(id_column), "n_bytes",
               F.when(copy, F.col("n_bytes")).otherwise(F.coalesce("n_removed", F.lit(0))).alias("n_removed"),
               F.when(copy, 1).otherwise(F.coalesce("n_spans", F.lit(0))).cast("long").alias("n_spans"),
               F.when(copy, F.sha2(F.lit(""), 256)).otherwise(F.coalesce("kept_sha256", F.lower(F.hex("digest")))).alias("kept_sha256")]
    return joined_rows.select(*columns, *([F.when(copy, F.lit("")).otherwise(F.col("kept_text")).alias("kept_text")] * with_text))
