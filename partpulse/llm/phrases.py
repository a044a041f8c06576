"""Phrases of two to five words that occur together more often than their parts suggest.

Every place where a word starts is a suffix of its text, cut at the end of its
sentence or after five words. Only suffixes whose two leading words are frequent
as a pair can start a frequent phrase, so pairs are counted first and all other
suffixes are abandoned where they are read. The rest is routed by leading words and
sorted there with a multikey three-way quicksort: the pointers of a partition are
split by one word into less, equal and greater; equal ones go on with their next
word. The size of an equal partition is the count of its phrase. Partitions
smaller than the least count are abandoned, whatever they hold.

Equal suffixes are added up before they move. Suffixes that start with a very frequent
phrase would meet in one task, so these are routed by one word more, and the
phrase itself is counted where it is read. Words are told apart by 64-bit hashes.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from partpulse.llm.texts import LOWER, PORTION_BYTES, joined, mix, runs, word_hashes
from partpulse.shipping import ship_package
from partpulse.sources.tables import written

LONGEST = 5
#: Phrases whose suffixes are routed by one word more, at most, and the number of texts that show which these are.
#: Which they are changes how suffixes travel, never a count.
SPREAD = 20_000
SAMPLED_TEXTS = 500
#: Text whose suffixes meet in one partition, and the least number of partitions, which keeps small collections spread out.
PARTITION_BYTES = 32 << 20
LEAST_PARTITIONS = 16
#: Bits of the tables that tell which words and pairs may be frequent. More frequent ones than bits make them useless, never wrong.
TABLE_BITS = 26

_SEPARATOR = re.compile(rb"[.,;:!?\x0A-\x0D]")
_ENDS_PIECE = np.zeros(256, bool)
_ENDS_PIECE[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_IN_WORD = ~_ENDS_PIECE
_IN_WORD[[0x20, 0x09]] = False
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


@lru_cache(maxsize=10_000)
def _language_key(lang: str) -> int:
    return int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=8).digest())


def _portions(batches: Iterator[pa.RecordBatch], most: int = PORTION_BYTES) -> Iterator[tuple[list[str], list[bytes]]]:
    """Texts with their languages, about ``most`` bytes at a time. Longer texts are cut where no phrase can stand."""
    langs, texts, size = [], [], 0
    for batch in batches:
        for lang, body in zip(batch.column("lang").to_pylist(), batch.column("body").cast(pa.binary())):
            text, start = body.as_py(), 0
            while start < len(text):
                cut = _SEPARATOR.search(text, start + most) if len(text) - start > most else None
                end = cut.end() if cut else len(text)
                langs.append(lang)
                texts.append(text[start:end])
                size += end - start
                start = end
                if size >= most:
                    yield langs, texts
                    langs, texts, size = [], [], 0
    if texts:
        yield langs, texts


class _Words:
    """The words of some texts: ``key`` (of language and word), and whether each is ``followed`` by the next in its sentence."""

    def __init__(self, langs: list[str], texts: list[bytes]):
        self.data, offsets = joined([t.translate(LOWER) for t in texts])
        self.starts, self.ends = runs(_IN_WORD[self.data].astype(np.int8))
        self.text = np.searchsorted(offsets, self.starts, "right") - 1
        lang = np.array([_language_key(x) for x in langs], np.uint64)
        self.key = mix(word_hashes(self.data, self.starts, self.ends) + lang[self.text]) | np.uint64(1)
        piece = np.searchsorted(np.flatnonzero(_ENDS_PIECE[self.data]), self.starts)
        self.followed = np.append(piece[1:] == piece[:-1], False)[:len(piece)]


def _longer(prefix: np.ndarray, word: np.ndarray) -> np.ndarray:
    """The hash of a phrase with one word more."""
    return mix(prefix * _FACTOR + word)


def count_words(texts: DataFrame, min_count: int) -> DataFrame:
    """``lang``, ``word``, ``key`` and ``n`` of words with ``min_count``, and each language's count of all words, where ``word`` is null."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for langs, group in _portions(batches):
            found = _Words(langs, group)
            key, first, n = np.unique(found.key, return_index=True, return_counts=True)
            data = found.data.tobytes()
            words = [data[a:b] for a, b in zip(found.starts[first].tolist(), found.ends[first].tolist())]
            names = pa.array(langs)
            yield pa.RecordBatch.from_arrays([names.take(pa.array(found.text[first])), pa.array(words, pa.binary()).cast(pa.string()), pa.array(key.view(np.int64)), pa.array(n)],
                                             names=["lang", "word", "key", "n"])
            all_words = np.bincount(found.text, minlength=len(langs))
            yield pa.RecordBatch.from_arrays([names, pa.nulls(len(langs), pa.string()), pa.array(np.zeros(len(langs), np.int64)), pa.array(all_words)], names=["lang", "word", "key", "n"])

    counted = texts.mapInArrow(count, "lang string, word string, key long, n long").groupBy("lang", "word", "key").agg(F.sum("n").alias("n"))
    return counted.where(F.col("word").isNull() | (F.col("n") >= min_count))


def bit_table(keys: DataFrame) -> np.ndarray:
    """2 ** TABLE_BITS bits; those that the highest bits of the column ``key`` number are set."""
    bit = F.shiftrightunsigned("key", 64 - TABLE_BITS) + 1
    table = np.zeros(1 << TABLE_BITS - 3, np.uint8)
    for r in keys.groupBy(F.bitmap_bucket_number(bit).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits")).collect():
        part = np.frombuffer(r.bits, np.uint8)[:len(table)]
        table[(r.part - 1) * 4096:][:len(part)] = part
    return table


def _maybe(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    bit = (keys >> np.uint64(65 - (8 * len(table)).bit_length())).astype(np.int64)
    return (table[bit >> 3] >> (bit & 7).astype(np.uint8)) & 1 == 1


def _dealt(part: np.ndarray, columns: dict[str, np.ndarray]) -> pa.RecordBatch:
    """One row for each part, with the bytes of its values."""
    order = np.argsort(part, kind="stable")
    edges = np.flatnonzero(np.diff(part[order], prepend=-1))
    packed = [pa.array([x.tobytes() for x in np.split(values[order], edges[1:])] if len(edges) else [], pa.binary()) for values in columns.values()]
    return pa.RecordBatch.from_arrays([pa.array(part[order][edges]), *packed], names=["part", *columns])


def _unpacked(table: pa.Table, column: str, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(table[column].to_pylist()), kind)


def frequent_pairs(texts: DataFrame, words, partitions: int, min_count: int) -> DataFrame:
    """``key`` of neighbours that occur ``min_count`` times. ``words``: the table of frequent words, as sent to all tasks."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for langs, group in _portions(batches):
            found = _Words(langs, group)
            frequent = _maybe(words.value, found.key)
            at = np.flatnonzero(found.followed[:-1] & frequent[:-1] & frequent[1:])
            pair, n = np.unique(_longer(found.key[at], found.key[at + 1]), return_counts=True)
            yield _dealt((pair % np.uint64(partitions)).astype(np.int64), {"pairs": pair, "counts": n.astype(np.uint32)})

    def add_up(table: pa.Table) -> pa.Table:
        pair, back = np.unique(_unpacked(table, "pairs", np.uint64), return_inverse=True)
        total = np.bincount(back, _unpacked(table, "counts", np.uint32))
        return pa.table({"key": pair[total >= min_count].view(np.int64)})

    return texts.mapInArrow(read, "part long, pairs binary, counts binary").groupBy("part").applyInArrow(add_up, "key long")


def spread_phrases(texts: DataFrame, total: int) -> np.ndarray:
    """Hashes of the phrases of two to four words that are the most frequent in a sample of texts.

    A text is in the sample with a chance in proportion to its bytes. With a phrase, its first words are among them."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for langs, group in _portions(batches):
            found = _Words(langs, group)
            at, phrase = np.arange(len(found.key)), found.key
            for length in range(2, LONGEST):
                goes_on = found.followed[at + length - 2]
                at, phrase = at[goes_on], phrase[goes_on]
                phrase = _longer(phrase, found.key[at + length - 1])
                value, n = np.unique(phrase, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(n), length)), pa.array(value.view(np.int64)), pa.array(n)], names=["length", "value", "n"])

    sample = texts.where(F.rand(7) * total < F.octet_length("body") * SAMPLED_TEXTS)
    counted = sample.mapInArrow(count, "length long, value long, n long").groupBy("length", "value").agg(F.sum("n").alias("n")).where("n > 1")
    top = counted.orderBy(F.desc("n"), "length", "value").limit(SPREAD).select("value").toArrow()["value"].to_numpy()
    return np.sort(top.view(np.uint64))


def _has(values: np.ndarray, keys: np.ndarray) -> np.ndarray:
    return values[np.minimum(np.searchsorted(values, keys), len(values) - 1)] == keys if len(values) else np.zeros(len(keys), bool)


def _suffixes(found: _Words, pairs: np.ndarray, spread: np.ndarray) -> tuple[np.ndarray, ...]:
    """Of each suffix that may start a frequent phrase: its words (0 after its end), the hash of the words that route it and their number."""
    pair = np.zeros(len(found.key), np.uint64)
    pair[:-1] = _longer(found.key[:-1], found.key[1:])
    goes_on = found.followed & _maybe(pairs, pair)
    at = np.flatnonzero(goes_on)
    words = np.zeros((len(at), LONGEST), np.uint64)
    words[:, 0] = found.key[at]
    inside = np.ones(len(at), bool)
    for k in range(1, LONGEST):
        last = np.minimum(at + k, len(found.key) - 1)
        inside &= goes_on[last - 1] & (at + k < len(found.key))
        words[inside, k] = found.key[last[inside]]
    route, length = pair[at], np.full(len(at), 2, np.uint8)
    more = np.arange(len(at))
    for k in range(2, LONGEST):
        more = more[_has(spread, route[more])]
        more = more[words[more, k] != 0]
        route[more], length[more] = _longer(route[more], words[more, k]), k + 1
    return words, route, length


def count_phrases(words: np.ndarray, length: np.ndarray, n: np.ndarray, min_count: int) -> tuple[np.ndarray, np.ndarray]:
    """Phrases that start suffixes, and their counts, by a multikey three-way quicksort.

    ``words`` holds a suffix in each row, 0 after its end, which occurs ``n`` times and counts for phrases of
    ``length`` words and more. Pointers of one partition share a number, so none has to move: in every round
    each partition is split by one of its words. Returns rows of words and the counts of at least ``min_count``."""
    pointer = np.random.default_rng(1).permutation(len(words))
    partition, depth = np.zeros(len(words), np.int64), np.zeros(1, np.int64)
    phrases, counts = [np.zeros((0, words.shape[1]), np.uint64)], [np.zeros(0, np.int64)]
    while len(pointer):
        word = words[pointer, depth[partition]]
        pivot, example = np.empty(len(depth), np.uint64), np.empty(len(depth), np.int64)
        pivot[partition] = word  # the last one of each partition, in a random order
        chosen = pivot[partition]
        side = 3 * partition + (word >= chosen) + (word > chosen)
        size = np.bincount(side, n[pointer], 3 * len(depth))
        equal = np.arange(len(depth)) * 3 + 1
        at = np.flatnonzero(word == chosen)
        counted = at[length[pointer[at]] <= depth[partition[at]] + 1]
        count = np.bincount(partition[counted], n[pointer[counted]], len(depth)).astype(np.int64)
        example[partition[at]] = pointer[at]
        done = np.flatnonzero((count >= min_count) & (depth > 0) & (pivot != 0))
        found = words[example[done]]
        found[np.arange(words.shape[1]) > depth[done, None]] = 0
        phrases.append(found)
        counts.append(count[done])
        keep = size >= min_count
        keep[equal] &= (pivot != 0) & (depth + 1 < words.shape[1])
        left = np.flatnonzero(keep[side])
        number = np.cumsum(keep) - 1
        pointer, partition = pointer[left], number[side[left]]
        deeper = np.repeat(depth, 3)
        deeper[equal] += 1
        depth = deeper[keep]
    return np.concatenate(phrases), np.concatenate(counts)


def frequent_phrases(texts: DataFrame, pairs, spread, partitions: int, min_count: int) -> DataFrame:
    """``words`` (keys) and ``n`` of phrases that occur ``min_count`` times. ``pairs`` and ``spread`` as sent to all tasks."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for langs, group in _portions(batches):
            words, route, length = _suffixes(_Words(langs, group), pairs.value, spread.value)
            # A phrase that does not route its suffixes is a suffix of its own here.
            shorter = [(words, route, length)]
            for k in range(2, LONGEST):
                own = np.flatnonzero(length > k)
                cut = words[own]
                cut[:, k:] = 0
                hashed = cut[:, 0]
                for j in range(1, k):
                    hashed = _longer(hashed, cut[:, j])
                shorter.append((cut, hashed, np.full(len(own), k, np.uint8)))
            words, route, length = (np.concatenate(x) for x in zip(*shorter))
            whole = length.astype(np.uint64)
            for k in range(LONGEST):
                whole = _longer(whole, words[:, k])
            _, first, n = np.unique(whole, return_index=True, return_counts=True)
            words, part = words[first], (route[first] % np.uint64(partitions)).astype(np.int64)
            order = np.argsort(part, kind="stable")
            words, part, n, length = words[order], part[order], n[order], length[first][order]
            sizes = (words != 0).sum(1)
            edges = np.flatnonzero(np.diff(part, prepend=-1))
            ends = np.append(0, np.cumsum(sizes))
            flat = words[words != 0]
            split = lambda values, at: pa.array([x.tobytes() for x in np.split(values, at[1:])] if len(at) else [], pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(part[edges]), split(flat, ends[edges]), split((sizes * 8 + length).astype(np.uint8), edges), split(n.astype(np.uint32), edges)],
                                             names=["part", "words", "sizes", "counts"])

    def sort(table: pa.Table) -> pa.Table:
        sizes = _unpacked(table, "sizes", np.uint8)
        words = np.zeros((len(sizes), LONGEST), np.uint64)
        words[np.arange(LONGEST) < (sizes >> 3)[:, None]] = _unpacked(table, "words", np.uint64)
        found, n = count_phrases(words, sizes & 7, _unpacked(table, "counts", np.uint32), min_count)
        offsets = np.append(0, np.cumsum((found != 0).sum(1))).astype(np.int32)
        return pa.table({"words": pa.ListArray.from_arrays(offsets, pa.array(found[found != 0].view(np.int64))), "n": n})

    return (texts.mapInArrow(read, "part long, words binary, sizes binary, counts binary")
            .groupBy("part").applyInArrow(sort, "words array<long>, n long"))


def score_phrases(phrases: DataFrame, words: DataFrame) -> DataFrame:
    """``words``, ``lang``, ``a``, ``l``, ``r``, ``n`` and ``score`` of all phrases, by the cut that gives the lowest score."""
    single = words.where("word is not null").select(F.array("key").alias("words"), F.col("n"), "lang")
    parts = phrases.select("words", "n", F.lit(None).cast("string").alias("lang")).unionByName(single)
    cuts = phrases.select("words", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    cuts = cuts.withColumns({"first": F.slice("words", 1, F.col("k")), "rest": F.slice("words", F.col("k") + 1, F.size("words"))})
    found = (cuts.join(parts.select(F.col("words").alias("first"), F.col("n").alias("l"), "lang"), "first")
             .join(parts.select(F.col("words").alias("rest"), F.col("n").alias("r")), "rest")
             .groupBy("words", "a").agg(F.max("lang").alias("lang"), F.collect_list(F.struct("k", "l", "r")).alias("cuts")))
    totals = words.where("word is null").select("lang", "n")
    exact = lambda c: c.cast("decimal(18, 0)")
    score = lambda cut: F.call_function("div", exact(F.col("a")) * exact(F.col("n")) * F.lit(1000).cast("decimal(4, 0)"), exact(cut.l) * exact(cut.r))
    lowest = F.array_min(F.transform("cuts", lambda cut: F.struct(score(cut).cast("long").alias("score"), cut.k.alias("k"), cut.l.alias("l"), cut.r.alias("r"))))
    return found.join(totals, "lang").withColumn("lowest", lowest).select("words", "lang", "a", "lowest.l", "lowest.r", "n", "lowest.score")


def drop_parts(scored: DataFrame) -> DataFrame:
    """Phrases without those that occur only inside a longer one.

    With a longer phrase that is as frequent, every phrase between the two is as frequent too, so one word more on
    either side is all that has to be looked at."""
    longer = scored.where(F.size("words") > 2).select(F.explode(F.array(F.slice("words", F.lit(1), F.size("words") - 1), F.slice("words", F.lit(2), F.size("words")))).alias("words"), "a")
    return scored.join(longer.distinct(), ["words", "a"], "left_anti")


def mine_phrases(docs: DataFrame, text: str = "text", lang: str = "lang", min_count: int = 100, most: int = 2_000) -> DataFrame:
    """For every language its ``most`` highest-scoring phrases: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.

    ``a`` counts the phrase, ``l`` and ``r`` the two parts of its weakest cut, ``n`` all words of the language; the
    score is floor(1000 * a * n / (l * r)). Words are lower-cased (A-Z) and separated by spaces and tabs; no phrase
    reaches across ``.,;:!?`` or a line's end. Null texts have no words, and rows without a language are of ``und``.
    Repeated rows count as often as they are stored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), F.coalesce(F.col(text), F.lit("")).alias("body"))
    total = texts.agg(F.sum(F.octet_length("body").cast("long"))).first()[0] or 0
    partitions = max(LEAST_PARTITIONS, -(-total // PARTITION_BYTES))
    send = spark.sparkContext.broadcast
    words = written(count_words(texts, min_count), "frequent-words")
    pairs = frequent_pairs(texts, send(bit_table(words.where("word is not null"))), partitions, min_count)
    phrases = written(frequent_phrases(texts, send(bit_table(pairs)), send(spread_phrases(texts, total)), partitions, min_count), "frequent-phrases")
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"))
    leading = drop_parts(score_phrases(phrases, words)).withColumn("rank", F.rank().over(best)).where(F.col("rank") <= most)
    spelled = (leading.select("*", F.posexplode("words").alias("place", "key")).join(words.where("word is not null").select("key", "word"), "key")
               .groupBy("words", "lang", "a", "l", "r", "n", "score")
               .agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", "word"))), lambda x: x.word), " ").alias("phrase")))
    place = F.row_number().over(best.orderBy(F.desc("score"), F.desc("a"), "phrase"))
    return spelled.withColumn("rank", place.cast("long")).where(F.col("rank") <= most).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
