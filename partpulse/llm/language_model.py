"""Language-model scores by stupid backoff over word pairs counted in the scored corpus itself.

A word that followed its predecessor at least ``min_count`` times in the corpus
scores count(pair) / count(predecessor); any other scores 0.4 * count(word) /
count(all words). The words of each text are lower-case; before the first one
stands a mark of its own. A document's score is the sum of logarithms.

Counts are tables partitioned by hash, and the texts' word pairs come to them: a
pair goes to the partition of each of its words, where the counts of that word
and of all pairs with it are complete, and leaves as a sum per document.
Frequent words would fill their partition. Their counts are taken first and sent
to every task (at most ``FREQUENT`` of them, picked from a sample of texts), so
their pairs go to the partition of the other word, or are spread by pair. The most
frequent pairs (at most ``FREQUENT_PAIRS``) are counted in the same way and scored
where they are read: only their sum per text travels.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partpulse.llm.texts import LOWER_WORDS, SpanHasher, grouped, joined, mix, portions, runs
from partpulse.shipping import ship_package
from partpulse.sources.tables import written

FREQUENT = 20_000
FREQUENT_PAIRS = 20_000
BACKOFF = 0.4
#: Texts that show which words and pairs are frequent, about so many. Which these are changes how pairs travel, never a score.
SAMPLED_TEXTS = 2_000
#: Text whose pairs meet in one partition, and the least number of partitions, which keeps small corpora spread out.
PARTITION_BYTES = 32 << 20
LEAST_PARTITIONS = 16
_START = np.uint64(1)
#: Bits of a pair's second word; frequent words are numbered below half of that range.
_LOW = np.uint64(28)
_RARE = np.uint64(1 << 27)
_SIDES = {"both": 0, "previous": 1, "word": 2}


def word_pairs(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every word of the texts: the text's number, the word before it and the word, as hashes."""
    data, offsets = joined([t.translate(LOWER_WORDS) for t in texts])
    starts, ends = runs((data > 0x20).astype(np.int8))
    word = SpanHasher(data)(starts, ends)
    text = np.searchsorted(offsets, starts, "right") - 1
    before = np.full(len(word), _START)
    follows = np.flatnonzero(text[1:] == text[:-1]) + 1
    before[follows] = word[follows - 1]
    return text, before, word


def _joint(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    """One hash for each pair of words."""
    return mix(before * np.uint64(0x9E3779B97F4A7C15) + word)


def _log_score(count: np.ndarray, previous: np.ndarray, word: np.ndarray, total: int, min_count: int) -> np.ndarray:
    """Scores of pairs by the counts of the pair, its first word as predecessor, its second word and all words."""
    with np.errstate(divide="ignore"):
        return np.where(count >= min_count, np.log(count) - np.log(previous), np.log(BACKOFF) + np.log(word) - np.log(total))


class _Known:
    """Numbers of the frequent words, or of the frequent pairs."""

    def __init__(self, words: np.ndarray):
        self._words = words
        self._maybe = np.zeros(1 << 20, bool)
        self._maybe[words >> np.uint64(44)] = True

    def __call__(self, words: np.ndarray) -> np.ndarray:
        found = np.full(len(words), -1)
        at = np.flatnonzero(self._maybe[words >> np.uint64(44)])
        if len(self._words):
            slot = np.minimum(np.searchsorted(self._words, words[at]), len(self._words) - 1)
            found[at] = np.where(self._words[slot] == words[at], slot, -1)
        return found


def _bodies(batch: pa.RecordBatch) -> Iterator[tuple[int, int, list[bytes]]]:
    for start, end in grouped(batch.column("size").to_pylist()):
        yield start, end, batch.column("body").cast(pa.binary())[start:end].to_pylist()


def frequent_words(texts: DataFrame, total: int) -> tuple[np.ndarray, ...]:
    """The most frequent words of a sample, sorted, with their exact counts in all texts as predecessor and as word;
    then the most frequent pairs and their exact counts.

    A text is in the sample with a chance in proportion to its share of the ``total`` bytes, so neither
    copies of one text nor a few long texts hide what they repeat."""
    spark = texts.sparkSession

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, group in _bodies(batch):
                _, before, word = word_pairs(group)
                for is_pair, values in ((False, word), (True, _joint(before, word))):
                    values, counts = np.unique(values, return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(values), is_pair)), pa.array(values.astype(np.int64)), pa.array(counts)], names=["is_pair", "value", "n"])

    sample = texts.where(F.rand(7) * total < F.col("size") * SAMPLED_TEXTS)
    counted = written(sample.mapInArrow(count, "is_pair boolean, value long, n long").groupBy("is_pair", "value").agg(F.sum("n").alias("n")).where("n > 1"), "frequent-words")
    top = lambda chosen, most: [r.value & (1 << 64) - 1 for r in counted.where(chosen).orderBy(F.desc("n"), "value").limit(most).collect()]
    words = np.unique(np.array([_START, *top("not is_pair", FREQUENT)], np.uint64))
    pairs = np.unique(np.array(top("is_pair", FREQUENT_PAIRS), np.uint64))
    sent = spark.sparkContext.broadcast((words, pairs))

    def count_known(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = [np.zeros(len(x) + 1, np.int64) for x in (sent.value[0], sent.value[0], sent.value[1])]
        known, known_pairs = map(_Known, sent.value)
        for batch in batches:
            for _, _, group in _bodies(batch):
                _, before, word = word_pairs(group)
                for total, numbers in zip(totals, (known(before), known(word), known_pairs(_joint(before, word)))):
                    total += np.bincount(numbers + 1, minlength=len(total))
        for kind, total in enumerate(totals):
            total[0] = total.sum()
            seen = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(seen), kind)), pa.array(seen), pa.array(total[seen])], names=["kind", "number", "n"])

    counts = [np.zeros(len(x) + 1, np.int64) for x in (words, words, pairs)]
    for r in texts.mapInArrow(count_known, "kind long, number long, n long").groupBy("kind", "number").agg(F.sum("n").alias("n")).collect():
        counts[r.kind][r.number] = r.n
    return words, counts[0], counts[1], pairs, counts[2]


def score_pairs(texts: DataFrame, total: int, partitions: int, min_count: int) -> DataFrame:
    """``key`` and the summed ``score`` of all texts with that key, in parts to be added."""
    sent = texts.sparkSession.sparkContext.broadcast(frequent_words(texts, total))

    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, as_previous, as_word, frequent, as_pair = sent.value
        known, known_pairs = _Known(words), _Known(frequent)
        for batch in portions(batches):
            sums = np.zeros(batch.num_rows)
            parts: dict[int, list] = {side: [] for side in _SIDES.values()}
            for start, _, group in _bodies(batch):
                text, before, word = word_pairs(group)
                a, b = known(before), known(word)
                pair = np.where((a >= 0) & (b >= 0), known_pairs(_joint(before, word)), -1)
                at = np.flatnonzero(pair >= 0)
                sums += np.bincount(text[at] + start, _log_score(as_pair[pair[at] + 1], as_previous[a[at] + 1], as_word[b[at] + 1], as_word[0], min_count), len(sums))
                rest = pair < 0
                second = lambda number, value: np.where(number >= 0, number.astype(np.uint64), _RARE | (value >> np.uint64(37)))
                for side, at, first, pair in (
                        (0, (a >= 0) & (b >= 0) & rest, a.astype(np.uint64), b.astype(np.uint64)),
                        (1, a < 0, before, second(b, word)), (2, b < 0, word, second(a, before))):
                    first, pair = first[at], pair[at]
                    where = mix(first * np.uint64(1 << 20) + pair if side == 0 else first) % np.uint64(partitions)
                    parts[side].append((where, (first << _LOW) | pair, text[at] + start))
            done = np.flatnonzero(sums)
            if len(done):
                keys = batch.column("key").to_numpy()[done]
                yield pa.RecordBatch.from_arrays([pa.array([-1 - int(keys[0] & 0xFFFF)]), *(pa.array([x], pa.binary()) for x in (sums[done].tobytes(), keys.tobytes(), b""))],
                                                 names=["part", "pairs", "keys", "sizes"])
            for side, found in parts.items():
                where, value, text = (np.concatenate(x) for x in zip(*found)) if found else [np.zeros(0, np.uint64)] * 3
                order = np.argsort(where.astype(np.uint16) if partitions < 1 << 16 else where, kind="stable")
                where, value, text = where[order], value[order], text[order]
                new = np.flatnonzero(np.append(True, (np.diff(text) != 0) | (np.diff(where) != 0))) if len(text) else order
                keys, sizes = batch.column("key").to_numpy()[text[new]], np.diff(np.append(new, len(text))).astype(np.uint32)
                edges = np.flatnonzero(np.append(True, np.diff(where[new]) != 0)) if len(new) else new
                split = lambda x, at: pa.array([part.tobytes() for part in np.split(x, at[1:])] if len(at) else [], pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(where[new][edges].astype(np.int64) * 3 + side), split(value, new[edges]), split(keys, edges), split(sizes, edges)],
                                                 names=["part", "pairs", "keys", "sizes"])

    def score(table: pa.Table) -> pa.Table:
        _, as_previous, as_word, _, _ = sent.value
        if table["part"][0].as_py() < 0:  # sums of frequent pairs
            return pa.table({"key": np.frombuffer(b"".join(table["keys"].to_pylist()), np.int64), "score": np.frombuffer(b"".join(table["pairs"].to_pylist()))})
        side = table["part"][0].as_py() % 3
        pairs, keys, sizes = (np.frombuffer(b"".join(table[n].to_pylist()), k) for n, k in (("pairs", np.uint64), ("keys", np.int64), ("sizes", np.uint32)))
        different, back, count = np.unique(pairs, return_inverse=True, return_counts=True)
        first, second = different >> _LOW, (different & np.uint64((1 << 28) - 1)).astype(np.int64)
        rare = second >= int(_RARE)
        number = np.where(rare, 0, second + 1)
        start = np.flatnonzero(np.append(True, np.diff(first) != 0))
        own = np.repeat(np.add.reduceat(count, start), np.diff(np.append(start, len(first))))
        if side == 0:
            previous, word = as_previous[first.astype(np.int64) + 1], as_word[number]
        else:
            previous, word = (own, as_word[number]) if side == 1 else (as_previous[number], own)
        seen = count >= min_count
        value = _log_score(count, previous, word, as_word[0], min_count)
        if side:  # a pair of two rare words is in two partitions: one scores it if seen, the other if not
            value[rare & (seen if side == 2 else ~seen)] = 0
        sums = np.add.reduceat(value[back], np.cumsum(sizes, dtype=np.int64) - sizes)
        return pa.table({"key": keys, "score": sums})

    return (texts.mapInArrow(explode, "part long, pairs binary, keys binary, sizes binary")
            .groupBy("part").applyInArrow(score, "key long, score double"))


def score_documents(docs: DataFrame, id_column: str = "doc_id", text: str = "text", min_count: int = 2) -> DataFrame:
    """For every row ``id_column``, ``n_words``, ``log_score`` (natural logarithm) and ``perplexity``.

    Every row counts towards the corpus, repeated ones too. Null texts and those
    without words have score 0 and no perplexity. Texts are told apart by 64-bit
    hashes.
    """
    ship_package(docs.sparkSession)
    body = F.coalesce(F.col(text), F.lit(""))
    texts = docs.select(F.xxhash64(body).alias("key"), body.alias("body"), F.octet_length(body).cast("long").alias("size"))
    total = texts.agg(F.sum("size")).first()[0] or 0

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = [len(x.translate(LOWER_WORDS).split()) for _, _, group in _bodies(batch) for x in group]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("key"), pa.array(sizes, pa.int64())], names=["id", "key", "n_words"])

    numbered = docs.select(F.col(id_column).alias("id"), F.xxhash64(body).alias("key"), body.alias("body"), F.octet_length(body).cast("long").alias("size"))
    kind = numbered.schema["id"].dataType.simpleString()
    rows = written(numbered.mapInArrow(count, f"id {kind}, key long, n_words long"), "word-counts")
    sums = score_pairs(texts, total, max(LEAST_PARTITIONS, -(-total // PARTITION_BYTES)), min_count).groupBy("key").agg(F.sum("score").alias("score"))
    copies = rows.groupBy("key").agg(F.count("*").alias("copies"))
    scores = copies.join(sums, "key").select("key", (F.col("score") / F.col("copies")).alias("log_score"))
    return (rows.join(scores, "key", "left").select(
        F.col("id").alias(id_column), "n_words", F.coalesce("log_score", F.lit(0.0)).alias("log_score"),
        F.when(F.col("n_words") > 0, F.exp(-F.col("log_score") / F.col("n_words"))).alias("perplexity")))
