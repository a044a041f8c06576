"""Benchmark decontamination with one automaton over all test passages.

Texts are compared as lower-case words. Every run of ``window`` consecutive
words of a benchmark item is a pattern (an item of fewer words is one pattern),
and an Aho-Corasick automaton over the words' numbers finds all patterns in one pass over a text. Found
places are mapped back to characters of the original text.

A benchmark of up to ``PATTERN_BYTES`` of text is one automaton, sent to every
worker. A larger one is split into several automata of that size; each scans all
texts, and what they find is brought together by the texts' digests.
"""

from __future__ import annotations

from functools import reduce
from itertools import repeat
from typing import NamedTuple

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from partpulse.llm.texts import LOWER_WORDS, add_columns

#: A full automaton of 13-word patterns takes about 140 MB in each worker, and 290 MB if the words have two letters.
PATTERN_BYTES = 2 << 20
#: A passage of the text that occurs in benchmark items: first word and end in words, and in characters.
SPANS = T.ArrayType(T.StructType([T.StructField(n, T.IntegerType()) for n in ("word", "word_end", "start", "end")]))
FIELDS = T.StructType([T.StructField("n_words", T.LongType()), T.StructField("passages", SPANS),
                       T.StructField("items", T.ArrayType(T.StringType()))])


class Patterns(NamedTuple):
    """The numbers of the benchmark's words, and the automaton over these numbers."""
    numbers: dict[bytes, int]
    found: ahocorasick.Automaton


def automaton(items: list[tuple[str | None, str | None]], window: int) -> Patterns | None:
    """Patterns of all items, each with its number of words and the ids of the items it stands in."""
    numbers: dict[bytes, int] = {}
    found = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
    for item, text in items:
        words = tuple(numbers.setdefault(w, len(numbers) + 1) for w in (text or "").encode().translate(LOWER_WORDS).split())
        own = (min(len(words), window), {item})  # one object for all patterns that only this item has
        for start in range(max(len(words) - window, 0) + 1 if words else 0):
            pattern = words[start:start + window]
            known = found.get(pattern, None)
            if known is None:
                found.add_word(pattern, own)
            elif item not in known[1]:
                if len(known[1]) == 1:
                    found.add_word(pattern, (known[0], known[1] | {item}))
                else:
                    known[1].add(item)
    if not numbers:
        return None
    found.make_automaton()
    return Patterns(numbers, found)


def find(text: bytes, patterns: Patterns | None) -> tuple[int, list[tuple], list[str]]:
    """Number of words, maximal passages covered by patterns, and the items they come from."""
    words = text.translate(LOWER_WORDS).split()
    if patterns is None or not words:
        return len(words), [], []
    places, items = [], set()
    for last, (size, ids) in patterns.found.iter(tuple(map(patterns.numbers.get, words, repeat(0)))):
        places.append((last - size + 1, last + 1))
        items |= ids
    if not places:
        return len(words), [], []
    first, last = np.unique(np.array(places), axis=0).T
    ends = np.maximum.accumulate(last)
    new = np.flatnonzero(np.append(True, first[1:] >= ends[:-1]))
    first, ends = first[new], ends[np.append(new[1:] - 1, len(ends) - 1)]
    inside = np.frombuffer(text.translate(LOWER_WORDS), np.uint8) != 0x20
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    characters = np.append(0, np.cumsum((np.frombuffer(text, np.uint8) & 0xC0) != 0x80))
    spans = np.stack([first, ends, characters[edges[::2][first]], characters[edges[1::2][ends - 1]]], 1)
    return len(words), [dict(zip(("word", "word_end", "start", "end"), s)) for s in spans.tolist()], sorted(x for x in items if x is not None)


def _scan(docs: DataFrame, items: DataFrame, text: str, window: int) -> DataFrame:
    known = docs.sparkSession.sparkContext.broadcast([tuple(r) for r in items.collect()])

    def make():
        patterns = automaton(known.value, window)
        return lambda texts: list(zip(*(find(t, patterns) for t in texts), strict=True))

    return add_columns(docs, text, FIELDS, make)


def find_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id",
                  item_text: str = "text", window: int = 13) -> DataFrame:
    """``docs`` with ``n_words``, ``passages`` (see SPANS) and the ``items`` they stand in, sorted.

    A null text has no words. A benchmark row without a text adds no pattern;
    one without an id marks passages but is not named. Repeated rows of either
    table are treated alike. An empty benchmark marks nothing.
    """
    items = benchmark.select(F.col(item).cast("string").alias("item"), F.col(item_text).alias("item_text"))
    size = items.agg(F.sum(F.octet_length("item_text"))).first()[0] or 0
    blocks = -(-size // PATTERN_BYTES) or 1
    if blocks == 1:
        return _scan(docs, items, text, window)
    source = docs.drop(*FIELDS.names).withColumn("_digest", F.sha2(F.coalesce(F.col(text), F.lit("")), 256))
    texts = source.select("_digest", F.col(text).alias("_text")).dropDuplicates(["_digest"])
    block = F.pmod(F.xxhash64("item", "item_text"), F.lit(blocks))
    found = reduce(DataFrame.unionByName, (_scan(texts, items.where(block == b), "_text", window).drop("_text") for b in range(blocks)))
    merged = found.groupBy("_digest").agg(
        F.max("n_words").alias("n_words"), F.array_sort(F.flatten(F.collect_list("passages"))).alias("passages"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"))
    return source.join(merged, "_digest", "left").drop("_digest")


def words_hit(passages: str = "passages"):
    """Words covered by the passages, each counted once; passages are sorted by first word."""
    start = F.struct(F.lit(0).alias("total"), F.lit(0).alias("end"))
    return F.aggregate(passages, start, lambda s, p: F.struct(
        (s.total + F.greatest(p.word_end - F.greatest(p.word, s.end), F.lit(0))).alias("total"),
        F.greatest(s.end, p.word_end).alias("end")), lambda s: s.total.cast("long"))


def is_contaminated(one_in: int = 20):
    """Whether passages cover at least one in so many of a text's words."""
    hit = words_hit()
    return (hit > 0) & (hit * one_in >= F.col("n_words"))
