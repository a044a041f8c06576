"""Quality rules whose cutoffs follow the collection instead of being fixed.

Every text is measured: the length of its words, symbols of markup and code, lines
that repeat, and words in repeated phrases. The measures of all texts of one
language and source go into quantile sketches, which merge: tasks sketch what
they read, small groups borrow the sketch of their language or of the whole
collection, and stored sketches of earlier batches can be merged with new ones.
A text is dropped when a measure lies far outside the middle half of its group.
Two fixed rules come first: too few words, or mostly repeated ones.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from partpulse.llm.texts import add_columns, joined, mix, runs, word_hashes
from partpulse.sources.tables import written

LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
#: Texts that a group needs for cutoffs of its own.
LEAST_TEXTS = 200
#: Size parameter of the sketches: ranks are right to about a quarter of a percent.
SKETCH_SIZE = 1_000
#: Each measure with the least spread that its group is taken to have, so that uniform groups don't reject small deviations.
MEASURES = {"word_length": 0.25, "symbols": 0.01, "repeated_lines": 0.02, "repeated_words": 0.05}
#: A measure may lie so many spreads outside the middle half.
REACH = 8.0

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True
#: The first byte of a character, if it is in a word.
_WORD_CHARACTER = ~_SPACE & ((np.arange(256) & 0xC0) != 0x80)


def _repeats(text: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order that puts equal values of one text side by side, and where a place of it equals the one before."""
    keys = mix(value + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(keys, kind="stable")
    return order, np.flatnonzero(keys[order][1:] == keys[order][:-1]) + 1


def count_text(texts: list[bytes]) -> list[np.ndarray]:
    """COUNTS of each text."""
    data, offsets = joined(texts)
    starts, ends = runs((~_SPACE[data]).astype(np.int8))
    number = np.searchsorted(offsets, starts, "right") - 1
    per_text = lambda texts_of: np.bincount(texts_of, minlength=len(texts))
    total = lambda table: np.add.reduceat(table[data], offsets[:-1], dtype=np.int64)

    line_ends = np.flatnonzero(data == 0x0A)
    used = np.unique(np.searchsorted(line_ends, starts))
    line_starts = np.where(used > 0, line_ends[used - 1] + 1, 0)
    line_text = np.searchsorted(offsets, line_starts, "right") - 1
    order, again = _repeats(line_text, word_hashes(data, line_starts, line_ends[used]))
    repeated_lines = per_text(line_text[order[again]])

    word = word_hashes(data, starts, ends)
    whole = np.flatnonzero(number[2:] == number[:-2])
    windows = mix(mix(word[whole] * np.uint64(3) + word[whole + 1]) * np.uint64(3) + word[whole + 2])
    order, again = _repeats(number[whole], windows)
    found = whole[order[np.union1d(again, again - 1)]]
    repeated = np.zeros(len(word), bool)
    for k in range(3):
        repeated[found + k] = True
    return [per_text(number), total(_WORD_CHARACTER), total(_SYMBOL), repeated_lines, per_text(number[repeated])]


def measure_documents(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with COUNTS. Words are what white space of ASCII separates; null is an empty text.

    ``word_chars`` counts the characters in words, ``n_symbols`` those of ``#*$%&|<>``, ``n_dup_lines`` lines with a
    word that equal an earlier line, and ``n_repeat_words`` words in three-word phrases that the text holds more than
    once. Columns of these names are replaced.
    """
    return add_columns(docs, text, T.StructType([T.StructField(c, T.LongType()) for c in COUNTS]), lambda: count_text)


def fails_fixed_rules() -> F.Column:
    """Too short, or mostly repeated."""
    return (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))


def measures() -> dict[str, F.Column]:
    """The measures of a text by its COUNTS; null without words."""
    share = lambda count: F.try_divide(F.col(count).cast("double"), F.col("n_words").cast("double"))
    return dict(zip(MEASURES, map(share, COUNTS[1:]), strict=True))


def sketch_measures(counted: DataFrame, by: list[str]) -> DataFrame:
    """For every group ``texts`` and one quantile sketch a measure, of the texts that pass the fixed rules."""
    return counted.where(~fails_fixed_rules()).groupBy(*by).agg(
        F.count("*").alias("texts"), *(F.kll_sketch_agg_double(value, SKETCH_SIZE).alias(name) for name, value in measures().items()))


def merge_sketches(sketches: DataFrame, by: list[str]) -> DataFrame:
    """Sketches of ``sketch_measures``, of any batches, merged into those of coarser groups."""
    return sketches.groupBy(*by).agg(F.sum("texts").alias("texts"), *(F.kll_merge_agg_double(name, SKETCH_SIZE).alias(name) for name in MEASURES))


def _limits() -> F.Column:
    ranges = []
    for name, least in MEASURES.items():
        low, high = (F.when(F.col("texts") > 0, F.kll_sketch_get_quantile_double(name, F.lit(q))) for q in (0.25, 0.75))
        reach = REACH * F.greatest(high - low, F.lit(least))
        ranges += [(low - reach).alias(f"least_{name}"), (high + reach).alias(f"most_{name}")]
    return F.struct(*ranges)


def _same(columns: list[str]) -> F.Column:
    """Whether a row is of the group in the columns ``_<name>``."""
    return reduce(lambda a, b: a & b, (F.col(c).eqNullSafe(F.col(f"_{c}")) for c in columns))


def cutoffs(sketches: DataFrame, by: list[str]) -> DataFrame:
    """For every group the struct ``limits``: the least and greatest value that each measure may take.

    A group of fewer than LEAST_TEXTS takes the limits of all groups that share its first columns, down to
    those of the whole collection, however small that is.
    """
    found, choices = sketches.select(*by), []
    for depth in range(len(by), 0, -1):
        level = sketches if depth == len(by) else merge_sketches(sketches, by[:depth])
        enough = level.where(F.col("texts") >= LEAST_TEXTS).select(*(F.col(c).alias(f"_{c}") for c in by[:depth]), _limits().alias(f"limits{depth}"))
        found = found.join(enough, _same(by[:depth]), "left").drop(*(f"_{c}" for c in by[:depth]))
        choices.append(F.col(f"limits{depth}"))
    whole = merge_sketches(sketches, []).select(_limits().alias("limits")).first().limits.asDict()
    return found.select(*by, F.coalesce(*choices, F.struct(*(F.lit(x).cast("double").alias(name) for name, x in whole.items()))).alias("limits"))


def apply_rules(docs: DataFrame, id_column: str = "doc_id", text: str = "text", by: tuple[str, ...] = ("lang", "source")) -> DataFrame:
    """For every row ``id_column``, COUNTS, ``base_failed`` (by the fixed rules), ``kept``, and ``reasons``: the measures out of range.

    Repeated rows count as often as they are stored. A missing language or source is a group like any other.
    """
    groups = [f"group{k}" for k in range(len(by))]
    rows = docs.select(F.col(id_column).alias("id"), F.col(text).alias("body"), *(F.col(c).alias(g) for c, g in zip(by, groups)))
    counted = written(measure_documents(rows, "body").drop("body"), "text-counts")
    sketches = written(sketch_measures(counted, groups), "measure-sketches")
    limits = cutoffs(sketches, groups).select(*(F.col(g).alias(f"_{g}") for g in groups), "limits")
    outside = F.array_compact(F.array(*(
        F.when((value < F.col(f"limits.least_{name}")) | (value > F.col(f"limits.most_{name}")), F.lit(name)) for name, value in measures().items())))
    judged = counted.join(limits, _same(groups), "left").withColumns({"base_failed": fails_fixed_rules(), "reasons": outside})
    return judged.select(F.col("id").alias(id_column), *COUNTS, "base_failed", (~F.col("base_failed") & (F.size("reasons") == 0)).alias("kept"), "reasons")
