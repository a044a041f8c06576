"""Licence scan with ordered signature rules, in Spark expressions only.

A text is read as lower-case words. Texts without any word of the gate are done;
in the others a rule's pattern runs only where its keyword occurs. Matches are
resolved in one pass by position: a match inside another of the same or a higher
priority is suppressed.
"""

from __future__ import annotations

import json
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partpulse.llm.license_rules import GATE, ordered

_RULES = "array<struct<rule: int, priority: int, label: string, keyword: string, pattern: string>>"
_OPEN, _CLOSE = "\x01", "\x02"
#: How sure a match of each priority is.
CONFIDENCE = {1: 1.0, 2: 1.0, 3: 0.9, 4: 0.5}
_SUPPRESSING = tuple(CONFIDENCE)


def plain_words(text: Column) -> Column:
    """The lower-case words of a text, each with a space before it, and one at the end; null has none."""
    lower = F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.concat(F.lit(" "), F.ltrim(F.regexp_replace(F.concat(lower, F.lit(" ")), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " ")))


def _matches(plain: Column) -> Column:
    """Every match of every rule whose keyword occurs, by first word, the longest first."""
    rules = F.from_json(F.lit(json.dumps(ordered())), _RULES)

    def places(rule: Column) -> Column:
        words = F.split(F.regexp_replace(plain, rule.pattern, f"{_OPEN}$0{_CLOSE}"), " ")
        at = lambda test: F.filter(F.transform(words, lambda w, i: F.when(test(w), i)), lambda i: i.isNotNull())
        return F.transform(F.arrays_zip(at(lambda w: w.startswith(_OPEN)).alias("a"), at(lambda w: w.endswith(_CLOSE)).alias("b")),
                           lambda x: F.struct((x.a - 1).alias("word"), (-x.b).alias("before"), rule.priority.alias("priority"),
                                              rule.rule.alias("rule"), rule.label.alias("label")))

    used = F.filter(rules, lambda r: F.contains(plain, r.keyword) & F.regexp_like(plain, r.pattern))
    return F.array_sort(F.flatten(F.transform(used, places)))


def _resolve(found: Column) -> Column:
    """Mark as kept each match that no earlier one of its priority or a higher one contains. Phrases (0) neither suppress nor are kept.

    ``reach`` says for each match how far it and those before it go, by priority. It is a running maximum: every step
    looks back twice as far as the one before, so time stays nearly in proportion to the matches.
    """
    reach_type = f"array<struct<{', '.join(f'p{p}: int' for p in _SUPPRESSING)}>>"
    by_priority = lambda value: F.struct(*(value(p).alias(f"p{p}") for p in _SUPPRESSING))

    def resolve(matches: Column) -> Column:
        own = F.transform(matches, lambda x: by_priority(lambda p: F.when(x.priority.between(1, p), -x.before).otherwise(0))).cast(reach_type)
        strides = F.transform(F.sequence(F.lit(0), F.ceil(F.log2(F.greatest(F.size(matches), F.lit(1)))).cast("int")), lambda k: F.pow(F.lit(2), k).cast("int"))
        further = lambda x, y: by_priority(lambda p: F.greatest(x[f"p{p}"], y[f"p{p}"]))  # greatest() skips nulls, as before the first match
        widen = lambda reach, stride: F.transform(reach, lambda x, i: further(x, F.get(reach, i - stride))).cast(reach_type)

        def mark(reach: Column) -> Column:
            def kept(x: Column, i: Column) -> Column:
                before = F.get(reach, i - 1)
                covered = F.coalesce(F.get(F.array(*(before[f"p{p}"] for p in _SUPPRESSING)), x.priority - 1), F.lit(0))
                return (x.priority > 0) & (covered < -x.before)
            return F.transform(matches, lambda x, i: F.struct(x.label.alias("label"), x.rule.alias("rule"), x.priority.alias("priority"),
                                                              x.word.alias("word"), (-x.before).alias("word_end"), kept(x, i).alias("kept")))

        return F.aggregate(strides, own, widen, mark)

    return F.transform(F.array(found), resolve)[0]  # so that matches are found once


def find_licenses(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``n_words`` and ``matches``: label, rule, priority, first word, end word and whether it is kept.

    Matches of priority 0 are the phrases that are always reported. Texts that
    are null or without words have no matches. Columns of these names are replaced.
    """
    plain = docs.withColumn("_plain", plain_words(F.col(text)))
    gate = reduce(Column.__or__, (F.contains("_plain", F.lit(word)) for word in GATE))
    found = F.when(gate, _resolve(_matches(F.col("_plain"))))
    return plain.withColumns({
        "n_words": (F.length("_plain") - F.length(F.replace(F.col("_plain"), F.lit(" "), F.lit(""))) - 1).cast("long"),
        "matches": F.coalesce(found, F.array().cast("array<struct<label: string, rule: int, priority: int, word: int, word_end: int, kept: boolean>>")),
    }).drop("_plain")


def labels(matches: Column) -> Column:
    """Distinct labels, sorted and joined with commas."""
    return F.concat_ws(",", F.array_sort(F.array_distinct(F.transform(matches, lambda m: m.label))))


def confidence(matches: Column) -> Column:
    """That of the surest match that is kept, or 0."""
    sure = F.create_map(*(F.lit(x) for pair in CONFIDENCE.items() for x in pair))
    return F.coalesce(F.array_max(F.transform(F.filter(matches, lambda m: m.kept), lambda m: F.element_at(sure, m.priority))), F.lit(0.0))
