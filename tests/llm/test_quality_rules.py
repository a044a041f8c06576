import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from partpulse.llm import quality_rules, texts
from partpulse.llm.quality_rules import COUNTS, apply_rules, cutoffs, measure_documents, sketch_measures


def counted(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = Counter(zip(words, words[1:], words[2:]))
    repeated = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
    return len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(repeated)


def test_counts_equal_a_plain_count(documents):
    r = random.Random(3)
    rows = [None, "", " \n\t", "a a a a", "a b c\r\na b c\na b c", " x y", "x\x00y #", "\n\n", "ñ|ñ " * 9]
    rows += ["".join(r.choices(["a", "b", "é", "你好", "#", "|", " ", " ", "\n", "\t", "\x0b"], k=r.randint(1, 120))) for _ in range(600)]
    found = measure_documents(documents(rows).repartition(5)).collect()
    assert {r.doc_id: tuple(r[c] for c in COUNTS) for r in found} == {i: counted(t or "") for i, t in enumerate(rows)}
    assert {r.score for r in found} == {"x"}


def test_long_texts_are_hashed_in_parts(monkeypatch):
    r = random.Random(5)
    data, _ = texts.joined([" ".join(r.choice("abc") * r.choice([1, 3, 60]) for _ in range(300)).encode()])
    starts, ends = texts.runs((data > 32).astype(np.int8))
    expected = texts.SpanHasher(data)(starts, ends)
    monkeypatch.setattr(texts, "CHUNK_BYTES", 50)
    assert (texts.word_hashes(data, starts, ends) == expected).all()


def collection(spark):
    """Made-up texts: one source of prose, one of tables full of bars, and three odd texts."""
    r = random.Random(1)
    prose = lambda n=80, mark="": " ".join("".join(r.choices("abcdefghij", k=r.randint(3, 7))) + mark for _ in range(n))
    rows = [(i, prose(), "en", "books") for i in range(300)] + [(1000 + i, prose(mark=" |"), "en", "tables") for i in range(300)]
    rows += [(2000, prose(mark=" |"), "en", "books"), (2001, prose(10), "en", "books"), (2002, "w " * 200, "en", "books"), (2003, prose(), None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")


def test_cutoffs_follow_language_and_source(spark):
    found = {r.doc_id: r for r in apply_rules(collection(spark)).collect()}
    assert len(found) == 604
    assert all(found[i].kept for i in [*range(300), *range(1000, 1300), 2003])
    assert not found[2000].kept and found[2000].reasons == ["symbols"] and not found[2000].base_failed
    assert found[2001].base_failed and found[2002].base_failed and not found[2002].kept


def test_small_groups_borrow_and_sketches_merge(spark, monkeypatch):
    counts = measure_documents(collection(spark))
    whole = sketch_measures(counts, ["lang", "source"])
    limits = {r.source: r.limits for r in cutoffs(whole, ["lang", "source"]).collect()}
    assert limits["books"].most_symbols < 0.5 < limits["tables"].most_symbols
    assert limits[None].most_symbols > 0.5  # that of the whole collection
    halves = [sketch_measures(counts.where(F.col("doc_id") % 2 == k), ["lang", "source"]) for k in (0, 1)]
    merged = {r.source: r.limits for r in cutoffs(quality_rules.merge_sketches(halves[0].unionByName(halves[1]), ["lang", "source"]), ["lang", "source"]).collect()}
    assert abs(merged["books"].most_word_length - limits["books"].most_word_length) < 0.3


def test_empty_table(spark):
    assert apply_rules(collection(spark).limit(0)).count() == 0
    only_short = apply_rules(collection(spark).where("doc_id = 2001")).collect()
    assert [r.kept for r in only_short] == [False]
