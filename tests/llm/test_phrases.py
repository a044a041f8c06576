import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from partpulse.llm import phrases
from partpulse.llm.phrases import count_phrases, mine_phrases


def plain(rows, min_count, most):
    """The same phrases by counting all of them in dictionaries."""
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = lang if lang is not None else "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, 6):
                counts[lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    found = []
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if a >= min_count and len(p) > 1}
        inside = {p[i:j]: a for a, p in sorted((a, p) for p, a in frequent.items()) for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p)}
        n, kept = totals[lang], []
        for p, a in frequent.items():
            score, _, l, r = min((1000 * a * n // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            if inside.get(p, 0) < a:
                kept.append((-score, -a, " ".join(p).encode(), l, r, n))
        found += [(lang, k + 1, p.decode(), -a, l, r, n, -s) for k, (s, a, p, l, r, n) in enumerate(sorted(kept)[:most])]
    return sorted(found)


def made_up_rows():
    r = random.Random(6)
    common = ["a", "of", "the", "New", "YORK", "é", "x\x00", "#", "in"]
    rows = [(None, "en"), ("", "en"), (" \t. ", None), ("a " * 400, "en"), ("The cat sat on the mat. " * 30, "en"), ("one two three four five six seven\n" * 12, None)]
    rows += [("".join(r.choice(common) + r.choice([" ", " ", " ", "\t ", ". ", ", ", "\r\n", ";"]) for _ in range(r.randint(1, 60))), r.choice(["en", "de", None])) for _ in range(300)]
    return rows + rows[10:40]


@pytest.mark.parametrize("limits", [{}, {"SPREAD": 0, "TABLE_BITS": 15}])
def test_equals_plain_counts(spark, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(phrases, name, value)
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, "text string, lang string").repartition(5)
    found = sorted(map(tuple, mine_phrases(docs, min_count=10, most=40).collect()))
    expected = plain(rows, 10, 40)
    assert len(expected) > 100 and found == expected


def test_long_texts_are_cut_between_sentences():
    r = random.Random(3)
    text = "".join(r.choice("ab. \n") for _ in range(3000)).encode()
    batch = pa.RecordBatch.from_pydict({"lang": ["en", "en"], "body": [text.decode(), "x " * 500]})
    parts = [(lang, t) for langs, texts in phrases._portions(iter([batch]), 100) for lang, t in zip(langs, texts)]
    assert b"".join(t for _, t in parts) == text + b"x " * 500 and len(parts) > 20
    assert all(t[-1:] in b".\n" for _, t in parts[:-2]) and max(len(t) for _, t in parts[:-1]) < 130


def test_scores_beyond_64_bits(spark):
    words = spark.createDataFrame([("en", "x", 1, 10**15), ("en", "y", 3, 3 * 10**14), ("en", None, 0, 7 * 10**17)], "lang string, word string, key long, n long")
    found = phrases.score_phrases(spark.createDataFrame([([1, 3], 10**14 + 1)], "words array<long>, n long"), words).first()
    assert found.score == 1000 * (10**14 + 1) * 7 * 10**17 // (10**15 * 3 * 10**14)


def test_sorting_takes_suffixes_of_any_length():
    words = np.array([[1, 2, 0, 0, 0], [1, 2, 3, 0, 0], [1, 2, 3, 4, 5], [9, 2, 3, 0, 0]], np.uint64)
    found, n = count_phrases(words, np.array([2, 2, 3, 2]), np.array([5, 6, 7, 1]), 6)
    assert {tuple(p[p > 0].tolist()): c for p, c in zip(found, n.tolist())} == {(1, 2): 11, (1, 2, 3): 13, (1, 2, 3, 4): 7, (1, 2, 3, 4, 5): 7}


def test_empty_table(spark):
    assert mine_phrases(spark.createDataFrame([], "text string, lang string")).count() == 0
