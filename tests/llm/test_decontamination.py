import random
import re

import pytest

from partpulse.llm import decontamination
from partpulse.llm.decontamination import find_passages, is_contaminated, words_hit

ITEMS = "item_id string, text string"


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(texts, items, window=13):
    parts = {(item, tuple(w[i:i + window])) for item, text in items if (w := words(text)) for i in range(max(len(w) - window, 0) + 1)}
    for text in texts:
        own, hit, found = words(text), set(), set()
        for item, part in parts:
            for i in range(len(own) - len(part) + 1):
                if tuple(own[i:i + len(part)]) == part:
                    hit.update(range(i, i + len(part)))
                    found.add(item)
        yield len(own), len(hit), sorted(x for x in found if x is not None), bool(hit) and 20 * len(hit) >= len(own)


@pytest.mark.parametrize("size", [16 << 20, 300])
def test_equals_brute_force(spark, documents, monkeypatch, size):
    monkeypatch.setattr(decontamination, "PATTERN_BYTES", size)
    r = random.Random(6)
    say = lambda n: r.choice([" ", ", ", "\n"]).join(r.choice(["Énd", "of", "THE", "x", "zu", "9"]) for _ in range(n))
    items = [(str(i), say(r.randint(1, 40) + 3)) for i in range(25)] + [("25", None), ("26", "!"), (None, say(20)), ("3", say(15)), ("27", "one-word")]
    texts = [f"{say(r.randint(0, 60))} {r.choice(items)[1] or ''} {say(r.randint(0, 300))}" for _ in range(40)] + [None, "", "..", items[0][1], items[0][1]]
    found = find_passages(documents(texts), spark.createDataFrame(items, ITEMS)).select("doc_id", "n_words", words_hit(), "items", is_contaminated(), "passages").collect()
    assert len(found) == len(texts)
    for row in found:
        assert tuple(row)[1:5] == list(brute_force([texts[row.doc_id]], items))[0]
        for p in row.passages:
            assert words(texts[row.doc_id][p.start:p.end]) == words(texts[row.doc_id])[p.word:p.word_end]


def test_a_full_automaton_fits_a_worker():
    r = random.Random(8)
    vocabulary = ["".join(r.choices("abcdefgh", k=r.randint(1, 11))) for _ in range(5_000)]
    items = [(str(i), " ".join(r.choices(vocabulary, k=40))) for i in range(400)]
    patterns = decontamination.automaton(items, 13)
    size = getattr(patterns, "found", patterns).get_stats()["total_size"]
    assert size * decontamination.PATTERN_BYTES / sum(len(text) for _, text in items) < 300e6


def test_empty_benchmark(spark, documents):
    found = find_passages(documents(["a b", None]), spark.createDataFrame([], ITEMS)).collect()
    assert [(r.n_words, r.passages, r["items"]) for r in sorted(found)] == [(2, [], []), (0, [], [])]


def test_share_at_the_border(spark, documents):
    """7 of 140 words are exactly one in 20."""
    items = spark.createDataFrame([("a", "p q r s t u v")], ITEMS)
    texts = [f"p q r s t u v {'x ' * n}" for n in (133, 134)]
    found = find_passages(documents(texts), items).select("doc_id", is_contaminated().alias("c")).collect()
    assert {r.doc_id: r.c for r in found} == {0: True, 1: False}
