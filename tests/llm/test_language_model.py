import math
import random
import re
from collections import Counter

import pytest

from partpulse.llm import language_model
from partpulse.llm.language_model import score_documents


def brute_force(texts):
    words = [re.findall(r"[0-9a-z\x80-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) for t in texts]
    pairs = Counter(p for w in words for p in zip(["<start>", *w], w))
    before, single = Counter(), Counter()
    for (a, b), n in pairs.items():
        before[a] += n
        single[b] += n
    total = sum(single.values())
    return [sum(math.log(pairs[a, b] / before[a] if pairs[a, b] > 1 else 0.4 * single[b] / total) for a, b in zip(["<start>", *w], w)) for w in words]


@pytest.mark.parametrize("frequent, size", [(20_000, 64 << 20), (3, 2000), (0, 500)])
def test_equals_brute_force(documents, monkeypatch, frequent, size):
    monkeypatch.setattr(language_model, "FREQUENT", max(frequent, 1))
    monkeypatch.setattr(language_model, "PARTITION_BYTES", size)
    monkeypatch.setattr(language_model, "LEAST_PARTITIONS", 1)
    r = random.Random(4)
    vocabulary = ["".join(r.choices("abcdé", k=r.randint(1, 5))) for _ in range(80)]
    texts = [" ".join(r.choices(vocabulary, weights=range(80, 0, -1), k=r.randint(1, 80))) for _ in range(80)]
    texts += [texts[0], texts[0], "", None, "Only, ONCE!"]
    found = {x.doc_id: x for x in score_documents(documents(texts).repartition(5)).collect()}
    for i, expected in enumerate(brute_force(texts)):
        assert found[i].log_score == pytest.approx(expected, abs=1e-9)
    assert found[82].n_words == 0 and found[82].perplexity is None and found[84].n_words == 2


def test_a_text_of_two_megabytes(documents):
    texts = ["so on and " * 220_000, "and so on"]
    found = {x.doc_id: x.log_score for x in score_documents(documents(texts)).collect()}
    assert [found[0], found[1]] == pytest.approx(brute_force(texts))


def test_empty_table(documents):
    assert score_documents(documents([])).count() == 0


def test_a_pair_repeated_all_over_does_not_travel(spark, documents, monkeypatch):
    """Most words are one pair: what is grouped stays far below its 8 bytes for each occurrence."""
    sizes = []
    kind = type(spark.range(0))
    group = kind.groupBy

    def measured(table, *columns):
        if columns == ("part",):
            sizes.append(table.selectExpr("sum(octet_length(pairs))").first()[0])
        return group(table, *columns)

    monkeypatch.setattr(kind, "groupBy", measured)
    texts = [f"own{i} " + "so on " * 500 for i in range(40)] + ["so on " * 20_000]
    found = {x.doc_id: x.log_score for x in score_documents(documents(texts)).collect()}
    for i, expected in enumerate(brute_force(texts)):
        assert found[i] == pytest.approx(expected)
    assert len(sizes) == 1 and sizes[0] < 10_000
