import hashlib
import random

import pytest

from partpulse.llm import repeated_text
from partpulse.llm.repeated_text import remove_repeats


def brute_force(rows, length):
    """Every string of every text in order of id, kept in one set."""
    seen, found = set(), {}
    for doc, text in sorted(rows, key=lambda r: (r[0] is None, r[0])):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if data[i:i + length] in seen:
                gone[i:i + length] = b"\1" * length
            seen.add(data[i:i + length])
        kept = bytes(b for b, g in zip(data, gone) if not g)
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        found[doc] = (len(data), sum(gone), spans, hashlib.sha256(kept).hexdigest())
    return found


def random_texts(seed, n=60):
    """Texts made up of shared and own passages, repeated stretches, copies and odd rows."""
    r = random.Random(seed)
    letters = lambda k: "".join(r.choices("abcdeé fgh", k=k))
    shared = [letters(r.randint(30, 260)) for _ in range(6)]
    texts = ["".join(r.choice([letters(r.randint(1, 90)), r.choice(shared), "ab" * r.randint(1, 90)]) for _ in range(r.randint(1, 5))) for _ in range(n)]
    texts += [texts[0], texts[3], texts[3], "", None, "x" * 99, "x" * 99, "x" * 100, "y" * 500, texts[5] + "!", "a" + texts[5]]
    r.shuffle(texts)
    return list(enumerate(texts))


def result(rows):
    return {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in rows.collect()}


def test_equals_brute_force(documents):
    for seed in range(3):
        rows = random_texts(seed)
        docs = documents(rows).repartition(4)
        assert result(remove_repeats(docs)) == brute_force(rows, 100)


def test_empty_table_and_missing_ids(documents):
    assert remove_repeats(documents([])).count() == 0
    text = "".join(random.Random(1).choices("abcdefgh ", k=300))
    found = result(remove_repeats(documents([(None, text), (5, text)])))
    assert found[5][1] == 0 and found[None][1] == 300


def test_kept_text(documents):
    text = "".join(random.Random(2).choices("abcdefgh ", k=150))
    found = {r.doc_id: r.kept_text for r in remove_repeats(documents(["one" + text, text + "two"]), with_text=True).collect()}
    assert found == {0: None, 1: "two"} or found[1] == "two"


@pytest.mark.parametrize("held", [1 << 20, 500])
def test_crowded_anchors_equal_brute_force(documents, monkeypatch, held):
    monkeypatch.setattr(repeated_text, "CROWDED", 3)
    monkeypatch.setattr(repeated_text, "HELD_STRINGS", held)
    rows = random_texts(7)
    assert result(remove_repeats(documents(rows).repartition(4))) == brute_force(rows, 100)


def test_a_passage_shared_by_many_texts_spreads_over_the_buckets(documents, monkeypatch):
    """Texts that differ around one passage: no group may receive most of what is compared."""
    monkeypatch.setattr(repeated_text, "BUCKET_BYTES", 20_000)
    monkeypatch.setattr(repeated_text, "CROWDED", 100, raising=False)
    received = []
    repeated_strings = repeated_text.repeated_strings

    def watched(*args):
        group = type(args[0]).groupBy

        def measured(table, *columns):
            if columns == ("bucket",):
                received.extend(table.selectExpr("bucket", "octet_length(body) size").where("bucket >= 0").collect())
            return group(table, *columns)

        with monkeypatch.context() as patch:
            patch.setattr(type(args[0]), "groupBy", measured)
            return repeated_strings(*args)

    monkeypatch.setattr(repeated_text, "repeated_strings", watched)
    r = random.Random(3)
    letters = lambda k: "".join(r.choices("abcdefgh ", k=k))
    passage = letters(300)
    rows = [(i, letters(150) + passage + letters(150)) for i in range(600)]
    assert result(remove_repeats(documents(rows).repartition(2))) == brute_force(rows, 100)
    sizes = {}
    for row in received:
        sizes[row.bucket] = sizes.get(row.bucket, 0) + row.size
    assert max(sizes.values()) < sum(sizes.values()) / 4
