import random
import zlib

import pytest

from partpulse.llm import sharding
from partpulse.llm.sharding import assign_shards, place_groups


@pytest.mark.parametrize("range_rows, samples", [(100_000, 16), (40, 2)])
def test_even_and_gapless(documents, monkeypatch, range_rows, samples):
    monkeypatch.setattr(sharding, "RANGE_ROWS", range_rows)
    monkeypatch.setattr(sharding, "SAMPLES", samples)
    r = random.Random(1)
    texts = ["é" * r.randint(0, 60) + str(i) for i in range(1200)] + ["hot text"] * 700 + [None, "", ""]
    found = assign_shards(documents(texts).repartition(5), 7).collect()
    assert sorted(x.doc_id for x in found) == list(range(len(texts)))
    sizes = [0] * 7
    slots = [[] for _ in range(7)]
    for x in found:
        text = (texts[x.doc_id] or "").encode()
        assert (x.size, x.text_crc32) == (len(text) + 8, zlib.crc32(text))
        sizes[x.shard] += x.size
        slots[x.shard].append(x.slot)
    assert max(sizes) - min(sizes) <= 2 * max(x.size for x in found)
    assert all(sorted(s) == list(range(len(s))) for s in slots)


def test_equal_texts_stay_together_and_few_rows(documents):
    texts = [f"text {i // 2}" for i in range(2000)]
    shard = {}
    for x in assign_shards(documents(texts), 4).collect():
        assert shard.setdefault(texts[x.doc_id], x.shard) == x.shard
    assert assign_shards(documents([]), 4).count() == 0
    rows = assign_shards(documents([(None, "a"), (None, "a"), (3, None)]), 24).collect()
    assert len(rows) == 3 and all(0 <= x.shard < 24 and x.slot >= 0 for x in rows)


@pytest.mark.parametrize("range_rows", [100_000, 50])
def test_large_groups_stay_whole_and_shards_even(documents, monkeypatch, range_rows):
    monkeypatch.setattr(sharding, "RANGE_ROWS", range_rows)
    r = random.Random(8)
    texts = [f"{'x' * r.randint(0, 40)} {i}" for i in range(900)]
    for group in range(30):
        texts += [f"copy {group} {'y' * r.randint(0, 30)}"] * r.randint(2, 180)
    too_large = "z" * 60
    texts += [too_large] * 900
    r.shuffle(texts)
    shards, sizes, slots = {}, [0] * 5, [[] for _ in range(5)]
    for x in assign_shards(documents(texts).repartition(3), 5).collect():
        shards.setdefault(texts[x.doc_id], set()).add(x.shard)
        sizes[x.shard] += x.size
        slots[x.shard].append(x.slot)
    assert len(shards.pop(too_large)) > 1 and all(len(s) == 1 for s in shards.values())
    assert max(sizes) - min(sizes) <= 0.02 * sum(sizes) / 5 + 2 * 68
    assert all(sorted(s) == list(range(len(s))) for s in slots)


def test_groups_go_where_there_is_room():
    assert place_groups([(6, 1), (5, 2), (11, 3), (4, 4), (6, 5)], 2, 10.0) == ([(5, 0), (1, 1), (4, 0)], [0.0, 4.0])
    assert place_groups([], 2, 3.0) == ([], [3.0, 3.0])
