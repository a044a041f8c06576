import random
import re

import numpy as np
import xxhash

from partpulse.llm.components import components
from partpulse.llm.simhash import fingerprints, group_near_duplicates, join_tries, links


def fingerprint(text, shingle=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    parts = [" ".join(words[i:i + shingle]) for i in range(max(len(words) - shingle, 0) + 1)] if words else []
    hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def grouped(values, distance=3):
    """The first value that each can reach over links, by trying all pairs."""
    root = list(range(len(values)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(values):
            for j, b in enumerate(values[:i]):
                if (a ^ b).bit_count() <= distance and root[i] != root[j]:
                    root[i] = root[j] = min(root[i], root[j])
                    changed = True
    return root


def test_groups_equal_all_pairs(documents):
    r = random.Random(3)
    texts = ["", None, "one", "One", "a b", " \t ", "é b c"]
    for _ in range(25):
        words = [r.choice("abcdefghij") * r.randint(1, 4) for _ in range(r.randint(1, 120))]
        for _ in range(r.randint(1, 4)):
            texts.append(" ".join(words))
            words[r.randrange(len(words))] = "NEW"
    values = [fingerprint(t) for t in texts]
    expected = grouped(values)
    found = {x.doc_id: x for x in group_near_duplicates(documents(texts).repartition(4)).collect()}
    assert [found[i].fingerprint & (1 << 64) - 1 for i in range(len(texts))] == values
    assert [found[i].component_id for i in range(len(texts))] == expected


def test_trie_walk_equals_all_pairs():
    r = np.random.default_rng(5)
    for distance in (0, 1, 3):
        base = r.integers(0, 1 << 63, 12).astype(np.uint64)
        flips = np.uint64(1) << r.integers(0, 64, (3, 12 * 8)).astype(np.uint64)
        values = np.unique(np.tile(base, 8) ^ flips[0] ^ flips[1] ^ flips[2])
        assert join_tries(values, np.array([0]), 64, distance).tolist() == grouped(values.tolist(), distance)


def test_every_near_pair_shares_a_block(spark):
    r = random.Random(9)
    values = []
    for _ in range(60):
        value = r.getrandbits(64)
        near = value
        for bit in r.sample(range(64), 3):
            near ^= 1 << bit
        values += [value, near]
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    found = links(spark.createDataFrame([(v,) for v in signed], "fingerprint long"), 3).collect()
    pairs = {frozenset(x) for x in found}
    assert all(frozenset(signed[i:i + 2]) in pairs for i in range(0, len(signed), 2))


def test_components_of_a_long_path(spark):
    nodes = list(range(60))
    random.Random(2).shuffle(nodes)
    edges = list(zip(nodes, nodes[1:])) + [(100, 101), (7, 7)]
    found = {(r.node, r.root) for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {(n, 0) for n in range(1, 60)} | {(101, 100)}


def test_empty(documents):
    assert group_near_duplicates(documents([])).count() == 0
    assert fingerprints([], 3).tolist() == []
