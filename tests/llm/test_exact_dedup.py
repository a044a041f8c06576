import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from partpulse.llm import exact_dedup, fuse_filter
from partpulse.llm.exact_dedup import dedupe, split_newest
from partpulse.operators import suspects


@pytest.mark.parametrize("bits, shard", [(25, 1_000_000), (7, 20)])
def test_equals_grouping_by_text(documents, monkeypatch, bits, shard):
    monkeypatch.setattr(suspects, "TABLE_BITS", bits)
    monkeypatch.setattr(exact_dedup, "SHARD_KEYS", shard)
    r = random.Random(8)
    texts = [r.choice(["", None, "a", "a ", "A", f"t{r.randint(0, 60)}", "hot"]) for _ in range(300)]
    groups = defaultdict(list)
    for i, text in enumerate(texts):
        groups[text or ""].append(i)
    found = dedupe(*split_newest(documents(texts).repartition(6))).collect()
    assert len(found) == len(texts)
    for row in found:
        group = groups[texts[row.doc_id] or ""]
        assert (row.keep_id, row.group_size, row.kept) == (max(group), len(group), row.doc_id == max(group))
        assert row.text_sha256 == hashlib.sha256((texts[row.doc_id] or "").encode()).hexdigest()


def test_odd_rows(documents):
    assert dedupe(documents([]), documents([])).count() == 0
    rows = [(1, "a"), (1, "a"), (None, "a"), (None, "b")]
    found = sorted(((r.doc_id, r.keep_id, r.kept) for r in dedupe(documents([]), documents(rows)).collect()), key=str)
    assert found == [(1, 1, True), (1, 1, True), (None, 1, False), (None, None, True)]


@pytest.mark.parametrize("size", [0, 1, 2, 5, 1000, 30_000])
def test_filter(size):
    r = np.random.default_rng(size)
    keys = r.integers(0, 1 << 63, size).astype(np.uint64)
    made = fuse_filter.build(np.concatenate([keys, keys[:3]]))
    assert fuse_filter.may_contain(made, keys).all()
    assert fuse_filter.may_contain(made, r.integers(0, 1 << 63, 20_000).astype(np.uint64)).mean() < 0.01
