import hashlib
import os
import random
from collections import Counter

import pytest
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from partpulse.llm import alignment
from partpulse.llm.alignment import Aligner, align_documents, link_documents, load_bytes, load_pieces
from partpulse.llm.queries import groups_digest

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


@pytest.fixture(scope="module")
def libraries():
    a = Tokenizer.from_file(FILES[0])
    a.encode_special_tokens = True
    return a, SentencePieceProcessor(model_file=FILES[1]), load_bytes(FILES[0]).sizes, load_pieces(FILES[1]).sizes


def plain(text, libraries):
    """Ids of both tokenizers in groups, by the libraries and a loop over byte offsets."""
    if not text or "▁" in text:
        return []
    a_library, b_library, a_sizes, b_sizes = libraries
    a, b = a_library.encode(" " + text, add_special_tokens=False).ids, b_library.encode(text)
    groups, group, a_end, b_end, j = [], ([], []), 0, 0, 0
    for i in a:
        group[0].append(i)
        a_end += a_sizes[i]
        while b_end < a_end:
            group[1].append(b[j])
            b_end += b_sizes[b[j]]
            j += 1
        if a_end == b_end:
            groups.append(group)
            group = ([], [])
    assert j == len(b) and group == ([], [])
    return groups


def made_up_texts():
    r = random.Random(2)
    texts = [None, "", " ", "hello world", "Hello  world\n\n\tnew   line \n", "<|endoftext|> </s> <s>", "x▁y", "naïve 你好吗 😀½\t\x00 ", "a" * 700, "'s isn't I'll  we're"]
    texts += ["".join(r.choices(["the", "ing", " ", " ", "  ", "\n", "\t", "é", "你", "😀", "12", ".", "'s", "Ab", " ", "\r\n"], k=r.randint(1, 90))) for _ in range(1500)]
    return texts + texts[20:60]


def test_groups_equal_the_libraries(documents, libraries):
    texts = made_up_texts()
    rows = align_documents(documents(texts).repartition(6), *FILES).collect()
    assert len(rows) == len(texts)
    for row in rows:
        groups = plain(texts[row.doc_id], libraries)
        assert row.a_tokens == [x for a, _ in groups for x in a] and row.b_tokens == [x for _, b in groups for x in b]
        assert row.a_groups == [len(a) for a, _ in groups] and row.b_groups == [len(b) for _, b in groups]
        assert row.score == "x"


@pytest.mark.parametrize("sent", [500_000, 30])
def test_links_equal_a_plain_count(documents, libraries, monkeypatch, sent):
    monkeypatch.setattr(alignment, "SENT_PAIRS", sent)
    texts = made_up_texts()
    groups = [plain(t, libraries) for t in texts]
    links = [[(a[-1], b[-1]) for a, b in g] for g in groups]
    count = Counter(x for each in links for x in each)
    most = Counter()
    for (_, b), n in count.items():
        most[b] = max(most[b], n)
    found = link_documents(documents(texts).repartition(6), *FILES, describe=(T.StructField("digest", T.StringType()), groups_digest)).collect()
    assert len(found) == len(texts)
    for row in found:
        own, text = links[row.doc_id], groups[row.doc_id]
        assert (row.n_links, row.n_groups, row.n_a, row.n_b) == (len(own), len(text), sum(len(a) for a, _ in text), sum(len(b) for _, b in text))
        assert row.count_sum == sum(count[x] for x in own) and row.n_best == sum(count[x] == most[x[1]] for x in own)
        written = ";".join("|".join(",".join(map(str, ids)) for ids in group) for group in text)
        assert row.digest == (hashlib.sha256(written.encode()).hexdigest() if text else "")


def test_words_are_forgotten_and_learned_again(libraries, monkeypatch):
    monkeypatch.setattr(alignment, "REMEMBERED", 3)
    aligner = Aligner(load_bytes(FILES[0]), load_pieces(FILES[1]))
    for text in ("one two three four five", "one six seven", "five two"):
        assert aligner([text.encode()]).b.tolist() == libraries[1].encode(text)


def test_empty_table(documents):
    assert link_documents(documents([]), *FILES).count() == 0 and align_documents(documents([]), *FILES).count() == 0
    assert [r.n_links for r in link_documents(documents([None, ""]), *FILES).collect()] == [0, 0]
