import os
import random

import pytest
from sentencepiece import SentencePieceProcessor

from partpulse.llm.pieces import LONG_WORD, Encoder, decode, decode_documents, encode_documents, load

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def vocabulary():
    return load(MODEL)


def test_ids_equal_the_library(vocabulary):
    r = random.Random(4)
    texts = ["", " ", "hello world", "\n\n x\n  ", "naïve 你好 ½\t\x00", "a" * 300] + [" " * k + "x" for k in range(40)]
    texts += ["".join(r.choices("  \n\tabcdehilnorstu.,ABT1ñ€你😀", k=r.randint(1, 60))) for _ in range(3000)]
    library = SentencePieceProcessor(model_file=MODEL)
    for text, ids in zip(texts, Encoder(vocabulary)(texts), strict=True):
        assert ids.tolist() == library.encode(text)
        assert decode(ids, vocabulary.spelled) == text


def test_table(documents):
    rows = {r.doc_id: r for r in encode_documents(documents(["Hello  world", None, "", "x▁y"]), MODEL).collect()}
    assert [rows[i].round_trip for i in range(4)] == [True, True, True, False]
    assert [rows[i].n_tokens == len(rows[i].tokens) for i in range(4)] == [True] * 4 and rows[1].tokens == []
    assert rows[0].score == "x"
    assert encode_documents(documents([]), MODEL).count() == 0


def test_texts_without_spaces(vocabulary):
    """Random characters made up for the test: Chinese, hex digits, Latin letters, and some that the model spells in bytes."""
    r = random.Random(5)
    chinese = [chr(c) for c in range(0x4E00, 0x5200)]
    kinds = [chinese, "0123456789abcdef", "etaoinshrdlu", [*chinese[:40], *"ab1 。，😀\u0378"]]
    texts = ["".join(r.choices(kinds[k % 4], k=r.randint(LONG_WORD - 2, 400))) for k in range(400)]
    texts += [texts[0] + texts[1], texts[0], "international" * 20, "の" * 500]
    library, encoder = SentencePieceProcessor(model_file=MODEL), Encoder(vocabulary)
    for _ in range(2):
        for text, ids in zip(texts, encoder(texts), strict=True):
            assert ids.tolist() == library.encode(text)
    assert max(map(len, encoder._known)) <= LONG_WORD


def test_tables_are_decoded(spark, documents):
    texts = ["Hello  world", None, "", "naïve 你好\n😀", " x"]
    encoded = encode_documents(documents(texts), MODEL)
    found = {r.doc_id: r.text for r in decode_documents(encoded.drop("text"), MODEL).collect()}
    assert found == {i: text or "" for i, text in enumerate(texts)}
    ids = encoded.where("doc_id = 0").first().tokens
    odd = spark.createDataFrame([(1, None, "x"), (2, [], "x"), (3, [ids[0], None, *ids[1:]], "x")], "id int, found array<int>, text string")
    assert [r.text for r in decode_documents(odd, MODEL, "found").orderBy("id").collect()] == [None, "", "Hello  world"]
    assert decode_documents(encode_documents(documents([]), MODEL), MODEL).count() == 0
