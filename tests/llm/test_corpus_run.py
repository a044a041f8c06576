"""The pipeline as a whole, and its stages that read other tables. All texts are made up: random syllables, with
made-up stand-ins for insults."""

import os
import random

import pytest

import corpus_pipeline
from partpulse.llm.pieces import decode_documents

PASSAGE = "which of these rivers flows north through the old town before it meets the sea near the harbour"


def syllables(r, n):
    return ["".join(r.choices(["ba", "ne", "ti", "ro", "su", "ém"], k=r.randint(1, 4))) for _ in range(n)]


def insulted(r, words):
    words = list(words)
    for _ in range(2 + len(words) // 20):
        words[r.randrange(len(words))] = r.choice(["blorgh", "Skruud", "vexxor"])
    return " ".join(words)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """A folder of tables, and its texts by id: labelled clean ones below 300, labelled toxic ones below 600, then special cases."""
    r = random.Random(11)
    texts = {i: " ".join(syllables(r, r.randint(30, 150))) for i in range(300)}
    texts |= {i: insulted(r, syllables(r, r.randint(30, 150))) for i in range(300, 600)}
    copy, near, long = (" ".join(syllables(r, n)) for n in (80, 90, 900))
    texts |= {700: copy, 701: copy, 702: copy, 710: near, 711: near.upper().replace("É", "é"), 712: near + " "}
    texts |= {720: " ".join(syllables(r, 40)) + " " + PASSAGE, 721: f"{long} {PASSAGE}", 730: insulted(r, syllables(r, 60))}
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([(i, t, "own") for i, t in texts.items()], "doc_id long, text string, score string").repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i >= 300)) for i in range(600)], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([("q1", PASSAGE), ("q2", None), (None, "")], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, texts


def test_all_stages(spark, corpus):
    folder, texts = corpus
    out = corpus_pipeline.run(spark, folder)
    assert out.columns[:3] == ["doc_id", "text", "score"]
    decoded = decode_documents(out, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), text="decoded").collect()
    assert sorted(x.doc_id for x in decoded) == [*range(300), 702, 710, 721]
    assert all(x.text == x.decoded == texts[x.doc_id] and x.score == "own" and x.n_tokens == len(x.tokens) for x in decoded)


def test_toxic_documents_go(spark, corpus, documents):
    folder, texts = corpus
    rows = [(1, texts[1]), (1, texts[1]), (None, texts[2]), (400, texts[400]), (730, texts[730]), (None, texts[730])] + [(i, texts[i]) for i in (*range(3, 200), *range(401, 599))]
    out = corpus_pipeline.drop_toxic(spark, documents(rows), folder)
    assert out.columns == ["doc_id", "text", "score"]
    assert sorted(((x.doc_id, x.text) for x in out.collect()), key=repr) == sorted([x for x in rows if "blorgh" not in x[1] and "Skruud" not in x[1] and "vexxor" not in x[1]], key=repr)


def test_documents_from_the_benchmark_go(spark, corpus, documents):
    folder, texts = corpus
    rows = [(1, PASSAGE.upper()), (None, PASSAGE), (2, None), (3, ""), (4, texts[4]), (4, texts[4]), (5, " ".join(PASSAGE.split()[:12])), (6, texts[721])]
    out = corpus_pipeline.drop_contaminated(spark, documents(rows), folder)
    assert out.columns == ["doc_id", "text", "score"]
    assert sorted(((x.doc_id, x.text) for x in out.collect()), key=repr) == sorted(rows[2:], key=repr)


def test_tokens_of_odd_rows(spark, documents):
    rows = [(1, None), (2, ""), (None, "one two"), (3, "one two"), (3, "é\n\n x")]
    found = sorted(((x.doc_id, x.text, x.n_tokens > 0, x.round_trip) for x in corpus_pipeline.encode(spark, documents(rows), "").collect()), key=repr)
    assert found == sorted([(i, t, bool(t), True) for i, t in rows], key=repr)
