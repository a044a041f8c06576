"""Texts and labels here are made up: random syllables, with made-up stand-ins for insults and for junk."""

import random

import numpy as np
from pyspark.sql import functions as F

from partpulse.llm import quality, toxicity
from partpulse.llm.queries import add_quality, add_toxicity, training_texts


def texts(seed, n=400):
    r = random.Random(seed)
    word = lambda: "".join(r.choices(["ba", "ne", "ti", "ro", "su", "ém"], k=r.randint(1, 4)))
    made, toxic, good = [], [], []
    for _ in range(n):
        words = [word() for _ in range(r.randint(5, 200))]
        toxic.append(r.random() < 0.4)
        good.append(r.random() < 0.6)
        if toxic[-1]:
            for _ in range(1 + len(words) // 60):
                words[r.randrange(len(words))] = r.choice(["blorgh", "Skruud", "vexxor" + word()])
        if not good[-1]:
            words = [w + "%%" for w in words] if r.random() < 0.5 else [w for w in words for _ in range(5)]
        made.append(" ".join(words).encode())
    return made, np.array(toxic, int), np.array(good, int)


def test_held_out_accuracy():
    train, toxic, good = texts(1)
    new, new_toxic, new_good = texts(2)
    assert ((toxicity.score_texts(new, toxicity.fit(train, toxic)) >= 0.5) == new_toxic).mean() > 0.95
    assert ((quality.score_texts(new, quality.fit(train, good)) >= 0.5) == new_good).mean() > 0.95


def test_gradients_equal_differences():
    r = np.random.default_rng(3)
    network = toxicity.fit(*texts(3, 30)[:2], updates=3)
    w = {k: v.astype(np.float64) for k, v in network.weights.items()}
    x, labels = r.standard_normal((toxicity.WINDOW, 4, len(toxicity.PARTS))), np.array([0, 1, 1, 0])
    loss = lambda: np.mean(np.logaddexp(0, (z := toxicity._logits(x, w))) - labels * z)
    slopes = toxicity._gradients(x, labels, w)
    for name, value in w.items():
        at = tuple(r.integers(0, n) for n in value.shape)
        before = value[at]
        value[at] = before + 1e-2
        up = loss()
        value[at] = before - 1e-2
        down = loss()
        value[at] = before
        assert abs((up - down) / 2e-2 - slopes[name][at]) < 2e-4, name


def test_odd_texts_and_labels(spark, documents):
    docs = documents(["", None, "one", "!!", "word " * 50_000])
    labels = spark.createDataFrame([(2, 1), (3, 0), (4, None), (None, 1), (99, 1), (2, 1)], "doc_id long, toxic int")
    found, marks = training_texts(docs, labels, "toxic")
    assert (found, marks.tolist()) == ([b"one", b"!!"], [1, 0])
    assert training_texts(docs, labels, "toxic", F.col("doc_id") != 2)[0] == [b"!!"]
    for rows in (add_toxicity(docs, toxicity.fit(found, marks)), add_quality(docs, quality.fit(found, marks)),
                 add_toxicity(docs, toxicity.fit([], np.zeros(0))), add_quality(docs, quality.fit([], np.zeros(0)))):
        scores = [r.score for r in rows.collect()]
        assert len(scores) == 5 and all(0 <= s <= 1 for s in scores)
