"""Stages that drop copies, over rows whose ids are missing, repeated or shared by different texts."""

import random

import corpus_pipeline


def kept(stage, spark, docs):
    out = stage(spark, docs, "")
    assert out.columns == docs.columns
    return sorted(((r.doc_id, r.text) for r in out.collect()), key=repr)


def test_one_row_of_each_text_stays(spark, documents):
    rows = [(1, "a"), (1, "a"), (2, "a"), (2, "b"), (3, "b"), (3, "c"), (3, "c"), (None, "c"), (None, "d"), (None, "d"), (4, None), (5, "")]
    assert kept(corpus_pipeline.drop_copies, spark, documents(rows)) == sorted([(2, "a"), (3, "b"), (3, "c"), (None, "d"), (5, "")], key=repr)


def test_one_row_of_each_near_group_stays(spark, documents):
    r = random.Random(4)
    first, second, third = (" ".join(r.choice("abcdefgh") * r.randint(1, 5) for _ in range(400)) for _ in range(3))
    rows = [(7, first), (8, first.upper()), (8, second), (None, second + " "), (None, third), (None, third + " ")]
    found = kept(corpus_pipeline.drop_near_copies, spark, documents(rows))
    assert [x for x in found if x[0]] == [(7, first), (8, second)]
    assert len(found) == 3 and found[-1][1].strip() == third


def test_stages_take_an_empty_table(spark, documents):
    for stage in (corpus_pipeline.drop_copies, corpus_pipeline.drop_near_copies):
        assert kept(stage, spark, documents([])) == []
