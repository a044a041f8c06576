import random
import re

from pyspark.sql import functions as F

from partpulse.llm import license_rules
from partpulse.llm.licenses import confidence, find_licenses, labels, plain_words


def scan(documents, texts):
    found = find_licenses(documents(texts))
    kept = F.filter("matches", lambda m: m.kept)
    return {r.doc_id: r for r in found.select("doc_id", "n_words", "matches", labels(kept).alias("labels"), confidence(F.col("matches")).alias("sure")).collect()}


def test_labels_and_places(documents):
    found = scan(documents, [
        "Licensed under CC BY-NC 4.0. All rights reserved.", "Some MIT License, and the GNU Lesser General Public License v2.1",
        "SPDX-License-Identifier: Apache-2.0", "summit licenses", None, "", "All Rights\n\tRESERVED -- all rights reserved", "no notice here"])
    assert [found[i].labels for i in range(8)] == ["cc-by-nc,licensed,reserved", "lgpl-2.1,mit", "apache-2.0", "", "", "", "reserved", ""]
    assert [found[i].n_words for i in range(8)] == [10, 12, 6, 2, 0, 0, 6, 3]
    phrases = [(m.label, m.word, m.word_end) for m in found[0].matches if m.priority == 0]
    assert phrases == [("cc-by", 2, 4), ("reserved", 7, 10)]
    assert [m.word for m in found[6].matches if m.priority == 0] == [0, 3]
    assert found[2].sure == 1.0 and found[3].sure == 0.0


def test_only_ascii_is_lowered_and_words_keep_other_letters(documents):
    rows = documents(["ÀB c_d9"]).select(plain_words(F.col("text")).alias("w")).collect()
    assert rows[0].w == " Àb c d9 "


def test_every_match_of_a_rule_holds_its_keyword_and_a_gate_word():
    """Plain patterns, which match only themselves, show whether keyword and gate can be trusted."""
    for rule in license_rules.ordered():
        pattern = rule["pattern"][len("(?<= )(?:"):-len(")(?= )")]
        assert re.compile(pattern)
        if re.fullmatch(r"[a-z0-9 ]+", pattern):
            assert rule["keyword"] in pattern, rule
            assert any(word in f" {pattern} " for word in license_rules.GATE), rule


def test_no_python_in_the_plan_and_empty_table(documents):
    found = find_licenses(documents([]))
    assert found.count() == 0
    assert "Python" not in found._jdf.queryExecution().toString() and "Exchange" not in found._jdf.queryExecution().toString()


def expected_matches(text):
    """Every rule tried on the whole text, and every match compared with all before it."""
    plain = " " + "".join(w + " " for w in re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text)))
    found = []
    for rule in license_rules.ordered():
        for m in re.finditer(rule["pattern"], plain):
            word = plain[:m.start()].count(" ") - 1
            found.append((word, -(word + m[0].count(" ") + 1), rule["priority"], rule["rule"], rule["label"]))
    found.sort()
    covers = lambda x, y: 0 < x[2] <= y[2] and x[1] <= y[1]
    return [(word, -end, rule, label, priority > 0 and not any(covers(x, (word, end, priority)) for x in found[:i]))
            for i, (word, end, priority, rule, label) in enumerate(found)]


def test_equals_all_rules_tried_on_made_up_notices(documents):
    plain = [p for p in (r["pattern"][len("(?<= )(?:"):-len(")(?= )")] for r in license_rules.ordered()) if re.fullmatch(r"[a-z0-9 ]+", p)]
    r = random.Random(6)
    texts = ["", "GNU"] + [" ".join(r.choice(plain) if r.random() < 0.6 else r.choice("the license under version 2 0 3 gnu mit bsd clause or later".split())
                                    for _ in range(r.randint(1, 80))) for _ in range(60)]
    found = {x.doc_id: [(m.word, m.word_end, m.rule, m.label, m.kept) for m in x.matches] for x in find_licenses(documents(texts)).collect()}
    assert [found[i] for i in range(len(texts))] == [expected_matches(t) for t in texts]
    assert sum(len(x) for x in found.values()) > 1000
