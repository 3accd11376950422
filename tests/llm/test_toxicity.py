"""Toxicity scores: held-out accuracy on invented texts, and odd input."""

from __future__ import annotations

import random

from feedmart.llm.toxicity import classify, drop_toxic, fit
from tests.llm.texts import prose

#: Made-up words that stand for insults in these tests.
RUDE = ["grobnik", "schmolz", "fnarg", "blorpt"]


def invented(n: int) -> list[tuple]:
    rng = random.Random(8)
    rows = []
    for i in range(n):
        words = prose(rng, rng.randint(5, 150)).split()
        toxic = int(i % 5 == 0)
        if toxic:
            for _ in range(1 + len(words) // 40):
                words.insert(rng.randrange(len(words)), rng.choice(RUDE).capitalize() + rng.choice(["", ",", "!"]))
        rows.append((i, " ".join(words), toxic))
    return rows


def test_held_out_accuracy(spark):
    rows = spark.createDataFrame(invented(900), "doc_id long, text string, toxic int")
    docs, labels = rows.select("doc_id", "text"), rows.select("doc_id", "toxic")
    model = fit(docs, labels.where("doc_id < 700"))
    found = {r.doc_id: r for r in classify(docs, model).collect()}
    truth = {i: toxic for i, _, toxic in invented(900)}
    right = [found[i].predicted == truth[i] for i in range(700, 900)]
    assert sum(right) >= 196
    assert all(0 <= r.score <= 1 for r in found.values())
    left = drop_toxic(rows, model)
    assert left.columns == rows.columns
    assert {r.doc_id for r in left.collect()} == {i for i, r in found.items() if not r.predicted}


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 0.5), (1, "", 0.5), (None, "fine words", 0.5)], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(1, None), (None, 1), (9, 1), (1, 0), (1, 1)], "doc_id long, toxic int")
    for some in (labels, labels.limit(0)):
        rows = classify(docs, fit(docs, some)).collect()
        assert len(rows) == 3 and all(0 <= r.score <= 1 for r in rows)
    assert classify(docs.limit(0), fit(docs, labels)).count() == 0
