"""Removal of repeated passages against a count of all 200-byte strings."""

from __future__ import annotations

import random
from collections import Counter

from feedmart.llm.repeated_passages import remove_repeated_passages
from tests.llm.texts import edited, prose


def left_over(texts: list[bytes]) -> list[bytes]:
    counts = Counter(t[i : i + 200] for t in texts for i in range(len(t) - 199))
    out = []
    for text in texts:
        gone = [False] * len(text)
        for i in range(len(text) - 199):
            if counts[text[i : i + 200]] > 1:
                gone[i : i + 200] = [True] * 200
        out.append(bytes(b for b, g in zip(text, gone, strict=True) if not g))
    return out


def test_equals_counting_every_string(spark):
    rng = random.Random(2)
    shared = prose(rng, 300)
    texts = []
    for _ in range(60):
        start = rng.randrange(1000)
        middle = shared[start : start + rng.randint(150, 500)] if rng.random() < 0.6 else ""
        texts.append(prose(rng, rng.randint(0, 90)) + edited(rng, middle + " x", rng.randint(0, 2)) + prose(rng, 10))
    texts += [texts[4], texts[5][:230], "ab" * 130, "ü" * 140, "", None, "z" * 199, "z" * 200]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n_bytes int")
    found = {r.doc_id: r for r in remove_repeated_passages(docs.repartition(5)).collect()}
    want = left_over([(t or "").encode() for t in texts])
    assert [bytes(found[i].kept) for i in range(len(texts))] == want
    for i, text in enumerate(texts):
        row = found[i]
        assert row.n_bytes == len((text or "").encode())
        assert sum(s.end - s.start for s in row.spans) == row.n_bytes - len(want[i])
        assert all(a.end < b.start for a, b in zip(row.spans, row.spans[1:]))
    assert sum(len(t or "") for t in texts) > sum(map(len, want)) > 0


def test_repeated_rows_and_empty_table(spark):
    text = prose(random.Random(3), 60)
    docs = spark.createDataFrame([(1, text), (1, text), (None, "short")], "doc_id long, text string")
    assert sorted(len(r.kept) for r in remove_repeated_passages(docs).collect()) == [0, 0, 5]
    assert remove_repeated_passages(docs.limit(0)).count() == 0
