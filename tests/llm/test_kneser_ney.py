"""Word-pair scores against the textbook formulas on plain dictionaries."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from feedmart.llm.kneser_ney import fit, score
from tests.llm.texts import prose


def discount(counts: Counter) -> list[float]:
    n = [0, *(max(1, sum(c == k for c in counts.values())) for k in (1, 2, 3, 4))]
    y = n[1] / (n[1] + 2 * n[2])
    found = [1 - 2 * y * n[2] / n[1], 2 - 3 * y * n[3] / n[2], 3 - 4 * y * n[4] / n[3]]
    return [0, *(min(max(d, low), high) for d, low, high in zip(found, (0.05, 0.1, 0.1), (0.99, 1.9, 2.9), strict=True))]


class Plain:
    """The same model on dictionaries."""

    def __init__(self, texts: list[str]):
        lines = [[None, *t.lower().split(), "<end>"] for t in texts]
        self.words = Counter(w for line in lines for w in line[1:])
        self.pairs = Counter(p for line in lines for p in zip(line, line[1:]))
        self.before = Counter(w for _, w in self.pairs)
        self.starts = Counter(v for line in lines for v in line[:-1])
        self.taken, self.low = discount(self.pairs), discount(self.before)

    def single(self, word: str) -> float:
        spare = sum(self.low[min(c, 3)] for c in self.before.values())
        count = self.before[word]
        return (max(count - self.low[min(count, 3)], 0) + spare / (len(self.before) + 1)) / len(self.pairs)

    def probability(self, before: str | None, word: str) -> float:
        if not self.starts[before]:
            return self.single(word)
        count = self.pairs[before, word]
        spare = sum(self.taken[min(c, 3)] for (v, _), c in self.pairs.items() if v == before)
        return (max(count - self.taken[min(count, 3)], 0) + spare * self.single(word)) / self.starts[before]


@pytest.fixture(scope="module")
def texts() -> list[str]:
    rng = random.Random(4)
    common = prose(rng, 40).split()
    return [" ".join(rng.choices(common, k=rng.randint(0, 60))).capitalize() for _ in range(80)] + ["", "to be or not to be"]


def test_equals_plain_model(spark, texts):
    plain = Plain(texts)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    new = [*texts[:10], "unseen words only", "to be unseen", "", None]
    asked = spark.createDataFrame([(i, t, "x") for i, t in enumerate(new)], "doc_id long, text string, score string")
    found = {r.doc_id: r for r in score(asked, fit(docs.repartition(3))).collect()}
    total = sum(plain.words.values())
    for i, text in enumerate(new):
        line = [None, *(text or "").lower().split(), "<end>"]
        want = sum(math.log10(plain.probability(v, w)) for v, w in zip(line, line[1:]))
        base = sum(math.log10((plain.words[w] + 1) / (total + len(plain.words) + 1)) for w in line[1:])
        row = found[i]
        assert row.score == pytest.approx(want, abs=1e-6)
        assert row.base_score == pytest.approx(base, abs=1e-6)
        assert (row.n_tokens, row.train_tokens) == (len(line) - 1, total)
        assert row.n_known == sum(plain.words[w] > 0 for w in line[1:])


def test_probabilities_add_up(texts):
    plain = Plain(texts)
    for before in (None, "be", "never seen"):
        seen = sum(plain.probability(before, w) for w in plain.words)
        assert seen + plain.probability(before, "never seen") == pytest.approx(1)


def test_empty_corpus(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    rows = score(docs, fit(docs.limit(0))).collect()
    assert all(r.n_known == 0 and r.train_tokens == 0 and math.isfinite(r.score) for r in rows)
