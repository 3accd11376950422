"""Quality measures against plain loops, and verdicts on hosts."""

from __future__ import annotations

import random
import re
from collections import Counter

from feedmart.llm.quality_rules import MEASURES, judge_documents, text_measures
from tests.llm.texts import prose


def plain(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts = Counter(windows)
    inside = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside)


def test_measures(spark):
    rng = random.Random(10)
    few = prose(rng, 6).split()
    texts = ["\n".join(" ".join(rng.choices(few, k=rng.randint(0, 5))) for _ in range(rng.randint(1, 30))) for _ in range(50)]
    texts += [prose(rng, 200), "a b c a b c", "a a a a", "a b", "", None, " \x0b\x0c\n\n \n", "#*$%&|<>", "é\u00a0漢字 🙂\r\nx\r\nx\r", "y\n" * 5000]
    docs = spark.createDataFrame([(i, t, -1) for i, t in enumerate(texts)], "id int, text string, n_words int")
    found = {r.id: r for r in text_measures(docs).collect()}
    for i, text in enumerate(texts):
        assert tuple(found[i][m] for m in MEASURES) == plain(text), text


def test_hosts(spark):
    rng = random.Random(11)
    good, bad = prose(rng, 80), "too short"
    rows = [(i, good if i % 10 else bad, f"site{i % 20}") for i in range(1000)]
    rows += [(2000 + i, bad if i % 10 else good, "spam") for i in range(300)] + [(3000, bad, "new"), (3001, good, None), (3001, None, None)]
    found = judge_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert len(found) == len(rows)
    assert not any(r.kept for r in found if r.source == "spam")
    assert all(r.kept != r.base_failed for r in found if r.source != "spam")
    assert judge_documents(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0
