"""Runs of repeated words, against a search over all periods."""

from __future__ import annotations

import random

from feedmart.llm.periodic_runs import collapse_runs, lyndon_lengths, text_runs


def all_runs(words: list, least: int = 12) -> list[tuple[int, int, int]]:
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(least, 2 * period):
                # the same stretch with a lesser period was found before
                found.setdefault((start, length), period)
            start = max(end, start + 1)
    return sorted((start, length, period) for (start, length), period in found.items())


def looping(rng: random.Random, n: int, kinds: int) -> list[bytes]:
    """Invented words, many of which repeat with some period."""
    words: list[bytes] = []
    while len(words) < n:
        words += [b"%d" % rng.randrange(kinds) for _ in range(rng.randint(1, 8))] * rng.choice([1, 1, 2, 3, 5])
    return words[:n]


def test_longest_lyndon_words():
    rng = random.Random(21)
    for _ in range(500):
        codes = [rng.randrange(rng.choice([1, 2, 4])) for _ in range(rng.randint(0, 30))]
        # the longest Lyndon word at a place ends before the next smaller suffix
        want = [next((j for j in range(i + 1, len(codes)) if codes[j:] < codes[i:]), len(codes)) - i for i in range(len(codes))]
        assert lyndon_lengths(codes) == want


def test_all_runs_are_found():
    rng = random.Random(22)
    for _ in range(500):
        words = looping(rng, rng.randint(0, 80), rng.choice([1, 2, 3, 9]))
        for least in (2, 7, 12):
            assert text_runs(words, least) == all_runs(words, least)


def test_only_the_first_period_is_kept(spark):
    rng = random.Random(23)
    texts = [b" ".join(looping(rng, n, 5)).decode() for n in (0, 5, 40, 90, 300, 20_000)]
    texts += [None, "", " \n ", "one  two\nthree", "é ü " * 20, texts[3], "no space here"]
    docs = spark.createDataFrame([(i % 9, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, runs string")
    rows = collapse_runs(docs.repartition(2)).collect()
    assert len(rows) == len(texts)
    want = []
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        found = text_runs(words) if len(words) > 1000 else all_runs(words)
        gone = {at for start, length, period in found for at in range(start + period, start + length)}
        left = b" ".join(w for at, w in enumerate(words) if at not in gone).decode()
        want.append((i % 9, None if text is None else left, found))
    assert sorted(((r.doc_id, r.text, [tuple(x) for x in r.runs]) for r in rows), key=str) == sorted(want, key=str)
    assert collapse_runs(docs.limit(0)).count() == 0
