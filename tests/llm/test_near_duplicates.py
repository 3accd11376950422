"""Near duplicates against a comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest

from feedmart.llm.components import components
from feedmart.llm.near_duplicates import band_keys, band_width, drop_near_duplicates, near_duplicates, signature
from tests.llm.texts import edited, prose


def shingle_set(text: str | None) -> set:
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    if not words:
        return set()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}


def roots(nodes: list, links: list[tuple]) -> dict:
    at = {n: n for n in nodes}

    def find(n):
        while at[n] != n:
            n = at[n]
        return n

    for a, b in links:
        a, b = find(a), find(b)
        at[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(5)
    texts = [prose(rng, rng.randint(1, 120)) for _ in range(60)]
    base = prose(rng, 150)
    texts += [edited(rng, base, rng.randint(0, 6)) for _ in range(40)]
    texts += [texts[3], texts[3].upper(), "", " \n\t", None, "one two", "One  two", "a b c d e", "é É"]
    texts += [prose(rng, 8000)] * 2
    rng.shuffle(texts)
    return [(7 * i - 50, t, "extra") for i, t in enumerate(texts)]


def test_equals_all_pairs(spark, rows):
    sets = {i: shingle_set(t) for i, t, _ in rows}
    ids = sorted(sets)
    links = [
        (a, b)
        for n, a in enumerate(ids)
        for b in ids[n + 1 :]
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])
    ]
    assert len(links) > 50
    want = {(i, len(sets[i]), root, i == root) for i, root in roots(ids, links).items()}
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, kept string"))
    assert {tuple(r) for r in found.collect()} == want
    assert found.count() == len(want)


def test_large_groups_are_compared_in_blocks(spark, monkeypatch):
    from feedmart.llm import near_duplicates as module

    monkeypatch.setattr(module, "BLOCK", 8)
    rng = random.Random(6)
    base = prose(rng, 200)
    rows = [(i, edited(rng, base, i % 3)) for i in range(60)]
    rows += [(100 + i, prose(rng, 50)) for i in range(20)]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.component_id for r in found if r.doc_id < 100} == {0}
    assert sum(r.kept for r in found) == 21


def test_odd_rows(spark):
    rows = [(1, "a b c d e f", 1), (1, "a b c d e f", 2), (None, "a b c d e f", 3), (2, "a b c d e f", 4), (3, None, 5), (4, None, 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id int")
    found = sorted(map(tuple, near_duplicates(docs).collect()), key=str)
    assert found == [(1, 2, 1, True), (2, 2, 1, False), (3, 0, 3, True), (4, 0, 4, True), (None, 2, None, True)]
    left = drop_near_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted((r.doc_id or 0) for r in left.collect()) == [0, 1, 3, 4]
    assert near_duplicates(docs.limit(0)).count() == 0


def test_components_equal_union_find(spark):
    rng = random.Random(1)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(220)] + [(i, i + 1) for i in range(400, 460)] + [(7, 7)]
    want = roots(sorted({n for link in links for n in link}), links)
    found = {r.node: r.component for r in components(spark.createDataFrame([*links, (None, 3)], "a long, b long")).collect()}
    assert found == {n: r for n, r in want.items() if n in found}
    assert {n for n, r in want.items() if n != r} <= set(found)


def test_pairs_at_the_threshold_meet_in_a_band():
    rng = np.random.default_rng(3)
    assert (band_width(85), band_width(80)) == (8, 6)
    for _ in range(3000):
        hashes = rng.integers(0, 2**64, 180, np.uint64)
        # 160 of 200 hashes are common to both
        other = np.concatenate([hashes[:160], rng.integers(0, 2**64, 20, np.uint64)])
        keys = [band_keys(signature(h, band_width(80))) for h in (hashes, other)]
        assert (keys[0] == keys[1]).any()
