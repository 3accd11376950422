"""Packing: exact round trip of tokens, and few sequences."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest

from feedmart.llm.packing import pack, plan, sequences, tokenise
from tests.llm.texts import prose


def first_fit(sizes: list[int]) -> int:
    """Sequences that plain first fit needs, longest piece first."""
    room: list[int] = []
    for size in sorted(sizes, reverse=True):
        at = next((i for i, free in enumerate(room) if free >= size), None)
        if at is None:
            room.append(1024 - size)
        else:
            room[at] -= size
    return len(room)


def test_round_trip(spark):
    from tokenizers import Tokenizer

    rng = random.Random(15)
    texts = [prose(rng, rng.randint(1, 700)) for _ in range(80)]
    texts += ["", None, "Don't  stop\n\n now\t\t!\r\n", "  two", "\x1c x\x85y\u2003\u2003z\u00a0", "漢字 🙂🙂", "x" * 3000, texts[0]]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, length int")
    placed = pack(tokenise(docs.repartition(3)))
    rows = placed.collect()
    whole = {r.sequence_id: np.frombuffer(r.ids, "<u4") for r in sequences(placed).collect()}
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    total = 0
    for i, text in enumerate(texts):
        want = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        assert [r.piece for r in own] == list(range(len(own)))
        assert all(r.length == 1024 for r in own[1:])
        found = [whole[r.sequence_id][r.offset : r.offset + r.length] for r in own]
        assert np.concatenate(found).tolist() == want
        total += len(want)
    assert sum(map(len, whole.values())) == total
    assert max(map(len, whole.values())) <= 1024
    assert len(whole) <= first_fit([r.length for r in rows])


@pytest.mark.parametrize("pieces", [0, 1, 40, 3000, 200_000])
def test_plans_use_every_piece_and_waste_little(pieces):
    rng = np.random.default_rng(pieces)
    sizes = np.minimum(rng.exponential(400, pieces).astype(int) + 1, 1024)
    counts = np.bincount(sizes, minlength=1025)
    used, n = np.zeros(1025, int), 0
    for pattern, times in plan(counts):
        assert sum(pattern) <= 1024
        np.add.at(used, list(pattern), times)
        n += times
    assert (used == counts).all()
    assert n <= 1.01 * sizes.sum() / 1024 + 1


def test_repeated_pieces_and_empty_table(spark):
    pieces = spark.createDataFrame([("a", 600)] * 3 + [("b", 424)] * 3 + [(None, 1024)], "name string, length long")
    rows = pack(pieces).collect()
    assert len({(r.sequence_id, r.offset) for r in rows}) == 7
    assert len({r.sequence_id for r in rows}) == 4
    assert pack(pieces.limit(0)).count() == 0
