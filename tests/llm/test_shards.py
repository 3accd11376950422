"""Shards of equal size that hold every source in proportion."""

from __future__ import annotations

from collections import Counter

import pytest

from feedmart.llm import shards
from feedmart.llm.shards import deal_shards, write_shards


@pytest.fixture(params=[10_000, 60])
def bucket(request, monkeypatch):
    monkeypatch.setattr(shards, "BUCKET", request.param)


def test_every_shard_matches_the_mixture(spark, bucket):
    sources = ["big"] * 700 + ["small"] * 90 + [None] * 7 + [f"single{i}" for i in range(400)]
    rows = [(i, s, "x", [i]) for i, s in enumerate(sources)] + [(5, "copy", "x", [1])] * 6
    docs = spark.createDataFrame(rows, "doc_id long, source string, shard string, list array<int>").repartition(5)
    dealt = deal_shards(docs, 8).collect()
    assert sorted((r.doc_id, str(r.source)) for r in dealt) == sorted((i, str(s)) for i, s, *_ in rows)
    sizes = Counter(r.shard for r in dealt)
    assert sorted(sizes) == list(range(8)) and max(sizes.values()) - min(sizes.values()) <= 1
    for shard, size in sizes.items():
        assert sorted(r.slot for r in dealt if r.shard == shard) == list(range(size))
        held = Counter(r.source if r.source in ("big", "small", None) else "rest" for r in dealt if r.shard == shard)
        assert abs(held["big"] - 700 / 8) < 10 and abs(held["small"] - 90 / 8) < 3 and held[None] <= 2
        assert abs(held["rest"] - 406 / 8) < 20
    assert sorted(map(tuple, dealt), key=str) == sorted(map(tuple, deal_shards(docs.repartition(3), 8).collect()), key=str)
    assert {(r.doc_id, r.shard) for r in dealt} != {(r.doc_id, r.shard) for r in deal_shards(docs, 8, seed=1).collect()}


def test_fewer_rows_than_shards(spark):
    docs = spark.createDataFrame([(i, "a") for i in range(3)], "doc_id long, source string")
    assert len({r.shard for r in deal_shards(docs, 40).collect()}) == 3
    assert deal_shards(docs.limit(0), 40).count() == 0


def test_written_shards_keep_their_order(spark, tmp_path):
    docs = spark.createDataFrame([(i, f"s{i % 3}") for i in range(100)], "doc_id long, source string")
    dealt = deal_shards(docs, 4)
    write_shards(dealt, f"{tmp_path}/shards")
    want = [r.doc_id for r in dealt.where("shard = 2").orderBy("slot").collect()]
    assert [r.doc_id for r in spark.read.parquet(f"{tmp_path}/shards/shard=2").collect()] == want
