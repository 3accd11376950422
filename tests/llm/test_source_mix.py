"""Source mixes: targets, whole documents, and shards."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedmart.llm import source_mix
from feedmart.llm.source_mix import mix_sources, nearest, plan_mix, share, targets


def test_targets_equal_repeated_sharing():
    rng = random.Random(13)
    for _ in range(200):
        n = rng.randint(1, 9)
        sizes, weights = [rng.choice([0, rng.randint(1, 1000)]) for _ in range(n)], [rng.choice([5, 2, 1]) for _ in range(n)]
        want, full = [0.0] * n, set()
        while True:
            rest = sum(sizes) - sum(3 * sizes[i] for i in full)
            scale = sum(weights[i] for i in range(n) if i not in full) or 1
            want = [3 * sizes[i] if i in full else rest * weights[i] / scale for i in range(n)]
            over = {i for i in range(n) if i not in full and want[i] > 3 * sizes[i] + 1e-9}
            if not over:
                break
            full |= over
        assert targets(sizes, weights) == pytest.approx(want)


def test_shards_share_all_blocks_once():
    quotas = np.array([700, 0, 13, 1])
    for shards in (1, 3, 16):
        parts = [share(quotas, shards, s) for s in range(shards)]
        sizes = [int(count.sum()) for _, count in parts]
        assert max(sizes) - min(sizes) <= 5
        for k, quota in enumerate(quotas):
            places = [p for first, count in parts for p in range(first[k], first[k] + count[k])]
            assert sorted(places) == list(range(quota))


def test_mix_comes_near_its_targets(spark, monkeypatch):
    from feedmart.llm import source_mix

    monkeypatch.setattr(source_mix, "BLOCK", 50)
    rng = random.Random(14)
    names = ["big"] * 8 + ["b", "c", None, "é"]
    rows = [(i, rng.choice(names), int(rng.lognormvariate(5, 1)), 0) for i in range(3000)] + [(5000, "tiny", 4, 0), (5001, "void", 0, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long, target int")
    found = plan_mix(docs.repartition(3), "size").collect()
    assert len(found) == len(rows)
    assert sorted(found) == sorted(plan_mix(docs.repartition(7), "size").collect())
    by = {}
    for r in found:
        assert len(r.shards) <= 3 and all(0 <= s < 16 for s in r.shards)
        by.setdefault(r.source, []).append(r)
    for rows_of in by.values():
        assert len({(r.source_size, r.target) for r in rows_of}) == 1
        assert rows_of[0].source_size == sum(r.size for r in rows_of)
        assert abs(sum(r.size * len(r.shards) for r in rows_of) - rows_of[0].target) <= max(5, 0.01 * rows_of[0].target)
    assert sum({r.source: r.target for r in found}.values()) == pytest.approx(sum(r.size for r in found))


def test_nearest_sum_equals_all_choices(monkeypatch):
    from feedmart.llm import source_mix

    rng = random.Random(18)
    for _ in range(300):
        sizes = [rng.choice([0, rng.randint(1, 9), rng.randint(1, 200)]) for _ in range(rng.randint(1, 9))]
        quota = rng.uniform(0.1, sum(sizes) + 1)
        sums = {0}
        for size in sizes:
            sums |= {size + s for s in sums}
        found = sum(np.array(sizes)[nearest(sizes, quota)])
        assert abs(found - quota) == pytest.approx(min(abs(s - quota) for s in sums))
    assert nearest([5, 3, 4, 1], 8).tolist() == [True, True, False, False]
    monkeypatch.setattr(source_mix, "WEIGHED", 10)
    assert nearest([7] * 50 + [1] * 10, 40).sum() == 10


@pytest.mark.parametrize("block, targets_up_to", [(1000, 400_000), (100, 60_000)])
def test_one_very_long_document_does_not_keep_a_source_from_its_target(spark, monkeypatch, block, targets_up_to):
    from feedmart.llm import source_mix

    monkeypatch.setattr(source_mix, "BLOCK", block)
    rows = [(s * 1000 + i, f"s{s:02}", 150) for s in range(12) for i in range(400)]
    rows += [(s * 1000 + 999, f"s{s:02}", 120_000) for s in range(12)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long")
    taken = plan_mix(docs, "size", weights=(1, 6)).withColumn("taken", F.col("size") * F.size("shards"))
    sums = taken.groupBy("source", "target").agg(F.sum("taken").alias("taken")).where(F.col("target") < targets_up_to)
    for r in sums.collect():
        assert abs(r.taken - r.target) <= 75


def test_mixed_documents(spark):
    rows = [(i, "w " * (i % 7), ["a", "b", None][i % 3], i) for i in range(90)] + [(1, None, "a", 1), (1, None, "a", 1), (None, "x y", "a", 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, shards int")
    mixed = mix_sources(docs)
    assert mixed.columns == docs.columns
    words = sum(len((r.text or "").split()) for r in mixed.collect())
    assert abs(words - sum(len((t or "").split()) for _, t, *_ in rows)) <= 6
    assert mix_sources(docs.limit(0)).count() == 0


def test_large_mixes_have_more_shards(spark, monkeypatch):
    docs = spark.range(4000).selectExpr("id AS doc_id", "CAST(id % 3 AS string) AS source", "10L AS size")
    monkeypatch.setattr(source_mix, "BLOCK", 20)
    monkeypatch.setattr(source_mix, "SHARD_WORDS", 1000)
    found = plan_mix(docs, "size").select(F.explode("shards").alias("shard")).groupBy("shard").count().collect()
    # 4000 documents are taken, so 100 a shard
    assert len(found) == 40 and max(r["count"] for r in found) < 200
