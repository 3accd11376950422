"""The whole corpus pipeline over a small invented folder."""

from __future__ import annotations

import random

import corpus_pipeline
from feedmart.llm.packing import sequences
from tests.llm.test_toxicity import invented
from tests.llm.texts import edited, prose

CLASHING = ["id", "size", "row", "shard", "shards", "target", "lines_removed", "kept", "rate", "component_id", "_block"]


def test_stages(spark, tmp_path):
    rng = random.Random(16)
    base = prose(rng, 300)
    rows = [(i, t, "en", f"site{i % 12}", len(t)) for i, t, _ in invented(400)]
    rows += [(1000 + i, edited(rng, base, i % 3), "en", f"site{i % 4}", 1) for i in range(12)] + [(2000, None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    # names that the stages use themselves
    docs = docs.selectExpr("*", *[f"1 AS {name}" for name in CLASHING])
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels = spark.createDataFrame([(i, toxic) for i, _, toxic in invented(400)], "doc_id long, toxic int")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, str(tmp_path))
        results[name] = docs.collect()
        docs = spark.createDataFrame(results[name], docs.schema)
    assert {len(r) for name in list(results)[:-1] for r in results[name]} == {5 + len(CLASHING)}
    calm = {r.doc_id for r in results["toxicity"]}
    assert len(calm & {i for i, _, toxic in invented(400) if toxic}) <= 4
    assert len(calm) >= 325
    assert len([r for r in results["near dedup"] if 1000 <= (r.doc_id or 0) < 2000]) == 1
    mixed = sorted(r.doc_id for r in results["source mix"])
    assert sorted(r.doc_id for r in results["packing"] if r.piece == 0) == mixed
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert packed.count() == len(results["packing"])
    tokens = {r.sequence_id: len(r.ids) // 4 for r in sequences(packed).collect()}
    assert sum(tokens.values()) == sum(r.length for r in results["packing"])
    assert max(tokens.values()) <= 1024


def test_copies_that_share_four_fifths_are_dropped(spark):
    words = prose(random.Random(17), 104).split()
    # 82 of 100 shingles are common to both texts
    rows = [(1, " ".join(words)), (2, " ".join(words[:86])), (3, " ".join(words[:70]))]
    left = corpus_pipeline.drop_copies(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert sorted(r.doc_id for r in left.collect()) == [1]
