"""Fingerprints against true shingle overlaps, and the edited-text comparison."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from feedmart.llm import fingerprints, queries
from tests.llm.test_near_duplicates import shingle_set
from tests.llm.texts import edited, prose


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(9)
    base = prose(rng, 1500)
    some = [edited(rng, base, n) for n in (0, 0, 20, 60, 150)] + [prose(rng, n) for n in (1, 3, 30, 300)]
    return [*some, base[:900], "", "  ", None, "ÄÖ 漢字 🙂 ok"]


def test_likeness_follows_overlap(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    docs = fingerprints.add_sketch(docs, "text", "sketch")
    both = docs.alias("a").join(docs.alias("b"), F.col("a.id") <= F.col("b.id"))
    near = fingerprints.likeness(F.col("a.sketch"), F.col("b.sketch"))
    for a, b, found in both.select("a.id", "b.id", near).collect():
        one, two = shingle_set(texts[a]), shingle_set(texts[b])
        true = len(one & two) / len(one | two) if one | two else 1.0
        assert found == pytest.approx(true, abs=0.15), (a, b)
        if one == two:
            assert found == 1


def test_documents_and_their_edits(spark, texts, tmp_path):
    ids = [5, 6, 7, 255, 256, 1000, 10**12, -3, 8, 9, 10, 11, 512, 513]
    rows = list(zip(ids, texts, strict=True))
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: r for r in queries.document_fingerprints(spark, str(tmp_path)).collect()}
    order = sorted(rows, reverse=True)
    for (key, text), (_, after) in zip(order, order[1:] + order[:1], strict=True):
        text, after = text or "", after or ""
        third = len(text) // 3
        want = text[: len(text) - third] + after[:third]
        assert found[key].n_chars == len(text)
        assert found[key].edited_sha256 == hashlib.sha256(want.encode()).hexdigest()
    assert found[5].fingerprint == found[6].fingerprint != found[7].fingerprint
    assert found[6].near_next == 1 and 0.3 < found[7].near_edited < 0.8


def test_merged_sketches_and_containment(spark):
    rng = random.Random(4)
    long, short, other = prose(rng, 20_000), prose(rng, 20), prose(rng, 3000)
    part = " ".join(long.split()[500:3500])
    half = f"{part} {other}"
    docs = spark.createDataFrame([(part, long, half, short)], "part string, long string, half string, short string")
    for name in docs.columns:
        docs = fingerprints.add_sketch(docs, name, f"{name}_sketch")
    # the join of two texts has four shingles more than both, those across the seam
    docs = fingerprints.add_sketch(docs.withColumn("both", F.concat_ws(" ", "short", "part")), "both", "both_sketch")
    sketch = {n: F.col(f"{n}_sketch") for n in ("part", "long", "half", "short", "both")}
    merged = fingerprints.merged(sketch["short"], sketch["part"])
    found = docs.select(
        fingerprints.containment(sketch["part"], sketch["long"]).alias("inside"),
        fingerprints.containment(sketch["half"], sketch["long"]).alias("half"),
        fingerprints.containment(sketch["short"], sketch["short"]).alias("itself"),
        fingerprints.likeness(merged, sketch["both"]).alias("merged"),
        fingerprints.containment(sketch["part"], merged).alias("kept"),
    ).first()
    assert found.inside == found.itself == found.kept == 1
    assert found.half == pytest.approx(0.5, abs=0.1)
    assert found.merged > 0.97


def test_repeated_and_missing_ids(spark, tmp_path):
    rows = [(i, f"text {i}") for i in range(600)] + [(255, "again"), (256, "again"), (256, "text 256"), (None, "lost"), (None, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = queries.document_fingerprints(spark, str(tmp_path)).collect()
    assert len(found) == len(rows)
    order = sorted((r for r in rows if r[0] is not None), key=lambda r: (-r[0], r[1]))
    want = [t[: len(t) - len(t) // 3] + u[: len(t) // 3] for (_, t), (_, u) in zip(order, order[1:] + order[:1], strict=True)]
    want += ["los", ""]
    assert sorted(r.edited_sha256 for r in found) == sorted(hashlib.sha256(w.encode()).hexdigest() for w in want)


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert queries.document_fingerprints(spark, str(tmp_path)).count() == 0
