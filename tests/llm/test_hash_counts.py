"""Counts of hashes over a whole table."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pytest

from feedmart.llm import hash_counts
from feedmart.llm.hash_counts import count_hashes, parts_for, shared_folder


def _counted(spark, parts: int):
    rows = spark.range(3000, numPartitions=3).selectExpr("id * id % 1009 AS hash")
    folder = shared_folder(spark, "counts")

    def emit(batch):
        yield {"some": batch.column(0).to_numpy().astype(np.uint64) << np.uint64(50)}

    return count_hashes(rows, emit, ["some", "none"], folder, parts)


def test_counts_by_hash(spark):
    counts = _counted(spark, 5)
    want = Counter(i * i % 1009 << 50 for i in range(3000))
    keys = np.arange(1200, dtype=np.uint64) << np.uint64(50)
    assert counts["some"].of(keys).tolist() == [want[int(k)] for k in keys]
    assert (counts["some"].entries, counts["some"].total) == (len(want), 3000)
    assert counts["none"].of(keys).sum() == 0


def test_a_missing_file_is_an_error(spark):
    counts = _counted(spark, 5)["some"]
    os.remove(f"{counts.folder}/some-0-keys.npy")
    with pytest.raises(FileNotFoundError):
        counts.of(np.zeros(1, np.uint64))


def test_parts_grow_with_the_rows(spark, monkeypatch):
    monkeypatch.setattr(hash_counts, "ROWS", 10)
    assert parts_for(spark.range(1000)) == 100
    assert parts_for(spark.range(5)) == int(spark.conf.get("spark.sql.shuffle.partitions"))
