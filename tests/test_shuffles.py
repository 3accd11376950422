"""How often whole rows are shuffled for a write."""

from __future__ import annotations

from feedmart import jobs
from feedmart.operators.dedupe import dedupe_loads, dedupe_loads_for_write
from feedmart.plans import catalog
from feedmart.sources import storage


def gathered_again(*_):
    raise AssertionError("the rows are gathered by partition already")


def test_summary_loads_are_written_from_one_shuffle(spark, small, monkeypatch):
    monkeypatch.setattr(storage, "rebalanced", gathered_again)
    once = jobs.summary_rows(spark, small).count()
    assert jobs.orc_partitioned_sink(spark, small).count() == 2 * once


def test_repeated_loads_are_merged_in_one_shuffle(spark, small, monkeypatch):
    monkeypatch.setattr(catalog, "rebalanced", gathered_again)
    stored = jobs.summary_repeat_load_dedupe(spark, small)
    assert stored.exceptAll(jobs.summary_rows(spark, small).select(*stored.columns)).isEmpty()
    loads = spark.range(3000).selectExpr("id % 3 AS day", "nullif(id % 700, 5) AS value", "id AS at")
    merged, want = dedupe_loads_for_write(loads, ["at"], loads.groupBy("day").count(), rows=200), dedupe_loads(loads, ["at"])
    assert merged.exceptAll(want).isEmpty() and want.exceptAll(merged).isEmpty()
