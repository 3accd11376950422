"""How many rows a task holds in memory to remove repeats."""

from __future__ import annotations

import re

import pytest

from feedmart import jobs
from feedmart.operators.dedupe import dedupe_for_write
from feedmart.plans.catalog import session_setting


def test_a_large_partition_is_shared_by_tasks(spark):
    rows = spark.range(400_000).selectExpr("1 AS day", "id AS value")
    spread = dedupe_for_write(rows, rows.groupBy("day").count())
    with session_setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        assert spread.selectExpr("spark_partition_id()").distinct().count() > 1


@pytest.mark.parametrize(
    "job",
    [
        jobs.cuisine_class_share,
        jobs.load_reconciliation,
        jobs.rating_colour_counts,
        jobs.summary_partition_counts,
        jobs.summary_partition_drift,
        jobs.duplicate_load_report,
    ],
)
def test_repeats_are_looked_for_after_the_shuffle(spark, small, job):
    """Spark's own shuffle of whole rows comes after a search for repeats in all that a task reads."""
    plan = job(spark, small)._jdf.queryExecution().executedPlan().toString()
    shuffles = re.findall(r"hashpartitioning\(([^)]*)\), (\w+)", plan)
    assert [how for by, how in shuffles if "longitude" in by] == ["REPARTITION_BY_COL"]
