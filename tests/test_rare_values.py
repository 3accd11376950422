"""Values that the delivered tables do not hold but that jobs must not trip over."""

from __future__ import annotations

import datetime as dt
import json

from feedmart.operators.dedupe import dedupe_for_write, dedupe_loads
from feedmart.operators.event_logs import run_statistics
from feedmart.operators.reports import duplicate_report, load_reconciliation, rating_text_mismatch
from feedmart.plans.catalog import session_setting
from feedmart.schemas import RAW_SCHEMA


def listing(key: int, filedate: int | None = 20190620, **values) -> tuple:
    """A made-up listing row."""
    named = {"restaurant_id": key, "country_code": 1, "cuisines": "Goan", "filedate": filedate} | values
    return tuple(named.get(f.name) for f in RAW_SCHEMA)


def test_rows_without_a_file_date_are_reported(spark):
    rows = spark.createDataFrame([listing(1), listing(2, None), listing(3, None)], RAW_SCHEMA)
    found = duplicate_report(rows.selectExpr("*", "'a.csv' AS source_file")).collect()
    assert {(r.filedate, r.rows, r.source_files) for r in found} == {(20190620, 1, 1), (None, 2, 1)}
    dim = spark.createDataFrame([(1, "India")], "country_code int, country string")
    summary = rows.withColumnRenamed("filedate", "p_filedate")
    assert {(r.filedate, r.summary_rows) for r in load_reconciliation(rows, dim, summary).collect()} == {(20190620, 1), (None, 2)}


def test_ratings_of_any_size_are_numbers(spark):
    ratings = ["9" * 30, " 4.90 ", "4.9", "NEW", "0"]
    rows = [listing(i, aggregate_rating=r, rating_text="Good") for i, r in enumerate(ratings)]
    found = {(r.expected_text, r.rows) for r in rating_text_mismatch(spark.createDataFrame(rows, RAW_SCHEMA)).collect()}
    assert found == {(None, 1), ("Excellent", 2), ("Not rated", 1)}


def test_a_known_load_time_comes_before_a_missing_one(spark):
    times = [None, dt.datetime(2019, 7, 2), dt.datetime(2019, 7, 1)]
    rows = spark.createDataFrame([(1, t, f"f{i}") for i, t in enumerate(times)] + [(2, None, "x")], "id int, at timestamp, file string")
    assert {(r.id, r.file) for r in dedupe_loads(rows, ["at", "file"]).collect()} == {(1, "f2"), (2, "x")}


def test_event_logs_with_absurd_numbers(spark):
    events = [
        {"Event": "SparkListenerApplicationStart", "App Name": "a", "Timestamp": 1_560_000_000_000},
        {"Event": "SparkListenerApplicationEnd", "Timestamp": 9_000_000_000_000_000_000},
        {"Event": "SparkListenerEnvironmentUpdate", "Spark Properties": {"spark.driver.memory": "99999999999999t"}},
    ]
    logs = spark.createDataFrame([("run", i, json.dumps(e)) for i, e in enumerate(events)], "log_name string, line_no int, line string")
    row = run_statistics(logs).collect()[0]
    assert row.start_time is not None and row.end_time is None and row.driver_memory_mb is None


def test_one_shuffle_removes_repeats_and_spreads_a_large_partition(spark):
    rows = spark.range(4000).selectExpr("if(id < 3000, 1, id % 7) AS day", "id % 1500 AS value", "CAST(NULL AS string) AS nothing")
    sizes = rows.groupBy("day").count()
    spread = dedupe_for_write(rows, sizes, rows=500)
    want = rows.distinct()
    assert spread.exceptAll(want).count() == 0 and want.exceptAll(spread).count() == 0
    with session_setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        assert spread.selectExpr("day", "spark_partition_id() AS part").where("day = 1").distinct().count() > 1
    plan = dedupe_for_write(rows, sizes.limit(0))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("REPARTITION_BY_COL") == 1 and "rebalance" not in plan.lower()
