"""Physical plans: pruning, pushdown, broadcast join, single shuffle, no Python in the hot path."""

from __future__ import annotations

import tempfile


from feedmart import jobs
from feedmart.operators.filters import for_country_name, for_filedate
from feedmart.operators.summary import build_summary
from feedmart.plans.catalog import Tables, ensure_tables, insert
from feedmart.schemas import RAW_COLUMNS
from feedmart.sources import tables as src
from feedmart.workspace import unique_name

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def formatted(df) -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_summary_is_broadcast_joined_without_python(spark, small):
    df = jobs.summary_rows(spark, small)
    text = formatted(df)
    assert "BroadcastHashJoin" in text
    assert "SortMergeJoin" not in text
    assert not any(p in text for p in PYTHON_NODES)
    assert plan(df).count("Exchange hashpartitioning") == 1


def test_manual_load_prunes_partitions_and_pushes_the_country(spark, small):
    tables = ensure_tables(spark, Tables(root=tempfile.mkdtemp(prefix="run-", dir="/tmp"), database=unique_name("p")))
    insert(src.listing_rows(spark, small).select(*RAW_COLUMNS), tables.raw_table, "dynamic", ["filedate"])
    raw = for_filedate(spark.table(tables.raw_table), 20190620)
    dim = for_country_name(src.country_codes(spark, small), "India")
    text = formatted(build_summary(raw, dim, at="2019-07-09 01:00:00", user="u"))
    assert "PartitionFilters: [isnotnull(filedate" in text and "(filedate#" in text and "= 20190620)" in text
    assert "PushedFilters: [IsNotNull(country), EqualTo(country,India)" in text


def test_reports_read_only_the_columns_they_use(spark, small):
    text = formatted(jobs.approx_distinct_restaurants(spark, small))
    read = [line for line in text.splitlines() if line.strip().startswith("ReadSchema")]
    assert read and all("loaded_at" not in line and "address" not in line for line in read)
    assert "restaurant_id" in read[0] and "country_code" in read[0]


def test_feed_parsing_stays_in_the_jvm(spark, small):
    for df in (jobs.flatten_fields(spark, small), jobs.feed_file_stats(spark, small),
               jobs.raw_table_scan(spark, small), jobs.export_file_validation(spark, small)):
        assert not any(p in formatted(df) for p in PYTHON_NODES)
    for df in (jobs.flatten_fields(spark, small), jobs.raw_table_scan(spark, small)):
        assert "*(" in plan(df)


def test_latest_status_reduces_map_side(spark, small):
    text = formatted(jobs.latest_step_status(spark, small))
    assert "Window" not in text
    assert text.count("HashAggregate") + text.count("ObjectHashAggregate") + text.count("SortAggregate") >= 2


def test_conflicting_versions_aggregate_before_each_shuffle(spark, small):
    text = plan(jobs.conflicting_listing_versions(spark, small))
    assert text.count("Exchange hashpartitioning") == 2
    assert "mode=Partial" in text or "partial_" in text


def test_partitioned_write_is_rebalanced(spark, small):
    df = jobs.summary_rows(spark, small).hint("rebalance", "p_filedate", "p_country_name")
    assert "REBALANCE_PARTITIONS_BY_COL" in formatted(df)


def test_each_feed_line_is_parsed_once(spark, small):
    for job in (jobs.flatten_fields, jobs.explode_restaurants, jobs.json_folder_scan, jobs.feed_restaurants_by_date):
        assert plan(job(spark, small)).count("parseJson") == 1
