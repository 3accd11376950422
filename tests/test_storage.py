"""Writes and loads: round trips, partition-scoped replacement and the run-log envelope."""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from feedmart.operators.dedupe import dedupe, dedupe_loads
from feedmart.operators.history import latest_rows
from feedmart.plans.catalog import Tables, ensure_tables, insert
from feedmart.plans.pipeline import RunConfig, load_countries, run_pipeline
from feedmart.plans.runs import logged_run, merge_run_log
from feedmart.plans.stages import load_summary
from feedmart.schemas import RAW_COLUMNS, RAW_SCHEMA
from feedmart.sources import tables as src
from feedmart.sources.storage import (
    export_by_date,
    read_dated_export,
    read_delimited,
    write_delimited,
    write_summary,
)
from feedmart.streaming.snapshot import merge_snapshot, read_snapshot
from feedmart.workspace import unique_name


def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def tricky_rows(spark):
    # Made-up listing rows whose text holds tabs, newlines, quotes, padding and non-ASCII.
    texts = [
        None, "", " padded ", "tab\there", "line\nbreak", 'say "hi"', "back\\slash", "crlf\r\n",
        "Côte d'Ivoire", "naïve 日本", "  ", "a,b", "\\", '"', "quote\"\ttab\nnl", "\\N", "\\\\N",
    ]
    rows = []
    for i, t in enumerate(texts):
        base = [i, t, 1, t, t, t, t, "77.2", "28.6", t, 800, "Rs.", 1, 0, None, 0, 2, "4.2", t, "12"]
        rows.append(tuple(base) + (20190610 + i % 3,))
    return spark.createDataFrame(rows, RAW_SCHEMA)


def test_tsv_round_trip_keeps_every_value(spark):
    df = tricky_rows(spark)
    path = os.path.join(scratch(), "tsv")
    write_delimited(df, path)
    back = read_delimited(spark, path)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)
    with pytest.raises(Exception):
        write_delimited(df, path)


def test_dated_export_one_folder_per_date(spark):
    df = tricky_rows(spark)
    root = os.path.join(scratch(), "exports")
    export_by_date(df, root)
    folders = sorted(d for d in os.listdir(root) if d.startswith("filedate="))
    assert folders == ["filedate=20190610", "filedate=20190611", "filedate=20190612"]
    back = read_dated_export(spark, root).select(*RAW_COLUMNS)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)


def _tables(spark):
    return ensure_tables(spark, Tables(root=scratch(), database=unique_name("t")))


def test_partition_reload_replaces_only_its_date(spark, small):
    tables = _tables(spark)
    rows = src.listing_rows(spark, small).select(*RAW_COLUMNS)
    insert(rows, tables.raw_table, "dynamic", ["filedate"])
    dates = sorted(r[0] for r in rows.select("filedate").distinct().collect())
    day = dates[3]
    batch = rows.where(F.col("filedate") == day).limit(5)
    insert(batch, tables.raw_table, "dynamic", ["filedate"])
    insert(batch, tables.raw_table, "dynamic", ["filedate"])
    stored = spark.table(tables.raw_table)
    assert stored.where(F.col("filedate") == day).count() == 5
    others = rows.where(F.col("filedate") != day)
    assert stored.where(F.col("filedate") != day).exceptAll(others).count() == 0
    assert others.exceptAll(stored.where(F.col("filedate") != day)).count() == 0
    insert(rows.where(F.col("filedate") == 1), tables.raw_table, "dynamic", ["filedate"])
    assert spark.table(tables.raw_table).count() == stored.count()


def test_manual_summary_load(spark, small):
    tables = _tables(spark)
    insert(src.listing_rows(spark, small).select(*RAW_COLUMNS), tables.raw_table, "dynamic", ["filedate"])
    load_countries(src.country_codes(spark, small), tables)
    t1 = dt.datetime(2019, 7, 9, 1, 0, tzinfo=dt.timezone.utc)
    t2 = dt.datetime(2019, 7, 10, 1, 0, tzinfo=dt.timezone.utc)
    full = load_summary(spark, tables, at=t1, user="u").cache()
    day, country = full.groupBy("p_filedate", "p_country_name").count().orderBy(F.desc("count")).first()[:2]
    load_summary(spark, tables, day, country, at=t2, user="u")
    stored = spark.table(tables.summary_table)
    slice_ = stored.where((F.col("p_filedate") == day) & (F.col("p_country_name") == country))
    assert slice_.count() == full.where((F.col("p_filedate") == day) & (F.col("p_country_name") == country)).count()
    assert {r[0] for r in slice_.select("create_datetime").distinct().collect()} == {t2.replace(tzinfo=None)}
    assert stored.where(F.col("create_datetime") == F.lit(t1)).count() == full.count() - slice_.count()
    # The name 'NA' never selects rows whose dimension name was NULL.
    assert load_summary(spark, tables, day, "NA", at=t2, user="u").count() == 0
    # An emptied slice: the raw rows of that date are gone, so the partition empties.
    spark.sql(f"ALTER TABLE {tables.raw_table} DROP PARTITION (filedate = {day})")
    assert load_summary(spark, tables, day, country, at=t2, user="u").count() == 0
    with pytest.raises(ValueError):
        load_summary(spark, tables, 20190231, country)


def test_partition_values_round_trip(spark, small):
    names = ["Côte d'Ivoire", "Trinidad/Tobago", "Sri Lanka ", "NA", "United  Kingdom"]
    rows = spark.createDataFrame(
        [(i, n) for i, n in enumerate(names)], "restaurant_id bigint, p_country_name string"
    ).withColumn("p_filedate", F.lit(20190610))
    path = os.path.join(scratch(), "orc")
    write_summary(rows, path, "append")
    back = {r.p_country_name for r in spark.read.orc(path).collect()}
    assert back == set(names)


def test_dedupe_keeps_audit_copies_or_the_earliest(spark):
    a = dt.datetime(2019, 7, 1)
    b = dt.datetime(2019, 7, 2)
    rows = spark.createDataFrame(
        [(1, "x", a, "u1"), (1, "x", b, "u2"), (1, "y", b, "u2"), (2, None, a, "u1"), (2, None, a, "u1")],
        "id int, v string, create_datetime timestamp, user_id string",
    )
    assert dedupe(rows).count() == 4
    kept = {tuple(r) for r in dedupe_loads(rows, ["create_datetime", "user_id"]).collect()}
    assert kept == {(1, "x", a, "u1"), (1, "y", b, "u2"), (2, None, a, "u1")}


def test_snapshot_merge_is_order_free(spark, small):
    rows = src.listing_rows(spark, small)
    dates = [r[0] for r in rows.select("filedate").distinct().collect()]
    random.Random(7).shuffle(dates)
    path = os.path.join(scratch(), "snapshot")
    for group in (dates[:10], dates[10:20], dates[20:]):
        merge_snapshot(spark, rows.where(F.col("filedate").isin(group)), path)
    merge_snapshot(spark, rows.where(F.col("filedate").isin(dates[:5])), path)
    merged = read_snapshot(spark, path)
    once = latest_rows(rows)
    assert merged.exceptAll(once).count() == 0 and once.exceptAll(merged).count() == 0
    assert merged.count() == rows.where("restaurant_id is not null").select("restaurant_id").distinct().count()


def test_logged_run_records_success_and_failure(spark):
    tables = _tables(spark)
    with logged_run(spark, tables.run_log_table, "LOAD-RAW", "cmd"):
        pass
    with pytest.raises(RuntimeError):
        with logged_run(spark, tables.run_log_table, "LOAD-SUMMARY"):
            raise RuntimeError("boom")
    got = sorted((r.job_step, r.job_status, r.job_end_time is None) for r in spark.table(tables.run_log_table).collect())
    assert got == [
        ("LOAD-RAW", "RUNNING", True), ("LOAD-RAW", "SUCCESS", False),
        ("LOAD-SUMMARY", "FAILED", False), ("LOAD-SUMMARY", "RUNNING", True),
    ]


def test_past_months_of_the_run_log_are_merged(spark):
    tables = _tables(spark)
    log = tables.run_log_table
    for _ in range(3):
        with logged_run(spark, log, "LOAD-RAW"):
            pass
    now = dt.datetime.now(dt.timezone.utc)
    before = spark.table(log).collect()

    def files() -> int:
        return spark.table(log).select("_metadata.file_path").distinct().count()

    assert files() == 6 and merge_run_log(spark, log, now) == []
    later = now + dt.timedelta(days=40)
    assert merge_run_log(spark, log, later) == [now.year * 100 + now.month]
    assert files() == 1 and sorted(map(str, spark.table(log).collect())) == sorted(map(str, before))
    assert merge_run_log(spark, log, later) == []
    with logged_run(spark, log, "LOAD-RAW"):
        pass
    assert spark.table(log).count() == 8


def test_pipeline_validates_before_running(spark):
    tables = Tables(root=scratch(), database=unique_name("v"))
    config = RunConfig(landing=scratch(), export_root=scratch() + "/x", tables=tables, run_date=20191301)
    with pytest.raises(ValueError):
        run_pipeline(spark, config)
    with pytest.raises(ValueError):
        run_pipeline(spark, RunConfig(landing="", export_root="", tables=tables, run_date=20190601), stages=(4,))
    assert not spark.catalog.databaseExists(tables.database)


def test_export_files_read_as_lines(spark, small):
    from feedmart.sources.export import read_export_lines

    lines = src.export_lines(spark, small).collect()
    root = scratch()
    by_file = {}
    for r in lines:
        by_file.setdefault(r.file_name, []).append(r)
    for name, rows in by_file.items():
        rows.sort(key=lambda r: r.line_no)
        with open(os.path.join(root, name), "w", encoding="utf-8", newline="") as fh:
            fh.write("\n".join(r.line for r in rows) + "\n")
    back = {tuple(r) for r in read_export_lines(spark, root).collect()}
    assert back == {(r.file_name, r.line_no, r.line) for r in lines}


def test_failed_stage_stops_the_run(spark):
    root = scratch()
    tables = Tables(root=root, database=unique_name("f"))
    config = RunConfig(
        landing=os.path.join(root, "no-such-landing"),
        export_root=os.path.join(root, "exports"),
        tables=tables,
        run_date=20190620,
    )
    with pytest.raises(Exception):
        run_pipeline(spark, config)
    log = [(r.job_step, r.job_status) for r in spark.table(tables.run_log_table).collect()]
    assert sorted(log) == [("JSON-TO-CSV", "FAILED"), ("JSON-TO-CSV", "RUNNING")]
    assert spark.table(tables.summary_table).count() == 0


def test_read_feed_and_raw_from_files(spark, small, tmp_path):
    from feedmart.plans.catalog import dedupe_table
    from feedmart.sources.export import read_raw
    from feedmart.sources.feed import read_feed, read_feed_folder

    for table, text_col in (("feed_lines", "body"), ("export_lines", "line")):
        rows = src.read_table(spark, small, table).collect()
        by_file = {}
        for r in rows:
            by_file.setdefault(r.file_name, []).append(r)
        for name, own in by_file.items():
            own.sort(key=lambda r: r.line_no)
            (tmp_path / name).write_text("\n".join(getattr(r, text_col) for r in own) + "\n", encoding="utf-8", newline="")
    from feedmart import jobs

    pages = read_feed_folder(spark, str(tmp_path)).select("file_name", "line_no", "page_index")
    assert pages.count() == jobs.json_folder_scan(spark, small).count()
    assert read_feed(spark, str(tmp_path), multi_line=True).select("file_name").distinct().count() >= 1
    raw = read_raw(spark, str(tmp_path))
    expected = jobs.raw_table_scan(spark, small)
    assert raw.exceptAll(expected).count() == 0 and expected.exceptAll(raw).count() == 0

    tables = _tables(spark)
    rows = src.listing_rows(spark, small).select(*RAW_COLUMNS)
    insert(rows.unionAll(rows), tables.raw_table, "dynamic", ["filedate"])
    dedupe_table(spark, tables.raw_table, ["filedate"])
    assert spark.table(tables.raw_table).count() == rows.distinct().count()


def test_text_files_hold_a_limited_number_of_rows(spark, tmp_path):
    """A file of this kind is read by one task."""
    rows = spark.range(600_000).coalesce(1).selectExpr("id AS restaurant_id", "'Made-up Cafe' AS restaurant_name")
    write_delimited(rows, str(tmp_path / "rows"))
    assert len(list((tmp_path / "rows").glob("part-*"))) == 3
