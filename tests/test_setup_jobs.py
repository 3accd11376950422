"""Jobs that stamp rows and set tables up, as they are called by users."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from feedmart import jobs
from feedmart.sources import tables as src


def test_audit_columns_stamp_every_row(spark, small):
    rows = src.listing_rows(spark, small)
    at = dt.datetime(2019, 7, 9, 1, 2, 3, 999_999, tzinfo=dt.timezone.utc)
    found = jobs.audit_columns(spark, small, at, "loader")
    assert found.columns == [*rows.columns, "create_datetime", "user_id"]
    same = found.select(rows.columns)
    assert same.exceptAll(rows).isEmpty() and rows.exceptAll(same).isEmpty()
    stamps = found.select(F.unix_micros("create_datetime"), "user_id").distinct().collect()
    assert list(map(tuple, stamps)) == [(int(at.replace(microsecond=0).timestamp()) * 1_000_000, "loader")]


def test_audit_columns_default_to_now_and_the_session_user(spark, small):
    before = dt.datetime.now(dt.timezone.utc).timestamp()
    stamps = jobs.audit_columns(spark, small).select(F.unix_micros("create_datetime"), "user_id").distinct().collect()
    after = dt.datetime.now(dt.timezone.utc).timestamp()
    ((micros, user),) = stamps
    assert micros % 1_000_000 == 0 and int(before) <= micros // 1_000_000 <= after
    assert user == spark.sql("SELECT current_user()").first()[0]


def test_catalog_setup_creates_and_fills_the_tables(spark, small):
    found = {r.role: r for r in jobs.catalog_table_setup(spark, small).collect()}
    assert {role: r["rows"] for role, r in found.items()} == {
        "raw": src.listing_rows(spark, small).count(),
        "dim_country": src.country_codes(spark, small).count(),
        "summary": 0,
        "run_log": 0,
    }
    for r in found.values():
        details = spark.sql(f"DESCRIBE TABLE EXTENDED `{r.database}`.`{r.table_name}`").collect()
        location = next(d.data_type for d in details if d.col_name == "Location")
        assert location.removeprefix("file:").rstrip("/") == r.location.removeprefix("file:").rstrip("/")
