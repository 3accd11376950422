"""Switching of partitions: stops at any time, odd names, and tables registered anew."""

from __future__ import annotations

import pytest
from pyspark.sql.types import IntegerType, StringType, StructType

from feedmart.plans import catalog
from feedmart.plans.catalog import create_table, dedupe_table, insert, unused_folders
from feedmart.workspace import unique_name

SCHEMA = StructType().add("v", StringType()).add("day", IntegerType()).add("place", StringType())
PARTS = ["day", "place"]
ODD = ["a/b", "it's", "50 %", "back\\slash", "x=y", "日本", "NA", None, "a:b", "{q}"]


@pytest.fixture(params=["parquet", "orc"])
def table(spark, tmp_path, request):
    """A table of one row for each odd place on two days, and its means of registering it."""
    database = unique_name("switch")
    spark.sql(f"CREATE DATABASE {database}")
    name = f"`{database}`.`rows`"

    def register():
        create_table(spark, name, SCHEMA, request.param, f"{tmp_path}/rows", PARTS)
        return name

    register()
    insert(frame(spark, [("old", d, p) for d in (1, 2) for p in ODD]), name, "dynamic", PARTS)
    return register


def frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def held(spark, name):
    return sorted(map(tuple, spark.table(name).collect()), key=repr)


def again(spark, register):
    """What a session that does not know the table finds in its folder."""
    spark.sql(f"DROP TABLE {register()}")
    return held(spark, register())


def rows(day_one, day_two, *more):
    found = [(day_one, 1, p) for p in ODD] + [(day_two, 2, p) for p in ODD]
    return sorted([*found, *more], key=repr)


def test_switch_replaces_the_partitions_of_its_rows(spark, table):
    name = table()
    insert(frame(spark, [("new", 2, p) for p in ODD] + [("new", 3, "x")]), name, "switch", PARTS)
    want = rows("old", "new", ("new", 3, "x"))
    assert held(spark, name) == want == again(spark, table)
    assert len(unused_folders(spark, name, PARTS)) == len(ODD)
    insert(frame(spark, []), name, "switch", PARTS)
    assert held(spark, name) == want


def test_a_stop_in_between_leaves_the_old_rows(spark, table, monkeypatch):
    def stop(*_):
        raise RuntimeError("stopped before the switch")

    name = table()
    twice = frame(spark, [("old", 1, "x"), ("old", 1, "x")])
    insert(twice, name, "append")
    before = held(spark, name)
    for step in ("move_folder", "_point_at"):
        with monkeypatch.context() as patch:
            patch.setattr(catalog, step, stop)
            with pytest.raises(RuntimeError):
                dedupe_table(spark, name, PARTS)
        assert held(spark, name) == before
    dedupe_table(spark, name, PARTS)
    assert held(spark, name) == rows("old", "old", ("old", 1, "x"))


@pytest.mark.parametrize("mode", ["dynamic", "replace"])
def test_other_writes_after_a_switch(spark, table, mode):
    name = table()
    insert(frame(spark, [("new", 2, p) for p in ODD]), name, "switch", PARTS)
    insert(frame(spark, [("last", 2, p) for p in ODD]), name, mode, PARTS)
    want = rows("old", "last") if mode == "dynamic" else sorted([("last", 2, p) for p in ODD], key=repr)
    assert held(spark, name) == want == again(spark, table)
