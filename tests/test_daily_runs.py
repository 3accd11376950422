"""The daily run and the streams over several days, with late, repeated and missing input."""

from __future__ import annotations

import json
import os
import tempfile

import pytest

from feedmart.operators.runlog import run_durations
from feedmart.plans.catalog import Tables
from feedmart.plans.pipeline import RunConfig, run_pipeline
from feedmart.schemas import LOADED_COLUMNS, RAW_SCHEMA
from feedmart.streaming import ingest
from feedmart.streaming.snapshot import merge_snapshot, read_snapshot
from feedmart.workspace import unique_name


def page(*ids: int) -> str:
    """A made-up feed page of restaurants with these ids."""
    one = [{"restaurant": {"R": {"res_id": i}, "name": f"R{i}", "location": {"country_id": 1}, "cuisines": "Goan"}} for i in ids]
    return json.dumps({"restaurants": one}) + "\n"


@pytest.fixture()
def setup(tmp_path) -> tuple[str, RunConfig]:
    landing = tmp_path / "landing"
    landing.mkdir()
    (tmp_path / "countries.csv").write_text("1,India\n2,Chile\n")
    config = dict(
        landing=str(landing),
        export_root=f"{tmp_path}/exports",
        tables=Tables(root=f"{tmp_path}/tables", database=unique_name("daily")),
        countries=f"{tmp_path}/countries.csv",
        at="2019-07-01 01:00:00",
        user="u",
    )
    return landing, config


def contents(spark, config) -> dict[int, set[int]]:
    out = {}
    for r in spark.table(config["tables"].summary_table).collect():
        out.setdefault(r.p_filedate, set()).add(r.restaurant_id)
    return out


def test_runs_on_following_days_take_only_new_files(spark, setup):
    landing, config = setup
    (landing / "dump_a_1.json").write_text(page(1, 2))
    (landing / "file1.json").write_text(page(3))
    run_pipeline(spark, RunConfig(**config, run_date=20190620))
    assert contents(spark, config) == {20190620: {1, 2}, 20190609: {3}}
    (landing / "dump_a_2.json").write_text(page(4))
    run_pipeline(spark, RunConfig(**config, run_date=20190621))
    want = {20190620: {1, 2}, 20190609: {3}, 20190621: {4}}
    assert contents(spark, config) == want
    run_pipeline(spark, RunConfig(**config, run_date=20190622))
    assert contents(spark, config) == want
    log = spark.table(config["tables"].run_log_table)
    assert log.select("job_id").distinct().count() == 9
    assert sum(r.runs for r in run_durations(log).collect()) == 9


def test_stage_two_catches_up_with_waiting_exports(spark, setup):
    landing, config = setup
    for day, key in ((20190620, 1), (20190621, 2)):
        (landing / f"dump_a_{key}.json").write_text(page(key))
        run_pipeline(spark, RunConfig(**config, run_date=day), stages=(1,))
    run_pipeline(spark, RunConfig(**config, run_date=20190622), stages=(2, 3))
    assert contents(spark, config) == {20190620: {1}, 20190621: {2}}


def test_manual_mode_and_missing_countries(spark, setup):
    landing, config = setup
    (landing / "file1.json").write_text(page(1))
    (landing / "file2.json").write_text(page(2))
    run_pipeline(spark, RunConfig(**config, run_date=20190620))
    (landing / "file1.json").write_text(page(7))
    (landing / "file2.json").write_text(page(8))
    os.utime(landing / "file1.json", (2e9, 2e9))
    os.utime(landing / "file2.json", (2e9, 2e9))
    run_pipeline(spark, RunConfig(**config, run_date=20190621, filedate=20190609, country="India"))
    assert contents(spark, config) == {20190609: {7}, 20190610: {2}}
    with open(config["countries"], "w") as out:
        out.write("\n")
    with pytest.raises(ValueError, match="dimension is empty"):
        run_pipeline(spark, RunConfig(**config, run_date=20190622))
    assert contents(spark, config) == {20190609: {7}, 20190610: {2}}
    with pytest.raises(ValueError):
        run_pipeline(spark, RunConfig(**config, run_date=20190622, filedate=20190609))


def test_ingest_takes_very_old_files_and_replays_with_the_first_date(spark, tmp_path, monkeypatch):
    landing = tmp_path / "landing"
    landing.mkdir()
    name = f"{unique_name('ingest')}"
    spark.sql(f"CREATE DATABASE {name}")
    args = dict(landing=str(landing), table=f"`{name}`.`raw`", location=f"{tmp_path}/raw", checkpoint=f"{tmp_path}/check")
    (landing / "a.json").write_text(page(1))
    (landing / "a2.json").write_text(page(3))
    ingest.ingest_new(spark, **args, default_date=20190620)
    assert spark.sql(f"SHOW PARTITIONS `{name}`.`raw`").count() == 1
    (landing / "b.json").write_text(page(2))
    os.utime(landing / "b.json", (0, 0))
    insert = ingest.insert

    def insert_then_stop(*values, **options):
        insert(*values, **options)
        raise RuntimeError("stopped before the batch was committed")

    monkeypatch.setattr(ingest, "insert", insert_then_stop)
    with pytest.raises(Exception):
        ingest.ingest_new(spark, **args, default_date=20190621)
    monkeypatch.setattr(ingest, "insert", insert)
    found = ingest.ingest_new(spark, **args, default_date=20190622)
    assert {(r.restaurant_id, r.filedate) for r in found.collect()} == {(1, 20190620), (3, 20190620), (2, 20190621)}
    assert found.count() == 3


def test_ingest_adds_to_open_parts_until_they_are_full(spark, tmp_path, monkeypatch):
    landing = tmp_path / "landing"
    landing.mkdir()
    name = unique_name("ingest")
    spark.sql(f"CREATE DATABASE {name}")
    args = dict(landing=str(landing), table=f"`{name}`.`raw`", location=f"{tmp_path}/raw", default_date=20190620)
    monkeypatch.setattr(ingest, "FULL_PART", 4)
    partitions = []
    for i in range(0, 10, 2):
        (landing / f"dump_a_{i}.json").write_text(page(i, i + 1))
        found = ingest.ingest_new(spark, **args, checkpoint=f"{tmp_path}/check")
        assert sorted(r.restaurant_id for r in found.collect()) == list(range(i + 2))
        partitions.append(spark.sql(f"SHOW PARTITIONS `{name}`.`raw`").count())
    assert partitions == [1, 1, 2, 2, 3]

    # the last batch is run again, as after a stop before it was committed
    (last,) = [p for p in (tmp_path / "check" / "commits").iterdir() if p.name == "4"]
    last.unlink()
    (tmp_path / "check" / "commits" / ".4.crc").unlink(missing_ok=True)
    found = ingest.ingest_new(spark, **args, checkpoint=f"{tmp_path}/check")
    assert sorted(r.restaurant_id for r in found.collect()) == list(range(10))

    # another stream into the same table has parts of its own
    found = ingest.ingest_new(spark, **args, checkpoint=f"{tmp_path}/other")
    assert sorted(r.restaurant_id for r in found.collect()) == sorted([*range(10)] * 2)


def test_snapshot_survives_empty_batches_and_unfinished_versions(spark, small):
    from feedmart.sources import tables as src

    path = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = src.listing_rows(spark, small).select(*LOADED_COLUMNS)
    merge_snapshot(spark, rows.limit(0), path)
    merge_snapshot(spark, rows.where("filedate < 20190620"), path)
    whole = merge_snapshot(spark, rows, path)
    count = read_snapshot(spark, path).count()
    os.makedirs(whole[:-1].removeprefix("file:") + "9")
    assert read_snapshot(spark, path).count() == count > 0


def test_manual_correction_run(spark, medium):
    from pyspark.sql import functions as F

    from feedmart import jobs
    from feedmart.operators.summary import build_summary
    from feedmart.sources import feed
    from feedmart.sources import tables as src

    landed = src.read_table(spark, medium, "landed_files").where("file_name like '%.json'").collect()
    landed.sort(key=lambda r: (r.arrived_at, r.landing_id))
    first = {(r.source, r.file_name): r for r in reversed(landed)}
    last = {(r.source, r.file_name): r for r in landed}
    corrected = [k[1] for k in first if first[k].content != last[k].content and k[1].startswith("file")]
    assert corrected
    day = 20190608 + int(corrected[0][4])

    def summary(deliveries, at):
        rows = [(r.file_name, i, b) for r in deliveries for i, b in enumerate(bytes(r.content).decode().removesuffix("\n").split("\n"))]
        lines = spark.createDataFrame(rows, "file_name string, line_no int, body string")
        return build_summary(feed.feed_listings(lines, jobs.RUN_DATE), src.country_codes(spark, medium), at=at, user=jobs.LOAD_USER)

    def plain(rows):
        return sorted((tuple(r) for r in rows.collect()), key=repr)

    chosen = (F.col("p_filedate") == day) & (F.col("p_country_name") == "India")
    want = summary(first.values(), jobs.LOAD_TIME).where(~chosen).unionByName(summary(last.values(), jobs.LATER_LOAD_TIME).where(chosen))
    found = jobs.manual_correction_run(spark, medium, filedate=day)
    assert plain(found) == plain(want)
    assert found.where(chosen).count() > 0


def test_catching_up_equals_a_run_every_day(spark, medium):
    import datetime as dt

    from feedmart import jobs
    from feedmart.operators.summary import build_summary
    from feedmart.schemas import RAW_COLUMNS
    from feedmart.sources import export, feed
    from feedmart.sources import tables as src

    landed = [r for r in src.read_table(spark, medium, "landed_files").collect() if r.file_name.endswith((".json", ".csv"))]
    landed.sort(key=lambda r: (r.arrived_at, r.landing_id))
    lines = [
        (r.landing_id, r.file_name, i, body)
        for r in landed
        for i, body in enumerate(bytes(r.content).decode().removesuffix("\n").split("\n"))
    ]
    lines = spark.createDataFrame(lines, "id long, file_name string, line_no int, body string").repartition(8)
    flat = export.loadable_rows(lines.where("file_name like '%.csv'"), "body", ("id",)).select(*RAW_COLUMNS, "id")
    # file date 0 stands for the date of the run that takes the file
    held = {}
    for row in feed.feed_listings(lines, 0, ("id",)).select(*RAW_COLUMNS, "id").unionByName(flat).collect():
        held.setdefault(row.id, []).append(row[:-1])
    at = landed[0].arrived_at.replace(hour=1, minute=0, second=0, microsecond=0)
    by_date, last = {}, None
    while landed:
        found = {(r.source, r.file_name): r.landing_id for r in landed if r.arrived_at < at}
        landed = [r for r in landed if r.arrived_at >= at]
        new = {}
        for row in [row for key in found.values() for row in held.get(key, [])]:
            date = row[-1] or int(f"{at:%Y%m%d}")
            new.setdefault(date, []).append((*row[:-1], date))
        by_date |= new
        last = at if found else last
        at += dt.timedelta(days=1)
    raw = spark.createDataFrame([row for rows in by_date.values() for row in rows], RAW_SCHEMA)
    want = build_summary(raw, src.country_codes(spark, medium), at=last.replace(tzinfo=dt.timezone.utc), user="u")
    result = jobs.daily_new_file_runs(spark, medium, user="u")
    assert result.count() > 0
    assert result.exceptAll(want).count() == 0 and want.exceptAll(result).count() == 0


def test_deliveries_belong_to_the_run_after_their_arrival(spark, setup):
    landing, config = setup
    config |= {"run_hour": 1, "at": None, "quarantine_path": f"{landing}-bad", "archive_path": f"{landing}-done"}

    def deliver(source, name, text, day, hour):
        (landing / source).mkdir(exist_ok=True)
        (landing / source / name).write_text(text)
        time = 1_560_988_800 + 86_400 * (day - 20) + 3600 * hour  # day 20 is 2019-06-20
        os.utime(landing / source / name, (time, time))

    def flat(key):
        return "\t".join([str(key), "R", "1", *["x"] * 6, "Goan", *["1"] * 10]) + "\n"

    deliver("a", "dump_1.json", page(1), 20, 0.9)
    deliver("a", "dump_2.json", page(2) + "{cut", 20, 1)
    deliver("b", "dump_2.json", page(3), 21, 0.5)
    deliver("b", "listings_20190601.csv", flat(4), 20, 5)
    deliver("b", "late.json", page(9), 22, 2)
    summary = run_pipeline(spark, RunConfig(**config, run_date=20190622))
    assert contents(spark, config) == {20190620: {1}, 20190621: {2, 3}, 20190601: {4}}
    assert {str(r.create_datetime) for r in summary.collect()} == {"2019-06-21 01:00:00"}
    assert [r.body for r in spark.read.parquet(config["quarantine_path"]).collect()] == ["{cut"]
    # again: nothing is new
    log = spark.table(config["tables"].run_log_table)
    run_pipeline(spark, RunConfig(**config, run_date=20190622))
    assert {str(r.create_datetime) for r in spark.table(config["tables"].summary_table).collect()} == {"2019-06-21 01:00:00"}
    assert log.where("job_step = 'LOAD-SUMMARY'").select("job_id").distinct().count() == 1
    # delivered again, and one that shows up after its run is over
    deliver("b", "listings_20190601.csv", flat(5), 22, 3)
    deliver("a", "dump_0.json", page(6), 20, 0.5)
    run_pipeline(spark, RunConfig(**config, run_date=20190623))
    assert contents(spark, config) == {20190620: {1}, 20190621: {2, 3}, 20190601: {5}, 20190623: {6, 9}}
    assert spark.read.parquet(config["archive_path"]).select("source", "file_name", "arrived_at").distinct().count() == 7


def test_manual_load_of_na_keeps_countries_without_a_name(spark, tmp_path):
    from feedmart.plans.catalog import ensure_tables
    from feedmart.plans.stages import load_summary

    tables = ensure_tables(spark, Tables(root=f"{tmp_path}/t", database=unique_name("na")))
    rows = [(i, f"R{i}", i, *[None] * 6, "Goan", *[None] * 10, 20190620) for i in (1, 2)]
    raw = spark.createDataFrame(rows, RAW_SCHEMA)
    dim = spark.createDataFrame([(1, None), (2, "NA")], "country_code int, country string")
    load_summary(spark, tables, raw=raw, dim=dim, user="u")
    assert [r.restaurant_id for r in load_summary(spark, tables, 20190620, "NA", raw=raw, dim=dim, user="v").collect()] == [2]
    assert {(r.restaurant_id, r.user_id) for r in spark.table(tables.summary_table).collect()} == {(1, "u"), (2, "v")}
    assert load_summary(spark, tables, 20190620, "NA", raw=raw.limit(0), dim=dim, user="u").count() == 0
    assert [r.restaurant_id for r in spark.table(tables.summary_table).collect()] == [1]
