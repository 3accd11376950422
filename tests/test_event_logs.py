"""Execution statistics and the value audit against plain-Python readings of the same rows."""

from __future__ import annotations

import json
import re

from feedmart import jobs
from feedmart.schemas import LISTING_COLUMNS
from feedmart.sources import tables as src


def plain_memory(text) -> int | None:
    if text is None:
        return 1024
    found = re.fullmatch(r"([0-9]+)(?:([kmgt])b?)?", str(text).lower())
    if not found:
        return None
    number, unit = int(found[1]), found[2]
    return number // 1024 if unit == "k" else number * {"g": 1024, "t": 1024**2}.get(unit, 1)


def test_execution_statistics(spark, folder):
    runs = {}
    for r in sorted(src.read_table(spark, folder, "event_logs").collect(), key=lambda r: (r.log_name, r.line_no)):
        try:
            event = json.loads(r.line)
        except ValueError:
            continue
        if isinstance(event, dict):
            kind = str(event.get("Event")).removeprefix("SparkListener")
            key = event.get("Executor ID") if kind == "ExecutorAdded" else None
            runs.setdefault(r.log_name, {})[kind, key] = event
    want = set()
    for name, events in runs.items():
        start, end = events.get(("ApplicationStart", None)), events.get(("ApplicationEnd", None))
        if not start:
            continue
        cores = [e["Executor Info"]["Total Cores"] for (kind, _), e in events.items() if kind == "ExecutorAdded"]
        memory = events.get(("EnvironmentUpdate", None), {}).get("Spark Properties", {}).get("spark.driver.memory")
        seconds = (end["Timestamp"] - start["Timestamp"]) / 1000 if end else None
        want.add((name, start["App Name"], seconds, len(cores), sum(cores), plain_memory(memory)))
    found = jobs.execution_statistics(spark, folder).drop("start_time", "end_time").collect()
    assert {tuple(r) for r in found} == want and len(found) == len(want) > 0


def test_memory_settings(spark):
    from pyspark.sql import functions as F

    from feedmart.operators.event_logs import memory_mb

    texts = ["2g", "1536m", "512", "1T", "2048KB", "3Gb", "1b", "", "g", "1.5g", " 1g", "1g\n", "1000k"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", memory_mb(F.col("t"))).collect()
    assert [r[1] for r in rows] == [plain_memory(t) for t in texts]


def test_loaded_value_audit(spark, folder):
    listed = {}
    for r in src.listing_rows(spark, folder).collect():
        for c in LISTING_COLUMNS[1:]:
            listed.setdefault(r.restaurant_id, {}).setdefault(c, set()).add(r[c])
    stages = {"feed": jobs.flatten_fields(spark, folder), "export": jobs.export_to_raw_load(spark, folder)}
    want = set()
    for stage, rows in stages.items():
        held = {}
        for r in rows.where("restaurant_id is not null").collect():
            for c in LISTING_COLUMNS[1:]:
                held.setdefault(r.restaurant_id, {}).setdefault(c, set()).add(r[c])
        known = [i for i in held if i in listed]
        for c in LISTING_COLUMNS[1:]:
            unseen = sum(len(held[i][c] - listed[i][c]) for i in known)
            want.add((stage, c, len(held), len(held) - len(known), sum(len(held[i][c]) for i in known), unseen))
    assert {tuple(r) for r in jobs.loaded_value_audit(spark, folder).collect()} == want and len(want) == 38
