"""Which file dates and countries corrected deliveries change."""

from __future__ import annotations

import datetime as dt
import json
from collections import defaultdict

from pyspark.sql import functions as F

from feedmart import jobs
from feedmart.operators.corrections import manual_load_plan
from feedmart.operators.summary import build_summary
from feedmart.schemas import RAW_COLUMNS
from feedmart.sources import tables as src
from feedmart.sources.export import loadable_rows
from feedmart.sources.feed import feed_listings, files_to_lines

DAY = 20190709


def summary_of(spark, folder, files) -> dict[tuple, set]:
    """The whole summary of these deliveries: rows by file date and country."""
    rows = [(r.file_name, r.arrived_at, bytes(r.content).decode("utf-8", "replace")) for r in files]
    lines = files_to_lines(spark.createDataFrame(rows, "file_name string, arrived_at timestamp, value string"))
    flat = loadable_rows(lines.where(F.col("file_name").endswith(".csv")), "body")
    listings = feed_listings(lines, DAY).select(RAW_COLUMNS).unionByName(flat.select(RAW_COLUMNS))
    out = defaultdict(set)
    for r in build_summary(listings, src.country_codes(spark, folder), at=jobs.LOAD_TIME, user="u").collect():
        out[r.p_filedate, r.p_country_name].add(r)
    return out


def test_plan_equals_the_difference_of_whole_summaries(spark, folder):
    landed = src.read_table(spark, folder, "landed_files").collect()
    first, last = {}, {}
    for r in sorted(landed, key=lambda r: (r.arrived_at, r.landing_id)):
        first.setdefault((r.source, r.file_name), r)
        last[r.source, r.file_name] = r
    before, after = (summary_of(spark, folder, side.values()) for side in (first, last))
    want = {}
    for key in before.keys() | after.keys():
        added, removed = after[key] - before[key], before[key] - after[key]
        if added or removed:
            ids = {r.restaurant_id for r in added | removed} - {None}
            want[key] = (len(before[key]), len(after[key]), len(added), len(removed), len(ids))
    found = {(r.filedate, r.country or "NA"): tuple(r[2:]) for r in jobs.manual_load_plan(spark, folder).collect()}
    assert want and found == want


def test_same_content_changes_nothing_and_countries_may_lack_a_name(spark):
    def content(*rows: tuple[int, int]) -> bytearray:
        """A made-up feed page: (restaurant, country code)."""
        one = [{"restaurant": {"R": {"res_id": i}, "location": {"country_id": c}, "cuisines": "Goan"}} for i, c in rows]
        return bytearray(json.dumps({"restaurants": one}).encode())

    def at(hour: int) -> dt.datetime:
        return dt.datetime(2019, 7, 1, hour)

    landed = [
        (1, "a", "file1.json", at(1), content((1, 1), (2, 2))),
        (2, "a", "file1.json", at(3), content((1, 1), (3, 2), (4, 2))),
        (3, "b", "file1.json", at(2), content((5, 2))),
        (4, "a", "file2.json", at(1), content((6, 1))),
        (5, "a", "file2.json", at(2), content((6, 1))),
        (6, "a", "notes.txt", at(1), bytearray(b"x")),
        (7, "a", "notes.txt", at(2), bytearray(b"y")),
    ]
    files = spark.createDataFrame(landed, "landing_id long, source string, file_name string, arrived_at timestamp, content binary")
    dim = spark.createDataFrame([(1, "India"), (2, None)], "country_code int, country string")
    found = [tuple(r) for r in manual_load_plan(files, dim, DAY).collect()]
    assert found == [(20190609, None, 2, 3, 2, 1, 3)]
    assert manual_load_plan(files.limit(0), dim, DAY).isEmpty()
