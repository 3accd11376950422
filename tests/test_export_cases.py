"""Hand-built delivered export lines covering the plain tab-split rules."""

from __future__ import annotations

from feedmart.sources import export

HEADER = "\t".join(
    ["restaurant_id", "restaurant_name", "country_code", "city", "address", "locality", "locality_verbose",
     "longitude", "latitude", "cuisines", "average_cost_for_two", "currency", "has_table_booking",
     "has_online_delivery", "is_delivering_now", "switch_to_order_menu", "price_range", "aggregate_rating",
     "rating_text", "votes"]
)


def row(*fields):
    return "\t".join(fields)


# Made-up export lines for the test.
GOOD = row("7", '"Quoted \\"Name\\""', "1", "", "\\N", "L", "L, C", "77.2", "28.6", "Indian", "800", "Rs.",
           "0", "1", "0", "1", "2", "4.2", "Very Good", "12")
BAD_INT = row("abc", "N", " 12", "C", "A", "L", "LV", "1", "2", "X", "1.0", "$", "NA", "0", "0", "0", "+3",
              "3", "Good", "5")
SHORT = row("8", "Short")
LONG = GOOD + "\textra"
LINES = [
    ("listings_20190611_s0.csv", 1, HEADER),
    ("listings_20190611_s0.csv", 2, GOOD + "\r"),
    ("listings_20190611_s0.csv", 3, ""),
    ("listings_20190611_s0.csv", 4, BAD_INT),
    ("listings_20190611_s0.csv", 5, SHORT),
    ("listings_20190611_s0.csv", 6, LONG),
    ("listings_20190611_s0.csv", 7, GOOD),
    ("listings_final_s0.csv", 1, GOOD),
    ("listings_20190231_s0.csv", 1, GOOD),
]


def lines_df(spark):
    return spark.createDataFrame(LINES, "file_name string, line_no int, line string")


def test_scan_types_every_non_empty_line(spark):
    rows = {(r.file_name, r.line_no): r for r in export.scan_exports(lines_df(spark)).collect()}
    assert ("listings_20190611_s0.csv", 3) not in rows
    head = rows[("listings_20190611_s0.csv", 1)]
    assert head.restaurant_id is None and head.restaurant_name == "restaurant_name"
    good = rows[("listings_20190611_s0.csv", 2)]
    assert good.restaurant_name == '"Quoted \\"Name\\""' and good.city == "" and good.address is None
    assert good.votes == "12" and good.filedate == 20190611
    bad = rows[("listings_20190611_s0.csv", 4)]
    assert (bad.restaurant_id, bad.country_code, bad.average_cost_for_two, bad.has_table_booking,
            bad.price_range) == (None, None, None, None, 3)
    short = rows[("listings_20190611_s0.csv", 5)]
    assert short.restaurant_id == 8 and short.city is None and short.votes is None
    assert rows[("listings_final_s0.csv", 1)].filedate is None
    assert rows[("listings_20190231_s0.csv", 1)].filedate == 20190231


def test_loadable_rows_reject_bad_dates_and_headers(spark):
    rows = export.loadable_rows(lines_df(spark)).collect()
    assert {r.filedate for r in rows} == {20190611}
    assert len(rows) == 5
    assert all(r.restaurant_name != "restaurant_name" for r in rows)


def test_validation_counts(spark):
    got = {r.file_name: tuple(r)[1:] for r in export.validate_exports(lines_df(spark)).collect()}
    assert got["listings_20190611_s0.csv"] == (True, 7, 1, 1, 1, 1, 1)
    assert got["listings_final_s0.csv"] == (False, 1, 0, 0, 0, 0, 0)
    assert got["listings_20190231_s0.csv"] == (False, 1, 0, 0, 0, 0, 0)
