"""Hand-built feed lines covering the structural edge cases of the parser."""

from __future__ import annotations

import json

from feedmart.sources import feed

# Made-up restaurants and pages for the test.
R1 = {"restaurant": {"R": {"res_id": 1}, "name": "One", "location": {"country_id": "1", "city": "A"},
                     "cuisines": "North Indian", "average_cost_for_two": 800, "Switch_to_order_menu": 1,
                     "user_rating": {"aggregate_rating": 4.50, "rating_text": "Excellent", "votes": 120}}}
R2 = {"restaurant": {"R": {"res_id": "2"}, "name": "Two\tTab \"q\" é", "location": {"country_id": 1.5},
                     "switch_to_order_menu": 0, "average_cost_for_two": "abc",
                     "user_rating": {"aggregate_rating": "4.2", "votes": "120"}}}
PAGE = {"results_found": 5, "restaurants": [R1, R2]}
LINES = [
    ("a.json", 1, json.dumps(PAGE)),
    ("a.json", 2, json.dumps({"results_found": 1})),
    ("a.json", 3, json.dumps({"restaurants": []})),
    ("a.json", 4, json.dumps({"restaurants": [{}]})),
    ("a.json", 5, json.dumps(PAGE)[:40]),
    ("a.json", 6, ""),
    ("a.json", 7, json.dumps([PAGE, {"restaurants": [R1]}])),
    ("a.json", 8, "[1, 2]"),
    ("a.json", 9, json.dumps(PAGE) + " trailing"),
    ("a.json", 10, '"res_id": "18"'),
    ("a.json", 11, json.dumps({"restaurants": None})),
    ("a.json", 12, "   \t "),
    ("b.json", 1, "{"),
    ("b.json", 2, '  "restaurants": [' + json.dumps(R1) + "]"),
    ("b.json", 3, "}"),
    ("notes.txt", 1, json.dumps(PAGE)),
]


def lines_df(spark):
    return spark.createDataFrame(
        [(f, n, b) for f, n, b in LINES], "file_name string, line_no int, body string"
    )


def test_pages_and_rejections(spark):
    parsed = feed.with_pages(feed.only_json_files(lines_df(spark)))
    pages = {
        (r.file_name, r.line_no): (None if r.pages is None else len(r.pages))
        for r in parsed.collect()
    }
    assert pages[("a.json", 1)] == 1 and pages[("a.json", 7)] == 2
    assert pages[("a.json", 2)] == 1 and pages[("a.json", 3)] == 1 and pages[("a.json", 4)] == 1
    for bad in [("a.json", 5), ("a.json", 6), ("a.json", 8), ("a.json", 9), ("a.json", 10), ("a.json", 12),
                ("b.json", 1), ("b.json", 2), ("b.json", 3)]:
        assert pages[bad] is None, bad
    assert ("notes.txt", 1) not in pages
    reasons = {(r.file_name, r.line_no): r.reason for r in feed.rejected_lines(lines_df(spark)).collect()}
    assert reasons == {
        ("a.json", 5): "malformed", ("a.json", 6): "empty", ("a.json", 8): "not_a_page",
        ("a.json", 9): "malformed", ("a.json", 10): "malformed", ("a.json", 12): "empty",
        ("b.json", 1): "malformed", ("b.json", 2): "malformed", ("b.json", 3): "malformed",
    }


def test_flattened_values(spark):
    rows = feed.feed_listings(lines_df(spark), 20190701).orderBy("file_name").collect()
    # Line 1: two restaurants; line 4: one all-NULL row; line 7: two pages, three restaurants.
    assert len(rows) == 2 + 1 + 3
    by_name = {}
    for r in rows:
        by_name.setdefault(r.restaurant_name, []).append(r)
    one = by_name["One"][0]
    assert (one.restaurant_id, one.country_code, one.average_cost_for_two) == (1, 1, 800)
    assert (one.aggregate_rating, one.votes, one.switch_to_order_menu) == ("4.5", "120", 1)
    two = by_name["Two\tTab \"q\" é"][0]
    assert (two.restaurant_id, two.country_code, two.average_cost_for_two) == (2, None, None)
    assert (two.aggregate_rating, two.votes, two.switch_to_order_menu) == ("4.2", "120", 0)
    empty = by_name[None][0]
    assert all(getattr(empty, c) is None for c in ("restaurant_id", "city", "votes"))
    assert {r.filedate for r in rows} == {20190701}


def test_multi_line_document(spark):
    docs = feed.as_documents(feed.only_json_files(lines_df(spark)).where("file_name = 'b.json'"))
    pages = feed.explode_pages(feed.with_pages(docs)).collect()
    assert len(pages) == 1 and pages[0].line_no == 1 and len(pages[0].page.restaurants) == 1
    several = feed.as_documents(feed.only_json_files(lines_df(spark)).where("file_name = 'a.json'"))
    assert feed.with_pages(several).first().pages is None


def feed_of(spark, *bodies: str):
    rows = [("a.json", i + 1, body) for i, body in enumerate(bodies)]
    return spark.createDataFrame(rows, "file_name string, line_no int, body string")


def test_an_odd_element_leaves_its_neighbours(spark):
    rows = feed.feed_listings(feed_of(spark, json.dumps({"restaurants": [R1, 5, "x", None, R2]})), 20190701)
    assert sorted(r.restaurant_id or 0 for r in rows.collect()) == [0, 0, 0, 1, 2]


def test_bare_numbers_in_plain_decimal_form(spark):
    numbers = {"-0.0005": "-0.0005", "12345678.5": "12345678.5", "4.50": "4.5", "1e-4": "0.0001", "1.5E3": "1500", '"5E-4"': "5E-4", '"4.50"': "4.50"}
    bodies = ['{"restaurants": [{"restaurant": {"location": {"longitude": %s}}}]}' % n for n in numbers]
    rows = feed.feed_listings(feed_of(spark, *bodies), 20190701, keep=()).collect()
    assert sorted(r.longitude for r in rows) == sorted(numbers.values())


def test_text_that_is_not_strict_json_is_malformed(spark):
    lines = feed_of(spark, "{'restaurants': []}", '{"a": "x\ty"}', "[5]", "7", '{"a": 1} {"a": 2}')
    found = {r.line_no: r.reason for r in feed.rejected_lines(lines).collect()}
    assert found == {1: "malformed", 2: "malformed", 3: "not_a_page", 4: "not_a_page", 5: "malformed"}


def test_keys_that_hold_null_count_as_present(spark, tmp_path):
    from feedmart import jobs

    page = {"restaurants": [{"restaurant": {"Switch_to_order_menu": None, "cuisines": None}}, {"restaurant": 3}]}
    feed_of(spark, json.dumps(page)).write.parquet(f"{tmp_path}/feed_lines.parquet")
    assert [tuple(r) for r in jobs.feed_key_spelling_report(spark, str(tmp_path)).collect()] == [("a.json", 1, 0, 1, 1, 1)]
