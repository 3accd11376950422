"""Feed jobs agree with a plain-Python reading of the same feed lines."""

from __future__ import annotations

from collections import Counter

import pytest

from feedmart import jobs
from feedmart.sources import tables as src
from tests import feed_reference as ref


@pytest.fixture(scope="module")
def lines(spark, folder):
    rows = src.feed_lines(spark, folder).collect()
    return [r for r in rows if r.file_name.endswith(".json")]


def _records(lines):
    for r in lines:
        pages = ref.pages_of(r.body)
        for pi, page in enumerate(pages or []):
            for pos, element in enumerate(ref.restaurants_of(page) or []):
                yield r, pi, pos, element


def test_flatten_fields_matches_python(spark, folder, lines):
    expected = Counter()
    for r, pi, pos, element in _records(lines):
        rest = element.get("restaurant") if isinstance(element, dict) else None
        rest = rest if isinstance(rest, dict) else None
        expected[(r.file_name, r.line_no, pi, pos) + ref.flatten(rest)] += 1
    got = Counter(tuple(row) for row in jobs.flatten_fields(spark, folder).collect())
    assert got == expected


def test_explode_restaurants_matches_python(spark, folder, lines):
    expected = Counter()
    for r, pi, pos, element in _records(lines):
        rest = element.get("restaurant") if isinstance(element, dict) else None
        rest = rest if isinstance(rest, dict) else None
        expected[(r.file_name, r.line_no, pi, pos, ref.integer(ref.get(rest, "R", "res_id"), 64), ref.text(ref.get(rest, "name")))] += 1
    got = Counter(tuple(row) for row in jobs.explode_restaurants(spark, folder).collect())
    assert got == expected


def test_json_folder_scan_matches_python(spark, folder, lines):
    expected = Counter()
    for r in lines:
        for pi, page in enumerate(ref.pages_of(r.body) or []):
            rs = ref.restaurants_of(page)
            expected[(r.file_name, r.line_no, pi, None if rs is None else len(rs))] += 1
    got = Counter(tuple(row) for row in jobs.json_folder_scan(spark, folder).collect())
    assert got == expected


def test_quarantine_matches_python(spark, folder, lines):
    expected = Counter(
        (r.file_name, r.line_no, ref.reason(r.body), len(r.body))
        for r in lines
        if ref.pages_of(r.body) is None
    )
    got = Counter(tuple(row) for row in jobs.feed_line_quarantine(spark, folder).collect())
    assert got == expected
    assert {k[2] for k in expected} >= {"malformed", "empty"}


def test_feed_file_stats_matches_python(spark, folder, lines):
    stats = {}
    for r in lines:
        s = stats.setdefault(r.file_name, [r.arrived_at, 0, 0, 0, 0, 0])
        pages = ref.pages_of(r.body)
        s[1] += 1
        if not pages:
            s[5] += 1
        for page in pages or []:
            rs = ref.restaurants_of(page)
            s[2] += 1
            s[3] += len(rs or [])
            s[4] += 0 if rs else 1
    expected = {(k,) + tuple(v) for k, v in stats.items()}
    got = {tuple(row) for row in jobs.feed_file_stats(spark, folder).collect()}
    assert got == expected


def test_key_spelling_report_matches_python(spark, folder, lines):
    stats = {}
    for r, _, _, element in _records(lines):
        rest = element.get("restaurant") if isinstance(element, dict) else None
        if not isinstance(rest, dict):
            continue
        s = stats.setdefault(r.file_name, [0, 0, 0, 0, 0])
        s[0] += 1
        s[1] += "switch_to_order_menu" in rest
        s[2] += "Switch_to_order_menu" in rest
        s[3] += rest.get("cuisines") is None
        s[4] += ref.get(rest, "location", "country_id") is None
    expected = {(k,) + tuple(v) for k, v in stats.items()}
    got = {tuple(row) for row in jobs.feed_key_spelling_report(spark, folder).collect()}
    assert got == expected


@pytest.mark.parametrize("multi_line", [False, True])
def test_json_scan_matches_python(spark, folder, lines, multi_line):
    names = sorted({r.file_name for r in lines})
    for name in names:
        own = sorted((r for r in lines if r.file_name == name), key=lambda r: r.line_no)
        if multi_line:
            units = [(1, "\n".join(r.body for r in own))]
        else:
            units = [(r.line_no, r.body) for r in own]
        expected = Counter()
        for line_no, body in units:
            for pi, page in enumerate(ref.pages_of(body) or []):
                rs = ref.restaurants_of(page)
                expected[(
                    line_no,
                    pi,
                    ref.integer(page.get("results_found")),
                    ref.integer(page.get("results_start")),
                    ref.integer(page.get("results_shown")),
                    None if rs is None else len(rs),
                )] += 1
        got = Counter(tuple(row) for row in jobs.json_scan(spark, folder, name, multi_line).collect())
        assert got == expected, name


def test_feed_to_flat_export_dates(spark, folder, lines):
    rows = jobs.feed_to_flat_export(spark, folder, run_date=20190701).collect()
    assert rows
    for row in rows:
        assert row.filedate == ref.FEED_DATES.get(row.file_name, 20190701)
    assert len(rows) == sum(1 for _ in _records(lines))


def test_stage_one_quarantine_and_exports(spark, folder, tmp_path):
    from feedmart.plans.stages import feed_to_export
    from feedmart.sources.feed import rejected_lines
    from feedmart.sources.storage import read_dated_export

    lines = src.feed_lines(spark, folder)
    root = f"file://{tmp_path}"
    rows = feed_to_export(lines, 20190701, f"{root}/exports", f"{root}/parsed", f"{root}/quarantine")
    quarantined = spark.read.parquet(f"{root}/quarantine")
    expected = rejected_lines(lines).select("file_name", "line_no", "reason", "body")
    assert quarantined.exceptAll(expected).count() == 0 and expected.exceptAll(quarantined).count() == 0
    exported = read_dated_export(spark, f"{root}/exports")
    flat = rows.drop("file_name")
    assert exported.exceptAll(flat).count() == 0 and flat.exceptAll(exported).count() == 0


def test_feed_files_read_as_numbered_lines(spark, folder, tmp_path):
    from feedmart.sources.feed import read_feed_lines

    rows = src.feed_lines(spark, folder).collect()
    by_file = {}
    for r in rows:
        by_file.setdefault(r.file_name, []).append(r)
    for name, own in by_file.items():
        own.sort(key=lambda r: r.line_no)
        (tmp_path / name).write_text("\n".join(r.body for r in own) + "\n", encoding="utf-8", newline="")
    back = {(r.file_name, r.line_no, r.body) for r in read_feed_lines(spark, str(tmp_path)).collect()}
    assert back == {(r.file_name, r.line_no, r.body) for r in rows if r.file_name.endswith(".json")}


def test_feed_page_repeats_matches_python(spark, folder, lines):
    def content(page):
        rs = ref.restaurants_of(page)
        rests = None
        if rs is not None:
            rests = tuple(
                ref.flatten(e.get("restaurant") if isinstance(e, dict) and isinstance(e.get("restaurant"), dict) else None)
                + (isinstance(e, dict) and isinstance(e.get("restaurant"), dict),)
                for e in rs
            )
        return (ref.text(page.get("results_found")), ref.text(page.get("results_start")),
                ref.text(page.get("results_shown")), rests)

    groups = {}
    for r in lines:
        for pi, page in enumerate(ref.pages_of(r.body) or []):
            groups.setdefault(content(page), []).append((r.file_name, r.line_no, pi))
    expected = sorted(
        (len(v), len({f for f, _, _ in v}), min(v)[0], min(v)[1]) for v in groups.values() if len(v) > 1
    )
    got = sorted((r.copies, r.files, r.first_file, r.first_line) for r in jobs.feed_page_repeats(spark, folder).collect())
    assert got == expected


def test_quarantine_trend_matches_python(spark, folder, lines):
    groups = {}
    for r in lines:
        if ref.pages_of(r.body) is None:
            g = groups.setdefault((r.arrived_at.date(), ref.reason(r.body)), [0, set()])
            g[0] += 1
            g[1].add(r.file_name)
    expected = {(d, why, n, len(files)) for (d, why), (n, files) in groups.items()}
    got = {tuple(r) for r in jobs.quarantine_trend(spark, folder).collect()}
    assert got == expected


def test_source_health_matches_python(spark, folder, lines):
    import re as _re

    stats = {}
    for r in lines:
        m = _re.match(r"^dump_([^_]+)_", r.file_name)
        key = (m.group(1) if m else "named", r.arrived_at.date())
        s = stats.setdefault(key, [set(), 0, 0, 0, 0])
        pages = ref.pages_of(r.body)
        s[0].add(r.file_name)
        s[1] += 1
        s[2] += len(pages or [])
        s[3] += sum(len(ref.restaurants_of(p) or []) for p in pages or [])
        s[4] += 0 if pages else 1
    expected = {k + (len(v[0]), v[1], v[2], v[3], v[4]) for k, v in stats.items()}
    got = {tuple(r) for r in jobs.source_health(spark, folder).collect()}
    assert got == expected


def test_lines_keep_their_numbers_when_a_file_is_split(spark, tmp_path):
    from feedmart.plans.catalog import session_setting
    from feedmart.sources.feed import read_feed, read_lines

    (tmp_path / "a").mkdir()
    big = [f'{{"restaurants": [], "results_found": {i}}}' + "x" * (i % 3 == 0) for i in range(3000)]
    (tmp_path / "a" / "big.json").write_text("\n".join(big) + "\n")
    (tmp_path / "small.json").write_text("one\r\n\nthree")
    (tmp_path / "empty.json").write_text("")
    with session_setting(spark, "spark.sql.files.maxPartitionBytes", "5000"):
        lines = read_lines(spark, str(tmp_path), "*.json")
        assert spark.read.text(str(tmp_path / "a")).rdd.getNumPartitions() > 10
        found = {(r.source, r.file_name, r.line_no): r.body for r in lines.collect()}
        pages = read_feed(spark, str(tmp_path / "a")).collect()
    want = {("a", "big.json", i + 1): line for i, line in enumerate(big)}
    want |= {(tmp_path.name, "small.json", i + 1): line for i, line in enumerate(["one\r", "", "three"])}
    assert found == want
    assert sorted(r.line_no for r in pages) == [i + 1 for i in range(3000) if i % 3]
