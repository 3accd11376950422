"""Removal of lines that stand on many sites."""

from __future__ import annotations

import random

from feedmart.llm.shared_lines import drop_shared_lines
from tests.llm.texts import edited, prose


def test_lines_by_number_of_sites(spark):
    rng = random.Random(12)
    notice, rare, menu = "all rights reserved", "seen on nine sites", "home about contact"
    rows = []
    for i in range(60):
        lines = [prose(rng, 30), notice, prose(rng, 30), f"  {menu} " if i % 3 else menu, ""]
        if i % 20 < 9:
            lines.append(rare)
        rows.append((i, "\n".join(lines), f"site{i % 20}" if i % 20 else None, 1))
    copy = prose(rng, 40)
    rows += [(100 + i, copy, f"site{i}", 1) for i in range(15)] + [(200, None, "x", 1), (201, "", "x", 1), (None, notice + "\nown words here and there", "x", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lines_removed int")
    found = {r.doc_id: r for r in drop_shared_lines(docs.repartition(4), count_col="lines_removed").collect()}
    assert len(found) == len(rows)
    for key, text, *_ in rows:
        row = found[key]
        if key is None:
            assert row.text == "own words here and there"
        elif not text or key >= 100 or key == 0:
            assert (row.text, row.lines_removed) == (text, 0)
        else:
            want = [line for line in text.split("\n") if line.strip() not in (notice, menu)]
            assert (row.text, row.lines_removed) == ("\n".join(want), 2)


def test_only_copies_keep_what_is_mostly_shared(spark):
    rng = random.Random(19)
    menu = [prose(rng, 8) for _ in range(3)]
    # short pages, mostly menu, each with words of its own
    rows = [(i, "\n".join([*menu, prose(rng, 9)]), f"site{i}") for i in range(20)]
    article = [prose(rng, 40) for _ in range(4)]
    rows += [(100 + i, "\n".join([*article, prose(rng, 3)]), f"site{i}") for i in range(12)]
    rows += [(None, "\n".join(article), "x"), (200, "\n".join([*article[:3], edited(rng, article[3], 1)]), "x")]
    found = drop_shared_lines(spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3))
    texts = {r.doc_id: r.text for r in found.collect()}
    for key, text, _ in rows:
        assert texts[key] == (text.split("\n")[3] if key in range(1, 20) else text)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert drop_shared_lines(docs).count() == 0
