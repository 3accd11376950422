"""The catalog of feed fields against a plain-Python walk through all pages."""

from __future__ import annotations

from collections import defaultdict

from feedmart import jobs
from feedmart.sources import tables as src
from tests.feed_reference import pages_of

NAMES = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null", int: "integer", float: "decimal"}


def walk(value, path=""):
    """(path, type) of everything inside a value."""
    inside = []
    if isinstance(value, dict):
        inside = [(f"{path}.{key}" if path else key, v) for key, v in value.items()]
    elif isinstance(value, list):
        inside = [(f"{path}[]", v) for v in value]
    for at, v in inside:
        yield at, NAMES[type(v)]
        yield from walk(v, at)


def catalog(lines) -> set[tuple]:
    counts, files = defaultdict(int), defaultdict(set)
    for name, body in lines:
        for page in pages_of(body) or [] if name.endswith(".json") else []:
            for key in walk(page):
                counts[key] += 1
                files[key].add(name)
    return {(*key, n, len(files[key])) for key, n in counts.items()}


def test_catalog_equals_a_walk_through_all_pages(spark, folder):
    lines = [(r.file_name, r.body) for r in src.feed_lines(spark, folder).select("file_name", "body").collect()]
    found = [tuple(r) for r in jobs.feed_schema_catalog(spark, folder).collect()]
    assert len(found) == len(set(found)) and set(found) == catalog(lines)
