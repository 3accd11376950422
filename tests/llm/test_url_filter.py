"""URL rules against a plain reading of them, and host reputation."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from feedmart.llm.queries import URL_RULES
from feedmart.llm.url_filter import judge_urls, registered_domain

URLS = [
    "https://Blog.EXAMPLE.com/en/1", "http://www.example.com/en/2?x=/en/", "http://a.www.example.com/en/", "http://example.com",
    "http://com/", "http://xcom/", "http://a.net/es/3#top", "http://a.net/esx", "http://net/fr/", "ftp://a.org/x://y/z", "no scheme",
    "", None, "http://?q", "http://a.com:80/x", "http://example.com/EN/1", "http://notexample.com/en/",
]


def plain(url: str | None) -> tuple:
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        cut = min([rest.find(c) for c in "/?#" if c in rest] or [len(rest)])
        host, path = rest[:cut].lower(), rest[cut:].split("?")[0].split("#")[0]
    fits = [
        r for r in URL_RULES
        if ("." + host).endswith("." + r.split("/", 1)[0]) and path.startswith("/" + r.split("/", 1)[1])
    ]
    return host, path, max(fits, key=len, default=None)


def test_rules(spark):
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(URLS)], "page_id long, url string, host string")
    labels = spark.createDataFrame([], "id long, bad int")
    found = {r.page_id: r for r in judge_urls(pages.drop("host"), labels, URL_RULES).collect()}
    assert len(found) == len(URLS)
    for i, url in enumerate(URLS):
        host, path, rule = plain(url)
        assert (found[i].host, found[i].path, found[i].rule) == (host, path, rule), url
        assert found[i].verdict == (URL_RULES[rule] if rule else "allow")


@pytest.mark.parametrize("labelled,verdict", [(60, "block"), (1, "allow")])
def test_reputation_needs_evidence(spark, labelled, verdict):
    rows = [(i, f"http://{'bad' if i < 80 else f'good{i % 40}'}.site.org/{i}") for i in range(2000)]
    labels = [(i, 1) for i in range(labelled)] + [(i, int(i % 19 == 0)) for i in range(80, 2000)] + [(5, None), (-1, 1)]
    pages = spark.createDataFrame(rows, "page_id long, url string")
    found = judge_urls(pages, spark.createDataFrame(labels, "id long, bad int"), {}).collect()
    assert {r.verdict for r in found if r.host == "bad.site.org"} == {verdict}
    assert {r.verdict for r in found if r.host != "bad.site.org"} == {"allow"}


def test_registered_domains(spark):
    hosts = {
        "a.b.example.co.uk": ("example.co.uk", "co.uk"), "example.co.uk": ("example.co.uk", "co.uk"), "co.uk": ("co.uk", "co.uk"),
        "www.example.org": ("example.org", "org"), "localhost": ("localhost", "localhost"), "": ("", ""),
    }
    found = spark.createDataFrame([(h,) for h in hosts], "host string").select("host", *registered_domain(F.col("host")))
    assert {r[0]: (r[1], r[2]) for r in found.collect()} == hosts


def test_neighbours_under_a_shared_suffix_are_strangers(spark):
    rows = [(i, f"http://{'www.bad' if i < 900 else f'good{i % 30}'}.co.uk/{i}") for i in range(1800)] + [(9999, "http://new.bad.co.uk/")]
    labels = [(i, int(i < 900)) for i in range(1800)]
    pages = spark.createDataFrame(rows, "page_id long, url string")
    rates = {r.host: r.host_rate for r in judge_urls(pages, spark.createDataFrame(labels, "id long, bad int"), {}).collect()}
    assert rates["new.bad.co.uk"] > 0.9 > 0.1 > rates["good1.co.uk"]
