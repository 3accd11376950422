"""URL filter: written rules first, then the reputation of the host."""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmart.llm.reputation import prior, shrunk, surely_above
from feedmart.workspace import stored

#: The levels that a host's rate is shrunk through, widest first.
LEVELS = ("suffix", "domain", "host")
#: Public suffixes of two labels, under which anyone can register a domain.
SUFFIXES = (
    "ac.uk", "co.uk", "gov.uk", "org.uk", "com.au", "net.au", "org.au", "co.nz", "co.za", "co.in", "co.il", "co.id",
    "co.jp", "ne.jp", "or.jp", "co.kr", "co.th", "com.ar", "com.br", "com.cn", "com.co", "com.hk", "com.mx", "com.my",
    "com.ph", "com.pl", "com.sg", "com.tr", "com.tw", "com.ua", "com.vn",
)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without `://` or for null."""
    parts = r"://([^/?#]*)([^?#]*)"
    host = F.translate(F.regexp_extract(url, parts, 1), string.ascii_uppercase, string.ascii_lowercase)
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(url, parts, 2), F.lit(""))


def registered_domain(host: Column, suffixes: Sequence[str] = SUFFIXES) -> tuple[Column, Column]:
    """The domain that a host is registered under, and its public suffix.

    The suffix is the last label, or the last two where they are in `suffixes`; the domain has one label more.
    """
    long = F.substring_index(host, ".", -2).isin(*suffixes)
    domain = F.when(long, F.substring_index(host, ".", -3)).otherwise(F.substring_index(host, ".", -2))
    return domain, F.when(long, F.substring_index(host, ".", -2)).otherwise(F.substring_index(host, ".", -1))


def longest_rule(host: Column, path: Column, rules: list[str]) -> Column:
    """The longest of `rules` (like `example.com/en/`) that fits, else null.

    A rule fits its host and all subdomains if the path starts with the rule's path.
    """
    fitting = []
    for rule in sorted(rules, key=len, reverse=True):
        of, slash, start = rule.partition("/")
        fits = ((host == of) | host.endswith(f".{of}")) & path.startswith(slash + start)
        fitting.append(F.when(fits, F.lit(rule)))
    return F.coalesce(*fitting, F.lit(None).cast("string"))


def judge_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: dict[str, str],
    id_col: str = "page_id",
    url_col: str = "url",
    worst_rate: float = 0.5,
) -> DataFrame:
    """Return id, host, path, rule, host_rate and verdict (`allow` or `block`) for every page.

    `rules` maps written rules to verdicts; the longest that fits decides. Other pages are
    judged by their host: `outcomes` (page id, bad 0/1) counts labelled pages that turned
    out bad. A host's rate is shrunk towards its registered domain's, that towards its suffix's, and that towards the rate of all. Pages are blocked where
    the rate is surely above `worst_rate`; hosts without labels follow their domain.

    Null or odd URLs have an empty host, which is judged like any other. Repeated pages
    are judged one by one; null outcomes and labels of unknown pages count for nothing.
    """
    host, path = host_and_path(F.col(url_col).cast("string"))
    found = pages.select(F.col(id_col).alias("_page"), host.alias("host"), path.alias("path"))
    labels = outcomes.toDF("_page", "bad").where("bad is not null")
    domain, suffix = registered_domain(F.col("host"))
    hosts = (
        found.join(labels, "_page", "left")
        .groupBy("host")
        .agg(F.count("bad").alias("n"), F.coalesce(F.sum("bad"), F.lit(0)).alias("bad"))
        .withColumn("domain", domain)
        .withColumn("suffix", suffix)
    )
    rates = _rates(stored(hosts, "hosts"))
    rule = longest_rule(F.col("host"), F.col("path"), list(rules))
    written = F.create_map(*[F.lit(x) for pair in rules.items() for x in pair]) if rules else None
    learned = F.when(surely_above(F.col("rate"), F.col("n"), F.col("strength"), worst_rate), "block").otherwise("allow")
    judged = found.withColumn("rule", rule).join(rates, "host")
    return judged.select(
        F.col("_page").alias(id_col),
        "host",
        "path",
        "rule",
        F.col("rate").alias("host_rate"),
        (F.coalesce(written[F.col("rule")], learned) if rules else learned).alias("verdict"),
    )


def _rates(hosts: DataFrame) -> DataFrame:
    """(host, n, strength, rate), each level shrunk towards the one above."""
    above = None
    for level in LEVELS:
        groups = hosts.groupBy(*LEVELS[: LEVELS.index(level) + 1]).agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
        mean, strength = prior(groups)
        if above is None:
            groups = groups.withColumn("above", F.lit(mean))
        else:
            key = LEVELS[LEVELS.index(level) - 1]
            groups = groups.join(above.select(key, F.col("rate").alias("above")), key)
        rate = shrunk(F.col("n"), F.col("bad"), F.col("above"), F.lit(strength))
        above = groups.withColumn("rate", rate).withColumn("strength", F.lit(strength))
    return above.select("host", "n", "strength", "rate")
