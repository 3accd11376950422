"""Stage three: the cleaned, classified and audited summary of the raw listing table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmart.functions.audit import with_audit
from feedmart.functions.cleaning import fill_blanks, fill_nulls
from feedmart.functions.numbers import as_decimal
from feedmart.functions.rules import cuisine_class, rating_colour_of
from feedmart.operators.dedupe import dedupe, dedupe_for_write
from feedmart.operators.filters import drop_blank
from feedmart.operators.join import with_country
from feedmart.schemas import LISTING_COLUMNS, STRING_COLUMNS, SUMMARY_COLUMNS

# "spec": the written requirements (drop blank cuisines, fill NULL and blank text).
# "as_coded": the long-standing load query (keep every row, fill only NULLs).
RULE_SETS = ("spec", "as_coded")


def with_classes(df: DataFrame) -> DataFrame:
    """Add `m_rating_colour` and `m_cuisines`, computed on the values as delivered.

    The rating is parsed once per row into a helper column that every band reads.
    """
    with_number = df.withColumn("_rating", as_decimal("aggregate_rating"))
    return with_number.withColumns(
        {
            "m_rating_colour": rating_colour_of(F.col("_rating"), F.col("rating_text")),
            "m_cuisines": cuisine_class("cuisines"),
        }
    ).drop("_rating")


def to_summary_layout(df: DataFrame) -> DataFrame:
    """Map joined, derived and audited rows by name onto the 26-column summary layout."""
    renamed = df.withColumnsRenamed({"filedate": "p_filedate", "country": "p_country_name"})
    return renamed.select(*SUMMARY_COLUMNS)


def project_summary(
    joined: DataFrame, at: dt.datetime | str | None = None, user: str | None = None
) -> DataFrame:
    """Summary layout of country-joined rows, with derived and audit columns, no cleaning."""
    return to_summary_layout(with_audit(with_classes(joined), at, user))


def cleaned_rows(rows: DataFrame, dim: DataFrame, rules: str = "spec") -> DataFrame:
    """Listing rows joined to their country, classified and with their text filled.

    `country` stays as the dimension has it, and so do further columns of `rows`.
    """
    if rules not in RULE_SETS:
        raise ValueError(f"rules must be one of {RULE_SETS}, not {rules!r}")
    if rules == "spec":
        rows = drop_blank(rows, "cuisines")
    fill = fill_blanks if rules == "spec" else fill_nulls
    return fill(with_classes(with_country(rows, dim)), STRING_COLUMNS)


def build_summary(
    listings: DataFrame,
    dim: DataFrame,
    rules: str = "spec",
    at: dt.datetime | str | None = None,
    user: str | None = None,
    distinct: bool = True,
) -> DataFrame:
    """The summary rows of every file date and country.

    spec:     drop blank cuisines, join, classify, fill NULL and blank text with 'NA',
              remove repeated rows, stamp, lay out.
    as_coded: join, classify, fill only NULLs, remove repeated rows, stamp, lay out.
    Classification always reads the delivered values, before any fill. With
    `distinct=False` repeated rows are kept (for loads that deduplicate the stored table).
    """
    cleaned = cleaned_rows(listings.select(*LISTING_COLUMNS, "filedate"), dim, rules)
    fill = fill_blanks if rules == "spec" else fill_nulls
    filled = fill(cleaned, ["country"])
    # the audit values are the same in every row, so repeats are found without them
    return to_summary_layout(with_audit(dedupe(filled) if distinct else filled, at, user))


def summary_for_write(
    listings: DataFrame,
    dim: DataFrame,
    rules: str = "spec",
    at: dt.datetime | str | None = None,
    user: str | None = None,
) -> DataFrame:
    """The rows of `build_summary`, gathered by file date and country for a partitioned write in the same shuffle."""
    sizes = listings.groupBy(F.col("filedate").alias("p_filedate"), "country_code").count()
    return dedupe_for_write(build_summary(listings, dim, rules, at, user, distinct=False), sizes)
