"""NULL and blank handling for text columns."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Java's \S: anything but space, tab, newline, carriage return, vertical tab, form feed.
NON_BLANK = r"\S"
# What missing text is filled with.
NA = "NA"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def has_text(c: Column | str) -> Column:
    """True when the value is not NULL and holds a character that is not whitespace."""
    c = _col(c)
    return F.coalesce(c.rlike(NON_BLANK), F.lit(False))


def is_blank(c: Column | str) -> Column:
    """True for NULL, empty or whitespace-only text."""
    return ~has_text(c)


def fill_nulls(df: DataFrame, cols: Iterable[str], value: str = NA) -> DataFrame:
    """Replace NULL with `value` in `cols`; empty and blank strings stay as they are."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(value)) for c in cols})


def fill_blanks(df: DataFrame, cols: Iterable[str], value: str = NA) -> DataFrame:
    """Replace NULL, empty and whitespace-only text with `value`; other text is kept untrimmed."""
    return df.withColumns(
        {c: F.when(has_text(c), F.col(c)).otherwise(F.lit(value)) for c in cols}
    )
