"""Strict text-to-number conversions that never raise, even with ANSI mode on."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optionally signed run of digits, nothing else (no spaces, no fraction).
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# A plain decimal number: digits with an optional fraction.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_integer(c: Column | str, type_name: str = "int") -> Column:
    """Text holding an optionally signed digit string as an integer, else NULL.

    ' 12', '1.0', 'abc' and 'NA' give NULL; values out of range give NULL.
    """
    c = _col(c)
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast(type_name))


# Digits beyond the twentieth decimal place that are not all zeros.
FINER_DIGITS = r"^([^.]*\.[0-9]{20})0*[1-9][0-9]*\z"


def is_decimal(c: Column | str) -> Column:
    """True for text that reads as a decimal number of any size, outer spaces aside."""
    return F.coalesce(F.trim(_col(c)).rlike(DECIMAL_PATTERN), F.lit(False))


def as_decimal(c: Column | str) -> Column:
    """Text read as a decimal after removing outer spaces, else NULL.

    Exact for comparisons with numbers of up to 20 decimal places: finer digits are never
    rounded away but count as a one in the place after, so 2.4 and a bit stays above 2.4.
    """
    t = F.trim(_col(c))
    short = F.regexp_replace(t, FINER_DIGITS, "$11")
    return F.when(t.rlike(DECIMAL_PATTERN), short.try_cast("decimal(38,21)"))


def as_number(c: Column | str) -> Column:
    """Rating text as a DOUBLE: '4.50' gives 4.5, ' 3.9' gives 3.9; NEW, -, NaN, '' give NULL."""
    t = F.trim(_col(c))
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))
