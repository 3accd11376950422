"""Classification rules of the summary table: cuisine class and rating colour."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedmart.functions.numbers import as_decimal

# Cuisine keywords that classify a listing as Indian (case-sensitive substrings).
INDIAN_KEYWORDS: tuple[str, ...] = (
    "Indian",
    "Andhra",
    "Hyderabadi",
    "Goan",
    "Bengali",
    "Bihari",
    "Chettinad",
    "Gujarati",
    "Rajasthani",
    "Kerala",
    "Maharashtrian",
    "Mangalorean",
    "Mithai",
    "Mughlai",
)

# Rating bands: (lowest rating, highest rating, rating text, colour), bounds inclusive.
RATING_BANDS: tuple[tuple[str, str, str, str], ...] = (
    ("1.9", "2.4", "Poor", "Red"),
    ("2.5", "3.4", "Average", "Amber"),
    ("3.5", "3.9", "Good", "Light Green"),
    ("4.0", "4.4", "Very Good", "Green"),
    ("4.5", "5", "Excellent", "Gold"),
    ("0", "0", "Not rated", "NA"),
)

INDIAN = "Indian"
WORLD = "World Cuisines"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cuisine_class(c: Column | str, keywords: Sequence[str] = INDIAN_KEYWORDS) -> Column:
    """'Indian' when the text contains any keyword, otherwise (NULL included) 'World Cuisines'."""
    c = _col(c)
    hit = reduce(lambda acc, k: acc | c.contains(k), keywords[1:], c.contains(keywords[0]))
    return F.when(hit, F.lit(INDIAN)).otherwise(F.lit(WORLD))


def _band(value: Column, lo: str, hi: str) -> Column:
    return value.between(F.lit(lo).cast("decimal(38,21)"), F.lit(hi).cast("decimal(38,21)"))


def rating_colour(
    rating: Column | str,
    text: Column | str,
    bands: Sequence[tuple[str, str, str, str]] = RATING_BANDS,
) -> Column:
    """Colour of a (rating, text) pair; both the numeric band and the exact text must match.

    A pair matching no band gives NULL, as the rule has no ELSE.
    """
    return rating_colour_of(as_decimal(rating), _col(text), bands)


def rating_colour_of(
    value: Column,
    text: Column,
    bands: Sequence[tuple[str, str, str, str]] = RATING_BANDS,
) -> Column:
    """As `rating_colour`, for a rating already read as an exact decimal."""
    out = None
    for lo, hi, label, colour in bands:
        cond = _band(value, lo, hi) & (text == F.lit(label))
        out = F.when(cond, F.lit(colour)) if out is None else out.when(cond, F.lit(colour))
    return out


def expected_rating_text(value: Column, bands: Sequence[tuple[str, str, str, str]] = RATING_BANDS) -> Column:
    """The rating text whose band contains an exact decimal, or NULL when it lies in none."""
    out = None
    for lo, hi, label, _ in bands:
        cond = _band(value, lo, hi)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out
