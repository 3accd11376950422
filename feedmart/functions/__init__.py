"""Column expressions: the per-row rules of the listing jobs, all built-in Spark functions."""

from feedmart.functions.audit import with_audit
from feedmart.functions.cleaning import fill_blanks, fill_nulls, has_text, is_blank
from feedmart.functions.dates import export_filedate, is_calendar_date, source_filedate
from feedmart.functions.numbers import as_decimal, as_integer, as_number
from feedmart.functions.rules import cuisine_class, expected_rating_text, rating_colour
from feedmart.functions.status import format_status, parse_status

__all__ = [
    "as_decimal",
    "as_integer",
    "as_number",
    "cuisine_class",
    "expected_rating_text",
    "export_filedate",
    "fill_blanks",
    "fill_nulls",
    "format_status",
    "has_text",
    "is_blank",
    "is_calendar_date",
    "parse_status",
    "rating_colour",
    "source_filedate",
    "with_audit",
]
