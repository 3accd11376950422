"""File dates: taken from feed file names, export file names or the run date."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fixed file dates of the five named feed files (yyyyMMdd); any other file takes the run date.
FEED_FILE_DATES: dict[str, int] = {
    "file1.json": 20190609,
    "file2.json": 20190610,
    "file3.json": 20190611,
    "file4.json": 20190612,
    "file5.json": 20190613,
}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def named_filedate(name: Column | str, mapping: dict[str, int] = FEED_FILE_DATES) -> Column:
    """The file date of an exact, case-sensitive file name in `mapping`, else NULL."""
    pairs = [x for k, v in mapping.items() for x in (F.lit(k), F.lit(v))]
    return F.try_element_at(F.create_map(*pairs), _col(name))


def source_filedate(name: Column | str, default: int | Column, mapping: dict[str, int] = FEED_FILE_DATES) -> Column:
    """As `named_filedate`, with the run date `default` for any other file."""
    return F.coalesce(named_filedate(name, mapping), default if isinstance(default, Column) else F.lit(int(default)))


def due_date(arrived_at: Column | str, hour: int) -> Column:
    """Date (yyyyMMdd) of the first daily run, at `hour` UTC, that starts after a file's arrival."""
    # days since 1970, whatever the session's time zone
    days = F.floor((F.unix_micros(_col(arrived_at)) / 3_600_000_000 - hour) / 24) + 1
    return F.date_format(F.date_from_unix_date(days.cast("int")), "yyyyMMdd").cast("int")


def export_token(name: Column | str) -> Column:
    """Second underscore-separated token of the name's part before its first dot ('' if none)."""
    stem = F.substring_index(_col(name), ".", 1)
    return F.regexp_extract(stem, r"^[^_]*_([^_]*)", 1)


def export_filedate(name: Column | str) -> Column:
    """The export file's date token as an INT when it is all digits, else NULL."""
    token = export_token(name)
    return F.when(token.rlike(r"^[0-9]+\z"), token.try_cast("int"))


def is_calendar_date(token: Column | str) -> Column:
    """True when the text is eight digits forming a real yyyyMMdd calendar date."""
    token = _col(token)
    return F.coalesce(
        token.rlike(r"^[0-9]{8}\z")
        & F.try_to_timestamp(token, F.lit("yyyyMMdd")).isNotNull(),
        F.lit(False),
    )
