"""Delivered flat export files: tab-separated listing rows, one file per date and source.

Delivered files are plain text: fields are split on every tab, with no quote handling,
so quotes stay in the value. A field equal to \\N is NULL; an empty field is ''.
Integer columns take optionally signed digit strings only, else NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.functions.dates import export_filedate, export_token, is_calendar_date
from feedmart.functions.numbers import INTEGER_PATTERN, as_integer
from feedmart.functions.status import strip_one_cr
from feedmart.schemas import LISTING_FIELDS
from feedmart.sources.feed import read_lines

NULL_FIELD = "\\N"
FIELD_COUNT = len(LISTING_FIELDS)
# 1-based positions of the integer columns in an export line.
INTEGER_POSITIONS = [i + 1 for i, (_, t) in enumerate(LISTING_FIELDS) if t != "string"]


def _fields(line: Column | str) -> Column:
    c = F.col(line) if isinstance(line, str) else line
    return F.split(strip_one_cr(c), "\t")


def _field(parts: Column, position: int) -> Column:
    return F.try_element_at(parts, F.lit(position))


def typed_columns(parts: Column) -> list[Column]:
    """The 20 typed listing columns of a split export line."""
    out = []
    for i, (name, type_name) in enumerate(LISTING_FIELDS):
        v = _field(parts, i + 1)
        if type_name == "string":
            out.append(F.when(v != F.lit(NULL_FIELD), v).alias(name))
        else:
            out.append(as_integer(v, type_name).alias(name))
    return out


def with_fields(lines: DataFrame, line: str = "line") -> DataFrame:
    """Add `_parts` (the line split on tabs, one trailing CR removed) and `_text`."""
    return lines.withColumns({"_text": strip_one_cr(line), "_parts": _fields(line)})


def is_header(parts: Column) -> Column:
    return F.coalesce(_field(parts, 1) == F.lit("restaurant_id"), F.lit(False))


def scan_exports(lines: DataFrame) -> DataFrame:
    """Every non-empty line of every file as the typed raw table, header lines included.

    filedate is the name's date token when it is all digits, else NULL.
    """
    staged = with_fields(lines).where(F.length("_text") > 0)
    return staged.select(
        "file_name",
        "line_no",
        *typed_columns(F.col("_parts")),
        export_filedate("file_name").alias("filedate"),
    )


def loadable_rows(lines: DataFrame, line: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """Rows ready for the raw table: files with a valid calendar date, no empty or header lines."""
    dated = lines.where(is_calendar_date(export_token("file_name")))
    staged = with_fields(dated, line).where((F.length("_text") > 0) & ~is_header(F.col("_parts")))
    return staged.select(*typed_columns(F.col("_parts")), export_filedate("file_name").alias("filedate"), *keep)


def validate_exports(lines: DataFrame) -> DataFrame:
    """Per file: date validity, and counts of empty, header, short, long and bad-integer lines."""
    staged = with_fields(lines)
    n = F.size("_parts")
    empty = F.length("_text") == 0
    header = ~empty & is_header(F.col("_parts"))
    body = ~empty & ~header
    bad_int = None
    for pos in INTEGER_POSITIONS:
        v = _field(F.col("_parts"), pos)
        bad = (v != F.lit("")) & (v != F.lit(NULL_FIELD)) & ~v.rlike(INTEGER_PATTERN)
        bad_int = bad if bad_int is None else (bad_int | bad)

    def count_if(cond: Column) -> Column:
        return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")

    return staged.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        count_if(empty).alias("empty_lines"),
        count_if(header).alias("header_lines"),
        count_if(body & (n < FIELD_COUNT)).alias("short_lines"),
        count_if(body & (n > FIELD_COUNT)).alias("long_lines"),
        count_if(body & (n == FIELD_COUNT) & bad_int).alias("bad_int_lines"),
    ).select(
        "file_name",
        is_calendar_date(export_token("file_name")).alias("valid_date"),
        "lines",
        "empty_lines",
        "header_lines",
        "short_lines",
        "long_lines",
        "bad_int_lines",
    )


def read_export_lines(spark: SparkSession, folder: str, pattern: str = "*.csv") -> DataFrame:
    """Delivered export files of a folder as numbered lines: file_name, line_no, line."""
    return read_lines(spark, folder, pattern).select("file_name", "line_no", F.col("body").alias("line"))


def read_raw(spark: SparkSession, folder: str, pattern: str = "*.csv") -> DataFrame:
    """Delivered export files of a folder as the typed raw table plus file_name, line_no
    and the date read from each file name."""
    return scan_exports(read_export_lines(spark, folder, pattern))
