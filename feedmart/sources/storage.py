"""Writers and readers of the stored tables: flat exports, raw, dimension, summary, run log.

Partitioned writes use Spark's dynamic partition overwrite, so a load replaces exactly
the partitions present in its rows. Before a partitioned write the rows are rebalanced
on the partition columns: adaptive execution then splits a hot partition over several
tasks and merges small ones, instead of sending one date or country to one task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from feedmart.schemas import RAW_SCHEMA, listing_schema

# Tab-separated text that round-trips every value: NULL is \N (text like it is escaped), '' is written quoted,
# values holding tabs, newlines or quotes are quoted with doubled quotes, and no
# padding is trimmed. Reading needs multiLine for values holding newlines, and a fixed
# line separator so carriage returns inside values are kept as they are. Such a file is read by one task,
# so a file holds a limited number of rows.
TSV_WRITE_OPTIONS = {
    "sep": "\t",
    "header": "false",
    "nullValue": "\\N",
    "emptyValue": '""',
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
    "encoding": "UTF-8",
    "maxRecordsPerFile": "250000",
}
TSV_READ_OPTIONS = {
    "sep": "\t",
    "header": "false",
    "nullValue": "\\N",
    "emptyValue": "",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
    "lineSep": "\n",
    "mode": "PERMISSIVE",
    "encoding": "UTF-8",
}


# ORC writer options: 64 KB compression chunks instead of 256 KB. Every open ORC file
# holds one chunk buffer per column stream, so partitioned writes that open many files
# spend most of their time allocating buffers with the larger size (measured: about 2.5x
# slower for the ~800-partition summary); stripes keep their default size.
ORC_WRITE_OPTIONS = {"orc.compress.size": "65536"}


# A value of backslashes and an N could be read as the NULL marker.
LIKE_NULL = r"^\\+N\z"


def escaped(df: DataFrame) -> DataFrame:
    """Text columns as they are written: one more backslash before anything like the NULL marker."""
    return _text_columns(df, lambda c: F.when(c.rlike(LIKE_NULL), F.concat(F.lit("\\"), c)).otherwise(c))


def unescaped(df: DataFrame) -> DataFrame:
    """The inverse of `escaped`."""
    return _text_columns(df, lambda c: F.when(c.rlike(LIKE_NULL), F.substring(c, 2, 2**31 - 1)).otherwise(c))


def _text_columns(df: DataFrame, change: Callable[[Column], Column]) -> DataFrame:
    return df.withColumns({f.name: change(F.col(f.name)) for f in df.schema if isinstance(f.dataType, StringType)})


def format_options(fmt: str) -> dict[str, str]:
    """Writer options this package uses for a file format."""
    return dict(ORC_WRITE_OPTIONS) if fmt == "orc" else {}


def rebalanced(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows grouped towards their partition values, with hot partitions split by AQE."""
    return df.hint("rebalance", *cols)


def write_delimited(df: DataFrame, path: str, sep: str = "\t") -> None:
    """Headerless delimited text at a new path; fails when the path exists."""
    escaped(df).write.mode("errorifexists").options(**{**TSV_WRITE_OPTIONS, "sep": sep}).csv(path)


def read_delimited(
    spark: SparkSession, path: str, schema: StructType = RAW_SCHEMA, sep: str = "\t"
) -> DataFrame:
    """Text written by `write_delimited`, typed by `schema`."""
    return unescaped(spark.read.schema(schema).options(**{**TSV_READ_OPTIONS, "sep": sep}).csv(path))


def export_by_date(df: DataFrame, root: str, mode: str = "errorifexists") -> None:
    """One tab-separated export folder per file date, `<root>/filedate=<yyyyMMdd>/`.

    Every part file of a date is kept; a date without rows gets no folder.
    """
    cols = listing_schema().fieldNames()
    (
        rebalanced(escaped(df.select(*cols, "filedate")), ["filedate"])
        .write.mode(mode)
        .options(**TSV_WRITE_OPTIONS)
        .partitionBy("filedate")
        .csv(root)
    )


def read_dated_export(spark: SparkSession, root: str) -> DataFrame:
    """All exports under `root`, with filedate taken from each folder name."""
    return read_delimited(spark, root, RAW_SCHEMA)


def write_partitions(
    df: DataFrame,
    path: str,
    partition_cols: Sequence[str],
    fmt: str,
    mode: str = "overwrite",
    balance: bool = True,
) -> None:
    """Write partitioned files; 'overwrite' replaces only the partitions present in `df`.

    Rows are first gathered by `partition_cols`, unless `balance` is off as they already are.
    """
    writer = (
        (rebalanced(df, partition_cols) if balance else df)
        .write.format(fmt)
        .options(**format_options(fmt))
        .partitionBy(*partition_cols)
    )
    if mode == "overwrite":
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    elif mode == "append":
        writer = writer.mode("append")
    elif mode == "replace":
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "static")
    else:
        raise ValueError(f"mode must be overwrite, append or replace, not {mode!r}")
    writer.save(path)


def write_summary(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Summary rows to ORC partitioned by p_filedate and p_country_name.

    mode 'append' adds rows; 'overwrite' replaces the partitions present in `df`;
    'replace' replaces the whole table.
    """
    write_partitions(df, path, ["p_filedate", "p_country_name"], "orc", mode=mode)
