"""The three stages of the daily run, each a DataFrame plan with its own writes.

Stage one:   landed feed files and flat exports -> flat listing rows -> one tab-separated export per
             file date; rejected lines go to a quarantine table, processed lines to an
             archive table.
Stage two:   exports -> date partitions of the raw table (only the dates loaded change).
Stage three: raw table + country dimension -> ORC summary, for all history or for one
             file date and country.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.functions.cleaning import NA
from feedmart.operators.filters import for_country_name, for_filedate
from feedmart.operators.summary import build_summary, summary_for_write
from feedmart.plans.catalog import Tables, insert
from feedmart.schemas import RAW_COLUMNS, SUMMARY_COLUMNS
from feedmart.sources.export import loadable_rows
from feedmart.sources.feed import parse_feed
from feedmart.sources.storage import export_by_date, read_dated_export
from feedmart.workspace import stored


def validate_filedate(filedate: int | str) -> int:
    """A yyyyMMdd date as an INT; raises ValueError for anything else."""
    text = str(filedate)
    try:
        dt.datetime.strptime(text, "%Y%m%d")
    except ValueError as err:
        raise ValueError(f"not a yyyyMMdd date: {filedate!r}") from err
    if len(text) != 8 or not text.isdigit():
        raise ValueError(f"not a yyyyMMdd date: {filedate!r}")
    return int(text)


def feed_to_export(
    lines: DataFrame,
    run_date: int | str,
    export_root: str,
    staging_path: str,
    quarantine_path: str | None = None,
    archive_path: str | None = None,
) -> DataFrame:
    """Stage one: flatten landed lines and publish one headerless TSV export per file date.

    `.json` lines are feed pages, `.csv` lines flat listing rows of files dated by their
    name; other files are skipped. `run_date` is a date, or the name of a column that holds each
    line's: of several runs that give rows to a file date, only the last one's are published.

    The lines are parsed once into `staging_path` (listing rows and rejected lines
    together); the exports, the quarantine and the returned rows all read that table.
    Returns the flat rows (20 listing columns, filedate, file_name). Rejected feed lines, with
    file, line number, reason and full text, are appended to `quarantine_path`; the
    processed lines are appended to `archive_path`.
    """
    spark = lines.sparkSession
    several = isinstance(run_date, str) and run_date in lines.columns
    day = F.col(run_date) if several else F.lit(validate_filedate(run_date))
    dated = lines.withColumn("_run_date", day)
    flat = loadable_rows(dated.where(F.col("file_name").endswith(".csv")), "body", ("file_name", "line_no", "_run_date"))
    parsed = parse_feed(dated, F.col("_run_date"), ("_run_date",))
    parsed = parsed.unionByName(flat.withColumn("kind", F.lit("listing")), allowMissingColumns=True)
    parsed.write.partitionBy("kind").parquet(staging_path)
    staged = spark.read.schema(parsed.schema).parquet(staging_path)
    rows = staged.where(F.col("kind") == "listing")
    if several:
        last = rows.groupBy("filedate").agg(F.max("_run_date").alias("_run_date"))
        rows = rows.join(last, ["filedate", "_run_date"])
    rows = rows.select(*RAW_COLUMNS, "file_name")
    export_by_date(rows, export_root)
    if quarantine_path:
        rejected = staged.where(F.col("kind") == "rejected")
        rejected.select("file_name", "line_no", "reason", "body").write.mode("append").parquet(
            quarantine_path
        )
    if archive_path:
        archive(lines, archive_path)
    return rows


def archive(lines: DataFrame, path: str) -> None:
    """Append the lines of processed files to the archive table at `path`."""
    lines.where(F.col("file_name").rlike(r"\.(json|csv)\z")).write.mode("append").parquet(path)


def exports_to_raw(spark: SparkSession, export: str, tables: Tables) -> DataFrame:
    """Stage two for an export of stage one: each date in it replaces its raw partition."""
    rows = read_dated_export(spark, export)
    insert(rows.select(*RAW_COLUMNS), tables.raw_table, mode="switch", partition_cols=["filedate"])
    return spark.table(tables.raw_table)


def delivered_to_raw(export_lines: DataFrame, tables: Tables) -> DataFrame:
    """Stage two for delivered plain exports: files without a valid date in their name are
    rejected; header and empty lines are skipped; each date present replaces its partition."""
    rows = loadable_rows(export_lines)
    insert(rows.select(*RAW_COLUMNS), tables.raw_table, mode="switch", partition_cols=["filedate"])
    return export_lines.sparkSession.table(tables.raw_table)


def _unnamed_countries(spark: SparkSession, tables: Tables, dim: DataFrame, day: int) -> DataFrame:
    """Stored rows of one date whose country has no name, which share the partition of `NA`."""
    named = dim.where(F.col("country") == NA).select("country_code")
    held = spark.table(tables.summary_table).where((F.col("p_filedate") == day) & (F.col("p_country_name") == NA))
    return stored(held.join(named, "country_code", "left_anti").select(*SUMMARY_COLUMNS), "unnamed")


def load_summary(
    spark: SparkSession,
    tables: Tables,
    filedate: int | str | None = None,
    country: str | None = None,
    rules: str = "spec",
    at: dt.datetime | str | None = None,
    user: str | None = None,
    raw: DataFrame | None = None,
    dim: DataFrame | None = None,
) -> DataFrame:
    """Stage three. With neither filter: build every date and country and replace the table.

    With a date and a country name: rebuild only that (p_filedate, p_country_name)
    partition, emptying it when the slice has no rows, and leave the others untouched.
    The date is validated before anything runs; the name is matched exactly, before
    any 'NA' fill. `raw` and `dim` default to the raw and dimension tables. Returns the rows
    loaded; rows of countries without a name stay in the partition `NA` and are not among them.
    """
    if (filedate is None) != (country is None):
        raise ValueError("give both a file date and a country name, or neither")
    raw = spark.table(tables.raw_table) if raw is None else raw
    dim = spark.table(tables.dim_table) if dim is None else dim
    if dim.where("country_code is not null").isEmpty():
        raise ValueError("the country dimension is empty: load it before the summary")
    if filedate is None:
        insert(summary_for_write(raw, dim, rules, at, user), tables.summary_table, mode="replace")
        return spark.table(tables.summary_table)
    day = validate_filedate(filedate)
    slice_rows = build_summary(
        for_filedate(raw, day), for_country_name(dim, country), rules=rules, at=at, user=user
    )
    loaded = slice_rows
    if country == NA:
        # stored first, as the partition is read and replaced
        loaded = stored(slice_rows, "slice")
        slice_rows = loaded.unionByName(_unnamed_countries(spark, tables, dim, day))
    view = f"_slice_{abs(hash((day, country))) % 10**9}"
    slice_rows.createOrReplaceTempView(view)
    content = ", ".join(f"`{c}`" for c in SUMMARY_COLUMNS if c not in ("p_filedate", "p_country_name"))
    spark.sql(
        f"INSERT OVERWRITE {tables.summary_table} "
        "PARTITION (p_filedate = :d, p_country_name = :c) "
        f"SELECT {content} FROM {view}",
        args={"d": day, "c": country},
    )
    spark.catalog.dropTempView(view)
    if country == NA:
        return loaded
    summary = spark.table(tables.summary_table)
    return summary.where((F.col("p_filedate") == F.lit(day)) & (F.col("p_country_name") == F.lit(country)))
