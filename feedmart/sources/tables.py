"""Reading the delivered tables of a data folder (one Parquet dataset per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table `name` stored as `<folder>/<name>.parquet`."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def listing_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Raw listing rows: 20 listing columns, filedate, source_file and loaded_at."""
    return read_table(spark, folder, "listing_rows")


def country_codes(spark: SparkSession, folder: str) -> DataFrame:
    """The country dimension: country_code, country."""
    return read_table(spark, folder, "country_codes")


def feed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Landed feed files, one row per line: file_name, line_no, arrived_at, body."""
    return read_table(spark, folder, "feed_lines")


def export_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered flat export files, one row per line: file_name, line_no, line."""
    return read_table(spark, folder, "export_lines")


def job_runs(spark: SparkSession, folder: str) -> DataFrame:
    """The run log."""
    return read_table(spark, folder, "job_runs")


def status_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw stage status records: line_id, line."""
    return read_table(spark, folder, "status_lines")
