"""The whole daily run: feed files -> exports -> raw partitions -> historical summary."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from feedmart.plans.catalog import Tables, ensure_tables, insert
from feedmart.plans.intake import (
    ensure_intake,
    latest_deliveries,
    log_loaded,
    log_summarised,
    log_taken,
    unsummarised_run,
    waiting,
    waiting_exports,
)
from feedmart.plans.runs import STEP_JSON_TO_CSV, STEP_LOAD_RAW, STEP_LOAD_SUMMARY, logged_run, merge_run_log
from feedmart.plans.stages import archive, exports_to_raw, feed_to_export, load_summary, validate_filedate
from feedmart.schemas import DIM_COUNTRY_SCHEMA
from feedmart.sources.feed import read_lines
from feedmart.workspace import scratch_path, stored


@dataclass(frozen=True)
class RunConfig:
    """Where a daily run reads and writes, and its parameters.

    `countries` is the delivered country file; without it the dimension stays as loaded.
    With `filedate` and `country`, the summary is reloaded for these only (manual mode).
    With `retake`, stage one takes all landed files again, as after corrections.

    With `run_hour`, runs start daily at that hour (UTC). The run of `run_date` then takes
    what arrived before, and catches up on days without a run: it leaves the tables as runs on
    each of these days would have. The summary is stamped with the time of the last run
    that took a file, unless `at` is given, and stays as it is when there is nothing new.
    """

    landing: str
    export_root: str
    tables: Tables
    run_date: int
    countries: str | None = None
    filedate: int | None = None
    country: str | None = None
    retake: bool = False
    run_hour: int | None = None
    quarantine_path: str | None = None
    archive_path: str | None = None
    at: dt.datetime | str | None = None
    user: str | None = None
    rules: str = "spec"
    command: str | None = None


def load_countries(dim: DataFrame, tables: Tables) -> DataFrame:
    """Replace the whole country dimension with the delivered rows, values unchanged."""
    insert(dim.select("country_code", "country"), tables.dim_table, mode="replace")
    return dim.sparkSession.table(tables.dim_table)


def read_countries(spark: SparkSession, path: str, header: bool = False) -> DataFrame:
    """The delivered comma-separated dimension file; a header read as data gets a NULL code."""
    return spark.read.schema(DIM_COUNTRY_SCHEMA).option("header", str(header).lower()).csv(path)


def run_pipeline(
    spark: SparkSession, config: RunConfig, stages: Sequence[int] = (1, 2, 3), lines: DataFrame | None = None
) -> DataFrame | None:
    """Run the chosen stages in order, each logged RUNNING then SUCCESS or FAILED.

    Made to be run day after day with the same settings. Stage one takes only landed
    `.json` and `.csv` files that no earlier run has taken and writes them to an export of its
    own; stage two loads every export that still waits; stage three rebuilds the summary.
    Of a file that was delivered several times since the last run, the latest counts. Arguments
    are validated before any stage starts; a failing stage raises and stops the later ones.
    `lines` (file_name, line_no, arrived_at, body, and source and delivery number if there are any)
    replaces the files of the landing folder and its subfolders, one for each source. Returns the summary table (in manual
    mode the slice loaded) when stage three ran.
    """
    chosen = sorted(set(stages))
    if not chosen or any(s not in (1, 2, 3) for s in chosen):
        raise ValueError(f"stages must be drawn from 1, 2, 3: {stages!r}")
    validate_filedate(config.run_date)
    if (config.filedate is None) != (config.country is None):
        raise ValueError("give both a file date and a country name, or neither")
    if config.filedate is not None:
        validate_filedate(config.filedate)
    tables = ensure_tables(spark, config.tables)
    log, intake = tables.run_log_table, ensure_intake(spark, tables)
    merge_run_log(spark, log)
    result = None
    if 1 in chosen:
        with logged_run(spark, log, STEP_JSON_TO_CSV, config.command) as job_id:
            landed = read_lines(spark, config.landing, "*.{json,csv}") if lines is None else lines
            found = waiting(landed, intake, config.run_date, config.run_hour, config.retake)
            # stored first, so that files landing meanwhile wait for the next run
            new = stored(found, "landed")
            if not new.isEmpty():
                export = f"{config.export_root.rstrip('/')}/{job_id}"
                staging = scratch_path(spark, "stage_one")
                feed_to_export(latest_deliveries(new), "run_date", export, staging, config.quarantine_path)
                if config.archive_path:
                    archive(new, config.archive_path)
                log_taken(new, export, intake)
    if 2 in chosen:
        with logged_run(spark, log, STEP_LOAD_RAW, config.command):
            for export in waiting_exports(spark, intake):
                exports_to_raw(spark, export, tables)
                log_loaded(spark, export, intake)
    if 3 in chosen:
        last = unsummarised_run(spark, intake)
        if config.run_hour is not None and config.filedate is None and last is None:
            return spark.table(tables.summary_table)
        with logged_run(spark, log, STEP_LOAD_SUMMARY, config.command):
            if config.countries:
                load_countries(read_countries(spark, config.countries), tables)
            at = config.at
            if at is None and config.run_hour is not None and last is not None:
                day = dt.datetime.strptime(str(last), "%Y%m%d").replace(tzinfo=dt.timezone.utc)
                at = day + dt.timedelta(hours=config.run_hour)
            result = load_summary(
                spark, tables, config.filedate, config.country, rules=config.rules, at=at, user=config.user
            )
            if config.filedate is None:
                log_summarised(spark, intake)
    return result
