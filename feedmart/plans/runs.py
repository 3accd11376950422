"""The run-log envelope: every stage logs RUNNING, then SUCCESS or FAILED."""

from __future__ import annotations

import contextlib
import datetime as dt
import re
import time
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.functions.status import parse_status, strip_one_cr
from feedmart.plans.catalog import insert
from feedmart.schemas import RUN_LOG_COLUMNS, RUN_LOG_SCHEMA

# One name per stage, whatever its outcome.
STEP_JSON_TO_CSV = "JSON-TO-CSV"
STEP_LOAD_RAW = "LOAD-RAW"
STEP_LOAD_SUMMARY = "LOAD-SUMMARY"


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(microsecond=0)


def append_run_log(runs: DataFrame, table: str) -> None:
    """Append run rows to the run-log table; existing rows stay as they are."""
    insert(runs.select(*RUN_LOG_COLUMNS, F.lit(_month(_now())).alias("logged_in")), table, mode="append")


def _month(at: dt.datetime) -> int:
    return at.year * 100 + at.month


def merge_run_log(spark: SparkSession, table: str, now: dt.datetime | None = None) -> list[int]:
    """Put the rows of each past month into one file; returns the months merged.

    Every stage run appends two small files. A month is merged once it has been over for a day, when
    no run writes to it any more, so runs may go on appending meanwhile. The log then has one file for
    each past month, besides those of the current one. A month with a single file is left alone.
    """
    closed = _month((now or _now()) - dt.timedelta(days=1))
    files = spark.table(table).where(F.col("logged_in") < closed).select("logged_in", "_metadata.file_path").distinct()
    months = sorted(r[0] for r in files.groupBy("logged_in").count().where("count > 1").collect())
    if months:
        rows = spark.table(table).where(F.col("logged_in").isin(months))
        insert(rows.repartition(len(months), "logged_in"), table, "switch", ["logged_in"], balance=False)
    return months


def status_rows(lines: DataFrame, line: str = "line") -> DataFrame:
    """Run-log rows of raw status lines; empty lines are skipped, spark_submit_command is NULL."""
    kept = lines.where(F.length(strip_one_cr(line)) > 0)
    return kept.withColumns(parse_status(line)).withColumn(
        "spark_submit_command", F.lit(None).cast("string")
    )


def run_row(
    spark: SparkSession,
    job_id: str,
    step: str,
    command: str | None,
    start: dt.datetime,
    end: dt.datetime | None,
    status: str,
) -> DataFrame:
    return spark.createDataFrame([(job_id, step, command, start, end, status)], RUN_LOG_SCHEMA)


def new_job_id(spark: SparkSession) -> str:
    """An id `application_<cluster>_<sequence>`: the cluster as in Spark's application id, the
    sequence made of the rest of that id and the time in microseconds."""
    cluster, *rest = re.findall(r"[0-9]+", spark.sparkContext.applicationId) or ["0"]
    return f"application_{cluster}_{'-'.join([*rest, str(time.time_ns() // 1000)])}"


@contextlib.contextmanager
def logged_run(
    spark: SparkSession, run_log_table: str, step: str, command: str | None = None
) -> Iterator[str]:
    """Log RUNNING before the block and SUCCESS or FAILED after it; failures re-raise.

    Every call is a run with an id of its own.
    """
    job_id = new_job_id(spark)
    start = _now()
    append_run_log(run_row(spark, job_id, step, command, start, None, "RUNNING"), run_log_table)
    try:
        yield job_id
    except BaseException:
        append_run_log(run_row(spark, job_id, step, command, start, _now(), "FAILED"), run_log_table)
        raise
    append_run_log(run_row(spark, job_id, step, command, start, _now(), "SUCCESS"), run_log_table)
