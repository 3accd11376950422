"""What the daily run has already taken: landed files, and exports not yet loaded."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType, TimestampType

from feedmart.functions.dates import due_date
from feedmart.plans.catalog import Tables, create_table, insert

#: One row per file taken (event 'taken', with its run's date and the export it went to), per
#: export loaded (event 'loaded') and per summary built (event 'summarised').
INTAKE_SCHEMA = StructType(
    [
        StructField("event", StringType()),
        StructField("source", StringType()),
        StructField("file_name", StringType()),
        StructField("arrived_at", TimestampType()),
        StructField("run_date", IntegerType()),
        StructField("export_path", StringType()),
        StructField("logged_at", TimestampType()),
    ]
)
DELIVERY = ["source", "file_name", "arrived_at"]


def ensure_intake(spark: SparkSession, tables: Tables) -> str:
    """Create the intake log if absent and return its name."""
    name = tables.name(tables.intake)
    create_table(spark, name, INTAKE_SCHEMA, "parquet", tables.location(tables.intake))
    return name


def waiting(lines: DataFrame, intake: str, run_date: int, run_hour: int | None = None, retake: bool = False) -> DataFrame:
    """Lines of the files that the run of `run_date` finds, with the date of the run they belong to.

    These are the files that no run has taken, or all with `retake`; one that arrives again is
    taken again. With `run_hour`, the run takes files that arrived before that hour (UTC) of its
    date, and catches up on runs left out: each file belongs to the first run after its
    arrival, but never to one that is over. Without it, all files belong to the run itself.
    """
    missing = {c: F.lit(None).cast(t) for c, t in (("source", "string"), ("delivery", "long")) if c not in lines.columns}
    lines = lines.withColumns(missing).withColumn("source", F.coalesce("source", F.lit("")))
    taken = lines.sparkSession.table(intake).where("event = 'taken'")
    if not retake:
        lines = lines.join(taken.select(DELIVERY), DELIVERY, "left_anti")
    run = F.lit(run_date)
    if run_hour is not None:
        due = due_date("arrived_at", run_hour)
        over = taken.agg(F.max("run_date")).first()[0] or 0
        lines, run = lines.where(due <= run_date), F.when(due > over, due).otherwise(run)
    return lines.withColumn("run_date", run)


def latest_deliveries(lines: DataFrame) -> DataFrame:
    """Lines of the last delivery of each source and file name that a run finds; the greatest
    delivery number decides among several of one time."""
    name = ["source", "file_name", "run_date"]
    last = lines.groupBy(*name).agg(F.max(F.struct("arrived_at", "delivery")).alias("_last"))
    this = F.struct("arrived_at", "delivery")
    return lines.join(last, name).where(this.eqNullSafe(F.col("_last"))).select(lines.columns)


def log_taken(files: DataFrame, export_path: str, intake: str) -> None:
    """Remember the files of a finished export. A run that stops before this takes them again."""
    files = files.select(*DELIVERY, "run_date").distinct()
    _log(files.withColumns({"event": F.lit("taken"), "export_path": F.lit(export_path)}), intake)


def log_loaded(spark: SparkSession, export_path: str, intake: str) -> None:
    """Remember that an export's rows are in the raw table."""
    _log(spark.createDataFrame([("loaded", export_path)], "event string, export_path string"), intake)


def log_summarised(spark: SparkSession, intake: str) -> None:
    """Remember that the summary holds all that is loaded."""
    _log(spark.createDataFrame([("summarised",)], "event string"), intake)


def unsummarised_run(spark: SparkSession, intake: str) -> int | None:
    """Date of the last run that took a file, if exports were loaded since the summary was built."""
    log = spark.table(intake)
    times = {r.event: r for r in log.groupBy("event").agg(F.max("logged_at").alias("at"), F.max("run_date").alias("run")).collect()}
    if "loaded" not in times or ("summarised" in times and times["summarised"].at > times["loaded"].at):
        return None
    return times["taken"].run


def _log(rows: DataFrame, intake: str) -> None:
    now = dt.datetime.now(dt.timezone.utc)
    known = {f.name: F.lit(None).cast(f.dataType) for f in INTAKE_SCHEMA if f.name not in rows.columns}
    insert(rows.withColumns(known | {"logged_at": F.lit(now)}), intake, mode="append")


def waiting_exports(spark: SparkSession, intake: str) -> list[str]:
    """Exports written but not loaded, oldest first: one for each run since the last load."""
    state = spark.table(intake).where("export_path is not null").groupBy("export_path").agg(
        F.min("logged_at").alias("since"), F.max((F.col("event") == "loaded").cast("int")).alias("loaded")
    )
    return [r.export_path for r in state.where("loaded = 0").orderBy("since").collect()]
