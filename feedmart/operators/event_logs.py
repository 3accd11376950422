"""Execution statistics from Spark event logs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmart.sources.feed import OBJECT, json_value

# Driver memory that Spark uses when a run sets none, in MiB.
DEFAULT_MEMORY_MB = 1024
# Milliseconds since 1970 from the first to the last year that a timestamp can be shown with.
TIMES = (-62_135_596_800_000, 253_402_300_799_999)
# MiB per unit of a memory setting; kibibytes are divided instead.
UNITS = {"": 1, "m": 1, "g": 1024, "t": 1024 * 1024}


def memory_mb(text: Column) -> Column:
    """A memory setting such as 2g, 1536m or 512 in MiB, rounded down; NULL for other text."""
    pattern = r"(?i)^([0-9]+)(?:([kmgt])b?)?\z"
    number = F.regexp_extract(text, pattern, 1).try_cast("bigint")
    unit = F.lower(F.regexp_extract(text, pattern, 2))
    factor = F.element_at(F.create_map(*[F.lit(x) for pair in UNITS.items() for x in pair]), unit)
    return F.when(text.rlike(pattern), F.when(unit == "k", F.floor(number / 1024)).otherwise(F.try_multiply(number, factor)))


def run_statistics(logs: DataFrame) -> DataFrame:
    """Start, end, seconds, executors, cores and driver memory of every run with a start event.

    Lines that are not one JSON object are ignored. Where an event that should be single
    repeats, its last line counts; an executor counts once, with its last line.
    """
    event = logs.select("log_name", "line_no", json_value(F.col("line")).alias("e"))
    event = event.where(F.try_variant_get("e", "$", OBJECT).isNotNull())

    def field(path: str, kind: str) -> Column:
        return F.try_variant_get("e", path, kind)

    time = field("$.Timestamp", "bigint")
    rows = event.select(
        "log_name",
        "line_no",
        field("$.Event", "string").alias("event"),
        field("$['App Name']", "string").alias("app_name"),
        F.when(time.between(*TIMES), F.timestamp_millis(time)).alias("at"),
        field("$['Spark Properties']['spark.driver.memory']", "string").alias("memory"),
        field("$['Executor ID']", "string").alias("executor"),
        field("$['Executor Info']['Total Cores']", "bigint").alias("cores"),
    )

    def last(name: str, *columns: str) -> Column:
        return F.max(F.when(F.col("event") == f"SparkListener{name}", F.struct("line_no", *columns)))

    added = rows.where("event = 'SparkListenerExecutorAdded' and executor is not null")
    executors = (
        added.groupBy("log_name", "executor")
        .agg(F.max(F.struct("line_no", "cores")).alias("x"))
        .groupBy("log_name")
        .agg(F.count(F.lit(1)).alias("executors"), F.sum("x.cores").alias("cores"))
    )
    runs = rows.groupBy("log_name").agg(
        last("ApplicationStart", "app_name", "at").alias("start"),
        last("ApplicationEnd", "at").alias("end"),
        last("EnvironmentUpdate", "memory").alias("environment"),
    )
    memory = F.col("environment.memory")
    return (
        runs.where("start is not null")
        .join(executors, "log_name", "left")
        .select(
            "log_name",
            F.col("start.app_name").alias("app_name"),
            F.col("start.at").alias("start_time"),
            F.col("end.at").alias("end_time"),
            ((F.unix_micros("end.at") - F.unix_micros("start.at")) / F.lit(1e6)).alias("total_seconds"),
            F.coalesce("executors", F.lit(0)).cast("bigint").alias("executors"),
            F.coalesce("cores", F.lit(0)).cast("bigint").alias("cores"),
            F.when(memory.isNull(), F.lit(DEFAULT_MEMORY_MB)).otherwise(memory_mb(memory)).cast("bigint").alias("driver_memory_mb"),
        )
    )
