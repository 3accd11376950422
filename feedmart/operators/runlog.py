"""Run-log analysis: latest status per step, stuck runs, overlapping runs, durations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Next action for a step, by its latest status (exact text); anything else is 'reset'.
NEXT_ACTION = {"SUCCESS": "run", "FAILED": "retry", "RUNNING": "skip"}


def next_action(status: Column | str) -> Column:
    s = F.col(status) if isinstance(status, str) else status
    out = None
    for value, action in NEXT_ACTION.items():
        cond = s == F.lit(value)
        out = F.when(cond, F.lit(action)) if out is None else out.when(cond, F.lit(action))
    return out.otherwise(F.lit("reset"))


def latest_status(run_log: DataFrame) -> DataFrame:
    """Each step's latest row and the action a scheduler should take next.

    Latest orders by start, end and job id, each descending with NULLs last, then the
    largest status. A struct maximum gives exactly that order (NULL sorts lowest), and as
    an aggregate it is reduced map-side, so a step with many runs never fills one task.
    """
    latest = F.max(F.struct("job_start_time", "job_end_time", "job_id", "job_status"))
    return (
        run_log.groupBy("job_step")
        .agg(latest.alias("_l"))
        .select(
            "job_step",
            F.col("_l.job_id").alias("job_id"),
            F.col("_l.job_start_time").alias("job_start_time"),
            F.col("_l.job_end_time").alias("job_end_time"),
            F.col("_l.job_status").alias("job_status"),
            next_action(F.col("_l.job_status")).alias("action"),
        )
    )


def stuck_runs(run_log: DataFrame) -> DataFrame:
    """Runs with a RUNNING row and no row carrying an end time."""
    runs = run_log.where(F.col("job_id").isNotNull()).groupBy("job_id").agg(
        F.max((F.col("job_status") == F.lit("RUNNING")).cast("int")).alias("_running"),
        F.max(F.col("job_end_time").isNotNull().cast("int")).alias("_ended"),
        F.min("job_step").alias("job_step"),
        F.min("job_start_time").alias("job_start_time"),
        F.count(F.lit(1)).alias("log_rows"),
    )
    return runs.where((F.col("_running") == 1) & (F.col("_ended") == 0)).select(
        "job_id", "job_step", "job_start_time", "log_rows"
    )


JOB_ID_PATTERN = r"^application_([^_]+)_([^_]+)\z"
# Time buckets start at an hour and grow sixteenfold per level, up to about 8,000 years.
BUCKET_SECONDS, BUCKET_GROWTH, BUCKET_LEVELS = 3600, 16, 7


def overlapping_runs(run_log: DataFrame) -> DataFrame:
    """Pairs of distinct runs of one step and cluster whose active intervals share some time.

    A range join over time buckets. Each run belongs to the level whose buckets are just
    longer than the run, so it touches two of them at most, however long it is. A pair
    meets at the level of its longer run, in the bucket where the overlap begins; runs far
    apart in time are never compared. Runs that only touch, or take no time, do not overlap.
    """
    rows = run_log.where(
        F.col("job_id").rlike(JOB_ID_PATTERN) & F.col("job_start_time").isNotNull()
    )
    runs = rows.groupBy("job_id").agg(
        F.unix_micros(F.min("job_start_time")).alias("s"),
        F.unix_micros(F.max("job_end_time")).alias("e"),
        F.collect_set("job_step").alias("steps"),
    ).where("s < e")
    widths = [BUCKET_SECONDS * 1_000_000 * BUCKET_GROWTH**i for i in range(BUCKET_LEVELS)]
    shorter = [(F.col("e") - F.col("s") > w).cast("int") for w in widths[:-1]]
    per_step = runs.select(
        "job_id",
        F.regexp_extract("job_id", JOB_ID_PATTERN, 1).alias("cluster"),
        "s",
        "e",
        sum(shorter[1:], shorter[0]).alias("own"),
        F.explode("steps").alias("job_step"),
    )
    levels = F.array(*[F.struct(F.lit(i).alias("level"), F.lit(w).alias("width")) for i, w in enumerate(widths)])
    met = per_step.withColumn("at", F.explode(F.filter(levels, lambda x: x["level"] >= F.col("own")))).select(
        "*", F.col("at.level").alias("level"), F.col("at.width").alias("width")
    )
    first, last = F.floor(F.col("s") / F.col("width")), F.floor((F.col("e") - 1) / F.col("width"))
    met = met.withColumn("bucket", F.explode(F.sequence(first, last)))
    a, b = met.where("level = own").alias("a"), met.alias("b")
    begin = F.greatest("a.s", "b.s")
    pairs = a.join(
        b,
        (F.col("a.job_step") == F.col("b.job_step"))
        & (F.col("a.cluster") == F.col("b.cluster"))
        & (F.col("a.level") == F.col("b.level"))
        & (F.col("a.bucket") == F.col("b.bucket"))
        & ((F.col("b.own") < F.col("a.own")) | (F.col("a.job_id") < F.col("b.job_id")))
        & (begin < F.least("a.e", "b.e"))
        & (F.col("a.bucket") == F.floor(begin / F.col("a.width"))),
    )
    return pairs.select(
        F.col("a.job_step").alias("job_step"),
        F.col("a.cluster").alias("cluster"),
        F.least("a.job_id", "b.job_id").alias("job_id_a"),
        F.greatest("a.job_id", "b.job_id").alias("job_id_b"),
    )


def run_durations(run_log: DataFrame) -> DataFrame:
    """Per (step, final status): number of runs, mean and maximum run time in seconds.

    A run's final row is its finished row with the latest end, ties taking the largest status.
    """
    finished = run_log.where(
        F.col("job_id").isNotNull()
        & F.col("job_start_time").isNotNull()
        & F.col("job_end_time").isNotNull()
    )
    final = finished.groupBy("job_id").agg(
        F.max(F.struct("job_end_time", "job_status", "job_step", "job_start_time")).alias("_f")
    )
    seconds = (F.unix_micros("_f.job_end_time") - F.unix_micros("_f.job_start_time")) / F.lit(1e6)
    return (
        final.select(
            F.col("_f.job_step").alias("job_step"),
            F.col("_f.job_status").alias("job_status"),
            seconds.alias("_secs"),
        )
        .groupBy("job_step", "job_status")
        .agg(
            F.count(F.lit(1)).alias("runs"),
            F.avg("_secs").alias("mean_seconds"),
            F.max("_secs").alias("max_seconds"),
        )
    )
