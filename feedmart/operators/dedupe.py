"""Duplicate removal: whole rows, or one row per content with the earliest audit values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows of one stored partition that go to the same task, at most about.
ROWS_PER_TASK = 100_000


def dedupe(df: DataFrame) -> DataFrame:
    """Rows equal in every column collapse to one; NULLs compare equal.

    Equal rows are first brought together, by the whole row. Otherwise each task would look for repeats in all
    that it reads, and hold in memory every row of a file that is small only because it is compressed.
    """
    return df.repartition(*df.columns).distinct()


def _spread_for_write(df: DataFrame, content: Sequence[str], sizes: DataFrame, rows: int) -> DataFrame:
    """Rows spread over tasks as a partitioned write needs them, those of equal `content` with the same `_task`.

    `sizes` has the number of rows (`count`) by the columns that the write partitions by, or by
    others that determine them. Groups of more than `rows` rows are shared out over several
    tasks by the rows' content. There is at most one such group
    for every `rows` rows, so the list of them is small enough to broadcast.
    """
    by = [c for c in sizes.columns if c != "count"]
    large = sizes.where(F.col("count") > rows).select(*by, F.ceil(F.col("count") / rows).cast("int").alias("_tasks"))
    spread = df.join(F.broadcast(large), by, "left")
    task = F.pmod(F.xxhash64(*content), F.coalesce("_tasks", F.lit(1)))
    return spread.select(*df.columns, task.alias("_task")).repartition(*by, "_task")


def dedupe_for_write(df: DataFrame, sizes: DataFrame, rows: int = ROWS_PER_TASK) -> DataFrame:
    """Distinct rows, spread over tasks as a partitioned write needs them: one shuffle does for both.

    `sizes` has the number of rows (`count`) by the columns that the write partitions by, or by
    others that determine them.
    """
    return _spread_for_write(df, df.columns, sizes, rows).distinct().drop("_task")


def dedupe_loads_for_write(
    df: DataFrame, audit: Sequence[str], sizes: DataFrame, rows: int = ROWS_PER_TASK
) -> DataFrame:
    """The rows of `dedupe_loads`, spread over tasks like those of `dedupe_for_write`."""
    content = [c for c in df.columns if c not in audit]
    return dedupe_loads(_spread_for_write(df, content, sizes, rows), audit).drop("_task")


def dedupe_loads(df: DataFrame, audit: Sequence[str]) -> DataFrame:
    """One row per value of the non-audit columns, keeping the smallest audit tuple.

    `audit` is ordered: the first column decides (earliest load), later ones break ties. A
    missing value is kept only where no row of the content has one.
    """
    content = [c for c in df.columns if c not in audit]
    first = F.min(F.struct(*[x for c in audit for x in (F.col(c).isNull().alias(f"no_{c}"), F.col(c))])).alias("_first")
    return (
        df.groupBy(*content)
        .agg(first)
        .select(*content, *[F.col(f"_first.{c}").alias(c) for c in audit])
        .select(*df.columns)
    )
