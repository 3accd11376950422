"""Dealing of documents into shards that all hold the sources in the same proportions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from feedmart.workspace import stored

#: Rows that are put in order together, about. Any number of tasks can share a source.
BUCKET = 10_000

_OWN = ["_source", "_key", "_bucket", "_count", "_before", "_all", "_at"]


def deal_shards(docs: DataFrame, shards: int = 40, source_col: str = "source", seed: int = 7) -> DataFrame:
    """Add `shard` (from 0) and `slot` (the place in it, from 0) to every row.

    The rows of each source are shuffled and spaced evenly between 0 and 1, from a random
    start, so that sources of a single row do not meet in the middle. In that order all rows are cut
    into shards of equal size. Shard sizes differ by one row at most; each shard holds of every
    source its share of the source's rows, less than two rows off, but for ties at its ends.

    Order depends on the seed and the rows' own values alone, so reruns agree; columns of nested
    types do not count for it. A null source is a source of its own. Equal rows get a place
    each. Columns `shard` and `slot` of `docs` are replaced. Rows are shuffled twice with all
    their columns: give large texts a place by id, and join them afterwards.

    No source is ranked in one task: its rows are counted in buckets, and each row's rank is
    the number of rows in earlier buckets and its place in its own.
    """
    docs = docs.drop("shard", "slot", *_OWN)
    plain = [f.name for f in docs.schema if isinstance(f.dataType, AtomicType)]
    rows = docs.withColumns(
        {
            "_source": F.coalesce(F.concat(F.lit("="), F.col(source_col).cast("string")), F.lit("")),
            "_key": F.xxhash64(F.lit(seed), *plain),
        }
    )
    total = docs.count()
    buckets = F.lit(total // BUCKET + 1)
    rows = rows.withColumn("_bucket", F.pmod("_key", buckets).cast("long"))
    counts = rows.groupBy("_source", "_bucket").agg(F.count("*").alias("_count"))
    source = Window.partitionBy("_source")
    counts = counts.select(
        F.col("_source"),
        F.col("_bucket"),
        (F.sum("_count").over(source.orderBy("_bucket")) - F.col("_count")).alias("_before"),
        F.sum("_count").over(source).alias("_all"),
    )
    inside = F.row_number().over(Window.partitionBy("_source", "_bucket").orderBy("_key"))
    start = F.pmod(F.xxhash64(F.lit(seed), "_source"), F.lit(1 << 20)) / (1 << 20)
    rows = rows.withColumn("_at", inside - 1).join(counts, ["_source", "_bucket"])
    rows = rows.withColumn("_at", (F.col("_before") + F.col("_at") + start) / F.col("_all"))
    rows = rows.withColumn("_bucket", F.floor(F.col("_at") * buckets)).drop("_before", "_all")
    rows = stored(rows, "spaced")
    counts = rows.groupBy("_bucket").agg(F.count("*").alias("_count"))
    # one row for every BUCKET rows
    counts = counts.select("_bucket", (F.sum("_count").over(Window.orderBy("_bucket")) - F.col("_count")).alias("_before"))
    inside = F.row_number().over(Window.partitionBy("_bucket").orderBy("_at", "_key"))
    rows = rows.withColumn("_at", inside - 1).join(counts, "_bucket")
    place = F.col("_before") + F.col("_at")
    rows = rows.withColumn("shard", F.expr(f"(_before + _at) * {shards} div {max(total, 1)}"))
    first = F.expr(f"(shard * {total} + {shards - 1}) div {shards}")
    return rows.select(*docs.columns, F.col("shard").cast("int").alias("shard"), (place - first).alias("slot"))


def write_shards(dealt: DataFrame, path: str) -> None:
    """Write each shard to a Parquet folder `shard=<number>` of the new folder `path`, in slot order."""
    dealt.repartition("shard").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
