"""What corrected deliveries change in the summary."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmart.functions.dates import export_filedate, source_filedate
from feedmart.operators.summary import cleaned_rows
from feedmart.schemas import LISTING_COLUMNS
from feedmart.sources.export import loadable_rows
from feedmart.sources.feed import feed_listings, files_to_lines

SIDES = ("before", "after")


def compared_files(landed: DataFrame, run_date: int) -> DataFrame:
    """First and last deliveries of all files whose file date has a file with changed content.

    Adds `before` and `after`: whether the delivery is its file's first, and its last. Contents are
    compared by digest, so other dates are left out before any file is parsed.
    """
    name = F.col("file_name")
    day = F.when(name.endswith(".csv"), export_filedate("file_name")).otherwise(source_filedate("file_name", run_date))
    files = landed.where(name.rlike(r"\.(json|csv)\z")).withColumn("day", day)
    delivery = F.struct("arrived_at", "landing_id", F.sha2("content", 256).alias("digest"))
    ends = files.groupBy("source", "file_name", "day").agg(F.min(delivery).alias("first"), F.max(delivery).alias("last"))
    changed = ends.where("first.digest != last.digest").select("day").distinct()
    ids = F.array_distinct(F.array("first.landing_id", "last.landing_id"))
    ends = ends.join(changed, "day", "left_semi").withColumn("landing_id", F.explode(ids))
    sides = [(F.col("landing_id") == F.col(f"{end}.landing_id")).alias(side) for end, side in zip(("first", "last"), SIDES)]
    return files.join(ends.select("landing_id", *sides), "landing_id")


def manual_load_plan(landed: DataFrame, dim: DataFrame, run_date: int) -> DataFrame:
    """File dates and countries whose summary differs between first and last deliveries.

    With the number of distinct summary rows on each side, of rows added and removed, and of
    restaurants among these. `country` is the dimension's name, NULL where it has none.
    """
    files = compared_files(landed, run_date).withColumn("value", F.col("content").cast("string"))
    lines = files_to_lines(files, keep=SIDES)
    exports = loadable_rows(lines.where(F.col("file_name").endswith(".csv")), "body", SIDES)
    columns = [*LISTING_COLUMNS, "filedate", *SIDES]
    rows = feed_listings(lines, run_date, SIDES).select(columns).unionByName(exports.select(columns))
    cleaned = cleaned_rows(rows, dim)
    content = [c for c in cleaned.columns if c not in SIDES]
    once = cleaned.groupBy(*content).agg(*[F.max(side).alias(side) for side in SIDES])
    changed = F.col("before") != F.col("after")
    return (
        once.groupBy("filedate", "country")
        .agg(
            F.count_if("before").alias("rows_before"),
            F.count_if("after").alias("rows_after"),
            F.count_if(changed & F.col("after")).alias("added_rows"),
            F.count_if(changed & F.col("before")).alias("removed_rows"),
            F.count_distinct(F.when(changed, F.col("restaurant_id"))).alias("changed_restaurants"),
        )
        .where("added_rows + removed_rows > 0")
    )
