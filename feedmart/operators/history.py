"""Restaurant history: the current row per restaurant, presence, and versioned history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedmart.functions.numbers import as_integer
from feedmart.schemas import LOADED_COLUMNS

# Attributes whose changes open a new version in the restaurant history.
TRACKED_COLUMNS: tuple[str, ...] = (
    "restaurant_name",
    "cuisines",
    "average_cost_for_two",
    "price_range",
    "has_table_booking",
    "has_online_delivery",
    "aggregate_rating",
    "rating_text",
)


def current_row_order() -> list[Column]:
    """Which row of a restaurant is current: latest file date, then latest load, then the
    most votes (as an integer), then delivering now; NULLs lose every comparison."""
    return [
        F.col("filedate"),
        F.col("loaded_at"),
        as_integer("votes", "bigint"),
        F.col("is_delivering_now"),
    ]


def latest_by_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], cols: Sequence[str]
) -> DataFrame:
    """One row per key: the row whose `order` tuple is greatest, NULLs lowest.

    Computed as a struct maximum, which Spark reduces map-side before shuffling, so a key
    with very many rows costs one partial row per task rather than one huge group.
    Rows still tied on `order` are broken by the remaining columns, keeping it deterministic.
    """
    rest = [c for c in cols if c not in keys]
    packed = F.struct(
        *[o.alias(f"_o{i}") for i, o in enumerate(order)],
        *[F.col(c).alias(c) for c in rest],
    )
    return (
        df.groupBy(*keys)
        .agg(F.max(packed).alias("_m"))
        .select(*keys, *[F.col(f"_m.{c}").alias(c) for c in rest])
        .select(*cols)
    )


def latest_rows(listings: DataFrame) -> DataFrame:
    """The current row of every restaurant (NULL ids ignored), all 23 loaded columns."""
    keyed = listings.where(F.col("restaurant_id").isNotNull()).select(*LOADED_COLUMNS)
    return latest_by_key(keyed, ["restaurant_id"], current_row_order(), LOADED_COLUMNS)


def presence(listings: DataFrame) -> DataFrame:
    """Per restaurant: first and last file date, distinct dates, rows and first load time."""
    return (
        listings.where(F.col("restaurant_id").isNotNull())
        .groupBy("restaurant_id")
        .agg(
            F.min("filedate").alias("first_filedate"),
            F.max("filedate").alias("last_filedate"),
            F.count_distinct("filedate").alias("dates_listed"),
            F.count(F.lit(1)).alias("rows"),
            F.min("loaded_at").alias("first_loaded_at"),
        )
    )


def change_history(listings: DataFrame, tracked: Sequence[str] = TRACKED_COLUMNS) -> DataFrame:
    """Versions of each restaurant's tracked attributes across its file dates.

    Per (restaurant, date) the current row of that date is taken; walking the dates in
    order, a version starts at the first date and wherever the tracked values differ
    (NULL equal to NULL) from the previous present date. The window is per restaurant,
    which holds at most one row per file date.
    """
    keyed = listings.where(F.col("restaurant_id").isNotNull()).select(*LOADED_COLUMNS)
    per_date = latest_by_key(
        keyed, ["restaurant_id", "filedate"], current_row_order(), LOADED_COLUMNS
    ).select("restaurant_id", "filedate", F.struct(*tracked).alias("_t"))
    w = Window.partitionBy("restaurant_id").orderBy("filedate")
    prev = F.lag("_t").over(w)
    starts = per_date.withColumn(
        "_new", F.when(prev.isNull() | ~prev.eqNullSafe(F.col("_t")), 1).otherwise(0)
    ).withColumn("_version", F.sum("_new").over(w))
    return (
        starts.groupBy("restaurant_id", "_version")
        .agg(
            F.min("filedate").alias("valid_from"),
            F.max("filedate").alias("valid_to"),
            F.count(F.lit(1)).alias("dates_present"),
            F.first("_t").alias("_t"),
        )
        .select(
            "restaurant_id",
            "valid_from",
            "valid_to",
            "dates_present",
            *[F.col(f"_t.{c}").alias(c) for c in tracked],
        )
    )
