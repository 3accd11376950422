"""Data-quality and content reports over listing rows and the summary."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedmart.functions.cleaning import has_text
from feedmart.functions.dates import export_filedate, export_token, is_calendar_date, named_filedate
from feedmart.functions.numbers import as_decimal, as_number, is_decimal
from feedmart.functions.rules import cuisine_class, expected_rating_text, rating_colour
from feedmart.operators.dedupe import dedupe
from feedmart.operators.join import unmatched_rows
from feedmart.schemas import LISTING_COLUMNS, LISTING_TYPES, RAW_COLUMNS


def _count_if(cond: Column) -> Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")


def unmatched_country_counts(listings: DataFrame, dim: DataFrame) -> DataFrame:
    """Rows the country join drops, per (country_code, filedate), with distinct restaurants."""
    return (
        unmatched_rows(listings, dim)
        .groupBy("country_code", "filedate")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("restaurant_id").alias("restaurants"),
        )
    )


def country_code_conflicts(dim: DataFrame) -> DataFrame:
    """Dimension codes that are NULL or listed more than once, with their distinct names."""
    return (
        dim.groupBy("country_code")
        .agg(
            F.count(F.lit(1)).alias("dim_rows"),
            F.array_sort(F.collect_set("country")).alias("names"),
        )
        .where(F.col("country_code").isNull() | (F.col("dim_rows") > 1))
    )


# Blank for the profile: only space, tab, newline and carriage return.
PROFILE_BLANK = r"^[ \t\n\r]*$"


def null_profile(listings: DataFrame) -> DataFrame:
    """Per file date and listing column: rows, NULL values and blank strings.

    One aggregation per file date computes every column's counts; the small result is
    then unpivoted to one row per column.
    """
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in LISTING_COLUMNS:
        aggs.append(_count_if(F.col(c).isNull()).alias(f"n__{c}"))
        if LISTING_TYPES[c] == "string":
            aggs.append(_count_if(F.col(c).rlike(PROFILE_BLANK)).alias(f"b__{c}"))
    per_date = listings.groupBy("filedate").agg(*aggs)
    entries = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"n__{c}").alias("nulls"),
                (F.col(f"b__{c}") if LISTING_TYPES[c] == "string" else F.lit(0).cast("bigint")).alias(
                    "blanks"
                ),
            )
            for c in LISTING_COLUMNS
        ]
    )
    return per_date.select("filedate", "rows", F.inline(entries)).select(
        "filedate", "column_name", "rows", "nulls", "blanks"
    )


def duplicate_report(listings: DataFrame) -> DataFrame:
    """Per file date: rows, distinct raw rows, rows from re-sent files and source files.

    Equal rows are brought together and collapse first, so that both distinct counts are plain counts of groups.
    """
    resent = _count_if(F.col("source_file").endswith("-resent.csv"))
    contents = listings.repartition(*RAW_COLUMNS).groupBy(*RAW_COLUMNS).agg(F.count(F.lit(1)).alias("rows"), resent.alias("resent"))
    per_date = contents.groupBy("filedate").agg(
        F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"), F.sum("resent").alias("resent_rows")
    )
    files = listings.select(F.col("filedate").alias("_date"), "source_file").distinct().groupBy("_date")
    files = files.agg(F.count("source_file").alias("source_files"))
    return per_date.join(files, F.col("filedate").eqNullSafe(F.col("_date"))).drop("_date")


def _differs(c: str) -> Column:
    """True when a column's values, NULL counting as a value, are not all equal in a group."""
    some_null = F.count(F.lit(1)) > F.count(F.col(c))
    some_value = F.count(F.col(c)) > 0
    return F.coalesce(F.min(c) != F.max(c), F.lit(False)) | (some_null & some_value)


def conflicting_versions(listings: DataFrame) -> DataFrame:
    """Restaurants with more than one distinct version on one file date, and which columns differ.

    Repeated rows collapse first. Each task then sends one partial row per (restaurant, date) to the
    comparison, so even a restaurant holding a large share of the rows never lands whole in one task.
    """
    keyed = listings.where(F.col("restaurant_id").isNotNull()).select(*RAW_COLUMNS)
    versions = dedupe(keyed)
    others = [c for c in LISTING_COLUMNS if c != "restaurant_id"]
    grouped = versions.groupBy("restaurant_id", "filedate").agg(
        F.count(F.lit(1)).alias("versions"),
        *[_differs(c).alias(f"d__{c}") for c in others],
    )
    names = F.array(*[F.when(F.col(f"d__{c}"), F.lit(c)) for c in sorted(others)])
    return grouped.where(F.col("versions") > 1).select(
        "restaurant_id",
        "filedate",
        "versions",
        F.filter(names, lambda x: x.isNotNull()).alias("differing_columns"),
    )


def filedate_midnight_seconds(filedate: Column | str) -> Column:
    """Epoch seconds of 00:00 UTC on a yyyyMMdd INT date."""
    c = F.col(filedate) if isinstance(filedate, str) else filedate
    day = F.to_date(c.cast("string"), "yyyyMMdd")
    return F.unix_date(day).cast("bigint") * F.lit(86400)


def file_load_lag(listings: DataFrame) -> DataFrame:
    """Per delivered file and date: rows, first load time and whole days late."""
    per_file = listings.groupBy("source_file", "filedate").agg(
        F.count(F.lit(1)).alias("rows"), F.min("loaded_at").alias("first_loaded_at")
    )
    lag = F.floor(
        (F.unix_seconds("first_loaded_at") - filedate_midnight_seconds("filedate")) / F.lit(86400)
    ).cast("int")
    return per_file.withColumn("lag_days", lag)


def load_reconciliation(listings: DataFrame, dim: DataFrame, summary: DataFrame) -> DataFrame:
    """Per file date: raw rows, blank cuisines, unmatched codes, joined rows and summary rows."""
    dim_counts = (
        dim.where(F.col("country_code").isNotNull())
        .groupBy("country_code")
        .agg(F.count(F.lit(1)).alias("_dim_rows"))
    )
    blank = ~has_text("cuisines")
    flagged = listings.select("filedate", "country_code", "cuisines").join(
        dim_counts, "country_code", "left"
    )
    steps = flagged.groupBy("filedate").agg(
        F.count(F.lit(1)).alias("raw_rows"),
        _count_if(blank).alias("blank_cuisines"),
        _count_if(~blank & F.col("_dim_rows").isNull()).alias("unmatched_country"),
        F.coalesce(F.sum(F.when(~blank, F.col("_dim_rows"))), F.lit(0)).cast("bigint").alias(
            "joined_rows"
        ),
    )
    per_date = summary.groupBy(F.col("p_filedate").alias("_date")).agg(
        F.count(F.lit(1)).alias("summary_rows")
    )
    return steps.join(per_date, F.col("filedate").eqNullSafe(F.col("_date")), "left").select(
        "filedate",
        "raw_rows",
        "blank_cuisines",
        "unmatched_country",
        "joined_rows",
        F.coalesce("summary_rows", F.lit(0)).cast("bigint").alias("summary_rows"),
    )


def rating_text_mismatch(listings: DataFrame) -> DataFrame:
    """(rating_text, expected_text) pairs where the text disagrees with the number's band.

    Equal ratings and texts are counted first, then equal numbers, so that the few numbers
    that are left are each read and compared once.
    """
    ratings = listings.where(is_decimal("aggregate_rating") & F.col("rating_text").isNotNull())
    ratings = ratings.groupBy("aggregate_rating", "rating_text").agg(F.count(F.lit(1)).alias("rows"))
    numbers = ratings.groupBy(as_decimal("aggregate_rating").alias("_rating"), "rating_text").agg(F.sum("rows").alias("rows"))
    rows = numbers.select("rating_text", expected_rating_text(F.col("_rating")).alias("expected_text"), "rows")
    return (
        rows.where(F.col("expected_text").isNull() | (F.col("rating_text") != F.col("expected_text")))
        .groupBy("rating_text", "expected_text")
        .agg(F.sum("rows").alias("rows"))
    )


def _indian() -> Column:
    return F.col("m_cuisines") == F.lit("Indian")


def summary_partition_counts(summary: DataFrame) -> DataFrame:
    """Per (p_filedate, p_country_name): rows, distinct restaurants and Indian rows."""
    return summary.groupBy("p_filedate", "p_country_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("restaurant_id").alias("restaurants"),
        _count_if(_indian()).alias("indian_rows"),
    )


def partition_drift(summary: DataFrame) -> DataFrame:
    """Per country and file date: rows, restaurants and Indian share, with the change since
    the country's previous file date. The window runs over the per-partition counts, so a
    country holds one row per file date, whatever its volume."""
    counts = summary_partition_counts(summary).withColumn(
        "indian_share", F.col("indian_rows") / F.col("rows")
    )
    w = Window.partitionBy("p_country_name").orderBy("p_filedate")
    return counts.select(
        "p_country_name",
        "p_filedate",
        "rows",
        "restaurants",
        "indian_share",
        F.lag("p_filedate").over(w).alias("prev_filedate"),
        (F.col("rows") - F.lag("rows").over(w)).alias("rows_change"),
        (F.col("restaurants") - F.lag("restaurants").over(w)).alias("restaurants_change"),
        (F.col("indian_share") - F.lag("indian_share").over(w)).alias("indian_share_change"),
    )


def rating_colour_counts(summary: DataFrame) -> DataFrame:
    """Rows per (p_filedate, p_country_name, m_rating_colour); NULL colour is its own group."""
    return summary.groupBy("p_filedate", "p_country_name", "m_rating_colour").agg(
        F.count(F.lit(1)).alias("rows")
    )


def cuisine_class_share(summary: DataFrame) -> DataFrame:
    """Per country: rows, Indian rows and the Indian share over all dates."""
    return (
        summary.groupBy("p_country_name")
        .agg(F.count(F.lit(1)).alias("rows"), _count_if(_indian()).alias("indian_rows"))
        .withColumn("indian_share", F.col("indian_rows") / F.col("rows"))
    )


def approx_distinct_restaurants(listings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct restaurants per (filedate, country_code)."""
    return listings.groupBy("filedate", "country_code").agg(
        F.approx_count_distinct("restaurant_id", rsd).cast("bigint").alias("restaurants")
    )


def approx_cost_quantiles(listings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per currency: exact row count and approximate median and 90th percentile of cost for two."""
    rows = listings.where(F.col("currency").isNotNull() & F.col("average_cost_for_two").isNotNull())
    q = F.percentile_approx("average_cost_for_two", [0.5, 0.9], accuracy)
    return (
        rows.groupBy("currency")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select(
            "currency",
            "n",
            F.col("_q")[0].cast("int").alias("p50"),
            F.col("_q")[1].cast("int").alias("p90"),
        )
    )


def cuisine_classes(listings: DataFrame) -> DataFrame:
    """Each distinct cuisines text (NULL included) with its class and row count."""
    return (
        listings.groupBy("cuisines")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select("cuisines", cuisine_class("cuisines").alias("m_cuisines"), "rows")
    )


def rating_colours(listings: DataFrame) -> DataFrame:
    """Each distinct (aggregate_rating, rating_text) pair with its colour and row count."""
    return (
        listings.groupBy("aggregate_rating", "rating_text")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(
            "aggregate_rating",
            "rating_text",
            rating_colour("aggregate_rating", "rating_text").alias("m_rating_colour"),
            "rows",
        )
    )


def rating_numbers(listings: DataFrame) -> DataFrame:
    """Each distinct aggregate_rating text with its numeric value, NULL when not a number."""
    return (
        listings.select("aggregate_rating")
        .distinct()
        .select("aggregate_rating", as_number("aggregate_rating").alias("rating_value"))
    )


def late_files(landed: DataFrame, max_days: int = 2) -> DataFrame:
    """Feed files that first arrived more than `max_days` whole days after the date they carry.

    Each row also says how many dated files its source delivered and how many were late.
    """
    name = F.col("file_name")
    exported = name.endswith(".csv") & is_calendar_date(export_token(name))
    day = F.coalesce(named_filedate(name), F.when(exported, export_filedate(name)))
    files = landed.groupBy("source", "file_name").agg(F.min("arrived_at").alias("arrived_at"))
    files = files.withColumn("filedate", day).where("filedate is not null")
    seconds = F.unix_seconds("arrived_at") - filedate_midnight_seconds("filedate")
    files = files.withColumn("days_late", F.floor(seconds / 86400).cast("int"))
    late = F.col("days_late") > max_days
    sources = files.groupBy(F.col("source").alias("_source")).agg(
        F.count(F.lit(1)).alias("source_files"), _count_if(late).alias("source_late_files")
    )
    return files.where(late).join(sources, F.col("source").eqNullSafe(F.col("_source"))).drop("_source").select(
        "source", "file_name", "filedate", "arrived_at", "days_late", "source_files", "source_late_files"
    )


def value_audit(stages: dict[str, DataFrame], listings: DataFrame) -> DataFrame:
    """Per stage and listing column: restaurants and values that the listing table lacks.

    Every restaurant's distinct values are gathered on both sides, then compared as sets, so
    each side is shuffled once for all columns together. NULL is a value like any other.
    """
    columns = [c for c in LISTING_COLUMNS if c != "restaurant_id"]

    def values(rows: DataFrame, prefix: str) -> DataFrame:
        known = rows.where("restaurant_id is not null").groupBy("restaurant_id")
        return known.agg(*[F.collect_set(F.struct(F.col(c).alias("v"))).alias(f"{prefix}{c}") for c in columns])

    stored = values(listings, "r_").withColumn("found", F.lit(True))
    out = None
    for stage, rows in stages.items():
        both = values(rows, "s_").join(stored, "restaurant_id", "left")
        counts = [F.count(F.lit(1)).alias("restaurants"), F.count_if(F.col("found").isNull()).alias("missing")]
        for c in columns:
            pairs = F.when(F.col("found"), F.size(f"s_{c}"))
            unseen = F.when(F.col("found"), F.size(F.array_except(f"s_{c}", f"r_{c}")))
            counts += [F.coalesce(F.sum(pairs), F.lit(0)).alias(f"p_{c}"), F.coalesce(F.sum(unseen), F.lit(0)).alias(f"u_{c}")]
        entries = F.array(
            *[F.struct(F.lit(c).alias("column_name"), F.col(f"p_{c}").alias("pairs"), F.col(f"u_{c}").alias("unseen")) for c in columns]
        )
        one = both.agg(*counts).select(F.lit(stage).alias("stage"), "restaurants", "missing", F.explode(entries).alias("x"))
        one = one.select(
            "stage",
            "x.column_name",
            "restaurants",
            F.col("missing").alias("missing_restaurants"),
            F.col("x.pairs").alias("value_pairs"),
            F.col("x.unseen").alias("unseen_pairs"),
        )
        out = one if out is None else out.unionByName(one)
    return out
