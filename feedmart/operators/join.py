"""The country join: listing rows get their country name from the dimension.

Neither side is hinted: Spark broadcasts the dimension while it is small, measured in bytes,
and joins by shuffle, splitting hot codes, if it ever is not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_country(rows: DataFrame, dim: DataFrame) -> DataFrame:
    """Inner equi-join on `country_code`, adding the dimension's `country` as stored.

    NULL and unknown codes drop out; a code listed twice yields a row per dimension row.
    The output keeps the columns of `rows`, in order, followed by `country`.
    """
    side = dim.select("country_code", "country").where(F.col("country_code").isNotNull())
    joined = rows.alias("l").join(side.alias("d"), F.col("l.country_code") == F.col("d.country_code"))
    return joined.select(*[F.col(f"l.{c}") for c in rows.columns], F.col("d.country"))


def unmatched_rows(rows: DataFrame, dim: DataFrame) -> DataFrame:
    """Rows the country join would drop: NULL codes and codes absent from the dimension."""
    codes = dim.select("country_code").where(F.col("country_code").isNotNull()).distinct()
    return rows.join(codes, "country_code", "left_anti").select(*rows.columns)
