"""Row filters of the summary loads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmart.functions.cleaning import has_text


def for_filedate(df: DataFrame, filedate: int, col: str = "filedate") -> DataFrame:
    """Rows of one yyyyMMdd file date; an INT literal keeps partition pruning intact."""
    return df.where(F.col(col) == F.lit(int(filedate)))


def for_country_name(dim: DataFrame, name: str) -> DataFrame:
    """Dimension rows whose name equals `name` exactly, before any 'NA' fill."""
    return dim.where(F.col("country") == F.lit(name))


def drop_blank(df: DataFrame, col: str = "cuisines") -> DataFrame:
    """Remove rows whose `col` is NULL, empty or whitespace-only."""
    return df.where(has_text(col))
