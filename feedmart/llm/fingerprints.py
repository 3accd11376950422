"""Document fingerprints: every shingle hash below a fixed share of the hash range."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedmart.llm.common import SPACE
from feedmart.workspace import stored

#: One shingle in eight is kept; hashes are non-negative 63-bit numbers.
THRESHOLD = 2**63 // 8
#: A text with fewer hashes below the threshold has a bound of its own, above this many of its hashes.
LEAST_HASHES = 32
#: The bound of a sketch that holds every hash of its text.
ALL = 2**63 - 1


def add_sketch(df: DataFrame, text_col: str, name: str, width: int = 5) -> DataFrame:
    """Add column `name`: the sketch of a whole text's `width`-word shingles.

    A sketch is an array: every shingle hash below a bound, in order, and then the bound
    itself. The bound is the same for all texts that have enough hashes below it, and higher for
    short ones, which would otherwise keep next to nothing. Any two sketches are comparable
    below the lower of their bounds, whatever the lengths of their texts.

    A-Z are lower-cased. A text with fewer words is one shingle; a text without words, or
    null, has no hashes.
    """
    text = F.lower(F.coalesce(F.col(text_col).cast("string"), F.lit("")))
    df = df.withColumn("_words", F.filter(F.split(text, SPACE), lambda x: x != ""))
    words = F.col("_words")
    hashes = F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(words) - width, F.lit(0))),
        lambda i: F.shiftrightunsigned(F.xxhash64(*[F.get(words, i + k) for k in range(width)]), 1),
    )
    df = df.withColumn("_all", F.when(F.size(words) > 0, hashes).otherwise(F.array().cast("array<bigint>")))
    df = df.withColumn("_low", F.array_distinct(F.filter("_all", lambda h: h < THRESHOLD)))
    least = F.slice(F.array_sort(F.array_distinct("_all")), 1, LEAST_HASHES)
    last = F.element_at(least, -1)
    bound = F.when(F.size(least) < LEAST_HASHES, F.lit(ALL)).otherwise(last + 1)
    kept = F.when(
        F.size("_low") >= LEAST_HASHES, F.array_append(F.array_sort("_low"), F.lit(THRESHOLD))
    ).otherwise(F.array_append(least, bound))
    return df.withColumn(name, kept).drop("_words", "_all", "_low")


def as_text(sketch: Column) -> Column:
    """A sketch as one string of hexadecimal hashes."""
    return F.array_join(F.transform(sketch, lambda h: F.lower(F.hex(h))), " ")


def _bound(a: Column, b: Column) -> Column:
    """Both sketches hold every shingle hash of their texts below this value."""
    return F.least(F.element_at(a, -1), F.element_at(b, -1))


def merged(a: Column, b: Column) -> Column:
    """The sketch of the shingles that stand in either text."""
    bound = _bound(a, b)
    return F.array_append(F.array_sort(F.filter(F.array_union(a, b), lambda h: h < bound)), bound)


def containment(a: Column, b: Column) -> Column:
    """Estimated share of the first text's shingles that the second has too, 0 to 1.

    The second text may be many times longer. Null where the first has no hash below the common bound.
    """
    bound = _bound(a, b)
    own = F.filter(a, lambda h: h < bound)
    return F.size(F.array_intersect(own, b)) / F.nullif(F.size(own), F.lit(0))


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of common shingles among all shingles of two texts, 0 to 1.

    Two texts without words are alike (1); a text without words is unlike any other (0).
    """
    bound = _bound(a, b)
    both = F.size(F.filter(F.array_intersect(a, b), lambda h: h < bound))
    either = F.size(F.filter(F.array_union(a, b), lambda h: h < bound))
    return F.when((F.size(a) == 1) & (F.size(b) == 1), 1.0).otherwise(
        F.coalesce(both / F.nullif(either, F.lit(0)), F.lit(0.0))
    )


def with_next(df: DataFrame, id_col: str, columns: list[str], span: int = 256) -> DataFrame:
    """Add `next_<column>`: the values of the next row by descending id; the first after the last.

    Ids are whole numbers. Rows that repeat an id follow each other by their `columns`; rows
    without one have no next row. Rows are moved once, in runs of `span` ids; only the first row
    of each run is moved again, to the run before it.
    """
    run = F.floor(F.col(id_col) / span)
    runs = df.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), run.alias("run")).groupBy("run").agg(F.max("id").alias("top"))
    runs = stored(runs.repartitionByRange("run").withColumn("part", F.spark_partition_id()), "runs")
    parts = runs.groupBy("part").agg(F.max("top").alias("first"))
    parts = parts.withColumn("after", F.lead("first").over(Window.orderBy(F.desc("part"))))
    highest = runs.agg(F.max("top")).first()[0]
    after = F.coalesce(F.lead("top").over(Window.partitionBy("part").orderBy(F.desc("run"))), "after", F.lit(highest))
    edges = stored(runs.join(parts, "part").select(F.col("run").alias("_run"), after.alias("_after")), "edges")
    firsts = df.select(F.col(id_col).alias("_after"), F.struct(*columns).alias("_first")).join(edges, "_after")
    firsts = firsts.groupBy("_run").agg(F.min("_first").alias("_first"))
    inside = Window.partitionBy("_run").orderBy(F.desc(id_col), *columns)
    led = df.withColumn("_run", run).withColumns({f"next_{c}": F.lead(c).over(inside) for c in columns})
    led = led.withColumn("_last", F.lead(F.lit(True)).over(inside).isNull())
    return led.join(firsts, "_run", "left").select(
        *df.columns,
        *[F.when(F.col("_last"), F.col(f"_first.{c}")).otherwise(F.col(f"next_{c}")).alias(f"next_{c}") for c in columns],
    )
