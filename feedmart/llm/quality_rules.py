"""Quality rules for documents, and verdicts on the hosts that they come from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmart.llm.common import SPACE, WORD
from feedmart.llm.reputation import prior, shrunk, surely_above
from feedmart.workspace import stored

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def text_measures(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the measures of every whole text (null counts as empty) as long columns.

    n_words; word_chars (code points in words); n_symbols (characters of `#*$%&|<>`);
    n_dup_lines (lines holding a word that equal an earlier line); n_repeat_words (words
    inside 3-word windows that occur twice or more in the text, the first included).
    Columns of the input that have one of these names are replaced.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.regexp_like(x, F.lit(WORD)))
    base = docs.drop(*MEASURES).withColumns(
        {
            "_words": F.filter(F.split(text, SPACE), lambda x: x != ""),
            "_lines": lines,
            "word_chars": F.length(F.regexp_replace(text, SPACE, "")).cast("long"),
            "n_symbols": F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long"),
        }
    )
    words = F.col("_words")
    windows = F.when(
        F.size(words) >= 3,
        F.transform(
            F.sequence(F.lit(0), F.size(words) - 3),
            lambda i: F.struct(F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)).alias("h"), i.alias("at")),
        ),
    )
    base = base.withColumns(
        {
            "n_words": F.size(words).cast("long"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
            "_windows": F.array_sort(windows),
        }
    )
    base = base.withColumn("_starts", _repeated_starts(F.col("_windows")))
    return base.withColumn("n_repeat_words", F.coalesce(_covered(F.col("_starts")), F.lit(0)).cast("long")).drop(
        "_words", "_lines", "_windows", "_starts"
    )


def _repeated_starts(windows: Column) -> Column:
    """Sorted starts of the windows whose hash a neighbour in hash order shares."""
    found = F.filter(
        windows,
        lambda w, k: w["h"].eqNullSafe(F.get(windows, k - 1)["h"]) | w["h"].eqNullSafe(F.get(windows, k + 1)["h"]),
    )
    return F.array_sort(F.transform(found, lambda w: w["at"]))


def _covered(starts: Column) -> Column:
    """Words covered by 3-word windows at the sorted starts."""
    steps = F.transform(starts, lambda s, k: F.least(F.lit(3), F.coalesce(F.get(starts, k + 1) - s, F.lit(3))))
    return F.aggregate(steps, F.lit(0), lambda total, step: total + step)


def judge_documents(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    host_col: str = "source",
    worst_rate: float = 0.5,
) -> DataFrame:
    """Judge every document by its own text and by how its host's documents fare.

    Returns the id, the host, the measures, base_failed (fewer than 50 words, or over
    half of the words repeated), host_rate and kept. A host's failure rate is shrunk
    towards that of all hosts, so a few bad pages do not condemn a small host; documents
    are dropped only where the shrunk rate is surely above `worst_rate`.

    A null host is a group of its own. Repeated rows are judged and counted one by one.
    An empty table gives no rows.
    """
    rows = docs.select(
        F.col(id_col).alias("_id"), F.col(host_col).cast("string").alias("_host"), F.col(text_col).alias("_text")
    )
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    judged = stored(text_measures(rows, "_text").drop("_text").withColumn("base_failed", failed), "measures")
    hosts = judged.groupBy("_host").agg(F.count("*").alias("n"), F.sum(F.col("base_failed").cast("long")).alias("bad"))
    hosts = stored(hosts, "hosts")
    mean, strength = prior(hosts)
    rate = shrunk(F.col("n"), F.col("bad"), F.lit(mean), F.lit(strength))
    verdicts = hosts.select(
        F.col("_host").alias("_of"),
        rate.alias("host_rate"),
        surely_above(rate, F.col("n"), F.lit(strength), worst_rate).alias("host_failed"),
    )
    return judged.join(verdicts, F.col("_host").eqNullSafe(F.col("_of")), "left").select(
        F.col("_id").alias(id_col),
        F.col("_host").alias(host_col),
        *MEASURES,
        "base_failed",
        "host_rate",
        (~F.col("base_failed") & ~F.col("host_failed")).alias("kept"),
    )
