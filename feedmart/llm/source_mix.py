"""Mixing of sources to target weights, dealt out evenly over output shards."""

from __future__ import annotations

from collections.abc import Iterator
from math import gcd

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedmart.llm.common import WORD
from feedmart.workspace import stored

#: Documents of a block, about; blocks are what is dealt out to shards.
BLOCK = 1000
#: Words of an output shard, about, unless the number of shards is given; small mixes have 16 shards.
SHARD_WORDS = 20_000_000
SEED = 11
#: Documents of a block that are weighed against each other, at most. Only rows that repeat
#: an id can make a block much larger than BLOCK.
WEIGHED = 4 * BLOCK


def n_words(text: str) -> Column:
    """Words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text).cast("string"), F.lit(WORD)), F.lit(0)).cast("long")


def targets(sizes: list[int], weights: list[float], most: float = 3) -> list[float]:
    """Share the sum of `sizes` by weight, no source above `most` times its own size.

    What a full source cannot take is shared among the others by weight again.
    """
    out, total = [0.0] * len(sizes), float(sum(sizes))
    left = sum(weights)
    for i in sorted(range(len(sizes)), key=lambda i: most * sizes[i] / weights[i]):
        out[i] = float(min(most * sizes[i], total * weights[i] / left))
        total, left = total - out[i], left - weights[i]
    return out


def share(quotas: np.ndarray, shards: int, shard: int) -> tuple[np.ndarray, np.ndarray]:
    """Which blocks of each source go to a shard: (first, count) by source.

    The shards are halved again and again; at each cut, the blocks that go left are a
    random draw without replacement from the blocks at hand (multivariate
    hypergeometric), so quotas hold exactly and every shard is a fair sample. Each cut
    draws from a seed of its own, so a shard is found without knowing the others.
    """
    first, here = np.zeros(len(quotas), np.int64), np.asarray(quotas, np.int64)
    low, high, cut = 0, shards, 1
    while high - low > 1:
        middle = (low + high) // 2
        draw = int(here.sum()) * (middle - low) // (high - low)
        left = np.random.default_rng([SEED, cut]).multivariate_hypergeometric(here, draw, method="marginals")
        if shard < middle:
            here, high, cut = left, middle, 2 * cut
        else:
            first, here, low, cut = first + left, here - left, middle, 2 * cut + 1
    return first, here


def nearest(sizes: list[int], quota: float) -> np.ndarray:
    """Which of the sizes to take so that their sum comes nearest to `quota`.

    Of all such choices it is the one that takes the first sizes first, so sizes in random
    order give a random sample. Of more than `WEIGHED` sizes, the first are taken where they fit.
    """
    taken = np.zeros(len(sizes), bool)
    start = max(0, len(sizes) - WEIGHED)
    for i in range(start):
        taken[i] = sizes[i] <= quota
        quota -= sizes[i] * taken[i]
    # bit k of a number says that the sizes from some place on can make the sum k; one number
    # in `step` is kept, and those between are made again on the way back
    last = (1 << (2 * int(quota) + 2)) - 1
    step = int(len(sizes[start:]) ** 0.5) + 1
    sums, kept = 1, {len(sizes): 1}
    for i in range(len(sizes) - 1, start - 1, -1):
        sums |= (sums << sizes[i]) & last
        if (i - start) % step == 0:
            kept[i] = sums
    below = (sums & ((1 << (int(quota) + 1)) - 1)).bit_length() - 1
    above = sums >> (int(quota) + 1)
    left = below
    if above:
        next_up = int(quota) + (above & -above).bit_length()
        left = next_up if next_up - quota < quota - below else below
    for first in range(start, len(sizes), step):
        end = min(first + step, len(sizes))
        after = [kept[end]]
        for i in range(end - 1, first, -1):
            after.append(after[-1] | ((after[-1] << sizes[i]) & last))
        for i in range(first, end):
            rest = after.pop()
            if sizes[i] <= left and rest >> (left - sizes[i]) & 1:
                taken[i] = True
                left -= sizes[i]
    return taken


def plan_mix(
    docs: DataFrame,
    size_col: str,
    source_col: str = "source",
    id_col: str = "doc_id",
    weights: tuple[float, ...] = (5, 2, 1),
    most: int = 3,
    shards: int | None = None,
) -> DataFrame:
    """Say how often, and in which output shards, a mix takes each document.

    Adds source_size, target (of the document's source) and shards (array of int, one
    entry for each time that the document is taken, none if it is left out). Sources in
    code-point order, null last, get the weights in turn; together they make up as many
    words as all documents. Documents are taken whole, at most `most` times. One block of
    each source is taken in part, with the documents that together come nearest to what is
    left of the target; in a source of several blocks, a document longer than all others of
    its block together can still leave a gap, if nearly the whole source is taken. Reruns agree.

    The number of shards grows with the words, unless it is given.
    Per source, only its number of documents and words reaches the driver. Documents fall
    into blocks by a hash, so a source of any size is spread over many groups. Repeated
    rows count one by one; documents without words may be taken but add nothing.
    """
    spark = docs.sparkSession
    row = F.struct(*[c for c in docs.columns if c not in ("source_size", "target", "shards")])
    docs = docs.select(
        row.alias("row"), F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("name"), F.col(size_col).alias("size")
    )
    sums = docs.groupBy("name").agg(F.count("*").alias("n"), F.sum("size").alias("size")).collect()
    shards = shards or max(16, -(-sum(r["size"] for r in sums) // SHARD_WORDS))
    sums.sort(key=lambda r: (r["name"] is None, r["name"] or ""))
    wanted = targets([r["size"] for r in sums], [weights[i % len(weights)] for i in range(len(sums))], most)
    rows = []
    for i, (r, target) in enumerate(zip(sums, wanted, strict=True)):
        passes = min(most, int(target // r["size"])) if r["size"] else 0
        rows.append((i, r["name"], r["size"], target, -(-r["n"] // BLOCK), passes, float(target - passes * r["size"])))
    kinds = "source int, of string, source_size long, target double, blocks long, passes int, rest double"
    sources = spark.createDataFrame(rows, kinds)
    docs = docs.join(F.broadcast(sources), F.col("name").eqNullSafe(F.col("of")))
    docs = docs.withColumn("order", F.xxhash64(F.lit(SEED), "id"))
    docs = docs.withColumn("block", F.pmod(F.xxhash64("order"), "blocks"))

    # whole blocks first; the last one is taken in part, so blocks that one document dominates,
    # and that cannot be divided finely, come at the end
    cells = docs.groupBy("source", "block").agg(F.sum("size").alias("words"), F.max("size").alias("longest"))
    blocks = cells.join(F.broadcast(sources), "source")
    turn = Window.partitionBy("source").orderBy(4 * F.col("longest") > F.col("words"), "block")
    blocks = blocks.withColumn("open", F.col("rest") - (F.sum("words").over(turn) - F.col("words")))
    blocks = blocks.withColumn("times", F.col("passes") + (F.col("open") > 0).cast("int"))
    blocks = stored(blocks.select("source", "block", "words", "open", "times"), "blocks")
    dealt = blocks.drop("times").join(_dealt(blocks, shards), ["source", "block"], "left")
    dealt = dealt.join(_chosen(docs, blocks), ["source", "block"], "left")

    inside = Window.partitionBy("source", "block").orderBy("order", "size", "id")
    docs = docs.join(dealt, ["source", "block"]).withColumn("place", F.row_number().over(inside))
    part = F.coalesce(F.get("chosen", F.col("place") - 1), F.lit(False))
    docs = docs.withColumn("extra", F.when(F.col("open") < F.col("words"), part).otherwise(F.col("open") > 0))
    held = F.coalesce("held", F.array().cast("array<int>"))
    taken = F.slice(held, 1, F.col("passes") + F.col("extra").cast("int"))
    return docs.select("row.*", "source_size", "target", taken.alias("shards"))


def _chosen(docs: DataFrame, blocks: DataFrame) -> DataFrame:
    """For blocks taken in part: whether each document is taken, in the order of their hashes."""

    @F.pandas_udf("array<boolean>")
    def choose(sizes: pd.Series, quotas: pd.Series) -> pd.Series:
        return pd.Series([nearest([int(n) for n in s], q).tolist() for s, q in zip(sizes, quotas, strict=True)])

    part = blocks.where("open > 0 AND open < words").select("source", "block", "open")
    ordered = F.array_sort(F.collect_list(F.struct("order", "size")))
    sizes = docs.join(part, ["source", "block"]).groupBy("source", "block", "open").agg(ordered.alias("ordered"))
    return sizes.select("source", "block", choose(F.transform("ordered", lambda d: d["size"]), "open").alias("chosen"))


def _dealt(blocks: DataFrame, shards: int) -> DataFrame:
    """The shards that each block goes to, one for each time it is taken."""
    spark = blocks.sparkSession
    quotas = {r[0]: r[1] for r in blocks.groupBy("source").agg(F.sum("times")).collect()}
    names = sorted(quotas)
    counts = np.array([quotas[n] for n in names], np.int64)
    steps = [next((p for p in (1_000_003, 999_983, 999_979) if gcd(p, int(c)) == 1), 1) for c in counts]

    def deal(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for shard in frame["id"]:
                first, count = share(counts, shards, int(shard))
                place = np.concatenate([np.arange(f, f + c) for f, c in zip(first, count, strict=True)])
                yield pd.DataFrame({"source": np.repeat(names, count), "place": place, "shard": int(shard)})

    if not names:
        return spark.createDataFrame([], "source int, block long, held array<int>")
    drawn = spark.range(0, shards, 1, min(shards, 64)).mapInPandas(deal, "source int, place long, shard int")
    turns = spark.createDataFrame(
        [(n, int(c), s) for n, c, s in zip(names, counts, steps, strict=True)], "source int, quota long, step long"
    )
    units = blocks.where("times > 0").withColumn("turn", F.explode(F.sequence(F.lit(1), F.col("times"))))
    # units are numbered source by source and permuted by a step that shares no factor with their number
    number = F.row_number().over(Window.partitionBy("source").orderBy("turn", "block")) - 1
    units = units.withColumn("number", number).join(F.broadcast(turns), "source")
    units = units.withColumn("place", F.pmod(F.col("number") * F.col("step"), F.col("quota")))
    dealt = F.array_sort(F.collect_list(F.struct("turn", "shard")))
    return (
        units.join(drawn, ["source", "place"])
        .groupBy("source", "block")
        .agg(F.transform(dealt, lambda x: x["shard"]).alias("held"))
    )


def mix_sources(
    docs: DataFrame, text_col: str = "text", source_col: str = "source", id_col: str = "doc_id", **options
) -> DataFrame:
    """The mix itself: each document as often as it is taken, shuffled within its shard.

    Returns the columns of `docs`. See `plan_mix` for what is taken, and for `options`.
    """
    rows = docs.select(
        F.struct(*docs.columns).alias("doc"),
        F.col(id_col).alias("id"),
        F.col(source_col).alias("source"),
        n_words(text_col).alias("size"),
    )
    planned = plan_mix(rows, "size", "source", "id", **options)
    copies = planned.select("doc", "id", F.posexplode("shards").alias("copy", "shard"))
    order = F.xxhash64(F.lit(SEED + 1), "id", "copy")
    return copies.repartition("shard").sortWithinPartitions("shard", order).select("doc.*")
