"""Near-duplicate documents by min-max hashing, confirmed on whole shingle sets."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmart.llm.common import arrow_map, mix, release, shingles, texts
from feedmart.llm.components import components
from feedmart.llm.hash_counts import count_hashes, shared_folder
from feedmart.workspace import stored

#: Most signature values per band, and bands. Each permutation gives two values.
ROWS, BANDS = 8, 36
#: Share of pairs right at the threshold that may meet in no band.
MISSED = 1 / 50_000
#: Documents compared at once inside a cluster of candidates; larger clusters are split
#: into blocks of about this many, and every two blocks meet in a task of their own.
BLOCK = 256


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 85
) -> DataFrame:
    """Link documents whose sets of 5-word shingles overlap by at least `percent` %.

    Returns one row per id: `id_col`, n_shingles, component_id (least id reachable over
    links, itself included) and kept (it is that least id).

    Texts are compared whole, with A-Z lower-cased. Texts without words, or null, have no
    shingles and are linked with nothing. Rows with the same id count as one document: the
    one whose text has most shingles. A row without an id cannot be linked: it comes back
    with a null component and is kept. Other columns are ignored.

    1. Every document gets the minimum and the maximum of its shingle hashes under each
       permutation. Equal sets are folded into their least id at once.
    2. Signatures are cut into bands, shorter ones for a lower `percent`; documents that
       agree in a band are candidates and are pointed at the least id of that band's
       group. No pairs are listed.
    3. Clusters of candidates are compared on their full sets, in blocks of bounded size,
       and only links that connect something new leave a task.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    width = band_width(percent)
    sketch = stored(arrow_map(rows, lambda batch: _sketch(batch, width), "id long, n_shingles long, content binary, bands array<long>"), "sketch")
    known = sketch.where("id is not null")
    one = known.groupBy("id").agg(F.max(F.struct("n_shingles", "content")).alias("s")).select("id", "s.*")
    classes = (
        known.where("n_shingles > 0")
        .groupBy("content")
        .agg(F.min("id").alias("head"), F.min("bands").alias("bands"))
    )
    classes = stored(classes, "classes")
    keys = classes.select("head", F.explode("bands").alias("band"))
    groups = (
        keys.groupBy("band")
        .agg(F.min("head").alias("least"), F.max("head").alias("most"))
        .where("least < most")
        .select("band", "least")
    )
    met = keys.join(groups, "band").select(F.col("head").alias("a"), F.col("least").alias("b"))
    linked = components(_confirmed(rows, components(met), percent))
    owner = classes.join(linked, F.col("head") == F.col("node"), "left").select(
        "content", F.coalesce("component", "head").alias("component_id")
    )
    found = one.join(owner, "content", "left").select(
        "id", "n_shingles", F.coalesce("component_id", "id").alias("component_id")
    )
    lost = sketch.where("id is null").select("id", "n_shingles", F.col("id").alias("component_id"))
    return found.unionByName(lost).select(
        F.col("id").alias(id_col),
        "n_shingles",
        "component_id",
        F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 85
) -> DataFrame:
    """Keep one document of every group of near duplicates: the one with the least id.

    Of rows that repeat an id, one stays. Rows without an id stay.
    """
    kept = near_duplicates(docs, id_col, text_col, percent).where("kept").where(F.col(id_col).isNotNull())
    one = docs.join(kept.select(id_col), id_col, "left_semi").dropDuplicates([id_col])
    return one.select(docs.columns).unionByName(docs.where(F.col(id_col).isNull()))


_RANDOM = np.random.default_rng(20190620)
_FACTORS = _RANDOM.integers(0, 2**31, (ROWS * BANDS // 2, 1), np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _RANDOM.integers(0, 2**32, (ROWS * BANDS // 2, 1), np.uint32)
_WEIGHTS = _RANDOM.integers(0, 2**63, (BANDS, ROWS), np.uint64) * np.uint64(2) + np.uint64(1)


def band_width(percent: int) -> int:
    """Most values per band with which pairs that overlap by `percent` % still meet, but for `MISSED`.

    Two at least, which is enough from 52 % on.
    """
    return next((n for n in range(ROWS, 2, -2) if (1 - (percent / 100) ** n) ** BANDS <= MISSED), 2)


def signature(hashes: np.ndarray, width: int = ROWS) -> np.ndarray:
    """Minimum and maximum of a non-empty shingle set under the permutations for bands of `width` values."""
    factors, shifts = _FACTORS[: width * BANDS // 2], _SHIFTS[: width * BANDS // 2]
    short = (hashes >> np.uint64(32)).astype(np.uint32)
    low = high = None
    for i in range(0, len(short), 4096):
        turned = short[None, i : i + 4096] * factors + shifts
        least, most = turned.min(axis=1), turned.max(axis=1)
        low = least if low is None else np.minimum(low, least)
        high = most if high is None else np.maximum(high, most)
    return np.stack([low, high], axis=1).reshape(-1)


def band_keys(values: np.ndarray) -> np.ndarray:
    """One 64-bit key per band of a signature."""
    values = values.reshape(BANDS, -1).astype(np.uint64)
    return mix((values * _WEIGHTS[:, : values.shape[1]]).sum(axis=1, dtype=np.uint64)).view(np.int64)


def _sketch(batch: pa.RecordBatch, width: int) -> dict:
    sizes, contents, bands = [], [], []
    for text in texts(batch.column("text")):
        found = shingles(text)
        sizes.append(len(found))
        contents.append(xxhash.xxh3_128_digest(found.tobytes()) if len(found) else None)
        bands.append(band_keys(signature(found, width)) if len(found) else None)
    return {"id": batch.column("id"), "n_shingles": sizes, "content": contents, "bands": bands}


def _confirmed(rows: DataFrame, clusters: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between cluster members whose full sets overlap enough."""
    blocks = clusters.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    members = clusters.join(blocks, "component").select(
        F.col("node").alias("id"), "component", "blocks", F.pmod(F.xxhash64("node"), "blocks").cast("int").alias("own")
    )
    spark = rows.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def ids(batch: pa.RecordBatch) -> Iterator[dict[str, np.ndarray]]:
        yield {"members": _keys(batch)}

    # workers look members up in sorted files, so texts are read again but never shuffled
    known = count_hashes(members.select("id"), ids, ["members"], shared_folder(spark, "members"), parts)["members"]

    def sets(batch: pa.RecordBatch) -> dict:
        batch = batch.filter(pa.array(known.of(_keys(batch)) > 0))
        return {"id": batch.column("id"), "hashes": [shingles(t).tobytes() for t in texts(batch.column("text"))]}

    found = arrow_map(rows.where("id is not null"), sets, "id long, hashes binary").join(members, "id")
    other = F.explode(
        F.when(F.col("blocks") == 1, F.array(F.lit(0))).otherwise(
            F.array_remove(F.sequence(F.lit(0), F.col("blocks") - 1), F.col("own"))
        )
    )
    pairs = found.withColumn("other", other).select(
        "component", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "id", "hashes"
    )

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        ids = group["id"].to_numpy()
        at = overlapping([np.frombuffer(h, np.uint64) for h in group["hashes"]], percent)
        new = at != np.arange(len(at))
        if len(at) >= BLOCK // 2:
            release()
        return pd.DataFrame({"a": ids[new], "b": ids[at[new]]})

    return pairs.groupBy("component", "i", "j").applyInPandas(compare, "a long, b long")


def _keys(batch: pa.RecordBatch) -> np.ndarray:
    return mix(batch.column("id").to_numpy().view(np.uint64))


def overlapping(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the first position that it is connected to by sufficient overlaps."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, column, held = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = held[column] > 1
    owner, column = owner[shared], column[shared]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(sets), len(sets)))
    start = 0
    while start < len(column):
        first = column[start]
        end = np.searchsorted(column, first + 4096)
        held_by = np.zeros((len(sets), 4096), np.float32)
        held_by[owner[start:end], column[start:end] - first] = 1
        common += held_by @ held_by.T
        start = end
    union = sizes[:, None] + sizes[None, :] - common
    near = 100 * common >= percent * union
    np.fill_diagonal(near, True)
    at = np.arange(len(sets))
    while True:
        least = np.where(near, at[None, :], len(sets)).min(axis=1)
        least = least[least]
        if (least == at).all():
            return at
        at = least
