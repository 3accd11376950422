"""Removal of lines that stand on many sites, such as menus, notices and licence lines."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from feedmart.llm.common import arrow_map, mix, slices, texts
from feedmart.llm.hash_counts import count_hashes, parts_for, shared_folder
from feedmart.llm.kneser_ney import chunks
from feedmart.llm.near_duplicates import near_duplicates
from feedmart.workspace import stored


def _lines(text: bytes) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """A text's lines, the places of those with a word, and hashes of these without outer space."""
    lines = text.split(b"\n")
    bare = [line.strip() for line in lines]
    places = np.array([i for i, line in enumerate(bare) if line], np.int64)
    return lines, places, np.fromiter((xxhash.xxh3_64_intdigest(bare[i]) for i in places), np.uint64, len(places))


def _copied(texts: DataFrame) -> DataFrame:
    """Keys of the texts (key, text) that stand there again, word for word or nearly."""
    one = texts.groupBy("key").agg(F.first("text").alias("text"), F.count("*").alias("n"))
    one = stored(one, "distinct-texts")
    near = stored(near_duplicates(one, "key", "text", percent=80).where("NOT kept"), "near-copies")
    again = one.where("n > 1").select("key")
    return again.unionByName(near.select("key")).unionByName(near.select(F.col("component_id").alias("key"))).distinct()


def _own(hashes: np.ndarray, key: int | None) -> np.ndarray:
    """Keys of lines within one document; one without an id has keys of its own."""
    key = 2**63 + 1 if key is None else key & (2**64 - 1)
    return mix(hashes ^ mix(np.array([key], np.uint64)))


def drop_shared_lines(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    site_col: str = "source",
    least_sites: int = 10,
    most_shared: float = 0.5,
    count_col: str | None = None,
) -> DataFrame:
    """Remove lines that occur on `least_sites` different sites or more.

    Returns the columns of `docs` with shorter texts and, if `count_col` is given, the number
    of lines removed in a column of that name, in place of any other. The document with the least id keeps its first copy of each
    such line. Where documents with over `most_shared` of their words in such lines are
    copies of each other (80 % of their 5-word shingles), the lines are shared because whole
    documents were copied: these stay whole, for deduplication of whole documents. Lines
    without a word always stay; white space around a line does not count. Null texts stay
    null; a null site is a site of its own.

    Lines seen less than `least_sites` times in all cannot qualify and are set aside by
    their counts. Every other line gets a HyperLogLog sketch of its sites, merged as it is
    aggregated; where the estimate is close to the limit, its sites are counted exactly.
    """
    spark = docs.sparkSession
    parts = parts_for(docs)
    folder = shared_folder(spark, "lines")
    rows = docs.select(
        F.col(id_col).cast("long").alias("id"),
        F.col(site_col).cast("string").alias("site"),
        F.col(text_col).cast("string").alias("text"),
    )

    def every(batch: pa.RecordBatch) -> Iterator[dict[str, np.ndarray]]:
        for some in chunks(texts(batch.column("text"))):
            yield {"lines": np.concatenate([_lines(t)[2] for t in some])}

    lines = count_hashes(rows, every, ["lines"], folder, parts, at_least=least_sites)["lines"]

    def often(batch: pa.RecordBatch) -> dict:
        found = [np.unique(_lines(t)[2]) for t in texts(batch.column("text"))]
        sizes = [len(h) for h in found]
        hashes = np.concatenate([np.zeros(0, np.uint64), *found])
        kept = np.flatnonzero(lines.of(hashes))
        owner = pa.array(np.repeat(np.arange(len(sizes)), sizes)[kept])
        return {
            "line": hashes[kept].view(np.int64),
            "id": pc.take(batch.column("id"), owner),
            "site": pc.take(batch.column("site"), owner),
        }

    seen = stored(arrow_map(rows, often, "line long, id long, site string"), "frequent-lines")
    site = F.coalesce(F.concat(F.lit("="), "site"), F.lit(""))
    spread = seen.groupBy("line").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(site, 12)).alias("sites"), F.min("id").alias("keeper")
    )
    spread = stored(spread, "sites")
    # a sketch of this size is off by less than a tenth in all but a few cases in a billion
    clear = spread.where(F.col("sites") > 1.1 * least_sites + 1).select("line", "keeper")
    close = spread.where(F.col("sites").between(0.9 * least_sites - 1, 1.1 * least_sites + 1))
    exact = (
        seen.join(close.select("line", "keeper"), "line")
        .select("line", "keeper", site.alias("site"))
        .distinct()
        .groupBy("line", "keeper")
        .count()
        .where(F.col("count") >= least_sites)
        .select("line", "keeper")
    )

    def shared(batch: pa.RecordBatch) -> Iterator[dict[str, np.ndarray]]:
        hashes = batch.column("line").to_numpy().view(np.uint64)
        keepers = [_own(hashes[i : i + 1], key) for i, key in enumerate(batch.column("keeper").to_pylist())]
        yield {"shared": hashes, "keepers": np.concatenate([np.zeros(0, np.uint64), *keepers])}

    known = count_hashes(clear.unionByName(exact), shared, ["shared", "keepers"], folder, parts)
    docs = docs.drop(count_col) if count_col else docs
    at = docs.columns.index(text_col)

    def mostly_shared(lines: list[bytes], places: np.ndarray, common: np.ndarray) -> bool:
        if not common.any():
            return False
        words = np.array([len(lines[i].split()) for i in places])
        return words[common].sum() > most_shared * words.sum()

    def suspects(batch: pa.RecordBatch) -> dict:
        found = []
        for text in texts(batch.column("text")):
            lines, places, hashes = _lines(text)
            if mostly_shared(lines, places, known["shared"].of(hashes) > 0):
                found.append(text)
        keys = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
        return {"key": keys.view(np.int64), "text": found}

    def keys(batch: pa.RecordBatch) -> Iterator[dict[str, np.ndarray]]:
        yield {"copies": batch.column("key").to_numpy().view(np.uint64)}

    copied = _copied(stored(arrow_map(rows, suspects, "key long, text string"), "mostly-shared"))
    copies = count_hashes(copied, keys, ["copies"], folder, parts)["copies"]

    def cut(text: str | None, key: int | None) -> tuple[str | None, int]:
        if not text:
            return text, 0
        whole = text.encode()
        lines, places, hashes = _lines(whole)
        common = known["shared"].of(hashes) > 0
        if not common.any():
            return text, 0
        if copies.of(np.array([xxhash.xxh3_64_intdigest(whole)], np.uint64))[0]:
            return text, 0
        first = np.zeros(len(hashes), bool)
        first[np.unique(hashes, return_index=True)[1]] = True
        gone = common & ~(first & (known["keepers"].of(_own(hashes, key)) > 0))
        dropped = set(places[gone].tolist())
        return b"\n".join(line for i, line in enumerate(lines) if i not in dropped).decode(), len(dropped)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            pairs = zip(batch.column(at).to_pylist(), batch.column(id_col).to_pylist(), strict=True)
            done = [cut(text, key) for text, key in pairs]
            kept = pa.array([t for t, _ in done], batch.schema.field(at).type)
            batch = batch.set_column(at, text_col, kept)
            if count_col:
                batch = batch.append_column(count_col, pa.array([n for _, n in done], pa.int64()))
            yield batch

    counted = [StructField(count_col, LongType())] if count_col else []
    return docs.mapInArrow(clean, StructType([*docs.schema, *counted]))
