"""Corpus-wide counts of 64-bit hashes, kept as sorted arrays that workers memory-map."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from urllib.parse import urlparse

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.workspace import scratch_path

#: Hashes that a task gathers before it counts them and passes the counts on.
GATHERED = 2_000_000
#: Counts from here on stand in a small table of their own, so that most take one byte.
LARGE = 255

#: Texts of average length whose hashes one part can hold.
ROWS = 20_000

_KINDS = ("keys", "counts", "large", "larger")
_NOTHING = (np.zeros(0, np.uint64), np.zeros(0, np.uint8), np.zeros(0, np.uint64), np.zeros(0, np.int64))
_BLOCK = pa.schema([("name", pa.string()), ("part", pa.int32()), ("keys", pa.binary()), ("counts", pa.binary())])

Emit = Callable[[pa.RecordBatch], Iterator[dict[str, np.ndarray]]]


def shared_folder(spark: SparkSession, name: str) -> str:
    """A new folder under `spark.checkpoint.dir`, as a path that any process can open.

    Memory-mapped files need a mounted file system, so a folder in an object store or
    HDFS is refused with a clear message.
    """
    url = urlparse(scratch_path(spark, name))
    if url.scheme not in ("", "file"):
        raise ValueError(f"spark.checkpoint.dir must be on a mounted file system (file:/...), not {url.scheme}:")
    os.makedirs(url.path, exist_ok=True)
    return url.path


@dataclass(frozen=True)
class HashCounts:
    """Sorted hashes and their counts, in `parts` files that split the hash range evenly.

    `entries` distinct hashes were seen `total` times; `once` to `four_times` say how many
    were seen just so often.
    """

    folder: str
    name: str
    parts: int
    entries: int = 0
    total: int = 0
    once: int = 0
    twice: int = 0
    thrice: int = 0
    four_times: int = 0

    def of(self, hashes: np.ndarray) -> np.ndarray:
        """The count of every given hash; 0 where it is absent."""
        order = np.argsort(hashes)
        wanted = hashes[order]
        found = np.zeros(len(hashes), np.int64)
        cuts = np.append(np.searchsorted(wanted, _starts(self.parts)), len(wanted))
        for part in np.flatnonzero(np.diff(cuts)):
            keys, counts, large, larger = part_arrays(self.folder, self.name, int(part))
            some = slice(cuts[part], cuts[part + 1])
            found[some] = _matches(wanted[some], keys, counts)
            high = np.flatnonzero(found[some] == LARGE) + cuts[part]
            found[high] = _matches(wanted[high], large, larger)
        out = np.empty_like(found)
        out[order] = found
        return out


def _matches(wanted: np.ndarray, keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    if not len(keys):
        return np.zeros(len(wanted), np.int64)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, counts[at], 0).astype(np.int64)


@lru_cache(maxsize=1)
def _opened(folder: str) -> dict[tuple[str, int], tuple[np.ndarray, ...]]:
    """The parts of one folder that this process has mapped; those of the folder before are let go."""
    return {}


def part_arrays(folder: str, name: str, part: int) -> tuple[np.ndarray, ...]:
    """Memory-mapped keys and one-byte counts of a part, then those with large counts.

    Every part has its files, an empty one too, so a missing file is an error and not a count of 0.
    """
    mapped = _opened(folder)
    if (name, part) not in mapped:
        mapped[name, part] = tuple(np.load(f"{folder}/{name}-{part}-{what}.npy", mmap_mode="r") for what in _KINDS)
    return mapped[name, part]


def _write_part(folder: str, name: str, part: int, arrays: tuple[np.ndarray, ...]) -> None:
    for what, array in zip(_KINDS, arrays, strict=True):
        made = f"{folder}/{uuid.uuid4().hex}.npy"
        np.save(made, array)
        os.replace(made, f"{folder}/{name}-{part}-{what}.npy")


def parts_for(df: DataFrame) -> int:
    """Parts for hashes from all words of `df`: as many as shuffles have, more for many rows.

    One task merges a part, so parts must not grow with the input.
    """
    least = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(least, df.count() // ROWS)


@lru_cache
def _starts(parts: int) -> np.ndarray:
    return np.array([-(-(p << 64) // parts) for p in range(parts)], np.uint64)


def count_hashes(
    df: DataFrame, emit: Emit, names: list[str], folder: str, parts: int, at_least: int = 1
) -> dict[str, HashCounts]:
    """Count the hashes that `emit` finds in all batches of `df`; one table per name.

    `emit(batch)` yields dicts of name to hashes. Every task counts what it gathers before
    anything is shuffled, so a hash that a third of all rows hold costs no more than any
    other. Each part is merged, sorted and written by one task under a temporary name, then
    renamed, so a repeated task leaves the same file. Hashes seen less than `at_least`
    times are counted in the totals but not stored.
    """

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = {name: [] for name in names}
        size = 0
        for batch in batches:
            for found in emit(batch):
                for name, hashes in found.items():
                    held[name].append(hashes)
                    size += len(hashes)
                if size >= GATHERED:
                    yield from _blocks(held, parts)
                    held, size = {name: [] for name in names}, 0
        yield from _blocks(held, parts)

    def merge(group: pd.DataFrame) -> pd.DataFrame:
        name, part = group["name"].iloc[0], int(group["part"].iloc[0])
        keys = np.concatenate([np.frombuffer(b, np.uint64) for b in group["keys"]])
        counts = np.concatenate([np.frombuffer(b, np.uint32) for b in group["counts"]])
        del group
        keys, counts = _summed(keys, counts)
        often = [int((counts == n).sum()) for n in (1, 2, 3, 4)]
        row = [name, part, len(keys), int(counts.sum()), *often]
        if at_least > 1:
            keys, counts = keys[counts >= at_least], counts[counts >= at_least]
        large = counts >= LARGE
        small = np.minimum(counts, LARGE).astype(np.uint8)
        _write_part(folder, name, part, (keys, small, keys[large], counts[large]))
        return pd.DataFrame([row], columns=fields)

    fields = ["name", "part", "entries", "total", "once", "twice", "thrice", "four_times"]
    schema = "name string, " + ", ".join(f"{f} long" for f in fields[1:])
    blocks = df.mapInArrow(gather, "name string, part int, keys binary, counts binary")
    written = blocks.groupBy("name", "part").applyInPandas(merge, schema)
    sums = written.groupBy("name").agg(F.collect_set("part").alias("made"), *[F.sum(f).alias(f) for f in fields[2:]]).collect()
    totals = {row["name"]: row.asDict() for row in sums}
    for name in names:
        for part in set(range(parts)) - set(totals.get(name, {}).pop("made", [])):
            _write_part(folder, name, part, _NOTHING)
    return {n: HashCounts(folder=folder, parts=parts, **totals.get(n, {"name": n})) for n in names}


def _blocks(held: dict[str, list[np.ndarray]], parts: int) -> Iterator[pa.RecordBatch]:
    """Counts of the gathered hashes, one row for each table and part."""
    for name, arrays in held.items():
        if not arrays:
            continue
        keys, counts = np.unique(np.concatenate(arrays), return_counts=True)
        arrays.clear()
        counts = counts.astype(np.uint32)
        cuts = np.append(np.searchsorted(keys, _starts(parts)), len(keys))
        some = np.flatnonzero(np.diff(cuts)).tolist()
        columns = [
            [name] * len(some),
            some,
            [keys[cuts[p] : cuts[p + 1]].tobytes() for p in some],
            [counts[cuts[p] : cuts[p + 1]].tobytes() for p in some],
        ]
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, f.type) for c, f in zip(columns, _BLOCK, strict=True)], schema=_BLOCK
        )


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct sorted keys and the sums of their counts."""
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order].astype(np.int64)
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return keys[first], np.add.reduceat(counts, first)
