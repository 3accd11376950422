"""Helpers shared by the corpus operators: table access, word hashing and Arrow batches."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

#: Java pattern of one word: a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
SPACE = r"[\x20\x09-\x0D]+"

_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over the 64-bit range; a one-to-one mapping."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def texts(column: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """UTF-8 bytes of a string column; null counts as empty."""
    return [t or b"" for t in column.cast(pa.binary()).to_pylist()]


def lower_words(text: bytes) -> list[bytes]:
    """Words with A-Z lower-cased. Bytes split and lower exactly by the ASCII rules."""
    return text.lower().split()


def word_hashes(words: list[bytes]) -> np.ndarray:
    """One 64-bit hash per word, the same on every machine."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def shingles(text: bytes, width: int = 5) -> np.ndarray:
    """Sorted distinct hashes of all `width`-word shingles of a whole text.

    A text with fewer words is one shingle of all its words; one without words has none.
    """
    words = word_hashes(lower_words(text))
    if not len(words):
        return words
    width = min(width, len(words))
    out = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        out = out * _STEP + words[i : len(words) - width + 1 + i]
    return np.unique(mix(out))


def release() -> None:
    """Give memory that is no longer used back to the system.

    Workers outlive their tasks, and idle ones would otherwise keep what their largest task took.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux":
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
        if trim:
            trim(0)


def slices(batches: Iterator[pa.RecordBatch], size: int = 2_000_000) -> Iterator[pa.RecordBatch]:
    """The rows of all batches in parts of about `size` bytes.

    A worker keeps the memory that it once took, so what it makes of its rows must stay small.
    """
    for batch in batches:
        rows = max(1, batch.num_rows * size // max(batch.nbytes, 1))
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
        release()


def arrow_map(df: DataFrame, function, schema: str) -> DataFrame:
    """Apply `function(batch) -> dict of columns` to all rows of `df`, in Arrow batches of bounded size."""
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    kind = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            columns = function(batch)
            yield pa.RecordBatch.from_arrays(
                [pa.array(columns[f.name], f.type) for f in kind], schema=kind
            )

    return df.mapInArrow(run, schema)
