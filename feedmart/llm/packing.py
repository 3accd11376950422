"""Packing of tokenised documents into sequences of equal length."""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedmart.workspace import stored


#: Tokens of a sequence, and the token that ends every document.
LENGTH, END = 1024, 2
# How a text is cut into the units that byte pairs are merged in, as byte-level BPE files expect.
_UNITS = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"


@lru_cache(maxsize=1)
def encoder(path: str) -> tiktoken.Encoding:
    """The byte-level BPE of a `tokenizers` file; one per worker process.

    Its ids give the order of merges, so tiktoken finds the same tokens in half the time.
    Special tokens are not looked for: a text that spells one out is ordinary text.
    """
    with open(path, encoding="utf-8") as file:
        model = json.load(file)
    special = {token["content"] for token in model["added_tokens"]}
    # printable bytes stand for themselves, the others for characters from 256 on
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
    ranks = {bytes(map(byte.__getitem__, t)): i for t, i in model["model"]["vocab"].items() if t not in special}
    return tiktoken.Encoding("byte-bpe", pat_str=_UNITS, mergeable_ranks=ranks, special_tokens={})


def tokenise(
    docs: DataFrame, tokenizer: str | None = None, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH
) -> DataFrame:
    """Cut tokenised documents into pieces of at most `length` tokens.

    Returns id, piece (from 0), start, length and ids (little-endian unsigned 32-bit
    numbers) per piece. Only longer documents are cut; all their pieces are full but the
    first. A null text is empty: its only token is the end of the document. `tokenizer` is
    a byte-level BPE file, byte_bpe_50k.json in TOKENIZER_DIR unless given. Repeated rows
    give repeated pieces. Other columns are ignored.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    schema = pa.schema([("id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary())])
    last = np.array([END], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(path).encode_to_numpy
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                some = batch.slice(at, 500)
                rows = []
                coded = [encode(t or "", disallowed_special=()).astype("<u4").tobytes() for t in some.column("text").to_pylist()]
                for key, ids in zip(some.column("id").to_pylist(), coded, strict=True):
                    ids += last
                    size = len(ids) // 4
                    cuts = [0, *range((size - 1) % length + 1, size + 1, length)]
                    rows += [(key, i, a, b - a, ids[4 * a : 4 * b]) for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, f.type) for c, f in zip(zip(*rows), schema, strict=True)], schema=schema
                )

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(run, "id long, piece int, start long, length long, ids binary").withColumnRenamed("id", id_col)


def pack(pieces: DataFrame, length: int = LENGTH) -> DataFrame:
    """Add sequence_id and offset to pieces, filling as few sequences of `length` as it can.

    Needs a column `length` with values from 1 to `length`; all other columns are carried
    along. No two pieces overlap and no sequence has a gap. An empty table gives no rows.

    Only the histogram of lengths, at most `length` numbers, reaches the driver. Patterns of
    few pieces that fill a sequence exactly are repeated as often as a non-negative
    least-squares fit to the histogram says; what is left is packed by best fit. Pieces of
    a length are numbered in cells of bounded size, so no length is a single group.
    """
    pieces = stored(pieces.drop("sequence_id", "offset"), "pieces")
    counts = np.zeros(length + 1, np.int64)
    for size, count in pieces.groupBy("length").count().collect():
        counts[size] = count
    slots = _slots(plan(counts))
    cells = int(counts.max()) // 5000 + 1
    cell = F.pmod(F.xxhash64(*pieces.columns), F.lit(cells)).cast("int")
    pieces = pieces.withColumn("_cell", cell)
    sums = pieces.groupBy("length", "_cell").count()
    before = F.sum("count").over(Window.partitionBy("length").orderBy("_cell")) - F.col("count")
    sums = sums.select("length", "_cell", before.alias("_before"))
    inside = Window.partitionBy("length", "_cell").orderBy(*[c for c in pieces.columns if c not in ("length", "_cell")])
    ranked = pieces.withColumn("_rank", F.row_number().over(inside) - 1).join(sums, ["length", "_cell"])

    @F.pandas_udf("sequence_id long, offset long")
    def place(size: pd.Series, rank: pd.Series) -> pd.DataFrame:
        at = np.searchsorted(slots["key"], _key(size.to_numpy(), rank.to_numpy()), side="right") - 1
        return pd.DataFrame(
            {"sequence_id": slots["sequence"][at] + rank.to_numpy() - slots["rank"][at], "offset": slots["offset"][at]}
        )

    placed = ranked.withColumn("_place", place("length", F.col("_before") + F.col("_rank")))
    names = [c for c in pieces.columns if c != "_cell"]
    return placed.select(*names, "_place.sequence_id", "_place.offset")


def _key(size: np.ndarray, rank: np.ndarray) -> np.ndarray:
    return (np.asarray(size, np.int64) << 44) + rank


def _slots(patterns: list[tuple[tuple[int, ...], int]]) -> dict[str, np.ndarray]:
    """For each place in each pattern: which pieces of its length go there, sorted for search."""
    used: dict[int, int] = {}
    rows, sequence = [], 0
    for sizes, times in patterns:
        offset = 0
        for size in sizes:
            rank = used.get(size, 0)
            used[size] = rank + times
            rows.append((size, rank, sequence, offset))
            offset += size
        sequence += times
    size, rank, first, offset = np.array(rows or [(0, 0, 0, 0)], np.int64).T
    order = np.argsort(_key(size, rank))
    return {"key": _key(size, rank)[order], "rank": rank[order], "sequence": first[order], "offset": offset[order]}


def plan(counts: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Patterns of lengths and their repeats that use up `counts` (pieces by length).

    Fitted patterns are used unless best fit alone needs fewer sequences, as it may for few pieces.
    """
    length = len(counts) - 1
    left = counts.astype(np.int64).copy()
    full = [((length,), int(left[length]))] if left[length] else []
    left[length] = 0
    alone, made = _best_fit(left), []
    patterns = _patterns(np.flatnonzero(left), length)
    times = np.rint(_fit(patterns, left.astype(float))).astype(np.int64)
    for at in np.argsort(-times, kind="stable"):
        if times[at] < 1:
            break
        sizes = tuple(int(s) for s in patterns[at] if s)
        most = min(int(left[s]) // sizes.count(s) for s in sizes)
        if repeats := min(int(times[at]), most):
            made.append((sizes, repeats))
            np.subtract.at(left, list(sizes), repeats)
    made += _best_fit(left)
    return full + min(made, alone, key=lambda plan: sum(times for _, times in plan))


def _patterns(sizes: np.ndarray, length: int) -> np.ndarray:
    """All pairs and triples of the given sizes that fill `length` exactly; 0 pads a pair."""
    present = np.zeros(length + 1, bool)
    present[sizes] = True
    present[0] = True
    a, b = np.meshgrid(sizes, np.append(0, sizes), indexing="ij")
    a, b = a[a >= b], b[a >= b]
    c = length - a - b
    fits = (c >= a) & (c < length)
    fits[fits] &= present[c[fits]]
    return np.stack([c[fits], a[fits], b[fits]], axis=1)


def _fit(patterns: np.ndarray, counts: np.ndarray, rounds: int = 400) -> np.ndarray:
    """Non-negative repeats whose lengths come closest to `counts`, by accelerated descent."""
    x = np.zeros(len(patterns))
    if not len(patterns):
        return x
    size = len(counts)

    def used(times: np.ndarray) -> np.ndarray:
        total = sum(np.bincount(patterns[:, k], times, size) for k in range(3))
        total[0] = 0
        return total

    ahead, speed = x, 1.0
    # the largest eigenvalue is bounded by pieces per pattern times patterns per length
    step = 1 / (3 * used(np.ones(len(patterns))).max())
    for _ in range(rounds):
        miss = counts - used(ahead)
        miss[0] = 0
        new = np.maximum(ahead + step * miss[patterns].sum(axis=1), 0)
        faster = (1 + (1 + 4 * speed * speed) ** 0.5) / 2
        ahead = new + (speed - 1) / faster * (new - x)
        x, speed = new, faster
    return x


def _best_fit(left: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Pack the remaining pieces, longest first, each into the fullest sequence that has room."""
    length = len(left) - 1
    room: dict[int, list[tuple[tuple[int, ...], int]]] = {}
    for size in np.flatnonzero(left)[::-1].tolist():
        count = int(left[size])
        while count:
            space = min((s for s in room if s >= size), default=None)
            if space is None:
                fits = length // size
                if whole := count // fits:
                    room.setdefault(length - fits * size, []).append(((size,) * fits, whole))
                if rest := count % fits:
                    room.setdefault(length - rest * size, []).append(((size,) * rest, 1))
                break
            sizes, times = room[space].pop()
            if not room[space]:
                del room[space]
            used = min(times, count)
            if times > used:
                room.setdefault(space, []).append((sizes, times - used))
            room.setdefault(space - size, []).append(((*sizes, size), used))
            count -= used
    return [pattern for group in room.values() for pattern in group]


def sequences(placed: DataFrame) -> DataFrame:
    """Join packed pieces that kept their `ids` into whole sequences: (sequence_id, ids)."""
    ordered = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(ordered, F.lit(b""), lambda all_ids, piece: F.concat(all_ids, piece["ids"]))
    return placed.groupBy("sequence_id").agg(joined.alias("ids"))
