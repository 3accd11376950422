"""Runs of words that repeat with a fixed period, such as looped boilerplate, and their removal."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from feedmart.llm.common import mix, texts
from feedmart.llm.kneser_ney import chunks

#: Words of a run at least, whatever its period.
LEAST = 12

_RUN = "array<struct<start: bigint, length: bigint, period: bigint>>"


def lyndon_lengths(codes: list[int]) -> list[int]:
    """Length of the longest Lyndon word that starts at every place of a sequence.

    This is the first phase of Baier's suffix sorter. Suffixes are grouped by what they are
    known to start with, and groups are finished from the greatest down. A finished group
    is appended to the nearest unfinished suffix on the left of each of its members; those
    that gain the same number of copies form a new group just above their old one. What a
    suffix is known to start with when its turn comes is its longest Lyndon word.
    """
    order = {code: i for i, code in enumerate(sorted(set(codes)))}
    group = [order[code] for code in codes]
    members: list[list[int]] = [[] for _ in order]
    for place, own in enumerate(group):
        members[own].append(place)
    length = [1] * len(members)
    below, above = list(range(-1, len(members) - 1)), list(range(1, len(members) + 1))
    # left[i + 1]: at or before place i, a place whose suffix is unfinished, or on the way to it
    left = list(range(len(codes) + 1))
    found = [0] * len(codes)
    top = len(members) - 1
    while top >= 0:
        size = length[top]
        here = [i for i in members[top] if group[i] == top]
        for i in here:
            found[i] = size
            left[i + 1] = i
        gained: dict[int, int] = {}
        for i in here:
            while left[i] != i:
                left[i] = left[left[i]]
                i = left[i]
            if i:
                gained[i - 1] = gained.get(i - 1, 0) + 1
        made: dict[tuple[int, int], int] = {}
        for place, copies in sorted(gained.items(), key=lambda item: -item[1]) if len(gained) > 1 else gained.items():
            old = group[place]
            new = made.get((old, copies))
            if new is None:
                new = made[old, copies] = len(members)
                members.append([])
                length.append(length[old] + copies * size)
                below.append(old)
                above.append(above[old])
                below[above[old]] = new
                above[old] = new
            group[place] = new
            members[new].append(place)
        top = below[top]
    return found


def _common(data: bytes, a: int, b: int, most: int) -> int:
    """How many 4-byte codes from `a` and from `b` on are equal, `most` at most."""
    same, step = 0, 1
    while same + step <= most and data[4 * (a + same) : 4 * (a + same + step)] == data[4 * (b + same) : 4 * (b + same + step)]:
        same += step
        step *= 2
    while step > 1:
        step //= 2
        if same + step <= most and data[4 * (a + same) : 4 * (a + same + step)] == data[4 * (b + same) : 4 * (b + same + step)]:
            same += step
    return same


def runs(codes: np.ndarray, least: int = LEAST) -> list[tuple[int, int, int]]:
    """All runs (start, length, period) of `least` codes and two periods or more, by start.

    By the runs theorem, a period of every run is the longest Lyndon word at its place under
    the order of the codes or under the reverse one. So each of these words is extended to
    both sides as far as its period holds.
    """
    n = len(codes)
    codes = np.unique(codes, return_inverse=True)[1]
    ahead, back = codes.astype("<u4").tobytes(), codes[::-1].astype("<u4").tobytes()
    found = set()
    for order in (codes, codes.max(initial=0) - codes):
        period = np.array(lyndon_lengths(order.tolist()), np.int64)
        place = np.arange(n)
        after, before = np.minimum(place + period, n - 1), np.maximum(place - 1, 0)
        holds = (place + period < n) & (codes[place] == codes[after])
        holds |= (place > 0) & (codes[before] == codes[np.minimum(before + period, n - 1)])
        ends: dict[int, int] = {}
        for i in np.flatnonzero(holds & (2 * period <= n)).tolist():
            p = int(period[i])
            if i + p <= ends.get(p, 0):
                continue  # lies in a run that is known
            end = i + p + _common(ahead, i, i + p, n - i - p)
            start = i - _common(back, n - i, n - i - p, i)
            if end - start >= 2 * p:
                ends[p] = end
                if end - start >= least:
                    found.add((start, end - start, p))
    return sorted(found, key=lambda run: (run[0], run[2]))


def _stretches(codes: np.ndarray, width: int) -> Iterator[tuple[int, int]]:
    """Stretches (start, end) in which every word lies in `width` words that stand there twice.

    In a run of 2 * `width` words and two periods, each word does, so no run reaches beyond
    one. Windows are told apart by hashes; a collision only adds work.
    """
    if len(codes) < 2 * width:
        return
    spread = mix(codes.astype(np.uint64) + np.uint64(1))
    window = np.zeros(len(codes) - width + 1, np.uint64)
    for i in range(width):
        window = window * np.uint64(0x9E3779B97F4A7C15) + spread[i : i + len(window)]
    order = np.argsort(window)
    same = window[order[1:]] == window[order[:-1]]
    if not same.any():
        return
    again = np.union1d(order[1:][same], order[:-1][same])
    cuts = np.flatnonzero(np.diff(again) > width)
    yield from zip(again[np.append(0, cuts + 1)].tolist(), (again[np.append(cuts, -1)] + width).tolist())


def text_runs(words: list[bytes], least: int = LEAST) -> list[tuple[int, int, int]]:
    """All runs (start, length, period) of a text's words, by start, then period."""
    if len(words) < max(least, 2) or len(known := dict.fromkeys(words)) == len(words):
        return []
    known = dict(zip(known, range(len(known))))
    codes = np.fromiter(map(known.__getitem__, words), np.int64, len(words))
    found = []
    for start, end in _stretches(codes, max(least // 2, 1)):
        if end - start >= least:
            found += [(start + at, length, period) for at, length, period in runs(codes[start:end], least)]
    return found


def _kept(words: list[bytes], found: list[tuple[int, int, int]]) -> list[bytes]:
    """The words that no run repeats from its first period."""
    if not found:
        return words
    change = np.zeros(len(words) + 1, np.int64)
    for start, length, period in found:
        change[start + period] += 1
        change[start + length] -= 1
    return [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0).tolist()]


def collapse_runs(docs: DataFrame, text_col: str = "text", runs_col: str = "runs", least: int = LEAST) -> DataFrame:
    """Find the runs of every text and keep only the first period of each.

    A run is a stretch of words that repeats with a period, at least twice and over `least`
    words or more, and cannot be extended. Words are separated by ASCII white space and
    compared as they are written. Returns the columns of `docs` with `runs_col` (start,
    length and period in words, by start, then period) in place of any other of that name;
    in `text_col` the words that are left stand one space apart. Runs may overlap. A null
    text stays null and has no runs, like one without words. Repeated rows are handled one
    by one. A text is held whole by one task, in about ten times its size.
    """
    docs = docs.drop(runs_col)
    at = docs.columns.index(text_col)
    schema = StructType.fromDDL(f"{runs_col} {_RUN}")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([(n, pa.int64()) for n in ("start", "length", "period")]))
        for batch in batches:
            done = 0
            for some in chunks(texts(batch.column(at))):
                part = batch.slice(done, len(some))
                done += len(some)
                split = [text.split() for text in some]
                found = [text_runs(words, least) for words in split]
                kept = pa.array([b" ".join(_kept(w, f)) for w, f in zip(split, found)], pa.binary()).cast(pa.string())
                empty = pa.nulls(len(some), pa.string())
                kept = pc.if_else(part.column(at).is_null(), empty, kept).cast(part.schema.field(at).type)
                rows = [[dict(zip(("start", "length", "period"), r)) for r in f] for f in found]
                yield part.set_column(at, text_col, kept).append_column(runs_col, pa.array(rows, kind))

    return docs.mapInArrow(run, StructType([*docs.schema, *schema]))
