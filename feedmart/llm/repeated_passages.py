"""Exact removal of passages that occur more than once anywhere in a corpus."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmart.llm.common import mix, texts
from feedmart.llm.hash_counts import HashCounts, count_hashes, parts_for, shared_folder
from feedmart.llm.kneser_ney import chunks

#: Bytes of a passage, and of the short strings among which each passage has an anchor.
PASSAGE, ANCHOR = 200, 64
#: Passages are settled in groups by how far they start before their anchor: all at once,
#: then in groups of 12, then one by one.
WIDTHS = (PASSAGE - ANCHOR + 1, 12, 1)
#: Bytes of text whose passages are looked up at once, and those hashed at once: few enough
#: for the arrays to stay in a processor's cache.
CHUNK, SPAN = 1_000_000, 1 << 15

_RANDOM = np.random.default_rng(7)
_VALUES = _RANDOM.integers(0, 2**63, 256, np.uint64)
_BASE = 0x9E3779B97F4A7C15
_PLACE = np.uint64(0xFFFFFF)


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse."""
    up, down = np.full(size, _BASE, np.uint64), np.full(size, pow(_BASE, -1, 2**64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


class Passages:
    """All passages of some texts, each with its anchor: its least 64-byte string by hash.

    Equal passages have their anchor at the same offset, wherever they stand.
    """

    def __init__(self, some: list[bytes]):
        data = np.frombuffer(b"".join(some), np.uint8)
        self.ends = np.cumsum([len(t) for t in some])
        up, self.down = _powers(max(1 << 20, 1 << len(data).bit_length()))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        for i in range(0, len(data), SPAN):
            part = self.sums[i + 1 : i + 1 + SPAN]
            np.cumsum(_VALUES[data[i : i + SPAN]] * up[i : i + len(part)], out=part)
            part += self.sums[i]
        whole = np.ones(len(data), bool)
        for text, end in zip(some, self.ends.tolist(), strict=True):
            whole[max(end - PASSAGE + 1, end - len(text)) : end] = False
        self.start = np.flatnonzero(whole)
        self.anchor = self._anchors()[self.start] if len(self.start) else self.start

    def hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of the strings from `start` up to `end`."""
        return mix((self.sums[end] - self.sums[start]) * self.down[start])

    def _anchors(self) -> np.ndarray:
        """For every place, the place of the least anchor string of a passage that starts there."""
        size = len(self.sums) - PASSAGE
        return np.concatenate([self._least(i, min(i + SPAN, size)) for i in range(0, size, SPAN)])

    def _least(self, first: int, last: int) -> np.ndarray:
        """The anchors of the places from `first` up to `last`."""
        width, at = WIDTHS[0], np.arange(first, last + WIDTHS[0] - 1)
        keys = self.sums[at[0] + ANCHOR : at[-1] + ANCHOR + 1] - self.sums[at[0] : at[-1] + 1]
        keys *= self.down[at[0] : at[-1] + 1]
        keys ^= keys >> np.uint64(32)
        keys *= np.uint64(_BASE)
        keys &= ~_PLACE
        keys |= at.view(np.uint64) & _PLACE
        # the least of any `width` neighbours, from the least so far in rows of that width, both ways
        rows = np.full((-(-len(keys) // width) + 1) * width, ~np.uint64(0))
        rows[: len(keys)] = keys
        rows = rows.reshape(-1, width)
        ahead = np.minimum.accumulate(rows, axis=1).reshape(-1)
        back = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].reshape(-1)
        at = at[: last - first]
        least = np.minimum(back[: len(at)], ahead[width - 1 : width - 1 + len(at)])
        return at + ((least & _PLACE).view(np.int64) - at & int(_PLACE))

    def groups(self, chosen: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Groups of passages that start at a place or up to `width` - 1 bytes before it.

        Returns the places and each chosen passage's group. Places lie at fixed offsets
        before the anchor, so equal passages are in equal groups.
        """
        ahead = self.anchor[chosen] - self.start[chosen]
        return np.unique(self.anchor[chosen] - ahead // width * width, return_inverse=True)

    def whole(self, place: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash of the string that spans a whole group, and whether its text has all of it."""
        text = np.searchsorted(self.ends, place, side="right")
        start, end = place - width + 1, place + PASSAGE
        inside = (start >= np.append(0, self.ends)[text]) & (end <= self.ends[text])
        return self.hashes(np.where(inside, start, 0), np.where(inside, end, 0)), inside

    def core(self, place: np.ndarray, width: int) -> np.ndarray:
        """Hash of the string that all passages of a group contain."""
        return self.hashes(place, place - width + 1 + PASSAGE)


def _settle(found: Passages, known: dict[str, HashCounts]) -> tuple[np.ndarray, np.ndarray]:
    """Which passages are surely repeated, and those to count more closely, by the counts so far.

    Where all places that share a group's core share its whole string too, they are settled
    alike. Otherwise all of them are counted on, also those already known to be repeated:
    an open passage may equal one of theirs.
    """
    sure, left = np.zeros(len(found.start), bool), np.arange(len(found.start))
    for width in WIDTHS:
        if width > 1 and f"core-{width}" not in known or not len(left):
            break
        places, group = found.groups(left, width)
        if width > 1:
            often = known[f"core-{width}"].of(found.core(places, width))
            left, group = left[often[group] > 0], group[often[group] > 0]
        if f"whole-{width}" not in known:
            break
        hashes, inside = found.whole(places, width)
        same = np.where(inside, known[f"whole-{width}"].of(hashes), 0)
        sure[left[same[group] > 0]] = True
        left = left[(often > same)[group]] if width > 1 else left[:0]
    return sure, left


def _strings(found: Passages, known: dict[str, HashCounts], names: list[str]) -> dict[str, np.ndarray]:
    """Hashes of the strings to count next."""
    _, left = _settle(found, known)
    out = {}
    for name in names:
        kind, width = name.split("-")
        places, _ = found.groups(left, int(width))
        if kind == "whole":
            hashes, inside = found.whole(places, int(width))
            out[name] = hashes[inside]
        else:
            out[name] = found.core(places, int(width))
    return out


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut every byte that lies in a 200-byte string which starts anywhere else as well.

    Returns id, n_bytes, spans (array of start and end of each removed run, in bytes) and
    kept (the remaining bytes; a cut may split a character). Texts are taken as UTF-8; null
    is empty. Strings never cross texts, may overlap, and are judged on the input. All
    copies go, the first included. Repeated rows are copies of each other.

    Passages are found in four rounds, each one scan of the texts and one count of hashes.
    First only anchors are counted: one 64-byte string stands for about 69 passages.
    Around repeated anchors, a longer string that repeats settles all passages within it,
    and a shorter one that does not repeat rules out all that contain it; only passages at
    the edges of repeated text are counted one by one.
    """
    spark = docs.sparkSession
    parts = parts_for(docs)
    folder = shared_folder(spark, "passages")
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    known: dict[str, HashCounts] = {}
    rounds = [[f"core-{WIDTHS[0]}"], [f"whole-{WIDTHS[0]}"], [f"whole-{WIDTHS[1]}", f"core-{WIDTHS[1]}"], ["whole-1"]]
    for names in rounds:

        def emit(batch: pa.RecordBatch, known=dict(known), names=names) -> Iterator[dict[str, np.ndarray]]:
            for some in chunks(texts(batch.column("text")), CHUNK):
                yield _strings(Passages(some), known, names)

        known |= count_hashes(rows, emit, names, folder, parts, at_least=2)

    span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    schema = pa.schema([("id", pa.int64()), ("n_bytes", pa.int64()), ("spans", span), ("kept", pa.binary())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for some in chunks(texts(batch.column("text")), CHUNK):
                found = Passages(some)
                columns = _cut(some, found.start[_settle(found, known)[0]])
                ids = batch.column("id").slice(done, len(some))
                done += len(some)
                yield pa.RecordBatch.from_arrays(
                    [ids, *[pa.array(c, f.type) for c, f in zip(columns, list(schema)[1:], strict=True)]], schema=schema
                )

    kinds = "id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"
    return rows.mapInArrow(cut, kinds).withColumnRenamed("id", id_col)


def _cut(some: list[bytes], starts: np.ndarray) -> tuple[list, list, list]:
    """Sizes, removed spans and remaining bytes of texts whose repeated passages begin at `starts`."""
    starts = np.sort(starts)
    ends = np.cumsum([len(t) for t in some])
    cuts = np.searchsorted(starts, ends)
    spans, kept, begin, first = [], [], 0, 0
    for text, end, last in zip(some, ends.tolist(), cuts.tolist(), strict=True):
        own = starts[first:last] - begin
        opens = np.flatnonzero(np.append(True, np.diff(own) > PASSAGE)) if len(own) else own
        runs = list(zip(own[opens].tolist(), (own[np.append(opens[1:], len(own)) - 1] + PASSAGE).tolist())) if len(own) else []
        spans.append([{"start": a, "end": b} for a, b in runs])
        edges = [0, *[x for run in runs for x in run], len(text)]
        kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
        begin, first = end, last
    return [len(t) for t in some], spans, kept
