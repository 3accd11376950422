"""Interpolated modified Kneser-Ney word-pair model, counted over a whole corpus."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.llm.common import arrow_map, lower_words, mix, texts, word_hashes
from feedmart.llm.hash_counts import HashCounts, count_hashes, part_arrays, parts_for, shared_folder

#: Stand-ins for the place before a text's first word and for its end, which is a token.
START, END = mix(np.array([1, 2], np.uint64))
#: Bytes of text handled at once, so that memory does not grow with the batch.
CHUNK = 2_000_000

_HIGH, _LOW = np.uint64(32), np.uint64(0xFFFFFFFF)


@dataclass(frozen=True)
class Tokens:
    """The tokens of some texts: each with the one before it and its text's position."""

    word: np.ndarray
    before: np.ndarray
    text: np.ndarray


def tokens(some: list[bytes], split: Callable[[bytes], list[bytes]] = lower_words) -> Tokens:
    """Lower-cased words of whole texts, each text closed by the end token."""
    words = [split(t) for t in some]
    sizes = np.array([len(w) + 1 for w in words])
    ends = np.cumsum(sizes)
    word = np.full(ends[-1], END, np.uint64)
    inner = np.ones(len(word), bool)
    inner[ends - 1] = False
    word[inner] = word_hashes([w for line in words for w in line])
    before = np.roll(word, 1)
    before[ends - sizes] = START
    return Tokens(word, before, np.repeat(np.arange(len(some)), sizes))


def chunks(some: list[bytes], size: int = CHUNK) -> Iterator[list[bytes]]:
    """Consecutive runs of texts of about `size` bytes; a longer text is a run of its own."""
    run, held = [], 0
    for text in some:
        if run and held + len(text) > size:
            yield run
            run, held = [], 0
        run.append(text)
        held += len(text) + 1
    if run:
        yield run


def pair_keys(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    """One evenly spread key for each pair of 32-bit word ids; `split_keys` undoes it."""
    return mix((before >> _HIGH << _HIGH) | (word >> _HIGH))


def split_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The 32-bit ids of both words of pair keys."""
    x = keys ^ (keys >> np.uint64(31)) ^ (keys >> np.uint64(62))
    x = x * np.uint64(pow(0x94D049BB133111EB, -1, 2**64))
    x = x ^ (x >> np.uint64(27)) ^ (x >> np.uint64(54))
    x = x * np.uint64(pow(0xBF58476D1CE4E5B9, -1, 2**64))
    x = x ^ (x >> np.uint64(30)) ^ (x >> np.uint64(60))
    return x >> _HIGH, x & _LOW


def follower_keys(ids: np.ndarray, times: np.ndarray | int) -> np.ndarray:
    """Key under which followers seen once, twice or more (1 to 3) are counted for a word id."""
    return mix((ids << np.uint64(2)) | np.asarray(times, np.uint64))


def discounts(counts: HashCounts) -> np.ndarray:
    """What is taken off counts of 0, 1, 2 and more, by the usual closed form."""
    n1, n2, n3, n4 = (max(n, 1) for n in (counts.once, counts.twice, counts.thrice, counts.four_times))
    y = n1 / (n1 + 2 * n2)
    return np.clip([0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3], [0, 0.05, 0.1, 0.1], [0, 0.99, 1.9, 2.9])


def less(counts: np.ndarray, taken: np.ndarray) -> np.ndarray:
    """Discounted counts."""
    return np.maximum(counts - taken[np.minimum(counts, 3)], 0)


def interpolated(table: HashCounts, count: np.ndarray, lower: np.ndarray | float) -> np.ndarray:
    """Discounted share of each count in its table, with what was taken off spread by `lower`."""
    if not table.total:
        return np.broadcast_to(np.asarray(lower, float), count.shape)
    taken = discounts(table)
    kinds = np.array([table.once, table.twice, table.entries - table.once - table.twice])
    return (less(count, taken) + (taken[1:] * kinds).sum() * lower) / table.total


def spread(predecessors: HashCounts, words: np.ndarray) -> np.ndarray:
    """Probability of words by how many distinct words stand before them."""
    return interpolated(predecessors, predecessors.of(mix(words >> _HIGH)), 1 / (predecessors.entries + 1))


@dataclass(frozen=True)
class Model:
    """Counts of words, pairs, each word's kinds of followers and its distinct predecessors."""

    words: HashCounts
    pairs: HashCounts
    followers: HashCounts
    predecessors: HashCounts

    def log10(self, found: Tokens) -> tuple[np.ndarray, np.ndarray]:
        """Log10 probability of every token, and how often the corpus has it."""
        words, at = np.unique(found.word, return_inverse=True)
        count = self.words.of(words)
        single = spread(self.predecessors, words)[at]
        befores, place = np.unique(found.before, return_inverse=True)
        # every text starts once and ends once
        times = self.words.of(np.where(befores == START, END, befores))
        taken = discounts(self.pairs)
        kept = sum(taken[k] * self.followers.of(follower_keys(befores >> _HIGH, k)) for k in (1, 2, 3))
        keys, pair = np.unique(pair_keys(found.before, found.word), return_inverse=True)
        both = less(self.pairs.of(keys), taken)[pair]
        total = times[place]
        known = (both + kept[place] * single) / np.maximum(total, 1)
        return np.log10(np.where((total > 0) & (known > 0), np.minimum(known, 1), single)), count[at]


def fit(docs: DataFrame, text_col: str = "text") -> Model:
    """Count all whole texts of `docs`; null counts as an empty text.

    The counts lie as sorted hash arrays in the shared folder that spark.checkpoint.dir
    names, split into parts of bounded size. Pairs are made of
    32-bit word ids, so among 100 million distinct words about 2 % share an id.
    """
    spark = docs.sparkSession
    parts = parts_for(docs)
    folder = shared_folder(spark, "word-pairs")

    def read(batch: pa.RecordBatch) -> Iterator[dict[str, np.ndarray]]:
        for run in chunks(texts(batch.column(0))):
            found = tokens(run)
            yield {"words": found.word, "pairs": pair_keys(found.before, found.word)}

    text = docs.select(F.col(text_col).cast("string").alias("text"))
    counted = count_hashes(text, read, ["words", "pairs"], folder, parts)
    return Model(**counted, **pair_sides(spark, folder, parts))


def pair_sides(spark: SparkSession, folder: str, parts: int) -> dict[str, HashCounts]:
    """Count, over the stored distinct pairs, each word's followers by kind and its predecessors."""

    def sides(batch: pa.RecordBatch) -> Iterator[dict[str, np.ndarray]]:
        for part in batch.column(0).to_pylist():
            keys, counts, *_ = part_arrays(folder, "pairs", part)
            for i in range(0, len(keys), 1_000_000):
                first, second = split_keys(keys[i : i + 1_000_000])
                times = np.minimum(counts[i : i + 1_000_000], 3)
                yield {"followers": follower_keys(first, times), "predecessors": mix(second)}

    return count_hashes(spark.range(0, parts, 1, parts), sides, ["followers", "predecessors"], folder, parts)


def score(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every whole text: id, n_tokens, n_known, train_tokens, base_score, score, perplexity.

    `score` is the text's log10 probability under the model, `base_score` under single-word
    counts with one added to each. A null text is empty: one end token. Repeated rows are
    scored one by one. Other columns are ignored.
    """
    base = np.log10(model.words.total + model.words.entries + 1)

    def run(batch: pa.RecordBatch) -> dict:
        columns = {"n_tokens": [], "n_known": [], "base_score": [], "score": []}
        for some in chunks(texts(batch.column("text"))):
            found = tokens(some)
            log, count = model.log10(found)
            for name, weights in {
                "n_tokens": None,
                "n_known": count > 0,
                "base_score": np.log10(count + 1) - base,
                "score": log,
            }.items():
                columns[name].append(np.bincount(found.text, weights, len(some)))
        joined = {n: np.concatenate(c) if c else np.zeros(0) for n, c in columns.items()}
        joined |= {n: joined[n].astype(np.int64) for n in ("n_tokens", "n_known")}
        return joined | {"id": batch.column("id")}

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    scored = arrow_map(rows, run, "id long, n_tokens long, n_known long, base_score double, score double")
    return scored.select(
        F.col("id").alias(id_col),
        "n_tokens",
        "n_known",
        F.lit(model.words.total).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")).alias("perplexity"),
    )
