"""Toxicity by class-conditional Kneser-Ney models with shared backoff counts."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmart.llm.common import arrow_map, slices, texts
from feedmart.llm.hash_counts import HashCounts, count_hashes, shared_folder
from feedmart.llm.kneser_ney import END, chunks, interpolated, pair_keys, pair_sides, spread, tokens
from feedmart.workspace import stored

#: Labelled documents that the models are fitted to at most: those with the least id hash.
MOST_LABELLED = 50_000
#: An expression counts only if it was seen this often in all and is this much likelier
#: (natural log) in toxic texts. For any other, both classes use the shared counts.
LEAST_SEEN, CLEAR = 5, 1.5

_LETTERS = re.compile(rb"[a-z0-9\x80-\xff]+")


def expressions(text: bytes) -> list[bytes]:
    """Lower-cased runs of letters and digits; punctuation does not hide a word."""
    return _LETTERS.findall(text.lower())


@dataclass(frozen=True)
class Classifier:
    """Word counts of both classes, shared predecessor counts, and a fitted logistic curve."""

    ordinary: HashCounts
    toxic: HashCounts
    predecessors: HashCounts
    intercept: float = 0.0
    slope: float = 0.0

    def rates(self, some: list[bytes]) -> np.ndarray:
        """Log-likelihood ratio of toxic to ordinary per word of each text; 0 without words."""
        found = tokens(some, expressions)
        words, at = np.unique(found.word, return_inverse=True)
        toxic, ordinary = self.toxic.of(words), self.ordinary.of(words)
        ratio = np.zeros(len(words))
        often = np.flatnonzero((toxic > 0) & (toxic + ordinary >= LEAST_SEEN) & (words != END))
        if len(often):
            shared = spread(self.predecessors, words[often])
            high = interpolated(self.toxic, toxic[often], shared)
            low = interpolated(self.ordinary, ordinary[often], shared)
            ratio[often] = np.log(high / np.maximum(low, 1e-12))
        ratio[ratio < CLEAR] = 0
        n_words = np.bincount(found.text, minlength=len(some)) - 1
        return np.bincount(found.text, ratio[at], len(some)) / np.maximum(n_words, 1)


def _scaled(rates: np.ndarray) -> np.ndarray:
    return np.log(np.asarray(rates, float) + 0.01)


def fit(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", most: int = MOST_LABELLED
) -> Classifier:
    """Learn from the documents that `labels` (id, toxic 0/1) covers, `most` of them at most.

    Three quarters are counted, the last quarter fits the curve that turns a rate into a
    probability. Labels that are null, repeated or of unknown documents do no harm; with
    no toxic or no ordinary label, every text gets the share of toxic labels.
    """
    spark = docs.sparkSession
    known = labels.where(f"{id_col} is not null and toxic is not null").groupBy(id_col).agg(F.max("toxic").alias("toxic"))
    chosen = known.orderBy(F.xxhash64(id_col), id_col).limit(most)
    # at most `most` rows of two numbers, so it is safe to send to every executor
    text = F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text")
    some = docs.select(id_col, text).join(F.broadcast(stored(chosen, "labelled")), id_col)
    some = some.select("text", "toxic", (F.pmod(F.xxhash64(F.col(id_col), F.lit(1)), F.lit(4)) == 0).alias("check"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    folder = shared_folder(spark, "toxicity")

    def read(batch: pa.RecordBatch) -> Iterator[dict[str, np.ndarray]]:
        toxic = np.array(batch.column("toxic").to_pylist()) == 1
        lines = texts(batch.column("text"))
        for name, chosen in (("toxic", toxic), ("ordinary", ~toxic)):
            for run in chunks([lines[i] for i in np.flatnonzero(chosen)]):
                found = tokens(run, expressions)
                yield {name: found.word, "pairs": pair_keys(found.before, found.word)}

    counted = count_hashes(some.where("not check"), read, ["toxic", "ordinary", "pairs"], folder, parts)
    shared = pair_sides(spark, folder, parts)["predecessors"]
    model = Classifier(counted["ordinary"], counted["toxic"], shared)
    rates = _rated(some.where("check"), model, "toxic int", ["toxic"]).toPandas()
    return Classifier(model.ordinary, model.toxic, shared, *_curve(_scaled(rates["rate"]), rates["toxic"].to_numpy(float)))


def _rated(docs: DataFrame, model: Classifier, schema: str, keep: list[str]) -> DataFrame:
    """The `keep` columns and the rate of every whole text."""

    def run(batch: pa.RecordBatch) -> dict:
        rates = [model.rates(some) for some in chunks(texts(batch.column("text")))]
        return {n: batch.column(n) for n in keep} | {"rate": np.concatenate([np.zeros(0), *rates])}

    return arrow_map(docs.select(*keep, "text"), run, f"{schema}, rate double")


def _curve(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Intercept and slope of a logistic curve, by Newton's method with a light penalty."""
    share = (y.sum() + 0.5) / (len(y) + 1)
    if not 0 < y.sum() < len(y):
        return float(np.log(share / (1 - share))), 0.0
    rows = np.stack([np.ones(len(x)), x], axis=1)
    weights = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        slope = rows.T @ (y - p) - 1e-3 * weights
        bend = (rows * (p * (1 - p))[:, None]).T @ rows + 1e-3 * np.eye(2)
        step = np.linalg.solve(bend, slope)
        weights += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-8:
            break
    return float(weights[0]), float(weights[1])


def classify(docs: DataFrame, model: Classifier, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """id, score (0 to 1) and predicted (1 from 0.5 on) for every whole text; null is empty.

    Repeated rows are scored one by one; other columns are ignored.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    score = _score(model, F.col("rate")).alias("score")
    scored = _rated(rows, model, "id long", ["id"]).select(F.col("id").alias(id_col), score)
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def drop_toxic(docs: DataFrame, model: Classifier, text_col: str = "text") -> DataFrame:
    """The rows of `docs` whose text scores below 0.5, with all their columns."""

    at = docs.columns.index(text_col)

    def calm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield batch.filter(pa.array(_probability(model, model.rates(texts(batch.column(at)))) < 0.5))

    return docs.mapInArrow(calm, docs.schema)


def _probability(model: Classifier, rates: np.ndarray) -> np.ndarray:
    """Probability that texts with these rates are toxic."""
    return 1 / (1 + np.exp(-(model.intercept + model.slope * _scaled(rates))))


def _score(model: Classifier, rate: Column) -> Column:
    """Probability that a text with this rate is toxic."""
    return 1 / (1 + F.exp(-(F.lit(model.intercept) + F.lit(model.slope) * F.log(rate + 0.01))))
