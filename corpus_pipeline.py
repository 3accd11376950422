"""Corpus preparation from raw documents to packed training sequences.

Each stage takes (spark, docs, folder), where `folder` holds a Parquet dataset per table, and
returns a DataFrame. All but the last return the columns of `docs`. `run` stores every
stage's result and reads it back for the next one, so a lost executor repeats one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.llm import packing, toxicity
from feedmart.llm.near_duplicates import drop_near_duplicates
from feedmart.llm.shared_lines import drop_shared_lines
from feedmart.llm.source_mix import mix_sources
from feedmart.sources.tables import read_table as table
from feedmart.workspace import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that a model fitted to the labels calls toxic."""
    return toxicity.drop_toxic(docs, toxicity.fit(docs, table(spark, folder, "labels")))


def drop_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut lines that stand on many sources."""
    return drop_shared_lines(docs).withColumn("n_chars", F.length("text").cast("long"))


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of every group that shares 80 % of its 5-word shingles."""
    return drop_near_duplicates(docs, percent=80)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take each source's documents as often as its weight asks for."""
    return mix_sources(docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place the documents' tokens in sequences of equal length.

    Every piece comes with its token ids; `packing.sequences` joins them into whole sequences.
    Documents that the mix repeats have repeated pieces, each with a place of its own.
    """
    return packing.pack(packing.tokenise(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_lines),
    ("near dedup", drop_copies),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table `documents` of `folder`."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
