"""Ready-to-run corpus jobs over a folder of tables: `job(spark, folder) -> DataFrame`."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.llm import fingerprints, kneser_ney, packing, toxicity
from feedmart.llm.near_duplicates import near_duplicates
from feedmart.llm.quality_rules import judge_documents
from feedmart.llm.repeated_passages import remove_repeated_passages
from feedmart.llm.shards import deal_shards
from feedmart.llm.shared_lines import drop_shared_lines
from feedmart.llm.source_mix import n_words, plan_mix
from feedmart.llm.url_filter import judge_urls
from feedmart.sources.tables import read_table as table
from feedmart.workspace import stored

#: Written URL rules and their verdicts.
URL_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents that share 85 % of their 5-word shingles; one of each group is kept."""
    return near_duplicates(table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Say how many words of every document a mix of all sources takes, by target weights."""
    docs = table(spark, folder, "documents").select("doc_id", "source", n_words("text").alias("size"))
    taken = F.col("size") * F.size("shards")
    return plan_mix(stored(docs, "sizes"), "size").select(
        "doc_id", "size", "source_size", "target", taken.alias("taken"), "shards"
    )


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint every document and an edited version of it, and compare them.

    The edited text has its last third replaced by the start of the next document (by
    descending id), which shows how far the fingerprint follows an edit; the likeness to
    that next document shows how well it tells texts apart. A document without an id has no next
    one: its edited text just lacks the last third, and near_next is 0.
    """
    docs = table(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = fingerprints.with_next(fingerprints.add_sketch(docs, "text", "sketch"), "doc_id", ["text", "sketch"])
    rows = rows.withColumn("n_chars", F.length("text").cast("long"))
    third = F.floor(F.col("n_chars") / 3).cast("int")
    edited = F.concat(F.left("text", F.col("n_chars").cast("int") - third), F.left(F.coalesce("next_text", F.lit("")), third))
    rows = rows.withColumn("edited", edited).drop("text", "next_text")
    rows = fingerprints.add_sketch(rows, "edited", "edited_sketch")
    return rows.select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        fingerprints.as_text(F.col("sketch")).alias("fingerprint"),
        fingerprints.as_text(F.col("edited_sketch")).alias("edited_fingerprint"),
        fingerprints.likeness(F.col("sketch"), F.col("edited_sketch")).alias("near_edited"),
        fingerprints.likeness(F.col("sketch"), F.col("next_sketch")).alias("near_next"),
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every crawled page by written rules and by its host's reputation.

    Labels are matched to pages by id; a low-quality or toxic label counts against the page's host.
    """
    bad = ((F.col("quality") == 0) | (F.col("toxic") == 1)).cast("int")
    outcomes = table(spark, folder, "labels").select("doc_id", bad.alias("bad"))
    return judge_urls(table(spark, folder, "pages"), outcomes, URL_RULES)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every document by quality rules on its text and by its source's failure rate."""
    return judge_documents(table(spark, folder, "documents"))


def without_shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Cut lines that stand on ten sources or more from every document."""
    cut = drop_shared_lines(table(spark, folder, "documents"), count_col="lines_removed")
    return cut.select("doc_id", "lines_removed", "text")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into as few sequences of 1024 tokens as possible."""
    pieces = packing.tokenise(table(spark, folder, "documents"))
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Measure what is left of every document once passages that occur elsewhere are cut."""
    cut = remove_repeated_passages(table(spark, folder, "documents"))
    size = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return cut.select(
        "doc_id",
        "n_bytes",
        size.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a word-pair model learnt from six sevenths of them.

    The other seventh is held out, so that its scores show how the model does on new text.
    """
    docs = table(spark, folder, "documents")
    held_out = _fold(7) == 2
    model = kneser_ney.fit(docs.where(~held_out))
    scored = kneser_ney.score(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity, learning from four fifths of the labels."""
    docs, held_out = table(spark, folder, "documents"), _fold(5) == 0
    model = toxicity.fit(docs, table(spark, folder, "labels").where(~held_out))
    scored = toxicity.classify(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Deal all documents into 40 shards of equal row counts that hold all sources alike."""
    text = F.coalesce("text", F.lit(""))
    docs = table(spark, folder, "documents").select(
        "doc_id",
        "source",
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
    )
    return deal_shards(stored(docs, "sizes"), 40).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def _fold(folds: int) -> Column:
    """A document's fold, by a checksum of its id's text."""
    return F.crc32(F.col("doc_id").cast("string")) % folds
