"""Incremental feed ingest: only feed files not seen before reach the raw table."""

from __future__ import annotations

import uuid
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from feedmart.functions.dates import source_filedate
from feedmart.plans.catalog import create_table, insert
from feedmart.plans.runs import STEP_JSON_TO_CSV, logged_run
from feedmart.plans.stages import validate_filedate
from feedmart.schemas import RAW_SCHEMA
from feedmart.sources.feed import feed_listings, files_to_lines
from feedmart.workspace import path_exists

#: `load` names the batch that brought a row, so that a batch can be replayed; `part` divides a file date.
INGEST_SCHEMA = StructType(
    [*RAW_SCHEMA.fields, *[StructField(name, StringType()) for name in ("file_name", "load", "part")]]
)
#: Rows from which on a part takes no further batches. A batch writes the part that it adds to anew.
FULL_PART = 1_000_000


def feed_file_stream(
    spark: SparkSession,
    landing: str,
    archive: str | None = None,
    pattern: str = "*.json",
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """New feed files of `landing` as a stream of whole files, oldest modification first.

    With `archive`, Spark moves each consumed file there once its batch is committed.
    """
    reader = (
        spark.readStream.format("text")
        .option("wholetext", "true")
        .option("pathGlobFilter", pattern)
        .option("latestFirst", "false")
        # older than any file: copies that lose their times are dated 1970 and must not be skipped
        .option("maxFileAge", "100000d")
    )
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_batch))
    if archive:
        reader = reader.option("cleanSource", "archive").option("sourceArchiveDir", archive)
    return reader.load(landing).select(
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("arrived_at"),
        "value",
    )


PARTITIONS = ["filedate", "part"]


def ensure_ingest_table(spark: SparkSession, table: str, location: str) -> None:
    """The raw table of the incremental ingest: partitioned by filedate, then by parts of bounded size."""
    create_table(spark, table, INGEST_SCHEMA, "parquet", location, PARTITIONS)


def _batch(spark: SparkSession, path: str, default_date: int) -> Row:
    """The date that a batch was first run with, and its name; recorded at `path` before anything is written.

    Names are unique, so a stream that starts anew with an empty checkpoint replaces nothing.
    """
    if not path_exists(spark, f"{path}/_SUCCESS"):
        new = [(default_date, uuid.uuid4().hex)]
        spark.createDataFrame(new, "day int, load string").write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).first()


def _parts(spark: SparkSession, table: str, dates: DataFrame, stream: str, path: str) -> dict[int, str]:
    """The part that a batch adds to, by file date; recorded at `path` before anything is written.

    It is the last part that this stream opened for the date, or a new one if that is full. Streams
    never share a part, so several may write to one table. File names give a handful of dates.
    """
    if not path_exists(spark, f"{path}/_SUCCESS"):
        found = [r[0] for r in dates.distinct().collect()]
        own = spark.table(table).where(F.col("filedate").isin(found) & F.col("part").startswith(stream))
        last = {r.filedate: r for r in own.groupBy(*PARTITIONS).count().orderBy("part").collect()}
        new = []
        for day in found:
            number = int(last[day].part.rsplit("-", 1)[1]) + (last[day]["count"] >= FULL_PART) if day in last else 0
            new.append((day, f"{stream}-{number:06d}"))
        spark.createDataFrame(new, "filedate int, part string").write.mode("overwrite").parquet(path)
    return {r.filedate: r.part for r in spark.read.schema("filedate int, part string").parquet(path).collect()}


def ingest_new(
    spark: SparkSession,
    landing: str | None,
    table: str,
    location: str,
    checkpoint: str,
    default_date: int,
    archive: str | None = None,
    run_log_table: str | None = None,
    max_files_per_batch: int | None = None,
    files: DataFrame | None = None,
) -> DataFrame:
    """Load feed files not consumed before into the raw table, then stop.

    Unmapped file names take `default_date`, which is recorded in the checkpoint folder when a
    batch first runs. A batch adds its rows to the open part of each date: it writes the part
    anew, with the rows of other batches and its own, and then switches the table to it. So a
    batch replayed later, even with another `default_date`, changes nothing, files of one date
    arriving in different runs all stay, and readers never see half a batch's part. A part is closed at
    `FULL_PART` rows: partitions grow with dates and rows, not with files or batches. Replaced
    files stay until removed, see `catalog.unused_folders`. `files`, a stream of
    (file_name, arrived_at, value), replaces the files of the landing folder.
    """
    default_date = validate_filedate(default_date)
    ensure_ingest_table(spark, table, location)
    target_cols = spark.table(table).columns

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # The batch belongs to the stream's own session; insert() sets the overwrite mode there.
        session, folder = batch.sparkSession, checkpoint.rstrip("/")
        stream = _batch(session, f"{folder}/loads/0", default_date).load
        first = _batch(session, f"{folder}/loads/{batch_id}", default_date)
        dates = batch.select(source_filedate("file_name", first.day))
        session.catalog.refreshTable(table)
        parts = _parts(session, table, dates, stream, f"{folder}/parts/{batch_id}")
        if not parts:
            return
        pairs = [x for day, part in parts.items() for x in (F.lit(day), F.lit(part))]
        rows = feed_listings(files_to_lines(batch), first.day).withColumns(
            {"load": F.lit(first.load), "part": F.try_element_at(F.create_map(*pairs), F.col("filedate"))}
        )
        added_to = reduce(or_, [(F.col("filedate") == day) & (F.col("part") == part) for day, part in parts.items()])
        others = session.table(table).where(added_to & (F.col("load") != first.load))
        insert(others.select(*target_cols).unionByName(rows.select(*target_cols)), table, "switch", PARTITIONS)

    def run() -> None:
        stream = files
        if stream is None:
            stream = feed_file_stream(spark, landing, archive, max_files_per_batch=max_files_per_batch)
        writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
        writer.trigger(availableNow=True).start().awaitTermination()
        spark.catalog.refreshTable(table)

    if run_log_table:
        with logged_run(spark, run_log_table, STEP_JSON_TO_CSV):
            run()
    else:
        run()
    return spark.table(table)
