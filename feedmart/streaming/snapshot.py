"""The current-restaurant snapshot, kept up to date by merging each batch of new rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedmart.operators.history import latest_rows
from feedmart.schemas import LOADED_COLUMNS
from feedmart.workspace import complete_versions, drop_folder


def merge_snapshot(spark: SparkSession, batch: DataFrame, path: str) -> str:
    """Upsert `batch` into the snapshot stored at `path`, keyed by restaurant_id.

    Writes the next version of the whole snapshot and returns its folder. Readers and later
    merges use the newest finished version, so a crash leaves the one before in use. An older
    row never replaces a newer one, and merging a batch again changes nothing.
    """
    rows = batch.where("restaurant_id is not null").select(*LOADED_COLUMNS)
    versions = complete_versions(spark, path)
    if versions:
        rows = spark.read.schema(rows.schema).parquet(versions[-1]).unionByName(rows)
    number = int(versions[-1].rsplit("-", 1)[1]) + 1 if versions else 1
    target = f"{path.rstrip('/')}/version-{number:09d}"
    latest_rows(rows).write.mode("overwrite").parquet(target)
    return target


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """The newest finished version of the snapshot."""
    return spark.read.parquet(complete_versions(spark, path)[-1]).select(*LOADED_COLUMNS)


def snapshot_stream(spark: SparkSession, rows: DataFrame, path: str, checkpoint: str) -> DataFrame:
    """Merge every new batch of the listing stream `rows` into the snapshot, then stop.

    Of the versions that this run makes, only the last two are kept.
    """
    made: list[str] = []

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        made.append(merge_snapshot(spark, batch, path))
        if len(made) > 2:
            drop_folder(spark, made.pop(0))

    (
        rows.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
    return read_snapshot(spark, path)
