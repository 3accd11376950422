"""Where jobs write intermediate and result tables when no explicit target is given.

Jobs never write to machine-local temporary folders: scratch space lives under the
shared folder the cluster names in `spark.checkpoint.dir`.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, else the session's warehouse folder."""
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir", None)
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for job outputs")
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path for one job run, under the checkpoint folder."""
    return f"{checkpoint_root(spark)}/feedmart/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write `df` once to the shared scratch folder and read it back.

    Cuts the lineage, so a lost executor costs no more than the step in progress, and lets
    several consumers read one result without computing it again.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unique_name(prefix: str) -> str:
    """A catalog-safe table name unique to this run."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def _folder(spark: SparkSession, path: str):
    """The path and its file system, whichever store it is in."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target, target.getFileSystem(spark._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when `path` exists; nothing below it is listed."""
    target, store = _folder(spark, path)
    return store.exists(target)


def complete_versions(spark: SparkSession, path: str) -> list[str]:
    """Folders `version-<number>` of `path` that were written to the end, oldest first."""
    target, store = _folder(spark, path)
    if not store.exists(target):
        return []
    found = [status.getPath().toString() for status in store.listStatus(target)]
    versions = sorted(f for f in found if f.rsplit("/", 1)[1].startswith("version-"))
    return [v for v in versions if path_exists(spark, f"{v}/_SUCCESS")]


def drop_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller has itself written in this run."""
    target, store = _folder(spark, path)
    store.delete(target, True)


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """The folders right below `path`; none if it does not exist."""
    target, store = _folder(spark, path)
    if not store.exists(target):
        return []
    return [status.getPath().toString() for status in store.listStatus(target) if status.isDirectory()]


def move_folder(spark: SparkSession, path: str, to: str) -> None:
    """Move a folder that the caller has itself written in this run to a new place."""
    source, store = _folder(spark, path)
    target, _ = _folder(spark, to)
    store.mkdirs(target.getParent())
    if not store.rename(source, target):
        raise OSError(f"could not move {path} to {to}")
