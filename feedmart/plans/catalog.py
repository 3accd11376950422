"""The four stored tables: names, locations, creation and writes through the catalog.

Writes go through the catalog so partition metadata stays in step with the files:
`replace` drops every old partition, `dynamic` and `switch` replace only the partitions present
in the rows, `append` adds rows. The overwrite mode is a session setting for catalog
inserts, so it is set for the one insert and restored afterwards.

`dynamic` deletes the old files of a partition and then moves the new ones in: a job that stops
in between loses the partition. `switch` never does. It writes the new files beside the old ones and
then points the catalog at them, one partition at a time, so a partition always has either its old or
its new rows. The old files stay, for readers that are still at them; `unused_folders` lists them.
"""

from __future__ import annotations

import contextlib
import time
import uuid
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from feedmart.operators.dedupe import dedupe_for_write
from feedmart.schemas import DIM_COUNTRY_SCHEMA, RAW_SCHEMA, STORED_RUN_LOG_SCHEMA, SUMMARY_SCHEMA, ddl
from feedmart.sources.storage import format_options, rebalanced
from feedmart.workspace import move_folder, path_exists, subfolders

#: The folder of a table that holds switched-in partitions: one folder for each load, named by its time.
LOADS = "_loads"


@dataclass(frozen=True)
class Tables:
    """Database, table names and the folder holding their data."""

    root: str
    database: str = "feedmart"
    raw: str = "raw_listings"
    dim_country: str = "dim_country"
    summary: str = "summary"
    run_log: str = "run_log"
    intake: str = "intake"
    raw_format: str = "parquet"

    def name(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"

    def location(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/{table}"

    @property
    def raw_table(self) -> str:
        return self.name(self.raw)

    @property
    def dim_table(self) -> str:
        return self.name(self.dim_country)

    @property
    def summary_table(self) -> str:
        return self.name(self.summary)

    @property
    def run_log_table(self) -> str:
        return self.name(self.run_log)


def create_table(
    spark: SparkSession,
    name: str,
    schema: StructType,
    fmt: str,
    location: str,
    partition_cols: Sequence[str] = (),
) -> None:
    """CREATE TABLE IF NOT EXISTS, with its data at `location`; existing partitions are registered.

    A table new to the catalog takes each partition from the last load that brought it.
    """
    known = spark.catalog.tableExists(name.replace("`", ""))
    parts = f" PARTITIONED BY ({', '.join(f'`{c}`' for c in partition_cols)})" if partition_cols else ""
    opts = format_options(fmt)
    options = (" OPTIONS (" + ", ".join(f"'{k}' = '{v}'" for k, v in opts.items()) + ")") if opts else ""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({ddl(schema)}) USING {fmt}{options}{parts} "
        f"LOCATION '{location}'"
    )
    if partition_cols and path_exists(spark, location):
        spark.catalog.recoverPartitions(name.replace("`", ""))
        if not known:
            _point_at(spark, name, _switched(spark, location, len(partition_cols)))


def ensure_tables(spark: SparkSession, tables: Tables) -> Tables:
    """Create the database and the raw, dimension, summary and run-log tables if absent."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{tables.database}`")
    create_table(
        spark, tables.raw_table, RAW_SCHEMA, tables.raw_format, tables.location(tables.raw), ["filedate"]
    )
    create_table(spark, tables.dim_table, DIM_COUNTRY_SCHEMA, "parquet", tables.location(tables.dim_country))
    create_table(
        spark,
        tables.summary_table,
        SUMMARY_SCHEMA,
        "orc",
        tables.location(tables.summary),
        ["p_filedate", "p_country_name"],
    )
    log = tables.location(tables.run_log)
    create_table(spark, tables.run_log_table, STORED_RUN_LOG_SCHEMA, "orc", log, ["logged_in"])
    return tables


@contextlib.contextmanager
def session_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Set a session configuration for the duration of a block, then restore it."""
    old = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if old is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, old)


def insert(
    df: DataFrame, table: str, mode: str = "append", partition_cols: Sequence[str] = (), balance: bool = True
) -> None:
    """Insert rows into a catalog table by column name order of the table.

    Rows are first gathered by `partition_cols`, unless `balance` is off as they already are.

    mode 'append' adds rows, 'dynamic' replaces the partitions present in `df`,
    'switch' does so without a moment in which one has no rows, and 'replace' replaces
    the whole table.
    """
    spark = df.sparkSession
    target_cols = spark.table(table).columns
    rows = df.select(*target_cols)
    if partition_cols and balance:
        rows = rebalanced(rows, partition_cols)
    if mode == "append":
        rows.write.insertInto(table)
        return
    if mode == "switch":
        _switch(rows, table, partition_cols)
        return
    if mode not in ("dynamic", "replace"):
        raise ValueError(f"mode must be append, dynamic, switch or replace, not {mode!r}")
    overwrite_mode = "dynamic" if mode == "dynamic" else "static"
    with session_setting(spark, "spark.sql.sources.partitionOverwriteMode", overwrite_mode):
        rows.write.insertInto(table, overwrite=True)


def _details(spark: SparkSession, table: str) -> dict[str, str]:
    """What the catalog says of a table, or of a partition, by name: Location, Provider and others."""
    return {r["col_name"]: r["data_type"] for r in spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()}


def _switch(rows: DataFrame, table: str, partition_cols: Sequence[str]) -> None:
    """Write the partitions of `rows` to a new folder, then point the catalog at them."""
    if not partition_cols:
        raise ValueError("only partitions can be switched: name the table's partition columns")
    spark = rows.sparkSession
    details = _details(spark, table)
    root, fmt = details["Location"], details["Provider"].lower()
    load = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    # a folder below LOADS is complete, as it gets there by a move
    new, final = f"{root}/_new-{load}", f"{root}/{LOADS}/{load}"
    rows.write.format(fmt).options(**format_options(fmt)).partitionBy(*partition_cols).save(new)
    move_folder(spark, new, final)
    _point_at(spark, table, _partitions(spark, final, len(partition_cols)))


def _partitions(spark: SparkSession, folder: str, levels: int) -> dict[str, str]:
    """The partitions written below a folder: `name=value/...` and where each is."""
    found = {"": folder}
    for _ in range(levels):
        below = [(spec, path) for spec, at in found.items() for path in subfolders(spark, at)]
        found = {f"{spec}/{name}".lstrip("/"): path for spec, path in below if "=" in (name := path.rsplit("/", 1)[1])}
    return found


def _switched(spark: SparkSession, location: str, levels: int) -> dict[str, str]:
    """Every partition that was ever switched in, with the folder of its last load."""
    found: dict[str, str] = {}
    for load in sorted(subfolders(spark, f"{location}/{LOADS}")):
        found |= _partitions(spark, load, levels)
    return found


def _quoted(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _spec(partition: str) -> str:
    """`name=value/...`, as folders are named, as the PARTITION clause of a statement."""
    pairs = [part.split("=", 1) for part in partition.split("/")]
    values = ["null" if v == "__HIVE_DEFAULT_PARTITION__" else _quoted(unquote(v)) for _, v in pairs]
    return "PARTITION (" + ", ".join(f"`{unquote(n)}` = {v}" for (n, _), v in zip(pairs, values, strict=True)) + ")"


def _point_at(spark: SparkSession, table: str, folders: dict[str, str]) -> None:
    """Make each partition read from its folder; new ones are added."""
    known = {r[0] for r in spark.sql(f"SHOW PARTITIONS {table}").collect()}
    new = [f"{_spec(p)} LOCATION {_quoted(at)}" for p, at in folders.items() if p not in known]
    if new:
        spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {' '.join(new)}")
    moved = [f"ALTER TABLE {table} {_spec(p)} SET LOCATION {_quoted(folders[p])}" for p in folders.keys() & known]
    # a statement moves one partition and mostly waits for the catalog
    with ThreadPoolExecutor(8) as pool:
        list(pool.map(spark.sql, moved))
    spark.catalog.refreshTable(table)


def unused_folders(spark: SparkSession, table: str, partition_cols: Sequence[str]) -> list[str]:
    """Partition folders whose rows were replaced by a switch; they can go once nobody reads them."""
    root = _details(spark, table)["Location"]
    last = _switched(spark, root, len(partition_cols))
    places = [root, *subfolders(spark, f"{root}/{LOADS}")]
    held = [(p, at) for place in places for p, at in _partitions(spark, place, len(partition_cols)).items()]
    return sorted(at for p, at in held if last.get(p, at) != at)


def dedupe_table(spark: SparkSession, table: str, partition_cols: Sequence[str] = ()) -> None:
    """Replace a stored table with its own distinct rows, in place.

    Partitions are switched one by one once all are written, so a job that stops at any time
    leaves each with its old rows or its distinct ones.
    """
    rows = spark.table(table)
    if partition_cols:
        insert(dedupe_for_write(rows, rows.groupBy(*partition_cols).count()), table, "switch", partition_cols, balance=False)
    else:
        insert(rows.distinct(), table, mode="replace")
