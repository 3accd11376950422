"""Ready-to-run jobs over a folder of delivered tables.

Each job takes the session and the folder holding the delivered tables
(`listing_rows`, `country_codes`, `feed_lines`, `export_lines`, `job_runs`,
`status_lines`, one Parquet dataset each) plus keyword parameters, runs one step or
report of the listing pipeline, and returns its result as a DataFrame. Jobs that
store tables write them to a new folder under the session's checkpoint folder and
return a DataFrame reading what they stored.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedmart.functions.audit import with_audit
from feedmart.functions.cleaning import fill_blanks, fill_nulls
from feedmart.functions.dates import due_date, export_filedate, source_filedate
from feedmart.functions.numbers import as_integer
from feedmart.functions.status import format_status
from feedmart.operators import corrections, event_logs, feed_schema, history, markets, reports, runlog
from feedmart.operators.dedupe import dedupe, dedupe_loads, dedupe_loads_for_write
from feedmart.operators.filters import drop_blank, for_country_name, for_filedate
from feedmart.operators.join import with_country
from feedmart.operators.summary import build_summary, project_summary, summary_for_write
from feedmart.plans.catalog import Tables, create_table, dedupe_table, ensure_tables, insert
from feedmart.plans.pipeline import RunConfig, load_countries, run_pipeline
from feedmart.plans.runs import (
    STEP_JSON_TO_CSV,
    STEP_LOAD_RAW,
    STEP_LOAD_SUMMARY,
    append_run_log,
    logged_run,
    status_rows,
)
from feedmart.plans.stages import delivered_to_raw, feed_to_export, load_summary, validate_filedate
from feedmart.schemas import (
    LOADED_COLUMNS,
    RAW_COLUMNS,
    RUN_LOG_COLUMNS,
    STRING_COLUMNS,
    SUMMARY_COLUMNS,
)
from feedmart.sources import export as exports
from feedmart.sources import feed
from feedmart.sources import tables as src
from feedmart.sources.storage import (
    export_by_date,
    read_dated_export,
    read_delimited,
    write_delimited,
    write_partitions,
)
from feedmart.streaming.snapshot import merge_snapshot, read_snapshot
from feedmart.workspace import scratch_path, unique_name

# Defaults that make repeated runs comparable: a fixed load time (UTC) and user.
LOAD_TIME = dt.datetime(2019, 7, 9, 1, 0, 0, tzinfo=dt.timezone.utc)
LATER_LOAD_TIME = dt.datetime(2019, 7, 10, 1, 0, 0, tzinfo=dt.timezone.utc)
LOAD_USER = "etl_user"
LATER_LOAD_USER = "etl_rerun"
RUN_DATE = 20190620
FILEDATE = 20190620
COUNTRY = "India"


def fresh_tables(spark: SparkSession, name: str) -> Tables:
    """A new database and table set under the checkpoint folder, for one job run."""
    return ensure_tables(spark, Tables(root=scratch_path(spark, name), database=unique_name(name)))


# ---------------------------------------------------------------- listing rows


def filter_filedate(spark: SparkSession, folder: str, filedate: int = FILEDATE) -> DataFrame:
    """Listing rows of one file date."""
    return for_filedate(src.listing_rows(spark, folder), validate_filedate(filedate))


def filter_country(spark: SparkSession, folder: str, country: str = COUNTRY) -> DataFrame:
    """Listing rows of one country, chosen by its exact dimension name, with that name."""
    dim = for_country_name(src.country_codes(spark, folder), country)
    return with_country(src.listing_rows(spark, folder), dim)


def drop_blank_cuisines(spark: SparkSession, folder: str) -> DataFrame:
    """Listing rows whose cuisines value has some non-whitespace text."""
    return drop_blank(src.listing_rows(spark, folder), "cuisines")


def country_join(spark: SparkSession, folder: str) -> DataFrame:
    """Listing rows with their dimension country name (inner join on country code)."""
    return with_country(src.listing_rows(spark, folder), src.country_codes(spark, folder))


def summary_projection(
    spark: SparkSession, folder: str, at: dt.datetime | str = LOAD_TIME, user: str = LOAD_USER
) -> DataFrame:
    """Country-joined rows in the 26-column summary layout, without cleaning."""
    return project_summary(country_join(spark, folder), at, user)


def distinct_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct raw-table rows (20 listing columns and filedate)."""
    return dedupe(src.listing_rows(spark, folder).select(*RAW_COLUMNS))


def dedupe_across_loads(spark: SparkSession, folder: str) -> DataFrame:
    """One row per raw content, keeping the earliest load time and its smallest source file."""
    rows = src.listing_rows(spark, folder).select(*LOADED_COLUMNS)
    return dedupe_loads(rows, ["loaded_at", "source_file"])


def fill_null_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Listing rows with NULL text replaced by 'NA'."""
    return fill_nulls(src.listing_rows(spark, folder), STRING_COLUMNS)


def fill_blank_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Listing rows with NULL, empty and whitespace-only text replaced by 'NA'."""
    return fill_blanks(src.listing_rows(spark, folder), STRING_COLUMNS)


def cuisine_class(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct cuisines text with its class (Indian or World Cuisines) and row count."""
    return reports.cuisine_classes(src.listing_rows(spark, folder))


def rating_colour(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct rating and rating-text pair with its colour band and row count."""
    return reports.rating_colours(src.listing_rows(spark, folder))


def rating_to_number(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct rating text with its numeric value."""
    return reports.rating_numbers(src.listing_rows(spark, folder))


def audit_columns(
    spark: SparkSession, folder: str, at: dt.datetime | str | None = None, user: str | None = None
) -> DataFrame:
    """Listing rows stamped with the load time (to the second) and the loading user."""
    return with_audit(src.listing_rows(spark, folder), at, user)


# ---------------------------------------------------------------- summary loads


def summary_rows(
    spark: SparkSession, folder: str, at: dt.datetime | str = LOAD_TIME, user: str = LOAD_USER
) -> DataFrame:
    """The historical summary as a plan, without storing it."""
    return build_summary(src.listing_rows(spark, folder), src.country_codes(spark, folder), "spec", at, user)


def _loaded_tables(spark: SparkSession, folder: str, name: str) -> Tables:
    """Fresh tables with the raw table and the dimension loaded from the delivered rows."""
    tables = fresh_tables(spark, name)
    rows = src.listing_rows(spark, folder).select(*RAW_COLUMNS)
    insert(rows, tables.raw_table, mode="dynamic", partition_cols=["filedate"])
    load_countries(src.country_codes(spark, folder), tables)
    return tables


def summary_historical_load(
    spark: SparkSession, folder: str, at: dt.datetime | str = LOAD_TIME, user: str = LOAD_USER
) -> DataFrame:
    """Stage three, historical mode: replace the whole ORC summary; the run is logged."""
    tables = fresh_tables(spark, "summary_historical")
    listings, dim = src.listing_rows(spark, folder), src.country_codes(spark, folder)
    with logged_run(spark, tables.run_log_table, STEP_LOAD_SUMMARY):
        return load_summary(spark, tables, at=at, user=user, raw=listings, dim=dim)


def summary_historical_as_coded(
    spark: SparkSession, folder: str, at: dt.datetime | str = LOAD_TIME, user: str = LOAD_USER
) -> DataFrame:
    """Stage three under the as-coded rules: append the rows (no cuisine filter, only
    NULLs filled), then rewrite the whole table as its distinct rows."""
    tables = fresh_tables(spark, "summary_as_coded")
    parts = ["p_filedate", "p_country_name"]
    rows = build_summary(
        src.listing_rows(spark, folder), src.country_codes(spark, folder), "as_coded", at, user,
        distinct=False,
    )
    with logged_run(spark, tables.run_log_table, STEP_LOAD_SUMMARY):
        insert(rows, tables.summary_table, mode="append", partition_cols=parts)
        dedupe_table(spark, tables.summary_table, parts)
    return spark.table(tables.summary_table)


def summary_manual_load(
    spark: SparkSession,
    folder: str,
    filedate: int = FILEDATE,
    country: str = COUNTRY,
    at: dt.datetime | str = LOAD_TIME,
    user: str = LOAD_USER,
) -> DataFrame:
    """Stage three, manual mode: rebuild only the (filedate, country) summary partition."""
    day = validate_filedate(filedate)
    tables = fresh_tables(spark, "summary_manual")
    listings, dim = src.listing_rows(spark, folder), src.country_codes(spark, folder)
    with logged_run(spark, tables.run_log_table, STEP_LOAD_SUMMARY):
        return load_summary(
            spark, tables, filedate=day, country=country, at=at, user=user, raw=listings, dim=dim
        )


def summary_repeat_load_dedupe(
    spark: SparkSession,
    folder: str,
    at: dt.datetime | str = LOAD_TIME,
    user: str = LOAD_USER,
    later_at: dt.datetime | str = LATER_LOAD_TIME,
    later_user: str = LATER_LOAD_USER,
) -> DataFrame:
    """Load the summary twice, then rewrite it in place keeping one row per content with
    the first load's audit values."""
    tables = fresh_tables(spark, "summary_repeat")
    raw, dim = src.listing_rows(spark, folder), src.country_codes(spark, folder)
    parts = ["p_filedate", "p_country_name"]
    for time, who in ((at, user), (later_at, later_user)):
        insert(summary_for_write(raw, dim, "spec", time, who), tables.summary_table, "append", parts, balance=False)
    stored = spark.table(tables.summary_table)
    first = dedupe_loads_for_write(stored, ["create_datetime", "user_id"], stored.groupBy(*parts).count())
    insert(first, tables.summary_table, "dynamic", parts, balance=False)
    return spark.table(tables.summary_table)


def orc_partitioned_sink(
    spark: SparkSession,
    folder: str,
    mode: str = "append",
    at: dt.datetime | str = LOAD_TIME,
    later_at: dt.datetime | str = LATER_LOAD_TIME,
    user: str = LOAD_USER,
) -> DataFrame:
    """Write one summary load, then a later one with `mode` ('append' or 'overwrite')."""
    if mode not in ("append", "overwrite"):
        raise ValueError(f"mode must be append or overwrite, not {mode!r}")
    path = scratch_path(spark, "summary_orc")
    parts = ["p_filedate", "p_country_name"]
    raw, dim = src.listing_rows(spark, folder), src.country_codes(spark, folder)
    for time, how in ((at, "append"), (later_at, mode)):
        write_partitions(summary_for_write(raw, dim, "spec", time, user), path, parts, "orc", how, balance=False)
    return spark.read.orc(path)


# ---------------------------------------------------------------- stored tables


def tsv_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Listing rows written as headerless TSV to a new folder and read back."""
    path = scratch_path(spark, "tsv")
    write_delimited(src.listing_rows(spark, folder).select(*RAW_COLUMNS), path)
    return read_delimited(spark, path)


def dated_export(spark: SparkSession, folder: str) -> DataFrame:
    """Listing rows published as one TSV export per file date, read back with their dates."""
    root = scratch_path(spark, "exports")
    export_by_date(src.listing_rows(spark, folder), root)
    return read_dated_export(spark, root)


def partition_load(spark: SparkSession, folder: str, filedate: int = FILEDATE) -> DataFrame:
    """Load every listing row into a date-partitioned table, then reload one date with the
    rows that did not come from re-sent files; the other dates stay untouched."""
    day = validate_filedate(filedate)
    tables = fresh_tables(spark, "partition_load")
    name = tables.name("listings")
    schema = src.listing_rows(spark, folder).select(*LOADED_COLUMNS).schema
    ordered = [c for c in LOADED_COLUMNS if c != "filedate"] + ["filedate"]
    create_table(spark, name, _reorder(schema, ordered), "parquet", tables.location("listings"), ["filedate"])
    rows = src.listing_rows(spark, folder).select(*ordered)
    insert(rows, name, mode="dynamic", partition_cols=["filedate"])
    batch = for_filedate(rows, day).where(~F.col("source_file").endswith("-resent.csv"))
    insert(batch, name, mode="switch", partition_cols=["filedate"])
    return spark.table(name).select(*LOADED_COLUMNS)


def _reorder(schema: StructType, names: list[str]) -> StructType:
    by_name = {f.name: f for f in schema.fields}
    return StructType([by_name[n] for n in names])


def table_rewrite(spark: SparkSession, folder: str) -> DataFrame:
    """Store the listing rows partitioned by filedate, then replace the table in place
    with its own distinct rows."""
    tables = fresh_tables(spark, "table_rewrite")
    name = tables.name("listings")
    ordered = [c for c in LOADED_COLUMNS if c != "filedate"] + ["filedate"]
    schema = _reorder(src.listing_rows(spark, folder).select(*LOADED_COLUMNS).schema, ordered)
    create_table(spark, name, schema, "parquet", tables.location("listings"), ["filedate"])
    insert(src.listing_rows(spark, folder).select(*ordered), name, mode="dynamic", partition_cols=["filedate"])
    dedupe_table(spark, name, ["filedate"])
    return spark.table(name).select(*LOADED_COLUMNS)


def country_dimension_load(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the country dimension table with the delivered rows, values unchanged."""
    tables = fresh_tables(spark, "dimension")
    return load_countries(src.country_codes(spark, folder), tables)


def catalog_table_setup(spark: SparkSession, folder: str) -> DataFrame:
    """Create the four tables (if absent) in a new database, load the raw table and the
    dimension from the delivered rows, and list each table with its location and size."""
    tables = _loaded_tables(spark, folder, "catalog")
    ensure_tables(spark, tables)
    described = []
    for role, name in (
        ("raw", tables.raw),
        ("dim_country", tables.dim_country),
        ("summary", tables.summary),
        ("run_log", tables.run_log),
    ):
        described.append(
            spark.table(tables.name(name))
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(
                F.lit(role).alias("role"),
                F.lit(tables.database).alias("database"),
                F.lit(name).alias("table_name"),
                F.lit(tables.location(name)).alias("location"),
                "rows",
            )
        )
    out = described[0]
    for d in described[1:]:
        out = out.unionByName(d)
    return out


# ---------------------------------------------------------------- run log


def status_record_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Typed run-log fields of each non-empty raw status line."""
    rows = status_rows(src.status_lines(spark, folder))
    return rows.select("line_id", "job_id", "job_step", "job_start_time", "job_end_time", "job_status")


def status_record_format(spark: SparkSession, folder: str) -> DataFrame:
    """Each run-log row rendered as a tab-separated status line."""
    runs = src.job_runs(spark, folder)
    line = format_status("job_id", "job_step", "job_start_time", "job_end_time", "job_status")
    return runs.select("job_id", line.alias("line"))


def run_log_append(spark: SparkSession, folder: str) -> DataFrame:
    """The run log after appending the parsed status lines; existing rows are untouched."""
    tables = fresh_tables(spark, "run_log")
    append_run_log(src.job_runs(spark, folder), tables.run_log_table)
    append_run_log(status_rows(src.status_lines(spark, folder)).select(*RUN_LOG_COLUMNS), tables.run_log_table)
    return spark.table(tables.run_log_table).select(*RUN_LOG_COLUMNS)


def latest_step_status(spark: SparkSession, folder: str) -> DataFrame:
    """Each step's latest logged status and the scheduler's next action."""
    return runlog.latest_status(src.job_runs(spark, folder))


def stuck_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Runs that logged RUNNING but never an end time."""
    return runlog.stuck_runs(src.job_runs(spark, folder))


def overlapping_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of runs of one step and cluster active at the same time."""
    return runlog.overlapping_runs(src.job_runs(spark, folder))


def run_duration_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Run counts and durations per step and final status."""
    return runlog.run_durations(src.job_runs(spark, folder))


# ---------------------------------------------------------------- reports


def unmatched_country_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows the country join would drop, per country code and file date."""
    return reports.unmatched_country_counts(src.listing_rows(spark, folder), src.country_codes(spark, folder))


def country_code_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Dimension codes that are NULL or listed more than once, with their names."""
    return reports.country_code_conflicts(src.country_codes(spark, folder))


def listing_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """NULL and blank counts of every listing column per file date."""
    return reports.null_profile(src.listing_rows(spark, folder))


def duplicate_load_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per file date: rows, distinct rows, rows from re-sent files and source files."""
    return reports.duplicate_report(src.listing_rows(spark, folder))


def conflicting_listing_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Restaurants with several versions on one file date, and the columns that differ."""
    return reports.conflicting_versions(src.listing_rows(spark, folder))


def file_load_lag(spark: SparkSession, folder: str) -> DataFrame:
    """How many whole days after its file date each delivered file was first loaded."""
    return reports.file_load_lag(src.listing_rows(spark, folder))


def load_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Per file date, rows at each step from the raw table to the summary."""
    listings, dim = src.listing_rows(spark, folder), src.country_codes(spark, folder)
    summary = build_summary(listings, dim, "spec", LOAD_TIME, LOAD_USER)
    return reports.load_reconciliation(listings, dim, summary)


def rating_text_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Rating texts that disagree with the band of their rating number."""
    return reports.rating_text_mismatch(src.listing_rows(spark, folder))


def summary_partition_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, restaurants and Indian rows per summary partition."""
    return reports.summary_partition_counts(summary_rows(spark, folder))


def summary_partition_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Day-over-day change per country in summary rows, restaurants and Indian share."""
    return reports.partition_drift(summary_rows(spark, folder))


def rating_colour_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Summary rows per file date, country and rating colour."""
    return reports.rating_colour_counts(summary_rows(spark, folder))


def cuisine_class_share(spark: SparkSession, folder: str) -> DataFrame:
    """Share of Indian-classified summary rows per country."""
    return reports.cuisine_class_share(summary_rows(spark, folder))


def approx_distinct_restaurants(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct restaurants per file date and country code."""
    return reports.approx_distinct_restaurants(src.listing_rows(spark, folder))


def approx_cost_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile of cost for two per currency."""
    return reports.approx_cost_quantiles(src.listing_rows(spark, folder))


def cuisine_market_report(spark: SparkSession, folder: str) -> DataFrame:
    """Restaurants, ratings, price level and online delivery per country, city and cuisine,
    with subtotals."""
    return markets.cuisine_market(src.listing_rows(spark, folder))


def city_cuisine_leaders(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The best-rated restaurants of every city for each cuisine."""
    return markets.cuisine_leaders(src.listing_rows(spark, folder), k)


def feed_schema_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Every field of the feed files at any depth, with its JSON types and how often they occur."""
    return feed_schema.schema_catalog(src.feed_lines(spark, folder))


def similar_restaurants(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """For every restaurant, the others of its city with the most similar cuisines."""
    return markets.similar_restaurants(src.listing_rows(spark, folder), k)


def late_file_alerts(spark: SparkSession, folder: str, max_days: int = 2) -> DataFrame:
    """Feed files that arrived too long after the file date they carry, with their source's record."""
    return reports.late_files(src.read_table(spark, folder, "landed_files"), max_days)


def loaded_value_audit(spark: SparkSession, folder: str, run_date: int = RUN_DATE) -> DataFrame:
    """Restaurants and values of the feed files and flat exports that the listing table lacks."""
    stages = {
        "feed": feed.feed_listings(src.feed_lines(spark, folder), validate_filedate(run_date)),
        "export": exports.loadable_rows(src.export_lines(spark, folder)),
    }
    return reports.value_audit(stages, src.listing_rows(spark, folder))


def execution_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Duration, executors, cores and driver memory of every run, from its Spark event log."""
    return event_logs.run_statistics(src.read_table(spark, folder, "event_logs"))


# ---------------------------------------------------------------- whole runs


def _run_config(spark: SparkSession, folder: str, name: str) -> RunConfig:
    """Settings of a daily run into fresh tables, with the delivered countries loaded."""
    tables, base = fresh_tables(spark, name), scratch_path(spark, name)
    load_countries(src.country_codes(spark, folder), tables)
    return RunConfig(
        landing=f"{base}/landing",
        export_root=f"{base}/exports",
        tables=tables,
        run_date=RUN_DATE,
        quarantine_path=f"{base}/quarantine",
        archive_path=f"{base}/archive",
        at=LOAD_TIME,
        user=LOAD_USER,
    )


def full_daily_run(spark: SparkSession, folder: str) -> DataFrame:
    """All three stages over the landed feed, each logged: exports, raw partitions, summary."""
    config = _run_config(spark, folder, "daily_run")
    return run_pipeline(spark, config, lines=src.feed_lines(spark, folder)).select(*SUMMARY_COLUMNS)


def manual_correction_run(
    spark: SparkSession, folder: str, filedate: int = 20190610, country: str = COUNTRY
) -> DataFrame:
    """Run everything on the files as first delivered, then, with the files as last delivered,
    reload the summary for one file date and country only."""
    config = _run_config(spark, folder, "correction_run")
    landed = src.read_table(spark, folder, "landed_files").where(F.col("file_name").endswith(".json"))
    run_pipeline(spark, config, lines=_delivered_lines(landed, F.min_by))
    later = replace(config, filedate=validate_filedate(filedate), country=country, retake=True, at=LATER_LOAD_TIME)
    run_pipeline(spark, later, lines=_delivered_lines(landed, F.max_by))
    return spark.table(config.tables.summary_table).select(*SUMMARY_COLUMNS)


def manual_load_plan(spark: SparkSession, folder: str, run_date: int = 20190709) -> DataFrame:
    """File dates and countries to load again in manual mode after files were delivered again."""
    landed = src.read_table(spark, folder, "landed_files")
    return corrections.manual_load_plan(landed, src.country_codes(spark, folder), validate_filedate(run_date))


def daily_new_file_runs(spark: SparkSession, folder: str, user: str = LOAD_USER, run_hour: int = 1) -> DataFrame:
    """The summary after daily runs over all deliveries, each run taking what arrived since the last.

    The days are caught up on in one run, which leaves the tables as runs on each day would.
    """
    landed = src.read_table(spark, folder, "landed_files")
    last = landed.agg(F.max(due_date("arrived_at", run_hour))).first()[0]
    config = replace(_run_config(spark, folder, "daily_runs"), run_date=last or RUN_DATE, run_hour=run_hour, at=None, user=user)
    files = landed.where(F.col("file_name").rlike(r"\.(json|csv)\z")).select(
        "source",
        "file_name",
        "arrived_at",
        F.col("landing_id").cast("long").alias("delivery"),
        F.col("content").cast("string").alias("value"),
    )
    return run_pipeline(spark, config, lines=feed.files_to_lines(files, keep=("source", "delivery"))).select(*SUMMARY_COLUMNS)


def _delivered_lines(landed: DataFrame, pick) -> DataFrame:
    """Lines of one delivery per source and file name: the first (`min_by`) or last (`max_by`)."""
    chosen = landed.groupBy("source", "file_name").agg(
        pick(F.struct("arrived_at", "content"), F.struct("arrived_at", "landing_id")).alias("d")
    )
    return feed.files_to_lines(
        chosen.select("source", "file_name", "d.arrived_at", F.col("d.content").cast("string").alias("value")),
        keep=("source",),
    )


# ---------------------------------------------------------------- restaurant history


def restaurant_latest_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the listing rows into a new snapshot table keyed by restaurant_id."""
    path = scratch_path(spark, "snapshot")
    merge_snapshot(spark, src.listing_rows(spark, folder), path)
    return read_snapshot(spark, path)


def restaurant_change_history(spark: SparkSession, folder: str) -> DataFrame:
    """Versions of each restaurant's tracked attributes across file dates."""
    return history.change_history(src.listing_rows(spark, folder))


def restaurant_presence(spark: SparkSession, folder: str) -> DataFrame:
    """First and last file date, dates listed, rows and first load per restaurant."""
    return history.presence(src.listing_rows(spark, folder))


# ---------------------------------------------------------------- feed files


def json_scan(
    spark: SparkSession, folder: str, file_name: str = "file1.json", multi_line: bool = False
) -> DataFrame:
    """Pages of one landed feed file, line by line or as one multi-line document."""
    lines = feed.only_json_files(src.feed_lines(spark, folder)).where(F.col("file_name") == F.lit(file_name))
    if multi_line:
        lines = feed.as_documents(lines)
    pages = feed.explode_pages(feed.with_pages(lines))
    p = F.col("page")
    return pages.select(
        "line_no",
        F.col("page_index").cast("int").alias("page_index"),
        as_integer(p.getField("results_found")).alias("results_found"),
        as_integer(p.getField("results_start")).alias("results_start"),
        as_integer(p.getField("results_shown")).alias("results_shown"),
        F.when(p.getField("restaurants").isNotNull(), F.size(p.getField("restaurants")))
        .cast("int")
        .alias("restaurant_count"),
    )


def json_folder_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Every page of every .json file, with its file, line and position in the line."""
    pages = feed.explode_pages(feed.with_pages(feed.only_json_files(src.feed_lines(spark, folder))))
    rest = F.col("page.restaurants")
    return pages.select(
        "file_name",
        "line_no",
        F.col("page_index").cast("int").alias("page_index"),
        F.when(rest.isNotNull(), F.size(rest)).cast("int").alias("restaurant_count"),
    )


def explode_restaurants(spark: SparkSession, folder: str) -> DataFrame:
    """One row per restaurant element of every page."""
    records = feed.feed_records(src.feed_lines(spark, folder))
    restaurant_id, restaurant_name, *_ = feed.flatten_columns("restaurant")
    return records.select(
        "file_name",
        "line_no",
        F.col("page_index").cast("int").alias("page_index"),
        F.col("position").cast("int").alias("position"),
        restaurant_id,
        restaurant_name,
    )


def flatten_fields(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 typed listing fields of every restaurant element, keyed by its position."""
    records = feed.feed_records(src.feed_lines(spark, folder))
    return records.select(
        "file_name",
        "line_no",
        F.col("page_index").cast("int").alias("page_index"),
        F.col("position").cast("int").alias("position"),
        *feed.flatten_columns("restaurant"),
    )


def feed_file_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per .json file: lines, pages, restaurants, empty pages and lines giving no page."""
    parsed = feed.with_pages(feed.only_json_files(src.feed_lines(spark, folder)))
    pages = F.col("pages")
    n_pages = F.when(pages.isNotNull(), F.size(pages)).otherwise(0)
    sizes = F.transform(pages, lambda p: F.coalesce(F.size(p.getField("restaurants")), F.lit(0)))
    empties = F.transform(
        pages, lambda p: F.when(F.coalesce(F.size(p.getField("restaurants")), F.lit(0)) <= 0, 1).otherwise(0)
    )
    per_line = parsed.select(
        "file_name",
        "arrived_at",
        F.when(pages.isNotNull(), n_pages).otherwise(0).alias("_pages"),
        F.coalesce(F.aggregate(sizes, F.lit(0), lambda a, x: a + F.greatest(x, F.lit(0))), F.lit(0)).alias("_rest"),
        F.coalesce(F.aggregate(empties, F.lit(0), lambda a, x: a + x), F.lit(0)).alias("_empty"),
        F.when(n_pages == 0, 1).otherwise(0).alias("_rejected"),
    )
    return per_line.groupBy("file_name").agg(
        F.min("arrived_at").alias("arrived_at"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("_pages").cast("bigint").alias("pages"),
        F.sum("_rest").cast("bigint").alias("restaurants"),
        F.sum("_empty").cast("bigint").alias("empty_pages"),
        F.sum("_rejected").cast("bigint").alias("rejected_lines"),
    )


def feed_page_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Pages delivered more than once, within or across feed files.

    A page is identified by its content as the pipeline reads it (page counters and every
    restaurant's parsed fields); each extra copy adds the same listing rows again. Pages
    are grouped by a SHA-256 digest of that content, so the shuffle carries a short key.
    """
    pages = feed.explode_pages(feed.with_pages(feed.only_json_files(src.feed_lines(spark, folder))))
    listings = F.transform(
        "page.restaurants",
        lambda e: F.struct(*feed.flatten_columns(F.try_variant_get(e, "$.restaurant", "variant"))),
    )
    content = F.struct("page.results_found", "page.results_start", "page.results_shown", listings.alias("listings"))
    keyed = pages.select(
        F.sha2(F.to_json(content), 256).alias("page_key"),
        "file_name",
        "line_no",
        F.col("page_index").cast("int").alias("page_index"),
        feed.restaurant_count("page").alias("restaurant_count"),
    )
    first = F.min(F.struct("file_name", "line_no", "page_index"))
    return (
        keyed.groupBy("page_key")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct("file_name").alias("files"),
            first.alias("_first"),
            F.max("restaurant_count").alias("restaurant_count"),
        )
        .where(F.col("copies") > 1)
        .select(
            "page_key",
            "copies",
            "files",
            F.col("_first.file_name").alias("first_file"),
            F.col("_first.line_no").alias("first_line"),
            "restaurant_count",
        )
    )


def feed_line_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of .json files that give no page, with the reason; stored with their full text."""
    path = scratch_path(spark, "quarantine")
    feed.rejected_lines(src.feed_lines(spark, folder)).write.parquet(path)
    stored = spark.read.parquet(path)
    return stored.select(
        "file_name", "line_no", "reason", F.length("body").cast("int").alias("body_chars")
    )


def quarantine_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined feed lines per arrival day (UTC) and reason, with the files involved,
    to see whether a source starts sending broken files."""
    rejected = feed.rejected_lines(src.feed_lines(spark, folder))
    day = F.to_date(F.to_utc_timestamp("arrived_at", F.current_timezone()))
    return rejected.groupBy(day.alias("arrival_date"), "reason").agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("file_name").alias("files")
    )


def source_health(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed source and arrival day (UTC): files, lines, pages, restaurants and lines
    giving no page. The source is the token in dump_<source>_<n>.json; the fixed-name
    files (file1.json ...) form the source 'named'."""
    parsed = feed.with_pages(feed.only_json_files(src.feed_lines(spark, folder)))
    token = F.regexp_extract("file_name", r"^dump_([^_]+)_", 1)
    pages = F.col("pages")
    n_pages = F.when(pages.isNotNull(), F.size(pages)).otherwise(0)
    sizes = F.transform(pages, lambda p: F.coalesce(F.size(p.getField("restaurants")), F.lit(0)))
    restaurants = F.coalesce(F.aggregate(sizes, F.lit(0), lambda a, x: a + F.greatest(x, F.lit(0))), F.lit(0))
    per_line = parsed.select(
        F.when(token != "", token).otherwise(F.lit("named")).alias("source"),
        F.to_date(F.to_utc_timestamp("arrived_at", F.current_timezone())).alias("arrival_date"),
        "file_name",
        n_pages.alias("_pages"),
        restaurants.alias("_rest"),
        F.when(n_pages == 0, 1).otherwise(0).alias("_rejected"),
    )
    return per_line.groupBy("source", "arrival_date").agg(
        F.count_distinct("file_name").alias("files"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("_pages").cast("bigint").alias("pages"),
        F.sum("_rest").cast("bigint").alias("restaurants"),
        F.sum("_rejected").cast("bigint").alias("rejected_lines"),
    )


def feed_key_spelling_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per .json file: restaurant records, key spellings of the order-menu flag, and records
    missing cuisines or a country id."""
    records = feed.feed_records(src.feed_lines(spark, folder))
    keys = feed.restaurant_keys("restaurant")
    records = records.select("file_name", keys.alias("r")).where(F.col("r").isNotNull())
    country = F.try_variant_get(F.try_element_at("r", F.lit("location")), "$.country_id", "string")

    def count_if(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")

    return records.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("records"),
        count_if(F.map_contains_key("r", "switch_to_order_menu")).alias("lower_key"),
        count_if(F.map_contains_key("r", "Switch_to_order_menu")).alias("upper_key"),
        count_if(F.try_variant_get(F.try_element_at("r", F.lit("cuisines")), "$", "string").isNull()).alias("no_cuisines"),
        count_if(country.isNull()).alias("no_country"),
    )


def filedate_from_source(spark: SparkSession, folder: str, run_date: int = RUN_DATE) -> DataFrame:
    """Each landed file name with its file date (named files, else the run date)."""
    names = src.feed_lines(spark, folder).select("file_name").distinct()
    return names.select("file_name", source_filedate("file_name", validate_filedate(run_date)).alias("filedate"))


def feed_to_flat_export(spark: SparkSession, folder: str, run_date: int = RUN_DATE) -> DataFrame:
    """Stage one: flat listing rows of the landed feed; one TSV export per file date is
    published, rejected lines quarantined and processed lines archived; the run is logged."""
    day = validate_filedate(run_date)
    tables = fresh_tables(spark, "stage_one")
    root = scratch_path(spark, "stage_one")
    with logged_run(spark, tables.run_log_table, STEP_JSON_TO_CSV):
        rows = feed_to_export(
            src.feed_lines(spark, folder),
            day,
            f"{root}/exports",
            f"{root}/parsed",
            quarantine_path=f"{root}/quarantine",
            archive_path=f"{root}/archive",
        )
    return rows


def feed_restaurants_by_date(spark: SparkSession, folder: str, run_date: int = RUN_DATE) -> DataFrame:
    """Flattened feed rows and distinct restaurants per assigned file date and country code."""
    rows = feed.feed_listings(src.feed_lines(spark, folder), validate_filedate(run_date))
    return rows.groupBy("filedate", "country_code").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("restaurant_id").alias("restaurants")
    )


# ---------------------------------------------------------------- export files


def raw_table_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Every non-empty export line typed as the raw table, with file name, line and date."""
    return exports.scan_exports(src.export_lines(spark, folder))


def export_file_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Per export file: date validity and counts of empty, header, short, long, bad lines."""
    return exports.validate_exports(src.export_lines(spark, folder))


def filedate_from_export(spark: SparkSession, folder: str) -> DataFrame:
    """Each export file name with the date read from it."""
    names = src.export_lines(spark, folder).select("file_name").distinct()
    return names.select("file_name", export_filedate("file_name").alias("filedate"))


def export_to_raw_load(spark: SparkSession, folder: str) -> DataFrame:
    """Stage two: delivered exports into date partitions of a new raw table; the run is logged."""
    tables = fresh_tables(spark, "stage_two")
    with logged_run(spark, tables.run_log_table, STEP_LOAD_RAW):
        delivered_to_raw(src.export_lines(spark, folder), tables)
    return spark.table(tables.raw_table)

