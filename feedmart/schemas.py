"""Column lists and schemas shared by every stage."""

from __future__ import annotations

from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The 20 listing columns, in export order, with their types.
LISTING_FIELDS: list[tuple[str, str]] = [
    ("restaurant_id", "bigint"),
    ("restaurant_name", "string"),
    ("country_code", "int"),
    ("city", "string"),
    ("address", "string"),
    ("locality", "string"),
    ("locality_verbose", "string"),
    ("longitude", "string"),
    ("latitude", "string"),
    ("cuisines", "string"),
    ("average_cost_for_two", "int"),
    ("currency", "string"),
    ("has_table_booking", "int"),
    ("has_online_delivery", "int"),
    ("is_delivering_now", "int"),
    ("switch_to_order_menu", "int"),
    ("price_range", "int"),
    ("aggregate_rating", "string"),
    ("rating_text", "string"),
    ("votes", "string"),
]

LISTING_COLUMNS: list[str] = [name for name, _ in LISTING_FIELDS]
LISTING_TYPES: dict[str, str] = dict(LISTING_FIELDS)

# Text columns that the cleaning rules fill with 'NA'.
STRING_COLUMNS: list[str] = [n for n, t in LISTING_FIELDS if t == "string"]
# Integer columns (restaurant_id is a BIGINT, the others INT).
INTEGER_COLUMNS: list[str] = [n for n, t in LISTING_FIELDS if t != "string"]

# The raw table: 20 listing columns plus the file-date partition.
RAW_COLUMNS: list[str] = LISTING_COLUMNS + ["filedate"]
# Audit pair that the loader adds to every raw row.
LOAD_AUDIT_COLUMNS: list[str] = ["source_file", "loaded_at"]
# A listing row as the jobs keep it: raw columns plus how it was loaded.
LOADED_COLUMNS: list[str] = RAW_COLUMNS + LOAD_AUDIT_COLUMNS

DERIVED_COLUMNS: list[str] = ["m_rating_colour", "m_cuisines"]
SUMMARY_AUDIT_COLUMNS: list[str] = ["create_datetime", "user_id"]
SUMMARY_PARTITION_COLUMNS: list[str] = ["p_filedate", "p_country_name"]
# The 26-column summary layout, partition columns last.
SUMMARY_COLUMNS: list[str] = (
    LISTING_COLUMNS + DERIVED_COLUMNS + SUMMARY_AUDIT_COLUMNS + SUMMARY_PARTITION_COLUMNS
)
SUMMARY_CONTENT_COLUMNS: list[str] = [c for c in SUMMARY_COLUMNS if c not in SUMMARY_AUDIT_COLUMNS]

RUN_LOG_COLUMNS: list[str] = [
    "job_id",
    "job_step",
    "spark_submit_command",
    "job_start_time",
    "job_end_time",
    "job_status",
]

_SPARK_TYPES = {"bigint": LongType(), "int": IntegerType(), "string": StringType()}


def listing_schema(with_filedate: bool = False) -> StructType:
    fields = [StructField(n, _SPARK_TYPES[t]) for n, t in LISTING_FIELDS]
    if with_filedate:
        fields.append(StructField("filedate", IntegerType()))
    return StructType(fields)


RAW_SCHEMA = listing_schema(with_filedate=True)

DIM_COUNTRY_SCHEMA = StructType(
    [StructField("country_code", IntegerType()), StructField("country", StringType())]
)

SUMMARY_SCHEMA = StructType(
    [StructField(n, _SPARK_TYPES[t]) for n, t in LISTING_FIELDS]
    + [
        StructField("m_rating_colour", StringType()),
        StructField("m_cuisines", StringType()),
        StructField("create_datetime", TimestampType()),
        StructField("user_id", StringType()),
        StructField("p_filedate", IntegerType()),
        StructField("p_country_name", StringType()),
    ]
)

RUN_LOG_SCHEMA = StructType(
    [
        StructField("job_id", StringType()),
        StructField("job_step", StringType()),
        StructField("spark_submit_command", StringType()),
        StructField("job_start_time", TimestampType()),
        StructField("job_end_time", TimestampType()),
        StructField("job_status", StringType()),
    ]
)

#: As stored: by the month (yyyymm, UTC) in which a row was written.
STORED_RUN_LOG_SCHEMA = StructType([*RUN_LOG_SCHEMA.fields, StructField("logged_in", IntegerType())])


def ddl(schema: StructType) -> str:
    """Column list of a schema as SQL DDL text."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString().upper()}" for f in schema.fields)
