"""Landed JSON feed files: lines, pages and restaurant records.

A feed file holds pages of restaurants. In line mode, a line that parses whole as a
JSON object is one page, and a line holding an array of objects is one page per element;
any other line (cut off, empty, a fragment of a pretty-printed file) gives no page and is
set aside with a reason. In multi-line mode a whole file is one JSON document.

Each line is parsed once, into a VARIANT value, from which fields are then taken by path. So
quoted and bare numbers read alike, nothing raises, and one odd element does not take its
page along. Spark's JSON parser stops after the first value of its input; wrapping each
line in brackets makes text after that value count, so only lines that parse whole are
accepted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedmart.functions.dates import source_filedate
from feedmart.functions.numbers import as_integer
from feedmart.workspace import stored

OBJECT = "map<string, variant>"
ARRAY = "array<variant>"
# A number written with an exponent, or a whole number with a fraction, as VARIANT prints it.
LONG_NUMBER = r"^-?[0-9]+\.([0-9]+E-?[0-9]+|0)\z"

LINE_KEY = ["file_name", "line_no"]
PAGE_KEY = LINE_KEY + ["page_index"]
RECORD_KEY = PAGE_KEY + ["position"]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def only_json_files(lines: DataFrame, name: str = "file_name") -> DataFrame:
    """Lines of files whose name ends in `.json` (case-sensitive); other files are skipped."""
    return lines.where(F.col(name).endswith(".json"))


def json_value(body: Column) -> Column:
    """The line's only JSON value as VARIANT; NULL when the line is not exactly one value."""
    values = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), body, F.lit("]"))), "$", ARRAY)
    # filtered inside an array of one, so that the plan names, and runs, the parse only once
    alone = F.filter(F.array(values), lambda v: F.size(v) == 1)
    return F.get(F.get(alone, 0), 0)


def _page(page: Column) -> Column:
    """The fields that jobs use of a page."""
    names = ("results_found", "results_start", "results_shown")
    return F.struct(
        *[F.try_variant_get(page, f"$.{n}", "string").alias(n) for n in names],
        F.try_variant_get(page, "$.restaurants", ARRAY).alias("restaurants"),
    )


def with_pages(lines: DataFrame, body: str = "body") -> DataFrame:
    """Add `pages`: the line's pages, or NULL when the line is not a page or an array of pages.

    A page is a struct of its three counters, as text, and its restaurants, each a VARIANT.
    `value` holds the whole parsed line, NULL when it is not exactly one JSON value.
    """
    staged = lines.withColumn("value", json_value(F.col(body)))
    several = F.try_variant_get("value", "$", ARRAY)
    alone = F.try_variant_get("value", "$", OBJECT).isNotNull()
    staged = staged.withColumn("_pages", F.when(alone, F.array("value")).otherwise(several))
    objects = F.forall("_pages", lambda p: F.try_variant_get(p, "$", OBJECT).isNotNull())
    return staged.withColumn("pages", F.when(objects, F.transform("_pages", _page))).drop("_pages")


def rejection_reason(body: Column | str, value: Column | str = "value") -> Column:
    """Why a line gives no page: 'empty', 'not_a_page' (valid JSON of another shape) or 'malformed'."""
    return (
        F.when(~F.coalesce(_col(body).rlike(r"\S"), F.lit(False)), F.lit("empty"))
        .when(_col(value).isNotNull(), F.lit("not_a_page"))
        .otherwise(F.lit("malformed"))
    )


def explode_pages(lines_with_pages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per page: file_name, line_no, page_index (0-based within the line), page.

    The outer explode, filtered afterwards, keeps Spark from parsing the line a second time
    only to learn whether it has pages.
    """
    pages = lines_with_pages.select(*LINE_KEY, *keep, F.posexplode_outer("pages").alias("page_index", "page"))
    return pages.where(F.col("page_index").isNotNull())


def restaurant_count(page: Column | str = "page") -> Column:
    """Length of the page's restaurants array; 0 for [], NULL when missing or NULL."""
    rest = _col(page).getField("restaurants")
    return F.when(rest.isNotNull(), F.size(rest)).cast("int")


def explode_restaurants(pages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per element of every page's restaurants array (none for missing, NULL or [])."""
    elements = pages.select(
        *PAGE_KEY, *keep, F.posexplode_outer(F.col("page.restaurants")).alias("position", "element")
    )
    restaurant = F.try_variant_get("element", "$.restaurant", "variant").alias("restaurant")
    return elements.where(F.col("position").isNotNull()).select(*RECORD_KEY, *keep, restaurant)


def restaurant_keys(restaurant: Column | str = "restaurant") -> Column:
    """The restaurant object as a map; NULL when it is missing or not an object."""
    return F.try_variant_get(_col(restaurant), "$", OBJECT)


def _text(restaurant: Column, path: str) -> Column:
    return F.try_variant_get(restaurant, f"$.{path}", "string")


def _number_text(restaurant: Column, path: str) -> Column:
    """As `_text`, with bare numbers in shortest decimal form, never with an exponent."""
    text = _text(restaurant, path)
    bare = F.schema_of_variant(F.try_variant_get(restaurant, f"$.{path}", "variant")) == "DOUBLE"
    plain = F.regexp_replace(text.try_cast("decimal(38,18)").cast("string"), r"\.?0+\z", "")
    return F.when(text.rlike(LONG_NUMBER) & bare, F.coalesce(plain, text)).otherwise(text)


def _int(c: Column, type_name: str = "int") -> Column:
    return as_integer(c, type_name)


def flatten_columns(restaurant: Column | str = "restaurant") -> list[Column]:
    """The 20 typed listing columns of a restaurant record, in export order.

    Integer fields accept bare or quoted integers, other text gives NULL. Text fields keep
    string values as decoded and render bare numbers in shortest decimal form.
    """
    r = _col(restaurant)
    switch = F.coalesce(_int(_text(r, "switch_to_order_menu")), _int(_text(r, "Switch_to_order_menu")))
    return [
        _int(_text(r, "R.res_id"), "bigint").alias("restaurant_id"),
        _text(r, "name").alias("restaurant_name"),
        _int(_text(r, "location.country_id")).alias("country_code"),
        _text(r, "location.city").alias("city"),
        _text(r, "location.address").alias("address"),
        _text(r, "location.locality").alias("locality"),
        _text(r, "location.locality_verbose").alias("locality_verbose"),
        _number_text(r, "location.longitude").alias("longitude"),
        _number_text(r, "location.latitude").alias("latitude"),
        _text(r, "cuisines").alias("cuisines"),
        _int(_text(r, "average_cost_for_two")).alias("average_cost_for_two"),
        _text(r, "currency").alias("currency"),
        _int(_text(r, "has_table_booking")).alias("has_table_booking"),
        _int(_text(r, "has_online_delivery")).alias("has_online_delivery"),
        _int(_text(r, "is_delivering_now")).alias("is_delivering_now"),
        switch.alias("switch_to_order_menu"),
        _int(_text(r, "price_range")).alias("price_range"),
        _number_text(r, "user_rating.aggregate_rating").alias("aggregate_rating"),
        _text(r, "user_rating.rating_text").alias("rating_text"),
        _number_text(r, "user_rating.votes").alias("votes"),
    ]


def flatten(records: DataFrame, keep: tuple[str, ...] = RECORD_KEY) -> DataFrame:
    """Select and type the 20 listing fields of each restaurant record."""
    return records.select(*keep, *flatten_columns("restaurant"))


def feed_records(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Restaurant records of the .json lines: keys, `keep` columns and the `restaurant` object."""
    return explode_restaurants(
        explode_pages(with_pages(only_json_files(lines)), keep=keep), keep=keep
    )


def feed_listings(lines: DataFrame, run_date: int, keep: tuple[str, ...] = ()) -> DataFrame:
    """Flat listing rows of the .json lines with their file date and source file name.

    Repeated pages give repeated rows; elements without a restaurant give all-NULL rows.
    """
    records = feed_records(lines, keep=keep)
    return records.select(
        *flatten_columns("restaurant"),
        source_filedate("file_name", run_date).alias("filedate"),
        "file_name",
        *keep,
    )


def parse_feed(lines: DataFrame, run_date: int | Column, keep: tuple[str, ...] = ()) -> DataFrame:
    """One parse of the .json lines giving both flat listing rows and rejected lines.

    kind is 'listing' for a restaurant element (20 listing columns, filedate, file_name,
    line_no) and 'rejected' for a line that gives no page (file_name, line_no, reason and
    the line's text). The text is carried only for rejected lines, so a long array line is
    not copied once per restaurant. `run_date` may be a column of `keep`.
    """
    parsed = with_pages(only_json_files(lines))
    reason = F.when(F.col("pages").isNull(), rejection_reason("body"))
    pages = parsed.select(
        "file_name",
        "line_no",
        *keep,
        reason.alias("reason"),
        F.when(F.col("pages").isNull(), F.col("body")).alias("body"),
        F.posexplode_outer("pages").alias("page_index", "page"),
    ).where(F.col("reason").isNotNull() | F.col("page_index").isNotNull())
    records = pages.select(
        "file_name",
        "line_no",
        *keep,
        "reason",
        "body",
        F.posexplode_outer("page.restaurants").alias("position", "element"),
    ).where(F.col("reason").isNotNull() | F.col("position").isNotNull())
    restaurant = F.try_variant_get("element", "$.restaurant", "variant")
    return records.select(
        F.when(F.col("reason").isNull(), F.lit("listing")).otherwise(F.lit("rejected")).alias("kind"),
        *flatten_columns(restaurant),
        source_filedate("file_name", run_date).alias("filedate"),
        "file_name",
        "line_no",
        *keep,
        "reason",
        "body",
    )


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Lines of .json files that give no page, with the reason and their full text."""
    parsed = with_pages(only_json_files(lines))
    return parsed.where(F.col("pages").isNull()).select(*lines.columns, rejection_reason("body").alias("reason"))


def as_documents(lines: DataFrame) -> DataFrame:
    """Each file's lines joined by newlines in line order: one row per file, line_no 1.

    A multi-line document is parsed as a whole, so one file is one task's work.
    """
    ordered = F.sort_array(F.collect_list(F.struct("line_no", "body")))
    return lines.groupBy("file_name").agg(
        F.array_join(F.transform(ordered, lambda x: x.getField("body")), "\n").alias("body")
    ).select("file_name", F.lit(1).alias("line_no"), "body")


def read_lines(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """Numbered lines of the files of a folder and its subfolders: source, file_name, line_no, arrived_at, body.

    `source` is the folder that holds the file. Spark splits large files over several tasks,
    each of which counts the lines of its part; a line's number is its place there after the
    lines of all earlier parts. Lines end at line feeds; an empty file has none. What is
    read is kept in the scratch folder first, so that counts and lines come from one scan.
    """
    parts = ["path", "part"]
    lines = (
        spark.read.format("text")
        .option("lineSep", "\n")
        .option("pathGlobFilter", pattern)
        .option("recursiveFileLookup", "true")
        .load(folder)
        .select(
            F.col("_metadata.file_path").alias("path"),
            F.col("_metadata.file_block_start").alias("part"),
            F.col("_metadata.file_name").alias("file_name"),
            F.col("_metadata.file_modification_time").alias("arrived_at"),
            F.monotonically_increasing_id().alias("place"),
            F.col("value").alias("body"),
        )
    )
    lines = stored(lines, "lines")
    counts = lines.groupBy(*parts).agg(F.min("place").alias("first"), F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("path").orderBy("part")) - F.col("n")
    numbered = lines.join(counts.select(*parts, (before - F.col("first") + 1).alias("before")), parts)
    return numbered.select(
        F.regexp_extract("path", "([^/]*)/[^/]*$", 1).alias("source"),
        "file_name",
        (F.col("place") + F.col("before")).cast("int").alias("line_no"),
        "arrived_at",
        "body",
    )


def read_feed_lines(spark: SparkSession, folder: str, pattern: str = "*.json") -> DataFrame:
    """Feed files of a landing folder as lines: file_name, line_no, arrived_at, body."""
    return read_lines(spark, folder, pattern).drop("source")


def files_to_lines(files: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Split whole-file text (`value`) into numbered lines; a final newline ends the last line."""
    text = F.regexp_replace(F.col("value"), r"\n\z", "")
    return files.select(
        *keep,
        "file_name",
        "arrived_at",
        F.posexplode(F.split(text, "\n")).alias("pos", "body"),
    ).select(*keep, "file_name", (F.col("pos") + 1).cast("int").alias("line_no"), "arrived_at", "body")


def read_feed(spark: SparkSession, path: str, multi_line: bool = False, pattern: str = "*.json") -> DataFrame:
    """Pages of the JSON feed files at `path`: file_name, line_no, page_index, page.

    Line mode takes each line as a page or an array of pages; multi-line mode takes each
    file as one document (line_no 1).
    """
    lines = read_feed_lines(spark, path, pattern)
    if multi_line:
        lines = as_documents(lines)
    return explode_pages(with_pages(lines))


def read_feed_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Pages of every .json file of a landing folder in one scan; other files are skipped."""
    return read_feed(spark, folder, multi_line=False, pattern="*.json")
