"""Stage status records: one tab-separated line per run, and the typed run-log row."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

STATUS_TIME_FORMAT = "yyyy/MM/dd-HH:mm:ss"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_one_cr(c: Column | str) -> Column:
    """The text without one trailing carriage return."""
    return F.regexp_replace(_col(c), r"\r\z", "")


def parse_status_time(c: Column | str) -> Column:
    """A `yyyy/MM/dd-HH:mm:ss` UTC time; 'NA' or any other text gives NULL, never an error."""
    c = _col(c)
    return F.when(
        c.rlike(r"^[0-9]{4}/[0-9]{2}/[0-9]{2}-[0-9]{2}:[0-9]{2}:[0-9]{2}$"),
        F.try_to_timestamp(F.concat(c, F.lit("Z")), F.lit(STATUS_TIME_FORMAT + "X")),
    )


def format_status_time(c: Column | str) -> Column:
    """A timestamp as `yyyy/MM/dd-HH:mm:ss` in UTC, whatever the session time zone."""
    utc = F.to_utc_timestamp(_col(c), F.current_timezone())
    return F.date_format(utc, STATUS_TIME_FORMAT)


def parse_status(line: Column | str) -> dict[str, Column]:
    """Typed run-log fields of a status line, split on tabs; missing fields are NULL."""
    parts = F.split(strip_one_cr(line), "\t")

    def field(i: int) -> Column:
        return F.try_element_at(parts, F.lit(i + 1))

    return {
        "job_id": field(0),
        "job_step": field(1),
        "job_start_time": parse_status_time(field(2)),
        "job_end_time": parse_status_time(field(3)),
        "job_status": field(4),
    }


def format_status(
    job_id: Column | str,
    job_step: Column | str,
    start: Column | str,
    end: Column | str,
    status: Column | str,
) -> Column:
    """The status line of a run-log row; a NULL end is 'NA', any other NULL is ''."""
    return F.concat_ws(
        "\t",
        F.coalesce(_col(job_id), F.lit("")),
        F.coalesce(_col(job_step), F.lit("")),
        F.coalesce(format_status_time(start), F.lit("")),
        F.coalesce(format_status_time(end), F.lit("NA")),
        F.coalesce(_col(status), F.lit("")),
    )
