"""Jobs give the same results whatever the session's time zone and ANSI setting."""

from __future__ import annotations

import pytest

from feedmart import jobs

SENSITIVE = [
    "status_record_format",
    "status_record_parse",
    "file_load_lag",
    "quarantine_trend",
    "feed_file_stats",
    "rating_to_number",
    "rating_colour",
    "raw_table_scan",
    "latest_step_status",
    "run_duration_stats",
]


def _rows(spark, name, folder):
    return sorted(map(repr, (tuple(r) for r in getattr(jobs, name)(spark, folder).collect())))


@pytest.mark.parametrize("key,values", [
    ("spark.sql.session.timeZone", ("UTC", "America/Los_Angeles")),
    ("spark.sql.ansi.enabled", ("true", "false")),
])
def test_results_do_not_depend_on_session_settings(spark, small, key, values):
    old = spark.conf.get(key)
    try:
        results = []
        for v in values:
            spark.conf.set(key, v)
            results.append({n: _rows(spark, n, small) for n in SENSITIVE})
        assert results[0] == results[1]
    finally:
        spark.conf.set(key, old)
