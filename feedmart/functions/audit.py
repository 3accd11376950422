"""Audit columns stamped on every summary row."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def load_time(at: dt.datetime | str | None = None) -> Column:
    """The load time truncated to the second; the current time when `at` is None."""
    ts = F.current_timestamp() if at is None else F.lit(at).cast("timestamp")
    return F.date_trunc("second", ts)


def load_user(user: str | None = None) -> Column:
    """The loading user; the session user when `user` is None."""
    return F.current_user() if user is None else F.lit(user)


def with_audit(
    df: DataFrame, at: dt.datetime | str | None = None, user: str | None = None
) -> DataFrame:
    """Add `create_datetime` (to the second) and `user_id`; one pair for every row of a call."""
    return df.withColumns({"create_datetime": load_time(at), "user_id": load_user(user)})
