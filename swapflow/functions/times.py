"""Time literals and buckets, always in UTC."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_datetime(value) -> dt.datetime:
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    elif isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return value


def ts(value) -> Column:
    """A UTC timestamp literal from a datetime, a date or an ISO string."""
    return F.lit(to_datetime(value)).cast("timestamp")


def seconds_ago(as_of, seconds: int) -> Column:
    return ts(as_of) - F.make_interval(secs=F.lit(seconds))
