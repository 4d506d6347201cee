"""UTC calendar helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vitrine.functions.text import col_

_DAY = 86400


def utc_day(ts: Column | str) -> Column:
    """UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(col_(ts)) / _DAY).cast("int"))


def utc_day_start(ts: Column | str) -> Column:
    """00:00 UTC of the instant's day, as a timestamp."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(col_(ts)) / _DAY) * _DAY)


def utc_hour_start(ts: Column | str) -> Column:
    """Start of the instant's UTC clock hour."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(col_(ts)) / 3600) * 3600)
