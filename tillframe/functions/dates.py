"""Date and time helpers that do not depend on the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_SECONDS_PER_DAY = 86400


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session zone is."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(ts) / F.lit(_SECONDS_PER_DAY)).cast("int"))


def month_label(d: Column) -> Column:
    """``YYYY-MM`` of a date column."""
    return F.date_format(d, "yyyy-MM")


def utc_timestamp(value: str | dt.datetime | dt.date) -> Column:
    """A timestamp literal for a UTC wall-clock time such as ``2022-07-01 00:00:00``."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    elif not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    seconds = value.timestamp()
    return F.timestamp_micros(F.lit(int(round(seconds * 1_000_000))))


def age_years(birth: Column, as_of: Column) -> Column:
    """Calendar-year boundaries crossed between birth and ``as_of``.

    Someone born 2000-12-31 is 1 on 2001-01-01; this is the year difference,
    not the completed-years age.
    """
    return F.year(as_of) - F.year(birth)
