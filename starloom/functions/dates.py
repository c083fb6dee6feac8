"""Date and time expressions. Timestamps are read and printed in UTC."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.functions._util import col

SAS_EPOCH = _dt.date(1960, 1, 1)
# Day offsets from the SAS epoch that still land in years 1-9999.
SAS_MIN_DAYS = (_dt.date(1, 1, 1) - SAS_EPOCH).days
SAS_MAX_DAYS = (_dt.date(9999, 12, 31) - SAS_EPOCH).days


def epoch_ms_to_timestamp(c) -> Column:
    """Epoch milliseconds to a timestamp, milliseconds kept."""
    return F.timestamp_millis(col(c))


def epoch_ms_to_whole_second(c) -> Column:
    """Epoch milliseconds to a timestamp cut down to the whole second."""
    return F.timestamp_seconds(F.floor(col(c) / F.lit(1000)))


def utc_day(ms) -> Column:
    """UTC calendar date of epoch milliseconds."""
    return F.to_date(F.timestamp_millis(col(ms)))


def sas_days_to_date(c, zero_is_null: bool = True) -> Column:
    """Days since 1960-01-01 to a date; NULL for NULL, 0 (when asked) or out of range."""
    c = col(c)
    ok = c.isNotNull() & c.between(SAS_MIN_DAYS, SAS_MAX_DAYS)
    if zero_is_null:
        ok = ok & (c != 0)
    return F.when(ok, F.date_add(F.lit(SAS_EPOCH), c.try_cast("int")))


def parse_date_digits(c, pattern: str) -> Column:
    """Parse exactly eight digits with ``pattern`` (yyyyMMdd, MMddyyyy); else NULL."""
    c = col(c)
    return F.when(c.rlike(r"^[0-9]{8}$"), F.try_to_date(c, pattern))


def calendar_parts(ts, weekday_style: str = "monday0") -> dict[str, Column]:
    """Hour, day of month, ISO week, month, calendar year and weekday of a timestamp.

    weekday_style: ``monday0`` (Monday=0 .. Sunday=6), ``sunday0`` (Sunday=0 ..
    Saturday=6) or ``name`` (Mon .. Sun).
    """
    ts = col(ts)
    if weekday_style == "monday0":
        weekday = F.weekday(ts)
    elif weekday_style == "sunday0":
        weekday = F.dayofweek(ts) - 1
    elif weekday_style == "name":
        weekday = F.date_format(ts, "E")
    else:
        raise ValueError(f"unknown weekday style {weekday_style!r}")
    return {
        "hour": F.hour(ts),
        "day": F.dayofmonth(ts),
        "week": F.weekofyear(ts),
        "month": F.month(ts),
        "year": F.year(ts),
        "weekday": weekday,
    }
