"""Timestamp arithmetic that is independent of the session time zone."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    date_from_unix_date,
    expr,
    lit,
    pmod,
    replace,
    timestamp_add,
    timestamp_micros,
    unix_micros,
)

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def floor_time(ts: Column | str, size: timedelta) -> Column:
    """Return the start of the epoch-aligned window of length `size` that contains `ts`."""
    if size <= timedelta(0):
        raise ValueError(f"a window size must be positive, not {size}")
    epoch_micros = unix_micros(ts)
    return timestamp_micros(epoch_micros - pmod(epoch_micros, lit(to_micros(size))))


def shift_time(ts: Column | str, duration: timedelta) -> Column:
    """Add a fixed duration to `ts`, ignoring daylight saving time."""
    return timestamp_micros(unix_micros(ts) + to_micros(duration))


def period_number(ts: Column | str, size: timedelta) -> Column:
    """Return the index of the period of length `size` containing `ts`; negative before 1970."""
    return call_function("div", unix_micros(floor_time(ts, size)), lit(to_micros(size)))


def utc_date(ts: Column | str) -> Column:
    return date_from_unix_date(period_number(ts, DAY).cast("int"))


def format_iso_instant(ts: Column | str) -> Column:
    """Format `ts` as an ISO 8601 UTC string, such as `2024-01-30T23:01:00Z`.

    Folder names in this format are parsed identically in every session time zone.
    """
    utc_ntz = timestamp_add(
        "MICROSECOND", unix_micros(ts), expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    )
    return concat(replace(utc_ntz.cast("string"), lit(" "), lit("T")), lit("Z"))
