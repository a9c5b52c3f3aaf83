"""Time expressions that do not depend on the session time zone.

All floors work on epoch microseconds, so an hour or a day is a UTC hour or
day whatever ``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from traffic_screen.config import MAX_EPOCH_MILLIS, MAX_EPOCH_SECONDS


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def epoch_seconds_to_ts(col: str | Column) -> Column:
    """Event time from epoch seconds; null outside [0, 9999-12-31] so no value can fail the job."""
    c = _c(col)
    return F.when((c >= 0) & (c <= MAX_EPOCH_SECONDS), F.timestamp_seconds(c))


def epoch_millis_to_ts(col: str | Column) -> Column:
    """Event time from epoch milliseconds, guarded like ``epoch_seconds_to_ts``."""
    c = _c(col)
    return F.when((c >= 0) & (c <= MAX_EPOCH_MILLIS), F.timestamp_millis(c))


def epoch_to_ts(col: str | Column, unit: str = "s") -> Column:
    if unit == "s":
        return epoch_seconds_to_ts(col)
    if unit == "ms":
        return epoch_millis_to_ts(col)
    raise ValueError(f"unknown time unit {unit!r}")


def floor_ts(col: str | Column, seconds: int) -> Column:
    """Floor a timestamp to a multiple of ``seconds`` since the epoch."""
    step = seconds * 1_000_000
    micros = F.unix_micros(_c(col))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(step)))


def ceil_ts(col: str | Column, seconds: int) -> Column:
    """Smallest multiple of ``seconds`` since the epoch at or after the timestamp."""
    step = seconds * 1_000_000
    micros = F.unix_micros(_c(col))
    return F.timestamp_micros(micros + F.pmod(-micros, F.lit(step)))


def utc_date(col: str | Column) -> Column:
    """Calendar date of a timestamp in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_c(col)) / F.lit(86_400_000_000)).cast("int"))


def seconds_between(later: str | Column, earlier: str | Column) -> Column:
    """``later - earlier`` in seconds, fractions kept."""
    return (F.unix_micros(_c(later)) - F.unix_micros(_c(earlier))) / F.lit(1_000_000.0)


def add_seconds(col: str | Column, seconds: int | Column) -> Column:
    s = seconds if isinstance(seconds, Column) else F.lit(seconds)
    return F.timestamp_micros(F.unix_micros(_c(col)) + s.cast("long") * F.lit(1_000_000))
