"""Epoch-aligned event-time windows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from traffic_screen.config import SLIDING, WindowSpec

#: Windows of an address that start within the same stretch of time are aggregated together.
CHUNK_SECONDS = 3600


def window_column(ts: str | Column, spec: WindowSpec = SLIDING) -> Column:
    """Spark's window struct for the spec; expands each row to its windows."""
    length = f"{spec.span_seconds} seconds"
    if spec.slide_seconds == spec.span_seconds:
        return F.window(ts, length)
    return F.window(ts, length, f"{spec.slide_seconds} seconds")


def assign_windows(df: DataFrame, spec: WindowSpec = SLIDING, ts: str = "ts") -> DataFrame:
    """One row per (row, window) for every half-open window [s, s + span) holding ``ts``.

    With the default spec every event lies in 10 windows; with
    ``inclusive_end`` in 11 windows of 11 minutes; tumbling specs give one.
    Rows whose time is null get no window.
    """
    return (
        df.withColumn("__w", window_column(ts, spec))
        .withColumn("window_start", F.col("__w.start"))
        .withColumn("window_end", F.col("__w.end"))
        .drop("__w")
    )


def windows_in_chunks(df: DataFrame, spec: WindowSpec = SLIDING, ts: str = "ts") -> DataFrame:
    """``assign_windows`` for rows about to be aggregated by address: they move before they are expanded.

    Each row goes to the (ip, chunk) in which its windows start, a ``chunk``
    being an hour, and is expanded only there.  Grouping by ip, chunk and
    anything else then moves no data again, and a busy address is spread over
    its hours.  ``ts`` must hold whole seconds.
    """
    starts = window_starts(F.unix_seconds(ts), F.lit(spec.span_seconds), F.lit(spec.slide_seconds))
    return (
        df.withColumn("chunk", F.explode(window_hours(ts, spec)))
        .repartition("ip", "chunk")
        .withColumn("__s", F.explode(starts))
        .where(_chunk(F.col("__s")) == F.col("chunk"))
        .withColumn("window_start", F.timestamp_seconds("__s"))
        .withColumn("window_end", F.timestamp_seconds(F.col("__s") + spec.span_seconds))
        .drop("__s")
    )


def window_hours(ts: str, spec: WindowSpec = SLIDING) -> Column:
    """The hours, as epoch seconds, in which the windows that hold ``ts`` start."""
    starts = window_starts(F.unix_seconds(ts), F.lit(spec.span_seconds), F.lit(spec.slide_seconds))
    return F.sequence(_chunk(F.get(starts, 0)), _chunk(F.element_at(starts, -1)), F.lit(CHUNK_SECONDS))


def _chunk(seconds: Column) -> Column:
    return seconds - F.pmod(seconds, F.lit(CHUNK_SECONDS))


def window_starts(t_seconds: Column, span_seconds: Column, slide_seconds: Column) -> Column:
    """Array of the epoch seconds s, multiples of slide, with s <= t < s + span.

    The column-valued form of ``assign_windows``, for settings that come from
    a table rather than from code.
    """
    last = t_seconds - F.pmod(t_seconds, slide_seconds)
    first = last - ((span_seconds - 1) / slide_seconds).cast("long") * slide_seconds
    first = F.when(first + span_seconds <= t_seconds, first + slide_seconds).otherwise(first)
    return F.sequence(first, last, slide_seconds)
