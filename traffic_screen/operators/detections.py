"""From flagged windows to detection rows, and from flagged windows back to traffic."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from traffic_screen.config import SLIDING, STATEFUL_TAG, STRUCTURED_TAG, TTL_SECONDS, WindowSpec
from traffic_screen.functions.timecols import add_seconds


def to_detections(
    flagged: DataFrame,
    source: str = STRUCTURED_TAG,
    clock: str = "event",
    ttl_seconds: int = TTL_SECONDS,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Detection rows: ip, date_create, source_stream, expires_at.

    ``clock="event"`` stamps a detection with the window's latest event time,
    so reruns over the same data give the same rows; ``clock="processing"``
    uses the current time, as a live detector does.
    """
    if clock == "event":
        created: Column = F.col("last_event_ts")
    elif clock == "processing":
        created = F.current_timestamp()
    else:
        raise ValueError(f"unknown clock {clock!r}")
    return flagged.select(
        "ip",
        *keep,
        created.alias("date_create"),
        F.lit(source).alias("source_stream"),
        add_seconds(created, ttl_seconds).alias("expires_at"),
    )


def flagged_buckets(flagged: DataFrame, spec: WindowSpec = SLIDING) -> DataFrame:
    """Distinct (ip, bucket) slide buckets covered by flagged windows.

    Windows start on multiples of the slide, so an event lies in a flagged
    window of its address exactly when its slide bucket does.  Working on
    buckets lets traffic be matched against flagged windows after both sides
    are aggregated, instead of joining every event to ten window keys.
    """
    step = spec.slide_seconds
    n = spec.span_seconds // step
    offsets = F.sequence(F.lit(0), F.lit(n - 1))
    return (
        flagged.select("ip", F.unix_seconds("window_start").alias("__s"))
        .select("ip", F.explode(F.transform(offsets, lambda i: F.col("__s") + i * step)).alias("__b"))
        .select("ip", F.timestamp_seconds("__b").alias("bucket"))
        .distinct()
    )


def compare_findings(findings: DataFrame) -> DataFrame:
    """Per address: which detector found it, when first, and in how many windows.

    ``findings`` has ip, window_start, found_at and source_stream, the tag of the
    watermarked or of the stateful detector; other tags are ignored.
    """
    by = lambda tag, column: F.when(F.col("source_stream") == tag, F.col(column))
    found = findings.where(F.col("source_stream").isin(STRUCTURED_TAG, STATEFUL_TAG)).groupBy("ip").agg(
        F.min(by(STRUCTURED_TAG, "found_at")).alias("structured_at"),
        F.min(by(STATEFUL_TAG, "found_at")).alias("stateful_at"),
        F.count_distinct(by(STRUCTURED_TAG, "window_start")).alias("structured_windows"),
        F.count_distinct(by(STATEFUL_TAG, "window_start")).alias("stateful_windows"),
    )
    status = F.when(F.col("stateful_at").isNull(), "structured_only").when(F.col("structured_at").isNull(), "stateful_only").otherwise("both")
    return found.select("ip", status.alias("status"), "structured_at", "stateful_at", "structured_windows", "stateful_windows")
