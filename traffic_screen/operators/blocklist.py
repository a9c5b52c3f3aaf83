"""The blocklist as a view over the detection log.

The log keeps every detection row.  At an instant t an address's effective
row is its latest row with ``date_create <= t`` (greatest date_create, then
greatest source_stream, then greatest expires_at), and the address is
blocked at t when that row's ``expires_at > t``.  A later detection replaces
the block even when it expires sooner, as an upsert keyed by address would.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from traffic_screen.operators.sequence import running_total, with_neighbours

# Chunk of time that bounds one task's share of a single address's history (seconds).
HISTORY_CHUNK_SECONDS = 3600


def latest_per_ip(detections: DataFrame) -> DataFrame:
    """Last write wins: one row per ip with its latest date_create, source_stream, expires_at."""
    latest = F.max(F.struct("date_create", "source_stream", "expires_at")).alias("__m")
    return detections.groupBy("ip").agg(latest).select("ip", "__m.*")


def active_blocklist(detections: DataFrame, as_of: Column) -> DataFrame:
    """Addresses blocked at ``as_of`` with the row that blocks them."""
    upto = detections.where(F.col("date_create") <= as_of)
    return latest_per_ip(upto).where(F.col("expires_at") > as_of)


def last_write(detections: DataFrame) -> Column:
    """The greatest date_create of the log, as a scalar subquery."""
    return detections.select(F.max("date_create")).scalar()


def compacted(detections: DataFrame, keep_seconds: int) -> DataFrame:
    """The log without detections that can't decide any more who is blocked from ``keep_seconds`` before its last write on.

    Newer rows stay.  Of an address's older rows only the latest stays, if it
    still blocks at that time.  Exact copies become one row.  A second run
    changes nothing, as the last write stays.
    """
    cutoff = detections.select(F.timestamp_micros(F.max(F.unix_micros("date_create")) - keep_seconds * 1_000_000)).scalar()
    rows = detections.select("ip", "date_create", "source_stream", "expires_at", "batch_id")
    recent = rows.where(F.col("date_create") > cutoff).distinct()
    latest = F.max(F.struct("date_create", "source_stream", "expires_at", "batch_id")).alias("m")
    older = rows.where(F.col("date_create") <= cutoff).groupBy("ip").agg(latest).select("ip", "m.*")
    return recent.unionByName(older.where(F.col("expires_at") > cutoff))


def blocklist_segments(detections: DataFrame) -> DataFrame:
    """One row per (ip, distinct date_create): the effective row from then until the next detection.

    Columns: ip, date_create, source_stream, expires_at, rows (distinct log
    rows at that instant), seg_end (the earlier of expiry and the next
    detection), blocked (seg_end > date_create) and starts (a blocked period
    begins here).  Exact copies count once.
    """
    per_instant = detections.groupBy("ip", "date_create").agg(
        F.max(F.struct("source_stream", "expires_at")).alias("__eff"),
        F.count_distinct(F.struct("source_stream", "expires_at", "batch_id")).alias("rows"),
    )
    per_instant = per_instant.select(
        "ip",
        "date_create",
        "__eff.source_stream",
        "__eff.expires_at",
        "rows",
        F.unix_micros("date_create").alias("__t"),
        F.unix_micros("__eff.expires_at").alias("__e"),
    )
    chunk = F.floor(F.col("__t") / F.lit(HISTORY_CHUNK_SECONDS * 1_000_000))
    linked = with_neighbours(per_instant, ["ip"], "__t", chunk, ["__e"])
    seg_end = F.when(F.col("next___t").isNull(), F.col("__e")).otherwise(F.least("__e", "next___t"))
    blocked = seg_end > F.col("__t")
    starts = blocked & (F.col("prev___e").isNull() | (F.col("prev___e") < F.col("__t")))
    return linked.select(
        "ip",
        "date_create",
        "source_stream",
        "expires_at",
        "rows",
        "__t",
        F.timestamp_micros(seg_end).alias("seg_end"),
        blocked.alias("blocked"),
        starts.alias("starts"),
    )


def blocklist_intervals(detections: DataFrame) -> DataFrame:
    """Maximal periods [blocked_from, blocked_until) in which each address stays blocked.

    ``detections`` counts the distinct log rows created inside the period.
    """
    segs = blocklist_segments(detections).withColumn("__start", F.col("starts").cast("long"))
    chunk = F.floor(F.col("__t") / F.lit(HISTORY_CHUNK_SECONDS * 1_000_000))
    numbered = running_total(segs, ["ip"], "__t", chunk, "__start", "__period")
    return (
        numbered.where("blocked")
        .groupBy("ip", "__period")
        .agg(
            F.min("date_create").alias("blocked_from"),
            F.max("seg_end").alias("blocked_until"),
            F.sum("rows").alias("detections"),
        )
        .drop("__period")
    )
