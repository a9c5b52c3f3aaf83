"""Sessions of activity: an address's events without a long gap between them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from traffic_screen.functions.timecols import floor_ts
from traffic_screen.operators.events import action_indicators
from traffic_screen.operators.sequence import running_total, with_neighbours

#: A session ends when its address is silent for longer than this (seconds).
GAP_SECONDS = 600
#: Stretch of time that bounds one task's share of an address's history (seconds).
CHUNK_SECONDS = 86_400


def numbered_minutes(events: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """One row per address and minute with events: minute, first, last, clicks, views, categories and the number of its session.

    Events of one minute are always in one session, so gaps are looked for
    between minutes.  Each day of an address is scanned by itself; one row per
    day carries the session over to the next.
    """
    if gap_seconds < 60:
        raise ValueError("sessions need a gap of at least a minute")
    minutes = action_indicators(events).groupBy("ip", F.unix_micros(floor_ts("ts", 60)).alias("minute"))
    minutes = minutes.agg(
        F.min(F.unix_micros("ts")).alias("first"),
        F.max(F.unix_micros("ts")).alias("last"),
        F.sum("is_click").alias("clicks"),
        F.sum("is_view").alias("views"),
        F.collect_set("category_id").alias("categories"),
    )
    day = F.floor(F.col("minute") / F.lit(CHUNK_SECONDS * 1_000_000))
    linked = with_neighbours(minutes, ["ip"], "minute", day, ["last"])
    opens = F.col("prev_last").isNull() | (F.col("first") - F.col("prev_last") > gap_seconds * 1_000_000)
    linked = linked.withColumn("opens", opens.cast("long")).drop("prev_minute", "next_minute", "prev_last", "next_last")
    return running_total(linked, ["ip"], "minute", day, "opens", "session").drop("opens")


def burst_sessions(events: DataFrame, flagged: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """One row per session: its bounds, volume and the flagged windows that hold its events.

    ``flagged`` has ip, last_event_ts, r1, r2 and r3 of windows no longer than
    the gap, so each belongs to the session of its latest event.
    """
    minutes = numbered_minutes(events, gap_seconds)
    # Totals stand beside the first category only, so that no event counts once per category.
    by_category = minutes.select("ip", "session", "first", "last", "clicks", "views", F.posexplode("categories").alias("nth", "category_id"))
    once = lambda c: F.sum(F.when(F.col("nth") == 0, F.col(c)).otherwise(0)).alias(c)
    sessions = by_category.groupBy("ip", "session").agg(
        F.timestamp_micros(F.min("first")).alias("session_start"),
        F.timestamp_micros(F.max("last")).alias("session_end"),
        once("clicks"),
        once("views"),
        F.count_distinct("category_id").cast("int").alias("n_categories"),
    )
    windows = flagged.withColumn("minute", F.unix_micros(floor_ts("last_event_ts", 60))).join(minutes.select("ip", "minute", "session"), ["ip", "minute"])
    fired = windows.groupBy("ip", "session").agg(F.count("*").alias("flagged_windows"), *[F.bool_or(r).alias(r) for r in ("r1", "r2", "r3")])
    return sessions.join(fired, ["ip", "session"], "left").select(
        "ip",
        "session_start",
        "session_end",
        "clicks",
        "views",
        "n_categories",
        F.coalesce("flagged_windows", F.lit(0)).cast("long").alias("flagged_windows"),
        *[F.coalesce(r, F.lit(False)).alias(r) for r in ("r1", "r2", "r3")],
    )
