"""Batch detection over the archived feed, and what the verdicts say about the traffic."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from traffic_screen.config import (
    INCLUSIVE,
    MAX_EPOCH_SECONDS,
    SLIDING,
    TUMBLING,
    DEFAULT_THRESHOLDS,
    Thresholds,
    WindowSpec,
)
from traffic_screen.functions.rules import is_bot
from traffic_screen.functions.timecols import floor_ts, utc_date
from traffic_screen.operators import activity as act
from traffic_screen.operators.detections import flagged_buckets, to_detections as make_detections
from traffic_screen.operators.events import action_indicators, keep_known_actions
from traffic_screen.operators.sizing import with_known_size
from traffic_screen.plans.activity import KNOWN_EVENTS_SQL, known_events
from traffic_screen.session import run_folder
from traffic_screen.sources.tables import detector_settings, wire_events
from traffic_screen.sources.versions import replace_days, replace_version


def detect(
    spark: SparkSession,
    folder: str,
    spec: WindowSpec = SLIDING,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Flagged (ip, window) rows with totals and flags r1, r2, r3 over the whole archive."""
    return act.detect_windows(known_events(spark, folder), spec, thresholds)


def batch_detection_backfill(spark: SparkSession, folder: str) -> DataFrame:
    return detect(spark, folder, SLIDING).select(
        "ip", "window_start", "window_end", "clicks", "views", "n_categories", "last_event_ts", "r1", "r2", "r3"
    )


def batch_detection_job(spark: SparkSession, folder: str) -> DataFrame:
    """``batch_detection_backfill`` with its detections stored; a rerun replaces them."""
    flagged = with_known_size(batch_detection_backfill(spark, folder))
    replace_version(make_detections(flagged, keep=("window_start",)), run_folder(spark, "batch-detections"))
    return flagged


def store_detections_of_days(
    spark: SparkSession, folder: str, path: str, first: str, last: str, spec: WindowSpec = SLIDING, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> None:
    """Stores the detections of windows that start on the days ``first`` to ``last`` (``YYYY-MM-DD``, UTC).

    Only events of these days are read.  What was stored for them before is
    replaced, so running a day again adds nothing; other days stay as they are.
    """
    from_s, days = (F.unix_date(F.lit(d).cast("date")) * F.lit(86_400).cast("long") for d in (first, last))
    sent = F.col("unixTime")
    wire = wire_events(spark, folder).where((sent >= from_s) & (sent < days + 86_400 + spec.span_seconds))
    found = make_detections(act.detect_windows(keep_known_actions(wire), spec, thresholds), keep=("window_start",))
    replace_days(found.withColumn("day", utc_date("window_start")), path, "day", first, last)


def inclusive_window_detection(spark: SparkSession, folder: str) -> DataFrame:
    return detect(spark, folder, INCLUSIVE).select(
        "ip", "window_start", "window_end", "clicks", "views", "n_categories", "r1", "r2", "r3"
    )


def tumbling_window_detection(spark: SparkSession, folder: str) -> DataFrame:
    return detect(spark, folder, TUMBLING).select(
        "ip", "window_start", "clicks", "views", "n_categories", "r1", "r2", "r3"
    )


def to_detections(spark: SparkSession, folder: str) -> DataFrame:
    """Detection rows for every flagged window, stamped with the window's latest event time."""
    return make_detections(detect(spark, folder), keep=("window_start",))


def rule_breakdown_summary(spark: SparkSession, folder: str) -> DataFrame:
    return (
        detect(spark, folder)
        .groupBy("r1", "r2", "r3")
        .agg(F.count("*").alias("windows"), F.count_distinct("ip").alias("ips"))
    )


def compare_window_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Addresses flagged with 10-minute windows, with 11-minute inclusive windows, or both."""
    left = detect(spark, folder, SLIDING).groupBy("ip").agg(F.count("*").alias("left_windows"))
    right = detect(spark, folder, INCLUSIVE).groupBy("ip").agg(F.count("*").alias("right_windows"))
    both = left.join(right, "ip", "full_outer")
    status = (
        F.when(F.col("left_windows").isNotNull() & F.col("right_windows").isNotNull(), "both")
        .when(F.col("left_windows").isNotNull(), "left_only")
        .otherwise("right_only")
    )
    return both.select(
        "ip",
        status.alias("status"),
        F.coalesce("left_windows", F.lit(0)).alias("left_windows"),
        F.coalesce("right_windows", F.lit(0)).alias("right_windows"),
    )


def _bucketed_traffic(spark: SparkSession, folder: str, extra: tuple[str, ...]) -> DataFrame:
    """Event counts per (ip, minute bucket, extra...) with a flag for buckets inside flagged windows."""
    events = known_events(spark, folder)
    counts = events.groupBy("ip", floor_ts("ts", SLIDING.slide_seconds).alias("bucket"), *extra).agg(
        F.count("*").alias("events")
    )
    bot = flagged_buckets(detect(spark, folder), SLIDING).withColumn("is_bot", F.lit(True))
    return counts.join(bot, ["ip", "bucket"], "left").withColumn("is_bot", F.coalesce("is_bot", F.lit(False)))


def bot_traffic_share_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each hour's click and view events that lie in a flagged window of their address."""
    traffic = _bucketed_traffic(spark, folder, ())
    return (
        traffic.groupBy(floor_ts("bucket", 3600).alias("hour"))
        .agg(
            F.sum("events").alias("events"),
            F.coalesce(F.sum(F.when(F.col("is_bot"), F.col("events"))), F.lit(0)).alias("bot_events"),
        )
        .withColumn("share", F.col("bot_events") / F.col("events"))
    )


def category_bot_pressure(spark: SparkSession, folder: str) -> DataFrame:
    """Per category: events, events inside flagged windows, and addresses sending those."""
    traffic = _bucketed_traffic(spark, folder, ("category_id",))
    return traffic.groupBy("category_id").agg(
        F.sum("events").alias("events"),
        F.coalesce(F.sum(F.when(F.col("is_bot"), F.col("events"))), F.lit(0)).alias("bot_events"),
        F.count_distinct(F.when(F.col("is_bot"), F.col("ip"))).alias("bot_ips"),
    )


def profile_whatif_detection(spark: SparkSession, folder: str) -> DataFrame:
    """Windows and addresses each stored detector profile would flag over the archive.

    The profile table is configuration: a few rows, read here to build one
    detection for each.  Profiles that read times alike share one table of
    totals per address, category and stretch of time.
    """
    settings = detector_settings(spark, folder)
    profiles = settings.collect()
    wire, found = wire_events(spark, folder), []
    for unit in sorted({p.time_unit == "s" for p in profiles}):
        alike = [p for p in profiles if (p.time_unit == "s") == unit]
        specs = [WindowSpec(p.window_seconds, p.slide_seconds, p.inclusive_end) for p in alike]
        events = keep_known_actions(wire.where(F.col("unixTime") <= MAX_EPOCH_SECONDS * (1 if unit else 1_000)), unit="s" if unit else "ms")
        bucket = floor_ts("ts", math.gcd(*(s.span_seconds for s in specs), *(s.slide_seconds for s in specs))).alias("bucket")
        totals = [F.sum("is_click").alias("is_click"), F.sum("is_view").alias("is_view"), F.max(F.unix_micros("ts")).alias("latest")]
        buckets = with_known_size(action_indicators(events).groupBy("ip", bucket, "category_id").agg(*totals))
        used = buckets.agg(F.coalesce(F.sum(F.col("is_click") + F.col("is_view")), F.lit(0)).alias("events"))
        for profile, spec in zip(alike, specs, strict=True):
            limits = Thresholds(profile.max_events, profile.max_click_ratio, profile.max_categories)
            flagged = act.bucket_windows(buckets, spec, "count", last_event_ts=False).where(is_bot(limits)).groupBy("ip").agg(F.count("*").alias("n"))
            counts = flagged.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("flagged_windows"), F.count("*").alias("flagged_ips"))
            found.append(used.crossJoin(counts).select(F.lit(profile.profile).alias("profile"), "events", "flagged_windows", "flagged_ips"))
    none = settings.limit(0).selectExpr("profile", "0L events", "0L flagged_windows", "0L flagged_ips")
    return reduce(DataFrame.union, found, none)


# DuckDB reference SQL over the same tables, used by the tests as an independent statement of each result.
def _windows_sql(span: int, slide: int, count: int) -> str:
    return f"""
SELECT ip, to_timestamp(s) AS window_start, to_timestamp(s + {span}) AS window_end, clicks, views, n_categories,
       last_event_ts, clicks + views > 1000 AS r1, clicks // greatest(views, 1) > 5 AS r2, n_categories > 5 AS r3
FROM (
  SELECT ip, s, count(*) FILTER (action = 'click') AS clicks, count(*) FILTER (action = 'view') AS views,
         count(DISTINCT category_id)::INT AS n_categories, max(ts) AS last_event_ts
  FROM (SELECT *, (t // {slide} - i) * {slide} AS s FROM ({KNOWN_EVENTS_SQL}), range({count}) r(i))
  GROUP BY ip, s)
WHERE clicks + views > 1000 OR clicks // greatest(views, 1) > 5 OR n_categories > 5
"""


BATCH_DETECTION_BACKFILL_SQL = _windows_sql(600, 60, 10)

INCLUSIVE_WINDOW_DETECTION_SQL = f"""
SELECT ip, window_start, window_end, clicks, views, n_categories, r1, r2, r3 FROM ({_windows_sql(660, 60, 11)})
"""

TUMBLING_WINDOW_DETECTION_SQL = f"""
SELECT ip, window_start, clicks, views, n_categories, r1, r2, r3 FROM ({_windows_sql(600, 600, 1)})
"""

TO_DETECTIONS_SQL = f"""
SELECT ip, window_start, last_event_ts AS date_create, 'StructedStream' AS source_stream,
       last_event_ts + INTERVAL 600 SECOND AS expires_at
FROM ({BATCH_DETECTION_BACKFILL_SQL})
"""

RULE_BREAKDOWN_SUMMARY_SQL = f"""
SELECT r1, r2, r3, count(*) AS windows, count(DISTINCT ip) AS ips FROM ({BATCH_DETECTION_BACKFILL_SQL}) GROUP BY ALL
"""

COMPARE_WINDOW_VARIANTS_SQL = f"""
WITH l AS (SELECT ip, count(*) AS n FROM ({BATCH_DETECTION_BACKFILL_SQL}) GROUP BY ip),
     r AS (SELECT ip, count(*) AS n FROM ({INCLUSIVE_WINDOW_DETECTION_SQL}) GROUP BY ip)
SELECT coalesce(l.ip, r.ip) AS ip,
       CASE WHEN l.ip IS NOT NULL AND r.ip IS NOT NULL THEN 'both' WHEN l.ip IS NOT NULL THEN 'left_only' ELSE 'right_only' END AS status,
       coalesce(l.n, 0) AS left_windows, coalesce(r.n, 0) AS right_windows
FROM l FULL OUTER JOIN r ON l.ip = r.ip
"""

_BOT_EVENTS_SQL = f"""
SELECT k.*, EXISTS (
  SELECT 1 FROM ({BATCH_DETECTION_BACKFILL_SQL}) f
  WHERE f.ip = k.ip AND epoch(f.window_start) <= k.t AND k.t < epoch(f.window_start) + 600) AS is_bot
FROM ({KNOWN_EVENTS_SQL}) k
"""

BOT_TRAFFIC_SHARE_BY_HOUR_SQL = f"""
SELECT to_timestamp(t // 3600 * 3600) AS hour, count(*) AS events, count(*) FILTER (is_bot) AS bot_events,
       count(*) FILTER (is_bot) / count(*) AS share
FROM ({_BOT_EVENTS_SQL}) GROUP BY 1
"""

CATEGORY_BOT_PRESSURE_SQL = f"""
SELECT category_id, count(*) AS events, count(*) FILTER (is_bot) AS bot_events,
       count(DISTINCT ip) FILTER (is_bot) AS bot_ips
FROM ({_BOT_EVENTS_SQL}) GROUP BY 1
"""
