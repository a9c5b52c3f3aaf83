"""Jobs that act on detections: screen traffic, look after the detection log, repair feeds, measure latency."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from traffic_screen.operators.blocklist import compacted
from traffic_screen.operators.enforcement import screen_events, write_screened
from traffic_screen.operators.events import keep_known_actions
from traffic_screen.operators.latency import detection_latency
from traffic_screen.operators.repair import repair_rejects, repaired_lines
from traffic_screen.operators.sessions import burst_sessions
from traffic_screen.plans.activity import KNOWN_EVENTS_SQL, known_events
from traffic_screen.plans.detection import BATCH_DETECTION_BACKFILL_SQL, batch_detection_backfill
from traffic_screen.session import run_folder
from traffic_screen.sources.tables import bot_detections, detector_triggers, feed_lines, wire_events
from traffic_screen.sources.versions import current_version, replace_version

#: Detection history that compaction keeps whole, and the time in which a detection should be stored (seconds).
HISTORY_SECONDS = 86_400
LATENCY_TARGET_SECONDS = 60


def blocklist_enforcement_job(spark: SparkSession, folder: str) -> DataFrame:
    """Parts the received traffic into passed and blocked events, by the blocklist in force at each arrival."""
    path = run_folder(spark, "screened")
    write_screened(screen_events(wire_events(spark, folder), bot_detections(spark, folder)), path)
    return spark.read.parquet(path).select("ingest_id", "ip", "received_at", "blocked", "detected_at")


def blocklist_compaction_job(spark: SparkSession, folder: str) -> DataFrame:
    """Replaces a stored detection log by one without the detections that no longer matter."""
    path = run_folder(spark, "detection-log")
    log = replace_version(bot_detections(spark, folder), path)
    replace_version(compacted(log, HISTORY_SECONDS), path)
    return current_version(spark, path)[0].select("ip", "date_create", "source_stream", "expires_at", "batch_id")


def detection_latency_report(spark: SparkSession, folder: str) -> DataFrame:
    """Seconds from the arrival of each detection's deciding event to the stored detection."""
    events = keep_known_actions(wire_events(spark, folder), keep=("ingest_id", "received_at"))
    report = detection_latency(events, detector_triggers(spark, folder), LATENCY_TARGET_SECONDS)
    return report.select("ip", "window_start", "decided_at", "stored_at", "latency_seconds", "within_target")


def ip_burst_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Each address's sessions of activity, with their volume and the rules that fired in them."""
    return burst_sessions(known_events(spark, folder), batch_detection_backfill(spark, folder))


def reject_repair_job(spark: SparkSession, folder: str) -> DataFrame:
    """Adds rejected lines whose event time was sent in milliseconds to the event table; the other rejects stay in quarantine."""
    work, lines = run_folder(spark, "repair"), feed_lines(spark, folder)
    repair_rejects(lines, f"{work}/events", f"{work}/quarantine")
    return repaired_lines(lines)


BLOCKLIST_ENFORCEMENT_SQL = """
WITH effective AS (
  SELECT DISTINCT ON (ip, date_create) ip, date_create, expires_at FROM bot_detections
  ORDER BY ip, date_create, source_stream DESC, expires_at DESC
)
SELECT e.ingest_id, e.ip, e.received_at, coalesce(d.expires_at > e.received_at, false) AS blocked,
       CASE WHEN d.expires_at > e.received_at THEN d.date_create END AS detected_at
FROM wire_events e ASOF LEFT JOIN effective d ON e.ip = d.ip AND e.received_at >= d.date_create
"""

BLOCKLIST_COMPACTION_SQL = """
WITH cutoff AS (SELECT max(date_create) - INTERVAL 86400 SECOND AS c FROM bot_detections),
older AS (
  SELECT DISTINCT ON (ip) bot_detections.* FROM bot_detections, cutoff WHERE date_create <= c
  ORDER BY ip, date_create DESC, source_stream DESC, expires_at DESC, batch_id DESC
)
SELECT DISTINCT bot_detections.* FROM bot_detections, cutoff WHERE date_create > c
UNION ALL SELECT older.* FROM older, cutoff WHERE expires_at > c
"""

IP_BURST_SESSIONS_SQL = f"""
WITH ev AS ({KNOWN_EVENTS_SQL}),
opened AS (
  SELECT *, coalesce(ts - lag(ts) OVER (PARTITION BY ip ORDER BY ts) > INTERVAL 600 SECOND, true)::INT AS opens FROM ev
),
numbered AS (SELECT *, sum(opens) OVER (PARTITION BY ip ORDER BY ts) AS session FROM opened),
sessions AS (
  SELECT ip, min(ts) AS session_start, max(ts) AS session_end, count(*) FILTER (action = 'click') AS clicks,
         count(*) FILTER (action = 'view') AS views, count(DISTINCT category_id)::INT AS n_categories
  FROM numbered GROUP BY ip, session
),
flagged AS ({BATCH_DETECTION_BACKFILL_SQL})
SELECT s.*, count(f.ip) AS flagged_windows, coalesce(bool_or(f.r1), false) AS r1, coalesce(bool_or(f.r2), false) AS r2,
       coalesce(bool_or(f.r3), false) AS r3
FROM sessions s LEFT JOIN flagged f
  ON f.ip = s.ip AND f.last_event_ts BETWEEN s.session_start AND s.session_end
GROUP BY ALL
"""
