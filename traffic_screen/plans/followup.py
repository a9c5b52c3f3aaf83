"""Jobs that follow up on detections: correct and explain them, look for spread-out bots, compare block lengths."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from traffic_screen.operators.correction import corrected, detection_changes, sent_in_milliseconds
from traffic_screen.operators.events import keep_known_actions
from traffic_screen.operators.evidence import case_files
from traffic_screen.operators.networks import spread_bots
from traffic_screen.operators.retention import retention_sweep
from traffic_screen.operators.sizing import with_known_size
from traffic_screen.operators.transitions import category_moves
from traffic_screen.plans.activity import KNOWN_EVENTS_SQL, known_events
from traffic_screen.plans.detection import batch_detection_backfill
from traffic_screen.plans.reviews import LATEST_REVIEW_PER_IP_SQL, latest_review_per_ip
from traffic_screen.session import run_folder
from traffic_screen.sources.tables import bot_detections, wire_events
from traffic_screen.sources.versions import replace_version

#: Block lengths to compare (seconds).
RETENTION_PERIODS = (300, 600, 1200, 1800, 3600, 7200, 86_400)


def detection_correction_job(spark: SparkSession, folder: str) -> DataFrame:
    """Corrects the stored batch detections by traffic whose event time was sent in milliseconds; returns the changes."""
    path = run_folder(spark, "corrected-detections")
    stored = replace_version(batch_detection_backfill(spark, folder), path)
    repaired = keep_known_actions(sent_in_milliseconds(wire_events(spark, folder)))
    changes = with_known_size(detection_changes(known_events(spark, folder), repaired))
    replace_version(corrected(stored, changes), path)
    return changes


def network_spread_detection(spark: SparkSession, folder: str) -> DataFrame:
    """Networks whose addresses break a rule together, though none of them does alone."""
    return spread_bots(known_events(spark, folder))


def block_retention_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """How much traffic of bots and of humans each block length would have stopped."""
    return retention_sweep(wire_events(spark, folder), bot_detections(spark, folder), latest_review_per_ip(spark, folder), RETENTION_PERIODS)


def detection_case_file(spark: SparkSession, folder: str) -> DataFrame:
    """For each stored detection, the address's traffic in the ten minutes before it, so that an analyst can judge the block."""
    return case_files(known_events(spark, folder, keep=("received_at",)), bot_detections(spark, folder))


def click_rate_and_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks per minute and moves between categories per address and ten-minute window."""
    return category_moves(known_events(spark, folder, keep=("ingest_id", "received_at")))


DETECTION_CORRECTION_SQL = f"""
WITH traffic AS (
  SELECT ip, t, category_id, action, false AS repaired FROM ({KNOWN_EVENTS_SQL})
  UNION ALL
  SELECT ip, unixTime // 1000, categoryId, actionType, true FROM wire_events
  WHERE unixTime BETWEEN 253402300800 AND 253402300799999 AND categoryId IS NOT NULL AND ip IS NOT NULL
    AND actionType IN ('click', 'view')
),
totals AS (
  SELECT ip, (t // 60 - i) * 60 AS s, count(*) FILTER (action = 'click') AS clicks, count(*) FILTER (action = 'view') AS views,
         count(DISTINCT category_id)::INT AS n_categories, max(t) AS latest,
         count(*) FILTER (action = 'click' AND NOT repaired) AS old_clicks,
         count(*) FILTER (action = 'view' AND NOT repaired) AS old_views,
         count(DISTINCT category_id) FILTER (NOT repaired) AS old_categories
  FROM traffic, range(10) r(i) GROUP BY ip, s HAVING bool_or(repaired)
),
judged AS (
  SELECT *, clicks + views > 1000 AS r1, clicks // greatest(views, 1) > 5 AS r2, n_categories > 5 AS r3,
         old_clicks + old_views > 1000 OR old_clicks // greatest(old_views, 1) > 5 OR old_categories > 5 AS was_bot
  FROM totals
)
SELECT ip, to_timestamp(s) AS window_start,
       CASE WHEN NOT was_bot THEN 'added' WHEN r1 OR r2 OR r3 THEN 'updated' ELSE 'removed' END AS change,
       to_timestamp(s + 600) AS window_end, clicks, views, n_categories, to_timestamp(latest) AS last_event_ts, r1, r2, r3
FROM judged WHERE was_bot OR r1 OR r2 OR r3
"""

BLOCK_RETENTION_SQL = f"""
WITH periods AS (SELECT unnest([300, 600, 1200, 1800, 3600, 7200, 86400])::INT AS ttl_seconds),
starts AS (SELECT DISTINCT ip, date_create FROM bot_detections),
seen AS (
  SELECT e.ip, v.verdict, epoch_us(e.received_at) - epoch_us(d.date_create) AS age
  FROM wire_events e ASOF JOIN starts d ON e.ip = d.ip AND e.received_at >= d.date_create
  LEFT JOIN ({LATEST_REVIEW_PER_IP_SQL}) v ON v.ip = e.ip
)
SELECT ttl_seconds, count(*) FILTER (age < ttl_seconds * 1000000::BIGINT) AS stopped_rows,
       count(DISTINCT ip) FILTER (age < ttl_seconds * 1000000::BIGINT) AS stopped_ips,
       count(*) FILTER (age < ttl_seconds * 1000000::BIGINT AND verdict = 'bot') AS bot_rows,
       count(*) FILTER (age < ttl_seconds * 1000000::BIGINT AND verdict = 'human') AS human_rows,
       count(*) FILTER (age >= ttl_seconds * 1000000::BIGINT AND verdict = 'bot') AS missed_bot_rows
FROM periods LEFT JOIN seen ON true GROUP BY ttl_seconds
"""

DETECTION_CASE_FILE_SQL = f"""
SELECT *, clicks + views > 1000 AS r1, clicks // greatest(views, 1) > 5 AS r2, n_categories > 5 AS r3
FROM (
  SELECT d.ip, date_create, source_stream, count(*) FILTER (action = 'click') AS clicks, count(*) FILTER (action = 'view') AS views,
         count(DISTINCT category_id)::INT AS n_categories, max(ts) AS last_event_ts
  FROM (SELECT DISTINCT ip, date_create, source_stream FROM bot_detections) d
  LEFT JOIN ({KNOWN_EVENTS_SQL}) e
    ON e.ip = d.ip AND received_at <= date_create AND ts <= date_create AND ts > date_create - INTERVAL 600 SECOND
  GROUP BY ALL
)
"""

CLICK_RATE_AND_TRANSITIONS_SQL = f"""
WITH ordered AS (
  SELECT ip, t, action, category_id, lag(t) OVER own AS previous_t, lag(category_id) OVER own AS previous
  FROM ({KNOWN_EVENTS_SQL})
  WINDOW own AS (PARTITION BY ip ORDER BY t, received_at NULLS FIRST, ingest_id NULLS FIRST, category_id, action)
),
windowed AS (SELECT *, (t // 60 - i) * 60 AS s FROM ordered, range(10) r(i))
SELECT ip, to_timestamp(s) AS window_start, count(*) FILTER (action = 'click') / 10 AS clicks_per_minute,
       count(*) FILTER (previous <> category_id AND previous_t >= s) AS transitions,
       count(DISTINCT (previous, category_id)) FILTER (previous <> category_id AND previous_t >= s) AS distinct_transitions
FROM windowed GROUP BY ip, s
"""
