"""Queries over the detection log: blocks, their history and the two detectors' agreement."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from traffic_screen.config import STATEFUL_TAG, STRUCTURED_TAG
from traffic_screen.functions.timecols import ceil_ts, floor_ts, seconds_between
from traffic_screen.operators import blocklist as bl
from traffic_screen.operators.sequence import running_total
from traffic_screen.sources.tables import bot_detections

DETECTION_COLUMNS = ("ip", "date_create", "source_stream", "expires_at", "batch_id")


def blocklist_intervals(spark: SparkSession, folder: str) -> DataFrame:
    return bl.blocklist_intervals(bot_detections(spark, folder)).select(
        "ip", "blocked_from", "blocked_until", "detections"
    )


def blocklist_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Addresses blocked at the log's last write, with the row that blocks each."""
    det = bot_detections(spark, folder)
    return bl.active_blocklist(det, bl.last_write(det)).select("ip", "date_create", "source_stream", "expires_at")


def blocked_ips_per_minute(spark: SparkSession, folder: str) -> DataFrame:
    """Blocked addresses at every whole minute of the log's span, zeros included.

    Each period adds one at the first minute it covers and removes one at the
    first minute after it; a running sum over the minutes gives the count.
    """
    det = bot_detections(spark, folder)
    periods = bl.blocklist_intervals(det)
    deltas = periods.select(
        F.explode(
            F.array(
                F.struct(ceil_ts("blocked_from", 60).alias("minute"), F.lit(1).alias("d")),
                F.struct(ceil_ts("blocked_until", 60).alias("minute"), F.lit(-1).alias("d")),
            )
        ).alias("x")
    ).select("x.*")
    bounds = det.agg(
        floor_ts(F.min("date_create"), 60).alias("lo"), floor_ts(F.max("expires_at"), 60).alias("hi")
    )
    minutes = bounds.select(
        F.explode(F.sequence("lo", "hi", F.expr("interval 1 minute"))).alias("minute"), F.lit(0).alias("d")
    )
    per_minute = minutes.unionByName(deltas).groupBy("minute").agg(F.sum("d").alias("d"))
    per_minute = per_minute.withColumn("__m", F.unix_micros("minute"))
    counted = running_total(per_minute, [], "__m", F.floor(F.col("__m") / F.lit(86_400_000_000)), "d", "blocked")
    return counted.join(minutes.select("minute"), "minute", "left_semi").select(
        "minute", F.col("blocked").cast("long").alias("blocked")
    )


def blocklist_churn_per_hour(spark: SparkSession, folder: str) -> DataFrame:
    periods = bl.blocklist_intervals(bot_detections(spark, folder))
    edges = periods.select(
        F.explode(
            F.array(
                F.struct(floor_ts("blocked_from", 3600).alias("hour"), F.lit(1).alias("s"), F.lit(0).alias("r")),
                F.struct(floor_ts("blocked_until", 3600).alias("hour"), F.lit(0).alias("s"), F.lit(1).alias("r")),
            )
        ).alias("x")
    ).select("x.*")
    return edges.groupBy("hour").agg(
        F.sum("s").cast("long").alias("started"), F.sum("r").cast("long").alias("released")
    )


def repeat_offenders(spark: SparkSession, folder: str) -> DataFrame:
    """Addresses with three or more separate block periods."""
    periods = bl.blocklist_intervals(bot_detections(spark, folder))
    return (
        periods.groupBy("ip")
        .agg(
            F.count("*").alias("periods"),
            F.min("blocked_from").alias("first_blocked"),
            F.sum(seconds_between("blocked_until", "blocked_from")).alias("blocked_seconds"),
        )
        .where(F.col("periods") >= 3)
    )


def hourly_blocklist_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """The blocklist at every full hour: each blocked stretch is listed at the hours it spans."""
    segs = bl.blocklist_segments(bot_detections(spark, folder)).where("blocked")
    first = ceil_ts("date_create", 3600)
    last = F.timestamp_micros(F.unix_micros(ceil_ts("seg_end", 3600)) - F.lit(3_600_000_000))
    return (
        segs.where(first < F.col("seg_end"))
        .select("ip", "date_create", "expires_at", F.explode(F.sequence(first, last, F.expr("interval 1 hour"))).alias("hour"))
        .select("hour", "ip", "date_create", "expires_at")
    )


def detections_per_source_hour(spark: SparkSession, folder: str) -> DataFrame:
    per_row = bot_detections(spark, folder).groupBy(*DETECTION_COLUMNS).agg(F.count("*").alias("copies"))
    return per_row.groupBy("source_stream", floor_ts("date_create", 3600).alias("hour")).agg(
        F.sum("copies").alias("rows"),
        F.count("*").alias("distinct_rows"),
        F.count_distinct("ip").alias("ips"),
        F.count_distinct("batch_id").alias("batches"),
    )


def replayed_detection_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Log rows stored more than once (replayed micro-batches)."""
    return (
        bot_detections(spark, folder)
        .groupBy(*DETECTION_COLUMNS)
        .agg(F.count("*").alias("copies"))
        .where(F.col("copies") >= 2)
    )


def detection_profile_per_ip(spark: SparkSession, folder: str) -> DataFrame:
    per_row = bot_detections(spark, folder).select(*DETECTION_COLUMNS).distinct()
    return per_row.groupBy("ip").agg(
        F.min("date_create").alias("first_detected"),
        F.max("date_create").alias("last_detected"),
        F.count("*").alias("detections"),
        F.array_sort(F.collect_set("source_stream")).alias("sources"),
    )


def compare_detection_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Addresses found by the watermarked detector (left), the stateful one (right), or both."""
    det = bot_detections(spark, folder).where(F.col("source_stream").isin(STRUCTURED_TAG, STATEFUL_TAG))
    src = F.col("source_stream")
    per_ip = det.groupBy("ip").agg(
        F.max(F.when(src == STRUCTURED_TAG, F.col("date_create"))).alias("left_at"),
        F.max(F.when(src == STATEFUL_TAG, F.col("date_create"))).alias("right_at"),
    )
    status = (
        F.when(F.col("left_at").isNotNull() & F.col("right_at").isNotNull(), "both")
        .when(F.col("left_at").isNotNull(), "left_only")
        .otherwise("right_only")
    )
    return per_ip.select("ip", status.alias("status"), "left_at", "right_at")


def detection_agreement_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    det = bot_detections(spark, folder).where(F.col("source_stream").isin(STRUCTURED_TAG, STATEFUL_TAG))
    src = F.col("source_stream")
    per_ip = det.groupBy(floor_ts("date_create", 3600).alias("hour"), "ip").agg(
        F.max(src == STRUCTURED_TAG).alias("l"), F.max(src == STATEFUL_TAG).alias("r")
    )
    return per_ip.groupBy("hour").agg(
        F.count_if(F.col("l") & F.col("r")).alias("both"),
        F.count_if(F.col("l") & ~F.col("r")).alias("left_only"),
        F.count_if(~F.col("l") & F.col("r")).alias("right_only"),
    )


# DuckDB reference SQL over the same tables, used by the tests as an independent statement of each result.
# Blocks are worked out by brute force: the blocked state is evaluated at every detection and expiry instant.
_BLOCK_STATES_SQL = """
WITH d AS (SELECT DISTINCT ip, date_create, source_stream, expires_at, batch_id FROM bot_detections),
pts AS (SELECT ip, date_create AS p FROM d UNION SELECT ip, expires_at FROM d),
eff AS (
  SELECT pts.ip, pts.p,
         (SELECT e.expires_at FROM d e WHERE e.ip = pts.ip AND e.date_create <= pts.p
          ORDER BY e.date_create DESC, e.source_stream DESC, e.expires_at DESC LIMIT 1) AS x
  FROM pts),
st AS (
  SELECT ip, p, coalesce(x > p, false) AS blocked, lead(p) OVER (PARTITION BY ip ORDER BY p) AS nxt,
         coalesce(lag(coalesce(x > p, false)) OVER (PARTITION BY ip ORDER BY p), false) AS was_blocked
  FROM eff),
g AS (
  SELECT *, sum(CASE WHEN blocked AND NOT was_blocked THEN 1 ELSE 0 END)
              OVER (PARTITION BY ip ORDER BY p ROWS UNBOUNDED PRECEDING) AS grp
  FROM st),
periods AS (
  SELECT ip, min(p) AS blocked_from, max(nxt) AS blocked_until FROM g WHERE blocked GROUP BY ip, grp)
"""

BLOCKLIST_INTERVALS_SQL = _BLOCK_STATES_SQL + """
SELECT periods.ip, blocked_from, blocked_until,
       (SELECT count(*) FROM d WHERE d.ip = periods.ip AND d.date_create >= blocked_from AND d.date_create < blocked_until) AS detections
FROM periods
"""

REPEAT_OFFENDERS_SQL = _BLOCK_STATES_SQL + """
SELECT ip, count(*) AS periods, min(blocked_from) AS first_blocked,
       sum(epoch_us(blocked_until) - epoch_us(blocked_from)) / 1e6 AS blocked_seconds
FROM periods GROUP BY ip HAVING count(*) >= 3
"""

BLOCKLIST_CHURN_PER_HOUR_SQL = _BLOCK_STATES_SQL + """
SELECT hour, count(*) FILTER (kind = 's') AS started, count(*) FILTER (kind = 'r') AS released
FROM (SELECT date_trunc('hour', blocked_from) AS hour, 's' AS kind FROM periods
      UNION ALL SELECT date_trunc('hour', blocked_until), 'r' FROM periods)
GROUP BY hour
"""

BLOCKED_IPS_PER_MINUTE_SQL = _BLOCK_STATES_SQL + """
, minutes AS (
  SELECT unnest(generate_series(date_trunc('minute', min(date_create)), date_trunc('minute', max(expires_at)), INTERVAL 1 MINUTE)) AS minute
  FROM d)
SELECT minute, (SELECT count(*) FROM periods WHERE blocked_from <= minute AND minute < blocked_until) AS blocked
FROM minutes
"""

HOURLY_BLOCKLIST_SNAPSHOTS_SQL = """
WITH hours AS (
  SELECT unnest(generate_series(date_trunc('hour', min(date_create)), max(expires_at), INTERVAL 1 HOUR)) AS hour
  FROM bot_detections),
ranked AS (
  SELECT h.hour, b.ip, b.date_create, b.expires_at,
         row_number() OVER (PARTITION BY h.hour, b.ip ORDER BY b.date_create DESC, b.source_stream DESC, b.expires_at DESC) AS rn
  FROM hours h JOIN bot_detections b ON b.date_create <= h.hour)
SELECT hour, ip, date_create, expires_at FROM ranked WHERE rn = 1 AND expires_at > hour
"""

BLOCKLIST_LOOKUP_SQL = """
WITH a AS (SELECT max(date_create) AS as_of FROM bot_detections),
r AS (
  SELECT b.*, a.as_of,
         row_number() OVER (PARTITION BY ip ORDER BY date_create DESC, source_stream DESC, expires_at DESC) AS rn
  FROM bot_detections b, a WHERE b.date_create <= a.as_of)
SELECT ip, date_create, source_stream, expires_at FROM r WHERE rn = 1 AND expires_at > as_of
"""

DETECTIONS_PER_SOURCE_HOUR_SQL = """
SELECT source_stream, date_trunc('hour', date_create) AS hour, sum(c)::BIGINT AS rows, count(*) AS distinct_rows,
       count(DISTINCT ip) AS ips, count(DISTINCT batch_id) AS batches
FROM (SELECT ip, date_create, source_stream, expires_at, batch_id, count(*) AS c FROM bot_detections GROUP BY ALL)
GROUP BY ALL
"""

REPLAYED_DETECTION_ROWS_SQL = """
SELECT ip, date_create, source_stream, expires_at, batch_id, count(*) AS copies
FROM bot_detections GROUP BY ALL HAVING count(*) >= 2
"""

DETECTION_PROFILE_PER_IP_SQL = """
SELECT ip, min(date_create) AS first_detected, max(date_create) AS last_detected, count(*) AS detections,
       list_sort(list_distinct(list(source_stream))) AS sources
FROM (SELECT DISTINCT ip, date_create, source_stream, expires_at, batch_id FROM bot_detections)
GROUP BY ip
"""

COMPARE_DETECTION_RUNS_SQL = """
SELECT ip,
       CASE WHEN l IS NOT NULL AND r IS NOT NULL THEN 'both' WHEN l IS NOT NULL THEN 'left_only' ELSE 'right_only' END AS status,
       l AS left_at, r AS right_at
FROM (SELECT ip, max(date_create) FILTER (source_stream = 'StructedStream') AS l,
             max(date_create) FILTER (source_stream = 'DStream') AS r
      FROM bot_detections WHERE source_stream IN ('StructedStream', 'DStream') GROUP BY ip)
"""

DETECTION_AGREEMENT_BY_HOUR_SQL = """
SELECT hour, count(*) FILTER (l AND r) AS "both", count(*) FILTER (l AND NOT r) AS left_only,
       count(*) FILTER (r AND NOT l) AS right_only
FROM (SELECT date_trunc('hour', date_create) AS hour, ip, bool_or(source_stream = 'StructedStream') AS l,
             bool_or(source_stream = 'DStream') AS r
      FROM bot_detections WHERE source_stream IN ('StructedStream', 'DStream') GROUP BY ALL)
GROUP BY hour
"""
