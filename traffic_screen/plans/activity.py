"""Queries over the archived event feed: events, windows and traffic profiles.

Each query takes the Spark session and the folder holding the tables and
returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from traffic_screen.config import CLICK, INCLUSIVE, SLIDING, VIEW
from traffic_screen.functions.rules import click_ratio, is_bot
from traffic_screen.functions.timecols import epoch_millis_to_ts, epoch_seconds_to_ts, floor_ts, utc_date
from traffic_screen.functions.wire import wire_json
from traffic_screen.operators import activity as act
from traffic_screen.operators import events as ev
from traffic_screen.operators.quantiles import exact_quantiles
from traffic_screen.operators.ranking import top_n_per_group
from traffic_screen.operators.windows import assign_windows
from traffic_screen.sources.tables import wire_events


def known_events(spark: SparkSession, folder: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Click and view events of the archived feed (valid rows, exact action match)."""
    return ev.keep_known_actions(wire_events(spark, folder), keep=keep)


def keep_known_actions(spark: SparkSession, folder: str) -> DataFrame:
    return known_events(spark, folder, keep=("ingest_id",))


def action_indicators(spark: SparkSession, folder: str) -> DataFrame:
    return ev.action_indicators(known_events(spark, folder, keep=("ingest_id",))).select(
        "ingest_id", "is_click", "is_view"
    )


def event_time_from_epoch(spark: SparkSession, folder: str) -> DataFrame:
    """Event time of every row read as seconds and as milliseconds, null when out of range."""
    return wire_events(spark, folder).select(
        "ingest_id",
        epoch_seconds_to_ts("unixTime").alias("ts_s"),
        epoch_millis_to_ts("unixTime").alias("ts_ms"),
    )


def minute_buckets(spark: SparkSession, folder: str) -> DataFrame:
    return ev.time_bucket(known_events(spark, folder, keep=("ingest_id",)), 60).select("ingest_id", "bucket")


def assign_sliding_windows(spark: SparkSession, folder: str) -> DataFrame:
    events = known_events(spark, folder, keep=("ingest_id",))
    return assign_windows(events, SLIDING).select("ingest_id", "window_start", "window_end")


def assign_inclusive_windows(spark: SparkSession, folder: str) -> DataFrame:
    events = known_events(spark, folder, keep=("ingest_id",))
    return assign_windows(events, INCLUSIVE).select("ingest_id", "window_start", "window_end")


def activity_by_ip(spark: SparkSession, folder: str) -> DataFrame:
    return act.activity_by_ip(known_events(spark, folder))


def window_activity(spark: SparkSession, folder: str) -> DataFrame:
    return act.window_activity(known_events(spark, folder), SLIDING)


def minute_bucket_activity(spark: SparkSession, folder: str) -> DataFrame:
    return act.bucket_activity(known_events(spark, folder), 60)


def merge_activity_buckets(spark: SparkSession, folder: str) -> DataFrame:
    return act.merge_activity(minute_bucket_activity(spark, folder), SLIDING)


def busiest_windows_top100(spark: SparkSession, folder: str) -> DataFrame:
    """The 100 (ip, window) pairs with the most events; Spark keeps a top-100 per task, then merges."""
    wa = act.window_activity(known_events(spark, folder), SLIDING, categories="count", last_event_ts=False)
    order = [(F.col("clicks") + F.col("views")).desc(), F.col("ip").asc(), F.col("window_start").asc()]
    top = wa.orderBy(*order).limit(100)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"),
        "ip",
        "window_start",
        "clicks",
        "views",
        "n_categories",
    )


def rule_metric_histograms(spark: SparkSession, folder: str) -> DataFrame:
    """How many windows (and addresses) take each value of the three rule metrics."""
    wa = act.window_activity(known_events(spark, folder), SLIDING, categories="count", last_event_ts=False)
    metrics = F.array(
        F.struct(F.lit("events").alias("metric"), F.expr("(clicks + views) div 50 * 50").alias("value")),
        F.struct(F.lit("ratio").alias("metric"), click_ratio().alias("value")),
        F.struct(F.lit("categories").alias("metric"), F.col("n_categories").cast("long").alias("value")),
    )
    return (
        wa.select("ip", F.explode(metrics).alias("m"))
        .groupBy(F.col("m.metric").alias("metric"), F.col("m.value").alias("value"))
        .agg(F.count("*").alias("windows"), F.count_distinct("ip").alias("ips"))
    )


def top_ips_per_hour(spark: SparkSession, folder: str) -> DataFrame:
    """The ten busiest addresses per hour of event time, ties by address."""
    per_ip = (
        known_events(spark, folder)
        .groupBy(floor_ts("ts", 3600).alias("hour"), "ip")
        .agg(F.count("*").alias("events"))
    )
    ranked = top_n_per_group(per_ip, ["hour"], [F.col("events").desc(), F.col("ip").asc()], 10, ["ip"])
    return ranked.select("hour", F.col("rank").cast("int").alias("rank"), "ip", "events")


def ip_daily_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per address and UTC day: volume, mix, categories, peak window and flagged windows."""
    events = act.action_indicators(known_events(spark, folder))
    daily = events.groupBy("ip", utc_date("ts").alias("day")).agg(
        F.count("*").alias("events"),
        F.sum("is_click").alias("clicks"),
        F.sum("is_view").alias("views"),
        F.count_distinct("category_id").alias("categories"),
    )
    windows = act.window_activity(events, SLIDING, categories="count", last_event_ts=False)
    per_day = windows.groupBy("ip", utc_date("window_start").alias("day")).agg(
        F.max(F.col("clicks") + F.col("views")).alias("peak_window_events"),
        F.count_if(is_bot()).alias("flagged_windows"),
    )
    return daily.join(per_day, ["ip", "day"], "left").select(
        "ip",
        "day",
        "events",
        "clicks",
        "views",
        "categories",
        F.coalesce("peak_window_events", F.lit(0)).cast("long").alias("peak_window_events"),
        F.coalesce("flagged_windows", F.lit(0)).cast("long").alias("flagged_windows"),
    )


def hourly_traffic_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly volume of valid records, whatever their action."""
    rows = ev.valid_wire_rows(wire_events(spark, folder))
    a = F.col("actionType")
    return rows.groupBy(floor_ts(epoch_seconds_to_ts("unixTime"), 3600).alias("hour")).agg(
        F.count("*").alias("rows"),
        F.count_if(a == CLICK).alias("clicks"),
        F.count_if(a == VIEW).alias("views"),
        F.count_if(~a.isin(CLICK, VIEW)).alias("other_actions"),
        F.count_distinct("ip").alias("ips"),
        F.count_distinct("categoryId").alias("categories"),
    )


def partner_lateness_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Arrival delay per partner: exact nearest-rank p50/p90/p99, maximum and share over 20 minutes."""
    rows = ev.valid_wire_rows(wire_events(spark, folder)).select(
        "partner",
        (F.unix_micros("received_at") - F.col("unixTime") * F.lit(1_000_000)).alias("delay_us"),
    )
    summary = rows.groupBy("partner").agg(
        F.count("*").alias("rows"),
        F.max("delay_us").alias("max_us"),
        F.count_if(F.col("delay_us") > 1_200_000_000).alias("late"),
    )
    q = exact_quantiles(rows, ["partner"], "delay_us", [50, 90, 99], bucket_width=1_000_000)
    sec = F.lit(1_000_000.0)
    return summary.join(q, "partner").select(
        "partner",
        "rows",
        (F.col("p50") / sec).alias("p50"),
        (F.col("p90") / sec).alias("p90"),
        (F.col("p99") / sec).alias("p99"),
        (F.col("max_us") / sec).alias("max_delay"),
        (F.col("late") / F.col("rows")).alias("late_share"),
    )


def redelivered_event_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per partner: received records, distinct events and the extra copies among them."""
    per_event = wire_events(spark, folder).groupBy("partner", "unixTime", "categoryId", "ip", "actionType").agg(
        F.count("*").alias("copies")
    )
    return per_event.groupBy("partner").agg(
        F.sum("copies").alias("rows"),
        F.count("*").alias("distinct_events"),
        (F.sum("copies") - F.count("*")).alias("extra_copies"),
    )


def feed_time_unit_check(spark: SparkSession, folder: str) -> DataFrame:
    """Per partner: how many event times look like seconds, like milliseconds, or neither."""
    t = F.col("unixTime")
    seconds = (t >= 0) & (t <= 253402300799)
    millis = (t > 253402300799) & (t <= 253402300799999)
    future = seconds & ((t - F.lit(86_400)) * F.lit(1_000_000) > F.unix_micros("received_at"))
    return wire_events(spark, folder).groupBy("partner").agg(
        F.count("*").alias("rows"),
        F.count_if(t.isNull()).alias("null_time"),
        F.count_if(seconds).alias("seconds"),
        F.count_if(millis).alias("millis_like"),
        F.count_if(t.isNotNull() & ~seconds & ~millis).alias("out_of_range"),
        F.count_if(future).alias("future"),
    )


def event_export_job(spark: SparkSession, folder: str) -> DataFrame:
    """Valid archived records as wire JSON lines with epoch seconds (see ``sources.files.write_lines``)."""
    rows = ev.valid_wire_rows(wire_events(spark, folder))
    return rows.select("ingest_id", wire_json().alias("value"))


# DuckDB reference SQL over the same tables, used by the tests as an independent statement of each result.
KNOWN_EVENTS_SQL = """
SELECT ingest_id, received_at, partner, unixTime AS t, to_timestamp(unixTime) AS ts,
       categoryId AS category_id, ip, actionType AS action
FROM wire_events
WHERE unixTime BETWEEN 0 AND 253402300799 AND categoryId IS NOT NULL AND ip IS NOT NULL
  AND actionType IN ('click', 'view')
"""

KEEP_KNOWN_ACTIONS_SQL = f"SELECT ingest_id, ts, category_id, ip, action FROM ({KNOWN_EVENTS_SQL})"

ACTION_INDICATORS_SQL = f"""
SELECT ingest_id, (action = 'click')::BIGINT AS is_click, (action = 'view')::BIGINT AS is_view
FROM ({KNOWN_EVENTS_SQL})
"""

EVENT_TIME_FROM_EPOCH_SQL = """
SELECT ingest_id,
       CASE WHEN unixTime BETWEEN 0 AND 253402300799 THEN to_timestamp(unixTime) END AS ts_s,
       CASE WHEN unixTime BETWEEN 0 AND 253402300799999 THEN epoch_ms(unixTime) END AS ts_ms
FROM wire_events
"""

MINUTE_BUCKETS_SQL = f"SELECT ingest_id, to_timestamp(t // 60 * 60) AS bucket FROM ({KNOWN_EVENTS_SQL})"

ASSIGN_SLIDING_WINDOWS_SQL = f"""
SELECT ingest_id, to_timestamp((t // 60 - i) * 60) AS window_start, to_timestamp((t // 60 - i) * 60 + 600) AS window_end
FROM ({KNOWN_EVENTS_SQL}), range(10) r(i)
"""

ASSIGN_INCLUSIVE_WINDOWS_SQL = f"""
SELECT ingest_id, to_timestamp((t // 60 - i) * 60) AS window_start, to_timestamp((t // 60 - i) * 60 + 660) AS window_end
FROM ({KNOWN_EVENTS_SQL}), range(11) r(i)
"""

ACTIVITY_BY_IP_SQL = f"""
SELECT ip, clicks, views, categories,
       clicks + views > 1000 OR clicks // greatest(views, 1) > 5 OR len(categories) > 5 AS bot
FROM (SELECT ip, count(*) FILTER (action = 'click') AS clicks, count(*) FILTER (action = 'view') AS views,
             list_sort(list_distinct(list(category_id))) AS categories
      FROM ({KNOWN_EVENTS_SQL}) GROUP BY ip)
"""

WINDOW_ACTIVITY_SQL = f"""
SELECT ip, to_timestamp(s) AS window_start, to_timestamp(s + 600) AS window_end,
       count(*) FILTER (action = 'click') AS clicks, count(*) FILTER (action = 'view') AS views,
       list_sort(list_distinct(list(category_id))) AS categories, max(ts) AS last_event_ts
FROM (SELECT *, (t // 60 - i) * 60 AS s FROM ({KNOWN_EVENTS_SQL}), range(10) r(i))
GROUP BY ip, s
"""

MINUTE_BUCKET_ACTIVITY_SQL = f"""
SELECT ip, to_timestamp(t // 60 * 60) AS bucket,
       count(*) FILTER (action = 'click') AS clicks, count(*) FILTER (action = 'view') AS views,
       list_sort(list_distinct(list(category_id))) AS categories, max(ts) AS last_event_ts
FROM ({KNOWN_EVENTS_SQL}) GROUP BY ip, t // 60 * 60
"""

MERGE_ACTIVITY_BUCKETS_SQL = WINDOW_ACTIVITY_SQL

BUSIEST_WINDOWS_TOP100_SQL = f"""
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY clicks + views DESC, ip, window_start)::INT AS rank,
         ip, window_start, clicks, views, len(categories)::INT AS n_categories
  FROM ({WINDOW_ACTIVITY_SQL}))
WHERE rank <= 100
"""

RULE_METRIC_HISTOGRAMS_SQL = f"""
SELECT metric, value, count(*) AS windows, count(DISTINCT ip) AS ips FROM (
  SELECT ip, 'events' AS metric, (clicks + views) // 50 * 50 AS value FROM ({WINDOW_ACTIVITY_SQL})
  UNION ALL SELECT ip, 'ratio', clicks // greatest(views, 1) FROM ({WINDOW_ACTIVITY_SQL})
  UNION ALL SELECT ip, 'categories', len(categories) FROM ({WINDOW_ACTIVITY_SQL}))
GROUP BY metric, value
"""

TOP_IPS_PER_HOUR_SQL = f"""
SELECT hour, rank, ip, events FROM (
  SELECT hour, ip, events, row_number() OVER (PARTITION BY hour ORDER BY events DESC, ip)::INT AS rank
  FROM (SELECT to_timestamp(t // 3600 * 3600) AS hour, ip, count(*) AS events FROM ({KNOWN_EVENTS_SQL}) GROUP BY ALL))
WHERE rank <= 10
"""

HOURLY_TRAFFIC_PROFILE_SQL = """
SELECT to_timestamp(unixTime // 3600 * 3600) AS hour, count(*) AS rows,
       count(*) FILTER (actionType = 'click') AS clicks, count(*) FILTER (actionType = 'view') AS views,
       count(*) FILTER (actionType NOT IN ('click', 'view')) AS other_actions,
       count(DISTINCT ip) AS ips, count(DISTINCT categoryId) AS categories
FROM wire_events
WHERE unixTime BETWEEN 0 AND 253402300799 AND categoryId IS NOT NULL AND ip IS NOT NULL AND actionType IS NOT NULL
GROUP BY 1
"""

PARTNER_LATENESS_PROFILE_SQL = """
WITH d AS (
  SELECT partner, epoch_us(received_at) - unixTime * 1000000 AS delay_us
  FROM wire_events
  WHERE unixTime BETWEEN 0 AND 253402300799 AND categoryId IS NOT NULL AND ip IS NOT NULL AND actionType IS NOT NULL
), r AS (
  SELECT partner, delay_us, row_number() OVER (PARTITION BY partner ORDER BY delay_us) AS rn,
         count(*) OVER (PARTITION BY partner) AS n
  FROM d
)
SELECT partner, max(n) AS rows,
       min(delay_us) FILTER (rn >= (50 * n + 99) // 100) / 1e6 AS p50,
       min(delay_us) FILTER (rn >= (90 * n + 99) // 100) / 1e6 AS p90,
       min(delay_us) FILTER (rn >= (99 * n + 99) // 100) / 1e6 AS p99,
       max(delay_us) / 1e6 AS max_delay,
       count(*) FILTER (delay_us > 1200000000) / max(n) AS late_share
FROM r GROUP BY partner
"""

REDELIVERED_EVENT_REPORT_SQL = """
SELECT partner, sum(c)::BIGINT AS rows, count(*) AS distinct_events, (sum(c) - count(*))::BIGINT AS extra_copies
FROM (SELECT partner, unixTime, categoryId, ip, actionType, count(*) AS c FROM wire_events GROUP BY ALL)
GROUP BY partner
"""

FEED_TIME_UNIT_CHECK_SQL = """
SELECT partner, count(*) AS rows,
       count(*) FILTER (unixTime IS NULL) AS null_time,
       count(*) FILTER (unixTime BETWEEN 0 AND 253402300799) AS seconds,
       count(*) FILTER (unixTime > 253402300799 AND unixTime <= 253402300799999) AS millis_like,
       count(*) FILTER (unixTime < 0 OR unixTime > 253402300799999) AS out_of_range,
       count(*) FILTER (unixTime BETWEEN 0 AND 253402300799
                        AND unixTime::HUGEINT * 1000000 > epoch_us(received_at)::HUGEINT + 86400000000) AS future
FROM wire_events GROUP BY partner
"""

IP_DAILY_PROFILE_SQL = f"""
WITH k AS ({KNOWN_EVENTS_SQL}),
daily AS (
  SELECT ip, (t // 86400) AS d, count(*) AS events, count(*) FILTER (action = 'click') AS clicks,
         count(*) FILTER (action = 'view') AS views, count(DISTINCT category_id) AS categories
  FROM k GROUP BY ALL),
w AS (
  SELECT ip, s // 86400 AS d, max(clicks + views) AS peak,
         count(*) FILTER (clicks + views > 1000 OR clicks // greatest(views, 1) > 5 OR n > 5) AS flagged
  FROM (SELECT ip, s, count(*) FILTER (action = 'click') AS clicks, count(*) FILTER (action = 'view') AS views,
               count(DISTINCT category_id) AS n
        FROM (SELECT *, (t // 60 - i) * 60 AS s FROM k, range(10) r(i)) GROUP BY ip, s)
  GROUP BY ALL)
SELECT daily.ip, to_timestamp(daily.d * 86400)::DATE AS day, events, clicks, views, categories,
       coalesce(peak, 0) AS peak_window_events, coalesce(flagged, 0) AS flagged_windows
FROM daily LEFT JOIN w ON daily.ip = w.ip AND daily.d = w.d
"""
