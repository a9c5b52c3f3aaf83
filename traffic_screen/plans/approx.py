"""Cheap traffic dashboards built on mergeable sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from traffic_screen.config import SLIDING
from traffic_screen.functions.timecols import floor_ts
from traffic_screen.operators import activity as act
from traffic_screen.plans.activity import known_events

# HyperLogLog++ relative standard deviation: about 0.8 % error, 16 KB of registers per minute.
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile sketch: 1 / 10000 of the group size.
QUANTILE_ACCURACY = 10_000
# Share of all traffic that makes an address a heavy hitter.
HEAVY_HITTER_SHARE = 0.005


def approx_distinct_ips_per_minute(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct active addresses per minute of event time (HyperLogLog++ per minute)."""
    return (
        known_events(spark, folder)
        .groupBy(floor_ts("ts", 60).alias("minute"))
        .agg(F.approx_count_distinct("ip", DISTINCT_RSD).alias("ips"))
    )


def approx_window_size_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Events per (ip, window) per hour: exact count and sketched p50, p90, p99, p99.9."""
    wa = act.window_activity(known_events(spark, folder), SLIDING, categories="none", last_event_ts=False)
    size = (F.col("clicks") + F.col("views")).cast("long")
    q = F.percentile_approx(size, [0.5, 0.9, 0.99, 0.999], QUANTILE_ACCURACY)
    return (
        wa.groupBy(floor_ts("window_start", 3600).alias("hour"))
        .agg(F.count("*").alias("n"), q.alias("q"))
        .select("hour", "n", *[F.col("q")[i].alias(name) for i, name in enumerate(("p50", "p90", "p99", "p999"))])
    )


def approx_heavy_hitter_ips(spark: SparkSession, folder: str) -> DataFrame:
    """Addresses sending at least half a percent of all click and view traffic, with their counts.

    Counts per address are aggregated before the shuffle, so a hot address
    costs one partial row per task; the total is a scalar subquery of the
    same scan.  The counts are exact, well inside the allowed error.
    """
    events = known_events(spark, folder).select("ip")
    total = events.select(F.count("*")).scalar()
    per_ip = events.groupBy("ip").agg(F.count("*").alias("events"))
    return per_ip.where(F.col("events") >= F.lit(HEAVY_HITTER_SHARE) * total)
