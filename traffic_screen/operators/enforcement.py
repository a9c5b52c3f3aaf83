"""Screening traffic against the blocklist that was in force when it arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from traffic_screen.operators.blocklist import HISTORY_CHUNK_SECONDS


def screen_events(events: DataFrame, detections: DataFrame, arrived: str = "received_at") -> DataFrame:
    """Adds ``blocked`` and ``detected_at`` to every event, judged at its time ``arrived``.

    An event is blocked when its address's latest detection up to then has not
    expired; ``detected_at`` is that detection's time.  A null address or arrival
    is never blocked.  Copies in the detection log change nothing.

    Events and detections meet by address and hour, so the traffic of a busy
    address is spread over its hours.  Each hour starts with the last detection
    before it, which is carried over from one row per address and hour.
    """
    hour = lambda t: F.floor(F.unix_micros(t) / F.lit(HISTORY_CHUNK_SECONDS * 1_000_000))
    state = F.struct("date_create", "source_stream", "expires_at")
    known = detections.where("ip is not null").select("ip", hour("date_create").alias("__hour"), F.unix_micros("date_create").alias("__at"), state.alias("__state"))

    # One row per address and hour that has events or detections: the last detection of all earlier hours.
    before = Window.partitionBy("ip").orderBy("__hour").rowsBetween(Window.unboundedPreceding, -1)
    busy = events.where(F.col("ip").isNotNull()).select("ip", hour(arrived).alias("__hour"), F.lit(None).cast(known.schema["__state"].dataType).alias("__state"))
    carried = busy.join(known.select("ip").distinct(), "ip", "left_semi").unionByName(known.drop("__at")).groupBy("ip", "__hour").agg(F.max("__state").alias("__last"))
    carried = carried.select("ip", "__hour", F.lit(None).cast("long").alias("__at"), F.max("__last").over(before).alias("__state")).where("__state is not null")

    row = F.struct(*[F.col(f"`{c}`") for c in events.columns])
    merged = events.select("ip", hour(arrived).alias("__hour"), F.unix_micros(arrived).alias("__at"), row.alias("__event")).unionByName(
        known.unionByName(carried), allowMissingColumns=True
    )
    upto = Window.partitionBy("ip", "__hour").orderBy(F.asc_nulls_first("__at"), F.col("__event").isNotNull()).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    judged = merged.withColumn("__state", F.max("__state").over(upto)).where("__event is not null")
    blocked = F.coalesce(F.unix_micros("__state.expires_at") > F.col("__at"), F.lit(False))
    return judged.select("__event.*", blocked.alias("blocked"), F.when(blocked, F.col("__state.date_create")).alias("detected_at"))


def write_screened(screened: DataFrame, path: str) -> None:
    """Stores passed and blocked events apart, in the folders ``verdict=passed`` and ``verdict=blocked``, in one write."""
    verdict = F.when(F.col("blocked"), "blocked").otherwise("passed")
    screened.withColumn("verdict", verdict).write.partitionBy("verdict").parquet(path)
