"""From an event's arrival to the stored detection it caused."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from traffic_screen.config import DEFAULT_THRESHOLDS, SLIDING, Thresholds, WindowSpec
from traffic_screen.functions.rules import is_bot
from traffic_screen.functions.timecols import floor_ts
from traffic_screen.operators.events import action_indicators
from traffic_screen.operators.running import running_activity
from traffic_screen.operators.sequence import with_neighbours
from traffic_screen.operators.sizing import with_known_size
from traffic_screen.operators.windows import assign_windows


def read_by_trigger(events: DataFrame, triggers: DataFrame, arrived: str = "received_at") -> DataFrame:
    """Adds ``trigger`` (its start in microseconds) and ``stored_at``: the first finished trigger that started at or after the arrival.

    Events that no trigger read are left out.  ``triggers`` has trigger_id,
    started_at and stored_at; those without stored_at broke off.  Triggers and
    events meet by minute, within which only a few triggers start.
    """
    minute = lambda micros: F.floor(micros / F.lit(60_000_000))
    done = triggers.where(F.col("stored_at").isNotNull()).groupBy(F.unix_micros("started_at").alias("trigger")).agg(F.min_by("stored_at", "trigger_id").alias("stored_at"))
    spans = with_neighbours(done, [], "trigger", F.floor(F.col("trigger") / F.lit(86_400_000_000)), ["stored_at"])
    after = F.coalesce(F.col("prev_trigger"), F.col("trigger") - 1)
    spans = spans.select("trigger", "stored_at", after.alias("__after"), F.explode(F.sequence(minute(after), minute(F.col("trigger")))).alias("__minute"))
    # The first trigger reads whatever arrived before it.
    first = done.select(F.min("trigger")).scalar()
    timed = events.withColumn("__arrived", F.greatest(F.unix_micros(arrived), first)).withColumn("__minute", minute(F.col("__arrived")))
    read = timed.join(with_known_size(spans), "__minute").where((F.col("__after") < F.col("__arrived")) & (F.col("__arrived") <= F.col("trigger")))
    return read.drop("__arrived", "__minute", "__after")


def detection_latency(
    events: DataFrame, triggers: DataFrame, target_seconds: int, spec: WindowSpec = SLIDING, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """One row per window ever judged a bot: when its deciding event arrived and when the detection was stored.

    ``events`` are typed events with ingest_id and received_at.  A window is
    detected by the first trigger after which its totals so far are a bot's.  Of
    the events that this trigger added, the deciding one is the earliest from
    which on the totals stay a bot's.
    """
    read = action_indicators(read_by_trigger(events, triggers))
    minutes = read.groupBy("ip", floor_ts("ts", 60).alias("minute"), "trigger", "category_id").agg(F.sum("is_click").alias("is_click"), F.sum("is_view").alias("is_view"))
    detected = running_activity(minutes, "trigger", spec=spec).where(is_bot(thresholds)).groupBy("ip", "window_start").agg(F.min("batch").alias("detected_by"))
    detected = with_known_size(detected)

    # What the window held before that trigger, one row per category, and then the trigger's own events in order.
    # The minutes of detected windows are looked up, rather than the windows of all minutes.
    offsets = F.sequence(F.lit(0), F.lit(spec.span_seconds - 60), F.lit(60))
    held = detected.withColumn("minute", F.explode(F.transform(offsets, lambda s: F.timestamp_seconds(F.unix_seconds("window_start") + s))))
    before = minutes.join(held, ["ip", "minute"]).where(F.col("trigger") < F.col("detected_by"))
    before = before.groupBy("ip", "window_start", "category_id").agg(F.sum("is_click").alias("is_click"), F.sum("is_view").alias("is_view"))
    here = detected.withColumnRenamed("detected_by", "trigger")
    own = assign_windows(read.join(here.select("ip", "trigger").distinct(), ["ip", "trigger"], "left_semi"), spec).join(here, ["ip", "window_start", "trigger"])
    own = own.select("ip", "window_start", "category_id", "is_click", "is_view", "received_at", "ingest_id", "stored_at")
    steps = own.unionByName(before, allowMissingColumns=True)

    window = Window.partitionBy("ip", "window_start")
    order = window.orderBy(F.asc_nulls_first("received_at"), "ingest_id", "category_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    seen = Window.partitionBy("ip", "window_start", "category_id").orderBy(F.asc_nulls_first("received_at"), "ingest_id")
    steps = steps.withColumn("new", (F.row_number().over(seen) == 1).cast("int")).withColumns(
        {"clicks": F.sum("is_click").over(order), "views": F.sum("is_view").over(order), "n_categories": F.sum("new").over(order)}
    )
    place = F.struct("received_at", "ingest_id")
    steps = steps.where("received_at is not null").withColumns({"bot": is_bot(thresholds), "place": place})
    last_other = F.max(F.when(~F.col("bot"), F.col("place"))).over(window)
    deciding = steps.withColumn("other", last_other).where(F.col("other").isNull() | (F.col("place") > F.col("other")))
    decided = deciding.groupBy("ip", "window_start").agg(F.min("received_at").alias("decided_at"), F.min("stored_at").alias("stored_at"))
    seconds = (F.unix_micros("stored_at") - F.unix_micros("decided_at")) / F.lit(1_000_000.0)
    return decided.withColumn("latency_seconds", seconds).withColumn("within_target", F.col("latency_seconds") <= target_seconds)
