"""Correcting stored detections after more traffic of their time has come in."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from traffic_screen.config import DEFAULT_THRESHOLDS, MAX_EPOCH_MILLIS, MAX_EPOCH_SECONDS, SLIDING, Thresholds, WindowSpec
from traffic_screen.functions.rules import is_bot, with_rule_flags
from traffic_screen.functions.timecols import floor_ts
from traffic_screen.operators.activity import window_activity
from traffic_screen.operators.detections import flagged_buckets
from traffic_screen.operators.sizing import with_known_size
from traffic_screen.operators.windows import assign_windows

KEY = ["ip", "window_start"]


def sent_in_milliseconds(wire: DataFrame) -> DataFrame:
    """The wire rows whose event time only makes sense as milliseconds, with it in seconds, rounded down."""
    late = wire.where(F.col("unixTime").between(MAX_EPOCH_SECONDS + 1, MAX_EPOCH_MILLIS))
    return late.withColumn("unixTime", F.expr("unixTime div 1000"))


def detection_changes(known: DataFrame, added: DataFrame, spec: WindowSpec = SLIDING, thresholds: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """How the verdicts on ``known`` events change once ``added`` events count too.

    Both hold ts, category_id, ip and action; repeated rows count each time.  A
    row per address and window that holds an added event and is a bot before or
    after: ``change`` is 'added', 'removed' or 'updated', the totals and flags
    are those of all events.  Without added events there are no changes.

    Only the minutes of the touched windows are read again, so the work on
    known events after their scan grows with what was added.
    """
    events = added.select("ts", "category_id", "ip", "action")
    minutes = events.select("ip", floor_ts("ts", spec.slide_seconds).alias("minute")).distinct()
    touched = with_known_size(assign_windows(minutes, spec, "minute").select(*KEY).distinct())
    affected = with_known_size(flagged_buckets(touched, spec))
    before = known.withColumn("bucket", floor_ts("ts", spec.slide_seconds)).join(affected, ["ip", "bucket"], "left_semi").select(*events.columns)
    before = with_known_size(before)

    old = window_activity(before, spec, "count", last_event_ts=False).where(is_bot(thresholds)).select(*KEY, F.lit(True).alias("was_bot"))
    new = with_rule_flags(window_activity(before.union(events), spec, "count"), thresholds).withColumn("now_bot", F.expr("r1 or r2 or r3"))
    both = new.join(touched, KEY, "left_semi").join(old, KEY, "left").where("was_bot or now_bot")
    change = F.when(F.col("was_bot").isNull(), "added").when(F.col("now_bot"), "updated").otherwise("removed")
    return both.select(*KEY, change.alias("change"), "window_end", "clicks", "views", "n_categories", "last_event_ts", "r1", "r2", "r3")


def corrected(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """``stored`` flagged windows with ``changes`` applied; all others stay, and applying them again changes nothing."""
    return stored.join(changes, KEY, "left_anti").unionByName(changes.where("change <> 'removed'").select(*stored.columns))
