"""What a watermarked streaming detector does, computed from a table.

A watermarked streaming aggregation over sliding windows behaves, trigger by
trigger, like this:

* the watermark of a trigger is the largest event time seen in earlier
  triggers minus the allowed lateness (none for the first trigger);
* an event adds to one of its windows only when that window ends after the
  watermark, so a late event may count in only some of its windows;
* after each trigger every window that gained events is judged on its
  running totals, and a verdict is never withdrawn.

Given each event's trigger (a number that grows with trigger order), these
functions compute the same results with joins, aggregations and window
functions, so a detector's output over an archive can be reproduced, audited
or resumed without replaying thousands of micro-batches one by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from traffic_screen.config import DEFAULT_THRESHOLDS, SLIDING, WATERMARK_SECONDS, Thresholds, WindowSpec
from traffic_screen.functions.rules import is_bot
from traffic_screen.operators.events import action_indicators
from traffic_screen.operators.running import running_activity
from traffic_screen.operators.sequence import running_max
from traffic_screen.operators.sizing import with_known_size
from traffic_screen.operators.windows import assign_windows


def trigger_watermarks(
    events: DataFrame,
    trigger: str = "trigger",
    delay_seconds: int = WATERMARK_SECONDS,
    chunk: int = 86_400,
    seen_before_us: int | None = None,
) -> DataFrame:
    """One row per trigger with ``watermark_us``: max event time of earlier triggers minus the delay.

    ``seen_before_us`` is the largest event time of triggers processed
    earlier (when resuming); ``chunk`` groups triggers for the running max.
    """
    maxima = events.groupBy(trigger).agg(F.max(F.unix_micros("ts")).alias("__m"))
    carried = running_max(maxima, [], trigger, F.floor(F.col(trigger) / F.lit(chunk)), "__m", "__seen", inclusive=False)
    seen = F.col("__seen") if seen_before_us is None else F.greatest("__seen", F.lit(seen_before_us))
    return carried.select(trigger, (seen - F.lit(delay_seconds * 1_000_000)).alias("watermark_us"))


def windows_against_watermark(
    events: DataFrame,
    trigger: str = "trigger",
    spec: WindowSpec = SLIDING,
    delay_seconds: int = WATERMARK_SECONDS,
    chunk: int = 86_400,
    seen_before_us: int | None = None,
) -> DataFrame:
    """Each event's windows with its trigger's watermark and ``admitted`` (window ends after it).

    The per-trigger watermark table has one row per trigger; it is measured
    before it is broadcast to the events.
    """
    marks = with_known_size(trigger_watermarks(events, trigger, delay_seconds, chunk, seen_before_us))
    joined = events.join(marks, trigger, "left")
    windowed = assign_windows(action_indicators(joined), spec)
    admitted = F.col("watermark_us").isNull() | (F.unix_micros("window_end") > F.col("watermark_us"))
    return windowed.withColumn("admitted", admitted)


def flagged_over_triggers(
    admitted: DataFrame,
    trigger: str = "trigger",
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    judged_after: Column | None = None,
) -> DataFrame:
    """Windows judged a bot after at least one trigger, with final totals and the first such trigger.

    ``admitted`` holds admitted (event, window) rows.  Verdicts only count
    for triggers where ``judged_after`` holds (all by default), which lets a
    resumed run carry earlier totals in without judging them again.
    """
    running = running_activity(admitted, trigger)
    bot = is_bot(thresholds)
    if judged_after is not None:
        bot = bot & judged_after
    return (
        running.groupBy("ip", "window_start", "window_end")
        .agg(
            F.max("clicks").alias("clicks"),
            F.max("views").alias("views"),
            F.max("n_categories").alias("n_categories"),
            F.min(F.when(bot, F.col("batch"))).alias("flagged_trigger"),
        )
    )
