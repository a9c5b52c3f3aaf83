"""From wire records to typed click/view events."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from traffic_screen.config import CLICK, KNOWN_ACTIONS, MAX_EPOCH_MILLIS, MAX_EPOCH_SECONDS, VIEW
from traffic_screen.functions.timecols import epoch_to_ts, floor_ts


def is_valid_wire(unit: str = "s") -> Column:
    """All four wire fields present and the event time within range."""
    upper = MAX_EPOCH_SECONDS if unit == "s" else MAX_EPOCH_MILLIS
    t = F.col("unixTime")
    return (
        t.isNotNull()
        & F.col("categoryId").isNotNull()
        & F.col("ip").isNotNull()
        & F.col("actionType").isNotNull()
        & (t >= 0)
        & (t <= upper)
    )


def is_known_action(col: str = "actionType") -> Column:
    """Exactly 'click' or 'view': case and spaces matter."""
    return F.col(col).isin(*KNOWN_ACTIONS)


def valid_wire_rows(wire: DataFrame, unit: str = "s") -> DataFrame:
    return wire.where(is_valid_wire(unit))


def keep_known_actions(wire: DataFrame, keep: Sequence[str] = (), unit: str = "s") -> DataFrame:
    """Valid wire rows with a click or view, as typed events.

    Returns ``keep`` columns followed by ts, category_id, ip and action.
    Both predicates are plain comparisons, so they reach the Parquet scan.
    """
    return wire.where(is_valid_wire(unit) & is_known_action()).select(
        *keep,
        epoch_to_ts("unixTime", unit).alias("ts"),
        F.col("categoryId").alias("category_id"),
        "ip",
        F.col("actionType").alias("action"),
    )


def action_indicators(events: DataFrame, action: str = "action") -> DataFrame:
    """Adds is_click and is_view, 0/1 counters that sum to the click and view totals."""
    a = F.col(action)
    return events.withColumns(
        {"is_click": (a == CLICK).cast("long"), "is_view": (a == VIEW).cast("long")}
    )


def with_event_time(df: DataFrame, unit: str = "s", source: str = "unixTime", target: str = "ts") -> DataFrame:
    """Event time from the epoch number; out-of-range values become null instead of failing."""
    return df.withColumn(target, epoch_to_ts(source, unit))


def time_bucket(df: DataFrame, seconds: int = 60, ts: str = "ts", target: str = "bucket") -> DataFrame:
    """Event time floored to a multiple of ``seconds`` since the epoch."""
    return df.withColumn(target, floor_ts(ts, seconds))
