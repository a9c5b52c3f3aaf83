"""How fast an address clicks, and how it moves between categories."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from traffic_screen.config import SLIDING, WindowSpec
from traffic_screen.functions.timecols import floor_ts
from traffic_screen.operators.hours import by_hour, changes, in_windows, whole_hours
from traffic_screen.operators.windows import CHUNK_SECONDS


def with_previous_event(events: DataFrame, within_seconds: int) -> DataFrame:
    """Adds ``previous_ts`` and ``previous_category`` of the address's event just before, if it is less than ``within_seconds`` old.

    Events run by time, then arrival, then ingest id.  An address is split into
    hours; the end of each hour is also looked at by the next one, so that a
    busy address never has to be sorted in one task.
    """
    seconds = F.unix_seconds("ts")
    hour = seconds - F.pmod(seconds, F.lit(CHUNK_SECONDS))
    is_late = seconds - hour >= CHUNK_SECONDS - within_seconds
    hours = F.when(is_late, F.array(hour, hour + CHUNK_SECONDS)).otherwise(F.array(hour))
    order = Window.partitionBy("ip", "chunk").orderBy("ts", "received_at", "ingest_id", "category_id", "action")
    seen = events.withColumn("own", hour).withColumn("chunk", F.explode(hours)).withColumn("before", F.lag(F.struct("ts", "category_id")).over(order))
    recent = F.unix_seconds("before.ts") > seconds - within_seconds
    previous = [F.when(recent, F.col(f"before.{c}")).alias(name) for c, name in (("ts", "previous_ts"), ("category_id", "previous_category"))]
    return seen.where("own = chunk").select(*events.columns, *previous)


def category_moves(events: DataFrame, spec: WindowSpec = SLIDING) -> DataFrame:
    """clicks_per_minute, transitions and distinct_transitions per (ip, window_start).

    A transition is an event in another category than the address's event just
    before it.  It belongs to the windows that hold both events.  The slide has
    to be whole minutes.
    """
    moved = F.col("previous_category") != F.col("category_id")
    left, entered = F.col("previous_category").cast("long"), F.col("category_id").cast("long")
    pair = F.when(moved, F.shiftleft(left, 32).bitwiseOR(entered.bitwiseAND(F.lit(0xFFFFFFFF))))
    since = F.when(moved, F.unix_seconds(floor_ts("previous_ts", 60)))
    counted = [F.count("*").alias("n"), F.count_if(F.col("action") == "click").alias("clicks")]
    minutes = with_previous_event(events, spec.span_seconds).groupBy("ip", floor_ts("ts", 60).alias("bucket"), pair.alias("pair"), since.alias("since")).agg(*counted)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, hour in whole_hours(batches):
            for windows in in_windows(table, hour, spec):
                yield _moves(table, *windows)

    totals = by_hour(minutes, spec, "bucket", "pair", "pair", "since", "n", "clicks").mapInArrow(run, "ip string, start long, clicks long, transitions long, distinct_transitions long")
    return totals.select(
        "ip", F.timestamp_seconds("start").alias("window_start"), (F.col("clicks") / (spec.span_seconds / 60)).alias("clicks_per_minute"), "transitions", "distinct_transitions"
    )


def _moves(table: pa.Table, row: np.ndarray, start: np.ndarray, window: np.ndarray) -> pa.RecordBatch:
    """Clicks and moves of windows whose rows stand together in the order of their moves."""
    new = changes(window)
    first, own = np.flatnonzero(new), np.cumsum(new) - 1
    since = table["since"].fill_null(np.iinfo(np.int64).min).to_numpy()[row]
    held = since >= start
    pair = table["pair"].fill_null(0).to_numpy()[row][held]
    distinct = np.bincount(own[held][changes(own[held], pair)], minlength=len(first))
    sums = [np.add.reduceat(table["clicks"].to_numpy()[row], first), np.add.reduceat(table["n"].to_numpy()[row] * held, first)]
    ip = table["ip"].combine_chunks().take(pa.array(row[first]))
    return pa.RecordBatch.from_arrays([ip, *map(pa.array, (start[first], *sums, distinct))], ["ip", "start", "clicks", "transitions", "distinct_transitions"])
