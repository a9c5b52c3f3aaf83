"""Activity aggregates per address: over the whole input, per bucket, per window.

Every aggregate here has a partial step that runs before the shuffle, so a very
busy address is reduced to one partial row per key and map task before anything
moves.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from traffic_screen.config import DEFAULT_THRESHOLDS, SLIDING, Thresholds, WindowSpec
from traffic_screen.functions.rules import flag_bots, is_bot
from traffic_screen.functions.timecols import floor_ts
from traffic_screen.operators.events import action_indicators
from traffic_screen.operators.hours import by_hour, changes, in_windows, whole_hours
from traffic_screen.operators.windows import windows_in_chunks


def _counters(events: DataFrame) -> DataFrame:
    if "is_click" in events.columns and "is_view" in events.columns:
        return events
    return action_indicators(events)


def category_list(col: str = "category_id") -> Column:
    """Ascending distinct list of categories."""
    return F.array_sort(F.collect_set(col))


def activity_aggs(categories: str = "list", last_event_ts: bool = True) -> list[Column]:
    """Click and view totals, categories as an ascending list or as a distinct count, latest time."""
    aggs = [F.sum("is_click").alias("clicks"), F.sum("is_view").alias("views")]
    if categories == "list":
        aggs.append(category_list().alias("categories"))
    elif categories == "count":
        aggs.append(F.count_distinct("category_id").cast("int").alias("n_categories"))
    if last_event_ts:
        aggs.append(F.max("ts").alias("last_event_ts"))
    return aggs


def activity_by_ip(events: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Whole-input activity per address and the rule verdict on it (no window)."""
    agg = _counters(events).groupBy("ip").agg(*activity_aggs("list", last_event_ts=False))
    return agg.withColumn("n_categories", F.size("categories")).withColumn(
        "bot", is_bot(thresholds)
    ).drop("n_categories")


def window_activity(
    events: DataFrame, spec: WindowSpec = SLIDING, categories: str = "list", last_event_ts: bool = True
) -> DataFrame:
    """Totals per (ip, window): clicks, views, categories and the latest event time.

    ``categories="list"`` gives the ascending distinct list; ``"count"``
    gives n_categories.

    Events are first reduced to buckets that lie in the same windows, so what
    is expanded to windows is one row per address, bucket and category.
    """
    bucket = floor_ts("ts", math.gcd(spec.span_seconds, spec.slide_seconds)).alias("bucket")
    sums = [F.sum(c).alias(c) for c in ("is_click", "is_view")]
    buckets = _counters(events).groupBy("ip", bucket, "category_id").agg(*sums, F.max(F.unix_micros("ts")).alias("latest"))
    return bucket_windows(buckets, spec, categories, last_event_ts)


def bucket_windows(buckets: DataFrame, spec: WindowSpec = SLIDING, categories: str = "list", last_event_ts: bool = True) -> DataFrame:
    """``window_activity`` from totals per ip, ``bucket`` and category_id; ``latest`` is their latest event time in microseconds."""
    rows = by_hour(buckets, spec, "bucket", "category_id", "category_id", "is_click", "is_view", "latest")
    kinds = {"list": f"categories array<{dict(buckets.dtypes)['category_id']}>", "count": "n_categories int"}
    schema = ", ".join(["ip string, start long, clicks long, views long, latest long", *[k for c, k in kinds.items() if c == categories]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, hour in whole_hours(batches):
            for windows in in_windows(table, hour, spec):
                yield _totals(table, *windows, categories)

    start = F.col("start")
    return rows.mapInArrow(run, schema).select(
        "ip",
        F.timestamp_seconds(start).alias("window_start"),
        F.timestamp_seconds(start + spec.span_seconds).alias("window_end"),
        "clicks",
        "views",
        *[k.split()[0] for c, k in kinds.items() if c == categories],
        *[F.timestamp_micros("latest").alias("last_event_ts")] * last_event_ts,
    )


def _totals(table: pa.Table, row: np.ndarray, start: np.ndarray, window: np.ndarray, categories: str) -> pa.RecordBatch:
    """Totals of windows whose rows stand together in the order of their categories."""
    first = np.flatnonzero(changes(window))
    at = pa.array(row[first])
    over = lambda f, c: pa.array(f.reduceat(table[c].fill_null(0).to_numpy()[row], first))
    columns = {"ip": table["ip"].combine_chunks().take(at), "start": pa.array(start[first]), "clicks": over(np.add, "is_click"), "views": over(np.add, "is_view"), "latest": over(np.maximum, "latest")}
    category = table["category_id"].combine_chunks()
    new = changes(window, category.dictionary_encode(null_encoding="encode").indices.to_numpy(zero_copy_only=False)[row])
    new &= category.is_valid().to_numpy(zero_copy_only=False)[row]
    count = np.add.reduceat(new.astype(np.int32), first, dtype=np.int32)
    if categories == "list":
        ends = pa.array(np.concatenate([[0], np.cumsum(count)]).astype(np.int32))
        columns["categories"] = pa.ListArray.from_arrays(ends, category.take(pa.array(row[new])))
    elif categories == "count":
        columns["n_categories"] = pa.array(count)
    return pa.RecordBatch.from_pydict(columns)


def bucket_activity(events: DataFrame, seconds: int = 60) -> DataFrame:
    """Partial aggregates per (ip, bucket), bucket = event time floored to ``seconds``."""
    return (
        _counters(events)
        .withColumn("bucket", floor_ts("ts", seconds))
        .groupBy("ip", "bucket")
        .agg(*activity_aggs("list"))
    )


def merge_activity(partials: DataFrame, spec: WindowSpec = SLIDING, time_col: str = "bucket") -> DataFrame:
    """Rolls partial aggregates up into windows: adds counts, unites category sets, keeps the latest time.

    Equal to ``window_activity`` on the underlying events whenever the
    bucket size divides the slide.
    """
    windowed = windows_in_chunks(partials, spec, ts=time_col)
    return windowed.groupBy("ip", "chunk", "window_start", "window_end").agg(
        F.sum("clicks").alias("clicks"),
        F.sum("views").alias("views"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("categories")))).alias("categories"),
        F.max("last_event_ts").alias("last_event_ts"),
    ).drop("chunk")


def detect_windows(
    events: DataFrame, spec: WindowSpec = SLIDING, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Flagged (ip, window) rows with totals, n_categories, last_event_ts and flags r1, r2, r3."""
    return flag_bots(window_activity(events, spec, categories="count"), thresholds)
