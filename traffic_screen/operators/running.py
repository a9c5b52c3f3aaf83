"""Running window totals per micro-batch: the deterministic table form of update-mode output.

A streaming aggregation in update mode emits, after each micro-batch, the
new totals of every window that batch touched.  Given each event's batch,
the same rows follow from a batch job: bring the rows of a window together in
the order of their batches and add them up.  With an idle gap, a window's state
restarts when it saw no event for longer than the gap, as per-key state with an
idle timeout does.

Rows are sorted once, before they are expanded to their windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from traffic_screen.config import WindowSpec
from traffic_screen.operators.hours import by_hour, changes, in_windows, whole_hours

#: Stands for a missing batch, which comes before all others.
_NONE = -(1 << 62)
_RUNNING = "ip string, start long, length long, batch long, run_start long, clicks long, views long, n_categories int"


def running_activity(totals: DataFrame, batch: str, idle_gap_seconds: int | None = None, spec: WindowSpec | None = None, ts: str = "minute") -> DataFrame:
    """Per (ip, window_start, batch) with events: cumulative clicks, views and n_categories.

    ``totals`` has ip, category_id, is_click, is_view and the ``batch`` column:
    a timestamp, or a number giving the batch order.  With ``spec`` each row
    counts in all windows that hold ``ts``, which must hold whole seconds;
    without it, in the window of its window_start and window_end.  An idle gap
    needs timestamps.  Totals run from the start of the key's current run (the
    first batch, or the first after an idle gap of more than
    ``idle_gap_seconds``); ``run_start`` names that batch.
    """
    is_time = dict(totals.dtypes)[batch].startswith("timestamp")
    number = F.coalesce(F.unix_micros(batch) if is_time else F.col(batch).cast("long"), F.lit(_NONE)).alias("batch")
    if spec:
        length = F.lit(spec.span_seconds).cast("long").alias("length")
        rows = by_hour(totals, spec, ts, "batch", number, length, "category_id", "is_click", "is_view")
    else:
        start, end = F.unix_seconds("window_start"), F.unix_seconds("window_end")
        parts = totals.groupBy("ip", start.alias("chunk"), (end - start).alias("length"), number, "category_id")
        parts = parts.agg(F.sum("is_click").alias("is_click"), F.sum("is_view").alias("is_view"))
        rows = parts.repartition("ip", "chunk").sortWithinPartitions("ip", "chunk", "batch")
    idle = None if idle_gap_seconds is None else idle_gap_seconds * 1_000_000

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, hour in whole_hours(batches):
            windows = in_windows(table, hour, spec) if spec else [(np.arange(len(hour)), table["chunk"].to_numpy(), hour)]
            for row, start, window in windows:
                yield _running(table, row, start, window, idle)

    known = lambda c: F.when(F.col("batch") != _NONE, F.col(c))
    batch_of = lambda c: F.when(F.col(c) != _NONE, F.timestamp_micros(c) if is_time else F.col(c)).alias(c)
    return rows.mapInArrow(run, _RUNNING).select(
        "ip",
        F.timestamp_seconds("start").alias("window_start"),
        F.timestamp_seconds(F.col("start") + F.col("length")).alias("window_end"),
        batch_of("batch"),
        batch_of("run_start"),
        "clicks",
        "views",
        known("n_categories").alias("n_categories"),
    )


def _running(table: pa.Table, row: np.ndarray, start: np.ndarray, window: np.ndarray, idle: int | None) -> pa.RecordBatch:
    """Running totals of windows whose rows stand together in the order of their batches."""
    batch = table["batch"].to_numpy()[row]
    fresh = changes(window)
    if idle is not None:
        fresh[1:] |= batch[1:] - batch[:-1] > idle
    run = np.cumsum(fresh) - 1
    category = table["category_id"].combine_chunks().dictionary_encode(null_encoding="encode")
    seen = run * max(len(category.dictionary), 1) + category.indices.to_numpy(zero_copy_only=False)[row]
    dated = np.flatnonzero(batch != _NONE)
    new = np.zeros(len(row), np.int64)
    new[dated[np.unique(seen[dated], return_index=True)[1]]] = 1

    first = np.flatnonzero(fresh | changes(batch))
    begins = np.flatnonzero(fresh[first])
    own = run[first]

    def total(values: np.ndarray) -> np.ndarray:
        added = np.add.reduceat(values, first)
        upto = np.cumsum(added)
        return upto - (upto - added)[begins][own]

    count = lambda c: total(table[c].fill_null(0).to_numpy()[row])
    at = row[first]
    columns = [start[first], table["length"].to_numpy()[at], batch[first], batch[first][begins][own], count("is_click"), count("is_view"), total(new).astype(np.int32)]
    names = [x.split()[0] for x in _RUNNING.split(", ")]
    return pa.RecordBatch.from_arrays([table["ip"].combine_chunks().take(pa.array(at)), *map(pa.array, columns)], names)
