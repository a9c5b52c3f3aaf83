"""The stateful streaming detector: inclusive windows, running state, idle expiry, no limit to lateness.

Each event counts in the eleven one-minute-aligned windows of eleven minutes
that hold it.  A window's totals run on until nothing was added for longer than
the idle timeout; then they are dropped, and a later event starts afresh.

State is kept per address and hour of window starts, so an event reaches one or
two keys rather than eleven and a busy address is spread over its hours.  Each
state costs a call in every trigger that touches it.  Where a trigger takes
events of very many addresses, these can share a fixed number of states.  Idle
time is measured by one of two clocks:

* ``processing``: the time of the trigger, for a live feed;
* ``arrival``: the arrival time that events carry, for a feed that is replayed
  at another speed.  Events then fall into batches of five seconds of arrival,
  and the result is the same however many batches a trigger takes.

With both, timers drop idle windows that get no further event.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from traffic_screen.config import (
    DEFAULT_THRESHOLDS,
    IDLE_TIMEOUT_SECONDS,
    INCLUSIVE,
    STATEFUL_TAG,
    STATEFUL_TRIGGER_SECONDS,
    TTL_SECONDS,
    Thresholds,
    WindowSpec,
)
from traffic_screen.functions.timecols import floor_ts
from traffic_screen.operators.events import action_indicators
from traffic_screen.operators.hours import changes, in_windows
from traffic_screen.operators.windows import CHUNK_SECONDS, window_hours
from traffic_screen.streaming.detector import DetectorOutputs, start_quarantine, started_with, validated_events, write_detector_batch

# Times are epoch seconds, batches epoch milliseconds: plain numbers hold every valid event time.
STATE_SCHEMA = "windows array<struct<ip: string, start: long, batch: long, clicks: long, views: long, categories: array<int>>>"
OUTPUT_SCHEMA = "ip string, start long, batch long, clicks long, views long, n_categories int, latest long, timed_out boolean"
_COLUMNS = ["ip", "start", "batch", "clicks", "views", "n_categories", "latest", "timed_out"]

#: Events that are expanded to their windows at a time, unless one address has more in an hour.
_EVENTS = 1 << 16
#: Batch of a window without state; long before all others.
_NEVER = -(1 << 62)


def _update(spec: WindowSpec, idle_ms: int, by_arrival: bool, with_timeouts: bool):
    """The update of one state: adds a trigger's events batch by batch and drops idle windows."""

    def update(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        windows = {(w[0], w[1]): tuple(w) for w in (state.get[0] if state.exists else [])}
        now = state.getCurrentWatermarkMs() if by_arrival else state.getCurrentProcessingTimeMs()
        dropped = []
        if not state.hasTimedOut:
            events = pd.concat(list(frames), ignore_index=True)
            if by_arrival:  # the watermark that follows from these events
                now = max(now, int(events["batch"].max()) - idle_ms)
            else:
                events["batch"] = now
            for rows, after in _added(events, windows, spec, idle_ms, _NEVER if with_timeouts else now - idle_ms):
                yield rows
                windows.update(after)
        for at, window in list(windows.items()):
            if now - window[2] > idle_ms:
                del windows[at]
                dropped.append((*window[:5], len(window[5]), None, True))
        if windows:
            state.update((list(windows.values()),))
            idle_from = min(w[2] for w in windows.values()) + idle_ms + 1
            if by_arrival:
                state.setTimeoutTimestamp(max(idle_from, state.getCurrentWatermarkMs() + 1))
            else:
                state.setTimeoutDuration(max(idle_from - state.getCurrentProcessingTimeMs(), 1))
        else:
            state.remove()
        yield pd.DataFrame(dropped if with_timeouts else [], columns=_COLUMNS)

    return update


def _added(events: pd.DataFrame, windows: dict, spec: WindowSpec, idle_ms: int, live_from: int) -> Iterator[tuple[pd.DataFrame, dict]]:
    """Running totals after each batch of ``events``, and the new state of the windows they add to.

    Windows without a state that were last added to before ``live_from`` get none.
    """
    owner, ips = pd.factorize(events["ip"])
    first_hour = int(events["chunk"].min())
    hours = (int(events["chunk"].max()) - first_hour) // CHUNK_SECONDS + 1
    hour = owner * hours + (events["chunk"].to_numpy() - first_hour) // CHUNK_SECONDS
    order = np.lexsort((events["batch"].to_numpy(), hour))
    events, owner, hour = events.iloc[order], owner[order], hour[order]
    borders = np.flatnonzero(changes(hour))
    cuts = [*borders[np.flatnonzero(changes(borders // _EVENTS))], len(hour)]
    for low, high in itertools.pairwise(cuts):
        part, of = events.iloc[low:high], owner[low:high]
        columns = {c: part[c].to_numpy() for c in ("second", "batch", "category_id", "is_click", "is_view")}
        for row, start, window in in_windows(part, hour[low:high], spec):
            yield _totals({c: v[row] for c, v in columns.items()}, ips[of[row]], start, changes(window), windows, idle_ms, live_from)


def _totals(
    events: dict[str, np.ndarray], ip: np.ndarray, start: np.ndarray, begins: np.ndarray, windows: dict, idle_ms: int, live_from: int
) -> tuple[pd.DataFrame, dict]:
    """``_added`` for events that stand together by window, in the order of their batches."""
    heads, own = np.flatnonzero(begins), np.cumsum(begins) - 1
    held = [windows.get(at) for at in zip(ip[heads], start[heads].tolist(), strict=True)] if windows else [None] * len(heads)
    held_batch = np.array([w[2] if w else _NEVER for w in held], np.int64)

    batch = events["batch"]
    before = np.concatenate([[_NEVER], batch[:-1]])
    before[heads] = _NEVER
    fresh = batch - np.maximum(before, held_batch[own]) > idle_ms
    runs = begins | fresh
    run = np.cumsum(runs) - 1
    resumed = {int(run[heads[i]]): held[i] for i in np.flatnonzero(~fresh[heads])}

    # Categories as numbers that also hold the run, each once; those of a resumed state were counted before.
    category = (run << 32) | (events["category_id"].astype(np.int64) & 0xFFFFFFFF)
    old = np.array([(r << 32) | (c & 0xFFFFFFFF) for r, w in resumed.items() for c in w[5]], np.int64)
    seen, at = np.unique(category, return_index=True)
    new = np.zeros(len(batch), np.int64)
    new[at[~np.isin(seen, old)]] = 1

    first = np.flatnonzero(runs | changes(batch))
    opening = np.flatnonzero(runs[first])

    def total(values: np.ndarray, field: int) -> np.ndarray:
        added = np.add.reduceat(values, first)
        upto = np.cumsum(added)
        base = (added - upto)[opening]
        for r, w in resumed.items():
            base[r] += len(w[5]) if field == 5 else w[field]
        return upto + base[run[first]]

    clicks, views, categories = total(events["is_click"], 3), total(events["is_view"], 4), total(new, 5)
    latest = np.maximum.reduceat(events["second"], first)
    rows = pd.DataFrame(dict(zip(_COLUMNS, (ip[first], start[first], batch[first], clicks, views, categories, latest, False), strict=True)))

    last = np.append(np.flatnonzero(begins[first])[1:], len(first)) - 1
    upto = np.maximum(batch[first][last], held_batch)
    kept = np.flatnonzero((upto >= live_from) | (held_batch != _NEVER))
    last, pairs = last[kept], np.union1d(seen, old)
    of = run[first[last]]
    cuts = zip(np.searchsorted(pairs, of << 32).tolist(), np.searchsorted(pairs, (of + 1) << 32).tolist(), strict=True)
    names = (pairs & 0xFFFFFFFF).astype(np.uint32).view(np.int32)
    columns = (ip[heads[kept]], start[heads[kept]].tolist(), upto[kept].tolist(), clicks[last].tolist(), views[last].tolist())
    states = zip(*columns, (names[low:high].tolist() for low, high in cuts), strict=True)
    return rows, {(w[0], w[1]): w for w in states}


def running_key_state(
    events: DataFrame,
    arrival: str,
    clock: str = "processing",
    spec: WindowSpec = INCLUSIVE,
    idle_timeout_seconds: int = IDLE_TIMEOUT_SECONDS,
    shared_states: int | None = None,
    with_timeouts: bool = True,
) -> DataFrame:
    """Running totals per (ip, window_start, batch): one row for each window a batch adds to, and ``with_timeouts`` one when a window is dropped.

    By the arrival clock events may come up to the idle timeout out of order.
    With ``shared_states`` the addresses are dealt over so many states; a checkpoint keeps to its number.
    """
    if clock not in ("processing", "arrival"):
        raise ValueError(f"unknown clock {clock!r}")
    by_arrival = clock == "arrival"
    if by_arrival:
        events = events.withWatermark(arrival, f"{idle_timeout_seconds} seconds")
    batch = F.unix_millis(floor_ts(arrival, STATEFUL_TRIGGER_SECONDS)).alias("batch")
    hours = F.explode(window_hours("ts", spec)).alias("chunk")
    keyed = action_indicators(events).select("ip", hours, F.unix_seconds("ts").alias("second"), "category_id", "is_click", "is_view", arrival, batch)
    keys = ("ip", "chunk")
    if shared_states:
        keyed, keys = keyed.withColumn("share", F.pmod(F.xxhash64("ip"), F.lit(shared_states))), ("share",)
    running = keyed.groupBy(*keys).applyInPandasWithState(
        _update(spec, idle_timeout_seconds * 1000, by_arrival, with_timeouts),
        OUTPUT_SCHEMA,
        STATE_SCHEMA,
        "update",
        GroupStateTimeout.EventTimeTimeout if by_arrival else GroupStateTimeout.ProcessingTimeTimeout,
    )
    return running.select(
        "ip",
        F.timestamp_seconds("start").alias("window_start"),
        F.timestamp_seconds(F.col("start") + spec.span_seconds).alias("window_end"),
        F.timestamp_millis("batch").alias("batch"),
        "clicks",
        "views",
        "n_categories",
        F.timestamp_seconds("latest").alias("last_event_ts"),
        "timed_out",
    )


def start_stateful_events(
    events: DataFrame,
    arrival: str,
    outputs: DetectorOutputs,
    checkpoint: str,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    idle_timeout_seconds: int = IDLE_TIMEOUT_SECONDS,
    trigger: dict | None = None,
    ttl_seconds: int = TTL_SECONDS,
    renew_on_timeout: bool = False,
    clock: str = "processing",
    shared_states: int | None = None,
) -> StreamingQuery:
    """Starts the stateful detector on a stream of typed click and view events.

    A timed-out window renews a block only with ``renew_on_timeout``.  Triggers
    without new events expire idle windows; by the processing clock, a run with
    ``availableNow`` makes no such triggers, as it would never end, and leaves
    idle windows to the next run.
    """
    trigger = trigger or {"processingTime": f"{STATEFUL_TRIGGER_SECONDS} seconds"}
    state = running_key_state(events, arrival, clock, INCLUSIVE, idle_timeout_seconds, shared_states, renew_on_timeout)

    def sink(batch: DataFrame, batch_id: int) -> None:
        judged = batch if renew_on_timeout else batch.where(~F.col("timed_out"))
        judged = judged.withColumn("last_event_ts", F.coalesce("last_event_ts", F.col("window_end")))
        write_detector_batch(judged.drop("timed_out"), batch_id, outputs, thresholds, STATEFUL_TAG, ttl_seconds, "processing")

    empty_triggers = clock == "arrival" or "availableNow" not in trigger
    with started_with(events.sparkSession, "spark.sql.streaming.noDataMicroBatches.enabled", str(empty_triggers).lower()):
        return state.writeStream.outputMode("update").foreachBatch(sink).option("checkpointLocation", checkpoint).trigger(**trigger).start()


def start_stateful_detector(lines: DataFrame, arrival: str, outputs: DetectorOutputs, checkpoint: str, **settings) -> tuple[StreamingQuery, StreamingQuery]:
    """The stateful detector on raw lines and its reject quarantine; takes the settings of ``start_stateful_events``."""
    events, rejects = validated_events(lines, arrival)
    detector = start_stateful_events(events, arrival, outputs, f"{checkpoint}/detector", **settings)
    trigger = settings.get("trigger") or {"processingTime": f"{STATEFUL_TRIGGER_SECONDS} seconds"}
    return detector, start_quarantine(rejects, outputs, checkpoint, trigger)
