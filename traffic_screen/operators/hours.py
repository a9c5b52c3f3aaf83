"""Totals of overlapping windows, worked out where an hour of an address lies together.

An event counts in ten or more windows.  Expanded to one row for each of them,
a partition outgrows its task's memory and is sorted on disk.  Here Spark moves
and sorts the rows as they are, by address and hour of window starts.  Only a
few thousand rows at a time are expanded, inside the task that adds them up.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from traffic_screen.config import WindowSpec
from traffic_screen.operators.windows import CHUNK_SECONDS, window_hours

#: Rows looked at together, unless one address has more in an hour, and rows they are expanded to at a time.
_ROWS, _EXPANDED = 1 << 16, 1 << 21


def by_hour(df: DataFrame, spec: WindowSpec, ts: str, order: str, *columns: str | Column) -> DataFrame:
    """ip, chunk (hour of window starts), second and ``columns`` of each row, an address's hour together and sorted by ``order``."""
    hours = df.select("ip", F.explode(window_hours(ts, spec)).alias("chunk"), F.unix_seconds(ts).alias("second"), *columns)
    return hours.repartition("ip", "chunk").sortWithinPartitions("ip", "chunk", order)


def changes(*columns: np.ndarray) -> np.ndarray:
    """Whether each row differs from the one before in any column; the first one does."""
    new = np.zeros(len(columns[0]), bool)
    new[:1] = True
    for column in columns:
        new[1:] |= column[1:] != column[:-1]
    return new


def _borders(table: pa.Table) -> np.ndarray:
    ip = table["ip"].combine_chunks().dictionary_encode(null_encoding="encode")
    return changes(ip.indices.to_numpy(zero_copy_only=False), table["chunk"].to_numpy())


def whole_hours(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Sorted rows in tables that never part an address's hour, with the number of each row's hour."""
    held, count, enough = [], 0, _ROWS
    for batch in batches:
        held.append(batch)
        count += batch.num_rows
        if count >= enough:
            table = pa.Table.from_batches(held).combine_chunks()
            new = _borders(table)
            last = int(np.flatnonzero(new)[-1])
            if last:
                yield table.slice(0, last).combine_chunks(), np.cumsum(new[:last]) - 1
            held, count = table.slice(last).to_batches(), table.num_rows - last
            enough = max(_ROWS, 2 * count)
    if count:
        table = pa.Table.from_batches(held).combine_chunks()
        yield table, np.cumsum(_borders(table)) - 1


def in_windows(table: pa.Table, hour: np.ndarray, spec: WindowSpec) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(row, window start, number of the window) of each row in each of its windows that start in its hour.

    Rows of a window stand together in their old order.  An hour with very many
    rows comes in several parts, each with all rows of its windows.
    """
    second, chunk = table["second"].to_numpy(), table["chunk"].to_numpy()
    slide, each = spec.slide_seconds, spec.windows_per_event
    slots = -(-CHUNK_SECONDS // slide)
    start = (second - second % slide)[:, None] - slide * np.arange(each)
    held = (start + spec.span_seconds > second[:, None]) & (start - start % CHUNK_SECONDS == chunk[:, None])
    slot = (start - chunk[:, None]) // slide
    parts = min(slots, 1 + start.size // _EXPANDED)
    for part in range(parts):
        row, which = np.nonzero(held & (slot % parts == part) if parts > 1 else held)
        if len(row):
            window = hour[row] * slots + slot[row, which]
            order = np.argsort(window, kind="stable")
            yield row[order], start[row, which][order], window[order]
