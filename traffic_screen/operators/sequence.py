"""Ordered scans per key that stay parallel when one key holds most rows.

A window function partitioned by a key puts all of that key's rows into one
task.  Here each key's rows are cut into chunks by a coarse ordering column
(an hour of time, say); the scan runs inside each chunk, and only one summary
row per (key, chunk) takes part in the step that carries values across chunk
borders.  The result equals the plain per-key window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_neighbours(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    chunk: Column,
    cols: Sequence[str],
) -> DataFrame:
    """Adds ``prev_<c>`` and ``next_<c>`` (for ``order`` and each of ``cols``).

    ``order`` must be unique within a key, and ``chunk`` must not decrease
    as ``order`` grows.  The previous / next row is searched across chunks.
    """
    fields = [order, *[c for c in cols if c != order]]
    row = F.struct(*[F.col(c) for c in fields])
    keyed = df.withColumn("__chunk", chunk).withColumn("__row", row)
    inner = Window.partitionBy(*keys, "__chunk").orderBy(order)
    keyed = keyed.withColumn("__prev", F.lag("__row").over(inner)).withColumn("__next", F.lead("__row").over(inner))

    across = Window.partitionBy(*keys).orderBy("__chunk")
    summary = (
        keyed.groupBy(*keys, "__chunk")
        .agg(F.min("__row").alias("__first"), F.max("__row").alias("__last"))
        .select(
            *keys,
            "__chunk",
            F.lag("__last").over(across).alias("__prev_chunk"),
            F.lead("__first").over(across).alias("__next_chunk"),
        )
    )
    joined = keyed.join(summary, [*keys, "__chunk"])
    prev = F.coalesce("__prev", "__prev_chunk")
    nxt = F.coalesce("__next", "__next_chunk")
    out = joined.withColumns(
        {**{f"prev_{c}": prev[c] for c in fields}, **{f"next_{c}": nxt[c] for c in fields}}
    )
    return out.drop("__chunk", "__row", "__prev", "__next", "__prev_chunk", "__next_chunk")


def running_total(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    chunk: Column,
    value: str,
    out: str,
    inclusive: bool = True,
) -> DataFrame:
    """Adds ``out``, the sum of ``value`` over the key's rows up to this one.

    Rows with equal ``order`` are summed together (a range frame).  With
    ``inclusive=False`` the current order value is left out.  An empty key
    list runs one scan over the whole table, still split by chunk.
    """
    keyed = df.withColumn("__chunk", chunk)
    upto = Window.unboundedPreceding, (Window.currentRow if inclusive else -1)
    inner = Window.partitionBy(*keys, "__chunk").orderBy(F.col(order)).rangeBetween(*upto)
    keyed = keyed.withColumn("__within", F.coalesce(F.sum(value).over(inner), F.lit(0)))
    before = Window.partitionBy(*keys).orderBy("__chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        keyed.groupBy(*keys, "__chunk")
        .agg(F.sum(value).alias("__sum"))
        .select(*keys, "__chunk", F.coalesce(F.sum("__sum").over(before), F.lit(0)).alias("__offset"))
    )
    return (
        keyed.join(offsets, [*keys, "__chunk"])
        .withColumn(out, F.col("__within") + F.col("__offset"))
        .drop("__chunk", "__within", "__offset")
    )


def running_max(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    chunk: Column,
    value: str,
    out: str,
    inclusive: bool = True,
) -> DataFrame:
    """Adds ``out``, the maximum of ``value`` over the key's rows up to this one (null if none)."""
    keyed = df.withColumn("__chunk", chunk)
    upto = Window.unboundedPreceding, (Window.currentRow if inclusive else -1)
    inner = Window.partitionBy(*keys, "__chunk").orderBy(F.col(order)).rangeBetween(*upto)
    keyed = keyed.withColumn("__within", F.max(value).over(inner))
    before = Window.partitionBy(*keys).orderBy("__chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        keyed.groupBy(*keys, "__chunk")
        .agg(F.max(value).alias("__m"))
        .select(*keys, "__chunk", F.max("__m").over(before).alias("__carry"))
    )
    return (
        keyed.join(offsets, [*keys, "__chunk"])
        .withColumn(out, F.greatest("__within", "__carry"))
        .drop("__chunk", "__within", "__carry")
    )
