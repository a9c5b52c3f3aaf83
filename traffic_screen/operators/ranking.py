"""Top-n per group without sending a whole group to one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[Column],
    n: int,
    spread_by: Sequence[str],
    rank_col: str = "rank",
    spread: int = 64,
) -> DataFrame:
    """Rows ranked 1..n within each group by ``order`` (which must be a total order).

    Each group is first cut into ``spread`` slices by a hash of ``spread_by``
    and ranked inside each slice; only the best n of every slice meet again
    for the final ranking.  A group with millions of members is therefore
    ranked by many tasks, and the final step sees at most n * spread rows
    per group.
    """
    slice_col = F.pmod(F.xxhash64(*spread_by), F.lit(spread))
    local = Window.partitionBy(*groups, slice_col).orderBy(*order)
    final = Window.partitionBy(*groups).orderBy(*order)
    return (
        df.withColumn("__local_rank", F.row_number().over(local))
        .where(F.col("__local_rank") <= n)
        .drop("__local_rank")
        .withColumn(rank_col, F.row_number().over(final))
        .where(F.col(rank_col) <= n)
    )
