"""Exact nearest-rank quantiles by two rounds of histograms.

The nearest-rank q-quantile of a group of N values is the smallest value v
with at least ceil(q * N) values <= v.  Sorting a group in one task does not
survive a group holding a third of the data, and keeping every distinct value
in an aggregation buffer does not either.  Instead:

1. count the values per (group, coarse bucket) and find, by running counts
   over the buckets, the bucket holding the target rank;
2. count the values of only that (group, bucket) per exact value and pick
   the value where the running count reaches the target.

Both rounds are aggregations whose output is bounded by the number of
buckets and distinct values, never by the number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _target_rank(n: str, pct: int) -> F.Column:
    # ceil(pct / 100 * n) in exact integer arithmetic, at least 1
    return F.greatest(F.lit(1), F.expr(f"({pct} * `{n}` + 99) div 100"))


def exact_quantiles(
    df: DataFrame,
    groups: Sequence[str],
    value: str,
    percents: Sequence[int],
    bucket_width: int,
) -> DataFrame:
    """One row per group with ``p{pct}`` columns holding the exact nearest-rank quantiles.

    ``value`` must be an integral column; ``bucket_width`` sets the first
    round's bucket size in the same unit.  ``percents`` are whole percents.
    """
    keys = list(groups)
    vals = df.select(*keys, F.col(value).cast("long").alias("__v")).where(F.col("__v").isNotNull())
    vals = vals.withColumn("__b", F.expr(f"__v div {int(bucket_width)}"))

    hist = vals.groupBy(*keys, "__b").agg(F.count("*").alias("__c"))
    by_bucket = Window.partitionBy(*keys).orderBy("__b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hist = hist.withColumn("__cum", F.sum("__c").over(by_bucket)).withColumn(
        "__n", F.sum("__c").over(Window.partitionBy(*keys))
    )
    targets = F.array(*[F.struct(F.lit(p).alias("pct"), _target_rank("__n", p).alias("k")) for p in percents])
    picked = (
        hist.withColumn("__t", F.explode(targets))
        .where((F.col("__cum") >= F.col("__t.k")) & (F.col("__cum") - F.col("__c") < F.col("__t.k")))
        .select(*keys, "__b", F.col("__t.pct").alias("pct"), (F.col("__t.k") - (F.col("__cum") - F.col("__c"))).alias("k"))
    )

    # Second round: only the chosen buckets, counted per exact value.
    inner = vals.join(picked.select(*keys, "__b").distinct(), [*keys, "__b"], "left_semi")
    fine = inner.groupBy(*keys, "__b", "__v").agg(F.count("*").alias("__c"))
    by_value = Window.partitionBy(*keys, "__b").orderBy("__v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    fine = fine.withColumn("__cum", F.sum("__c").over(by_value))
    chosen = (
        fine.join(picked, [*keys, "__b"])
        .where((F.col("__cum") >= F.col("k")) & (F.col("__cum") - F.col("__c") < F.col("k")))
        .groupBy(*keys)
        .pivot("pct", list(percents))
        .agg(F.first("__v"))
    )
    return chosen.select(*keys, *[F.col(str(p)).alias(f"p{p}") for p in percents])
