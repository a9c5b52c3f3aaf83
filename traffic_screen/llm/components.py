"""Connected components of a graph given as a table of edges, at any size.

Each round every vertex hooks onto the lowest of its neighbours and itself in a
random order, and edges are rewritten between what remains.  An order serves
two rounds: the first brings the lowest vertex of a star to its centre, the
second everything else to that vertex.  The next order is a new one, so that
long paths shrink by a constant factor too.  No vertex, component or edge list
ever passes through one task or the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def connected_components(spark: SparkSession, edges: DataFrame, folder: str) -> DataFrame:
    """(node, component) for every node of ``edges`` (columns a, b of any orderable type).

    ``component`` is one node of the component, the same for all of its nodes.
    Intermediate tables go to ``folder``.  Loops and repeated edges are
    harmless; no edges give no rows.
    """
    edges = edges.where("a <> b").select("a", "b")
    hooks: list[DataFrame] = []
    while True:
        number = len(hooks)
        seed = F.lit(number // 2)
        order = F.xxhash64("b", seed)
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min(F.struct(order.alias("o"), F.col("b"))).alias("m"))
        own = F.struct(F.xxhash64("a", seed).alias("o"), F.col("a").alias("b"))
        lowest.select(F.col("a").alias("node"), F.least(own, "m")["b"].alias("root")).write.parquet(f"{folder}/hooks-{number}")
        hook = spark.read.parquet(f"{folder}/hooks-{number}")
        hooks.append(hook)
        left = hook.select(F.col("node").alias("a"), F.col("root").alias("x"))
        right = hook.select(F.col("node").alias("b"), F.col("root").alias("y"))
        edges.join(left, "a").join(right, "b").where("x <> y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct().write.parquet(
            f"{folder}/edges-{number}"
        )
        edges = spark.read.parquet(f"{folder}/edges-{number}")
        if edges.isEmpty():
            break
    roots = hooks.pop()
    while hooks:  # what a node hooked onto may itself have hooked on in the next round
        then = roots.select(F.col("node").alias("root"), F.col("root").alias("then"))
        roots = hooks.pop().join(then, "root", "left").select("node", F.coalesce("then", "root").alias("root"))
    return roots.withColumnRenamed("root", "component")
