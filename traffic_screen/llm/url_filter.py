"""URL lists as they stood when each page was fetched.

A list is a log of dated entries that add or remove a pattern under a
category.  Entries become validity intervals; every capture is joined with the
intervals of its own patterns and keeps those that were active at its fetch
time.  All steps are DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def patterns(url: Column) -> Column:
    """What a list can name of a URL: its host, each parent domain of two labels or more, and its host with the first folder.

    Case, port, credentials and a trailing dot don't matter; no host gives null.
    """
    host = F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]+?)\.?(?:[:/?#]|$)", 1))
    folder = F.lower(F.regexp_extract(url, r"^[^:]*://[^/?#]+(/[^/?#]+)", 1))
    labels = F.split(host, r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.greatest(F.size(labels) - 1, F.lit(1))), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    return F.when(host != "", F.array_distinct(F.concat(domains, F.array(F.concat(host, folder)))))


def intervals(entries: DataFrame) -> DataFrame:
    """(pattern, category, since, until) of each time that a pattern was listed, from entries (pattern, category, listed_at, listed).

    ``listed`` false ends an interval, ``until`` null means it is open.  Of
    entries at the same time, removal wins.  Entries without pattern or time
    are ignored.
    """
    known = entries.where("pattern is not null and listed_at is not null").groupBy(F.lower("pattern").alias("pattern"), "category", "listed_at").agg(F.min(F.coalesce("listed", F.lit(False))).alias("listed"))
    order = Window.partitionBy("pattern", "category").orderBy("listed_at")
    changes = known.withColumn("was", F.lag("listed", 1, False).over(order)).where("listed <> was")
    return changes.withColumn("until", F.lead("listed_at").over(order)).where("listed").select("pattern", "category", F.col("listed_at").alias("since"), "until")


def filter_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """page_id, url, fetched_at, blocked, rule and categories for each row of ``captures`` (page_id, url, fetched_at).

    ``rule`` is the longest pattern active at fetch time, ``categories`` names
    those of all active patterns.  A capture without URL, host or time is
    never blocked.
    """
    key = ["page_id", "url", "fetched_at"]
    once = captures.groupBy(*key).agg(F.count("*").alias("copies"))
    asked = once.select("*", F.explode_outer(patterns(F.col("url"))).alias("pattern"))
    active = (F.col("since") <= F.col("fetched_at")) & (F.col("until").isNull() | (F.col("fetched_at") < F.col("until")))
    listed = intervals(entries).withColumnRenamed("pattern", "rule")
    return (
        asked.join(listed, (F.col("pattern") == F.col("rule")) & active, "left")
        .groupBy(*key, "copies")
        .agg(F.max_by("rule", F.struct(F.length("rule"), "rule")).alias("rule"), F.array_sort(F.collect_set("category")).alias("categories"))
        .withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies")))
        .select(*key, F.col("rule").isNotNull().alias("blocked"), "rule", "categories")
    )
