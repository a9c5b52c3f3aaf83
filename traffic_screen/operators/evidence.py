"""What was known about an address when it was detected."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from traffic_screen.functions.rules import with_rule_flags


def case_files(events: DataFrame, detections: DataFrame, seconds: int = 600) -> DataFrame:
    """Totals of each detection's address over the ``seconds`` before it, with the rules they break.

    One row per distinct (ip, date_create, source_stream).  Only events that had
    arrived by then count.  Detections without such events, those of a null
    address or time among them, have zero totals and break no rule.

    An event counts for an address from its time or its arrival, whichever is
    later, until ``seconds`` after its time.  So events are marked where they
    begin and cease to count, and a detection takes the sum of the marks up to
    it: no event is paired with each detection that it counts for.
    """
    micros = seconds * 1_000_000
    stretch = lambda t: F.floor(t / F.lit(micros))
    cases = detections.select("ip", "date_create", "source_stream").distinct()
    moments = cases.select("ip", F.unix_micros("date_create").alias("at")).distinct().where("ip is not null and at is not null").withColumn("stretch", stretch(F.col("at")))

    begin, end = F.greatest(F.unix_micros("ts"), F.unix_micros("received_at")), F.unix_micros("ts") + micros
    spans = events.where("received_at is not null").select("ip", "category_id", "action", F.unix_micros("ts").alias("latest"), begin.alias("begin"), end.alias("end")).where("begin < end")
    # Marks are added up within stretches of time, so that a busy address is spread over many tasks.
    spans = spans.withColumn("stretch", F.explode(F.sequence(stretch(F.col("begin")), stretch(F.col("end") - 1))))
    spans = spans.join(moments.select("ip", "stretch").distinct(), ["ip", "stretch"], "left_semi")
    # A category counts once: each of its events only adds the time that earlier ones leave open.
    earlier = Window.partitionBy("ip", "stretch", "category_id").orderBy("begin").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.withColumn("open", F.greatest("begin", F.max("end").over(earlier)))
    adds = (F.col("open") < F.col("end")).cast("int")
    click, view = ((F.col("action") == action).cast("long") for action in ("click", "view"))
    none = F.lit(0).cast("long")
    mark = lambda at, clicks, views, categories, latest: F.struct(F.col(at).alias("at"), clicks.alias("clicks"), views.alias("views"), categories.alias("n_categories"), latest.alias("latest"))
    no_time = F.lit(None).cast("long")
    marks = F.array(mark("begin", click, view, F.lit(0), F.col("latest")), mark("open", none, none, adds, no_time), mark("end", -click, -view, -adds, no_time))
    marks = spans.select("ip", "stretch", F.inline(marks)).withColumn("detected", F.lit(False))

    upto = Window.partitionBy("ip", "stretch").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    sums = {c: F.coalesce(F.sum(c).over(upto), F.lit(0)) for c in ("clicks", "views", "n_categories")}
    summed = marks.unionByName(moments.withColumn("detected", F.lit(True)), allowMissingColumns=True).withColumns(sums | {"latest": F.max("latest").over(upto)})
    totals = summed.where("detected and n_categories > 0").select(
        "ip", F.timestamp_micros("at").alias("date_create"), "clicks", "views", F.col("n_categories").cast("int"), F.timestamp_micros("latest").alias("last_event_ts")
    )
    return with_rule_flags(cases.join(totals, ["ip", "date_create"], "left").fillna(0, ["clicks", "views", "n_categories"]))
