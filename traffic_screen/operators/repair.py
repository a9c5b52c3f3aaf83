"""Rejected partner lines that can be used after all."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from traffic_screen.config import MAX_EPOCH_MILLIS, MAX_EPOCH_SECONDS
from traffic_screen.functions.wire import parse_wire
from traffic_screen.operators.ingest import rejects, typed_events


def with_repairs(lines: DataFrame) -> DataFrame:
    """``parse_wire`` with milliseconds understood: adds ``repaired``, true where only the unit of unixTime was wrong.

    Such a line is valid but for a unixTime beyond the last accepted second that
    is in range as milliseconds.  Its unixTime comes back in seconds, rounded down.
    """
    parsed = parse_wire(lines, "value", latest=MAX_EPOCH_MILLIS)
    millis = F.coalesce(F.col("unixTime") > MAX_EPOCH_SECONDS, F.lit(False))
    return parsed.withColumn("repaired", millis).withColumn("unixTime", F.when(millis, F.expr("unixTime div 1000")).otherwise(F.col("unixTime")))


def repaired_lines(lines: DataFrame) -> DataFrame:
    """The repaired lines with their wire fields; repeated lines repeat."""
    return with_repairs(lines).where("repaired").select("file_path", "value", "unixTime", "categoryId", "ip", "actionType")


def repair_rejects(lines: DataFrame, events_path: str, quarantine_path: str) -> None:
    """Stores repaired events and the remaining rejects, each by the day on which its file arrived.

    Lines have no key, so what is stored is told by day: a run replaces the days
    of its files and adds nothing twice.  It therefore needs all files of a day
    (value, file_path, file_mtime).  Events are typed (ts, category_id, ip, action).
    """
    parsed = with_repairs(lines).withColumn("arrived_on", F.date_format("file_mtime", "yyyy-MM-dd"))
    keep = ("arrived_on", "file_path")
    for table, path in ((typed_events(parsed.where("repaired"), keep), events_path), (rejects(parsed, "value", keep), quarantine_path)):
        table.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("arrived_on").parquet(path)
