"""Both live detectors behind one reader: each record is read, unwrapped and validated once.

The first query stores what it validated, events and rejects apart, through
Spark's file sink, which lists every file exactly once.  Both detectors read
the stored events as their stream.  Each keeps its own outputs and source tag,
so neither overwrites what the other found.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from traffic_screen.config import STATEFUL_TAG, STATEFUL_TRIGGER_SECONDS, STRUCTURED_TAG, STRUCTURED_TRIGGER_SECONDS
from traffic_screen.schemas import EVENT
from traffic_screen.streaming.detector import DetectorOutputs, start_events_detector, validated_events
from traffic_screen.streaming.stateful import start_stateful_events


def start_validation(lines: DataFrame, arrival: str, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Validates a stream of lines or parsed topic records once and stores it in ``kind=event`` and ``kind=reject``."""
    return (
        validated_events(lines, arrival, together=True)
        .writeStream.format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .partitionBy("kind")
        .trigger(**(trigger or {"processingTime": f"{STATEFUL_TRIGGER_SECONDS} seconds"}))
        .start()
    )


def stored_events(spark: SparkSession, path: str, arrival: str) -> DataFrame:
    """The stream of click and view events that ``start_validation`` stores."""
    schema = T.StructType([T.StructField(arrival, T.TimestampType()), *EVENT.fields, T.StructField("kind", T.StringType())])
    return spark.readStream.schema(schema).parquet(path).where("kind = 'event'").drop("kind")


def start_both_detectors(
    spark: SparkSession, path: str, arrival: str, root: str, checkpoint: str, trigger: dict | None = None, clock: str = "processing"
) -> list[StreamingQuery]:
    """Starts the watermarked and the stateful detector on the events stored at ``path``; findings go to ``root``."""
    watermarked = start_events_detector(
        stored_events(spark, path, arrival),
        DetectorOutputs(f"{root}/{STRUCTURED_TAG}"),
        f"{checkpoint}/{STRUCTURED_TAG}",
        trigger=trigger or {"processingTime": f"{STRUCTURED_TRIGGER_SECONDS} seconds"},
    )
    stateful = start_stateful_events(
        stored_events(spark, path, arrival), arrival, DetectorOutputs(f"{root}/{STATEFUL_TAG}"), f"{checkpoint}/{STATEFUL_TAG}", trigger=trigger, clock=clock
    )
    return [watermarked, stateful]


def live_findings(spark: SparkSession, root: str) -> DataFrame:
    """What both detectors stored, as (ip, window_start, found_at, source_stream)."""
    logs = [spark.read.parquet(DetectorOutputs(f"{root}/{tag}").detections) for tag in (STRUCTURED_TAG, STATEFUL_TAG)]
    return logs[0].unionByName(logs[1]).select("ip", "window_start", F.col("date_create").alias("found_at"), "source_stream")
