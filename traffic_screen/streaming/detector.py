"""The watermarked streaming detector and the file/topic relays and ingest jobs.

``start_detector`` reads raw wire lines (from landing files or the topic),
validates them, aggregates clicks, views and categories per address over
sliding event-time windows with a watermark, and after every trigger:

* appends the changed windows with their verdicts to an activity log,
* appends a detection row for every window judged a bot,
* upserts the blocklist (latest detection per address, expiring later),

each written to a ``batch_id=N`` folder with overwrite so that a retried
micro-batch replaces, never duplicates, its output.  Rejected records go to
their own table.  Everything resumes from the checkpoint after a restart.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from traffic_screen.config import (
    DEFAULT_THRESHOLDS,
    KNOWN_ACTIONS,
    MAX_CLOCK_SKEW_SECONDS,
    SLIDING,
    STRUCTURED_TAG,
    STRUCTURED_TRIGGER_SECONDS,
    TTL_SECONDS,
    WATERMARK_SECONDS,
    Thresholds,
    WindowSpec,
)
from traffic_screen.functions.rules import with_rule_flags
from traffic_screen.functions.timecols import epoch_seconds_to_ts
from traffic_screen.functions.wire import parse_wire
from traffic_screen.operators.detections import to_detections
from traffic_screen.operators.events import action_indicators
from traffic_screen.operators.ingest import parse_topic_records, rejects as rejected, typed_events
from traffic_screen.operators.windows import window_column
from traffic_screen.schemas import EVENT
from traffic_screen.streaming.blocklist import write_blocklist_batch


@dataclass(frozen=True)
class DetectorOutputs:
    """Folders a detector writes: activity log, detection log, blocklist store and rejects."""

    root: str

    @property
    def activity(self) -> str:
        return f"{self.root}/activity"

    @property
    def detections(self) -> str:
        return f"{self.root}/detections"

    @property
    def blocklist(self) -> str:
        return f"{self.root}/blocklist"

    @property
    def rejects(self) -> str:
        return f"{self.root}/rejects"


def validated_events(lines: DataFrame, arrival: str, together: bool = False) -> tuple[DataFrame, DataFrame] | DataFrame:
    """(click/view events, rejects) from raw ``line`` text with an ``arrival`` time column.

    With ``together`` both come as one table, told apart by ``kind``, ``event``
    or ``reject``, so that one query can store them after a single parse.

    Topic records parsed by ``parse_topic_records`` are taken as they are, and
    their rejects keep their bytes, partition and offset.  Records whose event time lies over an hour after their arrival are
    rejected too, so one sender clock cannot push the watermark ahead.
    """
    parsed = lines if "reason" in lines.columns else parse_wire(lines, "line")
    from_future = (
        F.col("reason").isNull()
        & (F.col("unixTime") * F.lit(1_000_000) > F.unix_micros(arrival) + F.lit(MAX_CLOCK_SKEW_SECONDS * 1_000_000))
    )
    parsed = parsed.withColumn("reason", F.when(from_future, F.lit("event time too far ahead of arrival")).otherwise(F.col("reason")))
    if together:
        valid = F.col("reason").isNull()
        typed = {"ts": epoch_seconds_to_ts("unixTime"), "category_id": F.col("categoryId"), "action": F.col("actionType")}
        kept = parsed.where(~valid | F.col("actionType").isin(*KNOWN_ACTIONS)).withColumns(typed | {"kind": F.when(valid, "event").otherwise("reject")})
        return kept.select(arrival, *EVENT.names, "reason", F.when(~valid, F.col("line")).alias("raw"), *(c for c in ("partition", "offset") if c in lines.columns), "kind")
    events = typed_events(parsed, keep=(arrival,)).where(F.col("action").isin(*KNOWN_ACTIONS))
    place = tuple(c for c in ("partition", "offset", "value") if c in lines.columns)
    return events, rejected(parsed, "line", place)


def windowed_activity(
    events: DataFrame, spec: WindowSpec = SLIDING, watermark_seconds: int | None = WATERMARK_SECONDS
) -> DataFrame:
    """Per (ip, window) totals; with a watermark on streams, closed windows drop late events and state."""
    counted = action_indicators(events)
    if watermark_seconds is not None:
        counted = counted.withWatermark("ts", f"{watermark_seconds} seconds")
    return (
        counted.groupBy("ip", window_column("ts", spec).alias("w"))
        .agg(
            F.sum("is_click").alias("clicks"),
            F.sum("is_view").alias("views"),
            F.size(F.collect_set("category_id")).alias("n_categories"),
            F.max("ts").alias("last_event_ts"),
        )
        .select("ip", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "clicks", "views", "n_categories", "last_event_ts")
    )


def write_detector_batch(
    changed: DataFrame,
    batch_id: int,
    outputs: DetectorOutputs,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    source_tag: str = STRUCTURED_TAG,
    ttl_seconds: int = TTL_SECONDS,
    clock: str = "processing",
) -> None:
    """Writes one trigger's changed windows, its detections and the blocklist upsert, idempotently."""
    judged = with_rule_flags(changed, thresholds).withColumn("bot", F.col("r1") | F.col("r2") | F.col("r3"))
    judged, log = judged.withColumn("batch_id", F.lit(batch_id).cast("long")), f"{outputs.activity}/batch_id={batch_id}"
    judged.write.mode("overwrite").parquet(log)
    # Few windows are flagged, so they are read back from the log rather than all windows being kept in memory.
    flagged = changed.sparkSession.read.schema(judged.schema).parquet(log).where("bot")
    detections = to_detections(flagged, source_tag, clock, ttl_seconds, keep=("window_start",))
    detections = detections.withColumn("batch_id", F.lit(batch_id).cast("long")).persist()
    try:
        detections.write.mode("overwrite").parquet(f"{outputs.detections}/batch_id={batch_id}")
        write_blocklist_batch(detections, outputs.blocklist, batch_id)
    finally:
        detections.unpersist()


def start_detector(
    lines: DataFrame,
    arrival: str,
    outputs: DetectorOutputs,
    checkpoint: str,
    spec: WindowSpec = SLIDING,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    watermark_seconds: int = WATERMARK_SECONDS,
    trigger: dict | None = None,
    ttl_seconds: int = TTL_SECONDS,
    source_tag: str = STRUCTURED_TAG,
    clock: str = "processing",
) -> tuple[StreamingQuery, StreamingQuery]:
    """Starts the detector and its reject quarantine; returns (detector, rejects) queries.

    ``lines`` is a stream with the raw text in ``line`` and an ``arrival``
    time column (file modification time or broker time).  ``trigger``
    defaults to the production 11-second processing-time trigger.
    """
    trigger = trigger or {"processingTime": f"{STRUCTURED_TRIGGER_SECONDS} seconds"}
    events, rejects = validated_events(lines, arrival)
    detector = start_events_detector(
        events, outputs, f"{checkpoint}/detector", trigger, spec, thresholds, watermark_seconds, ttl_seconds, source_tag, clock
    )
    return detector, start_quarantine(rejects, outputs, checkpoint, trigger)


def start_events_detector(
    events: DataFrame,
    outputs: DetectorOutputs,
    checkpoint: str,
    trigger: dict,
    spec: WindowSpec = SLIDING,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    watermark_seconds: int = WATERMARK_SECONDS,
    ttl_seconds: int = TTL_SECONDS,
    source_tag: str = STRUCTURED_TAG,
    clock: str = "processing",
) -> StreamingQuery:
    """Starts the detector on a stream of typed click and view events."""
    changed = windowed_activity(events, spec, watermark_seconds)
    # With a single stateful operator Spark can drop late events by the watermark of the trigger at hand; its default
    # for several operators uses the one before.
    with started_with(events.sparkSession, "spark.sql.streaming.statefulOperator.allowMultiple", "false"):
        return (
            changed.writeStream.outputMode("update")
            .foreachBatch(
                lambda batch, batch_id: write_detector_batch(batch, batch_id, outputs, thresholds, source_tag, ttl_seconds, clock)
            )
            .option("checkpointLocation", checkpoint)
            .trigger(**trigger)
            .start()
        )


def start_topic_detector(records: DataFrame, outputs: DetectorOutputs, checkpoint: str, **settings) -> tuple[StreamingQuery, StreamingQuery]:
    """``start_detector`` on records of the event topic, connector envelopes removed; takes the same settings."""
    return start_detector(parse_topic_records(records), "timestamp", outputs, checkpoint, **settings)


def start_quarantine(rejects: DataFrame, outputs: DetectorOutputs, checkpoint: str, trigger: dict) -> StreamingQuery:
    """Streams rejected records to their own table."""
    return (
        rejects.writeStream.format("parquet")
        .option("path", outputs.rejects)
        .option("checkpointLocation", f"{checkpoint}/rejects")
        .trigger(**trigger)
        .start()
    )


@contextmanager
def started_with(session: SparkSession, setting: str, value: str) -> Iterator[None]:
    """Streaming queries started in this block keep ``setting`` at ``value``; the session gets its own value back."""
    before = session.conf.get(setting)
    session.conf.set(setting, value)
    try:
        yield
    finally:
        session.conf.set(setting, before)


def flagged_windows(spark, outputs: DetectorOutputs) -> DataFrame:
    """Windows the detector judged a bot at least once: final totals and the first flagging batch."""
    log = spark.read.parquet(outputs.activity)
    return log.groupBy("ip", "window_start", "window_end").agg(
        F.max_by(F.struct("clicks", "views", "n_categories"), "batch_id").alias("final"),
        F.min(F.when(F.col("bot"), F.col("batch_id"))).alias("flagged_batch"),
    ).where(F.col("flagged_batch").isNotNull()).select("ip", "window_start", "window_end", "final.*", "flagged_batch")
