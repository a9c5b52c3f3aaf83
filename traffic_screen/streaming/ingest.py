"""Streaming ingest and relay jobs.

Ingest turns raw records (landing-file lines or topic records) into a typed
event table plus a reject table.  Each micro-batch is written to its own
``batch_id=N`` folder with overwrite, so a retried batch lands exactly once,
and the checkpoint makes a restart skip files and offsets already done.

The relays move landing-file lines onto the event topic unchanged, or
wrapped in the file connector's schema/payload envelope.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from traffic_screen.functions.wire import parse_wire
from traffic_screen.operators import ingest as ing
from traffic_screen.sources.topic import publish_records


def write_ingest_batch(parsed: DataFrame, batch_id: int, events_path: str, rejects_path: str, keep: tuple[str, ...], raw: str) -> None:
    parsed = parsed.persist()
    try:
        events = ing.typed_events(parsed, keep)
        # Unreadable records have no text, so their bytes stay with their place.
        rejects = ing.rejects(parsed, raw, (*keep, "value"))
        events.write.mode("overwrite").parquet(f"{events_path}/batch_id={batch_id}")
        rejects.write.mode("overwrite").parquet(f"{rejects_path}/batch_id={batch_id}")
    finally:
        parsed.unpersist()


def start_line_ingest(lines: DataFrame, events_path: str, rejects_path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Landing-file lines (value, file_path, ...) to typed events keyed by file and rejects."""
    parsed = parse_wire(lines, "value")
    writer = parsed.writeStream.foreachBatch(
        lambda batch, batch_id: write_ingest_batch(batch, batch_id, events_path, rejects_path, ("file_path",), "value")
    ).option("checkpointLocation", checkpoint)
    return (writer.trigger(**trigger) if trigger else writer).start()


def start_topic_ingest(records: DataFrame, events_path: str, rejects_path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Topic records to typed events keyed by (partition, offset) and rejects (place, bytes, raw text and reason)."""
    parsed = ing.parse_topic_records(records)
    writer = parsed.writeStream.foreachBatch(
        lambda batch, batch_id: write_ingest_batch(batch, batch_id, events_path, rejects_path, ("partition", "offset"), "text")
    ).option("checkpointLocation", checkpoint)
    return (writer.trigger(**trigger) if trigger else writer).start()


def start_file_relay(lines: DataFrame, servers: str, checkpoint: str, envelope: bool = False) -> StreamingQuery:
    """Publishes every landing-file line, byte for byte or inside the connector envelope."""
    return publish_records(ing.relay_records(lines, "value", envelope=envelope), servers, checkpoint)
