"""Raw records to validated events: decode, unwrap, parse, split off rejects."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from traffic_screen.config import EVENT_TOPIC
from traffic_screen.functions.timecols import epoch_seconds_to_ts
from traffic_screen.functions.wire import connector_envelope, parse_wire, unwrap_payload, utf8_text


def decode_value(records: DataFrame) -> DataFrame:
    """Adds ``text``: the record value as UTF-8 text, null when absent or not valid UTF-8."""
    return records.withColumn("text", utf8_text("value"))


def unwrap_envelope(df: DataFrame, text: str = "text") -> DataFrame:
    """Adds ``line`` (the connector payload, or the text itself) and ``enveloped``."""
    return unwrap_payload(df, text)


def parse_topic_records(records: DataFrame) -> DataFrame:
    """Decodes, unwraps and validates topic records; keeps every input row.

    Adds text, line, enveloped, the four wire fields and ``reason`` (null for
    valid records; 'value is not valid UTF-8' for unreadable ones).
    """
    lines = unwrap_envelope(decode_value(records))
    parsed = parse_wire(lines, "line")
    return parsed.withColumn(
        "reason", F.when(F.col("text").isNull(), F.lit("value is missing or not valid UTF-8")).otherwise(F.col("reason"))
    )


def typed_events(parsed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Valid parsed records as typed events (ts, category_id, ip, action), actions kept as sent."""
    return parsed.where(F.col("reason").isNull()).select(
        *keep,
        epoch_seconds_to_ts("unixTime").alias("ts"),
        F.col("categoryId").alias("category_id"),
        "ip",
        F.col("actionType").alias("action"),
    )


def rejects(parsed: DataFrame, raw: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """Records that failed validation, with the ``keep`` columns, the raw text and the reason."""
    return parsed.where(F.col("reason").isNotNull()).select(*keep, F.col(raw).alias("raw"), "reason")


def split_rejects(parsed: DataFrame, keep: tuple[str, ...] = (), raw: str = "line") -> tuple[DataFrame, DataFrame]:
    """(typed events, rejects): every record lands in exactly one of the two."""
    return typed_events(parsed, keep), rejects(parsed, raw)


def relay_records(lines: DataFrame, line: str = "value", envelope: bool = False) -> DataFrame:
    """Topic records for raw lines: null key, the line (or its connector envelope) as UTF-8 bytes."""
    text = connector_envelope(line) if envelope else F.col(line)
    return lines.select(
        F.lit(None).cast("binary").alias("key"),
        text.cast("binary").alias("value"),
        F.lit(EVENT_TOPIC).alias("topic"),
    )
