"""Queries over the raw feeds: partner log lines and topic records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from traffic_screen.config import KNOWN_ACTIONS
from traffic_screen.functions.timecols import floor_ts
from traffic_screen.functions.wire import parse_wire
from traffic_screen.operators import ingest as ing
from traffic_screen.sources.tables import feed_lines, topic_records


def partner_of(path: str = "file_path") -> F.Column:
    """The partner feed a landing file belongs to: the path segment after '/landing/'."""
    return F.regexp_extract(F.col(path), r"/landing/([^/]+)", 1)


def decode_topic_value(spark: SparkSession, folder: str) -> DataFrame:
    return ing.decode_value(topic_records(spark, folder)).select("partition", "offset", "text")


def unwrap_envelope(spark: SparkSession, folder: str) -> DataFrame:
    return ing.unwrap_envelope(ing.decode_value(topic_records(spark, folder))).select("partition", "offset", "line")


def parse_wire_lines(spark: SparkSession, folder: str) -> DataFrame:
    return parse_wire(feed_lines(spark, folder), "value").select(
        "value", "unixTime", "categoryId", "ip", "actionType", "reason"
    )


def reject_records(spark: SparkSession, folder: str) -> DataFrame:
    return ing.rejects(parse_wire(feed_lines(spark, folder), "value"), raw="value")


def feed_quality_by_partner(spark: SparkSession, folder: str) -> DataFrame:
    parsed = parse_wire(feed_lines(spark, folder), "value")
    valid = F.col("reason").isNull()
    return (
        parsed.groupBy(partner_of().alias("partner"))
        .agg(
            F.count("*").alias("lines"),
            F.count_if(valid).alias("valid"),
            F.count_if(valid & ~F.col("actionType").isin(*KNOWN_ACTIONS)).alias("unknown_action"),
            F.count_distinct("file_path").alias("files"),
        )
        .select("partner", "lines", "valid", (F.col("lines") - F.col("valid")).alias("rejected"), "unknown_action", "files")
    )


def topic_payload_summary(spark: SparkSession, folder: str) -> DataFrame:
    parsed = ing.parse_topic_records(topic_records(spark, folder))
    unreadable = F.col("text").isNull()
    return parsed.groupBy("partition").agg(
        F.count("*").alias("records"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.count_if(unreadable).alias("unreadable"),
        F.count_if(F.col("enveloped")).alias("enveloped"),
        F.count_if(~unreadable & F.col("reason").isNotNull()).alias("invalid"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
    )


def reject_rate_per_minute(spark: SparkSession, folder: str) -> DataFrame:
    """Records and rejects per minute of broker time; the same aggregation runs on a topic stream."""
    parsed = ing.parse_topic_records(topic_records(spark, folder))
    return (
        parsed.groupBy(floor_ts("timestamp", 60).alias("minute"))
        .agg(F.count("*").alias("records"), F.count_if(F.col("reason").isNotNull()).alias("rejected"))
        .withColumn("reject_share", F.col("rejected") / F.col("records"))
    )


def topic_ingest_job(spark: SparkSession, folder: str) -> DataFrame:
    """The typed event table the topic ingest job writes (see ``streaming.ingest``)."""
    parsed = ing.parse_topic_records(topic_records(spark, folder))
    return ing.typed_events(parsed, keep=("partition", "offset"))


def file_ingest_job(spark: SparkSession, folder: str) -> DataFrame:
    """The typed event table the file ingest job writes (see ``streaming.ingest``)."""
    parsed = parse_wire(feed_lines(spark, folder), "value")
    return ing.typed_events(parsed, keep=("file_path",))


def file_relay_job(spark: SparkSession, folder: str) -> DataFrame:
    """Topic records the file relay publishes: every line unchanged (``streaming.relay`` sends them in file order)."""
    return ing.relay_records(feed_lines(spark, folder))


def connector_relay_job(spark: SparkSession, folder: str) -> DataFrame:
    """Topic records the connector relay publishes: every line inside a schema/payload envelope."""
    return ing.relay_records(feed_lines(spark, folder), envelope=True)
