"""The event topic: read records, publish lines.

These need the Spark Kafka connector on the classpath.  Only the record
value is used downstream; key, offsets and broker time stay available for
monitoring.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from traffic_screen.config import EVENT_TOPIC


def read_event_topic(
    spark: SparkSession, servers: str, topic: str = EVENT_TOPIC, starting_offsets: str = "latest"
) -> DataFrame:
    """Streaming records of ``topic`` (key, value, topic, partition, offset, timestamp, timestampType).

    Offsets are owned by the checkpoint of the query that reads the stream;
    ``starting_offsets`` only applies to its first start.
    """
    return (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .option("fetchOffset.numRetries", 3)
        .load()
    )


def publish_records(records: DataFrame, servers: str, checkpoint: str, topic: str = EVENT_TOPIC) -> StreamingQuery:
    """Publishes (key, value) records with leader acknowledgement; restarts resume from ``checkpoint``."""
    return (
        records.select("key", "value")
        .writeStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("topic", topic)
        .option("kafka.acks", "1")
        .option("checkpointLocation", checkpoint)
        .start()
    )
