"""Explicit schemas of the records the detectors read and write."""

from pyspark.sql import types as T

# One record of the event feed as partners send it (epoch time, wire field names).
WIRE_EVENT = T.StructType(
    [
        T.StructField("unixTime", T.LongType()),
        T.StructField("categoryId", T.IntegerType()),
        T.StructField("ip", T.StringType()),
        T.StructField("actionType", T.StringType()),
    ]
)

# Archived feed: wire fields plus receipt metadata.
WIRE_EVENT_ROW = T.StructType(
    [
        T.StructField("ingest_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("partner", T.StringType()),
        *WIRE_EVENT.fields,
    ]
)

# Typed event after validation.
EVENT = T.StructType(
    [
        T.StructField("ts", T.TimestampType()),
        T.StructField("category_id", T.IntegerType()),
        T.StructField("ip", T.StringType()),
        T.StructField("action", T.StringType()),
    ]
)

# Raw partner log line with the file it came from.
FEED_LINE = T.StructType(
    [
        T.StructField("value", T.StringType()),
        T.StructField("file_path", T.StringType()),
        T.StructField("file_mtime", T.TimestampType()),
    ]
)

# Record of the event topic, as a topic source yields it.
TOPIC_RECORD = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# Detection log row (the blocklist sink).
DETECTION = T.StructType(
    [
        T.StructField("ip", T.StringType()),
        T.StructField("date_create", T.TimestampType()),
        T.StructField("source_stream", T.StringType()),
        T.StructField("expires_at", T.TimestampType()),
        T.StructField("batch_id", T.LongType()),
    ]
)

# Analyst review of an address.
IP_REVIEW = T.StructType(
    [
        T.StructField("review_id", T.LongType()),
        T.StructField("ip", T.StringType()),
        T.StructField("reviewed_at", T.TimestampType()),
        T.StructField("verdict", T.StringType()),
        T.StructField("analyst", T.StringType()),
        T.StructField("note", T.StringType()),
    ]
)

# A record that failed validation, kept instead of dropped.
REJECT = T.StructType([T.StructField("raw", T.StringType()), T.StructField("reason", T.StringType())])
