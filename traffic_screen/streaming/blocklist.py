"""The blocklist store: detections upserted by address, kept as Parquet.

Parquet has no upsert, so each micro-batch is first collapsed to one latest
row per address and written to its own ``batch_id=N`` folder with overwrite.
A retried batch rewrites the same folder, so replays change nothing, and the
current blocklist is the latest row per address, with expiry applied when it is
read.  ``compact_blocklist`` sums up finished batches in one table beside the
folders, so that readers open only that table and the batches after it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from traffic_screen.operators.blocklist import active_blocklist, compacted, latest_per_ip
from traffic_screen.schemas import DETECTION
from traffic_screen.session import run_folder
from traffic_screen.sources.versions import current_version, replace_version

BLOCKLIST_COLUMNS = ("ip", "date_create", "source_stream", "expires_at")


def write_blocklist_batch(detections: DataFrame, table: str, batch_id: int) -> None:
    """Upserts one micro-batch: collapse to the latest row per ip, then overwrite this batch's folder."""
    latest_per_ip(detections).write.mode("overwrite").parquet(f"{table}/batch_id={batch_id}")


def stored_detections(spark: SparkSession, table: str) -> DataFrame:
    """The compacted table, if there is one, and every batch written after it."""
    batches, summed_up = spark.read.parquet(table).select(*BLOCKLIST_COLUMNS, "batch_id"), current_version(spark, _compacted(table))
    if summed_up is None:
        return batches
    return batches.where(F.col("batch_id") > summed_up[1]).unionByName(summed_up[0])


def compact_blocklist(spark: SparkSession, table: str, keep_seconds: int) -> None:
    """Sums up all batches but the last, which may still be being written; run it from time to time, beside the stream.

    Blocks stay the same from ``keep_seconds`` before the last detection on;
    older detections that block nobody any more go.
    """
    finished = spark.read.parquet(table).agg(F.max("batch_id")).first()[0] - 1
    done = stored_detections(spark, table).where(F.col("batch_id") <= finished)
    replace_version(compacted(done, keep_seconds), _compacted(table), mark=finished)


def _compacted(table: str) -> str:
    return f"{table.rstrip('/')}-compacted"


def read_blocklist(spark: SparkSession, table: str) -> DataFrame:
    """The stored blocklist: one latest row per ip (expired rows included until they are compacted)."""
    return latest_per_ip(stored_detections(spark, table).select(*BLOCKLIST_COLUMNS))


def blocked_at(spark: SparkSession, table: str, as_of) -> DataFrame:
    """Addresses blocked at ``as_of`` according to the store."""
    stored = stored_detections(spark, table).select(*BLOCKLIST_COLUMNS)
    return active_blocklist(stored, F.lit(as_of).cast("timestamp"))


def start_blocklist_upsert(
    detections: DataFrame,
    table: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Streams detection rows into the blocklist store; restarts resume from ``checkpoint``."""
    writer = (
        detections.writeStream.foreachBatch(lambda batch, batch_id: write_blocklist_batch(batch, table, batch_id))
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def stream_blocklist_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Runs the upsert stream over the stored detection log until it is used up, then reads the store."""
    work = run_folder(spark, "blocklist-upsert")
    name = "bot_detections.parquet"
    source = spark.readStream.schema(DETECTION).option("maxFilesPerTrigger", 1)
    first = spark.read.parquet(f"{folder}/{name}").select("_metadata.file_name").first()
    if first and first[0] == name:  # a stream reads folders, so a table that is one file is picked out of its folder
        source = source.option("pathGlobFilter", name).parquet(folder)
    else:
        source = source.parquet(f"{folder}/{name}")
    query = start_blocklist_upsert(source, f"{work}/table", f"{work}/checkpoint", {"availableNow": True})
    query.awaitTermination()
    return read_blocklist(spark, f"{work}/table")
