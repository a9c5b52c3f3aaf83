"""Partner log files: one JSON wire record per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_event_lines(spark: SparkSession, path: str, streaming: bool = True, max_files_per_trigger: int = 1) -> DataFrame:
    """Lines of the files under ``path`` with value, file_path and file_mtime.

    As a stream, new files are taken in modification-time order,
    ``max_files_per_trigger`` per micro-batch; the checkpoint of the query
    that reads them remembers which files are done.
    """
    if streaming:
        reader = spark.readStream.format("text").option("maxFilesPerTrigger", max_files_per_trigger)
    else:
        reader = spark.read.format("text")
    return reader.load(path).select(
        "value",
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_modification_time").alias("file_mtime"),
    )


def write_lines(lines: DataFrame, path: str, column: str = "value") -> None:
    """Writes one text line per row (the export format partners send)."""
    lines.select(column).write.mode("overwrite").text(path)
