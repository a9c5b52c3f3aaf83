"""Archived tables, one Parquet dataset per name inside a folder.

Only the folder is passed around; Spark prunes columns and pushes filters
into each scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def wire_events(spark: SparkSession, folder: str) -> DataFrame:
    """Records received on the event feed, split into wire fields, with receipt metadata."""
    return read_table(spark, folder, "wire_events")


def feed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw partner log lines with their file path and modification time."""
    return read_table(spark, folder, "feed_lines")


def topic_records(spark: SparkSession, folder: str) -> DataFrame:
    """Records of the event topic with the columns a topic source yields."""
    return read_table(spark, folder, "topic_records")


def bot_detections(spark: SparkSession, folder: str) -> DataFrame:
    """The detection log both streaming detectors append to."""
    return read_table(spark, folder, "bot_detections")


def ip_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Analyst verdicts on addresses."""
    return read_table(spark, folder, "ip_reviews")


def detector_settings(spark: SparkSession, folder: str) -> DataFrame:
    """Detector profiles: thresholds, windows, lateness, TTL and time unit."""
    return read_table(spark, folder, "detector_settings")


def detector_triggers(spark: SparkSession, folder: str) -> DataFrame:
    """When each trigger of a live detector began and when its detections were stored."""
    return read_table(spark, folder, "detector_triggers")
