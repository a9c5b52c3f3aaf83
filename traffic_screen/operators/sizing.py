"""Derived tables whose size Spark knows when it plans a join."""

from __future__ import annotations

from pyspark.sql import DataFrame

from traffic_screen.session import run_folder


def with_known_size(df: DataFrame) -> DataFrame:
    """Saves ``df`` and reads it back, so that Spark broadcasts it below its own byte threshold and shuffles it above."""
    path = run_folder(df.sparkSession, "derived")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
