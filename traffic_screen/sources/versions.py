"""Stored tables that are replaced as a whole while others read them.

Every version has its own folder.  A small table beside them records which
folders are complete, in order; the last one counts.  It gains a row only
after a version is written, so a run that breaks off leaves the version before
it in force, and so does a failed row.  Older folders stay until the storage's
own retention removes them.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def current_version(spark: SparkSession, path: str) -> tuple[DataFrame, int] | None:
    """The table's valid version and the mark it was written with; None before the first one."""
    try:
        valid = spark.read.schema("number long, folder string, mark long").parquet(f"{path}/valid")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    last = valid.agg(F.max(F.struct("number", "folder", "mark")).alias("v")).first()["v"]
    return (spark.read.parquet(f"{path}/{last['folder']}"), last["mark"]) if last else None


def replace_version(table: DataFrame, path: str, mark: int = 0) -> DataFrame:
    """Writes ``table`` as the new version of the table at ``path`` and returns it; it may be computed from the old version."""
    spark, folder = table.sparkSession, f"version-{uuid.uuid4().hex}"
    table.write.parquet(f"{path}/{folder}")
    known = current_version(spark, path) and spark.read.parquet(f"{path}/valid").agg(F.max("number")).first()[0]
    row = spark.range(1).select(F.lit((known or 0) + 1).cast("long").alias("number"), F.lit(folder).alias("folder"), F.lit(mark).cast("long").alias("mark"))
    row.write.mode("append").parquet(f"{path}/valid")
    return spark.read.parquet(f"{path}/{folder}")


def replace_days(table: DataFrame, path: str, day: str, first: str, last: str) -> None:
    """Replaces the days ``first`` to ``last`` (both included, ``YYYY-MM-DD``) of a stored table; other days stay.

    ``day`` is a date column of ``table``; rows outside the range are not written.
    A second run over the same days leaves the same rows, also where a day has
    none any more.
    """
    spark = table.sparkSession
    covered = table.where(F.col(day).between(first, last)).withColumn("stored_day", F.date_format(day, "yyyy-MM-dd"))
    days = spark.sql(f"select explode(sequence(date'{first}', date'{last}', interval 1 day)) d").select(F.date_format("d", "yyyy-MM-dd").alias("stored_day"))
    covered.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("stored_day").parquet(path)
    stored = spark.read.parquet(path).schema
    written = covered.select("stored_day").distinct()
    for row in days.join(written, "stored_day", "left_anti").collect():  # one row for each empty day of the range
        spark.createDataFrame([], stored).drop("stored_day").write.mode("overwrite").parquet(f"{path}/stored_day={row.stored_day}")
