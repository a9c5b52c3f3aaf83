"""What longer or shorter blocks would have stopped."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from traffic_screen.operators.enforcement import screen_events


def retention_sweep(events: DataFrame, detections: DataFrame, verdicts: DataFrame, periods: Sequence[int]) -> DataFrame:
    """For each block length in seconds: rows and addresses stopped, by the analysts' verdict (ip, verdict) on the address.

    A row (ip, received_at) is stopped when its address's latest detection up to
    then is younger than the block length; the stored expiry is ignored.
    ``missed_bot_rows`` counts rows of bots that came after their first
    detection and yet weren't stopped.  Every length gets a row, with zeros where
    nothing is stopped.

    The age of the latest detection settles all lengths at once, so traffic and
    detections meet a single time.
    """
    lasting = detections.withColumn("expires_at", F.lit("9999-12-31").cast("timestamp"))
    screened = screen_events(events.select("ip", "received_at"), lasting).where("detected_at is not null")
    age = F.unix_micros("received_at") - F.unix_micros("detected_at")
    stopped = [F.count_if(age < p * 1_000_000).alias(f"stopped_{p}") for p in periods]
    by_ip = screened.groupBy("ip").agg(F.count("*").alias("seen"), *stopped).join(verdicts.select("ip", "verdict"), "ip", "left")

    def totals(p: int):
        rows, verdict = F.col(f"stopped_{p}"), F.col("verdict")
        total = lambda condition, value: F.coalesce(F.sum(F.when(condition, value)), F.lit(0))
        return F.struct(
            F.lit(p).alias("ttl_seconds"),
            F.coalesce(F.sum(rows), F.lit(0)).alias("stopped_rows"),
            F.count_if(rows > 0).alias("stopped_ips"),
            total(verdict == "bot", rows).alias("bot_rows"),
            total(verdict == "human", rows).alias("human_rows"),
            total(verdict == "bot", F.col("seen") - rows).alias("missed_bot_rows"),
        )

    return by_ip.agg(F.array(*[totals(p) for p in periods]).alias("all")).select(F.inline("all"))
