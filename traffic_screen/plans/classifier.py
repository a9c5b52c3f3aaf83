"""A learned bot score per address, trained on analyst verdicts with Spark ML.

The fixed rules look at one window at a time.  The classifier sees an
address's whole traffic: volume, click share, category spread, how bursty it
is, its worst windows, and how dirty its records are.  Features are built
with DataFrame aggregations, and training and scoring run in Spark ML, so
both scale with the number of addresses.

Reviews whose verdict-giving review has ``review_id % 5 == 0`` are held out:
their labels are never used for training, so they can measure the score.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from traffic_screen.config import SLIDING
from traffic_screen.functions.rules import click_ratio, is_bot
from traffic_screen.functions.timecols import floor_ts
from traffic_screen.operators import activity as act
from traffic_screen.operators import events as ev
from traffic_screen.operators.sizing import with_known_size
from traffic_screen.plans.reviews import labelled_ips
from traffic_screen.sources.tables import wire_events

HOLD_OUT_MODULUS = 5


def log1p(col: str) -> F.Column:
    return F.log1p(F.col(col).cast("double"))


FEATURES = (
    "log_events",
    "click_share",
    "log_categories",
    "categories_per_event",
    "log_active_minutes",
    "events_per_minute",
    "log_peak_window",
    "peak_ratio",
    "peak_categories",
    "log_flagged_windows",
    "dirty_share",
    "partners",
    "redelivered_share",
)


def traffic_features(spark: SparkSession, folder: str) -> DataFrame:
    """One row per address with click or view traffic, and its feature columns."""
    wire = wire_events(spark, folder)
    events = act.action_indicators(ev.keep_known_actions(wire, keep=("partner",)))
    totals = events.groupBy("ip").agg(
        F.count("*").alias("events"),
        F.sum("is_click").alias("clicks"),
        F.count_distinct("category_id").alias("categories"),
        F.count_distinct(floor_ts("ts", 60)).alias("active_minutes"),
        F.count_distinct("partner").alias("partners"),
    )
    windows = act.window_activity(events, SLIDING, categories="count", last_event_ts=False)
    peaks = windows.groupBy("ip").agg(
        F.max(F.col("clicks") + F.col("views")).alias("peak_window"),
        F.max(click_ratio()).alias("peak_ratio"),
        F.max("n_categories").alias("peak_categories"),
        F.count_if(is_bot()).alias("flagged_windows"),
    )
    valid = ev.is_valid_wire()
    hygiene = (
        wire.where(F.col("ip").isNotNull())
        .groupBy("ip", "partner", "unixTime", "categoryId", "actionType")
        .agg(F.count("*").alias("copies"), F.max(valid & ev.is_known_action()).alias("ok"))
        .groupBy("ip")
        .agg(
            F.sum("copies").alias("rows"),
            F.sum(F.when(~F.col("ok"), F.col("copies"))).alias("dirty"),
            F.sum(F.col("copies") - 1).alias("redelivered"),
        )
    )
    return (
        totals.join(peaks, "ip", "left")
        .join(hygiene, "ip", "left")
        .select(
            "ip",
            log1p("events").alias("log_events"),
            (F.col("clicks") / F.col("events")).alias("click_share"),
            log1p("categories").alias("log_categories"),
            (F.col("categories") / F.col("events")).alias("categories_per_event"),
            log1p("active_minutes").alias("log_active_minutes"),
            (F.col("events") / F.col("active_minutes")).alias("events_per_minute"),
            log1p("peak_window").alias("log_peak_window"),
            F.col("peak_ratio").cast("double").alias("peak_ratio"),
            F.col("peak_categories").cast("double").alias("peak_categories"),
            log1p("flagged_windows").alias("log_flagged_windows"),
            F.coalesce(F.col("dirty") / F.col("rows"), F.lit(0.0)).alias("dirty_share"),
            F.col("partners").cast("double").alias("partners"),
            F.coalesce(F.col("redelivered") / F.col("rows"), F.lit(0.0)).alias("redelivered_share"),
        )
        .na.fill(0.0)
    )


def learned_bot_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Bot score in [0, 1] per address with traffic, from a model trained on non-held-out verdicts."""
    # Training reads its rows many times; the traffic is summed up only once.
    features = with_known_size(traffic_features(spark, folder))
    labels = labelled_ips(spark, folder)
    train = features.join(
        labels.where(F.col("review_id") % HOLD_OUT_MODULUS != 0).select("ip", F.col("label").cast("double")),
        "ip",
    )
    model = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
            GBTClassifier(labelCol="label", featuresCol="features", maxDepth=3, maxIter=20, seed=7),
        ]
    ).fit(train)
    scored = model.transform(features)
    return scored.select("ip", vector_to_array("probability")[1].alias("score"))
