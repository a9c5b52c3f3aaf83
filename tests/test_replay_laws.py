"""Laws that tie the streaming table forms to the batch queries, checked on the archived tables."""

import pytest
from pyspark.sql import functions as F

from tests.compare import diff, rows_of_spark
from traffic_screen.plans import activity, detection, replay


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.01"


def test_restart_from_saved_state_equals_uninterrupted_run(spark, folder):
    got = rows_of_spark(replay.detection_restart_recovery(spark, folder))
    want = rows_of_spark(replay.structured_detection_job(spark, folder))
    assert got == want, diff(got, want)


def test_last_running_row_equals_window_totals(spark, folder):
    running = replay.running_window_activity(spark, folder)
    last = running.groupBy("ip", "window_start").agg(
        F.max("clicks").alias("clicks"), F.max("views").alias("views"), F.max("n_categories").alias("n_categories")
    )
    totals = activity.window_activity(spark, folder).select(
        "ip", "window_start", "clicks", "views", F.size("categories").alias("n_categories")
    )
    got, want = rows_of_spark(last), rows_of_spark(totals)
    assert got == want, diff(got, want)


def test_update_mode_verdicts_cover_batch_detections(spark, folder):
    streamed = replay.update_mode_verdicts(spark, folder).select("ip", "window_start").distinct()
    batch = detection.batch_detection_backfill(spark, folder).select("ip", "window_start")
    assert batch.join(streamed, ["ip", "window_start"], "left_anti").count() == 0


def test_watermarked_totals_never_exceed_full_totals(spark, folder):
    streamed = replay.stream_window_activity(spark, folder).alias("s")
    full = activity.window_activity(spark, folder).alias("f")
    joined = streamed.join(full, ["ip", "window_start"], "left")
    assert joined.where(F.col("f.clicks").isNull()).count() == 0
    assert joined.where((F.col("s.clicks") > F.col("f.clicks")) | (F.col("s.views") > F.col("f.views"))).count() == 0
    dropped = replay.late_event_drops(spark, folder).count()
    lost = joined.select(F.sum(F.col("f.clicks") + F.col("f.views") - F.col("s.clicks") - F.col("s.views"))).first()[0]
    windows_lost = (
        full.join(streamed, ["ip", "window_start"], "left_anti").select(F.sum(F.col("clicks") + F.col("views"))).first()[0] or 0
    )
    future = (
        activity.known_events(spark, folder, keep=("received_at",))
        .where(F.unix_micros("ts") > F.unix_micros("received_at") + F.lit(3_600_000_000))
        .count()
    )
    # Events from over an hour in the future are rejected outright, so they are missing from all ten windows.
    assert lost + windows_lost == dropped + 10 * future


def test_idle_runs_cover_every_event_once(spark, folder):
    runs = replay.idle_split_activity(spark, folder)
    per_key = runs.groupBy("ip", "window_start").agg(F.sum("clicks").alias("c"), F.sum("views").alias("v"))
    total = per_key.select(F.sum(F.col("c") + F.col("v"))).first()[0]
    events = activity.known_events(spark, folder).count()
    assert total == events * 11
