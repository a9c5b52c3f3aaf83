"""Streaming detectors' results over archived feeds, in deterministic table form.

Each query fixes how the archive falls into micro-batches (a minute of
arrival or broker time, five seconds of arrival time, or one landing file)
and returns what the streaming job emits or ends with for those batches.
The live jobs in ``traffic_screen.streaming`` compute the same rows
incrementally; the tests check the two against each other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from traffic_screen.config import (
    INCLUSIVE,
    IDLE_TIMEOUT_SECONDS,
    KNOWN_ACTIONS,
    MAX_CLOCK_SKEW_SECONDS,
    SLIDING,
    STATEFUL_TAG,
    STATEFUL_TRIGGER_SECONDS,
    STRUCTURED_TAG,
    DEFAULT_THRESHOLDS,
    WindowSpec,
)
from traffic_screen.functions.rules import is_bot
from traffic_screen.functions.timecols import floor_ts
from traffic_screen.functions.wire import parse_wire
from traffic_screen.operators import activity as act
from traffic_screen.operators.detections import compare_findings
from traffic_screen.operators.events import action_indicators, keep_known_actions
from traffic_screen.operators.ingest import parse_topic_records, typed_events
from traffic_screen.operators.replay import flagged_over_triggers, windows_against_watermark
from traffic_screen.operators.running import running_activity
from traffic_screen.operators.sizing import with_known_size
from traffic_screen.session import run_folder
from traffic_screen.sources.tables import feed_lines, topic_records, wire_events
from traffic_screen.streaming.detector import DetectorOutputs
from traffic_screen.streaming.stateful import start_stateful_events

SKEW_US = MAX_CLOCK_SKEW_SECONDS * 1_000_000


def _not_from_future(ts: str, arrived: str) -> F.Column:
    """Event time at most one hour after the record arrived."""
    return F.unix_micros(ts) <= F.unix_micros(arrived) + F.lit(SKEW_US)


def arrival_minute_events(spark: SparkSession, folder: str) -> DataFrame:
    """Archived click/view events replayed one trigger per minute of arrival (trigger = epoch seconds)."""
    events = keep_known_actions(wire_events(spark, folder), keep=("ingest_id", "received_at"))
    return events.where(_not_from_future("ts", "received_at")).withColumn(
        "trigger", F.unix_seconds(floor_ts("received_at", 60))
    )


def topic_minute_events(spark: SparkSession, folder: str) -> DataFrame:
    """Valid click/view topic records, one trigger per minute of broker time."""
    parsed = parse_topic_records(topic_records(spark, folder))
    events = typed_events(parsed, keep=("timestamp",)).where(F.col("action").isin(*KNOWN_ACTIONS))
    return events.where(_not_from_future("ts", "timestamp")).withColumn(
        "trigger", F.unix_seconds(floor_ts("timestamp", 60))
    )


def stream_window_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Final window totals of the watermarked aggregation when the archive is replayed in arrival order."""
    admitted = windows_against_watermark(arrival_minute_events(spark, folder)).where("admitted")
    return admitted.groupBy("ip", "window_start", "window_end").agg(*act.activity_aggs("list"))


def late_event_drops(spark: SparkSession, folder: str) -> DataFrame:
    """(event, window) pairs the 20-minute watermark kept out, and by how much."""
    dropped = windows_against_watermark(arrival_minute_events(spark, folder)).where(~F.col("admitted"))
    return dropped.select(
        "ingest_id",
        "window_start",
        F.timestamp_micros("watermark_us").alias("watermark"),
        ((F.col("watermark_us") - F.unix_micros("window_end")) / F.lit(1_000_000)).cast("long").alias("late_by_seconds"),
    )


def running_minutes(events: DataFrame, arrived: str, batch_seconds: int, spec: WindowSpec, idle_gap_seconds: int | None = None) -> DataFrame:
    """Running totals of each window after each batch of ``batch_seconds`` of arrival that touched it."""
    keys = ("ip", floor_ts("ts", 60).alias("minute"), floor_ts(arrived, batch_seconds).alias("arrival"), "category_id")
    totals = action_indicators(events).groupBy(*keys).agg(F.sum("is_click").alias("is_click"), F.sum("is_view").alias("is_view"))
    return running_activity(totals, "arrival", idle_gap_seconds, spec)


def _arrival_running(spark: SparkSession, folder: str) -> DataFrame:
    events = keep_known_actions(wire_events(spark, folder), keep=("received_at",))
    return running_minutes(events, "received_at", 60, SLIDING)


def running_window_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Running window totals after each arrival minute that touched the window (no lateness)."""
    return _arrival_running(spark, folder).select("ip", "window_start", "batch", "clicks", "views", "n_categories")


def update_mode_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every arrival minute at which a window's running totals look like a bot."""
    return running_window_activity(spark, folder).where(is_bot())


def partial_verdict_retractions(spark: SparkSession, folder: str) -> DataFrame:
    """Windows flagged on partial data that are not bots on their complete data."""
    per_window = _arrival_running(spark, folder).groupBy("ip", "window_start").agg(
        F.min(F.when(is_bot(), F.col("batch"))).alias("first_batch"),
        F.max("clicks").alias("clicks"),
        F.max("views").alias("views"),
        F.max("n_categories").alias("n_categories"),
    )
    return per_window.where(F.col("first_batch").isNotNull() & ~is_bot()).select(
        "ip", "window_start", "first_batch", "clicks", "views", "n_categories"
    )


def _stateful_running(spark: SparkSession, folder: str) -> DataFrame:
    events = keep_known_actions(wire_events(spark, folder), keep=("received_at",))
    return running_minutes(events, "received_at", STATEFUL_TRIGGER_SECONDS, INCLUSIVE, IDLE_TIMEOUT_SECONDS)


def stateful_detection_table_form(spark: SparkSession, folder: str) -> DataFrame:
    """Verdicts of the stateful detector per 5-second batch: inclusive windows, state reset after idling."""
    return (
        _stateful_running(spark, folder)
        .where(is_bot())
        .select("ip", "window_start", "batch", "clicks", "views", "n_categories")
    )


#: States that the addresses of an archive share: so few that calls cost little, so many that one trigger's events fit into a task.
SHARED_STATES = 1024


def stateful_detection_stream(spark: SparkSession, folder: str, slice_hours: int = 12) -> DataFrame:
    """The live stateful detector over the archive, fed in order of arrival: the rows of ``stateful_detection_table_form``.

    The feed lands half a day at a time.  After each slice the detector runs
    until it has read everything, stops, and later resumes from its checkpoint.
    """
    work = run_folder(spark, "stateful-stream")
    outputs, feed = DetectorOutputs(f"{work}/detector"), f"{work}/feed"
    archive = keep_known_actions(wire_events(spark, folder), keep=("received_at",))
    first, last = archive.agg(*[F.unix_seconds(f("received_at")) for f in (F.min, F.max)]).first()
    step = slice_hours * 3600
    for start in range((first or 0) // step * step, (last or 0) + 1, step):
        arrived = F.col("received_at")
        archive.where((arrived >= F.timestamp_seconds(F.lit(start))) & (arrived < F.timestamp_seconds(F.lit(start + step)))).write.mode("append").parquet(feed)
        events = spark.readStream.schema(archive.schema).parquet(feed)
        detector = start_stateful_events(
            events, "received_at", outputs, f"{work}/checkpoint", trigger={"availableNow": True}, clock="arrival", shared_states=SHARED_STATES
        )
        detector.awaitTermination()
    log = spark.read.parquet(outputs.activity)
    return log.where("bot").select("ip", "window_start", "batch", "clicks", "views", "n_categories")


def idle_split_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Each key's activity split into runs separated by more than ten idle minutes."""
    return (
        _stateful_running(spark, folder)
        .groupBy("ip", "window_start", "run_start")
        .agg(
            F.max("batch").alias("run_end"),
            F.max("clicks").alias("clicks"),
            F.max("views").alias("views"),
            F.max("n_categories").alias("n_categories"),
        )
    )


def stateful_detection_job(spark: SparkSession, folder: str) -> DataFrame:
    """Detections of the stateful detector over the topic: inclusive windows, 5 s batches of broker time.

    One row per (ip, window_start, batch) at which the key's running state,
    restarted after ten idle minutes and never limited by a watermark, is a
    bot.  Records from more than an hour in the future are rejected.
    """
    return stateful_findings(topic_minute_events(spark, folder))


def stateful_findings(events: DataFrame) -> DataFrame:
    """``stateful_detection_job`` on typed events with their broker time."""
    running = running_minutes(events, "timestamp", STATEFUL_TRIGGER_SECONDS, INCLUSIVE, IDLE_TIMEOUT_SECONDS)
    return running.where(is_bot()).select("ip", "window_start", "batch", "clicks", "views", "n_categories")


def structured_detection_job(spark: SparkSession, folder: str) -> DataFrame:
    """Windows the watermarked detector flags over the topic, one trigger per minute of broker time."""
    return structured_findings(topic_minute_events(spark, folder))


def structured_findings(events: DataFrame) -> DataFrame:
    """``structured_detection_job`` on typed events with their trigger."""
    admitted = windows_against_watermark(events).where("admitted")
    flagged = flagged_over_triggers(admitted, "trigger", DEFAULT_THRESHOLDS).where(F.col("flagged_trigger").isNotNull())
    return flagged.select(
        "ip",
        "window_start",
        "window_end",
        "clicks",
        "views",
        "n_categories",
        F.timestamp_seconds("flagged_trigger").alias("flagged_at"),
    )


def detector_comparison_job(spark: SparkSession, folder: str) -> DataFrame:
    """What each detector finds on the same topic records, and when: one row per address found by either.

    The topic is read and parsed once; each detector's findings are stored under
    its own tag.
    """
    events, path = with_known_size(topic_minute_events(spark, folder)), run_folder(spark, "findings")
    found = {STRUCTURED_TAG: structured_findings(events).withColumnRenamed("flagged_at", "found_at"), STATEFUL_TAG: stateful_findings(events).withColumnRenamed("batch", "found_at")}
    for tag, findings in found.items():
        findings.select("ip", "window_start", "found_at").write.parquet(f"{path}/source_stream={tag}")
    return compare_findings(spark.read.parquet(path))


def file_stream_flagged(lines: DataFrame) -> DataFrame:
    """Windows the watermarked detector flags when the lines' files are read one per trigger.

    ``lines`` has value, file_path and file_mtime; files are taken in
    (file_mtime, file_path) order.  Returns final totals and ``flagged_file``,
    the file of the first trigger that judged the window a bot.
    """
    files = lines.select("file_path", "file_mtime").distinct()
    files = files.withColumn("trigger", F.row_number().over(Window.orderBy("file_mtime", "file_path")).cast("long"))
    files = with_known_size(files)
    parsed = parse_wire(lines, "value").join(files.select("file_path", "trigger"), "file_path")
    events = typed_events(parsed, keep=("file_path", "trigger", "file_mtime")).where(
        F.col("action").isin(*KNOWN_ACTIONS) & _not_from_future("ts", "file_mtime")
    )
    admitted = windows_against_watermark(events, chunk=1000).where("admitted")
    flagged = flagged_over_triggers(admitted, "trigger").where(F.col("flagged_trigger").isNotNull())
    first_file = files.select(F.col("trigger").alias("flagged_trigger"), F.col("file_path").alias("flagged_file"))
    return flagged.join(first_file, "flagged_trigger").select(
        "ip", "window_start", "window_end", "clicks", "views", "n_categories", "flagged_file"
    )


def file_stream_detection_job(spark: SparkSession, folder: str) -> DataFrame:
    """Windows the watermarked detector flags reading landing files as a stream, one file per trigger."""
    return file_stream_flagged(feed_lines(spark, folder))


def detection_restart_recovery(spark: SparkSession, folder: str) -> DataFrame:
    """The watermarked topic detector stopped half-way and resumed from its saved state.

    The first leg processes the triggers up to the middle of the input and
    saves its state (per-window partial totals, first verdicts, the largest
    event time seen) under the checkpoint folder.  The second leg reads only
    that state and the remaining triggers.  The result equals an
    uninterrupted ``structured_detection_job``.
    """
    events = topic_minute_events(spark, folder)
    bounds = events.agg(F.min("trigger").alias("lo"), F.max("trigger").alias("hi")).first()
    if bounds is None or bounds["lo"] is None:
        return structured_detection_job(spark, folder)
    stop_after = bounds["lo"] + (bounds["hi"] - bounds["lo"]) // 2
    state_dir = run_folder(spark, "restart-state")

    first = events.where(F.col("trigger") <= stop_after)
    admitted = windows_against_watermark(first).where("admitted")
    admitted.groupBy("ip", "window_start", "window_end", "category_id").agg(
        F.sum("is_click").alias("is_click"), F.sum("is_view").alias("is_view")
    ).write.mode("overwrite").parquet(f"{state_dir}/windows")
    flagged_over_triggers(admitted).where(F.col("flagged_trigger").isNotNull()).select(
        "ip", "window_start", F.col("flagged_trigger").alias("first_flag")
    ).write.mode("overwrite").parquet(f"{state_dir}/flags")
    first.agg(F.max(F.unix_micros("ts")).alias("seen_us"), F.lit(stop_after).alias("stop_after")).write.mode(
        "overwrite"
    ).parquet(f"{state_dir}/progress")

    progress = spark.read.parquet(f"{state_dir}/progress").first()
    seed = spark.read.parquet(f"{state_dir}/windows").withColumn("trigger", F.lit(progress["stop_after"]).cast("long"))
    rest = events.where(F.col("trigger") > progress["stop_after"])
    resumed = windows_against_watermark(rest, seen_before_us=progress["seen_us"]).where("admitted")
    combined = seed.unionByName(
        resumed.select("ip", "window_start", "window_end", "category_id", "is_click", "is_view", "trigger")
    )
    after = flagged_over_triggers(combined, "trigger", judged_after=F.col("batch") > F.lit(progress["stop_after"]))
    flags = spark.read.parquet(f"{state_dir}/flags")
    merged = after.join(flags, ["ip", "window_start"], "left").withColumn(
        "flagged_trigger", F.coalesce("first_flag", "flagged_trigger")
    )
    return merged.where(F.col("flagged_trigger").isNotNull()).select(
        "ip",
        "window_start",
        "window_end",
        "clicks",
        "views",
        "n_categories",
        F.timestamp_seconds("flagged_trigger").alias("flagged_at"),
    )

