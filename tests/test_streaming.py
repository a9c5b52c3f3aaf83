"""The live streaming detector on small landing files, against its table form."""

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.compare import diff, rows_of_spark
from traffic_screen.operators.detections import compare_findings
from traffic_screen.plans.replay import (
    detector_comparison_job,
    file_stream_flagged,
    stateful_detection_job,
    stateful_detection_stream,
    stateful_detection_table_form,
    structured_detection_job,
)
from traffic_screen.sources.files import read_event_lines
from traffic_screen.streaming.blocklist import read_blocklist, write_blocklist_batch
from traffic_screen.streaming.both import live_findings, start_both_detectors, start_validation
from traffic_screen.streaming.detector import DetectorOutputs, flagged_windows, start_detector, start_topic_detector
from traffic_screen.streaming.stateful import start_stateful_detector, start_stateful_events


def _line(t, ip, action, category=1):
    return json.dumps({"unixTime": t, "categoryId": category, "ip": ip, "actionType": action})


def _write_files(batches, folder=None, first=0):
    """One landing file per micro-batch, modification times in batch order."""
    folder = folder or tempfile.mkdtemp(prefix="landing-")
    for i, lines in enumerate(batches, first):
        path = os.path.join(folder, f"batch-{i:03d}.jsonl")
        with open(path, "w") as f:
            f.write("\n".join(lines) + "\n")
        os.utime(path, (1_000_000 + i * 10, 1_000_000 + i * 10))
    return folder


def _run_detector(spark, folder, work=None):
    """Runs until the folder is used up; a second run with the same ``work`` folder resumes the first."""
    work = work or tempfile.mkdtemp(prefix="detector-")
    outputs = DetectorOutputs(f"{work}/out")
    lines = read_event_lines(spark, folder, streaming=True).select(F.col("value").alias("line"), F.col("file_mtime").alias("arrival"))
    for query in start_detector(lines, "arrival", outputs, f"{work}/checkpoint", trigger={"availableNow": True}):
        assert query.awaitTermination(120)
    return outputs


def _as_rows(df):
    return sorted(
        (r.ip, r.window_start, r.clicks, r.views, r.n_categories) for r in df.select("ip", "window_start", "clicks", "views", "n_categories").collect()
    )


def test_late_events_count_only_in_open_windows(spark):
    # Two files move the watermark to 9000 - 1200 s; the third brings late events from three new addresses.
    batches = [
        [_line(6000, "10.0.0.1", "click")],
        [_line(9000, "10.0.0.1", "view")],
        [_line(6000, "10.9.0.1", "click"), _line(7500, "10.9.0.2", "click"), _line(7900, "10.9.0.3", "click")],
    ]
    folder = _write_files(batches)
    outputs = _run_detector(spark, folder)
    log = spark.read.parquet(outputs.activity)
    counted = {r.ip: r.n for r in log.where(F.col("ip").startswith("10.9.")).groupBy("ip").agg(F.count_distinct("window_start").alias("n")).collect()}
    assert counted.get("10.9.0.1", 0) == 0
    assert counted["10.9.0.2"] == 5
    assert counted["10.9.0.3"] == 10


def test_partial_window_verdict_is_kept_and_matches_table_form(spark):
    # Six clicks first, then six views of the same address and minute: flagged on partial data only.
    batches = [
        [_line(6000, "10.1.0.1", "click") for _ in range(6)],
        [_line(6000, "10.1.0.1", "view") for _ in range(6)],
    ]
    folder = _write_files(batches)
    outputs = _run_detector(spark, folder)
    streamed = flagged_windows(spark, outputs)
    assert streamed.count() == 10
    assert {(r.clicks, r.views) for r in streamed.collect()} == {(6, 6)}

    table_form = file_stream_flagged(read_event_lines(spark, folder, streaming=False))
    assert _as_rows(streamed) == _as_rows(table_form)


def test_stream_equals_table_form_on_mixed_files(spark):
    # Made-up traffic with a deliberately broken line and an unknown action in every file.
    batches = []
    for b in range(4):
        lines = []
        for k in range(30):
            t = 6000 + b * 200 + k * 7
            lines.append(_line(t, f"10.2.0.{k % 3}", "click" if k % 4 else "view", 2000 + (k * b) % 9))
        lines.append("{not json")
        lines.append(_line(t, "10.2.0.9", "purchase"))
        batches.append(lines)
    batches.append([_line(5000, "10.2.0.1", "click")])
    folder = _write_files(batches)
    outputs = _run_detector(spark, folder)
    streamed = flagged_windows(spark, outputs)
    table_form = file_stream_flagged(read_event_lines(spark, folder, streaming=False))
    assert _as_rows(streamed) == _as_rows(table_form)
    rejects = spark.read.parquet(outputs.rejects)
    assert rejects.count() == 4
    detections = spark.read.parquet(outputs.detections)
    assert detections.count() > 0
    assert read_blocklist(spark, outputs.blocklist).count() == detections.select("ip").distinct().count()


def test_restarted_detector_equals_an_uninterrupted_one(spark):
    # The same address and minutes before and after the stop: totals must carry over, and the last event is too late.
    batches = [
        [_line(6000 + k, "10.4.0.1", "click") for k in range(4)],
        [_line(6100, "10.4.0.2", "view", 3)],
        [_line(6030 + k, "10.4.0.1", "click") for k in range(4)],
        [_line(9000, "10.4.0.2", "view", 4)],
        [_line(6040, "10.4.0.2", "click", 5)],
    ]
    whole = _run_detector(spark, _write_files(batches))
    work = tempfile.mkdtemp(prefix="restart-")
    folder = _write_files(batches[:2])
    _run_detector(spark, folder, work)
    resumed = _run_detector(spark, _write_files(batches[2:], folder, 2), work)
    windows = [
        sorted(
            (r.ip, r.window_start, r.clicks, r.views, r.bot)
            for r in spark.read.parquet(o.activity).groupBy("ip", "window_start").agg(F.max("clicks").alias("clicks"), F.max("views").alias("views"), F.max("bot").alias("bot")).collect()
        )
        for o in (whole, resumed)
    ]
    assert windows[0] == windows[1] and any(w[4] for w in windows[0])
    found = spark.read.parquet(resumed.detections)
    assert found.count() == found.distinct().count() == spark.read.parquet(whole.detections).count()


def test_topic_detector_unwraps_records_and_keeps_the_bytes_of_rejects(spark):
    # Made-up records: a bare line, the same kind of line in a connector envelope, text after the object, bytes that are no UTF-8.
    good = _line(6000, "10.5.0.1", "click")
    values = [good.encode()] * 3 + [json.dumps({"schema": {"type": "string"}, "payload": good}).encode()] * 3 + [(good + " x").encode(), b"\xff\xfe"]
    schema = "value binary, partition int, offset long, timestamp timestamp"
    folder = tempfile.mkdtemp(prefix="topic-") + "/records"
    rows = spark.createDataFrame([(bytearray(v), 0, i) for i, v in enumerate(values)], "value binary, partition int, offset long")
    rows.withColumn("timestamp", F.timestamp_seconds(F.lit(7000))).write.parquet(folder)
    work = tempfile.mkdtemp(prefix="topic-detector-")
    outputs = DetectorOutputs(f"{work}/out")
    records = spark.readStream.schema(schema).parquet(folder)
    for query in start_topic_detector(records, outputs, f"{work}/checkpoint", trigger={"availableNow": True}):
        assert query.awaitTermination(120)
    assert {(r.ip, r.clicks, r.views) for r in flagged_windows(spark, outputs).collect()} == {("10.5.0.1", 6, 0)}
    assert [r.ip for r in read_blocklist(spark, outputs.blocklist).collect()] == ["10.5.0.1"]
    rejects = {r.offset: bytes(r.value) for r in spark.read.parquet(outputs.rejects).collect()}
    assert rejects == {6: values[6], 7: values[7]}


def test_replayed_blocklist_batch_changes_nothing(spark):
    rows = [("1.2.3.4", "2026-11-02 00:00:00", "StructedStream", "2026-11-02 00:10:00")]
    det = spark.createDataFrame(rows, "ip string, date_create string, source_stream string, expires_at string").select(
        "ip", F.to_timestamp("date_create").alias("date_create"), "source_stream", F.to_timestamp("expires_at").alias("expires_at")
    )
    table = tempfile.mkdtemp(prefix="blocklist-") + "/t"
    write_blocklist_batch(det, table, 0)
    first = read_blocklist(spark, table).collect()
    write_blocklist_batch(det, table, 0)
    assert read_blocklist(spark, table).collect() == first
    assert spark.read.parquet(table).count() == 1


def test_stateful_detector_keeps_running_totals_across_batches(spark):
    # Three clicks, then three more for the same address and minute: six clicks and no view breaks the ratio rule.
    batches = [
        [_line(6000, "10.3.0.1", "click", 1) for _ in range(3)] + [_line(6010, "10.3.0.2", "view", 2)],
        [_line(6020, "10.3.0.1", "click", 1) for _ in range(3)],
    ]
    folder = _write_files(batches)
    work = tempfile.mkdtemp(prefix="stateful-")
    outputs = DetectorOutputs(f"{work}/out")
    lines = read_event_lines(spark, folder, streaming=True).select(F.col("value").alias("line"), F.col("file_mtime").alias("arrival"))
    for query in start_stateful_detector(lines, "arrival", outputs, f"{work}/checkpoint", trigger={"availableNow": True}):
        assert query.awaitTermination(120)
    log = spark.read.parquet(outputs.activity)
    first = log.where((F.col("batch_id") == 0) & (F.col("ip") == "10.3.0.1"))
    assert first.count() == 11 and first.where("bot").count() == 0
    flagged = flagged_windows(spark, outputs).collect()
    assert len(flagged) == 11
    assert {(r.ip, r.clicks, r.views, r.flagged_batch) for r in flagged} == {("10.3.0.1", 6, 0, 1)}
    assert spark.read.parquet(outputs.detections).where(F.col("source_stream") == "DStream").count() == 11


@pytest.mark.parametrize("scale", ["sf0.001"])
def test_stateful_stream_equals_its_table_form(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    streamed, table_form = (rows_of_spark(q(spark, folder)) for q in (stateful_detection_stream, stateful_detection_table_form))
    assert streamed == table_form, diff(streamed, table_form)


def test_idle_windows_are_dropped_without_a_further_event(spark):
    # Made-up arrivals: one address at 6000 s, then only another one, half an hour later.
    feed, work = tempfile.mkdtemp(prefix="feed-"), tempfile.mkdtemp(prefix="stateful-")
    schema = "received_at timestamp, ts timestamp, category_id int, ip string, action string"
    kept = []
    for arrived, ip in ((6000, "10.4.0.1"), (8000, "10.4.0.2"), (8001, "10.4.0.2")):
        when = dt.datetime.fromtimestamp(arrived, dt.timezone.utc)
        spark.createDataFrame([(when, when, 1, ip, "click")], schema).write.mode("append").parquet(feed)
        events = spark.readStream.schema(schema).parquet(feed)
        query = start_stateful_events(events, "received_at", DetectorOutputs(f"{work}/out"), f"{work}/checkpoint", trigger={"availableNow": True}, clock="arrival")
        assert query.awaitTermination(120)
        kept.append({r.ip for r in spark.read.format("statestore").load(f"{work}/checkpoint").select("key.ip").collect()})
    assert "10.4.0.1" in kept[0] and kept[-1] == {"10.4.0.2"}


def test_addresses_that_share_states_keep_their_own_totals(spark):
    # Made-up traffic of forty addresses in two triggers; every fourth one comes back after more than ten idle minutes.
    schema = "received_at timestamp, ts timestamp, category_id int, ip string, action string"
    time = lambda s: dt.datetime.fromtimestamp(s, dt.timezone.utc)
    found = []
    for settings in ({}, {"shared_states": 3}):
        feed, work = tempfile.mkdtemp(prefix="feed-"), tempfile.mkdtemp(prefix="stateful-")
        outputs = DetectorOutputs(f"{work}/out")
        for arrived in (6000, 6300):
            rows = [
                (time(arrived + i + (400 if arrived > 6000 and i % 4 == 0 else 0)), time(6000 + 7 * k), k * i % 5 - 1, f"10.6.0.{i}", "view" if k % 3 else "click")
                for i in range(40)
                for k in range(1 + i % 6)
            ]
            spark.createDataFrame(rows, schema).write.mode("append").parquet(feed)
            events = spark.readStream.schema(schema).parquet(feed)
            query = start_stateful_events(events, "received_at", outputs, f"{work}/checkpoint", trigger={"availableNow": True}, clock="arrival", **settings)
            assert query.awaitTermination(120)
        log = spark.read.parquet(outputs.activity).select("ip", "window_start", "batch", "clicks", "views", "n_categories", "last_event_ts")
        found.append(sorted(map(tuple, log.collect())))
        states = spark.read.format("statestore").load(f"{work}/checkpoint").count()
    assert found[0] == found[1] and len(found[0]) == 2 * 40 * 11
    assert {(r[3], r[4]) for r in found[1] if r[0] == "10.6.0.5"} == {(2, 4), (4, 8)}
    assert {(r[3], r[4]) for r in found[1] if r[0] == "10.6.0.8"} == {(1, 2)}
    assert states <= 3


def test_both_detectors_read_records_once_and_keep_their_findings_apart(spark):
    # Made-up traffic: 10.5.0.1 is a bot for both; 10.5.0.2 comes too late for the watermark, so only the stateful one sees it.
    batches = [
        [_line(9000, "10.5.0.1", "click", 1)] * 6 + ["not json", _line(9000, "10.5.0.3", "purchase")],
        [_line(6000, "10.5.0.2", "click", 1)] * 6 + [_line(9000, "10.5.0.1", "click", 1)],
    ]
    folder, work = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="both-")
    for i, batch in enumerate(batches):
        _write_files([batch], folder, i)
        lines = read_event_lines(spark, folder).select(F.col("value").alias("line"), F.col("file_mtime").alias("arrival"))
        assert start_validation(lines, "arrival", f"{work}/events", f"{work}/validation", {"availableNow": True}).awaitTermination(120)
        for query in start_both_detectors(spark, f"{work}/events", "arrival", f"{work}/found", f"{work}/checkpoint", {"availableNow": True}):
            assert query.awaitTermination(120)
    stored = spark.read.parquet(f"{work}/events")
    assert [r.raw for r in stored.where("kind = 'reject'").collect()] == ["not json"] and stored.where("kind = 'event'").count() == 13
    got = {r.ip: (r.status, r.structured_windows, r.stateful_windows) for r in compare_findings(live_findings(spark, f"{work}/found")).collect()}
    assert got == {"10.5.0.1": ("both", 10, 11), "10.5.0.2": ("stateful_only", 0, 11)}


def test_comparison_counts_what_each_detector_flags(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    got = {r.ip: r for r in detector_comparison_job(spark, folder).collect()}
    for query, at, found_at, windows in (
        (structured_detection_job, "flagged_at", "structured_at", "structured_windows"),
        (stateful_detection_job, "batch", "stateful_at", "stateful_windows"),
    ):
        want = query(spark, folder).groupBy("ip").agg(F.min(at).alias("at"), F.count_distinct("window_start").alias("n")).collect()
        assert {r.ip: (r["at"], r.n) for r in want} == {ip: (r[found_at], r[windows]) for ip, r in got.items() if r[windows]}
