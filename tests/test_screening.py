"""Jobs on detections against plain statements of what they compute."""

import datetime as dt
import json
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.compare import rows_of_spark
from traffic_screen.operators.blocklist import compacted
from traffic_screen.operators.enforcement import screen_events, write_screened
from traffic_screen.operators.latency import detection_latency
from traffic_screen.operators.repair import repair_rejects, repaired_lines
from traffic_screen.plans.detection import store_detections_of_days, to_detections
from traffic_screen.sources.versions import current_version, replace_days, replace_version
from traffic_screen.streaming.blocklist import blocked_at, compact_blocklist, read_blocklist, write_blocklist_batch

T0 = dt.datetime(2026, 11, 2)
at = lambda seconds: T0 + dt.timedelta(seconds=seconds)


def test_address_is_blocked_released_and_blocked_again(spark, tmp_path):
    detections = [("a", at(100), "s", at(700), 1), ("a", at(100), "s", at(700), 1), ("a", at(9000), "s", at(9600), 2), ("b", at(50), "s", at(99_999), 1), ("b", at(60), "s", at(61), 1)]
    arrivals = [("a", s) for s in (99, 100, 699, 700, 8999, 9000, 20_000)] + [("b", 59), ("b", 60), ("b", 61), ("A", 150), (None, 150), ("a", None)]
    events = spark.createDataFrame([(i, ip, s if s is None else at(s), "extra") for i, (ip, s) in enumerate(arrivals)], "ingest_id long, ip string, received_at timestamp, expires_at string")
    log = spark.createDataFrame(detections, "ip string, date_create timestamp, source_stream string, expires_at timestamp, batch_id long")
    screened = screen_events(events, log)
    got = {r.ingest_id: r.blocked for r in screened.collect()}
    assert [got[i] for i in range(len(arrivals))] == [False, True, True, False, False, True, False, True, True, False, False, False, False]
    write_screened(screened, str(tmp_path / "out"))
    passed, blocked = (spark.read.parquet(str(tmp_path / f"out/verdict={v}")) for v in ("passed", "blocked"))
    assert passed.count() + blocked.count() == len(arrivals) and blocked.where("not blocked").count() == passed.where("blocked").count() == 0
    assert screen_events(events, log.limit(0)).where("blocked").count() == 0 and screen_events(events.limit(0), log).count() == 0


def test_blocks_carry_over_hours(spark):
    log = spark.createDataFrame([("a", at(10), "s", at(5 * 3600), 1), ("a", at(6 * 3600), "s", dt.datetime(9000, 1, 1), 1)], "ip string, date_create timestamp, source_stream string, expires_at timestamp, batch_id long")
    events = spark.createDataFrame([("a", at(h * 3600 + 5)) for h in range(12)], "ip string, received_at timestamp")
    assert [r.blocked for r in screen_events(events, log).orderBy("received_at").collect()] == [False, *[True] * 4, False, *[True] * 6]


def test_compaction_is_stable_and_survives_a_broken_run(spark, data_dir, tmp_path):
    path = str(tmp_path / "log")
    log = spark.read.parquet(f"{data_dir}/sf0.001/bot_detections.parquet")
    assert current_version(spark, path) is None
    replace_version(log, path)
    fails = F.raise_error(F.lit("made up: the run breaks off")).cast("long")
    with pytest.raises(Exception, match="breaks off"):
        replace_version(compacted(log, 3600).withColumn("batch_id", F.coalesce(F.when(F.col("batch_id") < 0, 1), fails)), path)
    assert current_version(spark, path)[0].count() == log.count()
    once = replace_version(compacted(current_version(spark, path)[0], 3600), path)
    assert rows_of_spark(compacted(once, 3600)) == rows_of_spark(current_version(spark, path)[0])


def test_days_are_replaced_not_added(spark, tmp_path):
    path = str(tmp_path / "days")
    days = lambda *d: spark.createDataFrame([(dt.date(2026, 11, n), n) for n in d], "day date, v int")
    replace_days(days(1, 2, 3, 3), path, "day", "2026-11-01", "2026-11-03")
    replace_days(days(2, 5), path, "day", "2026-11-02", "2026-11-03")
    assert sorted(r.v for r in spark.read.parquet(path).collect()) == [1, 2]


def _latencies(events, triggers):
    """Judges every window after every trigger, one event at a time."""
    done = sorted((t for t in triggers if t[2]), key=lambda t: (t[1], t[0]))
    read = defaultdict(list)
    for e in events:
        t = next((i for i, t in enumerate(done) if t[1] >= e[1]), None)
        for k in range(10):
            start = int((e[2] - T0).total_seconds()) // 60 * 60 - 60 * k
            if t is not None:
                read[e[3], start].append((t, e[1], e[0], e[4], e[5]))
    bot = lambda seen: len(seen) > 1000 or sum(s[4] == "click" for s in seen) // max(sum(s[4] == "view" for s in seen), 1) > 5 or len({s[3] for s in seen}) > 5
    out = {}
    for key, rows in read.items():
        rows.sort()
        for t in sorted({r[0] for r in rows}):
            upto = [r for r in rows if r[0] <= t]
            if bot(upto):
                own = sum(r[0] < t for r in rows)
                first = len(upto)
                while first > own and bot(upto[:first]):
                    first -= 1
                first += not bot(upto[:first]) or first == own
                out[key] = (upto[first - 1][1], done[t][2])
                break
    return out


def test_latency_equals_brute_force(spark):
    rng = random.Random(11)
    triggers = [(i, at(11 * i // 2 * 2), None if i % 7 == 3 else at(11 * i + 5 + i % 90)) for i in range(2, 60)]
    events = []
    for i in range(700):
        sent = rng.randrange(600)
        events.append((i, at(sent + rng.choice([0, 1, 50]) + rng.random()), at(sent), rng.choice("aabc"), rng.randrange(7), rng.choice(["click"] * 9 + ["view"] * 2)))
    frame = spark.createDataFrame(events, "ingest_id long, received_at timestamp, ts timestamp, ip string, category_id int, action string")
    report = detection_latency(frame, spark.createDataFrame(triggers, "trigger_id long, started_at timestamp, stored_at timestamp"), 60)
    got = {(r.ip, int((r.window_start - T0).total_seconds())): (r.decided_at, r.stored_at) for r in report.collect()}
    assert got == _latencies(events, triggers) and len(got) > 20
    assert all(r.within_target == ((r.stored_at - r.decided_at).total_seconds() <= 60) for r in report.collect())


def test_only_the_unit_of_time_is_repaired(spark, tmp_path):
    # Made-up lines: two in milliseconds, one valid, the others with a second fault or out of range.
    line = lambda t, **more: json.dumps({"unixTime": t, "categoryId": 1, "ip": "10.0.0.1", "actionType": " view"} | more)
    ms = 1_793_577_600_123
    values = [line(ms), line(ms), line(ms // 1000), line(ms, categoryId=None), line(ms, ip=[1]), line(253402300800000), line(253402300800), line(-5), line(ms, ip=None), "", None]
    lines = spark.createDataFrame([(v, f"f{i % 2}", at(0)) for i, v in enumerate(values)], "value string, file_path string, file_mtime timestamp")
    repaired = repaired_lines(lines).collect()
    assert sorted(r.unixTime for r in repaired) == [253402300, ms // 1000, ms // 1000]
    for _ in range(2):  # a rerun adds nothing
        repair_rejects(lines, str(tmp_path / "events"), str(tmp_path / "quarantine"))
        assert spark.read.parquet(str(tmp_path / "events")).count() == len(repaired)
        assert spark.read.parquet(str(tmp_path / "quarantine")).where("reason is not null").count() == len(values) - len(repaired) - 1


def test_stored_days_equal_the_whole_backfill(spark, data_dir, tmp_path):
    folder, path = f"{data_dir}/sf0.001", str(tmp_path / "detections")
    for first, last in (("2026-11-01", "2026-11-02"), ("2026-11-03", "2026-11-05"), ("2026-11-02", "2026-11-03")):
        store_detections_of_days(spark, folder, path, first, last)
    stored, whole = spark.read.parquet(path).drop("day", "stored_day"), to_detections(spark, folder)
    assert rows_of_spark(stored.select(whole.columns)) == rows_of_spark(whole.where("window_start >= '2026-11-01' and window_start < '2026-11-06'"))


def test_compacted_blocklist_blocks_the_same_addresses(spark, tmp_path):
    table = str(tmp_path / "blocklist")
    row = lambda ip, s: (ip, at(s), "s", at(s + 600))
    batches = [[row("a", 0), row("b", 0)], [row("a", 500)], [row("c", 5000)], [row("d", 5100), row("c", 5100)]]
    frame = lambda rows: spark.createDataFrame(rows, "ip string, date_create timestamp, source_stream string, expires_at timestamp")
    for i, batch in enumerate(batches[:3]):
        write_blocklist_batch(frame(batch), table, i)
    compact_blocklist(spark, table, 60)
    write_blocklist_batch(frame(batches[2]), table, 2)  # a retried batch
    write_blocklist_batch(frame(batches[3]), table, 3)
    blocked = lambda: {(r.ip, r.date_create) for r in blocked_at(spark, table, at(5200)).collect()}
    assert blocked() == {("c", at(5100)), ("d", at(5100))}
    compact_blocklist(spark, table, 60)
    assert blocked() == {("c", at(5100)), ("d", at(5100))}
    assert {r.ip for r in read_blocklist(spark, table).collect()} == {"c", "d"}
