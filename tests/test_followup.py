"""Corrections, spread-out bots and block lengths against small cases worked out by hand."""

import random
import datetime as dt

import pytest

from tests.compare import rows_of_spark
from traffic_screen.operators.activity import detect_windows
from traffic_screen.operators.correction import corrected, detection_changes
from traffic_screen.operators.evidence import case_files
from traffic_screen.operators.networks import placed_address, spread_bots
from traffic_screen.operators.retention import retention_sweep
from traffic_screen.operators.transitions import category_moves

T0 = dt.datetime(2026, 11, 2)
at = lambda seconds: T0 + dt.timedelta(seconds=seconds)
EVENT = "ts timestamp, category_id int, ip string, action string"


def test_corrected_detections_equal_a_new_run(spark):
    clicks = lambda ip, n, s: [(at(s), 1, ip, "click")] * n
    views = lambda ip, n, s: [(at(s), 1, ip, "view")] * n
    old = spark.createDataFrame(clicks("removed", 6, 100) + clicks("added", 5, 100) + clicks("updated", 7, 100) + clicks("untouched", 9, 100) + clicks("removed", 8, 9000), EVENT)
    new = spark.createDataFrame(views("removed", 2, 130) + clicks("added", 1, 400) + clicks("updated", 1, 650) + clicks("too few", 2, 5), EVENT)
    stored, changes = detect_windows(old), detection_changes(old, new)
    assert {(r.ip, r.change) for r in changes.collect()} == {("removed", "removed"), ("added", "added"), ("updated", "updated")}
    once = corrected(stored, changes)
    assert rows_of_spark(once.select(*sorted(once.columns))) == rows_of_spark(detect_windows(old.union(new)).select(*sorted(once.columns)))
    assert rows_of_spark(corrected(once, changes)) == rows_of_spark(once)
    assert detection_changes(old, new.limit(0)).count() == 0


@pytest.mark.parametrize(
    ("text", "placed"),
    [
        (" 10.1.2.3\r\n", "10.1.2.0/24 10.1.2.3"),
        ("2001:0DB8:0:0:0:0:0:1", "2001:db8::/48 2001:db8::1"),
        ("0:5:0:1::", "0:5::/48 0:5:0:1::"),
        ("::ffff:10.1.2.3", "::/48 ::ffff:10.1.2.3"),
        *[(t, None) for t in ("10.1.2.03", "10.1.2", "256.1.1.1", "fe80::1%eth0", "1::2::3", " 10.1.2.3", "", None)],
    ],
)
def test_addresses_are_placed_in_their_network(text, placed):
    assert placed_address(text) == placed


def test_only_addresses_that_are_bots_together_are_found(spark):
    rows = lambda ip, n: [(at(30), 1, ip, "click")] * n
    # 10.0.0: three clicks each; 10.0.1: one address is a bot alone; 10.0.2: two spellings of a single address.
    events = rows("10.0.0.1", 3) + rows("10.0.0.2 ", 3) + rows("10.0.1.1", 6) + rows("10.0.1.2", 3) + rows("10.0.2.1", 3) + rows(" 10.0.2.1", 2) + rows("nowhere", 5)
    got = spread_bots(spark.createDataFrame(events, EVENT)).collect()
    assert len(got) == 10 and {tuple(r)[:1] + tuple(r)[2:] for r in got} == {("10.0.0.0/24", 2, 6, 0, False, True)}


def test_longer_blocks_stop_more(spark):
    log = spark.createDataFrame([("a", at(0), "s", at(1), 1), ("a", at(0), "s", at(1), 1), ("a", at(500), "s", at(501), 2), ("b", at(0), "s", at(1), 1)], "ip string, date_create timestamp, source_stream string, expires_at timestamp, batch_id long")
    arrivals = [("a", -1), ("a", 0), ("a", 99), ("a", 100), ("a", 550), ("b", 50), ("b", 150), ("c", 5), (None, 5)]
    events = spark.createDataFrame([(ip, at(s)) for ip, s in arrivals], "ip string, received_at timestamp")
    verdicts = spark.createDataFrame([("a", "bot"), ("b", "human")], "ip string, verdict string")
    assert [tuple(r) for r in retention_sweep(events, log, verdicts, (100, 200)).collect()] == [(100, 4, 2, 3, 1, 1), (200, 6, 2, 4, 2, 0)]
    assert [tuple(r) for r in retention_sweep(events, log.limit(0), verdicts, (100,)).collect()] == [(100, 0, 0, 0, 0, 0)]


def test_moves_across_an_hour_belong_to_the_windows_that_hold_both_events(spark):
    schema = "ingest_id long, received_at timestamp, ts timestamp, category_id int, ip string, action string"
    # 59:50 in category 1, 60:10 in 2 and back in 1 at 68:59; the last event comes more than ten minutes later.
    events = [(i, at(s), at(s), c, "a", "click") for i, (s, c) in enumerate([(3590, 1), (3610, 2), (4139, 1), (4800, 3)])]
    got = {(r.window_start - T0).total_seconds(): tuple(r)[2:] for r in category_moves(spark.createDataFrame(events, schema)).collect()}
    assert got[3540] == (0.3, 2, 2)  # holds the first three events
    assert got[3600] == (0.2, 1, 1)  # begins between the first two
    assert got[3000] == (0.1, 0, 0) and got[4800] == (0.1, 0, 0)
    assert category_moves(spark.createDataFrame([], schema)).count() == 0


def test_case_files_hold_only_what_was_known(spark):
    log = spark.createDataFrame([("a", at(600), "s")] * 2 + [("a", at(600), "t"), ("b", at(600), "s"), (None, at(600), "s")], "ip string, date_create timestamp, source_stream string")
    # Too old by a hair, the first that counts, the last one, one from the future, and one that arrived too late.
    times = [(0, 0), (1, 1), (600, 600), (601, 600), (300, 601)]
    events = [(at(arrived), at(s), s, "a", "click") for s, arrived in times]
    files = case_files(spark.createDataFrame(events, "received_at timestamp, ts timestamp, category_id int, ip string, action string"), log)
    none = (0, 0, 0, None, False, False, False)
    found = (2, 0, 2, at(600), False, False, False)
    assert {(r.ip, r.source_stream): tuple(r)[3:] for r in files.collect()} == {("a", "s"): found, ("a", "t"): found, ("b", "s"): none, (None, "s"): none}
    assert files.count() == 4


def test_case_files_of_a_busy_address_grow_with_its_events(spark, capsys):
    rng = random.Random(4)
    sent = [(rng.randrange(3000), rng.choice([0, 1, 30, 700]), rng.randrange(9), rng.choice(["click", "view"])) for _ in range(400)]
    at = lambda seconds: dt.datetime(2026, 11, 2, tzinfo=dt.UTC) + dt.timedelta(seconds=seconds)
    events = spark.createDataFrame([(at(t + late), at(t), c, "a", action) for t, late, c, action in sent], "received_at timestamp, ts timestamp, category_id int, ip string, action string")
    log = spark.createDataFrame([("a", at(d), "s") for d in range(0, 4000, 50)], "ip string, date_create timestamp, source_stream string")
    files = case_files(events, log)
    known = lambda d: [x for x in sent if x[0] + x[1] <= d and d - 600 < x[0] <= d]
    expected = {d: (sum(x[3] == "click" for x in k), sum(x[3] == "view" for x in k), len({x[2] for x in k}), max((x[0] for x in k), default=None)) for d in range(0, 4000, 50) for k in [known(d)]}
    rows = files.selectExpr("unix_seconds(date_create) - 1793577600 d", "clicks", "views", "n_categories", "unix_seconds(last_event_ts) - 1793577600 latest").collect()
    assert {r.d: (r.clicks, r.views, r.n_categories, r.latest) for r in rows} == expected
    files.explain()
    assert "Inner" not in capsys.readouterr().out  # no event is paired with detections
