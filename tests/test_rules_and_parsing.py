"""Rule boundaries, the unwindowed rule cases, wire-line validation and blocklist retention."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from traffic_screen.config import SLIDING
from traffic_screen.functions.rules import with_rule_flags
from traffic_screen.functions.wire import parse_wire
from traffic_screen.operators.activity import activity_by_ip, window_activity
from traffic_screen.operators.blocklist import active_blocklist, blocklist_intervals
from traffic_screen.operators.ingest import decode_value, relay_records, unwrap_envelope


def _events(spark, rows):
    """rows of (epoch seconds, category, ip, action)."""
    df = spark.createDataFrame(rows, "t long, category_id int, ip string, action string")
    return df.select(F.timestamp_seconds("t").alias("ts"), "category_id", "ip", "action")


@pytest.mark.parametrize(
    "clicks, views, categories, flags",
    [
        (500, 500, 1, (False, False, False)),
        (500, 501, 1, (True, False, False)),
        (5, 0, 1, (False, False, False)),
        (6, 0, 1, (False, True, False)),
        (11, 2, 1, (False, False, False)),
        (12, 2, 1, (False, True, False)),
        (0, 6, 5, (False, False, False)),
        (0, 6, 6, (False, False, True)),
    ],
)
def test_rule_boundaries_are_strict(spark, clicks, views, categories, flags):
    df = spark.createDataFrame([(clicks, views, categories)], "clicks long, views long, n_categories int")
    r = with_rule_flags(df).first()
    assert (r.r1, r.r2, r.r3) == flags


def test_category_rule_case_unwindowed_and_windowed(spark):
    # Nine events of one address: six clicks and three views over eight categories.
    rows = [
        *((1730000405 + 5 * k, 2101 + k, "click") for k in range(6)),
        *((1730001610 + 7 * k, 2106 + k, "view") for k in range(3)),
    ]
    events = _events(spark, [(t, c, "198.51.100.20", a) for t, c, a in rows])
    whole = activity_by_ip(events).first()
    assert (whole.clicks, whole.views, len(whole.categories), whole.bot) == (6, 3, 8, True)

    windows = window_activity(events, SLIDING).collect()
    early = [w for w in windows if w.clicks == 6]
    late = [w for w in windows if w.views == 3]
    assert len(early) == 10 and len(late) == 10
    assert {len(w.categories) for w in early} == {6}
    assert min(int(w.window_start.replace(tzinfo=dt.timezone.utc).timestamp()) for w in early) == 1729999860


@pytest.mark.parametrize(
    "counts, bots",
    [
        ({"198.51.100.1": (601, 400), "198.51.100.2": (3, 4)}, {"198.51.100.1"}),
        ({"198.51.100.1": (4, 1), "198.51.100.2": (30, 5)}, {"198.51.100.2"}),
    ],
)
def test_rate_and_ratio_cases(spark, counts, bots):
    rows = []
    for ip, (clicks, views) in counts.items():
        rows += [(1730000405, 1, ip, "click")] * clicks + [(1730000405, 1, ip, "view")] * views
    flagged = {r.ip for r in activity_by_ip(_events(spark, rows)).where("bot").collect()}
    assert flagged == bots


# Wire lines below, broken ones included, are made up for the test.
GOOD = {"unixTime": 1730000405, "categoryId": 1007, "ip": "198.51.100.20", "actionType": "click"}


@pytest.mark.parametrize(
    "line, valid",
    [
        (json.dumps(GOOD), True),
        ("  " + json.dumps(GOOD) + "\r", True),
        (json.dumps({**GOOD, "extra": "x" * 3000}), True),
        (json.dumps({**GOOD, "ip": 7}), True),
        (json.dumps({**GOOD, "actionType": "purchase"}), True),
        ("{bad", False),
        ("null", False),
        ("[1, 2]", False),
        ("", False),
        ("a,b,c", False),
        (json.dumps({k: v for k, v in GOOD.items() if k != "categoryId"}), False),
        (json.dumps({**GOOD, "categoryId": None}), False),
        (json.dumps({**GOOD, "unixTime": "x"}), False),
        (json.dumps({**GOOD, "unixTime": 1.5}), False),
        (json.dumps({**GOOD, "unixTime": 2**63 - 1}), False),
        (json.dumps({**GOOD, "unixTime": -1}), False),
        (json.dumps({**GOOD, "categoryId": 2**31}), False),
        (json.dumps({**GOOD, "actionType": 5}), False),
        (json.dumps({**GOOD, "ip": True}), False),
        (json.dumps(GOOD).replace('"', "'"), False),
    ],
)
def test_wire_line_validation(spark, line, valid):
    r = parse_wire(spark.createDataFrame([(line,)], "value string"), "value").first()
    assert (r.reason is None) == valid
    if valid:
        assert r.unixTime == 1730000405 and r.categoryId == 1007
    else:
        assert r.reason and r.unixTime is None and r.ip is None


def test_number_ip_is_kept_as_text(spark):
    r = parse_wire(spark.createDataFrame([(json.dumps({**GOOD, "ip": 7}),)], "value string"), "value").first()
    assert r.ip == "7"


def test_envelope_is_removed_once_and_bare_lines_pass(spark):
    bare = json.dumps(GOOD)
    env = json.dumps({"schema": {"type": "string", "optional": False}, "payload": bare})
    rows = [(bytearray(env.encode()),), (bytearray(bare.encode()),), (bytearray(b"\xff\xfe"),), (None,)]
    df = unwrap_envelope(decode_value(spark.createDataFrame(rows, "value binary")))
    got = [(r.line, r.enveloped) for r in df.collect()]
    assert got == [(bare, True), (bare, False), (None, False), (None, False)]


def _detections(spark, rows):
    """rows of (ip, created epoch seconds, source, expires epoch seconds, batch)."""
    df = spark.createDataFrame(rows, "ip string, c long, source_stream string, e long, batch_id long")
    return df.select(
        "ip", F.timestamp_seconds("c").alias("date_create"), "source_stream", F.timestamp_seconds("e").alias("expires_at"), "batch_id"
    )


def test_block_lasts_ttl_after_latest_detection(spark):
    det = _detections(spark, [("1.1.1.1", 1000, "StructedStream", 1600, 1), ("1.1.1.1", 1300, "StructedStream", 1900, 2)])

    def blocked(at):
        return active_blocklist(det, F.timestamp_seconds(F.lit(at))).collect()

    assert blocked(999) == []
    assert len(blocked(1000)) == 1 and len(blocked(1899)) == 1
    assert int(blocked(1300)[0].date_create.replace(tzinfo=dt.timezone.utc).timestamp()) == 1300
    assert blocked(1900) == []
    periods = blocklist_intervals(det).collect()
    assert len(periods) == 1 and periods[0].detections == 2


def test_later_detection_replaces_block_even_if_shorter(spark):
    det = _detections(
        spark,
        [
            ("2.2.2.2", 1000, "DStream", 2000, 1),
            ("2.2.2.2", 1100, "StructedStream", 1200, 2),
            ("2.2.2.2", 1100, "StructedStream", 1200, 2),
            ("2.2.2.2", 1500, "DStream", 1600, 3),
        ],
    )
    spans = sorted(
        (int(r.blocked_from.replace(tzinfo=dt.timezone.utc).timestamp()), int(r.blocked_until.replace(tzinfo=dt.timezone.utc).timestamp()), r.detections)
        for r in blocklist_intervals(det).collect()
    )
    assert spans == [(1000, 1200, 2), (1500, 1600, 1)]


def test_text_around_the_object_rejects_a_line(spark):
    good = '{"unixTime": 7, "categoryId": 2000, "ip": "192.0.2.1", "actionType": "click"}'
    bad = [good + "{}", good + " x}", good + "],[{}", good + "," + good, good + ",0", "[" + good + "]"]
    rows = parse_wire(spark.createDataFrame([(t,) for t in [good, f" {good}\r", *bad]], "value string")).collect()
    assert [r.reason is None for r in rows] == [True, True] + [False] * len(bad)


def test_relay_keeps_bytes(spark):
    # Made-up bytes that are not valid UTF-8.
    lines = spark.createDataFrame([(bytearray(b"a\xffb"),)], "raw binary").selectExpr("cast(raw as string) as value")
    assert bytes(relay_records(lines).first().value) == b"a\xffb"


def test_numeric_addresses_keep_their_spelling(spark):
    # Made-up addresses that are JSON numbers.
    written = ["7", "7.50", "1e3", "-0.0", "1234567890" * 5]
    lines = [(f'{{"unixTime": 1, "other": {{"ip": 3}}, "ip" : {n}, "categoryId": 1, "actionType": "view"}}',) for n in written]
    parsed = parse_wire(spark.createDataFrame(lines, "value string"), "value")
    assert [(r.ip, r.reason) for r in parsed.collect()] == [(n, None) for n in written]
