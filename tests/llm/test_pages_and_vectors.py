"""Archives, URL lists and vectors against plain statements of what they compute, over small made-up rows."""

import base64
import datetime as dt
import hashlib

import numpy as np

from traffic_screen.llm.embeddings import near_vectors
from traffic_screen.llm.url_filter import filter_captures
from traffic_screen.llm.warc import archived_pages


def test_archive_round_trip_with_magic_inside_payloads(spark):
    inner = "WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    pages = [(i, None if i % 7 == 0 else f"http://a.example/{i}", None if i % 5 == 0 else "x WARC/1.1\r\n" * (i % 3) + inner * (i % 4) + "é" * (i % 50)) for i in range(300)]
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "9000")  # archives are read in many splits
    try:
        got = {r.page_id: r for r in archived_pages(spark.createDataFrame(pages, "page_id long, url string, html string").repartition(2)).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    first = {}
    for i, _, html in pages:
        first.setdefault(html or "", i)
    assert len(got) == len(pages)
    for i, _, html in pages:
        raw = (html or "").encode()
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(raw), base64.b32encode(hashlib.sha1(raw).digest()).decode())
        original = first[html or ""]
        assert (got[i].record_type, got[i].refers_to) == (("response", None) if original == i else ("revisit", original))


def test_pages_without_an_id_keep_their_place_in_the_archive(spark):
    pages = [(1, "u", "a"), (None, "u", "bc"), (2, "u", "def"), (None, None, None), (3, "u", "a")]
    rows = archived_pages(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1)).collect()
    assert sorted((r.page_id or 0, r.payload_bytes, r.refers_to or 0) for r in rows) == [(0, 0, 0), (0, 2, 0), (1, 1, 0), (2, 3, 0), (3, 1, 1)]


def test_captures_see_the_list_of_their_day(spark):
    day = lambda n: dt.datetime(2026, 1, n)
    entries = [("bad.example", "spam", day(5), True), ("bad.example", "spam", day(10), False), ("ok.example/ads", "ads", day(1), True), (None, "spam", day(1), True)]
    captures = [
        (1, "https://www.BAD.example:443/x", day(4)),
        (2, "https://www.BAD.example:443/x", day(5)),
        (3, "http://bad.example/", day(10)),
        (4, "http://ok.example/ads/1", day(2)),
        (4, "http://ok.example/ads/1", day(2)),
        (5, "http://ok.example/", day(2)),
        (6, None, day(2)),
        (7, "http://bad.example/", None),
    ]
    rows = filter_captures(
        spark.createDataFrame(captures, "page_id long, url string, fetched_at timestamp"),
        spark.createDataFrame(entries, "pattern string, category string, listed_at timestamp, listed boolean"),
    ).collect()
    assert len(rows) == len(captures)
    assert {r.page_id: r.rule for r in rows if r.blocked} == {2: "bad.example", 4: "ok.example/ads"}


def test_vector_links_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((12, 32))
    rows = [(i, (centres[i % 12] + 0.12 * rng.standard_normal(32)).tolist()) for i in range(150)]
    rows += [(150, rows[0][1]), (151, [2 * x for x in rows[1][1]]), (152, None), (153, [0.0] * 32), (154, [float("nan")] * 32), (155, []), (156, [None] * 32)]
    unit = np.array([v for _, v in rows[:152]])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.9).sum(axis=1) - 1
    got = {r.vec_id: r for r in near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    assert [got[i].n_links for i in range(152)] == links.tolist()
    assert all(got[i].n_links == 0 and got[i].kept for i in range(152, 157))
    assert got[150].component_id == 0 and not got[150].kept
