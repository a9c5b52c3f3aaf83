"""Window totals are added up from rows that were moved and sorted before they were expanded to windows."""

import contextlib
import io

import numpy as np
import pyarrow as pa
import pytest

from traffic_screen.config import INCLUSIVE
from traffic_screen.operators import hours
from traffic_screen.operators.correction import detection_changes
from traffic_screen.plans import activity, detection, followup, replay, screening


def corrected_detections(spark, folder):
    events = activity.known_events(spark, folder)
    return detection_changes(events, events)


UNEXPANDED = [
    corrected_detections,
    replay.idle_split_activity,
    replay.stateful_detection_table_form,
    screening.detection_latency_report,
    replay.update_mode_verdicts,
    replay.running_window_activity,
    replay.partial_verdict_retractions,
    replay.stateful_detection_job,
    followup.click_rate_and_transitions,
    detection.batch_detection_backfill,
    followup.network_spread_detection,
    detection.compare_window_variants,
    activity.rule_metric_histograms,
    screening.ip_burst_sessions,
    detection.to_detections,
    detection.bot_traffic_share_by_hour,
    detection.profile_whatif_detection,
]


def plan(df) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as text:
        df.explain()
    return text.getvalue()


@pytest.mark.parametrize("query", UNEXPANDED, ids=lambda q: q.__name__)
def test_rows_are_not_expanded_to_windows_before_they_are_sorted(spark, data_dir, query):
    # The starts of a row's windows; its hours are a sequence of their own around this one.
    assert "explode(sequence(CASE" not in plan(query(spark, f"{data_dir}/sf0.001"))


def test_parts_of_a_busy_hour_hold_whole_windows(monkeypatch):
    rng = np.random.default_rng(5)
    second = np.sort(rng.integers(7200, 10_800, 400))
    batches = pa.table({"ip": ["a"] * 40 + ["b"] * 260 + ["c"] * 100, "chunk": [7200] * 400, "second": second}).to_batches(max_chunksize=30)
    windows = lambda: [(t["ip"][int(r)].as_py(), int(t["second"][int(r)].as_py()), int(s)) for t, hour in hours.whole_hours(iter(batches)) for row, start, _ in hours.in_windows(t, hour, INCLUSIVE) for r, s in zip(row, start, strict=True)]
    whole = windows()
    monkeypatch.setattr(hours, "_ROWS", 50)
    monkeypatch.setattr(hours, "_EXPANDED", 700)
    assert [t.num_rows for t, _ in hours.whole_hours(iter(batches))] == [40, 360]
    expected = [(ip, int(s), w) for ip, s in zip(["a"] * 40 + ["b"] * 260 + ["c"] * 100, second, strict=True) for w in range(7200, 10_800, 60) if w <= s < w + 660]
    assert sorted(windows()) == sorted(whole) == sorted(expected)
