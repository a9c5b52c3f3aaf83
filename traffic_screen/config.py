"""Detector settings.

The defaults are the production detector's: a window of 10 minutes sliding by
1 minute, 20 minutes of allowed lateness, and a block that lasts 600 seconds
after the latest detection.  A window is a bot when any value exceeds its
threshold (all comparisons are strict).
"""

from __future__ import annotations

from dataclasses import dataclass

# Rule thresholds: events per window, integer clicks-per-view ratio, distinct categories.
MAX_EVENTS = 1000
MAX_CLICK_RATIO = 5
MAX_CATEGORIES = 5

# Window length and slide, allowed lateness, idle timeout of per-key state, block retention (seconds).
WINDOW_SECONDS = 600
SLIDE_SECONDS = 60
WATERMARK_SECONDS = 1200
IDLE_TIMEOUT_SECONDS = 600
TTL_SECONDS = 600

# Micro-batch intervals of the watermarked and the stateful detector (seconds).
STRUCTURED_TRIGGER_SECONDS = 11
STATEFUL_TRIGGER_SECONDS = 5

# Tags the two detectors write to the detection log's source_stream column.
STRUCTURED_TAG = "StructedStream"
STATEFUL_TAG = "DStream"

# The two actions that count; matching is exact and case-sensitive.
CLICK = "click"
VIEW = "view"
KNOWN_ACTIONS = (CLICK, VIEW)

# Largest epoch second accepted as an event time: 9999-12-31 23:59:59 UTC.
MAX_EPOCH_SECONDS = 253402300799
MAX_EPOCH_MILLIS = 253402300799999

# Records whose event time lies further than this after their arrival are rejected (seconds).
MAX_CLOCK_SKEW_SECONDS = 3600

# Topic the relays publish to.
EVENT_TOPIC = "partner-events"


@dataclass(frozen=True)
class Thresholds:
    """A window is flagged when any of its values exceeds the matching limit."""

    max_events: int = MAX_EVENTS
    max_click_ratio: int = MAX_CLICK_RATIO
    max_categories: int = MAX_CATEGORIES


@dataclass(frozen=True)
class WindowSpec:
    """Epoch-aligned sliding windows [s, s + length) with s a multiple of slide.

    ``inclusive_end`` makes each window one slide longer, as the stateful
    detector does; ``slide == length`` gives tumbling windows.
    """

    length_seconds: int = WINDOW_SECONDS
    slide_seconds: int = SLIDE_SECONDS
    inclusive_end: bool = False

    @property
    def span_seconds(self) -> int:
        return self.length_seconds + (self.slide_seconds if self.inclusive_end else 0)

    @property
    def windows_per_event(self) -> int:
        return -(-self.span_seconds // self.slide_seconds)


SLIDING = WindowSpec()
INCLUSIVE = WindowSpec(inclusive_end=True)
TUMBLING = WindowSpec(WINDOW_SECONDS, WINDOW_SECONDS)
DEFAULT_THRESHOLDS = Thresholds()
