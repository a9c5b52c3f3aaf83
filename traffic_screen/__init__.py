"""Bot-traffic screening on Spark.

Reads partner click/view events (JSON lines from files or a topic, or an
archived table), aggregates them per client address over sliding event-time
windows, flags addresses whose event rate, click-to-view ratio or category
spread is excessive, and keeps an expiring blocklist of them.  The same
DataFrame operators serve archived tables and Structured Streaming.

Layout:
    config      thresholds and window settings
    schemas     explicit record schemas
    session     where a job keeps its checkpoints and intermediate tables
    functions/  column expressions (time, rules, wire-format validation)
    sources/    readers and writers (tables, files, topic, blocklist store)
    operators/  DataFrame -> DataFrame building blocks
    plans/      end-to-end queries over a folder of tables
    streaming/  long-running streaming jobs
"""

from traffic_screen.config import Thresholds, WindowSpec

__all__ = ["Thresholds", "WindowSpec"]
