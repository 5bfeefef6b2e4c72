"""Windowed counts as running streams under Spark's own event-time watermark.

Counts are emitted once per window in append mode, when the watermark (largest event time
seen minus ``delay``) passes the window's end; Spark drops rows older than the watermark
and bounds state by the open windows. For an exact per-row side output of late rows, use
:mod:`eventide.streaming.late_split`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def event_counts_stream(events: DataFrame, size: str = "5 seconds", delay: str = "0 seconds",
                        key: str = "event") -> DataFrame:
    """Rows per (tumbling event-time window, ``key``) from a stream with ``time`` in epoch ms."""
    timed = events.filter(F.col(key).isNotNull()).withColumn("_ts", F.timestamp_millis("time")) \
        .withWatermark("_ts", delay)
    counts = timed.groupBy(F.window("_ts", size).alias("w"), key).count()
    return counts.select(F.unix_millis("w.start").alias("window_start"), F.unix_millis("w.end").alias("window_end"),
                         key, "count")


def processing_time_counts_stream(events: DataFrame, size: str = "5 seconds", key: str = "event") -> DataFrame:
    """Rows per (tumbling window of the wall clock at processing, ``key``), updated as rows
    arrive (run in ``update`` or ``complete`` mode)."""
    clocked = events.filter(F.col(key).isNotNull()).withColumn("_now", F.current_timestamp())
    counts = clocked.groupBy(F.window("_now", size).alias("w"), key).count()
    return counts.select(F.unix_millis("w.start").alias("window_start"), F.unix_millis("w.end").alias("window_end"),
                         key, "count")
