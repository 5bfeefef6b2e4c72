"""The top-products ranking as a running stream: two chained event-time aggregates.

The first counts rows per (sliding window, event, category, product) under a watermark 20 s
behind the largest event time; the second gathers each closed window's counts per (event,
category) and keeps the top ``n`` by count, then product. Both run in append mode, so each
window's ranking is emitted once, when the watermark passes its end. State is bounded by
the products of the open windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def top_products_stream(events: DataFrame, size: str = "5 minutes", slide: str = "1 minute",
                        delay: str = "20 seconds", n: int = 3, excluded_event: str = "startup") -> DataFrame:
    """Rows ``event, category, window_start, window_end, rank, product, count`` per closed window."""
    known = F.abs(F.col("time")) <= 9_100_000_000_000_000  # later times don't fit a timestamp
    timed = events.withColumn("event_ts", F.when(known, F.timestamp_millis(F.col("time")))).withWatermark("event_ts", delay)
    counted = (F.col("event") != excluded_event) & F.col("category").isNotNull() & F.col("product").isNotNull()
    # A condition on the event time stays behind the watermark, which all events are to feed.
    rows = timed.filter(F.when(F.col("event_ts").isNotNull(), counted))
    counts = rows.groupBy(F.window("event_ts", size, slide).alias("window"), "event", "category", "product").count()
    # The window's last instant places it in exactly one slide-long window, the chaining key.
    ranked = (counts.groupBy(F.window(F.window_time("window"), slide).alias("_w2"), F.col("window.start").alias("ws"),
                             F.col("window.end").alias("we"), "event", "category")
              .agg(F.slice(F.array_sort(F.collect_list(F.struct((-F.col("count")).alias("neg"), "product", "count"))),
                           1, n).alias("top")))
    return ranked.select("event", "category", F.unix_millis("ws").alias("window_start"),
                         F.unix_millis("we").alias("window_end"), F.posexplode("top").alias("_pos", "_t")).select(
        "event", "category", "window_start", "window_end", (F.col("_pos") + 1).cast("int").alias("rank"),
        F.col("_t.product").alias("product"), F.col("_t.count").alias("count"))
