"""Event-time watermarks and late-row classification for finite (batch) inputs.

The watermark before a row is the largest event time among rows that arrived earlier, minus
an allowed delay; it starts at minus infinity (null here). A row is late for a window when
that window's last millisecond (``end - 1``) is at or below the watermark before the row
arrives - being behind the watermark is not enough while the row's window is still open.
At the end of a finite input every window closes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.operators.ordered import max_before


def with_watermark_before(df: DataFrame, time_col: str, arrival: Sequence[str], arrival_bucket: Column,
                          delay_ms: int, out: str = "watermark") -> DataFrame:
    """Add ``out``: the bounded-delay watermark before each row arrives (null = minus infinity)."""
    return (max_before(df, time_col, arrival, arrival_bucket, "_hw")
            .withColumn(out, (F.col("_hw") - F.lit(delay_ms)).cast("bigint")).drop("_hw"))


def is_late(window_end: Column, watermark: Column) -> Column:
    """True when the window had closed before the row arrived."""
    return F.coalesce(window_end - F.lit(1) <= watermark, F.lit(False))


def broker_second(ts_col: str = "timestamp") -> Column:
    """Arrival bucket for topic records: broker time truncated to the second."""
    return F.floor(F.unix_micros(F.col(ts_col)) / F.lit(1_000_000))
