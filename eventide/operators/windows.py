"""Event-time windows over epoch-millisecond columns: tumbling, sliding, count and session."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.times import sliding_window_starts, window_start
from eventide.operators.lateness import is_late
from eventide.operators.ordered import running_totals


def assign_tumbling(df: DataFrame, time_col: str, size: int, start: str = "window_start",
                    end: str | None = "window_end") -> DataFrame:
    """Add the bounds of the tumbling window ``[s, s + size)`` (aligned to the epoch) holding each row."""
    df = df.withColumn(start, window_start(F.col(time_col), size))
    return df.withColumn(end, F.col(start) + F.lit(size)) if end else df


def assign_sliding(df: DataFrame, time_col: str, size: int, slide: int, watermark: str | None = None) -> DataFrame:
    """One row per (row, sliding window holding it), with ``window_start`` / ``window_end``.

    With ``watermark``, a (row, window) pair is left out when that window had closed before
    the row arrived; the row still counts in its other windows.
    """
    out = (df.withColumn("window_start", F.explode(sliding_window_starts(F.col(time_col), size, slide)))
           .withColumn("window_end", F.col("window_start") + F.lit(size)))
    if watermark:
        out = out.filter(~is_late(F.col("window_end"), F.col(watermark)))
    return out


def count_windows(df: DataFrame, keys: Sequence[str], order: str, size: int, aggs: Sequence[Column],
                  bucket_width: int = 1 << 16) -> DataFrame:
    """Tumbling windows of ``size`` consecutive rows per key in ``order``; complete windows only.

    Returns keys, ``window_no`` (from 1), ``first_<order>``, ``last_<order>`` and ``aggs``.
    Row numbers come from :func:`running_totals`, so a hot key is numbered in parallel.
    """
    numbered = running_totals(df, keys, [order], order, bucket_width)
    grouped = numbered.withColumn("window_no", F.floor((F.col("_index") - 1) / size).cast("bigint") + 1)
    return (grouped.groupBy(*keys, "window_no")
            .agg(F.count(F.lit(1)).alias("_rows"), F.min(order).alias(f"first_{order}"),
                 F.max(order).alias(f"last_{order}"), *aggs)
            .filter(F.col("_rows") == size).drop("_rows"))


def sessions(df: DataFrame, key: str, time_col: str, gap: int, aggs: Sequence[Column],
             bucket_ms: int = 300_000) -> DataFrame:
    """Sessions per key closed by more than ``gap`` of inactivity (a gap of exactly ``gap`` joins).

    Returns ``key, session_start, session_end (last time + gap), events`` and ``aggs``, which
    must be re-aggregatable sums or counts given as ``(name, column)`` via :func:`session_sum`.

    Two levels keep a busy key parallel: sessions are first cut inside time buckets of
    ``bucket_ms`` per key (one task per key and bucket), then the per-bucket pieces - at most
    one summary row per bucket - are stitched across bucket edges per key.
    """
    w_local = Window.partitionBy(key, "_tb").orderBy(time_col)
    pieces = (df.withColumn("_tb", F.floor(F.col(time_col) / bucket_ms))
              .withColumn("_gap", F.col(time_col) - F.lag(time_col).over(w_local))
              .withColumn("_new", F.when(F.col("_gap").isNull() | (F.col("_gap") > gap), 1).otherwise(0))
              .withColumn("_piece", F.sum("_new").over(w_local.rowsBetween(Window.unboundedPreceding, 0)))
              .groupBy(key, "_tb", "_piece")
              .agg(F.min(time_col).alias("_first"), F.max(time_col).alias("_last"),
                   F.count(F.lit(1)).alias("events"), *[c.alias(n) for n, c in aggs]))
    w_key = Window.partitionBy(key).orderBy("_first")
    stitched = (pieces.withColumn("_prev_last", F.lag("_last").over(w_key))
                .withColumn("_new", F.when(F.col("_prev_last").isNull()
                                           | (F.col("_first") - F.col("_prev_last") > gap), 1).otherwise(0))
                .withColumn("_session", F.sum("_new").over(w_key.rowsBetween(Window.unboundedPreceding, 0))))
    return (stitched.groupBy(key, "_session")
            .agg(F.min("_first").alias("session_start"), (F.max("_last") + F.lit(gap)).alias("session_end"),
                 F.sum("events").alias("events"), *[F.sum(n).alias(n) for n, _ in aggs])
            .drop("_session"))


def processing_time_windows(df: DataFrame, size_ms: int, clock: Column | None = None) -> DataFrame:
    """Tumbling windows of processing time: ``clock`` (epoch ms) defaults to the wall clock at
    evaluation; pass a column (for example the broker's append time) to make results checkable."""
    ms = clock if clock is not None else F.unix_millis(F.current_timestamp())
    return df.withColumn("_clock", ms).withColumn("window_start", window_start(F.col("_clock"), size_ms)) \
        .withColumn("window_end", F.col("window_start") + F.lit(size_ms)).drop("_clock")


def window_apply(df: DataFrame, keys: Sequence[str], fn, schema: str) -> DataFrame:
    """Run ``fn(pandas.DataFrame) -> pandas.DataFrame`` over all rows of each (keys) group,
    for window functions that cannot be written as aggregates. Each group is held in memory
    by one task, so keep groups bounded (per key and window, never per key alone); use
    built-in aggregates whenever the function decomposes."""
    return df.groupBy(*keys).applyInPandas(fn, schema)


def sliding_count_windows(df: DataFrame, keys: Sequence[str], order: str, value: str, size: int, slide: int,
                          bucket_width: int = 1 << 16) -> DataFrame:
    """Windows of ``size`` consecutive rows per key, one every ``slide`` rows, with the sum of
    ``value`` over each (complete windows only).

    Row numbers and running sums come from :func:`running_totals`; a window ending at row
    ``i`` sums ``running(i) - running(i - size)``, found by an equi-join on (key, row number),
    so no task holds more than its share of a key. Returns ``keys, window_no, first_<order>,
    last_<order>, total``.
    """
    from eventide.operators.running import EXACT, exact_units, from_units
    run = running_totals(df.withColumn("_v", exact_units(value)), keys, [order], order, bucket_width, value="_v")
    ends = run.filter((F.col("_index") >= size) & (F.pmod(F.col("_index") - size, F.lit(slide)) == 0))
    starts = run.select(*[F.col(k).alias(f"_s_{k}") for k in keys], (F.col("_index") + size).alias("_s_end"),
                        F.col("_running").alias("_s_run"))
    firsts = run.select(*[F.col(k).alias(f"_f_{k}") for k in keys], (F.col("_index") + size - 1).alias("_f_end"),
                        F.col(order).alias(f"first_{order}"))
    cond_s = [ends[k].eqNullSafe(starts[f"_s_{k}"]) for k in keys] + [ends["_index"] == starts["_s_end"]]
    cond_f = [ends[k].eqNullSafe(firsts[f"_f_{k}"]) for k in keys] + [ends["_index"] == firsts["_f_end"]]
    joined = ends.join(starts, cond_s, "left").join(firsts, cond_f, "left")
    total = F.col("_running") - F.coalesce(F.col("_s_run"), F.lit(0).cast(EXACT))
    return joined.select(*keys, ((F.col("_index") - size) / slide + 1).cast("bigint").alias("window_no"),
                         f"first_{order}", F.col(order).alias(f"last_{order}"), from_units(total).alias("total"))
