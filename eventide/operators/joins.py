"""Joins by key and tumbling event-time window, and by keys of which some are very frequent."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.functions.times import window_start
from eventide.session import materialize


def window_left_join(left: DataFrame, right: DataFrame, key: str, left_time: str, right_time: str,
                     size_ms: int) -> DataFrame:
    """Left rows paired with every right row of equal non-null ``key`` in the same window
    ``[s, s + size)``; unmatched left rows keep nulls. Not an interval join: times on either
    side of a window edge never match. Duplicates on either side multiply.

    The window start is part of the equi-join key, so a busy key is spread over its windows.
    """
    lw = left.withColumn("window_start", window_start(F.col(left_time), size_ms))
    rw = right.withColumn("_rw", window_start(F.col(right_time), size_ms)).withColumnRenamed(key, "_rk")
    cond = (lw[key] == rw["_rk"]) & (lw["window_start"] == rw["_rw"])
    return lw.join(rw, cond, "left").drop("_rk", "_rw")


MAX_BUSY_KEYS = 10_000
#: So few rows fit in one task even if they all have one key.
FEW_ROWS = 1_000_000


def join_with_busy_keys(rows: DataFrame, values: DataFrame, key: str, total: int | None = None) -> DataFrame:
    """Inner join of ``rows`` with ``values``, which holds each key once and its number of rows as ``_rows``.

    Keys with at least a ten-thousandth of all rows would fill a task each. There are at most
    ``MAX_BUSY_KEYS`` of them, so their values are copied to every task and their rows stay where
    they are; only the rows of other keys are shuffled. ``total`` is the number of rows, or an upper
    bound, if known. ``_rows`` is not returned.
    """
    if total is None:
        values = materialize(values)
        total = values.agg(F.sum("_rows")).first()[0] or 0
    if total <= FEW_ROWS:
        return rows.join(values.drop("_rows"), key)
    values = materialize(values)
    busy = F.col("_rows") >= total / MAX_BUSY_KEYS
    often = F.broadcast(values.where(busy).drop("_rows"))
    rest = rows.join(often.select(key), key, "left_anti").join(values.where(~busy).drop("_rows"), key)
    return rows.join(often, key).unionByName(rest)
