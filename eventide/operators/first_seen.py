"""First-sight detection of devices per device type, exact and with bounded memory.

Both forms follow arrival order and keep state per (device type, device), so a device seen
under two types is new twice, and a later row never clears a flag.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_sights(rows: DataFrame, keys: Sequence[str], order: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """``columns`` of the first row per key in ``order``, one row per key without nulls.

    A partial ``min`` per key runs before the shuffle, so a device that sends a tenth of all
    rows costs one row per map task, not a tenth of the data in one task.
    """
    first = F.min_by(F.struct(*columns), F.struct(*order)).alias("_first")
    return rows.dropna(subset=list(keys)).groupBy(*keys).agg(first).select("_first.*")


def mark_first_seen(rows: DataFrame, keys: Sequence[str] = ("device_type", "device"),
                    order: Sequence[str] = ("timestamp", "topic", "partition", "offset"),
                    id_col: str = "record_id", out: str = "_first") -> DataFrame:
    """Add boolean ``out``: the row is the first of its key in ``order`` (false for null keys).

    The first sights are joined back on the unique row id, a key with no skew.
    """
    firsts = first_sights(rows, keys, order, [id_col]).withColumn(out, F.lit(True))
    return rows.join(firsts, id_col, "left").withColumn(out, F.coalesce(F.col(out), F.lit(False)))


def bloom_parameters(capacity: int, fpp: float) -> tuple[int, int]:
    """Bits ``m`` and hash count ``k`` of a Bloom filter for ``capacity`` items at rate ``fpp``."""
    m = math.ceil(-capacity * math.log(fpp) / (math.log(2) ** 2))
    k = max(1, round(m / capacity * math.log(2)))
    return m, k


def bloom_positions(item: Column, m: int, k: int) -> Column:
    """The ``k`` bit positions of ``item`` in an ``m``-bit filter (double hashing of xxhash64)."""
    h1 = F.pmod(F.xxhash64(item), F.lit(m))
    h2 = F.pmod(F.xxhash64(item, F.lit("eventide-bloom")), F.lit(m))
    return F.transform(F.sequence(F.lit(0), F.lit(k - 1)),
                       lambda i: F.pmod(h1 + i.cast("bigint") * h2, F.lit(m)))


def mark_first_seen_bloom(rows: DataFrame, type_col: str = "device_type", item_col: str = "device",
                          order: Sequence[str] = ("timestamp", "topic", "partition", "offset"),
                          id_col: str = "record_id", capacity: int = 100_000, fpp: float = 0.03,
                          out: str = "flag_new") -> DataFrame:
    """Add boolean ``out``: a Bloom filter per ``type_col``, fed in arrival order, had not seen
    the row's item before it (false for null keys).

    The result equals running one filter per type over the rows in order: a row is flagged
    when it is the first to set one of its item's bits. The filter is kept as the first row to set
    each bit, at most ``m`` entries per type however many items there are, and two filters merge
    by the earlier row of each bit. So all tasks fill filters at once, instead of one task per
    type in sequence. A repeat is never flagged; a new item is missed only when all its bits
    were set earlier (a false positive of the filter).
    """
    m, k = bloom_parameters(capacity, fpp)
    known = rows.where(F.col(type_col).isNotNull() & F.col(item_col).isNotNull())
    bits = known.select(type_col, F.struct(*order, F.col(id_col).alias("_id")).alias("_at"),
                        F.explode(F.array_distinct(bloom_positions(F.col(item_col), m, k))).alias("_bit"))
    setters = bits.groupBy(type_col, "_bit").agg(F.min("_at").alias("_at"))
    flagged = setters.select(F.col("_at._id").alias(id_col)).distinct().withColumn(out, F.lit(True))
    return rows.join(flagged, id_col, "left").withColumn(out, F.coalesce(F.col(out), F.lit(False)))
