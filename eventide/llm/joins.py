"""Joins that copy a side to every task only after its rows have been counted."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.session import materialize

MAX_BROADCAST_ROWS = 1_000_000
MAX_BROADCAST_ITEMS = 4_000_000


def sent_if_small(df: DataFrame, items: Column | None = None) -> DataFrame:
    """``df`` for a join: copied to every task when its rows are few, else shuffled.

    ``items`` is the number of entries in a row's lists; rows without lists should be narrow.
    """
    rows, held = df.select(F.count("*"), F.sum(items if items is not None else F.lit(0))).first()
    return F.broadcast(df) if rows <= MAX_BROADCAST_ROWS and (held or 0) <= MAX_BROADCAST_ITEMS else df


def without_keys(docs: DataFrame, keys: DataFrame, key: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` whose key is not among ``keys``; rows without a key stay."""
    keys = materialize(keys.select(key).where(F.col(key).isNotNull()).distinct())
    return docs.join(sent_if_small(keys), key, "left_anti").select(docs.columns)
