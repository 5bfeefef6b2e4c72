"""Sequence patterns over each key's events in event-time order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.operators.ordered import previous_row


def consecutive_pairs(events: DataFrame, key: str, time_col: str, seq_col: str, is_hit: Column,
                      within: int, inclusive: bool = False, bucket_width: int = 3600) -> DataFrame:
    """Adjacent event pairs of one key, both matching ``is_hit``, less than ``within`` apart
    (at most, with ``inclusive``). Adjacency is among all of the key's events ordered by
    (time, seq), so a non-matching event in between breaks a pair; matches overlap.

    Returns ``key, first_seq, second_seq, first_time, second_time``.
    """
    marked = events.select(key, time_col, seq_col, is_hit.alias("_hit"))
    with_prev = previous_row(marked, [key], [time_col, seq_col], time_col, bucket_width, [time_col, seq_col, "_hit"])
    gap = F.col(time_col) - F.col(f"_prev_{time_col}")
    close = gap <= within if inclusive else gap < within
    pairs = with_prev.filter(F.col("_hit") & F.coalesce(F.col("_prev__hit"), F.lit(False)) & close)
    return pairs.select(key, F.col(f"_prev_{seq_col}").alias("first_seq"), F.col(seq_col).alias("second_seq"),
                        F.col(f"_prev_{time_col}").alias("first_time"), F.col(time_col).alias("second_time"))
