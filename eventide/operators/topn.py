"""Top-N per group.

``row_number() <= n`` over a partitioned window is planned by Spark as a partial
``WindowGroupLimit`` before the shuffle and a final one after it, so each map task keeps at
most ``n`` rows per group and a hot group never reaches one task whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n(df: DataFrame, groups: Sequence[str], order: Sequence[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """Up to ``n`` rows per group in ``order`` (which must break every tie), numbered 1..n."""
    w = Window.partitionBy(*groups).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= n)
