"""Row predicates with the null handling the jobs need."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def equals(col: Column, value) -> Column:
    """Equal to ``value``; a null never matches (the row is dropped)."""
    return F.coalesce(col == F.lit(value), F.lit(False))


def not_equals_keep_null(col: Column, value) -> Column:
    """Different from ``value``; a null is different too, so the row is kept."""
    return ~col.eqNullSafe(F.lit(value))


def present(col: Column) -> Column:
    """Not null and, for text, not empty."""
    return col.isNotNull() & (F.length(col.cast("string")) > 0)


def greater_than(col: Column, value) -> Column:
    """Strictly greater than ``value`` (nulls dropped)."""
    return F.coalesce(col > F.lit(value), F.lit(False))
