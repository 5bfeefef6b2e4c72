"""Column expressions over the words of a text, built from Spark's own functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"\x20\x09-\x0D"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` applied to ``value``, which is computed once however often the body names it."""
    return F.transform(F.array(value), body)[0]


def settled(rows: DataFrame) -> DataFrame:
    """``rows``, each value computed once, even where a later filter or join reads it.

    Spark moves filters below the columns that they read by repeating the expressions. It can't
    move them below a generator, and this one makes exactly one row of each row.
    """
    return rows.select(F.explode(F.array(F.struct(*rows.columns))).alias("row")).select("row.*")


def words_of(text: Column) -> Column:
    """Maximal runs of characters other than ASCII white space; none for a null text."""
    inner = F.regexp_replace(F.coalesce(text, F.lit("")), f"^[{SPACE}]+", "")
    return F.filter(F.split(inner, f"[{SPACE}]+"), lambda w: w != "")


def fold_case(text: Column) -> Column:
    """Lower case for the letters A to Z alone."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def window_hashes(words: Column, size: int) -> Column:
    """64-bit hashes of the runs of ``size`` words, in order; none for a shorter text.

    ``words`` should be a column or a ``let`` variable, since each run reads it again.
    """
    return F.when(F.size(words) >= size, F.transform(
        F.sequence(F.lit(0), F.size(words) - size),
        lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(size)]))).otherwise(F.array().cast("array<bigint>"))


def held_out(folds: int, fold: int, key: str = "doc_id") -> Column:
    """Whether a document belongs to the fold kept out of training, by a checksum of its key."""
    return F.crc32(F.col(key).cast("string")) % folds == fold
