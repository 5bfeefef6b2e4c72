"""Generated access rows for load tests and demos: deterministic columns derived from a row id.

The batch form is ``spark.range`` split over ``partitions`` tasks; the stream form is the
``rate`` source. Each row gets one of the given domains, a traffic value in [1000, 1001) and
a constant time, all computed from the id so a replay regenerates the same rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DOMAINS = ("shop.example", "news.example", "video.example")


def _columns(row_id: Column, domains: Sequence[str], time_value: int) -> list[Column]:
    pick = F.element_at(F.array(*[F.lit(d) for d in domains]), (F.pmod(F.xxhash64(row_id), F.lit(len(domains))) + 1).cast("int"))
    frac = F.pmod(F.xxhash64(row_id, F.lit("traffic")), F.lit(1_000_000)) / F.lit(1_000_000.0)
    return [F.lit(time_value).cast("bigint").alias("time"), pick.alias("domain"), (F.lit(1000.0) + frac).alias("traffic")]


def generated_access(spark: SparkSession, rows: int, partitions: int = 3, domains: Sequence[str] = DOMAINS,
                     time_value: int = 202512120010) -> DataFrame:
    """``rows`` access rows ``(seq, time, domain, traffic)`` from ``partitions`` parallel tasks."""
    ids = spark.range(1, rows + 1, numPartitions=partitions)
    return ids.select(F.col("id").alias("seq"), *_columns(F.col("id"), domains, time_value))


def generated_access_stream(spark: SparkSession, rows_per_second: int = 2, partitions: int = 3,
                            domains: Sequence[str] = DOMAINS, time_value: int = 202512120010) -> DataFrame:
    """The same rows as an unbounded stream from the ``rate`` source."""
    rate = (spark.readStream.format("rate").option("rowsPerSecond", rows_per_second)
            .option("numPartitions", partitions).load())
    return rate.select((F.col("value") + 1).alias("seq"), *_columns(F.col("value") + 1, domains, time_value))
