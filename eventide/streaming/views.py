"""SQL text over streams registered as temporary views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide.plans.traffic import HIGH_TRAFFIC_SQL, TRAFFIC_SUM_SQL


def sql_over_stream(spark: SparkSession, stream: DataFrame, view: str, sql: str) -> DataFrame:
    """Register ``stream`` as ``view`` and run ``sql`` on it; the result is a stream too."""
    stream.createOrReplaceTempView(view)
    return spark.sql(sql)


def traffic_totals_stream(spark: SparkSession, access_stream: DataFrame) -> DataFrame:
    """Updating per-domain totals (run with output mode ``update``)."""
    return sql_over_stream(spark, access_stream, "access", TRAFFIC_SUM_SQL)


def high_traffic_stream(spark: SparkSession, access_stream: DataFrame) -> DataFrame:
    """Append-only rows with traffic above 4000."""
    return sql_over_stream(spark, access_stream, "access", HIGH_TRAFFIC_SQL)
