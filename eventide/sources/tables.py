"""Parquet tables in a folder, read with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide.schemas import TABLES
from eventide.session import table_path


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` from folder ``base`` with its declared schema (column pruning and
    filter pushdown reach the parquet scan)."""
    return spark.read.schema(TABLES[name]).parquet(table_path(base, name))


def spread(df: DataFrame, keys: list[str]) -> DataFrame:
    """Hash-partition ``df`` on ``keys`` over all cores when its scan yields fewer splits than
    the cluster has cores (a table stored as a few large row groups). A later aggregate on
    the same keys then needs no second shuffle. Inputs that already split widely are
    returned unchanged."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores, *keys)
    return df


def read_table_stream(spark: SparkSession, base: str, name: str, max_files: int | None = None) -> DataFrame:
    """The same table as a stream of files, for jobs that run as Structured Streaming queries."""
    reader = spark.readStream.schema(TABLES[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(table_path(base, name))
