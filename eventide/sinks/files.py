"""File sinks: text folders and declared CSV tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def write_text_overwrite(df: DataFrame, path: str, writers: int) -> None:
    """Write a one-column DataFrame as text lines into ``path`` from ``writers`` tasks,
    replacing whatever the folder held (one file per writer)."""
    df.repartition(writers).write.mode("overwrite").text(path)


def register_csv_table(spark: SparkSession, name: str, path: str, schema: str, header: bool = False,
                       sep: str = ",") -> None:
    """Declare a CSV folder as a named temporary table with a declared schema (nothing inferred)."""
    spark.sql(f"DROP VIEW IF EXISTS {name}")
    spark.sql(
        f"CREATE TEMPORARY VIEW {name} ({schema}) USING csv "
        f"OPTIONS (path '{path}', header '{str(header).lower()}', sep '{sep}', mode 'FAILFAST')"
    )


def insert_into_csv_table(df: DataFrame, path: str, columns: Sequence[str], sep: str = ",") -> None:
    """Insert a result into a declared CSV table by position: the result's columns are renamed
    to the table's, in order, and the table's files are replaced with this snapshot."""
    if len(df.columns) != len(columns):
        raise ValueError(f"table has {len(columns)} columns, result has {len(df.columns)}")
    df.toDF(*columns).write.mode("overwrite").option("sep", sep).csv(path)
