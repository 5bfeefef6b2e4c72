"""Jobs through declared tables: a CSV input table, the table interface, a CSV output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.running import exact_sum
from eventide.sinks.files import insert_into_csv_table, register_csv_table

ACCESS_SCHEMA = "time BIGINT, domain STRING, traffic DOUBLE"
TOTALS_SCHEMA = "domain STRING, total DOUBLE"


def traffic_sum_by_domain_table_job(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Sum traffic per domain from the declared CSV table ``access`` (at ``input_path``) and
    insert the totals by position into the declared CSV table ``domain_totals`` (at
    ``output_path``); returns the output table as read back."""
    register_csv_table(spark, "access_csv", input_path, ACCESS_SCHEMA)
    totals = spark.table("access_csv").groupBy("domain").agg(exact_sum(F.col("traffic")).alias("total"))
    insert_into_csv_table(totals, output_path, ["domain", "total"])
    register_csv_table(spark, "domain_totals", output_path, TOTALS_SCHEMA)
    return spark.table("domain_totals")
