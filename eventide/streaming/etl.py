"""The event ETL: topic records to a fact table partitioned by day, with a quarantine.

Batch: :func:`run_etl_batch` writes once and returns the counters gathered during that write.
Stream: :func:`start_etl_stream` reads the topic from the earliest offset, checkpoints its
offsets, and appends each micro-batch idempotently (ids already in the table are skipped),
so a replay or restart adds no second row for an id.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from eventide.operators.parse import decode_app_events
from eventide.sources.topic import RECORD_KEY


FACT_SCHEMA = ("id STRING, device STRING, device_type STRING, os STRING, event STRING, net STRING, channel STRING, "
               "uid STRING, nu INT, ip STRING, time BIGINT, version STRING, province STRING, city STRING, "
               "hour STRING, loaded_at_ms BIGINT, day STRING")


def read_facts(spark: SparkSession, path: str) -> DataFrame:
    """The fact table written by the ETL (partition column ``day`` kept as text)."""
    return spark.read.schema(FACT_SCHEMA).parquet(path)


def _decoded_distinct(records: DataFrame) -> DataFrame:
    """Distinct records with parsed fields; the raw text travels only for rejected ones."""
    d = decode_app_events(records)
    return (d.withColumn("text", F.when(F.col("_reason").isNotNull(), F.col("text")))
            .dropDuplicates(RECORD_KEY))


def run_etl_batch(records: DataFrame, output: str, tz: str = "UTC") -> dict:
    """Write ``output``/facts (partitioned by day) and ``output``/rejected; return the counters
    ``read, parsed, rejected, written`` observed while the fact table was written.

    The distinct decoded records are checkpointed once, so both outputs come from one
    decoding pass.
    """
    from eventide.plans.app_events import etl_rows
    from eventide.session import materialize

    seen = Observation("etl_input")
    kept = Observation("etl_written")
    decoded = materialize(_decoded_distinct(records))
    rows = decoded.observe(
        seen, F.count(F.lit(1)).alias("read"), F.count(F.when(F.col("_reason").isNull(), 1)).alias("parsed"),
        F.count(F.when(F.col("_reason").isNotNull(), 1)).alias("rejected"))
    facts = etl_rows(rows.filter(F.col("_reason").isNull()), tz).observe(kept, F.count(F.lit(1)).alias("written"))
    facts.write.mode("append").partitionBy("day").parquet(f"{output}/facts")
    (decoded.filter(F.col("_reason").isNotNull())
     .select("record_id", "topic", "partition", "offset", F.col("_reason").alias("reason"), F.col("text").alias("raw"))
     .write.mode("append").parquet(f"{output}/rejected"))
    got = {**seen.get, **kept.get}
    return {k: int(got[k]) for k in ("read", "parsed", "rejected", "written")}


def start_etl_stream(spark: SparkSession, records: DataFrame, output: str, checkpoint: str,
                     trigger: dict | None = None, tz: str = "UTC"):
    """Run the ETL over a stream of topic records (see :func:`eventide.sources.topic.read_kafka`).

    Each micro-batch is de-duplicated, then rows whose id is already in the fact table are
    skipped before the append, so replaying a batch after a failure writes nothing twice.
    """
    from eventide.plans.app_events import etl_rows
    from eventide.streaming.late_split import path_exists

    facts_path, rejected_path = f"{output}/facts", f"{output}/rejected"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # The micro-batch is decoded once and reused by both outputs, then released.
        rows = _decoded_distinct(batch).persist()
        try:
            facts = etl_rows(rows.filter(F.col("_reason").isNull()), tz)
            if path_exists(spark, facts_path):
                # Only the day partitions this batch touches can hold its ids: prune to them.
                days = [r[0] for r in facts.select("day").distinct().collect()]
                existing = read_facts(spark, facts_path).filter(F.col("day").isin(days)).select("id")
                facts = facts.join(existing, "id", "left_anti")
            facts.write.mode("append").partitionBy("day").parquet(facts_path)
            rejected = (rows.filter(F.col("_reason").isNotNull())
                        .select("record_id", "topic", "partition", "offset", F.col("_reason").alias("reason"),
                                F.col("text").alias("raw")))
            if path_exists(spark, rejected_path):
                rejected = rejected.join(spark.read.parquet(rejected_path).select("record_id"), "record_id",
                                         "left_anti")
            rejected.write.mode("append").parquet(rejected_path)
        finally:
            rows.unpersist()

    writer = records.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"processingTime": "5 seconds"}))
    return writer.start()


def run_etl_job(spark: SparkSession, bootstrap_servers: str, topics: Sequence[str], group_id: str,
                output: str, checkpoint: str):
    """Entry point of the live ETL: topics, group and checkpoint location come from the caller."""
    from eventide.sources.topic import read_kafka
    records = read_kafka(spark, bootstrap_servers, topics, group_id, starting_offsets="earliest")
    return start_etl_stream(spark, records, output, checkpoint)
