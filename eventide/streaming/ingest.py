"""Streaming ingestion into files: exactly-once appends through the file sink's log."""

from __future__ import annotations

from pyspark.sql import DataFrame


def start_append(df: DataFrame, output: str, checkpoint: str, fmt: str = "parquet", trigger: dict | None = None,
                 partition_by: list[str] | None = None):
    """Append a stream to a file table. The sink's commit log and the checkpoint make every
    micro-batch land once, across failures and restarts."""
    w = df.writeStream.format(fmt).option("path", output).option("checkpointLocation", checkpoint).outputMode("append")
    if partition_by:
        w = w.partitionBy(*partition_by)
    return w.trigger(**(trigger or {"processingTime": "5 seconds"})).start()


def start_snapshot(df: DataFrame, output: str, checkpoint: str, trigger: dict | None = None):
    """Keep ``output`` equal to the latest full result of a streaming aggregate (complete mode):
    each micro-batch replaces the folder's contents, so a replayed batch writes the same files."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(output)

    w = df.writeStream.outputMode("complete").foreachBatch(write).option("checkpointLocation", checkpoint)
    return w.trigger(**(trigger or {"processingTime": "5 seconds"})).start()
