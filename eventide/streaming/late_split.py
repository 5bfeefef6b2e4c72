"""Late-row routing for a stream: on-time rows and the side output of late rows.

Spark's own watermark drops late rows silently and lags one micro-batch behind. Here each
micro-batch is classified against a high-water mark stored per batch id: the watermark
before a row is the largest event time of every earlier row (earlier batches from the
stored marks, earlier rows of this batch by arrival order) minus the delay. Outputs and
the new mark are written into folders named by batch id, replaced on a replay, so a
replayed batch is classified the same way and written once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.lateness import is_late
from eventide.operators.ordered import max_before
from eventide.operators.windows import assign_tumbling


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def classify_batch(batch: DataFrame, previous_mark, time_col: str, arrival: Sequence[str], arrival_bucket,
                   size_ms: int, delay_ms: int) -> DataFrame:
    """Rows of one micro-batch with ``window_start``, ``window_end``, ``watermark`` and ``late``."""
    marked = max_before(batch, time_col, list(arrival), arrival_bucket, "_hw_batch")
    hw = F.greatest(F.col("_hw_batch"), F.lit(previous_mark).cast("bigint")) if previous_mark is not None \
        else F.col("_hw_batch")
    out = assign_tumbling(marked.withColumn("watermark", (hw - F.lit(delay_ms)).cast("bigint")), time_col, size_ms)
    return out.withColumn("late", is_late(F.col("window_end"), F.col("watermark"))).drop("_hw_batch")


def start_late_split(events: DataFrame, output: str, checkpoint: str, time_col: str = "time",
                     arrival: Sequence[str] = ("timestamp", "topic", "partition", "offset"),
                     size_ms: int = 5000, delay_ms: int = 0, trigger: dict | None = None):
    """Route a stream's rows to ``output``/on_time and ``output``/late (both partitioned by
    ``batch_id``), keeping the high-water mark in ``output``/_marks."""
    from eventide.operators.lateness import broker_second

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        marks = f"{output}/_marks"
        prev = None
        if path_exists(spark, marks):
            row = spark.read.parquet(marks).filter(F.col("batch_id") < batch_id).agg(F.max("mark")).first()
            prev = row[0] if row else None
        rows = classify_batch(batch, prev, time_col, arrival, broker_second(arrival[0]), size_ms, delay_ms)
        rows = rows.checkpoint(eager=True)
        rows.filter(~F.col("late")).drop("late").write.mode("overwrite").parquet(f"{output}/on_time/batch_id={batch_id}")
        rows.filter(F.col("late")).drop("late").write.mode("overwrite").parquet(f"{output}/late/batch_id={batch_id}")
        mark = batch.agg(F.max(time_col)).first()[0]
        mark = max(x for x in (mark, prev) if x is not None) if (mark is not None or prev is not None) else None
        spark.createDataFrame([(batch_id, mark)], "batch_id long, mark long").write.mode("overwrite") \
            .parquet(f"{marks}/part_batch={batch_id}")

    w = events.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return w.trigger(**(trigger or {"processingTime": "5 seconds"})).start()
