"""The item/order window join as a stream-stream join.

Both sides carry a watermark on their event time and the join includes the tumbling window,
so Spark can drop state of windows the watermark has passed and emit unmatched items
(with null order fields) once their window has closed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def window_join_stream(items: DataFrame, orders: DataFrame, size: str = "5 seconds",
                       delay: str = "10 seconds") -> DataFrame:
    """Items left-joined to orders with the same id in the same window (``time`` in epoch ms)."""
    i = (items.withColumn("_its", F.timestamp_millis("time")).withWatermark("_its", delay)
         .select("item_id", F.col("seq").alias("item_seq"), "order_id", F.col("time").alias("item_time"), "sku",
                 F.col("money").alias("item_money"), F.window("_its", size).alias("_iw")))
    o = (orders.withColumn("_ots", F.timestamp_millis("time")).withWatermark("_ots", delay)
         .select(F.col("order_id").alias("_oid"), F.col("seq").alias("order_seq"), F.col("time").alias("order_time"),
                 F.col("money").alias("order_money"), F.window("_ots", size).alias("_ow")))
    joined = i.join(o, (i["order_id"] == o["_oid"]) & (i["_iw"] == o["_ow"]), "leftOuter")
    return joined.select("item_id", "item_seq", "order_id", "item_time", "sku", "item_money",
                         F.unix_millis(F.col("_iw.start")).alias("window_start"), "order_seq", "order_time",
                         "order_money")
