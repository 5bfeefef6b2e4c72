"""Results that stay right when late rows arrive: each group of rows keeps its latest version.

A stream in update mode gives every group that a micro-batch touched, whole. :func:`start_versions`
stores it under the micro-batch's number, which a replay replaces, and :func:`latest_versions` reads
each group as it stands. So a late row can add, change and withdraw results however the input was
cut into micro-batches, and nothing has to be held back until a window closes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def start_versions(groups: DataFrame, output: str, checkpoint: str, trigger: dict | None = None):
    """Store the groups that each micro-batch changed."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output}/version={batch_id}")

    w = groups.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)
    return w.trigger(**(trigger or {"processingTime": "5 seconds"})).start()


def latest_versions(spark: SparkSession, output: str, schema: str, keys: Sequence[str]) -> DataFrame:
    """Each group's row in its latest version."""
    rows = spark.read.schema(f"{schema}, version bigint").parquet(output)
    newest = rows.groupBy(*keys).agg(F.max_by(F.struct(*rows.columns), F.col("version")).alias("row"))
    return newest.select("row.*").drop("version")


# ---------------------------------------------------------------------------------------------
# Consecutive failures
# ---------------------------------------------------------------------------------------------

PAIRS = ("user_id string, part bigint, "
         "pairs array<struct<first_seq: bigint, second_seq: bigint, first_time: bigint, second_time: bigint>>")


def failure_pairs(events: DataFrame, within_s: int = 3, part_s: int = 60) -> DataFrame:
    """Adjacent failures of a user less than ``within_s`` seconds apart, per part of ``part_s`` seconds.

    Events of the last ``within_s`` seconds of a part belong to the next one too, so each pair, and
    whatever could separate it, lies in the part of its second event. A user's events are so spread
    over many small groups, however long the stream runs.
    """
    if not 0 < within_s <= part_s:
        raise ValueError("a part must be at least as long as the time between two failures")
    own = F.floor(F.col("time") / part_s)
    after = F.floor((F.col("time") + within_s) / part_s)
    event = F.struct("time", "seq", F.coalesce(F.col("result") == "failure", F.lit(False)).alias("failed"))
    placed = events.select("user_id", event.alias("event"), F.explode(F.array_distinct(F.array(own, after))).alias("part"))
    grouped = placed.groupBy("user_id", "part").agg(F.array_sort(F.collect_list("event")).alias("events"))

    def pair(second: Column, at: Column) -> Column:
        first = F.get("events", at - 1)
        found = (first["failed"] & second["failed"] & (second["time"] - first["time"] < within_s)
                 & (F.floor(second["time"] / part_s) == F.col("part")))
        return F.when(found, F.struct(first["seq"].alias("first_seq"), second["seq"].alias("second_seq"),
                                      first["time"].alias("first_time"), second["time"].alias("second_time")))

    return grouped.select("user_id", "part", F.filter(F.transform("events", pair), lambda p: p.isNotNull()).alias("pairs"))


# ---------------------------------------------------------------------------------------------
# Window join
# ---------------------------------------------------------------------------------------------

ITEM = "struct<item_id: bigint, item_seq: bigint, item_time: bigint, sku: string, item_money: double>"
ORDER = "struct<order_seq: bigint, order_time: bigint, order_money: double>"
MATCHES = f"order_id string, alone bigint, window_start bigint, items array<{ITEM}>, orders array<{ORDER}>"


def window_matches(items: DataFrame, orders: DataFrame, size: str = "5 seconds", retain: str | None = None) -> DataFrame:
    """Items and orders of equal id in the same event-time window, one row per id and window.

    By default every window stays open, so no row is ever late. With ``retain`` both feeds carry a
    watermark that far behind their largest time; windows behind it are settled, and their state is freed.
    """
    def timed(rows: DataFrame) -> DataFrame:
        rows = rows.withColumn("ts", F.timestamp_millis("time"))
        return rows.withWatermark("ts", retain) if retain else rows

    # An item without an order id is a group of its own, not one of a huge group of strangers.
    item = F.struct("item_id", F.col("seq").alias("item_seq"), F.col("time").alias("item_time"), "sku", F.col("money").alias("item_money"))
    order = F.struct(F.col("seq").alias("order_seq"), F.col("time").alias("order_time"), F.col("money").alias("order_money"))
    left = timed(items).select("order_id", F.when(F.col("order_id").isNull(), F.col("item_id")).alias("alone"), "ts",
                               item.alias("item"), F.lit(None).cast(ORDER).alias("order"))
    right = timed(orders).where("order_id is not null").select("order_id", F.lit(None).cast("bigint").alias("alone"), "ts",
                                                               F.lit(None).cast(ITEM).alias("item"), order.alias("order"))
    grouped = left.unionByName(right).groupBy("order_id", "alone", F.window("ts", size).alias("window")).agg(
        F.collect_list("item").alias("items"), F.collect_list("order").alias("orders"))
    return grouped.select("order_id", "alone", F.unix_millis("window.start").alias("window_start"), "items", "orders")


def matched_rows(matches: DataFrame) -> DataFrame:
    """Every item with each of its orders, or with null order fields where there is none."""
    rows = matches.select("order_id", "window_start", "orders", F.explode("items").alias("item"))
    return rows.select("order_id", "window_start", "item", F.explode_outer("orders").alias("order")).select(
        "item.item_id", "item.item_seq", "order_id", "item.item_time", "item.sku", "item.item_money", "window_start",
        "order.order_seq", "order.order_time", "order.order_money")
