"""Jobs over the order and order-line feeds: window joins, upserts, hourly revenue and SQL windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.joins import window_left_join
from eventide.operators.running import exact_sum
from eventide.sources.tables import read_table


def _orders_side(orders: DataFrame) -> DataFrame:
    return orders.select("order_id", F.col("seq").alias("order_seq"), F.col("time").alias("order_time"),
                         F.col("money").alias("order_money"))


def order_item_window_join(items: DataFrame, orders: DataFrame, size_ms: int = 5000) -> DataFrame:
    """Items left-joined to orders of the same id in the same 5-second window."""
    left = items.select("item_id", F.col("seq").alias("item_seq"), "order_id", F.col("time").alias("item_time"),
                        "sku", F.col("money").alias("item_money"))
    joined = window_left_join(left, _orders_side(orders), "order_id", "item_time", "order_time", size_ms)
    return joined.select("item_id", "item_seq", "order_id", "item_time", "sku", "item_money", "window_start",
                         "order_seq", "order_time", "order_money")


def order_item_window_join_job(spark: SparkSession, base: str) -> DataFrame:
    return order_item_window_join(read_table(spark, base, "shop_items"), read_table(spark, base, "shop_orders"))


def latest_orders(orders: DataFrame) -> DataFrame:
    """One row per order id: the version with the highest ``seq`` (a partial ``max_by`` per key
    runs before the shuffle)."""
    latest = orders.groupBy("order_id").agg(F.max_by(F.struct(*orders.columns), F.col("seq")).alias("_r"))
    return latest.select("_r.*")


def order_item_join_backfill(items: DataFrame, orders: DataFrame, size_ms: int = 5000) -> DataFrame:
    """Window join whose unmatched items are looked up by order id in the latest orders."""
    items = items.dropDuplicates(["item_id"])
    left = items.select("item_id", "order_id", F.col("time").alias("item_time"))
    joined = window_left_join(left, _orders_side(orders), "order_id", "item_time", "order_time", size_ms)
    latest = latest_orders(orders).select(F.col("order_id").alias("_oid"), F.struct("seq", "time", "money").alias("_order"))
    # Only items without a match look for the order, so the window join runs once for both kinds.
    filled = joined.join(latest, joined["order_seq"].isNull() & (joined["order_id"] == latest["_oid"]), "left")
    in_window = F.col("order_seq").isNotNull()
    return filled.select(
        "item_id", "order_id", "item_time", F.coalesce("order_seq", "_order.seq").alias("order_seq"),
        F.coalesce("order_time", "_order.time").alias("order_time"),
        F.when(in_window, F.col("order_money")).otherwise(F.col("_order.money")).alias("order_money"),
        F.when(in_window, "window").when(F.col("_order").isNotNull(), "lookup").alias("matched_by"))


def order_item_join_backfill_job(spark: SparkSession, base: str) -> DataFrame:
    return order_item_join_backfill(read_table(spark, base, "shop_items"), read_table(spark, base, "shop_orders"))


def orders_latest_upsert_job(spark: SparkSession, base: str) -> DataFrame:
    """The order table after applying the feed as upserts by order id in seq order."""
    return latest_orders(read_table(spark, base, "shop_orders")).select("order_id", "user_id", "time", "money", "seq")


def order_revenue_hourly_job(spark: SparkSession, base: str) -> DataFrame:
    """Per hour of order time: orders (latest versions), revenue and distinct items of those orders."""
    from eventide.functions.times import window_start
    orders = latest_orders(read_table(spark, base, "shop_orders")).withColumn(
        "hour_start", window_start(F.col("time"), 3_600_000))
    items = (read_table(spark, base, "shop_items").filter(F.col("order_id").isNotNull())
             .select("order_id", "item_id").distinct())
    per_order = items.groupBy("order_id").agg(F.count(F.lit(1)).alias("_items"))
    joined = orders.join(per_order, "order_id", "left")
    return joined.groupBy("hour_start").agg(F.count(F.lit(1)).alias("orders"), exact_sum("money").alias("revenue"),
                                            F.coalesce(F.sum("_items"), F.lit(0)).cast("bigint").alias("items"))


def item_order_co_map_job(spark: SparkSession, base: str) -> DataFrame:
    """Orders and items, each mapped by its own function into one record type."""
    orders = read_table(spark, base, "shop_orders").select(
        F.lit("order").alias("kind"), F.col("order_id").alias("ref_id"), "order_id", "time", "money",
        F.lit(None).cast("double").alias("units"))
    items = read_table(spark, base, "shop_items").select(
        F.lit("item").alias("kind"), F.col("item_id").cast("string").alias("ref_id"), "order_id", "time", "money",
        (F.col("amount") * 10).alias("units"))
    return orders.unionByName(items)


def item_value_arithmetic_job(spark: SparkSession, base: str) -> DataFrame:
    """Order number from text, unit price, amount x 10 and the larger of money and amount."""
    items = read_table(spark, base, "shop_items")
    oid = F.col("order_id")
    order_no = F.when(oid.rlike(r"^ORD[0-9]+\z"), F.substring(oid, 4, 1 << 20).try_cast("bigint"))
    unit_price = F.when((F.col("amount") != 0), F.col("money") / F.col("amount"))
    larger = F.when(F.col("money").isNotNull() & F.col("amount").isNotNull(), F.greatest("money", "amount"))
    return items.select("item_id", order_no.alias("order_no"), unit_price.alias("unit_price"),
                        (F.col("amount") * 10).alias("units_x10"), larger.alias("larger"))


SPEND_PER_USER_SQL = """
SELECT user_id,
       unix_millis(window.start) AS window_start,
       unix_millis(window.end) AS window_end,
       CAST(SUM(CAST(money AS DECIMAL(38,12))) AS DOUBLE) AS total,
       COUNT(*) AS orders
FROM orders_stream
GROUP BY user_id, window(timestamp_millis(time), '10 seconds')
"""


def spend_per_user_tumbling_job(spark: SparkSession, base: str) -> DataFrame:
    """Money per user in 10-second tumbling windows, by SQL text over a view of the latest orders."""
    latest_orders(read_table(spark, base, "shop_orders")).createOrReplaceTempView("orders_stream")
    return spark.sql(SPEND_PER_USER_SQL)


# ---------------------------------------------------------------------------------------------
# SQL stating the results above, for DuckDB over the same tables (registered as views)
# ---------------------------------------------------------------------------------------------

ORDER_ITEM_WINDOW_JOIN_SQL = """
SELECT i.item_id, i.seq AS item_seq, i.order_id, i.time AS item_time, i.sku, i.money AS item_money,
       i.time - (i.time % 5000) AS window_start, o.seq AS order_seq, o.time AS order_time, o.money AS order_money
FROM shop_items i LEFT JOIN shop_orders o
  ON i.order_id = o.order_id AND i.time - (i.time % 5000) = o.time - (o.time % 5000)
"""

LATEST_ORDERS_CTE = """
WITH latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY seq DESC) AS rn FROM shop_orders) WHERE rn = 1
)
"""

ORDER_ITEM_JOIN_BACKFILL_SQL = LATEST_ORDERS_CTE + """
, items AS (SELECT DISTINCT * FROM shop_items),
w AS (
  SELECT i.item_id, i.order_id, i.time AS item_time, o.seq AS order_seq, o.time AS order_time, o.money AS order_money
  FROM items i JOIN shop_orders o ON i.order_id = o.order_id AND i.time - (i.time % 5000) = o.time - (o.time % 5000)
)
SELECT *, 'window' AS matched_by FROM w
UNION ALL
SELECT i.item_id, i.order_id, i.time, l.seq, l.time, l.money, CASE WHEN l.seq IS NOT NULL THEN 'lookup' END
FROM items i LEFT JOIN latest l ON i.order_id = l.order_id
WHERE i.item_id NOT IN (SELECT item_id FROM w)
"""

ORDERS_LATEST_UPSERT_SQL = LATEST_ORDERS_CTE + "SELECT order_id, user_id, time, money, seq FROM latest"

ORDER_REVENUE_HOURLY_SQL = LATEST_ORDERS_CTE + """
, it AS (SELECT DISTINCT order_id, item_id FROM shop_items WHERE order_id IS NOT NULL),
per_hour AS (SELECT time - (time % 3600000) AS hour_start, count(*) AS orders,
                    CAST(sum(CAST(money AS DECIMAL(38,12))) AS DOUBLE) AS revenue FROM latest GROUP BY 1),
items_hour AS (SELECT l.time - (l.time % 3600000) AS hour_start, count(DISTINCT it.item_id) AS items
               FROM latest l JOIN it ON l.order_id = it.order_id GROUP BY 1)
SELECT p.hour_start, p.orders, p.revenue, coalesce(i.items, 0) AS items
FROM per_hour p LEFT JOIN items_hour i USING (hour_start)
"""

ITEM_ORDER_CO_MAP_SQL = """
SELECT 'order' AS kind, order_id AS ref_id, order_id, time, money, CAST(NULL AS DOUBLE) AS units FROM shop_orders
UNION ALL
SELECT 'item', CAST(item_id AS VARCHAR), order_id, time, money, amount * 10 FROM shop_items
"""

ITEM_VALUE_ARITHMETIC_SQL = """
SELECT item_id,
       CASE WHEN regexp_full_match(order_id, 'ORD[0-9]+') THEN TRY_CAST(substr(order_id, 4) AS BIGINT) END AS order_no,
       CASE WHEN amount <> 0 THEN money / amount END AS unit_price, amount * 10 AS units_x10,
       CASE WHEN money IS NOT NULL AND amount IS NOT NULL THEN greatest(money, amount) END AS larger
FROM shop_items
"""

SPEND_PER_USER_TUMBLING_SQL = LATEST_ORDERS_CTE + """
SELECT user_id, time - (time % 10000) AS window_start, time - (time % 10000) + 10000 AS window_end,
       CAST(sum(CAST(money AS DECIMAL(38,12))) AS DOUBLE) AS total, count(*) AS orders
FROM latest GROUP BY ALL
"""
