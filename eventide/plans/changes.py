"""Jobs over captured database changes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.cdc import distinct_changes, insert_rows_json, table_snapshot
from eventide.operators.ordered import latest_before, split_busy_keys
from eventide.session import materialize
from eventide.sources.tables import read_table

USER_PROFILE_COLUMNS = ["user_id", "user_name", "email_addr", "vip_level", "created_at", "home_city"]
ORDER_COLUMNS = ["order_no", "user_id", "pay_amount", "order_status"]


def cdc_insert_rows_json_job(spark: SparkSession, base: str, table: str = "user_profile") -> DataFrame:
    """Inserted rows of the subscribed table as lowerCamel JSON."""
    return insert_rows_json(read_table(spark, base, "db_changes"), table)


def cdc_table_snapshot_job(spark: SparkSession, base: str) -> DataFrame:
    """The user profile table rebuilt from its change log."""
    return table_snapshot(read_table(spark, base, "db_changes"), "user_profile", "user_id", USER_PROFILE_COLUMNS)


def orders_with_profile(changes: DataFrame, part_width: int = 1 << 16) -> DataFrame:
    """Each order written to ``order_header`` with its buyer's profile as of that moment in the log.

    The profile is the last image that an insert or update of ``user_profile`` left before the order,
    and none after a delete. Orders without a buyer have no profile.
    """
    kinds = F.upper("event_type")
    orders = (F.col("table_name") == "order_header") & (kinds == "INSERT")
    profiles = (F.col("table_name") == "user_profile") & kinds.isin("INSERT", "UPDATE", "DELETE")
    # Copies of a change are alike, so only the changes and fields that count are compared and shuffled.
    fields = F.transform("after_rows", lambda image: F.map_filter(image, lambda name, _: name.isin(*ORDER_COLUMNS, "vip_level", "home_city")))
    needed = changes.where(orders | profiles).select(
        "change_id", "log_file", "log_pos", orders.alias("is_order"), (kinds == "DELETE").alias("deleted"), fields.alias("images"))
    images = distinct_changes(needed).select("*", F.posexplode("images").alias("at", "image")).where("image is not null")
    order = ["log_file", "log_pos", "change_id", "at"]
    image = F.col("image")
    profile = F.struct(*order, "deleted", image["vip_level"].alias("vip_level"), image["home_city"].alias("home_city"))
    rows = images.select(*order, "is_order", image["user_id"].alias("user_id"), F.when(F.col("is_order"), image).alias("image"),
                         F.when(~F.col("is_order"), profile).alias("profile")).where("is_order or user_id is not null")

    def known(rows: DataFrame, **parts: Column) -> DataFrame:
        return latest_before(rows, ["user_id"], [F.col(c) for c in order], F.col("profile"), "stood", **parts).where("is_order")

    # Orders without a buyer are a key of their own, in which there are no profiles.
    ordinary, busy = split_busy_keys(materialize(rows), ["user_id"])
    stood = F.when(~F.col("stood.deleted"), F.col("stood"))
    return known(ordinary).union(known(busy, part=F.floor(F.col("log_pos") / part_width), section=F.col("log_file"))).select(
        "change_id", (F.col("at") + 1).cast("int").alias("row_no"), *[image[c].alias(c) for c in ORDER_COLUMNS],
        stood["vip_level"].alias("vip_level"), stood["home_city"].alias("home_city"), stood["change_id"].alias("profile_change_id"))


def orders_with_profile_job(spark: SparkSession, base: str) -> DataFrame:
    """New orders with the buyer's profile as it stood when each order was written."""
    return orders_with_profile(read_table(spark, base, "db_changes"))


# SQL stating the orders with their profiles: every earlier image of the buyer is compared.
ORDERS_WITH_PROFILE_SQL = """
WITH ev AS (SELECT DISTINCT ON (change_id) *, upper(event_type) AS op FROM db_changes),
img AS (
  SELECT change_id, log_file, log_pos, table_name, op, i AS pos, after_rows[i] AS m FROM ev, range(1, len(after_rows) + 1) r(i)
), p AS (SELECT *, m['user_id'] AS uid FROM img WHERE table_name = 'user_profile' AND op IN ('INSERT', 'UPDATE', 'DELETE')),
o AS (SELECT *, m['user_id'] AS uid FROM img WHERE table_name = 'order_header' AND op = 'INSERT' AND m IS NOT NULL),
j AS (
  SELECT o.change_id, o.pos, o.m, p.op, p.m AS pm, p.change_id AS pc,
         row_number() OVER (PARTITION BY o.change_id, o.pos
                            ORDER BY p.log_file DESC NULLS LAST, p.log_pos DESC, p.change_id DESC, p.pos DESC) AS rn
  FROM o LEFT JOIN p ON o.uid = p.uid AND (p.log_file, p.log_pos, p.change_id) < (o.log_file, o.log_pos, o.change_id)
)
SELECT change_id, CAST(pos AS INTEGER) AS row_no, m['order_no'] AS order_no, m['user_id'] AS user_id, m['pay_amount'] AS pay_amount,
       m['order_status'] AS order_status, CASE WHEN op <> 'DELETE' THEN pm['vip_level'] END AS vip_level,
       CASE WHEN op <> 'DELETE' THEN pm['home_city'] END AS home_city, CASE WHEN op <> 'DELETE' THEN pc END AS profile_change_id
FROM j WHERE rn = 1
"""

# SQL stating the snapshot, for DuckDB over the same table (registered as a view).
CDC_TABLE_SNAPSHOT_SQL = """
WITH ev AS (SELECT DISTINCT ON (change_id) * FROM db_changes),
img AS (
  SELECT log_file, log_pos, upper(event_type) AS op, i AS pos, after_rows[i] AS m
  FROM ev, range(1, len(after_rows) + 1) r(i)
  WHERE table_name = 'user_profile' AND upper(event_type) IN ('INSERT', 'UPDATE', 'DELETE')
), k AS (
  SELECT *, m['user_id'] AS user_id,
         row_number() OVER (PARTITION BY m['user_id'] ORDER BY log_file DESC, log_pos DESC, pos DESC) AS rn
  FROM img WHERE m['user_id'] IS NOT NULL
)
SELECT user_id, m['user_name'] AS user_name, m['email_addr'] AS email_addr, m['vip_level'] AS vip_level,
       m['created_at'] AS created_at, m['home_city'] AS home_city
FROM k WHERE rn = 1 AND op <> 'DELETE'
"""

# SQL stating the inserted-row JSON (keys lowerCamel, sorted by code point, values as strings or null).
CDC_INSERT_ROWS_JSON_SQL = r"""
WITH ev AS (SELECT DISTINCT ON (change_id) * FROM db_changes),
img AS (
  SELECT change_id, table_name, i AS row_no, after_rows[i] AS m
  FROM ev, range(1, len(after_rows) + 1) r(i)
  WHERE table_name = 'user_profile' AND upper(event_type) = 'INSERT'
), kv AS (
  SELECT change_id, table_name, row_no, unnest(map_keys(m)) AS k, unnest(map_values(m)) AS v FROM img
), camel AS (
  SELECT *, lower(split_part(k, '_', 1))
            || coalesce(array_to_string(list_transform(string_split(k, '_')[2:],
                                                       lambda p: upper(p[1:1]) || lower(p[2:])), ''), '') AS ck
  FROM kv
)
SELECT change_id, CAST(row_no AS INTEGER) AS row_no, table_name,
       '{' || string_agg(to_json(ck) || ':' || coalesce(to_json(v), 'null'), ',' ORDER BY ck) || '}' AS json
FROM camel GROUP BY ALL
"""
