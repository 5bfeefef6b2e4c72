"""Explicit schemas. Nothing is inferred from data: every reader is given its StructType."""

from pyspark.sql import types as T

TOPIC_RECORD = T.StructType([
    T.StructField("topic", T.StringType(), False),
    T.StructField("partition", T.IntegerType(), False),
    T.StructField("offset", T.LongType(), False),
    T.StructField("key", T.BinaryType(), True),
    T.StructField("value", T.BinaryType(), True),
    T.StructField("timestamp", T.TimestampType(), False),
])

IP_RANGES = T.StructType([
    T.StructField("range_id", T.LongType(), False),
    T.StructField("start_ip", T.LongType(), False),
    T.StructField("end_ip", T.LongType(), False),
    T.StructField("start_text", T.StringType(), False),
    T.StructField("province", T.StringType(), False),
    T.StructField("city", T.StringType(), True),
])

TRAFFIC_LINES = T.StructType([
    T.StructField("seq", T.LongType(), False),
    T.StructField("line", T.StringType(), False),
])

LOGIN_EVENTS = T.StructType([
    T.StructField("seq", T.LongType(), False),
    T.StructField("user_id", T.StringType(), False),
    T.StructField("ip", T.StringType(), True),
    T.StructField("result", T.StringType(), True),
    T.StructField("time", T.LongType(), False),
])

SHOP_ORDERS = T.StructType([
    T.StructField("order_id", T.StringType(), False),
    T.StructField("user_id", T.StringType(), True),
    T.StructField("time", T.LongType(), False),
    T.StructField("money", T.DoubleType(), True),
    T.StructField("seq", T.LongType(), False),
])

SHOP_ITEMS = T.StructType([
    T.StructField("item_id", T.LongType(), False),
    T.StructField("order_id", T.StringType(), True),
    T.StructField("time", T.LongType(), False),
    T.StructField("sku", T.StringType(), True),
    T.StructField("amount", T.DoubleType(), True),
    T.StructField("money", T.DoubleType(), True),
    T.StructField("seq", T.LongType(), False),
])

ROW_IMAGE = T.MapType(T.StringType(), T.StringType())

DB_CHANGES = T.StructType([
    T.StructField("change_id", T.LongType(), False),
    T.StructField("log_file", T.StringType(), False),
    T.StructField("log_pos", T.LongType(), False),
    T.StructField("schema_name", T.StringType(), False),
    T.StructField("table_name", T.StringType(), False),
    T.StructField("event_type", T.StringType(), False),
    T.StructField("executed_at", T.TimestampType(), False),
    T.StructField("after_rows", T.ArrayType(ROW_IMAGE), False),
    T.StructField("before_rows", T.ArrayType(ROW_IMAGE), True),
])

WORD_LINES = T.StructType([
    T.StructField("line_id", T.LongType(), False),
    T.StructField("path", T.StringType(), False),
    T.StructField("line", T.StringType(), False),
])

FOLLOW_ACTIONS = T.StructType([
    T.StructField("seq", T.LongType(), False),
    T.StructField("user_id", T.StringType(), False),
    T.StructField("target_id", T.StringType(), False),
    T.StructField("action", T.StringType(), True),
    T.StructField("time", T.LongType(), False),
])

TABLES = {
    "app_log": TOPIC_RECORD,
    "ip_ranges": IP_RANGES,
    "traffic_lines": TRAFFIC_LINES,
    "login_events": LOGIN_EVENTS,
    "shop_orders": SHOP_ORDERS,
    "shop_items": SHOP_ITEMS,
    "db_changes": DB_CHANGES,
    "word_lines": WORD_LINES,
    "follow_actions": FOLLOW_ACTIONS,
}

# The JSON payload of an app event. nu, nu2 and time are read as text so that an integer and
# a string holding one are both accepted and anything else can be told apart and rejected. product is text too: an object keeps its JSON, and any
# other value means an event without a product.
APP_EVENT_JSON = T.StructType([
    T.StructField("device", T.StringType()),
    T.StructField("deviceType", T.StringType()),
    T.StructField("os", T.StringType()),
    T.StructField("event", T.StringType()),
    T.StructField("net", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("uid", T.StringType()),
    T.StructField("nu", T.StringType()),
    T.StructField("nu2", T.StringType()),
    T.StructField("ip", T.StringType()),
    T.StructField("time", T.StringType()),
    T.StructField("version", T.StringType()),
    T.StructField("province", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("product", T.StringType()),
    T.StructField("_corrupt", T.StringType()),
])

# Typed fact columns of a parsed app event, in output order.
APP_EVENT_COLUMNS = [
    "record_id", "topic", "partition", "offset", "device", "device_type", "os", "event", "net",
    "channel", "uid", "nu", "nu2", "ip", "time", "version", "province", "city", "category", "product",
]
