"""Jobs over the app-event topic: parsing, top products, startup counts, ETL and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.times import window_start
from eventide.operators.lateness import broker_second, with_watermark_before
from eventide.operators.parse import parse_app_events, rejected_app_events
from eventide.operators.topn import top_n
from eventide.schemas import APP_EVENT_COLUMNS
from eventide.sources.tables import read_table, spread
from eventide.sources.topic import ARRIVAL_ORDER


def app_records(spark: SparkSession, base: str) -> DataFrame:
    """Raw topic records of ``base``/app_log, spread over all cores when stored in few splits."""
    return spread(read_table(spark, base, "app_log"), ["topic", "partition", "offset"])


def app_events(spark: SparkSession, base: str) -> DataFrame:
    """Parsed, de-duplicated app events (with broker ``timestamp``) from ``base``/app_log."""
    return parse_app_events(app_records(spark, base))


def parse_app_events_job(spark: SparkSession, base: str) -> DataFrame:
    """Typed event table: one row per distinct record whose value is valid event JSON."""
    return app_events(spark, base).select(*APP_EVENT_COLUMNS)


def dead_letter_job(spark: SparkSession, base: str) -> DataFrame:
    """Distinct records whose value does not parse, with the reason and the raw text."""
    return rejected_app_events(app_records(spark, base))


def top_products(events: DataFrame, size_ms: int = 300_000, slide_ms: int = 60_000, delay_ms: int = 20_000,
                 n: int = 3, excluded_event: str = "startup") -> DataFrame:
    """The ``n`` most frequent products per (event, category, sliding window).

    The watermark trails the largest event time seen by ``delay_ms`` and is fed by every
    parsed record (startups too). A row is not counted in a window that had closed before it
    arrived. Ties on count go to the smaller product name.
    """
    marked = with_watermark_before(events.select("time", "event", "category", "product", *ARRIVAL_ORDER),
                                   "time", ARRIVAL_ORDER, broker_second(), delay_ms)
    rows = marked.filter((F.col("event") != excluded_event) & F.col("category").isNotNull()
                         & F.col("product").isNotNull())
    # Rows are counted per slide and first window still open to them, then the counts are copied to
    # the windows: a window is open if it ends after the row's time and after the watermark.
    newest = window_start(F.col("time"), slide_ms)
    oldest = window_start(F.greatest(F.col("time"), F.col("watermark") + 1) - size_ms, slide_ms) + slide_ms
    counts = (rows.select("event", "category", "product", oldest.alias("oldest"), newest.alias("newest")).where("oldest <= newest")
              .groupBy("event", "category", "product", "oldest", "newest").count()
              .withColumn("window_start", F.explode(F.sequence("oldest", "newest", F.lit(slide_ms).cast("bigint"))))
              .groupBy("event", "category", "window_start", "product").agg(F.sum("count").alias("count"))
              .withColumn("window_end", F.col("window_start") + size_ms))
    ranked = top_n(counts, ["event", "category", "window_start"], [F.col("count").desc(), F.col("product")], n)
    return ranked.select("event", "category", "window_start", "window_end", F.col("rank").cast("int"),
                         "product", "count")


def top_products_job(spark: SparkSession, base: str) -> DataFrame:
    """Flagship: top three products per event, category and 5-minute window sliding by 1 minute."""
    from eventide.session import materialize
    events = app_events(spark, base).select("time", "event", "category", "product", *ARRIVAL_ORDER)
    return top_products(materialize(events))


# ---------------------------------------------------------------------------------------------
# Startup counts ("user counts" count startup events, not distinct users)
# ---------------------------------------------------------------------------------------------

def startups(events: DataFrame, name: str = "startup") -> DataFrame:
    """Startup events, compared case-sensitively ('STARTUP' is not a startup)."""
    return events.filter(F.col("event") == name)


def hash_rows(df: DataFrame, hash_name: str, field_parts: list[str]) -> DataFrame:
    """Add ``hash``, ``field`` (parts joined by '_', a null part written 'null') and ``value``
    (the count as decimal text), the rows a key-value hash sink stores."""
    field = F.concat_ws("_", *[F.coalesce(F.col(c).cast("string"), F.lit("null")) for c in field_parts])
    return df.select("*", F.lit(hash_name).alias("hash"), field.alias("field"),
                     F.col("count").cast("string").alias("value"))


def startup_counts_by_os(events: DataFrame, hash_name: str = "os-user-cnt:20301002") -> DataFrame:
    """Startups per (os, nu), as (os, nu, count, hash, field, value)."""
    counts = startups(events).groupBy("os", "nu").count()
    return hash_rows(counts, hash_name, ["os", "nu"])


def startup_counts_total(events: DataFrame) -> DataFrame:
    """Startups per nu over the whole input."""
    return startups(events).groupBy("nu").count()


def startup_counts_by_province(events: DataFrame, ranges: DataFrame,
                               hash_name: str = "province-user-cnt:20301002") -> DataFrame:
    """Startups per (province from the IP lookup, nu), as hash rows."""
    from eventide.operators.geo import enrich_geo
    located = enrich_geo(startups(events).select("ip", "nu"), ranges)
    counts = located.groupBy("province", "nu").count()
    return hash_rows(counts, hash_name, ["province", "nu"])


def startup_counts_by_os_job(spark: SparkSession, base: str, store=None) -> DataFrame:
    """Startups per OS and new-device flag; written to ``store`` (a hash sink) when given."""
    out = startup_counts_by_os(app_events(spark, base).select("event", "os", "nu"))
    if store is not None:
        store.write(out.select("hash", "field", "value"))
    return out


def startup_counts_total_job(spark: SparkSession, base: str) -> DataFrame:
    """Startups per new-device flag."""
    return startup_counts_total(app_events(spark, base).select("event", "nu"))


def startup_counts_by_province_job(spark: SparkSession, base: str, store=None) -> DataFrame:
    """Startups per province (IP lookup) and new-device flag; written to ``store`` when given."""
    out = startup_counts_by_province(app_events(spark, base).select("event", "ip", "nu"),
                                     read_table(spark, base, "ip_ranges"))
    if store is not None:
        store.write(out.select("hash", "field", "value"))
    return out


# ---------------------------------------------------------------------------------------------
# Geo enrichment
# ---------------------------------------------------------------------------------------------

def geo_enrich_events_job(spark: SparkSession, base: str) -> DataFrame:
    """Every event with province and city from its IP, '-' when unknown."""
    from eventide.operators.geo import enrich_geo
    events = app_events(spark, base).select("record_id", "ip")
    return enrich_geo(events, read_table(spark, base, "ip_ranges")).select("record_id", "ip", "province", "city")


def ip_region_sql_function_job(spark: SparkSession, base: str) -> DataFrame:
    """Distinct event IPs mapped to 'province-city' by the SQL function ``ip_parser``."""
    from eventide.operators.udfs import register_ip_parser
    register_ip_parser(spark, read_table(spark, base, "ip_ranges"))
    app_events(spark, base).select("ip").filter(F.col("ip").isNotNull()).distinct() \
        .createOrReplaceTempView("event_ips")
    return spark.sql("SELECT ip, ip_parser(ip) AS region FROM event_ips")


# ---------------------------------------------------------------------------------------------
# ETL into the fact table
# ---------------------------------------------------------------------------------------------

ETL_COLUMNS = ["id", "device", "device_type", "os", "event", "net", "channel", "uid", "nu", "ip", "time",
               "version", "province", "city", "day", "hour", "loaded_at_ms"]


def etl_rows(events: DataFrame, tz: str = "UTC", excluded_event: str = "startup") -> DataFrame:
    """Fact rows: non-startup events (a null event is kept) with day and hour from ``time``
    read as epoch ms, and the load time in epoch ms."""
    from eventide.functions.times import day_text, hour_text
    kept = events.filter(~F.col("event").eqNullSafe(F.lit(excluded_event)))
    return kept.select(
        F.col("record_id").alias("id"), "device", "device_type", "os", "event", "net", "channel", "uid", "nu",
        "ip", "time", "version", "province", "city", day_text(F.col("time"), tz).alias("day"),
        hour_text(F.col("time"), tz).alias("hour"), F.unix_millis(F.current_timestamp()).alias("loaded_at_ms"))


def app_event_etl_job(spark: SparkSession, base: str) -> DataFrame:
    """The 17-column fact table of the event ETL."""
    return etl_rows(app_events(spark, base))


def etl_row_counters_job(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """Counters gathered while the ETL writes its fact table and its quarantine.

    ``output`` is the folder receiving ``facts/`` (partitioned by day) and ``rejected/``;
    a fresh folder under the shared folder is used when not given.
    """
    from eventide.session import new_work_dir
    from eventide.streaming.etl import run_etl_batch
    counts = run_etl_batch(app_records(spark, base), output or new_work_dir(spark, "etl"))
    return spark.createDataFrame([counts], "read bigint, parsed bigint, rejected bigint, written bigint")


# ---------------------------------------------------------------------------------------------
# First sight of devices
# ---------------------------------------------------------------------------------------------

def first_seen_devices(startup_events: DataFrame) -> DataFrame:
    """Startups with nu and nu2 set to 1 on the first row of each (device type, device)."""
    from eventide.operators.first_seen import mark_first_seen
    rows = startup_events.select("record_id", "device_type", "device", "nu", "nu2", *ARRIVAL_ORDER)
    marked = mark_first_seen(rows, ("device_type", "device"), ARRIVAL_ORDER, "record_id")
    return marked.select("record_id", "device_type", "device", F.col("nu").alias("nu_sent"),
                         F.col("nu2").alias("nu2_sent"),
                         F.when(F.col("_first"), F.lit(1)).otherwise(F.col("nu")).alias("nu"),
                         F.when(F.col("_first"), F.lit(1)).otherwise(F.col("nu2")).alias("nu2"),
                         "_first")


def startup_rows(spark: SparkSession, base: str) -> DataFrame:
    """Startup events with the columns the first-sight jobs use, written once."""
    from eventide.session import materialize
    return materialize(startups(app_events(spark, base)).select(
        "record_id", "device_type", "device", "nu", "nu2", "channel", "time", *ARRIVAL_ORDER))


def first_seen_devices_job(spark: SparkSession, base: str) -> DataFrame:
    """Exact first sights of devices within their device type."""
    return first_seen_devices(startup_rows(spark, base)).drop("_first")


def first_seen_devices_bloom_job(spark: SparkSession, base: str) -> DataFrame:
    """First sights judged by a Bloom filter per device type (100,000 devices at 3%)."""
    from eventide.operators.first_seen import mark_first_seen_bloom
    rows = startup_rows(spark, base).select("record_id", "device_type", "device", "nu", *ARRIVAL_ORDER)
    marked = mark_first_seen_bloom(rows, "device_type", "device", ARRIVAL_ORDER, "record_id")
    return marked.select("record_id", "device_type", "device", "flag_new",
                         F.when(F.col("flag_new"), F.lit(1)).otherwise(F.col("nu")).alias("nu"))


def daily_new_devices_by_channel_job(spark: SparkSession, base: str) -> DataFrame:
    """New devices (first sight within device type) per day and channel."""
    from eventide.functions.times import day_text
    from eventide.operators.first_seen import first_sights
    firsts = first_sights(startups(app_events(spark, base)), ["device_type", "device"], ARRIVAL_ORDER, ["channel", "time"])
    return (firsts.groupBy(day_text(F.col("time")).alias("day"), "channel")
            .agg(F.count(F.lit(1)).alias("new_devices")))


def first_two_events_per_device_job(spark: SparkSession, base: str, n: int = 2) -> DataFrame:
    """The first ``n`` events of every device in arrival order."""
    events = app_events(spark, base).filter(F.col("device").isNotNull())
    ranked = top_n(events.select("device", "record_id", "event", "time", *ARRIVAL_ORDER), ["device"],
                   [F.col(c) for c in ARRIVAL_ORDER], n)
    return ranked.select("device", F.col("rank").cast("int"), "record_id", "event", "time")


# ---------------------------------------------------------------------------------------------
# Aggregates and reports
# ---------------------------------------------------------------------------------------------

def counted_products(events: DataFrame, excluded_event: str = "startup") -> DataFrame:
    """Non-startup events with event, category and product all present."""
    return events.filter((F.col("event") != excluded_event) & F.col("category").isNotNull()
                         & F.col("product").isNotNull())


def custom_count_aggregate_job(spark: SparkSession, base: str) -> DataFrame:
    """Products per event and category counted by a user-defined mergeable aggregate."""
    from eventide.operators.udfs import COUNT_AGGREGATE, aggregate_by
    rows = counted_products(app_events(spark, base)).select("event", "category", "product")
    return aggregate_by(rows, ["event", "category", "product"], COUNT_AGGREGATE, "count")


def event_time_parts(events: DataFrame, tz: str = "UTC") -> DataFrame:
    """Day, hour, 5-second window start as text, and whole seconds of each event time."""
    from eventide.functions.times import datetime_text, day_text, hour_text, window_start
    t = F.col("time")
    return events.select("record_id", day_text(t, tz).alias("day"), hour_text(t, tz).alias("hour"),
                         datetime_text(window_start(t, 5000), tz).alias("window_text"),
                         F.floor(t / 1000).cast("bigint").alias("time_s"))


def event_time_parts_job(spark: SparkSession, base: str) -> DataFrame:
    return event_time_parts(app_events(spark, base).select("record_id", "time"))


def hourly_active_devices_approx_job(spark: SparkSession, base: str, rsd: float = 0.02) -> DataFrame:
    """Distinct devices per UTC hour and device type by HyperLogLog++ (bounded memory per group)."""
    from eventide.functions.times import window_start
    min_ms = 978_307_200_000  # 2001-01-01T00:00:00Z: earlier times are not epoch milliseconds
    rows = app_events(spark, base).filter(F.col("device").isNotNull() & F.col("device_type").isNotNull()
                                          & (F.col("time") >= min_ms))
    return (rows.groupBy(window_start(F.col("time"), 3_600_000).alias("hour_start"), "device_type")
            .agg(F.approx_count_distinct("device", rsd).alias("devices"), F.count(F.lit(1)).alias("events")))


def province_hourly_event_counts_job(spark: SparkSession, base: str) -> DataFrame:
    """Events per day, hour, province (IP lookup) and event type."""
    from eventide.functions.times import day_text, hour_text
    from eventide.operators.geo import enrich_geo
    located = enrich_geo(app_events(spark, base).select("ip", "time", "event"), read_table(spark, base, "ip_ranges"))
    return (located.groupBy(day_text(F.col("time")).alias("day"), hour_text(F.col("time")).alias("hour"),
                            "province", "event").count())


def product_funnel_daily_job(spark: SparkSession, base: str) -> DataFrame:
    """Browses, clicks, cart adds and orders per day and product, with orders / browses."""
    from eventide.functions.times import day_text
    steps = ["browse", "click", "cart", "order"]
    rows = app_events(spark, base).filter(F.col("category").isNotNull() & F.col("product").isNotNull()
                                          & F.col("event").isin(steps))
    counts = rows.groupBy(day_text(F.col("time")).alias("day"), "category", "product").agg(
        *[F.count(F.when(F.col("event") == s, 1)).alias(s + "s") for s in steps])
    return counts.withColumn("conversion", F.when(F.col("browses") > 0,
                                                  F.col("orders").cast("double") / F.col("browses")))


def event_lateness_report_job(spark: SparkSession, base: str, late_ms: int = 60_000) -> DataFrame:
    """Per topic partition: records, records more than a minute behind broker time, records
    ahead of it, and the largest lag."""
    rows = app_events(spark, base).filter(F.col("time") > 0)
    lag = (F.unix_millis(F.col("timestamp")) - F.col("time")).alias("lag")
    return (rows.select("topic", "partition", lag).groupBy("topic", "partition")
            .agg(F.count(F.lit(1)).alias("records"), F.count(F.when(F.col("lag") > late_ms, 1)).alias("late_records"),
                 F.count(F.when(F.col("lag") < 0, 1)).alias("ahead_records"), F.max("lag").alias("max_lag_ms")))


def redelivered_record_report_job(spark: SparkSession, base: str) -> DataFrame:
    """Per topic partition: rows, distinct offsets and how many were delivered more than once."""
    per_offset = (read_table(spark, base, "app_log").groupBy("topic", "partition", "offset")
                  .agg(F.count(F.lit(1)).alias("n")))
    return (per_offset.groupBy("topic", "partition")
            .agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("records"),
                 (F.sum("n") - F.count(F.lit(1))).alias("repeated_rows"),
                 F.count(F.when(F.col("n") > 1, 1)).alias("repeated_records")))


def union_event_streams_job(spark: SparkSession, base: str, live: str = "app-events",
                            backfill: str = "app-events-backfill") -> DataFrame:
    """Bag union of the live and backfill topics as (record_id, topic, value text)."""
    from eventide.sources.topic import with_text
    records = read_table(spark, base, "app_log")

    def side(topic: str) -> DataFrame:
        return with_text(records.filter(F.col("topic") == topic)).select(
            "record_id", "topic", F.col("text").alias("value"))

    return side(live).unionByName(side(backfill))


def app_event_dedup_job(spark: SparkSession, base: str) -> DataFrame:
    """Each topic record once, value decoded, parseable or not (the batch form of the
    de-duplicating stream)."""
    from eventide.operators.dedup import distinct_records
    return distinct_records(read_table(spark, base, "app_log"))


# ---------------------------------------------------------------------------------------------
# Event-time and processing-time windows
# ---------------------------------------------------------------------------------------------

def windowed_event_counts(events: DataFrame, size_ms: int = 5000, delay_ms: int = 0) -> DataFrame:
    """Events with a non-null type, with their tumbling window, the watermark before them
    (shared by all keys) and ``late``."""
    from eventide.operators.lateness import is_late
    from eventide.operators.windows import assign_tumbling
    rows = events.filter(F.col("event").isNotNull()).select("record_id", "event", "time", *ARRIVAL_ORDER)
    marked = with_watermark_before(rows, "time", ARRIVAL_ORDER, broker_second(), delay_ms)
    windowed = assign_tumbling(marked, "time", size_ms)
    return windowed.withColumn("late", is_late(F.col("window_end"), F.col("watermark")))


def _events_for_windows(spark: SparkSession, base: str) -> DataFrame:
    from eventide.session import materialize
    return materialize(app_events(spark, base).filter(F.col("event").isNotNull())
                       .select("record_id", "event", "time", *ARRIVAL_ORDER))


def app_event_window_counts_job(spark: SparkSession, base: str) -> DataFrame:
    """On-time events per type in 5-second event-time windows (late rows go to the side output)."""
    from eventide.functions.times import datetime_text
    rows = windowed_event_counts(_events_for_windows(spark, base)).filter(~F.col("late"))
    counts = rows.groupBy("window_start", "window_end", "event").count()
    return counts.select("window_start", "window_end", datetime_text(F.col("window_start")).alias("window_start_text"),
                         datetime_text(F.col("window_end")).alias("window_end_text"), "event", "count")


def late_events_side_output_job(spark: SparkSession, base: str) -> DataFrame:
    """The events that arrived after their 5-second window closed, with the watermark then."""
    rows = windowed_event_counts(_events_for_windows(spark, base)).filter(F.col("late"))
    return rows.select("record_id", "event", "time", "window_start", "watermark")


def ingest_time_window_counts_job(spark: SparkSession, base: str, size_ms: int = 5000) -> DataFrame:
    """Events per type in 5-second windows of the processing clock, injected as broker time."""
    from eventide.functions.times import window_start
    rows = app_events(spark, base).filter(F.col("event").isNotNull())
    clock = F.floor(F.unix_micros(F.col("timestamp")) / 1000).cast("bigint")
    counted = rows.select(window_start(clock, size_ms).alias("window_start"), "event").groupBy(
        "window_start", "event").count()
    return counted.select("window_start", (F.col("window_start") + size_ms).alias("window_end"), "event", "count")


def session_windows_per_device_job(spark: SparkSession, base: str, gap_ms: int = 1_800_000) -> DataFrame:
    """Sessions per device closed by 30 minutes of inactivity."""
    from eventide.operators.windows import sessions
    rows = app_events(spark, base).filter(F.col("device").isNotNull()).select("device", "time", "event")
    return sessions(rows, "device", "time", gap_ms,
                    [("startups", F.count(F.when(F.col("event") == "startup", 1)))]).select(
        "device", "session_start", "session_end", "events", "startups")


# ---------------------------------------------------------------------------------------------
# SQL stating the results above, for DuckDB over the same tables (registered as views)
# ---------------------------------------------------------------------------------------------

# Distinct records, decoded, with the validity rules of the event parser.
APP_EVENTS_CTE = r"""
WITH rec AS (
  SELECT DISTINCT topic, "partition", "offset", "timestamp", decode(value) AS txt FROM app_log
), chk AS (
  SELECT *, CASE WHEN txt IS NOT NULL AND json_valid(txt) THEN json_type(txt) END = 'OBJECT' AS is_obj FROM rec
), typed AS (
  SELECT *,
    CASE WHEN is_obj THEN json_type(txt, '$.nu') END AS t_nu,
    CASE WHEN is_obj THEN json_type(txt, '$.nu2') END AS t_nu2,
    CASE WHEN is_obj THEN json_type(txt, '$.time') END AS t_time,
    CASE WHEN is_obj THEN json_extract_string(txt, '$.nu') END AS s_nu,
    CASE WHEN is_obj THEN json_extract_string(txt, '$.nu2') END AS s_nu2,
    CASE WHEN is_obj THEN json_extract_string(txt, '$.time') END AS s_time
  FROM chk
), judged AS (
  SELECT *,
    CASE WHEN NOT coalesce(is_obj, false) THEN 'not_json'
         WHEN NOT ((t_nu IS NULL OR t_nu IN ('NULL', 'UBIGINT', 'BIGINT') OR (t_nu = 'VARCHAR' AND regexp_full_match(s_nu, '-?[0-9]+')))
               AND (t_nu2 IS NULL OR t_nu2 IN ('NULL', 'UBIGINT', 'BIGINT') OR (t_nu2 = 'VARCHAR' AND regexp_full_match(s_nu2, '-?[0-9]+')))
               AND (t_time IS NULL OR t_time IN ('NULL', 'UBIGINT', 'BIGINT') OR (t_time = 'VARCHAR' AND regexp_full_match(s_time, '-?[0-9]+'))))
           THEN 'bad_field' END AS reason
  FROM typed
), events AS (
  SELECT topic || '_' || CAST("partition" AS VARCHAR) || '_' || CAST("offset" AS VARCHAR) AS record_id,
    topic, "partition", "offset", "timestamp",
    json_extract_string(txt, '$.device') AS device, json_extract_string(txt, '$.deviceType') AS device_type,
    json_extract_string(txt, '$.os') AS os, json_extract_string(txt, '$.event') AS event,
    json_extract_string(txt, '$.net') AS net, json_extract_string(txt, '$.channel') AS channel,
    json_extract_string(txt, '$.uid') AS uid,
    CAST(coalesce(CAST(s_nu AS BIGINT), 0) AS INTEGER) AS nu, CAST(coalesce(CAST(s_nu2 AS BIGINT), 0) AS INTEGER) AS nu2,
    json_extract_string(txt, '$.ip') AS ip, coalesce(CAST(s_time AS BIGINT), 0) AS time,
    json_extract_string(txt, '$.version') AS version, json_extract_string(txt, '$.province') AS province,
    json_extract_string(txt, '$.city') AS city, json_extract_string(txt, '$.product.category') AS category,
    json_extract_string(txt, '$.product.name') AS product
  FROM judged WHERE reason IS NULL
)
"""

PARSE_APP_EVENTS_SQL = APP_EVENTS_CTE + """
SELECT record_id, topic, "partition", "offset", device, device_type, os, event, net, channel, uid, nu, nu2, ip,
       time, version, province, city, category, product FROM events
"""

DEAD_LETTER_SQL = APP_EVENTS_CTE + """
SELECT topic || '_' || CAST("partition" AS VARCHAR) || '_' || CAST("offset" AS VARCHAR) AS record_id,
       topic, "partition", "offset", reason, txt AS raw
FROM judged WHERE reason IS NOT NULL
"""

TOP_PRODUCTS_SQL = APP_EVENTS_CTE + """
, marked AS (
  SELECT *, max(time) OVER (ORDER BY "timestamp", topic, "partition", "offset"
                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 20000 AS wm
  FROM events
), win AS (
  SELECT m.event, m.category, m.product, (m.time - ((m.time % 60000) + 60000) % 60000) - i * 60000 AS window_start, m.wm
  FROM marked m, range(0, 5) r(i)
  WHERE m.event <> 'startup' AND m.category IS NOT NULL AND m.product IS NOT NULL
), counted AS (
  SELECT event, category, window_start, window_start + 300000 AS window_end, product, count(*) AS count
  FROM win WHERE NOT coalesce(window_start + 300000 - 1 <= wm, false)
  GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY event, category, window_start ORDER BY count DESC, product) AS rank
  FROM counted
)
SELECT event, category, window_start, window_end, CAST(rank AS INTEGER) AS rank, product, count FROM ranked WHERE rank <= 3
"""

STARTUP_COUNTS_BY_OS_SQL = APP_EVENTS_CTE + """
SELECT os, nu, count(*) AS count, 'os-user-cnt:20301002' AS hash,
       coalesce(os, 'null') || '_' || CAST(nu AS VARCHAR) AS field, CAST(count(*) AS VARCHAR) AS value
FROM events WHERE event = 'startup' GROUP BY os, nu
"""

STARTUP_COUNTS_TOTAL_SQL = APP_EVENTS_CTE + """
SELECT nu, count(*) AS count FROM events WHERE event = 'startup' GROUP BY nu
"""

def geo_cte(source: str = "events") -> str:
    """IPv4 validity and the range lookup as CTEs ``ipnum`` and ``located`` over ``source``."""
    return r"""
, ipnum AS (
  SELECT *, CASE WHEN regexp_full_match(ip, '[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}')
                  AND CAST(split_part(ip, '.', 1) AS INTEGER) <= 255 AND CAST(split_part(ip, '.', 2) AS INTEGER) <= 255
                  AND CAST(split_part(ip, '.', 3) AS INTEGER) <= 255 AND CAST(split_part(ip, '.', 4) AS INTEGER) <= 255
            THEN CAST(string_split(ip, '.')[1] AS BIGINT) * 16777216 + CAST(string_split(ip, '.')[2] AS BIGINT) * 65536
               + CAST(string_split(ip, '.')[3] AS BIGINT) * 256 + CAST(string_split(ip, '.')[4] AS BIGINT) END AS n
  FROM """ + source + r"""
), located AS (
  SELECT i.* EXCLUDE (province, city), coalesce(r.province, '-') AS province,
         CASE WHEN r.range_id IS NULL THEN '-' ELSE coalesce(r.city, '-') END AS city
  FROM ipnum i LEFT JOIN ip_ranges r ON i.n BETWEEN r.start_ip AND r.end_ip
)
"""


GEO_CTE = geo_cte()

STARTUP_COUNTS_BY_PROVINCE_SQL = APP_EVENTS_CTE + GEO_CTE + """
SELECT province, nu, count(*) AS count, 'province-user-cnt:20301002' AS hash,
       province || '_' || CAST(nu AS VARCHAR) AS field, CAST(count(*) AS VARCHAR) AS value
FROM located WHERE event = 'startup' GROUP BY province, nu
"""

GEO_ENRICH_EVENTS_SQL = APP_EVENTS_CTE + GEO_CTE + """
SELECT record_id, ip, province, city FROM located
"""

IP_REGION_SQL = APP_EVENTS_CTE + GEO_CTE + """
SELECT DISTINCT ip, CASE WHEN province = '-' THEN '-' ELSE province || '-' || city END AS region
FROM located WHERE ip IS NOT NULL
"""

APP_EVENT_ETL_SQL = APP_EVENTS_CTE + """
SELECT record_id AS id, device, device_type, os, event, net, channel, uid, nu, ip, time, version, province, city,
       strftime(make_timestamp(time * 1000), '%Y%m%d') AS day, strftime(make_timestamp(time * 1000), '%H') AS hour
FROM events WHERE event IS DISTINCT FROM 'startup'
"""

FIRST_SEEN_DEVICES_SQL = APP_EVENTS_CTE + """
, s AS (
  SELECT *, CASE WHEN device IS NOT NULL AND device_type IS NOT NULL THEN
              row_number() OVER (PARTITION BY device_type, device ORDER BY "timestamp", topic, "partition", "offset") END AS rn
  FROM events WHERE event = 'startup'
)
SELECT record_id, device_type, device, nu AS nu_sent, nu2 AS nu2_sent,
       CASE WHEN rn = 1 THEN 1 ELSE nu END AS nu, CASE WHEN rn = 1 THEN 1 ELSE nu2 END AS nu2
FROM s
"""

FIRST_TWO_EVENTS_SQL = APP_EVENTS_CTE + """
, r AS (SELECT *, row_number() OVER (PARTITION BY device ORDER BY "timestamp", topic, "partition", "offset") AS rank
        FROM events WHERE device IS NOT NULL)
SELECT device, CAST(rank AS INTEGER) AS rank, record_id, event, time FROM r WHERE rank <= 2
"""

CUSTOM_COUNT_SQL = APP_EVENTS_CTE + """
SELECT event, category, product, count(*) AS count FROM events
WHERE event <> 'startup' AND category IS NOT NULL AND product IS NOT NULL GROUP BY ALL
"""

EVENT_TIME_PARTS_SQL = APP_EVENTS_CTE + """
SELECT record_id, strftime(make_timestamp(time * 1000), '%Y%m%d') AS day, strftime(make_timestamp(time * 1000), '%H') AS hour,
       strftime(make_timestamp((time - ((time % 5000) + 5000) % 5000) * 1000), '%Y-%m-%d %H:%M:%S') AS window_text,
       CAST(floor(time / 1000) AS BIGINT) AS time_s
FROM events
"""

DAILY_NEW_DEVICES_SQL = APP_EVENTS_CTE + """
, s AS (
  SELECT *, row_number() OVER (PARTITION BY device_type, device ORDER BY "timestamp", topic, "partition", "offset") AS rn
  FROM events WHERE event = 'startup' AND device IS NOT NULL AND device_type IS NOT NULL
)
SELECT strftime(make_timestamp(time * 1000), '%Y%m%d') AS day, channel, count(*) AS new_devices FROM s WHERE rn = 1 GROUP BY ALL
"""

PROVINCE_HOURLY_SQL = APP_EVENTS_CTE + GEO_CTE + """
SELECT strftime(make_timestamp(time * 1000), '%Y%m%d') AS day, strftime(make_timestamp(time * 1000), '%H') AS hour,
       province, event, count(*) AS count FROM located GROUP BY ALL
"""

PRODUCT_FUNNEL_SQL = APP_EVENTS_CTE + """
SELECT strftime(make_timestamp(time * 1000), '%Y%m%d') AS day, category, product,
       count(*) FILTER (WHERE event = 'browse') AS browses, count(*) FILTER (WHERE event = 'click') AS clicks,
       count(*) FILTER (WHERE event = 'cart') AS carts, count(*) FILTER (WHERE event = 'order') AS orders,
       CASE WHEN count(*) FILTER (WHERE event = 'browse') > 0
            THEN count(*) FILTER (WHERE event = 'order') / count(*) FILTER (WHERE event = 'browse') END AS conversion
FROM events WHERE category IS NOT NULL AND product IS NOT NULL AND event IN ('browse', 'click', 'cart', 'order')
GROUP BY ALL
"""

EVENT_LATENESS_SQL = APP_EVENTS_CTE + """
, l AS (SELECT topic, "partition", epoch_us("timestamp") // 1000 - time AS lag FROM events WHERE time > 0)
SELECT topic, "partition", count(*) AS records, count(*) FILTER (WHERE lag > 60000) AS late_records,
       count(*) FILTER (WHERE lag < 0) AS ahead_records, max(lag) AS max_lag_ms FROM l GROUP BY ALL
"""

REDELIVERED_SQL = """
WITH o AS (SELECT topic, "partition", "offset", count(*) AS n FROM app_log GROUP BY ALL)
SELECT topic, "partition", CAST(sum(n) AS BIGINT) AS rows, count(*) AS records, CAST(sum(n) - count(*) AS BIGINT) AS repeated_rows,
       count(*) FILTER (WHERE n > 1) AS repeated_records FROM o GROUP BY ALL
"""

WINDOW_COUNTS_CTE = """
, m AS (
  SELECT *, max(time) OVER (ORDER BY "timestamp", topic, "partition", "offset"
                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm,
         time - ((time % 5000) + 5000) % 5000 AS window_start
  FROM events WHERE event IS NOT NULL
), c AS (SELECT *, coalesce(window_start + 5000 - 1 <= wm, false) AS late FROM m)
"""

APP_EVENT_WINDOW_COUNTS_SQL = APP_EVENTS_CTE + WINDOW_COUNTS_CTE + """
SELECT window_start, window_start + 5000 AS window_end,
       strftime(make_timestamp(window_start * 1000), '%Y-%m-%d %H:%M:%S') AS window_start_text,
       strftime(make_timestamp((window_start + 5000) * 1000), '%Y-%m-%d %H:%M:%S') AS window_end_text,
       event, count(*) AS count
FROM c WHERE NOT late GROUP BY ALL
"""

LATE_EVENTS_SQL = APP_EVENTS_CTE + WINDOW_COUNTS_CTE + """
SELECT record_id, event, time, window_start, wm AS watermark FROM c WHERE late
"""

INGEST_TIME_WINDOW_SQL = APP_EVENTS_CTE + """
, w AS (SELECT event, epoch_us("timestamp") // 1000 - ((epoch_us("timestamp") // 1000) % 5000) AS window_start FROM events WHERE event IS NOT NULL)
SELECT window_start, window_start + 5000 AS window_end, event, count(*) AS count FROM w GROUP BY ALL
"""

SESSIONS_CTE = APP_EVENTS_CTE + """
, g AS (
  SELECT device, time, event, CASE WHEN time - lag(time) OVER (PARTITION BY device ORDER BY time) <= 1800000
                                   THEN 0 ELSE 1 END AS new_session
  FROM events WHERE device IS NOT NULL
), s AS (SELECT *, sum(new_session) OVER (PARTITION BY device ORDER BY time, new_session DESC
                                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM g)
, sess AS (SELECT device, min(time) AS session_start, max(time) + 1800000 AS session_end, count(*) AS events,
                  count(*) FILTER (WHERE event = 'startup') AS startups FROM s GROUP BY device, sid)
"""

SESSION_WINDOWS_SQL = SESSIONS_CTE + "SELECT device, session_start, session_end, events, startups FROM sess"

UNION_EVENT_STREAMS_SQL = """
SELECT topic || '_' || CAST("partition" AS VARCHAR) || '_' || CAST("offset" AS VARCHAR) AS record_id, topic,
       decode(value) AS value
FROM app_log WHERE topic IN ('app-events', 'app-events-backfill')
"""

APP_EVENT_DEDUP_SQL = """
SELECT DISTINCT topic || '_' || CAST("partition" AS VARCHAR) || '_' || CAST("offset" AS VARCHAR) AS record_id, topic,
       "partition", "offset", decode(value) AS value, "timestamp"
FROM app_log
"""

ETL_ROW_COUNTERS_SQL = APP_EVENTS_CTE + """
SELECT (SELECT count(*) FROM judged) AS read,
       (SELECT count(*) FROM events) AS parsed,
       (SELECT count(*) FROM judged WHERE reason IS NOT NULL) AS rejected,
       (SELECT count(*) FROM events WHERE event IS DISTINCT FROM 'startup') AS written
"""


# ---------------------------------------------------------------------------------------------
# Reports built from the operators above
# ---------------------------------------------------------------------------------------------

def new_devices_by_province_job(spark: SparkSession, base: str) -> DataFrame:
    """New devices (first startup within device type) per UTC day and province from the IP
    lookup ('-' when unknown): where installs come from, independent of the client's flag."""
    from eventide.functions.times import day_text
    from eventide.operators.first_seen import first_sights
    from eventide.operators.geo import enrich_geo
    firsts = first_sights(startups(app_events(spark, base)), ["device_type", "device"], ARRIVAL_ORDER, ["ip", "time"])
    located = enrich_geo(firsts, read_table(spark, base, "ip_ranges"))
    return located.groupBy(day_text(F.col("time")).alias("day"), "province").agg(
        F.count(F.lit(1)).alias("new_devices"))


def session_summary_daily_job(spark: SparkSession, base: str, gap_ms: int = 1_800_000) -> DataFrame:
    """Per UTC day of session start: sessions, distinct devices, mean events per session and
    mean active span (last event minus first) in ms, from 30-minute-gap device sessions."""
    from eventide.functions.times import day_text
    s = session_windows_per_device_job(spark, base, gap_ms)
    return (s.groupBy(day_text(F.col("session_start")).alias("day"))
            .agg(F.count(F.lit(1)).alias("sessions"), F.countDistinct("device").alias("devices"),
                 F.avg("events").alias("avg_events"),
                 F.avg(F.col("session_end") - F.lit(gap_ms) - F.col("session_start")).alias("avg_span_ms")))


NEW_DEVICES_BY_PROVINCE_SQL = APP_EVENTS_CTE + """
, s AS (
  SELECT record_id, row_number() OVER (PARTITION BY device_type, device
                                       ORDER BY "timestamp", topic, "partition", "offset") AS rn
  FROM events WHERE event = 'startup' AND device IS NOT NULL AND device_type IS NOT NULL
), firsts AS (SELECT e.* FROM events e JOIN s USING (record_id) WHERE s.rn = 1)
""" + geo_cte("firsts") + """
SELECT strftime(make_timestamp(time * 1000), '%Y%m%d') AS day, province, count(*) AS new_devices FROM located GROUP BY ALL
"""

SESSION_SUMMARY_DAILY_SQL = SESSIONS_CTE + """
SELECT strftime(make_timestamp(session_start * 1000), '%Y%m%d') AS day, count(*) AS sessions,
       count(DISTINCT device) AS devices, avg(events) AS avg_events,
       avg(session_end - 1800000 - session_start) AS avg_span_ms
FROM sess GROUP BY 1
"""
