"""Streams equal their batch forms: inputs are replayed as several files, one per micro-batch."""

import os
import tempfile
import time

from pyspark.sql import functions as F

from eventide.operators.parse import parse_app_events, parse_traffic_lines
from eventide.plans import app_events as A
from eventide.plans import shop as S
from eventide.plans import traffic as T
from eventide.schemas import SHOP_ORDERS, TOPIC_RECORD, TRAFFIC_LINES
from eventide.sources.tables import read_table
from tests.conftest import data_dir, rows_of

SMALL = "sf0.001"


def stage_files(df, folder, order_col, parts):
    """Write ``df`` as ``parts`` parquet files in ``order_col`` order, oldest first."""
    os.makedirs(folder, exist_ok=True)
    lo, hi = df.agg(F.min(order_col), F.max(order_col)).first()
    lo, hi = int(lo), int(hi)
    step = (hi - lo) // parts + 1
    for i in range(parts):
        tmp = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        part = df.filter((F.col(order_col) >= lo + i * step) & (F.col(order_col) < lo + (i + 1) * step))
        part.coalesce(1).write.mode("overwrite").parquet(tmp + "/p")
        for f in sorted(os.listdir(tmp + "/p")):
            if f.endswith(".parquet"):
                target = f"{folder}/part-{i:03d}.parquet"
                os.rename(f"{tmp}/p/{f}", target)
                os.utime(target, (time.time() + i, time.time() + i))


def run_to_parquet(stream_df, out, ckpt, mode="append"):
    q = (stream_df.writeStream.format("parquet").option("path", out).option("checkpointLocation", ckpt)
         .outputMode(mode).trigger(availableNow=True).start())
    q.awaitTermination()


def same(a, b, cols):
    assert rows_of([r.asDict() for r in a.select(*cols).collect()], cols) == \
        rows_of([r.asDict() for r in b.select(*cols).collect()], cols)


def test_count_average_stream_equals_batch_across_a_restart(spark):
    from eventide.streaming.stateful import count_average_stream
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    stage_files(read_table(spark, data_dir(SMALL), "traffic_lines"), f"{root}/staged", "seq", 4)
    os.makedirs(f"{root}/in")
    for names in (["part-000.parquet", "part-001.parquet"], ["part-002.parquet", "part-003.parquet"]):
        for n in names:  # the second half lands while the query is stopped
            os.rename(f"{root}/staged/{n}", f"{root}/in/{n}")
        lines = spark.readStream.schema(TRAFFIC_LINES).option("maxFilesPerTrigger", 1).parquet(f"{root}/in")
        run_to_parquet(count_average_stream(parse_traffic_lines(lines)), f"{root}/out", f"{root}/ck")
    got = spark.read.parquet(f"{root}/out")
    same(got, T.keyed_count_average_job(spark, data_dir(SMALL)), ["domain", "group_no", "last_seq", "average"])


def test_first_seen_stream_equals_batch(spark):
    from eventide.streaming.stateful import bloom_first_seen_stream, first_seen_stream
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    records = read_table(spark, data_dir(SMALL), "app_log").withColumn("_us", F.unix_micros("timestamp"))
    stage_files(records, f"{root}/in", "_us", 5)
    stream = spark.readStream.schema(TOPIC_RECORD).option("maxFilesPerTrigger", 1).parquet(f"{root}/in")
    events = A.startups(parse_app_events(stream).drop("record_id").withColumn(
        "record_id", F.concat_ws("_", "topic", F.col("partition").cast("string"), F.col("offset").cast("string"))))
    run_to_parquet(first_seen_stream(events), f"{root}/out", f"{root}/ck")
    got = spark.read.parquet(f"{root}/out").filter("_first").select("record_id")
    exp = A.first_seen_devices(A.startup_rows(spark, data_dir(SMALL))).filter("_first").select("record_id")
    same(got, exp, ["record_id"])
    run_to_parquet(bloom_first_seen_stream(events), f"{root}/bout", f"{root}/bck")
    flagged = {r[0] for r in spark.read.parquet(f"{root}/bout").filter("flag_new").select("record_id").collect()}
    firsts = {r[0] for r in exp.collect()}
    assert flagged <= firsts
    assert len(flagged) >= 0.97 * len(firsts)


def test_late_split_stream_equals_batch(spark):
    from eventide.streaming.late_split import start_late_split
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    events = (A.app_events(spark, data_dir(SMALL)).filter(F.col("event").isNotNull())
              .select("record_id", "event", "time", "timestamp", "topic", "partition", "offset")
              .withColumn("_us", F.unix_micros("timestamp")))
    stage_files(events, f"{root}/in", "_us", 4)
    stream = spark.readStream.schema(events.schema).option("maxFilesPerTrigger", 1).parquet(f"{root}/in")
    start_late_split(stream.drop("_us"), f"{root}/out", f"{root}/ck", trigger={"availableNow": True}).awaitTermination()
    late = spark.read.parquet(f"{root}/out/late")
    same(late, A.late_events_side_output_job(spark, data_dir(SMALL)), ["record_id", "window_start", "watermark"])
    on_time = spark.read.parquet(f"{root}/out/on_time")
    assert on_time.count() + late.count() == events.count()


def test_dedup_stream_holds_each_record_once(spark):
    from eventide.operators.dedup import distinct_records_stream
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    records = read_table(spark, data_dir(SMALL), "app_log").withColumn("_us", F.unix_micros("timestamp"))
    stage_files(records, f"{root}/in", "_us", 3)
    stream = spark.readStream.schema(TOPIC_RECORD).option("maxFilesPerTrigger", 1).parquet(f"{root}/in")
    run_to_parquet(distinct_records_stream(stream), f"{root}/out", f"{root}/ck")
    # a restart on the same checkpoint with nothing new adds nothing
    run_to_parquet(distinct_records_stream(spark.readStream.schema(TOPIC_RECORD).parquet(f"{root}/in")),
                   f"{root}/out", f"{root}/ck")
    same(spark.read.parquet(f"{root}/out"), A.app_event_dedup_job(spark, data_dir(SMALL)),
         ["record_id", "value", "timestamp"])


def test_etl_stream_restart_adds_no_second_row(spark):
    from eventide.streaming.etl import start_etl_stream
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    records = read_table(spark, data_dir(SMALL), "app_log").withColumn("_us", F.unix_micros("timestamp"))
    stage_files(records.drop("_us"), f"{root}/in", "offset", 3)
    for _ in range(2):  # the second run restarts on the same checkpoint over the same files
        stream = spark.readStream.schema(TOPIC_RECORD).option("maxFilesPerTrigger", 1).parquet(f"{root}/in")
        start_etl_stream(spark, stream, f"{root}/out", f"{root}/ck", trigger={"availableNow": True}).awaitTermination()
    # replaying an already written batch under a fresh checkpoint skips every id
    stream = spark.readStream.schema(TOPIC_RECORD).parquet(f"{root}/in")
    start_etl_stream(spark, stream, f"{root}/out", f"{root}/ck2", trigger={"availableNow": True}).awaitTermination()
    from eventide.streaming.etl import read_facts
    facts = read_facts(spark, f"{root}/out/facts")
    assert facts.count() == facts.select("id").distinct().count()
    same(facts, A.app_event_etl_job(spark, data_dir(SMALL)), ["id", "event", "time", "day", "hour"])


def test_top_products_stream_equals_batch_on_ordered_input(spark):
    from eventide.streaming.topn import top_products_stream
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    cols = ["time", "event", "category", "product"]
    events = (A.app_events(spark, data_dir(SMALL)).filter(F.col("time") > 1_700_000_000_000).select(*cols)
              .withColumn("timestamp", F.timestamp_millis("time")).withColumn("topic", F.lit("t"))
              .withColumn("partition", F.lit(0)).withColumn("offset", F.monotonically_increasing_id()))
    last = events.agg(F.max("time")).first()[0]
    events.coalesce(1).write.parquet(f"{root}/in/a")
    # a made-up far-future row closes every window; it is left out of the comparison
    closer = spark.createDataFrame([(last + 10 ** 8, "click", "~close", "~close")], "time long, event string, "
                                   "category string, product string")
    closer.write.parquet(f"{root}/in/b")
    os.utime(f"{root}/in/b", (time.time() + 5, time.time() + 5))
    schema = "time long, event string, category string, product string"
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true") \
        .parquet(f"{root}/in")
    run_to_parquet(top_products_stream(stream), f"{root}/out", f"{root}/ck")
    got = spark.read.parquet(f"{root}/out").filter(F.col("category") != "~close")
    same(got, A.top_products(events), ["event", "category", "window_start", "window_end", "rank", "product", "count"])


def test_login_pattern_stream_equals_batch(spark):
    from eventide.plans.activity import login_failure_alerts_job
    from eventide.schemas import LOGIN_EVENTS
    from eventide.streaming.patterns import consecutive_failures_stream
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    logins = read_table(spark, data_dir(SMALL), "login_events")
    stage_files(logins, f"{root}/in", "seq", 3)
    last = logins.agg(F.max("time"), F.max("seq")).first()
    # a made-up far-future attempt releases every held event; its user is left out
    spark.createDataFrame([(last[1] + 1, "~closer", None, "success", last[0] + 10 ** 6)], LOGIN_EVENTS) \
        .write.parquet(f"{root}/in2")
    os.rename(next(f"{root}/in2/{f}" for f in os.listdir(f"{root}/in2") if f.endswith(".parquet")),
              f"{root}/in/part-999.parquet")
    os.utime(f"{root}/in/part-999.parquet", (time.time() + 60, time.time() + 60))
    stream = spark.readStream.schema(LOGIN_EVENTS).option("maxFilesPerTrigger", 1).parquet(f"{root}/in")
    run_to_parquet(consecutive_failures_stream(stream), f"{root}/out", f"{root}/ck")
    same(spark.read.parquet(f"{root}/out"), login_failure_alerts_job(spark, data_dir(SMALL)),
         ["user_id", "first_seq", "second_seq", "first_time", "second_time"])


def test_window_join_stream_equals_batch(spark):
    from eventide.schemas import SHOP_ITEMS
    from eventide.streaming.joins import window_join_stream
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    items = read_table(spark, data_dir(SMALL), "shop_items")
    orders = read_table(spark, data_dir(SMALL), "shop_orders")
    far = max(items.agg(F.max("time")).first()[0], orders.agg(F.max("time")).first()[0]) + 10 ** 8
    items.coalesce(1).write.parquet(f"{root}/items/a")
    orders.coalesce(1).write.parquet(f"{root}/orders/a")
    # made-up far-future rows on both sides close every window; they are left out
    spark.createDataFrame([(-1, "~close", far, None, None, None, 0)], SHOP_ITEMS).write.parquet(f"{root}/items/b")
    spark.createDataFrame([("~close", None, far, None, 0)], SHOP_ORDERS).write.parquet(f"{root}/orders/b")
    for side in ("items", "orders"):
        os.utime(f"{root}/{side}/b", (time.time() + 5, time.time() + 5))
    def src(side, schema):
        return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true") \
            .parquet(f"{root}/{side}")
    run_to_parquet(window_join_stream(src("items", SHOP_ITEMS), src("orders", SHOP_ORDERS), delay="0 seconds"),
                   f"{root}/out", f"{root}/ck")
    got = spark.read.parquet(f"{root}/out").filter(F.col("item_id") >= 0)
    cols = ["item_id", "item_seq", "order_id", "item_time", "window_start", "order_seq", "order_time", "order_money"]
    same(got, S.order_item_window_join_job(spark, data_dir(SMALL)), cols)


def test_event_counts_stream_equals_batch_on_ordered_input(spark):
    from eventide.streaming.windows import event_counts_stream, processing_time_counts_stream
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    events = (A.app_events(spark, data_dir(SMALL)).filter(F.col("time") > 1_700_000_000_000)
              .select("record_id", "event", "time").withColumn("timestamp", F.timestamp_millis("time"))
              .withColumn("topic", F.lit("t")).withColumn("partition", F.lit(0))
              .withColumn("offset", F.monotonically_increasing_id()))
    last = events.agg(F.max("time")).first()[0]
    events.select("event", "time").coalesce(1).write.parquet(f"{root}/in/a")
    # a made-up far-future row closes every window; it is left out of the comparison
    spark.createDataFrame([("~close", last + 10 ** 8)], "event string, time long").write.parquet(f"{root}/in/b")
    os.utime(f"{root}/in/b", (time.time() + 5, time.time() + 5))
    stream = spark.readStream.schema("event string, time long").option("maxFilesPerTrigger", 1) \
        .option("recursiveFileLookup", "true").parquet(f"{root}/in")
    run_to_parquet(event_counts_stream(stream), f"{root}/out", f"{root}/ck")
    got = spark.read.parquet(f"{root}/out").filter(F.col("event") != "~close")
    exp = A.windowed_event_counts(events).filter(~F.col("late")).groupBy("window_start", "window_end", "event").count()
    same(got, exp, ["window_start", "window_end", "event", "count"])
    from eventide.streaming.ingest import start_snapshot
    live = processing_time_counts_stream(spark.readStream.schema("event string, time long")
                                          .option("recursiveFileLookup", "true").parquet(f"{root}/in"))
    start_snapshot(live, f"{root}/live", f"{root}/ck2", trigger={"availableNow": True}).awaitTermination()
    assert spark.read.parquet(f"{root}/live").agg(F.sum("count")).first()[0] == events.count() + 1
