"""Jobs that run as Structured Streaming queries over a folder of tables.

Each job reads its table as a file stream, runs until the input available at start is consumed (``availableNow``), and returns the
table its sink maintains. Output and checkpoint folders default to fresh folders below the
session's shared folder; pass the same ones again to continue from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.parse import parse_traffic_lines
from eventide.schemas import TABLES
from eventide.session import new_work_dir, table_path

ONCE = {"availableNow": True}


def table_stream(spark: SparkSession, base: str, name: str, bytes_per_batch: int = 1 << 40) -> DataFrame:
    """Table ``name`` of folder ``base`` read as a stream of its files: the files of a
    ``name.parquet`` folder, or the single file ``name.parquet`` watched in ``base``. A
    micro-batch takes the files that wait, up to about ``bytes_per_batch``."""
    path = table_path(base, name)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(TABLES[name]).option("maxBytesPerTrigger", bytes_per_batch)
    if fs.isFile(hpath):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base)
    return reader.parquet(path)


def _folders(spark: SparkSession, purpose: str, output: str | None, checkpoint: str | None) -> tuple[str, str]:
    root = new_work_dir(spark, purpose) if output is None or checkpoint is None else None
    return output or f"{root}/out", checkpoint or f"{root}/checkpoint"


def app_event_dedup_stream_job(spark: SparkSession, base: str, output: str | None = None,
                               checkpoint: str | None = None, trigger: dict | None = None) -> DataFrame:
    """Topic records streamed into a table holding each record once; a restart on the same
    checkpoint neither loses nor repeats records."""
    from eventide.operators.dedup import distinct_records_stream
    from eventide.streaming.ingest import start_append
    output, checkpoint = _folders(spark, "dedup_stream", output, checkpoint)
    stream = distinct_records_stream(table_stream(spark, base, "app_log"))
    start_append(stream, output, checkpoint, trigger=trigger or ONCE).awaitTermination()
    return spark.read.schema("record_id string, topic string, partition int, offset bigint, value string, "
                             "timestamp timestamp").parquet(output)


def word_count_stream_job(spark: SparkSession, base: str, output: str | None = None,
                          checkpoint: str | None = None, trigger: dict | None = None) -> DataFrame:
    """Continuous word count of arriving lines; the sink holds the latest total per word."""
    from eventide.streaming.ingest import start_snapshot
    from eventide.streaming.word_counts import word_totals
    output, checkpoint = _folders(spark, "word_count_stream", output, checkpoint)
    totals = word_totals(table_stream(spark, base, "word_lines"), lower=True, trim=True, drop_empty=True)
    start_snapshot(totals, output, checkpoint, trigger=trigger or ONCE).awaitTermination()
    return spark.read.schema("word string, count bigint").parquet(output)


def traffic_sum_by_domain_stream_job(spark: SparkSession, base: str, output: str | None = None,
                                     checkpoint: str | None = None, trigger: dict | None = None) -> DataFrame:
    """SQL text over the access stream registered as a view, emitting updated totals per
    domain; the sink holds the latest row per domain."""
    from eventide.streaming.ingest import start_snapshot
    from eventide.streaming.views import traffic_totals_stream
    output, checkpoint = _folders(spark, "traffic_sum_stream", output, checkpoint)
    access = parse_traffic_lines(table_stream(spark, base, "traffic_lines"))
    totals = traffic_totals_stream(spark, access).select("domain", F.col("total").cast("double").alias("total"), "rows")
    start_snapshot(totals, output, checkpoint, trigger=trigger or ONCE).awaitTermination()
    return spark.read.schema("domain string, total double, rows bigint").parquet(output)


def high_traffic_lines_stream_job(spark: SparkSession, base: str, output: str | None = None,
                                  checkpoint: str | None = None, trigger: dict | None = None) -> DataFrame:
    """Access rows with traffic above 4000, selected by SQL over the stream view and
    appended (append-only output)."""
    from eventide.streaming.ingest import start_append
    from eventide.streaming.views import high_traffic_stream
    output, checkpoint = _folders(spark, "high_traffic_stream", output, checkpoint)
    rows = high_traffic_stream(spark, parse_traffic_lines(table_stream(spark, base, "traffic_lines")))
    start_append(rows, output, checkpoint, trigger=trigger or ONCE).awaitTermination()
    return spark.read.schema("seq bigint, time bigint, domain string, traffic double").parquet(output)


def login_failure_alerts_stream_job(spark: SparkSession, base: str, output: str | None = None,
                                    checkpoint: str | None = None, trigger: dict | None = None) -> DataFrame:
    """Alerts on two consecutive failed logins of a user, as they stand after the last micro-batch.

    An event that arrives late adds the alerts that it completes and withdraws one that it separates.
    """
    from eventide.plans.activity import alert_text
    from eventide.streaming.groups import PAIRS, failure_pairs, latest_versions, start_versions
    output, checkpoint = _folders(spark, "login_alerts_stream", output, checkpoint)
    start_versions(failure_pairs(table_stream(spark, base, "login_events")), output, checkpoint,
                   trigger=trigger or ONCE).awaitTermination()
    standing = latest_versions(spark, output, PAIRS, ["user_id", "part"]).select("user_id", F.explode("pairs").alias("pair"))
    return standing.select("user_id", "pair.*").withColumn("msg", alert_text())


def order_item_window_join_stream_job(spark: SparkSession, base: str, output: str | None = None,
                                      checkpoint: str | None = None, trigger: dict | None = None) -> DataFrame:
    """Items joined to orders of the same 5-second window from two live feeds, however late either side is."""
    from eventide.streaming.groups import MATCHES, latest_versions, matched_rows, start_versions, window_matches
    output, checkpoint = _folders(spark, "window_join_stream", output, checkpoint)
    matches = window_matches(table_stream(spark, base, "shop_items"), table_stream(spark, base, "shop_orders"))
    start_versions(matches, output, checkpoint, trigger=trigger or ONCE).awaitTermination()
    return matched_rows(latest_versions(spark, output, MATCHES, ["order_id", "alone", "window_start"]))


#: An event time after all others, and still small enough for windows to be computed around it.
END_OF_TIME_MS = 9_000_000_000_000_000


def top_products_stream_job(spark: SparkSession, base: str, output: str | None = None, checkpoint: str | None = None,
                            trigger: dict | None = None, finish: bool = True) -> DataFrame:
    """The three most frequent products per event, category and sliding window, given once as each window closes.

    With ``finish`` the input counts as ended: a record without an event then moves the watermark
    past every window. Leave it out to go on later with the same folders.
    """
    from eventide.operators.parse import parse_app_events
    from eventide.streaming.ingest import start_append
    from eventide.streaming.topn import top_products_stream
    output, checkpoint = _folders(spark, "top_products_stream", output, checkpoint)
    closing = f"{checkpoint.rstrip('/')}_closing"
    schema = TABLES["app_log"]
    spark.createDataFrame([], schema).write.mode("ignore").parquet(closing)

    def run() -> None:
        records = table_stream(spark, base, "app_log").unionByName(spark.readStream.schema(schema).parquet(closing))
        start_append(top_products_stream(parse_app_events(records)), output, checkpoint, trigger=trigger or ONCE).awaitTermination()

    run()
    if finish:
        last = spark.range(1).select(
            F.lit("").alias("topic"), F.lit(0).alias("partition"), F.lit(-1).cast("bigint").alias("offset"),
            F.lit(None).cast("binary").alias("key"), F.encode(F.lit(f'{{"time":{END_OF_TIME_MS}}}'), "UTF-8").alias("value"),
            F.current_timestamp().alias("timestamp"))
        last.write.mode("append").parquet(closing)
        run()
    return spark.read.schema("event string, category string, window_start bigint, window_end bigint, rank int, "
                             "product string, count bigint").parquet(output)
