"""Message-topic records: the broker's record layout, from a live broker or from files.

Records carry ``topic, partition, offset, key, value, timestamp``. ``record_id`` names a
record stably across replays as ``topic_partition_offset``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.events import decode_utf8

RECORD_KEY = ["topic", "partition", "offset"]
ARRIVAL_ORDER = ["timestamp", "topic", "partition", "offset"]


def record_id(topic: Column | str = "topic", partition: Column | str = "partition",
              offset: Column | str = "offset") -> Column:
    """``topic_partition_offset``: the replay-stable id of a record."""
    return F.concat_ws("_", F.col(topic) if isinstance(topic, str) else topic,
                       (F.col(partition) if isinstance(partition, str) else partition).cast("string"),
                       (F.col(offset) if isinstance(offset, str) else offset).cast("string"))


def with_text(records: DataFrame) -> DataFrame:
    """Add ``record_id`` and ``text`` (the value as UTF-8 with invalid bytes replaced)."""
    return records.withColumn("record_id", record_id()).withColumn("text", decode_utf8(F.col("value")))


def read_kafka(spark: SparkSession, bootstrap_servers: str, topics: Sequence[str], group_id: str | None = None,
               starting_offsets: str = "earliest", stream: bool = True, options: dict | None = None) -> DataFrame:
    """Records of ``topics`` from a broker, from the earliest offset by default.

    Returns the broker's record columns; decode with :func:`with_text`. Needs the Kafka
    connector on the cluster's class path.
    """
    reader = (spark.readStream if stream else spark.read).format("kafka")
    reader = reader.option("kafka.bootstrap.servers", bootstrap_servers).option("subscribe", ",".join(topics))
    reader = reader.option("startingOffsets", starting_offsets)
    if group_id:
        reader = reader.option("kafka.group.id", group_id)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load().select("topic", "partition", "offset", "key", "value", "timestamp")
