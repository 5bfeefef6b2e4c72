"""Record de-duplication by the broker's record key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.sources.topic import RECORD_KEY, with_text

RECORD_COLUMNS = ["record_id", "topic", "partition", "offset", "value", "timestamp"]


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset), value decoded as UTF-8, parseable or not."""
    decoded = with_text(records).select("record_id", "topic", "partition", "offset",
                                        F.col("text").alias("value"), "timestamp")
    return decoded.dropDuplicates(RECORD_KEY)


def distinct_records_stream(records: DataFrame) -> DataFrame:
    """Streaming form: each record once, in whatever order records and their copies arrive.

    The state keeps the key of every record, since an original may be older than anything seen
    before it. Long-running streams should keep it in the RocksDB state store, on disk.
    """
    return distinct_records(records)
