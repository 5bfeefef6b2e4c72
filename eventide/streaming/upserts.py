"""Keyed tables kept current from a stream: one transactional merge per micro-batch.

Every sink here is replay-safe: a micro-batch re-run after a failure writes the same final
values again (totals overwrite; versions only replace older versions).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.sinks import jdbc
from eventide.sinks.jdbc import quote


def upsert_latest_sink(url: str, table: str, key: str, version: str, properties: dict | None = None,
                       key_types: str | None = None, text_type: str | None = None):
    """A micro-batch sink that merges rows into ``table`` keyed by ``key``, replacing a row only
    with a higher ``version`` (so repeats and replays change nothing)."""

    def write(batch: DataFrame, batch_id: int) -> None:
        latest = batch.groupBy(key).agg(F.max_by(F.struct(*batch.columns), F.col(version)).alias("_r")).select("_r.*")
        jdbc.upsert(latest, url, table, [key], properties, key_types, text_type, newer=version)

    return write


def upsert_values_sink(url: str, table: str, keys: Sequence[str], properties: dict | None = None,
                       key_types: str | None = None, text_type: str | None = None):
    """A micro-batch sink that replaces each key's value with the batch's (last write wins)."""

    def write(batch: DataFrame, batch_id: int) -> None:
        jdbc.upsert(batch, url, table, list(keys), properties, key_types, text_type)

    return write


def start_foreach(df: DataFrame, sink, checkpoint: str, mode: str = "append", trigger: dict | None = None):
    """Run ``df`` as a stream into a micro-batch sink."""
    w = df.writeStream.outputMode(mode).foreachBatch(sink).option("checkpointLocation", checkpoint)
    return w.trigger(**(trigger or {"processingTime": "5 seconds"})).start()


def snapshot_merge_sink(url: str, table: str, key: str, columns: Sequence[str], properties: dict | None = None,
                        string_type: str | None = "VARCHAR(4000)"):
    """A micro-batch sink applying change events to a keyed table in log order.

    The batch's last change per key (by log file, position and row) is merged: a newer
    insert or update replaces the row, a newer delete marks it deleted (the row stays as a
    tombstone with its position, so replaying an older insert cannot bring it back), and an
    older change is ignored. Read the live rows with ``deleted = false``. Nullable text
    columns are staged in the writer's default text type and cast to ``string_type`` by
    the merge.
    """
    from eventide.operators.cdc import distinct_changes

    def write(batch: DataFrame, batch_id: int) -> None:
        events = distinct_changes(batch).filter(F.upper("event_type").isin("INSERT", "UPDATE", "DELETE"))
        images = events.select("log_file", "log_pos", F.upper("event_type").alias("op"),
                               F.posexplode("after_rows").alias("_p", "_img"))
        keyed = images.withColumn(key, F.col("_img")[key]).filter(F.col(key).isNotNull())
        pos = F.concat(F.col("log_file"), F.lit("#"), F.lpad(F.col("log_pos").cast("string"), 20, "0"),
                       F.lit("#"), F.lpad(F.col("_p").cast("string"), 6, "0"))
        last = keyed.groupBy(key).agg(F.max_by(F.struct("op", "_img", pos.alias("pos")), pos).alias("_l"))
        values = [c for c in columns if c != key]
        rows = last.select(key, *[F.col("_l._img")[c].alias(c) for c in values],
                           F.col("_l.pos").alias("pos"), (F.col("_l.op") == "DELETE").alias("deleted"))
        staging = f"{table}_b{batch_id}"
        rows.write.option("createTableColumnTypes", f"{key} VARCHAR(256), pos VARCHAR(300)") \
            .jdbc(url, staging, mode="overwrite", properties=properties or {})

        def src(c: str) -> str:
            return f"CAST(s.{quote(c)} AS {string_type})" if string_type and c in values else f"s.{quote(c)}"

        names = rows.columns
        k = quote(key)
        merge = (f"MERGE INTO {table} t USING {staging} s ON t.{k} = s.{k} "
                 f"WHEN MATCHED AND s.\"pos\" > t.\"pos\" THEN UPDATE SET "
                 + ", ".join(f"{quote(c)} = {src(c)}" for c in names if c != key)
                 + f" WHEN NOT MATCHED THEN INSERT ({', '.join(quote(c) for c in names)}) "
                 + f"VALUES ({', '.join(src(c) for c in names)})")
        try:
            jdbc.execute(batch.sparkSession, url, [merge], properties)
        finally:
            jdbc.execute(batch.sparkSession, url, [f"DROP TABLE {staging}"], properties)

    return write
