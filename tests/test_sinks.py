"""Sinks: hashes, upserts, change-log merges, text folders and text trees, read back."""

import os
import tempfile
from eventide.plans import changes as C
from eventide.plans import traffic as T
from eventide.schemas import DB_CHANGES
from eventide.sources.tables import read_table
from tests.conftest import data_dir, rows_of

DERBY = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
SMALL = "sf0.001"


def derby_url():
    return f"jdbc:derby:{tempfile.mkdtemp(prefix='run-', dir='/tmp')}/db;create=true"


def test_insert_rows_json_from_a_change_stream(spark):
    from eventide.operators.cdc import insert_rows_json
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    read_table(spark, data_dir(SMALL), "db_changes").write.parquet(f"{root}/in")
    stream = spark.readStream.schema(DB_CHANGES).parquet(f"{root}/in")
    q = (insert_rows_json(stream, "user_profile").writeStream.format("parquet").option("path", f"{root}/out")
         .option("checkpointLocation", f"{root}/ck").trigger(availableNow=True).start())
    q.awaitTermination()
    cols = ["change_id", "row_no", "json"]
    assert rows_of([r.asDict() for r in spark.read.parquet(f"{root}/out").collect()], cols) == \
        rows_of([r.asDict() for r in C.cdc_insert_rows_json_job(spark, data_dir(SMALL)).collect()], cols)
