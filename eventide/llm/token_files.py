"""Token ids as Parquet files that allow selective reads.

A row is one document with its ids as a list column. Files follow one another in key order,
and rows are sorted inside them, so the statistics of row groups and page indexes lead a reader
straight to the documents that it wants. Ids are dictionary encoded, positions delta encoded.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.token_ids import encoder_of, read_tokenizer, tokenizer_file, with_checksums
from eventide.session import new_work_dir, table_path

ROW_GROUP_BYTES = 32 << 20
PAGE_ROWS = 2_000
LAYOUT = {
    "parquet.enable.dictionary": "true",
    "parquet.dictionary.page.size": str(4 << 20),
    "parquet.writer.version": "v2",  # delta encoding for numbers without a dictionary
    "parquet.enable.dictionary#file_start": "false",
    "parquet.page.row.count.limit": str(PAGE_ROWS),
    "compression": "zstd",
}


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int, key: str = "doc_id", text: str = "text",
                      row_group_bytes: int = ROW_GROUP_BYTES) -> None:
    """Write one row per document to ``path``: key, file_no, file_start, n_tokens, tokens.

    ``file_start`` counts the ids before the document in its file. Null texts count as empty and
    hold the end id alone; rows with equal keys are kept, one after another.
    """
    definition = read_tokenizer(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, written, part = encoder_of(definition, end_id), 0, TaskContext.get().partitionId()
        for batch in batches:
            for first, offsets, ids in encoder.blocks(batch.column("text")):
                n = len(offsets) - 1
                yield pa.RecordBatch.from_arrays(
                    [batch.column("key").slice(first, n), pa.array(np.full(n, part, np.int32)), pa.array(offsets[:-1] + written),
                     pa.array(np.diff(offsets)), pa.ListArray.from_arrays(offsets.astype(np.int32), ids)],
                    ["key", "file_no", "file_start", "n_tokens", "tokens"])
                written += int(offsets[-1])

    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    rows = rows.repartitionByRange("key").sortWithinPartitions("key")
    rows = rows.mapInArrow(run, "key long, file_no int, file_start long, n_tokens long, tokens array<int>")
    rows.withColumnRenamed("key", key).write.options(**LAYOUT, **{"parquet.block.size": str(row_group_bytes)}).parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of token files, with ``start``: the ids of all documents before each one.

    Only the columns and rows that the caller uses are read.
    """
    files = spark.read.parquet(path)
    sizes = files.groupBy("file_no").agg(F.sum("n_tokens").alias("size"))  # a row for each file
    before = F.coalesce(F.sum("size").over(Window.orderBy("file_no").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    firsts = sizes.select("file_no", before.alias("first"))
    return files.join(F.broadcast(firsts), "file_no").withColumn("start", F.col("first") + F.col("file_start")).drop("first", "file_no", "file_start")


def token_files_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the ids of all documents to token files and describe each document from them."""
    path = new_work_dir(spark, "token_files")
    write_token_files(spark.read.parquet(table_path(sf_dir, "documents")), path, tokenizer_file("word_bpe_49k.json"), end_id=2)
    return with_checksums(read_token_files(spark, path), "tokens").select("doc_id", "start", "n_tokens", "ids_crc32")
