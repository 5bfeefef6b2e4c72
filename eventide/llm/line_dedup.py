"""Removal of lines that many documents share, such as menus, notices and copied passages.

Lines are compared by a key: the line without white space at its ends and with A to Z in lower case.
Only 128-bit hashes of the keys are shuffled. A hash held by a third of all documents is reduced to
one row a task before the shuffle, and where it meets its lines again Spark splits the partition that
it fills.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.columns import fold_case
from eventide.llm.joins import sent_if_small
from eventide.session import materialize, new_work_dir, table_path

WHITE = " \t\n\x0b\x0c\r"


def line_key(line: Column) -> Column:
    """What two lines must share to count as the same."""
    plain = F.octet_length(line) == F.length(line)  # lower() is faster, but folds other letters too
    return F.btrim(F.when(plain, F.lower(line)).otherwise(fold_case(line)), F.lit(WHITE))


def _repeated_lines(docs: DataFrame, min_documents: int, min_chars: int) -> DataFrame:
    """(key, at) of each line to drop: its key stands in enough documents, and not here first."""
    spark = docs.sparkSession
    lines = docs.select("key", F.posexplode(F.split("text", "\n")).alias("at", "line"))
    keyed = lines.select("key", "at", line_key(F.col("line")).alias("line")).where(F.length("line") >= min_chars)
    folder = new_work_dir(spark, "line_hashes")
    # Two hashes with different seeds: one alone would mix up some lines of a large corpus.
    keyed.select("key", "at", F.xxhash64("line").alias("h1"), F.xxhash64(F.lit(1), "line").alias("h2")).write.parquet(folder)
    hashed = spark.read.parquet(folder)
    shared = (hashed.groupBy("h1", "h2").agg(F.count_distinct("key").alias("documents"), F.min("key").alias("first"))
              .where(F.col("documents") >= min_documents).select("h1", "h2", "first"))
    return hashed.join(sent_if_small(materialize(shared)), ["h1", "h2"]).where("key > first").select("key", "at")


def drop_repeated_lines(docs: DataFrame, min_documents: int = 2, min_chars: int = 10, key: str = "doc_id",
                        text: str = "text") -> DataFrame:
    """Per row: key, n_lines (before), n_dropped and text without the lines that other documents hold.

    A line goes where its key has at least ``min_chars`` characters and stands in at least
    ``min_documents`` documents, except in the document with the least key, which keeps all its
    copies. A null or empty text is one empty line. Rows that share a key count as one document
    and must have equal texts. Rows with a null key stay as they are and count for nothing.
    """
    docs = docs.select(F.col(key).alias("key"), F.coalesce(text, F.lit("")).alias("text"))
    dropped = _repeated_lines(docs.where("key is not null"), min_documents, min_chars)
    dropped = materialize(dropped.groupBy("key").agg(F.collect_set("at").alias("dropped")))
    joined = docs.join(sent_if_small(dropped, F.size("dropped")), "key", "left")
    lines = F.split("text", "\n")
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "dropped")
    split = joined.select("key", "text", "dropped", F.when(F.col("dropped").isNotNull(), lines).alias("lines"),
                          (F.length("text") - F.length(F.replace("text", F.lit("\n"))) + 1).cast("long").alias("n_lines"))
    left = F.when(F.col("dropped").isNull(), F.col("text")).otherwise(
        F.array_join(F.transform(kept, lambda at: F.get("lines", at)), "\n"))
    return split.select(F.col("key").alias(key), "n_lines", F.when(F.col("dropped").isNull(), 0).otherwise(F.size("dropped")).cast("long").alias("n_dropped"),
                        left.alias(text))


def line_dedup_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents without lines of earlier documents: counts and a checksum of what is left."""
    kept = drop_repeated_lines(spark.read.parquet(table_path(sf_dir, "documents")))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
