"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept. All but the last return documents
with their columns; the last returns the pieces of the packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide.llm.decontamination import find_passages
from eventide.llm.joins import without_keys
from eventide.llm.near_duplicates import near_duplicates
from eventide.llm.packing import pack_documents
from eventide.llm.quality import BASE_RULES_ANY_SCRIPT, judge_quality
from eventide.llm.token_ids import tokenizer_file
from eventide.llm.toxicity import fit_toxicity, score_toxicity, toxicity_labels
from eventide.session import new_work_dir, table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score below 0.7 for toxicity."""
    scores = score_toxicity(docs, fit_toxicity(toxicity_labels(spark, sf_dir)))
    return without_keys(docs, scores.where("score >= 0.7"))


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that no quality rule rejects."""
    return without_keys(docs, judge_quality(docs, base=BASE_RULES_ANY_SCRIPT).where("not kept"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies, the one with the least id."""
    return without_keys(docs, near_duplicates(docs).where("not kept"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    return without_keys(docs, find_passages(docs, spark.read.parquet(table_path(sf_dir, "benchmark"))))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sequences of at most 1024 tokens, a row for each piece of a document."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``, each result written and read again."""
    docs, folder = spark.read.parquet(table_path(sf_dir, "documents")), new_work_dir(spark, "corpus")
    for name, stage in STAGES:
        path = f"{folder}/{name}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
