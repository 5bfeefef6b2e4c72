"""Benchmark passages inside documents.

A passage may sit anywhere in a document and may be slightly edited. Windows as long as a
benchmark item are fingerprinted with SimHash over their words and compared with the item's
fingerprint. A multi-index finds every fingerprint within the radius: two 64-bit numbers that
differ in at most 15 bits agree in one of 16 blocks of 4 bits. What it finds is decided by the
weighted similarity of the word shingles. Only windows that share a shingle with the benchmark
are fingerprinted, since no other can be similar.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.columns import fold_case, let, window_hashes, words_of
from eventide.llm.joins import sent_if_small
from eventide.session import materialize, table_path

RADIUS = 15
BLOCKS = RADIUS + 1
BLOCK_BITS = 64 // BLOCKS
LANES = 0x0001000100010001  # one bit in each of four 16-bit counters


def _shingles(words: Column, size: int) -> Column:
    return let(words, lambda w: window_hashes(w, size))


def _fingerprints(windows: DataFrame, keys: list[str]) -> DataFrame:
    """SimHash of the array ``words``: each bit is set if most words' hashes have it set.

    Sixteen sums count four bits each."""
    rows = windows.select(*keys, F.explode("words").alias("word")).withColumn("hash", F.xxhash64("word"))
    sums = rows.groupBy(*keys).agg(F.count("*").alias("n_all"), *[
        F.sum(F.shiftrightunsigned("hash", j).bitwiseAND(F.lit(LANES))).alias(f"lane{j}") for j in range(16)])

    def bit(j: int, lane: int) -> Column:
        count = F.shiftrightunsigned(f"lane{j}", 16 * lane).bitwiseAND(F.lit(0xFFFF))
        return F.when(2 * count > F.col("n_all"), F.shiftleft(F.lit(1).cast("long"), j + 16 * lane)).otherwise(F.lit(0).cast("long"))

    bits = F.lit(0).cast("long")
    for j in range(16):
        for lane in range(4):
            bits = bits.bitwiseOR(bit(j, lane))
    return sums.select(*keys, bits.alias("print"))


def _blocks(prints: DataFrame) -> DataFrame:
    """A row for each block of each fingerprint."""
    parts = [F.shiftrightunsigned("print", k * BLOCK_BITS).bitwiseAND(F.lit((1 << BLOCK_BITS) - 1)) for k in range(BLOCKS)]
    return prints.select("*", F.posexplode(F.array(*parts)).alias("block", "value"))


def weighted_similarity(a: Column, b: Column) -> Column:
    """Jaccard similarity of two arrays of shingles, each weighted by how often it occurs."""

    def count(values: Column, x: Column) -> Column:
        return F.size(F.filter(values, lambda y: y == x))

    def total(pick) -> Column:
        return F.aggregate(F.array_union(a, b), F.lit(0), lambda acc, x: acc + pick(count(a, x), count(b, x)))

    return F.when(a == b, F.lit(1.0)).otherwise(total(F.least) / total(F.greatest))


def find_passages(docs: DataFrame, items: DataFrame, similarity: float = 0.8, shingle: int = 5, key: str = "doc_id",
                  item_key: str = "item_id", text: str = "text") -> DataFrame:
    """Occurrences of benchmark items: key, item key, start (word), n_words, similarity.

    One row for each document and item, with the most similar window. Words are lower-cased for
    A to Z. A document shorter than an item is compared as a whole. Items of fewer than
    ``shingle`` words, like null and empty texts, have no shingle and are found nowhere.
    Repeated items count once. Other columns play no part.
    """
    items = items.select(F.col(item_key).alias("item"), words_of(fold_case(F.col(text))).alias("words")).where(F.size("words") >= shingle)
    items = materialize(items.dropDuplicates(["item"]).withColumn("item_hashes", _shingles(F.col("words"), shingle))
                        .withColumn("n", F.size("words")))
    docs = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    worded = docs.withColumn("words", words_of(fold_case(F.col("text"))))

    seeds = items.select("n", F.posexplode("item_hashes").alias("place", "hash")).distinct()
    hits = (worded.select("key", F.size("words").alias("size"), _shingles(F.col("words"), shingle).alias("hashes"))
            .select("key", "size", F.posexplode("hashes").alias("at", "hash")).join(sent_if_small(seeds), "hash"))
    start = F.greatest(F.lit(0), F.least(F.col("at") - F.col("place"), F.col("size") - F.col("n")))
    places = hits.select("key", start.alias("start"), "n").distinct()

    # Few documents have a hit: their places travel to the texts, unless they are too many for that.
    places = materialize(places.groupBy("key").agg(F.collect_set(F.struct("start", "n")).alias("places")))
    found = worded.join(sent_if_small(places, F.size("places")), "key")
    cut = found.select("key", F.explode(F.transform("places", lambda p: F.struct(
        p["start"].alias("start"), p["n"].alias("n"), F.slice("words", p["start"] + 1, p["n"]).alias("words")))).alias("w")).select("key", "w.*")
    windows = materialize(cut.dropDuplicates(["key", "start", "n"]))

    prints = _blocks(_fingerprints(windows, ["key", "start", "n"]))
    wanted = _blocks(_fingerprints(items, ["item", "n"])).withColumnRenamed("print", "item_print")
    near = (prints.join(sent_if_small(wanted), ["n", "block", "value"])
            .where(F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= RADIUS).select("key", "start", "n", "item").distinct())
    pairs = (near.join(windows, ["key", "start", "n"]).join(sent_if_small(items.select("item", "item_hashes")), "item")
             .withColumn("similarity", weighted_similarity(_shingles(F.col("words"), shingle), F.col("item_hashes"))))
    best = pairs.where(F.col("similarity") >= similarity).groupBy("key", "item").agg(
        F.max(F.struct("similarity", -F.col("start"), "n")).alias("best"))
    return best.select(F.col("key").alias(key), F.col("item").alias(item_key), (-F.col("best.col2")).alias("start"),
                       F.col("best.n").alias("n_words"), F.col("best.similarity").alias("similarity"))


def decontamination_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every benchmark passage in the documents."""
    return find_passages(spark.read.parquet(table_path(sf_dir, "documents")), spark.read.parquet(table_path(sf_dir, "benchmark")))
