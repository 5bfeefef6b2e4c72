"""Near-duplicate documents by an LSH forest over MinHash signatures.

Documents are sets of word shingles. Documents with equal sets are one class from the start.
Each class gets a signature of minimum hashes, and the forest holds its trees as sorted orders:
every order starts at another place of the signature, and sorting puts classes with a long
common prefix side by side. The depth at which two classes meet so adapts to how crowded their
region is. Neighbours whose signatures agree well enough are candidates, and a candidate
becomes a link only after its full sets are compared. Where many classes are alike, as letters from
one form or edits of one text are, a search by their rarest shingles finds the links that the forest leaves out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.llm.joins import sent_if_small
from eventide.llm.text_blocks import LOWER, mix, shingle_hashes, span_hashes, text_blocks, word_bounds
from eventide.operators.components import connected_components
from eventide.session import materialize, table_path

HASHES = 64
ORDERS = 12
PREFIX = 8  # hashes in a sort key
NEIGHBOURS = 4
REGION = 3  # hashes shared by a region of alike classes
RARE = 100
TILE = 4096
#: A pair at the threshold agrees in this much less of its signature once in about 3,000 pairs.
SLACK = 3.5 * np.sqrt(0.85 * 0.15 / HASHES)

_FACTORS = mix(np.arange(1, HASHES + 1, dtype=np.uint64)) | np.uint64(1)


def _sets(column: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray]]:
    """Row and sorted distinct shingle hashes of each text that has words."""
    for first, offsets, data in text_blocks(column):
        data = LOWER[data]
        starts, ends, firsts = word_bounds(offsets, data)
        words = span_hashes(data, starts, ends)
        for row in np.flatnonzero(np.diff(firsts)):
            yield first + int(row), np.unique(shingle_hashes(words[firsts[row]:firsts[row + 1]], size))


def _signature(shingles: np.ndarray) -> np.ndarray:
    least = np.full(HASHES, np.iinfo(np.uint64).max, np.uint64)
    for k in range(0, len(shingles), 4096):
        np.minimum(least, (shingles[k:k + 4096] * _FACTORS[:, None]).min(axis=1), out=least)
    return mix(least)


def _signer(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_rows
            counts, classes, signs = np.zeros(n, np.int64), np.zeros(n, np.int64), [None] * n
            for row, shingles in _sets(batch.column("text"), size):
                counts[row] = len(shingles)
                classes[row] = mix(shingles).sum(dtype=np.uint64).astype(np.int64)
                signs[row] = _signature(shingles).astype(np.uint16).tobytes()
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(counts), pa.array(classes), pa.array(signs, pa.binary())],
                                             ["key", "n_shingles", "set_id", "signature"])

    return run


def _set_reader(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, sets = [], []
            for row, shingles in _sets(batch.column("text"), size):
                rows.append(row)
                sets.append(shingles.view(np.int64))
                if sum(map(len, sets)) > 1 << 20:
                    yield _set_batch(batch, rows, sets)
                    rows, sets = [], []
            if rows:
                yield _set_batch(batch, rows, sets)

    return run


def _set_batch(batch: pa.RecordBatch, rows: list[int], sets: list[np.ndarray]) -> pa.RecordBatch:
    offsets = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int32)
    return pa.RecordBatch.from_arrays([batch.column("key").take(pa.array(rows)), pa.ListArray.from_arrays(offsets, np.concatenate(sets))],
                                      ["key", "shingles"])


def _neighbours(least_match: float):
    """Pairs of classes within ``NEIGHBOURS`` places of a sorted order that share a prefix and
    enough of their signatures."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tail = None
        for batch in batches:
            if not batch.num_rows:
                continue
            spot = np.frombuffer(b"".join(batch.column("spot").to_pylist()), np.uint8).reshape(batch.num_rows, -1)[:, :3]
            sign = np.frombuffer(b"".join(batch.column("sketch").to_pylist()), np.uint8).reshape(batch.num_rows, HASHES)
            node = batch.column("node").to_numpy()
            if tail is not None:
                spot, sign, node = (np.concatenate(x) for x in zip(tail, (spot, sign, node), strict=True))
            old = 0 if tail is None else len(tail[2])
            a, b, match = [], [], []
            for gap in range(1, min(NEIGHBOURS, len(node) - 1) + 1):
                at = np.flatnonzero((spot[gap:] == spot[:-gap]).all(axis=1))
                at = at[at + gap >= old]
                share = (sign[at] == sign[at + gap]).mean(axis=1)
                good = share >= least_match
                a.append(node[at[good]])
                b.append(node[at[good] + gap])
                match.append(share[good])
            if a:
                a, b = np.concatenate(a), np.concatenate(b)
                yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b)), pa.array(np.concatenate(match))],
                                                 ["a", "b", "match"])
            tail = spot[-NEIGHBOURS:], sign[-NEIGHBOURS:], node[-NEIGHBOURS:]

    return run


def _candidates(classes: DataFrame, similarity: float) -> DataFrame:
    """Candidate pairs (a, b, match) from every sorted order."""
    ring = F.concat("signature", F.substring("signature", 1, 2 * PREFIX))
    step = HASHES // ORDERS
    spots = F.array(*[F.concat(F.lit(bytes([k])), F.substring(ring, 1 + 2 * step * k, 2 * PREFIX)) for k in range(ORDERS)])
    sketch = F.unhex(F.regexp_replace(F.hex("signature"), "(..)..", "$1"))
    rows = classes.select(F.col("node"), sketch.alias("sketch"), F.explode(spots).alias("spot"))
    ordered = rows.repartitionByRange("spot", "node").sortWithinPartitions("spot", "node")
    return (ordered.mapInArrow(_neighbours(similarity - SLACK), "a long, b long, match double")
            .groupBy("a", "b").agg(F.max("match").alias("match")))


def _crowded(classes: DataFrame) -> DataFrame:
    """(key, region) for the regions with too many classes to compare each with all others by their order."""
    step = HASHES // ORDERS
    regions = F.array(*[F.xxhash64(F.lit(k), F.substring("signature", 1 + 2 * step * k, 2 * REGION)) for k in range(ORDERS)])
    rows = classes.select(F.col("node").alias("key"), F.explode(regions).alias("region"))
    crowded = materialize(rows.groupBy("region").count().where(F.col("count") > NEIGHBOURS + 1).select("region"))
    return rows.join(sent_if_small(crowded), "region", "left_semi").select("key", "region")


def _rare_shingles(sets: DataFrame, crowd: DataFrame, percent: int) -> DataFrame:
    """Per class of ``crowd``: key, size of its set, number ``rare`` of its shingles that at most
    ``RARE`` classes hold, the ``first`` of these and whether the class is ``plain``.

    With the shingles in any one order, two linked sets have their first common shingle among the
    first of each, more exactly among as many as a set can lack and still be linked, and one more. Rare
    shingles come first in this order. A class with fewer of them is plain: its links may rest on frequent ones alone.
    """
    own = sets.join(sent_if_small(crowd), "key", "left_semi")
    runs = own.select("key", F.explode("shingles").alias("run"))
    common = materialize(runs.groupBy("run").agg(F.count("*").alias("classes")).where(F.col("classes") > RARE).select("run"))
    rare = runs.join(sent_if_small(common), "run", "left_anti").groupBy("key").agg(F.sort_array(F.collect_list("run")).alias("runs"))
    size, runs = F.size("shingles"), F.coalesce("runs", F.array().cast("array<long>"))
    most = (size - F.ceil(size * percent / 100) + 1).cast("int")
    return own.select("key", size.alias("size"), most.alias("most")).join(rare, "key", "left").select(
        "key", "size", F.size(runs).alias("rare"), F.slice(runs, F.lit(1), F.col("most")).alias("first"), (F.size(runs) < F.col("most")).alias("plain"))


def _by_rare_shingles(crowd: DataFrame, found: DataFrame) -> DataFrame:
    """Pairs (a, b) of classes in different components that share one of their first rare shingles."""
    member = F.struct("key", F.coalesce("component", "key").alias("component"))
    met = (crowd.join(found.withColumnRenamed("node", "key"), "key", "left").select(member.alias("m"), F.explode("first").alias("run"))
           .groupBy("run").agg(F.sort_array(F.collect_list("m")).alias("ms"), F.min("m.component").alias("low"), F.max("m.component").alias("high"))
           .where("low < high"))
    each = met.select("ms", F.posexplode("ms").alias("at", "x"))
    both = each.select("x", F.explode(F.slice("ms", F.col("at") + 2, F.size("ms"))).alias("y")).where("x.component != y.component")
    return both.select(F.col("x.key").alias("a"), F.col("y.key").alias("b")).distinct()


def _with_typical(plain: DataFrame) -> DataFrame:
    """Each plain class (b) with the one of its region that has the fewest rare shingles (a).

    Edits of one text are often further from each other than from that text, which has nothing of its own.
    """
    typical = plain.groupBy("region").agg(F.min_by("key", F.struct("rare", "key")).alias("hub"))
    pairs = plain.join(sent_if_small(materialize(typical)), "region").where("key != hub")
    return pairs.select(F.col("hub").alias("a"), F.col("key").alias("b")).distinct()


def _bit_planes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Four bits of each hash in a signature as four numbers, one bit of every hash in each."""
    for batch in batches:
        signs = np.frombuffer(b"".join(batch.column("signature").to_pylist()), np.uint16).reshape(batch.num_rows, HASHES)
        planes = [np.packbits((signs >> k & 1).astype(np.uint8), axis=1).view(np.int64).ravel() for k in range(4)]
        yield pa.RecordBatch.from_arrays([batch.column("node"), *map(pa.array, planes)], ["key", "p0", "p1", "p2", "p3"])


def _plain_pairs(plain: DataFrame, classes: DataFrame, found: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of plain classes of one region and different components that may be linked by frequent shingles.

    They share no rare shingle, or they would have met there, so the others limit what they share. Large
    regions are compared tile by tile.
    """
    planes = classes.join(sent_if_small(plain.select(F.col("key").alias("node")).distinct()), "node", "left_semi").select(
        "node", "signature").mapInArrow(_bit_planes, "key long, p0 long, p1 long, p2 long, p3 long")
    rows = plain.join(planes, "key").join(found.withColumnRenamed("node", "key"), "key", "left").select(
        "region", "key", F.coalesce("component", "key").alias("component"), "size", (F.col("size") - F.col("rare")).alias("common"),
        "p0", "p1", "p2", "p3")
    rows = materialize(rows)
    split = rows.groupBy("region").agg(F.ceil(F.count("*") / TILE).cast("int").alias("tiles"), F.min("component").alias("low"),
                                       F.max("component").alias("high")).where("low < high").select("region", "tiles")
    own, each = F.pmod(F.xxhash64("key"), "tiles").cast("int"), F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    rows = rows.join(sent_if_small(materialize(split)), "region")
    left = rows.withColumn("row", own).withColumn("column", each).alias("x")
    right = rows.withColumn("column", own).withColumn("row", each).alias("y")
    differ = F.bit_count(F.expr("(x.p0 ^ y.p0) | (x.p1 ^ y.p1) | (x.p2 ^ y.p2) | (x.p3 ^ y.p3)"))
    shared = F.least("x.common", "y.common")
    near = (left.join(right, ["region", "row", "column"]).where("x.key < y.key and x.component != y.component")
            .where((100 + percent) * shared >= percent * (F.col("x.size") + F.col("y.size")))
            .where(differ <= HASHES * (1 - percent / 100 + SLACK)))
    return near.select(F.col("x.key").alias("a"), F.col("y.key").alias("b")).distinct()


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs whose full sets share at least ``percent`` of their union."""
    left = sets.select(F.col("key").alias("a"), F.col("shingles").alias("x"))
    right = sets.select(F.col("key").alias("b"), F.col("shingles").alias("y"))
    both = pairs.join(left, "a").join(right, "b")
    both = both.select("a", "b", (F.size("x") + F.size("y")).alias("total"), F.size(F.array_intersect("x", "y")).alias("shared"))
    return both.where((100 + percent) * F.col("shared") >= percent * F.col("total")).select("a", "b")


def _apart(pairs: DataFrame, found: DataFrame) -> DataFrame:
    """Pairs (a, b) whose ends lie in different components."""
    return (pairs.join(found.toDF("a", "ca"), "a", "left").join(found.toDF("b", "cb"), "b", "left")
            .where(F.coalesce("ca", "a") != F.coalesce("cb", "b")).select("a", "b"))


def near_duplicates(docs: DataFrame, percent: int = 80, shingle: int = 5, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: key, n_shingles, component_id (least key reachable over links) and kept.

    Texts are linked when their sets of ``shingle``-word runs share at least ``percent`` per
    cent of their union, letters A to Z in lower case. Texts without words link to nothing, so
    each is kept. Keys must be distinct whole numbers; other columns play no part.
    """
    docs = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    signed = materialize(docs.mapInArrow(_signer(shingle), "key long, n_shingles long, set_id long, signature binary"))
    filled = signed.where("n_shingles > 0")
    classes = filled.groupBy("set_id").agg(F.min("key").alias("node"), F.min("signature").alias("signature"))
    classes = materialize(classes)
    pairs = materialize(_candidates(classes, percent / 100))
    regions = materialize(_crowded(classes))
    crowd = materialize(regions.select("key").distinct())
    ends = materialize(pairs.select(F.col("a").alias("key")).union(pairs.select("b")).union(crowd).distinct())
    sets = materialize(docs.join(sent_if_small(ends), "key", "left_semi").mapInArrow(_set_reader(shingle), "key long, shingles array<long>"))
    # First each class's closest neighbours, then every pair that these links leave apart.
    close = pairs.select(F.explode(F.array("a", "b")).alias("end"), "a", "b", "match").groupBy("end").agg(
        F.max_by(F.struct("a", "b"), F.struct("match", "a", "b")).alias("pair")).select("pair.*").distinct()
    links = materialize(_confirmed(close, sets, percent))
    found = materialize(connected_components(links))
    crowd = materialize(_rare_shingles(sets, crowd, percent))
    plain = materialize(regions.join(crowd.where("plain").select("key", "size", "rare"), "key"))
    others = pairs.select("a", "b").union(_by_rare_shingles(crowd, found)).union(_with_typical(plain)).distinct()
    others = _apart(others, found).join(close, ["a", "b"], "left_anti")
    links = materialize(links.union(_confirmed(others, sets, percent)))
    found = connected_components(links)
    if not plain.isEmpty():
        found = materialize(found)
        more = materialize(_confirmed(_plain_pairs(plain, classes, found, percent), sets, percent))
        found = found if more.isEmpty() else connected_components(links.union(more))
    classes = classes.join(found, "node", "left").select("set_id", F.coalesce("component", "node").alias("component"))
    placed = signed.join(classes, "set_id", "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("key"))
    return placed.select(F.col("key").alias(key), "n_shingles", component.alias("component_id"), (component == F.col("key")).alias("kept"))


def near_duplicates_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their five-word runs."""
    return near_duplicates(spark.read.parquet(table_path(sf_dir, "documents")), percent=85)
