"""Whitening of embeddings from covariances that are exact whole numbers.

Entries become whole numbers of 1/64. Cross-products of the dimensions are counted from bits: each
dimension's entries, shifted so that none is negative, are cut into bit planes, the planes are packed
across rows into 64-bit words, and the product of two dimensions is the sum of 2^(a+b) times the
number of ones that plane a of one and plane b of the other share. The products are centred as whole
numbers and rounded once, before the eigenvectors are computed. They come out alike however the rows
are dealt over tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.session import materialize, table_path

STEPS = 64  # whole numbers to one unit of an entry
LARGEST = 1 << 40  # larger entries, in steps, count as this
BLOCK_ROWS = 1 << 13
WIDTHS = [np.int16, np.int32, np.int64]
MOMENTS = "a int, b int, total decimal(38,0)"


@dataclass(frozen=True)
class Whitening:
    """What whitening needs: distinct vectors, their sums, and a column of ``axes`` per component."""

    rows: int
    sums: list[int]
    axes: np.ndarray  # eigenvectors over the square roots of their eigenvalues
    explained: np.ndarray  # share of the whole variance, per component
    identity_error: float


def step_vectors(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and vectors in steps, for each length of vector among the rows without a gap."""
    lengths = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    firsts, values = column.offsets.to_numpy()[:-1], column.values.to_numpy(zero_copy_only=False)
    for length in np.unique(lengths[lengths > 0]):
        rows = np.flatnonzero(lengths == length)
        found = values[firsts[rows][:, None] + np.arange(length)]
        good = np.isfinite(found).all(axis=1)
        with np.errstate(over="ignore"):
            steps = np.clip(np.floor(found[good] * STEPS), -LARGEST, LARGEST).astype(np.int64)
        if len(steps):
            yield rows[good], steps


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each vector in the narrowest type that holds it, so that equal vectors have equal bytes."""
    for batch in batches:
        sizes, packed = [], []
        for _, steps in step_vectors(batch.column("vector")):
            most = np.abs(steps).max(axis=1)
            for k, width in enumerate(WIDTHS):
                least = np.iinfo(WIDTHS[k - 1]).max if k else -1
                packed += map(bytes, steps[(most > least) & (most <= np.iinfo(width).max)].astype(width))
                sizes += [steps.shape[1]] * (len(packed) - len(sizes))
        yield pa.RecordBatch.from_arrays([pa.array(sizes, pa.int32()), pa.array(packed, pa.binary())], ["size", "packed"])


def cross_products(steps: np.ndarray) -> np.ndarray:
    """Sums of products of each two columns, exact, by counting shared ones of bit planes."""
    n, dims = steps.shape
    least = steps.min(axis=0)
    shifted = (steps - least).astype(np.uint64)
    bits = max(1, int(shifted.max()).bit_length())
    exact = np.int64 if 2 * max(bits, int(np.abs(least).max()).bit_length()) + n.bit_length() < 61 else object
    planes = np.zeros((dims, bits, -(-n // 64) * 8), np.uint8)
    for k in range(bits):
        plane = np.packbits((shifted >> np.uint64(k) & np.uint64(1)).astype(bool), axis=0)
        planes[:, k, :len(plane)] = plane.T
    words = planes.view(np.uint64)
    weights = np.array([1 << k for k in range(bits)], exact)
    products = np.zeros((dims, dims), exact)
    for d in range(dims):
        shared = np.zeros((dims - d, bits), exact)
        for k in range(bits):
            shared += np.bitwise_count(words[d, k] & words[d:]).sum(axis=2, dtype=np.int64).astype(exact) * weights[k]
        products[d, d:] = products[d:, d] = shared @ weights
    sums, least = shifted.astype(exact).sum(axis=0), least.astype(exact)
    return products + np.outer(sums, least) + np.outer(least, sums) + n * np.outer(least, least)


def _moments(dims: int):
    """Number of vectors (-1, -1), sums (a, -1) and products (a, b) of one task's vectors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, sums, products = 0, np.zeros(dims, object), np.zeros((dims, dims), object)
        for batch in batches:
            packed = batch.column("packed").to_pylist()
            for at in range(0, len(packed), BLOCK_ROWS):
                block = packed[at:at + BLOCK_ROWS]
                steps = np.stack([np.frombuffer(x, WIDTHS[(len(x) // dims).bit_length() - 2]).astype(np.int64) for x in block])
                count += len(steps)
                sums += steps.sum(axis=0).astype(object)
                products += cross_products(steps).astype(object)
        if count:
            a, b = np.triu_indices(dims)
            totals = [count, *sums, *products[a, b]]
            a, b = np.concatenate([[-1], np.arange(dims), a]), np.concatenate([[-1] * (dims + 1), b])
            yield pa.RecordBatch.from_arrays(
                [pa.array(a, pa.int32()), pa.array(b, pa.int32()), pa.array(totals, pa.decimal128(38, 0))], ["a", "b", "total"])

    return run


def _vectors(rows: DataFrame, vector: str) -> DataFrame:
    return rows.select(F.col(vector).cast("array<double>").alias("vector"))


def fit_whitening(rows: DataFrame, components: int = 16, vector: str = "embedding") -> Whitening | None:
    """Components of the distinct vectors by falling variance; None without a vector.

    Vectors that are null or hold a null, NaN or infinite entry play no part. Vectors should have one
    length; where they don't, the most frequent length counts, of equally frequent ones the least.
    Components without variance are left out, so equal vectors give none. The driver receives one
    number for each two dimensions, whatever the number of rows.
    """
    distinct = materialize(_vectors(rows, vector).mapInArrow(_packed, "size int, packed binary").distinct())
    sizes = distinct.groupBy("size").count().orderBy(F.desc("count"), "size").first()
    if sizes is None:
        return None
    dims = sizes["size"]
    found = (distinct.where(F.col("size") == dims).select("packed").mapInArrow(_moments(dims), MOMENTS)
             .groupBy("a", "b").agg(F.sum("total").alias("total")).collect())
    totals = {(r["a"], r["b"]): int(r["total"]) for r in found}
    n, sums = totals[-1, -1], [totals[d, -1] for d in range(dims)]
    variances = np.empty((dims, dims))
    for (a, b), total in totals.items():
        if b >= 0:
            variances[a, b] = variances[b, a] = (n * total - sums[a] * sums[b]) / (n * n)
    values, axes = np.linalg.eigh(variances)
    values, axes = values[::-1][:components], axes[:, ::-1][:, :components]
    used = values > dims * np.finfo(float).eps * max(values[0], 0)
    values, axes = values[used], axes[:, used] / np.sqrt(values[used])
    axes = axes * np.where(axes[np.abs(axes).argmax(axis=0), np.arange(axes.shape[1])] < 0, -1, 1)
    error = np.abs(axes.T @ variances @ axes - np.eye(axes.shape[1])).max(initial=0)
    return Whitening(n, sums, axes, values / np.trace(variances), float(error))


def _squares(centred: np.ndarray) -> pa.Array:
    """Sum of squares of each row, exact."""
    if int(np.abs(centred).max(initial=0)) ** 2 * centred.shape[1] < 1 << 63:
        return pa.array((centred.astype(np.int64) ** 2).sum(axis=1)).cast(pa.decimal128(38, 0))
    return pa.array((centred.astype(object) ** 2).sum(axis=1).tolist(), pa.decimal128(38, 0))


def whiten(rows: DataFrame, model: Whitening | None, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Per vector and component: key, component (from 1), n, deviation, whitened, explained, identity_error.

    ``deviation`` is the sum of squares of n * vector - sums in steps. Rows that the fit leaves out,
    by their entries or their length, give no row; repeated rows and null keys give theirs.
    """
    kind = rows.schema[key].dataType.simpleString()
    schema = (f"key {kind}, component int, n long, deviation decimal(38,0), whitened double, explained double, "
              "identity_error double")
    dims, count = model.axes.shape if model else (0, 0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, steps in step_vectors(batch.column("vector")):
                if not count or steps.shape[1] != dims:
                    continue
                wide = int(np.abs(steps).max()) * model.rows + max(map(abs, model.sums)) >= 1 << 63
                centred = steps.astype(object if wide else np.int64) * model.rows - np.array(model.sums, object if wide else np.int64)
                whitened = (centred.astype(float) / model.rows) @ model.axes
                each = pa.array(np.repeat(np.arange(len(at)), count))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("key").take(pa.array(at)).take(each), pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(at))),
                     pa.array(np.full(len(each), model.rows)), _squares(centred).take(each), pa.array(whitened.ravel()),
                     pa.array(np.tile(model.explained, len(at))), pa.array(np.full(len(each), model.identity_error))],
                    ["key", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    chosen = rows.select(F.col(key).alias("key"), F.col(vector).cast("array<double>").alias("vector"))
    return chosen.mapInArrow(run, schema).withColumnRenamed("key", key)


def whitening_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The table ``embeddings`` on its first 16 components, each of variance 1."""
    rows = spark.read.parquet(table_path(sf_dir, "embeddings"))
    return whiten(rows, fit_whitening(rows)).withColumn("deviation", F.col("deviation").try_cast("long"))
