"""Packing of tokenised documents into fixed-length training sequences.

Harmonic packing sorts pieces into classes by the reciprocal of the capacity: a piece of class
k takes 1/k of a sequence, and a sequence of that class holds exactly k pieces. Documents may
be cut, so each one is cut into pieces whose length divides the capacity, the longest first,
and full sequences have no padding at all. Every task fills the sequences of each class on its
own, so packing needs no shuffle. The few sequences that a task leaves open are closed as
shorter ones, whose lengths are powers of two too.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.token_ids import TextEncoder, read_tokenizer, tokenizer_file
from eventide.session import table_path

PIECES = "key long, start long, ids array<int>, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def piece_lengths(tokens: int, capacity: int) -> list[int]:
    """Lengths that sum to ``tokens``: as many full sequences as fit, then falling powers of two."""
    full, rest = divmod(tokens, capacity)
    return [capacity] * full + [1 << k for k in range(rest.bit_length() - 1, -1, -1) if rest >> k & 1]


class _Sequences:
    """The open sequence of each class, and the next free sequence number of this task."""

    def __init__(self, capacity: int, first_id: int):
        self.capacity, self.next_id = capacity, first_id
        self.open: dict[int, list[tuple]] = {}

    def add(self, piece: tuple) -> Iterator[tuple]:
        """Take a piece (key, start, ids, doc_tokens); yield the pieces of a sequence that it fills."""
        size = len(piece[2])
        waiting = self.open.setdefault(size, [])
        waiting.append(piece)
        if len(waiting) * size == self.capacity:
            yield from self._close(waiting)
            self.open[size] = []

    def _close(self, pieces: list[tuple]) -> Iterator[tuple]:
        for k, piece in enumerate(pieces):
            yield *piece, self.next_id, k * len(piece[2])
        self.next_id += 1

    def close_rest(self) -> Iterator[tuple]:
        for waiting in self.open.values():
            while waiting:
                count = 1 << len(waiting).bit_length() - 1
                yield from self._close(waiting[:count])
                waiting = waiting[count:]


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    keys, starts, ids, tokens, sequences, offsets = zip(*rows, strict=True)
    ends = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int32)
    sums = [zlib.crc32(x.astype("<u4", copy=False)) for x in ids]
    return pa.RecordBatch.from_arrays(
        [pa.array(keys, pa.int64()), pa.array(starts, pa.int64()), pa.ListArray.from_arrays(ends, np.concatenate(ids)),
         pa.array(sums, pa.int64()), pa.array(tokens, pa.int64()), pa.array(sequences, pa.int64()), pa.array(offsets, pa.int64())],
        ["key", "start", "ids", "ids_crc32", "doc_tokens", "sequence_id", "offset"])


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 0, capacity: int = 1024, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Pieces of documents: key, start, ids, ids_crc32, doc_tokens, sequence_id, offset.

    ``tokenizer`` is the path of a tokenizers file and ``capacity`` a power of two. Each
    document's ids are closed by ``end_id``, so a null or empty text is one piece of one id.
    ``start`` counts the ids of the document before the piece, ``offset`` those of the sequence,
    and ``ids_crc32`` is the checksum of the ids as little-endian 32-bit numbers.
    Repeated rows are packed as often as they come; other columns play no part.
    """
    if capacity < 1 or capacity & capacity - 1:
        raise ValueError(f"capacity must be a power of two, not {capacity}")
    definition = read_tokenizer(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(definition, end_id)
        sequences = _Sequences(capacity, TaskContext.get().partitionId() << 33)
        for batch in batches:
            keys = batch.column("key").to_pylist()
            for first, offsets, ids in encoder.blocks(batch.column("text")):
                rows = []
                for row, (at, end) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True), first):
                    start = at
                    for size in piece_lengths(end - at, capacity):
                        rows += sequences.add((keys[row], start - at, ids[start:start + size], end - at))
                        start += size
                if rows:
                    yield _batch(rows)
        if rows := list(sequences.close_rest()):
            yield _batch(rows)

    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    return rows.mapInArrow(run, PIECES).withColumnRenamed("key", key)


def packing_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents in sequences of 1024 tokens, each piece with a checksum of its ids."""
    pieces = pack_documents(spark.read.parquet(table_path(sf_dir, "documents")), tokenizer_file("byte_bpe_50k.json"))
    return pieces.withColumn("length", F.size("ids").cast("long")).select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
