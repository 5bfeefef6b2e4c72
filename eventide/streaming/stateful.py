"""Keyed state across micro-batches and restarts (``applyInPandasWithState``).

Each function receives one key's rows of one micro-batch, sorts them by their order column
(a micro-batch has no order of its own), and carries what the next batch needs in state.
State lives in the query's checkpoint, so a restart continues where the last committed
batch ended. Keys are fine-grained (per domain, per device, per filter shard) so that
state and work spread over all tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout


def count_average_stream(rows: DataFrame, key: str = "domain", order: str = "seq", value: str = "traffic",
                         size: int = 3) -> DataFrame:
    """Per key, the mean of every ``size`` consecutive rows in ``order``, then start again.

    State per key: the pending rows' count and running sum (summed in order, as the batch
    form does) and the number of groups emitted so far. Output:
    ``key, group_no, last_seq, average``.
    """
    out_schema = f"{key} string, group_no long, last_seq long, average double"

    def step(k: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        n, total, groups = state.get if state.exists else (0, 0.0, 0)
        pdf = pd.concat(list(chunks), ignore_index=True).sort_values(order)
        out = []
        for seq, v in zip(pdf[order].tolist(), pdf[value].tolist()):
            total = v if n == 0 else total + v
            n += 1
            if n == size:
                groups += 1
                out.append((k[0], groups, seq, total / size))
                n, total = 0, 0.0
        state.update((n, total, groups))
        yield pd.DataFrame(out, columns=[key, "group_no", "last_seq", "average"])

    return rows.groupBy(key).applyInPandasWithState(
        step, out_schema, "n long, total double, groups long", "append", GroupStateTimeout.NoTimeout)


def first_seen_stream(rows: DataFrame, order: tuple = ("timestamp", "topic", "partition", "offset")) -> DataFrame:
    """Flag the first row of each (device_type, device) across micro-batches (one boolean of
    state per pair). Rows with a null key pass with ``_first`` false. Output: the input
    columns ``record_id, device_type, device, nu, nu2`` plus ``_first``."""
    schema = "record_id string, device_type string, device string, nu int, nu2 int, _first boolean"
    cols = ["record_id", "device_type", "device", "nu", "nu2"]

    def step(k: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        pdf = pd.concat(list(chunks), ignore_index=True).sort_values(list(order))
        first = np.zeros(len(pdf), dtype=bool)
        if k[0] is not None and k[1] is not None and not state.exists:
            first[0] = True
            state.update((True,))
        out = pdf[cols].copy()
        out["_first"] = first
        yield out

    return rows.groupBy("device_type", "device").applyInPandasWithState(
        step, schema, "seen boolean", "append", GroupStateTimeout.NoTimeout)


def bloom_first_seen_stream(rows: DataFrame, capacity: int = 100_000, fpp: float = 0.03, shards: int = 64,
                            order: tuple = ("timestamp", "topic", "partition", "offset")) -> DataFrame:
    """First sights judged by a Bloom filter per device type, with bounded state.

    The filter of a type is split into ``shards`` slices by a hash of the device, each slice
    a key of its own holding ``m / shards`` bits, so a busy type spreads over tasks while its
    memory stays ``m`` bits however many devices arrive. Rows without a device or type pass
    unflagged. Output: ``record_id, device_type,
    device, nu, flag_new``.
    """
    from eventide.operators.first_seen import bloom_parameters
    m, k = bloom_parameters(capacity, fpp)
    slice_bits = math.ceil(m / shards)
    schema = "record_id string, device_type string, device string, nu int, flag_new boolean"

    def step(key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        pdf = pd.concat(list(chunks), ignore_index=True).sort_values(list(order))
        bits = np.frombuffer(state.get[0], dtype=np.uint8).copy() if state.exists else \
            np.zeros((slice_bits + 7) // 8, dtype=np.uint8)
        flags = []
        for h1, h2 in zip(pdf["_h1"].tolist(), pdf["_h2"].tolist()):
            pos = [(h1 + i * h2) % slice_bits for i in range(k)]
            new = any(not (bits[p >> 3] >> (p & 7)) & 1 for p in pos)
            for p in pos:
                bits[p >> 3] |= np.uint8(1 << (p & 7))
            flags.append(new)
        state.update((bits.tobytes(),))
        out = pdf[["record_id", "device_type", "device"]].copy()
        out["flag_new"] = flags
        out["nu"] = np.where(flags, 1, pdf["nu"]).astype("int32")
        yield out[["record_id", "device_type", "device", "nu", "flag_new"]]

    named = F.col("device").isNotNull() & F.col("device_type").isNotNull()
    unnamed = rows.filter(~named).select("record_id", "device_type", "device", "nu", F.lit(False).alias("flag_new"))
    keyed = (rows.filter(named)
             .withColumn("_shard", F.pmod(F.xxhash64("device", F.lit("shard")), F.lit(shards)))
             .withColumn("_h1", F.pmod(F.xxhash64("device"), F.lit(slice_bits)))
             .withColumn("_h2", F.pmod(F.xxhash64("device", F.lit("eventide-bloom")), F.lit(slice_bits))))
    judged = keyed.groupBy("device_type", "_shard").applyInPandasWithState(
        step, schema, "bits binary", "append", GroupStateTimeout.NoTimeout)
    return judged.unionByName(unnamed)
