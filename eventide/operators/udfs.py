"""The user-function surface: a SQL scalar function, mergeable user aggregates, a SQL table
function, and row mappers with per-task or per-partition set-up.

These run Python inside tasks, batched through Arrow; everything else in the library stays
in JVM expressions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import Any

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf, udtf

from eventide.operators.geo import UNKNOWN, small_enough_to_broadcast

# ---------------------------------------------------------------------------------------------
# SQL scalar function ip_parser(ip) -> 'province-city'
# ---------------------------------------------------------------------------------------------

#: Range tables up to this size travel to every task, at 12 bytes a range.
MAX_RANGES = 4_000_000

_IPV4 = r"^([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\Z"


def _ip_numbers(ips: pd.Series) -> pd.Series:
    """Vectorised IPv4 parsing: the 32-bit number, or -1 when not a valid address."""
    parts = ips.str.extract(_IPV4)
    ok = parts.notna().all(axis=1)
    nums = parts.fillna("0").apply(lambda c: c.str.slice(0, 3).astype("int64"))
    ok &= (nums <= 255).all(axis=1)
    value = nums[0] * (1 << 24) + nums[1] * (1 << 16) + nums[2] * (1 << 8) + nums[3]
    return value.where(ok, -1)


def register_ip_parser(spark: SparkSession, ranges: DataFrame, name: str = "ip_parser",
                       max_rows: int = MAX_RANGES) -> None:
    """Register ``name(ip) -> 'province-city'`` for SQL, '-' for a null, malformed or uncovered
    IP and for a null city.

    A scalar function can't join, so the range table travels to every task: its size is
    checked, then its sorted bounds are broadcast once, with a number in place of each region,
    and each Arrow batch of addresses is resolved with a binary search. Ranges without a bound
    cover nothing.
    """
    if not small_enough_to_broadcast(ranges, max_rows):
        raise ValueError(f"range table exceeds {max_rows} rows; use eventide.operators.geo.enrich_geo")
    region = F.concat_ws("-", "province", F.coalesce("city", F.lit(UNKNOWN))).alias("region")
    table = ranges.where("start_ip is not null and end_ip is not null").select("start_ip", "end_ip", region).orderBy("start_ip").toArrow()
    codes = table["region"].combine_chunks().dictionary_encode()
    names = np.array([*codes.dictionary.to_pylist(), UNKNOWN], dtype=object)
    bc = spark.sparkContext.broadcast((table["start_ip"].to_numpy().astype("uint32"), table["end_ip"].to_numpy().astype("uint32"),
                                       codes.indices.to_numpy(), names))

    @pandas_udf("string")
    def ip_parser(ips: pd.Series) -> pd.Series:
        starts, ends, regions, names = bc.value
        nums = _ip_numbers(ips.astype("string")).fillna(-1).to_numpy("int64")
        found = np.full(len(nums), len(names) - 1)
        rows = np.flatnonzero(nums >= 0)
        addresses = nums[rows].astype("uint32")
        place = np.searchsorted(starts, addresses, side="right") - 1
        rows, addresses, place = rows[place >= 0], addresses[place >= 0], place[place >= 0]
        inside = ends[place] >= addresses
        found[rows[inside]] = regions[place[inside]]
        return pd.Series(names[found], index=ips.index)

    spark.udf.register(name, ip_parser)


# ---------------------------------------------------------------------------------------------
# Mergeable user aggregates: create / add / merge / result
# ---------------------------------------------------------------------------------------------

@dataclass(frozen=True)
class MergeableAggregate:
    """A user aggregate in four steps. ``add`` folds a pandas batch of one group's rows into an
    accumulator, ``merge`` combines two accumulators, ``result`` finishes one.

    Accumulators are dicts matching ``acc_schema`` (a DDL string); ``result_type`` is the
    SQL type of the result.
    """
    create: Callable[[], dict]
    add: Callable[[dict, pd.DataFrame], dict]
    merge: Callable[[dict, dict], dict]
    result: Callable[[dict], Any]
    acc_schema: str
    result_type: str


COUNT_AGGREGATE = MergeableAggregate(
    create=lambda: {"n": 0},
    add=lambda acc, rows: {"n": acc["n"] + len(rows)},
    merge=lambda a, b: {"n": a["n"] + b["n"]},
    result=lambda acc: acc["n"],
    acc_schema="n bigint",
    result_type="bigint",
)


def aggregate_by(df: DataFrame, keys: Sequence[str], agg: MergeableAggregate, out: str) -> DataFrame:
    """Aggregate ``df`` per ``keys`` with a user aggregate, in two phases like a built-in one.

    Phase one folds each Arrow batch of every task into one accumulator per key (the
    map-side combine); only those partial accumulators are shuffled, so a hot key sends at
    most one row per batch. Phase two hash-partitions the partials by key, merges them and
    finishes each key.
    """
    keys = list(keys)
    key_schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.select(*keys).schema.fields)
    acc_fields = [p.strip().split()[0] for p in agg.acc_schema.split(",")]

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for key, rows in pdf.groupby(keys, dropna=False, sort=False):
                key = key if isinstance(key, tuple) else (key,)
                acc = agg.add(agg.create(), rows)
                out.append({**dict(zip(keys, key)), **acc})
            if out:
                yield pd.DataFrame(out, columns=keys + acc_fields)

    def final(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        accs: dict = {}
        for pdf in batches:
            for rec in pdf.to_dict("records"):
                key = tuple(rec[k] for k in keys)
                acc = {f: rec[f] for f in acc_fields}
                accs[key] = agg.merge(accs[key], acc) if key in accs else agg.merge(agg.create(), acc)
        if accs:
            rows = [(*key, agg.result(acc)) for key, acc in accs.items()]
            yield pd.DataFrame(rows, columns=keys + [out])

    partials = df.mapInPandas(partial, f"{key_schema}, {agg.acc_schema}")
    # Every key's partials meet in one partition; each task keeps one accumulator per key.
    return partials.repartition(*keys).mapInPandas(final, f"{key_schema}, `{out}` {agg.result_type}")


# ---------------------------------------------------------------------------------------------
# SQL table function: one line -> (pos, token) rows
# ---------------------------------------------------------------------------------------------

def _java_split(line: str, delimiter: str) -> list[str]:
    parts = line.split(delimiter)
    while parts and parts[-1] == "" and len(parts) > 1:
        parts.pop()
    if len(parts) == 1 and parts[0] == "" and line != "":
        return []
    return parts


def _strip_control(s: str) -> str:
    i, j = 0, len(s)
    while i < j and ord(s[i]) <= 0x20:
        i += 1
    while j > i and ord(s[j - 1]) <= 0x20:
        j -= 1
    return s[i:j]


@udtf(returnType="pos int, token string")
class LineTokens:
    """Table function: split a line on ',' (trailing empty tokens dropped), lower-case and trim
    each token; empty tokens are kept. A line of only commas gives no rows."""

    def eval(self, line: str):
        if line is None:
            return
        for i, tok in enumerate(_java_split(line, ","), start=1):
            yield i, _strip_control(tok.lower())


def register_line_tokens(spark: SparkSession, name: str = "line_tokens") -> None:
    """Register :class:`LineTokens` for SQL under ``name`` (use with ``LATERAL``)."""
    spark.udtf.register(name, LineTokens)


# ---------------------------------------------------------------------------------------------
# Row mappers with set-up and release
# ---------------------------------------------------------------------------------------------

def map_with_setup(df: DataFrame, setup: Callable[[], Any], fn: Callable[[Any, pd.DataFrame], pd.DataFrame],
                   schema: str, teardown: Callable[[Any], None] | None = None) -> DataFrame:
    """Map Arrow batches with a resource opened once per task and released when it ends."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        resource = setup()
        try:
            for pdf in batches:
                yield fn(resource, pdf)
        finally:
            if teardown is not None:
                teardown(resource)

    return df.mapInPandas(run, schema)


def map_partitions_whole(df: DataFrame, setup: Callable[[], Any], fn: Callable[[Any, pd.DataFrame], pd.DataFrame],
                         schema: str, teardown: Callable[[Any], None] | None = None) -> DataFrame:
    """Call ``fn`` once per partition with all of the partition's rows and one resource.

    A partition is held in memory whole, so size partitions (``repartition``) for the
    function's needs before calling.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        frames = list(batches)
        if not frames:
            return
        resource = setup()
        try:
            yield fn(resource, pd.concat(frames, ignore_index=True))
        finally:
            if teardown is not None:
                teardown(resource)

    return df.mapInPandas(run, schema)
