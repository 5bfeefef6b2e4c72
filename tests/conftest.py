"""Shared fixtures: one local Spark session, and DuckDB views over the same tables."""

from __future__ import annotations

import math
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

TABLES = ["app_log", "ip_ranges", "traffic_lines", "login_events", "shop_orders", "shop_items", "db_changes",
          "word_lines", "follow_actions"]


def data_dir(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    s = (SparkSession.builder.master("local[4]").appName("eventide-tests")
         .config("spark.sql.shuffle.partitions", "8")
         .config("spark.ui.enabled", "false")
         .config("spark.ui.showConsoleProgress", "false")
         .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
         .config("spark.driver.extraJavaOptions", f"-Dderby.system.home={scratch}/derby")
         .getOrCreate())
    s.sparkContext.setLogLevel("ERROR")
    if not (s.conf.get("spark.checkpoint.dir", None) or s.sparkContext.getCheckpointDir()):
        s.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def duck():
    import duckdb
    con = duckdb.connect()
    base = data_dir("sf0.01")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if hasattr(v, "tolist"):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "timestamp"):
        return round(v.timestamp() * 1_000_000)
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def rows_of(records, columns):
    return sorted((tuple(_norm(r[c]) for c in columns) for r in records), key=repr)


def assert_same_rows(spark_df, duck_rel_sql, duck, columns=None, drop=()):
    """The Spark result equals the DuckDB result as a multiset of rows (doubles to 6 places)."""
    columns = [c for c in (columns or spark_df.columns) if c not in drop]
    got = rows_of([r.asDict() for r in spark_df.select(*columns).collect()], columns)
    res = duck.execute(duck_rel_sql)
    names = [d[0] for d in res.description]
    exp = rows_of([dict(zip(names, r)) for r in res.fetchall()], columns)
    assert len(got) == len(exp), f"{len(got)} rows, expected {len(exp)}"
    for a, b in zip(got, exp):
        assert a == b, f"first difference: {a} != {b}"
