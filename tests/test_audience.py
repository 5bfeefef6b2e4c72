"""Identities, ordered funnels, retention, cubes and as-of profiles: SQL over the tables, plain Python over made-up rows."""

import itertools
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from eventide.operators.components import connected_components
from eventide.plans import audience as U
from eventide.plans import changes as C
from eventide.schemas import DB_CHANGES
from tests.conftest import assert_same_rows, data_dir

CASES = [
    (U.purchase_path_by_category_job, U.PURCHASE_PATH_SQL),
    (U.device_retention_daily_job, U.DEVICE_RETENTION_SQL),
    (U.event_cube_daily_job, U.EVENT_CUBE_SQL),
    (C.orders_with_profile_job, C.ORDERS_WITH_PROFILE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, duck, job, sql):
    assert_same_rows(job(spark, data_dir("sf0.01")), sql, duck)


def plain_persons(pairs):
    """Least id of each id's group, by joining groups pair by pair."""
    group = {}
    for pair in pairs:
        ids = [(k, v) for k, v in enumerate(pair) if v]
        group.update({i: {i} for i in ids if i not in group})
        if len(ids) == 2 and group[ids[0]] is not group[ids[1]]:
            small, big = sorted((group[i] for i in ids), key=len)
            big |= small
            group.update(dict.fromkeys(small, big))
    return {i: min(members) for i, members in group.items()}


def test_identities_follow_chains_and_huge_persons(spark):
    rnd = random.Random(1)
    chain = [(f"d{i // 2:03}", f"u{(i + 1) // 2:03}") for i in range(301)]
    huge = [("hub", f"x{i}") for i in range(800)] + [(f"y{i}", "x5") for i in range(800)]
    loose = [(f"a{rnd.randrange(60)}", f"a{rnd.randrange(60)}") for _ in range(40)]
    odd = [(None, None), ("", "u"), ("alone", None), ("same", "other"), ("other", None), ("é", "😀"), ("￿", "😀")]
    pairs = [*chain, *huge, *loose, *odd, *chain[:9]]
    persons = plain_persons(pairs)
    sizes = Counter((p, kind) for (kind, _), p in persons.items())
    names = ["device", "uid"]
    expected = {(names[k], v, f"{names[p[0]]}:{p[1]}", sizes[p, 0], sizes[p, 1]) for (k, v), p in persons.items()}
    rnd.shuffle(pairs)
    got = U.stitch_identities(spark.createDataFrame(pairs, "device string, uid string")).collect()
    assert len(got) == len(expected)
    assert {tuple(r) for r in got} == expected


def test_components_of_no_links(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_only_changes_that_count_are_compared_for_copies(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(C, "distinct_changes", lambda changes: seen.append(changes) or changes.dropDuplicates(["change_id"]))
    row = {"user_id": "u", "order_no": "o", "vip_level": "1", "user_name": "made up"}
    changes = [(i, "log", i, "shop", table, kind, None, [row, None, {}], None) for i, (table, kind) in enumerate(
        [("user_profile", "insert"), ("order_header", "INSERT"), ("order_header", "UPDATE"), ("user_profile", "QUERY"), ("coupon_grant", "INSERT")])]
    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in DB_CHANGES)
    got = C.orders_with_profile(spark.createDataFrame(changes, kinds)).orderBy("row_no").collect()
    assert [tuple(r) for r in got] == [(1, 1, "o", "u", None, None, "1", None, 0), (1, 3, *[None] * 7)]
    assert {r["change_id"] for r in seen[0].collect()} == {0, 1}
    assert "made up" not in str(seen[0].collect())


def test_cube_keeps_nulls_and_subtotals_apart(spark):
    rows = spark.createDataFrame([("1", None, "d"), ("1", None, None), ("1", "x", "d")], "day string, os string, device string")
    got = {tuple(r) for r in U.event_cube(rows, ["os"]).select("by_os", "os", "events", "devices").collect()}
    assert got == {(False, None, 3, 1), (True, None, 2, 1), (True, "x", 1, 1)}


def test_cube_matches_plain_counts_and_shuffles_no_copies(spark):
    rnd = random.Random(2)
    rows = [(rnd.choice("12"), *(rnd.choice(["", "x", None]) for _ in range(3)), rnd.choice(["busy", "busy", "d1", "", None])) for _ in range(200)]
    expected = {}
    for day, *values, device in rows:
        for by in itertools.product([False, True], repeat=3):
            group = expected.setdefault((day, *by, *(v if b else None for b, v in zip(by, values))), [0, set()])
            group[0] += 1
            group[1] |= {device} - {None}
    cube = U.event_cube(spark.createDataFrame(rows, "day string, a string, b string, c string, device string"), ["a", "b", "c"])
    got = cube.select("day", "by_a", "by_b", "by_c", "a", "b", "c", "events", "devices").collect()
    assert len(got) == len(expected)
    assert {tuple(r)[:7]: [r["events"], r["devices"]] for r in got} == {k: [n, len(d)] for k, (n, d) in expected.items()}
    copied = cube._jdf.queryExecution().executedPlan().toString().split("Generate explode")[0]
    assert copied.count("Exchange") == 1  # of the counts per group
    assert "REPARTITION_BY_NUM" in cube._jdf.queryExecution().executedPlan().toString()  # not merged before copies are made


def test_retention_counts_late_events_on_their_own_day(spark):
    day = 86_400_000
    rows = [("a", 5 * day), ("a", 7 * day + 1), ("a", 7 * day), ("b", 6 * day - 1), (None, 9 * day), ("c", 7 * day)]
    for order in (rows, rows[::-1]):
        got = U.device_retention(spark.createDataFrame(order, "device string, time long")).orderBy("cohort_day", "days_since")
        assert [tuple(r) for r in got.collect()] == [
            ("19700106", 0, 2, 2, 1.0), ("19700106", 2, 1, 2, 0.5), ("19700108", 0, 1, 1, 1.0)]


def test_a_busy_key_joins_like_any_other(spark, monkeypatch):
    from eventide.operators import joins
    monkeypatch.setattr(joins, "FEW_ROWS", 1000)
    rows = spark.range(30_000).select(F.when(F.col("id") % 3 > 0, F.col("id")).otherwise(0).alias("k"), "id")
    values = rows.groupBy("k").agg(F.max("id").alias("top"), F.count("*").alias("_rows"))
    got = joins.join_with_busy_keys(rows, values, "k")
    assert got.columns == ["k", "id", "top"]
    assert got.agg(F.count("*"), F.expr("count_if(k = 0 and top = 29997)")).first()[:] == (30_000, 10_000)
