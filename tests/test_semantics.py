"""Edge cases of the operators on small rows built here, including odd rows."""

import math
import random

import pytest
from pyspark.sql import functions as F

from eventide.functions.numbers import java_double_text
from eventide.functions.text import split_drop_trailing, strip_control, tokenize
from eventide.functions.times import datetime_text, day_text, hour_text, yyyymmddhhmm_to_millis
from eventide.operators.cdc import insert_rows_json, snake_to_lower_camel, table_snapshot
from eventide.operators.joins import window_left_join
from eventide.operators.lateness import is_late, with_watermark_before
from eventide.operators.parse import parse_app_events, parse_traffic_lines, rejected_app_events
from eventide.operators.patterns import consecutive_pairs
from eventide.operators.windows import count_windows, sessions
from eventide.schemas import DB_CHANGES, TOPIC_RECORD


def col_values(df, c):
    return [r[0] for r in df.select(c).collect()]


def test_split_matches_java_semantics(spark):
    df = spark.createDataFrame([("a,,b,,",), (",a",), ("",), (",",), (",,,",), ("x",)], "s string")
    got = col_values(df.select(split_drop_trailing(F.col("s")).alias("t")), "t")
    assert got == [["a", "", "b"], ["", "a"], [""], [], [], ["x"]]


def test_trim_removes_control_characters_only(spark):
    df = spark.createDataFrame([(" \t a b\x01 ",), (" x ",)], "s string")
    assert col_values(df.select(strip_control(F.col("s")).alias("t")), "t") == ["a b", " x "]


def test_tokenize_variants(spark):
    df = spark.createDataFrame([(" Flux, flux ,,",)], "s string")
    row = df.select(tokenize(F.col("s"), lower=True, trim=True).alias("a"),
                    tokenize(F.col("s"), lower=True, trim=True, drop_empty=True).alias("b"),
                    tokenize(F.col("s")).alias("c")).first()
    assert row["a"] == ["flux", "flux"] and row["b"] == ["flux", "flux"] and row["c"] == [" Flux", " flux "]


def test_java_double_text(spark):
    vals = [6000.0, 1e7, 123.45, 0.0, 2.5e-4, 0.001, 9999999.0]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    got = col_values(df.select(java_double_text(F.col("x")).alias("t")), "t")
    assert got == ["6000.0", "1.0E7", "123.45", "0.0", "2.5E-4", "0.001", "9999999.0"]


def test_time_parts_are_utc(spark):
    df = spark.createDataFrame([(1653886800,), (1772411241732,), (0,)], "t long")
    rows = df.select(day_text(F.col("t")).alias("d"), hour_text(F.col("t")).alias("h"),
                     datetime_text(F.col("t")).alias("x")).collect()
    assert (rows[0]["d"], rows[0]["h"]) == ("19700120", "03")
    assert rows[1]["x"] == "2026-03-02 00:27:21"
    assert (rows[2]["d"], rows[2]["h"], rows[2]["x"]) == ("19700101", "00", "1970-01-01 00:00:00")


def test_minute_numbers(spark):
    df = spark.createDataFrame([(202512120010,), (202502300010,), (202512122460,), (12,)], "t long")
    got = col_values(df.select(yyyymmddhhmm_to_millis(F.col("t")).alias("m")), "m")
    assert got == [1765498200000, None, None, None]


def _records(spark, values):
    rows = [("t", 0, i, None, None if v is None else v.encode("utf-8"), __import__("datetime").datetime(2026, 3, 2))
            for i, v in enumerate(values)]
    return spark.createDataFrame(rows, TOPIC_RECORD)


def test_event_parsing_rules(spark):
    # made-up payloads for the test, some deliberately broken
    vals = ['{"nu":1,"os":"a"}', '{}', '{"nu":"1"}', ' {"nu":2} ', '﻿{"nu":3}', '{"nu":4', 'null', '[]', '',
            '<html>', '{"nu":1.0}', '{"nu":true}', '{"time":"17"}', None, '{"event":"startup","product":{"name":"p"}}']
    recs = _records(spark, vals)
    ok = {r["offset"]: r for r in parse_app_events(recs).collect()}
    assert sorted(ok) == [0, 1, 2, 3, 12, 14]
    assert ok[1]["nu"] == 0 and ok[1]["time"] == 0 and ok[2]["nu"] == 1 and ok[3]["nu"] == 2
    assert ok[12]["time"] == 17 and ok[14]["product"] == "p" and ok[14]["category"] is None
    bad = {r["offset"]: r["reason"] for r in rejected_app_events(recs).collect()}
    assert bad == {4: "not_json", 5: "not_json", 6: "not_json", 7: "not_json", 8: "not_json", 9: "not_json",
                   10: "bad_field", 11: "bad_field", 13: "not_json"}


def test_repeated_records_count_once(spark):
    recs = _records(spark, ['{"nu":1}'])
    assert parse_app_events(recs.unionByName(recs)).count() == 1


def test_traffic_line_parsing(spark):
    lines = ["202512120010,shop.example,2000", " 202512120010\t, A.com ,6000,", "x,a.com,1", "1,,5", "1,b,n/a",
             "1,b,NaN", "1,b,1e3", "1,b,1,5", "", "time,domain,traffic", "1,b", "+5,c,-.5"]
    df = spark.createDataFrame(list(enumerate(lines, start=1)), "seq long, line string")
    got = {r["seq"]: (r["time"], r["domain"], r["traffic"]) for r in parse_traffic_lines(df).collect()}
    assert got == {1: (202512120010, "shop.example", 2000.0), 2: (202512120010, "A.com", 6000.0),
                   7: (1, "b", 1000.0), 8: (1, "b", 1.0), 12: (5, "c", -0.5)}


def test_sql_totals_take_values_of_any_size(spark):
    from eventide.plans.traffic import TRAFFIC_SUM_SQL
    rows = [("a", 1e30), ("a", 1.0), ("b", float("inf")), ("c", 0.1), ("c", 0.2), ("d", None)]
    spark.createDataFrame(rows, "domain string, traffic double").createOrReplaceTempView("access")
    got = {r["domain"]: (r["total"], r["rows"]) for r in spark.sql(TRAFFIC_SUM_SQL).collect()}
    assert got == {"a": (1e30, 2), "b": (float("inf"), 1), "c": (0.3, 2), "d": (0.0, 1)}


def test_product_may_be_any_json_value_and_quotes_are_double(spark):
    values = ['{"product":"phone","nu":1}', "{'nu':1}", '{"product":{"category":"c","name":"n\\"1"}}', '{"product":[1]}',
              '{"product":5,"device":"d"}', '{"product":null}', '{"product":{"name":7}}']
    got = {r["offset"]: (r["category"], r["product"]) for r in parse_app_events(_records(spark, values)).collect()}
    none = (None, None)
    assert [got.get(k, "rejected") for k in sorted({*got, *range(min(got), min(got) + len(values))})] == [
        none, "rejected", ("c", 'n"1'), none, none, none, (None, "7")]


def test_bloom_filter_equals_a_sequential_one(spark):
    from eventide.operators.first_seen import bloom_parameters, bloom_positions, mark_first_seen_bloom
    rnd = random.Random(2)
    rows = [(i, rnd.choice(["t", "u", None]), rnd.choice([None, *map(str, range(90))])) for i in range(600)]
    df = spark.createDataFrame(rows, "id long, kind string, device string")
    size = {"capacity": 40, "fpp": 0.2}
    bits = {r["id"]: r["p"] for r in df.withColumn("p", bloom_positions(F.col("device"), *bloom_parameters(40, 0.2))).collect()}
    seen, expected = set(), {}
    for i, kind, device in rows:
        own = {(kind, b) for b in bits[i]} if kind and device else set()
        expected[i] = not own <= seen
        seen |= own
    got = mark_first_seen_bloom(df, "kind", "device", ["id"], "id", **size).select("id", "flag_new").collect()
    assert len(got) == len(rows)
    assert dict(map(tuple, got)) == expected


def test_count_windows_keep_complete_groups(spark):
    df = spark.createDataFrame([(i, "k", float(i)) for i in range(1, 8)], "seq long, domain string, traffic double")
    out = count_windows(df, ["domain"], "seq", 3, [F.sum("traffic").alias("total")], bucket_width=2).collect()
    assert sorted((r["window_no"], r["first_seq"], r["last_seq"], r["total"]) for r in out) == \
        [(1, 1, 3, 6.0), (2, 4, 6, 15.0)]


def test_lateness_is_per_window(spark):
    # times 3000, 1000, 6000, 2000 with 5 s windows and no delay: only 2000 is late
    rows = [(3000, 1), (1000, 2), (6000, 3), (2000, 4)]
    df = spark.createDataFrame(rows, "time long, a long").withColumn("_b", F.col("a"))
    marked = with_watermark_before(df, "time", ["a"], F.col("_b"), 0)
    late = marked.withColumn("late", is_late(F.col("time") - F.col("time") % 5000 + 5000, F.col("watermark")))
    assert sorted(r["time"] for r in late.filter("late").collect()) == [2000]


def test_window_join_edges_and_duplicates(spark):
    items = spark.createDataFrame([(1, "o1", 4999), (2, "o2", 100), (3, "o2", 200), (4, None, 10)],
                                  "item_id long, order_id string, t long")
    orders = spark.createDataFrame([("o1", 5000), ("o2", 300), ("o2", 400)], "order_id string, ot long")
    out = window_left_join(items, orders, "order_id", "t", "ot", 5000).collect()
    assert sorted((r["item_id"], r["ot"]) for r in out) == [(1, None), (2, 300), (2, 400), (3, 300), (3, 400),
                                                            (4, None)]


def test_login_pattern_adjacency_and_boundary(spark):
    rows = [(1, "001", "success", 18), (2, "002", "failure", 52), (3, "002", "failure", 53), (4, "002", "failure", 54),
            (5, "002", "success", 59), (6, "002", "failure", 58), (7, "003", "failure", 10), (8, "003", "success", 11),
            (9, "003", "failure", 12), (10, "004", "failure", 0), (11, "004", "failure", 3)]
    df = spark.createDataFrame(rows, "seq long, user_id string, result string, time long")
    hit = F.coalesce(F.col("result") == "failure", F.lit(False))
    got = sorted((r["first_seq"], r["second_seq"]) for r in consecutive_pairs(df, "user_id", "time", "seq", hit, 3,
                                                                              bucket_width=20).collect())
    assert got == [(2, 3), (3, 4)]
    inc = sorted((r["first_seq"], r["second_seq"]) for r in consecutive_pairs(df, "user_id", "time", "seq", hit, 3,
                                                                              inclusive=True).collect())
    assert inc == [(2, 3), (3, 4), (10, 11)]


def test_sessions_merge_across_buckets(spark):
    rows = [("d", 0), ("d", 1000), ("d", 1000 + 1800000), ("d", 5000000), ("e", 7)]
    df = spark.createDataFrame(rows, "device string, time long").withColumn("event", F.lit("x"))
    out = sessions(df, "device", "time", 1800000, [("startups", F.count(F.when(F.col("event") == "startup", 1)))],
                   bucket_ms=1000).collect()
    assert sorted((r["device"], r["session_start"], r["session_end"], r["events"]) for r in out) == \
        [("d", 0, 1000 + 3600000, 3), ("d", 5000000, 6800000, 1), ("e", 7, 1800007, 1)]


def test_camel_case_keys_and_sorted_json(spark):
    df = spark.createDataFrame([("user_name",), ("a__b",), ("X_Y_zED",)], "k string")
    assert col_values(df.select(snake_to_lower_camel(F.col("k")).alias("c")), "c") == ["userName", "aB", "xYZed"]
    import datetime
    ts = datetime.datetime(2026, 3, 2)
    # invented change events for the test: an insert of two rows, an update, a delete
    ev = [(1, "f", 1, "s", "user_profile", "INSERT", ts, [{"user_id": "1", "user_name": "Ärne"},
                                                           {"user_id": "2", "user_name": None}], None),
          (2, "f", 2, "s", "user_profile", "UPDATE", ts, [{"user_id": "1", "user_name": "B"}], None),
          (3, "f", 3, "s", "user_profile", "DELETE", ts, [{"user_id": "2", "user_name": None}], None),
          (4, "f", 4, "s", "user_profile", "insert", ts, [{"user_id": "3"}], None)]
    changes = spark.createDataFrame(ev, DB_CHANGES)
    js = sorted((r["change_id"], r["row_no"], r["json"]) for r in insert_rows_json(changes, "user_profile").collect())
    assert js == [(1, 1, '{"userId":"1","userName":"Ärne"}'), (1, 2, '{"userId":"2","userName":null}'),
                  (4, 1, '{"userId":"3"}')]
    snap = {r["user_id"]: r["user_name"] for r in table_snapshot(changes, "user_profile", "user_id",
                                                                 ["user_id", "user_name"]).collect()}
    assert snap == {"1": "B", "3": None}


@pytest.mark.parametrize("sf", ["odd"])
def test_every_app_event_job_runs_on_odd_rows(spark, sf):
    from eventide.plans import app_events as A
    from tests.conftest import data_dir
    for job in (A.top_products_job, A.first_seen_devices_job, A.geo_enrich_events_job, A.session_windows_per_device_job,
                A.app_event_window_counts_job, A.dead_letter_job):
        assert job(spark, data_dir(sf)).count() >= 0


def test_generated_rows_are_deterministic(spark):
    from eventide.sources.generated import generated_access
    a = generated_access(spark, 300, partitions=3)
    b = generated_access(spark, 300, partitions=5)
    assert sorted(a.collect()) == sorted(b.collect())
    row = a.agg(F.min("traffic"), F.max("traffic"), F.countDistinct("domain"), F.countDistinct("time")).first()
    assert 1000.0 <= row[0] and row[1] < 1001.0 and row[2] == 3 and row[3] == 1


def test_predicates_null_handling(spark):
    from eventide.functions.predicates import equals, greater_than, not_equals_keep_null, present
    df = spark.createDataFrame([("startup", 5000.0), (None, None), ("", 4000.0), ("click", 4001.0)], "e string, t double")
    assert df.filter(equals(F.col("e"), "startup")).count() == 1
    assert df.filter(not_equals_keep_null(F.col("e"), "startup")).count() == 3
    assert df.filter(present(F.col("e"))).count() == 2
    assert sorted(r[0] for r in df.filter(greater_than(F.col("t"), 4000)).select("t").collect()) == [4001.0, 5000.0]


def test_window_apply_sees_whole_windows(spark):
    import pandas as pd

    from eventide.operators.windows import assign_tumbling, window_apply
    df = spark.createDataFrame([("a", 1000, 5.0), ("a", 2000, 7.0), ("a", 3_700_000, 1.0)],
                               "domain string, ms long, traffic double")
    hourly = assign_tumbling(df, "ms", 3_600_000)

    def largest(pdf: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"domain": [pdf["domain"].iloc[0]], "window_start": [pdf["window_start"].iloc[0]],
                             "max_traffic": [pdf["traffic"].max()], "rows": [len(pdf)]})

    out = window_apply(hourly, ["domain", "window_start"], largest,
                       "domain string, window_start long, max_traffic double, rows long").collect()
    assert sorted((r["window_start"], r["max_traffic"], r["rows"]) for r in out) == [(0, 7.0, 2), (3600000, 1.0, 1)]


def test_text_after_the_object_does_not_parse(spark):
    # made-up payloads for the test: one object followed by more text
    recs = _records(spark, ['{"nu":1}}', '{"nu":1} x', '{"a":1},{"b":2}', '{"a":1} {"b":2}', ' {"nu":1}\n'])
    assert sorted(r["offset"] for r in parse_app_events(recs).collect()) == [4]


def test_sliding_count_windows(spark):
    from eventide.operators.windows import sliding_count_windows
    df = spark.createDataFrame([(i, "k", float(i)) for i in range(1, 9)] + [(20, "m", 1.0)],
                               "seq long, domain string, traffic double")
    out = sliding_count_windows(df, ["domain"], "seq", "traffic", 4, 2, bucket_width=3).collect()
    assert sorted((r["domain"], r["window_no"], r["first_seq"], r["last_seq"], r["total"]) for r in out) == \
        [("k", 1, 1, 4, 10.0), ("k", 2, 3, 6, 18.0), ("k", 3, 5, 8, 26.0)]


def test_results_do_not_depend_on_the_session_time_zone(spark):
    from eventide.plans import app_events as A
    from eventide.plans import traffic as T
    from tests.conftest import data_dir
    jobs = (A.event_time_parts_job, T.traffic_window_sum_all_job)
    utc = [sorted(map(tuple, j(spark, data_dir("sf0.001")).collect())) for j in jobs]
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        other = [sorted(map(tuple, j(spark, data_dir("sf0.001")).collect())) for j in jobs]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert utc == other


def test_any_event_time_has_a_date(spark):
    from pyspark.sql import functions as F

    from eventide.functions.times import datetime_text, day_text
    times = [0, 1771234567890, 1771234567890123456, 2 ** 63 - 1, -1, None]
    df = spark.createDataFrame([(t,) for t in times], "t long")
    got = [tuple(r) for r in df.select(day_text(F.col("t")), datetime_text(F.col("t"))).collect()]
    assert got[0] == ("19700101", "1970-01-01 00:00:00") and got[1] == ("20260216", "2026-02-16 09:36:07")
    assert got[4] == ("19691231", "1969-12-31 23:59:59") and got[5] == (None, None)
    assert all(day and text for day, text in got[2:4])


def test_region_function_takes_large_and_empty_range_tables(spark):
    from eventide.operators.udfs import register_ip_parser
    # Made-up ranges of six addresses with a gap of four after each, up to the last address there is.
    top = 2**32 - 1
    ranges = spark.range(300_001).select(
        (top - 5 - F.col("id") * 10).alias("start_ip"), (top - F.col("id") * 10).alias("end_ip"),
        F.concat(F.lit("p"), F.col("id") % 7).alias("province"), F.when(F.col("id") % 3 > 0, F.concat(F.lit("c"), F.col("id") % 5)).alias("city"))
    numbers = [top, top - 5, top - 6, top - 10, top - 3_000_005, top - 3_000_006, 0]
    texts = [".".join(str(n >> k & 255) for k in (24, 16, 8, 0)) for n in numbers] + ["1.2.3", "1.2.3.256", None]
    addresses = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, ip string")
    for table, regions in ((ranges, ["p0--", "p0--", "-", "p1-c1", "p1--", "-", "-"]), (ranges.limit(0), ["-"] * 7)):
        register_ip_parser(spark, table, "region_of")
        got = addresses.selectExpr("i", "region_of(ip) AS region").orderBy("i").collect()
        assert [r["region"] for r in got] == [*regions, "-", "-", "-"]
