"""Jobs whose results are approximate or not stated in SQL, checked by brute force or by law."""

import json
import math
import re

from pyspark.sql import functions as F

from eventide.plans import app_events as A
from eventide.plans import changes as C
from eventide.plans import traffic as T
from tests.conftest import data_dir

SF = "sf0.01"


def java_double(x: float) -> str:
    """Reference rendering of a double the way the JVM prints it."""
    if x == 0:
        return "0.0"
    if 1e-3 <= abs(x) < 1e7:
        s = repr(float(x))
        return s if "." in s or "e" in s else s + ".0"
    m, e = f"{x:.17e}".split("e")
    r = repr(float(x))
    digits = r.replace("-", "").replace(".", "").split("e")[0].lstrip("0") if "e" not in r else \
        r.split("e")[0].replace("-", "").replace(".", "")
    digits = digits.rstrip("0") or "0"
    exp = int(e)
    mant = digits[0] + "." + (digits[1:] or "0")
    return ("-" if x < 0 else "") + mant + "E" + str(exp)


def test_bloom_flags_are_true_first_sights(spark):
    bloom = A.first_seen_devices_bloom_job(spark, data_dir(SF))
    exact = A.first_seen_devices(A.startup_rows(spark, data_dir(SF))).select("record_id", "_first")
    joined = bloom.join(exact, "record_id").collect()
    assert len(joined) == bloom.count()
    assert all(r["_first"] for r in joined if r["flag_new"])
    per_type = {}
    for r in joined:
        if r["_first"]:
            t = per_type.setdefault(r["device_type"], [0, 0])
            t[0] += 1
            t[1] += int(r["flag_new"])
    for total, hit in per_type.values():
        if total >= 1000:
            assert hit >= 0.97 * total


def test_hourly_devices_within_error(spark):
    approx = {(r["hour_start"], r["device_type"]): r for r in A.hourly_active_devices_approx_job(spark, data_dir(SF)).collect()}
    ev = A.app_events(spark, data_dir(SF)).filter(F.col("device").isNotNull() & F.col("device_type").isNotNull()
                                                 & (F.col("time") >= 978307200000))
    exact = ev.groupBy((F.col("time") - F.col("time") % 3600000).alias("h"), "device_type").agg(
        F.countDistinct("device").alias("n"), F.count(F.lit(1)).alias("e")).collect()
    assert len(exact) == len(approx)
    for r in exact:
        a = approx[(r["h"], r["device_type"])]
        assert a["events"] == r["e"]
        assert abs(a["devices"] - r["n"]) <= (2 if r["n"] < 20 else 0.1 * r["n"])


def test_quantiles_are_data_values_near_exact_rank(spark):
    got = {r["domain"]: r for r in T.traffic_quantiles_approx_job(spark, data_dir(SF)).collect()}
    values = {}
    for r in T.access_rows(spark, data_dir(SF)).select("domain", "traffic").collect():
        values.setdefault(r["domain"], []).append(r["traffic"])
    for d, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[d]["rows"] == n
        for q, col in ((0.5, "p50"), (0.95, "p95")):
            v = got[d][col]
            assert v in vs
            target = math.ceil(q * n)
            lo, hi = vs.index(v) + 1, n - vs[::-1].index(v)
            tol = 0.01 * n + 1
            assert lo - tol <= target <= hi + tol


def test_render_record_text(spark):
    rows = T.render_record_text_job(spark, data_dir(SF)).join(T.access_rows(spark, data_dir(SF)), "seq").collect()
    for r in rows:
        assert r["text"] == f"Access{{time={r['time']}, domain='{r['domain']}', traffic={java_double(r['traffic'])}}}"


def test_kv_hash_values(spark):
    for r in T.traffic_to_kv_hash_job(spark, data_dir(SF)).collect():
        assert r["hash"] == "domain-traffic" and r["value"] == java_double(r["traffic"])


def _camel(k: str) -> str:
    parts = k.split("_")
    return parts[0].lower() + "".join(p[:1].upper() + p[1:].lower() for p in parts[1:])


def test_cdc_insert_json_brute_force(spark):
    got = sorted((r["change_id"], r["row_no"], r["json"]) for r in C.cdc_insert_rows_json_job(spark, data_dir(SF)).collect())
    seen, exp = set(), []
    from eventide.sources.tables import read_table
    for r in read_table(spark, data_dir(SF), "db_changes").collect():
        if r["change_id"] in seen:
            continue
        seen.add(r["change_id"])
        if r["table_name"] != "user_profile" or r["event_type"].lower() != "insert":
            continue
        for i, img in enumerate(r["after_rows"], start=1):
            obj = {_camel(k): v for k, v in img.items()}
            exp.append((r["change_id"], i, json.dumps(dict(sorted(obj.items())), ensure_ascii=False,
                                                      separators=(",", ":"))))
    assert got == sorted(exp)


def _java_split(line):
    parts = line.split(",")
    while len(parts) > 1 and parts[-1] == "":
        parts.pop()
    return [] if parts == [""] and line != "" else parts


def _strip(s):
    return re.sub(r"^[\x00-\x20]+|[\x00-\x20]+$", "", s)


def test_custom_partition_places_rows_physically(spark):
    df = T.custom_partition_by_domain_job(spark, data_dir(SF))
    rows = df.collect()
    domains = sorted({r["domain"] for r in rows})
    for r in rows:
        want = 0 if r["domain"] == domains[0] else 1 if r["domain"] == domains[1] else 2
        assert r["partition_id"] == want


def test_etl_counters_obey_laws(spark):
    c = A.etl_row_counters_job(spark, data_dir(SF)).first()
    assert c["read"] == c["parsed"] + c["rejected"]
    assert c["parsed"] == A.parse_app_events_job(spark, data_dir(SF)).count()
    assert c["written"] == A.app_event_etl_job(spark, data_dir(SF)).count()
    assert c["rejected"] == A.dead_letter_job(spark, data_dir(SF)).count()


def test_mappers_keep_every_row(spark):
    access = {r["seq"]: r for r in T.access_rows(spark, data_dir(SF)).collect()}
    a = T.per_task_setup_map_job(spark, data_dir(SF)).collect()
    b = T.partition_batch_calls_job(spark, data_dir(SF)).collect()
    assert sorted(r["seq"] for r in a) == sorted(access) == sorted(r["seq"] for r in b)
    for r in a:
        assert abs(r["traffic_kb"] * 1024 - access[r["seq"]]["traffic"]) < 1e-6
        assert r["site"] == ".".join(r["domain"].split(".")[-2:])
