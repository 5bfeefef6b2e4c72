"""Jobs that run as streams equal the SQL that states their final results."""

import pytest
from pyspark.sql import functions as F

from eventide.plans import activity as L
from eventide.plans import app_events as A
from eventide.plans import shop as S
from eventide.plans import streams as ST
from eventide.plans import traffic as T
from eventide.sources.tables import read_table
from tests.conftest import data_dir, rows_of


def test_stream_job_restart_adds_nothing(spark, tmp_path):
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    first = ST.app_event_dedup_stream_job(spark, data_dir("sf0.001"), out, ck).count()
    again = ST.app_event_dedup_stream_job(spark, data_dir("sf0.001"), out, ck).count()
    assert first == again == A.app_event_dedup_job(spark, data_dir("sf0.001")).count()


@pytest.mark.parametrize("cuts", [[0.2, 0.5, 0.9], [0.7]])
def test_alerts_and_joins_hold_for_any_cut_and_restart(spark, tmp_path, cuts):
    """Each cut is a stop: the next run goes on from the checkpoint with the files that came since."""
    logins = read_table(spark, data_dir("sf0.001"), "login_events")
    # made-up attempts that arrive last: one separates two failures, one completes a pair
    pairs = L.login_failure_alerts_job(spark, data_dir("sf0.001")).where("first_time < second_time").limit(1).collect()
    assert pairs
    late = [(10 ** 9, pairs[0]["user_id"], None, "success", pairs[0]["first_time"]), (10 ** 9 + 1, "late", None, "failure", 59),
            (10 ** 9 + 2, "late", None, "failure", 61), (10 ** 9 + 3, "late", None, "failure", 64)]
    logins = logins.union(spark.createDataFrame(late, logins.schema))
    feeds = {"login_events": logins, "shop_items": read_table(spark, data_dir("sf0.001"), "shop_items"),
             "shop_orders": read_table(spark, data_dir("sf0.001"), "shop_orders")}
    base = str(tmp_path / "tables")
    edges = {name: df.approxQuantile("seq", cuts, 0.001) for name, df in feeds.items()}
    edges["shop_orders"] = edges["shop_orders"][::-1] if len(cuts) == 1 else [e * 0.7 for e in edges["shop_orders"]]
    for step in range(len(cuts) + 1):
        for name, df in feeds.items():
            low = edges[name][step - 1] if step else float("-inf")
            high = edges[name][step] if step < len(cuts) else float("inf")
            df.where((F.col("seq") > low) & (F.col("seq") <= high)).coalesce(1).write.mode("append").parquet(f"{base}/{name}.parquet")
        folders = [(str(tmp_path / f"{job}-out"), str(tmp_path / f"{job}-state")) for job in ("alerts", "join")]
        alerts = ST.login_failure_alerts_stream_job(spark, base, *folders[0])
        joined = ST.order_item_window_join_stream_job(spark, base, *folders[1])
        # what stands after each stop is the batch result over all that has arrived
        for got, batch in ((alerts, L.login_failure_alerts_job), (joined, S.order_item_window_join_job)):
            columns = [c for c in got.columns if c != "msg"]
            expected = batch(spark, base)
            assert rows_of([r.asDict() for r in got.collect()], columns) == rows_of([r.asDict() for r in expected.collect()], columns)
    assert (10 ** 9 + 1, 10 ** 9 + 2) in {(r["first_seq"], r["second_seq"]) for r in alerts.collect()}


def test_top_products_stream_counts_all_that_is_in_time(spark, tmp_path):
    """Counts lie between those without late events and those with them, and ranks follow from them."""
    base = str(tmp_path / "tables")
    records = read_table(spark, data_dir("sf0.001"), "app_log")
    middle = records.select(F.percentile_approx(F.unix_micros("timestamp"), 0.4)).first()[0]
    out, state = str(tmp_path / "out"), str(tmp_path / "state")
    first = F.unix_micros("timestamp") <= middle
    records.where(first).coalesce(1).write.parquet(f"{base}/app_log.parquet")
    ST.top_products_stream_job(spark, base, out, state, finish=False)
    records.where(~first).coalesce(1).write.mode("append").parquet(f"{base}/app_log.parquet")
    got = ST.top_products_stream_job(spark, base, out, state).collect()
    events = A.app_events(spark, base)
    window = ["event", "category", "window_start"]
    least, most = ({tuple(r)[:4]: r["count"] for r in A.top_products(events, delay_ms=delay, n=10 ** 6).select(
        *window, "product", "count").collect()} for delay in (20_000, 10 ** 15))
    ranked = {}
    for r in got:
        ranked.setdefault(tuple(r[c] for c in window), []).append(r)
    assert {k[:3] for k in least} <= set(ranked) <= {k[:3] for k in most}
    assert len(got) == len({(*(r[c] for c in window), r["rank"]) for r in got})
    for key, rows in ranked.items():
        rows.sort(key=lambda r: r["rank"])
        assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
        assert [(-r["count"], r["product"]) for r in rows] == sorted((-r["count"], r["product"]) for r in rows)
        for r in rows:
            assert least.get((*key, r["product"]), 0) <= r["count"] <= most[(*key, r["product"])]
        left = {p: c for (*k, p), c in least.items() if tuple(k) == key and p not in {r["product"] for r in rows}}
        assert all(len(rows) == 3 and (-c, p) > (-rows[-1]["count"], rows[-1]["product"]) for p, c in left.items())
