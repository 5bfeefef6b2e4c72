"""App-event jobs against SQL that states their results, on the sf0.01 tables."""

import pytest

from eventide.plans import app_events as A
from tests.conftest import assert_same_rows, data_dir

CASES = [
    (A.parse_app_events_job, A.PARSE_APP_EVENTS_SQL, ()),
    (A.dead_letter_job, A.DEAD_LETTER_SQL, ()),
    (A.top_products_job, A.TOP_PRODUCTS_SQL, ()),
    (A.startup_counts_by_os_job, A.STARTUP_COUNTS_BY_OS_SQL, ()),
    (A.startup_counts_total_job, A.STARTUP_COUNTS_TOTAL_SQL, ()),
    (A.startup_counts_by_province_job, A.STARTUP_COUNTS_BY_PROVINCE_SQL, ()),
    (A.geo_enrich_events_job, A.GEO_ENRICH_EVENTS_SQL, ()),
    (A.ip_region_sql_function_job, A.IP_REGION_SQL, ()),
    (A.app_event_etl_job, A.APP_EVENT_ETL_SQL, ("loaded_at_ms",)),
    (A.first_seen_devices_job, A.FIRST_SEEN_DEVICES_SQL, ()),
    (A.first_two_events_per_device_job, A.FIRST_TWO_EVENTS_SQL, ()),
    (A.custom_count_aggregate_job, A.CUSTOM_COUNT_SQL, ()),
    (A.event_time_parts_job, A.EVENT_TIME_PARTS_SQL, ()),
    (A.daily_new_devices_by_channel_job, A.DAILY_NEW_DEVICES_SQL, ()),
    (A.province_hourly_event_counts_job, A.PROVINCE_HOURLY_SQL, ()),
    (A.product_funnel_daily_job, A.PRODUCT_FUNNEL_SQL, ()),
    (A.event_lateness_report_job, A.EVENT_LATENESS_SQL, ()),
    (A.redelivered_record_report_job, A.REDELIVERED_SQL, ()),
    (A.app_event_window_counts_job, A.APP_EVENT_WINDOW_COUNTS_SQL, ()),
    (A.late_events_side_output_job, A.LATE_EVENTS_SQL, ()),
    (A.ingest_time_window_counts_job, A.INGEST_TIME_WINDOW_SQL, ()),
    (A.session_windows_per_device_job, A.SESSION_WINDOWS_SQL, ()),
    (A.union_event_streams_job, A.UNION_EVENT_STREAMS_SQL, ()),
    (A.app_event_dedup_job, A.APP_EVENT_DEDUP_SQL, ()),
    (A.new_devices_by_province_job, A.NEW_DEVICES_BY_PROVINCE_SQL, ()),
    (A.session_summary_daily_job, A.SESSION_SUMMARY_DAILY_SQL, ()),
    (A.etl_row_counters_job, A.ETL_ROW_COUNTERS_SQL, ()),
]


@pytest.mark.parametrize("job,sql,drop", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, duck, job, sql, drop):
    assert_same_rows(job(spark, data_dir("sf0.01")), sql, duck, drop=drop)
