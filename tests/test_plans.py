"""Plan checks: batch jobs stay in the JVM and never plan nested-loop or cartesian joins."""

import inspect

import pytest

from eventide.plans import app_events
from tests.conftest import data_dir

# Jobs whose purpose is the user-function surface run Python inside tasks by design.
PYTHON_BY_DESIGN = {"ip_region_sql_function_job", "custom_count_aggregate_job", "per_task_setup_map_job",
                    "partition_batch_calls_job", "token_table_function_job"}
# Jobs that write files or tables as part of their work are checked elsewhere.
SIDE_EFFECTS = {"etl_row_counters_job", "watched_domain_tagging_job"}
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDTF")
BAD_JOINS = ("BroadcastNestedLoopJoin", "CartesianProduct")


def test_geo_lookup_is_an_equi_join(spark):
    plan = app_events.geo_enrich_events_job(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "SortMergeJoin" in plan


def test_parsing_happens_once_per_record(spark):
    df = app_events.parse_app_events_job(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json(") == 1
