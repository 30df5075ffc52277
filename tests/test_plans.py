"""Physical-plan checks: the batch jobs stay inside the JVM (no Python
evaluation), never form a Cartesian product or nested-loop join, prune
columns at the scan, and plan distinct-session counts without Expand."""

from __future__ import annotations

import re

import pytest

from roastlab import jobs
from roastlab.operators.staging import stage_web_events
from roastlab.schemas import raw_schema
from roastlab.streaming.events import one_per_event

BATCH_JOBS = [
    "stage_web_events", "order_line_items", "order_totals", "customer_order_sequence", "fct_orders",
    "dim_customers", "dim_products", "daily_kpis", "product_performance", "customer_cohorts",
    "inventory_risk", "marketing_roi", "latest_stock_per_product", "session_day_funnel",
    "daily_channel_funnel", "viewed_products", "ordered_funnel", "report_kpi_trend", "report_top_products",
    "report_cohorts", "report_inventory_risk", "report_marketing_roi", "monthly_kpis",
    "customer_segment_summary", "calendar_grid", "customer_base_by_day", "sales_velocity",
    "order_event_timeline", "check_unique", "check_relationships", "check_raw_types",
    "raw_repeat_audit", "dropped_rows_audit", "approx_daily_sessions", "payment_method_mix",
    "province_sales", "repeat_purchase_gaps", "monthly_channel_acquisition", "stockout_days",
    "channel_attribution", "products_bought_together", "forecast_product_demand",
]

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin",
             "FlatMapGroupsInPandas", "MapInPandas"]


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_python_or_cartesian(spark, sf0001, name):
    plan = physical_plan(getattr(jobs, name)(spark, sf0001))
    for op in FORBIDDEN:
        assert op not in plan, f"{name} plans {op}"


@pytest.mark.parametrize("name", ["daily_kpis", "daily_channel_funnel", "session_day_funnel", "viewed_products"])
def test_distinct_sessions_without_expand(spark, sf0001, name):
    assert "Expand" not in physical_plan(getattr(jobs, name)(spark, sf0001))


def test_scan_reads_only_needed_columns(spark, sf0001):
    plan = physical_plan(jobs.approx_daily_sessions(spark, sf0001))
    scan = [line for line in plan.split("\n") if "FileScan parquet" in line][0]
    assert "ReadSchema: struct<event_ts:string,session_id:string>" in scan


def test_top_products_is_a_top_k(spark, sf0001):
    plan = physical_plan(jobs.report_top_products(spark, sf0001))
    assert "TakeOrderedAndProject" in plan


def test_latest_snapshot_is_an_aggregate_not_a_window(spark, sf0001):
    plan = physical_plan(jobs.latest_stock_per_product(spark, sf0001))
    assert "Window" not in plan and "partial_max_by" in plan


def test_lines_and_headers_are_shuffled_once_each(spark, sf0001):
    plan = physical_plan(jobs.order_totals(spark, sf0001))
    assert plan.count("Exchange hashpartitioning(order_id") == 2
    assert plan.count("Exchange hashpartitioning") == 3  # the third removes repeats from the catalogue


def test_ordered_funnel_scans_events_once_per_step(spark, sf0001):
    assert physical_plan(jobs.ordered_funnel(spark, sf0001)).count("FileScan parquet") == 5


def shares(spark, query, sf_dir: str, split: str) -> int:
    """The number of tasks that the events are dealt to when files are read in splits of this size."""
    spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    try:
        return int(re.search(r"Exchange hashpartitioning\([^\n]*?, (\d+)\), REPARTITION_BY_NUM", physical_plan(query(spark, sf_dir)))[1])
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


@pytest.mark.parametrize("name", ["session_day_funnel", "ordered_funnel"])
def test_events_are_dealt_to_more_tasks_as_their_files_grow(spark, sf0001, name):
    query = getattr(jobs, name)
    assert shares(spark, query, sf0001, "16k") >= 2 * shares(spark, query, sf0001, "128m")


def test_event_copies_are_dropped_with_one_sort(spark):
    events = spark.createDataFrame([("E1", "2025-03-01 09:00:00", *[None] * 6)], raw_schema("web_events"))
    plan = physical_plan(one_per_event(stage_web_events(events)))
    assert len(re.findall(r"[- ]Sort \[", plan)) == 1
