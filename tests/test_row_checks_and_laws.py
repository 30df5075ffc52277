"""Row checks catch planted faults in mart-shaped rows (made up for the
test), and completed revenue reconciles across marts on the shop data."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from roastlab import jobs
from roastlab.operators import quality


def test_order_revenue_check_flags_each_rule(spark):
    cols = "order_id string, total_items long, gross_revenue decimal(14,2), item_discount_amount decimal(14,2), " \
           "voucher_amount decimal(14,2), total_discount_amount decimal(14,2), net_revenue decimal(14,2)"
    rows = [
        ("ok", 1, D("10"), D("1"), D("1"), D("2"), D("8")),
        ("neg_gross", 1, D("-1"), D("0"), D("0"), D("0"), D("0")),
        ("no_items", 0, D("10"), D("0"), D("0"), D("0"), D("10")),
        ("discount_over_gross", 1, D("10"), D("8"), D("5"), D("13"), D("0")),
        ("net_over_gross", 1, D("10"), D("0"), D("0"), D("0"), D("11")),
        ("null_only", 1, None, None, None, None, None),
    ]
    flagged = {r.order_id for r in quality.check_order_revenue(spark.createDataFrame(rows, cols)).collect()}
    assert flagged == {"neg_gross", "no_items", "discount_over_gross", "net_over_gross"}


def test_kpi_inventory_and_roi_checks(spark):
    kpi_cols = "metric_date date, completed_orders long, purchasing_customers long, gmv decimal(14,2), " \
               "net_revenue decimal(14,2), gross_margin decimal(14,2), units_sold long, sessions long, " \
               "average_order_value decimal(14,2), session_conversion_rate decimal(10,4)"
    day = dt.date(2025, 1, 1)
    kpis = spark.createDataFrame([
        (day, 1, 1, D("1"), D("1"), D("-5"), 1, 1, D("1"), D("1")),
        (day + dt.timedelta(1), 1, 1, D("1"), D("1"), D("-1000000000.01"), 1, 1, D("1"), D("1")),
        (day + dt.timedelta(2), 1, 1, D("1"), D("1"), D("0"), 1, -1, D("1"), D("1")),
    ], kpi_cols)
    assert [r.metric_date for r in quality.check_daily_kpis(kpis).orderBy("metric_date").collect()] == \
        [day + dt.timedelta(1), day + dt.timedelta(2)]
    inv_cols = "product_id string, stock_on_hand int, stock_reserved int, available_stock int, reorder_point int, " \
               "units_sold_30d long, avg_daily_units_30d decimal(10,2), estimated_days_of_cover decimal(10,2)"
    inv = spark.createDataFrame([
        ("ok", 5, 9, 0, 1, 0, D("0"), None),
        ("neg_point", 5, 1, 4, -1, 0, D("0"), None),
    ], inv_cols)
    assert [r.product_id for r in quality.check_inventory(inv).collect()] == ["neg_point"]
    roi_cols = "spend_date date, channel string, spend_amount decimal(14,2), impressions long, clicks long, " \
               "completed_orders long, net_revenue decimal(14,2), cost_per_click decimal(14,2), " \
               "return_on_ad_spend decimal(10,2), customer_acquisition_cost decimal(14,2)"
    roi = spark.createDataFrame([
        (day, "email", D("1"), None, 1, 0, D("0"), D("1"), D("0"), D("0")),
        (day, "referral", D("-1"), 1, 1, 0, D("0"), D("0"), D("0"), D("0")),
    ], roi_cols)
    assert [r.channel for r in quality.check_marketing_roi(roi).collect()] == ["referral"]


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_revenue_reconciles_across_marts(spark, request, which):
    r = jobs.revenue_reconciliation(spark, request.getfixturevalue(which)).first()
    assert r.fct_orders_net == r.dim_customers_net == r.daily_kpis_net
    assert r.cohorts_net == r.fct_orders_net + r.orphan_customer_net
    assert r.product_gross >= r.daily_kpis_gmv
