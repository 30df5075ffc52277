"""Hand-computed expectations over the made-up shop in ``shop_fixture``."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from roastlab import jobs
from roastlab.operators.rollups import customer_rfm
from tests.shop_fixture import TABLES, write_shop
from roastlab.schemas import RAW_COLUMNS


@pytest.fixture(scope="module")
def shop(spark):
    return write_shop(spark)


def by_key(df, key="order_id"):
    return {r[key]: r for r in df.collect()}


def test_staging_keeps_rows_and_normalises(spark, shop):
    c = jobs.stage_customers(spark, shop).collect()
    assert len(c) == 5
    assert {r.province for r in c} >= {"aldmoor ", "westmarch"}
    assert any(r.created_at == dt.datetime(2025, 2, 1, 8, 30, 0, 250000) for r in c)
    e = {r.event_id: r for r in jobs.stage_web_events(spark, shop).collect()}
    assert e["E1"].product_id is None and e["E1"].order_id is None
    assert e["E8"].product_id == " "
    assert e["E2"].event_type == "product_view"
    assert e["E1"].event_date == dt.date(2025, 1, 30) and e["E2"].event_date == dt.date(2025, 1, 31)
    p = {r.product_id: r for r in jobs.stage_products(spark, shop).collect()}
    assert p["P2"].cogs == D("1.01") and p["P2"].list_price == D("0.00")


def test_line_items_and_totals(spark, shop):
    li = {r.order_item_id: r for r in jobs.order_line_items(spark, shop).collect()}
    assert set(li) == {"L01", "L02", "L03", "L04", "L05", "L06", "L07", "L08", "L09"}
    assert li["L03"].net_item_amount == D("0.00")            # NULL discount
    assert li["L04"].gross_item_amount == D("28.50") and li["L04"].net_item_amount == D("0.00")
    assert li["L05"].item_margin == D("-5.50")               # cost above price
    t = by_key(jobs.order_totals(spark, shop))
    assert "O5" not in t and "O4" in t
    assert t["O2"].net_revenue == D("0.00") and t["O2"].total_discount_amount is None
    assert t["O1"].total_items == 3 and t["O1"].gross_revenue == D("20.00")
    assert t["O6"].net_revenue == D("18.50") and t["O6"].gross_margin == D("-19.00")
    assert t["O3"].is_completed_order == 0 and t["O1"].order_month == dt.date(2025, 1, 1)


def test_sequence_and_cohorts(spark, shop):
    s = by_key(jobs.customer_order_sequence(spark, shop))
    assert set(s) == {"O1", "O2", "O6", "O4", "O7"}
    assert [s[o].completed_order_number for o in ["O1", "O2", "O6"]] == [1, 2, 3]
    assert s["O6"].cohort_month == dt.date(2025, 1, 1) and s["O4"].completed_order_number == 1
    cohorts = {(r.cohort_month, r.order_month): r for r in jobs.customer_cohorts(spark, shop).collect()}
    jan = dt.date(2025, 1, 1)
    assert cohorts[(jan, jan)].months_since_first_purchase == 0
    assert cohorts[(jan, dt.date(2025, 3, 1))].months_since_first_purchase == 2
    assert cohorts[(jan, dt.date(2025, 3, 1))].completed_orders == 2


def test_fact_and_customers(spark, shop):
    f = by_key(jobs.fct_orders(spark, shop))
    assert "O4" not in f and f["O2"].province == "aldmoor" and f["O1"].acquisition_channel == "email"
    assert f["O6"].gross_margin_rate == D("-1.0270")
    d = {r.customer_id: r for r in jobs.dim_customers(spark, shop).collect()}
    assert len(d) == 4
    assert d["C1"].completed_orders == 3 and d["C1"].customer_segment == "repeat"
    assert d["C1"].lifetime_revenue == D("38.50")
    assert d["C3"].customer_segment == "prospect" and d["C3"].first_order_date is None
    assert d["C2"].completed_orders == 0 and d["C4"].customer_segment == "new_buyer"


def test_daily_kpis_edges(spark, shop):
    k = {r.metric_date: r for r in jobs.daily_kpis(spark, shop).collect()}
    assert k[dt.date(2025, 1, 30)].sessions == 1 and k[dt.date(2025, 1, 31)].sessions == 1
    assert k[dt.date(2025, 1, 31)].purchase_sessions == 1
    null_day = k[dt.date(2025, 2, 5)]
    assert null_day.sessions == 0 and null_day.completed_orders == 0
    mar1 = k[dt.date(2025, 3, 1)]
    assert mar1.completed_orders == 3 and mar1.failed_orders == 1 and mar1.sessions == 2
    assert mar1.session_conversion_rate == D("1.5000")
    assert mar1.purchasing_customers == 2
    assert dt.date(2025, 2, 10) not in k


def test_products_inventory_and_spend(spark, shop):
    pp = {r.product_id: r for r in jobs.product_performance(spark, shop).collect()}
    assert set(pp) == {"P1", "P2", "P3"}
    assert pp["P1"].product_view_sessions == 2 and pp["P1"].completed_orders == 5
    assert pp["P1"].product_view_to_order_rate == D("2.5000")
    vp = {r.product_id: r for r in jobs.viewed_products(spark, shop).collect()}
    assert vp["P7"].in_catalogue is False and vp["P7"].ordered is False
    risk = {r.product_id: r for r in jobs.inventory_risk(spark, shop).collect()}
    assert set(risk) == {"P1", "P3"}
    assert risk["P1"].snapshot_date == dt.date(2025, 3, 2) and risk["P1"].stock_on_hand == 40
    assert risk["P3"].available_stock == 0 and risk["P3"].inventory_risk_status == "reorder_now"
    assert risk["P1"].units_sold_30d == 11 and risk["P1"].estimated_days_of_cover == D("103.64")
    assert risk["P1"].avg_daily_units_30d == D("0.37") and risk["P1"].inventory_risk_status == "healthy"
    assert risk["P3"].units_sold_30d == 1 and risk["P3"].estimated_days_of_cover == D("0.00")
    roi = {(r.spend_date, r.channel): r for r in jobs.marketing_roi(spark, shop).collect()}
    email = roi[(dt.date(2025, 1, 31), "email")]
    assert email.spend_amount == D("15.00") and email.impressions == 1000 and email.clicks == 50
    assert email.completed_orders == 1 and email.cost_per_click == D("0.30")
    assert email.return_on_ad_spend == D("1.33")
    direct = roi[(dt.date(2025, 3, 1), "direct")]
    assert direct.completed_orders == 1 and direct.net_revenue == D("40.00")
    assert roi[(dt.date(2025, 3, 3), "referral")].customer_acquisition_cost == D("0.00")


def test_reports_order_and_limits(spark, shop):
    trend = [r.metric_date for r in jobs.report_kpi_trend(spark, shop).collect()]
    assert trend == sorted(trend)
    top = jobs.report_top_products(spark, shop).collect()
    assert [r.product_name for r in top][0] == "House Beans 250g" and len(top) == 3
    risk = [r.inventory_risk_status for r in jobs.report_inventory_risk(spark, shop).collect()]
    assert risk == ["reorder_now", "healthy"]


def test_strict_casts_fail_the_job(spark):
    from tests.shop_fixture import TABLES
    bad = dict(TABLES)
    bad["order_lines"] = TABLES["order_lines"] + [("L99", "O1", "P1", "1.5", "10", "0")]
    folder = write_shop(spark, bad)
    with pytest.raises(Exception, match="quantity"):
        jobs.stage_order_items(spark, folder).collect()
    found = {(r.table_name, r.column_name, r.value) for r in jobs.check_raw_types(spark, folder).collect()}
    assert found == {("order_lines", "quantity", "1.5")}


def test_cover_of_very_large_stock(spark):
    place = RAW_COLUMNS["stock_snapshots"].index("stock_on_hand")
    rows = [tuple("80000000" if i == place else v for i, v in enumerate(row)) for row in TABLES["stock_snapshots"]]
    place = RAW_COLUMNS["order_lines"].index("quantity")
    lines = [tuple("40" if i == place else v for i, v in enumerate(row)) for row in TABLES["order_lines"]]
    shop = write_shop(spark, {**TABLES, "stock_snapshots": rows, "order_lines": lines})
    risk = jobs.inventory_risk(spark, shop).where("units_sold_30d > 0").collect()
    assert risk
    for r in risk:
        assert float(r.estimated_days_of_cover) == pytest.approx(30 * r.available_stock / r.units_sold_30d, abs=0.006)


def test_places_differ_by_more_than_spaces(spark):
    columns = RAW_COLUMNS["shop_orders"]
    rows = [tuple(f"{v} " if columns[i] in ("province", "city") and k % 2 else v for i, v in enumerate(row))
            for k, row in enumerate(dict.fromkeys(TABLES["shop_orders"]))]
    spaced, plain = (jobs.province_sales(spark, write_shop(spark, {**TABLES, "shop_orders": r})) for r in (rows, TABLES["shop_orders"]))
    assert sorted(map(tuple, spaced.collect())) == sorted(map(tuple, plain.collect()))


def test_orders_are_summed_before_they_meet_customers(spark, sf0001):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for job in (jobs.dim_customers, jobs.province_sales, jobs.payment_method_mix):
            plan = job(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
            above = plan[: plan.index("acquisition_channel") if job is jobs.dim_customers else plan.index("LeftSemi")]
            joined = plan[len(above):]
            assert "Aggregate [" in joined and "customer_id" in joined[joined.index("Aggregate ["):].split("]")[0]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_customer_scores(spark):
    day = dt.date(2025, 6, 30)
    rows = [("a", 5, D("1000.00"), day), ("b", 4, D("999.99"), day - dt.timedelta(30)), ("c", 1, D("99.99"), day - dt.timedelta(31)),
            ("d", 2, D("100.00"), day - dt.timedelta(91)), ("e", 0, D("0.00"), None)]
    dim = spark.createDataFrame(rows, "customer_id string, completed_orders long, lifetime_revenue decimal(14,2), last_order_date date")
    lines = spark.createDataFrame([(day,), (day - dt.timedelta(3),)], "order_date date")
    got = {r[0]: (r.recency_days, r.recency_score, r.frequency_score, r.monetary_score) for r in customer_rfm(dim, lines).collect()}
    assert got == {"a": (0, 3, 3, 3), "b": (30, 3, 2, 2), "c": (31, 2, 1, 1), "d": (91, 1, 2, 2), "e": (None, 0, 0, 0)}
