"""Values worked out by hand over the made-up shop: funnels, roll-ups, derived tables and audits."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from roastlab import jobs
from roastlab.operators import derive, funnel
from tests.shop_fixture import TABLES, write_shop

JAN, FEB, MAR = (dt.date(2025, month, 1) for month in (1, 2, 3))
JAN_30, JAN_31, FEB_5, FEB_28, MAR_2 = dt.date(2025, 1, 30), dt.date(2025, 1, 31), dt.date(2025, 2, 5), dt.date(2025, 2, 28), dt.date(2025, 3, 2)


@pytest.fixture(scope="module")
def shop(spark):
    return write_shop(spark)


def rows(df) -> set[tuple]:
    """The rows of a result in which none repeats."""
    found = [tuple(r) for r in df.collect()]
    assert len(found) == len(set(found))
    return set(found)


def test_steps_of_each_session_and_day(spark, shop):
    assert rows(jobs.session_day_funnel(spark, shop)) == {
        (JAN_30, "S_O1", True, False, False, False, False, 1),
        (JAN_31, "S_O1", False, True, False, False, True, 2),  # the purchase was delivered twice
        (MAR, "S_B1", False, True, True, False, False, 2),
        (MAR, "S_B2", False, True, False, False, False, 2),  # one event of an unknown type
    }


def test_daily_funnel_per_channel(spark, shop):
    assert rows(jobs.daily_channel_funnel(spark, shop)) == {
        (JAN_30, "email", 1, 0, 0, 0, 0),
        (JAN_31, "email", 1, 1, 0, 0, 1),
        (FEB_5, "direct", 0, 0, 0, 0, 0),  # no session
        (MAR, "email", 1, 1, 1, 0, 0),
        (MAR, "direct", 1, 1, 0, 0, 0),
    }


def test_funnel_steps_count_only_in_order(spark):
    def event(session, kind, minute, channel="email"):
        return session, kind, dt.datetime(2025, 3, 1, 10, minute), MAR, channel

    events = [
        # a cart before the product is seen doesn't count, the later one does; the checkout came before it
        event("a", "page_view", 0), event("a", "add_to_cart", 1), event("a", "product_view", 2),
        event("a", "checkout_started", 3), event("a", "add_to_cart", 4), event("a", "purchase", 5),
        # all steps in one minute are in order, whatever their channel
        *[event("b", step, 7, "email" if step == "page_view" else "direct") for step in funnel.ORDERED_STEPS],
        event("c", "page_view", 9, "direct"), event("c", "purchase", 9, "direct"),
        event("d", "product_view", 1), event(None, "page_view", 1),
    ]
    typed = spark.createDataFrame(events, "session_id string, event_type string, event_ts timestamp_ntz, event_date date, channel string")
    assert rows(funnel.ordered_funnel(typed)) == {(MAR, "email", 2, 2, 2, 1, 1), (MAR, "direct", 1, 0, 0, 0, 0)}


def test_months(spark, shop):
    assert rows(jobs.monthly_kpis(spark, shop)) == {
        (JAN, 1, 1, D("20.00"), D("20.00"), D("10.99"), 3, 0, 2, D("20.00"), D("0.5000"), D("0.5495")),
        (FEB, 0, 0, D(0), D(0), D(0), 0, 0, 0, D(0), D(0), D(0)),
        (MAR, 3, 2, D("98.50"), D("58.50"), D("1.00"), 9, 1, 2, D("19.50"), D("1.5000"), D("0.0171")),
    }


def test_segments(spark, shop):
    assert rows(jobs.customer_segment_summary(spark, shop)) == {
        ("repeat", 1, 3, D("38.50"), D("0.4904")),
        ("new_buyer", 1, 1, D("40.00"), D("0.5096")),
        ("prospect", 2, 0, D(0), D(0)),
    }


def test_payment_methods(spark, shop):
    assert rows(jobs.payment_method_mix(spark, shop)) == {
        (JAN_31, "card", 1, 1, D("20.00"), D(1)),
        (MAR, "card", 2, 2, D("40.00"), D("0.6838")),
        (MAR, "cod", 1, 1, D("18.50"), D("0.3162")),
    }


def test_gaps_between_purchases(spark, shop):
    # one customer, with orders on 31 January and twice on 1 March
    assert rows(jobs.repeat_purchase_gaps(spark, shop)) == {(JAN, 1, 2, D("14.50"), 0, 29)}


def test_customers_acquired_per_channel(spark, shop):
    assert rows(jobs.monthly_channel_acquisition(spark, shop)) == {
        (JAN, "email", D("15.00"), 1, D("20.00"), D("15.00")),
        (MAR, "direct", D("7.00"), 1, D("40.00"), D("7.00")),
        (MAR, "referral", D(0), 0, D(0), D(0)),
    }


def test_calendar_marks_days_without_a_snapshot(spark, shop):
    seen = {("P1", FEB_28), ("P1", MAR_2), ("P3", MAR_2)}
    assert rows(jobs.calendar_grid(spark, shop)) == {
        (product, day, (product, day) in seen) for product in ("P1", "P2", "P3") for day in (FEB_28, MAR, MAR_2)
    }


def test_customers_signed_up_by_each_day(spark, shop):
    days = [JAN_31 + dt.timedelta(k) for k in range(31)]  # up to 2 March
    assert rows(jobs.customer_base_by_day(spark, shop)) == {(day, 2 if day == JAN_31 else 3) for day in days}


def test_velocity_is_whole_and_at_least_one(spark, shop):
    assert rows(jobs.sales_velocity(spark, shop)) == {("P1", 12, 1), ("P2", 1, 1), ("P3", 2, 1)}
    catalogue = spark.createDataFrame([("P1",), ("P4",)], "product_id string")
    fast = derive.sales_velocity(catalogue, jobs.order_line_items(spark, shop), days=5)
    assert rows(fast) == {("P1", 12, 2), ("P4", 0, 1)}


def test_expected_events_of_orders(spark, shop):
    found = rows(jobs.order_event_timeline(spark, shop))
    assert len(found) == 6 * 4 + 4  # four of the six orders with a known customer completed

    def at(hour, minute, day=31, month=1):
        return dt.datetime(2025, month, day, hour, minute)

    assert {r for r in found if r[0] == "S_O1"} == {
        ("S_O1", "page_view", at(9, 42), "C1", "email", None, None),
        ("S_O1", "product_view", at(9, 46), "C1", "email", "P1", None),
        ("S_O1", "add_to_cart", at(9, 51), "C1", "email", "P1", None),
        ("S_O1", "checkout_started", at(9, 56), "C1", "email", "P1", None),
        ("S_O1", "purchase", at(10, 0), "C1", "email", "P1", "O1"),
    }
    assert {r[1] for r in found if r[0] == "S_O3"} == {"page_view", "product_view", "add_to_cart", "checkout_started"}


def test_days_short_of_stock(spark, shop):
    assert rows(jobs.stockout_days(spark, shop)) == {
        ("P1", FEB, 1, 0, D(0)), ("P1", MAR, 1, 0, D(0)), ("P3", MAR, 1, 1, D(1)), ("P9", MAR, 1, 0, D(0)),
    }


def test_repeats_in_raw_tables(spark):
    changed = {**TABLES, "marketing_spend": [*TABLES["marketing_spend"], (*TABLES["marketing_spend"][0][:-1], "51")]}
    assert rows(jobs.raw_repeat_audit(spark, write_shop(spark, changed))) == {
        ("shop_customers", 5, 4, 1, 0), ("shop_products", 3, 3, 0, 0), ("shop_orders", 9, 8, 1, 0), ("order_lines", 12, 11, 1, 0),
        ("stock_snapshots", 5, 5, 0, 0), ("marketing_spend", 5, 5, 1, 1), ("web_events", 9, 8, 1, 0),
    }


def test_rows_lost_in_joins(spark, shop):
    assert rows(jobs.dropped_rows_audit(spark, shop)) == {
        ("line_unknown_order", 1), ("line_unknown_product", 1), ("order_without_lines", 1),
        ("order_unknown_customer", 1), ("snapshot_unknown_product", 1), ("event_null_session", 1),
    }


def test_margins_of_products(spark, shop):
    found = {(r.product_id, r.category, r.unit_margin, r.unit_margin_rate) for r in jobs.dim_products(spark, shop).collect()}
    assert found == {
        ("P1", "beans", D("6.00"), D("0.6000")), ("P2", "accessory", D("-1.01"), D(0)), ("P3", "subscription", D("-5.50"), D("-0.2750")),
    }


def test_nulls_per_declared_column(spark):
    nobody = ("O10", None, "2025-03-02 10:00:00", "completed", "card", "Aldmoor", "Dovecote", "0", "0")
    unnamed = (None, "2025-03-02 10:00:00", "", "S_B3", "page_view", "email", "", "")
    changed = {**TABLES, "shop_orders": [*TABLES["shop_orders"], nobody, nobody], "web_events": [*TABLES["web_events"], unnamed]}
    found = rows(jobs.check_not_null(spark, write_shop(spark, changed)))
    assert len(found) == 22
    assert {r for r in found if r[2]} == {("stage_orders", "customer_id", 2), ("stage_web_events", "event_id", 1)}
