"""Attribution, baskets and the demand forecast, with values worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from roastlab import jobs
from roastlab.operators.attribution import channel_attribution
from roastlab.operators.baskets import products_bought_together


def test_first_and_last_touch(spark):
    at = dt.datetime(2025, 3, 31, 12)
    month = dt.date(2025, 3, 1)
    orders = spark.createDataFrame(
        [("O1", "a", at, month, D(10), "completed"), ("O2", "b", at, month, D(5), "completed"), ("O3", "a", at, month, D(99), "refunded")],
        "order_id string, customer_id string, order_ts timestamp_ntz, order_month date, net_revenue decimal(14,2), status string")
    days, second = dt.timedelta(days=30), dt.timedelta(seconds=1)
    events = spark.createDataFrame(
        [("E0", at - days - second, "a", "too early"), ("E2", at - days, "a", "later id"), ("E1", at - days, "a", "first"),
         ("E5", at - days / 2, "a", "between"), ("E3", at, "a", "smaller id"), ("E4", at, "a", "last"), ("E9", at + second, "a", "too late"),
         ("E6", at - days - second, "b", "too early"), ("E7", at, None, "nobody")],
        "event_id string, event_ts timestamp_ntz, customer_id string, channel string")
    got = {r.channel: tuple(r)[2:] for r in channel_attribution(orders, events).collect()}
    assert got == {"first": (1, D(10), 0, D(0)), "last": (0, D(0), 1, D(10)), None: (1, D(5), 1, D(5))}


def test_pairs_and_their_lift(spark):
    baskets = {"O1": "aab", "O2": "ab", "O3": "a", "O4": "abc", "O5": "c", "O6": "bz"}
    items = spark.createDataFrame([(o, p) for o, held in baskets.items() for p in held], "order_id string, product_id string")
    orders = spark.createDataFrame([(o, "refunded" if o == "O5" else "completed") for o in baskets], "order_id string, status string")
    products = spark.createDataFrame([("a",), ("b",), ("c",)], "product_id string")
    got = {(r.product_a, r.product_b): tuple(r)[2:] for r in products_bought_together(items, orders, products).collect()}
    assert got == {("a", "b"): (3, 4, 4, pytest.approx(3 * 5 / 16)), ("a", "c"): (1, 4, 1, 1.25), ("b", "c"): (1, 4, 1, 1.25)}


@pytest.mark.parametrize("folder", ["sf0001", "sf001"])
def test_forecast_beats_last_month(spark, request, folder):
    source = request.getfixturevalue(folder)
    lines = jobs.order_line_items(spark, source)
    age = F.datediff(lines.agg(F.max("order_date")).scalar(), "order_date")
    month_before = lines.where((F.col("status") == "completed") & age.between(30, 59)).groupBy("product_id").agg(F.sum("quantity").alias("flat"))
    error, flat = jobs.forecast_product_demand(spark, source).join(month_before, "product_id", "left").agg(
        F.sum(F.abs(F.col("backtest_units") - F.col("actual_units"))),
        F.sum(F.abs(F.coalesce("flat", F.lit(0)) - F.col("actual_units")))).first()
    assert error < flat
