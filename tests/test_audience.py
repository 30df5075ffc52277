"""Audience counts of any period equal a distinct count over the rows themselves."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from roastlab.operators import audience
from roastlab.plans.models import ShopModels


@pytest.fixture(scope="module")
def shop(spark, sf0001):
    models = ShopModels.from_dir(spark, sf0001)
    return models.fct_orders.cache(), models.stage_web_events.cache()


def test_numbers_have_no_gaps(shop):
    members = audience._numbered(audience._members(*shop))
    for row in members.groupBy("kind").agg(F.count("*").alias("n"), F.countDistinct("number").alias("d"), F.max("number").alias("m")).collect():
        assert row.n == row.d == row.m > 10


def test_any_period(shop):
    facts, events = shop
    bitmaps = audience.audience_bitmaps(facts, events).cache()
    for first, last in [("2024-09-01", "2025-08-31"), ("2025-01-15", "2025-01-15"), ("2025-02-27", "2025-05-03"), ("1999-01-01", "1999-02-01")]:
        buyers = facts.where("is_completed_order = 1").where(F.col("order_date").between(first, last)).select("customer_id").distinct().count()
        sessions = events.where(F.col("event_date").between(first, last)).where("session_id IS NOT NULL").select("session_id").distinct().count()
        found = {r.kind: r.members for r in audience.audience_between(bitmaps, first, last).collect()}
        assert (found.get("buyers", 0), found.get("sessions", 0)) == (buyers, sessions)


def test_no_rows(spark, shop):
    facts, events = (df.limit(0) for df in shop)
    assert audience.rolling_audience(audience.audience_bitmaps(facts, events), audience.calendar(facts, events)).collect() == []
