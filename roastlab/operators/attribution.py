"""Credit for completed revenue by the channels that led to each order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roastlab.schemas import COMPLETED, WIDE_MONEY

TOUCH_DAYS = 30


def channel_attribution(orders_fact: DataFrame, events: DataFrame, days: int = TOUCH_DAYS) -> DataFrame:
    """Completed orders and revenue per month, by the channel of each order's
    first and last touch.

    Touches are the customer's events in the ``days`` days up to the order,
    both ends included; ties go to the smallest event id for the first touch
    and to the greatest for the last. Orders without touches count under a
    NULL channel.

    The last touch is the nearest event before the order, the first touch the
    nearest one after the period's start, so each order looks for a neighbour
    at two moments instead of meeting all its touches. Neighbours are sought
    inside (customer, hour) buckets, then among one summary row per bucket:
    no task holds all events of a busy customer.
    """
    span = F.expr(f"INTERVAL '{days}' DAY")
    touch = F.struct("event_ts", "event_id", "channel")
    touches = events.where("customer_id IS NOT NULL AND event_ts IS NOT NULL").select(
        "customer_id", F.col("event_ts").alias("at"), touch.alias("touch"), F.lit(None).cast("string").alias("way"),
        F.lit(None).cast("date").alias("order_month"), F.lit(None).cast(WIDE_MONEY).alias("net_revenue"))
    moments = F.explode(F.array(
        F.struct(F.lit("first").alias("way"), (F.col("order_ts") - span).alias("at")),
        F.struct(F.lit("last").alias("way"), F.col("order_ts").alias("at"))))
    orders = orders_fact.where(F.col("status") == COMPLETED).select(
        "customer_id", "order_month", "net_revenue", moments.alias("moment")).select(
        "customer_id", "moment.at", F.lit(None).cast(touches.schema["touch"].dataType).alias("touch"), "moment.way",
        "order_month", F.col("net_revenue").cast(WIDE_MONEY).alias("net_revenue"))
    marks = touches.unionByName(orders).withColumn("hour", F.date_trunc("hour", "at"))

    # an event at the very moment of an order counts, so events come first both ways
    bucket = Window.partitionBy("customer_id", "hour")
    before = bucket.orderBy("at", F.col("way").isNotNull(), "touch.event_id").rowsBetween(Window.unboundedPreceding, 0)
    after = bucket.orderBy(F.desc("at"), F.col("way").isNotNull(), F.desc("touch.event_id")).rowsBetween(
        Window.unboundedPreceding, 0)
    near = marks.select(
        "*", F.last("touch", ignorenulls=True).over(before).alias("before"),
        F.last("touch", ignorenulls=True).over(after).alias("after")).where("way IS NOT NULL")

    customer = Window.partitionBy("customer_id")
    hours = marks.groupBy("customer_id", "hour").agg(F.min("touch").alias("low"), F.max("touch").alias("high")).select(
        "customer_id", "hour",
        F.last("high", ignorenulls=True).over(customer.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)).alias("earlier"),
        F.last("low", ignorenulls=True).over(customer.orderBy(F.desc("hour")).rowsBetween(Window.unboundedPreceding, -1)).alias("later"))
    found = near.join(hours, ["customer_id", "hour"]).select(
        "way", "order_month", "net_revenue", "at",
        F.when(F.col("way") == "last", F.coalesce("before", "earlier")).otherwise(F.coalesce("after", "later")).alias("touch"))
    within = F.col("touch.event_ts").between(F.col("at") - span, F.col("at") + span)

    def total(way: str, what: str):
        return F.coalesce(F.sum(F.when(F.col("way") == way, F.col(what))), F.lit(0))

    return (
        found.select("way", "order_month", "net_revenue", F.lit(1).alias("one"), F.when(within, F.col("touch.channel")).alias("channel"))
        .groupBy("order_month", "channel").agg(
            total("first", "one").cast("long").alias("first_touch_orders"),
            total("first", "net_revenue").cast(WIDE_MONEY).alias("first_touch_revenue"),
            total("last", "one").cast("long").alias("last_touch_orders"),
            total("last", "net_revenue").cast(WIDE_MONEY).alias("last_touch_revenue"))
    )
