"""Tables derived from the shop data: product-day calendar, customer base by
day, sales velocity, the expected event timeline of each order and
stock-out days."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roastlab.functions import ratio
from roastlab.schemas import COMPLETED, RATE, VELOCITY_DAYS


def calendar_grid(products: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Every catalogued product paired with each day of the snapshot window,
    marking the product-days without a snapshot.

    Each product row expands its own day sequence; the window bounds are
    scalar subqueries, so there is no cross join.
    """
    first = snapshots.agg(F.min("snapshot_date")).scalar()
    last = snapshots.agg(F.max("snapshot_date")).scalar()
    grid = products.select("product_id").distinct().select(
        "product_id", F.explode(F.sequence(first, last)).alias("day")
    )
    present = snapshots.select("product_id", F.col("snapshot_date").alias("day")).distinct().withColumn(
        "_seen", F.lit(True)
    )
    return grid.join(present, ["product_id", "day"], "left").select(
        "product_id", "day", F.coalesce("_seen", F.lit(False)).alias("has_snapshot")
    )


def customer_base_by_day(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """For each day of the order period, the number of customers signed up by then.

    Sign-ups are counted per day (earlier ones on the first day), then summed
    cumulatively over the calendar. That running sum is one window over the
    calendar's rows, whose number is the days in the period, not a count
    that grows with customers or orders.
    """
    bounds = orders.agg(F.min("order_date").alias("first"), F.max("order_date").alias("last"))
    days = bounds.select(F.explode(F.sequence("first", "last")).alias("day"))
    first_day = orders.agg(F.min("order_date")).scalar()
    signups = (
        customers.groupBy("customer_id").agg(F.min("created_date").alias("_created"))
        .groupBy(F.greatest(F.col("_created"), first_day).alias("day"))
        .agg(F.count(F.lit(1)).alias("_new"))
    )
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return days.join(signups, "day", "left").select(
        "day", F.sum(F.coalesce("_new", F.lit(0))).over(running).cast("long").alias("customers")
    )


def sales_velocity(products: DataFrame, line_items: DataFrame, days: int = VELOCITY_DAYS) -> DataFrame:
    """All-status units sold per catalogued product and a whole-unit daily
    velocity: units divided by ``days``, rounded down, at least 1."""
    units = line_items.groupBy("product_id").agg(F.sum("quantity").alias("_units"))
    u = F.coalesce(F.col("_units"), F.lit(0)).cast("long")
    return products.select("product_id").distinct().join(units, "product_id", "left").select(
        "product_id",
        u.alias("units_sold"),
        F.greatest(F.lit(1).cast("long"), F.floor(u / F.lit(days)).cast("long")).alias("daily_velocity"),
    )


# Storefront steps of an order session: event type and minutes before the order.
TIMELINE_STEPS = [
    ("page_view", 18),
    ("product_view", 14),
    ("add_to_cart", 9),
    ("checkout_started", 4),
    ("purchase", 0),
]


def order_event_timeline(orders_fact: DataFrame, line_items: DataFrame) -> DataFrame:
    """Each order's expected storefront events: page view, product view, add
    to cart and checkout before the order, and a purchase at order time when
    the order completed.

    The product is the one on the order's first line (smallest line id),
    found with ``min_by`` in a per-order aggregate.
    """
    first_product = line_items.groupBy("order_id").agg(
        F.min_by("product_id", "order_item_id").alias("_product")
    )
    base = orders_fact.select(
        "order_id", "customer_id", F.col("acquisition_channel").alias("channel"), "order_ts", "status"
    ).join(first_product, "order_id")
    steps = F.array(*[
        F.struct(
            F.lit(step).alias("event_type"),
            (F.col("order_ts") - F.make_dt_interval(mins=F.lit(minutes))).alias("event_ts"),
            (F.lit(None).cast("string") if step == "page_view" else F.col("_product")).alias("product_id"),
            (F.col("order_id") if step == "purchase" else F.lit(None).cast("string")).alias("event_order_id"),
        )
        for step, minutes in TIMELINE_STEPS
    ])
    kept = F.filter(steps, lambda s: (s["event_type"] != "purchase") | (F.col("status") == COMPLETED))
    exploded = base.select(
        F.concat(F.lit("S_"), F.col("order_id")).alias("session_id"),
        "customer_id", "channel", F.explode(kept).alias("e"),
    )
    return exploded.select(
        "session_id",
        F.col("e.event_type").alias("event_type"),
        F.col("e.event_ts").alias("event_ts"),
        "customer_id", "channel",
        F.col("e.product_id").alias("product_id"),
        F.col("e.event_order_id").alias("order_id"),
    )


def stockout_days(snapshots: DataFrame) -> DataFrame:
    """Per product and month of the snapshot window: days with a snapshot and
    days on which available stock (on hand minus reserved, floored at zero)
    was at or below the reorder point, with their share. Exact repeated
    snapshots count once; a day with several snapshots counts as short when
    any of them was."""
    days = snapshots.distinct().select(
        "product_id", "snapshot_date",
        (F.greatest(F.col("stock_on_hand") - F.col("stock_reserved"), F.lit(0)) <= F.col("reorder_point"))
        .alias("_short"),
    ).groupBy("product_id", "snapshot_date").agg(F.bool_or("_short").alias("_short"))
    per_month = days.groupBy("product_id", F.trunc("snapshot_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("snapshot_days"),
        F.count_if(F.col("_short")).alias("short_days"),
    )
    return per_month.select(
        "product_id", "month", "snapshot_days", "short_days",
        ratio("short_days", "snapshot_days", RATE).alias("short_day_share"),
    )
