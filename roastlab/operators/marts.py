"""Mart models: order fact, customer and product dimensions, daily KPIs,
product performance, cohorts, inventory risk and marketing return."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roastlab.functions import floor_zero, ratio
from roastlab.operators.funnel import daily_web_sessions, product_view_sessions
from roastlab.schemas import (
    COMPLETED,
    FAILED_STATUSES,
    LOYALIST_MIN_ORDERS,
    MONEY,
    RATE,
    RATIO_2,
    REPEAT_MIN_ORDERS,
    TRAILING_DAYS,
    WATCHLIST_COVER_DAYS,
)


def _completed():
    return F.col("status") == COMPLETED



def fct_orders(totals: DataFrame, customers: DataFrame) -> DataFrame:
    """Every order with lines and a known customer, with the customer's
    acquisition channel and the order's margin rate; all statuses kept.

    Orders of a hot customer make this join skewed; adaptive execution splits
    the skewed partition, or broadcasts the customer side when it is small.
    """
    channels = customers.distinct().select("customer_id", "acquisition_channel")
    return totals.join(channels, "customer_id").select(
        "order_id", "customer_id", "acquisition_channel", "order_ts", "order_date", "order_month",
        "status", "payment_method", "province", "city", "total_items", "gross_revenue",
        "item_discount_amount", "voucher_amount", "total_discount_amount", "net_revenue",
        "shipping_fee", "total_cogs", "gross_margin",
        ratio("gross_margin", "net_revenue", RATE).alias("gross_margin_rate"),
        "is_completed_order",
    )


def dim_customers(customers: DataFrame, orders_fact: DataFrame,
                  repeat_min: int = REPEAT_MIN_ORDERS, loyalist_min: int = LOYALIST_MIN_ORDERS) -> DataFrame:
    """One row per customer with completed-order count, lifetime net revenue,
    first and last purchase dates and a lifecycle segment."""
    stats = orders_fact.where(_completed()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("_orders"),
        F.sum("net_revenue").alias("_revenue"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )
    n = F.coalesce(F.col("_orders"), F.lit(0)).cast("long")
    segment = (
        F.when(n == 0, "prospect")
        .when(n < repeat_min, "new_buyer")
        .when(n < loyalist_min, "repeat")
        .otherwise("loyalist")
    )
    return customers.distinct().join(stats, "customer_id", "left").select(
        "customer_id", "created_at", "created_date", "province", "city",
        "acquisition_channel", "coffee_persona",
        n.alias("completed_orders"),
        F.coalesce(F.col("_revenue"), F.lit(0)).cast(MONEY).alias("lifetime_revenue"),
        "first_order_date", "last_order_date",
        segment.alias("customer_segment"),
    )


def dim_products(products: DataFrame) -> DataFrame:
    """Catalogue with unit margin and unit margin rate from list price and cost."""
    margin = (F.col("list_price") - F.col("cogs")).cast(MONEY)
    return products.distinct().select(
        "product_id", "sku", "product_name", "category", "origin_country", "roast_level",
        "list_price", "cogs",
        margin.alias("unit_margin"),
        ratio(margin, F.col("list_price"), RATE).alias("unit_margin_rate"),
    )


def daily_order_measures(orders_fact: DataFrame) -> DataFrame:
    """Per order date: completed orders, buyers, GMV, net revenue, margin,
    units and failed orders."""
    return orders_fact.groupBy(F.col("order_date").alias("metric_date")).agg(
        F.count_if(_completed()).alias("completed_orders"),
        F.countDistinct(F.when(_completed(), F.col("customer_id"))).alias("purchasing_customers"),
        F.sum(F.when(_completed(), F.col("gross_revenue"))).alias("gmv"),
        F.sum(F.when(_completed(), F.col("net_revenue"))).alias("net_revenue"),
        F.sum(F.when(_completed(), F.col("gross_margin"))).alias("gross_margin"),
        F.sum(F.when(_completed(), F.col("total_items"))).alias("units_sold"),
        F.count_if(F.col("status").isin(FAILED_STATUSES)).alias("failed_orders"),
    )


def daily_kpis(orders_fact: DataFrame, events: DataFrame) -> DataFrame:
    """Daily sales, funnel sessions and conversion for every date with an
    order or a web event; a missing side gives zeros.

    Both sides are aggregated to one row per day before the full outer join.
    """
    sales = daily_order_measures(orders_fact)
    web = daily_web_sessions(events).withColumnRenamed("event_date", "metric_date")
    j = sales.join(web, "metric_date", "full")

    def z(c: str):
        return F.coalesce(F.col(c), F.lit(0))

    completed = z("completed_orders").cast("long")
    net = z("net_revenue").cast(MONEY)
    margin = z("gross_margin").cast(MONEY)
    sessions = z("sessions").cast("long")
    return j.select(
        "metric_date",
        completed.alias("completed_orders"),
        z("purchasing_customers").cast("long").alias("purchasing_customers"),
        z("gmv").cast(MONEY).alias("gmv"),
        net.alias("net_revenue"),
        margin.alias("gross_margin"),
        z("units_sold").cast("long").alias("units_sold"),
        z("failed_orders").cast("long").alias("failed_orders"),
        sessions.alias("sessions"),
        z("product_view_sessions").cast("long").alias("product_view_sessions"),
        z("add_to_cart_sessions").cast("long").alias("add_to_cart_sessions"),
        z("purchase_sessions").cast("long").alias("purchase_sessions"),
        ratio(net, completed, MONEY).alias("average_order_value"),
        ratio(completed, sessions, RATE).alias("session_conversion_rate"),
        ratio(margin, net, RATE).alias("gross_margin_rate"),
    )


def product_performance(line_items: DataFrame, events: DataFrame) -> DataFrame:
    """Per ordered product: completed sales before vouchers, all-time
    product-view sessions and the view-to-order rate."""
    sales = line_items.groupBy(
        "product_id", "sku", "product_name", "category", "origin_country", "roast_level"
    ).agg(
        F.countDistinct(F.when(_completed(), F.col("order_id"))).alias("_orders"),
        F.sum(F.when(_completed(), F.col("quantity"))).alias("_units"),
        F.sum(F.when(_completed(), F.col("gross_item_amount"))).alias("_gross"),
        F.sum(F.when(_completed(), F.col("net_item_amount"))).alias("_net"),
        F.sum(F.when(_completed(), F.col("item_margin"))).alias("_margin"),
    )
    views = product_view_sessions(events)
    j = sales.join(views, "product_id", "left")
    orders = F.coalesce(F.col("_orders"), F.lit(0)).cast("long")
    sessions = F.coalesce(F.col("product_view_sessions"), F.lit(0)).cast("long")
    return j.select(
        "product_id", "sku", "product_name", "category", "origin_country", "roast_level",
        orders.alias("completed_orders"),
        F.coalesce(F.col("_units"), F.lit(0)).cast("long").alias("units_sold"),
        F.coalesce(F.col("_gross"), F.lit(0)).cast(MONEY).alias("gross_revenue"),
        F.coalesce(F.col("_net"), F.lit(0)).cast(MONEY).alias("net_revenue"),
        F.coalesce(F.col("_margin"), F.lit(0)).cast(MONEY).alias("gross_margin"),
        sessions.alias("product_view_sessions"),
        ratio(orders, sessions, RATE).alias("product_view_to_order_rate"),
    )


def customer_cohorts(sequence: DataFrame) -> DataFrame:
    """Monthly retention by first-purchase cohort: active customers, completed
    orders and net revenue per (cohort month, order month) with any order."""
    months = (
        (F.year("order_month") - F.year("cohort_month")) * 12
        + F.month("order_month") - F.month("cohort_month")
    ).cast("int")
    return sequence.groupBy("cohort_month", "order_month").agg(
        F.countDistinct("customer_id").alias("active_customers"),
        F.count(F.lit(1)).alias("completed_orders"),
        F.sum("net_revenue").cast(MONEY).alias("net_revenue"),
    ).select(
        "cohort_month", "order_month", months.alias("months_since_first_purchase"),
        "active_customers", "completed_orders", "net_revenue",
    )


def latest_stock_per_product(snapshots: DataFrame) -> DataFrame:
    """Each product's newest snapshot (greatest date, then greatest snapshot id)
    with available stock.

    ``max_by`` is an ordinary aggregate with a map-side partial step, so the
    newest row is found without a window over each product's snapshots and
    without gathering a product's snapshots in one task.
    """
    newest = snapshots.groupBy("product_id").agg(
        F.max_by(
            F.struct("snapshot_id", "snapshot_date", "stock_on_hand", "stock_reserved", "reorder_point"),
            F.struct("snapshot_date", "snapshot_id"),
        ).alias("s")
    )
    s = F.col("s")
    return newest.select(
        "product_id",
        s["snapshot_id"].alias("snapshot_id"),
        s["snapshot_date"].alias("snapshot_date"),
        s["stock_on_hand"].alias("stock_on_hand"),
        s["stock_reserved"].alias("stock_reserved"),
        floor_zero(s["stock_on_hand"] - s["stock_reserved"]).cast("int").alias("available_stock"),
        s["reorder_point"].alias("reorder_point"),
    )


def inventory_risk(snapshots: DataFrame, line_items: DataFrame, products: DataFrame,
                   trailing_days: int = TRAILING_DAYS, watch_days: int = WATCHLIST_COVER_DAYS) -> DataFrame:
    """Per catalogued product with a snapshot: latest stock, trailing completed
    sales, days of cover and a risk label.

    The window ends at the latest order date over all statuses and includes
    both ends, so it spans ``trailing_days + 1`` dates but is divided by
    ``trailing_days``. The bound is an uncorrelated scalar subquery, planned
    by Spark, not a value pulled to the driver.
    """
    latest = latest_stock_per_product(snapshots)
    catalogue = products.distinct().select("product_id", "sku", "product_name", "category")
    # One small (product, day) table of completed units, holding every order
    # date of any status; both the window end and the trailing sums read it.
    daily = line_items.groupBy("product_id", "order_date").agg(
        F.sum(F.when(_completed(), F.col("quantity"))).alias("_day_units")
    )
    last_day = daily.agg(F.max("order_date")).scalar()
    recent = (
        daily.where(F.col("order_date") >= F.date_sub(last_day, trailing_days))
        .groupBy("product_id")
        .agg(F.sum("_day_units").alias("_units"))
    )
    j = latest.join(catalogue, "product_id").join(recent, "product_id", "left")
    units = F.coalesce(F.col("_units"), F.lit(0)).cast("long")
    available = F.col("available_stock").cast("long")  # times the days it can exceed 32 bits
    cover = ratio(available * trailing_days, units, RATIO_2, default=F.lit(None))
    status = (
        F.when(available <= F.col("reorder_point"), "reorder_now")
        .when((units > 0) & (available * trailing_days < units * watch_days), "watchlist")
        .otherwise("healthy")
    )
    return j.select(
        "product_id", "sku", "product_name", "category", "snapshot_date",
        "stock_on_hand", "stock_reserved", "available_stock", "reorder_point",
        units.alias("units_sold_30d"),
        ratio(units, F.lit(trailing_days), RATIO_2).alias("avg_daily_units_30d"),
        cover.alias("estimated_days_of_cover"),
        status.alias("inventory_risk_status"),
    )


def marketing_roi(spend: DataFrame, orders_fact: DataFrame) -> DataFrame:
    """Daily paid spend per channel against same-day completed orders of
    customers acquired through that channel, with cost and return ratios.

    Both sides are aggregated to (day, channel) before the left join.
    """
    daily_spend = spend.distinct().groupBy("spend_date", "channel").agg(
        F.sum("spend_amount").cast(MONEY).alias("spend_amount"),
        F.sum("impressions").cast("long").alias("impressions"),
        F.sum("clicks").cast("long").alias("clicks"),
    )
    daily_orders = orders_fact.where(_completed()).groupBy(
        F.col("order_date").alias("spend_date"), F.col("acquisition_channel").alias("channel")
    ).agg(
        F.count(F.lit(1)).alias("_orders"),
        F.sum("net_revenue").alias("_net"),
        F.sum("gross_margin").alias("_margin"),
    )
    j = daily_spend.join(daily_orders, ["spend_date", "channel"], "left")
    orders = F.coalesce(F.col("_orders"), F.lit(0)).cast("long")
    net = F.coalesce(F.col("_net"), F.lit(0)).cast(MONEY)
    return j.select(
        "spend_date", "channel", "spend_amount", "impressions", "clicks",
        orders.alias("completed_orders"),
        net.alias("net_revenue"),
        F.coalesce(F.col("_margin"), F.lit(0)).cast(MONEY).alias("gross_margin"),
        ratio("spend_amount", "clicks", MONEY).alias("cost_per_click"),
        ratio(net, F.col("spend_amount"), RATIO_2).alias("return_on_ad_spend"),
        ratio(F.col("spend_amount"), orders, MONEY).alias("customer_acquisition_cost"),
    )
