"""Roll-ups over the marts: monthly KPIs, segment summary and the revenue
reconciliation across marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roastlab.functions import ratio
from roastlab.schemas import COMPLETED, LOYALIST_MIN_ORDERS, MONEY, RATE, RATIO_2, REPEAT_MIN_ORDERS, WIDE_MONEY


def monthly_kpis(kpis: DataFrame, orders_fact: DataFrame) -> DataFrame:
    """Daily KPIs rolled up to calendar months, ratios recomputed from the
    monthly sums; buyers are distinct over the month, not a sum of days."""
    month = F.trunc("metric_date", "month").alias("month")
    sums = kpis.groupBy(month).agg(
        F.sum("completed_orders").cast("long").alias("completed_orders"),
        F.sum("gmv").cast(WIDE_MONEY).alias("gmv"),
        F.sum("net_revenue").cast(WIDE_MONEY).alias("net_revenue"),
        F.sum("gross_margin").cast(WIDE_MONEY).alias("gross_margin"),
        F.sum("units_sold").cast("long").alias("units_sold"),
        F.sum("failed_orders").cast("long").alias("failed_orders"),
        F.sum("sessions").cast("long").alias("sessions"),
    )
    buyers = orders_fact.where(F.col("status") == COMPLETED).groupBy(
        F.trunc("order_date", "month").alias("month")
    ).agg(F.countDistinct("customer_id").alias("_buyers"))
    j = sums.join(buyers, "month", "left")
    return j.select(
        "month", "completed_orders",
        F.coalesce(F.col("_buyers"), F.lit(0)).cast("long").alias("purchasing_customers"),
        "gmv", "net_revenue", "gross_margin", "units_sold", "failed_orders", "sessions",
        ratio("net_revenue", "completed_orders", MONEY).alias("average_order_value"),
        ratio("completed_orders", "sessions", RATE).alias("session_conversion_rate"),
        ratio("gross_margin", "net_revenue", RATE).alias("gross_margin_rate"),
    )


def customer_segment_summary(customers_dim: DataFrame) -> DataFrame:
    """Customers, completed orders, lifetime revenue and revenue share per
    lifecycle segment. The share's denominator is a window over the (at most
    four) segment rows."""
    per_segment = customers_dim.groupBy("customer_segment").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("completed_orders").cast("long").alias("completed_orders"),
        F.sum("lifetime_revenue").cast(WIDE_MONEY).alias("lifetime_revenue"),
    )
    total = F.sum("lifetime_revenue").over(Window.partitionBy(F.lit(1)))
    return per_segment.select(
        "customer_segment", "customers", "completed_orders", "lifetime_revenue",
        ratio(F.col("lifetime_revenue"), total, RATE).alias("revenue_share"),
    )


def revenue_reconciliation(orders_fact: DataFrame, customers_dim: DataFrame, kpis: DataFrame,
                           cohorts: DataFrame, totals: DataFrame, customers: DataFrame,
                           performance: DataFrame) -> DataFrame:
    """One row of completed-revenue sums across marts, for cross-checking.

    Each sum is an uncorrelated scalar subquery over its mart, attached to
    the first sum's one-row aggregate, so no join is needed.
    """
    def total(df: DataFrame, col: str):
        return df.agg(F.sum(col).cast(WIDE_MONEY)).scalar()

    done_orders = orders_fact.where(F.col("status") == COMPLETED)
    orphans = totals.where(F.col("status") == COMPLETED).join(
        customers.select("customer_id"), "customer_id", "left_anti"
    )
    base = done_orders.agg(F.sum("net_revenue").cast(WIDE_MONEY).alias("fct_orders_net"))
    return base.select(
        "fct_orders_net",
        total(customers_dim, "lifetime_revenue").alias("dim_customers_net"),
        total(kpis, "net_revenue").alias("daily_kpis_net"),
        total(cohorts, "net_revenue").alias("cohorts_net"),
        F.coalesce(total(orphans, "net_revenue"), F.lit(0).cast(WIDE_MONEY)).alias("orphan_customer_net"),
        total(kpis, "gmv").alias("daily_kpis_gmv"),
        total(performance, "gross_revenue").alias("product_gross"),
        total(performance, "net_revenue").alias("product_net"),
    )


def _completed_sales(totals: DataFrame, customers: DataFrame, keys: list, sums: list[str]) -> DataFrame:
    """Completed orders of known customers per ``keys``: their number, the
    buyers, and the sums of the given money columns.

    Orders are summed per group and customer before they meet the customers,
    so one with very many orders is a few rows in that join.
    """
    per_customer = totals.where(F.col("status") == COMPLETED).groupBy(*keys, "customer_id").agg(
        F.count(F.lit(1)).alias("completed_orders"), *[F.sum(c).cast(WIDE_MONEY).alias(c) for c in sums]
    )
    names = per_customer.columns[: len(keys)]
    return per_customer.join(customers.select("customer_id"), "customer_id", "left_semi").groupBy(*names).agg(
        F.sum("completed_orders").alias("completed_orders"),
        F.count("customer_id").alias("purchasing_customers"),
        *[F.sum(c).cast(WIDE_MONEY).alias(c) for c in sums],
    )


def payment_method_mix(totals: DataFrame, customers: DataFrame) -> DataFrame:
    """Per order date and payment method: completed orders, buyers and net
    revenue, with the method's share of that day's completed net revenue.
    A NULL payment method is its own group. The day total is a window over
    the few method rows of each day."""
    per_method = _completed_sales(totals, customers, ["order_date", "payment_method"], ["net_revenue"])
    day_total = F.sum("net_revenue").over(Window.partitionBy("order_date"))
    return per_method.select(
        "order_date", "payment_method", "completed_orders", "purchasing_customers", "net_revenue",
        ratio(F.col("net_revenue"), day_total, RATE).alias("revenue_share"),
    )


def province_sales(totals: DataFrame, customers: DataFrame) -> DataFrame:
    """Per order month, province and city of the order: completed orders,
    buyers, net revenue and gross margin. Labels that differ only in the
    spaces around them are one place."""
    places = ["order_month", F.trim("province").alias("province"), F.trim("city").alias("city")]
    return _completed_sales(totals, customers, places, ["net_revenue", "gross_margin"])


def repeat_purchase_gaps(sequence: DataFrame) -> DataFrame:
    """Days between each customer's consecutive completed orders, summarised
    per cohort month: customers with a repeat order, repeat orders, and the
    average, shortest and longest gap in days.

    Each order is paired with the same customer's previous order by an
    equi-join on (customer, order number), which spreads a hot customer's
    orders over many tasks instead of one window partition.
    """
    prev = sequence.select(
        "customer_id",
        (F.col("completed_order_number") + 1).alias("completed_order_number"),
        F.col("order_date").alias("_prev_date"),
    )
    gaps = sequence.join(prev, ["customer_id", "completed_order_number"]).select(
        "cohort_month", "customer_id", F.datediff("order_date", "_prev_date").alias("_gap")
    )
    return gaps.groupBy("cohort_month").agg(
        F.countDistinct("customer_id").alias("repeat_customers"),
        F.count(F.lit(1)).alias("repeat_orders"),
        ratio(F.sum("_gap"), F.count(F.lit(1)), RATIO_2).alias("avg_days_between"),
        F.min("_gap").alias("min_days_between"),
        F.max("_gap").alias("max_days_between"),
    )


def monthly_channel_acquisition(spend: DataFrame, sequence: DataFrame, customers: DataFrame) -> DataFrame:
    """Per month and paid channel: spend against the customers acquired,
    i.e. those whose first completed order falls in that month and whose
    acquisition channel is that channel, with their first-order revenue and
    the cost per new customer. One row per (month, channel) with spend;
    spend exact repeats count once."""
    monthly_spend = spend.distinct().groupBy(
        F.trunc("spend_date", "month").alias("month"), "channel"
    ).agg(F.sum("spend_amount").cast(WIDE_MONEY).alias("spend_amount"))
    firsts = sequence.where(F.col("completed_order_number") == 1).join(
        customers.distinct().select("customer_id", "acquisition_channel"), "customer_id"
    )
    acquired = firsts.groupBy(
        F.col("cohort_month").alias("month"), F.col("acquisition_channel").alias("channel")
    ).agg(
        F.countDistinct("customer_id").alias("_new"),
        F.sum("net_revenue").alias("_first_revenue"),
    )
    new = F.coalesce(F.col("_new"), F.lit(0)).cast("long")
    return monthly_spend.join(acquired, ["month", "channel"], "left").select(
        "month", "channel", "spend_amount",
        new.alias("new_customers"),
        F.coalesce(F.col("_first_revenue"), F.lit(0)).cast(WIDE_MONEY).alias("first_order_revenue"),
        ratio(F.col("spend_amount"), new, MONEY).alias("cost_per_new_customer"),
    )


def customer_rfm(customers_dim: DataFrame, line_items: DataFrame) -> DataFrame:
    """Score every customer from 1 to 3 by how recently, how often and for how
    much they bought; customers without a completed order score 0.

    Recency counts from the latest order date of any status. The bands are
    fixed, so a customer's scores don't depend on other customers.
    """
    last_day = line_items.agg(F.max("order_date")).scalar()
    days = F.datediff(last_day, "last_order_date")
    orders, revenue = F.col("completed_orders"), F.col("lifetime_revenue")

    def score(best, middle):
        return F.when(orders == 0, 0).when(best, 3).when(middle, 2).otherwise(1)

    return customers_dim.select(
        "customer_id", F.when(orders > 0, days).alias("recency_days"), "completed_orders", "lifetime_revenue",
        score(days <= 30, days <= 90).alias("recency_score"),
        score(orders >= LOYALIST_MIN_ORDERS, orders >= REPEAT_MIN_ORDERS).alias("frequency_score"),
        score(revenue >= 1000, revenue >= 100).alias("monetary_score"),
    )
