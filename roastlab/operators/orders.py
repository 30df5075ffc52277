"""Intermediate order models: priced lines, order totals and each customer's
purchase sequence.

Lines and headers are distributed by order id before exact repeats are
removed. That one shuffle then also serves the sums per order and the join of
lines with headers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roastlab.functions import floor_zero
from roastlab.schemas import COMPLETED, MONEY


def priced_lines(items: DataFrame, products: DataFrame) -> DataFrame:
    """Staged lines (exact repeats once) with catalogue attributes and money
    measures; lines of unknown products are dropped.

    The catalogue is small, so adaptive execution broadcasts it once its
    measured size is under the broadcast threshold and falls back to a
    sort-merge join otherwise.
    """
    catalogue = products.distinct().select(
        "product_id", "sku", "product_name", "category", "origin_country", "roast_level", "cogs"
    )
    gross = (F.col("quantity") * F.col("unit_price")).cast(MONEY)
    net = floor_zero(gross - F.col("item_discount")).cast(MONEY)
    item_cogs = (F.col("quantity") * F.col("cogs")).cast(MONEY)
    return items.repartition("order_id").distinct().join(catalogue, "product_id").select(
        "order_item_id", "order_id", "product_id", "sku", "product_name", "category", "origin_country",
        "roast_level", "quantity", "unit_price", "item_discount", "cogs",
        gross.alias("gross_item_amount"),
        net.alias("net_item_amount"),
        item_cogs.alias("item_cogs"),
        (net - item_cogs).cast(MONEY).alias("item_margin"),
    )


def order_line_items(items: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Price and cost every order line with its order's and product's attributes.

    Inputs are the staged lines, orders and products; exact repeated rows
    count once. Lines whose order or product is unknown are dropped by the
    inner joins. Cost comes from the catalogue, price from the line, and all
    statuses are kept.
    """
    heads = orders.repartition("order_id").distinct().select("order_id", "customer_id", "order_ts", "order_date", "status")
    return priced_lines(items, products).join(heads, "order_id").select(
        "order_item_id", "order_id", "customer_id", "order_ts", "order_date", "status",
        "product_id", "sku", "product_name", "category", "origin_country", "roast_level",
        "quantity", "unit_price", "item_discount", "cogs",
        "gross_item_amount", "net_item_amount", "item_cogs", "item_margin",
    )


def order_totals(line_items: DataFrame, orders: DataFrame) -> DataFrame:
    """Roll priced lines up to one row per order and apply the order's voucher.

    ``line_items`` is ``order_line_items`` or, equally, ``priced_lines``:
    only the order id and line measures are used, and lines of unknown
    orders fall out at the join with the headers. Lines are summed per order
    before that join, where they already lie together, so the join sees one
    row per order. Orders without lines
    vanish. Net revenue is floored at zero after the voucher; shipping is
    carried but never counted.
    """
    sums = line_items.groupBy("order_id").agg(
        F.sum("quantity").cast("long").alias("total_items"),
        F.sum("gross_item_amount").cast(MONEY).alias("gross_revenue"),
        F.sum("item_discount").cast(MONEY).alias("item_discount_amount"),
        F.sum("item_cogs").cast(MONEY).alias("total_cogs"),
        F.sum("net_item_amount").alias("line_net"),
    )
    heads = orders.repartition("order_id").distinct()
    joined = heads.join(sums, "order_id")
    net_revenue = floor_zero(F.col("line_net") - F.col("voucher_amount")).cast(MONEY)
    return joined.select(
        "order_id", "customer_id", "order_ts", "order_date",
        F.trunc("order_date", "month").alias("order_month"),
        "status", "payment_method", "province", "city",
        "total_items", "gross_revenue", "item_discount_amount", "voucher_amount",
        (F.col("item_discount_amount") + F.col("voucher_amount")).cast(MONEY).alias("total_discount_amount"),
        net_revenue.alias("net_revenue"),
        "shipping_fee", "total_cogs",
        (net_revenue - F.col("total_cogs")).cast(MONEY).alias("gross_margin"),
        F.when(F.col("status") == COMPLETED, 1).otherwise(0).cast("int").alias("is_completed_order"),
    )


def customer_order_sequence(totals: DataFrame) -> DataFrame:
    """Number each customer's completed orders in (order_ts, order_id) order and
    assign the cohort month of the first completed order.

    A single customer may hold a large share of all orders, so the numbering
    is not one window over the whole customer. Orders are ranked inside
    (customer, hour) buckets, and each bucket's offset is a running sum over
    the per-bucket counts, which are a small pre-aggregated table. No task
    ever holds more than one customer-hour of orders.
    """
    done = totals.where(F.col("status") == COMPLETED).select(
        "order_id", "customer_id", "order_ts", "order_date", "order_month", "net_revenue",
        F.date_trunc("hour", "order_ts").alias("_bucket"),
    )
    in_bucket = Window.partitionBy("customer_id", "_bucket").orderBy("order_ts", "order_id")
    ranked = done.withColumn("_rn", F.row_number().over(in_bucket))
    # Per-bucket counts come from the ranked rows, which are already clustered
    # by (customer, bucket): no further shuffle of the orders.
    per_bucket = ranked.groupBy("customer_id", "_bucket").agg(
        F.max("_rn").alias("_n"), F.min("order_date").alias("_first")
    )
    by_customer = Window.partitionBy("customer_id")
    running = by_customer.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(
        "customer_id", "_bucket",
        F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_offset"),
        F.min("_first").over(by_customer).alias("first_order_date"),
    )
    return ranked.join(offsets, ["customer_id", "_bucket"]).select(
        "order_id", "customer_id", "order_ts", "order_date", "order_month", "net_revenue",
        (F.col("_offset") + F.col("_rn")).cast("long").alias("completed_order_number"),
        "first_order_date",
        F.trunc("first_order_date", "month").alias("cohort_month"),
    )
