"""Staging models: type and normalise each raw table.

Each is one ``select`` over its raw table. Nothing is filtered, trimmed or
de-duplicated; repeated raw rows stay repeated. A value that the strict
conversions reject fails the job (``check_raw_types`` lists such values
beforehand).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roastlab.functions import blank_to_null, label, money, strict_cast

TS = T.TimestampNTZType()


def stage_customers(raw: DataFrame) -> DataFrame:
    """Customers with a typed creation time and date; province and channel lower-cased."""
    created_at = strict_cast("created_at", TS)
    return raw.select(
        "customer_id",
        created_at.alias("created_at"),
        F.to_date(created_at).alias("created_date"),
        label("province").alias("province"),
        "city",
        label("acquisition_channel").alias("acquisition_channel"),
        "coffee_persona",
    )


def stage_products(raw: DataFrame) -> DataFrame:
    """Catalogue with a lower-cased category and money prices."""
    return raw.select(
        "product_id",
        "sku",
        "product_name",
        label("category").alias("category"),
        "origin_country",
        "roast_level",
        money("list_price").alias("list_price"),
        money("cogs").alias("cogs"),
    )


def stage_orders(raw: DataFrame) -> DataFrame:
    """Order headers with a typed order time and date, lower-cased labels and money."""
    order_ts = strict_cast("order_ts", TS)
    return raw.select(
        "order_id",
        "customer_id",
        order_ts.alias("order_ts"),
        F.to_date(order_ts).alias("order_date"),
        label("status").alias("status"),
        label("payment_method").alias("payment_method"),
        label("province").alias("province"),
        "city",
        money("voucher_amount").alias("voucher_amount"),
        money("shipping_fee").alias("shipping_fee"),
    )


def stage_order_items(raw: DataFrame) -> DataFrame:
    """Order lines with an integer quantity and money price and line discount."""
    return raw.select(
        "order_item_id",
        "order_id",
        "product_id",
        strict_cast("quantity", T.IntegerType()).alias("quantity"),
        money("unit_price").alias("unit_price"),
        money("item_discount").alias("item_discount"),
    )


def stage_inventory_snapshots(raw: DataFrame) -> DataFrame:
    """Stock snapshots with a typed date and integer stock figures."""
    return raw.select(
        "snapshot_id",
        strict_cast("snapshot_date", T.DateType()).alias("snapshot_date"),
        "product_id",
        strict_cast("stock_on_hand", T.IntegerType()).alias("stock_on_hand"),
        strict_cast("stock_reserved", T.IntegerType()).alias("stock_reserved"),
        strict_cast("reorder_point", T.IntegerType()).alias("reorder_point"),
    )


def stage_marketing_spend(raw: DataFrame) -> DataFrame:
    """Paid spend with a typed date, lower-cased channel, money and integer traffic."""
    return raw.select(
        "spend_id",
        strict_cast("spend_date", T.DateType()).alias("spend_date"),
        label("channel").alias("channel"),
        "campaign",
        money("spend_amount").alias("spend_amount"),
        strict_cast("impressions", T.IntegerType()).alias("impressions"),
        strict_cast("clicks", T.IntegerType()).alias("clicks"),
    )


def stage_web_events(raw: DataFrame) -> DataFrame:
    """Click stream with a typed event time and date, lower-cased labels and
    empty ids turned into NULL."""
    event_ts = strict_cast("event_ts", TS)
    return raw.select(
        "event_id",
        event_ts.alias("event_ts"),
        F.to_date(event_ts).alias("event_date"),
        blank_to_null("customer_id").alias("customer_id"),
        "session_id",
        label("event_type").alias("event_type"),
        label("channel").alias("channel"),
        blank_to_null("product_id").alias("product_id"),
        blank_to_null("order_id").alias("order_id"),
    )


STAGING_MODELS = {
    "stage_customers": ("shop_customers", stage_customers),
    "stage_products": ("shop_products", stage_products),
    "stage_orders": ("shop_orders", stage_orders),
    "stage_order_items": ("order_lines", stage_order_items),
    "stage_inventory_snapshots": ("stock_snapshots", stage_inventory_snapshots),
    "stage_marketing_spend": ("marketing_spend", stage_marketing_spend),
    "stage_web_events": ("web_events", stage_web_events),
}
