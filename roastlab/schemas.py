"""Fixed column lists of the seven raw source tables, the typed money and
rate columns, and the accepted label lists the data checks use."""

from __future__ import annotations

from pyspark.sql import types as T

# Raw source tables and their columns, in file order. Every raw column is text.
RAW_COLUMNS: dict[str, list[str]] = {
    "shop_customers": [
        "customer_id", "created_at", "province", "city",
        "acquisition_channel", "coffee_persona",
    ],
    "shop_products": [
        "product_id", "sku", "product_name", "category", "origin_country",
        "roast_level", "list_price", "cogs",
    ],
    "shop_orders": [
        "order_id", "customer_id", "order_ts", "status", "payment_method",
        "province", "city", "voucher_amount", "shipping_fee",
    ],
    "order_lines": [
        "order_item_id", "order_id", "product_id", "quantity", "unit_price",
        "item_discount",
    ],
    "stock_snapshots": [
        "snapshot_id", "snapshot_date", "product_id", "stock_on_hand",
        "stock_reserved", "reorder_point",
    ],
    "marketing_spend": [
        "spend_id", "spend_date", "channel", "campaign", "spend_amount",
        "impressions", "clicks",
    ],
    "web_events": [
        "event_id", "event_ts", "customer_id", "session_id", "event_type",
        "channel", "product_id", "order_id",
    ],
}

RAW_TABLES: list[str] = list(RAW_COLUMNS)


def raw_schema(table: str) -> T.StructType:
    """All-text schema of a raw table, bound by position."""
    return T.StructType([T.StructField(c, T.StringType(), True) for c in RAW_COLUMNS[table]])


# Money, rate and ratio column types.
MONEY = T.DecimalType(14, 2)
RATE = T.DecimalType(10, 4)
RATIO_2 = T.DecimalType(10, 2)
WIDE_MONEY = T.DecimalType(18, 2)

# Order statuses that count as failed in the daily KPIs.
COMPLETED = "completed"
FAILED_STATUSES = ["cancelled", "refunded"]

# Accepted label values, as the models declare them.
ACQUISITION_CHANNELS = ["direct", "email", "paid_search", "paid_social", "marketplace", "referral"]
PAID_CHANNELS = ["email", "paid_search", "paid_social", "marketplace", "referral"]
CATEGORIES = ["beans", "brewing_gear", "machine", "grinder", "accessory", "subscription"]
ORDER_STATUSES = ["completed", "processing", "cancelled", "refunded"]
EVENT_TYPES = ["page_view", "product_view", "add_to_cart", "checkout_started", "purchase"]
CUSTOMER_SEGMENTS = ["prospect", "new_buyer", "repeat", "loyalist"]
RISK_STATUSES = ["healthy", "watchlist", "reorder_now"]

# Business constants with their default values.
TRAILING_DAYS = 30            # inventory sales window reaches back this many days
WATCHLIST_COVER_DAYS = 14     # cover below this many days puts a product on the watchlist
REPEAT_MIN_ORDERS = 2         # completed orders that make a repeat customer
LOYALIST_MIN_ORDERS = 5       # completed orders that make a loyalist
TOP_PRODUCTS = 15             # rows of the top-products card
VELOCITY_DAYS = 180           # days that all-status units are spread over for sales velocity
