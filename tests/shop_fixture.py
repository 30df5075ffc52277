"""A tiny, made-up coffee shop for the tests: every value below is invented
for the tests and chosen to hit one rule each. All columns are text, as in
the raw exports."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

from roastlab.schemas import raw_schema

CUSTOMERS = [
    ("C1", "2025-01-01 10:00:00", "Aldmoor ", "Dovecote", "EMAIL", "home_brewer"),
    ("C1", "2025-01-01 10:00:00", "Aldmoor ", "Dovecote", "EMAIL", "home_brewer"),  # re-delivered copy
    ("C2", "2025-02-01 08:30:00.250000", "westmarch", "Greyhaven", "paid_search", None),
    ("C3", "2025-03-05 12:00:00", "Kettle Hills", "Larkspur", None, "gift_buyer"),
    ("C4", "2025-01-15 09:00:00", "Aldmoor", "Dovecote", "direct", "cafe_owner"),
]

PRODUCTS = [
    ("P1", "BN-1", "House Beans 250g", "Beans", "Ardenza", "light", "10.00", "4.00"),
    ("P2", "AC-2", "Free Scoop", "accessory", "none", "none", "0", "1.005"),
    ("P3", "SB-3", "Monthly Box", "subscription", "Galdessa", "none", "20", "25.5"),
]

ORDERS = [
    ("O1", "C1", "2025-01-31 10:00:00", "COMPLETED", "card", "Aldmoor", "Dovecote", "0", "3.90"),
    ("O1", "C1", "2025-01-31 10:00:00", "COMPLETED", "card", "Aldmoor", "Dovecote", "0", "3.90"),  # copy
    ("O2", "C1", "2025-03-01 09:00:00", "completed", "card", "ALDMOOR", "Dovecote", None, "0"),
    ("O6", "C1", "2025-03-01 09:00:00", "completed", "cod", "aldmoor", "Dovecote", "1.50", "0"),
    ("O3", "C2", "2025-03-01 11:00:00", "Cancelled", "e_wallet", "Westmarch", "Greyhaven", "0", "5.90"),
    ("O4", "C9", "2025-02-10 12:00:00", "completed", "cod", "Westmarch", "Greyhaven", "2", "0"),
    ("O5", "C1", "2025-02-11 12:00:00", "completed", "cod", "Aldmoor", "Dovecote", "0", "0"),
    ("O7", "C4", "2025-03-01 15:00:00", "completed", "card", "Aldmoor", "Dovecote", "0", "0"),
    ("O8", "C2", "2025-03-02 10:00:00", "processing", "card", "Westmarch", "Greyhaven", "0", "0"),
]

LINES = [
    ("L01", "O1", "P1", "2", "10.00", "0.00"),
    ("L01", "O1", "P1", "2", "10.00", "0.00"),  # copy
    ("L02", "O1", "P2", "1", "0", "0"),
    ("L03", "O2", "P1", "1", "10", None),
    ("L04", "O6", "P1", "3", "9.50", "30.00"),
    ("L05", "O6", "P3", "1", "20.00", "0"),
    ("L06", "O3", "P3", "1", "20", "0"),
    ("L07", "O4", "P1", "1", "10", "1"),
    ("L08", "O7", "P1", "4", "10", "0"),
    ("L09", "O8", "P1", "1", "10", "0"),
    ("L10", "O99", "P1", "1", "10", "0"),
    ("L11", "O7", "P99", "1", "10", "0"),
]

SNAPSHOTS = [
    ("S1", "2025-02-28", "P1", "100", "10", "20"),
    ("S2", "2025-03-02", "P1", "40", "2", "20"),
    ("S3", "2025-03-02", "P3", "5", "9", "1"),
    ("S0", "2025-03-02", "P1", "1", "0", "0"),
    ("S4", "2025-03-01", "P9", "1", "0", "0"),
]

SPEND = [
    ("M1", "2025-01-31", "Email", "winter", "10.00", "1000", "50"),
    ("M2", "2025-01-31", "email", "winter-2", "5.00", None, "0"),
    ("M3", "2025-03-01", "direct", "brand", "7.00", "10", "7"),
    ("M4", "2025-03-03", "referral", "friends", "0", "0", "0"),
]

EVENTS = [
    ("E1", "2025-01-30 23:58:00", "C1", "S_O1", "page_view", "email", "", ""),
    ("E2", "2025-01-31 00:01:00", "C1", "S_O1", "Product_View", "email", "P1", None),
    ("E3", "2025-01-31 09:59:00", "", "S_O1", "purchase", "email", "P1", "O1"),
    ("E3", "2025-01-31 09:59:00", "", "S_O1", "purchase", "email", "P1", "O1"),  # re-delivered
    ("E4", "2025-02-05 12:00:00", None, None, "page_view", "direct", None, None),
    ("E5", "2025-03-01 08:00:00.5", "C1", "S_B1", "product_view", "EMAIL", "P1", ""),
    ("E6", "2025-03-01 08:01:00", "C1", "S_B1", "add_to_cart", "email", "P1", ""),
    ("E7", "2025-03-01 08:02:00", None, "S_B2", "product_view", "direct", "P7", ""),
    ("E8", "2025-03-01 08:03:00", None, "S_B2", "scroll_depth", "direct", " ", ""),
]

TABLES = {
    "shop_customers": CUSTOMERS,
    "shop_products": PRODUCTS,
    "shop_orders": ORDERS,
    "order_lines": LINES,
    "stock_snapshots": SNAPSHOTS,
    "marketing_spend": SPEND,
    "web_events": EVENTS,
}


def write_shop(spark: SparkSession, tables: dict | None = None) -> str:
    """Write the fixture (or ``tables``) as Parquet files into a new folder."""
    folder = tempfile.mkdtemp(prefix="roastlab-shop-")
    for name, rows in (tables or TABLES).items():
        spark.createDataFrame(rows, raw_schema(name)).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder
