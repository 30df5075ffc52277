"""The executive dashboard: five cards filled from the stored marts.

Cards are small tables in the schema ``dashboard``. They are read from the
marts by table name, so refreshing the dashboard never rebuilds a model.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roastlab.operators import reports
from roastlab.schemas import WIDE_MONEY
from roastlab.sources.store import Warehouse

CARD_LAYER = "dashboard"


@dataclass(frozen=True)
class Card:
    """A dashboard card: its title, its table, the mart it reads and how its rows are chosen."""

    title: str
    table: str
    mart: str
    report: Callable[[DataFrame], DataFrame]


CARDS = [
    Card("Daily KPI Trend", "daily_kpi_trend", "daily_kpis", reports.report_kpi_trend),
    Card("Product Performance", "product_performance", "product_performance", reports.report_top_products),
    Card("Customer Cohorts", "customer_cohorts", "customer_cohorts", reports.report_cohorts),
    Card("Inventory Risk", "inventory_risk", "inventory_risk", reports.report_inventory_risk),
    Card("Marketing ROI", "marketing_roi", "marketing_roi", reports.report_marketing_roi),
]


def publish_dashboard(warehouse: Warehouse) -> DataFrame:
    """Replace the five cards with the reports over the marts as they are stored.

    Each card has its report's columns after ``position``, a number that rises
    in the report's order. Returns one row per card: card, mart, rows and the
    sum of net_revenue (NULL where the card has no such column).
    """
    published = []
    for card in CARDS:
        rows = card.report(warehouse.spark.table(f"marts.{card.mart}"))
        stored = warehouse.write(rows.select(F.monotonically_increasing_id().alias("position"), "*"), CARD_LAYER, card.table)
        revenue = F.coalesce(F.sum("net_revenue"), F.lit(0)) if "net_revenue" in stored.columns else F.lit(None)
        published.append(stored.agg(F.count("*").alias("rows"), revenue.cast(WIDE_MONEY).alias("net_revenue")).select(
            F.lit(card.title).alias("card"), F.lit(card.mart).alias("mart"), "rows", "net_revenue"))
    return reduce(DataFrame.unionByName, published)


def read_card(warehouse: Warehouse, title: str) -> DataFrame:
    """The rows of a published card, in its report's order."""
    (table,) = (card.table for card in CARDS if card.title == title)
    return warehouse.read(CARD_LAYER, table).orderBy("position").drop("position")
