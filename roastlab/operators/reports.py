"""Dashboard cards: fixed projections of the marts in a fixed row order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roastlab.schemas import TOP_PRODUCTS


def report_kpi_trend(kpis: DataFrame) -> DataFrame:
    """Daily net revenue, orders, order value, conversion and margin rate by date."""
    return kpis.select(
        "metric_date", "net_revenue", "completed_orders", "average_order_value",
        "session_conversion_rate", "gross_margin_rate",
    ).orderBy(F.asc_nulls_last("metric_date"))


def report_top_products(performance: DataFrame, n: int = TOP_PRODUCTS) -> DataFrame:
    """The ``n`` products with the highest completed net revenue; ties go to
    the smaller product id. Planned as a top-k (``TakeOrderedAndProject``),
    so no full sort happens."""
    return (
        performance.orderBy(F.desc_nulls_last("net_revenue"), F.asc("product_id"))
        .limit(n)
        .select(
            "product_name", "category", "units_sold", "net_revenue", "gross_margin",
            "product_view_sessions", "product_view_to_order_rate",
        )
    )


def report_cohorts(cohorts: DataFrame) -> DataFrame:
    """The cohort retention table by cohort month, then months since first purchase."""
    return cohorts.select(
        "cohort_month", "months_since_first_purchase", "active_customers",
        "completed_orders", "net_revenue",
    ).orderBy(F.asc_nulls_last("cohort_month"), F.asc_nulls_last("months_since_first_purchase"))


def report_inventory_risk(risk: DataFrame) -> DataFrame:
    """Stocked products, most urgent first: reorder now, then watchlist, then
    the rest; within each, lowest cover first and unknown cover last."""
    status = F.col("inventory_risk_status")
    priority = F.when(status == "reorder_now", 1).when(status == "watchlist", 2).otherwise(3)
    return risk.orderBy(priority, F.asc_nulls_last("estimated_days_of_cover"), F.asc("product_id")).select(
        "product_name", "category", "available_stock", "reorder_point", "units_sold_30d",
        "estimated_days_of_cover", "inventory_risk_status",
    )


def report_marketing_roi(roi: DataFrame) -> DataFrame:
    """Daily spend per channel against same-day completed revenue, by date then channel."""
    return roi.select(
        "spend_date", "channel", "spend_amount", "clicks", "completed_orders", "net_revenue",
        "return_on_ad_spend", "customer_acquisition_cost",
    ).orderBy(F.asc_nulls_last("spend_date"), F.asc_nulls_last("channel"))
