"""Runnable jobs: each takes a Spark session and the folder holding the
seven raw tables as Parquet files, and returns the job's result DataFrame.

These are the entry points a scheduler or notebook calls; the logic lives in
``roastlab.operators`` and ``roastlab.plans``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from roastlab.operators import approx, attribution, audience, audits, baskets, derive, funnel, marts, quality, reports, rollups
from roastlab.plans import clean, dashboard, export, publish, refresh
from roastlab.plans.models import MART_NAMES, SHARED_MODELS, STORED_MODELS, ShopModels
from roastlab.session import new_work_dir, passing_work_dir
from roastlab.sources.store import Warehouse

def _models(spark: SparkSession, source_dir: str) -> ShopModels:
    return ShopModels.from_dir(spark, source_dir)


def _over_stored_models(
    spark: SparkSession, source_dir: str, names: list[str], report: Callable[[ShopModels], DataFrame]
) -> DataFrame:
    """A report of a few rows over models that are stored for it, and removed once it is made."""
    with passing_work_dir(spark, "reported-models") as folder:
        made = report(_models(spark, source_dir).materialize(names, folder))
        return spark.createDataFrame(made.collect(), made.schema)


def store_marts(spark: SparkSession, source_dir: str, warehouse_dir: str) -> Warehouse:
    """Build the eight marts and store them as tables of the schema ``marts``."""
    warehouse = Warehouse(spark, warehouse_dir)
    publish.build_marts(warehouse, _models(spark, source_dir).raw)
    for name in MART_NAMES:
        warehouse.publish("marts", name)
    return warehouse


# Staging models.
def stage_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed, normalised customers."""
    return _models(spark, source_dir).stage_customers


def stage_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed, normalised catalogue."""
    return _models(spark, source_dir).stage_products


def stage_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed, normalised order headers."""
    return _models(spark, source_dir).stage_orders


def stage_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed order lines."""
    return _models(spark, source_dir).stage_order_items


def stage_inventory_snapshots(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed stock snapshots."""
    return _models(spark, source_dir).stage_inventory_snapshots


def stage_marketing_spend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed, normalised marketing spend."""
    return _models(spark, source_dir).stage_marketing_spend


def stage_web_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed, normalised click stream."""
    return _models(spark, source_dir).stage_web_events


# Intermediate models.
def order_line_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Priced and costed order lines of every status."""
    return _models(spark, source_dir).order_line_items


def order_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per order with lines, after the voucher."""
    return _models(spark, source_dir).order_totals


def customer_order_sequence(spark: SparkSession, source_dir: str) -> DataFrame:
    """Completed orders numbered per customer, with the cohort month."""
    return _models(spark, source_dir).customer_order_sequence


# Marts.
def fct_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order fact with acquisition channel and margin rate."""
    return _models(spark, source_dir).fct_orders


def dim_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer dimension with lifetime value and segment."""
    return _models(spark, source_dir).dim_customers


def dim_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product dimension with unit margin."""
    return _models(spark, source_dir).dim_products


def daily_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily sales, funnel and conversion."""
    return _models(spark, source_dir).daily_kpis


def product_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product sales and view-to-order rate."""
    return _models(spark, source_dir).product_performance


def customer_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly retention by first-purchase cohort."""
    return _models(spark, source_dir).customer_cohorts


def inventory_risk(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest stock, recent sales, cover and risk label per stocked product."""
    return _models(spark, source_dir).inventory_risk


def marketing_roi(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily spend per channel against same-day completed revenue."""
    return _models(spark, source_dir).marketing_roi


def latest_stock_per_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each product's newest snapshot with available stock."""
    return marts.latest_stock_per_product(_models(spark, source_dir).stage_inventory_snapshots)


# Click stream.
def session_day_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Funnel steps reached per session and day."""
    return funnel.session_day_funnel(_models(spark, source_dir).stage_web_events)


def daily_channel_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily funnel sessions per event channel."""
    return funnel.daily_channel_funnel(_models(spark, source_dir).stage_web_events)


def viewed_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product-view sessions of every viewed product."""
    m = _models(spark, source_dir)
    return funnel.viewed_products(m.stage_web_events, m.stage_products, m.order_line_items)


# Dashboard cards.
def report_kpi_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily KPI trend card."""
    return reports.report_kpi_trend(_models(spark, source_dir).daily_kpis)


def report_top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top products card."""
    return reports.report_top_products(_models(spark, source_dir).product_performance)


def report_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cohort retention card."""
    return reports.report_cohorts(_models(spark, source_dir).customer_cohorts)


def report_inventory_risk(spark: SparkSession, source_dir: str) -> DataFrame:
    """Inventory risk card."""
    return reports.report_inventory_risk(_models(spark, source_dir).inventory_risk)


def report_marketing_roi(spark: SparkSession, source_dir: str) -> DataFrame:
    """Marketing return card."""
    return reports.report_marketing_roi(_models(spark, source_dir).marketing_roi)


# Roll-ups.
def monthly_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily KPIs rolled up to months."""
    m = _models(spark, source_dir)
    return rollups.monthly_kpis(m.daily_kpis, m.fct_orders)


def customer_segment_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers, orders and revenue per lifecycle segment."""
    return rollups.customer_segment_summary(_models(spark, source_dir).dim_customers)


def revenue_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Completed-revenue sums across the marts, for cross-checking."""
    return _over_stored_models(spark, source_dir, SHARED_MODELS, lambda m: rollups.revenue_reconciliation(
        m.fct_orders, m.dim_customers, m.daily_kpis, m.customer_cohorts, m.order_totals,
        m.stage_customers, m.product_performance,
    ))


# Derived tables.
def calendar_grid(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product x snapshot-day grid with a has-snapshot flag."""
    m = _models(spark, source_dir)
    return derive.calendar_grid(m.stage_products, m.stage_inventory_snapshots)


def customer_base_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Signed-up customers by each day of the order period."""
    m = _models(spark, source_dir)
    return derive.customer_base_by_day(m.stage_customers, m.stage_orders)


def sales_velocity(spark: SparkSession, source_dir: str) -> DataFrame:
    """All-status units and whole-unit daily velocity per product."""
    m = _models(spark, source_dir)
    return derive.sales_velocity(m.stage_products, m.order_line_items)


def order_event_timeline(spark: SparkSession, source_dir: str) -> DataFrame:
    """Expected storefront events of each order."""
    m = _models(spark, source_dir)
    return derive.order_event_timeline(m.fct_orders, m.order_line_items)


# Data checks.
def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL counts of the declared not-null columns."""
    return quality.check_not_null(_models(spark, source_dir))


def check_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeated values of the declared keys."""
    return quality.check_unique(_models(spark, source_dir))


def check_accepted_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Label values outside their accepted lists."""
    return quality.check_accepted_values(_models(spark, source_dir))


def check_relationships(spark: SparkSession, source_dir: str) -> DataFrame:
    """Child values without a parent, for the declared references."""
    return quality.check_relationships(_models(spark, source_dir))


def check_order_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders with impossible revenue figures."""
    return quality.check_order_revenue(_models(spark, source_dir).fct_orders)


def check_daily_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days with impossible KPI values."""
    return quality.check_daily_kpis(_models(spark, source_dir).daily_kpis)


def check_inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products with negative stock, sales or cover."""
    return quality.check_inventory(_models(spark, source_dir).inventory_risk)


def check_marketing_roi(spark: SparkSession, source_dir: str) -> DataFrame:
    """Spend rows with negative figures."""
    return quality.check_marketing_roi(_models(spark, source_dir).marketing_roi)


def check_raw_types(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw values that staging's strict conversions would reject."""
    return audits.check_raw_types(_models(spark, source_dir).raw)


def quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Failure count of each of the 54 declared checks."""
    return _over_stored_models(spark, source_dir, SHARED_MODELS, quality.quality_report_for)


def quality_gate(spark: SparkSession, source_dir: str) -> DataFrame:
    """The failing checks; ``roastlab.operators.quality.enforce`` raises on them."""
    return quality.failed_checks(quality_report(spark, source_dir))


# Audits.
def raw_repeat_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeated rows and ids per raw table."""
    return audits.raw_repeat_audit(_models(spark, source_dir).raw)


def dropped_rows_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows lost through inner joins, by reason."""
    m = _models(spark, source_dir)
    return audits.dropped_rows_audit(
        m.stage_order_items, m.stage_orders, m.stage_products, m.stage_customers,
        m.stage_inventory_snapshots, m.stage_web_events, m.order_totals,
    )


# Approximate counts.
def approx_daily_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct sessions per day."""
    return approx.approx_daily_sessions(_models(spark, source_dir).stage_web_events)


def approx_product_view_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated product-view sessions per product."""
    return approx.approx_product_view_sessions(_models(spark, source_dir).stage_web_events)


def approx_top_viewed_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate twenty most-viewed products."""
    return approx.approx_top_viewed_products(_models(spark, source_dir).stage_web_events)


# Loads, builds and exports. These write below the shared folder named by
# spark.checkpoint.dir, in a fresh folder per call.
def load_raw_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the seven sources into a raw layer; (table_name, rows)."""
    warehouse = Warehouse(spark, new_work_dir(spark, "warehouse"))
    return refresh.load_raw_sources(spark, source_dir, warehouse)


def refresh_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load, build and check every model; (layer, model, status, rows)."""
    return refresh.refresh_warehouse(spark, source_dir, new_work_dir(spark, "warehouse")).to_frame(spark)


def build_and_test_models(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and check every model from the raw tables as they stand."""
    return refresh.build_and_test_models(spark, source_dir, new_work_dir(spark, "warehouse")).to_frame(spark)


def export_marts_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export the eight marts as CSV; (mart, rows)."""
    m = _models(spark, source_dir).materialize(
        STORED_MODELS, new_work_dir(spark, "exported-models"))
    marts = {name: m[name] for name in MART_NAMES}
    return export.export_marts_csv(spark, marts, new_work_dir(spark, "export"))


def publish_dashboard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the marts and fill the five dashboard cards from them; (card, mart, rows, net_revenue)."""
    return dashboard.publish_dashboard(store_marts(spark, source_dir, new_work_dir(spark, "warehouse")))


def clean_raw_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Split the raw rows into those fit to load and those set aside; (table_name, outcome, rows)."""
    with passing_work_dir(spark, "cleaning") as folder:
        return clean.clean_raw_sources(_models(spark, source_dir).raw, new_work_dir(spark, "clean-sources"), folder)


# Further roll-ups.
def payment_method_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily completed orders and revenue share per payment method."""
    m = _models(spark, source_dir)
    return rollups.payment_method_mix(m.order_totals, m.stage_customers)


def province_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly completed sales per order province and city."""
    m = _models(spark, source_dir)
    return rollups.province_sales(m.order_totals, m.stage_customers)


def repeat_purchase_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days between consecutive completed orders, per cohort month."""
    return rollups.repeat_purchase_gaps(_models(spark, source_dir).customer_order_sequence)


def monthly_channel_acquisition(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly spend per channel against newly acquired customers."""
    m = _models(spark, source_dir)
    return rollups.monthly_channel_acquisition(m.stage_marketing_spend, m.customer_order_sequence, m.stage_customers)


def stockout_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per product and month, snapshot days with stock at or below the reorder point."""
    return derive.stockout_days(_models(spark, source_dir).stage_inventory_snapshots)


def ordered_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sessions reaching each funnel step in order, per day and channel of their first page view."""
    return funnel.ordered_funnel(_models(spark, source_dir).stage_web_events)


def customer_rfm(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recency, frequency and money scores of every customer."""
    m = _models(spark, source_dir)
    return rollups.customer_rfm(m.dim_customers, m.order_line_items)


def rolling_audience(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct buyers and sessions of the trailing 7 and 30 days of every date.

    Stores the daily bitmaps behind the counts as ``marts.audience_bitmaps``;
    ``audience.audience_between`` counts any other period from them.
    """
    m = _models(spark, source_dir)
    warehouse = Warehouse(spark, new_work_dir(spark, "warehouse"))
    bitmaps = warehouse.write(audience.audience_bitmaps(m.fct_orders, m.stage_web_events), "marts", "audience_bitmaps")
    return audience.rolling_audience(bitmaps, audience.calendar(m.fct_orders, m.stage_web_events))


def channel_attribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Completed orders and revenue per month, by the channel of each order's first and last touch."""
    m = _models(spark, source_dir)
    return attribution.channel_attribution(m.fct_orders, m.stage_web_events)


def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of products that share completed orders, and how much more often than chance."""
    m = _models(spark, source_dir)
    return baskets.products_bought_together(m.stage_order_items, m.stage_orders, m.stage_products)


def forecast_product_demand(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each product's expected units of the next 30 days, and the same forecast tested on the last 30."""
    m = _models(spark, source_dir)
    return baskets.forecast_product_demand(m.order_line_items, m.stage_products)
