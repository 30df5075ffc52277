"""Incremental daily KPIs: apply a newly arrived delivery of orders, lines,
catalogue, customers and events to a stored KPI table by recomputing only the
dates the delivery touches.

Layout below the store folder: ``raw/<table>`` (append-only raw rows) and
``daily_kpis`` (Parquet partitioned by ``metric_date``). A delivery

1. appends its rows that the store does not hold yet (compared with the
   stored rows of the same ids only, so the cost follows the delivery);
2. finds the affected dates: dates of delivered orders and events, and dates
   of stored orders reached through delivered lines, customers or products;
3. recomputes the KPIs of those dates over the whole store, reading only
   the orders and events of those dates into the joins (order lines carry
   no date, so they are scanned and only the touched orders' lines join);
4. replaces those dates' partitions in one dynamic-overwrite commit.

Exact repeated rows count once everywhere, so applying a delivery twice
changes nothing.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roastlab.operators import marts, orders, staging
from roastlab.schemas import RAW_COLUMNS
from roastlab.sources.store import Warehouse

KPI_TABLES = ["shop_customers", "shop_products", "shop_orders", "order_lines", "web_events"]
KPI_COLUMNS = [
    "metric_date", "completed_orders", "purchasing_customers", "gmv", "net_revenue", "gross_margin",
    "units_sold", "failed_orders", "sessions", "product_view_sessions", "add_to_cart_sessions",
    "purchase_sessions", "average_order_value", "session_conversion_rate", "gross_margin_rate",
]


class KpiStore:
    """Stored raw rows and the date-partitioned daily KPI table below ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.warehouse = Warehouse(spark, self.root)

    @property
    def kpi_path(self) -> str:
        return f"{self.root}/daily_kpis"

    def raw(self, table: str) -> DataFrame:
        return self.warehouse.read("raw", table)

    def kpis(self) -> DataFrame:
        # the schema is given, as a table without any date yet has no file to infer it from
        schema = _daily_kpis({t: self.raw(t) for t in KPI_TABLES}, None).schema
        return self.spark.read.schema(schema).parquet(self.kpi_path).select(*KPI_COLUMNS)

    def _write_kpis(self, rows: DataFrame) -> None:
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("metric_date").parquet(self.kpi_path))


def _daily_kpis(raw: Mapping[str, DataFrame], dates: DataFrame | None) -> DataFrame:
    """Daily KPIs over ``raw``, restricted to ``dates`` (column ``metric_date``) when given."""
    head = staging.stage_orders(raw["shop_orders"])
    events = staging.stage_web_events(raw["web_events"])
    if dates is not None:
        head = head.join(dates.withColumnRenamed("metric_date", "order_date"), "order_date", "left_semi")
        events = events.join(dates.withColumnRenamed("metric_date", "event_date"), "event_date", "left_semi")
    items = staging.stage_order_items(raw["order_lines"])
    products = staging.stage_products(raw["shop_products"])
    customers = staging.stage_customers(raw["shop_customers"])
    lines = orders.order_line_items(items, head, products)
    totals = orders.order_totals(lines, head)
    return marts.daily_kpis(marts.fct_orders(totals, customers), events).select(*KPI_COLUMNS)


def initial_load(spark: SparkSession, raw: Mapping[str, DataFrame], store_dir: str) -> DataFrame:
    """Store the raw rows and the full daily KPI table built from them."""
    store = KpiStore(spark, store_dir)
    stored = {t: store.warehouse.write(raw[t], "raw", t) for t in KPI_TABLES}
    store._write_kpis(_daily_kpis(stored, None))
    return store.kpis()


def _new_rows(delivered: DataFrame, stored: DataFrame) -> DataFrame:
    """Delivered rows (each once) that the store does not hold, comparing only
    with stored rows that share an id."""
    key = delivered.columns[0]
    same_ids = stored.join(delivered.select(key).distinct(), key, "left_semi")
    return delivered.subtract(same_ids)


def affected_dates(store_raw: Mapping[str, DataFrame], delivery: Mapping[str, DataFrame]) -> DataFrame:
    """Dates (``metric_date``) whose KPIs the delivery can change."""
    all_orders = staging.stage_orders(store_raw["shop_orders"]).select("order_id", "customer_id", "order_date")
    all_lines = store_raw["order_lines"].select("order_id", "product_id")
    parts = [
        staging.stage_orders(delivery["shop_orders"]).select("order_date"),
        all_orders.join(delivery["order_lines"].select("order_id").distinct(), "order_id", "left_semi")
        .select("order_date"),
        all_orders.join(delivery["shop_customers"].select("customer_id").distinct(), "customer_id", "left_semi")
        .select("order_date"),
        all_orders.join(
            all_lines.join(delivery["shop_products"].select("product_id").distinct(), "product_id", "left_semi")
            .select("order_id").distinct(),
            "order_id", "left_semi",
        ).select("order_date"),
        staging.stage_web_events(delivery["web_events"]).select(F.col("event_date").alias("order_date")),
    ]
    dates = parts[0]
    for p in parts[1:]:
        dates = dates.unionByName(p)
    return dates.where(F.col("order_date").isNotNull()).distinct().withColumnRenamed("order_date", "metric_date")


def apply_delivery(spark: SparkSession, delivery: Mapping[str, DataFrame], store_dir: str) -> DataFrame:
    """Merge a delivery into the store and return the stored KPI table."""
    store = KpiStore(spark, store_dir)
    for t in KPI_TABLES:
        fresh = _new_rows(delivery[t].select(*RAW_COLUMNS[t]), store.raw(t))
        fresh.write.mode("append").parquet(store.warehouse.path("raw", t))
    full = {t: store.raw(t) for t in KPI_TABLES}
    dates = affected_dates(full, delivery).checkpoint()
    store._write_kpis(_daily_kpis(full, dates))
    return store.kpis()
