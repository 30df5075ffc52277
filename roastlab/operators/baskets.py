"""What is bought together, and how much of each product will be bought."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roastlab.schemas import COMPLETED

FORECAST_DAYS = 30
HISTORY_DAYS = 365


def products_bought_together(items: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Every pair of products that share a completed order, with its lift over chance.

    An order's basket holds at most the whole catalogue, so pairs are formed
    inside it. The pair of a product with itself counts the product's orders,
    and an empty pair counts all orders, so one aggregation gives every number.
    """
    done = orders.where(F.col("status") == COMPLETED).select("order_id").distinct()
    baskets = (
        items.select("order_id", "product_id").join(products.select("product_id").distinct(), "product_id")
        .groupBy("order_id").agg(F.array_sort(F.collect_set("product_id")).alias("basket"))
        .join(done, "order_id", "left_semi")
    )
    counts = (
        baskets.select("basket", F.posexplode(F.concat(F.array(F.lit(None).cast("string")), "basket")).alias("place", "product_a"))
        .select("product_a", F.explode(F.when(F.col("place") == 0, F.array(F.lit(None).cast("string"))).otherwise(
            F.expr("slice(basket, greatest(place, 1), size(basket))"))).alias("product_b"))
        .groupBy("product_a", "product_b").agg(F.count("*").alias("orders"))
    )
    alone = counts.where("product_a = product_b")
    n = counts.where("product_a IS NULL").select("orders").scalar()
    return (
        counts.where("product_a < product_b").withColumnRenamed("orders", "orders_together")
        .join(alone.select("product_a", F.col("orders").alias("orders_a")), "product_a")
        .join(alone.select("product_b", F.col("orders").alias("orders_b")), "product_b")
        .select("product_a", "product_b", "orders_together", "orders_a", "orders_b",
                (F.col("orders_together").cast("double") * n / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift"))
    )


def forecast_product_demand(line_items: DataFrame, products: DataFrame) -> DataFrame:
    """Units that each product will sell in the next 30 days, and the same
    forecast made 30 days ago beside what was then sold.

    A product's own last month is a noisy guide. Its share of a year's units is
    steadier, and the units of all products in the last 30 days give the level
    to apply it to.
    """
    last_day = line_items.agg(F.max("order_date")).scalar()
    age, units = F.datediff(last_day, "order_date"), F.col("quantity").cast("long")

    def sold(start: int, days: int):
        return F.coalesce(F.sum(F.when(age.between(start, start + days - 1), units)), F.lit(0))

    per_product = line_items.where(F.col("status") == COMPLETED).groupBy("product_id").agg(
        sold(0, FORECAST_DAYS).alias("recent"), sold(0, HISTORY_DAYS).alias("history"),
        sold(FORECAST_DAYS, FORECAST_DAYS).alias("recent_then"), sold(FORECAST_DAYS, HISTORY_DAYS).alias("history_then"))

    def forecast(recent: str, history: str):
        level = per_product.agg(F.try_divide(F.sum(recent).cast("double"), F.sum(history).cast("double"))).scalar()
        return F.greatest(F.coalesce(F.col(history) * level, F.lit(0.0)), F.lit(0.0))

    return products.select("product_id").distinct().join(per_product, "product_id", "left").select(
        "product_id", F.coalesce("recent", F.lit(0)).cast("long").alias("actual_units"),
        forecast("recent_then", "history_then").alias("backtest_units"), forecast("recent", "history").alias("forecast_units"))
