"""Splits a dirty delivery of the raw tables into rows fit to load and rows set aside.

Each row gets the first outcome that applies: ``repeat``, ``bad_type``,
``bad_label``, ``negative_value``, ``unknown_parent``, ``impossible_revenue``
or ``kept``. What is kept passes every declared data check, so the refresh
builds all models from it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roastlab.operators import orders, quality, staging
from roastlab.operators.audits import FORMS, TYPED_COLUMNS, in_form
from roastlab.schemas import RAW_COLUMNS
from roastlab.session import side_by_side
from roastlab.sources.raw import RawTables

# Columns whose values may not be below zero.
NOT_NEGATIVE = {
    "order_lines": ["quantity"],
    "stock_snapshots": ["stock_on_hand", "stock_reserved", "reorder_point"],
    "marketing_spend": ["spend_amount", "impressions", "clicks"],
}
KEPT = "kept"


def _any(tests: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, [F.coalesce(t, F.lit(False)) for t in tests], F.lit(False))


def _own_outcome(table: str) -> Column:
    """The outcome of a row by its own values. Nothing here fails on text of the wrong form."""
    forms = dict(TYPED_COLUMNS[table])
    bad_type = _any([F.col(c).isNotNull() & ~in_form(F.col(c), form) for c, form in forms.items()])
    staged = {model: raw for model, (raw, _) in staging.STAGING_MODELS.items()}
    bad_label = _any([~F.lower(c).isin(accepted) for model, c, accepted in quality.ACCEPTED_VALUES if staged.get(model) == table])
    negative = _any([F.col(c).try_cast(FORMS[forms[c]][1]) < 0 for c in NOT_NEGATIVE.get(table, [])])
    return F.when(bad_type, "bad_type").when(bad_label, "bad_label").when(negative, "negative_value").otherwise(KEPT)


def _known(df: DataFrame, column: str, parents: DataFrame) -> DataFrame:
    """Set rows aside whose ``column`` has no match in the first column of ``parents``."""
    keys = parents.select(F.col(parents.columns[0]).alias(column)).distinct().withColumn("known", F.lit(True))
    outcome = F.when((F.col("outcome") == KEPT) & F.col("known").isNull(), "unknown_parent").otherwise(F.col("outcome"))
    return df.join(keys, column, "left").withColumn("outcome", outcome).drop("known")


class _Split:
    """Tables stored by outcome, so that a reader of the kept rows never meets the others."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def store(self, step: str, table: str, df: DataFrame) -> DataFrame:
        path = f"{self.folder}/{step}/{table}"
        df.select(*RAW_COLUMNS[table], "copies", "outcome").write.mode("overwrite").partitionBy("outcome").parquet(path)
        schema = ", ".join(f"{c} string" for c in RAW_COLUMNS[table])
        return self.spark.read.schema(f"{schema}, copies long, outcome string").parquet(path)

    def store_all(self, step: str, rows: dict[str, DataFrame], tables: list[str]) -> None:
        """Store these tables at the same time, and go on from the stored rows."""
        side_by_side(self.spark, lambda table: rows.update({table: self.store(step, table, rows[table])}), tables)


def _kept(df: DataFrame) -> DataFrame:
    return df.where(F.col("outcome") == KEPT)


def clean_raw_sources(raw: RawTables, target_dir: str, work_dir: str) -> DataFrame:
    """Store what can be loaded in ``target_dir/kept/<table>.parquet``, text
    unchanged, and all else in ``target_dir/set_aside/<table>``.

    The kept tables are a source folder for the refresh. A row set aside has
    its ``outcome`` and ``copies``, the number of raw rows it stands for:
    further copies of a row are listed once, as ``repeat``. A second run
    replaces both. Returns (table_name, outcome, rows).
    """
    spark = next(iter(raw.values())).sparkSession
    split = _Split(spark, work_dir)
    # A table is stored again only where its outcomes were judged further.
    rows = {
        table: df.groupBy(*df.columns).agg(F.count("*").alias("copies")).withColumn("outcome", _own_outcome(table))
        for table, df in raw.items()
    }
    split.store_all("own", rows, ["shop_customers", "shop_products", "marketing_spend", "web_events"])
    customers, products = _kept(rows["shop_customers"]), _kept(rows["shop_products"])
    rows["stock_snapshots"] = _known(rows["stock_snapshots"], "product_id", products)
    rows["shop_orders"] = _known(rows["shop_orders"], "customer_id", customers)
    rows["order_lines"] = _known(rows["order_lines"], "product_id", products)
    split.store_all("parents", rows, ["stock_snapshots", "shop_orders", "order_lines"])
    heads, lines = rows["shop_orders"], rows["order_lines"]

    priced = orders.priced_lines(staging.stage_order_items(_kept(lines)), staging.stage_products(products))
    totals = orders.order_totals(priced, staging.stage_orders(_kept(heads)))
    impossible = quality.check_order_revenue(totals).select("order_id").distinct().withColumn("impossible", F.lit(True))
    rows["shop_orders"] = split.store("revenue", "shop_orders", heads.join(impossible, "order_id", "left").withColumn(
        "outcome", F.when((F.col("outcome") == KEPT) & F.col("impossible"), "impossible_revenue").otherwise(F.col("outcome"))))
    rows["order_lines"] = split.store("orders", "order_lines", _known(lines, "order_id", _kept(rows["shop_orders"])))

    counts = {}

    def deliver(table: str) -> None:
        judged, columns = rows[table], RAW_COLUMNS[table]
        kept, aside = (f"{target_dir.rstrip('/')}/{part}" for part in (f"kept/{table}.parquet", f"set_aside/{table}"))
        _kept(judged).select(*columns).write.mode("overwrite").parquet(kept)
        judged.where(F.col("outcome") != KEPT).select(*columns, "outcome", F.lit(1).cast("long").alias("copies")).unionByName(
            judged.where("copies > 1").select(*columns, F.lit("repeat").alias("outcome"), (F.col("copies") - 1).alias("copies"))
        ).write.mode("overwrite").parquet(aside)
        stored = spark.read.schema(raw[table].schema).parquet(kept).select(F.lit(KEPT).alias("outcome"), F.lit(1).cast("long").alias("copies"))
        apart = spark.read.schema(judged.select("outcome", "copies").schema).parquet(aside)
        counts[table] = stored.unionByName(apart).groupBy("outcome").agg(F.sum("copies").alias("rows")).select(
            F.lit(table).alias("table_name"), "outcome", "rows")

    side_by_side(spark, deliver, list(rows))
    return reduce(DataFrame.unionByName, (counts[table] for table in rows))
