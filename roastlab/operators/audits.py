"""Audits of the raw data: value forms the strict staging casts would reject,
repeated rows and ids, and rows silently lost through inner joins."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roastlab.sources.raw import RawTables

# Text forms of the typed raw columns, as regular expressions over the
# trimmed value, plus the Spark type the value must also convert to.
TIMESTAMP_FORM = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$"
DATE_FORM = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
MONEY_FORM = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
INTEGER_FORM = r"^[+-]?[0-9]+$"

FORMS: dict[str, tuple[str, T.DataType]] = {
    "timestamp": (TIMESTAMP_FORM, T.TimestampNTZType()),
    "date": (DATE_FORM, T.DateType()),
    "money": (MONEY_FORM, T.DecimalType(14, 2)),
    "integer": (INTEGER_FORM, T.IntegerType()),
}

# Typed raw columns: table -> [(column, form)].
TYPED_COLUMNS: dict[str, list[tuple[str, str]]] = {
    "shop_customers": [("created_at", "timestamp")],
    "shop_products": [("list_price", "money"), ("cogs", "money")],
    "shop_orders": [("order_ts", "timestamp"), ("voucher_amount", "money"), ("shipping_fee", "money")],
    "order_lines": [("quantity", "integer"), ("unit_price", "money"), ("item_discount", "money")],
    "stock_snapshots": [("snapshot_date", "date"), ("stock_on_hand", "integer"),
                        ("stock_reserved", "integer"), ("reorder_point", "integer")],
    "marketing_spend": [("spend_date", "date"), ("spend_amount", "money"),
                        ("impressions", "integer"), ("clicks", "integer")],
    "web_events": [("event_ts", "timestamp")],
}


def _stripped(c: Column) -> Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def in_form(c: Column, form: str) -> Column:
    """Whether text ``c`` (surrounding white space ignored) has ``form`` and converts."""
    pattern, dtype = FORMS[form]
    v = _stripped(c)
    return v.rlike(pattern) & v.try_cast(dtype).isNotNull()


def check_raw_types(raw: RawTables) -> DataFrame:
    """Raw text values that the strict staging conversions would reject, with
    their row counts, one row per (table, column, value).

    Rows with no bad value are dropped before any unpivot, so clean data
    costs one filtered scan per table.
    """
    frames = []
    for table, cols in TYPED_COLUMNS.items():
        df = raw[table]
        bad = {c: F.col(c).isNotNull() & ~in_form(F.col(c), form) for c, form in cols}
        flagged = df.where(reduce(lambda a, b: a | b, bad.values())).select(
            F.explode(F.array(*[
                F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"), bad[c].alias("bad"))
                for c, _ in cols
            ])).alias("v")
        ).where("v.bad")
        frames.append(
            flagged.groupBy(F.col("v.column_name").alias("column_name"), F.col("v.value").alias("value"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(table).alias("table_name"), "column_name", "value", "rows")
        )
    return reduce(DataFrame.unionByName, frames)


def repeat_profile(df: DataFrame, table: str) -> DataFrame:
    """rows, distinct rows, ids held by 2+ rows and ids whose rows differ,
    for one raw table whose first column is its id.

    Rows are first counted per distinct row (map-side combined, so a large
    group of copies collapses before the shuffle), then per id.
    """
    id_col = df.columns[0]
    versions = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_id = versions.groupBy(id_col).agg(
        F.sum("_n").alias("_rows"), F.count(F.lit(1)).alias("_versions")
    )
    has_id = F.col(id_col).isNotNull()
    return per_id.agg(
        F.sum("_rows").cast("long").alias("rows"),
        F.sum("_versions").cast("long").alias("distinct_rows"),
        F.count_if(has_id & (F.col("_rows") >= 2)).alias("repeated_ids"),
        F.count_if(has_id & (F.col("_versions") >= 2)).alias("conflicting_ids"),
    ).select(
        F.lit(table).alias("table_name"),
        F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
        F.coalesce("distinct_rows", F.lit(0)).cast("long").alias("distinct_rows"),
        F.col("repeated_ids").cast("long"),
        F.col("conflicting_ids").cast("long"),
    )


def raw_repeat_audit(raw: RawTables) -> DataFrame:
    """Repeat profile of every raw table."""
    return reduce(DataFrame.unionByName, [repeat_profile(df, t) for t, df in raw.items()])


def dropped_rows_audit(items: DataFrame, orders: DataFrame, products: DataFrame, customers: DataFrame,
                       snapshots: DataFrame, events: DataFrame, totals: DataFrame) -> DataFrame:
    """Rows lost through the models' inner joins, by reason, over staged rows
    with exact repeats counted once. All six reasons appear, 0 when nothing is lost."""
    lines = items.distinct()
    heads = orders.distinct()
    order_keys = heads.select("order_id").distinct()
    product_keys = products.select("product_id").distinct()
    customer_keys = customers.select("customer_id").distinct()
    known_order_lines = lines.join(order_keys, "order_id", "left_semi")

    def counted(df: DataFrame, reason: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).cast("long").alias("rows")).select(
            F.lit(reason).alias("reason"), "rows"
        )

    return reduce(DataFrame.unionByName, [
        counted(lines.join(order_keys, "order_id", "left_anti"), "line_unknown_order"),
        counted(known_order_lines.join(product_keys, "product_id", "left_anti"), "line_unknown_product"),
        counted(heads.join(totals.select("order_id"), "order_id", "left_anti"), "order_without_lines"),
        counted(totals.join(customer_keys, "customer_id", "left_anti"), "order_unknown_customer"),
        counted(snapshots.distinct().join(product_keys, "product_id", "left_anti"), "snapshot_unknown_product"),
        counted(events.distinct().where(F.col("session_id").isNull()), "event_null_session"),
    ])
