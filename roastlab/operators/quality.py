"""Data checks over the models.

Each check returns the violations as a DataFrame (empty means pass).
``quality_report`` runs all 54 declared checks and reports one failure count
per check; ``failed_checks`` keeps the failing ones and ``enforce`` raises
when there are any, which is what stops a refresh.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roastlab import schemas as S

# Declared unique keys (each is also declared not-null).
KEY_COLUMNS: list[tuple[str, str]] = [
    ("stage_customers", "customer_id"),
    ("stage_products", "product_id"),
    ("stage_orders", "order_id"),
    ("stage_order_items", "order_item_id"),
    ("stage_inventory_snapshots", "snapshot_id"),
    ("stage_marketing_spend", "spend_id"),
    ("stage_web_events", "event_id"),
    ("fct_orders", "order_id"),
    ("dim_customers", "customer_id"),
    ("dim_products", "product_id"),
    ("daily_kpis", "metric_date"),
    ("product_performance", "product_id"),
    ("inventory_risk", "product_id"),
]

# Declared not-null columns that are not keys.
OTHER_NOT_NULL: list[tuple[str, str]] = [
    ("stage_orders", "customer_id"),
    ("stage_order_items", "order_id"),
    ("stage_order_items", "product_id"),
    ("stage_inventory_snapshots", "product_id"),
    ("fct_orders", "customer_id"),
    ("fct_orders", "net_revenue"),
    ("customer_cohorts", "cohort_month"),
    ("customer_cohorts", "months_since_first_purchase"),
    ("marketing_roi", "spend_date"),
]

NOT_NULL_COLUMNS = KEY_COLUMNS + OTHER_NOT_NULL

# Declared accepted values: (model, column, accepted list).
ACCEPTED_VALUES: list[tuple[str, str, list[str]]] = [
    ("stage_customers", "acquisition_channel", S.ACQUISITION_CHANNELS),
    ("stage_products", "category", S.CATEGORIES),
    ("dim_products", "category", S.CATEGORIES),
    ("stage_orders", "status", S.ORDER_STATUSES),
    ("fct_orders", "status", S.ORDER_STATUSES),
    ("stage_marketing_spend", "channel", S.PAID_CHANNELS),
    ("marketing_roi", "channel", S.PAID_CHANNELS),
    ("stage_web_events", "event_type", S.EVENT_TYPES),
    ("dim_customers", "customer_segment", S.CUSTOMER_SEGMENTS),
    ("inventory_risk", "inventory_risk_status", S.RISK_STATUSES),
]

# Declared references: (child model, child column, parent model, parent column).
RELATIONSHIPS: list[tuple[str, str, str, str]] = [
    ("stage_orders", "customer_id", "stage_customers", "customer_id"),
    ("stage_order_items", "order_id", "stage_orders", "order_id"),
    ("stage_order_items", "product_id", "stage_products", "product_id"),
    ("stage_inventory_snapshots", "product_id", "stage_products", "product_id"),
    ("fct_orders", "customer_id", "dim_customers", "customer_id"),
]

Models = Mapping[str, DataFrame]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


# Declared checks over a set of models. Each kind of check is one aggregation
# over the union of its columns, tagged with model and column name, so a
# report costs a handful of shuffles however many checks it holds.
def _tagged(models: Models, pairs: list[tuple[str, str]], keep=None) -> DataFrame:
    """(model, column_name, value) rows, value as text, for each (model, column)."""
    frames = []
    for m, c in pairs:
        df = models[m] if keep is None else models[m].where(keep(m, c))
        frames.append(df.select(F.lit(m).alias("model"), F.lit(c).alias("column_name"),
                                F.col(c).cast("string").alias("value")))
    return _union(frames)


def check_not_null(models: Models, pairs: list[tuple[str, str]] | None = None) -> DataFrame:
    """NULL counts of the declared not-null columns (all 22 by default), from one aggregate per model."""
    by_model: dict[str, list[str]] = {}
    for m, c in NOT_NULL_COLUMNS if pairs is None else pairs:
        by_model.setdefault(m, []).append(c)
    return _union([
        models[m].agg(*(F.count_if(F.col(c).isNull()).alias(c) for c in columns)).select(F.lit(m).alias("model"), F.explode(F.array(*(
            F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_rows")) for c in columns))).alias("found")).select("model", "found.*")
        for m, columns in by_model.items()
    ])


def check_unique(models: Models, pairs: list[tuple[str, str]] | None = None) -> DataFrame:
    """Values of the declared keys (all 13 by default) held by two or more rows."""
    pairs = KEY_COLUMNS if pairs is None else pairs
    return (
        _tagged(models, pairs, lambda m, c: F.col(c).isNotNull())
        .groupBy("model", "column_name", F.col("value").alias("key_value"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") >= 2)
    )


def check_accepted_values(models: Models, checks: list[tuple[str, str, list[str]]] | None = None) -> DataFrame:
    """Label values outside the declared lists (all 10 by default), with row counts."""
    checks = ACCEPTED_VALUES if checks is None else checks
    lists = {(m, c): vals for m, c, vals in checks}
    bad = _tagged(models, list(lists), lambda m, c: F.col(c).isNotNull() & ~F.col(c).isin(lists[(m, c)]))
    return bad.groupBy("model", "column_name", "value").agg(F.count(F.lit(1)).alias("rows"))


def check_relationships(models: Models, refs: list[tuple[str, str, str, str]] | None = None) -> DataFrame:
    """Child values matching no parent value, for the declared references
    (all 5 by default), with child row counts.

    Child values are counted first (map-side combined, so a hot key reaches
    the anti-join as one row), then anti-joined with the parents' distinct
    values on (model, column_name, value).
    """
    refs = RELATIONSHIPS if refs is None else refs
    children = _tagged(models, [(m, c) for m, c, _, _ in refs], lambda m, c: F.col(c).isNotNull())
    counts = children.groupBy("model", "column_name", "value").agg(F.count(F.lit(1)).alias("rows"))
    parents = _union([
        models[p].select(F.lit(m).alias("model"), F.lit(c).alias("column_name"),
                         F.col(pc).cast("string").alias("value"))
        for m, c, p, pc in refs
    ]).distinct()
    return counts.join(parents, ["model", "column_name", "value"], "left_anti").select(
        "model", "column_name", F.col("value").alias("orphan_value"), "rows")


def _any_negative(columns: list[str]) -> str:
    return " OR ".join(f"{c} < 0" for c in columns)


REVENUE_COLUMNS = ["total_items", "gross_revenue", "item_discount_amount", "voucher_amount", "total_discount_amount", "net_revenue"]
KPI_COLUMNS = ["completed_orders", "purchasing_customers", "gmv", "net_revenue", "gross_margin", "units_sold", "sessions",
               "average_order_value", "session_conversion_rate"]
STOCK_COLUMNS = ["stock_on_hand", "stock_reserved", "available_stock", "reorder_point", "units_sold_30d", "avg_daily_units_30d",
                 "estimated_days_of_cover"]
SPEND_COLUMNS = ["spend_amount", "impressions", "clicks", "completed_orders", "net_revenue", "cost_per_click", "return_on_ad_spend",
                 "customer_acquisition_cost"]

MARGIN_FLOOR = -1_000_000_000


def impossible_kpis(margin_floor: int = MARGIN_FLOOR) -> str:
    """What makes a day's figures impossible: anything negative, but for a margin above ``margin_floor``."""
    return f"{_any_negative([c for c in KPI_COLUMNS if c != 'gross_margin'])} OR gross_margin < {margin_floor}"


# Row checks: (model checked, check name, what makes a row fail). NULLs fail nothing.
ROW_CHECKS = [
    ("fct_orders", "check_order_revenue", f"{_any_negative(REVENUE_COLUMNS)} OR total_items = 0 "
     "OR total_discount_amount > gross_revenue OR net_revenue > gross_revenue"),
    ("daily_kpis", "check_daily_kpis", impossible_kpis()),
    ("inventory_risk", "check_inventory", _any_negative(STOCK_COLUMNS)),
    ("marketing_roi", "check_marketing_roi", _any_negative(SPEND_COLUMNS)),
]
_FAILS = {name: condition for _, name, condition in ROW_CHECKS}


def check_order_revenue(orders_fact: DataFrame) -> DataFrame:
    """Orders with negative amounts, no items, or discounts or net above gross."""
    return orders_fact.where(_FAILS["check_order_revenue"]).select("order_id", *REVENUE_COLUMNS)


def check_daily_kpis(kpis: DataFrame, margin_floor: int = MARGIN_FLOOR) -> DataFrame:
    """Days with negative counts, sales, sessions, order value or conversion,
    or a margin below ``margin_floor``."""
    return kpis.where(impossible_kpis(margin_floor)).select("metric_date", *KPI_COLUMNS)


def check_inventory(risk: DataFrame) -> DataFrame:
    """Products with negative stock, reorder point, sales or cover."""
    return risk.where(_FAILS["check_inventory"]).select("product_id", *STOCK_COLUMNS)


def check_marketing_roi(roi: DataFrame) -> DataFrame:
    """Spend rows with negative spend, traffic, orders, revenue or ratios."""
    return roi.where(_FAILS["check_marketing_roi"]).select("spend_date", "channel", *SPEND_COLUMNS)


@dataclass(frozen=True)
class Check:
    """One declared check: the model it tests, its kind and its column (if any)."""

    model: str
    check_name: str
    column_name: str | None

    def reads(self) -> set[str]:
        """The models the check needs."""
        for m, c, p, _ in RELATIONSHIPS:
            if self.check_name == "relationships" and (m, c) == (self.model, self.column_name):
                return {m, p}
        return {self.model}


def declared_checks() -> list[Check]:
    """All 54 checks, in declaration order."""
    out = [Check(m, "not_null", c) for m, c in NOT_NULL_COLUMNS]
    out += [Check(m, "unique", c) for m, c in KEY_COLUMNS]
    out += [Check(m, "accepted_values", c) for m, c, _ in ACCEPTED_VALUES]
    out += [Check(m, "relationships", c) for m, c, _, _ in RELATIONSHIPS]
    out += [Check(m, name, None) for m, name, _ in ROW_CHECKS]
    return out


# How the rows that a check collects count as failures: each row, each value,
# each value of two or more rows, or each value that no parent has.
_ROWS, _VALUES, _REPEATED, _ORPHANS = range(4)
_COUNTED_AS = {"unique": _REPEATED, "accepted_values": _VALUES, "relationships": _ORPHANS}


def _collected(check: Check) -> list[tuple[str, str, str, bool]]:
    """What a check needs to know: (model, rows that matter, their value, whether they are parents), in SQL."""
    model, column = check.model, check.column_name
    if column is None:
        return [(model, _FAILS[check.check_name], "NULL", False)]
    if check.check_name == "not_null":
        return [(model, f"{column} IS NULL", "NULL", False)]
    if check.check_name == "unique":
        return [(model, f"{column} IS NOT NULL", column, False)]
    if check.check_name == "accepted_values":
        (accepted,) = (vals for m, c, vals in ACCEPTED_VALUES if (m, c) == (model, column))
        return [(model, f"{column} NOT IN ({', '.join(map(repr, accepted))})", column, False)]
    ((parent, key),) = ((p, k) for m, c, p, k in RELATIONSHIPS if (m, c) == (model, column))
    return [(model, f"{column} IS NOT NULL", column, False), (parent, f"{key} IS NOT NULL", key, True)]


def quality_report_for(models: Models, checks: list[Check] | None = None) -> DataFrame:
    """Failure count and pass flag of each declared check (all 54 by default).

    failures: NULL rows (not_null), values held by two or more rows
    (unique), distinct bad values (accepted_values), returned rows
    (relationships and the four row checks).

    Each model is read once for all checks: a row gives one entry to every
    check that it matters to, and one aggregation counts the entries of all
    models per check and value. Parents and children of a reference meet there
    too, so nothing is joined.
    """
    wanted = declared_checks() if checks is None else checks
    entries: dict[str, list[str]] = {}
    for number, check in enumerate(wanted):
        counted_as = _COUNTED_AS.get(check.check_name, _ROWS)
        for model, matters, value, is_parent in _collected(check):
            entries.setdefault(model, []).append(
                f"IF({matters}, named_struct('number', {number}, 'counted_as', {counted_as}, "
                f"'value', CAST({value} AS STRING), 'is_parent', {is_parent}), NULL)")
    rows = _union([
        models[model].selectExpr(f"explode(array({', '.join(found)})) AS entry").where("entry IS NOT NULL").select("entry.*")
        for model, found in entries.items()
    ])
    values = rows.groupBy("number", "counted_as", "value").agg(
        F.count_if(~F.col("is_parent")).alias("rows"), F.bool_or("is_parent").alias("has_parent"))
    failures = values.groupBy("number").agg(F.expr(f"""sum(CASE
        WHEN counted_as = {_ROWS} THEN rows
        WHEN counted_as = {_REPEATED} THEN CAST(rows > 1 AS BIGINT)
        ELSE CAST(rows > 0 AND NOT has_parent AS BIGINT) END)""").alias("failures"))
    declared = rows.sparkSession.createDataFrame(
        [(k, c.model, c.check_name, c.column_name) for k, c in enumerate(wanted)],
        "number int, model string, check_name string, column_name string")
    count = F.coalesce("failures", F.lit(0)).cast("long")
    return declared.join(failures, "number", "left").select(
        "model", "check_name", "column_name", count.alias("failures"), (count == 0).alias("passed"))


def watched(model: str) -> dict[str, str]:
    """Aggregates, in SQL, that tell the failures of a model's not-null and row checks while its rows pass by."""
    nulls = {f"not_null {c}": f"count_if({c} IS NULL)" for m, c in NOT_NULL_COLUMNS if m == model}
    return nulls | {name: f"count_if({fails})" for m, name, fails in ROW_CHECKS if m == model}


def seen_failures(model: str, seen: Mapping[str, int], checks: list[Check]) -> tuple[list[tuple], list[Check]]:
    """The checks that failed by the ``watched`` aggregates of a model, as ``failed_checks`` has them, and the checks still to run."""
    failures, left = [], []
    for check in checks:
        count = seen.get(f"not_null {check.column_name}" if check.check_name == "not_null" else check.check_name) if check.model == model else None
        if count is None:
            left.append(check)
        elif count:
            failures.append((check.model, check.check_name, check.column_name, count))
    return failures, left


def mart_report(marts: Models) -> DataFrame:
    """The declared checks of the marts, over the marts as they are given."""
    return quality_report_for(marts, [c for c in declared_checks() if c.reads() <= set(marts)])


def failed_checks(report: DataFrame) -> DataFrame:
    """The checks of a quality report that failed."""
    return report.where(F.col("failures") > 0).select("model", "check_name", "column_name", "failures")


class QualityGateError(RuntimeError):
    """Raised when at least one data check fails."""

    def __init__(self, failures: list[tuple]):
        self.failures = failures
        named = ", ".join(
            f"{m}.{c}:{k}={n}" if c else f"{m}:{k}={n}" for m, k, c, n in failures
        )
        super().__init__(f"{len(failures)} data check(s) failed: {named}")


def enforce(report: DataFrame) -> None:
    """Raise ``QualityGateError`` naming each failed check. Only the failing
    rows (at most one per declared check) reach the driver."""
    bad = [tuple(r) for r in failed_checks(report).collect()]
    if bad:
        raise QualityGateError(bad)
