"""The eighteen warehouse models wired together over one set of raw tables.

``ShopModels`` builds each model lazily from the raw tables and remembers
the DataFrame, so marts that share an upstream model share its logical plan
(Spark then reuses identical shuffles within a query).
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from roastlab.operators import marts, orders, staging
from roastlab.session import side_by_side
from roastlab.sources.raw import RawTables, read_raw_tables


@dataclass(frozen=True)
class ModelSpec:
    """A model: its layer, the models or raw tables it reads, and how to build it."""

    name: str
    layer: str
    reads: tuple[str, ...]
    build: Callable[..., DataFrame]


# The warehouse models in dependency order. Staging models read raw tables;
# the others read models listed before them.
MODEL_SPECS: list[ModelSpec] = [
    ModelSpec("stage_customers", "staging", ("shop_customers",), staging.stage_customers),
    ModelSpec("stage_products", "staging", ("shop_products",), staging.stage_products),
    ModelSpec("stage_orders", "staging", ("shop_orders",), staging.stage_orders),
    ModelSpec("stage_order_items", "staging", ("order_lines",), staging.stage_order_items),
    ModelSpec("stage_inventory_snapshots", "staging", ("stock_snapshots",), staging.stage_inventory_snapshots),
    ModelSpec("stage_marketing_spend", "staging", ("marketing_spend",), staging.stage_marketing_spend),
    ModelSpec("stage_web_events", "staging", ("web_events",), staging.stage_web_events),
    ModelSpec("order_line_items", "intermediate",
              ("stage_order_items", "stage_orders", "stage_products"), orders.order_line_items),
    ModelSpec("order_totals", "intermediate", ("order_line_items", "stage_orders"), orders.order_totals),
    ModelSpec("customer_order_sequence", "intermediate", ("order_totals",), orders.customer_order_sequence),
    ModelSpec("fct_orders", "marts", ("order_totals", "stage_customers"), marts.fct_orders),
    ModelSpec("dim_customers", "marts", ("stage_customers", "fct_orders"), marts.dim_customers),
    ModelSpec("dim_products", "marts", ("stage_products",), marts.dim_products),
    ModelSpec("daily_kpis", "marts", ("fct_orders", "stage_web_events"), marts.daily_kpis),
    ModelSpec("product_performance", "marts", ("order_line_items", "stage_web_events"), marts.product_performance),
    ModelSpec("customer_cohorts", "marts", ("customer_order_sequence",), marts.customer_cohorts),
    ModelSpec("inventory_risk", "marts",
              ("stage_inventory_snapshots", "order_line_items", "stage_products"), marts.inventory_risk),
    ModelSpec("marketing_roi", "marts", ("stage_marketing_spend", "fct_orders"), marts.marketing_roi),
]

SPEC_BY_NAME = {s.name: s for s in MODEL_SPECS}
MART_NAMES = [s.name for s in MODEL_SPECS if s.layer == "marts"]

# Models stored before many checks or exports run over them: the shared
# upstream ones, then the marts. Staging models are cheap views over the raw
# tables and stay unstored.
SHARED_MODELS = ["order_line_items", "order_totals", "fct_orders"]
STORED_MODELS = SHARED_MODELS + [name for name in MART_NAMES if name not in SHARED_MODELS]


def _totals_from_lines(items: DataFrame, products: DataFrame, headers: DataFrame) -> DataFrame:
    return orders.order_totals(orders.priced_lines(items, products), headers)


# Where nothing is stored yet, two models have cheaper inputs with the same
# result. Order totals only need line measures: summing priced lines per order
# first gives the header join one row per order instead of every line. Orders
# of unknown customers fall out at the join in dim_customers, so orders can be
# summed per customer before any join, and a customer with very many orders is
# one row in it.
_LAZY_SPECS = SPEC_BY_NAME | {
    "order_totals": ModelSpec(
        "order_totals", "intermediate", ("stage_order_items", "stage_products", "stage_orders"), _totals_from_lines),
    "dim_customers": ModelSpec("dim_customers", "marts", ("stage_customers", "order_totals"), marts.dim_customers),
}


def _upstream(name: str) -> set[str]:
    """Everything that a model reads, directly or through other models."""
    reads = _LAZY_SPECS[name].reads if name in _LAZY_SPECS else ()
    return set(reads).union(*map(_upstream, reads))


class ShopModels:
    """Lazy access to every model over one set of raw tables.

    ``models.fct_orders`` (or ``models["fct_orders"]``) returns the model's
    DataFrame; nothing runs until an action is called on it. Models that are
    already at hand may be given as ``built``; the others are built from them.
    """

    def __init__(self, raw: RawTables, built: Mapping[str, DataFrame] | None = None):
        self.raw = dict(raw)
        self._built: dict[str, DataFrame] = dict(built or {})

    @classmethod
    def from_dir(cls, spark: SparkSession, source_dir: str) -> "ShopModels":
        return cls(read_raw_tables(spark, source_dir))

    def __getitem__(self, name: str) -> DataFrame:
        if name in self.raw:
            return self.raw[name]
        if name not in self._built:
            spec = _LAZY_SPECS[name]
            self._built[name] = spec.build(*[self[r] for r in spec.reads])
        return self._built[name]

    def materialize(self, names: list[str], work_dir: str) -> "ShopModels":
        """Store the named models as Parquet tables below ``work_dir`` (a shared
        folder) and continue from the stored rows, so later queries read them
        instead of recomputing them; returns ``self``. Models are stored after
        those of ``names`` that they read, and otherwise at the same time."""
        waiting = set(names)
        while waiting:
            ready = {n: self[n] for n in sorted(waiting) if not waiting & _upstream(n)}
            paths = {n: f"{work_dir.rstrip('/')}/{n}" for n in ready}
            spark = next(iter(ready.values())).sparkSession
            side_by_side(spark, lambda n: ready[n].write.mode("overwrite").parquet(paths[n]), list(ready))
            for n, df in ready.items():
                self._built[n] = spark.read.schema(df.schema).parquet(paths[n])
            waiting -= ready.keys()
        return self

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SPEC_BY_NAME:
            raise AttributeError(name)
        return self[name]

    @cached_property
    def names(self) -> list[str]:
        return [s.name for s in MODEL_SPECS]
