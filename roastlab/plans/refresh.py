"""The nightly refresh: load raw sources, then build and check every model in
dependency order, skipping whatever sits downstream of a failed check.

Staging models stay unstored (lazy DataFrames over the raw tables); the
intermediate and mart models are written to the warehouse, one folder per
layer, and read back, so each later model starts from stored files. Each
model's checks run right after it is built (a check that also reads a later
model runs once that model exists). Only check failure counts and row counts
reach the driver.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roastlab.operators import quality
from roastlab.plans.models import MODEL_SPECS
from roastlab.schemas import RAW_COLUMNS, RAW_TABLES
from roastlab.sources.csv import read_raw_csv
from roastlab.sources.raw import read_raw_table
from roastlab.sources.store import Warehouse

STATUS_SCHEMA = T.StructType([
    T.StructField("layer", T.StringType()),
    T.StructField("model", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("rows", T.LongType()),
])

RAW_LAYER = "raw"


def read_sources(spark: SparkSession, source_dir: str, source_format: str = "parquet") -> dict[str, DataFrame]:
    """Resolve all seven sources, each with its fixed all-text column list.

    Every source is resolved before anything is written, so a missing source
    or column fails the load while the raw layer is still untouched.
    """
    if source_format == "csv":
        return {t: read_raw_csv(spark, f"{source_dir.rstrip('/')}/{t}.csv", t) for t in RAW_TABLES}
    for t in RAW_TABLES:
        held = spark.read.parquet(f"{source_dir.rstrip('/')}/{t}.parquet").columns
        if missing := [c for c in RAW_COLUMNS[t] if c not in held]:
            raise ValueError(f"source {t} lacks the columns {', '.join(missing)}")
    return {t: read_raw_table(spark, source_dir, t) for t in RAW_TABLES}


def load_raw_sources(spark: SparkSession, source_dir: str, warehouse: Warehouse,
                     source_format: str = "parquet") -> DataFrame:
    """Full refresh of the raw layer: replace the seven raw tables with the
    sources' rows, text unchanged, once all seven are stored. Returns
    (table_name, rows) counted from the stored tables."""
    sources = read_sources(spark, source_dir, source_format)
    for table, df in sources.items():
        warehouse.build(df, RAW_LAYER, table)
    counts = []
    for table in sources:
        stored = warehouse.publish(RAW_LAYER, table)
        counts.append(stored.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(table).alias("table_name"), "rows"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


@dataclass
class BuildResult:
    """Outcome of a build: per-model status rows and the failed checks."""

    statuses: list[tuple[str, str, str, int | None]] = field(default_factory=list)
    failed_checks: list[tuple] = field(default_factory=list)

    @property
    def ok(self) -> bool:
        return not self.failed_checks

    def to_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.statuses, STATUS_SCHEMA)

    def raise_if_failed(self) -> None:
        if self.failed_checks:
            raise quality.QualityGateError(self.failed_checks)


def build_and_test(spark: SparkSession, raw: dict[str, DataFrame], warehouse: Warehouse) -> BuildResult:
    """Build the eighteen models from ``raw`` in dependency order, run each
    model's checks after it is built, and skip models downstream of a failure.
    At the end, each stored model replaces its earlier rows if it and all that
    it reads passed; readers of the others keep what they had."""
    result = BuildResult()
    built: dict[str, DataFrame] = dict(raw)
    failed_models: set[str] = set()
    skipped: set[str] = set()
    pending = list(quality.declared_checks())

    for spec in MODEL_SPECS:
        blocked = [r for r in spec.reads if r in failed_models or r in skipped]
        if blocked:
            skipped.add(spec.name)
            result.statuses.append((spec.layer, spec.name, "skipped", None))
            continue
        df = spec.build(*[built[r] for r in spec.reads])
        watched = quality.watched(spec.name)
        if spec.layer == "staging":
            df = warehouse.publish_view(df, spec.name)
            seen = df.agg(*(F.expr(sql).alias(name) for name, sql in ({"rows": "count(1)"} | watched).items())).first().asDict()
        else:
            df, seen = warehouse.build_watched(df, spec.layer, spec.name, watched)
        built[spec.name] = df
        result.statuses.append((spec.layer, spec.name, "built", seen["rows"]))

        ready = [c for c in pending if c.reads() <= set(built)]
        pending = [c for c in pending if c not in ready]
        failures, ready = quality.seen_failures(spec.name, seen, ready)
        if ready:
            report = quality.quality_report_for(built, ready)
            failures += [tuple(r) for r in quality.failed_checks(report).collect()]
        result.failed_checks.extend(failures)
        failed_models.update(f[0] for f in failures)

    trusted = set(raw)
    for spec in MODEL_SPECS:
        if spec.name in built and spec.name not in failed_models and trusted.issuperset(spec.reads):
            trusted.add(spec.name)
            if spec.layer != "staging":
                warehouse.publish(spec.layer, spec.name)
    return result


def build_and_test_models(spark: SparkSession, raw_dir: str, warehouse_dir: str) -> BuildResult:
    """Rebuild and check every model from raw tables already loaded (Parquet
    files in ``raw_dir``), without reading or overwriting any source."""
    from roastlab.sources.raw import read_raw_tables

    return build_and_test(spark, read_raw_tables(spark, raw_dir), Warehouse(spark, warehouse_dir))


def refresh_warehouse(spark: SparkSession, source_dir: str, warehouse_dir: str,
                      source_format: str = "parquet") -> BuildResult:
    """Nightly entry point: load raw sources into the warehouse's raw layer,
    then build and check every model from those raw tables."""
    warehouse = Warehouse(spark, warehouse_dir)
    loaded = load_raw_sources(spark, source_dir, warehouse, source_format)
    loaded.collect()
    raw = {t: warehouse.read(RAW_LAYER, t) for t in RAW_TABLES}
    return build_and_test(spark, raw, warehouse)
