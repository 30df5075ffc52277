"""Raw tables: the seven source tables as all-text DataFrames."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from roastlab.schemas import RAW_COLUMNS, RAW_TABLES, raw_schema

RawTables = Mapping[str, DataFrame]


def read_raw_table(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Read ``{source_dir}/{table}.parquet`` with its fixed all-text column list.

    The schema is given, never inferred, and only the listed columns are read.
    """
    path = f"{source_dir.rstrip('/')}/{table}.parquet"
    return spark.read.schema(raw_schema(table)).parquet(path).select(*RAW_COLUMNS[table])


def read_raw_tables(spark: SparkSession, source_dir: str, tables: list[str] | None = None) -> dict[str, DataFrame]:
    """Read the raw tables (all seven by default) from one folder of Parquet files."""
    return {t: read_raw_table(spark, source_dir, t) for t in (tables or RAW_TABLES)}
