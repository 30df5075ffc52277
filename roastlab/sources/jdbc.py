"""Publishing tables into an external relational warehouse over JDBC.

Connection settings come from the environment:
``ROASTLAB_JDBC_URL`` (required), ``ROASTLAB_JDBC_USER``,
``ROASTLAB_JDBC_PASSWORD``, ``ROASTLAB_JDBC_DRIVER`` and
``ROASTLAB_JDBC_SCHEMA`` (optional prefix for table names).
"""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def jdbc_settings(env: Mapping[str, str] | None = None) -> dict[str, str]:
    """Connection properties read from the environment."""
    e = os.environ if env is None else env
    url = e.get("ROASTLAB_JDBC_URL")
    if not url:
        raise RuntimeError("ROASTLAB_JDBC_URL is not set")
    props = {"url": url}
    for key, name in [("user", "ROASTLAB_JDBC_USER"), ("password", "ROASTLAB_JDBC_PASSWORD"),
                      ("driver", "ROASTLAB_JDBC_DRIVER")]:
        if e.get(name):
            props[key] = e[name]
    props["schema"] = e.get("ROASTLAB_JDBC_SCHEMA", "")
    return props


def _qualified(props: Mapping[str, str], table: str) -> str:
    return f"{props['schema']}.{table}" if props.get("schema") else table


def write_jdbc(df: DataFrame, table: str, props: Mapping[str, str], batch_size: int = 10000) -> None:
    """Replace the rows of ``table``: truncate it if it exists (keeping its
    definition and grants), else create it, then insert from every partition
    in parallel batches."""
    opts = {k: v for k, v in props.items() if k != "schema"}
    (
        df.write.format("jdbc")
        .options(**opts)
        .option("dbtable", _qualified(props, table))
        .option("truncate", "true")
        .option("batchsize", str(batch_size))
        .mode("overwrite")
        .save()
    )


def read_jdbc(spark: SparkSession, table: str, props: Mapping[str, str]) -> DataFrame:
    """Read ``table`` back from the warehouse."""
    opts = {k: v for k, v in props.items() if k != "schema"}
    return spark.read.format("jdbc").options(**opts).option("dbtable", _qualified(props, table)).load()
