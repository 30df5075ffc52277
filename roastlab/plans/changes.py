"""What a rebuild changed in the marts, for systems that take over only that."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roastlab.plans.export import MART_KEYS


def changed_rows(earlier: DataFrame, later: DataFrame, keys: list[str]) -> DataFrame:
    """Rows added, changed or removed between two versions of a table with unique ``keys``.

    Returns ``change``, then the later row; a removed row has only its keys.
    NULLs equal each other, in keys too.
    """
    old = earlier.select(F.struct(*earlier.columns).alias("old"))
    new = later.select(F.struct(*later.columns).alias("new"))
    same_key = reduce(lambda a, b: a & b, (F.col(f"old.{k}").eqNullSafe(F.col(f"new.{k}")) for k in keys))
    change = (
        F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed")
        .when(~F.col("old").eqNullSafe(F.col("new")), "changed")
    )
    return old.join(new, same_key, "full").select(change.alias("change"), "old", "new").where("change IS NOT NULL").select(
        "change", *(F.coalesce(f"new.{c}", f"old.{c}").alias(c) if c in keys else F.col(f"new.{c}").alias(c) for c in later.columns))


def mart_changes(earlier: Mapping[str, DataFrame], later: Mapping[str, DataFrame], changes_dir: str) -> DataFrame:
    """Compare all marts and store what differs under ``changes_dir/<mart>``, as in ``changed_rows``.

    Returns (mart, row_key, change), the key as text with its columns joined by ``|``.
    """
    listed = []
    for mart, keys in MART_KEYS.items():
        path = f"{changes_dir.rstrip('/')}/{mart}"
        changed = changed_rows(earlier[mart], later[mart], keys)
        changed.write.mode("overwrite").parquet(path)
        key = F.concat_ws("|", *(F.coalesce(F.col(k).cast("string"), F.lit("")) for k in keys))
        listed.append(changed.sparkSession.read.schema(changed.schema).parquet(path).select(
            F.lit(mart).alias("mart"), key.alias("row_key"), "change"))
    return reduce(DataFrame.unionByName, listed)
