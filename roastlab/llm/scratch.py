"""Tables that a job stores on its way, below the shared work folder.

Storing a table cuts its lineage: an executor lost later costs a reread, not
a recomputation, and every executor can read the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roastlab.session import new_work_dir


class Scratch:
    """A fresh folder for the stored tables of one run of one operator."""

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark = spark
        self.root = new_work_dir(spark, purpose)
        self._stored: list[tuple[DataFrame, str]] = []

    def keep(self, df: DataFrame) -> DataFrame:
        """Store ``df`` and return the stored table."""
        path = f"{self.root}/table-{len(self._stored)}"
        df.write.parquet(path)
        table = self.spark.read.schema(df.schema).parquet(path)
        self._stored.append((table, path))
        return table

    def drop(self, table: DataFrame) -> None:
        """Remove a table that ``keep`` returned and that nothing reads any more."""
        context = self.spark.sparkContext
        for stored, path in self._stored:
            if stored is table:
                folder = context._jvm.org.apache.hadoop.fs.Path(path)
                folder.getFileSystem(context._jsc.hadoopConfiguration()).delete(folder, True)
