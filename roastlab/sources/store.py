"""The warehouse store: one folder per layer, one Parquet table per model.

Layers are ``raw``, ``staging``, ``intermediate`` and ``marts``. A table has two
places, and a small file names the one that readers are served from. A build
goes to the other place, so it can be checked, or can fail, while readers keep
the last good rows; publishing it only changes the name in that file, in one
step. The place left then holds the earlier rows until the next build, which
gives running queries time to end.

Reading a build back gives a plan that starts at the stored files, which cuts
lineage and lets later models reuse the result instead of recomputing it. Each
served table is also known to SQL as ``layer.name``, so readers need no paths.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from roastlab.sources import files

# The two places of a table, and the file that names the served one.
PLACES = ("a", "b")
SERVED = "_served"


@dataclass(frozen=True)
class Warehouse:
    """Tables below ``root``, one folder per layer."""

    spark: SparkSession
    root: str

    def _table(self, layer: str, name: str) -> str:
        return f"{self.root.rstrip('/')}/{layer}/{name}"

    def _served(self, layer: str, name: str) -> str | None:
        return files.read_text(self.spark, f"{self._table(layer, name)}/{SERVED}")

    def _build_place(self, layer: str, name: str) -> str:
        return PLACES[self._served(layer, name) == PLACES[0]]

    def is_served(self, layer: str, name: str) -> bool:
        """Whether the table was ever published."""
        return self._served(layer, name) is not None

    def path(self, layer: str, name: str) -> str:
        """The folder that readers of the table are served from."""
        place = self._served(layer, name)
        if place is None:
            raise FileNotFoundError(f"no table {layer}.{name} was published in {self.root}")
        return f"{self._table(layer, name)}/{place}"

    def build(self, df: DataFrame, layer: str, name: str) -> DataFrame:
        """Store ``df`` as the next state of a table and return the stored rows; readers don't see it yet."""
        return self.build_watched(df, layer, name, {})[0]

    def build_watched(self, df: DataFrame, layer: str, name: str, watched: dict[str, str]) -> tuple[DataFrame, dict[str, int]]:
        """``build``, with aggregates over the rows as they are written: those ``watched``, given in SQL, and ``rows``."""
        path = f"{self._table(layer, name)}/{self._build_place(layer, name)}"
        seen = Observation()
        wanted = {"rows": "count(1)"} | watched
        df.observe(seen, *(F.expr(sql).alias(name) for name, sql in wanted.items())).write.mode("overwrite").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path), seen.get

    def publish(self, layer: str, name: str) -> DataFrame:
        """Serve the last build of a table from now on, also under its SQL name; returns the table."""
        files.write_text(self.spark, f"{self._table(layer, name)}/{SERVED}", self._build_place(layer, name))
        return self.attach(layer, name)

    def write(self, df: DataFrame, layer: str, name: str) -> DataFrame:
        """Replace table ``layer.name`` with ``df`` once all its rows are stored, and return the table."""
        self.build(df, layer, name)
        self.publish(layer, name)
        return self.read(layer, name)

    def attach(self, layer: str, name: str) -> DataFrame:
        """Point the SQL table ``layer.name`` to the served rows and return it.

        The table only refers to the files: replacing it touches none of them.
        """
        rows, table = self.read(layer, name), f"{layer}.{name}"
        location = files.qualified(self.spark, self.path(layer, name))
        schema_folder = files.qualified(self.spark, f"{self.root.rstrip('/')}/{layer}")
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer} LOCATION '{schema_folder}'")
        if self.spark.catalog.tableExists(table):
            if self.spark.table(table).schema == rows.schema:
                self.spark.sql(f"ALTER TABLE {table} SET LOCATION '{location}'")
                self.spark.catalog.refreshTable(table)
                return self.spark.table(table)
            self.spark.sql(f"DROP TABLE {table}")
        return self.spark.catalog.createTable(table, location, source="parquet", schema=rows.schema)

    def read(self, layer: str, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(layer, name))

    @staticmethod
    def publish_view(df: DataFrame, name: str) -> DataFrame:
        """Expose an unstored model to SQL under ``name`` for this session."""
        df.createOrReplaceTempView(name)
        return df
