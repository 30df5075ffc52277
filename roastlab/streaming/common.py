"""Helpers shared by the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from roastlab.schemas import raw_schema
from roastlab.session import RECOMMENDED_CONF

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"


def read_raw_stream(spark: SparkSession, path: str, table: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream the Parquet files arriving in ``path`` as raw rows of ``table``
    (fixed all-text schema), oldest files first."""
    reader = spark.readStream.schema(raw_schema(table))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.parquet(path)


def run_until_caught_up(stream: DataFrame, sink: Callable[[DataFrame, int], None], checkpoint: str,
                        name: str | None = None, output_mode: str = "append") -> None:
    """Process everything that has arrived, in micro-batches, then stop.

    Resuming later from the same checkpoint continues after the last
    committed batch.
    """
    # State that grows with the keys seen belongs on disk, not on the heap.
    stream.sparkSession.conf.set(STATE_STORE, RECOMMENDED_CONF[STATE_STORE])
    writer = (stream.writeStream.outputMode(output_mode).foreachBatch(sink)
              .option("checkpointLocation", checkpoint))
    if name:
        writer = writer.queryName(name)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A stored table, empty (with ``schema``) before its first write."""
    return spark.read.schema(schema).parquet(path)


def ensure_table(spark: SparkSession, path: str, schema: T.StructType, partition: str | None = None) -> None:
    """Create an empty stored table at ``path`` unless it already holds data."""
    try:
        spark.read.parquet(path).schema
        return
    except AnalysisException:
        pass
    writer = spark.createDataFrame([], schema).write.mode("append")
    if partition:
        writer = writer.partitionBy(partition)
    writer.parquet(path)


def version_path(path: str, version: int) -> str:
    """Where one version of the table at ``path`` is stored."""
    return f"{path.rstrip('/')}/version-{version:012d}"


def read_version(spark: SparkSession, path: str, schema: T.StructType, before: int | None = None) -> DataFrame:
    """The newest version that was written to the end, of those below ``before``
    if given; an empty table where there is none."""
    done = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/version-*/_SUCCESS")
    found = done.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(done) or []
    versions = [int(f.getPath().getParent().getName().removeprefix("version-")) for f in found]
    versions = [v for v in versions if before is None or v < before]
    return read_table(spark, version_path(path, max(versions)), schema) if versions else spark.createDataFrame([], schema)


def read_partitions(spark: SparkSession, path: str, schema: T.StructType, column: str, values: list) -> DataFrame:
    """Those of the named partitions of a table partitioned by ``column`` that
    exist, read by path so the rest of the table is never listed."""
    root, context = path.rstrip("/"), spark.sparkContext
    named = [f"{root}/{column}={'__HIVE_DEFAULT_PARTITION__' if v is None else v}" for v in values]
    files = context._jvm.org.apache.hadoop.fs.Path(root).getFileSystem(context._jsc.hadoopConfiguration())
    there = [p for p in named if files.exists(context._jvm.org.apache.hadoop.fs.Path(p))]
    if not there:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", root).parquet(*there)


def _by_partition(df: DataFrame, partition: str) -> DataFrame:
    """Bring the rows of each stored partition together, so that a write adds
    one file to it instead of one per task. Adaptive execution splits those
    too large for a task."""
    return df.hint("rebalance", partition)


def append_partitions(df: DataFrame, path: str, partition: str) -> None:
    """Append rows to the table at ``path``, which is partitioned by ``partition``."""
    _by_partition(df, partition).write.mode("append").partitionBy(partition).parquet(path)


def replace_partitions(df: DataFrame, path: str, partition: str) -> None:
    """Replace the partitions of ``path`` present in ``df`` in one commit."""
    (_by_partition(df, partition).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition).parquet(path))


def distinct_values(df: DataFrame, col: str) -> list:
    """The distinct values of ``col`` in a micro-batch; callers use it only
    for calendar dates or product ids, whose number per batch is small."""
    return [r[0] for r in df.select(col).distinct().collect()]
