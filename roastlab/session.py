"""Session helpers: the recommended Spark settings and the shared work folder."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.util import inheritable_thread_target

# Settings the jobs are written for. Adaptive execution coalesces small
# shuffle partitions, turns joins whose measured side is small into broadcast
# joins, and splits skewed join partitions at run time.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    # Coalesce shuffle partitions to the advisory size rather than keeping one
    # per core, so small stages do not run thousands of tiny tasks.
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "static",
    # Streaming dedupe state (seen product-view pairs) lives on local disk in
    # RocksDB rather than on the JVM heap, so it can grow past memory.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}

# Spark reads files in splits of 128 MB by default; that many compressed rows are
# too many for one task's joins and groups.
SHARES_PER_SPLIT = 8


def apply_recommended_conf(spark: SparkSession) -> None:
    """Apply ``RECOMMENDED_CONF`` to a running session."""
    for k, v in RECOMMENDED_CONF.items():
        spark.conf.set(k, v)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Stored models, streaming checkpoints and lineage cuts go below it, so they
    survive the loss of any executor. Raises when the setting is missing.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder name below the shared checkpoint root, unique to this call."""
    return f"{checkpoint_root(spark)}/roastlab-{purpose}-{uuid.uuid4().hex[:12]}"


@contextmanager
def passing_work_dir(spark: SparkSession, purpose: str) -> Iterator[str]:
    """A fresh work folder that is removed, with all that was stored in it, at the end of the block."""
    folder = new_work_dir(spark, purpose)
    try:
        yield folder
    finally:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def in_even_shares(df: DataFrame, *keys: str) -> DataFrame:
    """Deal the rows of a scanned table by ``keys`` to tasks whose number grows
    with its files, so that a task's share, and the memory it takes, does not."""
    return df.repartition(SHARES_PER_SPLIT * df.rdd.getNumPartitions(), *keys)


def side_by_side(spark: SparkSession, job: Callable[[str], object], names: list[str]) -> None:
    """Run ``job`` for all names at once, so that one's last tasks leave no cores idle; raises if any fails."""
    with ThreadPoolExecutor(len(names)) as pool:
        for done in [pool.submit(inheritable_thread_target(spark)(job), name) for name in names]:
            done.result()
