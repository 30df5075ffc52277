"""Streaming jobs over the click stream: event landing, daily funnel and
product-view sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roastlab.operators.funnel import FUNNEL_STEPS, product_view_events, session_step_flags
from roastlab.operators.staging import stage_web_events
from roastlab.streaming.common import (
    append_partitions,
    distinct_values,
    ensure_table,
    read_partitions,
    read_table,
    read_version,
    replace_partitions,
    run_until_caught_up,
    version_path,
)

LANDED_COLUMNS = ["event_id", "event_ts", "event_date", "customer_id", "session_id",
                  "event_type", "channel", "product_id", "order_id"]
LANDED_SCHEMA = T.StructType([
    T.StructField("event_id", T.StringType()),
    T.StructField("event_ts", T.TimestampNTZType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("session_id", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("order_id", T.StringType()),
    T.StructField("event_date", T.DateType()),
])


def one_per_event(events: DataFrame) -> DataFrame:
    """One row per event_id. Copies are rare, so looking for them before the
    shuffle too would only sort every event twice."""
    return events.repartition("event_id").dropDuplicates(["event_id"])


def land_events(spark: SparkSession, raw_stream: DataFrame, landed_path: str, checkpoint: str) -> DataFrame:
    """Land the raw click stream into a staged events table, one row per event_id.

    Each micro-batch is staged and de-duplicated on event_id, then anti-joined
    with the landed rows of the batch's event dates (the table is partitioned
    by event_date and a re-delivered copy has its original's date), and the
    new rows are appended. A replayed batch finds its rows already landed.
    No row is dropped for lateness.
    """
    ensure_table(spark, landed_path, LANDED_SCHEMA, "event_date")

    def sink(batch: DataFrame, batch_id: int) -> None:
        arrived = stage_web_events(batch)
        dates = distinct_values(arrived, "event_date")
        if not dates:
            return
        staged = one_per_event(arrived)
        landed = read_partitions(spark, landed_path, LANDED_SCHEMA, "event_date", dates)
        fresh = staged.join(landed.select("event_id"), "event_id", "left_anti")
        append_partitions(fresh.select(*[f.name for f in LANDED_SCHEMA]), landed_path, "event_date")

    run_until_caught_up(raw_stream, sink, checkpoint, None)
    return read_table(spark, landed_path, LANDED_SCHEMA).select(*LANDED_COLUMNS)


SESSION_DAY_SCHEMA = T.StructType(
    [T.StructField("session_id", T.StringType())]
    + [T.StructField(flag, T.BooleanType()) for flag in FUNNEL_STEPS.values()]
    + [T.StructField("event_date", T.DateType())]
)
DAILY_FUNNEL_SCHEMA = T.StructType([
    T.StructField("sessions", T.LongType()),
    T.StructField("product_view_sessions", T.LongType()),
    T.StructField("add_to_cart_sessions", T.LongType()),
    T.StructField("purchase_sessions", T.LongType()),
    T.StructField("event_date", T.DateType()),
])


def daily_funnel_stream(spark: SparkSession, raw_stream: DataFrame, store_dir: str, checkpoint: str) -> DataFrame:
    """Keep daily session and funnel counts current as the click stream arrives.

    Stored state is a (event_date, session_id) table of step flags,
    partitioned by date. Each micro-batch appends its flags to the dates it
    touches, however late, reads back just those date partitions, OR-merges
    them to one row per session and replaces those dates' counts. Flags are
    only ever appended, so a stop at any moment loses none, and OR-merging is
    idempotent, so replays change nothing.
    """
    sd_path = f"{store_dir.rstrip('/')}/session_day"
    daily_path = f"{store_dir.rstrip('/')}/daily_funnel"
    ensure_table(spark, sd_path, SESSION_DAY_SCHEMA, "event_date")
    ensure_table(spark, daily_path, DAILY_FUNNEL_SCHEMA, "event_date")
    flags = list(FUNNEL_STEPS.values())

    def sink(batch: DataFrame, batch_id: int) -> None:
        fresh = session_step_flags(stage_web_events(batch), ["event_date"]).checkpoint()
        dates = distinct_values(fresh, "event_date")
        if not dates:
            return
        append_partitions(fresh.select(*[f.name for f in SESSION_DAY_SCHEMA]), sd_path, "event_date")
        stored = read_partitions(spark, sd_path, SESSION_DAY_SCHEMA, "event_date", dates)
        merged = stored.groupBy("event_date", "session_id").agg(*[F.bool_or(f).alias(f) for f in flags])
        has_session = F.col("session_id").isNotNull()
        counts = merged.groupBy("event_date").agg(
            F.count_if(has_session).alias("sessions"),
            F.count_if(has_session & F.col("has_product_view")).alias("product_view_sessions"),
            F.count_if(has_session & F.col("has_add_to_cart")).alias("add_to_cart_sessions"),
            F.count_if(has_session & F.col("has_purchase")).alias("purchase_sessions"),
        )
        replace_partitions(counts.select(*[f.name for f in DAILY_FUNNEL_SCHEMA]), daily_path, "event_date")

    run_until_caught_up(raw_stream, sink, checkpoint, None)
    return read_table(spark, daily_path, DAILY_FUNNEL_SCHEMA).select(
        "event_date", "sessions", "product_view_sessions", "add_to_cart_sessions", "purchase_sessions")


VIEW_COUNT_SCHEMA = T.StructType([
    T.StructField("product_id", T.StringType()),
    T.StructField("product_view_sessions", T.LongType()),
])


def product_view_sessions_stream(spark: SparkSession, raw_stream: DataFrame, store_dir: str,
                                 checkpoint: str) -> DataFrame:
    """Keep each product's all-time product-view session count current.

    The stream keeps the (product_id, session_id) pairs it has seen in its
    state store (hash-partitioned on both columns, so the hot product spreads
    over all state partitions) and a running count per product. Each
    micro-batch emits the current, absolute counts of the products it
    changed; the sink writes the whole per-product table with those rows
    replaced as a new version, beside the last complete one. A stop midway
    leaves that one as it was, and the replayed batch writes its version anew.
    """
    counts_path = f"{store_dir.rstrip('/')}/product_view_sessions"
    counts = (
        product_view_events(stage_web_events(raw_stream))
        .select("product_id", "session_id")
        .dropDuplicates(["product_id", "session_id"])
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("product_view_sessions"))
    )

    def sink(changed: DataFrame, batch_id: int) -> None:
        stored = read_version(spark, counts_path, VIEW_COUNT_SCHEMA, before=batch_id)
        merged = (
            stored.join(changed.select("product_id"), "product_id", "left_anti")
            .unionByName(changed.select("product_id", F.col("product_view_sessions").cast("long")))
        )
        merged.write.mode("overwrite").parquet(version_path(counts_path, batch_id))

    run_until_caught_up(counts, sink, checkpoint, None, output_mode="update")
    return read_version(spark, counts_path, VIEW_COUNT_SCHEMA)
