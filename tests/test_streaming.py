"""Streaming jobs over the made-up click stream and order feeds: results
equal the batch models once everything has arrived, including across a stop
and resume from the checkpoint."""

from __future__ import annotations

import os
import tempfile

from roastlab import jobs
from roastlab.operators.funnel import daily_web_sessions
from roastlab.operators.staging import stage_customers, stage_products
from roastlab.schemas import raw_schema
from roastlab.streaming.common import append_partitions, read_raw_stream, replace_partitions, version_path
from roastlab.streaming.events import (
    VIEW_COUNT_SCHEMA,
    daily_funnel_stream,
    land_events,
    product_view_sessions_stream,
)
from tests.shop_fixture import TABLES, write_shop


def deliver(spark, folder, table, rows):
    spark.createDataFrame(rows, raw_schema(table)).coalesce(1).write.mode("append").parquet(folder)


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_event_jobs_resume_without_loss_or_double_count(spark):
    shop = write_shop(spark)
    events = TABLES["web_events"]
    src = tempfile.mkdtemp(prefix="roastlab-src-")
    work = tempfile.mkdtemp(prefix="roastlab-stream-")
    # First half arrives; the jobs run and stop.
    deliver(spark, src, "web_events", events[:4])
    stream = read_raw_stream(spark, src, "web_events", files_per_batch=1)
    land_events(spark, stream, f"{work}/landed", f"{work}/ck1")
    daily_funnel_stream(spark, stream, f"{work}/funnel", f"{work}/ck2")
    product_view_sessions_stream(spark, stream, f"{work}/views", f"{work}/ck3")
    # A version that was being written when the job was killed: it has no success mark.
    spark.createDataFrame([("P00001", 999)], VIEW_COUNT_SCHEMA).write.parquet(version_path(f"{work}/views/product_view_sessions", 1))
    os.remove(version_path(f"{work}/views/product_view_sessions", 1) + "/_SUCCESS")
    # The rest arrives, including a re-delivered row, a late event and a copy of a landed one.
    deliver(spark, src, "web_events", events[4:])
    deliver(spark, src, "web_events", [events[0], events[2]])
    stream = read_raw_stream(spark, src, "web_events", files_per_batch=1)
    landed = land_events(spark, stream, f"{work}/landed", f"{work}/ck1")
    funnel = daily_funnel_stream(spark, stream, f"{work}/funnel", f"{work}/ck2")
    views = product_view_sessions_stream(spark, stream, f"{work}/views", f"{work}/ck3")

    assert rows_of(landed) == rows_of(jobs.stage_web_events(spark, shop).distinct())
    batch = daily_web_sessions(jobs.stage_web_events(spark, shop))
    assert rows_of(funnel) == rows_of(batch.select(*funnel.columns))
    assert rows_of(views) == rows_of(jobs.viewed_products(spark, shop).select("product_id", "product_view_sessions"))


def test_a_write_adds_one_file_to_each_date(spark, scratch_dir):
    rows = spark.range(0, 600, 1, 6).selectExpr("id", "date_add(date'2024-01-01', cast(id % 3 as int)) day")
    append_partitions(rows, f"{scratch_dir}/days", "day")
    assert len(spark.read.parquet(f"{scratch_dir}/days").inputFiles()) == 3
    replace_partitions(rows, f"{scratch_dir}/days", "day")
    stored = spark.read.parquet(f"{scratch_dir}/days")
    assert len(stored.inputFiles()) == 3 and stored.count() == 600
