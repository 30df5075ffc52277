"""The bucketed purchase numbering equals a plain per-customer row_number,
on made-up orders with a hot customer, tied timestamps and orders on both
sides of hour boundaries."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import Window
from pyspark.sql import functions as F

from roastlab.operators.orders import customer_order_sequence

TOTALS_SCHEMA = ("order_id string, customer_id string, order_ts timestamp_ntz, order_date date, "
                 "order_month date, status string, net_revenue decimal(14,2)")


def made_up_totals(n: int = 3000, seed: int = 7) -> list[tuple]:
    rng = random.Random(seed)
    start = dt.datetime(2025, 1, 31, 22, 0, 0)
    rows = []
    for i in range(n):
        customer = "C_HOT" if rng.random() < 0.4 else f"C{rng.randrange(40):03d}"
        # Coarse offsets make many exact timestamp ties and hour-edge orders.
        ts = start + dt.timedelta(minutes=30 * rng.randrange(200), seconds=rng.choice([0, 0, 59, 3599]))
        status = "completed" if rng.random() < 0.85 else rng.choice(["cancelled", "processing"])
        rows.append((f"O{rng.randrange(10**6):07d}-{i}", customer, ts, ts.date(), ts.date().replace(day=1),
                     status, Decimal(rng.randrange(0, 10000)) / 100))
    return rows


def test_bucketed_numbering_matches_row_number(spark):
    totals = spark.createDataFrame(made_up_totals(), TOTALS_SCHEMA)
    got = customer_order_sequence(totals).select(
        "order_id", "completed_order_number", "first_order_date", "cohort_month")
    done = totals.where(F.col("status") == "completed")
    w = Window.partitionBy("customer_id").orderBy("order_ts", "order_id")
    want = done.select(
        "order_id",
        F.row_number().over(w).cast("long").alias("completed_order_number"),
        F.min("order_date").over(Window.partitionBy("customer_id")).alias("first_order_date"),
        F.trunc(F.min("order_date").over(Window.partitionBy("customer_id")), "month").alias("cohort_month"),
    )
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
