"""Exact distinct buyers and sessions of any period, from stored daily bitmaps.

Daily distinct counts can't be added up, since whoever comes on two days counts
twice. Here every buyer and session gets a number, and each day keeps one bit
for each number seen on it, in blocks of 32,768. Bitmaps of several days combine
by "or", so the members of any period are counted exactly without going back to
orders or events. Numbers follow the first day a member was seen; a day's
sessions thus lie side by side and fill few blocks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUYERS, SESSIONS = "buyers", "sessions"
# New members of a day are numbered in so many slices at a time.
SLICES = 256


def _members(orders_fact: DataFrame, events: DataFrame) -> DataFrame:
    """``(kind, member, days)``: the days on which each buyer completed an order, or each session did anything."""
    buyers = orders_fact.where("is_completed_order = 1").select(
        F.lit(BUYERS).alias("kind"), F.col("customer_id").alias("member"), F.col("order_date").alias("day"))
    sessions = events.select(F.lit(SESSIONS).alias("kind"), F.col("session_id").alias("member"), F.col("event_date").alias("day"))
    seen = buyers.union(sessions).where("member IS NOT NULL AND day IS NOT NULL")
    return seen.groupBy("kind", "member").agg(F.array_sort(F.collect_set("day")).alias("days"))


def _numbered(members: DataFrame) -> DataFrame:
    """Add ``number``, counted from 1 without gaps per kind, in the order of the members' first days."""
    place = ["kind", "first_day", "slice"]
    rows = members.withColumn("first_day", F.col("days")[0]).withColumn("slice", F.pmod(F.xxhash64("member"), F.lit(SLICES)))
    sizes = rows.groupBy(*place).agg(F.count("*").alias("size"))
    before = Window.partitionBy("kind").orderBy("first_day", "slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(*place, F.coalesce(F.sum("size").over(before), F.lit(0)).alias("start"))
    inside = F.row_number().over(Window.partitionBy(*place).orderBy("member"))
    return rows.withColumn("inside", inside).join(starts, place).withColumn("number", F.col("start") + F.col("inside"))


def audience_bitmaps(orders_fact: DataFrame, events: DataFrame) -> DataFrame:
    """``(kind, day, block, members)``: one bit for each buyer and session of a day."""
    days = _numbered(_members(orders_fact, events)).select("kind", "number", F.explode("days").alias("day"))
    return days.groupBy("kind", "day", F.bitmap_bucket_number("number").alias("block")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("members"))


def audience_between(bitmaps: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """``(kind, members)``: distinct buyers and sessions of a period, both days included."""
    blocks = bitmaps.where(F.col("day").between(F.to_date(F.lit(first_day)), F.to_date(F.lit(last_day)))).groupBy("kind", "block")
    return blocks.agg(F.bitmap_count(F.bitmap_or_agg("members")).alias("members")).groupBy("kind").agg(F.sum("members").alias("members"))


def rolling_audience(bitmaps: DataFrame, days: DataFrame, spans: tuple[int, ...] = (7, 30)) -> DataFrame:
    """Distinct buyers and sessions of the trailing ``spans`` of days, for each date in ``days`` (column ``metric_date``).

    All blocks of one number range meet in one task, which then serves every
    date and span; only counts leave it.
    """
    blocks = bitmaps.repartition("kind", "block")

    def windows(span: int) -> Column:
        """The trailing windows of ``span`` days that hold a day, by their last date."""
        dates = F.sequence(F.col("day"), F.date_add("day", span - 1))
        return F.transform(dates, lambda date: F.struct(F.lit(span).alias("span"), date.alias("metric_date")))

    ends = F.explode(F.concat(*map(windows, spans))).alias("window")
    counts = (
        blocks.select("kind", "block", "members", ends).select("kind", "block", "window.*", "members")
        .groupBy("kind", "block", "span", "metric_date").agg(F.bitmap_count(F.bitmap_or_agg("members")).alias("members"))
        .groupBy("metric_date").agg(*(
            F.sum(F.when((F.col("kind") == kind) & (F.col("span") == span), F.col("members"))).alias(f"{kind}_{span}d")
            for kind in (BUYERS, SESSIONS) for span in spans
        ))
    )
    columns = [F.coalesce(f"{kind}_{span}d", F.lit(0)).alias(f"{kind}_{span}d") for kind in (BUYERS, SESSIONS) for span in spans]
    return days.join(counts, "metric_date", "left").select("metric_date", *columns)


def calendar(orders_fact: DataFrame, events: DataFrame) -> DataFrame:
    """``(metric_date)``: every date from the first to the last order or event."""
    dates = orders_fact.select(F.col("order_date").alias("day")).union(events.select("event_date"))
    ends = dates.agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first IS NOT NULL")
    return ends.select(F.explode(F.sequence("first", "last")).alias("metric_date"))
