"""Approximate distinct-session counts for fast dashboards at scale.

Each group keeps a DataSketches HLL sketch (``hll_sketch_agg``). Sketches are
built map-side and merged after the shuffle, so neither a busy day nor the
hot product concentrates raw rows in one task, and a sketch never exceeds
2^LG_K registers however much data arrives. Small groups stay in the
sketch's list mode, which holds one 26-bit coupon per distinct value and so
counts them exactly barring a coupon collision; large groups have a relative
standard error of about 1.04 / sqrt(2^LG_K), 0.8% at LG_K = 14, putting the
5% bound six standard errors away. A group with no sessions gives 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roastlab.operators.funnel import product_view_events

LG_K = 14


def approx_sessions(col: str = "session_id", lg_k: int = LG_K):
    """Estimated distinct non-NULL values of ``col`` as a double."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k)).cast("double")


def approx_daily_sessions(events: DataFrame, lg_k: int = LG_K) -> DataFrame:
    """Estimated distinct non-NULL sessions per event date (every date kept)."""
    return events.groupBy("event_date").agg(
        approx_sessions("session_id", lg_k).alias("approx_sessions")
    )


def approx_product_view_sessions(events: DataFrame, lg_k: int = LG_K) -> DataFrame:
    """Estimated all-time product-view sessions per viewed product."""
    return product_view_events(events).groupBy("product_id").agg(
        approx_sessions("session_id", lg_k).alias("approx_view_sessions")
    )


def approx_top_viewed_products(events: DataFrame, n: int = 20, lg_k: int = LG_K) -> DataFrame:
    """The ``n`` products with the greatest estimated product-view sessions,
    greatest first (ties by product id). Planned as a top-k, not a full sort."""
    return (
        approx_product_view_sessions(events, lg_k)
        .orderBy(F.desc("approx_view_sessions"), F.asc("product_id"))
        .limit(n)
    )
