"""Click-stream models: per session-day funnel flags, daily and per-channel
funnel counts, and product-view sessions.

Distinct-session counts are computed in two levels: first one row per
(day, session) with boolean step flags, then counted per day. This gives the
same numbers as several ``count(distinct ...)`` aggregates without Spark's
``Expand`` operator, which would copy every event once per distinct
aggregate, and the first level is a map-side combinable aggregate keyed by
session, so a hot day or product does not land in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roastlab.session import in_even_shares

# Funnel steps with their flag column names.
FUNNEL_STEPS = {
    "page_view": "has_page_view",
    "product_view": "has_product_view",
    "add_to_cart": "has_add_to_cart",
    "checkout_started": "has_checkout_started",
    "purchase": "has_purchase",
}


def _flag(step: str) -> Column:
    return F.coalesce(F.bool_or(F.col("event_type") == step), F.lit(False))


def session_step_flags(events: DataFrame, keys: list[str]) -> DataFrame:
    """One row per ``keys`` + session_id (NULL sessions included) with a flag per funnel step."""
    return events.groupBy(*keys, "session_id").agg(
        *[_flag(step).alias(flag) for step, flag in FUNNEL_STEPS.items()]
    )


def session_day_funnel(events: DataFrame) -> DataFrame:
    """Which funnel steps each session reached on each day, and its distinct events.

    Input is the staged click stream. Sessions crossing midnight get one row
    per date. Unknown event types count only in ``events``.
    """
    named = events.where(F.col("session_id").isNotNull())
    return (
        in_even_shares(named, "event_date", "session_id", "event_id")
        .groupBy("event_date", "session_id")
        .agg(
            *[_flag(step).alias(flag) for step, flag in FUNNEL_STEPS.items()],
            F.countDistinct("event_id").alias("events"),
        )
    )


def _count_sessions(flag: str | None = None) -> Column:
    has_session = F.col("session_id").isNotNull()
    return F.count_if(has_session if flag is None else (has_session & F.col(flag)))


def daily_web_sessions(events: DataFrame) -> DataFrame:
    """Per event date: sessions, product-view, add-to-cart and purchase sessions.

    A date whose events all lack a session keeps its row with zeros.
    """
    flags = session_step_flags(events, ["event_date"])
    return flags.groupBy("event_date").agg(
        _count_sessions().alias("sessions"),
        _count_sessions("has_product_view").alias("product_view_sessions"),
        _count_sessions("has_add_to_cart").alias("add_to_cart_sessions"),
        _count_sessions("has_purchase").alias("purchase_sessions"),
    )


def daily_channel_funnel(events: DataFrame) -> DataFrame:
    """Daily funnel sessions split by the channel recorded on the events.

    A NULL channel is its own group; a session seen under two channels counts
    under both.
    """
    flags = session_step_flags(events, ["event_date", "channel"])
    return flags.groupBy("event_date", "channel").agg(
        _count_sessions().alias("sessions"),
        _count_sessions("has_product_view").alias("product_view_sessions"),
        _count_sessions("has_add_to_cart").alias("add_to_cart_sessions"),
        _count_sessions("has_checkout_started").alias("checkout_sessions"),
        _count_sessions("has_purchase").alias("purchase_sessions"),
    )


def product_view_events(events: DataFrame) -> DataFrame:
    """Product-view events that name a product and a session."""
    return events.where(
        (F.col("event_type") == "product_view")
        & F.col("product_id").isNotNull()
        & F.col("session_id").isNotNull()
    )


def product_view_sessions(events: DataFrame) -> DataFrame:
    """All-time distinct product-view sessions per product.

    The distinct count is planned as a partial aggregate on (product, session)
    followed by a count per product, so the hot product spreads over many tasks.
    """
    return product_view_events(events).groupBy("product_id").agg(
        F.countDistinct("session_id").alias("product_view_sessions")
    )


def viewed_products(events: DataFrame, products: DataFrame, line_items: DataFrame) -> DataFrame:
    """Product-view sessions for every viewed product, flagged when the product
    is in the catalogue and when it was ever ordered (any status)."""
    views = product_view_sessions(events)
    catalogue = products.select("product_id").distinct().withColumn("_in_catalogue", F.lit(True))
    ordered = line_items.select("product_id").distinct().withColumn("_ordered", F.lit(True))
    return (
        views.join(catalogue, "product_id", "left")
        .join(ordered, "product_id", "left")
        .select(
            "product_id",
            "product_view_sessions",
            F.coalesce("_in_catalogue", F.lit(False)).alias("in_catalogue"),
            F.coalesce("_ordered", F.lit(False)).alias("ordered"),
        )
    )


# Funnel steps in their required order.
ORDERED_STEPS = ["page_view", "product_view", "add_to_cart", "checkout_started", "purchase"]


def ordered_funnel(events: DataFrame) -> DataFrame:
    """Sessions that went through the funnel in order, per day and channel.

    A session starts at its first page view; each later step counts only if
    an event of that step happened at or after the time the previous step
    was first reached. Sessions are attributed to the date and channel of
    their first page view (the smallest channel on a tie). Each step is one
    left join of the sessions with that step's events, then a minimum per
    session, which keeps the join's partitioning: no step shuffles the
    sessions again.
    """
    typed = in_even_shares(events.where(F.col("session_id").isNotNull()).select(
        "session_id", "event_type", "event_ts", "event_date", "channel"), "session_id")
    first_view = typed.where(F.col("event_type") == ORDERED_STEPS[0]).groupBy("session_id").agg(
        F.min("event_ts").alias("t0"),
        F.min_by(F.struct("event_date", "channel"), F.struct("event_ts", "channel")).alias("_start"),
    )
    sessions = first_view.select(
        "session_id", "t0",
        F.col("_start.event_date").alias("event_date"), F.col("_start.channel").alias("channel"))
    reached = sessions
    for i, step in enumerate(ORDERED_STEPS[1:], start=1):
        step_events = typed.where(F.col("event_type") == step).select(F.col("session_id").alias("session"), "event_ts")
        reached = (
            reached.join(step_events, (F.col("session_id") == F.col("session")) & (F.col("event_ts") >= F.col(f"t{i - 1}")), "left")
            .groupBy(*reached.columns).agg(F.min("event_ts").alias(f"t{i}"))
        )
    return reached.groupBy("event_date", "channel").agg(
        F.count(F.lit(1)).alias("sessions"),
        *[F.count(f"t{i}").alias(f"reached_{step}") for i, step in enumerate(ORDERED_STEPS[1:], start=1)],
    )
