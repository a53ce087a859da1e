"""Session conversion and purchase funnel reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions.event_names import (
    CART_STEP,
    CHECKOUT_STEP,
    name_in,
    is_purchase,
)
from shoptrail.operators.sessions import (
    GAP_MINUTES,
    RUN_KEY,
    SLOT_KEY,
    RollupSpec,
    build_session_slots,
    roll_up_sessions,
    with_slot,
)
from shoptrail.operators.skew import join_null_safe
from shoptrail.session import materialize


def has_purchase_rollup() -> RollupSpec:
    """Return a rollup that flags sessions containing a purchase."""
    return RollupSpec(F.max(is_purchase(F.col("event_name"))), F.max)


def conversion_by_channel(
    events: DataFrame, gap_minutes: int = GAP_MINUTES
) -> DataFrame:
    """Report sessions, bounces, conversion, revenue and duration by start date, channel, device."""
    revenue = F.sum(F.when(is_purchase(F.col("event_name")), F.col("revenue")))
    sessions = roll_up_sessions(
        events,
        {"converted": has_purchase_rollup(), "revenue": RollupSpec(revenue, F.sum)},
        gap_minutes,
    )
    session_date = F.to_date("session_start").alias("session_date")
    return sessions.groupBy(session_date, "channel", "device").agg(
        F.count("*").alias("session_count"),
        F.count_if(F.col("events_count") == 1).alias("bounced_sessions"),
        F.count_if("converted").alias("converting_sessions"),
        (F.count_if("converted") / F.count("*")).alias("conversion_rate"),
        F.sum(F.coalesce("revenue", F.lit(0.0))).alias("total_revenue"),
        F.avg("session_duration_seconds").alias("avg_duration_seconds"),
    )


def _slots_with_funnel_steps(events: DataFrame, gap_minutes: int) -> DataFrame:
    """Return each slot with its session's device, first cart, last checkout and last purchase."""
    name = F.col("event_name")
    sort_key = F.struct("event_ts", "row_id")
    steps = {
        "device": RollupSpec(F.max("device_category"), F.max),
        "first_cart": RollupSpec(
            F.min(F.when(name_in(name, CART_STEP), sort_key)), F.min
        ),
        "last_checkout": RollupSpec(
            F.max(F.when(name_in(name, CHECKOUT_STEP), sort_key)), F.max
        ),
        "last_purchase": RollupSpec(F.max(F.when(is_purchase(name), sort_key)), F.max),
    }
    slots = build_session_slots(
        events, {step: r.per_slot for step, r in steps.items()}, gap_minutes
    )
    window = Window.partitionBy(*RUN_KEY)
    step_cols = (
        rollup.merge(step).over(window).alias(step) for step, rollup in steps.items()
    )
    return slots.select(*SLOT_KEY, "run", "opens", *step_cols)


def purchase_funnel(events: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """Count sessions per device that reach cart, checkout and purchase, in that order.

    A session completes the funnel if any checkout falls between its first cart event and its last
    purchase. Both bounds are aggregates, so only checkout events need a second pass.
    """
    slots = materialize(_slots_with_funnel_steps(events, gap_minutes))
    first_cart = F.col("first_cart")
    last_purchase = F.col("last_purchase")
    step_counts = (
        slots.filter(F.col("opens") == 1)
        .groupBy("device")
        .agg(
            F.count("*").alias("session_count"),
            F.count(first_cart).alias("cart_sessions"),
            F.count_if(F.col("last_checkout") > first_cart).alias("checkout_sessions"),
            F.count(last_purchase).alias("buying_sessions"),
        )
    )
    checkouts = (
        with_slot(events, gap_minutes)
        .filter(name_in(F.col("event_name"), CHECKOUT_STEP))
        .select(*SLOT_KEY, F.struct("event_ts", "row_id").alias("checkout"))
    )
    completed_counts = (
        join_null_safe(checkouts, slots.filter(first_cart < last_purchase), SLOT_KEY)
        .filter(F.col("checkout").between(first_cart, last_purchase))
        .groupBy("device")
        .agg(F.count_distinct(F.struct(*RUN_KEY)).alias("purchase_sessions"))
    )
    return (
        step_counts.join(completed_counts, "device", "left")
        .fillna(0, ["purchase_sessions"])
        .withColumn(
            "out_of_sequence_sessions",
            F.col("buying_sessions") - F.col("purchase_sessions"),
        )
        .drop("buying_sessions")
    )
