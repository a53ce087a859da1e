"""Cross-delivery checks for volume, late arrivals, duplicates and payload schema drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions import json_text
from shoptrail.functions.event_names import is_purchase
from shoptrail.functions.reshaping import pushdown_barrier
from shoptrail.operators.enrichment import with_event_ts
from shoptrail.operators.history import (
    BASELINE_DAYS,
    MIN_BASELINE_SAMPLES,
    Z_SCORE_THRESHOLD,
)
from shoptrail.operators.periods import fill_gaps


def volume_vs_history(
    raw_df: DataFrame, baseline_days: int = BASELINE_DAYS
) -> DataFrame:
    """Classify each day's delivery volume as a drop, surge or normal against a trailing baseline."""
    total_events = F.col("total_events")
    baseline_mean = F.col("baseline_mean")
    daily_df = raw_df.groupBy("delivery_date").agg(F.count("*").alias("total_events"))
    baseline_window = Window.orderBy("delivery_date").rowsBetween(-baseline_days, -1)
    tolerance = Z_SCORE_THRESHOLD * F.col("baseline_std")
    status = (
        F.when(F.col("baseline_days") < MIN_BASELINE_SAMPLES, "no_history")
        .when(baseline_mean - total_events > tolerance, "drop")
        .when(total_events - baseline_mean > tolerance, "surge")
        .otherwise("normal")
    )
    baseline_stats = {
        "baseline_days": F.count(total_events).over(baseline_window),
        "baseline_mean": F.avg(total_events).over(baseline_window),
        "baseline_std": F.stddev_samp(total_events).over(baseline_window),
    }
    return (
        fill_gaps(daily_df, "delivery_date")
        .withColumns(baseline_stats)
        .withColumn("verdict", status)
    )


def late_arrival_profile(raw_df: DataFrame) -> DataFrame:
    """Count each delivery's events by arrival lag in days. A lag of one day is on time."""
    lag_days = F.datediff("delivery_date", F.to_date("event_ts")).alias("lag_days")
    event_count = F.col("event_count")
    delivery_window = Window.partitionBy("delivery_date")
    return (
        with_event_ts(raw_df)
        .groupBy("delivery_date", lag_days)
        .agg(
            F.count("*").alias("event_count"),
            F.count_distinct("client_id").alias("client_count"),
            F.count_if(is_purchase(F.col("event_name"))).alias("purchase_events"),
        )
        .withColumn(
            "delivery_share", event_count / F.sum(event_count).over(delivery_window)
        )
    )


def duplicate_ids_across_deliveries(staged_df: DataFrame) -> DataFrame:
    """Find duplicate transaction ids and flag those that a single-delivery check would detect."""
    row_count = F.col("event_rows")
    delivery_count = F.col("deliveries")
    return (
        staged_df.withColumn(
            "transaction_id", pushdown_barrier(F.col("transaction_id"))
        )
        .filter(F.col("transaction_id").isNotNull())
        .groupBy("transaction_id")
        .agg(
            F.count("*").alias("event_rows"),
            F.count_distinct("delivery_date").alias("deliveries"),
            F.count_distinct("client_id").alias("client_count"),
            F.min("delivery_date").alias("first_delivery"),
            F.max("delivery_date").alias("last_delivery"),
        )
        .filter(row_count > 1)
        .withColumn("seen_by_daily_check", row_count > delivery_count)
    )


def payload_key_profile(raw_df: DataFrame) -> DataFrame:
    """Profile JSON keys and value types per event name, with their first and last delivery dates."""
    payload = F.col("event_data")
    # A non-empty JSON object always contains a colon, so this avoids parsing the many empty payloads.
    parsed_df = json_text.with_parsed_json(
        raw_df.filter(payload.contains(":")), "document", payload
    )
    members = F.explode_outer(json_text.json_to_map(F.col("document")))
    value_type = json_text.json_type(F.col("value")).alias("value_type")
    return (
        parsed_df.select(
            "event_name", "delivery_date", members.alias("member_name", "value")
        )
        .filter(F.col("member_name").isNotNull())
        .groupBy("event_name", "member_name", value_type)
        .agg(
            F.count("*").alias("event_count"),
            F.min("delivery_date").alias("first_delivery"),
            F.max("delivery_date").alias("last_delivery"),
        )
    )
