"""Trace revenue discrepancies to raw events: nulls, duplicates and conflicting definitions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions import event_names
from shoptrail.functions.json_text import (
    get_json_field,
    starts_with_object,
    with_parsed_json,
)
from shoptrail.functions.reshaping import pushdown_barrier
from shoptrail.functions.text import empty_as_null
from shoptrail.operators.enrichment import (
    classify_device,
    extract_payload,
    mask_non_purchase_payloads,
)
from shoptrail.operators.staging import parse_staging_fields
from shoptrail.operators.transactions import TRANSACTION_KEY, purchase_events
from shoptrail.sources.schemas import TRACKER_COLUMNS


def _monitored_revenue() -> Column:
    return F.coalesce(F.sum("revenue_val"), F.lit(0)).cast("decimal(28,4)")


def reconcile_revenue_definitions(raw: DataFrame) -> DataFrame:
    """Report which purchase definitions match each event name, and the revenue they count."""
    event_name = F.col("event_name")
    parsed = extract_payload(mask_non_purchase_payloads(parse_staging_fields(raw)))
    return parsed.groupBy(event_name).agg(
        F.count("*").alias("event_count"),
        event_names.is_audit_purchase(event_name).alias("in_audit"),
        event_names.is_purchase(event_name).alias("in_transactions"),
        event_names.is_monitored_purchase(event_name).alias("in_monitoring"),
        F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("transaction_revenue"),
        _monitored_revenue().alias("monitored_revenue"),
    )


def repeated_event_revenue_impact(raw: DataFrame) -> DataFrame:
    """Return transactions with exact duplicate events, with revenue before and after deduplication.

    Events are compared by a SHA-256 digest of their raw columns to avoid shuffling large payloads.
    """
    digest = F.sha2(F.to_json(F.struct(*TRACKER_COLUMNS)), 256)
    return (
        extract_payload(purchase_events(raw))
        .groupBy(*TRANSACTION_KEY, "revenue", digest)
        .agg(F.count("*").alias("copies"))
        .groupBy(*TRANSACTION_KEY)
        .agg(
            F.sum("copies").alias("event_rows"),
            F.count("*").alias("distinct_events"),
            F.sum(F.col("revenue") * F.col("copies")).alias("reported_revenue"),
            F.sum("revenue").alias("corrected_revenue"),
        )
        .filter("event_rows > distinct_events")
    )


def null_revenue_causes(raw: DataFrame) -> DataFrame:
    """Count null-revenue purchases by cause, and sum the revenue recoverable from fallback keys."""
    payload = F.col("event_data")
    null_revenue = (
        extract_payload(purchase_events(raw))
        .withColumn("revenue", pushdown_barrier(F.col("revenue")))
        .filter(F.col("revenue").isNull())
    )
    cause = (
        F.when(empty_as_null(payload).isNull(), "no_payload")
        .when(F.col("document").isNull(), "malformed_payload")
        .when(~starts_with_object(payload), "not_an_object")
        .when(
            get_json_field(F.col("document"), "revenue").isNull(), "no_revenue_member"
        )
        .otherwise("not_a_number")
    )
    return (
        with_parsed_json(
            parse_staging_fields(classify_device(null_revenue)), "document", payload
        )
        .groupBy("delivery_date", "device_category", cause.alias("cause"))
        .agg(
            F.count("*").alias("event_count"),
            F.count("revenue_val").alias("recoverable_events"),
            _monitored_revenue().alias("recoverable_revenue"),
        )
    )
