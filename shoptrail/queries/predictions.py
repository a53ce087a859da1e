"""Model-based queries for prediction, forecasting and anomaly detection."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from shoptrail.models import (
    automation,
    conversion,
    forecast,
    missing_revenue,
    null_revenue,
    posing_scripts,
)
from shoptrail.operators.enrichment import enrich_events, mask_non_purchase_payloads
from shoptrail.queries.defaults import (
    BEHAVIOUR_CUTOFF,
    FORECAST_START,
    RISK_CUTOFF,
    TRACKING_START,
)
from shoptrail.sources.tables import read_table


def estimate_missing_revenue(
    spark: SparkSession, data_dir: str, cutoff: datetime = BEHAVIOUR_CUTOFF
) -> DataFrame:
    """Estimate each post-cutoff transaction's revenue, to quantify losses from tracking gaps."""
    raw_events = read_table(spark, data_dir, "raw_events")
    return missing_revenue.estimate_missing_revenue(raw_events, cutoff).predictions


def null_revenue_risk_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = RISK_CUTOFF
) -> DataFrame:
    """Score each post-cutoff transaction's risk of having null revenue."""
    transaction_feed = read_table(spark, data_dir, "transaction_feed")
    return null_revenue.score_null_revenue_risk(transaction_feed, cutoff).predictions


def session_conversion_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = BEHAVIOUR_CUTOFF
) -> DataFrame:
    """Predict each post-cutoff session's conversion probability from its initial activity."""
    events = enrich_events(read_table(spark, data_dir, "raw_events"))
    return conversion.score_session_conversion(events, cutoff).predictions


def forecast_hourly_volume(
    spark: SparkSession,
    data_dir: str,
    first_day: date = TRACKING_START.date(),
    cutoff: date = FORECAST_START,
) -> DataFrame:
    """Forecast one week of hourly event counts and return them alongside the actuals."""
    raw_events = read_table(spark, data_dir, "raw_events")
    return forecast.forecast_hourly_volume(raw_events, first_day, cutoff).predictions


def detect_automated_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each visitor's behaviour and flag bots and test accounts, with the reasons."""
    raw_events = mask_non_purchase_payloads(read_table(spark, data_dir, "raw_events"))
    return automation.detect_automated_clients(enrich_events(raw_events))


def automated_traffic_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much bots and test accounts contribute to sessions, conversions and revenue."""
    raw_events = mask_non_purchase_payloads(read_table(spark, data_dir, "raw_events"))
    return automation.automated_traffic_impact(enrich_events(raw_events))


def detect_posing_scripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each visitor in ``unfiltered_events`` as a human, declared bot or disguised bot."""
    raw_events = read_table(spark, data_dir, "unfiltered_events")
    return posing_scripts.detect_disguised_bots(enrich_events(raw_events))
