"""Queries on revenue quality, over the ``transaction_feed`` and the tracker's ``raw_events``."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from shoptrail.operators import completeness, revenue_alerts, revenue_tracing, sketches
from shoptrail.operators.enrichment import enrich_events
from shoptrail.operators.revenue_alerts import AlertSetting
from shoptrail.operators.transactions import transactions_in_local_time
from shoptrail.plans import revenue_report
from shoptrail.queries.clickstream import build_transactions
from shoptrail.queries.defaults import AS_OF
from shoptrail.sources.tables import read_table

# Settings for the default, strict and hourly checks, in that order.
ALERT_SETTINGS = (AlertSetting(95, 24), AlertSetting(98, 48), AlertSetting(95, 1))


def _read_transaction_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "transaction_feed")


def revenue_completeness(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Count transactions that have revenue, with summary statistics and both check results."""
    return completeness.revenue_completeness(
        _read_transaction_feed(spark, data_dir), as_of
    )


def revenue_issues(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return transactions with null, zero or negative revenue, with severity, cause and age."""
    return completeness.revenue_issues(_read_transaction_feed(spark, data_dir), as_of)


def revenue_issues_last_day(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return revenue issues from the last 24 hours, newest first, for on-call triage."""
    return completeness.revenue_issues_by_age(
        _read_transaction_feed(spark, data_dir), as_of
    )


def latest_revenue_issues(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the 10 most recent revenue issues, with channel, device and likely cause."""
    return revenue_report.latest_revenue_issues(
        _read_transaction_feed(spark, data_dir), as_of
    )


def completeness_trend(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute daily completeness over the last 90 days, with a rolling mean."""
    return completeness.completeness_trend(
        _read_transaction_feed(spark, data_dir), as_of
    )


def recent_completeness_trend(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, days: int = 30
) -> DataFrame:
    """Return the last ``days`` days of the completeness trend, newest first."""
    return completeness.recent_trend(
        _read_transaction_feed(spark, data_dir), as_of, days
    )


def completeness_by_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute completeness by channel, device, hour of day and weekday."""
    return completeness.completeness_by_dimension(
        _read_transaction_feed(spark, data_dir)
    )


def local_time_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate transactions, revenue and completeness by client-local date, hour and weekday."""
    events = enrich_events(
        read_table(spark, data_dir, "raw_events"), keep=["timestamp_str"]
    )
    return completeness.completeness_by_local_time(transactions_in_local_time(events))


def dimensions_below_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return channels, devices, hours and weekdays below 95% completeness, worst first."""
    return revenue_report.dimensions_below_threshold(
        _read_transaction_feed(spark, data_dir)
    )


def completeness_by_client(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return totals, status and recency for each client with transactions missing revenue."""
    return completeness.completeness_by_client(
        _read_transaction_feed(spark, data_dir), as_of
    )


def top_issue_clients(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the 20 clients with the most transactions missing revenue."""
    return revenue_report.top_issue_clients(
        _read_transaction_feed(spark, data_dir), as_of
    )


def clients_by_status(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Rank clients for triage in two groups: consistently and partially missing revenue."""
    return completeness.clients_by_status(
        _read_transaction_feed(spark, data_dir), as_of
    )


def revenue_alert_check(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Report recent completeness as critical or passing for each of ``ALERT_SETTINGS``."""
    return revenue_alerts.completeness_alerts(
        _read_transaction_feed(spark, data_dir), as_of, ALERT_SETTINGS
    )


def alerts_revised_by_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hours whose alert status changed because of late-arriving transactions."""
    return revenue_alerts.alerts_revised_by_late_rows(
        _read_transaction_feed(spark, data_dir)
    )


def approx_revenue_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate order value quantiles overall, per channel and per device."""
    return sketches.approx_revenue_quantiles(_read_transaction_feed(spark, data_dir))


def revenue_quality_report(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    threshold_pct: float = completeness.THRESHOLD_PCT,
) -> DataFrame:
    """Build the five-section revenue report on the tracker's transactions as one DataFrame."""
    transactions = build_transactions(spark, data_dir)
    return revenue_report.revenue_report(transactions, as_of, threshold_pct).as_lines()


def reconcile_revenue_definitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile purchase counts and revenue across the audit, transactions and monitoring."""
    return revenue_tracing.reconcile_revenue_definitions(
        read_table(spark, data_dir, "raw_events")
    )


def repeated_event_revenue_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions whose revenue is inflated by a duplicate purchase event."""
    return revenue_tracing.repeated_event_revenue_impact(
        read_table(spark, data_dir, "raw_events")
    )


def null_revenue_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report causes of null purchase revenue and what is recoverable, per delivery and device."""
    return revenue_tracing.null_revenue_causes(
        read_table(spark, data_dir, "raw_events")
    )
