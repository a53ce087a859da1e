"""Retention policy for the monitoring tables."""

from __future__ import annotations

from datetime import date, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.plans.monitoring import MonitoringStore
from shoptrail.sources.stored_table import VersionedTable

EVENT_RETENTION_DAYS = 30
ALERT_RETENTION_DAYS = 365


def _purge_table(
    name: str, table: VersionedTable, date_col: Column, cutoff_date: date
) -> DataFrame:
    """Remove expired rows, delete unreferenced files written by this run, and return row counts."""
    current_df = table.read()
    is_expired = date_col < cutoff_date
    total_count, expired_count = current_df.agg(
        F.count("*"), F.count_if(is_expired)
    ).first()
    if table.partition_by:
        table.drop_partitions(lambda value: value < cutoff_date.isoformat())
    elif expired_count:
        table.replace(current_df.filter(date_col.isNull() | ~is_expired))
    table.reclaim()
    detached_count = table.read_unused().filter(is_expired).count()
    return table.read().agg(
        F.lit(name).alias("table_name"),
        F.lit(total_count).cast("bigint").alias("rows_before"),
        (total_count - F.count("*")).alias("rows_removed"),
        F.count("*").alias("rows_kept"),
        F.min(date_col).alias("oldest_kept"),
        F.lit(detached_count).cast("bigint").alias("rows_only_detached"),
    )


def purge_expired_rows(
    store: MonitoringStore,
    today: date,
    event_days: int = EVENT_RETENTION_DAYS,
    alert_days: int = ALERT_RETENTION_DAYS,
) -> DataFrame:
    """Purge expired deliveries and alerts, and return a retention summary for each table.

    Deliveries are dropped as whole partitions, so no events are rewritten. Alerts with a null
    timestamp are retained. Each table is updated atomically, so an interrupted run loses no data.
    Unreferenced files written by ``store`` itself are then deleted. Files from earlier runs are
    left for their owner to clean up and are listed in each table's ``unused_folders``;
    ``rows_only_detached`` counts the expired rows still readable there.
    """
    if min(event_days, alert_days) < 0:
        raise ValueError("Retention periods must not be negative")
    policies = (
        ("raw_events", store.staged, F.col("delivery_date"), event_days),
        ("alert_history", store.alerts, F.to_date("run_time"), alert_days),
    )
    summaries = [
        _purge_table(name, table, date_col, today - timedelta(days=retention_days))
        for name, table, date_col, retention_days in policies
        if table.exists()
    ]
    if not summaries:
        raise FileNotFoundError(f"There are no monitoring tables at {store.folder}")
    return reduce(DataFrame.union, summaries)
