"""Queries on the health of deliveries and on the history of monitoring runs and alerts."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from shoptrail.operators import deliveries, history, load_health, staging
from shoptrail.operators.enrichment import enrich_events
from shoptrail.operators.sessions import roll_up_sessions
from shoptrail.plans import monitoring, retention
from shoptrail.plans.monitoring import MonitoringStore
from shoptrail.queries.defaults import AS_OF
from shoptrail.session import new_work_dir
from shoptrail.sources.tables import read_table


def _read_raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_events")


def _read_staged_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.parse_staging_fields(_read_raw_events(spark, data_dir))


def _store_with_history(spark: SparkSession, data_dir: str) -> MonitoringStore:
    store = MonitoringStore(spark, new_work_dir(spark, "monitoring"))
    store.adopt(
        read_table(spark, data_dir, "metric_history"),
        read_table(spark, data_dir, "alert_history"),
    )
    return store


def parse_staging_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each event's timezone-naive timestamp, and its order ID and amount from any known key."""
    return _read_staged_events(spark, data_dir).select(
        "row_id", *staging.PARSED_COLUMNS
    )


def monitor_staged_load(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the metrics recorded for all raw events as one load, reconciled with their sessions."""
    sessions = roll_up_sessions(enrich_events(_read_raw_events(spark, data_dir)))
    store = _store_with_history(spark, data_dir)
    return monitoring.monitor_load(
        _read_staged_events(spark, data_dir), store, as_of, sessions
    ).metrics


def daily_load_and_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage and monitor each daily delivery, and return the recorded run for each day."""
    store = _store_with_history(spark, data_dir)
    return monitoring.daily_load_and_monitor(
        _read_raw_events(spark, data_dir), store
    ).select(
        "run_date",
        "run_time",
        *load_health.LOAD_METRIC_COLUMNS,
        "alerts_raised",
        "notification_due",
    )


def monitoring_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor all daily loads and return the stored warning and critical alerts."""
    staged = _read_staged_events(spark, data_dir)
    store = MonitoringStore(spark, new_work_dir(spark, "alerts"))
    monitoring.monitor_deliveries(staged, store, monitoring.delivery_days(staged))
    return store.recorded_alerts()


def purge_expired_rows(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Apply the retention policy to copies of the event and alert tables, and return a summary."""
    store = _store_with_history(spark, data_dir)
    store.staged.replace(_read_raw_events(spark, data_dir))
    return retention.purge_expired_rows(store, as_of.date()).drop("rows_only_detached")


def duplicate_ids_across_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate order IDs, including those duplicated only across deliveries."""
    return deliveries.duplicate_ids_across_deliveries(
        _read_staged_events(spark, data_dir)
    )


def delivery_volume_vs_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each delivery's volume with the preceding four weeks."""
    return deliveries.volume_vs_history(_read_raw_events(spark, data_dir))


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile event lateness per delivery, to determine how far back a refresh must reprocess."""
    return deliveries.late_arrival_profile(_read_raw_events(spark, data_dir))


def payload_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON payload keys and types of each event type, and when they appeared."""
    return deliveries.payload_key_profile(_read_raw_events(spark, data_dir))


def critical_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the recorded runs at which a notification was due because of a critical alert."""
    runs = read_table(spark, data_dir, "metric_history").select("run_time").distinct()
    return history.with_notifications(
        runs, read_table(spark, data_dir, "alert_history")
    )


def latest_metric_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 most recent monitoring runs."""
    return history.latest_metric_runs(read_table(spark, data_dir, "metric_history"))


def latest_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 most recent alerts."""
    return history.latest_alerts(read_table(spark, data_dir, "alert_history"))


def metric_history_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-run z-scores of volume, invalid timestamps, coverage and revenue vs. prior weeks."""
    return history.metric_zscores(read_table(spark, data_dir, "metric_history"))
