"""Monitoring jobs that compute load metrics and maintain the metric and alert history tables."""

from __future__ import annotations

import logging
from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoptrail.functions.timestamps import timestamp_ntz_lit
from shoptrail.operators import history, load_health
from shoptrail.operators.periods import calendar_days
from shoptrail.operators.staging import parse_staging_fields
from shoptrail.session import materialize, run_concurrently
from shoptrail.sources.schemas import ALERT_HISTORY, METRIC_HISTORY
from shoptrail.sources.stored_table import VersionedTable, get_partition_values

log = logging.getLogger(__name__)


def _mark_not_adopted(df: DataFrame) -> DataFrame:
    return df.withColumn("is_adopted", F.lit(False))


def _read_recorded_rows(table: VersionedTable, schema: StructType) -> DataFrame:
    if not table.exists():
        return table.spark.createDataFrame([], schema).limit(0)
    return table.read().filter(~F.col("is_adopted")).select(*schema.names)


def _extend(table: VersionedTable, df: DataFrame, batch: str | None = None) -> None:
    """Append rows to a history table. A full rewrite is cheap, as it grows by a few rows a day."""
    if table.exists():
        df = table.read().unionByName(df)
    table.replace(df.hint("rebalance"), batch)


def _exclude_runs(df: DataFrame, runs: DataFrame) -> DataFrame:
    return df.join(runs, "run_time", "left_anti").select(*df.columns)


def _with_scheduled_run_time(days: DataFrame) -> DataFrame:
    return days.withColumn(
        "run_time", load_health.daily_run_time(F.col("delivery_date"))
    )


class MonitoringStore:
    """The tables maintained by the monitoring jobs, stored under one directory.

    Runs are keyed by ``run_time``. History rows imported from another system are marked
    ``is_adopted``; they are never updated and are ignored when detecting replayed runs.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, str(folder)
        self.staged = VersionedTable(
            spark, f"{folder}/staged_events", partition_by="delivery_date"
        )
        self.metrics = VersionedTable(spark, f"{folder}/metric_history")
        self.alerts = VersionedTable(spark, f"{folder}/alert_history")

    def adopt(self, metrics: DataFrame, alerts: DataFrame) -> None:
        """Import existing metric and alert history. The import is applied only once."""

        def import_history(table: VersionedTable, df: DataFrame) -> None:
            _extend(table, df.withColumn("is_adopted", F.lit(True)), batch="adopted")

        run_concurrently(
            self.spark,
            lambda: import_history(self.metrics, metrics.to(METRIC_HISTORY)),
            lambda: import_history(self.alerts, alerts.to(ALERT_HISTORY)),
        )

    def recorded_runs(self) -> DataFrame:
        """Return the metric rows written by the monitoring jobs, excluding imported history."""
        return _read_recorded_rows(self.metrics, METRIC_HISTORY)

    def recorded_alerts(self) -> DataFrame:
        """Return the alerts for ``recorded_runs``."""
        return _read_recorded_rows(self.alerts, ALERT_HISTORY)

    def unrecorded(self, days: DataFrame) -> DataFrame:
        """Return each ``delivery_date`` in ``days`` that has no recorded daily run."""
        return _exclude_runs(
            _with_scheduled_run_time(days), self.recorded_runs()
        ).select("delivery_date")

    def record(self, runs: DataFrame) -> None:
        """Append the runs that are not yet recorded, along with their alerts.

        Alerts are written first: a run is only complete once its metrics are written, so a retry
        recovers from a failure between the two writes.
        """
        new_runs = materialize(_exclude_runs(runs, self.recorded_runs()))
        new_alerts = _exclude_runs(
            load_health.build_alerts(new_runs), self.recorded_alerts()
        )
        _extend(self.alerts, _mark_not_adopted(new_alerts))
        _extend(self.metrics, _mark_not_adopted(new_runs))

    def revise(self, runs: DataFrame) -> None:
        """Upsert the runs' metrics and alerts, removing alerts that no longer apply."""
        runs = materialize(_mark_not_adopted(runs))

        def upsert(table: VersionedTable, df: DataFrame) -> None:
            if table.exists():
                unchanged = table.read().join(
                    runs, ["run_time", "is_adopted"], "left_anti"
                )
                df = df.unionByName(unchanged)
            table.replace(df.hint("rebalance"))

        upsert(self.alerts, _mark_not_adopted(load_health.build_alerts(runs)))
        upsert(self.metrics, runs)

    def run_log(self) -> DataFrame:
        """Return the recorded runs with their alert counts and severity flags."""
        severity = F.col("severity")
        alert_summary = (
            self.recorded_alerts()
            .groupBy("run_time")
            .agg(
                F.count("*").alias("alerts_raised"),
                F.bool_or(severity == "warning").alias("warning_alert"),
                F.bool_or(severity == "critical").alias("critical_alert"),
            )
        )
        defaults = {"alerts_raised": 0, "warning_alert": False, "critical_alert": False}
        return (
            self.recorded_runs()
            .join(alert_summary, "run_time", "left")
            .fillna(defaults)
        )


class MonitoredRun(NamedTuple):
    """The metrics and alerts recorded for one run, and whether a notification is due."""

    metrics: DataFrame
    alerts: DataFrame
    notification_due: bool


def monitor_load(
    staged: DataFrame,
    store: MonitoringStore,
    run_time: datetime,
    sessions: DataFrame | None = None,
) -> MonitoredRun:
    """Compute and record metrics for one staged load, and return the run's metrics and alerts.

    The result indicates whether a notification is due; the caller is responsible for sending it.
    """
    store.record(load_health.compute_load_metrics(staged, run_time, sessions))
    is_due = not history.recent_critical_alerts(store.alerts.read(), run_time).isEmpty()
    if is_due:
        log.warning("A critical alert makes a notification due at %s", run_time)
    is_this_run = F.col("run_time") == timestamp_ntz_lit(run_time)
    return MonitoredRun(
        store.recorded_runs().filter(is_this_run),
        store.recorded_alerts().filter(is_this_run),
        is_due,
    )


def delivery_days(
    deliveries: DataFrame, first_day: date | None = None, last_day: date | None = None
) -> DataFrame:
    """Return every ``delivery_date`` in a range, which defaults to the deliveries' date range."""
    if not (first_day and last_day):
        min_day, max_day = deliveries.agg(
            F.min("delivery_date"), F.max("delivery_date")
        ).first()
        first_day, last_day = (
            first_day or min_day or last_day,
            last_day or max_day or first_day,
        )
    if not first_day:
        return deliveries.select("delivery_date").limit(0)
    return calendar_days(deliveries.sparkSession, first_day, last_day, "delivery_date")


def monitor_deliveries(
    staged: DataFrame, store: MonitoringStore, days: DataFrame
) -> None:
    """Record a daily run for each of ``days``, computing all metrics in one grouped pass."""
    order_aggregates = load_health.aggregate_by_order(staged, ["delivery_date"])
    store.record(load_health.daily_metrics(order_aggregates, days))


def daily_load_and_monitor(
    raw: DataFrame,
    store: MonitoringStore,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Stage each day's delivery in the range, record its metrics and return those days' runs.

    Days that already have a run are skipped, so repeating the call resumes an interrupted job.
    A day with no delivery is also recorded, as critical.
    """
    day = F.col("delivery_date")
    days = delivery_days(raw, first_day, last_day)
    pending = store.unrecorded(days)
    # Collects one value per day; literals enable partition pruning on the source and on staging.
    dates = get_partition_values(pending, day)

    store.staged.replace_partitions(
        parse_staging_fields(raw.filter(day.isin(dates))), dates
    )
    monitor_deliveries(store.staged.read(dates), store, pending)
    runs = store.run_log().join(_with_scheduled_run_time(days), "run_time", "left_semi")
    return history.with_notifications(runs, store.alerts.read())
