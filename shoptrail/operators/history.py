"""Queries over the history of monitoring runs and alerts."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions.timestamps import as_utc, timestamp_ntz_lit
from shoptrail.operators.skew import join_null_safe, top_n_rows
from shoptrail.operators.timeline import with_lookback_aggregates

NOTIFICATION_MINUTES = 5
LATEST_ROWS = 50

TRACKED_METRICS = (
    "total_events",
    "bad_ts_pct",
    "tx_with_revenue_ratio",
    "total_revenue",
)
BASELINE_DAYS = 28
MIN_BASELINE_SAMPLES = 7
Z_SCORE_THRESHOLD = 3


def _filter_critical(alerts: DataFrame) -> DataFrame:
    return alerts.filter(F.lower("severity") == "critical")


def recent_critical_alerts(
    alerts: DataFrame, as_of: datetime, minutes: int = NOTIFICATION_MINUTES
) -> DataFrame:
    """Return the critical alerts, from any run, in the notification window ending at ``as_of``."""
    window_start = timestamp_ntz_lit(as_utc(as_of) - timedelta(minutes=minutes))
    return _filter_critical(alerts).filter(
        F.col("run_time").between(window_start, timestamp_ntz_lit(as_of))
    )


def with_notifications(
    runs: DataFrame, alerts: DataFrame, minutes: int = NOTIFICATION_MINUTES
) -> DataFrame:
    """Add to each run a summary of ``recent_critical_alerts`` as of its ``run_time``."""
    run_ts = F.col("run_time").cast("timestamp")
    runs_with_alerts = with_lookback_aggregates(
        runs.withColumn("moment", run_ts),
        "moment",
        _filter_critical(alerts).withColumn("moment", run_ts),
        "moment",
        keys=[],
        span=timedelta(minutes=minutes),
        latest={"latest": F.col("run_time")},
        totals={"found": F.lit(1)},
    )
    alert_count = F.coalesce("found", F.lit(0))
    return runs_with_alerts.select(
        *runs.columns,
        alert_count.alias("critical_alerts"),
        F.col("latest.value").alias("latest_alert_time"),
        (alert_count > 0).alias("notification_due"),
    )


def latest_metric_runs(metrics: DataFrame, limit: int = LATEST_ROWS) -> DataFrame:
    """Return the latest runs, breaking ``run_time`` ties by the remaining columns."""
    tiebreakers = [
        F.asc_nulls_last(name) for name in metrics.columns if name != "run_time"
    ]
    return top_n_rows(metrics, [F.desc("run_time"), *tiebreakers], limit)


def latest_alerts(alerts: DataFrame, limit: int = LATEST_ROWS) -> DataFrame:
    """Return the latest alerts, sorting null run times last."""
    return top_n_rows(alerts, [F.desc("run_time"), F.desc("alert_id")], limit)


def _rolling_baselines(metric_values: DataFrame, baseline_days: int) -> DataFrame:
    """Compute the count, mean and standard deviation over the preceding days, per metric and day.

    Values are pre-aggregated to daily statistics, which are then pooled, so a day with many
    reruns adds no more to the window's cost than any other.
    """
    value = F.col("metric_value")
    day_stats = F.struct(
        F.count(value).alias("n"),
        F.avg(value).alias("mean"),
        F.var_pop(value).alias("variance"),
        F.min(value).alias("least"),
        F.max(value).alias("greatest"),
    )
    metric_window = Window.partitionBy("metric").orderBy(F.unix_date("run_date"))
    preceding_days = F.collect_list("day").over(
        metric_window.rangeBetween(-baseline_days, -1)
    )
    days = F.col("days")
    run_count = F.col("baseline_runs")
    mean = F.col("baseline_mean")

    def weighted_sum(term: Callable[[Column], Column]) -> Column:
        return F.aggregate(
            days, F.lit(0.0), lambda acc, day: acc + day["n"] * term(day)
        )

    sum_of_squares = weighted_sum(
        lambda day: day["variance"] + (day["mean"] - mean) ** 2
    )
    has_variance = F.array_min(days["least"]) < F.array_max(days["greatest"])
    std = F.when(has_variance, F.sqrt(sum_of_squares / (run_count - 1))).when(
        run_count > 1, 0.0
    )
    return (
        metric_values.groupBy("metric", "run_date")
        .agg(F.when(F.count(value) > 0, day_stats).alias("day"))
        .withColumn("days", preceding_days)
        .withColumn("baseline_runs", weighted_sum(lambda day: F.lit(1)).cast("bigint"))
        .withColumn(
            "baseline_mean",
            F.try_divide(weighted_sum(lambda day: day["mean"]), run_count),
        )
        .select("metric", "run_date", run_count, mean, std.alias("baseline_std"))
    )


def metric_zscores(
    metrics: DataFrame,
    metric_names: Sequence[str] = TRACKED_METRICS,
    baseline_days: int = BASELINE_DAYS,
) -> DataFrame:
    """Compute a z-score per run and metric against all runs in the preceding ``baseline_days``.

    The z-score is null if the baseline has too few samples or zero variance.
    """
    metric_values = metrics.withColumns(
        {name: F.col(name).cast("double") for name in metric_names}
    ).unpivot(["run_date", "run_time"], list(metric_names), "metric", "metric_value")
    value = F.col("metric_value")
    run_count = F.col("baseline_runs")
    mean = F.col("baseline_mean")
    std = F.col("baseline_std")
    z_score = F.when(
        (run_count >= MIN_BASELINE_SAMPLES) & (std > 0), (value - mean) / std
    )
    baselines = _rolling_baselines(metric_values, baseline_days)
    return join_null_safe(metric_values, baselines, ["metric", "run_date"]).select(
        "run_time",
        "metric",
        value,
        run_count,
        mean,
        std,
        z_score.alias("z_score"),
        F.coalesce(F.abs(z_score) > Z_SCORE_THRESHOLD, F.lit(False)).alias(
            "is_anomaly"
        ),
    )
