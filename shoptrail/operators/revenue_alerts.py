"""Revenue completeness alerts over a lookback period and over hourly windows."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.amounts import PERCENT_TYPE, percentage
from shoptrail.functions.timestamps import as_utc, interval_lit, timestamp_lit
from shoptrail.operators.completeness import THRESHOLD_PCT

LOOKBACK_HOURS = 24


class AlertSetting(NamedTuple):
    """The completeness threshold and lookback period for an alert."""

    threshold_pct: float = THRESHOLD_PCT
    lookback_hours: int = LOOKBACK_HOURS


# Maps each alert column to its (breach, pass) text.
ALERT_LABELS = {
    "alert_severity": ("CRITICAL", "INFO"),
    "alert_type": ("NULL_REVENUE_THRESHOLD_BREACH", "NULL_REVENUE_CHECK_PASSED"),
    "alert_message": (
        "Revenue completeness is %s%% (threshold: %s%%)",
        "Revenue completeness is %s%% - Above threshold of %s%%",
    ),
    "recommended_action": (
        "Investigate revenue tracking implementation and data pipeline",
        "No action required",
    ),
}


def _threshold_literal(threshold_pct: float) -> Column:
    if not 0 <= threshold_pct <= 100:
        raise ValueError(
            f"threshold_pct must lie between 0 and 100, got {threshold_pct}"
        )
    return F.lit(threshold_pct).cast(PERCENT_TYPE)


def _alert_columns(pct: Column, threshold: Column) -> dict[str, Column]:
    """Build the alert columns. A null percentage (no transactions) counts as a pass."""
    is_breach = pct < threshold
    alert = {
        name: F.when(is_breach, breach_text).otherwise(pass_text)
        for name, (breach_text, pass_text) in ALERT_LABELS.items()
    }
    pct_text = F.coalesce(pct.cast("string"), F.lit(""))
    alert["alert_message"] = F.printf(
        alert["alert_message"], pct_text, threshold.cast("string")
    )
    alert["gap_from_threshold"] = F.when(is_breach, threshold - pct).cast(PERCENT_TYPE)
    return alert


def completeness_alerts(
    transactions: DataFrame, as_of: datetime, settings: Sequence[AlertSetting]
) -> DataFrame:
    """Return one alert row per setting, using a single scan of the longest lookback period."""
    revenue = F.col("revenue")

    def in_lookback(hours: int) -> Column:
        return F.col("transaction_time") >= timestamp_lit(
            as_utc(as_of) - timedelta(hours=hours)
        )

    def build_metrics(setting: AlertSetting) -> Column:
        is_recent = in_lookback(setting.lookback_hours)
        total = F.count_if(is_recent)
        with_revenue = F.sum(F.when(is_recent, revenue.isNotNull().cast("int")))
        return F.struct(
            total.alias("total_transactions"),
            with_revenue.alias("transactions_with_revenue"),
            (total - with_revenue).alias("null_revenue_transactions"),
            percentage(with_revenue, total).alias("current_completeness_pct"),
            _threshold_literal(setting.threshold_pct).alias("threshold_pct"),
            F.lit(setting.lookback_hours).alias("lookback_hours"),
        )

    recent = transactions.filter(
        in_lookback(max(setting.lookback_hours for setting in settings))
    )
    metrics = recent.agg(F.array(*map(build_metrics, settings)).alias("all")).select(
        F.inline("all")
    )
    alert = _alert_columns(F.col("current_completeness_pct"), F.col("threshold_pct"))
    return metrics.withColumns(alert).select(
        timestamp_lit(as_of).alias("alert_timestamp"),
        "alert_severity",
        "alert_type",
        "alert_message",
        "total_transactions",
        "transactions_with_revenue",
        "null_revenue_transactions",
        "current_completeness_pct",
        "threshold_pct",
        "gap_from_threshold",
        "lookback_hours",
        "recommended_action",
    )


def completeness_alert(
    transactions: DataFrame,
    as_of: datetime,
    threshold_pct: float = THRESHOLD_PCT,
    lookback_hours: int = LOOKBACK_HOURS,
) -> DataFrame:
    """Return one alert row: critical if recent completeness is below the threshold, else a pass."""
    return completeness_alerts(
        transactions, as_of, [AlertSetting(threshold_pct, lookback_hours)]
    )


def windowed_completeness_alerts(
    transactions: DataFrame,
    window_hours: int = 1,
    threshold_pct: float = THRESHOLD_PCT,
    watermark: str | None = None,
) -> DataFrame:
    """Check completeness over windows that start on every hour, in batch or streaming mode.

    Streaming state is only two counters per window, so arbitrarily late rows can be accepted. A
    ``watermark`` such as ``"7 days"`` evicts state for older windows and drops their late rows.
    """
    timestamped = transactions.filter(F.col("transaction_time").isNotNull())
    if watermark:
        timestamped = timestamped.withWatermark("transaction_time", watermark)
    total = F.col("total_transactions")
    with_revenue = F.col("transactions_with_revenue")
    pct = percentage(with_revenue, total)
    alert = _alert_columns(pct, _threshold_literal(threshold_pct))
    return (
        timestamped.groupBy(
            F.window("transaction_time", f"{window_hours} hours", "1 hour")
        )
        .agg(
            F.count("*").alias("total_transactions"),
            F.count("revenue").alias("transactions_with_revenue"),
        )
        .select(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            total,
            with_revenue,
            (total - with_revenue).alias("null_revenue_transactions"),
            pct.alias("current_completeness_pct"),
            *(
                alert[n].alias(n)
                for n in ("alert_severity", "alert_type", "gap_from_threshold")
            ),
        )
    )


def alerts_revised_by_late_rows(
    transactions: DataFrame, threshold_pct: float = THRESHOLD_PCT
) -> DataFrame:
    """Return the hourly windows whose severity changes once late-arriving rows are included."""
    hour = F.date_trunc("hour", "transaction_time")
    is_on_time = F.col("received_at") <= hour + interval_lit(timedelta(hours=1))
    on_time_count = F.count_if(is_on_time)
    has_revenue = F.col("revenue").isNotNull()
    hourly = (
        transactions.filter(F.col("transaction_time").isNotNull())
        .groupBy(hour.alias("window_start"))
        .agg(
            on_time_count.alias("on_time_transactions"),
            F.count("*").alias("final_transactions"),
            percentage(F.count_if(is_on_time & has_revenue), on_time_count).alias(
                "on_time_pct"
            ),
            percentage(F.count("revenue"), F.count("*")).alias("final_pct"),
        )
    )
    threshold = _threshold_literal(threshold_pct)
    severities = {
        f"{prefix}_severity": _alert_columns(F.col(f"{prefix}_pct"), threshold)[
            "alert_severity"
        ]
        for prefix in ("on_time", "final")
    }
    return hourly.withColumns(severities).filter("on_time_severity != final_severity")
