"""Health metrics, status and alerts for a staged load."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.amounts import percentage
from shoptrail.functions.event_names import is_monitored_purchase
from shoptrail.functions.timestamps import interval_lit, timestamp_ntz_lit
from shoptrail.sources.schemas import ALERT_HISTORY, METRIC_HISTORY

# The time of day at which a delivery's daily run is recorded.
DAILY_RUN_TIME = timedelta(hours=2, minutes=30)

# A load that breaches any of these thresholds raises a warning.
WARNING_BAD_TIME_SHARE = 0.01
WARNING_REVENUE_COVERAGE = 0.95
WARNING_DUPLICATE_IDS = 0

# A load that is empty or breaches any of these thresholds raises a critical alert.
CRITICAL_REVENUE_COVERAGE = 0.80
CRITICAL_DUPLICATE_IDS = 5

ALERT_NAMES = {"warning": "Data QC issues", "critical": "Severe pipeline problem"}

TOTAL_COLUMNS = (
    "total_events",
    "bad_timestamps",
    "tx_count",
    "tx_with_revenue",
    "total_revenue",
    "duplicate_tx_count",
)
LOAD_METRIC_COLUMNS = (
    "total_events",
    "bad_timestamps",
    "bad_ts_pct",
    "tx_count",
    "tx_with_revenue",
    "tx_with_revenue_ratio",
    "total_revenue",
    "duplicate_tx_count",
    "overall_status",
)


def aggregate_by_order(staged: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate counts and revenue per ``transaction_id``, grouping rows without one under null.

    The aggregates are additive across parts of a load and are all that ``aggregate_load_totals``
    needs, so a single scan yields every metric, including the duplicate id count.
    """
    amount = F.col("revenue_val")
    has_amount = amount.isNotNull() | F.col("has_total")
    flagged = staged.withColumn(
        "_is_checkout", is_monitored_purchase(F.col("event_name"))
    )
    return flagged.groupBy(*by, "transaction_id").agg(
        F.count("*").alias("total_events"),
        F.count_if(F.col("timestamp_parsed").isNull()).alias("bad_timestamps"),
        F.count_if("_is_checkout").alias("tx_count"),
        F.count_if(F.col("_is_checkout") & has_amount).alias("tx_with_revenue"),
        F.sum(amount).alias("total_revenue"),
    )


def _sum_totals(df: DataFrame, by: Sequence[str]) -> DataFrame:
    sum_cols = [name for name in TOTAL_COLUMNS if name in df.columns]
    return df.groupBy(*by).agg(
        *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in sum_cols)
    )


def aggregate_load_totals(order_totals: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Roll up the output of ``aggregate_by_order`` to one row per load."""
    is_duplicate = F.col("transaction_id").isNotNull() & (F.col("total_events") > 1)
    orders = _sum_totals(order_totals, [*by, "transaction_id"])
    return _sum_totals(
        orders.withColumn("duplicate_tx_count", is_duplicate.cast("int")), by
    )


def reconcile_sessions(totals: DataFrame, sessions: DataFrame) -> DataFrame:
    """Add raw and sessionized event counts, and their mismatch, to an ``aggregate_load_totals`` row."""
    combined = totals.unionByName(
        sessions.select("events_count"), allowMissingColumns=True
    )
    raw_count = F.max("total_events")
    sessionized_count = F.coalesce(F.sum("events_count"), F.lit(0))
    return combined.agg(
        *(F.max(name).alias(name) for name in totals.columns),
        raw_count.alias("session_raw_count"),
        sessionized_count.alias("session_events_sum"),
        F.try_divide(F.abs(sessionized_count - raw_count), raw_count).alias(
            "session_mismatch_pct"
        ),
    )


def _warning_condition() -> Column:
    return (
        (F.col("bad_ts_pct") > WARNING_BAD_TIME_SHARE)
        | (F.col("tx_with_revenue_ratio") < WARNING_REVENUE_COVERAGE)
        | (F.col("duplicate_tx_count") > WARNING_DUPLICATE_IDS)
    )


def _critical_condition() -> Column:
    return (
        (F.col("total_events") == 0)
        | (F.col("tx_with_revenue_ratio") < CRITICAL_REVENUE_COVERAGE)
        | (F.col("duplicate_tx_count") > CRITICAL_DUPLICATE_IDS)
    )


def build_run_metrics(totals: DataFrame, run_time: Column) -> DataFrame:
    """Convert load totals to metric history rows.

    Only an empty load has the status ``critical``, so a load with the status ``warning`` can still
    raise a critical alert.
    """

    def safe_divide(numerator: str, denominator: str, default: float) -> Column:
        return F.coalesce(F.try_divide(numerator, denominator), F.lit(default))

    status = (
        F.when(F.col("total_events") == 0, "critical")
        .when(_warning_condition(), "warning")
        .otherwise("ok")
    )
    runs = totals.withColumns(
        {
            "run_time": run_time,
            "run_date": F.to_date(run_time),
            "bad_ts_pct": safe_divide("bad_timestamps", "total_events", 0.0),
            "tx_with_revenue_ratio": safe_divide("tx_with_revenue", "tx_count", 1.0),
        }
    ).withColumn("overall_status", status)
    missing_cols = {
        name: F.lit(None) for name in METRIC_HISTORY.names if name not in runs.columns
    }
    return runs.withColumns(missing_cols).select(
        *(F.col(field.name).cast(field.dataType) for field in METRIC_HISTORY)
    )


def compute_load_metrics(
    staged: DataFrame, run_time: datetime, sessions: DataFrame | None = None
) -> DataFrame:
    """Compute a staged load's metric history row. Session columns are null without ``sessions``."""
    totals = aggregate_load_totals(aggregate_by_order(staged))
    if sessions is not None:
        totals = reconcile_sessions(totals, sessions)
    return build_run_metrics(totals, timestamp_ntz_lit(run_time))


def daily_run_time(day: Column) -> Column:
    """Return the ``run_time`` under which the day's delivery is recorded."""
    return day.cast("timestamp_ntz") + interval_lit(DAILY_RUN_TIME)


def empty_run_metrics(days: DataFrame) -> DataFrame:
    """Return the metric history row of an empty load for each ``delivery_date`` in ``days``."""
    zero_totals = days.withColumns(dict.fromkeys(TOTAL_COLUMNS, F.lit(0)))
    return build_run_metrics(zero_totals, daily_run_time(F.col("delivery_date")))


def daily_metrics(order_totals: DataFrame, days: DataFrame) -> DataFrame:
    """Return a metric history row per ``delivery_date`` in ``days``, even if it had no delivery."""
    delivery_totals = aggregate_load_totals(order_totals, ["delivery_date"])
    totals = days.join(delivery_totals, "delivery_date", "left").fillna(
        0, TOTAL_COLUMNS
    )
    return build_run_metrics(totals, daily_run_time(F.col("delivery_date")))


def build_alerts(runs: DataFrame) -> DataFrame:
    """Build up to two alerts for each metric row, one per severity.

    An alert's id is its run time in microseconds followed by one digit for the severity. Ids are
    therefore unique, increasing over time, and deterministic when a run is replayed.
    """

    def format_percentage(numerator: str, denominator: str, default: str) -> Column:
        return F.coalesce(
            percentage(F.col(numerator), F.col(denominator)).cast("string"),
            F.lit(default),
        )

    def format_detail(prefix: str, value: Column) -> Column:
        coverage = format_percentage("tx_with_revenue", "tx_count", "100.00")
        template = f"{prefix}; tx_with_rev_ratio=%s%%; dup_tx=%s"
        return F.format_string(template, value, coverage, "duplicate_tx_count")

    bad_ts_pct = format_percentage("bad_timestamps", "total_events", "0.00")
    rules = {
        "warning": (_warning_condition(), format_detail("bad_ts_pct=%s%%", bad_ts_pct)),
        "critical": (
            _critical_condition(),
            format_detail("total_events=%s", F.col("total_events")),
        ),
    }
    run_micros = F.unix_micros(F.col("run_time").cast("timestamp"))
    candidates = [
        F.struct(
            is_raised.alias("is_raised"),
            (run_micros * 10 + severity_code).alias("alert_id"),
            F.lit(severity).alias("severity"),
            F.lit(ALERT_NAMES[severity]).alias("alert_name"),
            detail.alias("detail"),
        )
        for severity_code, (severity, (is_raised, detail)) in enumerate(
            rules.items(), start=1
        )
    ]
    alerts = runs.select("run_time", F.inline(F.array(*candidates)))
    return alerts.filter("is_raised").select(*ALERT_HISTORY.names)
