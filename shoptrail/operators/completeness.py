"""Revenue completeness: the share of transactions with non-null revenue, overall and by segment.

Zero and negative revenue count as present. Percentages are rounded to two places before they are
compared with a threshold. ``as_of`` is used as the current time; lookbacks have no upper bound, so
future-dated transactions count as recent.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions.amounts import PERCENT_TYPE, percentage
from shoptrail.functions.reshaping import stack_columns
from shoptrail.functions.timestamps import as_utc, timestamp_lit
from shoptrail.operators.skew import with_row_number
from shoptrail.operators.transactions import TRANSACTION_COLUMNS

# Completeness thresholds in percent.
STRICT_PCT = 98
THRESHOLD_PCT = 95
FLOOR_PCT = 90
MAJORITY_PCT = 50

TREND_DAYS = 90
ROLLING_WINDOW_ROWS = 7
UNKNOWN = "Unknown"
LAST_24_HOURS = "Last 24 hours"

COUNT_COLUMNS = (
    "total_transactions",
    "transactions_with_revenue",
    "transactions_with_null_revenue",
    "revenue_completeness_pct",
)

# Client statuses included in each ranked list.
ISSUE_GROUPS = {
    "consistent": ("ALL_TRANSACTIONS_NULL_REVENUE", "MAJORITY_NULL_REVENUE"),
    "partial": ("BELOW_THRESHOLD", "MAJORITY_NULL_REVENUE"),
}


def _count_if_or_null(condition: Column) -> Column:
    """Count the rows that match the condition, returning null rather than 0 for empty input."""
    return F.sum(F.when(condition, 1).otherwise(0))


def _completeness_aggregates() -> list[Column]:
    revenue = F.col("revenue")
    metrics = (
        F.count("*"),
        _count_if_or_null(revenue.isNotNull()),
        _count_if_or_null(revenue.isNull()),
        percentage(F.count(revenue), F.count("*")),
    )
    return [metric.alias(name) for name, metric in zip(COUNT_COLUMNS, metrics)]


def _total_revenue() -> Column:
    return F.sum(F.coalesce("revenue", F.lit(0.0))).alias("total_revenue")


def _grade_completeness(
    thresholds: Sequence[tuple[int, str | Column]], default: str
) -> Column:
    """Return the label of the first threshold that the completeness meets, or ``default``."""
    pct = F.col("revenue_completeness_pct")
    return F.coalesce(
        *(F.when(pct >= min_pct, label) for min_pct, label in thresholds),
        F.lit(default),
    )


def _days_before(as_of: datetime, timestamp: Column) -> Column:
    return F.datediff(F.to_date(timestamp_lit(as_of)), F.to_date(timestamp))


def revenue_completeness(transactions_df: DataFrame, as_of: datetime) -> DataFrame:
    """Return one row of counts, revenue statistics and validation statuses at 95 and 98 percent."""
    revenue = F.col("revenue")
    metrics_df = transactions_df.agg(
        *_completeness_aggregates(),
        _count_if_or_null(revenue == 0).alias("transactions_with_zero_revenue"),
        _count_if_or_null(revenue < 0).alias("transactions_with_negative_revenue"),
        _count_if_or_null(revenue > 0).alias("transactions_with_positive_revenue"),
        F.avg(revenue).alias("avg_revenue"),
        F.min(revenue).alias("min_revenue"),
        F.max(revenue).alias("max_revenue"),
        _total_revenue(),
    )
    standard_status = _grade_completeness(
        [(THRESHOLD_PCT, "PASS"), (FLOOR_PCT, "WARNING")], "FAIL"
    )
    strict_status = _grade_completeness(
        [(STRICT_PCT, "PASS"), (THRESHOLD_PCT, "WARNING")], "FAIL"
    )
    gap = THRESHOLD_PCT - F.col("revenue_completeness_pct")
    return metrics_df.select(
        F.to_date(timestamp_lit(as_of)).alias("check_date"),
        "*",
        standard_status.alias("validation_status_95pct"),
        strict_status.alias("validation_status_98pct"),
        gap.cast(PERCENT_TYPE).alias("gap_from_95pct_threshold"),
    )


def _diagnosis_struct(issue_type: str, severity: str, root_cause: str) -> Column:
    return F.struct(
        F.lit(issue_type).alias("revenue_issue_type"),
        F.lit(severity).alias("issue_severity"),
        F.lit(root_cause).alias("potential_root_cause"),
    )


def _last_24_hours_start(as_of: datetime) -> Column:
    """Return the start of the 24-hour lookback, truncated to the hour."""
    return F.date_trunc("hour", timestamp_lit(as_utc(as_of) - timedelta(hours=24)))


def revenue_issues(transactions_df: DataFrame, as_of: datetime) -> DataFrame:
    """Return transactions with null, zero or negative revenue, with severity, likely cause and age."""
    revenue = F.col("revenue")
    transaction_time = F.col("transaction_time")
    missing_id = _diagnosis_struct(
        "NULL_REVENUE", "HIGH", "Missing transaction_id - data extraction issue"
    )
    missing_revenue = _diagnosis_struct(
        "NULL_REVENUE", "HIGH", "Transaction captured but revenue not recorded"
    )
    zero_revenue = _diagnosis_struct(
        "ZERO_REVENUE", "MEDIUM", "Zero value transaction - possible test or refund"
    )
    negative_revenue = _diagnosis_struct(
        "NEGATIVE_REVENUE", "CRITICAL", "Negative revenue - likely refund or data error"
    )
    diagnosis = (
        F.when(revenue < 0, negative_revenue)
        .when(revenue == 0, zero_revenue)
        .when(F.col("transaction_id").isNull(), missing_id)
        .otherwise(missing_revenue)
    )
    age_days = _days_before(as_of, transaction_time)
    age_category = (
        F.when(transaction_time >= _last_24_hours_start(as_of), LAST_24_HOURS)
        .when(age_days <= 7, "Last 7 days")
        .when(age_days <= 30, "Last 30 days")
        .otherwise("Older than 30 days")
    )
    id_cols = ["row_id"] if "row_id" in transactions_df.columns else []
    return (
        transactions_df.filter(revenue.isNull() | (revenue <= 0))
        .withColumn("diagnosis", diagnosis)
        .select(
            *id_cols,
            *TRANSACTION_COLUMNS,
            "diagnosis.*",
            age_days.alias("days_since_transaction"),
            age_category.alias("transaction_age_category"),
        )
    )


def revenue_issues_by_age(
    transactions_df: DataFrame, as_of: datetime, category: str = LAST_24_HOURS
) -> DataFrame:
    """Return all revenue issues in one age category, ranked newest first."""
    if category == LAST_24_HOURS:
        # Redundant with the category filter, but can be pushed down to skip older files.
        transactions_df = transactions_df.filter(
            F.col("transaction_time") >= _last_24_hours_start(as_of)
        )
    in_category = F.col("transaction_age_category") == category
    issues_df = revenue_issues(transactions_df, as_of).filter(in_category)
    tiebreakers = (
        ["row_id"] if "row_id" in issues_df.columns else ["transaction_id", "client_id"]
    )
    return with_row_number(
        issues_df, [F.desc("transaction_time"), *map(F.asc_nulls_last, tiebreakers)]
    )


def completeness_trend(
    transactions_df: DataFrame, as_of: datetime, lookback_days: int = TREND_DAYS
) -> DataFrame:
    """Compute completeness for each day in the lookback that has transactions.

    The rolling average is the unweighted mean of the last seven such days; empty days are skipped.
    """
    transaction_time = F.col("transaction_time")
    daily_df = (
        transactions_df.filter(
            transaction_time
            >= timestamp_lit(as_utc(as_of) - timedelta(days=lookback_days))
        )
        .groupBy(F.to_date(transaction_time).alias("transaction_date"))
        .agg(*_completeness_aggregates(), _total_revenue())
    )
    rolling_window = Window.orderBy("transaction_date").rowsBetween(
        1 - ROLLING_WINDOW_ROWS, 0
    )
    return daily_df.select(
        "transaction_date",
        *COUNT_COLUMNS,
        F.avg("revenue_completeness_pct")
        .over(rolling_window)
        .alias("rolling_7day_completeness_pct"),
        "total_revenue",
        _grade_completeness([(THRESHOLD_PCT, "ACCEPTABLE")], "BELOW_THRESHOLD").alias(
            "daily_status"
        ),
    )


def recent_trend(
    transactions_df: DataFrame, as_of: datetime, lookback_days: int = 7
) -> DataFrame:
    """Return the trend for days that start within the last ``lookback_days``, ranked newest first.

    The filter is applied after the rolling average, so the average still includes earlier days.
    """
    position = (
        F.row_number().over(Window.orderBy(F.desc("transaction_date"))).cast("bigint")
    )
    return (
        completeness_trend(transactions_df, as_of, max(lookback_days, TREND_DAYS))
        .filter(
            F.col("transaction_date")
            >= timestamp_lit(as_utc(as_of) - timedelta(days=lookback_days))
        )
        .select(position.alias("position"), "*")
    )


def completeness_by_dimension(transactions_df: DataFrame) -> DataFrame:
    """Compute completeness by channel, device, hour of day and weekday in a single scan."""
    transaction_time = F.col("transaction_time")
    dimensions = {
        "CHANNEL": F.coalesce("channel", F.lit(UNKNOWN)),
        "DEVICE": F.coalesce("device", F.lit(UNKNOWN)),
        "HOUR_OF_DAY": F.hour(transaction_time).cast("string"),
        "DAY_OF_WEEK": F.date_format(transaction_time, "EEEE"),
    }
    status = _grade_completeness(
        [(STRICT_PCT, "ACCEPTABLE"), (THRESHOLD_PCT, "WARNING")], "BELOW_THRESHOLD"
    )
    return (
        transactions_df.select(
            stack_columns(dimensions, "dimension_type", "dimension_value"), "revenue"
        )
        .groupBy("dimension_type", "dimension_value")
        .agg(*_completeness_aggregates())
        .withColumn("dimension_status", status)
    )


def completeness_by_local_time(transactions_df: DataFrame) -> DataFrame:
    """Compute completeness and revenue by the date, hour and weekday of ``local_time``.

    ``shifted_transactions`` counts transactions that fall in a different bucket in UTC. The
    ``DATE`` dimension reports ``ACCEPTABLE`` where the others report ``WARNING``.
    """
    local_time = F.col("local_time")
    utc_time = F.col("transaction_time")
    formats = {"DATE": "yyyy-MM-dd", "HOUR_OF_DAY": "H", "DAY_OF_WEEK": "EEEE"}
    dimensions = {
        name: F.array(F.date_format(local_time, fmt), F.date_format(utc_time, fmt))
        for name, fmt in formats.items()
    }
    local_value = F.col("readings")[0]
    utc_value = F.col("readings")[1]
    borderline_status = F.when(
        F.col("dimension_type") == "DATE", "ACCEPTABLE"
    ).otherwise("WARNING")
    status = _grade_completeness(
        [(STRICT_PCT, "ACCEPTABLE"), (THRESHOLD_PCT, borderline_status)],
        "BELOW_THRESHOLD",
    )
    return (
        transactions_df.select(
            stack_columns(dimensions, "dimension_type", "readings"), "revenue"
        )
        .groupBy("dimension_type", local_value.alias("dimension_value"))
        .agg(
            *_completeness_aggregates(),
            _total_revenue(),
            F.count_if(local_value != utc_value).alias("shifted"),
        )
        .select(
            "dimension_type",
            "dimension_value",
            *COUNT_COLUMNS,
            status.alias("dimension_status"),
            "total_revenue",
            F.col("shifted").alias("shifted_transactions"),
        )
    )


def completeness_by_client(transactions_df: DataFrame, as_of: datetime) -> DataFrame:
    """Return totals, status and recency for clients with at least one null-revenue transaction."""
    threshold_status = _grade_completeness(
        [(THRESHOLD_PCT, "ACCEPTABLE"), (MAJORITY_PCT, "BELOW_THRESHOLD")],
        "MAJORITY_NULL_REVENUE",
    )
    all_revenue_null = F.col("transactions_with_revenue") == 0
    status = F.when(all_revenue_null, "ALL_TRANSACTIONS_NULL_REVENUE").otherwise(
        threshold_status
    )
    return (
        transactions_df.groupBy("client_id")
        .agg(
            *_completeness_aggregates(),
            _total_revenue(),
            F.avg("revenue").alias("avg_revenue"),
            F.max("transaction_time").alias("latest"),
        )
        .filter(F.col("transactions_with_null_revenue") > 0)
        .withColumns(
            {
                "client_status": status,
                "last_transaction_time": F.col("latest"),
                "days_since_last_transaction": _days_before(as_of, F.col("latest")),
            }
        )
        .drop("latest")
    )


def clients_by_status(
    transactions_df: DataFrame,
    as_of: datetime,
    consistent_statuses: Sequence[str] = ISSUE_GROUPS["consistent"],
    partial_statuses: Sequence[str] = ISSUE_GROUPS["partial"],
) -> DataFrame:
    """Return two ranked lists of clients, selected by status.

    The ``consistent`` list is ordered by null-revenue count descending, and the ``partial`` list
    by completeness ascending.
    """
    status = F.col("client_status")

    def build_entry(
        list_name: str, statuses: Sequence[str], sort_key: Column
    ) -> Column:
        entry = F.struct(
            F.lit(list_name).alias("list_name"),
            sort_key.cast("double").alias("urgency"),
        )
        return F.when(status.isin(*statuses), entry)

    entries = F.array(
        build_entry(
            "consistent", consistent_statuses, -F.col("transactions_with_null_revenue")
        ),
        build_entry("partial", partial_statuses, F.col("revenue_completeness_pct")),
    )
    output_cols = [
        "client_id",
        "total_transactions",
        "transactions_with_null_revenue",
        "revenue_completeness_pct",
        "client_status",
    ]
    clients_df = completeness_by_client(transactions_df, as_of)
    entries_df = clients_df.select(F.inline(F.array_compact(entries)), *output_cols)
    ranked_df = with_row_number(
        entries_df, ["urgency", F.asc_nulls_last("client_id")], ["list_name"]
    )
    return ranked_df.select("list_name", "position", *output_cols)
