"""Revenue data quality report: summary, trend, dimensions, clients and issues."""

from __future__ import annotations

from datetime import datetime
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.operators import completeness
from shoptrail.operators.completeness import COUNT_COLUMNS, THRESHOLD_PCT
from shoptrail.operators.skew import top_n_rows, with_row_number
from shoptrail.session import materialize

TREND_DAYS = 7
TOP_CLIENTS = 20
LATEST_ISSUES = 10

LINE_COLUMNS = (
    "section",
    "position",
    "item",
    "detail",
    "status",
    *COUNT_COLUMNS,
    "total_revenue",
    "latest_time",
)


def report_summary(transactions: DataFrame, as_of: datetime) -> DataFrame:
    """Return the overall counts, validation status and gap from the 95% threshold."""
    return completeness.revenue_completeness(transactions, as_of).select(
        F.lit("OVERALL SUMMARY").alias("section"),
        *COUNT_COLUMNS,
        "validation_status_95pct",
        "gap_from_95pct_threshold",
        "total_revenue",
    )


def dimensions_below_threshold(
    transactions: DataFrame, threshold_pct: float = THRESHOLD_PCT
) -> DataFrame:
    """Return the channels, devices, hours and weekdays below the threshold, ranked worst first."""
    pct = F.col("revenue_completeness_pct")
    below_threshold = completeness.completeness_by_dimension(transactions).filter(
        pct < threshold_pct
    )
    return with_row_number(
        below_threshold, [pct, "dimension_type", F.asc_nulls_last("dimension_value")]
    )


def top_issue_clients(
    transactions: DataFrame, as_of: datetime, limit: int = TOP_CLIENTS
) -> DataFrame:
    """Return the clients with the most null-revenue transactions."""
    order_by = [F.desc("transactions_with_null_revenue"), F.asc_nulls_last("client_id")]
    return top_n_rows(
        completeness.completeness_by_client(transactions, as_of), order_by, limit
    )


def latest_revenue_issues(
    transactions: DataFrame, as_of: datetime, limit: int = LATEST_ISSUES
) -> DataFrame:
    """Return the latest transactions with null, zero or negative revenue."""
    issues = completeness.revenue_issues(transactions, as_of)
    tiebreakers = [
        name
        for name in ("transaction_id", "client_id", "row_id")
        if name in issues.columns
    ]
    return top_n_rows(
        issues, [F.desc("transaction_time"), *map(F.asc_nulls_last, tiebreakers)], limit
    )


class RevenueReport(NamedTuple):
    """The revenue report, with one DataFrame per section."""

    summary: DataFrame
    trend: DataFrame
    dimensions: DataFrame
    clients: DataFrame
    issues: DataFrame

    def as_lines(self) -> DataFrame:
        """Union all sections into one DataFrame, filling missing columns with null."""

        def select_section(
            section: str, *columns: str, **aliases: Column | str
        ) -> DataFrame:
            exprs = {
                alias: F.col(c) if isinstance(c, str) else c
                for alias, c in aliases.items()
            }
            aliased = (column.alias(alias) for alias, column in exprs.items())
            return getattr(self, section).select(
                F.lit(section).alias("section"), *columns, *aliased
            )

        rank_and_count_columns = ("position", *COUNT_COLUMNS)
        sections = [
            select_section(
                "summary",
                *COUNT_COLUMNS,
                "total_revenue",
                position=F.lit(1),
                item="section",
                status="validation_status_95pct",
            ),
            select_section(
                "trend",
                *rank_and_count_columns,
                "total_revenue",
                item=F.col("transaction_date").cast("string"),
                status="daily_status",
            ),
            select_section(
                "dimensions",
                *rank_and_count_columns,
                item="dimension_type",
                detail="dimension_value",
                status="dimension_status",
            ),
            select_section(
                "clients",
                *rank_and_count_columns,
                item="client_id",
                status="client_status",
                latest_time="last_transaction_time",
            ),
            select_section(
                "issues",
                "position",
                item="transaction_id",
                detail="client_id",
                status="revenue_issue_type",
                latest_time="transaction_time",
            ),
        ]
        combined = reduce(
            lambda a, b: a.unionByName(b, allowMissingColumns=True), sections
        )
        return combined.select(*LINE_COLUMNS)


def revenue_report(
    transactions: DataFrame, as_of: datetime, threshold_pct: float = THRESHOLD_PCT
) -> RevenueReport:
    """Build the report, materializing the transactions once so all sections are consistent.

    ``threshold_pct`` only controls which dimensions are listed.
    """
    transactions = materialize(transactions)
    return RevenueReport(
        summary=report_summary(transactions, as_of),
        trend=completeness.recent_trend(transactions, as_of, TREND_DAYS),
        dimensions=dimensions_below_threshold(transactions, threshold_pct),
        clients=top_issue_clients(transactions, as_of),
        issues=latest_revenue_issues(transactions, as_of),
    )
