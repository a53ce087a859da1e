from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest

from shoptrail.operators import completeness, revenue_alerts
from shoptrail.plans.revenue_report import revenue_report
from tests.helpers import get_single_row, table, parse_utc, values

NOW = datetime(2025, 4, 1, 12, 59)


def orders(
    with_revenue: int, without_revenue: int, time: str = "2025-04-01", **extra_fields
) -> list[dict]:
    revenues = [1.0] * with_revenue + [None] * without_revenue
    return [
        {"revenue": revenue, "transaction_time": parse_utc(time), **extra_fields}
        for revenue in revenues
    ]


def make_transaction_feed(spark, rows: list[dict]):
    return table(spark, "transaction_feed", rows)


def test_completeness_is_rounded_before_threshold_check(spark):
    row = get_single_row(
        completeness.revenue_completeness(
            make_transaction_feed(spark, orders(18_999, 1001)), NOW
        )
    )
    assert row["revenue_completeness_pct"] == Decimal("95.00")
    assert (row["validation_status_95pct"], row["validation_status_98pct"]) == (
        "PASS",
        "WARNING",
    )


def test_empty_feed_fails_validation_without_alerting(spark):
    row = get_single_row(
        completeness.revenue_completeness(make_transaction_feed(spark, []), NOW)
    )
    assert (row["validation_status_95pct"], row["transactions_with_revenue"]) == (
        "FAIL",
        None,
    )
    alert = get_single_row(
        revenue_alerts.completeness_alert(make_transaction_feed(spark, []), NOW)
    )
    assert alert["alert_severity"] == "INFO"
    assert (
        alert["alert_message"]
        == "Revenue completeness is % - Above threshold of 95.00%"
    )


def test_breach_alert_reports_gap_from_threshold(spark):
    rows = orders(183, 17, "2025-03-30 12:59") + orders(0, 50, "2025-03-30 12:58")
    alert = get_single_row(
        revenue_alerts.completeness_alert(
            make_transaction_feed(spark, rows), NOW, 97.5, 48
        )
    )
    assert (alert["alert_severity"], alert["gap_from_threshold"]) == (
        "CRITICAL",
        Decimal(6),
    )
    assert (
        alert["alert_message"] == "Revenue completeness is 91.50% (threshold: 97.50%)"
    )
    with pytest.raises(ValueError, match="threshold_pct"):
        revenue_alerts.completeness_alert(make_transaction_feed(spark, rows), NOW, 950)


def test_last_day_bucket_uses_hour_boundaries(spark):
    feed = make_transaction_feed(
        spark, orders(0, 1, "2025-03-31 12:00") + orders(0, 1, "2025-03-31 11:59")
    )
    assert values(completeness.revenue_issues_by_age(feed, NOW), "row_id") == [0]
    assert values(
        completeness.revenue_issues_by_age(feed, NOW, "Last 7 days"), "row_id"
    ) == [1]


def test_rolling_mean_is_unweighted_and_skips_empty_days(spark):
    feed = make_transaction_feed(
        spark, orders(1, 0, "2025-03-01") + orders(0, 9, "2025-03-20")
    )
    trend = completeness.completeness_trend(feed, NOW)
    assert values(trend, "rolling_7day_completeness_pct", by="transaction_date") == [
        100,
        50,
    ]


def test_client_statuses(spark):
    order_counts = {
        "a": (19, 1),
        "b": (1, 1),
        "c": (1, 2),
        "d": (0, 1),
        "unlisted": (3, 0),
    }
    rows = [
        row
        for client, counts in order_counts.items()
        for row in orders(*counts, client_id=client)
    ]
    clients = completeness.completeness_by_client(
        make_transaction_feed(spark, rows), NOW
    )
    assert values(clients, "client_status", by="client_id") == [
        "ACCEPTABLE",
        "BELOW_THRESHOLD",
        "MAJORITY_NULL_REVENUE",
        "ALL_TRANSACTIONS_NULL_REVENUE",
    ]


def test_report_threshold_only_filters_dimensions(spark):
    feed = make_transaction_feed(
        spark, orders(9, 1, channel="ads") + orders(3, 2, channel="sms")
    )
    report = revenue_report(feed, NOW, threshold_pct=70)
    assert values(report.dimensions, "position", "dimension_value") == [(1, "sms")]
    summary = get_single_row(report.summary)
    assert (
        summary["validation_status_95pct"],
        summary["gap_from_95pct_threshold"],
    ) == ("FAIL", 15)
    assert values(report.issues, "channel", by="position") == ["ads", "sms", "sms"]
