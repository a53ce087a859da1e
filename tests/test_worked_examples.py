"""Test named queries on small synthetic edge cases against hand-computed results."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from shoptrail.queries.catalog import named_queries
from tests import made_up_shop
from tests.helpers import purchase, parse_utc, values, make_raw_event


@pytest.fixture
def run(spark, tmp_path):
    """Run a named query against tables containing only the given rows."""
    return lambda query_name, **tables: named_queries()[query_name](
        spark, made_up_shop.write(tmp_path, tables)
    )


def columns(**column_values: list) -> list[dict]:
    return with_row_ids(
        *(
            dict(zip(column_values, row))
            for row in zip(*column_values.values(), strict=True)
        )
    )


def with_row_ids(*rows: dict) -> list[dict]:
    return [
        {"row_id": n, "delivery_date": march_date(2), **row}
        for n, row in enumerate(rows)
    ]


def march_date(day: int) -> date:
    return date(2025, 3, day)


def collect_sorted_rows(df) -> list[tuple]:
    return values(df, "*", by=df.columns)


def make_transactions(
    client_id: str | None,
    null_revenue_count: int,
    with_revenue_count: int = 0,
    **extra_fields,
) -> list[dict]:
    amounts = [None] * null_revenue_count + [1.0] * with_revenue_count
    return [
        {"client_id": client_id, "revenue": amount, **extra_fields}
        for amount in amounts
    ]


def test_rejected_csv_lines(run):
    line_texts = ["a,b", "1,2", "", "1", '"1,2', "1,2,3", "2", '"cut header', "1,2"]
    lines = columns(
        file_name=["x"] * 7 + ["y"] * 2, line_no=range(1, 10), line_text=line_texts
    )
    assert collect_sorted_rows(run("rejected_csv_lines", csv_lines=lines)) == [
        ("x", "broken_quoting", 1, 5),
        ("x", "too_few_fields", 2, 4),
        ("x", "too_many_fields", 1, 6),
        ("y", "broken_header", 1, 9),
    ]


def test_identity_nulls(run):
    events = columns(user_id=["u", "", None, " "], client_id=[None, "c", "", ""])
    assert collect_sorted_rows(run("identity_nulls", flat_events=events)) == [(2, 3, 1)]


def test_numeric_type_issues(run):
    events = columns(value=[" 12.50 ", "+3", "1.5e2", "", None, " ", "NaN", "1,299.00"])
    issues_df = run("numeric_type_issues", flat_events=events).drop("message")
    assert collect_sorted_rows(issues_df) == [("value_parse_error", 3, 5, " ")]


def test_product_reference_issues(run):
    events = columns(
        event_name=["PURCHASE", "add_to_cart", "add_to_cart", "purchase ", "view"],
        product_id=["", "p1", "P1", None, "gone"],
    )
    catalog = [{"product_id": "P1"}]
    issues_df = run(
        "product_reference_issues", flat_events=events, product_catalog=catalog
    )
    assert collect_sorted_rows(issues_df) == [
        (0, "PURCHASE", None, "missing_product"),
        (1, "add_to_cart", "p1", "unknown_product"),
    ]


def test_duplicate_event_ids(run):
    events = columns(
        event_id=["a", "b", "a", "b", "A", "", ""],
        event_properties=[None, "{}", "", "{ }", None, None, None],
    )
    duplicates_df = run("duplicate_event_ids", flat_events=events)
    assert collect_sorted_rows(duplicates_df) == [
        ("a", 2, 0, 2, 1, False),
        ("b", 2, 1, 3, 2, True),
    ]


def test_timestamp_range_and_order(run):
    start = "2025-02-15"
    before_start = "2025-02-14 23:59:59"
    now = "2025-04-01 02:30:00"
    events = columns(
        client_id=["c", "c", "c", "c", "", "", ""],
        event_timestamp=[
            start,
            start,
            "junk",
            before_start,
            now,
            f"{now}.000001",
            start,
        ],
    )
    assert collect_sorted_rows(
        run("timestamp_range_and_order", flat_events=events)
    ) == [
        (3, parse_utc(before_start), parse_utc(start), True, False, True),
        (5, parse_utc(f"{now}.000001"), None, False, True, False),
    ]


def test_currency_inconsistencies(run):
    events = columns(
        transaction_id=["same", "same", "mixed", "mixed", "odd", "odd", ""],
        currency=["usd", " USD ", "usd", "EUR", " ", "EURO", None],
    )
    assert collect_sorted_rows(run("currency_inconsistencies", flat_events=events)) == [
        ("mixed", 2, "EUR,USD", True, 0, 0),
        ("odd", 2, "", False, 1, 1),
    ]


def test_distribution_drift(run):
    events = columns(
        event_timestamp=["2025-03-01", "2025-03-07 23:59:59", *["2025-03-08"] * 4],
        event_name=["a", "b", "a", "a", "a", "new"],
        currency=[None, None, "", "", "", ""],
    )
    assert collect_sorted_rows(run("distribution_drift", flat_events=events)) == [
        ("currency", march_date(8), 4, 0.0, 0),
        ("event_name", march_date(8), 4, 0.5, 1),
    ]


def test_timezone_anomalies(run):
    timestamp_suffixes = [
        "01T10:00:00Z",
        "01T10:00:00-0000",
        "02T01:00:00+0530",
        "01",
        "01",
    ]
    events = columns(
        event_timestamp=[f"2025-03-{suffix}" for suffix in timestamp_suffixes]
    )
    assert collect_sorted_rows(run("timezone_anomalies", flat_events=events)) == [
        (march_date(1), "+00:00", 2, 0.4, 0, False),
        (march_date(1), "+05:30", 1, 0.2, 1, True),
        (march_date(1), "none", 2, 0.4, 0, True),
    ]


def test_value_outliers(run):
    amounts = ["3", "10", "11", "12", "13", "14", "19", "21"]
    events = columns(
        event_name=["purchase"] * 8, value=amounts, currency=["usd", " USD"] * 4
    )
    assert collect_sorted_rows(run("value_outliers", flat_events=events)) == [
        (0, "USD", 3, 10, 14, "low"),
        (7, "USD", 21, 10, 14, "high"),
    ]


def test_attribution_touch_trace(run):
    lookback_start = "2025-03-01 12:00:00.5"
    purchase_ts = "2025-03-08 12:00:00.5"
    touches = [
        make_raw_event("2025-03-01 12:00:00.4", channel="too old"),
        *[make_raw_event(lookback_start, channel="")] * 2,
    ]
    events = with_row_ids(
        *touches, purchase(purchase_ts), purchase(purchase_ts, "U", client=None)
    )
    assert collect_sorted_rows(run("attribution_touch_trace", raw_events=events)) == [
        ("T", "c", parse_utc(purchase_ts), 3, 2, parse_utc(lookback_start), 604_800),
        ("U", None, parse_utc(purchase_ts), 0, 0, None, None),
    ]


def test_session_conversion_by_channel(run):
    orders = [
        purchase("2025-03-02 00:10:00", revenue=amount) for amount in (10, -4, None)
    ]
    events = with_row_ids(
        make_raw_event("2025-03-01 23:50:00"),
        *orders,
        make_raw_event("2025-03-01", "x"),
        make_raw_event(None),
    )
    assert collect_sorted_rows(
        run("session_conversion_by_channel", raw_events=events)
    ) == [
        (None, "direct", "desktop", 1, 1, 0, 0.0, 0.0, None),
        (march_date(1), "direct", "desktop", 2, 1, 1, 0.5, 6.0, 600.0),
    ]


def test_recent_completeness_trend(run):
    timestamps = [
        parse_utc(ts) for ts in ("2025-03-02 23:59:59", "2025-03-03", "2025-04-05")
    ]
    feed = columns(transaction_time=timestamps, revenue=[None, 5.0, None])
    assert collect_sorted_rows(
        run("recent_completeness_trend", transaction_feed=feed)
    ) == [
        (1, date(2025, 4, 5), 1, 0, 1, 0, Decimal("33.333333"), 0.0, "BELOW_THRESHOLD"),
        (2, march_date(3), 1, 1, 0, 100, 50, 5.0, "ACCEPTABLE"),
    ]


def test_top_issue_clients(run):
    feed = [
        *make_transactions("worst", 2),
        *make_transactions(None, 1),
        *make_transactions("fine", 0, 9),
    ]
    feed += [
        row for number in range(20) for row in make_transactions(f"c{number:02d}", 1)
    ]
    top_clients = values(
        run("top_issue_clients", transaction_feed=feed), "client_id", by="position"
    )
    assert top_clients == ["worst", *(f"c{number:02d}" for number in range(19))]


def test_rank_clients_by_status(run):
    feed = [
        *make_transactions(None, 2),
        *make_transactions("most", 2, 1),
        *make_transactions("half", 1, 1),
        *make_transactions("edge", 1, 19),
    ]
    assert collect_sorted_rows(run("clients_by_status", transaction_feed=feed)) == [
        ("consistent", 1, "most", 3, 2, Decimal("33.33"), "MAJORITY_NULL_REVENUE"),
        ("consistent", 2, None, 2, 2, 0, "ALL_TRANSACTIONS_NULL_REVENUE"),
        ("partial", 1, "most", 3, 2, Decimal("33.33"), "MAJORITY_NULL_REVENUE"),
        ("partial", 2, "half", 2, 1, 50, "BELOW_THRESHOLD"),
    ]


def test_alerts_revised_by_late_rows(run):
    def make_timestamps(*times: str) -> list[datetime]:
        return [parse_utc(f"2025-03-01 {time}") for time in times]

    feed = columns(
        transaction_time=make_timestamps("10:00", "10:59", "12:00", "14:00"),
        received_at=make_timestamps("11:00", "11:00:01", "20:00", "14:00"),
        revenue=[1.0, None, None, None],
    )
    assert collect_sorted_rows(
        run("alerts_revised_by_late_rows", transaction_feed=feed)
    ) == [
        (*make_timestamps("10:00"), 1, 2, 100, 50, "INFO", "CRITICAL"),
        (*make_timestamps("12:00"), 0, 1, None, 0, "INFO", "CRITICAL"),
    ]


def test_reconcile_revenue_definitions(run):
    events = columns(
        event_name=["checkout_started", "purchase_refunded", "transaction", None],
        event_data=['{"total":7}', '{"revenue":-2}', '{"revenue":3}', None],
    )
    assert collect_sorted_rows(
        run("reconcile_revenue_definitions", raw_events=events)
    ) == [
        (None, 1, False, False, False, 0, 0),
        ("checkout_started", 1, False, False, True, 0, 7),
        ("purchase_refunded", 1, False, True, True, -2, -2),
        ("transaction", 1, True, False, False, 0, 3),
    ]


def test_duplicate_event_revenue_impact(run):
    purchase_event = purchase("2025-03-01")
    events = with_row_ids(
        purchase_event,
        {**purchase_event, "delivery_date": march_date(9)},
        {**purchase_event, "referrer": ""},
        *[purchase(None, "unpaid", None)] * 2,
        purchase("2025-03-01", "single"),
    )
    assert collect_sorted_rows(
        run("repeated_event_revenue_impact", raw_events=events)
    ) == [
        ("T", "c", 3, 2, 30, 20),
        ("unpaid", "c", 2, 1, None, None),
    ]


def test_null_revenue_causes(run):
    payloads = [
        "",
        "{",
        "[1]",
        '{"revenue":null,"total":4}',
        '{"revenue":"x","total":4}',
    ]
    events = columns(
        event_name=["purchase"] * 6, event_data=[*payloads, '{"revenue":0}']
    )
    causes_df = run("null_revenue_causes", raw_events=events).drop(
        "delivery_date", "device_category"
    )
    assert collect_sorted_rows(causes_df) == [
        ("malformed_payload", 1, 0, 0),
        ("no_payload", 1, 0, 0),
        ("no_revenue_member", 1, 1, 4),
        ("not_a_number", 1, 0, 0),
        ("not_an_object", 1, 0, 0),
    ]


def test_duplicate_ids_across_deliveries(run):
    events = columns(
        event_data=[
            '{"order_id":7}',
            '{"transaction_id":"7"}',
            *['{"orderId":"x"}'] * 2,
            "",
            "",
        ],
        client_id=["a", "b", None, None, "a", "a"],
        delivery_date=[march_date(day) for day in (1, 3, 2, 2, 2, 2)],
    )
    assert collect_sorted_rows(
        run("duplicate_ids_across_deliveries", raw_events=events)
    ) == [
        ("7", 2, 2, 2, march_date(1), march_date(3), False),
        ("x", 2, 1, 0, march_date(2), march_date(2), True),
    ]


def test_delivery_volume_vs_history(run):
    events = columns(
        delivery_date=[march_date(day) for day in (1, 2, 3, 4, 5, 6, 7, 9, 9)]
    )
    daily_rows = collect_sorted_rows(
        run("delivery_volume_vs_history", raw_events=events)
    )
    assert [daily_rows[0], *daily_rows[6:]] == [
        (march_date(1), 1, 0, None, None, "no_history"),
        (march_date(7), 1, 6, 1, 0, "no_history"),
        (march_date(8), 0, 7, 1, 0, "drop"),
        (march_date(9), 2, 8, 0.875, pytest.approx(0.125**0.5), "surge"),
    ]


def test_late_arrival_profile(run):
    on_time_events = [
        make_raw_event("2025-03-02T01:00:00+02:00"),
        purchase("2025-03-01", client=None),
    ]
    events = with_row_ids(
        *on_time_events, make_raw_event("2025-03-03"), make_raw_event("junk")
    )
    assert collect_sorted_rows(run("late_arrival_profile", raw_events=events)) == [
        (march_date(2), None, 1, 1, 0, 0.25),
        (march_date(2), -1, 1, 1, 0, 0.25),
        (march_date(2), 1, 2, 1, 1, 0.5),
    ]


def test_payload_key_profile(run):
    events = columns(
        event_data=[
            '{"a":1,"B":{"c":2}}',
            '{"a":"1"}',
            '{"\\u0061":2.5,"n":null}',
            '[{"a":1}]',
        ],
        delivery_date=[march_date(day) for day in (1, 2, 3, 4)],
    )
    assert collect_sorted_rows(run("payload_key_profile", raw_events=events)) == [
        (None, "B", "object", 1, march_date(1), march_date(1)),
        (None, "a", "number", 2, march_date(1), march_date(3)),
        (None, "a", "string", 1, march_date(2), march_date(2)),
        (None, "n", "null", 1, march_date(3), march_date(3)),
    ]


def test_latest_metric_runs(run):
    latest_run_time = datetime(2025, 3, 1)
    run_times = [latest_run_time] * 3 + [
        latest_run_time - timedelta(hours=hours) for hours in range(1, 50)
    ]
    history = columns(run_time=run_times, total_events=[None, 200, 100, *range(1, 50)])
    latest_df = run("latest_metric_runs", metric_history=history)
    assert values(latest_df, "total_events", by="position") == [
        100,
        200,
        None,
        *range(1, 48),
    ]


def test_latest_alerts(run):
    run_times = [datetime(2025, 3, 2), datetime(2025, 3, 2), datetime(2025, 3, 1), None]
    latest_df = run(
        "latest_alerts",
        alert_history=columns(alert_id=[1, 2, 3, 4], run_time=run_times),
    )
    assert values(latest_df, "position", "alert_id", by="position") == [
        (1, 2),
        (2, 1),
        (3, 3),
        (4, 4),
    ]


def test_metric_history_zscores(run):
    days = [1, 2, 2, 2, 10, 10, 10, 29, 30, 30]
    history = columns(
        run_date=[march_date(day) for day in days],
        run_time=[datetime(2025, 3, day) for day in days],
        total_events=[999, 8, 8, 8, 12, 12, 12, 10, 16, 17],
    )
    zscores_df = run("metric_history_zscores", metric_history=history).filter(
        "metric = 'total_events'"
    )
    assert [row[2:] for row in collect_sorted_rows(zscores_df)[-2:]] == [
        (16, 7, 10, 2, 3.0, False),
        (17, 7, 10, 2, 3.5, True),
    ]


def test_local_time_completeness(run):
    same_instant = ["2025-03-03T06:30:00+05:30", "2025-03-02T20:00:00-05:00"]
    events = with_row_ids(*map(purchase, same_instant), purchase(None, "U", None))
    rows = collect_sorted_rows(run("local_time_completeness", raw_events=events))
    assert rows[0] == ("DATE", None, 1, 0, 1, 0, "BELOW_THRESHOLD", 0, 0)
    assert rows[1::2] == [
        (*dimension, 1, 1, 0, 100, "ACCEPTABLE", 20, 1)
        for dimension in [
            ("DATE", "2025-03-02"),
            ("DAY_OF_WEEK", "Sunday"),
            ("HOUR_OF_DAY", "20"),
        ]
    ]


def test_build_visitor_profiles(run):
    first_seen = "2025-03-01"
    first_purchase = "2025-03-03"
    last_seen = "2025-03-20"
    events = with_row_ids(
        *[make_raw_event(None)] * 2,
        make_raw_event(first_seen, channel="ads"),
        purchase(first_purchase),
        purchase(last_seen, "U", None),
        purchase(None, client=None),
    )
    assert collect_sorted_rows(run("build_visitor_profiles", raw_events=events)) == [
        (None, 1, 1, None, None, 1, 10, None, None, None, None),
        (
            "c",
            5,
            5,
            parse_utc(first_seen),
            parse_utc(last_seen),
            2,
            10,
            parse_utc(first_purchase),
            "ads",
            "direct",
            2,
        ),
    ]


def test_long_integer_ids_do_not_lose_precision(run):
    first_id, second_id = "1" * 40, "1" * 39 + "2"
    payloads = [
        f'{{"note": "a\\":-0,", "transaction_id": {n} }}'
        for n in (first_id, second_id, "-0")
    ]
    events = columns(
        event_name=["purchase"] * 4, event_data=[*payloads, '{"transaction_id":":-0}"}']
    )
    transactions_df = run("build_transactions", raw_events=events)
    assert values(transactions_df, "transaction_id", by="transaction_id") == [
        "-0",
        first_id,
        second_id,
        ":-0}",
    ]


def test_volume_by_period_fills_multi_year_gap(run):
    events = columns(event_timestamp=["2021-01-01", "2023-01-01"])
    hourly_rows = values(run("volume_by_period", flat_events=events), "*")
    assert (
        len(hourly_rows) == len({hour for hour, *_ in hourly_rows}) == 2 * 365 * 24 + 1
    )
    assert sorted(row[0] for row in hourly_rows if row[1]) == [
        parse_utc("2021-01-01"),
        parse_utc("2023-01-01"),
    ]
