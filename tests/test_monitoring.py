from __future__ import annotations

from datetime import date, datetime

import pytest

from shoptrail.operators import load_health
from shoptrail.operators.staging import parse_staging_fields
from shoptrail.plans import monitoring, retention
from shoptrail.plans.monitoring import MonitoringStore
from shoptrail.session import materialize
from shoptrail.sources.tables import read_table
from tests.comparison import assert_tables_equal
from tests.helpers import (
    get_single_row,
    purchase,
    stopped_before_commit,
    table,
    values,
    make_raw_event,
)

RUN_TIME = datetime(2025, 4, 1, 2, 30)
DAY = "2025-03-01"


def staged(spark, rows: list[dict]):
    return parse_staging_fields(table(spark, "raw_events", rows))


def orders(with_revenue: int, without_revenue: int) -> list[dict]:
    return [
        purchase(DAY, f"T{n}", 10 if n < with_revenue else None)
        for n in range(with_revenue + without_revenue)
    ]


@pytest.fixture
def store(spark, tmp_path, awkward_dir) -> MonitoringStore:
    store = MonitoringStore(spark, tmp_path)
    store.adopt(
        *(
            read_table(spark, awkward_dir, n)
            for n in ("metric_history", "alert_history")
        )
    )
    return store


@pytest.mark.parametrize(
    "rows, status, details",
    [
        ([], "critical", ["total_events=0; tx_with_rev_ratio=100.00%; dup_tx=0"]),
        (orders(19, 1) + [make_raw_event(DAY)] * 79 + [make_raw_event("")], "ok", []),
        (
            orders(4, 1),
            "warning",
            ["bad_ts_pct=0.00%; tx_with_rev_ratio=80.00%; dup_tx=0"],
        ),
        (
            orders(6, 0) * 2 + [make_raw_event(None)] * 20,
            "warning",
            [
                "bad_ts_pct=62.50%; tx_with_rev_ratio=100.00%; dup_tx=6",
                "total_events=32; tx_with_rev_ratio=100.00%; dup_tx=6",
            ],
        ),
    ],
    ids=["empty", "at the warning limits", "at the critical limit", "six repeated ids"],
)
def test_status_and_alerts(spark, rows, status, details):
    metrics = load_health.compute_load_metrics(staged(spark, rows), RUN_TIME)
    assert values(metrics, "overall_status", "session_raw_count") == [(status, None)]
    assert values(load_health.build_alerts(metrics), "detail", by="alert_id") == details


def test_invalid_revenue_with_valid_total_counts_toward_coverage(spark):
    row = make_raw_event(
        DAY, event_name="checkout_started", event_data='{"revenue":"abc","total":5}'
    )
    metrics = get_single_row(
        load_health.compute_load_metrics(staged(spark, [row]), RUN_TIME)
    )
    assert (metrics["tx_with_revenue"], metrics["total_revenue"]) == (1, 0)


def test_session_mismatch_is_recorded_without_changing_status(spark):
    sessions = spark.createDataFrame([(1,), (2,)], "events_count long")
    metrics = get_single_row(
        load_health.compute_load_metrics(
            staged(spark, [make_raw_event(DAY)] * 4), RUN_TIME, sessions
        )
    )
    assert (metrics["session_mismatch_pct"], metrics["overall_status"]) == (0.25, "ok")


def test_interrupted_or_replayed_run_is_recorded_once(spark, store):
    metrics = store.metrics.read()
    alerts = store.alerts.read()
    with stopped_before_commit("metric_history"):
        monitoring.monitor_load(staged(spark, []), store, RUN_TIME)
    for _ in range(2):
        run = monitoring.monitor_load(staged(spark, []), store, RUN_TIME)
        assert (run.metrics.count(), run.alerts.count(), run.notification_due) == (
            1,
            1,
            True,
        )
    assert_tables_equal(store.metrics.read().filter("is_adopted"), metrics)
    assert_tables_equal(store.alerts.read().filter("is_adopted"), alerts)

    healthy_df = staged(spark, [make_raw_event(DAY)])
    assert monitoring.monitor_load(
        healthy_df, store, RUN_TIME.replace(minute=35)
    ).notification_due
    assert not monitoring.monitor_load(
        healthy_df, store, RUN_TIME.replace(minute=36)
    ).notification_due


def test_daily_job_backfills_missing_days(spark, store):
    days = [date(2025, 5, day) for day in (1, 3, 3, 4)]
    raw = table(spark, "raw_events", [purchase(DAY, delivery_date=day) for day in days])
    assert monitoring.daily_load_and_monitor(raw, store, days[0], days[0]).count() == 1
    with stopped_before_commit("metric_history"):
        monitoring.daily_load_and_monitor(raw, store)
    for _ in range(2):
        runs = monitoring.daily_load_and_monitor(raw, store)
        result_columns = ("overall_status", "alerts_raised", "notification_due")
        assert values(runs, *result_columns, by="run_date") == [
            ("ok", 0, False),
            ("critical", 1, True),
            ("warning", 1, False),
            ("ok", 0, False),
        ]
    assert store.staged.read().count() == 4
    alert_ids = values(store.alerts.read(), "alert_id")
    assert len(alert_ids) == len(set(alert_ids))


def test_purge_keeps_unexpired_rows_and_recovers_from_interruption(
    spark, store, awkward_dir
):
    raw = read_table(spark, awkward_dir, "raw_events")
    store.staged.replace(raw)
    alerts = materialize(store.alerts.read())
    original_files = set(store.staged.read().inputFiles())
    purge_kwargs = {"today": date(2025, 4, 1), "event_days": 16, "alert_days": 14}
    with stopped_before_commit("alert_history"):
        retention.purge_expired_rows(store, **purge_kwargs)
    retention.purge_expired_rows(store, **purge_kwargs)

    assert_tables_equal(
        store.staged.read(), raw.filter("delivery_date >= '2025-03-16'")
    )
    retained_alerts = alerts.filter("run_time IS NULL OR run_time >= '2025-03-18'")
    assert_tables_equal(store.alerts.read(), retained_alerts)
    assert set(store.staged.read().inputFiles()) < original_files
    assert values(
        retention.purge_expired_rows(store, **purge_kwargs), "rows_removed"
    ) == [0, 0]
    for stored_table in (store.staged, store.alerts):
        assert (
            spark.read.parquet(f"{stored_table.path}/data").count()
            == stored_table.read().count()
        )


def test_purge_reports_rows_from_previous_run_as_only_detached(spark, tmp_path):
    MonitoringStore(spark, tmp_path).staged.replace(
        table(spark, "raw_events", [make_raw_event(DAY)] * 3)
    )
    result = retention.purge_expired_rows(
        MonitoringStore(spark, tmp_path), date(2026, 1, 1)
    )
    assert values(result, "rows_removed", "rows_kept", "rows_only_detached") == [
        (3, 0, 3)
    ]
