"""Test that streaming results match batch results across micro-batch boundaries and restarts."""

from __future__ import annotations

from datetime import date, timedelta
from decimal import Decimal
from functools import partial

import pytest
from pyspark.sql import functions as F

from shoptrail.operators import duplicates, revenue_alerts, row_checks
from shoptrail.operators.attribution import with_click_channels
from shoptrail.operators.enrichment import enrich_events
from shoptrail.operators.sessions import build_sessions
from shoptrail.operators.transactions import purchase_events
from shoptrail.plans.monitoring import MonitoringStore
from shoptrail.session import materialize, run_concurrently, get_shared_dir
from shoptrail.sources import filesystem
from shoptrail.sources.tables import read_table
from shoptrail.streaming import (
    attribution,
    audit,
    completeness,
    deliveries,
    events,
    sessions,
)
from shoptrail.streaming.runner import arriving_files, start_foreach_batch
from tests.comparison import assert_tables_equal
from tests.helpers import (
    recorded_scans,
    settings,
    stopped_before_commit,
    table,
    parse_utc,
    values,
    make_raw_event,
    write_files,
)
from tests.made_up_shop import CSV_HEADER


@pytest.fixture
def target(tmp_path) -> str:
    return str(tmp_path / "target")


@pytest.fixture
def replay(spark, awkward_dir, tmp_path, target):
    """Stream a table in three batches, failing the second once before the given table commits."""

    def replay_table(table_name: str, start_query, failing_table: str):
        source_df = read_table(spark, awkward_dir, table_name)
        input_dir = str(tmp_path / "inbox")

        def append_and_process(*predicates: str) -> None:
            for predicate in predicates:
                source_df.filter(predicate).write.parquet(input_dir, mode="append")
            stream_df = arriving_files(
                spark, input_dir, source_df.schema, files_per_batch=1
            )
            start_query(stream_df, target).awaitTermination()

        append_and_process("row_id < 0")
        with stopped_before_commit(failing_table):
            append_and_process("row_id BETWEEN 0 AND 2000000")
        append_and_process("row_id > 2000000")
        return source_df

    return replay_table


def test_enrichment_matches_batch(spark, replay, target):
    raw_df = replay("raw_events", events.start_enrichment, "events")
    expected_df = enrich_events(raw_df).withColumn("event_date", F.to_date("event_ts"))
    assert_tables_equal(events.event_table(spark, target).read(), expected_df)


def test_deduplication_matches_batch(spark, replay, target):
    source_df = replay("flat_events", events.start_dropping_repeats, "events")
    normalized_df = row_checks.nullify_empty_strings(source_df)
    expected_df = duplicates.deduplicate_events(normalized_df).union(
        normalized_df.filter("event_id IS NULL")
    )
    assert_tables_equal(events.event_table(spark, target).read(), expected_df)


def test_sessions_match_batch(spark, replay, target):
    raw_df = replay("raw_events", sessions.start_sessions, "sessions")
    actual_df = sessions.session_table(spark, target).read()
    expected_df = build_sessions(enrich_events(raw_df)).dropna(subset="session_start")
    assert_tables_equal(actual_df, expected_df.select(actual_df.columns))


def test_attribution_matches_batch(spark, replay, target):
    enriched_df = enrich_events(
        replay("raw_events", attribution.start_attribution, "credits")
    )
    purchases_df = purchase_events(enriched_df).dropna(subset=["client_id", "event_ts"])
    purchases_df = purchases_df.select(*attribution.PURCHASE_COLUMNS)
    expected_df = with_click_channels(purchases_df, enriched_df, time="event_ts")
    assert_tables_equal(
        attribution.attribution_table(spark, target).read(), expected_df
    )


@pytest.mark.parametrize("stopped_at", ["daily_counts", "quarantine"])
def test_audit_matches_batch(spark, replay, target, stopped_at):
    checked_df = row_checks.with_row_checks(
        replay("flat_events", audit.start_audit, stopped_at)
    )
    assert_tables_equal(
        audit.defect_count_table(spark, target).read(),
        audit.count_daily_defects(checked_df),
    )
    quarantine_df = audit.quarantine_table(spark, target).read()
    assert_tables_equal(
        quarantine_df,
        checked_df.filter("fails_row_check").select(quarantine_df.columns),
    )


@pytest.mark.parametrize("window_hours", [1, 24])
def test_completeness_alerts_match_batch(spark, replay, target, window_hours):
    start_query = partial(
        completeness.start_completeness_alerts, window_hours=window_hours
    )
    feed_df = replay("transaction_feed", start_query, "alerts")
    expected_df = revenue_alerts.windowed_completeness_alerts(feed_df, window_hours)
    assert_tables_equal(completeness.alert_table(spark, target).read(), expected_df)


@pytest.fixture
def deliver(spark, tmp_path, target):
    """Stream the given rows as an additional micro-batch."""

    def run_batch(table_name: str, start_query, rows: list[dict]) -> None:
        batch_df = table(spark, table_name, rows)
        input_dir = str(tmp_path / "inbox")
        batch_df.write.parquet(input_dir, mode="append")
        start_query(
            arriving_files(spark, input_dir, batch_df.schema), target
        ).awaitTermination()

    return run_batch


def make_transaction(timestamp: str | None, revenue: float | None) -> dict:
    return {"transaction_time": timestamp and parse_utc(timestamp), "revenue": revenue}


def test_late_transaction_raises_hourly_completeness_to_exact_threshold(
    spark, deliver, target
):
    start_query = completeness.start_completeness_alerts
    ten_am = "2025-03-01 10:00"
    eleven_am = "2025-03-01 11:00"
    initial_rows = [
        *[make_transaction(ten_am, 0.0)] * 18,
        make_transaction(ten_am, None),
        make_transaction(eleven_am, None),
        make_transaction(None, None),
    ]
    deliver(
        "transaction_feed",
        start_query,
        [*initial_rows, *[make_transaction(eleven_am, -1.0)] * 2],
    )
    deliver(
        "transaction_feed",
        start_query,
        [make_transaction("2025-03-01 10:59:59.999999", 5.0)],
    )
    alerts_df = (
        completeness.alert_table(spark, target).read().drop("window_end", "alert_type")
    )
    assert values(alerts_df, "*", by="window_start") == [
        (parse_utc(ten_am), 20, 19, 1, 95, "INFO", None),
        (parse_utc(eleven_am), 3, 2, 1, Decimal("66.67"), "CRITICAL", Decimal("28.33")),
    ]


def test_transactions_almost_a_day_apart_share_one_sliding_window(
    spark, deliver, target
):
    start_query = partial(completeness.start_completeness_alerts, window_hours=24)
    deliver(
        "transaction_feed", start_query, [make_transaction("2025-03-01 00:00", None)]
    )
    deliver(
        "transaction_feed", start_query, [make_transaction("2025-03-01 23:59", 5.0)]
    )
    alerts_df = completeness.alert_table(spark, target).read()
    assert values(alerts_df, "current_completeness_pct", by="window_start") == (
        [0] * 23 + [50] + [100] * 23
    )
    assert min(values(alerts_df, "window_start")) == parse_utc("2025-02-28 01:00")


def test_row_with_multiple_defects_counts_as_one_failure(spark, deliver, target):
    valid_row = {
        "event_timestamp": "2025-03-02T01:00:00+02:00",
        "value": "1",
        "user_id": "u",
    }
    invalid_row = {
        "event_timestamp": "junk",
        "event_properties": "{",
        "value": "-1",
        "client_id": "c",
    }
    deliver("flat_events", audit.start_audit, [valid_row, invalid_row, {"value": "1"}])
    deliver(
        "flat_events",
        audit.start_audit,
        [{**valid_row, "value": "0"}, {**valid_row, "value": ""}],
    )
    assert values(
        audit.defect_count_table(spark, target).read(), "*", by="event_date"
    ) == [
        (None, 2, 1, 1, 0, 0, 1, 2, 1, 1),
        (date(2025, 3, 1), 3, 0, 0, 1, 1, 0, 0, 3, 2),
    ]


def test_new_event_extends_multi_day_session(spark, deliver, target):
    timestamps = [
        parse_utc("2025-03-01") + timedelta(minutes=20 * step) for step in range(300)
    ]
    for batch_timestamps in (timestamps[:-1], timestamps[-1:]):
        deliver(
            "raw_events",
            sessions.start_sessions,
            [make_raw_event(ts.isoformat()) for ts in batch_timestamps],
        )
    assert values(sessions.session_table(spark, target).read(), "events_count") == [300]


def test_intermediate_dirs_are_cleaned_up_after_each_batch(spark, tmp_path, target):
    source_df = spark.range(10, numPartitions=10)
    input_dir = str(tmp_path / "inbox")
    new_dir_counts = []
    source_df.write.parquet(input_dir)
    list_dirs = partial(
        filesystem.list_names, spark, f"{get_shared_dir(spark)}/shoptrail"
    )
    initial_dirs = list_dirs()

    def process_batch(batch_df, _) -> None:
        run_concurrently(spark, lambda: materialize(batch_df))
        new_dir_counts.append(len(list_dirs()) - len(initial_dirs))

    stream_df = arriving_files(spark, input_dir, source_df.schema, files_per_batch=1)
    start_foreach_batch(stream_df, target, process_batch).awaitTermination()
    assert new_dir_counts == [1] * 10 and list_dirs() == initial_dirs


def test_delivery_monitor_accounts_for_every_csv_line(
    spark, shop_dir, tmp_path, target
):
    csv_lines_df = read_table(spark, shop_dir, "csv_lines")
    largest_file = values(
        csv_lines_df.groupBy("file_name").count(),
        "file_name",
        by=["count", "file_name"],
    )[-1]
    source_lines = values(
        csv_lines_df.filter(F.col("file_name") == largest_file),
        "line_text",
        by="line_no",
    )
    # The truncated line is synthetic test data.
    truncated_line = 'c,,,2025-03-01,view,"{""a'
    valid_line = "c,,,2025-03-01,view,,"
    synthetic_lines = [
        CSV_HEADER,
        truncated_line,
        *[valid_line] * 100,
        'c,,,2025-03-01,purchase,"{\n""total"":\n5}",',
    ]
    files = {
        "2025-03-01.csv": "\n".join(source_lines),
        "2025-03-02.csv": "\n".join(synthetic_lines),
    }
    stream_df = deliveries.arriving_deliveries(
        spark, write_files(tmp_path / "inbox", files)
    )
    deliveries.start_delivery_monitor(stream_df, target).awaitTermination()
    runs_df = MonitoringStore(spark, target).run_log()
    first_run, second_run = values(
        runs_df, "total_events", "bad_timestamps", "total_revenue", by="run_date"
    )
    assert first_run[0] == sum(line not in ("", "\r") for line in source_lines[1:])
    assert second_run == (102, 1, 5)


def test_multi_split_files_are_scanned_once_and_only_headers_are_dropped(
    spark, tmp_path, target
):
    # The duplicate orders, empty fields and truncated header are synthetic test data.
    order_line = 'c,,,2025-03-01,purchase,"{""order_id"":7,""total"":1}",'
    files = {
        "2025-03-01.csv": "\n".join([CSV_HEADER, *[order_line] * 60, "", ",,,,,,"]),
        "2025-03-02.csv": CSV_HEADER,
        "2025-03-03.csv": "",
        "2025-03-04.csv": f'"cut\n{order_line}',
    }
    stream_df = deliveries.arriving_deliveries(
        spark, write_files(tmp_path / "inbox", files)
    )
    with settings(
        spark, {"spark.sql.files.maxPartitionBytes": "1k"}
    ), recorded_scans() as scans:
        deliveries.start_delivery_monitor(stream_df, target).awaitTermination()
    runs_df = MonitoringStore(spark, target).run_log()
    metrics = values(
        runs_df, "total_events", "bad_timestamps", "duplicate_tx_count", by="run_date"
    )
    assert metrics == [(61, 1, 1), (0, 0, 0), (0, 0, 0), (1, 0, 0)]
    assert sum(scan.startswith("value#") for scan in scans) == 1
    assert sum(",at#" in scan for scan in scans) == 3


@pytest.mark.parametrize("watermark, first_hour", [(None, 2), ("1 day", 1)])
def test_late_rows_are_dropped_only_with_watermark(
    spark, tmp_path, target, watermark, first_hour
):
    input_dir = str(tmp_path / "inbox")
    for days in (["2025-03-01", "2025-03-09"], ["2025-03-01"]):
        feed_df = table(
            spark,
            "transaction_feed",
            [{"transaction_time": parse_utc(day)} for day in days],
        )
        feed_df.write.parquet(input_dir, mode="append")
        stream_df = arriving_files(spark, input_dir, feed_df.schema)
        query = completeness.start_completeness_alerts(
            stream_df, target, watermark=watermark
        )
        query.awaitTermination()
    alerts_df = completeness.alert_table(spark, target).read()
    assert values(alerts_df, "total_transactions", by="window_start") == [first_hour, 1]


@pytest.mark.parametrize("stopped_at", ["alert_history", "metric_history"])
def test_delivery_metrics_are_updated_as_files_arrive(
    spark, tmp_path, target, stopped_at
):
    store = MonitoringStore(spark, target)

    def ingest_file(day: int, suffix: str, *payloads: str) -> None:
        lines = [f'c,,,2025-03-01,purchase,"{{{payload}}}",' for payload in payloads]
        files = {f"events_2025-03-0{day}_{suffix}.csv": "\n".join([CSV_HEADER, *lines])}
        stream_df = deliveries.arriving_deliveries(
            spark, write_files(tmp_path / "inbox", files)
        )
        deliveries.start_delivery_monitor(stream_df, target).awaitTermination()

    def collect_run_metrics() -> list[tuple]:
        metric_cols = (
            "total_events",
            "duplicate_tx_count",
            "warning_alert",
            "critical_alert",
        )
        return values(store.run_log(), *metric_cols, by="run_date")

    revenue_payload = '""total"":1'
    order_payload = '""order_id"":7,""total"":1'
    ingest_file(1, "a", "")
    with stopped_before_commit(stopped_at):
        ingest_file(3, "a", order_payload)
    ingest_file(3, "b", order_payload)
    assert collect_run_metrics() == [
        (1, 0, True, True),
        (0, 0, False, True),
        (2, 1, True, False),
    ]

    deliveries.record_missed_deliveries(store, through=date(2025, 3, 4))
    ingest_file(1, "b", *[revenue_payload] * 19)
    ingest_file(2, "late", order_payload)
    assert collect_run_metrics() == [
        (20, 0, False, False),
        (1, 0, False, False),
        (2, 1, True, False),
        (0, 0, False, True),
    ]
    assert store.alerts.read().count() == 2
