"""Tests for full and incremental builds of the curated tables."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from shoptrail.operators import increments
from shoptrail.plans import curated, views
from shoptrail.plans.refresh import ACTION_COLUMN, IncrementalModel
from shoptrail.queries.defaults import AS_OF
from shoptrail.session import run_concurrently
from shoptrail.sources.tables import read_table
from tests.comparison import assert_tables_equal
from tests.helpers import purchase, stopped_before_commit, table, values, make_raw_event


def test_rerun_after_failure_overwrites_all_tables(spark, tmp_path):
    visits = [
        make_raw_event("2025-03-01", channel="ads"),
        make_raw_event("2025-03-03 00:10:00"),
    ]
    raw_df = table(spark, "raw_events", [*visits, purchase("2025-03-03")])
    with stopped_before_commit("attribution"):
        curated.build_curated_tables(raw_df, tmp_path)
    totals_df = curated.build_curated_tables(
        raw_df, tmp_path, gap_minutes=5, lookback_days=1
    )
    assert values(totals_df, "row_count", by="table_name") == [1, 3, 3, 1]

    views.publish_views(curated.derive_model(raw_df), AS_OF)
    assert values(spark.table("vw_attribution"), "first_click_channel") == ["ads"]
    views.publish_views(curated.read_model(spark, tmp_path), AS_OF)
    assert values(spark.table("vw_attribution"), "first_click_channel") == ["direct"]


def test_mismatched_totals_raise_reconciliation_error(spark):
    raw_df = table(
        spark, "raw_events", [purchase("2025-03-01"), purchase(None, None, client=None)]
    )
    model = curated.derive_model(raw_df)
    with pytest.raises(curated.ReconciliationError, match="Sessions"):
        curated.check_sessions(raw_df, model.sessions.dropna())
    duplicated_df = model.transactions.dropna().union(model.transactions.dropna())
    with pytest.raises(curated.ReconciliationError, match="Attribution"):
        curated.check_attribution(model.transactions, duplicated_df)


def test_late_events_merge_and_renumber_sessions_and_update_attribution(
    spark, tmp_path
):
    raw_df = table(
        spark,
        "raw_events",
        [
            make_raw_event("2025-03-01 10:00:00"),
            purchase("2025-03-01 11:00:00"),
            purchase("2025-03-01 11:00:00", client="other"),
            make_raw_event("2025-03-01 10:30:00"),
            make_raw_event("2025-03-01 09:50:00", channel="ads"),
        ],
    )
    model = IncrementalModel(spark, tmp_path)
    for batch_id, batch_df in (
        ("first", raw_df.filter("row_id < 3")),
        ("late", raw_df.filter("row_id >= 3")),
    ):
        sessions_df = model.refresh_sessions(batch_df, batch_id)
        attribution_df = model.refresh_attribution(batch_df, batch_id)
    assert values(
        sessions_df, "session_id", "events_count", ACTION_COLUMN, by="client_id"
    ) == [
        ("c_1", 4, "updated"),
        ("other_1", 1, "kept"),
    ]
    assert values(
        attribution_df, "first_click_channel", ACTION_COLUMN, by="client_id"
    ) == [
        ("ads", "recredited"),
        ("direct", "same_credit"),
    ]


def test_incremental_load_reads_and_rewrites_only_affected_partitions(
    spark, tmp_path, capsys
):
    days = ["2025-01-01", "2025-02-01", "2025-03-01"]
    rows = [
        *(purchase(day, order=day) for day in days),
        purchase("2025-01-31", order=days[1]),
    ]
    raw_df = table(spark, "raw_events", rows)
    model = IncrementalModel(spark, tmp_path)
    model.refresh_attribution(raw_df.filter("row_id < 3"), "first")
    partitioned_tables = (model.transactions, model.attribution)
    unaffected_files = [
        set(stored_table.read(days[::2]).inputFiles())
        for stored_table in partitioned_tables
    ]
    attribution_df = model.refresh_attribution(
        raw_df.filter("row_id = 3"), "earlier line"
    )
    assert values(attribution_df, "revenue", by="transaction_time") == [10, 20, 10]
    for stored_table, files in zip(partitioned_tables, unaffected_files):
        assert len(files) == 2 and files < set(stored_table.read().inputFiles())

    history_df = model.events.read()
    batch_df = model.events.read_batch("earlier line")
    reattributed_df = increments.reattribute_purchases(
        model.transactions.read(), F.lit(False), history_df, batch_df
    )
    reattributed_df.explain("formatted")
    scans = re.findall(r"Location: .*/events\]\n(.*)", capsys.readouterr().out)
    assert scans and all(
        re.match(r"PartitionFilters: \[event_date.*2025-01-24", s) for s in scans
    )


def test_incremental_loads_with_failures_and_replays_match_full_build(
    spark, awkward_dir, tmp_path
):
    raw_df = read_table(spark, awkward_dir, "raw_events")
    batches = {f"load {n}": raw_df.filter(f"pmod(row_id, 3) = {n}") for n in range(3)}

    def apply_batch(batch_id: str) -> None:
        model = IncrementalModel(spark, tmp_path)
        model.refresh_attribution(batches[batch_id], batch_id)
        model.refresh_sessions(batches[batch_id], batch_id)

    apply_batch("load 0")
    for failing_table, batch_id in (("attribution", "load 1"), ("sessions", "load 2")):
        with stopped_before_commit(failing_table):
            apply_batch(batch_id)
        apply_batch(batch_id)
    apply_batch("load 1")

    incremental_model = IncrementalModel(spark, tmp_path)
    full_model = curated.derive_model(raw_df)

    def make_comparison_task(table_name: str):
        actual = getattr(incremental_model, table_name).read()
        expected = getattr(full_model, table_name)
        return lambda: assert_tables_equal(actual.select(expected.columns), expected)

    run_concurrently(
        spark, *map(make_comparison_task, ("transactions", "sessions", "attribution"))
    )
