"""Tests for physical plan properties that determine how the jobs scale."""

from __future__ import annotations

import re

import pytest

from shoptrail.queries.catalog import named_queries


@pytest.fixture
def plan(spark, shop_dir, capsys):
    def explain_query(name: str) -> str:
        named_queries()[name](spark, shop_dir).explain("formatted")
        return capsys.readouterr().out

    return explain_query


@pytest.mark.parametrize(
    "name, unread",
    [
        ("assign_sessions", ["page_url", "event_data", "user_agent"]),
        ("build_sessions", ["event_data"]),
        ("attribute_transactions", ["user_agent"]),
        ("volume_anomalies", ["event_properties", "user_id"]),
    ],
)
def test_unused_columns_are_pruned(plan, name, unread):
    read_schemas = " ".join(re.findall(r"ReadSchema: (.*)", plan(name)))
    assert [column for column in unread if column in read_schemas] == []


@pytest.mark.parametrize("name", ["completeness_trend", "revenue_alert_check"])
def test_lookback_filters_are_pushed_down(plan, name):
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(transaction_time", plan(name)
    )


@pytest.mark.parametrize(
    "name, scans",
    [
        ("assign_sessions", 2),
        ("build_sessions", 2),
        ("session_conversion_by_channel", 1),
        ("attribute_transactions", 4),
        ("guess_free_form_timestamps", 1),
    ],
)
def test_plan_branches_reuse_exchanges(spark, shop_dir, name, scans):
    result = named_queries()[name](spark, shop_dir)
    result.collect()
    executed_plan = result._jdf.queryExecution().executedPlan().toString()
    assert executed_plan.split("== Initial Plan ==")[0].count("FileScan") == scans
