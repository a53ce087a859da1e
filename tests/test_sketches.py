"""Test that sketch estimates stay within their error bounds of the exact results."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from shoptrail.operators import row_checks, sketches
from shoptrail.sources.tables import read_table
from tests.helpers import values


@pytest.fixture(params=["large", "awkward"])
def read(request, spark, data_root, awkward_dir):
    data_dir = data_root / "sf0.1" if request.param == "large" else awkward_dir
    return lambda table_name: read_table(spark, data_dir, table_name).repartition(5)


def test_approx_daily_and_weekly_users(read):
    events_df = read("flat_events")
    users_by_day = defaultdict(set)
    event_counts = Counter()
    for event_ts, user_id in values(
        row_checks.normalize_timestamps(events_df), "parsed_ts", "user_id"
    ):
        if event_ts:
            event_counts[event_ts.date()] += 1
            users_by_day[event_ts.date()] |= {user_id} - {None, ""}

    rows = values(sketches.approx_daily_users(events_df), "*")
    assert len(rows) == (max(event_counts) - min(event_counts)).days + 1
    for day, event_count, daily_estimate, weekly_estimate in rows:
        weekly_users = set().union(
            *(users_by_day[day - timedelta(days=offset)] for offset in range(7))
        )
        assert event_count == event_counts[day]
        assert (daily_estimate, weekly_estimate) == pytest.approx(
            (len(users_by_day[day]), len(weekly_users)), rel=0.05
        )


def test_approx_revenue_quantiles(read):
    feed_df = read("transaction_feed")
    revenues_by_group = defaultdict(list)
    revenue_df = feed_df.dropna(subset="revenue").fillna("Unknown")
    for revenue, channel, device in values(
        revenue_df, "revenue", "channel", "device", by="revenue"
    ):
        for group in (("ALL", "all"), ("CHANNEL", channel), ("DEVICE", device)):
            revenues_by_group[group].append(revenue)

    rows = values(sketches.approx_revenue_quantiles(feed_df), "*")
    assert len(rows) == len(revenues_by_group)
    for dimension, value, row_count, *estimates in rows:
        revenues = revenues_by_group[dimension, value]
        rank_tolerance = 0.005 * row_count + 1
        assert row_count == len(revenues) and estimates == sorted(estimates)
        for quantile, estimate in zip(sketches.QUANTILES.values(), estimates):
            min_rank = bisect_left(revenues, estimate) + 1
            max_rank = bisect_right(revenues, estimate)
            assert (
                min_rank <= max_rank
                and min_rank - rank_tolerance
                <= quantile * row_count
                <= max_rank + rank_tolerance
            )


def test_approx_heavy_hitters(read):
    raw_df = read("raw_events")
    rows = values(sketches.approx_heavy_hitters(raw_df), "*")
    for col_name in ("client_id", "page_url", "referrer"):
        exact_counts = Counter(filter(None, values(raw_df, col_name)))
        heavy_hitters = {
            value: (n, total) for field, value, n, total in rows if field == col_name
        }
        assert {
            value
            for value, n in exact_counts.items()
            if n > 0.002 * exact_counts.total()
        } <= set(heavy_hitters)
        for value, (estimate, total) in heavy_hitters.items():
            assert total == exact_counts.total()
            assert (
                abs(estimate - exact_counts[value])
                <= 0.001 * total
                <= exact_counts[value]
            )


def test_approx_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    pages_df = spark.range(400_000, numPartitions=6).selectExpr(
        """CASE WHEN id % 10000 < 21 THEN 'heavy' WHEN id % 10000 < 30 THEN 'light'
        ELSE string(id) END AS page_url"""
    )
    heavy_hitters_df = sketches.approx_heavy_hitters(pages_df, ["page_url"])
    assert values(heavy_hitters_df, "*") == [
        ("page_url", "heavy", pytest.approx(840, abs=400), 400_000)
    ]
