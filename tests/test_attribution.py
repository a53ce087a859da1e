from __future__ import annotations

from collections import Counter, defaultdict
from itertools import pairwise
from random import Random

import numpy as np
import pytest

from shoptrail.operators import attribution, markov
from shoptrail.operators.enrichment import enrich_events
from shoptrail.operators.markov import CONVERSION, LOSS, START
from shoptrail.operators.transactions import build_transactions
from shoptrail.queries import clickstream
from shoptrail.queries.statements import expand_includes
from tests.comparison import connect_duckdb
from tests.helpers import purchase, table, values, make_raw_event


def build_attribution_inputs(spark, *rows: dict):
    events = enrich_events(table(spark, "raw_events", list(rows)))
    return build_transactions(events), events


def test_sums_repeated_purchases_per_transaction_and_client(spark):
    day = "2025-03-01"
    rows = [purchase(day), purchase(day), purchase(day, client="other", revenue=None)]
    transactions, _ = build_attribution_inputs(
        spark, *rows, purchase(day, None), purchase(None, None)
    )
    assert set(values(transactions, "transaction_id", "client_id", "revenue")) == {
        ("T", "c", 20.0),
        ("T", "other", None),
        (None, "c", 20.0),
    }


@pytest.mark.parametrize(
    "lookback_days, first", [(7, "a_edge"), (8, "too_old"), (1, "direct")]
)
def test_lookback_window_is_inclusive_at_microsecond_precision(
    spark, lookback_days, first
):
    inputs = build_attribution_inputs(
        spark,
        make_raw_event("2025-03-01 09:59:59.999999", channel="too_old"),
        make_raw_event("2025-03-01 10:00:00", channel="b_edge"),
        make_raw_event("2025-03-01 10:00:00", channel="a_edge"),
        purchase("2025-03-08 10:00:00"),
        make_raw_event("2025-03-08 10:00:00", channel="tied"),
        make_raw_event("2025-03-08 10:00:00.000001", channel="too_new"),
    )
    attributed_df = attribution.attribute_transactions(*inputs, lookback_days)
    assert values(attributed_df, *attribution.CLICK_COLUMNS) == [(first, "tied")]


def test_direct_purchase_counts_for_last_click_but_not_last_non_direct(spark):
    rows = [make_raw_event("2025-03-01", channel="ads"), purchase("2025-03-02")]
    inputs = build_attribution_inputs(spark, *rows)
    assert values(
        attribution.attribute_transactions(*inputs), "last_click_channel"
    ) == ["direct"]
    assert values(
        attribution.last_non_direct_attribution(*inputs), "credited_channel"
    ) == ["ads"]


def test_linear_attribution_keeps_precision_after_large_order(spark):
    inputs = build_attribution_inputs(
        spark,
        purchase("2025-01-01", "huge", 1e15, channel="old"),
        purchase("2025-01-03", "small", 0.1, channel="old"),
        make_raw_event("2025-03-01", channel="ads"),
        purchase("2025-03-02", "late", 0.3),
        purchase(None, "untimed", 5),
    )
    credits = values(attribution.linear_attribution(*inputs), "*", by="channel")
    assert credits[:3] == [(None, 1.0, 5.0), ("ads", 0.5, 0.15), ("direct", 0.5, 0.15)]


def reference_conversion_probability(
    transitions: Counter, removed_channel: str | None = None
) -> float:
    """Solve the full Markov chain, treating transitions into ``removed_channel`` as losses."""
    states = sorted({state for pair in transitions for state in pair} | {CONVERSION})
    counts = np.array(
        [[transitions[source, target] for target in states] for source in states]
    )
    transition_matrix = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    transition_matrix[:, [state == removed_channel for state in states]] = 0
    conversion_probs = np.linalg.solve(
        np.eye(len(states)) - transition_matrix, [s == CONVERSION for s in states]
    )
    return conversion_probs[states.index(START)]


def assert_removal_effects(result_df, transitions: Counter) -> None:
    baseline = reference_conversion_probability(transitions)
    removal_probs = {
        source: reference_conversion_probability(transitions, source)
        for source, _ in transitions
    }
    del removal_probs[START]
    total_drop = sum(baseline - prob for prob in removal_probs.values())
    assert {channel: metrics for channel, *metrics in values(result_df, "*")} == {
        channel: pytest.approx(
            [baseline, prob, 1 - prob / baseline, (baseline - prob) / total_drop],
            abs=1e-10,
        )
        for channel, prob in removal_probs.items()
    }


@pytest.mark.parametrize("tables", ["shop_dir", "awkward_dir"])
def test_markov_attribution_matches_per_channel_reference(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    sessions_sql = expand_includes("""
        SELECT client_id, max(channel), bool_or(${is_purchase}) FROM ${session_events}
        WHERE client_id IS NOT NULL AND event_ts IS NOT NULL
        GROUP BY client_id, session_seq ORDER BY session_seq
    """)
    paths = defaultdict(lambda: [START, LOSS])
    for client, channel, converted in (
        connect_duckdb(data_dir).sql(sessions_sql).fetchall()
    ):
        if paths[client][-1] == LOSS:
            paths[client][-1:] = [channel, CONVERSION if converted else LOSS]
    transitions = Counter(pair for path in paths.values() for pair in pairwise(path))
    assert_removal_effects(clickstream.markov_attribution(spark, data_dir), transitions)


@pytest.mark.parametrize("block_cells", [1, 500, 1 << 18])
def test_removal_effects_are_independent_of_block_size(spark, monkeypatch, block_cells):
    monkeypatch.setattr(markov, "BLOCK_CELLS", block_cells)
    random, channels = Random(2), ["", *"abcdefghijk"]
    paths = [
        [
            START,
            *random.choices(channels, range(1, 13), k=random.randint(1, 4)),
            end_state,
        ]
        for end_state in [CONVERSION] * 20 + [LOSS] * 50
    ]
    paths.append([START, "dead", LOSS])
    transitions = Counter(pair for path in paths for pair in pairwise(path))
    rows = [(*pair, count) for pair, count in transitions.items()]
    transitions_df = spark.createDataFrame(
        rows, "source string, target string, transitions long"
    )
    assert_removal_effects(markov.removal_effects(transitions_df), transitions)


def test_removal_effects_match_direct_solve_for_2000_connected_channels(spark):
    random, num_channels = Random(3), 2000
    states = [*map(str, range(num_channels)), START, CONVERSION, LOSS]
    counts = np.zeros((num_channels + 3,) * 2)
    for channel in range(num_channels):
        counts[num_channels, channel] = random.randint(1, 3)
        for target in (
            (channel + 1) % num_channels,
            random.randrange(num_channels),
            num_channels + 1,
            num_channels + 2,
        ):
            counts[channel, target] += random.randint(1, 5)
    rows = [
        (states[i], states[j], int(counts[i, j])) for i, j in zip(*counts.nonzero())
    ]
    transitions_df = spark.createDataFrame(
        rows, "source string, target string, transitions long"
    )
    actual = dict(
        values(markov.removal_effects(transitions_df), "channel", "removal_effect")
    )

    transition_matrix = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    visits = np.linalg.inv(np.eye(len(transition_matrix)) - transition_matrix)
    expected = (
        visits[num_channels]
        / visits.diagonal()
        * visits[:, num_channels + 1]
        / visits[num_channels, num_channels + 1]
    )
    assert actual == pytest.approx(
        dict(zip(states[:num_channels], expected)), abs=1e-10
    )


def test_removal_effect_is_null_without_conversions(spark):
    _, events = build_attribution_inputs(
        spark, make_raw_event("2025-03-01", channel="START")
    )
    assert values(markov.markov_attribution(events), "*") == [
        ("start", 0.0, 0.0, None, None)
    ]
