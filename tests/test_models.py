"""Tests for model accuracy on holdout data and for target leakage."""

from __future__ import annotations

from collections import defaultdict
from datetime import date
from statistics import mean, median

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoptrail.functions.event_names import is_purchase
from shoptrail.functions.timestamps import timestamp_lit, parse_instant
from shoptrail.models.automation import detect_automated_clients
from shoptrail.models.conversion import score_session_conversion
from shoptrail.models.forecast import forecast_hourly_volume
from shoptrail.models.missing_revenue import estimate_missing_revenue
from shoptrail.models.null_revenue import score_null_revenue_risk
from shoptrail.models.posing_scripts import detect_disguised_bots
from shoptrail.operators.enrichment import enrich_events
from shoptrail.queries import clickstream, predictions
from shoptrail.queries.defaults import BEHAVIOUR_CUTOFF, FORECAST_START, RISK_CUTOFF
from shoptrail.sources.tables import read_table
from tests.comparison import assert_tables_equal
from tests.helpers import purchase, table, parse_utc, values, make_raw_event

FIRST_DAY = date(2025, 2, 15)


@pytest.fixture(scope="module")
def raw(spark, shop_dir):
    return read_table(spark, shop_dir, "raw_events")


def pairwise_auc(labelled_scores: list[tuple[bool, float]]) -> float:
    labels, scores = map(np.array, zip(*labelled_scores))
    assert ((0 <= scores) & (scores <= 1)).all()
    return (np.sign(scores[labels][:, None] - scores[~labels]).mean() + 1) / 2


def test_null_revenue_risk(spark, shop_dir):
    feed = read_table(spark, shop_dir, "transaction_feed")
    is_holdout = F.col("transaction_time") >= timestamp_lit(RISK_CUTOFF)
    result = score_null_revenue_risk(feed, RISK_CUTOFF)
    labels = feed.filter(is_holdout).select(
        "row_id", F.isnull("revenue").alias("revenue_is_null")
    )
    assert_tables_equal(result.predictions.drop("risk"), labels)
    auc = pairwise_auc(values(result.predictions, "revenue_is_null", "risk"))
    assert auc > 0.65 and result.quality["roc_auc"] == pytest.approx(auc, abs=1e-3)

    masked = feed.withColumn(
        "revenue", F.when(~is_holdout, F.col("revenue"))
    ).repartition(7)
    rescored = score_null_revenue_risk(masked, RISK_CUTOFF).predictions
    assert values(rescored, "risk", by="row_id") == values(
        result.predictions, "risk", by="row_id"
    )


@pytest.mark.parametrize("earlier, risk", [([], 0.0), ([5.0, 6.0], 0.0), ([None], 1.0)])
def test_risk_with_empty_or_single_class_training_data(spark, earlier, risk):
    rows = [
        {"transaction_time": parse_utc("2025-02-01"), "revenue": revenue}
        for revenue in earlier
    ]
    feed = table(
        spark,
        "transaction_feed",
        [*rows, {"transaction_time": parse_utc("2025-03-05")}],
    )
    assert values(score_null_revenue_risk(feed, RISK_CUTOFF).predictions, "risk") == [
        risk
    ]


def test_session_conversion(spark, shop_dir, raw):
    scored = score_session_conversion(enrich_events(raw), BEHAVIOUR_CUTOFF).predictions
    sessions = clickstream.build_sessions(spark, shop_dir).dropna(subset="client_id")
    holdout = sessions.filter(F.col("session_start") >= timestamp_lit(BEHAVIOUR_CUTOFF))
    key_columns = ["client_id", "session_seq"]
    assert_tables_equal(scored.select(key_columns), holdout.select(key_columns))
    assert pairwise_auc(values(scored, "converted", "purchase_probability")) > 0.65

    # Leakage check: appending a purchase to each client's last session must not change any score.
    final_purchases = holdout.groupBy("client_id").agg(
        (F.max("session_end") + F.expr("INTERVAL 1 SECOND"))
        .cast("string")
        .alias("timestamp_str"),
        F.xxhash64("client_id").alias("row_id"),
        F.lit("purchase").alias("event_name"),
        F.lit("/?utm_source=zzz").alias("page_url"),
    )
    extended = enrich_events(
        raw.unionByName(final_purchases, allowMissingColumns=True).checkpoint()
    )
    rescored = score_session_conversion(extended, BEHAVIOUR_CUTOFF).predictions
    assert_tables_equal(rescored.drop("converted"), scored.drop("converted"))


def test_revenue_estimate(spark, shop_dir, raw):
    result = estimate_missing_revenue(raw, BEHAVIOUR_CUTOFF)
    transactions = clickstream.build_transactions(spark, shop_dir).dropna(
        subset="client_id"
    )
    is_holdout = F.col("transaction_time") >= timestamp_lit(BEHAVIOUR_CUTOFF)
    expected = transactions.filter(is_holdout).select(
        "transaction_id", "client_id", "revenue"
    )
    assert_tables_equal(result.predictions.drop("estimated_revenue"), expected)

    median_revenue = median(
        values(transactions.filter(~is_holdout).filter("revenue > 0"), "revenue")
    )
    revenue_pairs = values(
        result.predictions.filter("revenue > 0"), "revenue", "estimated_revenue"
    )
    mae = mean(abs(revenue - estimate) for revenue, estimate in revenue_pairs)
    baseline_mae = mean(abs(revenue - median_revenue) for revenue, _ in revenue_pairs)
    assert mae < 0.3 * baseline_mae
    reported = result.quality["mean_absolute_error"], result.quality["baseline_error"]
    assert reported == pytest.approx((mae, baseline_mae), rel=0.01)

    is_holdout_purchase = is_purchase(F.col("event_name")) & (
        parse_instant(F.col("timestamp_str")) >= timestamp_lit(BEHAVIOUR_CUTOFF)
    )
    inflated = F.regexp_replace("event_data", r'(:\s*"?)([1-9]\d*\.)', "$17$2")
    perturbed = raw.withColumn(
        "event_data", F.when(is_holdout_purchase, inflated).otherwise(raw.event_data)
    )
    rescored = estimate_missing_revenue(perturbed, BEHAVIOUR_CUTOFF).predictions
    assert_tables_equal(rescored.drop("revenue"), result.predictions.drop("revenue"))


def test_revenue_estimate_without_training_data(spark):
    checkout = make_raw_event(
        "2025-03-20", event_name="checkout_started", event_data='{"total":9}'
    )
    raw = table(spark, "raw_events", [checkout, purchase("2025-03-20")])
    estimates = estimate_missing_revenue(raw, BEHAVIOUR_CUTOFF).predictions
    assert values(estimates, "estimated_revenue") == [0.0]


@pytest.mark.parametrize("scale, allowed", [("sf0.01", 0.9), ("sf0.1", 0.4)])
def test_volume_forecast(spark, data_root, scale, allowed):
    raw = read_table(spark, data_root / scale, "raw_events")
    event_date = F.to_date(parse_instant(F.col("timestamp_str")))
    train_df = raw.filter((event_date >= FIRST_DAY) & (event_date < FORECAST_START))
    forecast = forecast_hourly_volume(raw, FIRST_DAY, FORECAST_START).predictions
    hourly_counts = values(
        forecast, "actual_events", "expected_events", by="hour_start"
    )
    actual, predicted = np.array(hourly_counts).T
    assert len(actual) == 168
    assert (
        actual.sum()
        == raw.filter(event_date.between(FORECAST_START, date(2025, 3, 31))).count()
    )
    hourly_mean = train_df.count() / (38 * 24)
    assert (
        np.abs(actual - predicted).mean()
        < allowed * np.abs(actual - hourly_mean).mean()
    )

    train_only_forecast = forecast_hourly_volume(
        train_df.repartition(3), FIRST_DAY, FORECAST_START
    ).predictions
    assert values(train_only_forecast, "expected_events", by="hour_start") == list(
        predicted
    )


def test_detects_injected_bots_and_test_accounts(spark, raw):
    # These clients are synthetic. The crawler does not identify itself as a bot in its user agent.
    injected_events = [
        *(
            make_raw_event(f"2025-03-{1 + n % 9:02d} {n % 23:02d}:10:00", "crawler")
            for n in range(900)
        ),
        *(
            make_raw_event(f"2025-03-{1 + n % 28:02d} 19:{n % 50:02d}:00", "regular")
            for n in range(150)
        ),
        *(
            purchase(f"2025-03-03 10:{n:02d}:00", f"Q{n}", 0, client="tester")
            for n in range(9)
        ),
        purchase("2025-03-03", revenue=None, client="unlucky"),
        make_raw_event(None, "polite", user_agent="ExampleBot/2.1"),
    ]
    events = enrich_events(raw.union(table(spark, "raw_events", injected_events)))
    clients = detect_automated_clients(events)
    flagged = dict(values(clients.filter("is_automated"), "client_id", "reasons"))
    most_active_client = values(clients, "client_id", by="event_count")[-1]
    assert flagged == {
        most_active_client: "inhuman_activity,declared_agent",
        most_active_client.upper(): "declared_agent",
        most_active_client + " ": "declared_agent",
        "crawler": "inhuman_activity",
        "polite": "declared_agent",
        "tester": "test_purchases",
    }


@pytest.mark.parametrize("tables", ["shop_dir", "awkward_dir"])
def test_automated_traffic_impact_reconciles_with_sessions_and_transactions(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    clients = predictions.detect_automated_clients(spark, data_dir)
    bot_ids = set(values(clients.filter("is_automated"), "client_id"))
    sessions = clickstream.build_sessions(spark, data_dir)
    transactions = clickstream.build_transactions(spark, data_dir)
    expected = defaultdict(lambda: np.zeros(4))

    def classify_client(client: str | None) -> str:
        return (
            "unidentified"
            if client is None
            else "automated" if client in bot_ids else "person"
        )

    for client, event_count in values(sessions, "client_id", "events_count"):
        expected[classify_client(client)] += (event_count, 1, 0, 0)
    for client, revenue in values(transactions, "client_id", "revenue"):
        expected[classify_client(client)] += (0, 0, 1, revenue or 0)
    metrics = ("event_count", "session_count", "total_transactions", "total_revenue")
    impact = values(
        predictions.automated_traffic_impact(spark, data_dir), "visitor_kind", *metrics
    )
    assert {kind: row for kind, *row in impact} == {
        kind: pytest.approx(list(row)) for kind, row in expected.items()
    }


def test_detects_bots_with_masked_user_agents(spark, data_root):
    events = enrich_events(
        read_table(spark, str(data_root / "sf0.1"), "unfiltered_events")
    )
    is_sampled = F.pmod(F.xxhash64("client_id"), F.lit(10)) == 0
    declared_bots = set(
        values(detect_disguised_bots(events).filter("is_declared"), "client_id")
    )
    masked = events.withColumn("user_agent", F.when(~is_sampled, F.col("user_agent")))
    kinds = values(
        detect_disguised_bots(masked).filter(is_sampled), "client_id", "visitor_kind"
    )
    bot_flags = [
        kind == "posing_script" for client, kind in kinds if client in declared_bots
    ]
    other_flags = [
        kind == "posing_script" for client, kind in kinds if client not in declared_bots
    ]
    assert np.mean(bot_flags) > 0.6 and np.mean(other_flags) < 0.2
