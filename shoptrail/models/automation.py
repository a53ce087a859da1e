"""Detect bots and test accounts among visitors."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.event_names import is_purchase
from shoptrail.functions.text import contains_any
from shoptrail.functions.timestamps import SECONDS_PER_DAY, time_bucket
from shoptrail.operators.session_reports import has_purchase_rollup
from shoptrail.operators.sessions import roll_up_sessions
from shoptrail.operators.transactions import build_transactions
from shoptrail.session import materialize

# User agent substrings that identify a self-declared bot.
BOT_AGENT_KEYWORDS = (
    "bot/",
    "crawler",
    "spider",
    "headless",
    "automated",
    "curl/",
    "python-requests",
)

ACTIVITY_FEATURES = ("event_count", "events_per_day", "hours_per_day")

# Accepted probability that a test flags at least one human visitor (family-wise error rate).
# Thresholds are derived from it, so they rise with the number of visitors.
FALSE_POSITIVE_RATE = 0.01


def compute_client_behaviour(events: DataFrame) -> DataFrame:
    """Aggregate event volume, daily rate, active hours and unpaid purchases per known visitor."""
    event_ts = F.col("event_ts")
    is_purchase_event = F.col("is_buying")
    count_aggs = {
        "event_count": F.count("*"),
        "declared_events": F.count_if(contains_any(F.col("agent"), BOT_AGENT_KEYWORDS)),
        "purchase_events": F.count_if(is_purchase_event),
        "unpaid_purchases": F.count_if(
            is_purchase_event & (F.coalesce("revenue", F.lit(0.0)) == 0)
        ),
    }
    active_hours = F.bit_count(
        F.bit_or(F.call_function("shiftleft", F.lit(1), F.hour(event_ts)))
    )
    return (
        events.filter(F.col("client_id").isNotNull())
        .withColumn("agent", F.lower("user_agent"))
        .withColumn("is_buying", is_purchase(F.col("event_name")))
        .groupBy("client_id", time_bucket(event_ts, SECONDS_PER_DAY).alias("day"))
        .agg(
            active_hours.alias("hours"),
            *(agg.alias(name) for name, agg in count_aggs.items()),
        )
        .groupBy("client_id")
        .agg(
            *(F.sum(name).alias(name) for name in count_aggs),
            F.count("day").alias("active_days"),
            F.avg(F.when(F.col("day").isNotNull(), F.col("event_count"))).alias(
                "events_per_day"
            ),
            # Weight by event count so that a few misdated events don't dilute the average.
            F.try_divide(
                F.sum(F.col("hours") * F.col("event_count")),
                F.sum(F.when(F.col("day").isNotNull(), F.col("event_count"))),
            ).alias("hours_per_day"),
        )
    )


def _chernoff_score(unpaid: Column, purchases: Column, base_rate: float) -> Column:
    """Return the negative log Chernoff bound on seeing this many unpaid purchases by chance."""
    if not 0 < base_rate < 1:
        return F.lit(0.0)

    def kl_term(count: Column, rate: float) -> Column:
        return F.when(count > 0, count * F.log(count / (purchases * rate))).otherwise(
            0.0
        )

    divergence = kl_term(unpaid, base_rate) + kl_term(purchases - unpaid, 1 - base_rate)
    return F.when(unpaid > purchases * base_rate, divergence).otherwise(0.0)


def detect_automated_clients(events: DataFrame) -> DataFrame:
    """Return per-visitor features with an ``automation_score`` and any ``reasons`` for flagging.

    * ``inhuman_activity``: far above the population mean in event volume, and also in daily event
      rate or active hours. The score is the smaller of the two z-scores, on a log scale, so neither
      a loyal customer nor a single long shopping session is flagged.
    * ``declared_agent``: most events have a user agent that identifies itself as a bot.
    * ``test_purchases``: more purchases without revenue than the shop's base rate can explain.

    To analyse human traffic only, anti-join the events with the ``is_automated`` rows.
    """
    clients = materialize(compute_client_behaviour(events))
    unpaid = F.col("unpaid_purchases")
    purchases = F.col("purchase_events")
    stats = clients.agg(
        *(
            F.round(F.avg(F.log1p(name)), 6).alias(f"{name}_mean")
            for name in ACTIVITY_FEATURES
        ),
        *(
            F.round(F.stddev(F.log1p(name)), 6).alias(f"{name}_std")
            for name in ACTIVITY_FEATURES
        ),
        F.try_divide(F.sum(unpaid), F.sum(purchases)).alias("unpaid_rate"),
        F.count("*").alias("visitors"),
        F.count_if(purchases > 0).alias("buyers"),
    ).first()

    def z_score(feature: str) -> Column:
        mean = stats[f"{feature}_mean"]
        std = stats[f"{feature}_std"]
        return (
            F.coalesce((F.log1p(feature) - mean) / std, F.lit(0.0))
            if std
            else F.lit(0.0)
        )

    volume_z, rate_z, hours_z = map(z_score, ACTIVITY_FEATURES)
    score = F.least(volume_z, F.greatest(rate_z, hours_z))
    score_threshold = math.sqrt(
        2 * math.log(max(stats.visitors, 1) / FALSE_POSITIVE_RATE)
    )
    chernoff_threshold = math.log(max(stats.buyers, 1) / FALSE_POSITIVE_RATE)
    rules = {
        "inhuman_activity": score > score_threshold,
        "declared_agent": F.col("declared_events") * 2 > F.col("event_count"),
        "test_purchases": _chernoff_score(unpaid, purchases, stats.unpaid_rate or 0)
        > chernoff_threshold,
    }
    reasons = F.concat_ws(
        ",", *(F.when(condition, reason) for reason, condition in rules.items())
    )
    return clients.withColumns(
        {"automation_score": score, "reasons": reasons, "is_automated": reasons != ""}
    )


def automated_traffic_impact(events: DataFrame) -> DataFrame:
    """Break down traffic, conversions and revenue by automated, human and unidentified visitors.

    Sessions and transactions are pre-aggregated per visitor before joining the automation flags.
    """
    sessions = roll_up_sessions(events, {"converted": has_purchase_rollup()})
    activity = sessions.select("client_id", "events_count", "converted").unionByName(
        build_transactions(events).select(
            "client_id", "revenue", F.lit(1).alias("order")
        ),
        allowMissingColumns=True,
    )
    metrics = {
        "event_count": F.sum("events_count"),
        "session_count": F.count("converted"),
        "converting_sessions": F.count_if("converted"),
        "total_transactions": F.count("order"),
        "transactions_with_revenue": F.count("revenue"),
        "total_revenue": F.sum(F.coalesce("revenue", F.lit(0.0))),
    }
    is_automated = F.col("is_automated")
    client_flags = detect_automated_clients(events).select("client_id", is_automated)
    kind = (
        F.when(is_automated, "automated")
        .when(~is_automated, "person")
        .otherwise("unidentified")
    )
    return (
        activity.groupBy("client_id")
        .agg(*(agg.alias(name) for name, agg in metrics.items()))
        .join(client_flags, "client_id", "left")
        .groupBy(kind.alias("visitor_kind"))
        .agg(
            F.count("client_id").alias("client_count"),
            *(F.sum(n).alias(n) for n in metrics),
        )
    )
