"""Predict a session's conversion probability as of its first event."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions.event_names import is_purchase
from shoptrail.functions.timestamps import timestamp_lit
from shoptrail.models.evaluation import Evaluation, evaluate_ranking
from shoptrail.models.log_odds import LogOddsModel
from shoptrail.operators.session_reports import has_purchase_rollup
from shoptrail.operators.sessions import (
    GAP_MINUTES,
    RollupSpec,
    number_sessions,
    roll_up_sessions,
)
from shoptrail.session import materialize


def build_session_features(
    events: DataFrame, gap_minutes: int = GAP_MINUTES
) -> DataFrame:
    """Return known visitors' timestamped sessions with the ``first`` event and visitor history."""
    event_name = F.col("event_name")
    event_struct = F.struct(
        "event_ts",
        "row_id",
        "channel",
        "device_category",
        F.when(is_purchase(event_name), "purchase")
        .otherwise(F.lower(event_name))
        .alias("action"),
        F.regexp_extract("page_url", r"//[^/?#]*/([^/?#&]*)", 1).alias("site_section"),
    )
    rollups = {
        "converted": has_purchase_rollup(),
        "first": RollupSpec(F.min(event_struct), F.min),
    }
    identified_events = events.filter(F.col("client_id").isNotNull())
    history_window = (
        Window.partitionBy("client_id", "block")
        .orderBy("run")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    sessions = roll_up_sessions(identified_events, rollups, gap_minutes).withColumns(
        {
            "past_sessions": F.col("run") - 1,
            "past_purchases": F.count_if("converted").over(history_window),
        }
    )
    return (
        number_sessions(sessions)
        .filter(F.col("session_start").isNotNull())
        .select(
            "client_id",
            "session_seq",
            "session_start",
            "past_sessions",
            "past_purchases",
            *rollups,
        )
    )


def _log2_bucket(count_col: str) -> Column:
    return F.least(F.floor(F.log2(F.col(count_col) + 1)), F.lit(7))


def score_session_conversion(
    events: DataFrame, cutoff: datetime, gap_minutes: int = GAP_MINUTES
) -> Evaluation:
    """Train on sessions that start before ``cutoff`` and score the remaining sessions."""
    sessions = materialize(build_session_features(events, gap_minutes))
    features = {
        "channel": F.col("first.channel"),
        "device": F.col("first.device_category"),
        "landing": F.struct("first.action", "first.site_section"),
        "past": F.struct(_log2_bucket("past_sessions"), _log2_bucket("past_purchases")),
    }
    is_training = F.col("session_start") < timestamp_lit(cutoff)
    model = LogOddsModel.fit(sessions.filter(is_training), F.col("converted"), features)
    score_col = "purchase_probability"
    scored = model.with_probability(sessions.filter(~is_training), score_col)
    predictions = scored.select("client_id", "session_seq", "converted", score_col)
    return evaluate_ranking("session conversion", predictions, "converted", score_col)
