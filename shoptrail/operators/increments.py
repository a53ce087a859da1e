"""Incremental session and attribution updates that avoid reprocessing a visitor's full history.

Bots and repeat customers appear in every load. Only sessions and transactions close in time to a
new event are recomputed, using the stored events from those time ranges. If ``history`` is
partitioned by ``event_date``, partition pruning limits the scan to the affected days.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.timestamps import SECONDS_PER_DAY, interval_lit, time_bucket
from shoptrail.operators import sessions
from shoptrail.operators.attribution import LOOKBACK_DAYS, with_click_channels
from shoptrail.operators.sessions import GAP_MINUTES, SESSION_KEY
from shoptrail.operators.skew import join_null_safe
from shoptrail.session import materialize
from shoptrail.sources.stored_table import get_partition_values

CLIENT_PERIOD_KEY = ("client_id", "period")


def _explode_periods(start: Column, end: Column, period_seconds: int) -> Column:
    """Explode the interval from ``start`` to ``end`` into one row per period it overlaps."""
    periods = F.sequence(
        time_bucket(start, period_seconds), time_bucket(end, period_seconds)
    )
    return F.explode(periods).alias("period")


def get_overlapping_days(
    intervals: DataFrame, start: Column, end: Column
) -> list[date]:
    """Return the days that overlap any interval, ignoring intervals with null bounds."""
    date_ranges = intervals.select(
        F.to_date(start).alias("first"), F.to_date(end).alias("last")
    ).distinct()
    return get_partition_values(date_ranges, F.explode(F.sequence("first", "last")))


def get_reattribution_days(
    new_events: DataFrame, lookback_days: int = LOOKBACK_DAYS
) -> list[date]:
    """Return the purchase dates whose lookback windows may contain one of ``new_events``."""
    event_ts = F.col("event_ts")
    return get_overlapping_days(
        new_events, event_ts, event_ts + interval_lit(timedelta(days=lookback_days))
    )


def _events_in_overlapping_periods(
    history: DataFrame,
    intervals: DataFrame,
    start: Column,
    end: Column,
    period_seconds: int,
) -> DataFrame:
    """Return the events whose period overlaps an interval with the same ``client_id``."""
    day = (
        F.col("event_date")
        if "event_date" in history.columns
        else F.to_date("event_ts")
    )
    pruned = history.filter(day.isin(get_overlapping_days(intervals, start, end)))
    client_periods = intervals.select(
        "client_id", _explode_periods(start, end, period_seconds)
    ).distinct()
    bucketed = pruned.withColumn(
        "period", time_bucket(F.col("event_ts"), period_seconds)
    )
    return join_null_safe(
        bucketed, client_periods, CLIENT_PERIOD_KEY, "left_semi"
    ).drop("period")


def update_sessions(
    stored_sessions: DataFrame,
    history: DataFrame,
    new_events: DataFrame,
    gap_minutes: int = GAP_MINUTES,
) -> DataFrame:
    """Merge ``new_events`` into ``stored_sessions``, which were built from ``history`` alone.

    ``stored_sessions`` and the result have the ``build_sessions`` schema, including
    ``first_row_id``. Sessions not near any new event keep their metrics and are only renumbered.
    """
    slot_seconds = sessions.slot_seconds(gap_minutes)
    gap = interval_lit(timedelta(minutes=gap_minutes))
    event_ts = F.col("event_ts")
    start = F.col("session_start")
    end = F.col("session_end")
    affected_slots = new_events.select(
        "client_id", _explode_periods(event_ts - gap, event_ts + gap, slot_seconds)
    ).distinct()
    session_slots = stored_sessions.select(
        *SESSION_KEY, start, end, _explode_periods(start, end, slot_seconds)
    )
    affected_sessions = materialize(
        join_null_safe(session_slots, affected_slots, CLIENT_PERIOD_KEY, "left_semi")
        .drop("period")
        .distinct()
    )

    # A slot never contains two sessions, so this selects exactly the affected sessions' events.
    stored_events = materialize(
        _events_in_overlapping_periods(
            history, affected_sessions, start, end, slot_seconds
        )
    )
    rebuilt = sessions.build_sessions(
        stored_events.unionByName(new_events), gap_minutes, first_row_id=True
    )
    unchanged = join_null_safe(
        stored_sessions,
        affected_sessions.select(*SESSION_KEY),
        SESSION_KEY,
        "left_anti",
    )
    return sessions.renumber_sessions(
        unchanged.unionByName(materialize(rebuilt)), gap_minutes
    )


def reattribute_purchases(
    purchases: DataFrame,
    is_new: Column,
    history: DataFrame,
    new_events: DataFrame,
    lookback_days: int = LOOKBACK_DAYS,
    time_col: str = "transaction_time",
) -> DataFrame:
    """Apply ``with_click_channels`` to purchases that are new or may be affected by new events.

    A purchase is affected if its lookback window may contain a new event. Unlike in
    ``update_sessions``, ``history`` must already include ``new_events``.
    """
    purchase_ts, day = F.col(time_col), F.col("day")
    affected_days = (
        new_events.select(
            "client_id", time_bucket(F.col("event_ts"), SECONDS_PER_DAY).alias("day")
        )
        .distinct()
        .select(
            "client_id", F.explode(F.sequence(day, day + lookback_days)).alias("period")
        )
        .distinct()
        .withColumn("is_reached", F.lit(True))
    )
    bucketed = purchases.withColumn("period", time_bucket(purchase_ts, SECONDS_PER_DAY))
    affected = materialize(
        join_null_safe(bucketed, affected_days, CLIENT_PERIOD_KEY, "left")
        .filter(is_new | F.col("is_reached"))
        .select(*purchases.columns)
    )
    window_start = purchase_ts - interval_lit(timedelta(days=lookback_days))
    touchpoints = _events_in_overlapping_periods(
        history, affected, window_start, purchase_ts, SECONDS_PER_DAY
    )
    return with_click_channels(affected, touchpoints, lookback_days, time_col)
