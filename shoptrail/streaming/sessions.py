"""Streaming sessionization that handles late and out-of-order events."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoptrail.functions.timestamps import interval_lit
from shoptrail.operators.enrichment import enrich_events
from shoptrail.operators.increments import get_overlapping_days
from shoptrail.operators.sessions import GAP_MINUTES, merge_sessions, roll_up_sessions
from shoptrail.operators.skew import join_null_safe
from shoptrail.session import materialize
from shoptrail.sources.keyed_table import KeyedTable
from shoptrail.streaming.runner import start_foreach_batch

SESSION_KEY = ("client_id", "session_start")
SESSION_VALUE_COLUMNS = (
    "session_end",
    "events_count",
    "channel",
    "device",
    "session_duration_seconds",
)

# Longer sessions are rare and could overlap any day, so they go in a separate (null) partition.
TYPICAL_SESSION_DURATION = timedelta(hours=6)


def session_table(spark: SparkSession, target: str) -> KeyedTable:
    """Return the session table, keyed by visitor and start time and partitioned by start date."""
    is_typical_duration = (
        F.col("session_duration_seconds") < TYPICAL_SESSION_DURATION.total_seconds()
    )
    partition_date = F.when(is_typical_duration, F.to_date("session_start"))
    return KeyedTable(spark, f"{target}/sessions", SESSION_KEY, partition_date)


def _read_candidate_sessions(
    table: KeyedTable, batch_sessions: DataFrame, gap_minutes: int
) -> DataFrame:
    """Read the batch's visitors' stored sessions from partitions that could need merging."""
    padded_gap = timedelta(minutes=gap_minutes + 1)
    earliest_start = F.col("session_start") - interval_lit(
        padded_gap + TYPICAL_SESSION_DURATION
    )
    days = get_overlapping_days(
        batch_sessions, earliest_start, F.col("session_end") + interval_lit(padded_gap)
    )
    client_ids = batch_sessions.select("client_id").distinct()
    return join_null_safe(
        table.read([*days, None]), client_ids, ["client_id"], "left_semi"
    )


def start_sessions(
    raw: DataFrame,
    target: str,
    gap_minutes: int = GAP_MINUTES,
    interval: str | None = None,
) -> StreamingQuery:
    """Incrementally sessionize timestamped events into ``session_table``, including open sessions.

    Spark's ``session_window`` must either drop late rows or rewrite every session in every batch.
    Instead, each batch is sessionized independently and merged into its visitors' stored sessions.
    This needs none of the earlier events and reads only the partitions near the batch's dates.
    """
    table = session_table(raw.sparkSession, target)

    def merge_batch(batch_df: DataFrame, batch_name: str) -> None:
        sessions = roll_up_sessions(
            batch_df.dropna(subset=["event_ts"]), gap_minutes=gap_minutes
        )
        sessions = sessions.select(*SESSION_KEY, *SESSION_VALUE_COLUMNS)
        existing_sessions = None
        if table.exists():
            sessions = materialize(sessions)
            existing_sessions = materialize(
                _read_candidate_sessions(table, sessions, gap_minutes)
            )
            sessions = merge_sessions(
                existing_sessions.unionByName(sessions), gap_minutes
            ).select(*SESSION_KEY, *SESSION_VALUE_COLUMNS)
        table.upsert(sessions, batch_name, superseded=existing_sessions)

    required_columns = ("row_id", "client_id", "event_ts", "channel", "device_category")
    events = enrich_events(raw).select(*required_columns)
    return start_foreach_batch(events, target, merge_batch, interval, rewrites=[table])
