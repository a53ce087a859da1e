"""Visitor profiles: activity, revenue and acquisition channel, with one row per visitor."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.operators.attribution import LOOKBACK_DAYS, with_click_channels
from shoptrail.operators.enrichment import enrich_events
from shoptrail.operators.sessions import GAP_MINUTES, roll_up_sessions
from shoptrail.operators.skew import join_null_safe
from shoptrail.operators.transactions import build_transactions
from shoptrail.session import materialize
from shoptrail.sources.stored_table import VersionedTable


def _aggregate_buyers(events: DataFrame, lookback_days: int) -> DataFrame:
    """Aggregate transactions per buyer and attribute the first purchase, the only one needed."""
    totals = (
        build_transactions(events)
        .groupBy("client_id")
        .agg(
            F.count("*").alias("transaction_count"),
            F.sum("revenue").alias("total_revenue"),
            F.min("transaction_time").alias("first_purchase_time"),
        )
    )
    return with_click_channels(
        materialize(totals), events, lookback_days, "first_purchase_time"
    )


def visitor_profiles(
    events: DataFrame,
    gap_minutes: int = GAP_MINUTES,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Build one profile per ``client_id`` from enriched events, treating null as one visitor.

    The acquisition and closing channels are the first- and last-click channels of the first
    purchase. Like ``sessions_to_purchase``, they are null for visitors with no timestamped
    transaction.
    """
    activity = (
        roll_up_sessions(events, gap_minutes=gap_minutes)
        .groupBy("client_id")
        .agg(
            F.sum("events_count").alias("events_count"),
            F.count("*").alias("session_count"),
            F.min("session_start").alias("first_seen"),
            F.max("session_end").alias("last_seen"),
            # Timestamped sessions are an inactivity gap apart, so the date range bounds the array even for bots.
            F.collect_list("session_start").alias("starts"),
        )
    )
    first_purchase_time = F.col("first_purchase_time")
    sessions_to_purchase = F.size(
        F.filter("starts", lambda start: start <= first_purchase_time)
    ).cast("bigint")
    return join_null_safe(
        activity, _aggregate_buyers(events, lookback_days), ["client_id"], "left"
    ).select(
        *activity.drop("starts").columns,
        F.coalesce("transaction_count", F.lit(0)).alias("transaction_count"),
        F.coalesce("total_revenue", F.lit(0.0)).alias("total_revenue"),
        first_purchase_time,
        F.col("first_click_channel").alias("acquisition_channel"),
        F.col("last_click_channel").alias("closing_channel"),
        F.when(first_purchase_time.isNotNull(), sessions_to_purchase).alias(
            "sessions_to_purchase"
        ),
    )


def build_visitor_profiles(
    staging_df: DataFrame,
    time_column: str | None,
    target_path: str,
    gap_minutes: int = GAP_MINUTES,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Overwrite the visitor table at ``target_path`` and return its contents.

    ``staging_df`` only needs the tracker's seven string columns. Rows are not deduplicated.
    """
    events = enrich_events(staging_df, time_column=time_column)
    table = VersionedTable(staging_df.sparkSession, target_path)
    table.replace(visitor_profiles(events, gap_minutes, lookback_days))
    return table.read()
