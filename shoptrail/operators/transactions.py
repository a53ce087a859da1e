"""Aggregate purchase events into transactions, keyed by order id and visitor."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.event_names import is_purchase
from shoptrail.functions.timestamps import parse_wall_clock

TRANSACTION_KEY = ("transaction_id", "client_id")
TRANSACTION_COLUMNS = (
    *TRANSACTION_KEY,
    "transaction_time",
    "revenue",
    "channel",
    "device",
)


def purchase_events(events: DataFrame) -> DataFrame:
    """Filter raw or enriched events to purchases."""
    return events.filter(is_purchase(F.col("event_name")))


def merge_transactions(df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate rows per transaction: earliest time, total revenue, maximum channel and device.

    Null keys are grouped together, so a visitor's purchases without an id form one transaction.
    """
    return df.groupBy(*TRANSACTION_KEY).agg(
        F.min("transaction_time").alias("transaction_time"),
        F.sum("revenue").alias("revenue"),
        F.max("channel").alias("channel"),
        F.max("device").alias("device"),
        *extra_aggs,
    )


def build_transactions(events: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return one row per order id and visitor, summing order lines, refunds and resent events.

    Expressions in ``extra_aggs`` must refer to the event timestamp as ``transaction_time``.
    """
    renames = {"event_ts": "transaction_time", "device_category": "device"}
    return merge_transactions(
        purchase_events(events).withColumnsRenamed(renames), *extra_aggs
    )


def transactions_in_local_time(
    events: DataFrame, time_column: str = "timestamp_str"
) -> DataFrame:
    """Build transactions with ``local_time``, the buyer's wall-clock time at the first event.

    The events must still include the raw timestamp string. If several events tie for the earliest
    timestamp, the one with the lowest UTC offset is used.
    """
    times = F.struct(
        "transaction_time", parse_wall_clock(F.col(time_column)).alias("clock")
    )
    earliest = F.min(F.when(F.col("transaction_time").isNotNull(), times))
    return build_transactions(events, earliest["clock"].alias("local_time"))
