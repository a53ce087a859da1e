"""Audit checks for event ordering."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.event_names import is_audit_cart, is_audit_purchase
from shoptrail.functions.timestamps import timestamp_lit
from shoptrail.operators.row_checks import TIME_FIELD, event_time, column_or_null
from shoptrail.operators.skew import (
    Measure,
    row_block,
    with_group_totals,
    with_running_aggregates,
)


def purchases_without_cart(
    events: DataFrame, time_field: str = TIME_FIELD, by: Sequence[str] = ()
) -> DataFrame:
    """Return the purchases that are not preceded by a cart event from the same user.

    Events are ordered by time (unparseable timestamps last), then by ``row_id``. Within each ``by``
    group, users are keyed by ``user_id``, or by ``client_id`` if the export has no such column.
    """
    user_col = "user_id" if "user_id" in events.columns else "client_id"
    event_name = F.col("event_name")
    event_ts = F.col("time")
    sort_key = F.col("place")
    funnel_events = (
        events.select(
            *by,
            "row_id",
            column_or_null(events, user_col).alias(user_col),
            column_or_null(events, "event_name").alias("event_name"),
            event_time(events, time_field).alias("time"),
        )
        .filter(
            F.col(user_col).isNotNull()
            & (is_audit_cart(event_name) | is_audit_purchase(event_name))
        )
        .withColumn("place", F.struct(event_ts.isNull(), event_ts, "row_id"))
    )
    first_cart = Measure(F.min, F.when(is_audit_cart(event_name), sort_key))
    return (
        with_group_totals(funnel_events, [*by, user_col], {"first_cart": first_cart})
        .filter(is_audit_purchase(event_name))
        .filter(F.col("first_cart").isNull() | (sort_key < F.col("first_cart")))
        .select(*by, "row_id", user_col, "event_name")
    )


def timestamp_range_and_order(
    events: DataFrame, earliest: datetime, as_of: datetime, time_field: str = TIME_FIELD
) -> DataFrame:
    """Return events outside the expected time range or older than their device's previous event."""
    event_ts = F.col("parsed_ts")
    client_id = F.col("client_id")
    parsed = events.select(
        "row_id",
        column_or_null(events, "client_id").alias("client_id"),
        event_time(events, time_field).alias("parsed_ts"),
    )
    arrival = F.when(
        client_id.isNotNull() & event_ts.isNotNull(), F.struct("row_id", event_ts)
    )
    with_previous = with_running_aggregates(
        parsed,
        ["client_id"],
        block=row_block(F.col("row_id")),
        order=["row_id"],
        forward={"previous": Measure(F.max, arrival)},
        include_current=False,
    )
    previous_ts = F.col("previous.parsed_ts")
    return with_previous.select(
        "row_id",
        event_ts,
        previous_ts.alias("previous_ts"),
        (event_ts < timestamp_lit(earliest)).alias("too_early"),
        (event_ts > timestamp_lit(as_of)).alias("in_future"),
        F.coalesce(event_ts < previous_ts, F.lit(False)).alias("out_of_order"),
    ).filter("too_early OR in_future OR out_of_order")
