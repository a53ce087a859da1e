"""Attribute transactions to marketing channels.

A transaction's *touches* are all of its visitor's events in the lookback window ending at the
transaction, including both bounds and the purchase itself. A transaction with a null visitor or
timestamp has no touches. All models aggregate touches with a timeline sweep (see ``timeline``), so
cost scales with the sum of the transaction and event counts rather than their product.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions.reshaping import stack_columns
from shoptrail.functions.timestamps import interval_lit, seconds_between, time_bucket
from shoptrail.functions.traffic import DIRECT
from shoptrail.operators import timeline
from shoptrail.operators.skew import Measure
from shoptrail.operators.transactions import TRANSACTION_KEY
from shoptrail.session import materialize

LOOKBACK_DAYS = 7
TOUCH_COLUMNS = ("client_id", "event_ts", "channel")
CLICK_COLUMNS = ("first_click_channel", "last_click_channel")
ATTRIBUTED_COLUMNS = (*TRANSACTION_KEY, "transaction_time", "revenue")


def _lookback_interval(days: int) -> timedelta:
    if days <= 0:
        raise ValueError(f"lookback_days must be positive, got {days}")
    return timedelta(days=days)


def _aggregate_lookback_touches(
    purchases: DataFrame,
    events: DataFrame,
    lookback_days: int,
    time: str = "transaction_time",
    **aggregates: Mapping[str, Column],
) -> DataFrame:
    lookback = _lookback_interval(lookback_days)
    return timeline.with_lookback_aggregates(
        purchases,
        time,
        events,
        "event_ts",
        keys=["client_id"],
        span=lookback,
        **aggregates,
    )


def with_click_channels(
    purchases: DataFrame,
    events: DataFrame,
    lookback_days: int = LOOKBACK_DAYS,
    time: str = "transaction_time",
) -> DataFrame:
    """Add the first-touch and last-touch channels in the window ending at each row's ``time``.

    Timestamp ties are broken by channel: the minimum is first and the maximum is last.
    """
    first_col, last_col = CLICK_COLUMNS
    channel = F.col("channel")
    with_touches = _aggregate_lookback_touches(
        purchases,
        events,
        lookback_days,
        time,
        earliest={first_col: channel},
        latest={last_col: channel},
    )
    return with_touches.withColumns(
        {name: F.col(name)["value"] for name in CLICK_COLUMNS}
    )


def attribute_transactions(
    transactions: DataFrame, events: DataFrame, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Return each transaction with its first-click and last-click channels."""
    return with_click_channels(
        transactions.select(*ATTRIBUTED_COLUMNS), events, lookback_days
    )


def channel_revenue(attribution: DataFrame) -> DataFrame:
    """Total transactions and revenue by model and channel. Unattributed rows get a null channel."""
    channel_by_model = {
        column.removesuffix("_channel"): F.col(column) for column in CLICK_COLUMNS
    }
    return (
        attribution.select(
            stack_columns(channel_by_model, "model", "channel"), "revenue"
        )
        .groupBy("model", "channel")
        .agg(
            F.count("*").alias("transaction_count"),
            F.count("revenue").alias("transactions_with_revenue"),
            F.sum(F.coalesce("revenue", F.lit(0.0))).alias("total_revenue"),
        )
    )


def last_non_direct_attribution(
    transactions: DataFrame, events: DataFrame, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Credit the latest non-direct touch, falling back to ``direct`` if there is none."""
    channel, touch = F.col("channel"), F.col("touch")
    with_touches = _aggregate_lookback_touches(
        transactions,
        events,
        lookback_days,
        latest={"touch": F.when(channel != DIRECT, channel)},
    )
    has_touches = F.col("client_id").isNotNull() & F.col("transaction_time").isNotNull()
    return with_touches.select(
        *ATTRIBUTED_COLUMNS,
        F.coalesce(touch["value"], F.when(has_touches, DIRECT)).alias(
            "credited_channel"
        ),
        touch["time"].alias("touch_time"),
    )


def _channel_presence_deltas(events: DataFrame, lookback: timedelta) -> DataFrame:
    """Return +1/-1 deltas whose running sum is the distinct channel count in the lookback window.

    A touch keeps its channel active for ``lookback``. Touches in one time bucket of that length
    therefore merge into a single interval, which is clipped to avoid overlapping the previous one.
    """
    period = time_bucket(F.col("event_ts"), int(lookback.total_seconds())).alias(
        "period"
    )
    expiry_offset = interval_lit(lookback + timedelta(microseconds=1))
    intervals = events.groupBy("client_id", "channel", period).agg(
        F.min("event_ts").alias("enters"),
        (F.max("event_ts") + expiry_offset).alias("leaves"),
    )
    channel_window = Window.partitionBy("client_id", "channel").orderBy("period")
    deltas = F.create_map(F.lit(1), "enters", F.lit(-1), "leaves")
    return intervals.withColumn(
        "enters", F.greatest("enters", F.lag("leaves").over(channel_window))
    ).select("client_id", F.explode(deltas).alias("channel_step", "event_ts"))


def summarise_conversion_paths(
    transactions: DataFrame, events: DataFrame, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Return each transaction's touch count, distinct channel count and time to purchase."""
    touches = events.select("client_id", "event_ts", F.lit(1).alias("touch"))
    points = touches.unionByName(
        _channel_presence_deltas(events, _lookback_interval(lookback_days)),
        allowMissingColumns=True,
    )
    paths = _aggregate_lookback_touches(
        transactions,
        points,
        lookback_days,
        earliest={"first_touch": F.col("touch")},
        totals={"touch_count": F.col("touch")},
        balances={"channel_count": F.col("channel_step")},
    )
    first_touch_time = F.col("first_touch")["time"]
    return paths.fillna(0, ["touch_count", "channel_count"]).select(
        *TRANSACTION_KEY,
        "transaction_time",
        "touch_count",
        "channel_count",
        first_touch_time.alias("first_touch_time"),
        seconds_between(first_touch_time, F.col("transaction_time")).alias(
            "seconds_to_purchase"
        ),
    )


def _credit_per_touch(
    orders: DataFrame, touches: DataFrame, lookback: timedelta
) -> DataFrame:
    """Return each touch's ``transactions`` and ``revenue`` credit, summed across transactions.

    A transaction's per-touch share is added at the start of its lookback window and subtracted at
    the end, so the running sum along the timeline gives the credit for a touch at that time.
    """
    side = F.col("side")
    share = F.when(side == timeline.OPENS, 1).otherwise(-1) / F.col("touch_count")
    # Decimals cancel exactly, so no rounding error leaks into the visitor's later credit. Amounts
    # that overflow the decimal type are summed separately and count only while their windows are open.
    revenue_share = (share * F.col("revenue")).try_cast("decimal(32,20)")
    deltas = {
        "transactions": share.cast("decimal(27,26)"),
        "revenue": revenue_share,
        "outsized_revenue": F.when(revenue_share.isNull(), share * F.col("revenue")),
        "outsized_windows": F.when(revenue_share.isNull(), F.signum(share)),
    }
    window_bounds = (
        orders.select(
            "*", timeline.explode_window_bounds(F.col("transaction_time"), lookback)
        )
        .groupBy("client_id", "time", "side")
        .agg(*(F.sum(delta).alias(name) for name, delta in deltas.items()))
    )
    points = touches.withColumnRenamed("event_ts", "time").withColumn(
        "side", F.lit(timeline.POINT)
    )
    running_totals = timeline.sweep_markers(
        points.unionByName(window_bounds, allowMissingColumns=True),
        ["client_id"],
        forward={name: Measure(F.sum, F.col(name)) for name in deltas},
    )
    overflow_revenue = F.when(
        F.col("outsized_windows") > 0, F.col("outsized_revenue")
    ).otherwise(0.0)
    return running_totals.filter(
        (side == timeline.POINT) & (F.col("transactions") > 0)
    ).select(
        "channel",
        (F.col("copies") * F.col("transactions").cast("double")).alias("transactions"),
        (
            F.col("copies") * (F.coalesce("revenue", F.lit(0.0)) + overflow_revenue)
        ).alias("revenue"),
    )


def linear_attribution(
    transactions: DataFrame, events: DataFrame, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Split each transaction equally among its touches and sum the credit per channel.

    A transaction without touches is credited entirely to the null channel.
    """
    touches = materialize(
        events.groupBy(*TOUCH_COLUMNS).agg(F.count("*").alias("copies"))
    )
    touches = touches.dropna(subset=["client_id", "event_ts"])
    orders = transactions.select("client_id", "transaction_time", "revenue")
    orders_with_counts = materialize(
        _aggregate_lookback_touches(
            orders, touches, lookback_days, totals={"touch_count": F.col("copies")}
        )
    ).fillna(0, ["revenue", "touch_count"])

    has_touches = F.col("touch_count") > 0
    unattributed = orders_with_counts.filter(~has_touches).select(
        F.lit(1.0).alias("transactions"), "revenue"
    )
    return (
        _credit_per_touch(
            orders_with_counts.filter(has_touches),
            touches,
            _lookback_interval(lookback_days),
        )
        .unionByName(unattributed, allowMissingColumns=True)
        .groupBy("channel")
        .agg(
            F.sum("transactions").alias("credited_transactions"),
            F.sum("revenue").alias("credited_revenue"),
        )
    )
