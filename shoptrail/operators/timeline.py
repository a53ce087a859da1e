"""Lookback window aggregates computed with a sweep line instead of a range join.

Joining every transaction to every event of its visitor's last week is quadratic for a highly
active visitor. Instead, each window's start and end markers are unioned with the events and
ordered by time. The running aggregates at those two markers give the aggregates for the window.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.reshaping import pushdown_barrier
from shoptrail.functions.timestamps import interval_lit, time_bucket
from shoptrail.operators.skew import Measure, join_null_safe, with_running_aggregates

BLOCK_SECONDS = 15 * 60

# Sort order for markers with the same timestamp; it makes both window bounds inclusive.
OPENS, POINT, CLOSES = -1, 0, 1


def sweep_markers(
    markers: DataFrame,
    keys: Sequence[str],
    *,
    forward: Mapping[str, Measure] | None = None,
    backward: Mapping[str, Measure] | None = None,
) -> DataFrame:
    """Compute running aggregates over each key's markers, ordered by ``time`` and ``side``."""
    return with_running_aggregates(
        markers,
        keys,
        block=time_bucket(F.col("time"), BLOCK_SECONDS),
        order=["time", "side"],
        forward=forward,
        backward=backward,
    )


def explode_window_bounds(end: Column, span: timedelta) -> Column:
    """Return a generator column with the ``time`` and ``side`` of a window's start and end."""
    return F.inline(
        F.array(
            F.struct(
                (end - interval_lit(span)).alias("time"), F.lit(OPENS).alias("side")
            ),
            F.struct(end.alias("time"), F.lit(CLOSES).alias("side")),
        )
    )


def _filter_points_near_windows(
    points: DataFrame, bounds: DataFrame, keys: Sequence[str], span: timedelta
) -> DataFrame:
    """Keep points whose ``span``-sized time bucket contains a window bound for the same key.

    Most visitors never purchase, so this prunes their events before the sweep.
    """
    bucket = time_bucket(F.col("time"), max(1, math.ceil(span.total_seconds()))).alias(
        "_stretch"
    )
    bound_buckets = bounds.select(*keys, bucket).distinct()
    return points.select("*", bucket).join(
        bound_buckets, [*keys, "_stretch"], "left_semi"
    )


def _build_markers(
    bounds: DataFrame,
    points: DataFrame,
    keys: Sequence[str],
    labels: Mapping[str, Column],
    amounts: Mapping[str, Column],
) -> DataFrame:
    """Union window bounds and points, merging rows with the same key, time, side and labels.

    Pre-aggregating limits a block's size by its time range, however often an event was resent.
    """
    values = {"side": F.lit(POINT), **labels, **amounts}
    point_markers = points.select(
        *keys, "time", *(values[name].alias(name) for name in values)
    )
    # Filtering null timestamps by their count keeps this aggregate identical in both branches of
    # the sweep, so they reuse its shuffle and the points are read and parsed only once.
    return (
        bounds.unionByName(point_markers, allowMissingColumns=True)
        .dropna(subset=[*keys, "side"])
        .groupBy(*keys, "time", "side", *labels)
        .agg(
            F.count("time").alias("timed"),
            *(F.sum(name).alias(name) for name in amounts),
        )
        .filter(F.col("timed") > 0)
    )


def _timestamped_value(name: str) -> Column:
    return F.when(F.col(name).isNotNull(), F.struct("time", F.col(name).alias("value")))


def _sum_at_boundary(side: int, name: str) -> Column:
    return F.coalesce(F.max(F.when(F.col("side") == side, F.col(name))), F.lit(0))


def with_lookback_aggregates(
    anchors: DataFrame,
    anchor_time: str,
    points: DataFrame,
    point_time: str,
    *,
    keys: Sequence[str],
    span: timedelta,
    earliest: Mapping[str, Column] | None = None,
    latest: Mapping[str, Column] | None = None,
    totals: Mapping[str, Column] | None = None,
    balances: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Aggregate the points with the same key in the ``span`` up to each anchor, bounds inclusive.

    Each mapping goes from an output column name to a per-point expression; nulls are ignored.

    * ``earliest`` and ``latest`` return a struct of ``time`` and ``value``. Ties on time resolve to
      the minimum value for ``earliest`` and the maximum for ``latest``.
    * ``totals`` return the sum over the window. Use integers or decimals, which subtract exactly.
    * ``balances`` return the cumulative sum of all points up to the anchor, ignoring ``span``.

    All anchors are preserved. Those with a null key or time get null aggregates.
    """
    earliest, latest, totals, balances = (
        earliest or {},
        latest or {},
        totals or {},
        balances or {},
    )
    time, side = F.col("time"), F.col("side")
    bounds = anchors.select(*keys, explode_window_bounds(F.col(anchor_time), span))
    points = points.withColumn("time", pushdown_barrier(F.col(point_time)))
    if not balances:
        points = _filter_points_near_windows(points, bounds, keys, span)
    markers = _build_markers(
        bounds, points, keys, {**earliest, **latest}, {**totals, **balances}
    )
    swept = sweep_markers(
        markers,
        keys,
        forward={name: Measure(F.max, _timestamped_value(name)) for name in latest}
        | {name: Measure(F.sum, F.col(name)) for name in (*totals, *balances)},
        backward={name: Measure(F.min, _timestamped_value(name)) for name in earliest},
    )

    # Backward aggregates at the start marker cover the following rows; forward aggregates at the
    # end marker cover the preceding rows.
    start = time - interval_lit(span)
    end = time + interval_lit(span)
    agg_exprs = {}
    for name in earliest:
        agg_exprs[name] = F.max(
            F.when((side == OPENS) & (swept[name].time <= end), swept[name])
        )
    for name in latest:
        agg_exprs[name] = F.max(
            F.when((side == CLOSES) & (swept[name].time >= start), swept[name])
        )
    for name in totals:
        agg_exprs[name] = _sum_at_boundary(CLOSES, name) - _sum_at_boundary(OPENS, name)
    for name in balances:
        agg_exprs[name] = _sum_at_boundary(CLOSES, name)
    windows = (
        swept.filter(side != POINT)
        .groupBy(*keys, F.when(side == OPENS, end).otherwise(time).alias(anchor_time))
        .agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
    )
    return join_null_safe(anchors, windows, [*keys, anchor_time], "left")
