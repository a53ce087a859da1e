"""Approximate monitoring metrics from fixed-size sketches, in one pass with minimal shuffle."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions.reshaping import stack_columns
from shoptrail.operators.completeness import UNKNOWN
from shoptrail.operators.periods import fill_gaps
from shoptrail.operators.row_checks import TIME_FIELD, event_time, column_or_null

# Gives a relative standard error of about 0.8%.
USER_SKETCH_BITS = 14
# The relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95, "p99": 0.99}
SKETCH_MERGE_GROUPS = 256


def approx_daily_users(
    events: DataFrame, time_field: str = TIME_FIELD, window_days: int = 7
) -> DataFrame:
    """Estimate distinct users per day, and over a trailing window by merging daily HLL sketches."""
    event_date = F.to_date(event_time(events, time_field)).alias("event_date")
    daily = events.groupBy(event_date).agg(
        F.count("*").alias("event_count"),
        F.hll_sketch_agg(column_or_null(events, "user_id"), USER_SKETCH_BITS).alias(
            "users"
        ),
    )
    trailing_window = Window.orderBy("event_date").rowsBetween(1 - window_days, 0)
    return fill_gaps(daily, "event_date").select(
        "event_date",
        "event_count",
        F.coalesce(F.hll_sketch_estimate("users"), F.lit(0)).alias("daily_users"),
        F.hll_sketch_estimate(F.hll_union_agg("users").over(trailing_window)).alias(
            "weekly_users"
        ),
    )


def approx_revenue_quantiles(transactions: DataFrame) -> DataFrame:
    """Estimate order value quantiles overall, per channel and per device."""
    dimensions = {
        "ALL": F.lit("all"),
        "CHANNEL": F.col("channel"),
        "DEVICE": F.col("device"),
    }
    quantiles = F.percentile_approx(
        "revenue", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        transactions.filter(F.col("revenue").isNotNull())
        .select(
            stack_columns(dimensions, "dimension_type", "dimension_value"), "revenue"
        )
        .fillna(UNKNOWN, ["dimension_value"])
        .groupBy("dimension_type", "dimension_value")
        .agg(
            F.count("*").alias("transactions_with_revenue"),
            *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def approx_heavy_hitters(
    events: DataFrame,
    fields: Sequence[str] = ("client_id", "page_url", "referrer"),
    min_share: float = 0.002,
) -> DataFrame:
    """Return all values above ``min_share`` of a field's non-null rows, and none below half that.

    A frequent-items sketch tracking m values has a count error of at most 3.5 / m of the rows. It
    is sized for an error of ``min_share / 8``, with the cutoff midway between the two bounds.
    Per-partition sketches are merged in two stages so that no single task receives all of them.
    """
    cutoff = 0.75 * min_share
    max_tracked = F.lit(math.ceil(28 / min_share))
    top_k = F.lit(math.ceil(2 / min_share))

    def summarize_field(name: str) -> Column:
        value = column_or_null(events, name)
        sketch = F.call_function("approx_top_k_accumulate", value, max_tracked).alias(
            "sketch"
        )
        return F.struct(
            F.lit(name).alias("field"), sketch, F.count(value).alias("rows")
        )

    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), max_tracked
    )
    return (
        events.groupBy(F.spark_partition_id() % SKETCH_MERGE_GROUPS)
        .agg(F.array(*map(summarize_field, fields)).alias("summaries"))
        .select(F.inline("summaries"))
        .groupBy("field")
        .agg(
            F.call_function("approx_top_k_estimate", merged_sketch, top_k).alias("top"),
            F.sum("rows").alias("field_rows"),
        )
        .select(
            "field",
            F.inline("top").alias("field_value", "estimated_rows"),
            "field_rows",
        )
        .filter(F.col("field_value").isNotNull())
        .filter(F.col("estimated_rows") > cutoff * F.col("field_rows"))
    )
