"""Forecast hourly traffic from daily and weekly seasonality."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.models.evaluation import Evaluation, evaluate_error
from shoptrail.operators.enrichment import with_event_ts
from shoptrail.operators.periods import calendar_days

HORIZON_DAYS = 7
# Prior weight, in days, used to shrink each weekday's level towards the overall level.
WEEKDAY_PRIOR_DAYS = 2


def hourly_volume(raw_events: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Count events per hour over the date range, filling empty hours with 0."""
    hour_start = F.date_trunc("hour", "event_ts").alias("hour_start")
    counts = (
        with_event_ts(raw_events)
        .groupBy(hour_start)
        .agg(F.count("*").alias("actual_events"))
    )
    hour_spine = (
        calendar_days(raw_events.sparkSession, first_day, last_day, "day")
        .withColumn("hour", F.explode(F.lit(list(range(24)))))
        .select(
            F.timestamp_add("HOUR", "hour", F.col("day").cast("timestamp")).alias(
                "hour_start"
            )
        )
    )
    return hour_spine.join(counts, "hour_start", "left").fillna(0, ["actual_events"])


def forecast_hourly_volume(
    raw_events: DataFrame,
    first_day: date,
    cutoff: date,
    horizon_days: int = HORIZON_DAYS,
) -> Evaluation:
    """Train on days in ``[first_day, cutoff)`` and forecast ``horizon_days`` from ``cutoff``.

    Each forecast is the weekday's level times that hour's share of daily traffic. Levels are
    medians and days are weighted equally in the shares, so a sale or an outage in the training
    period does not distort the forecast. All window functions run over one row per hour.
    """
    hourly = hourly_volume(
        raw_events, first_day, cutoff + timedelta(days=horizon_days - 1)
    )
    hour_start = F.col("hour_start")
    train_count = F.col("seen")
    day_total = F.col("day_total")
    is_training = F.to_date(hour_start) < F.lit(cutoff)
    global_window = Window.partitionBy()
    weekday_window = Window.partitionBy(F.dayofweek(hour_start))

    weekday_count = F.count(train_count).over(weekday_window) / 24
    level = (
        weekday_count * F.coalesce(F.median(day_total).over(weekday_window), F.lit(0.0))
        + WEEKDAY_PRIOR_DAYS * F.median(day_total).over(global_window)
    ) / (weekday_count + WEEKDAY_PRIOR_DAYS)
    # Cast to decimal so that the sum does not depend on row order.
    share_of_day = F.try_divide(train_count, day_total).cast("decimal(13,12)")
    avg_share = (
        F.avg(share_of_day).over(Window.partitionBy(F.hour(hour_start))).cast("double")
    )

    predictions = (
        hourly.withColumn("seen", F.when(is_training, F.col("actual_events")))
        .withColumn(
            "day_total",
            F.sum(train_count).over(Window.partitionBy(F.to_date(hour_start))),
        )
        .select(
            hour_start,
            "actual_events",
            F.coalesce(level * avg_share, F.lit(0.0)).alias("expected_events"),
            F.avg(train_count).over(global_window).alias("mean"),
        )
        .filter(~is_training)
    )
    actual = F.col("actual_events")
    return evaluate_error(
        "the volume forecast", predictions, actual, "expected_events", "mean"
    )
