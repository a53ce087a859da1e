"""Audit checks for event volume and cardinality per period.

Events are aggregated by period first, so window functions run over periods, not individual events.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions.reshaping import stack_columns
from shoptrail.operators.periods import fill_gaps, period_start
from shoptrail.operators.row_checks import TIME_FIELD, event_time, column_or_null
from shoptrail.session import materialize

SIGMA_THRESHOLD = 3
SPIKE_FACTOR = 2


def volume_by_period(
    events: DataFrame, time_field: str = TIME_FIELD, period: str = "day"
) -> DataFrame:
    """Count events per period from the first to the last valid timestamp, filling gaps with 0.

    Each period is keyed by its start: ``event_hour`` for hours and ``event_date`` otherwise.
    """
    key = "event_hour" if period == "hour" else "event_date"
    counts = events.groupBy(
        period_start(event_time(events, time_field), period).alias(key)
    ).agg(F.count("*").alias("event_count"))
    return fill_gaps(counts, key, period)


def flag_sigma_outliers(
    series: DataFrame, by: Sequence[str] = (), among: Column | None = None
) -> DataFrame:
    """Flag each ``event_count`` more than three sample standard deviations from its group mean.

    If ``among`` is given, only matching periods contribute to the statistics or can be flagged.
    """
    value = (
        F.col("event_count") if among is None else F.when(among, F.col("event_count"))
    )
    window = Window.partitionBy(*by)
    is_outlier = F.abs(value - F.col("mean_count")) > SIGMA_THRESHOLD * F.col(
        "std_count"
    )
    return series.withColumns(
        {
            "mean_count": F.avg(value).over(window),
            "std_count": F.stddev_samp(value).over(window),
        }
    ).withColumn("is_anomaly", F.coalesce(is_outlier, F.lit(False)))


def volume_anomalies(
    events: DataFrame, time_field: str = TIME_FIELD, period: str = "day"
) -> DataFrame:
    """Return ``volume_by_period`` with three-sigma outliers flagged."""
    return flag_sigma_outliers(volume_by_period(events, time_field, period))


def clipped_volume_anomalies(
    events: DataFrame, time_field: str = TIME_FIELD, period: str = "day"
) -> DataFrame:
    """Apply sigma clipping: exclude flagged periods and retest until no new outliers are found.

    In a single pass, one large spike can inflate the standard deviation enough to mask an outage.
    """
    series = volume_by_period(events, time_field, period)
    columns = series.columns
    removal_round = F.col("removed_in_round")
    series = series.withColumn("removed_in_round", F.lit(None).cast("int"))
    for iteration in count(1):
        flagged = flag_sigma_outliers(series, among=removal_round.isNull())
        updated_round = F.when(F.col("is_anomaly"), iteration).otherwise(removal_round)
        series = materialize(
            flagged.select(*columns, updated_round.alias("removed_in_round"))
        )
        if series.filter(removal_round == iteration).isEmpty():
            return series.withColumn("is_anomaly", removal_round.isNotNull())


def daily_cardinality(
    events: DataFrame,
    fields: Sequence[str] = ("user_id",),
    time_field: str = TIME_FIELD,
) -> DataFrame:
    """Return the exact distinct count of each field per day, filling gaps with 0."""
    values = {name: column_or_null(events, name) for name in fields}
    counts = (
        events.withColumn("event_date", F.to_date(event_time(events, time_field)))
        .select("event_date", stack_columns(values, "field", "field_value"))
        .groupBy("field", "event_date")
        .agg(F.count_distinct("field_value").alias("distinct_values"))
    )
    return fill_gaps(counts, "event_date", by=["field"])


def flag_cardinality_spikes(series: DataFrame, by: Sequence[str]) -> DataFrame:
    """Flag days on which ``distinct_values`` more than doubles, including any increase from 0."""
    current = F.col("distinct_values")
    previous = F.col("previous_values")
    return series.withColumn(
        "previous_values",
        F.lag(current).over(Window.partitionBy(*by).orderBy("event_date")),
    ).withColumns(
        {
            "growth": F.try_divide(current - previous, previous),
            "is_spike": F.coalesce(current > SPIKE_FACTOR * previous, F.lit(False)),
        }
    )


def cardinality_spikes(
    events: DataFrame,
    fields: Sequence[str] = ("user_id",),
    time_field: str = TIME_FIELD,
) -> DataFrame:
    """Return ``daily_cardinality`` with day-over-day growth and a spike flag."""
    return flag_cardinality_spikes(
        daily_cardinality(events, fields, time_field), by=["field"]
    )
