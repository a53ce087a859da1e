"""Time series with one row per period. Their size depends on the date range, not the data volume."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

PERIODS = ("hour", "day", "week", "month")
# Maximum periods per generated array, since one bad timestamp can create a gap of millions of hours.
STRIDE = 4096


def period_start(timestamp: Column, period: str) -> Column:
    """Truncate to the start of the UTC period, returning a timestamp for hours and a date otherwise."""
    if period not in PERIODS:
        raise ValueError(f"period must be one of {', '.join(PERIODS)}; got {period!r}")
    if period == "hour":
        return F.date_trunc("hour", timestamp)
    return (
        F.to_date(timestamp)
        if period == "day"
        else F.trunc(F.to_date(timestamp), period)
    )


def calendar_days(
    spark: SparkSession, start_date: date, end_date: date, col_name: str
) -> DataFrame:
    """Return one row per day from ``start_date`` to ``end_date``, inclusive."""
    offsets = spark.range((end_date - start_date).days + 1, numPartitions=1)
    return offsets.select(
        F.date_add(F.lit(start_date), F.col("id").cast("int")).alias(col_name)
    )


def fill_gaps(
    series: DataFrame, period_col: str, period: str = "day", by: Sequence[str] = ()
) -> DataFrame:
    """Insert rows for the missing periods between each group's first and last row.

    Inserted rows have 0 in numeric columns and null in other value columns. Rows with a null
    ``period_col`` are dropped.
    """
    step, stride = (F.expr(f"INTERVAL {count} {period}") for count in (1, STRIDE))
    next_period = F.lead(period_col).over(Window.partitionBy(*by).orderBy(period_col))
    value_cols = [name for name in series.columns if name not in (*by, period_col)]
    chunk_start = F.col("_first")
    gap_end = F.col("_last")
    chunk_starts = F.sequence(F.col(period_col), gap_end, stride)
    chunk_periods = F.sequence(
        chunk_start, F.least(gap_end, chunk_start + stride - step), step
    )
    is_original_row = F.col("_period") == F.col(period_col)
    original_values = (
        F.when(is_original_row, F.col(name)).alias(name) for name in value_cols
    )
    return (
        series.withColumn("_last", F.coalesce(next_period - step, F.col(period_col)))
        .withColumn("_first", F.explode(chunk_starts))
        .withColumn("_period", F.explode(chunk_periods))
        .select(*by, F.col("_period").alias(period_col), *original_values)
        .fillna(0, value_cols)
    )
