"""Audit checks on the distributions of currencies, categories, time zones and amounts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions.amounts import parse_number
from shoptrail.functions.event_names import is_audit_purchase
from shoptrail.functions.reshaping import stack_columns
from shoptrail.functions.text import empty_as_null
from shoptrail.functions.timestamps import parse_instant, written_offset
from shoptrail.operators.row_checks import TIME_FIELD, event_time, column_or_null
from shoptrail.operators.skew import join_null_safe, with_row_number
from shoptrail.session import materialize

BASELINE_DAYS = 7
IQR_MULTIPLIER = 1.5


def distinct_currencies(events_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count events per distinct non-null currency value, without normalization."""
    return (
        events_df.groupBy(*by, column_or_null(events_df, "currency").alias("currency"))
        .agg(F.count("*").alias("event_count"))
        .filter(F.col("currency").isNotNull())
    )


def currency_inconsistencies(events_df: DataFrame) -> DataFrame:
    """Find transactions whose events have mixed, missing or invalid (not three-letter) currencies."""
    currency = empty_as_null(F.trim(column_or_null(events_df, "currency")))
    is_valid_code = currency.rlike(r"\A[A-Za-z]{3}\z")
    # There are only 26 ** 3 possible codes, so the set stays small for any transaction.
    codes = F.sort_array(F.collect_set(F.when(is_valid_code, F.upper(currency))))
    return (
        events_df.groupBy(
            column_or_null(events_df, "transaction_id").alias("transaction_id")
        )
        .agg(
            F.count("*").alias("event_rows"),
            F.array_join(codes, ",").alias("currencies"),
            (F.array_size(codes) > 1).alias("is_mixed"),
            F.count_if(currency.isNull()).alias("missing_rows"),
            F.count_if(~is_valid_code).alias("invalid_rows"),
        )
        .filter(
            "transaction_id IS NOT NULL AND (is_mixed OR missing_rows + invalid_rows > 0)"
        )
    )


def distribution_drift(
    events_df: DataFrame,
    fields: Sequence[str] = ("event_name", "currency"),
    time_field: str = TIME_FIELD,
    baseline_days: int = BASELINE_DAYS,
) -> DataFrame:
    """Compute the total variation distance of each later day's distribution from the baseline.

    The baseline is the first ``baseline_days`` days. The distance equals the sum of the positive
    differences between a day's category shares and the baseline's, so only the categories present
    on that day need to be joined.
    """
    field_cols = {name: column_or_null(events_df, name) for name in fields}
    event_date = F.col("event_date")
    row_count = F.col("rows")
    counts_df = materialize(
        events_df.withColumn("event_date", F.to_date(event_time(events_df, time_field)))
        .select(event_date, stack_columns(field_cols, "field", "category"))
        .groupBy("field", "category", event_date)
        .agg(F.count("*").alias("rows"))
    ).filter(event_date.isNotNull())

    field_window = Window.partitionBy("field")
    in_baseline = F.col("in_baseline")
    baseline_count = F.sum(F.when(in_baseline, F.col("event_count"))).over(field_window)
    daily_totals_df = (
        counts_df.groupBy("field", event_date)
        .agg(F.sum(row_count).alias("event_count"))
        .withColumn(
            "in_baseline",
            event_date
            < F.date_add(F.min(event_date).over(field_window), baseline_days),
        )
        .withColumn("baseline_count", baseline_count)
    )
    joined_df = join_null_safe(counts_df, daily_totals_df, ["field", "event_date"])
    baseline_df = (
        joined_df.filter(in_baseline)
        .groupBy("field", "category")
        .agg(F.sum(row_count).alias("usual"))
    )

    baseline_share = F.coalesce("usual", F.lit(0)) / F.col("baseline_count")
    excess_share = F.greatest(
        row_count / F.col("event_count") - baseline_share, F.lit(0.0)
    )
    return (
        join_null_safe(
            joined_df.filter(~in_baseline), baseline_df, ["field", "category"], "left"
        )
        .groupBy("field", event_date, "event_count")
        .agg(
            F.least(F.sum(excess_share), F.lit(1.0)).alias("distance"),
            F.count_if(F.col("usual").isNull()).alias("new_categories"),
        )
    )


def timezone_anomalies(events_df: DataFrame, time_field: str = TIME_FIELD) -> DataFrame:
    """Count events per UTC date and original offset, and those whose local date differs from UTC.

    ``is_unusual`` flags every offset except the most frequent one in the whole export.
    """
    raw_ts = column_or_null(events_df, time_field)
    event_date = F.col("event_date")
    event_count = F.col("event_count")
    local_date = F.trim(raw_ts).substr(1, 10).try_cast("date")
    counts_df = (
        events_df.withColumn("event_date", F.to_date(parse_instant(raw_ts)))
        .groupBy(event_date, written_offset(raw_ts).alias("utc_offset"))
        .agg(
            F.count(event_date).alias("event_count"),
            F.count_if(local_date != event_date).alias("shifted"),
        )
        .filter(event_count > 0)
        .withColumn(
            "overall", F.sum(event_count).over(Window.partitionBy("utc_offset"))
        )
    )
    most_common_offset = F.first("utc_offset").over(
        Window.orderBy(F.desc("overall"), "utc_offset")
    )
    return counts_df.select(
        event_date,
        "utc_offset",
        event_count,
        (event_count / F.sum(event_count).over(Window.partitionBy(event_date))).alias(
            "day_share"
        ),
        F.col("shifted").alias("date_shifted_rows"),
        (F.col("utc_offset") != most_common_offset).alias("is_unusual"),
    )


def value_outliers(
    events_df: DataFrame, iqr_multiplier: float = IQR_MULTIPLIER
) -> DataFrame:
    """Find purchases whose amount is outside the interquartile range (IQR) fences for its currency.

    The quartiles are exact. They are computed from a distributed ranking because the data is
    skewed: one currency usually has most purchases, and its amounts would not fit in one task.
    """
    amount = F.col("amount")
    q1 = F.col("q1")
    q3 = F.col("q3")
    purchases_df = events_df.filter(
        is_audit_purchase(column_or_null(events_df, "event_name"))
    ).select(
        "row_id",
        empty_as_null(F.upper(F.trim(column_or_null(events_df, "currency")))).alias(
            "currency_code"
        ),
        parse_number(column_or_null(events_df, "value")).alias("amount"),
    )
    currency_key = ["currency_code"]
    ranked_df = with_row_number(
        purchases_df.filter(amount.isNotNull()), ["amount", "row_id"], currency_key
    )

    group_size = F.max("position")
    quartile_ranks = F.create_map(
        F.lit("q1"), F.ceil(group_size / 4), F.lit("q3"), F.ceil(group_size * 3 / 4)
    )
    quartile_ranks_df = ranked_df.groupBy(*currency_key).agg(
        F.explode(quartile_ranks).alias("quartile", "position")
    )
    quartiles_df = (
        join_null_safe(ranked_df, quartile_ranks_df, [*currency_key, "position"])
        .groupBy(*currency_key)
        .agg(F.min(amount).alias("q1"), F.max(amount).alias("q3"))
    )
    margin = iqr_multiplier * (q3 - q1)
    side = F.when(amount < q1 - margin, "low").when(amount > q3 + margin, "high")
    return (
        join_null_safe(ranked_df, quartiles_df, currency_key)
        .select("row_id", *currency_key, amount, q1, q3, side.alias("side"))
        .filter(F.col("side").isNotNull())
    )
