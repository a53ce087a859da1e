"""Aggregate the audit checks into one nested report row per source."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.operators import row_checks
from shoptrail.operators.distributions import distinct_currencies
from shoptrail.operators.duplicates import find_rows_with_duplicate_id
from shoptrail.operators.ordering import purchases_without_cart
from shoptrail.operators.periods import fill_gaps
from shoptrail.operators.row_checks import NULL_CHECKED_FIELDS, TIME_FIELD, VALUE_ISSUES
from shoptrail.operators.skew import row_block
from shoptrail.operators.volume import flag_sigma_outliers, flag_cardinality_spikes
from shoptrail.session import materialize

SAMPLE_SIZE = 100

SOURCE_KEY = ("source",)


def audited_fields(time_field: str = TIME_FIELD) -> list[str]:
    """Return the names of the columns that the audit checks."""
    return ["event_name", time_field, *NULL_CHECKED_FIELDS, "event_properties"]


def _select_report_columns(checked_df: DataFrame) -> DataFrame:
    """Select the report's input columns, using null for any missing from the export."""
    string_cols = (
        row_checks.column_or_null(checked_df, n).alias(n)
        for n in ("event_name", *NULL_CHECKED_FIELDS)
    )
    return checked_df.select(
        *SOURCE_KEY, "row_id", *string_cols, *row_checks.CHECK_COLUMNS
    )


def _aggregate_counts(events_df: DataFrame) -> DataFrame:
    """Compute row counts, null counts and the minimum ``row_id`` per currency and invalid ``value``."""
    invalid_value = F.when(F.col("bad_number"), F.col("value")).alias("value")
    return events_df.groupBy(*SOURCE_KEY, "currency", "bad_number", invalid_value).agg(
        F.min("row_id").alias("row_id"),
        F.count("*").alias("total_rows"),
        *(
            F.count_if(F.col(name).isNull()).alias(f"{name}_nulls")
            for name in NULL_CHECKED_FIELDS
        ),
    )


def _totals_by_source(counts_df: DataFrame) -> DataFrame:
    count_cols = ["total_rows", *(f"{name}_nulls" for name in NULL_CHECKED_FIELDS)]
    return counts_df.groupBy(*SOURCE_KEY).agg(
        *(F.sum(name).alias(name) for name in count_cols)
    )


def _first_invalid_number(counts_df: DataFrame) -> DataFrame:
    first_invalid = F.min_by("value", "row_id").alias("first_bad_number")
    return counts_df.filter("bad_number").groupBy(*SOURCE_KEY).agg(first_invalid)


def _collect_check_failures(
    events_df: DataFrame, shopper_events_df: DataFrame, duplicates_df: DataFrame
) -> DataFrame:
    """Return one row for each ``row_id`` and each ``check`` that it fails."""
    row_level_failures = F.array(
        F.when(F.col("bad_timestamp"), "bad_timestamp"),
        F.when(F.col("malformed_json"), "malformed_json"),
        "value_issue",
    )

    def label_failures(df: DataFrame, check: Column) -> DataFrame:
        return df.select(*SOURCE_KEY, "row_id", check.alias("check"))

    return (
        label_failures(events_df, F.explode(row_level_failures))
        .filter(F.col("check").isNotNull())
        .union(label_failures(duplicates_df, F.lit("duplicate")))
        .union(
            label_failures(
                purchases_without_cart(shopper_events_df, "parsed_ts", SOURCE_KEY),
                F.lit("sequence"),
            )
        )
    )


def _count_and_sample_failures(failures_df: DataFrame, sample_size: int) -> DataFrame:
    """Build a map per source from each check to its exact failure count and lowest row ids.

    To limit memory use, ids are collected per bounded block of rows and kept only for the
    leading blocks needed to fill the sample.
    """

    def sample_lowest_ids(ids: Column) -> Column:
        return F.slice(F.sort_array(ids), 1, sample_size).alias("sample")

    block_window = Window.partitionBy(*SOURCE_KEY, "check").orderBy("block")
    is_sampled_block = F.sum("count").over(block_window) - F.col("count") < sample_size
    return (
        failures_df.groupBy(
            *SOURCE_KEY, "check", row_block(F.col("row_id")).alias("block")
        )
        .agg(F.count("*").alias("count"), sample_lowest_ids(F.collect_list("row_id")))
        .withColumn("sample", F.when(is_sampled_block, F.col("sample")))
        .groupBy(*SOURCE_KEY, "check")
        .agg(
            F.sum("count").alias("count"),
            sample_lowest_ids(F.flatten(F.collect_list("sample"))),
        )
        .groupBy(*SOURCE_KEY)
        .agg(_sorted_map(F.col("check"), F.struct("count", "sample")).alias("checks"))
    )


def _sorted_map(key: Column, value: Column, filter_col: str | None = None) -> Column:
    entry = F.struct(key, value)
    entries = F.collect_list(
        entry if filter_col is None else F.when(F.col(filter_col), entry)
    )
    return F.map_from_entries(F.sort_array(entries))


def _compute_daily_metrics(events_df: DataFrame) -> DataFrame:
    daily_df = events_df.groupBy(
        *SOURCE_KEY, F.to_date("parsed_ts").alias("event_date")
    ).agg(
        F.count("*").alias("event_count"),
        F.count_distinct("user_id").alias("distinct_values"),
    )
    gap_filled_df = fill_gaps(daily_df, "event_date", by=SOURCE_KEY)
    flagged_df = flag_cardinality_spikes(
        flag_sigma_outliers(gap_filled_df, SOURCE_KEY), SOURCE_KEY
    )
    date_key = F.col("event_date").cast("string")
    event_count = F.col("event_count")
    user_count = F.col("distinct_values")
    return flagged_df.groupBy(*SOURCE_KEY).agg(
        _sorted_map(date_key, event_count).alias("volume_by_period"),
        _sorted_map(date_key, event_count, "is_anomaly").alias("volume_anomalies"),
        _sorted_map(date_key, user_count).alias("user_unique_by_day"),
        _sorted_map(date_key, F.col("growth"), "is_spike").alias("user_spikes"),
    )


def _summarise_currencies(counts_df: DataFrame) -> DataFrame:
    sorted_currencies = F.sort_array(F.collect_list("currency")).alias("currencies")
    currencies_df = distinct_currencies(counts_df, SOURCE_KEY)
    return currencies_df.groupBy(*SOURCE_KEY).agg(
        F.count("*").alias("currency_count"), sorted_currencies
    )


def _merge_by_source(dfs: Sequence[DataFrame]) -> DataFrame:
    """Merge DataFrames that each have at most one row per source, using a single shuffle."""
    union_df = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
    metric_cols = [name for name in union_df.columns if name not in SOURCE_KEY]
    return union_df.groupBy(*SOURCE_KEY).agg(
        *(F.any_value(name, True).alias(name) for name in metric_cols)
    )


def _build_detail_columns(time_field: str) -> dict[str, Column]:
    def if_present(name: str, metric: Column) -> Column:
        return F.when(F.array_contains("present_fields", name), metric)

    def failure_count(check: str) -> Column:
        return F.coalesce(F.col("checks")[check]["count"], F.lit(0))

    def failure_sample(check: str) -> Column:
        return F.coalesce(F.col("checks")[check]["sample"], F.array())

    def null_count(name: str) -> Column:
        return if_present(name, F.coalesce(f"{name}_nulls", F.lit(0)))

    bad_number = F.col("first_bad_number")
    type_issue = F.struct(
        F.lit("value_parse_error").alias("check"),
        row_checks.number_error_message(bad_number).alias("message"),
    )
    daily_metric_cols = (
        "volume_by_period",
        "volume_anomalies",
        "user_unique_by_day",
        "user_spikes",
    )
    return {
        "missing_fields": F.array_except(
            F.lit(["event_name", time_field]), "present_fields"
        ),
        "null_counts": F.struct(
            *(null_count(name).alias(name) for name in NULL_CHECKED_FIELDS)
        ),
        "type_issues": F.array_compact(
            F.array(F.when(bad_number.isNotNull(), type_issue))
        ),
        "bad_timestamps_count": if_present(time_field, failure_count("bad_timestamp")),
        "bad_timestamps_sample": failure_sample("bad_timestamp"),
        "duplicate_transaction_count": failure_count("duplicate"),
        "duplicate_transaction_sample": failure_sample("duplicate"),
        "revenue_issues_summary": F.struct(
            *(
                if_present("value", failure_count(issue)).alias(issue)
                for issue in VALUE_ISSUES
            ),
            (~F.array_contains("present_fields", "value")).alias("missing_value_field"),
        ),
        "revenue_issues_sample": F.struct(
            *(failure_sample(issue).alias(issue) for issue in VALUE_ISSUES)
        ),
        "event_sequence_issues_count": failure_count("sequence"),
        "event_sequence_issues_sample": failure_sample("sequence"),
        **{name: F.coalesce(name, F.create_map()) for name in daily_metric_cols},
        "malformed_event_properties_count": failure_count("malformed_json"),
        "malformed_event_properties_sample": failure_sample("malformed_json"),
        "currency_count": F.coalesce("currency_count", F.lit(0)),
        "unique_currencies": F.coalesce("currencies", F.array()),
        "identity_nulls": F.struct(
            null_count("user_id").alias("user_id_nulls"),
            null_count("client_id").alias("client_id_nulls"),
        ),
    }


def fail_reasons(details: Column) -> Column:
    """Return the reasons the audit fails. Any missing value counts, even on a page view."""
    counts_by_reason = {
        "required_fields_missing": F.size(details["missing_fields"]),
        "duplicate_transactions": details["duplicate_transaction_count"],
        "revenue_has_nulls": details["revenue_issues_summary"]["nan"],
        "negative_revenue": details["revenue_issues_summary"]["negative"],
        "volume_anomalies": F.size(details["volume_anomalies"]),
    }
    return F.array_compact(
        F.array(*(F.when(n > 0, reason) for reason, n in counts_by_reason.items()))
    )


def build_report(
    checked_df: DataFrame,
    sources_df: DataFrame,
    time_field: str = TIME_FIELD,
    sample_size: int = SAMPLE_SIZE,
    shopper_events_df: DataFrame | None = None,
    duplicates_df: DataFrame | None = None,
) -> DataFrame:
    """Build one row with a ``summary`` and ``details`` per source, auditing each independently.

    ``checked_df`` is the output of ``with_row_checks`` with a ``source`` column. It is scanned
    several times, so it should be materialized. ``sources_df`` lists every ``source``, including
    empty ones, with its ``present_fields`` and the ``rejected_lines`` that could not be parsed.
    ``shopper_events_df`` replaces ``checked_df`` in the check for purchases without a cart.
    ``duplicates_df`` is an optional precomputed ``find_rows_with_duplicate_id`` result for
    ``checked_df``.
    """
    events_df = _select_report_columns(checked_df)
    if duplicates_df is None:
        duplicates_df = find_rows_with_duplicate_id(events_df, by=SOURCE_KEY)
    failures_df = _collect_check_failures(
        events_df,
        checked_df if shopper_events_df is None else shopper_events_df,
        duplicates_df,
    )
    counts_df = materialize(_aggregate_counts(events_df))
    metrics_df = _merge_by_source(
        [
            sources_df,
            _totals_by_source(counts_df),
            _first_invalid_number(counts_df),
            _count_and_sample_failures(failures_df, sample_size),
            _compute_daily_metrics(events_df),
            _summarise_currencies(counts_df),
        ]
    )
    details = F.struct(
        *(
            metric.alias(name)
            for name, metric in _build_detail_columns(time_field).items()
        )
    )
    reasons = fail_reasons(F.col("details"))
    summary = F.struct(
        F.coalesce("total_rows", F.lit(0)).alias("total_rows"),
        "rejected_lines",
        (F.size("details.missing_fields") == 0).alias("required_fields_present"),
        (F.size(reasons) > 0).alias("failed"),
        reasons.alias("fail_reasons"),
    ).alias("summary")
    return metrics_df.withColumn("details", details).select(
        *SOURCE_KEY, summary, "details"
    )


def max_sampled_row_id(
    report_df: DataFrame, sample_size: int = SAMPLE_SIZE
) -> int | None:
    """Return an upper bound on ``row_id`` for each source's first ``sample_size`` failing rows.

    Each of those rows is among the first failures of at least one check, so the report's samples
    contain them all. Returns ``None`` if no row fails.
    """
    checks = ("bad_timestamps", "duplicate_transaction", "malformed_event_properties")
    sampled_ids = F.concat(
        *(f"details.{check}_sample" for check in checks),
        *(f"details.revenue_issues_sample.{issue}" for issue in VALUE_ISSUES),
    )
    lowest_ids = F.slice(F.sort_array(F.array_distinct(sampled_ids)), 1, sample_size)
    return report_df.agg(F.max(F.array_max(lowest_ids))).first()[0]


def scorecard(report_df: DataFrame) -> DataFrame:
    """Flatten the report into a table of counts and pass/fail status."""
    details = F.col("details")
    metrics = {
        "total_rows": F.col("summary.total_rows"),
        "rejected_lines": F.col("summary.rejected_lines"),
        "missing_fields": F.array_join(details["missing_fields"], ","),
        "user_id_nulls": details["null_counts"]["user_id"],
        "client_id_nulls": details["null_counts"]["client_id"],
        "bad_timestamp_rows": details["bad_timestamps_count"],
        "duplicate_transaction_rows": details["duplicate_transaction_count"],
        "sequence_issue_rows": details["event_sequence_issues_count"],
        "malformed_json_rows": details["malformed_event_properties_count"],
        **{
            f"{issue}_values": details["revenue_issues_summary"][issue]
            for issue in VALUE_ISSUES
        },
        "value_parse_error": F.size(details["type_issues"]) > 0,
        "anomalous_days": F.size(details["volume_anomalies"]).cast("bigint"),
        "user_spike_days": F.size(details["user_spikes"]).cast("bigint"),
        "currencies": details["currency_count"],
        "fail_reasons": F.array_join("summary.fail_reasons", ","),
        "failed": F.col("summary.failed"),
    }
    return report_df.select(
        *SOURCE_KEY, *(metric.alias(name) for name, metric in metrics.items())
    )
