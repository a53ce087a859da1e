"""Data-quality queries on the app's flat export, ``flat_events``."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.operators import (
    distributions,
    duplicates,
    free_form_times,
    identity,
    ordering,
    row_checks,
    sketches,
    volume,
)
from shoptrail.plans import audit, cleaning, issue_exports
from shoptrail.queries.defaults import AS_OF, TRACKING_START
from shoptrail.session import new_work_dir
from shoptrail.sources.tables import read_table


def _read_flat_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "flat_events")


def normalize_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize event timestamps of mixed formats and time zones to UTC; null if unparseable."""
    return row_checks.normalize_timestamps(_read_flat_events(spark, data_dir)).select(
        "row_id", "parsed_ts"
    )


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values in the identity, order, monetary and session columns."""
    fields = (*row_checks.NULL_CHECKED_FIELDS, "session_id")
    return row_checks.null_counts(_read_flat_events(spark, data_dir), fields)


def identity_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events that are missing an account ID, a device ID, or both."""
    return row_checks.identity_nulls(_read_flat_events(spark, data_dir))


def numeric_type_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the amount column for non-numeric values and report the first invalid row."""
    return row_checks.numeric_type_issues(_read_flat_events(spark, data_dir))


def bad_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events whose timestamp string is present but cannot be parsed."""
    return row_checks.bad_timestamps(_read_flat_events(spark, data_dir))


def guess_free_form_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a best-effort value for each unparseable timestamp and report the assumed format."""
    return free_form_times.guess_free_form_timestamps(
        _read_flat_events(spark, data_dir)
    )


def read_partner_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the timestamps in ``partner_events`` using each sender's date format."""
    return free_form_times.parse_timestamps_by_sender(
        read_table(spark, data_dir, "partner_events")
    )


def malformed_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events whose properties are not valid JSON."""
    return row_checks.malformed_json(_read_flat_events(spark, data_dir))


def revenue_value_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events without a positive amount, labelled negative, zero or nan."""
    return row_checks.revenue_value_issues(_read_flat_events(spark, data_dir))


def product_reference_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cart and purchase events whose product is missing or not in the catalog."""
    catalog = read_table(spark, data_dir, "product_catalog")
    return row_checks.product_reference_issues(
        _read_flat_events(spark, data_dir), catalog
    )


def duplicate_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all events with a duplicate transaction ID."""
    return duplicates.duplicate_transactions(_read_flat_events(spark, data_dir))


def duplicate_event_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate event IDs and flag those whose records conflict."""
    return duplicates.duplicate_event_ids(_read_flat_events(spark, data_dir))


def purchases_without_cart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return purchases with no prior add-to-cart event from the same user."""
    return ordering.purchases_without_cart(_read_flat_events(spark, data_dir))


def timestamp_range_and_order(
    spark: SparkSession,
    data_dir: str,
    earliest: datetime = TRACKING_START,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Return events that predate tracking, are dated in the future, or are out of order."""
    return ordering.timestamp_range_and_order(
        _read_flat_events(spark, data_dir), earliest, as_of
    )


def volume_anomalies(
    spark: SparkSession, data_dir: str, period: str = "day"
) -> DataFrame:
    """Count events per day and flag days more than three standard deviations from the mean."""
    return volume.volume_anomalies(_read_flat_events(spark, data_dir), period=period)


def volume_by_period(
    spark: SparkSession, data_dir: str, period: str = "hour"
) -> DataFrame:
    """Count events per hour, zero-filling gaps to show when an outage started and ended."""
    return volume.volume_by_period(_read_flat_events(spark, data_dir), period=period)


def clipped_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return days with anomalous volume, including those masked by a larger anomaly."""
    return volume.clipped_volume_anomalies(_read_flat_events(spark, data_dir))


def cardinality_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct users and products per day and flag days when a count more than doubles."""
    return volume.cardinality_spikes(
        _read_flat_events(spark, data_dir), ["user_id", "product_id"]
    )


def approx_daily_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users per day and per trailing week."""
    return sketches.approx_daily_users(_read_flat_events(spark, data_dir))


def distinct_currencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct currency values, without normalization."""
    return distributions.distinct_currencies(_read_flat_events(spark, data_dir))


def currency_inconsistencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions with mixed, missing or invalid currencies."""
    return distributions.currency_inconsistencies(_read_flat_events(spark, data_dir))


def distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure daily drift in event name and currency distributions against the first week."""
    return distributions.distribution_drift(_read_flat_events(spark, data_dir))


def timezone_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time zones found in each day's event timestamps."""
    return distributions.timezone_anomalies(_read_flat_events(spark, data_dir))


def value_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return purchase amounts outside the IQR fences for their currency."""
    return distributions.value_outliers(_read_flat_events(spark, data_dir))


def stitch_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each account and device to its resolved identity."""
    return identity.stitch_identities(_read_flat_events(spark, data_dir))


def infer_missing_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer an event's missing account when its device's identity has exactly one account."""
    return identity.infer_missing_users(_read_flat_events(spark, data_dir))


def export_issue_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the first 100 failing events to CSV for manual review and read them back."""
    checked_df = row_checks.with_row_checks(_read_flat_events(spark, data_dir))
    return audit.write_issue_sample(checked_df, new_work_dir(spark, "audit"))


def export_full_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all failing events to CSV and read them back."""
    checked_df = row_checks.with_row_checks(_read_flat_events(spark, data_dir))
    return audit.write_full_issues(checked_df, new_work_dir(spark, "audit"))


def export_issues_by_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export failing events to CSV by check and read back one row per event and failed check."""
    exports = issue_exports.write_issues_by_check(
        _read_flat_events(spark, data_dir), new_work_dir(spark, "issues")
    )
    return issue_exports.list_issues(exports)


def write_cleaned_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean and quarantine tables and read back each event's outcome."""
    outputs = cleaning.write_cleaned_events(
        _read_flat_events(spark, data_dir), new_work_dir(spark, "cleaned")
    )
    clean_df = outputs.clean.withColumn("outcome", F.lit(cleaning.CLEAN))
    combined_df = clean_df.unionByName(outputs.quarantine)
    return combined_df.select("row_id", "event_id", "parsed_ts", "amount", "outcome")
