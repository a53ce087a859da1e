"""Export the failing rows of each audit check to separate CSV files, in full and as a sample.

A combined sample is dominated by the most common failure and does not show which check failed.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions.text import literal_column
from shoptrail.operators.audit_report import SAMPLE_SIZE
from shoptrail.operators.duplicates import duplicate_transactions
from shoptrail.operators.ordering import purchases_without_cart
from shoptrail.operators.row_checks import (
    TIME_FIELD,
    VALUE_ISSUES,
    column_or_null,
    with_row_checks,
    nullify_empty_strings,
)
from shoptrail.operators.skew import row_block
from shoptrail.session import materialize
from shoptrail.sources.csv_exports import EXPORT_OPTIONS
from shoptrail.sources.stored_table import VersionedTable

SAMPLE_SUFFIX = "_sample"


class IssueExports(NamedTuple):
    """The full and sampled failing rows, each with its ``check_name`` and all source columns."""

    full: DataFrame
    samples: DataFrame


def failing_rows_by_check(events: DataFrame, time_field: str = TIME_FIELD) -> DataFrame:
    """Return each row once per failed check, with ``check_name`` as the first column."""

    def with_check_name(df: DataFrame, check: Column) -> DataFrame:
        return df.select(
            check.alias("check_name"), *map(literal_column, events.columns)
        )

    failed_checks = F.array(
        F.when(F.col("bad_timestamp"), "bad_timestamps"),
        F.when(F.col("malformed_json"), "malformed_json"),
        F.concat("value_issue", F.lit("_values")),
    )
    row_level = with_check_name(
        with_row_checks(events, time_field), F.explode(failed_checks)
    )
    duplicates, missing_cart = (
        failures.select("row_id", F.lit(name).alias("_check"))
        for name, failures in (
            ("duplicate_transactions", duplicate_transactions(events)),
            ("purchases_without_cart", purchases_without_cart(events, time_field)),
        )
    )
    flagged = materialize(duplicates.union(missing_cart))
    cross_row = nullify_empty_strings(events).join(flagged, "row_id")
    return row_level.dropna(subset="check_name").union(
        with_check_name(cross_row, F.col("_check"))
    )


def _sample_per_check(failing: DataFrame, sample_size: int) -> DataFrame:
    """Keep the first rows per check, limiting each block first to avoid skew on common failures."""
    for partition_cols in (["check_name", row_block(F.col("row_id"))], ["check_name"]):
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy("row_id")
        )
        failing = failing.withColumn("_place", row_number).filter(
            F.col("_place") <= sample_size
        )
    return failing.drop("_place")


def write_issues_by_check(
    events: DataFrame,
    target: str,
    time_field: str = TIME_FIELD,
    sample_size: int = SAMPLE_SIZE,
) -> IssueExports:
    """Overwrite the exports at ``target`` and read them back.

    Each failing check gets the partitions ``export=<check>`` and ``export=<check>_sample`` in one
    versioned table; the sample is a single file in input order. A rerun replaces all partitions
    atomically, so a check that now passes leaves no stale output.
    """
    failing = materialize(failing_rows_by_check(events, time_field))
    export = F.col("export")
    samples = _sample_per_check(failing, sample_size)
    combined = failing.withColumn("export", F.col("check_name")).union(
        samples.withColumn("export", F.concat("check_name", F.lit(SAMPLE_SUFFIX)))
    )
    options = {**EXPORT_OPTIONS, "format": "csv", "multiLine": True}
    table = VersionedTable(
        events.sparkSession, target, partition_by="export", **options
    )
    table.replace(combined.sortWithinPartitions(export, "row_id"))
    written = table.read()
    is_sample = export.endswith(SAMPLE_SUFFIX)
    return IssueExports(
        *(written.filter(cond).drop(export) for cond in (~is_sample, is_sample))
    )


def list_issues(exports: IssueExports, time_field: str = TIME_FIELD) -> DataFrame:
    """List the user, event name, checked value and ``in_sample`` flag per check and failing row."""
    full = exports.full
    check_name = F.col("check_name")
    fields = {
        "bad_timestamps": time_field,
        "duplicate_transactions": "transaction_id",
        "purchases_without_cart": "event_name",
        "malformed_json": "event_properties",
        **{f"{issue}_values": "value" for issue in VALUE_ISSUES},
    }
    values = (
        F.when(check_name == check, column_or_null(full, name))
        for check, name in fields.items()
    )
    sampled = exports.samples.select(
        "check_name", "row_id", F.lit(True).alias("in_sample")
    )
    return full.join(sampled, ["check_name", "row_id"], "left").select(
        "check_name",
        "row_id",
        *(column_or_null(full, name).alias(name) for name in ("user_id", "event_name")),
        F.coalesce(*values).alias("checked_value"),
        F.col("in_sample").isNotNull().alias("in_sample"),
    )
