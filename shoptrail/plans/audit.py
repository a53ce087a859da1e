"""Data quality audit job: validate exported files and write a summary report and the failing rows.

An audit writes the following subdirectories to its output directory and never overwrites them:

* ``dq_summary``: the report as one JSON document per source.
* ``dq_issues_sample``: the first failing rows as CSV.
* ``dq_full_issues``: all failing rows as CSV (optional).
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions.event_names import is_audit_cart, is_audit_purchase
from shoptrail.functions.reshaping import pushdown_barrier
from shoptrail.functions.text import literal_column
from shoptrail.operators import audit_report, row_checks
from shoptrail.operators.audit_report import SAMPLE_SIZE, SOURCE_KEY
from shoptrail.operators.duplicates import find_rows_with_duplicate_id
from shoptrail.operators.row_checks import TIME_FIELD
from shoptrail.session import materialize, run_concurrently
from shoptrail.sources import csv_exports, csv_files, filesystem, jsonl_files
from shoptrail.sources.lines import read_lines
from shoptrail.sources.schemas import EXPORT_COLUMNS

FORMATS = ("csv", "jsonl")


def _validate_format(file_format: str) -> None:
    if file_format not in FORMATS:
        raise ValueError(
            f"file_format must be one of {', '.join(FORMATS)}; got {file_format!r}"
        )


def _validate_output_unused(spark: SparkSession, output_dir: str) -> None:
    """Fail fast if audit output already exists, before any input is read."""
    if any(
        name.startswith("dq_") for name in filesystem.list_names(spark, str(output_dir))
    ):
        raise FileExistsError(
            f"An audit already exists in {output_dir}; name a new folder"
        )


def check_file_fields(
    spark: SparkSession,
    path: str,
    file_format: str,
    required: Sequence[str] = ("event_name",),
    time_field: str = TIME_FIELD,
) -> DataFrame:
    """Check each input file for the required fields and the time field."""
    _validate_format(file_format)
    fields = list(dict.fromkeys([*required, time_field]))
    lines = read_lines(spark, path)
    if file_format == "csv":
        files = csv_files.read_headers(lines).withColumnRenamed(
            "names", "present_fields"
        )
    else:
        files = jsonl_files.describe_files(
            lines, jsonl_files.parse_records(lines, fields), fields
        )
    field_checks = row_checks.check_required_fields(files, fields)
    return field_checks.select(F.lit(file_format).alias("file_format"), "*")


def load_export(
    spark: SparkSession,
    path: str,
    file_format: str = "csv",
    time_field: str = TIME_FIELD,
    null_tokens: Sequence[str] = (),
    prepare: csv_exports.PrepareFn | None = None,
) -> csv_exports.Export:
    """Load an export as string columns plus ``row_id``, along with its rejected line count.

    An existing ``row_id`` column must be unique. If there is none, rows are numbered in input
    order. ``null_tokens`` are CSV values, such as ``NA``, to read as null. Columns added by
    ``prepare`` are computed once and materialized with the rows.
    """
    _validate_format(file_format)
    fields = list(dict.fromkeys([*EXPORT_COLUMNS, time_field]))
    if file_format == "csv":
        reserved_names = row_checks.CHECK_COLUMNS
        return csv_exports.read_export(
            spark, path, null_tokens, fields, reserved_names, prepare
        )
    return jsonl_files.read_export(spark, path, fields, prepare)


def _filter_sales_events(checked: DataFrame) -> DataFrame:
    """Keep the rows that cross-row checks need: carts, purchases and rows with a transaction id."""
    name = row_checks.column_or_null(checked, "event_name")
    has_id = row_checks.column_or_null(checked, "transaction_id").isNotNull()
    return checked.filter(has_id | is_audit_cart(name) | is_audit_purchase(name))


def _failing_rows(
    checked: DataFrame, duplicates: DataFrame | None
) -> tuple[DataFrame, DataFrame]:
    """Return rows that fail a row-level check and rows that only have a duplicate transaction id.

    Only the second, much smaller set needs a shuffle. The caller can avoid it by passing
    precomputed ``duplicates`` from ``find_rows_with_duplicate_id``.
    """
    if duplicates is None:
        duplicates = find_rows_with_duplicate_id(checked)
    columns = [*map(literal_column, row_checks.export_columns(checked)), "parsed_ts"]
    is_invalid = F.col("fails_row_check")
    return checked.filter(is_invalid).select(columns), duplicates.filter(
        ~is_invalid
    ).select(columns)


def write_issue_sample(
    checked: DataFrame,
    output_dir: str,
    sample_size: int = SAMPLE_SIZE,
    duplicates: DataFrame | None = None,
) -> DataFrame:
    """Write the first failing rows from ``with_row_checks`` as one CSV file and read it back."""
    invalid_rows, duplicate_rows = _failing_rows(checked, duplicates)
    sample = invalid_rows.union(duplicate_rows).orderBy("row_id").limit(sample_size)
    return csv_exports.write_export(sample, f"{output_dir}/dq_issues_sample")


def write_full_issues(
    checked: DataFrame, output_dir: str, duplicates: DataFrame | None = None
) -> DataFrame:
    """Write all failing rows as CSV files and read them back. Skip the write if there are none."""
    invalid_rows, duplicate_rows = _failing_rows(checked, duplicates)
    if invalid_rows.isEmpty() and duplicate_rows.isEmpty():
        return invalid_rows.limit(0)
    return csv_exports.write_export(
        invalid_rows.union(duplicate_rows), f"{output_dir}/dq_full_issues"
    )


def _write_report(
    report: DataFrame, output_dir: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    path = f"{output_dir}/dq_summary"
    report.write.partitionBy(*partition_by).json(path, ignoreNullFields=False)
    return (
        report.sparkSession.read.schema(report.schema)
        .json(path)
        .select(*report.columns)
    )


def write_summary(
    checked: DataFrame,
    output_dir: str,
    time_field: str = TIME_FIELD,
    sample_size: int = SAMPLE_SIZE,
    source: str = "export",
    rejected_lines: int | None = None,
    sales: DataFrame | None = None,
    duplicates: DataFrame | None = None,
) -> DataFrame:
    """Write the report for the output of ``with_row_checks`` as one JSON document and read it back.

    Two optional materialized subsets avoid extra scans: ``sales``, containing all carts and
    purchases, and ``duplicates``, from ``find_rows_with_duplicate_id``.
    """

    def with_source(df: DataFrame | None) -> DataFrame | None:
        # Spark would constant-fold a plain literal out of the report's windows and warn for each.
        return (
            None
            if df is None
            else df.withColumn("source", pushdown_barrier(F.lit(source)))
        )

    metadata = checked.sparkSession.range(1, numPartitions=1).select(
        F.lit(source).alias("source"),
        F.lit(row_checks.export_columns(checked)).alias("present_fields"),
        F.lit(rejected_lines).cast("bigint").alias("rejected_lines"),
    )
    report = audit_report.build_report(
        with_source(checked),
        metadata,
        time_field,
        sample_size,
        with_source(sales),
        with_source(duplicates),
    )
    return _write_report(report.coalesce(1), output_dir)


def audit_export(
    spark: SparkSession,
    path: str,
    output_dir: str,
    file_format: str = "csv",
    time_field: str = TIME_FIELD,
    sample_size: int = SAMPLE_SIZE,
    full_output: bool = False,
    null_tokens: Sequence[str] = (),
) -> DataFrame:
    """Audit the files at ``path`` as one export and return its report row.

    The files are parsed once. Missing columns and malformed lines do not fail the job: malformed
    lines are counted in ``rejected_lines``, and all other lines are audited.
    """
    _validate_output_unused(spark, output_dir)
    check_rows = partial(row_checks.with_row_checks, time_field=time_field)
    checked, rejected = load_export(
        spark, path, file_format, time_field, null_tokens, check_rows
    )
    sales = materialize(_filter_sales_events(checked))
    duplicates = materialize(find_rows_with_duplicate_id(sales))

    def write_summary_and_sample() -> DataFrame:
        report = write_summary(
            checked,
            output_dir,
            time_field,
            sample_size,
            str(path),
            rejected,
            sales,
            duplicates,
        )
        in_sample_range = F.col("row_id") <= audit_report.max_sampled_row_id(
            report, sample_size
        )
        write_issue_sample(
            checked.filter(in_sample_range), output_dir, sample_size, duplicates
        )
        return report

    steps = [write_summary_and_sample]
    if full_output:
        steps.append(lambda: write_full_issues(checked, output_dir, duplicates))
    return run_concurrently(spark, *steps)[0]


def audit_each_file(
    spark: SparkSession,
    path: str,
    output_dir: str,
    time_field: str = TIME_FIELD,
    sample_size: int = SAMPLE_SIZE,
) -> DataFrame:
    """Audit each newline-delimited JSON file separately and return one report row per file.

    All files share one set of Spark jobs, keyed by file name, so neither a high file count nor a
    single large file becomes a bottleneck. Samples in the reports are line numbers.
    """
    _validate_output_unused(spark, output_dir)
    fields = audit_report.audited_fields(time_field)
    lines = read_lines(spark, path)
    records = materialize(
        row_checks.with_row_checks(
            jsonl_files.parse_records(lines, fields), time_field
        ).drop(time_field, "event_properties")
    )
    files = materialize(jsonl_files.describe_files(lines, records, fields))

    # For files without a user_id field, check cart/purchase ordering per device (client_id).
    has_user_id = F.array_contains("present_fields", "user_id").alias("has_accounts")
    user_key = F.when(F.col("has_accounts"), F.col("user_id")).otherwise(
        F.col("client_id")
    )
    renames = {"file_name": "source", "line_no": "row_id"}
    checked = records.filter(~F.col("is_malformed")).withColumnsRenamed(renames)
    sources = files.withColumnsRenamed(renames)
    user_events = checked.join(
        sources.select(*SOURCE_KEY, has_user_id), list(SOURCE_KEY)
    ).withColumn("user_id", user_key)
    report = audit_report.build_report(
        checked, sources, time_field, sample_size, user_events
    )
    report_with_file = report.withColumn("file", F.col("source"))
    return _write_report(report_with_file, output_dir, partition_by=["file"]).drop(
        "file"
    )
