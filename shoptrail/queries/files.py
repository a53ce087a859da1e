"""Queries on the archives of delivered files, ``csv_lines`` and ``jsonl_lines``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.operators.audit_report import scorecard
from shoptrail.operators.staging import STAGING_COLUMNS
from shoptrail.plans import audit, imports
from shoptrail.session import new_work_dir
from shoptrail.sources import csv_files, jsonl_files
from shoptrail.sources.tables import read_table, table_path


def read_events_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each tracker CSV file using its own header, flagging malformed lines."""
    return csv_files.read_events_csv(spark, table_path(data_dir, "csv_lines"))


def rejected_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the rejection reasons per tracker file and locate the first rejected line."""
    lines = read_table(spark, data_dir, "csv_lines")
    return csv_files.summarize_defects(csv_files.parse_by_header(lines))


def read_events_jsonl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the JSONL exports with every field as a string, flagging malformed lines."""
    return jsonl_files.read_events_jsonl(spark, table_path(data_dir, "jsonl_lines"))


def missing_required_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each delivered file for event name and timestamp fields, ahead of any other check."""
    csv_path = table_path(data_dir, "csv_lines")
    jsonl_path = table_path(data_dir, "jsonl_lines")
    return audit.check_file_fields(
        spark, csv_path, "csv", time_field="timestamp"
    ).union(audit.check_file_fields(spark, jsonl_path, "jsonl"))


def audit_jsonl_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each JSONL export separately and return its counts and pass/fail status."""
    output_dir = new_work_dir(spark, "audit")
    report = audit.audit_each_file(
        spark, table_path(data_dir, "jsonl_lines"), output_dir
    )
    return scorecard(report).select(
        F.col("source").alias("file_name"),
        F.col("total_rows").alias("records"),
        "rejected_lines",
        "missing_fields",
        "bad_timestamp_rows",
        "duplicate_transaction_rows",
        "sequence_issue_rows",
        "malformed_json_rows",
        "nan_values",
        "negative_values",
        "anomalous_days",
        "fail_reasons",
        "failed",
    )


def load_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all tracker files by column position and return the monitoring staging table."""
    target_path = new_work_dir(spark, "staging")
    load_result = imports.load_staging(
        spark, table_path(data_dir, "csv_lines"), target_path
    )
    return load_result.staged.select(*STAGING_COLUMNS)


def import_and_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the tracker files and return first- and last-click attribution of their purchases."""
    target_path = new_work_dir(spark, "import")
    _, model = imports.import_and_transform(
        spark, table_path(data_dir, "csv_lines"), target_path
    )
    return model.attribution
