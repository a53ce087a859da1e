"""Load delivered CSV files into staging tables."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.operators.attribution import LOOKBACK_DAYS
from shoptrail.operators.sessions import GAP_MINUTES
from shoptrail.operators.staging import parse_staging_fields
from shoptrail.plans.curated import Model, derive_model
from shoptrail.plans.views import publish_model_views
from shoptrail.session import run_concurrently
from shoptrail.sources import csv_files
from shoptrail.sources.lines import read_lines
from shoptrail.sources.schemas import FILE_LINES, TRACKER_COLUMNS
from shoptrail.sources.stored_table import VersionedTable

log = logging.getLogger(__name__)


class LoadResult(NamedTuple):
    """The staged rows and rejected lines of a load."""

    staged: DataFrame
    rejected: DataFrame
    rejected_count: int


def _write_staging_tables(
    staged: DataFrame, records: DataFrame, path: str
) -> LoadResult:
    """Overwrite the staging table at ``path`` and the rejected lines at ``<path>_rejected``."""
    spark = staged.sparkSession
    staging = VersionedTable(spark, path)
    rejects = VersionedTable(spark, f"{path}_rejected")
    malformed = records.filter("is_malformed").select(*FILE_LINES.names, "defect")
    run_concurrently(
        spark, lambda: staging.replace(staged), lambda: rejects.replace(malformed)
    )
    rejected = rejects.read()
    if rejected_count := rejected.count():
        log.warning(
            "Left out %d malformed lines; they are in %s", rejected_count, rejects.path
        )
    return LoadResult(staging.read(), rejected, rejected_count)


def load_staging(spark: SparkSession, path: str, target: str) -> LoadResult:
    """Overwrite ``<target>/events_staging`` with the input rows, parsed for monitoring.

    Fields are mapped by position, ignoring header names.
    """
    records = csv_files.parse_by_position(read_lines(spark, path))
    staged = parse_staging_fields(
        records.filter(~F.col("is_malformed")).select(*TRACKER_COLUMNS)
    )
    return _write_staging_tables(staged, records, f"{target}/events_staging")


def import_and_transform(
    spark: SparkSession,
    path: str,
    target: str,
    gap_minutes: int = GAP_MINUTES,
    lookback_days: int = LOOKBACK_DAYS,
) -> tuple[LoadResult, Model]:
    """Overwrite ``<target>/staging_events`` with the input rows and publish the model's views.

    Fields are mapped by header name, and each row is assigned a ``row_id``.
    """
    records = csv_files.parse_by_header(read_lines(spark, path))
    staged = records.filter(~F.col("is_malformed")).select(
        F.monotonically_increasing_id().alias("row_id"), *TRACKER_COLUMNS
    )
    load_result = _write_staging_tables(staged, records, f"{target}/staging_events")
    model = derive_model(load_result.staged, gap_minutes, lookback_days)
    publish_model_views(model)
    return load_result, model
