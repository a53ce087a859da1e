"""Run the audit's row-level data quality checks on a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoptrail.operators import row_checks
from shoptrail.operators.row_checks import TIME_FIELD, VALUE_ISSUES, column_or_null
from shoptrail.session import run_concurrently
from shoptrail.sources.growing_table import BatchPartitionedTable
from shoptrail.sources.stored_table import VersionedTable
from shoptrail.streaming.runner import start_foreach_batch


def defect_count_table(spark: SparkSession, target: str) -> VersionedTable:
    """Return the table of ``count_daily_defects`` results for all rows processed so far."""
    return VersionedTable(spark, f"{target}/daily_counts")


def quarantine_table(spark: SparkSession, target: str) -> BatchPartitionedTable:
    """Return the table of rows that failed validation, with the result of each check."""
    return BatchPartitionedTable(spark, f"{target}/quarantine")


def count_daily_defects(checked_df: DataFrame) -> DataFrame:
    """Count rows and defects per event date. Rows without a valid timestamp get a null date."""
    defect_conditions = {
        "bad_timestamp_rows": F.col("bad_timestamp"),
        "malformed_json_rows": F.col("malformed_json"),
        **{f"{issue}_values": F.col("value_issue") == issue for issue in VALUE_ISSUES},
        "user_id_nulls": column_or_null(checked_df, "user_id").isNull(),
        "client_id_nulls": column_or_null(checked_df, "client_id").isNull(),
        "failing_rows": F.col("fails_row_check"),
    }
    return checked_df.groupBy(F.to_date("parsed_ts").alias("event_date")).agg(
        F.count("*").alias("total_rows"),
        *(
            F.count_if(condition).alias(name)
            for name, condition in defect_conditions.items()
        ),
    )


def start_audit(
    events: DataFrame,
    target: str,
    time_field: str = TIME_FIELD,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain daily counts in ``defect_count_table`` and quarantine failing rows exactly once."""
    table = defect_count_table(events.sparkSession, target)

    def audit_batch(batch_df: DataFrame, batch_name: str) -> None:
        spark = batch_df.sparkSession
        checked_df = row_checks.with_row_checks(batch_df, time_field)
        counts = count_daily_defects(checked_df)
        if table.exists():
            sum_exprs = (F.sum(column).alias(column) for column in counts.columns[1:])
            counts = (
                counts.unionByName(table.read()).groupBy("event_date").agg(*sum_exprs)
            )
        invalid_df = checked_df.filter("fails_row_check").drop("fails_row_check")
        run_concurrently(
            spark,
            lambda: table.replace(counts, batch_name),
            lambda: quarantine_table(spark, target).append(invalid_df, batch_name),
        )

    return start_foreach_batch(events, target, audit_batch, interval, rewrites=[table])
