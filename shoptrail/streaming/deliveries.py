"""Monitor daily deliveries as their files arrive."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoptrail.operators import load_health
from shoptrail.operators.staging import parse_staging_fields
from shoptrail.plans.monitoring import MonitoringStore, delivery_days
from shoptrail.session import materialize
from shoptrail.sources.csv_files import parse_by_position
from shoptrail.sources.csv_records import has_odd_quotes, merge_multiline_records
from shoptrail.sources.growing_table import BatchPartitionedTable
from shoptrail.sources.lines import assign_line_numbers, with_source_metadata
from shoptrail.sources.schemas import TEXT_FILE, TRACKER_COLUMNS
from shoptrail.sources.stored_table import get_partition_values
from shoptrail.streaming.runner import arriving_files, start_foreach_batch


def arriving_deliveries(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the lines of the tracker's CSV files in a folder and its subfolders.

    A file's ``delivery_date`` is the last date in its path, as in ``events_2025-03-02.csv`` or
    ``2025-03-02/part-1.csv``, falling back to its modification date. Large files are split.
    """
    text_df = arriving_files(
        spark, folder, TEXT_FILE, "text", files_per_batch, lineSep="\n"
    )
    path_date = F.regexp_extract(
        "_metadata.file_path", r".*(\d{4}-\d\d-\d\d)", 1
    ).try_cast("date")
    modified_date = F.to_date("_metadata.file_modification_time")
    return with_source_metadata(
        text_df.withColumn("delivery_date", F.coalesce(path_date, modified_date))
    )


def parse_delivered_events(text_df: DataFrame) -> DataFrame:
    """Parse one micro-batch of ``arriving_deliveries`` into the tracker's columns by position.

    Unlike ``load_staging``, this drops no lines. A malformed line becomes an event with null
    fields and is counted as a bad timestamp; it never prevents later lines from being parsed.
    """
    flagged_df = text_df.withColumn("is_odd", has_odd_quotes(F.col("value")))
    lines, splits = assign_line_numbers(
        flagged_df, per_file=["delivery_date"], per_line=["is_odd"]
    )
    num_columns = F.lit(len(TRACKER_COLUMNS)).alias("width")
    files = materialize(
        splits.select("file_name", "delivery_date", num_columns).distinct()
    )
    headers = files.select("file_name", F.lit(1).alias("header_line"))
    records = parse_by_position(merge_multiline_records(lines, files), headers)
    return records.join(files, "file_name").select(*TRACKER_COLUMNS, "delivery_date")


def start_delivery_monitor(
    deliveries: DataFrame, target: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain one run per calendar day, with its alerts, in the ``MonitoringStore`` at ``target``.

    A delivery may span micro-batches, so its per-order aggregates are persisted and its run is
    updated with each new file. Missing days before the latest delivery are recorded as empty.
    """
    spark = deliveries.sparkSession
    date_col = F.col("delivery_date")
    order_agg_table = BatchPartitionedTable(
        spark, f"{target}/order_tallies", partition_by="delivery_date"
    )
    store = MonitoringStore(spark, target)

    def update_metrics(batch_df: DataFrame, batch_name: str) -> None:
        staged_df = parse_staging_fields(parse_delivered_events(batch_df))
        order_agg_table.append(
            load_health.aggregate_by_order(staged_df, ["delivery_date"]), batch_name
        )

        batch_dates_df = order_agg_table.read_batch(batch_name).select(date_col)
        batch_dates = get_partition_values(batch_dates_df, date_col)
        days = delivery_days(batch_dates_df.union(_get_recorded_dates(store)))
        days_to_update = days.filter(date_col.isin(batch_dates)).union(
            store.unrecorded(days.filter(~date_col.isin(batch_dates)))
        )
        store.revise(
            load_health.daily_metrics(order_agg_table.read(batch_dates), days_to_update)
        )

    history_tables = [store.metrics, store.alerts]
    return start_foreach_batch(
        deliveries, target, update_metrics, interval, rewrites=history_tables
    )


def record_missed_deliveries(store: MonitoringStore, through: date) -> None:
    """Record an empty, critical run for every day up to ``through`` that has no run yet.

    A stream cannot detect that the latest file is missing, so call this at the daily deadline,
    once the stream has caught up. If the file arrives late, the stream updates the run.
    """
    days = delivery_days(_get_recorded_dates(store), last_day=through)
    store.record(load_health.empty_run_metrics(days))


def _get_recorded_dates(store: MonitoringStore) -> DataFrame:
    return store.recorded_runs().select(F.col("run_date").alias("delivery_date"))
