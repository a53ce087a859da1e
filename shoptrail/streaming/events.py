"""Streaming jobs that append enriched or deduplicated events to a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoptrail.operators.duplicates import deduplicate_events
from shoptrail.operators.enrichment import enrich_events
from shoptrail.operators.row_checks import nullify_empty_strings
from shoptrail.session import materialize
from shoptrail.sources.growing_table import BatchPartitionedTable
from shoptrail.sources.stored_table import (
    NUM_BUCKETS,
    hash_bucket,
    get_partition_values,
)
from shoptrail.streaming.runner import start_foreach_batch


def event_table(spark: SparkSession, target: str) -> BatchPartitionedTable:
    """Return the table of events written by the job at ``target``."""
    return BatchPartitionedTable(spark, f"{target}/events")


def start_enrichment(
    raw: DataFrame, target: str, interval: str | None = None
) -> StreamingQuery:
    """Enrich each raw event, add its ``event_date`` and append it to ``event_table``."""

    def append_batch(batch_df: DataFrame, batch_name: str) -> None:
        event_table(batch_df.sparkSession, target).append(batch_df, batch_name)

    enriched_df = enrich_events(raw).withColumn("event_date", F.to_date("event_ts"))
    return start_foreach_batch(enriched_df, target, append_batch, interval)


def start_dropping_repeats(
    events: DataFrame,
    target: str,
    interval: str | None = None,
    buckets: int = NUM_BUCKETS,
) -> StreamingQuery:
    """Deduplicate events by ID, keeping the first arrival, and append them to ``event_table``.

    Rows without an event ID are always appended.

    ``dropDuplicates`` would keep an arbitrary duplicate within a batch and hold every ID in state
    forever. Instead, only the IDs are persisted, in a hash-bucketed table. ``buckets`` must not
    change for a given target. A batch reads only the buckets its IDs hash to and rewrites none.
    """

    def deduplicate_batch(batch_df: DataFrame, batch_name: str) -> None:
        table = event_table(batch_df.sparkSession, target)
        if table.has_taken(batch_name):
            return
        seen_id_table = BatchPartitionedTable(
            batch_df.sparkSession, f"{target}/event_ids", partition_by="bucket"
        )
        ids = batch_df.select(
            "event_id", hash_bucket(["event_id"], buckets).alias("bucket")
        )
        ids = ids.dropna().distinct()
        if seen_id_table.exists():
            ids = materialize(ids)
            seen_ids = seen_id_table.read(get_partition_values(ids, "bucket")).select(
                "event_id"
            )
            ids = ids.join(
                seen_ids.join(ids, "event_id", "left_semi"), "event_id", "left_anti"
            )
        seen_id_table.append(ids, batch_name)
        new_events = deduplicate_events(batch_df).join(
            seen_id_table.read_batch(batch_name), "event_id", "left_semi"
        )
        table.append(
            batch_df.filter(F.col("event_id").isNull()).unionByName(new_events),
            batch_name,
        )

    return start_foreach_batch(
        nullify_empty_strings(events), target, deduplicate_batch, interval
    )
