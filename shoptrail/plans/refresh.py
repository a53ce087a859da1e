"""Incremental refresh of the transactions, sessions and attribution tables."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.operators import attribution, increments, sessions, transactions
from shoptrail.operators.attribution import CLICK_COLUMNS, ATTRIBUTED_COLUMNS
from shoptrail.operators.enrichment import enrich_events
from shoptrail.operators.sessions import SESSION_KEY
from shoptrail.operators.skew import join_null_safe
from shoptrail.operators.transactions import TRANSACTION_KEY
from shoptrail.session import materialize, run_concurrently, scratch_scope
from shoptrail.sources.growing_table import BatchPartitionedTable
from shoptrail.sources.keyed_table import KeyedTable
from shoptrail.sources.stored_table import (
    NUM_BUCKETS,
    hash_bucket,
    get_partition_values,
)

ACTION_COLUMN = "refresh_action"
RETAINED_EVENT_COLUMNS = (
    "row_id",
    "client_id",
    "event_ts",
    "page_url",
    "channel",
    "device_category",
)


class _ChangeSet(NamedTuple):
    """Rows to upsert, and existing rows to delete even if no new row replaces them."""

    rows: DataFrame
    superseded: DataFrame | None = None


class IncrementalModel:
    """Incrementally maintained tables that always match a full rebuild over all applied loads.

    Each refresh takes the raw events of one load, identified by ``load_id``. It recomputes only
    the rows the load can affect and rewrites only their partitions. Refreshes are idempotent: a
    load already applied to a table is skipped, so replays and restarts are safe. Every load must
    be applied to a table, and ``row_id`` must be unique across loads.

    Events, transactions and attribution are partitioned by day. Sessions are numbered across a
    visitor's full history and an order can receive a new line at any time, so sessions and
    per-load partial transactions are partitioned by hash bucket. ``num_buckets`` must not change
    between runs.

    The returned tables include a ``refresh_action`` column with the load's effect on each row.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_path: str,
        gap_minutes: int = sessions.GAP_MINUTES,
        lookback_days: int = attribution.LOOKBACK_DAYS,
        num_buckets: int = NUM_BUCKETS,
    ) -> None:
        self.spark = spark
        self.gap_minutes = gap_minutes
        self.lookback_days = lookback_days
        transaction_date = F.to_date("transaction_time")
        visitor_bucket = hash_bucket(["client_id"], num_buckets)
        self.order_bucket = hash_bucket(TRANSACTION_KEY, num_buckets)
        self.events = BatchPartitionedTable(
            spark, f"{base_path}/events", partition_by="event_date"
        )
        self.order_parts = BatchPartitionedTable(
            spark, f"{base_path}/order_parts", partition_by="bucket"
        )
        self.transactions = KeyedTable(
            spark, f"{base_path}/transactions", TRANSACTION_KEY, transaction_date
        )
        self.sessions = KeyedTable(
            spark, f"{base_path}/sessions", SESSION_KEY, visitor_bucket
        )
        self.attribution = KeyedTable(
            spark, f"{base_path}/attribution", TRANSACTION_KEY, transaction_date
        )

    def refresh_transactions(self, raw_events: DataFrame, load_id: str) -> DataFrame:
        """Upsert a load's purchases. Rows are marked ``inserted``, ``updated`` or ``kept``."""
        return self._refresh(
            self.transactions, self._revise_transactions, raw_events, load_id, "kept"
        )

    def refresh_sessions(self, raw_events: DataFrame, load_id: str) -> DataFrame:
        """Recompute the sessions affected by a load's events and insert new ones.

        Rows are marked ``inserted``, ``updated`` or ``kept``. A late-arriving event can merge two
        sessions, which renumbers all later ones; the leftover trailing session numbers are deleted.
        """
        refreshed = self._refresh(
            self.sessions, self._revise_sessions, raw_events, load_id, "kept"
        )
        return refreshed.drop("first_row_id")

    def refresh_attribution(self, raw_events: DataFrame, load_id: str) -> DataFrame:
        """Attribute new transactions and those with a load's events in their lookback window.

        Rows are marked ``inserted``, ``recredited`` or ``same_credit``.
        """
        return self._refresh(
            self.attribution, self._revise_credits, raw_events, load_id, "same_credit"
        )

    def _refresh(
        self,
        table: KeyedTable,
        compute_changes: Callable[[DataFrame, str], _ChangeSet],
        raw_events: DataFrame,
        load_id: str,
        default_action: str,
    ) -> DataFrame:
        if not table.has_taken(load_id):
            with scratch_scope(self.spark):
                upserts, superseded = compute_changes(raw_events, load_id)
                table.upsert(
                    upserts.withColumn("load_id", F.lit(load_id)), load_id, superseded
                )
        action = F.when(F.col("load_id") == load_id, F.col(ACTION_COLUMN)).otherwise(
            default_action
        )
        return table.read().withColumn(ACTION_COLUMN, action).drop("load_id")

    def _keep_events(self, raw_events: DataFrame, load_id: str) -> DataFrame:
        """Append the load's events with the columns later refreshes need, and return the batch."""
        events = enrich_events(raw_events).select(*RETAINED_EVENT_COLUMNS)
        metadata_columns = {
            "load_id": F.lit(load_id),
            "event_date": F.to_date("event_ts"),
        }
        self.events.append(events.withColumns(metadata_columns), load_id)
        return self.events.read_batch(load_id)

    def _parts_of_orders(self, load_id: str) -> DataFrame:
        """Return the partial transactions from all loads for the transaction keys in this load.

        A transaction takes its timestamp from one of its partial rows, so these rows also
        identify the partition it was stored in.
        """
        new_partials = self.order_parts.read_batch(load_id)
        candidates = self.order_parts.read(get_partition_values(new_partials, "bucket"))
        keys = new_partials.select(*TRANSACTION_KEY)
        return materialize(
            join_null_safe(candidates, keys, TRANSACTION_KEY, "left_semi")
        )

    def _revise_transactions(self, raw_events: DataFrame, load_id: str) -> _ChangeSet:
        new_partials = transactions.build_transactions(enrich_events(raw_events))
        self.order_parts.append(
            new_partials.withColumn("bucket", self.order_bucket), load_id
        )
        partials = self._parts_of_orders(load_id)
        action = F.when(F.count("*") > 1, "updated").otherwise("inserted")
        return _ChangeSet(
            transactions.merge_transactions(partials, action.alias(ACTION_COLUMN)),
            partials,
        )

    def _revise_sessions(self, raw_events: DataFrame, load_id: str) -> _ChangeSet:
        new_events = self._keep_events(raw_events, load_id)
        if not self.sessions.exists():
            initial_sessions = sessions.build_sessions(
                new_events, self.gap_minutes, first_row_id=True
            )
            return _ChangeSet(
                initial_sessions.withColumn(ACTION_COLUMN, F.lit("inserted"))
            )

        client_ids = new_events.select("client_id").distinct()
        candidates = self.sessions.read(self.sessions.partitions_of(new_events)).drop(
            ACTION_COLUMN, "load_id"
        )
        existing = materialize(
            join_null_safe(candidates, client_ids, ["client_id"], "left_semi")
        )
        pending_loads = [
            batch_id
            for batch_id in self.events.batches()
            if not self.sessions.has_taken(batch_id)
        ]
        event_history = self.events.read().filter(~F.col("load_id").isin(pending_loads))
        updated = increments.update_sessions(
            existing, event_history, new_events, self.gap_minutes
        )

        values = F.struct(*sessions.SESSION_COLUMNS)
        old_values = F.col("old")
        previous = existing.select(*SESSION_KEY, values.alias("old"))
        action = (
            F.when(old_values.isNull(), "inserted")
            .when(old_values == values, "kept")
            .otherwise("updated")
        )
        joined = join_null_safe(updated, previous, SESSION_KEY, "left")
        return _ChangeSet(
            joined.select(*existing.columns, action.alias(ACTION_COLUMN)), existing
        )

    def _revise_credits(self, raw_events: DataFrame, load_id: str) -> _ChangeSet:
        new_events, purchases = run_concurrently(
            self.spark,
            lambda: self._keep_events(raw_events, load_id),
            lambda: self.refresh_transactions(raw_events, load_id),
        )
        event_history = self.events.read()
        if not self.attribution.exists():
            attributed = attribution.attribute_transactions(
                purchases, event_history, self.lookback_days
            )
            return _ChangeSet(attributed.withColumn(ACTION_COLUMN, F.lit("inserted")))

        partials = self._parts_of_orders(load_id)
        affected_days = increments.get_reattribution_days(
            new_events, self.lookback_days
        )
        affected_days += self.transactions.partitions_of(partials)
        attributed = increments.reattribute_purchases(
            self.transactions.read(affected_days).select(
                *ATTRIBUTED_COLUMNS, "load_id"
            ),
            F.col("load_id") == load_id,
            event_history,
            new_events,
            self.lookback_days,
        )
        clicks = F.struct(*CLICK_COLUMNS)
        old_clicks = F.col("old")
        previous = self.attribution.read(affected_days).select(
            *TRANSACTION_KEY, clicks.alias("old")
        )
        action = F.when(old_clicks.isNull(), "inserted").when(
            old_clicks == clicks, "same_credit"
        )
        upserts = join_null_safe(attributed, previous, TRANSACTION_KEY, "left").select(
            *ATTRIBUTED_COLUMNS,
            *CLICK_COLUMNS,
            action.otherwise("recredited").alias(ACTION_COLUMN),
        )
        return _ChangeSet(upserts, partials)
