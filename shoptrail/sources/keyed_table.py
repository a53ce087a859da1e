"""Keyed upserts that rewrite only the affected partitions."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from shoptrail.operators.skew import join_null_safe
from shoptrail.session import materialize
from shoptrail.sources.stored_table import (
    PartitionValue,
    VersionedTable,
    get_partition_values,
)

PARTITION_COLUMN = "part"


class KeyedTable(VersionedTable):
    """A versioned table with one row per ``key``, partitioned by an expression such as a date."""

    def __init__(
        self, spark: SparkSession, path: str, key: Sequence[str], partition_expr: Column
    ) -> None:
        super().__init__(spark, path, partition_by=PARTITION_COLUMN)
        self.key = tuple(key)
        self.partition = partition_expr.alias(PARTITION_COLUMN)

    def read(self, partitions: Iterable[PartitionValue] | None = None) -> DataFrame:
        return super().read(partitions).drop(PARTITION_COLUMN)

    def partitions_of(self, df: DataFrame) -> list[PartitionValue]:
        """Return the distinct partition values of the rows in ``df``."""
        return get_partition_values(df, self.partition)

    def upsert(
        self,
        df: DataFrame,
        batch: str | None = None,
        superseded: DataFrame | None = None,
    ) -> None:
        """Insert or replace rows by key. ``df`` must not contain duplicate keys.

        ``superseded`` must include any existing row that should be deleted or whose replacement
        belongs to a different partition. Only partitions in ``df`` or ``superseded`` are read.
        """
        if self.has_taken(batch):
            return
        df = df.select("*", self.partition)
        affected_partitions = []
        if self.exists():
            df = materialize(df)
            stale_keys = df.select(*self.key, PARTITION_COLUMN)
            if superseded is not None:
                stale_keys = stale_keys.union(
                    superseded.select(*self.key, self.partition)
                )
            affected_partitions = get_partition_values(stale_keys, PARTITION_COLUMN)
            unchanged_df = join_null_safe(
                super().read(affected_partitions),
                stale_keys.drop(PARTITION_COLUMN),
                self.key,
                "left_anti",
            )
            df = df.unionByName(unchanged_df)
        self.replace_partitions(
            df.hint("rebalance", PARTITION_COLUMN), affected_partitions, batch
        )
