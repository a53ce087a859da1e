"""Append-only partitioned Parquet table with exactly-once batch writes."""

from __future__ import annotations

import json
from collections.abc import Collection
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoptrail.functions.text import literal_column
from shoptrail.session import configure
from shoptrail.sources import filesystem
from shoptrail.sources.stored_table import PartitionValue


class BatchPartitionedTable:
    """A table with one ``batch=<name>`` directory per batch, readable by any Parquet reader.

    Spark's append mode duplicates rows when a step is retried. Here each batch is written to a
    hidden staging directory and then renamed, so appends are atomic and idempotent.
    """

    def __init__(
        self, spark: SparkSession, path: str, partition_by: str | None = None
    ) -> None:
        self.spark = configure(spark)
        self.path = str(path).rstrip("/")
        self.partition_by = partition_by
        self._schema_file = f"{self.path}/_schema.json"

    def exists(self) -> bool:
        """Return whether the table's schema has been written, which makes the table readable."""
        return filesystem.exists(self.spark, self._schema_file)

    def has_taken(self, batch_id: str) -> bool:
        """Return whether the batch has already been committed."""
        return filesystem.exists(self.spark, self._folder(batch_id))

    def batches(self) -> list[str]:
        """Return the IDs of all committed batches."""
        batch_dirs = filesystem.list_names(self.spark, self.path)
        return [unquote(batch_dir.removeprefix("batch=")) for batch_dir in batch_dirs]

    def append(self, df: DataFrame, batch_id: str) -> None:
        """Append ``df``, unless this batch has already been committed."""
        if not self.exists():
            filesystem.write_text_atomically(
                self.spark, self._schema_file, df.schema.json()
            )
        expected_dtypes = {
            field.name: field.dataType.simpleString() for field in self._schema()
        }
        if dict(df.dtypes) != expected_dtypes:
            raise ValueError(
                f"{self.path} has the columns {expected_dtypes}, not {dict(df.dtypes)}"
            )
        if not self.has_taken(batch_id):
            if self.partition_by:
                df = df.hint("rebalance", self.partition_by)
            staging_path = filesystem.temp_sibling_path(self._folder(batch_id))
            df.write.parquet(staging_path, partitionBy=self.partition_by)
            filesystem.publish(self.spark, staging_path, self._folder(batch_id))

    def read(self, partitions: Collection[PartitionValue] | None = None) -> DataFrame:
        """Read all committed batches, optionally filtered to the given non-null partitions."""
        df = self._scan(self.path)
        return (
            df
            if partitions is None
            else df.filter(F.col(self.partition_by).isin(partitions))
        )

    def read_batch(self, batch_id: str) -> DataFrame:
        """Read a single batch."""
        return self._scan(self._folder(batch_id))

    def _folder(self, batch_id: str) -> str:
        return f"{self.path}/batch={quote(batch_id, safe='')}"

    def _schema(self) -> StructType:
        if not self.exists():
            raise FileNotFoundError(f"No table has been stored at {self.path}")
        return StructType.fromJson(
            json.loads(filesystem.read_text(self.spark, self._schema_file))
        )

    def _scan(self, path: str) -> DataFrame:
        schema = self._schema()
        df = self.spark.read.schema(schema).parquet(path)
        return df.select(*map(literal_column, schema.names))
