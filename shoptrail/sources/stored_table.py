"""Versioned Parquet tables with atomic full-table and partition overwrites."""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterable, Sequence
from datetime import date
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoptrail.functions.text import literal_column
from shoptrail.session import configure
from shoptrail.sources import filesystem

# Increase this for large tables so that each bucket holds at most a few gigabytes.
NUM_BUCKETS = 16
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

PartitionValue = date | int | str | None


def hash_bucket(columns: Sequence[str], num_buckets: int = NUM_BUCKETS) -> Column:
    """Return a bucket number that distributes the values of ``columns`` evenly by hash."""
    return F.pmod(F.xxhash64(*columns), F.lit(num_buckets)).cast("int")


def get_partition_values(
    df: DataFrame, partition_col: Column | str
) -> list[PartitionValue]:
    """Collect the distinct partition values, which are bounded by the number of days or buckets."""
    return [value for (value,) in df.select(partition_col).distinct().collect()]


def _parse_partition_value(folder: str) -> str:
    if "/" not in folder:
        raise ValueError("The table is not partitioned")
    return unquote(folder.rsplit("=", 1)[1])


def _to_partition_strings(partitions: Iterable[PartitionValue]) -> set[str]:
    return {NULL_PARTITION if value is None else str(value) for value in partitions}


class _Version(NamedTuple):
    number: int = 0
    schema: dict | None = None
    folders: Sequence[str] = ()
    batch: str | None = None


class VersionedTable:
    """A table whose latest version file lists its data folders, one per partition.

    Spark's overwrite mode deletes the old rows before writing the new ones. Here, each write goes
    to a new folder and becomes visible only when the next version file is committed. A write with
    a ``batch`` name is skipped if that batch is already committed, which makes replays idempotent.
    Concurrent writers are not supported. ``file_options`` are passed to Spark's reader and writer
    and may override ``format``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str | None = None,
        **file_options,
    ) -> None:
        self.spark = configure(spark)
        self.path = str(path).rstrip("/")
        self.partition_by = partition_by
        self.file_options = {"format": "parquet", **file_options}
        self._own_folders: set[str] = set()

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return filesystem.exists(self.spark, self._version_file(1))

    def has_taken(self, batch: str | None) -> bool:
        """Return whether a write with this batch name has been committed."""
        if batch is None:
            return False
        return (
            filesystem.exists(self.spark, self._receipt(batch))
            or batch == self._current().batch
        )

    def read(self, partitions: Iterable[PartitionValue] | None = None) -> DataFrame:
        """Read a snapshot of the table or the given partitions. Later writes don't affect it."""
        version = self._current()
        if not version.number:
            raise FileNotFoundError(f"No table has been stored at {self.path}")
        if partitions is None:
            return self._scan(version.folders, version.schema)
        requested = _to_partition_strings(partitions)
        return self._scan(
            [f for f in version.folders if _parse_partition_value(f) in requested],
            version.schema,
        )

    def replace(
        self,
        df: DataFrame,
        batch: str | None = None,
        verify: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Atomically overwrite the whole table with ``df``.

        ``verify`` is called with the written rows before the commit and can abort it by raising.
        """
        if not self.has_taken(batch):
            version = self._current()
            folders = self._write(df)
            schema = df.schema.jsonValue()
            if verify:
                verify(self._scan(folders, schema))
            self._commit(version, schema, folders, batch)

    def replace_partitions(
        self,
        df: DataFrame,
        partitions_to_clear: Iterable[PartitionValue] = (),
        batch: str | None = None,
    ) -> None:
        """Overwrite the partitions present in ``df`` and drop any other ``partitions_to_clear``."""
        if not self.has_taken(batch):
            version = self._current()
            if version.folders:
                self._check_columns(version, df)
            new_folders = self._write(df)
            replaced_partitions = _to_partition_strings(partitions_to_clear).union(
                map(_parse_partition_value, new_folders)
            )
            retained_folders = [
                folder
                for folder in version.folders
                if _parse_partition_value(folder) not in replaced_partitions
            ]
            self._commit(
                version, df.schema.jsonValue(), retained_folders + new_folders, batch
            )

    def drop_partitions(self, predicate: Callable[[str], bool]) -> None:
        """Drop the partitions whose string value matches ``predicate``, without rewriting data."""
        version = self._current()
        retained_folders = [
            folder
            for folder in version.folders
            if not predicate(_parse_partition_value(folder))
        ]
        if len(retained_folders) < len(version.folders):
            self._commit(version, version.schema, retained_folders)

    def unused_folders(self) -> list[str]:
        """List the folders of overwritten, dropped or uncommitted writes.

        Delete them only while no job is running.
        """
        return [f"{self.path}/data/{folder}" for folder in self._unused()]

    def read_unused(self) -> DataFrame:
        """Read the rows that remain in ``unused_folders``."""
        return self._scan(self._unused(), self._current().schema)

    def reclaim(self) -> None:
        """Delete unused folders, but only those written by this instance.

        DataFrames over older snapshots that reference those folders can no longer be evaluated.
        """
        active_folders = set(self._current().folders)
        active_write_dirs = {folder.split("/")[0] for folder in active_folders}
        for folder in self._own_folders - active_folders - active_write_dirs:
            filesystem.remove(self.spark, f"{self.path}/data/{folder}")
            self._own_folders.remove(folder)

    def _unused(self) -> list[str]:
        version = self._current()
        if not version.number:
            # Without a committed version the path may hold unrelated data, so nothing is deletable.
            return []
        active_folders = set(version.folders)
        active_parent_dirs = {
            folder.split("/")[0] for folder in active_folders
        } - active_folders
        unused = []
        for write_dir in filesystem.list_names(self.spark, f"{self.path}/data"):
            folders = (
                self._partitions_in(write_dir)
                if write_dir in active_parent_dirs
                else [write_dir]
            )
            unused += [folder for folder in folders if folder not in active_folders]
        return unused

    def _version_file(self, version_number: int) -> str:
        return f"{self.path}/versions/{version_number:010d}.json"

    def _receipt(self, batch: str) -> str:
        return f"{self.path}/taken/batch={quote(batch, safe='')}"

    def _current(self) -> _Version:
        def is_missing(version_number: int) -> bool:
            return not filesystem.exists(self.spark, self._version_file(version_number))

        # Versions are contiguous, so a binary search finds the latest without a directory listing.
        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        latest = (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )
        if not latest:
            return _Version()
        return _Version(
            **json.loads(filesystem.read_text(self.spark, self._version_file(latest)))
        )

    def _check_columns(self, version: _Version, df: DataFrame) -> None:
        stored_dtypes = {
            c.name: c.dataType.simpleString()
            for c in StructType.fromJson(version.schema)
        }
        if dict(df.dtypes) != stored_dtypes:
            raise ValueError(
                f"{self.path} has the columns {stored_dtypes}, not {dict(df.dtypes)}"
            )

    def _commit(
        self,
        previous: _Version,
        schema: dict,
        folders: list[str],
        batch: str | None = None,
    ) -> None:
        # A version stores only its own batch name, so record the previous one in a marker file.
        if previous.batch and not filesystem.exists(
            self.spark, self._receipt(previous.batch)
        ):
            filesystem.write_text_atomically(
                self.spark, self._receipt(previous.batch), ""
            )
        version = _Version(previous.number + 1, schema, folders, batch)
        version_json = json.dumps(version._asdict())
        filesystem.write_text_atomically(
            self.spark, self._version_file(version.number), version_json
        )

    def _write(self, df: DataFrame) -> list[str]:
        write_dir = f"write_id=w{uuid.uuid4().hex}"
        path = f"{self.path}/data/{write_dir}"
        df.write.save(path, partitionBy=self.partition_by, **self.file_options)
        folders = self._partitions_in(write_dir) if self.partition_by else [write_dir]
        self._own_folders.update([write_dir, *folders])
        return folders

    def _partitions_in(self, write_dir: str) -> list[str]:
        partitions = filesystem.list_names(self.spark, f"{self.path}/data/{write_dir}")
        return [f"{write_dir}/{partition}" for partition in partitions]

    def _scan(self, folders: Sequence[str], schema: dict) -> DataFrame:
        spark_schema = StructType.fromJson(schema)
        paths = [f"{self.path}/data/{folder}" for folder in folders]
        reader = self.spark.read.schema(spark_schema).option(
            "basePath", f"{self.path}/data"
        )
        return reader.load(paths, **self.file_options).select(
            *map(literal_column, spark_schema.names)
        )
