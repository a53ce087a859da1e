from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from shoptrail import session
from shoptrail.sources import filesystem
from shoptrail.sources.growing_table import BatchPartitionedTable
from shoptrail.sources.keyed_table import KeyedTable
from shoptrail.sources.stored_table import VersionedTable
from tests.helpers import stopped_before_commit, values


@pytest.fixture
def rows(spark):
    return lambda *pairs: spark.createDataFrame(pairs, "key string, n int").coalesce(1)


def content(table: VersionedTable | BatchPartitionedTable) -> list:
    return values(table.read(), "key", "n", by=["key", "n"])


def test_batch_writes_are_idempotent(spark, tmp_path, rows):
    append_table = BatchPartitionedTable(spark, tmp_path / "grows")
    versioned_table = VersionedTable(spark, tmp_path / "b")
    with stopped_before_commit("grows"):
        append_table.append(rows(("a", 0)), "first/1")
    for batch_id, n in [("first/1", 1), ("second", 2), ("first/1", 3), ("second", 4)]:
        append_table.append(rows(("a", n)), batch_id)
        versioned_table.replace(rows(("a", n)), batch_id)
    assert content(append_table) == [("a", 1), ("a", 2)] and content(
        versioned_table
    ) == [("a", 2)]
    assert append_table.batches() == ["first/1", "second"]
    assert values(spark.read.parquet(append_table.path), "n", by="n") == [1, 2]


def test_version_file_size_is_constant_across_batches(spark, tmp_path, rows):
    table = VersionedTable(spark, tmp_path, partition_by="key")
    for n in range(9):
        table.replace_partitions(rows(("a", n)), batch=f"batch-{n}")
        assert content(table) == [("a", n)]
    assert (
        len({file.stat().st_size for file in (tmp_path / "versions").glob("*.json")})
        == 1
    )


def test_failed_write_leaves_table_unchanged(spark, tmp_path, rows):
    table = VersionedTable(spark, tmp_path / "table")
    table.replace(rows(("a", 1)))
    with stopped_before_commit("table"):
        table.replace(rows(("b", 2)), "next")
    snapshot_df = table.read()
    assert content(table) == [("a", 1)] and not table.has_taken("next")

    table.replace(snapshot_df.withColumn("n", F.col("n") + 1), "next")
    assert content(table) == [("a", 2)] and values(snapshot_df, "n") == [1]
    assert [Path(directory).is_dir() for directory in table.unused_folders()] == [
        True,
        True,
    ]


def test_write_that_fails_validation_is_not_committed(spark, tmp_path, rows):
    def validate_positive(staged_df) -> None:
        if not staged_df.filter("n <= 0").isEmpty():
            raise ValueError("not positive")

    table = VersionedTable(spark, tmp_path)
    table.replace(rows(("a", 1)), verify=validate_positive)
    with pytest.raises(ValueError, match="not positive"):
        table.replace(rows(("a", -1)), verify=validate_positive)
    assert content(table) == [("a", 1)]


def test_upsert_by_nullable_key_rewrites_only_affected_partitions(
    spark, tmp_path, rows
):
    table = KeyedTable(spark, tmp_path, ["key"], F.expr("n div 10"))
    table.upsert(rows((None, 1), ("", 1), ("moves", None), ("goes", 21), ("far", 91)))
    unaffected_files = table.read([9]).inputFiles()
    superseded_df = rows(("moves", None), ("goes", 21))
    table.upsert(rows((None, 2), ("moves", 31), ("new", 3)), superseded=superseded_df)
    assert content(table) == [
        (None, 2),
        ("", 1),
        ("far", 91),
        ("moves", 31),
        ("new", 3),
    ]
    assert table.read([9]).inputFiles() == unaffected_files


def test_reclaim_deletes_only_files_written_by_same_instance(spark, tmp_path, rows):
    VersionedTable(spark, tmp_path, partition_by="key").replace(rows(("a", 1)))
    table = VersionedTable(spark, tmp_path, partition_by="key")
    table.replace(rows(("a", 2), ("b", 2)))
    table.replace_partitions(rows(("b", 3)))
    table.reclaim()
    assert content(table) == [("a", 2), ("b", 3)]
    assert values(table.read_unused(), "*") == [("a", 1)]


def test_replaces_and_drops_entire_partitions(spark, tmp_path, rows):
    table = VersionedTable(spark, tmp_path, partition_by="key")
    table.replace_partitions(rows(("01", 1), ("a=b/c", 1), ("x", 1)))
    table.replace_partitions(rows(("x", 2), ("x", 3)))
    table.drop_partitions(lambda key: key == "a=b/c")
    assert content(table) == [("01", 1), ("x", 2), ("x", 3)]
    assert (
        table.read().filter("key = 'x'").select(F.input_file_name()).distinct().count()
        == 1
    )
    unused_dirs = VersionedTable(spark, tmp_path).unused_folders()
    assert [Path(directory).name for directory in unused_dirs] == [
        "key=a%3Db%2Fc",
        "key=x",
    ]
    table.drop_partitions(lambda key: True)
    assert content(table) == []


def test_raises_on_missing_table_or_schema_mismatch(spark, tmp_path, rows):
    versioned_table = VersionedTable(spark, tmp_path / "stored", partition_by="key")
    append_table = BatchPartitionedTable(spark, tmp_path / "growing")
    for table, write in (
        (versioned_table, versioned_table.replace_partitions),
        (append_table, append_table.append),
    ):
        with pytest.raises(FileNotFoundError):
            table.read()
        write(rows(("a", 1)), batch="first")
        with pytest.raises(ValueError, match="columns"):
            write(rows(("a", 1)).withColumn("n", F.lit("text")), batch="second")


def test_atomic_write_does_not_overwrite_existing_file(spark, tmp_path):
    filesystem.write_text_atomically(spark, f"{tmp_path}/note", "first")
    with pytest.raises(FileExistsError):
        filesystem.write_text_atomically(spark, f"{tmp_path}/note", "second")
    assert filesystem.read_text(spark, f"{tmp_path}/note") == "first"


def test_materialize_writes_to_shared_dir(spark, rows):
    (file,) = session.materialize(rows(("a", 1))).inputFiles()
    assert session.get_shared_dir(spark).removeprefix("file:") in file


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
