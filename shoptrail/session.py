"""Spark session configuration and the shared directory for intermediate data."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from shoptrail.sources import filesystem

# Results depend on these: days and hours are always UTC, and JSON with duplicate keys is valid.
REQUIRED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# The JVM does not JIT-compile methods over 8,000 bytes. Whole-stage codegen can exceed that when
# parsing many columns, and the stage then runs several times slower than if Spark splits the code.
PREFERRED_SETTINGS = {"spark.sql.codegen.hugeMethodLimit": "8000"}

STARTUP_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    # Recording a Python call site for every column takes longer than planning the query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Intermediate directories created in the innermost ``scratch_scope``; None outside any scope.
_scoped_folders: ContextVar[list[str] | None] = ContextVar(
    "scoped_folders", default=None
)


def configure(spark: SparkSession) -> SparkSession:
    """Apply the required settings to a session, plus any preferred settings not already set.

    The library's readers call this automatically.
    """
    for key, value in REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)
    for key, value in PREFERRED_SETTINGS.items():
        spark.conf.set(key, spark.conf.get(key, value))
    return spark


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session, using the master from ``spark-submit`` unless one is given."""
    builder = SparkSession.builder.appName("shoptrail")
    if master:
        builder = builder.master(master)
    return configure(
        builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    )


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may go without the setting; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="shoptrail-"))
        checkpoint_dir = sc.getCheckpointDir()
    return checkpoint_dir.rstrip("/")


def new_work_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/shoptrail/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet in the shared directory and return a DataFrame that reads it back.

    The copy survives executor loss and truncates the lineage. Parquet also enables column pruning
    and gives Spark accurate size statistics for choosing broadcast joins.
    The files are deleted when the enclosing ``scratch_scope`` ends, or else at application exit.
    """
    spark = df.sparkSession
    scoped_dirs = _scoped_folders.get()
    path = new_work_dir(spark, "intermediate")
    df.write.parquet(path, mode="errorifexists", compression="zstd")
    if scoped_dirs is None:
        filesystem.remove_at_exit(spark, path)
    else:
        scoped_dirs.append(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete data materialized in the block on exit, so it does not accumulate in long jobs."""
    scoped_dirs: list[str] = []
    token = _scoped_folders.set(scoped_dirs)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for path in scoped_dirs:
            filesystem.remove(spark, path)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, so stragglers don't leave the cluster idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
