"""Helpers for building small test inputs and collecting results."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date, datetime, timezone
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from shoptrail.sources import filesystem
from tests.made_up_shop import to_arrow_table


def parse_utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """Build an input table with sequential row IDs. Omitted columns without a default are null."""
    defaults = {"delivery_date": date(2025, 3, 2)}
    numbered_rows = [
        {"row_id": index, **defaults, **row} for index, row in enumerate(rows)
    ]
    return spark.createDataFrame(to_arrow_table(name, numbered_rows))


def make_raw_event(
    time: str | None, client: str | None = "c", channel: str | None = None, **others
) -> dict:
    """Build a raw event."""
    page_url = "/" if channel is None else f"/?utm_source={channel}"
    return {"client_id": client, "timestamp_str": time, "page_url": page_url, **others}


def purchase(time: str | None, order: str | None = "T", revenue=10, **others) -> dict:
    """Build a raw purchase event."""
    payload = json.dumps({"transaction_id": order, "revenue": revenue})
    return make_raw_event(time, event_name="purchase", event_data=payload, **others)


def values(df: DataFrame, *columns: str, by: str | list[str] | None = None) -> list:
    """Collect columns as a list of tuples, or one column as a flat list, with timestamps in UTC."""
    arrow_table = (df.orderBy(by) if by else df).select(*columns).toArrow()
    column_values = [column.to_pylist() for column in arrow_table.columns]
    return column_values[0] if len(column_values) == 1 else list(zip(*column_values))


def get_single_row(df: DataFrame) -> dict:
    (row,) = df.toArrow().to_pylist()
    return row


def write_files(folder: Path, files: dict[str, str]) -> str:
    for name, text in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(text.encode())
    return str(folder)


@contextmanager
def settings(spark: SparkSession, changes: dict[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name) for name in changes}
    try:
        for name, value in changes.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


@contextmanager
def recorded_scans() -> Iterator[list[str]]:
    """Capture the columns of each scan in the query plans of DataFrames written in the block."""
    scans = []
    original_init = DataFrameWriter.__init__

    def recording_init(writer: DataFrameWriter, df: DataFrame) -> None:
        plan = df._jdf.queryExecution().optimizedPlan().toString()
        scans.extend(re.findall(r"\b(?:Relation|LogicalRDD) \[(.*)\]", plan))
        original_init(writer, df)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "__init__", recording_init)
        yield scans


@contextmanager
def stopped_before_commit(table_folder: str) -> Iterator[None]:
    """Inject a failure between a table's data write and its commit, and expect the job to raise."""
    original_publish = filesystem.publish

    def failing_publish(spark: SparkSession, temp_path: str, path: str) -> None:
        if f"/{table_folder}/versions/" in path or f"/{table_folder}/batch=" in path:
            raise OSError("simulated stop")
        original_publish(spark, temp_path, path)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="simulated stop"
    ):
        patch.setattr(filesystem, "publish", failing_publish)
        yield
