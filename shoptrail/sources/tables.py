"""Read the input tables of a data directory, each stored as ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoptrail.session import configure
from shoptrail.sources.schemas import TABLES


def table_path(data_dir: str, name: str) -> str:
    """Return the table's path, which may be a single file or a directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the tables in ``schemas.TABLES`` with its declared schema."""
    return (
        configure(spark).read.schema(TABLES[name]).parquet(table_path(data_dir, name))
    )
