"""Small synthetic text corpora for the tests."""

from __future__ import annotations

from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = "ka lo mi ren tu sha vo pel dri no é ñu".split()

# Names that the operators use for their intermediate columns, plus one that needs quoting.
COLLIDING_COLUMN_NAMES = (
    "row key id count result found others suspects firsts content label block words salt rank "
    "tie page first features unit odd.name"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "12 34",
    "ÄÖ ß\u00a0ü\u2003😀",
    "a\x00b",
    "A b\x0bC\rd E",
]


def prose(random: Random, words: int, syllables: list[str] = SYLLABLES) -> str:
    random_words = (
        "".join(random.choices(syllables, k=random.randint(1, 4))) for _ in range(words)
    )
    return " ".join(random_words)


def make_df(
    spark: SparkSession, rows: list[tuple], **column_types: pa.DataType
) -> DataFrame:
    """Build a DataFrame with the given column types, spread over several partitions."""
    table = pa.Table.from_pylist(
        [dict(zip(column_types, row)) for row in rows], pa.schema(column_types)
    )
    return spark.createDataFrame(table)


def make_documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return make_df(spark, rows, doc_id=pa.int64(), text=pa.string())


def make_documents_from_texts(
    spark: SparkSession, texts: list[str | None]
) -> DataFrame:
    return make_documents(spark, list(enumerate(texts)))


def make_labels(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return make_df(spark, rows, doc_id=pa.int64(), label=pa.int32())


def with_colliding_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    return df.withColumns(
        {name: F.lit("mine") for name in (*COLLIDING_COLUMN_NAMES, *extra_names)}
    )


def collect_records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def assert_colliding_columns_preserved(rows: list[dict]) -> None:
    assert {row[name] for row in rows for name in COLLIDING_COLUMN_NAMES} == {"mine"}
