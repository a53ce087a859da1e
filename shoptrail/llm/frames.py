"""DataFrame utilities shared by the corpus operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from typing import Any, TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from shoptrail.llm.text_arrays import TextArray
from shoptrail.operators.skew import NUM_SALT_BUCKETS
from shoptrail.session import materialize

SPANS_TYPE = "array<struct<start: bigint, stop: bigint>>"
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Model = TypeVar("Model")


def text_bytes(column: str | Column = "text") -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    text = F.col(column) if isinstance(column, str) else column
    return F.coalesce(text.cast("binary"), F.lit(b""))


def row_key() -> Column:
    """Hash ``doc_id`` and ``text``, so rows with null or duplicate IDs differ if their texts do."""
    return F.xxhash64("doc_id", text_bytes())


def temp_column_name() -> str:
    """Return a unique temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def store(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to shared storage, clean up its shuffle files, and read it back.

    The stored copy survives executor loss, so the shuffle files are never needed again. Deleting
    them immediately limits a job's peak disk usage to its largest step, not the sum of all steps.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(SHUFFLE_CLEANUP_CONF)
    conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df)
    finally:
        conf.set(SHUFFLE_CLEANUP_CONF, previous_value)


def broadcast_model(spark: SparkSession, model: Model) -> Callable[[], Model]:
    """Broadcast a dataclass of bounded size and return a getter for tasks to call."""
    broadcast_fields = spark.sparkContext.broadcast(vars(model))
    model_cls = type(model)
    return lambda: model_cls(**broadcast_fields.value)


def apply_text_udf(
    func: Callable[..., Sequence[Any]], schema: str, *inputs: Column
) -> Column:
    """Apply ``func`` as an Arrow UDF over slices of whole texts and return a struct column.

    The first input is the text, passed as a ``TextArray``; the others are passed as Arrow arrays.
    ``func`` returns one array per field of ``schema``. Only the input columns leave the JVM.
    """
    result_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(result_type))

    def to_struct_array(columns: Sequence[Any]) -> pa.StructArray:
        arrays = [
            pa.array(column, field.type) for column, field in zip(columns, fields)
        ]
        return pa.StructArray.from_arrays(arrays, fields=fields)

    def process_batch(*columns: pa.Array) -> pa.Array:
        text, *others = columns
        chunks = [
            to_struct_array(func(texts, *(other[row_slice] for other in others)))
            for row_slice, texts in TextArray.of(text).slices()
        ]
        return pa.chunked_array(chunks, pa.struct(fields)).combine_chunks()

    # Nondeterministic, so Spark does not inline the UDF into downstream filters and run it twice.
    udf = F.arrow_udf(process_batch, result_type).asNondeterministic()
    return udf(*inputs)


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Expand a struct into top-level columns, replacing existing columns with the same names."""
    temp_col = temp_column_name()
    df = df.withColumn(temp_col, struct)
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: F.col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def salted_left_join(
    df: DataFrame, lookup_df: DataFrame, key: str, salt_by: Column
) -> DataFrame:
    """Left-join ``df``, whose join key may be skewed, to a ``lookup_df`` with unique keys.

    Only the distinct (key, salt) pairs are joined to the lookup table. The matches are then joined
    back on key and salt, which spreads the rows of a hot key across tasks.
    """
    salt_col = temp_column_name()
    salted_df = df.withColumn(
        salt_col, F.pmod(F.xxhash64(salt_by), F.lit(NUM_SALT_BUCKETS))
    )
    matched_df = salted_df.select(key, salt_col).distinct().join(lookup_df, key)
    return salted_df.join(matched_df, [key, salt_col], "left").drop(salt_col)
