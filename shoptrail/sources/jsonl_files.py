"""Read newline-delimited JSON exports, with all fields as strings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions import json_text
from shoptrail.functions.reshaping import pushdown_barrier
from shoptrail.session import materialize
from shoptrail.sources.csv_exports import Export, PrepareFn, build_export_with_row_ids
from shoptrail.sources.lines import read_lines
from shoptrail.sources.schemas import EXPORT_COLUMNS


def _with_record(lines: DataFrame) -> DataFrame:
    """Drop blank lines and add the parsed ``record``, null unless the line is a JSON object."""
    text = F.col("line_text")
    non_blank_lines = lines.filter(text.rlike(r"\S")).withColumn(
        "object_text", F.when(json_text.starts_with_object(text), text)
    )
    parsed = json_text.with_parsed_json(non_blank_lines, "record", F.col("object_text"))
    lossless_integers = json_text.parse_lossless_integers(F.col("object_text"))
    return parsed.withColumns(
        {
            "record": pushdown_barrier(F.col("record")),
            "spellings": pushdown_barrier(lossless_integers),
        }
    )


def _field_as_string(field: str) -> Column:
    text = json_text.get_exact_json_field(F.col("record"), F.col("spellings"), field)
    return F.nullif(text, F.lit("")).alias(field)


def _present_fields(fields: Sequence[str]) -> Column:
    present = [
        F.when(json_text.has_json_field(F.col("record"), field), field)
        for field in fields
    ]
    return F.array_compact(F.array(*present)).alias("present_fields")


def parse_records(
    lines: DataFrame, fields: Sequence[str] = EXPORT_COLUMNS
) -> DataFrame:
    """Parse each non-blank line into a row, with ``fields`` as string columns.

    Missing fields, JSON nulls and empty strings become null; ``present_fields`` lists the requested
    fields whose key exists. ``is_malformed`` is true if the line is not a single JSON object.
    """
    is_malformed = F.col("record").isNull().alias("is_malformed")
    return _with_record(lines).select(
        "file_name",
        "line_no",
        *map(_field_as_string, fields),
        _present_fields(fields),
        is_malformed,
    )


def read_export(
    spark: SparkSession,
    path: str,
    fields: Sequence[str] = EXPORT_COLUMNS,
    prepare: PrepareFn | None = None,
) -> Export:
    """Read the files as one export, with a column for each of ``fields`` found in any record.

    All other fields remain available in ``raw_line``. Lines that are not a single JSON object are
    rejected. The source ``row_id`` field is used as the ID if every record has one.
    """
    row = F.struct(*map(_field_as_string, fields), F.col("line_text").alias("raw_line"))
    records = materialize(
        _with_record(read_lines(spark, path)).select(
            "file_name",
            "line_no",
            _field_as_string("row_id").alias("own_id"),
            _present_fields([*fields, "row_id"]),
            F.when(F.col("record").isNotNull(), row).alias("row"),
        )
    )
    has_source_ids, *presence_flags = (
        records.filter(F.col("row").isNotNull())
        .agg(
            F.bool_and(F.array_contains("present_fields", "row_id")),
            *(F.bool_or(F.array_contains("present_fields", field)) for field in fields),
        )
        .first()
    )
    present_fields = [
        field for field, is_present in zip(fields, presence_flags) if is_present
    ]
    pruned_row = F.struct(
        *(F.col("row")[name].alias(name) for name in (*present_fields, "raw_line"))
    )
    records = records.drop("present_fields").withColumn(
        "row", F.when(F.isnotnull("row"), pruned_row)
    )
    return build_export_with_row_ids(records, bool(has_source_ids), prepare)


def describe_files(
    lines: DataFrame, records: DataFrame, fields: Sequence[str]
) -> DataFrame:
    """Return each file's ``rejected_lines`` count and the ``fields`` found in any of its records.

    File names come from ``lines``, so files containing only blank lines are included.
    """
    present = [
        F.when(F.bool_or(F.array_contains("present_fields", field)), field)
        for field in fields
    ]
    return (
        records.unionByName(lines.select("file_name"), allowMissingColumns=True)
        .groupBy("file_name")
        .agg(
            F.array_compact(F.array(*present)).alias("present_fields"),
            F.count_if("is_malformed").alias("rejected_lines"),
        )
    )


def read_events_jsonl(
    spark: SparkSession, path: str, fields: Sequence[str] | None = EXPORT_COLUMNS
) -> DataFrame:
    """Read exports with ``fields`` as columns or, if None, with all fields in a ``members`` map."""
    lines = read_lines(spark, path)
    if fields is not None:
        return parse_records(lines, fields).drop("line_no", "present_fields")
    record = F.col("record")
    field_map = (
        json_text.json_to_map(record).cast("map<string, string>").alias("members")
    )
    return _with_record(lines).select(
        "file_name", field_map, record.isNull().alias("is_malformed")
    )
